"""What served predictions were worth, and the history that monitoring keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens import columns as C
from claimlens.operators.cumulative import running_sums
from claimlens.operators.drift import BATCH_COL

SERVED_CLAIM_OUTCOMES_SQL = """
WITH served AS (SELECT DISTINCT * FROM scored_policies),
known AS (SELECT policy_id, any_value(claim_status) AS claimed FROM policy_records GROUP BY policy_id),
pairs AS (
  SELECT batch_date, model_run_id, predicted_claim_status AS p, claimed AS c
  FROM served LEFT JOIN known USING (policy_id)),
counted AS (
  SELECT batch_date, model_run_id, count(*) AS scored,
         count(*) FILTER (p IS NOT NULL AND c IS NOT NULL) AS judged,
         count(*) FILTER (p = 1 AND c = 1) AS true_positives,
         count(*) FILTER (p = 1 AND c = 0) AS false_positives,
         count(*) FILTER (p = 0 AND c = 1) AS false_negatives,
         count(*) FILTER (p = 0 AND c = 0) AS true_negatives
  FROM pairs GROUP BY ALL)
SELECT *, true_positives / nullif(true_positives + false_positives, 0) AS precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM counted
"""

FLAGGED_POLICIES_SQL = """
SELECT policy_id, max(batch_date) AS batch_date, arg_max(scored_at, (batch_date, scored_at)) AS scored_at
FROM scored_policies WHERE predicted_claim_status IS NOT NULL
GROUP BY policy_id HAVING arg_max(predicted_claim_status, (batch_date, scored_at, predicted_claim_status)) = 1
"""

CLAIM_CALIBRATION_SQL = """
SELECT run_id, band, count(*) AS rows, sum(claim_probability) AS expected_claims,
       count(*) FILTER (claim_status = 1) AS actual_claims,
       count(*) FILTER (claim_status = 1) / count(*) AS actual_share
FROM (SELECT *, (SELECT max(b)::INT FROM range(10) t(b) WHERE b / 10 <= claim_probability) AS band FROM baseline_rows)
GROUP BY run_id, band
"""

DRIFT_HISTORY_COMPACTION_SQL = """
SELECT DISTINCT timestamp, written_at, prediction_drift, num_drifted_columns, share_missing_values
FROM drift_history QUALIFY written_at = max(written_at) OVER (PARTITION BY timestamp)
"""

REJECTION_CUTOFFS_SQL = """
WITH counted AS (
  SELECT run_id, claim_probability AS cutoff, count(*) AS n, count(*) FILTER (claim_status = 1) AS p
  FROM baseline_rows WHERE NOT isnan(claim_probability) GROUP BY ALL),
refusing AS (
  SELECT run_id, cutoff, sum(n) OVER down AS refused, sum(p) OVER down AS claims_avoided,
         sum(n) OVER (PARTITION BY run_id) AS policies, sum(p) OVER (PARTITION BY run_id) AS claims
  FROM counted WINDOW down AS (PARTITION BY run_id ORDER BY cutoff DESC))
SELECT run_id, cutoff, refused::BIGINT AS refused, claims_avoided::BIGINT AS claims_avoided,
       refused / policies AS refused_share, claims_avoided / refused AS precision,
       claims_avoided / nullif(claims, 0) AS recall
FROM refusing
"""


def served_claim_outcomes(scored: DataFrame, records: DataFrame) -> DataFrame:
    """Hits and misses of the served predictions per batch and model run.

    Re-delivered rows count once.  A prediction is judged once the policy's
    claim status is known; precision and recall are null without a divisor.
    """
    known = records.groupBy(C.ID_COL).agg(F.first(C.LABEL_COL).alias("_claimed"))
    pairs = scored.distinct().select(C.ID_COL, BATCH_COL, C.RUN_ID_COL, C.PREDICTION_COL).join(known, C.ID_COL, "left")
    said, claimed = F.col(C.PREDICTION_COL), F.col("_claimed")
    counted = pairs.groupBy(BATCH_COL, C.RUN_ID_COL).agg(
        F.count("*").alias("scored"),
        F.count_if(said.isNotNull() & claimed.isNotNull()).alias("judged"),
        F.count_if((said == 1) & (claimed == 1)).alias("true_positives"),
        F.count_if((said == 1) & (claimed == 0)).alias("false_positives"),
        F.count_if((said == 0) & (claimed == 1)).alias("false_negatives"),
        F.count_if((said == 0) & (claimed == 0)).alias("true_negatives"))
    hits = F.col("true_positives").cast("double")
    return counted.withColumns({
        "precision": F.try_divide(hits, F.col("true_positives") + F.col("false_positives")),
        "recall": F.try_divide(hits, F.col("true_positives") + F.col("false_negatives"))})


def flagged_policies(scored: DataFrame) -> DataFrame:
    """Policies whose newest scoring predicts a claim.

    The newest batch counts, then the latest time of scoring, then a predicted
    claim; a late row for an older batch never replaces a newer one.
    """
    newest = F.max(F.struct(BATCH_COL, "scored_at", C.PREDICTION_COL)).alias("_newest")
    return (scored.where(F.col(C.PREDICTION_COL).isNotNull()).groupBy(C.ID_COL).agg(newest)
            .where(F.col(f"_newest.{C.PREDICTION_COL}") == 1)
            .select(C.ID_COL, f"_newest.{BATCH_COL}", "_newest.scored_at"))


def claim_calibration(baseline: DataFrame) -> DataFrame:
    """Expected and actual claims per run and tenth of the predicted probability."""
    # Comparing with b / 10 itself puts 0.3 into band 3, which 10 * 0.3 rounded down might not.
    reached = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda b: b / 10 <= F.col(C.PROBABILITY_COL))
    banded = baseline.withColumn("band", F.array_max(reached))
    return banded.groupBy("run_id", "band").agg(
        F.count("*").alias("rows"), F.sum(C.PROBABILITY_COL).alias("expected_claims"),
        F.count_if(F.col(C.LABEL_COL) == 1).alias("actual_claims"),
    ).withColumn("actual_share", F.col("actual_claims") / F.col("rows"))


def rejection_cutoffs(baseline: DataFrame) -> DataFrame:
    """Policies refused and claims avoided per run if all from a probability on are refused.

    Each probability of a run is a cut-off; equal ones are refused together.  The
    counts are summed over ordered ranges, so a run needs no task of its own.
    """
    counts = (baseline.where(~F.isnan(C.PROBABILITY_COL))
              .groupBy("run_id", F.col(C.PROBABILITY_COL).alias("cutoff"))
              .agg(F.count("*").alias("n"), F.count_if(F.col(C.LABEL_COL) == 1).alias("p"))
              .withColumn("_down", -F.col("cutoff")))
    totals = counts.groupBy("run_id").agg(F.sum("n").alias("_policies"), F.sum("p").alias("_claims"))
    refused, avoided = F.col("cum_n"), F.col("cum_p")
    return running_sums(counts, ["run_id"], ["_down"], ["n", "p"]).join(totals, "run_id").select(
        "run_id", "cutoff", refused.cast("long").alias("refused"), avoided.cast("long").alias("claims_avoided"),
        (refused / F.col("_policies")).alias("refused_share"), (avoided / refused).alias("precision"),
        F.try_divide(avoided.cast("double"), F.col("_claims")).alias("recall"))


def compact_drift_history(history: DataFrame) -> DataFrame:
    """One row per timestamp: the measurement written last, taken whole."""
    measures = ["written_at", "prediction_drift", "num_drifted_columns", "share_missing_values"]
    return (history.groupBy("timestamp").agg(F.max_by(F.struct(*measures), "written_at").alias("_last"))
            .select("timestamp", "_last.*"))

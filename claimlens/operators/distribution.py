"""Comparison of batch value counts with baseline value counts, without copies.

Inputs are value counts: ``cur`` with one row per (batch keys..., value) and
``ref`` with one row per (baseline keys..., value), where the baseline keys
are a subset of the batch keys (e.g. the column name, while batches are
keyed by day and column name).  The baseline is never copied per batch:

* **Discrete statistics** (Jensen-Shannon, chi-square, z) need sums over the
  union of values.  Batch values are left-joined to the baseline; values
  found only in the baseline enter through closed forms: their Jensen-Shannon
  terms are ``p ln 2`` and their chi-square terms equal the expected counts,
  so both follow from the baseline share left unmatched (``1 - sum p``).
* **Distribution distances** (Kolmogorov-Smirnov, Wasserstein) need the
  baseline distribution function ``Fb`` and its integral ``G`` at every
  batch value, and the baseline quantile at each batch level.  Both are
  as-of lookups, done by merging baseline rows and batch points once per
  baseline key, counting baseline rows ahead of each point with the
  ranged running sums of :mod:`claimlens.operators.cumulative`, and
  joining the count (a rank) back to the ranked baseline.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.stats import chi_square_upper_p, kolmogorov_q, normal_two_sided_p
from claimlens.operators.cumulative import _null_safe_join, running_sums
from claimlens.session import materialize

_LN2 = math.log(2.0)


def _lit0():
    return F.lit(0.0)


def matched_stats(cur: DataFrame, ref: DataFrame, keys: list[str],
                  ref_keys: list[str]) -> DataFrame:
    """Discrete statistics per batch key, from counts ``cur`` and ``ref``.

    Returns ``keys``, ``n_ref``, ``n_cur``, ``distinct_values`` (over both
    sides), ``js_distance``, ``chi2_statistic``, ``chi2_p_value``, ``z`` and
    ``z_p_value`` for every batch key present in ``cur``.  Statistics are
    null when either side has no value.
    """
    ref_stats = ref.groupBy(*ref_keys).agg(
        F.sum("ref").alias("n_ref"), F.count(F.lit(1)).alias("ref_distinct"),
        F.min("value").alias("ref_min"), F.min_by("ref", "value").alias("ref_at_min"))
    cur_tot = cur.groupBy(*keys).agg(F.sum("cur").alias("n_cur"))
    c, r = cur.alias("c"), ref.alias("r")
    cond = F.lit(True)
    for k in ref_keys + ["value"]:
        cond = cond & F.col(f"c.{k}").eqNullSafe(F.col(f"r.{k}"))
    matched = c.join(r, cond, "left").select(
        *[F.col(f"c.{k}").alias(k) for k in keys], F.col("c.value").alias("value"),
        F.col("c.cur").alias("cur"), F.col("r.ref").alias("ref"))
    rows = _left_join(_null_safe_join(matched, cur_tot, keys), ref_stats, ref_keys)
    nb, nc = F.col("n_ref"), F.col("n_cur")
    hit = F.col("ref").isNotNull() & (nb > 0)
    p = F.col("ref") / nb
    q = F.col("cur") / nc
    m = (p + q) / 2.0
    js_term = F.when(hit, p * F.log(p / m) + q * F.log(q / m)).otherwise(q * F.lit(_LN2))
    expected = p * nc
    chi_term = F.when(hit, (F.col("cur") - expected) ** 2 / expected).otherwise(_lit0())
    agg = rows.groupBy(*keys).agg(
        F.first("n_cur").alias("n_cur"),
        F.sum(js_term).alias("_js"),
        F.sum(F.when(hit, F.col("ref")).otherwise(F.lit(0))).alias("_ref_hit"),
        F.sum(chi_term).alias("_chi"),
        F.count_if(~hit).alias("_cur_only"),
        F.min("value").alias("cur_min"),
        F.min_by("cur", "value").alias("cur_at_min"))
    a, s = agg.alias("a"), ref_stats.alias("s")
    cond = F.lit(True)
    for k in ref_keys:
        cond = cond & F.col(f"a.{k}").eqNullSafe(F.col(f"s.{k}"))
    out = a.join(s, cond, "left").select(
        *[F.col(f"a.{k}").alias(k) for k in keys], "a.n_cur", "a._js", "a._ref_hit", "a._chi",
        "a._cur_only", "a.cur_min", "a.cur_at_min",
        F.coalesce(F.col("s.n_ref"), F.lit(0)).alias("n_ref"),
        F.coalesce(F.col("s.ref_distinct"), F.lit(0)).alias("ref_distinct"),
        F.col("s.ref_min").alias("ref_min"), F.col("s.ref_at_min").alias("ref_at_min"))
    nb, nc = F.col("n_ref").cast("double"), F.col("n_cur").cast("double")
    ok = (F.col("n_ref") > 0) & (F.col("n_cur") > 0)
    # From whole numbers, so that it is exactly zero when every baseline value was met.
    unmatched = (F.col("n_ref") - F.col("_ref_hit")) / nb
    js = F.sqrt(F.greatest(F.col("_js") + F.lit(_LN2) * unmatched, _lit0()) / 2.0)
    distinct = F.col("ref_distinct") + F.col("_cur_only")
    chi = F.when(F.col("_cur_only") > 0, F.lit(float("inf"))).otherwise(
        F.col("_chi") + nc * unmatched)
    low = F.least(F.col("ref_min"), F.col("cur_min"))
    x1 = F.when(F.col("ref_min") == low, F.col("ref_at_min")).otherwise(F.lit(0)).cast("double")
    x2 = F.when(F.col("cur_min") == low, F.col("cur_at_min")).otherwise(F.lit(0)).cast("double")
    pooled = (x1 + x2) / (nb + nc)
    z = F.when(distinct <= 1, _lit0()).otherwise(
        (x1 / nb - x2 / nc) / F.sqrt(pooled * (1 - pooled) * (1 / nb + 1 / nc)))
    return out.select(
        *keys, F.col("n_ref").cast("long").alias("n_ref"),
        F.col("n_cur").cast("long").alias("n_cur"),
        distinct.cast("long").alias("distinct_values"),
        F.when(ok, js).alias("js_distance"),
        F.when(ok, chi).alias("chi2_statistic"),
        F.when(ok, chi_square_upper_p(chi, distinct - 1)).alias("chi2_p_value"),
        F.when(ok, z).alias("z"),
        F.when(ok, F.when(distinct <= 1, F.lit(1.0)).otherwise(normal_two_sided_p(z)))
        .alias("z_p_value"))


def _ranked_baseline(ref: DataFrame, ref_keys: list[str], num_buckets: int | None) -> DataFrame:
    """Baseline values with rank, ``Fb`` and ``G`` (integral of ``Fb`` up to the value).

    ``G(v_j) = sum over l < j of r_l (v_j - v_l) / n`` (summation by parts of
    the step function), so one running-sum pass over counts and
    count-weighted values gives both ``Fb`` and ``G``.
    """
    totals = ref.groupBy(*ref_keys).agg(F.sum("ref").alias("n_ref"))
    weighted = ref.withColumn("_one", F.lit(1)).withColumn("_rv", F.col("ref") * F.col("value"))
    cum = running_sums(weighted, ref_keys, ["value"], ["ref", "_one", "_rv"],
                       num_buckets=num_buckets)
    cum = _null_safe_join(cum, totals, ref_keys)
    below = F.col("cum_ref") - F.col("ref")
    below_rv = F.col("cum__rv") - F.col("_rv")
    return cum.select(*ref_keys, "value", "ref", F.col("cum__one").alias("rank"),
                      (F.col("cum_ref") / F.col("n_ref")).alias("fb"),
                      ((below * F.col("value") - below_rv) / F.col("n_ref")).alias("g"))


def _rank_lookup(points: DataFrame, base: DataFrame, keys: list[str], ref_keys: list[str],
                 order_col: str, point_first: bool, num_buckets: int | None,
                 rank_col: str) -> DataFrame:
    """Number of baseline rows ordered before each point, per baseline key.

    ``points`` and ``base`` both carry ``order_col``; ties put points first
    (count rows strictly below) or last (count rows at or below).
    """
    extra = [k for k in keys if k not in ref_keys]
    p_kind, b_kind = (0, 1) if point_first else (1, 0)
    merged = (base.select(*ref_keys, order_col, *[F.lit(None).cast(points.schema[k].dataType)
                                                  .alias(k) for k in extra],
                          F.lit(None).cast("double").alias("_pv"),
                          F.lit(b_kind).alias("_kind"), F.lit(1).alias("_w"))
              .unionByName(points.select(*ref_keys, order_col, *extra,
                                         F.col("value").cast("double").alias("_pv"),
                                         F.lit(p_kind).alias("_kind"), F.lit(0).alias("_w"))))
    counted = running_sums(merged, ref_keys, [order_col, "_kind", *extra, "_pv"], ["_w"],
                           num_buckets=num_buckets)
    return counted.where(F.col("_kind") == p_kind).select(
        *ref_keys, *extra, F.col("_pv").alias("value"), F.col("cum__w").alias(rank_col))


def distance_stats(cur: DataFrame, ref: DataFrame, keys: list[str], ref_keys: list[str],
                   num_buckets: int | None = None) -> DataFrame:
    """Kolmogorov-Smirnov statistic and p-value, and the Wasserstein distance.

    With batch points ``c_1 < ... < c_n`` (distribution function ``Fc``) and
    the baseline's ``Fb`` and ``G(x) = integral of Fb up to x``:

    * KS = max over points of ``|Fb(c_i) - Fc(c_i)|`` and
      ``|Fb(c_i-) - Fc(c_(i-1))|`` (``Fb`` is monotone, so the supremum
      between points is reached at their ends);
    * Wasserstein = ``G(c_1)`` + the segments ``[c_i, c_(i+1))`` where
      ``Fc = k`` + the tail beyond ``c_n``.  On a segment ``Fb - k`` changes
      sign once, at the baseline quantile ``x* = Qb(k)``, so the segment's
      integral of ``|Fb - k|`` is
      ``k(x* - a) - (G(x*) - G(a)) + (G(b) - G(x*)) - k(b - x*)``.
    """
    base = materialize(_ranked_baseline(ref, ref_keys, num_buckets))
    base_tot = base.groupBy(*ref_keys).agg(
        F.max("rank").alias("m"), F.max("value").alias("v_max"), F.max("g").alias("g_max"),
        F.sum("ref").alias("n_ref"))
    cur_tot = cur.groupBy(*keys).agg(F.sum("cur").alias("n_cur"), F.count(F.lit(1)).alias("n_pts"))
    pts = running_sums(cur.withColumn("_one", F.lit(1)), keys, ["value"], ["cur", "_one"],
                       num_buckets=num_buckets)
    pts = _null_safe_join(pts, cur_tot, keys).select(
        *keys, "value", "cur", F.col("cum__one").alias("pos"), "n_cur", "n_pts",
        (F.col("cum_cur") / F.col("n_cur")).alias("fc"),
        ((F.col("cum_cur") - F.col("cur")) / F.col("n_cur")).alias("fc_prev"))

    # Baseline row at or below each point: Fb(c), G(c) and the count at c.
    le = _rank_lookup(pts.select(*keys, "value"), base, keys, ref_keys, "value", False,
                      num_buckets, "_rank_le")
    pts = _null_safe_join(pts, le, keys + ["value"])
    b = base.select(*ref_keys, F.col("rank").alias("_rank_le"), F.col("value").alias("_vj"),
                    F.col("ref").alias("_rj"), F.col("fb").alias("_fbj"), F.col("g").alias("_gj"))
    pts = _left_join(pts, b, ref_keys + ["_rank_le"])
    pts = _left_join(pts, base_tot, ref_keys)
    fb_c = F.coalesce(F.col("_fbj"), _lit0())
    g_c = F.coalesce(F.col("_gj") + F.col("_fbj") * (F.col("value") - F.col("_vj")), _lit0())
    at_c = F.when(F.col("_vj") == F.col("value"), F.col("_rj")).otherwise(F.lit(0))
    pts = pts.select(*keys, "value", "pos", "n_pts", "n_cur", "n_ref", "v_max", "g_max", "fc",
                     "fc_prev", fb_c.alias("fb_c"),
                     (fb_c - at_c / F.col("n_ref")).alias("fb_before"), g_c.alias("g_c"))
    pts = materialize(pts)

    # Segments [c_i, c_(i+1)) with Fc = Fc(c_i), and the baseline quantile at that level.
    nxt = pts.select(*keys, (F.col("pos") - 1).alias("pos"), F.col("value").alias("b_val"),
                     F.col("g_c").alias("g_b"))
    seg = _null_safe_join(pts.where(F.col("pos") < F.col("n_pts")), nxt, keys + ["pos"])
    levels = seg.select(*keys, "value", F.col("fc").alias("level"))
    lt = _rank_lookup(levels, base.withColumnRenamed("fb", "level"), keys, ref_keys, "level",
                      True, num_buckets, "_n_lt")
    seg = _null_safe_join(seg, lt, keys + ["value"])
    star = base.select(*ref_keys, (F.col("rank") - 1).alias("_n_lt"),
                       F.col("value").alias("_vs"), F.col("g").alias("_gs"))
    seg = _left_join(seg, star, ref_keys + ["_n_lt"])
    a, bb, k = F.col("value"), F.col("b_val"), F.col("fc")
    x_star = F.when(F.col("_vs").isNull() | (F.col("_vs") > bb), bb) \
              .when(F.col("_vs") < a, a).otherwise(F.col("_vs"))
    g_star = F.when(F.col("_vs").isNull() | (F.col("_vs") > bb), F.col("g_b")) \
              .when(F.col("_vs") < a, F.col("g_c")).otherwise(F.col("_gs"))
    seg_area = (k * (x_star - a) - (g_star - F.col("g_c"))
                + (F.col("g_b") - g_star) - k * (bb - x_star))
    seg_sums = seg.groupBy(*keys).agg(F.sum(seg_area).alias("_segments"))

    ends = pts.groupBy(*keys).agg(
        F.first("n_cur").alias("n_cur"), F.first("n_ref").alias("n_ref"),
        F.max(F.greatest(F.abs(F.col("fb_c") - F.col("fc")),
                         F.abs(F.col("fb_before") - F.col("fc_prev")))).alias("ks_statistic"),
        F.sum(F.when(F.col("pos") == 1, F.col("g_c")).otherwise(_lit0())).alias("_head"),
        F.sum(F.when((F.col("pos") == F.col("n_pts")) & (F.col("value") < F.col("v_max")),
                     (F.col("v_max") - F.col("value")) - (F.col("g_max") - F.col("g_c")))
              .otherwise(_lit0())).alias("_tail"))
    out = _left_join(ends, seg_sums, keys)
    ok = (F.coalesce(F.col("n_ref"), F.lit(0)) > 0) & (F.col("n_cur") > 0)
    n, m = F.col("n_ref").cast("double"), F.col("n_cur").cast("double")
    t = F.sqrt(n * m / (n + m)) * F.col("ks_statistic")
    wasserstein = F.col("_head") + F.coalesce(F.col("_segments"), _lit0()) + F.col("_tail")
    return out.where(ok).select(*keys, "ks_statistic", kolmogorov_q(t).alias("ks_p_value"),
                                F.greatest(wasserstein, _lit0()).alias("wasserstein"))


def _left_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Left join on ``on`` with null-safe key equality, keeping left's key columns."""
    l, r = left.alias("_l"), right.alias("_r")
    cond = F.lit(True)
    for k in on:
        cond = cond & F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}"))
    right_cols = [c for c in right.columns if c not in on]
    return l.join(r, cond, "left").select(
        *[F.col(f"_l.{c}").alias(c) for c in left.columns],
        *[F.col(f"_r.{c}").alias(c) for c in right_cols])

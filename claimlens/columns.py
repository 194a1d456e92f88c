"""Column roles of the claim-risk tables.

The prepared feature table orders its columns as: the numeric features, the
yes/no flags, the categorical features, then the label.  Every job in the
package takes its column lists from here so that training, scoring and drift
monitoring agree on one layout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

ID_COL = "policy_id"
LABEL_COL = "claim_status"
PREDICTION_COL = "predicted_claim_status"
PROBABILITY_COL = "claim_probability"
RUN_ID_COL = "model_run_id"

# The 12 numeric features, in table order.
NUMERIC_COLS = [
    "subscription_length",
    "vehicle_age",
    "customer_age",
    "region_density",
    "airbags",
    "displacement",
    "cylinder",
    "turning_radius",
    "length",
    "width",
    "gross_weight",
    "ncap_rating",
]

# The 17 yes/no flag features, in table order.
FLAG_COLS = [
    "is_esc",
    "is_adjustable_steering",
    "is_tpms",
    "is_parking_sensors",
    "is_parking_camera",
    "is_front_fog_lights",
    "is_rear_window_wiper",
    "is_rear_window_washer",
    "is_rear_window_defogger",
    "is_brake_assist",
    "is_power_door_locks",
    "is_central_locking",
    "is_power_steering",
    "is_driver_seat_height_adjustable",
    "is_day_night_rear_view_mirror",
    "is_ecw",
    "is_speed_alert",
]

# The 10 categorical features, in table order.
CATEGORICAL_COLS = [
    "region_code",
    "segment",
    "model",
    "fuel_type",
    "max_torque",
    "max_power",
    "engine_type",
    "rear_brakes_type",
    "transmission_type",
    "steering_type",
]

FEATURE_COLS = NUMERIC_COLS + FLAG_COLS + CATEGORICAL_COLS
QUICK_FEATURE_COLS = NUMERIC_COLS + CATEGORICAL_COLS

# Raw flag tokens accepted by preparation, and the codes they become.
FLAG_YES = "Yes"
FLAG_NO = "No"

# Drift monitoring treats flags and the predicted class as numbers.
MONITORED_NUMERIC_COLS = NUMERIC_COLS + FLAG_COLS + [PREDICTION_COL]
MONITORED_CATEGORICAL_COLS = list(CATEGORICAL_COLS)
MONITORED_COLS = FEATURE_COLS + [PREDICTION_COL]

# Columns of scored batches and baselines that identify or judge rows and are no input of the model.
UNMONITORED_COLS = [ID_COL, LABEL_COL, PROBABILITY_COL, RUN_ID_COL, "run_id"]

# Names of the model registry.
CLASSIFIER_MODEL = "claim_risk_classifier"
QUICK_MODEL = "claim_risk_quick"


@dataclass(frozen=True)
class Monitored:
    """Columns to compare between a batch and its baseline, and those that only one side has."""

    numeric: list[str]
    categorical: list[str]
    absent: dict[str, str]  # column name: the side that lacks it


def monitored_columns(batch: T.StructType, baseline: T.StructType) -> Monitored:
    """Roles of the columns by their types: numbers and booleans are numeric, text is categorical.

    A column that is text on one side only is compared as text.  Dates, times and
    nested columns are not monitored.
    """
    def sides(schema: T.StructType) -> dict[str, bool]:
        plain = (T.NumericType, T.BooleanType, T.StringType)
        return {f.name: isinstance(f.dataType, T.StringType) for f in schema
                if isinstance(f.dataType, plain) and f.name not in UNMONITORED_COLS}

    served, known = sides(batch), sides(baseline)
    both = [c for c in served if c in known]
    text = [c for c in both if served[c] or known[c]]
    absent = {c: "baseline" for c in served if c not in known} | {c: "batch" for c in known if c not in served}
    return Monitored([c for c in both if c not in text], text, absent)


def policy_records_schema() -> T.StructType:
    """Declared schema of raw policy records, as exported (flags as text)."""
    fields = [
        T.StructField(ID_COL, T.StringType(), False),
        T.StructField("record_date", T.DateType(), False),
        T.StructField("received_at", T.TimestampType(), False),
    ]
    fields += [T.StructField(c, T.DoubleType(), True) for c in NUMERIC_COLS]
    fields += [T.StructField(c, T.StringType(), True) for c in FLAG_COLS]
    fields += [T.StructField(c, T.StringType(), True) for c in CATEGORICAL_COLS]
    fields.append(T.StructField(LABEL_COL, T.IntegerType(), True))
    return T.StructType(fields)


def prepared_feature_fields() -> list[T.StructField]:
    """Fields of the 39 prepared features (flags as smallint 0/1)."""
    fields = [T.StructField(c, T.DoubleType(), True) for c in NUMERIC_COLS]
    fields += [T.StructField(c, T.ShortType(), True) for c in FLAG_COLS]
    fields += [T.StructField(c, T.StringType(), True) for c in CATEGORICAL_COLS]
    return fields


def baseline_rows_schema() -> T.StructType:
    """Declared schema of the holdout rows that training saves for each run."""
    return T.StructType([
        T.StructField(ID_COL, T.StringType()), *prepared_feature_fields(),
        T.StructField(LABEL_COL, T.IntegerType()), T.StructField(PREDICTION_COL, T.IntegerType()),
        T.StructField(PROBABILITY_COL, T.DoubleType()), T.StructField("run_id", T.StringType())])


def scored_policies_schema() -> T.StructType:
    """Declared schema of the scored batches written by the scoring job."""
    fields = [
        T.StructField(ID_COL, T.StringType(), False),
        T.StructField("batch_date", T.DateType(), False),
        T.StructField("scored_at", T.TimestampType(), False),
        T.StructField(RUN_ID_COL, T.StringType(), False),
    ]
    fields += prepared_feature_fields()
    fields.append(T.StructField(PREDICTION_COL, T.IntegerType(), True))
    return T.StructType(fields)

"""CSV exports and the date helpers."""

from __future__ import annotations

import csv
import datetime as dt

from pyspark.sql import functions as F

from claimlens import columns as C
from claimlens.functions.dates import batch_timestamp, scoring_date_label
from claimlens.plans import ingest
from claimlens.sources.csv import read_policy_csv


# Made-up export lines: text that CSV has to quote, missing values, and fields of the wrong type.
HEADER = ",".join(C.policy_records_schema().fieldNames())
FLAGS = ",".join(["Yes"] * 17)


def _line(policy, first_numbers, region, claim="1", date="2025-01-01"):
    return (f"{policy},{date},2025-01-02 00:00:00,{first_numbers}," + ",".join(["1.5"] * 10)
            + f",{FLAGS},{region}," + ",".join(["x"] * 9) + f",{claim}\n")


def test_policy_csv(spark, tmp_path):
    text = ' a "b", c\r\nd\u00e9 '
    quoted = '"' + text.replace('"', '""') + '"'
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.csv").write_text(
        HEADER + "\n" + _line("P1", "NA,n/a", quoted) + _line("P2", ",-1.#IND", '" NA"') + _line("P3", "1,2", "<NA>"),
        encoding="utf-8", newline="")
    (tmp_path / "in" / "two.csv").write_text(
        HEADER + "\n" + _line("P4", "many,2", "R1") + _line("P5", "1,2", "R1", date="soon") + _line("P6", "1,2", "R1", claim=""))
    rows = {r.policy_id: r for r in read_policy_csv(spark, str(tmp_path / "in")).collect()}
    assert rows["P1"].region_code == text and rows["P2"].region_code == " NA" and rows["P3"].region_code is None
    assert rows["P1"].subscription_length is rows["P1"].vehicle_age is rows["P2"].vehicle_age is None
    assert [rows[f"P{i}"].unreadable for i in range(1, 7)] == [[], [], [], ["subscription_length"], ["record_date"], []]
    assert rows["P6"].claim_status is None and rows["P3"].vehicle_age == 2.0

    out = str(tmp_path / "bad")
    prepared = ingest.prepare_csv_export(spark, str(tmp_path / "in"), out)
    assert {r.policy_id for r in prepared.collect()} == {"P1", "P2", "P3", "P6"}
    assert {r.policy_id for r in spark.read.parquet(out).collect()} == {"P4", "P5"}


def test_types_of_untyped_export(spark, tmp_path):
    # Made-up columns: name, fields, the type that they must get.
    columns = [
        ("whole", ["1", " -7 ", "+9223372036854775807", "NA"], "bigint"), ("big", ["1", "9223372036854775808", "", "2"], "double"),
        ("real", ["1e3", ".5", "-Infinity", "7."], "double"), ("suffix", ["1", "2.5d", "3", "4"], "string"),
        ("text", ["1", "2", " NA", "4"], "string"), ("none", ["", "NA", "nan", "null"], "double"),
        ("day", ["2025-01-01"] * 4, "string"), ("a.b `c`", ["x, \"y\"\nz", "", "\u00e9 ", "n/a"], "string"), ("whole", ["1"] * 4, "bigint")]
    path = tmp_path / "in"
    path.mkdir()
    for name, rows in (("one", slice(0, 1)), ("two", slice(1, 4))):
        with open(path / f"{name}.csv", "w", newline="", encoding="utf-8") as out:
            writer = csv.writer(out)
            writer.writerow([c[0] for c in columns])
            writer.writerows(zip(*[c[1][rows] for c in columns]))
    out = str(tmp_path / "table")
    found = sorted(ingest.load_untyped_export(spark, str(path), out).collect(), key=lambda r: r.position)
    assert [r.data_type for r in found] == [c[2] for c in columns]
    assert [r.position for r in found] == list(range(1, 10)) and found[7].column_name == "a.b `c`"
    assert [(r.filled, r.missing) for r in found[:6]] == [(3, 1), (3, 1), (4, 0), (4, 0), (4, 0), (0, 4)]
    table = spark.read.parquet(out)
    assert {r["big"] for r in table.collect()} == {1.0, 2.0**63, None, 2.0}
    assert {r["a.b `c`"] for r in table.collect()} == {'x, "y"\nz', "\u00e9 ", None}


def test_scoring_date_label_and_batch_timestamp(spark):
    row = spark.range(1).select(
        scoring_date_label(F.lit(dt.date(2025, 3, 1))).alias("label"),
        batch_timestamp(F.lit(dt.date(2025, 7, 1)), F.lit(3)).alias("ts")).first()
    assert row["label"] == "2025_02_28"
    assert row["ts"] == dt.datetime(2025, 7, 4)

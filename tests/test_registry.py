"""Promotion replay over a made-up run log."""

from __future__ import annotations

import datetime as dt

from claimlens.operators import registry

SCHEMA = ("run_id string, experiment_name string, model_name string, created_at timestamp, "
          "status string, model_path string, tags map<string,string>, "
          "params map<string,string>, metrics map<string,double>")


def _runs(spark, rows):
    base = dt.datetime(2024, 1, 1)
    out = []
    for i, (run, name, status, path, aucpr) in enumerate(rows):
        metrics = None if aucpr == "none" else ({} if aucpr is None else {"test_aucpr": aucpr})
        out.append((run, "exp", name, base + dt.timedelta(days=i), status, path, {"model": "gbt"},
                    {"n_estimators": "100", "max_depth": "x"}, metrics))
    return spark.createDataFrame(out, SCHEMA)


def test_promotion_example(spark):
    runs = _runs(spark, [(f"r{i}", "m", "FINISHED", f"p{i}", v)
                         for i, v in enumerate([0.10, 0.09, 0.10, 0.12, 0.11], start=1)])
    rows = {r["run_id"]: r for r in registry.champion_challenger(runs).collect()}
    assert [rows[f"r{i}"]["promoted"] for i in range(1, 6)] == [True, False, False, True, False]
    assert [rows[f"r{i}"]["stage"] for i in range(1, 6)] == ["Archived"] * 3 + ["Production", "Archived"]
    prod = registry.production_model(runs).collect()
    assert [(r["run_id"], r["version"], r["model_path"]) for r in prod] == [("r4", 4, "p4")]


def test_nan_null_failed_and_duplicates(spark):
    runs = _runs(spark, [
        ("a", "m", "FINISHED", "pa", None),             # empty metrics: metric absent
        ("b", "m", "FAILED", None, "none"),
        ("c", "m", "FINISHED", "pc", float("nan")),     # NaN never wins
        ("d", "m", "FINISHED", "pd", 0.2),
        ("d", "m", "FINISHED", "pd", 0.2),              # logged twice
        ("e", "m", "FINISHED", None, 0.9),              # no stored model: not registered
    ])
    rows = {r["run_id"]: r for r in registry.champion_challenger(runs).collect()}
    assert sorted(rows) == ["a", "c", "d"]
    assert [rows[k]["version"] for k in "acd"] == [1, 2, 3]
    assert rows["a"]["promoted"] and not rows["c"]["promoted"] and rows["d"]["promoted"]
    assert rows["d"]["stage"] == "Production"
    wide = {r["run_id"]: r for r in registry.run_params_wide(runs).collect()}
    assert wide["b"]["n_estimators"] == 100 and wide["b"]["max_depth"] is None
    long = registry.run_metrics_long(runs).collect()
    assert sorted((r["run_id"], r["value"]) for r in long if r["run_id"] in "cd") == [("c", None), ("d", 0.2)]


def test_no_registered_run_fails_clearly(spark):
    runs = _runs(spark, [("x", "m", "FAILED", None, "none")])
    try:
        registry.production_run_id(runs, "m")
    except LookupError as exc:
        assert "no production version" in str(exc)
    else:
        raise AssertionError("expected a LookupError")

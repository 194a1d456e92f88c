"""Whitening against a direct eigendecomposition of the whole table."""

from __future__ import annotations

import numpy as np
import pytest

from claimlens.llm import whitening
from claimlens.llm.spectra import Spectrum, secular_roots

SCHEMA = "vec_id long, embedding array<double>, v string"


def test_secular_roots():
    rng = np.random.default_rng(4)
    for size in (1, 2, 5, 40):
        poles, weights = np.sort(rng.normal(size=size)) * 1000, rng.random(size) ** 6 * 50 + 1e-9
        origin, at = secular_roots(poles, weights)
        want = np.linalg.eigvalsh(np.diag(poles) + np.outer(np.sqrt(weights), np.sqrt(weights)))
        assert poles[origin] + at == pytest.approx(want, abs=1e-10)


@pytest.mark.parametrize("size, count", [(1, 4), (3, 2), (6, 200), (30, 90)])
def test_spectrum_of_vectors_one_by_one_and_merged(size, count):
    rng = np.random.default_rng(size)
    rows = (rng.normal(size=(count, size)) @ rng.normal(size=(size, size)) * 30).astype(np.int64) + 1_000_000
    rows[:, -1] = 5  # a direction without variance
    rows[count // 2:count // 2 + 20] = rows[0]
    centred = rows - rows.mean(0)
    parts = []
    for own in (rows, rows[:count // 3], rows[count // 3:]):
        parts.append(Spectrum.empty(size))
        for row in own:
            parts[-1].add(row)
    parts[1].merge(parts[2])
    for found in parts[:2]:
        assert found.count == count and (found.sums == rows.sum(0)).all()
        assert found.vectors.T @ found.vectors == pytest.approx(np.eye(size), abs=1e-11)
        scatter = found.vectors * found.values @ found.vectors.T
        assert scatter == pytest.approx(centred.T @ centred, abs=1e-9 * max(1, np.abs(centred).max() ** 2 * count))


def whitened(spark, rows):
    vectors = whitening.scaled_vectors(spark.createDataFrame(rows, SCHEMA))
    fitted = whitening.fit_whitening(vectors)
    return fitted and whitening.whiten(vectors, fitted, 0.0).toPandas(), vectors, fitted


def test_whitening_of_odd_rows(spark):
    rng = np.random.default_rng(9)
    values = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5))
    values[200:] = values[0]  # a third of the rows are copies
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(values)]
    odd = [(900, None, ""), (901, [1.0, None, 0.0, 0.0, 0.0], ""), (902, [float("nan")] * 5, ""), (903, [float("-inf")] * 5, ""),
           (904, [1.0] * 7, ""), (905, [], ""), (906, [1e300] * 5, "")]
    got, vectors, fitted = whitened(spark, rows + odd)
    x = np.floor(64 * values).astype(np.int64) + 1_000_000
    off = len(x) * x - x.sum(0)
    found, directions = np.linalg.eigh((off / len(x)).T @ (off / len(x)) / len(x))
    want = off / len(x) @ directions[:, ::-1] / np.sqrt(found[::-1])
    table = got.pivot(index="vec_id", columns="component", values="whitened")
    assert list(table.index) == list(range(300))
    assert np.abs(table.to_numpy()) == pytest.approx(np.abs(want), abs=1e-8)
    assert np.sort(got.explained.unique())[::-1] == pytest.approx(found[::-1] / found.sum())
    assert dict(zip(got.vec_id, got.deviation)) == dict(enumerate((off ** 2).sum(1).tolist()))
    covariance = whitening.covariance_within(vectors, fitted.centre, fitted.directions)
    assert covariance == pytest.approx(np.eye(5), abs=1e-10)


def test_large_numbers_and_tables_without_variance(spark):
    got, _, _ = whitened(spark, [(i, [1e7 * i, 1e6 * (i % 2)], "") for i in range(40)])
    assert got.whitened.notna().all() and len(got) == 80
    assert got.deviation.isna().all()  # too large for 64 bits
    assert len(whitened(spark, [(None, [1.0, 2.0], ""), (1, [1.0, 2.0], "")])[0]) == 0
    assert whitened(spark, [(1, None, "")])[0] is None

"""Whitening of vectors: uncorrelated components of variance one, those of most variance first.

Components are scaled to whole numbers first, so that sums over any number of rows
are exact and in no order.  Each task keeps the spectrum of the vectors that it has
seen and takes in the next one by a rank-one update (``spectra``).  The spectra of all
tasks are combined by further rank-one updates, in two steps of grouping.  What they
give is a basis of all directions.  The covariance in that basis, summed by all tasks,
is nearly diagonal, and its small eigenproblem gives the components to double
precision (Rayleigh-Ritz).

Only matrices of the vectors' dimension reach Spark's driver, whatever the number of rows.

Defined cases: vectors that are null or hold null or non-finite numbers are left out, and
so are those with a number beyond ``LARGEST``, whose sums could leave 64 bits.  All vectors
of a fit have one length; where lengths differ, the most frequent one counts and the
others are left out.  Repeated rows count each time, and rows may lack an id.  Directions
in which the vectors do not vary are no components.  Without vectors there are no rows.
``deviation`` is null where it does not fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.spectra import Spectrum
from claimlens.llm.vectors import matrix
from claimlens.sources.tables import read_table

#: A component c becomes floor(STEPS * c) + SHIFT.
STEPS, SHIFT = 64, 1_000_000
LARGEST = 2.0**30
COMPONENTS = 32
#: Groups in which the results of the tasks are combined before all of them meet.
GROUPS = 64
_WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
             "identity_error double")


def scaled_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, v) with whole numbers, for all usable vectors of the most frequent length."""
    v = F.col("embedding").cast("array<double>")
    # False as well for NaN and infinities, which count as large.
    usable = F.forall(v, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v")).where("size(v) > 0").where(usable)
    lengths = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("v") == (lengths.length if lengths else 0)).select(
        "vec_id", F.transform("v", lambda c: F.floor(c * STEPS) + SHIFT).alias("v"))


def _combine(parts: DataFrame, fold: Callable[[list[dict]], dict]) -> dict | None:
    """Fold the rows that tasks have returned, in groups first and then all of them."""
    schema = parts.schema

    def folded(rows: pa.Table) -> pa.Table:
        done = fold(rows.to_pylist())
        return pa.table({name: [done[name]] for name in rows.column_names}, rows.schema)

    some = parts.groupBy(F.pmod("part", F.lit(GROUPS))).applyInArrow(folded, schema)
    everything = some.groupBy().applyInArrow(folded, schema).first()
    return everything.asDict() if everything else None


def _spectrum(row: dict) -> Spectrum:
    size = len(row["sums"])
    return Spectrum(row["count"], np.array(row["sums"], np.int64), np.array(row["values"]),
                    np.array(row["vectors"]).reshape(size, size))


def _row(part: int, found: Spectrum) -> dict:
    return {"part": part, "count": found.count, "sums": found.sums.tolist(), "values": found.values.tolist(),
            "vectors": found.vectors.ravel().tolist()}


def incremental_spectrum(vectors: DataFrame) -> Spectrum | None:
    """The spectrum of all rows of ``vectors`` (v)."""
    def seen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            if batch.num_rows:
                # Equal vectors are taken in at once.
                distinct, times = np.unique(matrix(pa.table(batch)), axis=0, return_counts=True)
                found = found or Spectrum.empty(distinct.shape[1])
                for vector, count in zip(distinct, times.tolist()):
                    found.add(vector, count)
        if found:
            yield pa.RecordBatch.from_pylist([_row(TaskContext.get().partitionId(), found)])

    def merged(rows: list[dict]) -> dict:
        # In order of the tasks, so that a repeated task gives the same again.
        rows.sort(key=lambda r: r["part"])
        found = _spectrum(rows[0])
        for row in rows[1:]:
            found.merge(_spectrum(row))
        return _row(rows[0]["part"], found)

    parts = vectors.select("v").mapInArrow(
        seen, "part long, count long, sums array<long>, values array<double>, vectors array<double>")
    found = _combine(parts, merged)
    return _spectrum(found) if found else None


@dataclass(frozen=True)
class Centre:
    """The mean of ``count`` vectors as exact ``sums``."""

    count: int
    sums: np.ndarray

    def numerators(self, vectors: np.ndarray) -> np.ndarray:
        """``count * vectors - sums``, exactly: as Python numbers where 64 bits could not hold them."""
        if self.count * int(np.abs(vectors).max(initial=0)) >= 2**62:
            return self.count * vectors.astype(object) - self.sums.astype(object)
        return self.count * vectors - self.sums

    def offsets(self, vectors: np.ndarray) -> np.ndarray:
        return self.numerators(vectors).astype(float) / self.count


def covariance_within(vectors: DataFrame, centre: Centre, basis: np.ndarray) -> np.ndarray:
    """The covariance of the vectors' coordinates in ``basis``, whose columns are directions."""
    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((basis.shape[1],) * 2)
        for batch in batches:
            if batch.num_rows:
                at = centre.offsets(matrix(pa.table(batch))) @ basis
                total += at.T @ at
        yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "total": total.ravel().tolist()}])

    def added(rows: list[dict]) -> dict:
        rows.sort(key=lambda r: r["part"])
        return {"part": rows[0]["part"], "total": np.sum([r["total"] for r in rows], axis=0).tolist()}

    found = _combine(vectors.select("v").mapInArrow(summed, "part long, total array<double>"), added)
    return np.array(found["total"]).reshape((basis.shape[1],) * 2) / centre.count


@dataclass(frozen=True)
class Whitening:
    """Directions scaled to variance one (in columns), and the share of all variance that each explains."""

    centre: Centre
    directions: np.ndarray
    explained: np.ndarray


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the components of all rows of ``vectors`` (v); None if there are none."""
    found = incremental_spectrum(vectors)
    if found is None:
        return None
    centre = Centre(found.count, found.sums)
    basis, _ = np.linalg.qr(found.vectors)
    values, turned = np.linalg.eigh(covariance_within(vectors, centre, basis))
    values, directions = values[::-1], (basis @ turned)[:, ::-1]
    varied = min(components, int((values > len(values) * np.finfo(float).eps * max(values[0], 0)).sum()))
    directions = directions[:, :varied]
    # The sign is free; the largest entry of each direction is made positive.
    directions = directions * np.sign(directions[np.abs(directions).argmax(0), np.arange(varied)])
    return Whitening(centre, directions / np.sqrt(values[:varied]), values[:varied] / values.sum())


def whiten(vectors: DataFrame, fitted: Whitening, identity_error: float) -> DataFrame:
    """A row for each of ``vectors`` (vec_id, v) and component."""
    count, kept = fitted.centre.count, len(fitted.explained)

    def whitened(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            numerators = fitted.centre.numerators(matrix(pa.table(batch)))
            at = numerators.astype(float) / count @ fitted.directions
            large = (numerators.astype(float)**2).sum(1).max() >= 2**62
            squares = ((numerators.astype(object) if large else numerators)**2).sum(1).tolist()
            deviation = pa.array([s if s < 2**63 else None for s in squares], pa.int64())
            rows = pa.array(np.repeat(np.arange(batch.num_rows), kept))
            yield pa.record_batch(
                [batch.column("vec_id").take(rows), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), batch.num_rows)),
                 pa.array(np.full(at.size, count)), deviation.take(rows), pa.array(at.ravel()),
                 pa.array(np.tile(fitted.explained, batch.num_rows)), pa.array(np.full(at.size, identity_error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select("vec_id", "v").mapInArrow(whitened, _WHITENED)


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of all embeddings.

    ``identity_error`` tells how far the covariance of the whitened vectors is from the identity.
    """
    vectors = scaled_vectors(read_table(spark, folder, "embeddings"))
    fitted = fit_whitening(vectors)
    if fitted is None or not len(fitted.explained):
        return spark.createDataFrame([], _WHITENED)
    covariance = covariance_within(vectors, fitted.centre, fitted.directions)
    return whiten(vectors, fitted, float(np.abs(covariance - np.eye(len(covariance))).max()))

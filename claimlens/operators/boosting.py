"""Boosted trees for the claim model, grown by all tasks of one Spark stage together.

Feature values are first cut into a few codes each (:func:`find_cuts`,
:func:`coded`).  Every task of a barrier stage then holds the codes of its own rows
and sums gradients per node and code; the tasks exchange these sums, so all of
them choose the same splits and no row leaves its task.  A fit is thus one Spark
job, not several for every level of every tree, and it can go on from trees that
were grown before.

Each tree is a Newton step of the logistic loss.  Gradients are summed as whole
numbers and rows are drawn by a hash of their key, so the trees depend on the
rows only, not on their order or on the number of tasks.

:func:`as_model` gives the trees as MLlib's model, which is saved, loaded and
applied like any other.
"""

from __future__ import annotations

import base64
import json
import pickle
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext, TaskContext
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.session import scratch_path

# Weight that pulls the value of small leaves towards zero.
SHRINK = 1.0
# Gradients count in millionths or so; sums stay exact up to billions of rows.
UNIT = 2.0 ** 20
# Features are counted together while their codes have no more combinations than this.
COMBINATIONS = 1024
# Rows counted at a time, few enough for the processor's cache.
BLOCK = 1 << 16


@dataclass(frozen=True)
class Cuts:
    """Codes of the features that have more than one value.

    ``features`` are their places in the vector, ``sizes`` the numbers of their codes
    and ``points`` the greatest value of each code but the last (None for categories).
    """

    width: int
    features: tuple[int, ...]
    sizes: tuple[int, ...]
    points: tuple[np.ndarray | None, ...]

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(np.uint8 if max(self.sizes) <= 256 else np.uint32)


class Tree(NamedTuple):
    """A tree of full depth, level by level; ``feature`` is -1 where a node is not split.

    ``left[i]`` tells for each code whether it goes left.  Rows of a node without a
    split go left down to the last level, which ``value`` describes.
    """

    feature: np.ndarray
    left: np.ndarray
    value: np.ndarray


def find_cuts(vectors: DataFrame, features: str, bins: int) -> Cuts:
    """Cut every number into at most ``bins`` codes of similar row counts; categories keep theirs."""
    attributes = vectors.schema[features].metadata.get("ml_attr", {}).get("attrs", {})
    categories = {a["idx"]: len(a["vals"]) for a in attributes.get("nominal", [])}
    values = vectors.select(vector_to_array(features).alias("_v"))
    width = len(values.first()["_v"])
    numbers = [i for i in range(width) if i not in categories]
    # Quantiles take long to find, and features that are 0 or 1 do without.
    found = values.agg(*[F.bool_and(F.col("_v")[i].isin(0.0, 1.0)).alias(f"_{i}") for i in numbers],
                       *[f(F.col("_v")[i]).alias(f"_{i}_{f.__name__}") for i in numbers for f in (F.min, F.max)]).first()
    points = {i: np.unique([found[f"_{i}_min"], found[f"_{i}_max"]])[:-1] for i in numbers if found[f"_{i}"]}
    others = [i for i in numbers if i not in points]
    shares = [k / (bins - 1) for k in range(bins)]
    found = values.agg(F.lit(0), *[F.percentile_approx(F.col("_v")[i], shares).alias(f"_{i}") for i in others]).first()
    points |= {i: np.unique(found[f"_{i}"])[:-1] for i in others}
    sizes = {i: categories[i] if i in categories else len(points[i]) + 1 for i in range(width)}
    used = [i for i in range(width) if sizes[i] > 1] or [0]
    return Cuts(width, tuple(used), tuple(max(1, sizes[i]) for i in used), tuple(points.get(i) for i in used))


def coded(vectors: DataFrame, features: str, label: str, key: str, cuts: Cuts, keep: Sequence[str] = ()) -> DataFrame:
    """``_key``, ``_label`` and ``_codes`` of every row, and the columns ``keep``."""
    rows = vectors.select(F.xxhash64(key).alias("_key"), F.col(label).cast("double").alias("_label"), *keep,
                          vector_to_array(features).alias("_codes"))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("_codes").flatten().to_numpy(zero_copy_only=False).reshape(-1, cuts.width)
            codes = np.empty((len(values), len(cuts.features)), cuts.dtype)
            for j, (i, points) in enumerate(zip(cuts.features, cuts.points, strict=True)):
                codes[:, j] = values[:, i] if points is None else np.searchsorted(points, values[:, i])
            fixed = pa.binary(codes.shape[1] * cuts.dtype.itemsize)
            column = pa.Array.from_buffers(fixed, len(codes), [None, pa.py_buffer(codes)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], column], names=batch.schema.names)

    kept = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep]
    return rows.mapInArrow(code, ", ".join(["_key long", "_label double", *kept, "_codes binary"]))


def _codes(column: pa.Array, cuts: Cuts) -> np.ndarray:
    joined = np.frombuffer(b"".join(column.to_pylist()), cuts.dtype)
    return joined.reshape(-1, len(cuts.features))


def _step(codes: np.ndarray, node: np.ndarray, feature: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The place of each row on the next level, given the splits of this one."""
    at = np.arange(len(codes)) * codes.shape[1] + np.maximum(feature, 0)[node]
    return 2 * node + ~left.ravel()[node * left.shape[1] + codes.ravel()[at]]


def _values(tree: Tree, codes: np.ndarray) -> np.ndarray:
    """What the tree adds to the log odds of each row."""
    node, first = np.zeros(len(codes), np.int64), 0
    while first < len(tree.feature):
        here = slice(first, 2 * first + 1)
        node = _step(codes, node, tree.feature[here], tree.left[here])
        first = 2 * first + 1
    return tree.value[node]


class _Sums:
    """Gradient sums per node and code over the rows of one task."""

    def __init__(self, codes: np.ndarray, sizes: Sequence[int]):
        self.groups: list[list[int]] = []
        for f in sorted(range(len(sizes)), key=lambda f: sizes[f]):
            if not self.groups or np.prod([sizes[g] for g in self.groups[-1]]) * sizes[f] > COMBINATIONS:
                self.groups.append([])
            self.groups[-1].append(f)
        self.shapes = [[sizes[f] for f in group] for group in self.groups]
        self.combined = [np.ravel_multi_index([codes[:, f] for f in group], shape).astype(
            np.min_scalar_type(int(np.prod(shape)))) for group, shape in zip(self.groups, self.shapes, strict=True)]
        self.starts = np.concatenate([[0], np.cumsum(sizes)])

    def of(self, node: np.ndarray, built: np.ndarray, width: int, drawn: np.ndarray,
           slopes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Sums of both ``slopes`` for the nodes ``built``, as nodes x 2 x codes of all features."""
        place = np.full(width, -1)
        place[built] = np.arange(len(built))
        counted = [np.zeros((2, len(built) * int(np.prod(shape)))) for shape in self.shapes]
        for start in range(0, len(node), BLOCK):
            own = place[node[start:start + BLOCK]]
            rows = np.flatnonzero((own >= 0) & drawn[start:start + BLOCK])
            own, weights = own[rows], [s[start:start + BLOCK][rows] for s in slopes]
            for combined, shape, sums in zip(self.combined, self.shapes, counted, strict=True):
                at = own * int(np.prod(shape)) + combined[start:start + BLOCK][rows]
                for total, weight in zip(sums, weights, strict=True):
                    total += np.bincount(at, weight, len(total))
        out = np.zeros((len(built), 2, self.starts[-1]))
        for group, shape, sums in zip(self.groups, self.shapes, counted, strict=True):
            cube = sums.reshape(2, len(built), *shape)
            for k, f in enumerate(group):
                others = tuple(2 + i for i in range(len(shape)) if i != k)
                out[:, :, self.starts[f]:self.starts[f + 1]] = cube.sum(axis=others).swapaxes(0, 1)
        return out


def _splits(sums: np.ndarray, whole: np.ndarray, cuts: Cuts, allowed: np.ndarray, least: float):
    """Feature and left codes of the best split of each node, and the sums of its two sides."""
    sizes = np.array(cuts.sizes)
    starts, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
    order = np.tile(np.arange(len(owner)), (len(sums), 1))
    category = np.flatnonzero(np.array([p is None for p in cuts.points])[owner])
    if len(category):
        # Categories are tried in the order of the step that each would take alone.
        alone = sums[:, 0, category] / (sums[:, 1, category] + SHRINK * UNIT)
        ranked = np.argsort(4 * owner[category] + alone / (1 + np.abs(alone)), axis=1, kind="stable")
        order[:, category] = category[ranked]
    run = np.cumsum(np.take_along_axis(sums, order[:, None, :], 2), axis=2)
    before = np.concatenate([np.zeros((*run.shape[:2], 1)), run], axis=2)[:, :, starts][:, :, owner]
    one = run - before
    other = whole[:, :, None] - one

    def gain(side):
        return side[:, 0] ** 2 / (side[:, 1] + SHRINK * UNIT)

    better = gain(one) + gain(other) - gain(whole)[:, None]
    least = max(least * UNIT, 1.0)
    better[(one[:, 1] < least) | (other[:, 1] < least) | ~allowed[owner]] = 0
    best = np.argmax(better, axis=1)
    nodes = np.arange(len(sums))
    feature = np.where(better[nodes, best] > 1e-6 * UNIT, owner[best], -1)
    left = np.ones((len(sums), sizes.max()), bool)
    sides = np.stack([whole, np.zeros_like(whole)], axis=1)
    for n in np.flatnonzero(feature >= 0):
        start = starts[feature[n]]
        left[n] = False
        left[n, order[n, start:best[n] + 1] - start] = True
        sides[n] = one[n, :, best[n]], other[n, :, best[n]]
    return feature, left, sides.reshape(-1, 2)


def _drawn(key: np.ndarray, seed: int, number: int, share: float) -> np.ndarray:
    """A seeded ``share`` of the rows, another one for each tree."""
    mask = np.random.default_rng([seed, number, 1]).integers(2 ** 63, dtype=np.uint64)
    mixed = (key ^ mask) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(40)).astype(np.float64) < share * 2 ** 24


def grow(rows: DataFrame, cuts: Cuts, params, rounds: int, seed: int, tasks: int,
         trees: Sequence[Tree] = ()) -> list[Tree]:
    """``trees`` and more of them, ``rounds`` in all, fitted on :func:`coded` rows by ``tasks`` tasks.

    Several tasks run at the same time, so the cluster must have that many cores; Spark
    does not allow this with dynamic allocation of executors.
    """
    return _grow(rows.withColumn("_is_eval", F.lit(False)), cuts, params, rounds, seed, tasks, trees)[0]


def grow_judged(rows: DataFrame, cuts: Cuts, params, rounds: int, seed: int,
                patience: int) -> tuple[list[Tree], list[float]]:
    """Trees grown by one task until ``patience`` of them bring no gain, ``rounds`` at most.

    Rows marked by ``_is_eval`` are not fitted; the average precision over them after
    each tree comes second.
    """
    return _grow(rows, cuts, params, rounds, seed, 1, (), patience)


def _average_precision(label: np.ndarray, odds: np.ndarray) -> float:
    """As :func:`claimlens.operators.evaluation.average_precision`, and 0 without claims."""
    if not label.any():
        return 0.0
    order = np.argsort(-odds)
    last = np.flatnonzero(np.append(np.diff(odds[order]) != 0, True))
    claims = np.cumsum(label[order])[last]
    return float(np.sum(np.diff(claims, prepend=0) * claims / (last + 1)) / claims[-1])


def _grow(rows: DataFrame, cuts: Cuts, params, rounds: int, seed: int, tasks: int, trees: Sequence[Tree],
          patience: int | None = None) -> tuple[list[Tree], list[float]]:
    known = list(trees)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def over_all_tasks(own: np.ndarray) -> np.ndarray:
            if tasks == 1:
                return own
            said = BarrierTaskContext.get().allGather(base64.b64encode(own.tobytes()).decode())
            return sum(np.frombuffer(base64.b64decode(s)) for s in said).reshape(own.shape)

        parts = [(b.column("_key").to_numpy(), b.column("_label").to_numpy(), _codes(b.column("_codes"), cuts),
                  b.column("_is_eval").to_numpy(zero_copy_only=False)) for b in batches]
        parts.append((np.empty(0, np.int64), np.empty(0), np.empty((0, len(cuts.features)), cuts.dtype), np.empty(0, bool)))
        key, label, codes, held = (np.concatenate(p) for p in zip(*parts, strict=True))
        del parts
        judged, judged_codes, judged_odds, found = label[held], codes[held], np.zeros(held.sum()), []
        if held.any():
            key, label, codes = key[~held], label[~held], codes[~held]
        key, counts = key.view(np.uint64), _Sums(codes, cuts.sizes)
        odds, grown = np.zeros(len(label)), list(known)
        for tree in grown:
            odds += _values(tree, codes)
        start = 0.0
        if not grown:
            claims, policies = over_all_tasks(np.array([label.sum(), len(label)], float))
            start = float(np.log((claims + 0.5) / (policies - claims + 0.5)))
            odds += start
        for number in range(len(grown), rounds):
            chance = 1 / (1 + np.exp(-odds))
            slopes = np.rint((chance - label) * UNIT), np.rint(chance * (1 - chance) * UNIT)
            drawn = _drawn(key, seed, number, params.subsample)
            rng = np.random.default_rng([seed, number])
            allowed = np.zeros(len(cuts.features), bool)
            allowed[rng.permutation(len(allowed))[:max(1, round(params.colsample_bytree * len(allowed)))]] = True
            node, levels, sums = np.zeros(len(label), np.int64), [], None
            for level in range(params.max_depth):
                width = 2 ** level
                if level == 0:
                    sums = over_all_tasks(counts.of(node, np.array([0]), 1, drawn, slopes))
                    whole = sums[:, :, :cuts.sizes[0]].sum(axis=2)
                else:
                    # The lighter child is counted; the other one is what remains of the parent.
                    split = np.flatnonzero(levels[-1][0] >= 0)
                    built = 2 * split + (whole[2 * split, 1] > whole[2 * split + 1, 1])
                    parents, sums = sums, np.zeros((width, 2, sums.shape[2]))
                    if len(built):
                        sums[built] = over_all_tasks(counts.of(node, built, width, drawn, slopes))
                        sums[built ^ 1] = parents[split] - sums[built]
                feature, left, whole = _splits(sums, whole, cuts, allowed, params.min_child_weight)
                levels.append((feature, left))
                node = _step(codes, node, feature, left)
            value = start - params.learning_rate * whole[:, 0] / (whole[:, 1] + SHRINK * UNIT)
            odds += value[node] - start
            grown.append(Tree(np.concatenate([f for f, _ in levels]), np.concatenate([m for _, m in levels]), value))
            start = 0.0
            if patience is not None:
                judged_odds += _values(grown[-1], judged_codes)
                found.append(_average_precision(judged, judged_odds))
                if len(found) - 1 - np.argmax(found) >= patience:
                    break
        if TaskContext.get().partitionId() == 0:
            yield pa.RecordBatch.from_pydict({"trees": pa.array([pickle.dumps((grown, found))], pa.binary())})

    dealt = rows.select("_key", "_label", "_codes", "_is_eval").repartition(tasks, "_key")
    return pickle.loads(dealt.mapInArrow(fit, "trees binary", barrier=tasks > 1).collect()[0]["trees"])


def scores(rows: DataFrame, cuts: Cuts, trees: Sequence[Tree], judged: int) -> DataFrame:
    """``round``, ``_label`` and ``_score`` (log odds) of every row after each round beyond ``judged``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, label = _codes(batch.column("_codes"), cuts), batch.column("_label").to_numpy().astype(np.int32)
            odds = np.zeros(len(label))
            for number, tree in enumerate(trees, start=1):
                odds = odds + _values(tree, codes)
                if number > judged:
                    yield pa.RecordBatch.from_pydict(
                        {"round": np.full(len(label), number, np.int32), "_label": label, "_score": odds})

    return rows.select("_label", "_codes").mapInArrow(score, "round int, _label int, _score double")


def _nodes(number: int, tree: Tree, cuts: Cuts) -> list[tuple]:
    """The tree's nodes as MLlib saves them, numbered from the root with left sides first."""
    out: list[tuple] = []
    inner = len(tree.feature)

    def add(at: int) -> int:
        mine = len(out)
        out.append(())
        if at >= inner or tree.feature[at] < 0:
            while at < inner:
                at = 2 * at + 1
            # MLlib doubles the sum of all trees to get the log odds.
            out[mine] = (mine, float(tree.value[at - inner]) / 2, 0.0, [0.0, 0.0, 0.0], 0, -1.0, -1, -1, (-1, [], -1))
            return mine
        f = int(tree.feature[at])
        codes = np.flatnonzero(tree.left[at, :cuts.sizes[f]])
        if cuts.points[f] is None:
            split = (cuts.features[f], [float(c) for c in codes], cuts.sizes[f])
        else:
            split = (cuts.features[f], [float(cuts.points[f][codes[-1]])], -1)
        one, other = add(2 * at + 1), add(2 * at + 2)
        out[mine] = (mine, 0.0, 0.0, [0.0, 0.0, 0.0], 0, 1.0, one, other, split)
        return mine

    add(0)
    return [(number, node) for node in out]


NODE = ("treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
        "rawCount: bigint, gain: double, leftChild: int, rightChild: int, split: struct<featureIndex: int, "
        "leftCategoriesOrThreshold: array<double>, numCategories: int>>")


def as_model(spark: SparkSession, trees: Sequence[Tree], cuts: Cuts, described: GBTClassifier) -> GBTClassificationModel:
    """The trees as MLlib's model, by way of a folder in the form in which MLlib saves models.

    The model takes its columns and parameters from ``described``.
    """
    path = scratch_path(spark, "trees")

    def about(kind: str, uid: str, params: dict, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.{kind}", "timestamp": int(time.time() * 1000),
                           "sparkVersion": spark.version, "uid": uid, "paramMap": params, "defaultParamMap": {}, **more})

    params = {param.name: value for param, value in described.extractParamMap().items()}
    whole = about("classification.GBTClassificationModel", described.uid, params,
                  numFeatures=cuts.width, numTrees=len(trees))
    columns = {"featuresCol": described.getFeaturesCol()}
    single = [(i, about("regression.DecisionTreeRegressionModel", f"{described.uid}_{i}", columns), 1.0)
              for i in range(len(trees))]
    spark.createDataFrame([(whole,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    spark.createDataFrame(single, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    nodes = [node for i, tree in enumerate(trees) for node in _nodes(i, tree, cuts)]
    spark.createDataFrame(nodes, NODE).coalesce(1).write.parquet(f"{path}/data")
    return GBTClassificationModel.load(path)

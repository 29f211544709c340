"""Gradient-boosted regression trees on feature codes of one byte.

Training is a chain of short jobs, four for each tree, so what one job reads decides how long it takes. Features are
turned into codes once: a number becomes the count of candidate thresholds below it, and yes/no features that are never
yes on the same row (the indicators of one category, say) share one column. A job then adds up weights and residuals per
tree node and code inside the tasks, and only these sums leave them; their size does not depend on the number of rows.

Losses, step weights and thresholds follow MLlib's gradient boosting: the first tree fits the target itself, the later ones
the negative gradient, and a class is coded -1 or 1, so the log-odds are twice the weighted sum of tree outputs. Rows and
features are sampled once for each tree.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, keyword_only
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.session import ship_package

MAX_BINS = 32
_THRESHOLD_ROWS = 10_000
_BLOCK_ROWS = 1 << 17
_PARTITION_ROWS = 1 << 20
_FRESH_START = 20
_NODE = "treeID int, nodeData struct<id:int,prediction:double,impurityStats:array<double>,rawCount:bigint,gain:double," \
        "leftChild:int,rightChild:int,split:struct<featureIndex:int,leftCategoriesOrThreshold:array<double>,numCategories:int>>"


def candidate_thresholds(values: np.ndarray, bins: int = MAX_BINS) -> np.ndarray:
    """Midpoints between neighbouring values, at most ``bins - 1`` of them and about equally many rows apart."""
    found, counts = np.unique(values, return_counts=True)
    middle = (found[:-1] + found[1:]) / 2
    if len(middle) < bins:
        return middle
    reached, stride = np.cumsum(counts), len(values) / bins
    kept, target = [], stride
    for i in range(len(middle)):
        if abs(reached[i] - target) < abs(reached[i + 1] - target):
            kept.append(middle[i])
            target += stride
    return np.array(kept[:bins - 1])


@dataclass
class Coding:
    """Where each feature is found among the code columns."""

    thresholds: list[np.ndarray]
    columns: list[list[int]] = field(default_factory=list)

    def yes_no(self) -> list[int]:
        return [f for f, t in enumerate(self.thresholds) if len(t) == 1]

    def share_columns(self, together: np.ndarray) -> None:
        """Lay out the columns; ``together`` counts the rows on which two yes/no features are both yes."""
        shared: list[list[int]] = []
        flags = self.yes_no()
        for i in range(len(flags)):
            fits = next((s for s in shared if len(s) < 255 and not together[i, s].any()), None)
            if fits is None:
                shared.append([i])
            else:
                fits.append(i)
        self.columns = [[f] for f, t in enumerate(self.thresholds) if len(t) > 1] + [[flags[i] for i in s] for s in shared]

    def widths(self) -> list[int]:
        return [len(self.thresholds[c[0]]) + 1 if len(c) == 1 else len(c) + 1 for c in self.columns]

    def codes(self, x: np.ndarray) -> np.ndarray:
        """A row of codes for each feature: how many thresholds lie below its values."""
        return np.stack([np.searchsorted(t, v, side="left").astype(np.uint8) for t, v in zip(self.thresholds, x.T)])

    def shared(self, codes: np.ndarray) -> np.ndarray:
        """A row of codes for each column."""
        out = np.zeros((len(self.columns), codes.shape[1]), np.uint8)
        for row, column in zip(out, self.columns):
            for code, f in enumerate(column, 1):
                row += codes[f] * np.uint8(code)
        return out


@dataclass
class Growing:
    """A tree over codes: a row goes right when ``low < code <= high``. Children are neighbours, the left one first."""

    weight: float
    column: list[int] = field(default_factory=list)
    low: list[int] = field(default_factory=list)
    high: list[int] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    feature: list[int] = field(default_factory=list)
    threshold: list[float] = field(default_factory=list)
    gain: list[float] = field(default_factory=list)
    value: list[float] = field(default_factory=list)
    cover: list[float] = field(default_factory=list)

    def add(self, weight: float, total: float) -> int:
        for values, start in ((self.column, 0), (self.low, 0), (self.high, 0), (self.left, -1), (self.feature, -1),
                              (self.threshold, 0.0), (self.gain, -1.0)):
            values.append(start)
        self.value.append(float(total / weight) if weight > 0 else 0.0)
        self.cover.append(float(weight))
        return len(self.value) - 1

    def nodes_of(self, codes: np.ndarray) -> np.ndarray:
        node = np.zeros(codes.shape[1], np.uint8)
        for j, left in enumerate(self.left):
            if left > 0:
                code = codes[self.column[j]]
                right = (code > self.low[j]) & (code <= self.high[j])
                np.copyto(node, right.view(np.uint8) + np.uint8(left), where=node == j)
        return node


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _coded_rows(rows: DataFrame, coding: Coding, partitions: int) -> RDD:
    """Blocks of (number, codes of each feature, target, weight, score), the score being 0."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block():
            codes, target, weight = (np.concatenate(part, axis=-1) for part in zip(*held))
            return pa.RecordBatch.from_pydict({"codes": [codes.tobytes()], "target": [target.tobytes()], "weight": [weight.tobytes()]},
                                              schema=pa.schema([(n, pa.binary()) for n in ("codes", "target", "weight")]))
        held, size = [], 0
        for b in batches:
            if b.num_rows:
                held.append((coding.codes(_matrix(b["x"])), b["target"].to_numpy(), b["weight"].to_numpy()))
                size += b.num_rows
            if size >= _BLOCK_ROWS:
                yield block()
                held, size = [], 0
        if held:
            yield block()

    def unpacked(partition: int, found):
        for i, r in enumerate(found):
            target = np.frombuffer(r.target)
            yield ((partition, i), np.frombuffer(r.codes, np.uint8).reshape(-1, len(target)), target, np.frombuffer(r.weight),
                   np.zeros(len(target)))

    coded = rows.coalesce(partitions).mapInArrow(blocks, "codes binary, target binary, weight binary")
    return coded.rdd.mapPartitionsWithIndex(unpacked)


def _both_yes(coded: RDD, flags: list[int]) -> np.ndarray:
    """On how many rows two yes/no features are both yes."""
    def partition(blocks):
        count = np.zeros((len(flags), len(flags)))
        for block in blocks:
            yes = block[1][flags].astype(np.float32)
            count += yes @ yes.T
        yield count
    return _total(coded.mapPartitions(partition))


def _advanced(blocks: RDD, trees: list[Growing]) -> RDD:
    """The blocks with the outputs of more trees added to their scores."""
    def add(block):
        number, codes, target, weight, score = block
        for t in trees:
            score = score + t.weight * np.array(t.value)[t.nodes_of(codes)]
        return number, codes, target, weight, score
    return blocks.map(add)


def _total(parts: RDD) -> np.ndarray:
    """Sum of the partitions' arrays; with many partitions most of it is added up before the driver sees it."""
    return parts.treeReduce(np.add, depth=2) if parts.getNumPartitions() > 4 else parts.reduce(np.add)


def _residual(target: np.ndarray, score: np.ndarray, classes: bool) -> np.ndarray:
    if classes:
        return 4.0 * target / (1.0 + np.exp(np.minimum(2.0 * target * score, 700.0)))
    return 2.0 * (target - score)


def _sums(blocks: RDD, tree: Growing, frontier: list[int], used: list[int], widths: list[int], number: int, classes: bool,
          rate: float, seed: int) -> np.ndarray:
    """Weight and weighted residual per frontier node and code: 2 x nodes x (widths of the used columns)."""
    stride = max(widths[c] for c in used)
    slots = np.zeros(256, np.intp)
    slots[frontier] = np.arange(len(frontier)) * stride
    active = np.zeros(256)
    active[frontier] = 1.0

    def partition(found):
        out = np.zeros((2, len(frontier), sum(widths[c] for c in used)))
        for block, codes, target, weight, score in found:
            taken = np.random.default_rng([seed, number, *block]).random(len(target), np.float32) < rate
            node = tree.nodes_of(codes)
            w = weight * taken * active[node]
            s = w * (target if number == 0 else _residual(target, score, classes))
            start, at = slots[node], 0
            for c in used:
                where = start + codes[c]
                for k, amount in enumerate((w, s)):
                    out[k, :, at:at + widths[c]] += np.bincount(where, amount, len(frontier) * stride).reshape(
                        len(frontier), stride)[:, :widths[c]]
                at += widths[c]
        yield out
    return _total(blocks.mapPartitions(partition))


def _split(tree: Growing, node: int, sums: np.ndarray, coding: Coding, used: list[int], features: set[int]) -> list[int]:
    """Split a node where the variance falls most; its children, or none if no split helps."""
    widths = coding.widths()
    weight, total = sums[:, :widths[used[0]]].sum(axis=1)
    if weight <= 0:
        return []
    best, at = None, 0
    for c in used:
        column = coding.columns[c]
        single = len(column) == 1
        part = sums[:, at:at + widths[c]]
        at += widths[c]
        # Sums of the rows that go right: all above a threshold, or those that say yes.
        right = part[:, ::-1].cumsum(axis=1)[:, ::-1][:, 1:] if single else part[:, 1:]
        rw, rs = right
        lw, ls = weight - rw, total - rs
        small = 1e-9 * weight
        ok = (rw > small) & (lw > small)
        if not single:
            ok &= np.array([f in features for f in column])
        gain = np.where(ok, rs ** 2 / np.where(ok, rw, 1.0) + ls ** 2 / np.where(ok, lw, 1.0), -np.inf) - total ** 2 / weight
        i = int(gain.argmax())
        if best is None or gain[i] > best[0]:
            best = float(gain[i]), c, i, (lw[i], ls[i]), (rw[i], rs[i])
    gain, c, i, left, right = best
    if not gain > 1e-12 * max(total ** 2 / weight, weight * 1e-12):
        return []
    column = coding.columns[c]
    single = len(column) == 1
    f = column[0] if single else column[i]
    tree.column[node], tree.low[node], tree.high[node] = c, i, 255 if single else i + 1
    tree.feature[node], tree.threshold[node] = f, float(coding.thresholds[f][i if single else 0])
    tree.gain[node] = gain / float(weight)
    tree.left[node] = tree.add(*left)
    return [tree.left[node], tree.add(*right)]


def fit_boosted_trees(rows: DataFrame, target: str, features: str = "features", weight: str | None = None, classes: bool = False,
                      trees: int = 300, depth: int = 4, step: float = 0.05, rate: float = 0.8, seed: int = 42) -> "BoostedTreesModel":
    """Boosted trees for a number, or for a class that is 0 or 1.

    Candidate thresholds come from about 10,000 rows, as in MLlib; everything else reads all rows.
    """
    spark = rows.sparkSession
    ship_package(spark)
    y = F.col(target).cast("double")
    rows = rows.select(vector_to_array(features).alias("x"), (2 * y - 1 if classes else y).alias("target"),
                       (F.col(weight) if weight else F.lit(1.0)).cast("double").alias("weight"))
    n = rows.count()
    if not n:
        raise ValueError("no rows to train on")
    some = rows if n <= _THRESHOLD_ROWS else rows.sample(_THRESHOLD_ROWS / n, seed)
    x = _matrix(some.select("x").toArrow()["x"].combine_chunks())
    coding = Coding([candidate_thresholds(v) for v in x.T])
    coded = _coded_rows(rows, coding, max(spark.sparkContext.defaultParallelism, -(-n // _PARTITION_ROWS))).persist(StorageLevel.MEMORY_AND_DISK)
    coding.share_columns(_both_yes(coded, coding.yes_no()))
    widths, choice = coding.widths(), np.random.default_rng(seed)
    base = coded.map(lambda block: (block[0], coding.shared(block[1]), *block[2:])).persist(StorageLevel.MEMORY_AND_DISK)
    grown: list[Growing] = []
    current = base
    try:
        for number in range(trees):
            if number:
                # The scores start anew from time to time, so that a lost block is made again from few steps.
                anew = number % _FRESH_START == 0
                following = _advanced(base if anew else current, grown if anew else grown[-1:]).persist(StorageLevel.MEMORY_AND_DISK)
            else:
                following = base
            m = len(coding.thresholds)
            chosen = set(choice.choice(m, int(np.ceil(rate * m)), replace=False).tolist())
            used = [c for c, column in enumerate(coding.columns) if chosen & set(column)]
            tree = Growing(1.0 if number == 0 else step)
            frontier = [tree.add(0.0, 0.0)]
            for _ in range(depth if used else 0):
                sums = _sums(following, tree, frontier, used, widths, number, classes, rate, seed)
                if frontier == [0]:
                    weight_all, total_all = sums[:, 0, :widths[used[0]]].sum(axis=1)
                    tree.cover[0], tree.value[0] = float(weight_all), float(total_all / weight_all) if weight_all > 0 else 0.0
                frontier = [child for k, node in enumerate(frontier) for child in _split(tree, node, sums[:, k], coding, used, chosen)]
                if not frontier:
                    break
            grown.append(tree)
            if number == 0:
                coded.unpersist()
            elif current is not base:
                current.unpersist()
            current = following
    finally:
        for kept in (coded, base, current):
            kept.unpersist()
    fitted = [{"weight": t.weight, "left": t.left, "feature": t.feature, "threshold": t.threshold, "gain": t.gain, "value": t.value,
               "cover": t.cover} for t in grown]
    return BoostedTreesModel(trees=json.dumps(fitted), featuresCol=features, classes=classes)


class BoostedTreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees as a pipeline stage. Adds ``prediction`` and, for classes, ``rawPrediction`` and ``probability``."""

    trees = Param(Params._dummy(), "trees", "fitted trees as JSON", TypeConverters.toString)
    featuresCol = Param(Params._dummy(), "featuresCol", "feature vector column", TypeConverters.toString)
    classes = Param(Params._dummy(), "classes", "whether the target is a class", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, trees: str = "[]", featuresCol: str = "features", classes: bool = False):
        super().__init__()
        self._setDefault(trees="[]", featuresCol="features", classes=False)
        self._set(**self._input_kwargs)

    def fitted(self) -> list[dict]:
        return json.loads(self.getOrDefault("trees"))

    @property
    def treeWeights(self) -> list[float]:
        return [t["weight"] for t in self.fitted()]

    def node_rows(self) -> list[tuple]:
        """One row for each node, in the columns of MLlib's saved tree ensembles."""
        return [(number, (j, t["value"][j], [t["cover"][j]], None, t["gain"][j], left, left + 1 if left > 0 else -1,
                          (t["feature"][j], [t["threshold"][j]] if left > 0 else [], -1)))
                for number, t in enumerate(self.fitted()) for j, left in enumerate(t["left"])]

    def nodes(self, spark) -> DataFrame:
        return spark.createDataFrame(self.node_rows(), _NODE)

    def _transform(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)
        score = _score_function(self.fitted())(vector_to_array(self.getOrDefault("featuresCol")))
        if not self.getOrDefault("classes"):
            return df.withColumn("prediction", score)
        s = F.col("_score")
        p = 1.0 / (1.0 + F.exp(-2.0 * s))
        return df.withColumn("_score", score).withColumns({
            "rawPrediction": array_to_vector(F.array(-s, s)), "probability": array_to_vector(F.array(1.0 - p, p)),
            "prediction": (s > 0).cast("double")}).drop("_score")


def _score_function(trees: list[dict]):
    """Column function: weighted sum of the trees' outputs for an array of features."""
    size = max((len(t["left"]) for t in trees), default=1)
    # A leaf leads to itself, so every row takes the same number of steps.
    child = np.tile(np.arange(size), (len(trees), 1))
    feature, threshold, value = np.zeros(child.shape, int), np.full(child.shape, np.inf), np.zeros(child.shape)
    steps = 0
    for k, t in enumerate(trees):
        level = [0] * len(t["left"])
        for j, left in enumerate(t["left"]):
            value[k, j] = t["weight"] * t["value"][j]
            if left > 0:
                child[k, j], feature[k, j], threshold[k, j] = left, t["feature"][j], t["threshold"][j]
                level[left] = level[left + 1] = level[j] + 1
        steps = max(steps, *level)
    first = np.arange(len(trees)) * size
    child = (child + first[:, None]).ravel()
    feature, threshold, value = feature.ravel(), threshold.ravel(), value.ravel()

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        x = _matrix(column) if len(column) else np.zeros((0, 1))
        out = np.zeros(len(x))
        for start in range(0, len(x), 512):
            part = x[start:start + 512]
            at = np.arange(len(part))[:, None] * part.shape[1]
            node = np.tile(first, (len(part), 1))
            for _ in range(steps):
                node = child[node] + (part.ravel()[at + feature[node]] > threshold[node])
            out[start:start + 512] = value[node].sum(axis=1)
        return pa.array(out)
    return score

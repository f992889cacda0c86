"""Gradient-boosted trees for two classes, learned from histograms of the features.

The rows are sorted into bins once and kept as compact blocks. A level of a tree then takes
one pass over them: every partition sums weights and targets per node, feature and bin, and
only these sums, whose size does not depend on the number of rows, reach the driver. The
result is an ordinary :class:`GBTClassificationModel`.

As in MLlib's own learner, the first tree fits the labels as -1 and 1, each further one the
gradient of the log loss. Which rows a tree samples depends on their key and the seed alone,
and sums are exact, so the trees do not depend on how the rows are partitioned.

What the trees so far say of a block's rows follows from the block and the trees. Worker
processes remember it from one pass to the next and add the trees that they have not seen, so
nothing is written between passes, and a lost executor costs no more than its own blocks. They
remember the blocks too, unless these are very many: a pass then sends them only the blocks' names
and the latest trees, and the blocks themselves where a worker does not know them yet.
"""

from __future__ import annotations

import gc
import json
import math
import pickle
import sys
import types
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root, output_root
from . import sampling

BLOCK_ROWS = 20_000
QUANTILE_ACCURACY = 10_000
REMEMBERED_ROWS = 5_000_000  # about 130 MB in a worker that has seen them all
LATEST_TREES = 20
# A small message may wait some 40 ms until the one before is acknowledged. One that fills a
# packet does not, so names are sent with so many bytes of padding.
PADDING = bytes(70_000)

# The executors get these functions with each task, and need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Some training rows: name, bins (feature x row), weight (negative for class 0), hashed key.
Block = tuple[str, np.ndarray, np.ndarray, np.ndarray]


class Trees:
    """Binary trees of equal depth. Node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    def __init__(self, count: int, depth: int):
        shape = count, 2 ** (depth + 1) - 1
        self.depth = depth
        self.feature = np.full(shape, -1, np.int16)  # of a leaf: -1
        self.cut = np.zeros(shape, np.int16)  # rows up to this bin go left
        self.weight, self.value, self.gain = np.zeros(shape), np.zeros(shape), np.full(shape, -1.0)


def nodes(feature: np.ndarray, cut: np.ndarray, bins: np.ndarray, steps: int) -> np.ndarray:
    """The node of a tree that every row reaches in ``steps`` steps, or the leaf before it."""
    small = np.min_scalar_type(len(feature)).type  # arithmetic on bytes is many times faster than look-ups

    def reached(node: int, steps: int):
        if not steps or feature[node] < 0:
            return small(node)
        left, right = reached(2 * node + 1, steps - 1), reached(2 * node + 2, steps - 1)
        return left + (bins[feature[node]] > int(cut[node])) * (right - left)

    return np.broadcast_to(reached(0, steps), bins.shape[1])


def bin_edges(rows: DataFrame, features: str, width: int, max_bins: int) -> list[np.ndarray]:
    """Thresholds between the bins of each feature: midpoints of its distinct quantiles."""
    shares = [i / max_bins for i in range(max_bins + 1)]
    x = rows.select(vector_to_array(features).alias("x"))
    found = x.agg(*[F.percentile_approx(F.col("x")[i], shares, QUANTILE_ACCURACY) for i in range(width)]).first()
    edges = []
    for quantiles in found:
        values = np.unique(np.array(quantiles, float))
        values = values[np.isfinite(values)]
        edges.append(((values[1:] + values[:-1]) / 2)[: max_bins - 1])
    return edges


def to_blocks(rows: DataFrame, edges: list[np.ndarray], unit: float) -> RDD:
    """``rows`` with ``x`` (features), ``w`` (weight, negative for class 0) and ``k`` (hashed
    key) as blocks. Weights become whole ``unit``s."""

    def pack(parts: list[tuple]) -> pa.RecordBatch:
        block = pickle.dumps((uuid.uuid4().hex, *(np.concatenate(p, -1) for p in zip(*parts))), protocol=5)
        return pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, n = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(edges))
            bins = np.stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(edges)]).astype(dtype)
            weight = np.rint(batch["w"].to_numpy() / unit) * unit
            parts.append((bins, weight, batch["k"].to_numpy().astype(np.uint32)))
            n += batch.num_rows
            if n >= BLOCK_ROWS:
                yield pack(parts)
                parts, n = [], 0
        if parts:
            yield pack(parts)

    dtype = np.uint8 if max(map(len, edges)) < 256 else np.uint16
    return rows.mapInArrow(blocks, "block binary").rdd.map(lambda r: pickle.loads(r["block"]))


def in_sample(key: np.ndarray, salt: int, share: float) -> np.ndarray:
    """Whether each key belongs to the random ``share`` of keys that ``salt`` stands for."""
    h = key ^ np.uint32(salt)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        h = (h ^ (h >> np.uint32(shift))) * np.uint32(factor)
    return (h ^ (h >> np.uint32(16))) < share * 2**32


def remembered(run: str) -> dict[str, tuple[int, np.ndarray, list[np.ndarray]]]:
    """What this worker process knows of the blocks of ``run``, and of no other: the number of
    trees that were added up, half the log-odds that they give, and the block itself, if kept."""
    memory = sys.modules.setdefault("churnlens_boosting_memory", types.ModuleType("churnlens_boosting_memory"))
    if getattr(memory, "run", None) != run:
        gc.freeze()  # workers collect garbage after every task, and would search all loaded modules
        memory.run, memory.blocks = run, {}
    return memory.blocks


def packed(sums: np.ndarray) -> bytes:
    """Doubles in little space: bytes of equal rank lie together, and many of them are alike."""
    return zlib.compress(np.ascontiguousarray(sums).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T.copy().view(float).ravel()


def level_sums(
    blocks: RDD, names: RDD | None, run: str, trees: Trees, i: int, scales: np.ndarray, summed: list[int], level: int, salt: int,
    share: float, unit: float, used: np.ndarray,
) -> np.ndarray:
    """Sums of weight and target of tree ``i`` by node of ``summed`` (all of ``level``), feature and bin.

    ``names`` holds the blocks' names if workers shall remember them, ``used`` marks the bins
    that each feature has.
    """
    depth, n_bins, keep = trees.depth, used.shape[1], names is not None
    place = np.full(2 ** (level + 1) - 1, -1)
    place[summed] = np.arange(len(summed))

    def summing(first: int):
        """Sums up a partition, given the trees from ``first`` on; gives nothing if that takes
        earlier trees or an unknown block."""
        feature, cut, value = trees.feature[first : i + 1], trees.cut[first : i + 1], trees.value[first:i] * scales[first:i, None]

        def sums(part: Iterator[Block | tuple[str, bytes]]) -> Iterator[bytes]:
            memory = remembered(run)
            total = np.zeros((2, len(used), len(summed) * n_bins))
            complete = True
            for name, *block in part:  # to its end in any case, or Spark gives up the worker
                known, margin, kept = memory.get(name, (0, 0.0, []))
                block = block if len(block) > 1 else kept
                complete = complete and bool(block) and known >= first
                if not complete:
                    continue
                bins, weight, key = block
                for t in range(known - first, i - first):
                    margin = margin + value[t][nodes(feature[t], cut[t], bins, depth)]
                memory[name] = i, margin, block if keep else []
                at = place[nodes(feature[-1], cut[-1], bins, level)]
                rows = np.flatnonzero((at >= 0) & in_sample(key, salt, share))
                sign, weight = np.sign(weight[rows]), np.abs(weight[rows])
                target = 4 * sign / (1 + np.exp(2 * sign * margin[rows])) if i else sign
                target = np.rint(weight * target / unit) * unit
                offset = at[rows] * n_bins
                for f, own in enumerate(bins):
                    cell = offset + own[rows]
                    total[0, f] += np.bincount(cell, weight, total.shape[2])
                    total[1, f] += np.bincount(cell, target, total.shape[2])
            yield packed(total.reshape(2, len(used), -1, n_bins).transpose(0, 2, 1, 3)[:, :, used]) if complete else b""

        return sums

    parts = names.mapPartitions(summing(max(0, i - LATEST_TREES))).collect() if keep else [b""] * blocks.getNumPartitions()
    missing = [p for p, part in enumerate(parts) if not part]
    if missing:
        parts += blocks.context.runJob(blocks, summing(0), missing)
    found = sum(unpacked(part) for part in parts if part)
    total = np.zeros((2, len(summed), *used.shape))
    total[:, :, used] = found.reshape(2, len(summed), -1)
    return total


def grow(trees: Trees, at: int, level: int, sums: np.ndarray, features_per_node: int, rng: np.random.Generator) -> bool:
    """Split the nodes of tree ``at`` in ``level`` where that lessens the variance of their
    targets most; returns whether any was split."""
    grown, width = False, sums.shape[2]
    for i in range(2**level):
        node = 2**level - 1 + i
        if level and trees.feature[at, (node - 1) // 2] < 0:
            continue
        weight, target = sums[:, i]
        w, t = weight[0].sum(), target[0].sum()
        trees.weight[at, node], trees.value[at, node] = w, t / w if w else 0.0
        left_w, left_t = weight.cumsum(1), target.cumsum(1)
        right_w, right_t = w - left_w, t - left_t
        chosen = np.zeros((width, 1), bool)
        chosen[rng.permutation(width)[:features_per_node]] = True
        least = 1e-9 * w  # less is rounding, not a row
        valid = chosen & (left_w > least) & (right_w > least)
        if not valid.any():
            continue
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where(valid, left_t**2 / left_w + right_t**2 / right_w - t * t / w, -np.inf)
        f, cut = np.unravel_index(gain.argmax(), gain.shape)
        if gain[f, cut] <= 1e-12 * w:
            continue
        trees.feature[at, node], trees.cut[at, node], trees.gain[at, node] = f, cut, gain[f, cut] / w
        for child, cw, ct in ((2 * node + 1, left_w, left_t), (2 * node + 2, right_w, right_t)):
            trees.weight[at, child], trees.value[at, child] = cw[f, cut], ct[f, cut] / cw[f, cut]
        grown = True
    return grown


def tree_weight(learner: GBTClassifier, i: int) -> float:
    return learner.getStepSize() if i else 1.0


def fit(learner: GBTClassifier, rows: DataFrame, key: str = "customer_id") -> GBTClassificationModel:
    """Learn from ``rows`` with the settings of ``learner``."""
    get = learner.getOrDefault
    width = len(rows.select(get("featuresCol")).first()[0])
    edges = bin_edges(rows, get("featuresCol"), width, get("maxBins"))
    used = np.arange(max(map(len, edges)) + 1) <= np.array([[len(e)] for e in edges])
    share = get("featureSubsetStrategy")
    per_node = width if share in ("all", "auto") else int(np.ceil(float(share) * width))
    weight = F.col(get("weightCol")) if learner.isSet("weightCol") else F.lit(1.0)
    inputs = rows.select(
        vector_to_array(get("featuresCol")).alias("x"),
        F.when(F.col(get("labelCol")) == 1, weight).otherwise(-weight).cast("double").alias("w"),
        F.xxhash64(key).bitwiseAND(F.lit(0xFFFFFFFF)).alias("k"),
    )
    n, total = inputs.agg(F.count("*"), F.sum(F.abs("w"))).first()
    # Sums stay below 2**52 units, so doubles hold them exactly, added up in any order.
    unit = 2.0 ** (math.ceil(math.log2(4 * total)) - 51)
    parts = sampling.training_partitions(n, rows.sparkSession.sparkContext.defaultParallelism)
    checkpoint_root(rows.sparkSession)
    blocks = to_blocks(inputs, edges, unit).coalesce(parts).persist(StorageLevel.MEMORY_AND_DISK)
    blocks.checkpoint()  # or every task of every pass would bring the plan of its rows along
    names = blocks.map(lambda block: (block[0], PADDING)).persist()
    names.count()
    rng, run = np.random.default_rng(get("seed")), uuid.uuid4().hex
    trees = Trees(get("maxIter"), get("maxDepth"))
    scales = np.array([tree_weight(learner, i) for i in range(get("maxIter"))])
    for i in range(get("maxIter")):
        salt, sums = int(rng.integers(2**32)), None
        for level in range(trees.depth):
            # Of two children only the lighter one is summed; the other has the rest of their parent.
            first, above = 2**level - 1, sums
            parents = [p for p in range(first // 2, first) if trees.feature[i, p] >= 0]
            summed = [min(2 * p + 1, 2 * p + 2, key=lambda c: trees.weight[i, c]) for p in parents] or [0]
            found = level_sums(blocks, names if n <= REMEMBERED_ROWS else None, run, trees, i, scales, summed, level, salt, get("subsamplingRate"), unit, used)
            sums = np.zeros((2, 2**level, *used.shape))
            sums[:, [node - first for node in summed]] = found
            for node in summed if level else []:
                other = node + 1 if node % 2 else node - 1
                sums[:, other - first] = above[:, (node - 1) // 2 - first // 2] - sums[:, node - first]
            if not grow(trees, i, level, sums, per_node, rng):
                break
    names.unpersist()
    blocks.unpersist()
    return to_model(learner, rows, trees, edges)


NODES = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: long, "
    "gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


def tree_rows(trees: Trees, t: int, edges: list[np.ndarray]) -> list[tuple]:
    """The nodes of tree ``t`` as MLlib saves them. The variance of their targets is not known."""
    rows, waiting, last = [], [0], 0
    while waiting:
        node = waiting.pop(0)
        w, value, f = float(trees.weight[t, node]), float(trees.value[t, node]), int(trees.feature[t, node])
        children, split = (-1, -1), (-1, [], -1)
        if f >= 0:
            children, split = (last + 1, last + 2), (f, [float(edges[f][trees.cut[t, node]])], -1)
            waiting += [2 * node + 1, 2 * node + 2]
            last += 2
        rows.append((len(rows), value, 0.0, [w, w * value, w * value * value], -1, float(trees.gain[t, node]), *children, split))
    return rows


def to_model(learner: GBTClassifier, rows: DataFrame, trees: Trees, edges: list[np.ndarray]) -> GBTClassificationModel:
    """The trees as a model with the learner's settings, by way of MLlib's files for models."""
    spark, count = rows.sparkSession, len(trees.feature)
    folder = f"{output_root(spark)}/boosted-trees/{uuid.uuid4().hex}"
    learner.save(f"{folder}/learner")
    about = json.loads(spark.read.text(f"{folder}/learner/metadata").first()[0])
    model = about | {
        "class": "org.apache.spark.ml.classification.GBTClassificationModel", "numFeatures": len(edges), "numTrees": count
    }
    one = {k: about[k] for k in ("timestamp", "sparkVersion")} | {
        "class": "org.apache.spark.ml.regression.DecisionTreeRegressionModel", "paramMap": {"impurity": "variance"}, "defaultParamMap": {}
    }
    notes = [(i, json.dumps(one | {"uid": f"tree_{i}"}), tree_weight(learner, i)) for i in range(count)]
    nodes = [(i, row) for i in range(count) for row in tree_rows(trees, i, edges)]
    spark.createDataFrame([(json.dumps(model),)], "value string").coalesce(1).write.text(f"{folder}/model/metadata")
    spark.createDataFrame(notes, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{folder}/model/treesMetadata")
    spark.createDataFrame(nodes, NODES).coalesce(1).write.parquet(f"{folder}/model/data")
    return GBTClassificationModel.load(f"{folder}/model")

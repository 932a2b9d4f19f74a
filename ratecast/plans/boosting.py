"""Boosted regression trees, grown from sums over binned rows.

Every feature is cut into at most ``max_bins`` bins, so a row is stored as one byte per
feature.  For each level of a tree, the rows are summed per node, feature and bin, and the
splits are found in these sums; no row leaves its task.  One barrier stage grows a whole
model: its tasks hold their rows in memory, add up their sums through the shared folder and
find the same splits.  Tables too large to be held are summed by a Spark job per level.  The
sums are whole numbers, so a model doesn't depend on how the rows were dealt to tasks.

The result is Spark's own ``GBTRegressionModel``.
"""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileType
from pyspark import RDD, BarrierTaskContext, SparkContext, StorageLevel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratecast.session import checkpoint_dir, file_system, run_folder

# Rows that one task takes while others are free, since fewer aren't worth adding up sums
# between tasks, and at most in a job per level.
TASK_ROWS, MOST_TASK_ROWS = 250_000, 2_000_000
# Rows that a task can hold while it grows a model, about 800 MB, and rows from which a
# table is summed by a job per level in any case.
HELD_ROWS, SPREAD_ROWS = 8_000_000, 500_000_000
# Trees after which the rows' predictions are stored, which cuts their lineage.
STORED_TREES = 40
# Rows summed at a time: few enough to stay in a core's cache.
CHUNK_ROWS = 1 << 17
# Combinations of bins that are counted together while few nodes are summed, and otherwise.
PACKED_BINS, FEW_SLOTS = (1024, 256), 8
# Bits of a residual in the sums, and of a chunk's residuals beside its row count.
CHUNK_BITS = 32
STEPS = (1 << 14) - 1
# Least gain of a split; anything smaller is rounding noise.
LEAST_GAIN = 1e-9

NODE_SCHEMA = ("treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
               "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
               "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>")


@dataclass(frozen=True)
class BinnedRows:
    """Rows ready for boosting: ``blocks`` of binned rows and the upper bounds of all bins but the last."""

    blocks: DataFrame
    bounds: list[np.ndarray]
    n_rows: int
    labels: tuple[float, float]


def _columns(batch: pa.RecordBatch, names: list[str]) -> list[np.ndarray]:
    found = [batch.column(n).to_numpy(zero_copy_only=False) for n in names]
    for name, values in zip(names, found):
        if np.isnan(values).any():
            raise ValueError(f"{name} has rows without a number")
    return found


def _rounded_up(values: np.ndarray) -> np.ndarray:
    """The next number of nine binary digits: whole numbers up to 512 stay as they are."""
    digits, power = np.frexp(values)
    return np.ldexp(np.ceil(digits * 512) / 512, power)


def bin_bounds(rows: DataFrame, features: list[str], max_bins: int) -> tuple[list[np.ndarray], int]:
    """Bounds that cut every feature into bins of about equally many rows, and the number of rows.

    A feature with few values gets a bin for each.  Counted over all rows, at a
    precision of nine binary digits, which bounds the counts by the features' ranges.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, values in enumerate(_columns(batch, features)):
                found, n = np.unique(_rounded_up(values), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), k, np.int32)), pa.array(found), pa.array(n)],
                                                 ["feature", "value", "n"])

    counts = (rows.select(*features).mapInArrow(count, "feature int, value double, n bigint")
              .groupBy("feature", "value").agg(F.sum("n").alias("n")).toPandas().sort_values(["feature", "value"]))
    bounds = []
    for k in range(len(features)):
        own = counts[counts["feature"] == k]
        values, upto = own["value"].to_numpy(), own["n"].to_numpy().cumsum()
        if len(values) > max_bins:
            ends = np.searchsorted(upto, upto[-1] * np.arange(1, max_bins) / max_bins)
            values = values[np.unique(np.append(ends, len(values) - 1))]
        bounds.append(values[:-1])
    return bounds, int(counts.loc[counts["feature"] == 0, "n"].sum())


def binned(rows: DataFrame, label: str, features: list[str], max_bins: int) -> BinnedRows:
    """Bin ``rows``, which are read twice, and store them for one or more fits."""
    if max_bins > 256:
        raise ValueError("max_bins must be at most 256")
    checkpoint_dir(rows.sparkSession)
    bounds, n_rows = bin_bounds(rows, features, max_bins)
    if not n_rows:
        raise ValueError("there are no rows to learn from")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                (labels,) = _columns(batch, [label])
                bins = np.stack([np.searchsorted(b, v).astype(np.uint8) for b, v in zip(bounds, _columns(batch, features))])
                parts = [bins, labels, batch.column("_key").to_numpy()]
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], ["bins", "labels", "keys"])

    labels = tuple(rows.agg(F.min(label), F.max(label)).first())
    keyed = rows.select(label, *features, F.xxhash64(label, *features).alias("_key"))
    return BinnedRows(keyed.mapInArrow(pack, "bins binary, labels binary, keys binary").checkpoint(eager=True),
                      bounds, n_rows, labels)


class _Columns:
    """The features drawn for a tree and their place in its sums, which hold every bin of one feature after the other.

    Features with few bins are counted together, by the combination of their bins.
    """

    def __init__(self, features: np.ndarray, widths: np.ndarray) -> None:
        self.features, self.widths = features, widths[features]
        self.starts = np.cumsum(self.widths) - self.widths
        # For every bin, how many features come before its own.
        self.before = np.repeat(np.arange(len(features)), self.widths)
        self.packs = {most: self._packed(most) for most in PACKED_BINS}

    def _packed(self, most: int) -> list[list[int]]:
        """Columns to count together, whose bins have at most ``most`` combinations; wide columns come first."""
        packs: list[list[int]] = []
        for k in np.argsort(-self.widths, kind="stable").tolist():
            for pack in packs:
                if math.prod(self.widths[[*pack, k]].tolist()) <= most:
                    pack.append(k)
                    break
            else:
                packs.append([k])
        return packs


class _Chunk:
    """Some of a task's rows: their bins by feature, labels, predictions and place in the current tree."""

    def __init__(self, bins: np.ndarray, labels: np.ndarray, keys: np.ndarray) -> None:
        self.bins, self.labels, self.keys = bins, labels, keys
        self.predictions = np.zeros(len(labels))

    def start_tree(self, largest: float, factor: int, share: float) -> None:
        """Put all rows at the root; draw the tree's sample by the rows' content."""
        self.flat, self.rows = self.bins.reshape(-1), np.arange(len(self.labels))
        residuals = np.rint((np.clip((self.labels - self.predictions) / largest, -1, 1) + 1) / 2 * STEPS)
        self.weights = residuals + float(1 << CHUNK_BITS)
        self.at = np.zeros(len(self.labels), np.int64)
        drawn = (self.keys * np.uint64(factor)) >> np.uint64(32)
        self.sampled = drawn < np.uint64(round(share * (1 << 32)))
        self.codes: dict[tuple[int, ...], np.ndarray] = {}

    def _code(self, features: np.ndarray, widths: np.ndarray) -> np.ndarray:
        """A number for each row's combination of bins."""
        if len(features) == 1:
            return self.bins[features[0]]
        key = tuple(features.tolist())
        if key not in self.codes:
            code = self.bins[features[0]].astype(np.uint16)
            for f, width in zip(features[1:], widths[1:]):
                code *= np.uint16(width)
                code += self.bins[f]
            self.codes[key] = code
        return self.codes[key]

    def sums(self, slot: np.ndarray, n_slots: int, columns: _Columns) -> np.ndarray:
        """Sampled rows and their residuals by slot of their node and bin; slot -1 is left out."""
        slots = slot.take(self.at)
        rows = np.flatnonzero((slots >= 0) & self.sampled)
        most = PACKED_BINS[int(n_slots > FEW_SLOTS)]
        first, weights = slots.take(rows) * most, self.weights.take(rows)
        both = np.empty((n_slots, len(columns.before)))
        for pack in columns.packs[most]:
            widths = columns.widths[pack]
            counted = np.bincount(first + self._code(columns.features[pack], widths).take(rows), weights, n_slots * most)
            counted = counted.reshape(n_slots, most)[:, :math.prod(widths)].reshape(n_slots, *widths)
            for k, column in enumerate(pack):
                others = tuple(x + 1 for x in range(len(pack)) if x != k)
                start = columns.starts[column]
                both[:, start:start + widths[k]] = counted.sum(axis=others) if others else counted
        both = both.astype(np.int64)
        return np.stack([both >> CHUNK_BITS, both & ((1 << CHUNK_BITS) - 1)])

    def descend(self, feature: np.ndarray, last_left: np.ndarray, left: np.ndarray) -> None:
        """Move rows to their node's child; nodes without children are their own."""
        bins = self.flat.take((feature * len(self.rows)).take(self.at) + self.rows)
        self.at = left.take(self.at) + (bins > last_left.astype(np.uint8).take(self.at))

    def end_tree(self, values: np.ndarray) -> None:
        """Add the tree's values to the predictions and forget the rows' places."""
        self.predictions = self.predictions + values[self.at]
        del self.flat, self.rows, self.weights, self.at, self.sampled, self.codes


def _chunks(batches: Iterable[Iterable], n_features: int) -> list[_Chunk]:
    chunks, waiting = [], []

    def close() -> None:
        if waiting:
            chunks.append(_Chunk(*(np.ascontiguousarray(np.concatenate(p, axis=-1)) for p in zip(*waiting))))
            waiting.clear()

    for batch in batches:
        for block in batch:
            labels = np.frombuffer(block["labels"], np.float64)
            bins = np.frombuffer(block["bins"], np.uint8).reshape(n_features, -1)
            keys = np.frombuffer(block["keys"], np.uint64)
            for k in range(0, len(labels), CHUNK_ROWS):
                part = slice(k, k + CHUNK_ROWS)
                if sum(len(w[1]) for w in waiting) + len(labels[part]) > CHUNK_ROWS:
                    close()
                waiting.append((bins[:, part], labels[part], keys[part]))
    close()
    return chunks


class _HeldRows:
    """Rows in the memory of the task that grows the model."""

    def __init__(self, chunks: list[_Chunk]) -> None:
        self.chunks = chunks

    def start_tree(self, *how) -> None:
        for chunk in self.chunks:
            chunk.start_tree(*how)

    def descend(self, *moves: np.ndarray) -> None:
        for chunk in self.chunks:
            chunk.descend(*moves)

    def end_tree(self, values: np.ndarray) -> None:
        for chunk in self.chunks:
            chunk.end_tree(values)

    def sums(self, *what) -> np.ndarray:
        """Row counts and residuals by slot and bin."""
        return sum(chunk.sums(*what) for chunk in self.chunks)


class _Partners:
    """The tasks of a barrier stage, which add up arrays through files in a shared folder."""

    def __init__(self, folder: str) -> None:
        context = BarrierTaskContext.get()
        self.rank, self.n_tasks = context.partitionId(), len(context.getTaskInfos())
        # A stage that is tried again gets new file names.
        run = context.allGather(uuid.uuid4().hex)[0]
        self.files, base = file_system(folder)
        self.files.create_dir(f"{base}/{run}", recursive=True)
        self.base, self.step = f"{base}/{run}", 0

    def _file(self, step: int, rank: int) -> str:
        return f"{self.base}/{step}-{rank}"

    def _read(self, name: str) -> bytes:
        pause = 0.0005
        while self.files.get_file_info(name).type == FileType.NotFound:
            time.sleep(pause)
            pause = min(pause * 1.2, 0.05)
        with self.files.open_input_file(name) as file:
            return file.read()

    def total(self, own: np.ndarray) -> np.ndarray:
        """The sum of all tasks' arrays."""
        name = self._file(self.step, self.rank)
        with self.files.open_output_stream(f"{name}.part") as file:
            file.write(own.tobytes())
        self.files.move(f"{name}.part", name)
        total = own.copy()
        for other in range(self.n_tasks):
            if other != self.rank:
                total += np.frombuffer(self._read(self._file(self.step, other)), own.dtype).reshape(own.shape)
        # Who has written this step's file has read all of the step before.
        if self.step:
            self.files.delete_file(self._file(self.step - 1, self.rank))
        self.step += 1
        return total


class _SharedRows(_HeldRows):
    """Rows in the memory of several tasks, which all grow the same model."""

    def __init__(self, chunks: list[_Chunk], partners: _Partners) -> None:
        super().__init__(chunks)
        self.partners = partners

    def sums(self, slot: np.ndarray, n_slots: int, columns: _Columns) -> np.ndarray:
        none = np.zeros((2, n_slots, len(columns.before)), np.int64)
        return self.partners.total(none + super().sums(slot, n_slots, columns))


class _SpreadRows:
    """Rows dealt to many tasks; every call for sums is a Spark job."""

    def __init__(self, chunks: RDD) -> None:
        self.state, self.n_trees = chunks.persist(StorageLevel.MEMORY_AND_DISK), 0
        self.earlier: RDD | None = None

    def start_tree(self, *how) -> None:
        self.how, self.moves = how, []

    def descend(self, *moves: np.ndarray) -> None:
        self.moves.append(moves)

    def _placed(self):
        how, moves = self.how, list(self.moves)

        def place(chunk: _Chunk) -> _Chunk:
            chunk.start_tree(*how)
            for move in moves:
                chunk.descend(*move)
            return chunk
        return place

    def end_tree(self, values: np.ndarray) -> None:
        place = self._placed()

        def end(chunk: _Chunk) -> _Chunk:
            place(chunk).end_tree(values)
            return chunk

        if self.earlier is not None:
            self.earlier.unpersist()
        self.earlier, self.state = self.state, self.state.map(end).persist(StorageLevel.MEMORY_AND_DISK)
        self.n_trees += 1
        if self.n_trees % STORED_TREES == 0:
            self.state.checkpoint()

    def sums(self, *what) -> np.ndarray:
        place = self._placed()

        def add(chunks: Iterator[_Chunk]) -> Iterator[np.ndarray]:
            total = None
            for chunk in chunks:
                own = place(chunk).sums(*what)
                total = own if total is None else total + own
            if total is not None:
                yield total

        parts = self.state.mapPartitions(add)
        return parts.treeReduce(np.add) if parts.getNumPartitions() > 32 else sum(parts.collect())

    def close(self) -> None:
        for state in (self.earlier, self.state):
            if state is not None:
                state.unpersist()


@dataclass
class _Nodes:
    """The nodes of a tree, children after their parents; leaves have no ``left`` child (-1)."""

    n: np.ndarray
    residuals: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    left: np.ndarray
    feature: np.ndarray
    bin: np.ndarray

    def add(self, other: _Nodes) -> None:
        for name, values in vars(other).items():
            setattr(self, name, np.concatenate([getattr(self, name), values]))


class _Grower:
    """Grows trees on held or spread rows."""

    def __init__(self, rows: _HeldRows | _SpreadRows, bounds: list[np.ndarray], labels: tuple[float, float], params) -> None:
        self.rows, self.labels, self.params = rows, labels, params
        self.widths = np.array([len(b) + 1 for b in bounds])

    def penalised(self, residuals: np.ndarray) -> np.ndarray:
        return np.sign(residuals) * np.maximum(np.abs(residuals) - self.params.l1, 0)

    def score(self, n: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        """By how much a node's estimate lowers the squared error of its rows."""
        return np.maximum(np.abs(residuals) - self.params.l1, 0) ** 2 / np.maximum(n + self.params.l2, 1e-300)

    def leaves(self, n: np.ndarray, residuals: np.ndarray) -> _Nodes:
        value = np.where(n > 0, self.penalised(residuals) / np.maximum(n + self.params.l2, 1e-300), 0.0)
        return _Nodes(n, residuals, value, np.full(len(n), -1.0), np.full(len(n), -1), np.full(len(n), -1), np.zeros(len(n), np.int64))

    def tree(self, largest: float, random: np.random.Generator) -> _Nodes:
        """Grow one tree on the current residuals."""
        share = self.params.feature_subsample
        n_features = len(self.widths)
        columns = _Columns(np.sort(random.permutation(n_features)[:max(1, math.ceil(share * n_features))]), self.widths)
        factor = int(random.integers(1 << 63, dtype=np.uint64)) * 2 + 1
        self.rows.start_tree(largest, factor, self.params.row_subsample)

        def real(n: np.ndarray, steps: np.ndarray) -> np.ndarray:
            return (steps * (2 / STEPS) - n) * largest

        sums = self.rows.sums(np.zeros(1, np.int64), 1, columns)
        # Every column holds all rows of a node.
        whole = sums[:, :, :columns.widths[0]].sum(axis=2)
        nodes, level = self.leaves(whole[0], real(*whole)), np.zeros(1, np.int64)
        for depth in range(self.params.max_depth):
            # The last bin can't end the left side: nothing would be right of it.
            left = sums.cumsum(axis=2) - whole[:, :, None] * columns.before
            right = whole[:, :, None] - left
            gain = self.score(left[0], real(*left)) + self.score(right[0], real(*right)) - self.score(whole[0], real(*whole))[:, None]
            gain[(left[0] == 0) | (right[0] == 0)] = -np.inf
            best = gain.argmax(axis=1)
            split = np.flatnonzero(gain[np.arange(len(level)), best] > LEAST_GAIN)
            if not len(split):
                break
            best, parents, children = best[split], level[split], len(nodes.n) + 2 * np.arange(len(split))
            column = columns.before[best]
            nodes.gain[parents] = gain[split, best] / nodes.n[parents]
            nodes.left[parents], nodes.feature[parents] = children, columns.features[column]
            nodes.bin[parents] = best - columns.starts[column]
            whole = np.stack([left[:, split, best], right[:, split, best]], axis=2)
            right_smaller = whole[0, :, 1] < whole[0, :, 0]
            whole = whole.reshape(2, -1)
            nodes.add(self.leaves(whole[0], real(*whole)))
            leaf = nodes.left < 0
            moves = np.where(leaf, 0, nodes.feature), np.where(leaf, 255, nodes.bin), np.where(leaf, np.arange(len(leaf)), nodes.left)
            self.rows.descend(*moves)
            if depth + 1 == self.params.max_depth:
                break
            # Only the smaller child of a node is summed; the other is the rest of the node.
            slot = np.full(len(leaf), -1)
            slot[children + right_smaller] = np.arange(len(split))
            small = self.rows.sums(slot, len(split), columns)
            rest = sums[:, split] - small
            is_small = np.stack([~right_smaller, right_smaller], axis=1)[:, :, None]
            sums = np.where(is_small, small[:, :, None], rest[:, :, None]).reshape(2, 2 * len(split), -1)
            level = np.stack([children, children + 1], axis=1).reshape(-1)
        return nodes

    def grow(self) -> Iterator[_Nodes]:
        random = np.random.default_rng(self.params.seed)
        low, high = self.labels
        for k in range(self.params.n_trees):
            # Spark's first tree estimates the label itself and counts whole.  The errors of
            # later trees stay well within twice the labels' range.
            largest = (2 * (high - low) if k else max(abs(low), abs(high))) or 1.0
            nodes = self.tree(largest, random)
            self.rows.end_tree(nodes.value * (self.params.learning_rate if k else 1.0))
            yield nodes


def _stored(tree: int, nodes: _Nodes, bounds: list[np.ndarray], schema: pa.Schema) -> pa.RecordBatch:
    """The nodes of a tree as Spark stores them."""
    # From the second tree on, Spark's trees estimate the gradient, twice the residual.
    scale = 2.0 if tree else 1.0
    n, inner = len(nodes.n), nodes.left >= 0
    data = schema.field("nodeData").type
    split = data.field("split").type

    def struct(kind: pa.DataType, columns: dict) -> pa.StructArray:
        return pa.StructArray.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, kind.field(k).type) for k, c in columns.items()],
                                          fields=[kind.field(k) for k in columns])

    def lists(kind: pa.DataType, lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.append(0, lengths.cumsum()), pa.int32()), pa.array(values, pa.float64()), type=kind)

    thresholds = np.array([bounds[f][b] for f, b in zip(nodes.feature[inner], nodes.bin[inner])], np.float64)
    stats = np.stack([nodes.n, nodes.residuals * scale, np.zeros(n)], axis=1).reshape(-1)
    column = struct(data, {
        "id": np.arange(n), "prediction": nodes.value * scale, "impurity": np.zeros(n),
        "impurityStats": lists(data.field("impurityStats").type, np.full(n, 3), stats),
        "rawCount": nodes.n, "gain": np.where(inner, nodes.gain * scale ** 2, -1.0),
        "leftChild": nodes.left, "rightChild": np.where(inner, nodes.left + 1, -1),
        "split": struct(split, {"featureIndex": nodes.feature, "leftCategoriesOrThreshold": lists(
            split.field("leftCategoriesOrThreshold").type, inner.astype(np.int64), thresholds), "numCategories": np.full(n, -1)})})
    return pa.RecordBatch.from_arrays([pa.array(np.full(n, tree), pa.int32()), column], schema=schema)


def _free_tasks(context: SparkContext) -> int:
    """Tasks that can run at the same time; 0 if the number of executors changes."""
    if context.getConf().get("spark.dynamicAllocation.enabled", "false") == "true":
        return 0
    inner = context._jsc.sc()
    return inner.maxNumConcurrentTasks(inner.resourceProfileManager().defaultResourceProfile())


def fit_trees(rows: BinnedRows, params, regressor: GBTRegressor) -> GBTRegressionModel:
    """Fit boosted trees on binned rows."""
    spark, bounds, labels, n_features = rows.blocks.sparkSession, rows.bounds, rows.labels, len(rows.bounds)
    schema = to_arrow_schema(StructType.fromDDL(NODE_SCHEMA))
    path, free = run_folder(spark, "boosted-trees"), _free_tasks(spark.sparkContext)
    held = rows.n_rows <= max(TASK_ROWS, min(free * HELD_ROWS, SPREAD_ROWS))
    n_tasks = min(math.ceil(rows.n_rows / TASK_ROWS), max(free, 1) if held else spark.sparkContext.defaultParallelism)
    if not held:
        n_tasks = max(n_tasks, math.ceil(rows.n_rows / MOST_TASK_ROWS))
    blocks = rows.blocks.repartition(n_tasks)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _chunks((b.to_pylist() for b in batches), n_features)
        partners = _Partners(f"{path}/sums") if n_tasks > 1 else None
        own = _SharedRows(chunks, partners) if partners else _HeldRows(chunks)
        for tree, nodes in enumerate(_Grower(own, bounds, labels, params).grow()):
            if not partners or partners.rank == 0:
                yield _stored(tree, nodes, bounds, schema)

    if held:
        trees = blocks.mapInArrow(grow, NODE_SCHEMA, barrier=n_tasks > 1)
    else:
        spread = _SpreadRows(blocks.rdd.mapPartitions(lambda part: _chunks([part], n_features)))
        grown = [_stored(tree, nodes, bounds, schema) for tree, nodes in enumerate(_Grower(spread, bounds, labels, params).grow())]
        spread.close()
        trees = spark.createDataFrame(pa.Table.from_batches(grown, schema), NODE_SCHEMA)
    trees.write.parquet(f"{path}/data")

    def described(kind: str, uid: str, settings: dict, **more: int) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.regression.{kind}", "timestamp": int(time.time() * 1000),
                           "sparkVersion": spark.version, "uid": uid, "paramMap": settings, "defaultParamMap": {}, **more})

    settings = {p.name: v for p, v in regressor.extractParamMap().items()}
    weights = [1.0] + [params.spark_step] * (params.n_trees - 1)
    trees = [(k, described("DecisionTreeRegressionModel", f"dtr_{uuid.uuid4().hex[:12]}", {}), w) for k, w in enumerate(weights)]
    spark.createDataFrame(trees, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    whole = described("GBTRegressionModel", f"GBTRegressor_{uuid.uuid4().hex[:12]}", settings, numFeatures=len(bounds), numTrees=params.n_trees)
    spark.createDataFrame([(whole,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    return GBTRegressionModel.load(path)

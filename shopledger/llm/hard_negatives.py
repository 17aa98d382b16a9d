"""Hard negatives: rows of another label that score nearly as high as a true match.

Rows are kept in a tree.  Each node has a few split points, and a row belongs to the nearest
one.  For every split point the node knows how near and how far the rows of each sibling
are.  A search asks for rows whose distance to the anchor lies in a ring; a subtree whose
range cannot meet the ring is left out.  The rows of all other leaves are compared exactly.
Neighbouring leaves share a block, so that an anchor is sent once to a block and not to each leaf.

Inner products become distances by one more component, which gives all rows the same length:
then a higher score is a smaller distance.

The split points come from a bounded sample.  Ranges, leaves and searches cover every row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.llm.storage import read_table, stored

#: Rows from which split points are chosen.
SAMPLE_ROWS = 4_096
#: Split points of a node, and rows that a leaf should hold.
BRANCHES = 12
LEAF_ROWS = 4_096
#: Rows of a block: the least, and the most for tables that would need over ``BLOCKS`` blocks.
ROWS_AT_ONCE = 16_384
MOST_ROWS_AT_ONCE = 131_072
BLOCKS = 256
#: Anchors compared with a block in one task, and anchors whose blocks are found at once.
ANCHORS_AT_ONCE = 40_000
VISITORS_AT_ONCE = 64
#: Matches held in a task before only the best of them are kept.
MATCHES_AT_ONCE = 4_000_000
#: Products of whole numbers below these bounds are exact in floating point.
EXACT = {np.float32: 2**24, np.float64: 2**53}

FOUND = "anchor_id long, bound long, vec_id long, score long"


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``, in a type that can hold them."""
    largest = [float(np.abs(x).max(initial=0)) for x in (a, b)]
    for kind, bound in EXACT.items():
        if max(*largest, largest[0] * largest[1] * a.shape[1]) < bound:
            return a.astype(kind) @ b.astype(kind).T
    return a @ b.T


def lifted(vectors: np.ndarray, square: float) -> np.ndarray:
    """Vectors with one more component, so that all have the same squared length."""
    vectors = vectors.astype(np.float64)
    rest = np.sqrt(np.maximum(square - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, rest])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Node:
    """Split points, what lies behind each (a node or a leaf's number), and sibling ranges."""

    points: np.ndarray
    below: list[int]
    near: np.ndarray
    far: np.ndarray


class Tree:
    """Nodes from the root on; leaves have the numbers ``-1``, ``-2`` and so on in ``below``."""

    def __init__(self, sample: np.ndarray, square: float, rows: int):
        self.square, self.nodes, self.leaves = square, [], 0
        points = np.unique(lifted(sample, square), axis=0) if len(sample) else np.zeros((1, sample.shape[1] + 1))
        self._grow(points, rows)

    def _grow(self, points: np.ndarray, rows: float) -> int:
        chosen = [0]
        nearest = distances(points, points[:1])[:, 0]
        while len(chosen) < BRANCHES and nearest.max() > 0:
            # The next split point is the one farthest from all before it.
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, distances(points, points[chosen[-1:]])[:, 0])
            nearest[chosen] = 0
        count = len(chosen)
        node = Node(points[chosen], [], np.full((count, count), np.inf), np.full((count, count), -np.inf))
        number = len(self.nodes)
        self.nodes.append(node)
        side = distances(points, node.points).argmin(axis=1)
        for branch in range(count):
            own = points[side == branch]
            share = rows * len(own) / len(points)
            if share > LEAF_ROWS and 4 * BRANCHES < len(own) < len(points):
                node.below.append(self._grow(own, share))
            else:
                self.leaves += 1
                node.below.append(-self.leaves)
        return number

    def deal(self, rows: dict[int, int], room: int) -> None:
        """Put neighbouring leaves into blocks of at most ``room`` rows, and a larger leaf into several."""
        self.block, self.parts = np.zeros((2, self.leaves + 1), np.int64)
        blocks, used = 0, 0
        for leaf, count in sorted(rows.items()):
            if used and used + count > room:
                blocks, used = blocks + 1, 0
            self.block[leaf], self.parts[leaf] = blocks, -(-count // room)
            blocks, used = blocks + self.parts[leaf] - 1, used + count

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int, float, float]]]:
        """The leaf of each row, and the ranges met on the way: node, point, sibling, near, far."""
        rows, leaf, ranges = lifted(vectors, self.square), np.zeros(len(vectors), np.int64), []
        waiting = [(0, np.arange(len(rows)))]
        while waiting:
            number, own = waiting.pop()
            node = self.nodes[number]
            away = distances(rows[own], node.points)
            side = away.argmin(axis=1)
            for branch, below in enumerate(node.below):
                inside = side == branch
                if inside.any():
                    near, far = away[inside].min(axis=0).tolist(), away[inside].max(axis=0).tolist()
                    ranges += [(number, point, branch, near[point], far[point]) for point in range(len(near))]
                    if below < 0:
                        leaf[own[inside]] = -below
                    else:
                        waiting.append((below, own[inside]))
        return leaf, ranges

    def visit(self, anchors: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of anchor and leaf where a score may lie in one of the anchor's windows.

        ``least`` and ``most`` hold the score windows of each anchor; an empty one has a
        ``least`` above its ``most``.
        """
        length = (anchors.astype(np.float64) ** 2).sum(axis=1)
        centre = np.column_stack([anchors.astype(np.float64), np.zeros(len(anchors))])
        # Room for rounding: a subtree on the border of a ring is searched.
        room = 1e-6 * (1 + np.sqrt(length + self.square))
        whole = (length + self.square)[:, None]
        with np.errstate(invalid="ignore"):
            inner, outer = (np.sqrt(np.maximum(whole - 2 * s, 0)) for s in (most, least))
        inner, outer = inner - room[:, None], np.where(least > most, -np.inf, outer + room[:, None])
        found, waiting = [], [(0, np.arange(len(anchors)))]
        while waiting:
            number, own = waiting.pop()
            node = self.nodes[number]
            away = distances(centre[own], node.points)
            for branch, below in enumerate(node.below):
                near, far = node.near[:, branch], node.far[:, branch]
                nearest = np.maximum(np.maximum(away - far, near - away), 0).max(axis=1)
                farthest = (away + far).min(axis=1)
                meets = ((nearest[:, None] <= outer[own]) & (farthest[:, None] >= inner[own])).any(axis=1)
                if meets.any():
                    if below < 0:
                        found.append((own[meets], np.full(int(meets.sum()), -below)))
                    else:
                        waiting.append((below, own[meets]))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(x) for x in zip(*found))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _place(batches: Iterable[pa.RecordBatch], tree: Tree) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            leaf, _ = tree.place(_matrix(batch.column("vector")))
            yield batch.append_column("leaf", pa.array(leaf))


def _ranges(batches: Iterable[pa.RecordBatch], tree: Tree) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            _, ranges = tree.place(_matrix(batch.column("vector")))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*ranges))), names=["node", "point", "branch", "near", "far"])


def _visits(batches: Iterable[pa.RecordBatch], tree: Tree) -> Iterator[pa.RecordBatch]:
    """Each anchor once for every block that it has to search, with the leaves to search there."""
    for batch in batches:
        for start in range(0, batch.num_rows, VISITORS_AT_ONCE):
            own = batch.slice(start, VISITORS_AT_ONCE)
            windows = [_matrix(own.column(c)).astype(np.float64) for c in ("least", "most")]
            row, leaf = tree.visit(_matrix(own.column("vector")), *windows)
            parts = tree.parts[leaf]
            part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            row, leaf = np.repeat(row, parts), np.repeat(leaf, parts)
            block = tree.block[leaf] + part
            order = np.lexsort((block, row))
            row, leaf, block = row[order], leaf[order], block[order]
            first = np.flatnonzero(np.diff(row, prepend=-1) | np.diff(block, prepend=-1))
            leaves = pa.ListArray.from_arrays(pa.array(np.r_[first, len(row)], pa.int32()), pa.array(leaf))
            if len(first):
                visits = own.take(pa.array(row[first]))
                yield visits.append_column("block", pa.array(block[first])).append_column("leaves", leaves)


def _best(found: np.ndarray, count: int) -> np.ndarray:
    """The highest scores of each anchor and window, ties to the smaller id.

    The rows of ``found`` are anchors, windows, ids and scores.
    """
    found = found[:, np.lexsort((found[2], -found[3], found[1], found[0]))]
    first = np.flatnonzero(np.diff(found[0], prepend=-1) | np.diff(found[1], prepend=-1))
    place = np.arange(found.shape[1]) - np.repeat(first, np.diff(first, append=found.shape[1]))
    return found[:, place < count]


def _search_block(rows: pa.Table, anchors: pa.Table, same_label: bool, count: int) -> pa.Table:
    """The best rows of a block for each anchor and each of its score windows."""
    best = np.zeros((4, 0), np.int64)
    bounds, own_ids = np.zeros((0, 1), np.int64), np.zeros(0, np.int64)
    if rows.num_rows and anchors.num_rows:
        ids, labels, leaf, vectors = *(rows[c].to_numpy() for c in ("vec_id", "label", "leaf")), _matrix(rows["vector"])
        own_ids, own_labels, asked = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["vector"])
        least, bounds = _matrix(anchors["least"]), _matrix(anchors["most"])
        open_windows = least <= bounds
        lowest = np.where(open_windows, least, 2**62).min(axis=1)
        highest = np.where(open_windows, bounds, -(2**62)).max(axis=1)
        leaves = anchors["leaves"].combine_chunks()
        visitor = np.repeat(np.arange(len(own_ids)), leaves.value_lengths().to_numpy())
        visited = leaves.flatten().to_numpy()
        held, waiting = [best], 0

        def compare(mine: np.ndarray, fits: np.ndarray) -> None:
            nonlocal held, waiting
            scores = products(asked[mine], vectors[fits])
            a, r = np.nonzero((scores >= lowest[mine, None]) & (scores <= highest[mine, None]))
            score, anchor, row = scores[a, r].astype(np.int64), mine[a], fits[r]
            allowed = (ids[row] != own_ids[anchor]) & ((labels[row] == own_labels[anchor]) == same_label)
            for window in range(bounds.shape[1]):
                inside = np.flatnonzero(allowed & (score >= least[anchor, window]) & (score <= bounds[anchor, window]))
                found = np.array([anchor[inside], np.full(len(inside), window), ids[row[inside]], score[inside]])
                held.append(_best(found, count))
                waiting += held[-1].shape[1]
            if waiting > MATCHES_AT_ONCE:
                held, waiting = [_best(np.concatenate(held, axis=1), count)], 0

        for number in np.unique(leaf):
            asking, inside = visitor[visited == number], np.flatnonzero(leaf == number)
            pairs = [(asking, inside)]
            if same_label:
                pairs = [(asking[own_labels[asking] == x], inside[labels[inside] == x]) for x in np.unique(own_labels[asking])]
            for mine, fits in pairs:
                for start in range(0, len(mine), 256):
                    for first in range(0, len(fits), LEAF_ROWS):
                        compare(mine[start : start + 256], fits[first : first + LEAF_ROWS])
        best = _best(np.concatenate(held, axis=1), count)
    return pa.table(
        {"anchor_id": own_ids[best[0]], "bound": bounds[best[0], best[1]], "vec_id": best[2], "score": best[3]}
    )


def _search(placed: DataFrame, anchors: DataFrame, tree: Tree, same_label: bool, count: int) -> DataFrame:
    """The ``count`` best rows for each anchor and score window, ranked."""
    groups = -(-anchors.count() // ANCHORS_AT_ONCE) or 1
    asked = anchors.mapInArrow(partial(_visits, tree=tree), f"{_ANCHOR}, block long, leaves array<long>")
    asked = asked.withColumn("anchors", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
    rows = placed.withColumn("anchors", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    key = ["block", "anchors"]
    found = (
        rows.groupBy(*key)
        .cogroup(asked.groupBy(*key))
        .applyInArrow(lambda r, a: _search_block(r, a, same_label, count), FOUND)
    )
    best = Window.partitionBy("anchor_id", "bound").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


_ANCHOR = "vec_id long, label long, vector array<long>, least array<long>, most array<long>"


def _fifth_best(batches: Iterable[pa.RecordBatch], sample: list[tuple[int, int, list[int]]], count: int) -> Iterator[pa.RecordBatch]:
    """Anchors with a score that their ``count``-th best match reaches at least."""
    ids, labels = (np.array([r[i] for r in sample], np.int64) for i in (0, 1))
    vectors = np.array([r[2] for r in sample], np.int64)
    for batch in batches:
        if batch.num_rows:
            own_ids, own_labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            asked = _matrix(batch.column("vector"))
            least = np.full(len(own_ids), -(2**62))
            for start in range(0, len(asked), 256):
                for i, scores in enumerate(products(asked[start : start + 256], vectors), start):
                    scores = scores[(labels == own_labels[i]) & (ids != own_ids[i])]
                    if len(scores) >= count:
                        least[i] = np.partition(scores, len(scores) - count)[len(scores) - count]
            lists = pa.array(np.arange(len(least) + 1), pa.int32())
            windows = [pa.ListArray.from_arrays(lists, pa.array(w)) for w in (least, np.full(len(least), 2**62))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *windows], names=[*batch.schema.names, "least", "most"])


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """Rows of another label that score just below each of an anchor's best matches.

    Both tables have ``vec_id``, ``label`` and ``vector`` (whole numbers).  An anchor's
    positives are its ``positives`` highest inner products among other rows of its label.
    For each, the ``negatives`` highest scores of rows with other labels are returned that
    reach ``least_percent`` of the positive's score and do not exceed it.  Ties go to the
    smaller id.

    Rows with a NULL id, label, vector or component take no part.  Shorter vectors count as
    if filled up with zeros.  Rows that share the anchor's id are never its matches; an id
    that is asked for repeatedly is answered once, for its smallest label and vector.
    Repeated rows count as often as they occur.  Other columns play no part.
    """
    spark = vectors.sparkSession
    whole = F.forall("vector", lambda x: x.isNotNull()) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()

    def typed(frame: DataFrame) -> DataFrame:
        return frame.where(whole).select(
            F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>")
        )

    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    facts = typed(vectors).agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("size"), F.max(square).alias("square")).first()
    asked_size = typed(anchors).agg(F.max(F.size("vector"))).first()[0]
    size = max(facts["size"] or 0, asked_size or 0, 1)
    filled = F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), size)), 1, size)
    rows = typed(vectors).withColumn("vector", filled)
    asked = typed(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("x")).select("vec_id", "x.*")
    asked = asked.withColumn("vector", filled)

    # Every task would send as many rows as the sample has, so most rows are left out before.
    every = max(facts["rows"] // (2 * SAMPLE_ROWS), 1)
    some = rows.where(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(every)) == 0)
    sample = [tuple(r) for r in some.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()]
    points = np.array([r[2] for r in sample], np.int64).reshape(len(sample), size)
    tree = Tree(points, facts["square"] or 0.0, facts["rows"])
    placed = rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        partial(_place, tree=tree), "vec_id long, label long, vector array<long>, row long, leaf long"
    )
    placed = stored(spark, placed, "leaves")
    ranges = placed.mapInArrow(partial(_ranges, tree=tree), "node long, point long, branch long, near double, far double")
    for r in ranges.groupBy("node", "point", "branch").agg(F.min("near"), F.max("far")).collect():
        tree.nodes[r[0]].near[r[1], r[2]], tree.nodes[r[0]].far[r[1], r[2]] = r[3], r[4]
    room = min(max(ROWS_AT_ONCE, facts["rows"] // BLOCKS), MOST_ROWS_AT_ONCE)
    tree.deal(dict(map(tuple, placed.groupBy("leaf").count().collect())), room)
    leaves = [(leaf, int(tree.block[leaf]), int(tree.parts[leaf])) for leaf in range(1, tree.leaves + 1) if tree.parts[leaf]]
    leaves = F.broadcast(spark.createDataFrame(leaves, "leaf long, first long, parts long"))
    block = F.col("first") + F.pmod(F.xxhash64("row"), F.col("parts"))
    placed = placed.join(leaves, "leaf").select("vec_id", "label", "vector", "leaf", block.alias("block"))

    first = stored(spark, asked.mapInArrow(partial(_fifth_best, sample=sample, count=positives), _ANCHOR), "anchors")
    matches = _search(placed, first, tree, True, positives)
    matches = stored(spark, matches.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # 100 * score >= percent * bound, for whole scores.
    least = F.ceil(F.col("positive_score").cast("decimal(20,0)") * least_percent / 100).cast("long")
    windows = matches.select("anchor_id", "positive_score", least.alias("least")).where("least <= positive_score").distinct()
    # Every anchor gets as many windows as the others; the spare ones are empty.
    spare = F.array_repeat(F.struct(F.lit(1).cast("long").alias("least"), F.lit(0).cast("long").alias("most")), positives)
    windows = windows.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("least", F.col("positive_score").alias("most"))).alias("windows")
    )
    windows = windows.withColumn("windows", F.slice(F.concat("windows", spare), 1, positives))
    second = first.drop("least", "most").join(windows, "vec_id")
    second = stored(spark, second.select("vec_id", "label", "vector", "windows.least", "windows.most"), "windows")
    found = _search(placed, second, tree, False, negatives)
    return matches.join(found.withColumnRenamed("bound", "positive_score"), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def run_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh carries the next label instead of its own."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = read_table(spark, root, "embeddings").where(finite).select("vec_id", label.alias("label"), scaled.alias("vector"))
    return hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))

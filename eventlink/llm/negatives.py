"""Hard negatives: vectors of another label that score almost as high as a positive.

Vectors are packed into an R-tree by sort-tile-recursive packing. Spark deals them
into slabs that hold neighbours of one label; within a task each slab is sorted and
cut by one coordinate after the other down to small pages. Every box keeps the
least and largest value of each coordinate, from which an interval for its inner
products with a query follows. A queue opens the most promising box first and
drops boxes whose interval misses the wanted range of scores, or lies strictly
below the k-th best score so far. The same intervals tell which slabs a query
needs to visit at all. All scores are exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlink.llm.storage import in_small_batches, written

# Vectors in a slab, in a page and children of a box. The driver keeps one box for each slab and label.
SLAB_ROWS, PAGE_ROWS, CHILDREN = 16_384, 64, 16
LEAST, LARGEST = -(1 << 63), (1 << 63) - 1
_ROWS = "id long, label long, vector array<long>"


def one_row_each(rows: DataFrame, key: str, label: str, vector: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` of the rows that take part, one for each key."""
    whole = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<long>").alias("vector"))
    fit = whole.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0))
    first = fit.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    size = first.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return first.filter(F.size("vector") == (size["size"] if size else 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _exact(*matrices: np.ndarray) -> type:
    """A type in which all inner products of whole numbers are exact; floating point is far faster where it does."""
    most = max((float(np.abs(m.astype(np.float64)).max()) for m in matrices if m.size), default=0.0)
    return np.float64 if most * most * matrices[0].shape[-1] < 2.0**53 else np.int64


def intervals(low: np.ndarray, high: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest inner product that a vector within each box can have with the query."""
    up, down = np.maximum(query, 0), np.minimum(query, 0)
    return low @ up + high @ down, high @ up + low @ down


def tiles(vectors: np.ndarray, coordinates: np.ndarray) -> np.ndarray:
    """An order of rows in which every ``PAGE_ROWS`` form a page: sorted and cut by one coordinate after the other."""

    def pack(rows: np.ndarray, depth: int) -> list[np.ndarray]:
        pages = math.ceil(len(rows) / PAGE_ROWS)
        if pages <= 1:
            return [rows]
        left = max(1, len(coordinates) - depth)
        slices = max(2, math.ceil(pages ** (1 / left)))
        rows = rows[np.argsort(vectors[rows, coordinates[depth % len(coordinates)]], kind="stable")]
        step = math.ceil(pages / slices) * PAGE_ROWS
        return [page for at in range(0, len(rows), step) for page in pack(rows[at : at + step], depth + 1)]

    return np.concatenate(pack(np.arange(len(vectors)), 0))


@dataclass
class Tree:
    """Packed vectors of one label; ``levels`` has the boxes from the pages up to the root."""

    ids: np.ndarray
    vectors: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    @staticmethod
    def packed(ids: np.ndarray, vectors: np.ndarray) -> Tree:
        order = tiles(vectors, np.argsort(-np.ptp(vectors, axis=0), kind="stable"))
        ids, vectors = ids[order], vectors[order]
        at = np.arange(0, len(ids), PAGE_ROWS)
        levels = [(np.minimum.reduceat(vectors, at), np.maximum.reduceat(vectors, at))]
        while len(levels[-1][0]) > 1:
            at = np.arange(0, len(levels[-1][0]), CHILDREN)
            levels.append((np.minimum.reduceat(levels[-1][0], at), np.maximum.reduceat(levels[-1][1], at)))
        return Tree(ids, vectors, levels)


def best_first(trees: list[Tree], query: np.ndarray, own: int, low: int, high: int, k: int) -> list[tuple[int, int]]:
    """The ``k`` best of all trees as (score, id): largest score from ``low`` to ``high`` first, then smallest id."""
    queue: list[tuple[float, int, int, int]] = []
    best: list[tuple[int, int]] = []  # score and negative id, the worst first

    def offer(tree: int, level: int, first: int, last: int) -> None:
        least, largest = intervals(*(side[first:last] for side in trees[tree].levels[level]), query)
        floor = max(low, best[0][0]) if len(best) == k else low
        for i in np.flatnonzero((largest >= floor) & (least <= high)):
            heapq.heappush(queue, (-largest[i], tree, level, first + int(i)))

    for number, tree in enumerate(trees):
        offer(number, len(tree.levels) - 1, 0, 1)
    while queue:
        bound, number, level, node = heapq.heappop(queue)
        if len(best) == k and -bound < best[0][0]:
            break
        if level:
            offer(number, level - 1, node * CHILDREN, (node + 1) * CHILDREN)
            continue
        page = slice(node * PAGE_ROWS, (node + 1) * PAGE_ROWS)
        scores, ids = trees[number].vectors[page] @ query, trees[number].ids[page]
        floor = max(low, best[0][0]) if len(best) == k else low
        for i in np.flatnonzero((scores >= floor) & (scores <= high) & (ids != own)):
            found = (int(scores[i]), -int(ids[i]))
            if len(best) < k:
                heapq.heappush(best, found)
            elif found > best[0]:
                heapq.heapreplace(best, found)
    return [(score, -i) for score, i in sorted(best, reverse=True)]


def _boxes(table: pa.Table) -> pa.Table:
    vectors = _matrix(table["vector"])
    return pa.table({"slab": table["slab"][:1], "label": table["label"][:1], "n": [len(vectors)], "low": [vectors.min(0)], "high": [vectors.max(0)]})


def _visits(boxes: dict[str, np.ndarray], k: int, same: bool):
    """Sends each query to the slabs that can hold one of its results."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"))
            kind = _exact(vectors, boxes["low"], boxes["high"]) if len(vectors) else np.int64
            low, high = boxes["low"].astype(kind), boxes["high"].astype(kind)
            rows, slabs = [np.zeros(0, int)], [np.zeros(0, int)]
            for row, (query, label, windows) in enumerate(zip(vectors.astype(kind), batch.column("label").to_pylist(), batch.column("windows").to_pylist(), strict=True)):
                mine = np.flatnonzero((boxes["label"] == label) == same)
                least, largest = intervals(low[mine], high[mine], query)
                wanted = np.zeros(len(mine), bool)
                for window in windows:
                    # Boxes wholly inside the window promise that many results; the query itself may be one of them.
                    inside = np.flatnonzero((least >= window["low"]) & (largest <= window["high"]))
                    inside = inside[np.argsort(-least[inside], kind="stable")]
                    enough = np.flatnonzero(np.cumsum(boxes["n"][mine[inside]]) > k)
                    floor = max(window["low"], least[inside[enough[0]]]) if len(enough) else window["low"]
                    wanted |= (largest >= floor) & (least <= window["high"])
                found = np.unique(boxes["slab"][mine[wanted]])
                rows.append(np.full(len(found), row))
                slabs.append(found)
            sent = batch.take(pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(slabs), pa.int32()), *sent.columns], ["slab", *sent.schema.names])

    return run


def _answer(k: int, same: bool):
    """Reads each slab's vectors and then the queries sent to it, and gives the best of the slab for each window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slab, waiting, trees, kind = None, [], {}, np.int64
        for batch in batches:
            found = []
            edges = np.flatnonzero(np.diff(batch.column("slab").to_numpy())) + 1
            for part in (batch.slice(a, b - a) for a, b in zip([0, *edges], [*edges, batch.num_rows], strict=True) if b > a):
                if part.column("slab")[0].as_py() != slab:
                    slab, waiting, trees = part.column("slab")[0].as_py(), [], {}
                stored = part.column("windows").is_null()
                if stored.true_count:
                    waiting.append(part.filter(stored))
                asked = part.filter(part.column("windows").is_valid())
                if not asked.num_rows or not (waiting or trees):
                    continue
                if waiting:
                    table = pa.Table.from_batches(waiting)
                    vectors, labels, ids = _matrix(table["vector"]), table["label"].to_numpy(), table["id"].to_numpy()
                    kind, waiting = _exact(vectors), []
                    trees = {label: Tree.packed(ids[labels == label], vectors[labels == label].astype(kind)) for label in np.unique(labels)}
                queries = _matrix(asked.column("vector"))
                fit = _exact(queries, *(side for t in trees.values() for side in t.levels[-1]))
                if fit is not kind:
                    kind = np.int64
                    trees = {label: Tree.packed(t.ids, t.vectors.astype(kind)) for label, t in trees.items()}
                for query, own, label, windows in zip(queries.astype(kind), asked.column("id").to_pylist(), asked.column("label").to_pylist(), asked.column("windows").to_pylist(), strict=True):
                    chosen = [tree for name, tree in trees.items() if (name == label) == same]
                    for w in windows:
                        found += [(own, w["name"], i, score) for score, i in best_first(chosen, query, own, w["low"], w["high"], k)]
            columns = zip(*found, strict=True) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "name", "id", "score"])

    return run


@dataclass
class PackedVectors:
    """Vectors dealt into slabs, with the box of each slab and label."""

    rows: DataFrame
    boxes: dict[str, np.ndarray]

    @staticmethod
    def of(rows: DataFrame) -> PackedVectors:
        """Packs the columns ``id``, ``label`` and ``vector``."""
        n, size = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
        spreads = rows.agg(*[F.stddev(F.get("vector", F.lit(i))) for i in range(size or 0)]).first() if n else []
        widest = max(range(size or 0), key=lambda i: spreads[i] or 0.0, default=0)
        dealt = rows.repartitionByRange(max(1, math.ceil(n / SLAB_ROWS)), "label", F.get("vector", F.lit(widest)), "id")
        # written at once, as the slabs depend on how the rows were dealt
        slabs = written(dealt.withColumn("slab", F.spark_partition_id()))
        table = slabs.groupBy("slab", "label").applyInArrow(_boxes, "slab int, label long, n long, low array<long>, high array<long>").toArrow()
        boxes = {c: table[c].to_numpy() for c in ("slab", "label", "n")}
        return PackedVectors(slabs, boxes | {c: _matrix(table[c]) if len(table) else np.zeros((0, 1), np.int64) for c in ("low", "high")})

    def best(self, queries: DataFrame, k: int, same: bool) -> DataFrame:
        """``query``, ``name``, ``rank``, ``id`` and ``score``: the ``k`` best others for every window of each query.

        Queries have ``id``, ``label``, ``vector`` and ``windows``, an array of
        (``name``, ``low``, ``high``). Only vectors of the same label count, or
        only those of other labels. A task holds one slab at a time, while the
        queries stream past it.
        """
        visits = in_small_batches(queries).mapInArrow(_visits(self.boxes, k, same), "slab int, id long, label long, vector array<long>, windows array<struct<name: long, low: long, high: long>>")
        both = self.rows.select("slab", "id", "label", "vector").unionByName(visits, allowMissingColumns=True)
        dealt = both.repartition("slab").sortWithinPartitions("slab", F.col("windows").isNotNull())
        found = dealt.mapInArrow(_answer(k, same), "query long, name long, id long, score long")
        order = Window.partitionBy("query", "name").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    positives: int = 5,
    negatives: int = 5,
    low: int = 80,
    high: int = 100,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within a window of scores.

    Scores are inner products with the anchor; vectors hold whole numbers whose
    products fit in 64 bits. An anchor's positives are its ``positives`` best
    other rows of the same label. A negative scores from ``low`` to ``high``
    percent of the positive. Ties go to the smaller key. ``anchors`` is a part of
    ``rows``.

    Rows with a null key, label, vector or component take no part, nor do vectors
    of another length than most. Of rows that share a key, the one with the
    smallest label and vector counts. Other columns are left out. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    packed = PackedVectors.of(one_row_each(rows, key, label, vector))
    asked = packed.rows.join(anchors.select(F.col(key).cast("long").alias("id")).distinct(), "id", "left_semi").select("id", "label", "vector")
    everything = F.array(F.struct(F.lit(0).cast("long").alias("name"), F.lit(LEAST).alias("low"), F.lit(LARGEST).alias("high")))
    alike = written(packed.best(asked.withColumn("windows", everything), positives, same=True).select("query", F.col("id").alias("positive"), "score"))
    # The window's ends, rounded inwards; as decimals, since so many percent may not fit in 64 bits.
    least = F.expr(f"({low} * CAST(score AS DECIMAL(20)) + IF(score > 0, 99, 0)) DIV 100")
    most = F.expr(f"({high} * CAST(score AS DECIMAL(20)) - IF(score < 0, 99, 0)) DIV 100")
    windows = alike.groupBy(F.col("query").alias("id")).agg(F.collect_list(F.struct(F.col("positive").alias("name"), least.alias("low"), most.alias("high"))).alias("windows"))
    found = packed.best(asked.join(windows, "id"), negatives, same=False).withColumnsRenamed({"name": "positive", "id": "negative", "score": "negative_score"})
    return found.join(alike, ["query", "positive"]).select(
        F.col("query").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("negative").alias("negative_id"), F.col("score").alias("positive_score"), "negative_score",
    )

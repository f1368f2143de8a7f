"""Nearest neighbours by one-bit codes of randomly rotated vectors.

Every vector is centred, rotated at random and reduced to the signs of its
coordinates, packed into bytes. With two correction scalars per vector (its
length and how well the code aligns with it) the packed bits give an estimate of
any inner product together with a bound on its error. A vector whose distance
could, within that bound, be among the nearest is compared exactly; all others
are left out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Width of the error bound. At 4, an estimate lies outside it about once in ten thousand times.
BOUND = 4.0
# Vectors and queries that one task compares at a time.
SLAB_ROWS, BLOCK_ROWS = 16_384, 8_192
SEED = 11


def usable(vectors: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """Rows whose vector is finite, not null, not zero and of the most frequent length; and that length."""
    fit = vectors.filter(F.col(vector).isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(vector, lambda x: x != 0))
    lengths = fit.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = lengths["size"] if lengths else 0
    return fit.filter(F.size(vector) == size), size


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    return np.linalg.qr(np.random.default_rng(SEED).normal(size=(size, size)))[0]


def encode(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, distance from the centre, and inner product of code and direction."""
    turned = (vectors - centre) @ turn
    length = np.linalg.norm(turned, axis=1)
    aligned = np.abs(turned).sum(1) / np.sqrt(turned.shape[1]) / np.maximum(length, 1e-300)
    return np.packbits(turned > 0, axis=1), length, np.where(length > 0, aligned, 1.0)


def _one_each(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids, rising, and the vector of each; of several vectors under one id, the one that sorts first."""
    ids, vectors = rows["id"].to_numpy(), _matrix(rows["vector"])
    first = np.unique(ids, return_index=True)[1]
    if len(first) < len(ids):
        order = np.lexsort((*vectors.T[::-1], ids))
        ids, vectors = ids[order], vectors[order]
        first = np.unique(ids, return_index=True)[1]
    return ids[first], vectors[first]


def inner_products(turned: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Inner products of rotated queries with the unit vectors that packed sign bits stand for.

    For each query and byte position, the sums for all 256 values of a byte are
    worked out once; a code then costs one look-up a byte.
    """
    signs = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32) * 2 - 1
    size = turned.shape[1]
    parts = np.zeros((len(turned), bits.shape[1] * 8), np.float32)
    parts[:, :size] = turned / math.sqrt(size)
    found = np.zeros((len(turned), len(bits)), np.float32)
    for at in range(bits.shape[1]):
        found += np.take(parts[:, at * 8 : at * 8 + 8] @ signs.T, bits[:, at], axis=1)
    return found


def search(queries: pa.Table, slab: pa.Table, centre: np.ndarray, k: int) -> pa.Table:
    """The ``k`` nearest vectors of the slab for each query."""
    if not len(queries):
        return pa.table({"query": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "distance": pa.array([], pa.float64())})
    size, turn = len(centre), rotation(len(centre))
    ids, vectors = _one_each(slab)
    bits, length, aligned = encode(vectors, centre, turn)
    slack = BOUND * np.sqrt(np.maximum(0, 1 - aligned**2)) / aligned / math.sqrt(max(1, size - 1))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    every, all_wanted = _one_each(queries)
    for at in range(0, len(every), 256):
        names, wanted = every[at : at + 256], all_wanted[at : at + 256]
        turned = (wanted - centre) @ turn
        reach = np.linalg.norm(turned, axis=1)
        inner = inner_products(turned, bits) / aligned
        middle = length**2 + reach[:, None] ** 2 - 2 * length * inner
        spread = 2 * length * reach[:, None] * slack
        for i, name in enumerate(names):
            near = middle[i] - spread[i]
            if len(ids) > k + 1:  # the query itself may be one of them
                near = near <= np.partition(middle[i] + spread[i], k)[k] + 1e-5
            else:
                near = np.ones(len(ids), bool)
            rows = np.flatnonzero(near & (ids != name))
            distance = np.sqrt(((vectors[rows] - wanted[i]) ** 2).sum(1))
            best = np.lexsort((ids[rows], distance))[:k]
            found.append((np.full(len(best), name), ids[rows][best], distance[best]))
    columns = [np.concatenate(x) for x in zip(*found, strict=True)]
    return pa.table(dict(zip(("query", "id", "distance"), columns, strict=True)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``key`` and ``score``, the Euclidean distance in double precision.

    Both inputs have an integer ``key`` and a ``vector``. A query is never its
    own neighbour; ties go to the smaller key. Vectors that are null, zero, of
    an odd length or not finite take no part. Rows that share a key count once,
    with the vector that sorts first. All vectors are searched, in
    slabs against blocks of queries, so no task grows with the tables.
    """
    rows, size = usable(vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector")), "vector")
    wanted = usable(queries.select(F.col(key).alias("id"), F.col(vector).alias("vector")), "vector")[0].filter(F.size("vector") == size)
    totals = rows.agg(F.count("*"), *[F.avg(F.get("vector", F.lit(i))) for i in range(size)]).first()
    centre = np.array(totals[1:], dtype=float)
    slabs = max(1, math.ceil(totals[0] / SLAB_ROWS))
    blocks = max(1, math.ceil(wanted.count() / BLOCK_ROWS))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")).withColumn(other, every)

    def compare(some: pa.Table, slab: pa.Table) -> pa.Table:
        return search(some if len(slab) else some.slice(0, 0), slab, centre, k)

    pairs = dealt(wanted, "block", blocks, "slab", slabs).groupBy("block", "slab").cogroup(dealt(rows, "slab", slabs, "block", blocks).groupBy("block", "slab"))
    found = pairs.applyInArrow(compare, "query long, id long, distance double")
    order = Window.partitionBy("query").orderBy("distance", "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(F.col("query").alias("query_id"), "rank", F.col("id").alias(key), F.col("distance").alias("score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 100 == 0))

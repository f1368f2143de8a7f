"""Near copies of texts: a similarity join on word shingles with Bayesian pruning.

Texts with the same words in the same order form one class of copies, of which
one is compared. Texts that agree in a few MinHash values become candidates. For
each candidate pair the MinHash values are compared some at a time. After each
step the number of agreements gives the posterior probability that the pair's
Jaccard similarity reaches the threshold; pairs for which it falls below the
tolerance are dropped. The others are verified on their whole sets of shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlink.llm.components import components
from eventlink.llm.identity import NUMBER, keys_repeat, numbered, one_each
from eventlink.llm.storage import written
from eventlink.llm.text_arrays import flat, give_back_memory, mix, pieces, shingles, with_columns, word_hashes, words

WORDS = 5
THRESHOLD = 0.8
# Texts become candidates if they agree in all values of a band. A pair right at
# the threshold is missed by all bands once in 40,000 times.
BANDS, PER_BAND = 20, 4
HASHES = BANDS * PER_BAND
STEP = 16
TOLERANCE = 1e-5
# Larger groups are compared in pairs of blocks of about this many texts.
BLOCK = 1_024
PAIRS_AT_ONCE = 500_000

_random = np.random.default_rng(3)
_FACTORS = _random.integers(1, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)
_TERMS = _random.integers(0, 1 << 63, HASHES, dtype=np.uint64)


def fewest_agreements(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """The fewest agreements among ``compared`` MinHash values that keep a pair.

    With a uniform prior, the posterior probability that the similarity reaches
    the threshold after ``m`` agreements is the chance of at most ``m``
    successes in ``compared + 1`` draws at the threshold.
    """
    n, chance = compared + 1, 0.0
    for m in range(n):
        chance += math.comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        if chance >= tolerance:
            return m
    return compared


def sketch(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``copy`` (two hashes of the words in order), ``bands`` and ``signature``; null for texts without words."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        copies, bands, signatures = [[], []], [], []
        for piece in pieces(batch, text):
            data, offsets = flat(piece.column(text))
            starts, ends, first = words(data, offsets)
            sets, at = shingles(word_hashes(data, starts, ends), first, WORDS)
            filled = np.diff(at) > 0
            begin = at[:-1][filled]
            least = np.zeros((len(filled), HASHES), np.uint32)
            place = np.arange(len(sets), dtype=np.uint64) - np.repeat(at[:-1], np.diff(at)).astype(np.uint64)
            for i, ordered in enumerate((mix(sets + place), mix(sets ^ (place * _FACTORS[0])))):
                total = np.zeros(len(filled), np.uint64)
                if len(begin):
                    total[filled] = np.add.reduceat(ordered, begin)
                copies[i].append(pa.array(total.view(np.int64), mask=~filled))
            if len(begin):
                for k in range(HASHES):
                    least[filled, k] = np.minimum.reduceat(((sets * _FACTORS[k] + _TERMS[k]) >> np.uint64(32)).astype(np.uint32), begin)
            keys = np.zeros((len(filled), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(PER_BAND):
                keys = mix(keys + least[:, k::PER_BAND])
            bands.append(pa.ListArray.from_arrays(pa.array(np.arange(len(filled) + 1, dtype=np.int32) * BANDS), pa.array(keys.view(np.int64).ravel())))
            signatures.append(pa.array([row.tobytes() if full else None for row, full in zip(least, filled, strict=True)], pa.binary()))
        if not bands:
            return [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())]
        return [pa.concat_arrays(x) for x in (*copies, bands, signatures)]

    return with_columns(df, "copy long, copy2 long, bands array<long>, signature binary", compute)


def _roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that it is linked to, directly or not."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], least)
        np.minimum.at(new, root[right], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from batches sorted by ``keys``, with the start of each group and the end."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        rest.append(batch)
        table = pa.Table.from_batches(rest)
        starts = _starts(table, keys)
        if len(starts) > 2:  # the last group may go on in the next batch
            yield table.slice(0, starts[-2]), starts[:-1]
            rest = table.slice(starts[-2]).combine_chunks().to_batches()
    if rest:
        table = pa.Table.from_batches(rest)
        yield table, _starts(table, keys)


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.ones(len(table) + 1, bool)
    if len(table):
        columns = [table[k].to_numpy() for k in keys]
        new[1:-1] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _likely_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links each text to the smallest one of its group that likely pairs connect it to."""
    limits = {k: fewest_agreements(k) for k in range(STEP, HASHES + 1, STEP)}
    for table, starts in _groups(batches, ["band", "low", "high"]):
        signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, HASHES)
        ids, side, crossed = table["id"].to_numpy(), table["side"].to_numpy(), table["low"].to_numpy() != table["high"].to_numpy()
        ahead = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(table)) - 1  # partners after each row
        cuts = np.searchsorted(np.cumsum(ahead), np.arange(0, ahead.sum() + PAIRS_AT_ONCE, PAIRS_AT_ONCE))
        lefts, rights = [], []
        for a, b in zip(cuts, [*cuts[1:], len(table)], strict=True):
            n = ahead[a:b]
            left = np.repeat(np.arange(a, b), n)
            right = np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n) + left + 1
            keep = ~crossed[left] | (side[left] != side[right])
            left, right = left[keep], right[keep]
            agreed = np.zeros(len(left), np.int64)
            for k in range(STEP, HASHES + 1, STEP):
                agreed += (signature[left, k - STEP : k] == signature[right, k - STEP : k]).sum(1)
                keep = agreed >= limits[k]
                left, right, agreed = left[keep], right[keep], agreed[keep]
            lefts.append(left)
            rights.append(right)
        root = _roots(len(table), np.concatenate(lefts), np.concatenate(rights))
        linked = root != np.arange(len(table))
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])
    give_back_memory()


def _verified_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the shingle sets of all pairs of a group; returns each text's links and a text it belongs to."""
    for whole, bounds in _groups(batches, ["band", "low", "high"]):
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            table = whole.slice(start, end - start)
            ids, copies, side = (table[c].to_numpy() for c in ("id", "copies", "side"))
            data, offsets = flat(table["text"])
            starts, ends, first = words(data, offsets)
            sets, at = shingles(word_hashes(data, starts, ends), first, WORDS)
            owner = np.repeat(np.arange(len(ids)), np.diff(at))
            order = np.lexsort((owner, sets))
            sets, owner = sets[order], owner[order]
            once = np.ones(len(sets), bool)
            once[1:] = (sets[1:] != sets[:-1]) | (owner[1:] != owner[:-1])
            sets, owner = sets[once], owner[once]
            size = np.bincount(owner, minlength=len(ids))
            _, shingle, held = np.unique(sets, return_inverse=True, return_counts=True)
            shared = held[shingle] > 1
            owner, shingle = owner[shared], np.unique(shingle[shared], return_inverse=True)[1]
            common = np.zeros((len(ids), len(ids)), np.float32)
            for low in range(0, int(shingle.max(initial=-1)) + 1, 4_096):
                part = (shingle >= low) & (shingle < low + 4_096)
                grid = np.zeros((len(ids), 4_096), np.float32)
                grid[owner[part], shingle[part] - low] = 1
                common += grid @ grid.T
            alike = common >= THRESHOLD * (size[:, None] + size - common) - 1e-6
            np.fill_diagonal(alike, False)
            if table["low"][0] != table["high"][0]:
                alike &= side[:, None] != side
            root = _roots(len(ids), *np.nonzero(alike))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[root]), pa.array(alike @ copies)], ["a", "b", "links"])
    give_back_memory()


def _dealt(df: DataFrame, size: str = "size") -> DataFrame:
    """Spreads groups (``band``) larger than a block over pairs of blocks, and sorts rows by group."""
    blocks = F.ceil(F.col(size) / BLOCK).cast("int")
    own = df.withColumn("side", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    pairs = own.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    pairs = pairs.withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")}).drop("other", size)
    return pairs.repartition("band", "low", "high").sortWithinPartitions("band", "low", "high", "id")


def group_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``class_id`` and ``n_links`` for each document.

    ``n_links`` counts the other documents whose Jaccard similarity on five-word
    shingles is at least 0.8, copies included. ``class_id`` is the smallest key
    among the documents that such links connect. A text of fewer than five words
    has one shingle. A null text or one without words is alone in its class.

    Rows that agree in key and text are one document. If different texts share a
    key, each is a document of its own: the result has a row for each of them,
    and ``class_id`` is the key of the smallest.
    """
    if keys_repeat(docs, key):
        given = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
        rows = one_each(numbered(given, "id", "text"))
        found = group_near_copies(rows.select(NUMBER, "text"), NUMBER)
        names = rows.select(F.col(NUMBER).alias("class_id"), F.col("id").alias("least"))
        return found.join(rows.select(NUMBER, "id"), NUMBER).join(names, "class_id").select(
            F.col("id").alias(key), F.col("least").alias("class_id"), "n_links")
    sketched = written(sketch(docs.select(F.col(key).alias("id"), F.col(text).alias("text"))).drop("text"))
    full = sketched.filter(F.col("copy").isNotNull())
    copies = written(full.groupBy("copy", "copy2").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    compared = sketched.join(copies.select("id"), "id", "left_semi")
    keys = compared.select("id", F.explode("bands").alias("band"))
    # bands that gather the same texts are looked at once
    alike = keys.groupBy("band").agg(F.count("*").alias("size"), F.min("id").alias("least"), F.max("id").alias("most"), F.bit_xor(F.xxhash64("id")).alias("all"))
    alike = alike.filter("size > 1").groupBy("size", "least", "most", "all").agg(F.min("band").alias("band")).select("band", "size")
    candidates = keys.join(alike, "band").join(compared.select("id", "signature"), "id")
    likely = components(_dealt(candidates).mapInArrow(_likely_links, "a long, b long"))

    sizes = likely.groupBy("component").agg(F.count("*").alias("size"))
    members = likely.join(sizes, "component").join(copies.select("id", "copies"), "id").withColumnRenamed("component", "band")
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    links = written(_dealt(members.join(texts, "id")).mapInArrow(_verified_links, "a long, b long, links long"))
    classes = components(links)
    found = (
        copies.join(links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links")), "id", "left")
        .join(classes, "id", "left")
        .select("copy", "copy2", F.coalesce("component", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return sketched.select("id", "copy", "copy2").join(found, ["copy", "copy2"], "left").select(
        F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return group_near_copies(spark.read.parquet(f"{folder}/documents.parquet"))

"""Removal of long strings that occur earlier in the corpus, by sorting suffixes bucket by bucket.

Sorting every suffix of a corpus would move each text a hundred times over.
Instead a cover sample of positions stands for all of them: in every string of
``LENGTH`` bytes the position with the smallest hash of its next ``GRAM`` bytes.
The choice depends only on the string, so two equal strings hold a sampled
position at the same distance from their start.

1. The suffixes at sampled positions go to buckets by their first bytes. Each
   bucket is sorted by itself, and each suffix is ranked by the long context
   that holds all strings it stands for. Those whose context came earlier are
   repeated as a whole; this settles long ties without comparing texts.
2. Where only the first bytes came earlier, the ends of a repeated passage lie
   nearby. The strings in these contexts are sorted too, again one bucket at a
   time, which gives the exact ends.

Memory is bounded by the size of a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlink.llm.identity import NUMBER, keys_repeat, numbered, one_each
from eventlink.llm.storage import in_small_batches, written
from eventlink.llm.text_arrays import flat, give_back_memory, mix, pieces, with_columns

LENGTH, GRAM = 100, 24
STARTS = LENGTH - GRAM + 1  # positions in a string that can be its sampled one
BESIDE = (LENGTH - GRAM) // 2
# Texts of about this many bytes share a bucket.
BUCKET_BYTES = 4_000_000

_PLACE = np.uint64((1 << 30) - 1)
_NEVER = np.uint64((1 << 64) - 1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_BASE), -1, 1 << 64))
SAMPLE = np.dtype([("gram", "<u8"), ("context", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("before", "u1"), ("more", "u1"), ("known", "?")])


def _gram_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position; the largest value where the text ends before."""
    found = np.full(len(data), _NEVER)
    n = len(data) - GRAM + 1
    if n > 0:
        data = np.ascontiguousarray(data)
        total = np.zeros(n, np.uint64)
        for at in range(0, GRAM, 8):
            total = (total + np.ndarray((n,), "<u8", data, offset=at, strides=(1,))) * _BASE
            total ^= total >> np.uint64(29)
        found[:n] = mix(total)
    for k in range(1, GRAM):
        ends = offsets[1:] - k
        found[ends[ends >= offsets[:-1]]] = _NEVER
    return found


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the hash of any stretch follows, and the powers to shift it by."""
    up, down = np.full(len(data) + 1, _BASE), np.full(len(data) + 1, _BACK)
    up[0] = down[0] = 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F) + _BACK) * np.multiply.accumulate(up)[:-1], out=sums[1:])
    return sums, np.multiply.accumulate(down)


def sample(data: np.ndarray, offsets: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The sampled positions of all texts, with the strings of ``LENGTH`` bytes that each stands for.

    These start at ``start`` and at the ``more`` positions after it; the first
    lies ``before`` bytes ahead of the sampled position.
    """
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.zeros(0, SAMPLE)
    grams = _gram_hashes(data, offsets)
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width * 2 <= STARTS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (STARTS - width)], least[STARTS - width :]) if width < STARTS else least
    chosen = (least[:n] & _PLACE).astype(np.int64)
    owner = np.repeat(np.arange(len(docs)), np.diff(offsets))[:n]
    valid = np.arange(n) + LENGTH <= offsets[owner + 1]
    new = np.ones(n, bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | ~valid[:-1]
    first = np.flatnonzero(new & valid)
    edge = np.append(np.flatnonzero(new | ~valid), n)
    last = edge[np.searchsorted(edge, first, "right")] - 1
    sums, down = _sums(data)
    found = np.zeros(len(first), SAMPLE)
    found["gram"], found["doc"] = grams[chosen[first]], docs[owner[first]]
    found["start"], found["before"], found["more"] = first - offsets[owner[first]], chosen[first] - first, last - first
    shape = found["before"].astype(np.uint64) << np.uint64(8) | found["more"]
    found["context"] = mix(mix((sums[last + LENGTH] - sums[first]) * down[first]) + shape)
    return found


def _sample_texts(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            parts = [sample(*flat(p.column("text")), p.column("id").to_numpy()) for p in pieces(batch, "text")]
            found = np.concatenate([np.zeros(0, SAMPLE), *parts])
            # only the first of equal contexts has to meet those of other batches
            found = found[np.lexsort((found["start"], found["doc"], found["context"], found["gram"]))]
            found["known"][1:] = (found["gram"][1:] == found["gram"][:-1]) & (found["context"][1:] == found["context"][:-1])
            bucket = (found["gram"] % np.uint64(buckets)).astype(np.int64)
            spread = (found["doc"] + number) % buckets
            bucket = np.where(found["known"], spread, bucket)
            order = np.argsort(bucket, kind="stable")
            names, at = np.unique(bucket[order], return_index=True)
            parts = np.split(found[order], at[1:]) if len(names) else []
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array([x.tobytes() for x in parts], pa.binary())], ["bucket", "packed"])
        give_back_memory()

    return run


def _rank(table: pa.Table) -> pa.Table:
    """Sorts one bucket. Returns stretches repeated as a whole, and contexts of which a part may be repeated."""
    found = np.frombuffer(b"".join(table["packed"].to_pylist()), SAMPLE)
    known, found = found[found["known"]], found[~found["known"]]
    found = found[np.lexsort((found["start"], found["doc"], found["context"], found["gram"]))]
    same = np.zeros(len(found), bool)
    same[1:] = (found["gram"][1:] == found["gram"][:-1]) & (found["context"][1:] == found["context"][:-1])
    repeated, single = np.concatenate([known, found[same]]), found[~same]
    shared = np.zeros(len(single) + 1, bool)
    shared[1:-1] = single["gram"][1:] == single["gram"][:-1]
    open_ = single[shared[1:] | shared[:-1]]
    both = np.concatenate([repeated, open_])
    give_back_memory()
    return pa.table({
        "id": both["doc"], "start": both["start"].astype(np.int64), "end": both["start"].astype(np.int64) + both["more"] + LENGTH,
        "sampled": both["start"].astype(np.int64) + both["before"], "gram": both["gram"].view(np.int64), "open": np.arange(len(both)) >= len(repeated)})


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the contexts still in question out of their texts, in two parts.

    Strings that start at least ``BESIDE`` bytes ahead of the sampled position
    hold the ``BESIDE`` bytes before its gram, all others those after it. Equal
    strings agree in these too, so a gram that is common in many different
    surroundings is spread over many groups.
    """
    for batch in batches:
        rows = []
        for doc, text, found in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "found")), strict=True):
            for gram, start, end, sampled in (r.values() for r in found):
                middle = sampled - BESIDE  # the last start of the first part
                if start <= middle:
                    rows.append((gram, crc32(text[middle:sampled]), doc, start, sampled, text[start : min(end, middle + LENGTH)]))
                if end - LENGTH > middle:
                    after = sampled + GRAM
                    first = max(start, middle + 1)
                    rows.append((gram, ~crc32(text[after : after + BESIDE]), doc, first, sampled, text[first:end]))
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.binary())],
            ["gram", "beside", "id", "start", "sampled", "context"])
    give_back_memory()


def _repeated_strings(table: pa.Table) -> pa.Table:
    """Sorts all strings of ``LENGTH`` bytes in the contexts of one bucket; returns those that came earlier."""
    place = mix(table["gram"].to_numpy().view(np.uint64) + mix(table["beside"].to_numpy().view(np.uint64)))
    _, group, size = np.unique(place, return_inverse=True, return_counts=True)
    table = table.filter(pa.array(size[group] > 1))
    data, offsets = flat(table["context"])
    n = np.diff(offsets) - LENGTH + 1
    row = np.repeat(np.arange(len(n)), n)
    step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    at = offsets[row] + step
    sums, down = _sums(data)
    ids, gram = table["id"].to_numpy()[row], table["gram"].to_numpy()[row]
    start = table["start"].to_numpy()[row] + step
    ahead = (table["sampled"].to_numpy()[row] - start).astype(np.uint64)
    code = mix(mix((sums[at + LENGTH] - sums[at]) * down[at]) + mix(gram.view(np.uint64) + ahead))
    order = np.lexsort((start, ids, code))
    later = np.flatnonzero(code[order][1:] == code[order][:-1]) + 1
    found = order[later]
    found = found[np.lexsort((start[found], ids[found]))]
    # neighbouring strings become one stretch
    new = np.ones(len(found), bool)
    new[1:] = (ids[found][1:] != ids[found][:-1]) | (start[found][1:] > start[found][:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(found)) - 1 if len(found) else first
    stretches = pa.table({"id": ids[found[first]], "start": start[found[first]], "end": start[found[last]] + LENGTH})
    del data, row, step, at, sums, down, ids, gram, start, ahead, code, order
    give_back_memory()
    return stretches


def repeated_stretches(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Stretches of bytes, as ``id``, ``start`` and ``end``, that strings of ``LENGTH`` bytes cover which start earlier.

    Earlier means in a text with a smaller key, or before in the same text. The
    stretches of a text may overlap. They are judged on the texts as given. Keys
    must be unique.
    """
    texts = docs.select(F.col(key).alias("id"), F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(16, math.ceil(size / BUCKET_BYTES))
    sampled = in_small_batches(texts).mapInArrow(_sample_texts(buckets), "bucket long, packed binary")
    ranked = written(sampled.groupBy("bucket").applyInArrow(_rank, "id long, start long, end long, sampled long, gram long, open boolean"))
    wanted = ranked.filter("open").groupBy("id").agg(F.collect_list(F.struct("gram", "start", "end", "sampled")).alias("found"))
    contexts = wanted.join(texts, "id").mapInArrow(_contexts, "gram long, beside long, id long, start long, sampled long, context binary")
    parts = contexts.groupBy(F.pmod(F.xxhash64("gram", "beside"), F.lit(buckets))).applyInArrow(lambda key, table: _repeated_strings(table), "id long, start long, end long")
    return ranked.filter("NOT open").select("id", "start", "end").unionByName(parts)


def _cut(text: bytes, stretches: list[dict]) -> tuple[bytes, int, int]:
    """What remains of a text, the bytes removed, and the runs they form."""
    parts, removed, runs, end = [], 0, 0, 0
    for start, stop in sorted((x["start"], x["end"]) for x in stretches):
        if start > end or not runs:
            parts.append(text[end:start])
            runs += 1
        removed += max(0, stop - max(start, end))
        end = max(end, stop)
    return b"".join([*parts, text[end:]]), removed, runs


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with ``text`` replaced by its remaining bytes, ``n_removed`` and ``n_spans`` (runs removed).

    A null text counts as empty. A cut may fall inside a character, so the
    remaining text is binary. Of equal texts the one with the smallest key stays.
    Rows that agree in key and text are one document: it is no repeat of itself,
    and all its rows get the same result. Different texts under one key are
    documents of their own, in a fixed order.
    """
    if keys_repeat(docs, key):
        rows = numbered(docs, key, text)
        cut = without_repeats(one_each(rows.select(NUMBER, text)), NUMBER, text)
        return rows.drop(text, "n_removed", "n_spans").join(cut, NUMBER).drop(NUMBER)
    found = repeated_stretches(docs, key, text).groupBy(F.col("id").alias(key)).agg(F.collect_list(F.struct("start", "end")).alias("_stretches"))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column(text).cast(pa.binary()).to_pylist()
        cut = [_cut(t or b"", s or []) for t, s in zip(texts, batch.column("_stretches").to_pylist(), strict=True)]
        return [pa.array([c[i] for c in cut], kind) for i, kind in enumerate((pa.binary(), pa.int64(), pa.int64()))]

    return with_columns(docs.join(found, key, "left"), f"{text} binary, n_removed long, n_spans long", compute).drop("_stretches")


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated strings take from every document, and the digest of what remains."""
    cut = without_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    size = (F.octet_length("text") + F.col("n_removed")).alias("n_bytes")
    return cut.select("doc_id", size, "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))

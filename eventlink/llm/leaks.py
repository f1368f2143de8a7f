"""Benchmark passages in training texts, found by shared character q-grams.

If an item of ``m`` characters occurs in a text with at most ``e`` edits, the
two share at least ``m + 1 - (e + 1) * q`` q-grams whose positions differ by
nearly the same amount, i.e. that lie in a band of ``e + 1`` diagonals. Shared
q-grams are counted in overlapping bands; a region that reaches the bound is
verified by banded alignment. Letters A-Z match in either case and every white
space matches every other. Lengths and edits count UTF-8 bytes. Items too short
for a q-gram are found where they stand exactly, as words of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlink.llm.storage import in_small_batches
from eventlink.llm.text_arrays import flat, give_back_memory, mix, pieces

Q = 12
# Edits allowed, as a share of an item's length.
EDIT_SHARE = 0.05
# Items are searched in blocks of about this many characters; each block's index goes to every task.
BLOCK_CHARS = 8_000_000
FILTER_BITS = 22
# Shared q-grams of texts and items that are looked at together.
HITS = 2_000_000

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[9:14] = 32
# Bytes of letters, digits and characters beyond ASCII.
_WORDY = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` bytes from each position, for all positions that have as many."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    data = np.ascontiguousarray(data)
    first, second = (np.ndarray((n,), "<u8", data, offset=at, strides=(1,)) for at in (0, Q - 8))
    return (first * np.uint64(0x9E3779B97F4A7C15)) ^ (second * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(0x165667B19E3779F9))


@dataclass
class ItemIndex:
    ids: list
    texts: list[bytes]
    edits: np.ndarray
    bound: np.ndarray  # q-grams that an occurrence shares at least
    grams: np.ndarray  # sorted, each once
    first: np.ndarray  # first posting of each gram, and their number at the end
    item: np.ndarray
    position: np.ndarray
    known: np.ndarray  # filter by the first bits of a gram
    short: dict[int, dict[bytes, list[int]]]  # items of fewer than Q bytes, by length and text


def index_items(ids: list, texts: list[str | None]) -> ItemIndex:
    """The q-gram index of benchmark items, and the shorter items by their text. Null and empty items never match."""
    plain = [_PLAIN[np.frombuffer((t or "").encode(), np.uint8)] for t in texts]
    size = np.array([len(x) for x in plain], np.int64)
    edits = np.minimum((size * EDIT_SHARE).astype(np.int64), np.maximum(0, size // Q - 1))
    found = [_grams(x) for x in plain]
    grams = mix(np.concatenate([np.zeros(0, np.uint64), *found]))
    item = np.repeat(np.arange(len(plain)), [len(x) for x in found])
    position = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(x)) for x in found]])
    order = np.argsort(grams, kind="stable")
    unique, first = np.unique(grams[order], return_index=True)
    known = np.zeros(1 << FILTER_BITS, bool)
    known[unique >> np.uint64(64 - FILTER_BITS)] = True
    short: dict[int, dict[bytes, list[int]]] = {}
    for i in np.flatnonzero((size > 0) & (size < Q)).tolist():
        short.setdefault(int(size[i]), {}).setdefault(plain[i].tobytes(), []).append(i)
    return ItemIndex(ids, [x.tobytes() for x in plain], edits, size + 1 - (edits + 1) * Q, unique, np.append(first, len(order)), item[order], position[order], known, short)


def align(item: bytes, text: bytes, lead: int | None = None) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a part of ``text``, and where the part ends.

    Only diagonals from 0 to ``len(text) - len(item)`` are looked at. With
    ``lead``, the text has so many filling bytes first and the part begins right
    after them.
    """
    pattern, line = np.frombuffer(item, np.uint8), np.frombuffer(text, np.uint8)
    steps = np.arange(len(line) - len(pattern) + 1)
    cost = np.zeros(len(steps), np.int64) if lead is None else np.maximum(0, steps - lead)
    for j, char in enumerate(pattern):
        moved = cost + (line[j : j + len(steps)] != char)
        moved[:-1] = np.minimum(moved[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(moved - steps) + steps
    best = int(cost.argmin())
    return int(cost[best]), best + len(pattern)


def _hashes(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each start."""
    found = np.zeros(len(starts), np.uint64)
    for j in range(size):
        found = found * np.uint64(0x9E3779B97F4A7C15) + data[starts + j]
    return found


def _search_short(index: ItemIndex, plain: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Text number, item number, start, end and no edits wherever an item of fewer than ``Q`` bytes stands by itself."""
    if not index.short or not len(plain):
        return
    wordy = _WORDY[plain]
    edge = np.ones(len(plain) + 1, bool)  # no word goes on across these places
    edge[1:-1] = ~(wordy[1:] & wordy[:-1])
    edge[offsets] = True
    for size, items in index.short.items():
        starts = np.flatnonzero(edge[:-size] & edge[size:])
        wanted = np.frombuffer(b"".join(items), np.uint8)
        starts = starts[np.isin(_hashes(plain, starts, size), _hashes(wanted, np.arange(0, len(wanted), size), size))]
        text = np.searchsorted(offsets, starts, "right") - 1
        inside = starts + size <= offsets[text + 1]
        for at, number in zip(starts[inside].tolist(), text[inside].tolist(), strict=True):
            begin = at - int(offsets[number])
            for i in items.get(plain[at : at + size].tobytes(), ()):
                yield number, i, begin, begin + size, 0


def _search(index: ItemIndex, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Text number, item number, start, end and edits of every occurrence."""
    plain = _PLAIN[data]
    yield from _search_short(index, plain, offsets)
    grams = mix(_grams(plain))
    at = np.flatnonzero(index.known[grams >> np.uint64(64 - FILTER_BITS)])
    place = np.searchsorted(index.grams, grams[at])
    place[place == len(index.grams)] = 0
    same = index.grams[place] == grams[at] if len(index.grams) else np.zeros(len(at), bool)
    at, place = at[same], place[same]
    text = np.searchsorted(offsets, at, "right") - 1
    inside = at + Q <= offsets[text + 1]
    at, place, text = at[inside], place[inside], text[inside]
    n = index.first[place + 1] - index.first[place]
    lengths = np.array([len(x) for x in index.texts] or [0])
    counted = []
    # A text and an item that both repeat one q-gram share very many, so hits are counted some at a time.
    for part in np.split(np.arange(len(n)), np.searchsorted(np.cumsum(n), np.arange(HITS, n.sum(), HITS))):
        m = n[part]
        posting = np.arange(m.sum()) - np.repeat(np.cumsum(m) - m, m) + np.repeat(index.first[place[part]], m)
        owner, start, item = np.repeat(text[part], m), np.repeat(at[part], m), index.item[posting]
        # diagonals are counted from the item's length before the text, so they are never negative
        band = (start - offsets[owner] - index.position[posting] + lengths[item]) // (index.edits[item] + 1)
        pair = (owner * len(index.texts) + item) << 32
        counted.append(np.unique(np.concatenate([pair | band, pair | np.maximum(band - 1, 0)]), return_counts=True))
    keys, where = np.unique(np.concatenate([k for k, _ in counted]), return_inverse=True)
    counts = np.bincount(where, np.concatenate([c for _, c in counted]), len(keys))
    keys = keys[counts >= index.bound[(keys >> 32) % max(1, len(index.texts))]]
    runs = np.split(keys, np.flatnonzero(np.diff(keys) > 1) + 1) if len(keys) else []
    for run in runs:
        number, i = divmod(int(run[0]) >> 32, len(index.texts))
        item_text, edits = index.texts[i], int(index.edits[i])
        begin, end = offsets[number], offsets[number + 1]
        low = int(run[0] & 0xFFFFFFFF) * (edits + 1) - len(item_text) - edits
        high = (int(run[-1] & 0xFFFFFFFF) + 2) * (edits + 1) + edits
        start = max(0, low)
        region = plain[begin + start : min(end, begin + high + edits)].tobytes()
        exact = region.find(item_text)
        if exact >= 0:
            yield number, i, start + exact, start + exact + len(item_text), 0
            continue
        margin = b"\0" * edits  # lets an occurrence lack characters at either end of the region
        cost, stop = align(item_text, margin + region + margin + b"\0" * max(0, len(item_text) - len(region)))
        if cost <= edits:
            stop = min(stop - edits, len(region))
            back = margin + region[:stop][::-1][: len(item_text) + edits]
            back += b"\0" * max(0, len(item_text) + 2 * edits - len(back))
            size = align(item_text[::-1], back, edits)[1] - edits
            yield number, i, start + stop - min(stop, size), start + stop, cost


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item_key: str = "item_id", text: str = "text") -> DataFrame:
    """Every place of a document that holds a benchmark item with few edits.

    Returns ``key``, ``item_key``, ``start``, ``end`` (in UTF-8 bytes) and
    ``edits``. Null and empty texts hold nothing. Whole texts are searched and
    each document is judged by itself, so common passages gather no rows.
    """
    items = benchmark.select(item_key, text).filter(F.col(text).isNotNull())
    blocks = max(1, math.ceil((items.agg(F.sum(F.length(text))).first()[0] or 0) / BLOCK_CHARS))
    result = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64(item_key), F.lit(blocks)) == block).collect()
        index = docs.sparkSession.sparkContext.broadcast(index_items([r[0] for r in rows], [r[1] for r in rows]))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in pieces(whole, text):
                    found = list(_search(index.value, *flat(batch.column(text))))
                    numbers, items_, starts, ends, edits = zip(*found, strict=True) if found else ([], [], [], [], [])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(key).take(pa.array(numbers, pa.int64())), pa.array([index.value.ids[i] for i in items_], pa.int64()),
                         pa.array(starts, pa.int64()), pa.array(ends, pa.int64()), pa.array(edits, pa.int64())],
                        [key, item_key, "start", "end", "edits"])
            give_back_memory()

        found = in_small_batches(docs).select(key, text).mapInArrow(search, f"{key} long, {item_key} long, start long, end long, edits long")
        result = found if result is None else result.unionByName(found)
    return result


def without_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents that hold no benchmark item.

    Items of fewer than ``Q`` bytes, such as a single word, also stand in texts
    that have nothing to do with them; a document does not go for those.
    """
    long_ones = find_leaks(docs, benchmark, key).filter(F.col("end") - F.col("start") >= Q)
    return docs.join(long_ones.select(key).distinct(), key, "left_anti")


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))

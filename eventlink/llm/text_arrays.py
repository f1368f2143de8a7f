"""Whole Arrow batches of texts as flat numpy arrays: words, word hashes and word shingles.

A batch is one long array of UTF-8 bytes plus the offset at which each text
starts, so the work per byte is done by numpy and no text is cut short.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from eventlink.llm.storage import in_small_batches

# Texts are handled in groups of about this many bytes, to bound the arrays made for them.
PIECE_BYTES = 1_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_WORD_BYTES = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def give_back_memory() -> None:
    """Returns freed memory to the system; Python workers live on after a task and share their machine."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        ctypes.CDLL(None).malloc_trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(which: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[which] = np.multiply.accumulate(steps)
    return _powers[which][:n]


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and its n + 1 offsets; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1)
    at = at.astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def pieces(batch: pa.RecordBatch, text: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold whole texts and, unless one text is longer, at most ``size`` bytes."""
    _, offsets = flat(batch.column(text))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the number of its first word (n + 1 values).

    A word is a run of ASCII letters and digits and of bytes from 0x80 up.
    """
    inside = _WORD_BYTES[data]
    cuts = offsets[1:-1][offsets[1:-1] < len(data)]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[cuts] = inside[cuts]
    closes[cuts[cuts > 0] - 1] = inside[cuts[cuts > 0] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power("up", _ODD, n), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("down", _INVERSE, n + 1)[starts])


def shingles(hashes: np.ndarray, first_word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words, and for each text the number of its first shingle.

    A text with fewer words, but at least one, has a single shingle of all its words.
    """
    counts = np.diff(first_word)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    short = np.repeat(first_word[1:], counts)  # where the text of each word ends
    at = np.arange(len(hashes))
    joined = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        joined = joined * _ODD + np.where(at + k < short, padded[k : k + len(hashes)], np.uint64(0))
    keep = (at + size <= short) | (at == np.repeat(first_word[:-1], counts))
    per_text = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    return mix(joined[keep]), np.concatenate([[0], np.cumsum(per_text)])


def with_columns(df: DataFrame, added: str, compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """Adds the columns of the schema ``added`` that ``compute`` makes from each Arrow batch.

    Columns of ``df`` with these names are replaced.
    """
    new = T._parse_datatype_string(added)
    kept = [f for f in df.schema.fields if f.name not in new.fieldNames()]
    names = [f.name for f in kept]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, *compute(batch)], [*names, *new.fieldNames()])
        give_back_memory()

    return in_small_batches(df).mapInArrow(add, T.StructType(kept + new.fields))

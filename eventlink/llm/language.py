"""Language identification by prediction by partial matching.

For each language, the bytes that follow every context of up to three bytes are
counted in a sample of its texts. A byte that a context has not seen is coded by
an escape to the next shorter context, which shares the escape's probability
among the bytes that are still possible (method C with exclusion). The counts
are then frozen, and a text belongs to the language whose statistics encode it
in the fewest bits. The sum covers every byte of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlink.llm.text_arrays import flat, pieces, with_columns

ORDER = 3
# Whole texts counted per language, at most: the statistics settle long before.
TEXTS_PER_LANGUAGE = 1_000
# Put before each text, so that its first bytes have a context too.
START = "\n" * ORDER
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Frozen statistics of all languages.

    ``state`` maps the three bytes before a position to the longest context
    known, and ``bits`` has the exact code length of each next byte there.
    """

    languages: list[str]
    symbol: np.ndarray  # byte -> symbol; bytes never seen share symbol 0
    state: np.ndarray
    bits: np.ndarray  # [state * symbols + next symbol, language]


def _padded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    kind = pa.large_string() if pa.types.is_large_string(texts.type) else pa.string()
    texts = pc.fill_null(texts, "")
    return flat(pc.binary_join_element_wise(pa.scalar(START, kind), texts, pa.scalar("", kind)))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of every byte with the three before it, by language."""
    for whole in batches:
        for batch in pieces(whole, "text"):
            data, offsets = _padded(batch.column("text"))
            wide = data.astype(np.int64)
            gram = (wide[:-3] << 24) | (wide[1:-2] << 16) | (wide[2:-1] << 8) | wide[3:]
            codes = pc.dictionary_encode(batch.column("lang"))
            owner = np.repeat(codes.indices.to_numpy(zero_copy_only=False), np.diff(offsets))
            inside = np.ones(len(data), bool)
            inside[(offsets[:-1, None] + np.arange(ORDER)).ravel()] = False  # the start marks are not coded
            keys, n = np.unique((owner[3:][inside[3:]].astype(np.int64) << 32) | gram[inside[3:]], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [codes.dictionary.take(pa.array(keys >> 32)).cast(pa.string()), pa.array(keys & 0xFFFFFFFF), pa.array(n)],
                ["lang", "gram", "n"],
            )


def _probabilities(symbols: np.ndarray, n: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of next-symbol probabilities, and the row of every context of the full order."""
    rows, row_of = [np.full((1, size), 1 / size)], np.zeros(1, np.int64)
    made = 1
    for order in range(ORDER + 1):
        context = np.zeros(len(n), np.int64)
        for column in range(ORDER - order, ORDER):
            context = context * size + symbols[column]
        seen, inverse = np.unique(context, return_inverse=True)
        counts = np.bincount(inverse * size + symbols[ORDER], n, len(seen) * size).reshape(-1, size)
        total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
        shorter = np.concatenate(rows)[row_of[seen % max(1, size ** (order - 1))]] * (counts == 0)
        left = shorter.sum(1, keepdims=True)
        escape = np.where(left > 0, kinds, 0)
        rows.append(counts / (total + escape) + shorter * escape / (total + escape) / np.where(left > 0, left, 1))
        row_of = np.tile(row_of, size if order else 1)  # by default a context acts as its own ending
        row_of[seen] = made + np.arange(len(seen))
        made += len(seen)
    return np.concatenate(rows), row_of


def fit(labelled: DataFrame, key: str = "doc_id", texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learns from columns ``text`` and ``lang``; rows where either is null don't count.

    Takes the ``texts_per_language`` texts of each language whose ``key`` has the
    smallest hash, so the choice doesn't depend on how rows are stored.
    """
    usable = labelled.filter("text IS NOT NULL AND lang IS NOT NULL")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64(key), key)
    chosen = usable.select(key, "lang").withColumn("place", F.row_number().over(by_hash)).filter(F.col("place") <= texts_per_language)
    sample = usable.select(key, "text").join(chosen.select(key, "lang"), key).select("text", "lang")
    counts = sample.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    languages = sorted(pc.unique(table["lang"]).to_pylist())
    gram, n = table["gram"].to_numpy(), table["n"].to_numpy()
    seen = np.unique(np.concatenate([gram & 255, gram >> 24, [10]]))
    symbol = np.zeros(256, np.int32)
    symbol[seen] = np.arange(1, len(seen) + 1)
    size = len(seen) + 1
    owner = np.searchsorted(languages, table["lang"].to_numpy(zero_copy_only=False)) if languages else np.zeros(0, int)
    state, tables = np.zeros(size**ORDER, np.int64), []
    for i in range(len(languages)):
        mine = gram[owner == i]
        tables.append(_probabilities(symbol[np.stack([mine >> 24, mine >> 16 & 255, mine >> 8 & 255, mine & 255])], n[owner == i], size))
        # contexts that act alike in all languages so far are one state
        state = np.unique(state * len(tables[-1][0]) + tables[-1][1], return_inverse=True)[1]
    first = np.unique(state, return_index=True)[1]
    bits = np.stack([-np.log2(rows[row_of[first]]).astype(np.float32).ravel() for rows, row_of in tables], 1) if tables else np.zeros((0, 0))
    return LanguageModel(languages, symbol, state.astype(np.int32), bits)


def code_lengths(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Bits that each language's statistics take for each whole text."""
    data, offsets = _padded(texts)
    symbol, size = model.symbol[data], int(model.symbol.max()) + 1
    context = (symbol[:-3] * size + symbol[1:-2]) * size + symbol[2:-1]
    cost = np.zeros((len(data) + 1, len(model.languages)), np.float32)
    np.take(model.bits, model.state[context] * size + symbol[3:], axis=0, out=cost[3:-1])
    ranges = np.stack([offsets[:-1] + ORDER, offsets[1:]], 1).ravel()
    empty = np.diff(offsets) == ORDER
    return np.where(empty[:, None], 0, np.add.reduceat(cost, ranges, axis=0, dtype=np.float64)[::2])


def identify(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred``, its probability ``lang_score`` and ``bits_per_byte``, the code length under it.

    A text that is null or has no letter is ``und`` with score 0 and no code
    length. Ties go to the language that sorts first.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def judge(batch: pa.RecordBatch) -> list[pa.Array]:
        names, scores, rates = [], [], []
        for piece in pieces(batch, text):
            texts = piece.column(text)
            clear = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False) & bool(shared.value.languages)
            cost = code_lengths(shared.value, texts) if shared.value.languages else np.zeros((len(texts), 1))
            best, least = cost.argmin(1), cost.min(1)
            size = np.maximum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), 1)
            names += [shared.value.languages[i] if ok else UNKNOWN for i, ok in zip(best, clear, strict=True)]
            scores.append(np.where(clear, 1 / np.exp2(np.maximum(least[:, None] - cost, -1000)).sum(1), 0))
            rates.append(pa.array(least / size, mask=~clear))
        return [pa.array(names, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores])), pa.concat_arrays([pa.array([], pa.float64()), *rates])]

    return with_columns(df, "lang_pred string, lang_score double, bits_per_byte double", judge)


def held_out(key: str = "doc_id") -> F.Column:
    """Whether a row is kept from learning: a fixed quarter of all keys."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts every document's language from statistics of the documents that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(docs.filter(~held_out()))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))

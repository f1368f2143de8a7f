"""Choosing training texts by importance resampling.

Words and word pairs are hashed into a fixed number of buckets. Two generative
models over these buckets are fitted: one to target texts, one to all raw texts.
The log importance weight of a document is the log ratio of the two, summed over
its whole text. Adding Gumbel noise to the weights and taking the largest values
samples documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlink.llm.storage import in_small_batches, written
from eventlink.llm.text_arrays import flat, pieces, shingles, with_columns, word_hashes, words

# Words and word pairs have buckets of their own: pairs are so many that they would drown the words.
WORD_BUCKETS, PAIR_BUCKETS = 1 << 17, 1 << 15
BUCKETS = WORD_BUCKETS + PAIR_BUCKETS
# Differences in frequency of up to this many standard errors count as none.
ERRORS = 3.0
SEED = 17
# Texts that the target model is learned from, at most. The raw model counts every text.
TARGET_TEXTS = 20_000
# Cells into which each search step for the sampling threshold splits the remaining range.
CELLS = 4_096


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of the text and bucket of every word and word pair, each bucket once per text.

    Counted once, a long text weighs no more than its variety of words, and
    the documents are the independent draws that sampling errors assume.
    """
    data, offsets = flat(texts)
    starts, ends, first = words(data, offsets)
    hashes = word_hashes(data, starts, ends)
    pairs, first_pair = shingles(hashes, first, 2)
    owner = np.concatenate([np.repeat(np.arange(len(texts)), np.diff(at)) for at in (first, first_pair)])
    bucket = np.concatenate([hashes % np.uint64(WORD_BUCKETS), pairs % np.uint64(PAIR_BUCKETS) + np.uint64(WORD_BUCKETS)]).astype(np.int64)
    return np.divmod(np.unique(owner * BUCKETS + bucket), BUCKETS)


def _fold(key: str) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(2)).cast("int")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 2, BUCKETS))
    for whole in batches:
        for batch in pieces(whole, "text"):
            target = batch.column("target").to_numpy(zero_copy_only=False).astype(bool)
            fold = batch.column("fold").to_numpy()
            owner, bucket = ngram_buckets(batch.column("text"))
            place = fold[owner] * BUCKETS + bucket
            counts[:, 0] += np.bincount(place, minlength=2 * BUCKETS).reshape(2, -1)
            counts[:, 1] += np.bincount(place[target[owner]], minlength=2 * BUCKETS).reshape(2, -1)
    fold, bucket = np.nonzero(counts[:, 0])
    columns = [fold, bucket, counts[fold, 0, bucket], counts[fold, 1, bucket]]
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["fold", "bucket", "raw", "target"])


def fit_log_ratios(docs: DataFrame, key: str = "doc_id") -> np.ndarray:
    """Log ratio of target to raw frequency for each bucket, from columns ``text`` and boolean ``target``.

    Documents are dealt into two folds by their key; row ``i`` is learned from
    the other fold than ``i``, so no document is judged by its own words. Every
    text counts towards the raw model. Each task sends one row per fold and
    bucket at most. Ratios are shrunk by their sampling error, so buckets seen
    rarely say nothing.
    """
    counts = in_small_batches(docs).select("text", "target", _fold(key).alias("fold")).mapInArrow(_count, "fold long, bucket long, raw double, target double")
    table = counts.groupBy("fold", "bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow()
    raw, target = np.zeros((2, 2, BUCKETS))
    place = 1 - table["fold"].to_numpy(), table["bucket"].to_numpy()
    raw[place], target[place] = table["raw"].to_numpy(), table["target"].to_numpy()
    expected = raw * target.sum(1, keepdims=True) / np.maximum(1.0, raw.sum(1, keepdims=True))
    ratio = np.log((target + 1) / (expected + 1))
    return np.sign(ratio) * np.maximum(0, np.abs(ratio) - ERRORS / np.sqrt(expected + 1))


def log_weights(df: DataFrame, log_ratios: np.ndarray, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Adds ``log_weight``, summed over the whole text; a text without words has weight 0."""

    def weigh(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [np.zeros(0)]
        for piece in pieces(batch, text):
            owner, bucket = ngram_buckets(piece.column(text))
            found.append(np.bincount(owner, log_ratios[piece.column("fold").to_numpy()[owner], bucket], piece.num_rows))
        return [pa.array(np.concatenate(found))]

    return with_columns(df.withColumn("fold", _fold(key)), "log_weight double", weigh).drop("fold")


def gumbel_top(df: DataFrame, share: float, key: str = "doc_id", seed: int = SEED) -> DataFrame:
    """The ``share`` of rows with the largest ``log_weight`` plus Gumbel noise, drawn by hash of the key.

    The threshold is found by counting rows in ever finer cells, so nothing is
    sorted as a whole. Ties at the threshold go to the smaller key.
    """
    uniform = (F.xxhash64(F.lit(seed), key).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    noisy = written(df.withColumn("perturbed", F.col("log_weight") - F.log(-F.log(uniform))))
    rows, low, high = noisy.agg(F.count("*"), F.min("perturbed"), F.max("perturbed")).first()
    wanted = round(rows * share)
    if wanted >= rows:
        return noisy
    above = 0  # rows known to lie over the range still searched
    while high > low and (step := (high - low) / CELLS) > 0 and low + step > low:
        cell = F.floor((F.col("perturbed") - low) / step)
        inside = noisy.filter(F.col("perturbed").between(low, high)).groupBy(cell.alias("cell")).agg(
            F.count("*").alias("n"), F.min("perturbed").alias("low"), F.max("perturbed").alias("high"))
        for found in sorted(inside.collect(), key=lambda r: -r["cell"]):
            if above + found["n"] >= wanted:
                low, high = found["low"], found["high"]
                break
            above += found["n"]
    edge = noisy.filter(F.col("perturbed") == high).select(key).orderBy(key).limit(wanted - above)
    return noisy.filter(F.col("perturbed") > high).unionByName(noisy.filter(F.col("perturbed") == high).join(edge, key, "left_semi"))


def mark_target(docs: DataFrame, target: DataFrame, key: str = "doc_id", texts: int = TARGET_TEXTS) -> DataFrame:
    """Adds boolean ``target``: whether a document is one of the ``texts`` keys of ``target`` with the smallest hash.

    Only these keys travel, so no text is shuffled. Repeated keys count once; a
    null key is no target.
    """
    chosen = target.select(key).where(F.col(key).isNotNull()).distinct().orderBy(F.xxhash64(key), key).limit(texts)
    marked = docs.drop("target").join(F.broadcast(chosen.withColumn("target", F.lit(True))), key, "left")
    return marked.withColumn("target", F.coalesce("target", F.lit(False)))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents sampled to resemble those labelled as good: high quality and not toxic.

    As many are drawn as the labelled part leads one to expect to be good.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.coalesce(good, F.lit(False)).alias("target"))
    share = labels.agg(F.avg(F.col("target").cast("double"))).first()[0]
    marked = mark_target(docs, labels.filter("target"))
    weighed = log_weights(docs, fit_log_ratios(marked)).select("doc_id", "log_weight")
    return gumbel_top(weighed, share or 0.0)

"""From raw documents to clean, tokenised ones, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder
of the other tables. All but the last return the columns they were given.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlink.llm import bpe, identity, language, leaks, near_copies, repeats
from eventlink.llm.storage import written


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without any letter, and gives all others the language that their text reads as.

    The languages are learned from those that documents state. If none states
    any, nothing can be learned, and documents keep what they have.
    """
    model = language.fit(docs.filter(F.col("lang") != language.UNKNOWN))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model).filter(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps a single row of each class of near copies: the document with the smallest id.

    Different texts under one id are compared like any others.
    """
    rows, key = docs, "doc_id"
    if identity.keys_repeat(docs, key):
        rows, key = identity.one_each(identity.numbered(docs, key, "text")), identity.NUMBER
    first = near_copies.group_near_copies(rows, key).filter(F.col(key) == F.col("class_id")).select(key)
    return rows.join(first, key, "left_semi").select(docs.columns)


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts out strings of 100 bytes that occur earlier; documents of which nothing is left go.

    Where a cut falls inside a character, the rest of the character goes too.
    """

    @F.arrow_udf(T.StringType())
    def whole_characters(texts: pa.Array) -> pa.Array:
        return pa.array([t.decode("utf-8", "ignore") for t in texts.to_pylist()], pa.string())

    cut = repeats.without_repeats(docs).withColumn("text", whole_characters("text")).filter("text != ''")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return leaks.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, and whether they decode to its exact text."""
    tokenizer = bpe.default_tokenizer()
    coded = bpe.decode(bpe.encode(docs.select("doc_id", "lang", "source", "text"), tokenizer), tokenizer)
    exact = (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact")
    return coded.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", exact)


STAGES = [
    ("language identification", identify_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated strings", remove_repeated_strings),
    ("benchmark leaks", remove_benchmark_leaks),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs

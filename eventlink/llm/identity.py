"""Tells documents apart in tables whose keys repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlink.llm.storage import written

NUMBER = "_number"


def keys_repeat(docs: DataFrame, key: str) -> bool:
    """Whether several rows have the same key."""
    return not docs.groupBy(key).count().filter("count > 1").isEmpty()


def numbered(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Adds ``_number``, which rises with the key.

    Rows that agree in key and text are one document and share a number;
    different texts under one key have different ones. A null text counts as empty,
    and null keys are equal.
    """
    digest = F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
    each = docs.select(key, digest.alias("_digest")).distinct()
    # written at once, as the numbers depend on how the rows are partitioned
    numbers = written(each.repartitionByRange(key, "_digest").sortWithinPartitions(key, "_digest").withColumn(NUMBER, F.monotonically_increasing_id()))
    numbers = numbers.withColumnRenamed(key, "_key")
    same = F.col(key).eqNullSafe(F.col("_key")) & (digest == F.col("_digest"))
    return docs.join(numbers, same).select(*docs.columns, NUMBER)


def one_each(rows: DataFrame) -> DataFrame:
    """One row for each ``_number``: the one whose columns sort first."""
    others = [c for c in rows.columns if c != NUMBER]
    return written(rows.groupBy(NUMBER).agg(F.min(F.struct(*others)).alias("row")).select(NUMBER, "row.*"))

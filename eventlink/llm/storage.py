"""Intermediate tables on storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from eventlink.operators.sizing import ensure_checkpoint_dir

# Rows that a Python worker gets at a time.
TEXTS_PER_BATCH = 1_000


def in_small_batches(df: DataFrame) -> DataFrame:
    """Returns ``df`` after making its session hand texts to Python in small batches, as long ones fill memory."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))
    return df


def written(df: DataFrame) -> DataFrame:
    """Writes ``df`` as Parquet under the session's checkpoint folder and reads it back.

    The copy survives lost executors, cuts the lineage and lets later readers
    take only the columns they need.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

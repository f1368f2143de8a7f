"""Broadcast bounds and lineage cuts.

Only sides with a known bound are broadcast explicitly (one row per file, per
day or per slice of line numbers). Sides whose size depends on the data
are joined plainly: adaptive execution measures them at run time and
broadcasts them only when they turn out small, otherwise it keeps the shuffle
join and can split skewed partitions. Lineage is cut with reliable checkpoints
in the folder the session names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Folder under the warehouse used for checkpoints when the session names none.
FALLBACK_CHECKPOINT_FOLDER = "_eventlink_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Uses the context's folder or ``spark.checkpoint.dir``. When neither is set,
    checkpoints go under the session's warehouse folder, which a cluster keeps
    on shared storage like its tables.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/{FALLBACK_CHECKPOINT_FOLDER}"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut(df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the checkpoint folder and returns it with a short lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def first_row(df: DataFrame):
    """The single row of a one-row aggregate (metadata only)."""
    rows = df.take(1)
    return rows[0] if rows else None

"""Reading the warehouse tables the job uses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlink.functions.text import snake_case_name
from eventlink.functions.timecols import wall_clock
from eventlink.schema import ATTENDANCE_RAW_COLUMNS, EXTRACT_COLUMNS, LINKED_NAMES, TIMESTAMP_COLUMNS, spark_type


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Renames every column to snake case."""
    return df.toDF(*[snake_case_name(c) for c in df.columns])


def scan_time_window(attendances: DataFrame, lo: dt.datetime | None, hi: dt.datetime | None) -> DataFrame:
    """Attendances with ``lo <= CheckInDateTime <= hi``, renamed to snake case.

    The bounds are literals, so the range reaches the parquet scan as pushed
    filters. No bounds (an empty batch) gives no rows.
    """
    df = attendances.select(*ATTENDANCE_RAW_COLUMNS)
    if lo is None or hi is None:
        df = df.where(F.lit(False))
    else:
        ts = F.col("CheckInDateTime")
        df = df.where((ts >= wall_clock(lo)) & (ts <= wall_clock(hi)))
    out = snake_case_columns(df)
    return out.withColumn("check_in_date_time", F.col("check_in_date_time").cast("timestamp_ntz")).withColumn(
        "check_out_date_time", F.col("check_out_date_time").cast("timestamp_ntz")
    )


def attendances_snake(attendances: DataFrame) -> DataFrame:
    """All attendances with snake-case columns and wall-clock timestamps."""
    out = snake_case_columns(attendances.select(*ATTENDANCE_RAW_COLUMNS))
    return out.withColumn("check_in_date_time", F.col("check_in_date_time").cast("timestamp_ntz")).withColumn(
        "check_out_date_time", F.col("check_out_date_time").cast("timestamp_ntz")
    )


def conform_linked(df: DataFrame | None, spark: SparkSession | None = None) -> DataFrame:
    """A linked table with exactly the 42 published columns, timestamps as wall-clock values (``None``: an empty one)."""
    types = {n: spark_type(k) for n, k in EXTRACT_COLUMNS} | {c: "timestamp_ntz" for c in TIMESTAMP_COLUMNS}
    types |= {"primary_key": "string", "encntr_id": "bigint", "match_type": "string", "import_datetime": "timestamp_ntz"}
    if df is None:
        return spark.createDataFrame([], ", ".join(f"{c} {types[c]}" for c in LINKED_NAMES))
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in LINKED_NAMES])

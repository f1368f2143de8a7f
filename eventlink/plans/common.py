"""Shared set-up of the jobs: loading the tables of a folder and the default run parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlink.config import RunParams
from eventlink.plans.run import LinkRun
from eventlink.sources.tables import load_table

EXTRACT_LINES = "extract_lines"
ATTENDANCES = "ed_attendances"
TARGET = "linked_arrivals"
RUN_LOG = "run_log"


def lines_of(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, EXTRACT_LINES)


def attendances_of(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, ATTENDANCES)


def target_of(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, TARGET)


def default_params(lines: DataFrame) -> RunParams:
    """A run at the moment the last extract file landed, dated that day."""
    latest = lines.agg(F.max("file_modified").alias("m")).first()["m"]
    if latest is None:
        latest = dt.datetime(1970, 1, 1)
    return RunParams(run_time=latest, as_of=latest.date())


def open_run(spark: SparkSession, folder: str, params: RunParams | None = None, files: DataFrame | None = None) -> LinkRun:
    """A :class:`LinkRun` over the tables stored in ``folder``."""
    lines = lines_of(spark, folder)
    return LinkRun(
        lines,
        attendances_of(spark, folder),
        target_of(spark, folder),
        params or default_params(lines),
        files=files,
    )

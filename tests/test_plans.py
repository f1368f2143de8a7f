"""Physical plans: no nested-loop joins for time bands, filters pushed into the parquet scans."""

from __future__ import annotations

import datetime as dt
import os

from eventlink.operators.linkage import band_pairs
from eventlink.plans.run import files_of
from eventlink.sources.tables import scan_time_window


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_band_join_is_an_equi_join(spark):
    a = spark.createDataFrame([("k", None, dt.datetime(2024, 3, 1, 10))], "primary_key string, v string, t timestamp_ntz")
    c = spark.createDataFrame([(1, None, dt.datetime(2024, 3, 1, 10, 20))], "encntr_id bigint, v string, t timestamp_ntz")
    text = plan(band_pairs(a, c, 1800, (("v", "v"),), True))
    assert "NestedLoop" not in text and "Cartesian" not in text
    assert "HashJoin" in text or "SortMergeJoin" in text


def test_window_and_file_filters_reach_the_scan(spark, small):
    att = spark.read.parquet(os.path.join(small, "ed_attendances.parquet"))
    text = plan(scan_time_window(att, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 5)))
    assert "PushedFilters: [IsNotNull(CheckInDateTime), GreaterThanOrEqual(CheckInDateTime" in text
    lines = spark.read.parquet(os.path.join(small, "extract_lines.parquet"))
    files = lines.where("file_name LIKE '2024-01-05%'").select("file_name").distinct()
    text = plan(files_of(lines, files).select("line"))
    assert "PushedFilters: [IsNotNull(file_name), GreaterThanOrEqual(file_name" in text
    assert "ReadSchema: struct<file_name:string,line:string>" in text

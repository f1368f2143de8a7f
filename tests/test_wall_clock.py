"""Results that must not depend on the session's time zone, and values that only look like numbers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlink.functions.timecols import start_of_hour, wall_clock
from eventlink.operators.gates import check_source_volume
from eventlink.operators.nearest import nearest_in_time
from eventlink.plans.reports import parse_run_log
from eventlink.sources.extracts import typed_cell
from eventlink.sources.tables import scan_time_window


@pytest.fixture(params=["UTC", "Europe/London", "Asia/Tokyo"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_hours_and_literals_are_wall_clock(spark, zone):
    # 01:30 does not exist in London on this day
    row = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-31 01:30:00' AS t").select(start_of_hour("t").alias("h"), wall_clock(dt.datetime(2024, 3, 31)).alias("l")).first()
    assert (row["h"], row["l"]) == (dt.datetime(2024, 3, 31, 1), dt.datetime(2024, 3, 31))


def test_day_bounds_are_midnight(spark, zone):
    times = ["2024-01-04 23:59:59", "2024-01-05 00:00:00", "2024-01-05 23:59:59", "2024-01-06 00:00:00"]
    columns = ["ENCNTR_ID", "LocalPatientIdentifier", "Arrival_Mode_Mnemonic", "Ambulance_Call_Identifier", "Conveying_Ambulance_Trust", "Conveying_Ambulance_Trust_Code"]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("CheckInDateTime"), F.lit(None).cast("timestamp_ntz").alias("CheckOutDateTime"), *[F.lit("1").alias(c) for c in columns])
    assert check_source_volume(df, dt.date(2024, 1, 6), 1).first()["observed"] in (2, "2")
    assert scan_time_window(df, dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 6)).count() == 3


def test_type_letters_are_not_numbers(spark):
    df = spark.createDataFrame([("15d",), ("15",), (" -1.5e1 ",), ("1f",), (".5",), ("x",)], "c string")
    assert [r[0] for r in df.select(typed_cell(F.col("c"), "double")).collect()] == [None, 15.0, -15.0, None, 0.5, None]


def test_reason_is_the_whole_rest_of_the_line(spark, tmp_path):
    lines = ["2024-01-01 08:45:00.000000 | started", "2024-01-01 08:46:00.000000 | aborted: a | b aborted: c"]
    spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string").write.parquet(f"{tmp_path}/run_log.parquet")
    row = parse_run_log(spark, str(tmp_path)).first()
    assert (row["status"], row["reason"]) == ("aborted", "a | b aborted: c")


def test_no_candidates_keep_their_types(spark):
    a = spark.sql("SELECT 'k' AS primary_key, TIMESTAMP_NTZ '2024-01-01 00:00:00' AS t")
    c = spark.sql("SELECT 1L AS encntr_id, TIMESTAMP_NTZ '2024-01-01 00:00:00' AS t").limit(0)
    assert dict(nearest_in_time(a, c).dtypes)["encntr_id"] == "bigint"

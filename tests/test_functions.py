"""Column functions: identifier parsing, header names, date and time parsing, rollover."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlink.functions.text import parse_call_identifier, snake_case, snake_case_name
from eventlink.functions.timecols import (
    abs_gap_seconds,
    clock_parts,
    clock_seconds,
    parse_dmy,
    parse_dmy_hm,
    rollover_timestamp,
    time_bucket,
)

# Identifier text as staff type it, with the call id and vehicle id it must give.
IDENTIFIER_CASES = [
    ("12345678 A123", "12345678", "A123"),
    ("a123/12345678", "12345678", "A123"),
    ("12345678 123", "12345678", "A123"),
    ("12345678", "12345678", None),
    ("rx45", None, "RX45"),
    ("12345678 B456 12", "12345678", "A12"),
    ("1234567890", "12345678", "A90"),
    ("A12312345678", "12312345", "A678"),
    ("A1234", "1234", None),
    ("1234 1234", "1234", "A123"),
    ("12345678 NA12", "12345678", "NA12"),
    ("unknown", None, None),
    ("", None, None),
    (None, None, None),
]


def test_parse_call_identifier(spark):
    df = spark.createDataFrame([(s,) for s, _, _ in IDENTIFIER_CASES], "s string")
    p = parse_call_identifier(F.col("s"))
    got = df.select("s", p["call"], p["vehicle"], p["key"]).collect()
    for (s, call, vehicle), row in zip(IDENTIFIER_CASES, got):
        assert (row[1], row[2]) == (call, vehicle), s
        assert row[3] == f"{call or 'NA'} - {vehicle or 'NA'}"


def test_rest_keeps_text_after_ids(spark):
    df = spark.createDataFrame([("a123/12345678 note",), (None,)], "s string")
    rows = df.select(parse_call_identifier(F.col("s"))["rest"]).collect()
    assert rows[0][0] == "/ NOTE"
    assert rows[1][0] is None


@pytest.mark.parametrize(
    "raw,clean",
    [
        ("CheckInDateTime", "check_in_date_time"),
        ("OVERALL_TURNAROUND_TIMEmins", "overall_turnaround_tim_emins"),
        ("ARRVtoNTFYmins", "arr_vto_ntf_ymins"),
        ("NTFYtoHOVRmins", "ntf_yto_hov_rmins"),
        ("HOVRtoCLRmins", "hov_rto_cl_rmins"),
        ("A2H_over45m1", "a2h_over45m1"),
        ("ENCNTR_ID", "encntr_id"),
        ("\ufeffHOSPITAL_NAME", "hospital_name"),
        ("  Conveying Ambulance-Trust ", "conveying_ambulance_trust"),
    ],
)
def test_snake_case(spark, raw, clean):
    assert spark.createDataFrame([(raw,)], "s string").select(snake_case(F.col("s"))).first()[0] == clean
    assert snake_case_name(raw) == clean


def test_parsers(spark):
    rows = [
        ("01/03/2024", "01/03/2024 06:05", "7:05:09"),
        ("1-3-2024", "1.3.2024 6:05", "23:59:59"),
        ("30/02/2024", "30/02/2024 06:05", "24:00:00"),
        ("2024-03-01", "01/03/2024", "10:61:00"),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "d string, dt string, t string")
    got = df.select(parse_dmy("d"), parse_dmy_hm("dt"), clock_seconds("t")).collect()
    assert tuple(got[0]) == (dt.date(2024, 3, 1), dt.datetime(2024, 3, 1, 6, 5), 7 * 3600 + 5 * 60 + 9)
    assert tuple(got[1]) == (dt.date(2024, 3, 1), dt.datetime(2024, 3, 1, 6, 5), 86399)
    assert tuple(got[2]) == (None, None, None)
    assert tuple(got[3]) == (None, None, None)
    assert tuple(got[4]) == (None, None, None)


# Arrival date and time, a later clock time, and the timestamp it must become.
ROLLOVER_CASES = [
    (dt.date(2024, 3, 1), 36000, 36000, dt.datetime(2024, 3, 1, 10, 0)),
    (dt.date(2024, 2, 28), 85800, 600, dt.datetime(2024, 2, 29, 0, 10)),
    (dt.date(2024, 12, 31), 85800, 600, dt.datetime(2025, 1, 1, 0, 10)),
    (dt.date(2024, 3, 1), 36000, 35940, dt.datetime(2024, 3, 2, 9, 59)),
    (dt.date(2024, 3, 30), 85800, 5400, dt.datetime(2024, 3, 31, 1, 30)),
    (dt.date(2024, 3, 1), 36000, None, None),
    (dt.date(2024, 3, 1), None, 36000, None),
]


@pytest.mark.parametrize("zone", ["UTC", "Europe/London", "America/New_York"])
def test_rollover_is_wall_clock(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([c[:3] for c in ROLLOVER_CASES], "d date, a int, t int")
        got = [r[0] for r in df.select(rollover_timestamp("d", "a", "t")).collect()]
        assert got == [c[3] for c in ROLLOVER_CASES]
        gap = spark.createDataFrame(
            [(dt.datetime(2024, 3, 31, 0, 50), dt.datetime(2024, 3, 31, 1, 10, 0, 500000))], "a timestamp_ntz, b timestamp_ntz"
        ).select(abs_gap_seconds("a", "b"), time_bucket("a", 1800)).first()
        assert gap[0] == 1200.5
        assert gap[1] == (dt.datetime(2024, 3, 31, 0, 50) - dt.datetime(1970, 1, 1)).total_seconds() // 1800
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_usual_and_unusual_forms_of_a_time_are_read_alike(spark):
    same = {"07:05:09": 25509, "7:05:09": 25509, "\t7:05:09": None, "07:05:9": None, "+7:05:09": None, "24:00:00": None, "late": None}
    days = {"01/03/2024": dt.date(2024, 3, 1), "1/03/2024": dt.date(2024, 3, 1), "1 /03/2024": None, "01/03/2024 ": dt.date(2024, 3, 1), "31/04/2024": None}
    clocks = spark.createDataFrame([(t,) for t in same], "t string").select("t", clock_parts("t"), clock_seconds("t")).collect()
    assert {r[0]: r[2] for r in clocks} == same
    # A text that is no clock time has no parts to look at.
    assert {r[0] for r in clocks if r[1] is None} == {"07:05:9", "+7:05:09", "late"}
    found = spark.createDataFrame([(d,) for d in days], "d string").select("d", parse_dmy("d")).collect()
    assert {r[0]: r[1] for r in found} == days

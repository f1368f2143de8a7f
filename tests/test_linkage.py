"""The four-tier cascade on a worked case, and the band join and nearest search against brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from eventlink.operators.linkage import (
    assemble_cascade,
    band_pairs,
    default_tiers,
    narrow_arrivals,
    narrow_candidates,
    run_tiers,
)
from eventlink.operators.nearest import nearest_in_time
from eventlink.operators.prepare import ambulance_candidates
from eventlink.schema import ARRIVAL_NAMES, ATTENDANCE_NAMES

TRUST = "Main Trust"


def ts(day: int, h: int, m: int, s: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, h, m, s)


# Made-up attendances: id, check-in, identifier text, arrival mode, conveying trust.
ATTENDANCES = [
    (1, ts(2, 10, 0), "10000001 a101", "Ambulance", TRUST),
    (2, ts(5, 10, 0, 1), "10000002 A102", "Ambulance", TRUST),
    (3, ts(7, 10, 20), "A103", "Ambulance", TRUST),
    (4, ts(7, 9, 55), "103", "Ambulance", TRUST),
    (5, ts(8, 10, 30), "10000004", "Ambulance", TRUST),
    (6, ts(9, 10, 10), "10000005 A105", "Ambulance", TRUST),
    (7, ts(9, 10, 5), "10000005 A105", "Ambulance", TRUST),
    (8, ts(10, 10, 2), "10000006", "Ambulance", TRUST),
    (9, ts(10, 10, 15), "10000006", "Ambulance", TRUST),
    (10, ts(11, 10, 2), None, "Ambulance", TRUST),
    (11, ts(11, 10, 25), None, "Ambulance", TRUST),
    (12, ts(12, 10, 1), None, "Ambulance", "Other Trust"),
    (13, ts(13, 10, 4), None, "Ambulance", "Other Trust"),
    (14, ts(14, 10, 0), None, "Walk-in", None),
    (15, ts(15, 10, 5), None, "Ambulance", TRUST),
    (16, ts(16, 15, 0), "10000015", "Ambulance", TRUST),
]

# Made-up arrivals: call, callsign, arrival time, and the link each must get.
ARRIVALS = [
    ("10000001", "A101", ts(1, 10, 0), 1, "primary_key"),
    ("10000002", "A102", ts(4, 10, 0), None, "unmatched"),
    ("10000003", "A103", ts(7, 10, 0), 4, "vehicle_id/arrival_time"),
    ("10000004", "A104", ts(8, 10, 0), 5, "call_id/arrival_time"),
    ("10000005", "A105", ts(9, 10, 0), 7, "vehicle_id/arrival_time"),
    ("10000006", "A106", ts(10, 10, 0), 8, "call_id/arrival_time"),
    ("10000006", "A107", ts(10, 10, 10), 9, "arrival time only"),
    ("10000008", "A108", ts(11, 10, 0), 10, "arrival time only"),
    ("10000009", "A109", ts(11, 10, 6), None, "unmatched"),
    ("10000010", "A110", ts(12, 10, 0), None, "unmatched"),
    ("10000011", None, ts(13, 10, 0), 13, "vehicle_id/arrival_time"),
    ("10000012", None, ts(14, 10, 0), None, "unmatched"),
    ("10000013", "A113", ts(15, 10, 0), 15, "arrival time only"),
    ("10000014", "A114", ts(15, 10, 10), None, "unmatched"),
    ("10000015", None, ts(16, 10, 0), 16, "primary_key"),
]


def attendance_frame(spark, rows):
    data = [(i, None, t, None, mode, ident, trust, None) for i, t, ident, mode, trust in rows]
    return spark.createDataFrame(
        data,
        "encntr_id bigint, local_patient_identifier string, check_in_date_time timestamp_ntz, "
        "check_out_date_time timestamp_ntz, arrival_mode_mnemonic string, ambulance_call_identifier string, "
        "conveying_ambulance_trust string, conveying_ambulance_trust_code string",
    ).select(*ATTENDANCE_NAMES)


def arrival_frame(spark, rows):
    data = [(f"{c} - {v or 'NA'}", c, v, t) for c, v, t, *_ in rows]
    df = spark.createDataFrame(data, "primary_key string, amb_call_number string, vehicle_callsign string, date_time_at_hospital timestamp_ntz")
    for name in ARRIVAL_NAMES:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast("string"))
    return df.select(*ARRIVAL_NAMES)


def test_cascade_worked_case(spark):
    candidates = ambulance_candidates(attendance_frame(spark, ATTENDANCES))
    arrivals = arrival_frame(spark, ARRIVALS)
    pairs = run_tiers(narrow_arrivals(arrivals), narrow_candidates(candidates), default_tiers(TRUST))
    out = assemble_cascade(arrivals, pairs, dt.datetime(2024, 4, 1, 8, 45))
    got = {r["primary_key"]: (r["encntr_id"], r["match_type"]) for r in out.collect()}
    assert out.count() == len(ARRIVALS)
    for call, callsign, _, encntr, label in ARRIVALS:
        assert got[f"{call} - {callsign or 'NA'}"] == (encntr, label), (call, callsign)
    keys = {r["encntr_id"]: r["ambulance_primary_key"] for r in candidates.collect()}
    assert keys[6] == "10000005 - A105 - dupe 1" and keys[7] == "10000005 - A105 - dupe 2"


def test_cascade_ignores_row_order_and_partitioning(spark):
    candidates = ambulance_candidates(attendance_frame(spark, list(reversed(ATTENDANCES)))).repartition(7)
    arrivals = arrival_frame(spark, list(reversed(ARRIVALS))).repartition(5)
    pairs = run_tiers(narrow_arrivals(arrivals), narrow_candidates(candidates), default_tiers(TRUST))
    out = assemble_cascade(arrivals, pairs, dt.datetime(2024, 4, 1))
    got = {(r["primary_key"], r["encntr_id"], r["match_type"]) for r in out.collect()}
    assert got == {(f"{c} - {v or 'NA'}", e, m) for c, v, _, e, m in ARRIVALS}


def random_times(seed: int, n: int):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 3, 30, 20, 0)
    return [base + dt.timedelta(seconds=rnd.randrange(0, 4 * 86400), microseconds=rnd.choice([0, 500000])) for _ in range(n)]


def test_band_pairs_equal_brute_force(spark):
    left = [(f"k{i}", random.Random(i).choice(["x", "y", None]), t) for i, t in enumerate(random_times(1, 150))]
    right = [(i, random.Random(i + 7).choice(["x", "y", None]), t) for i, t in enumerate(random_times(2, 150))]
    right.append((999, "x", None))
    a = spark.createDataFrame(left, "primary_key string, v string, t timestamp_ntz")
    c = spark.createDataFrame(right, "encntr_id bigint, v string, t timestamp_ntz")
    got = sorted((r[0], r[1], r[2]) for r in band_pairs(a, c, 1800, (("v", "v"),), True).collect())
    expected = sorted(
        (k, i, abs((ta - tc).total_seconds()))
        for k, va, ta in left
        for i, vc, tc in right
        if tc is not None and va == vc and abs((ta - tc).total_seconds()) <= 1800
    )
    assert got == expected and got


def test_nearest_at_any_distance_equals_brute_force(spark):
    left = [(f"k{i}", t) for i, t in enumerate(random_times(3, 40))] + [("none", None)]
    right = [(i, t) for i, t in enumerate(random_times(4, 8))]
    a = spark.createDataFrame(left, "primary_key string, t timestamp_ntz")
    c = spark.createDataFrame(right, "encntr_id bigint, t timestamp_ntz")
    got = {r["primary_key"]: (r["encntr_id"], r["gap_seconds"]) for r in nearest_in_time(a, c, slot_seconds=60).collect()}
    for k, ta in left:
        if ta is None:
            assert k not in got
            continue
        best = min(right, key=lambda r: (abs((ta - r[1]).total_seconds()), r[0]))
        assert got[k] == (best[0], abs((ta - best[1]).total_seconds()))


def test_nearest_with_keys_and_ties_equals_brute_force(spark):
    rnd = random.Random(5)
    day = dt.datetime(2024, 3, 1)

    def some(n):  # few distinct times, so that gaps tie on both sides
        return [(rnd.choice(["x", "y", None]), day + dt.timedelta(minutes=10 * rnd.randrange(60))) for _ in range(n)]

    left = [(f"k{i}", v, t) for i, (v, t) in enumerate(some(120))]
    right = [(i, v, t) for i, (v, t) in enumerate(some(60))] + [(900, "x", dt.datetime(2204, 1, 1)), (901, "y", None)]
    a = spark.createDataFrame(left, "primary_key string, v string, t timestamp_ntz")
    c = spark.createDataFrame(right + right[:5], "encntr_id bigint, v string, t timestamp_ntz")
    for keys, nulls in ((), False), ((("v", "v"),), True), ((("v", "v"),), False):
        want = set()
        for k, va, ta in left:
            fit = [(abs((ta - tc).total_seconds()), i) for i, vc, tc in right if tc and (not keys or (va == vc and (nulls or va is not None)))]
            if fit:
                want.add((k, min(fit)[1], min(fit)[0]))
        found = nearest_in_time(a, c, keys, nulls)
        assert sorted(map(tuple, found.collect())) == sorted(want) and want
        joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
        assert joins and all("slot" in line for line in joins)

"""Queues, journeys and gap profiles against plain loops over made-up times."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from eventlink.operators.occupancy import hourly_queue

DAY = dt.datetime(2024, 3, 30)  # clocks change the day after in some places


def moments(seed: int, n: int, minutes: int = 5):
    rnd = random.Random(seed)
    return [DAY + dt.timedelta(minutes=minutes * rnd.randrange(3 * 1440 // minutes)) for _ in range(n)]


@pytest.mark.parametrize("zone", ["UTC", "Europe/London"])
def test_hourly_queue_equals_brute_force(spark, zone):
    rnd = random.Random(1)
    waits = [(rnd.choice(["A", "B", None]), t, t + dt.timedelta(minutes=5 * rnd.randrange(40))) for t in moments(2, 150)]
    waits += [("A", DAY, None), ("A", None, DAY), ("B", DAY, DAY), ("B", DAY, DAY - dt.timedelta(hours=2))]
    want = {}
    for hospital in ("A", "B", None):
        for hour in (DAY + dt.timedelta(hours=h) for h in range(80)):
            here = [(max(s, hour), min(e, hour + dt.timedelta(hours=1))) for h, s, e in waits if h == hospital and s and e]
            here = [(s, e) for s, e in here if e > s]
            if here:
                peak = max(sum(s <= at < e for s, e in here) for at, _ in here)
                want[hospital, hour] = (len(here), peak, round(sum((e - s).total_seconds() for s, e in here) / 60, 6))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = hourly_queue(spark.createDataFrame(waits, "hospital string, start timestamp_ntz, end timestamp_ntz"), "hospital").collect()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert {(r["hospital"], r["hour_start"]): (r["n_waiting"], r["peak_waiting"], round(r["wait_minutes"], 6)) for r in found} == want

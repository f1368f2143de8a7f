"""Data-quality gates.

Each gate returns a one-row frame ``check, observed, expected, passed`` computed
by Spark. A gate is only enforced when its rows are collected (an unused
assertion column would be pruned by the optimizer), so :func:`enforce` collects
the report and raises :class:`GateFailed` before anything is written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlink.functions.text import is_complete_key
from eventlink.functions.timecols import wall_clock

GATE_ORDER = [
    "source_volume",
    "new_input",
    "column_count",
    "unique_arrival_key",
    "unique_candidate_key",
    "row_conservation",
    "one_to_one",
    "unique_output_key",
]


class GateFailed(RuntimeError):
    """A data-quality gate failed; ``check`` names it."""

    def __init__(self, check: str, observed, expected):
        super().__init__(f"gate {check} failed: observed {observed}, expected {expected}")
        self.check = check
        self.observed = observed
        self.expected = expected


def _row(agg: DataFrame, check: str, observed: Column, expected: Column, passed) -> DataFrame:
    obs = observed.cast("bigint")
    exp = expected.cast("bigint")
    return agg.select(
        F.lit(check).alias("check"), obs.alias("observed"), exp.alias("expected"), passed(obs, exp).alias("passed")
    )


def _equal(o: Column, e: Column) -> Column:
    return o == e


def check_source_volume(attendances: DataFrame, as_of: dt.date, minimum: int, ts: str = "CheckInDateTime") -> DataFrame:
    """Check-ins on the calendar day before ``as_of`` (half-open day), any mode, repeats counted."""
    lo = dt.datetime.combine(as_of - dt.timedelta(days=1), dt.time())
    hi = dt.datetime.combine(as_of, dt.time())
    c = F.col(ts)
    day = attendances.where((c >= wall_clock(lo)) & (c < wall_clock(hi)))
    agg = day.agg(F.count(F.lit(1)).alias("n"))
    return _row(agg, "source_volume", F.col("n"), F.lit(minimum), lambda o, e: o >= e)


def check_new_input(new_files: DataFrame) -> DataFrame:
    """At least one new file."""
    agg = new_files.agg(F.count(F.lit(1)).alias("n"))
    return _row(agg, "new_input", F.col("n"), F.lit(1), lambda o, e: o >= e)


def check_column_count(names: DataFrame, expected: int = 34) -> DataFrame:
    """Distinct snake-case header names over all files equal ``expected``."""
    agg = names.select(F.explode("names").alias("name")).agg(F.count_distinct("name").alias("n"))
    return _row(agg, "column_count", F.col("n"), F.lit(expected), _equal)


def _rows_minus_distinct(df: DataFrame, key: str) -> DataFrame:
    return df.agg((F.count(F.lit(1)) - F.count_distinct(key)).alias("n"))


def check_unique_arrival_key(arrivals: DataFrame) -> DataFrame:
    """No two clean arrivals share ``primary_key``."""
    return _row(_rows_minus_distinct(arrivals, "primary_key"), "unique_arrival_key", F.col("n"), F.lit(0), _equal)


def check_unique_candidate_key(candidates: DataFrame, key: str = "ambulance_primary_key") -> DataFrame:
    """No two complete candidate keys are equal."""
    agg = _rows_minus_distinct(candidates.where(is_complete_key(key)), key)
    return _row(agg, "unique_candidate_key", F.col("n"), F.lit(0), _equal)


def check_row_conservation(linked: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The linked output has exactly one row per clean arrival."""
    tagged = linked.select(F.lit(1).alias("o"), F.lit(0).alias("i")).unionByName(
        arrivals.select(F.lit(0).alias("o"), F.lit(1).alias("i"))
    )
    agg = tagged.agg(F.coalesce(F.sum("o"), F.lit(0)).alias("o"), F.coalesce(F.sum("i"), F.lit(0)).alias("i"))
    return _row(agg, "row_conservation", F.col("o"), F.col("i"), _equal)


def check_one_to_one(linked: DataFrame, right_id: str = "encntr_id") -> DataFrame:
    """No encounter is linked to more than one arrival (unmatched rows never count)."""
    agg = _rows_minus_distinct(linked.where(F.col(right_id).isNotNull()), right_id)
    return _row(agg, "one_to_one", F.col("n"), F.lit(0), _equal)


def check_unique_output_key(linked: DataFrame) -> DataFrame:
    """No two output rows share ``primary_key``."""
    return _row(_rows_minus_distinct(linked, "primary_key"), "unique_output_key", F.col("n"), F.lit(0), _equal)


def report(gates: Sequence[DataFrame]) -> DataFrame:
    """The gates as one frame with ``seq`` 1, 2, ... in the given order."""
    out = None
    for i, g in enumerate(gates, start=1):
        part = g.select(F.lit(i).cast("int").alias("seq"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def enforce(gates: DataFrame) -> list:
    """Collects a gate frame and raises :class:`GateFailed` on the first failing row."""
    rows = gates.collect()
    if "seq" in gates.columns:
        rows = sorted(rows, key=lambda r: r["seq"])
    for r in rows:
        if not r["passed"]:
            raise GateFailed(r["check"], r["observed"], r["expected"])
    return rows

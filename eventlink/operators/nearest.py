"""Nearest neighbour in time, without listing pairs.

Both sides are laid on one time line that is cut into slots. Within a slot, each
arrival sees the last candidate before it and the first one after it; beyond the
slot, the ends of the nearest slots that hold candidates are carried over. Every
row is sorted once, however many candidates lie close to each other, and a
mistyped year costs no more than one slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlink.functions.timecols import abs_gap_seconds, time_bucket

GAP = "gap_seconds"
SLOT_SECONDS = 1_800


def nearest_in_time(
    arrivals: DataFrame,
    candidates: DataFrame,
    keys: Sequence[tuple[str, str]] = (),
    null_keys_match: bool = False,
    arrival_cols: Sequence[str] = ("primary_key",),
    payload: Sequence[str] = ("encntr_id",),
    slot_seconds: int = SLOT_SECONDS,
) -> DataFrame:
    """For each arrival, the candidate nearest by ``t``, at any distance.

    ``keys`` lists pairs of columns (arrival's, candidate's) that must be equal;
    with ``null_keys_match`` a null equals a null. Of equally near candidates the
    one with the smallest ``payload`` counts. Rows without a time take no part, and
    arrivals for which no candidate is left are absent. Returns ``arrival_cols``,
    ``payload`` and ``gap_seconds``.

    Rows are dealt by keys and slot. What slots carry over to each other is worked
    out per key over one row a slot, of which a year has 17,520 at half an hour.
    """
    a, c = arrivals.where(F.col("t").isNotNull()), candidates.where(F.col("t").isNotNull())
    if not null_keys_match:
        for one, other in keys:
            a, c = a.where(F.col(one).isNotNull()), c.where(F.col(other).isNotNull())

    def key(side: int) -> Column:
        return F.struct(F.lit(0).alias("all"), *[F.col(pair[side]).alias(f"k{i}") for i, pair in enumerate(keys)]).alias("key")

    slot = time_bucket("t", slot_seconds).alias("slot")
    # one candidate for each key and time
    c = c.select(key(1), "t", slot, F.struct(*payload).alias("candidate")).groupBy("key", "slot", "t").agg(F.min("candidate").alias("candidate"))
    a = a.select(key(0), "t", slot, F.struct(*arrival_cols).alias("arrival"))
    line = a.unionByName(c, allowMissingColumns=True).withColumn("seen", F.when(F.col("candidate").isNotNull(), F.struct("t", "candidate")))
    near = Window.partitionBy("key", "slot")
    placed = line.withColumns({
        "before": F.last("seen", ignorenulls=True).over(near.orderBy("t")),
        "after": F.last("seen", ignorenulls=True).over(near.orderBy(F.desc("t"))),
    })
    ends = line.groupBy("key", "slot").agg(F.min("seen").alias("first"), F.max("seen").alias("last"))
    others = Window.partitionBy("key")
    carried = ends.select(
        "key", "slot",
        F.last("last", ignorenulls=True).over(others.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.last("first", ignorenulls=True).over(others.orderBy(F.desc("slot")).rowsBetween(Window.unboundedPreceding, -1)).alias("later"),
    )

    def option(name: str) -> Column:
        found = F.col(name)
        return F.when(found.isNotNull(), F.struct(abs_gap_seconds(F.col("t"), found["t"]).alias(GAP), found["candidate"].alias("candidate")))

    best = F.least(*[option(name) for name in ("before", "after", "earlier", "later")])
    found = placed.where(F.col("arrival").isNotNull()).join(carried, ["key", "slot"]).select("arrival", best.alias("best")).where(F.col("best").isNotNull())
    return found.select(
        *[F.col(f"arrival.{n}").alias(n) for n in arrival_cols], *[F.col(f"best.candidate.{n}").alias(n) for n in payload], F.col(f"best.{GAP}").alias(GAP)
    )

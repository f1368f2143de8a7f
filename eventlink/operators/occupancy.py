"""How many are present at a moment or in an hour, from start and end events instead of pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlink.functions.timecols import signed_gap_seconds, start_of_hour, time_bucket

DAY_SECONDS = 86_400


def totals_until(points: DataFrame, events: DataFrame, values: Sequence[str], slot_seconds: int = DAY_SECONDS) -> DataFrame:
    """Adds to each point the sums of ``values`` over all events at or before it.

    Both sides have a time ``t``; a point without one gets nulls. Running sums
    are taken within slots of time, and the sums of whole slots are carried over,
    so only one row a slot is ever in one place.
    """
    slot = time_bucket("t", slot_seconds).alias("slot")
    happened = events.where(F.col("t").isNotNull()).select("t", slot, *values)
    line = happened.unionByName(points.select("t", slot, F.struct(*points.columns).alias("point")), allowMissingColumns=True)
    up_to = Window.partitionBy("slot").orderBy("t")  # takes in all events at the same moment
    inside = line.withColumns({f"_{v}": F.sum(v).over(up_to) for v in values}).where(F.col("point").isNotNull()).select("t", "slot", "point", *[f"_{v}" for v in values])
    ended = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    whole = line.where(F.col("slot").isNotNull()).groupBy("slot").agg(*[F.sum(v).alias(v) for v in values])
    carried = whole.select("slot", *[F.sum(v).over(ended).alias(v) for v in values])
    both = inside.join(carried, "slot", "left")
    return both.select("point.*", *[F.when(F.col("t").isNotNull(), F.coalesce(f"_{v}", F.lit(0)) + F.coalesce(v, F.lit(0))).alias(v) for v in values])


def hourly_queue(waits: DataFrame, group: str) -> DataFrame:
    """Per ``group`` and clock hour: who waited at any time, the most at one moment, and their minutes in it.

    ``waits`` has ``start`` and ``end``; a wait lasts up to but not including its
    end. Rows lacking either time, or whose end isn't later, are left out. Returns
    ``group, hour_start, n_waiting, peak_waiting, wait_minutes``.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    real = waits.where(F.col("end") > F.col("start"))
    spread = real.withColumn("hour_start", F.explode(F.sequence(start_of_hour("start"), start_of_hour("end"), hour)))
    parts = spread.select(
        group, "hour_start", F.greatest("start", "hour_start").alias("begins"), F.least("end", F.col("hour_start") + hour).alias("ends")
    ).where(F.col("ends") > F.col("begins"))
    steps = parts.select(
        group, "hour_start", signed_gap_seconds("ends", "begins").alias("seconds"),
        F.explode(F.array(F.struct(F.col("begins").alias("t"), F.lit(1).alias("step")), F.struct(F.col("ends").alias("t"), F.lit(-1).alias("step")))).alias("e"),
    )
    now = F.sum("e.step").over(Window.partitionBy(group, "hour_start").orderBy("e.t"))
    arriving = F.col("e.step") == 1
    return steps.withColumn("waiting", now).groupBy(group, "hour_start").agg(
        F.count_if(arriving).alias("n_waiting"), F.max("waiting").alias("peak_waiting"),
        (F.sum(F.when(arriving, F.col("seconds"))) / 60).alias("wait_minutes"),
    )

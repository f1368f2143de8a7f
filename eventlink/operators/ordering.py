"""Ordered numbering within groups that may be very large, and of whole tables.

``Window.partitionBy(group).orderBy(x)`` sends a whole group to one task. When
a single group (for example one huge extract file) can hold a large share of
all rows, :func:`rank_within` numbers rows in two levels instead: rows are
numbered inside fixed-width slices of the order column, slice sizes are summed
with a tiny window over the slices, and the two are added. Every window then
sees at most ``slice_width`` order values of one group. :func:`rank_all` numbers a
whole table from the sizes of its sorted partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlink.operators.sizing import cut

DEFAULT_SLICE_WIDTH = 1_000_000


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    slice_width: int = DEFAULT_SLICE_WIDTH,
    out: str = "rank",
) -> DataFrame:
    """Adds ``out`` = 1, 2, ... within ``group`` by ascending integral ``order``.

    ``order`` values must be unique within a group. Equivalent to
    ``row_number().over(Window.partitionBy(*group).orderBy(order))``.
    """
    group = list(group)
    sliced = df.withColumn("_slice", F.floor(F.col(order) / F.lit(slice_width)).cast("bigint"))
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*group, "_slice").orderBy(order))
    )
    sizes = sliced.groupBy(*group, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *[F.col(g).alias(f"_o_{g}") for g in group],
        F.col("_slice").alias("_o_slice"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    cond = [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in group] + [F.col("_slice") == F.col("_o_slice")]
    joined = local.join(offsets, cond, "inner")
    return joined.select(*df.columns, (F.col("_local") + F.col("_offset")).cast("bigint").alias(out))


def rank_all(df: DataFrame, order: Sequence[Column], out: str = "rank") -> DataFrame:
    """Adds ``out`` = 1, 2, ... over all rows, by ``order``.

    Rows are dealt to partitions by ranges of the order and sorted there; each
    partition then starts after the summed sizes of those before it. Only these
    sizes, one a partition, are gathered.
    """
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The upper bits of the place are the partition's number, the lower 33 the row's. Cut at once, as both depend on how the rows were dealt.
    placed = cut(dealt.withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33)
    sizes = placed.groupBy(part.alias("part")).count().orderBy("part").collect()
    starts = zip((r["part"] for r in sizes), accumulate((r["count"] for r in sizes), initial=0), strict=False)
    offsets = df.sparkSession.createDataFrame(list(starts), "_part long, _offset long")
    row = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(offsets), part == F.col("_part")).select(*df.columns, (row + F.col("_offset") + 1).alias(out))

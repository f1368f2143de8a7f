"""Time-tolerant record linkage between arrivals and attendances.

Both sides are narrow frames:

* arrivals: ``primary_key``, the arrival time ``t`` and any key columns;
* candidates: ``encntr_id``, the check-in time ``t`` and any key columns.

Pairs within a tolerance are found with an equi join on time slots of the
tolerance's width (each arrival probes its own slot and both neighbours), so no
nested-loop join is ever planned and a hot key (for example null vehicle ids,
which match each other) is split by time. Tiers that keep only the nearest
attendance look it up in time order and never list the other pairs. The nearest
pair per group is a ``min(struct(gap, tie-breaks...))`` aggregate, which combines
map-side before the shuffle instead of sorting every pair of a group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlink.functions.timecols import epoch_micros, time_bucket, wall_clock
from eventlink.operators.nearest import GAP, nearest_in_time
from eventlink.operators.sizing import cut


def band_pairs(
    arrivals: DataFrame,
    candidates: DataFrame,
    tolerance: int,
    keys: Sequence[tuple[str, str]] = (),
    null_keys_match: bool = False,
    arrival_cols: Sequence[str] = ("primary_key",),
    candidate_cols: Sequence[str] = ("encntr_id",),
) -> DataFrame:
    """Every (arrival, candidate) pair with ``|t_a - t_c| <= tolerance`` and equal keys.

    ``keys`` lists ``(arrival column, candidate column)`` pairs that must be
    equal; with ``null_keys_match`` a null equals a null. Rows with a null time
    give no pair. Repeated rows give repeated pairs. Returns ``arrival_cols``,
    ``candidate_cols`` and ``gap_seconds``.
    """
    # Times are made plain numbers once a row, as each row is compared with many.
    a = arrivals.where(F.col("t").isNotNull()).withColumns({"_slot": time_bucket("t", tolerance), "_at": epoch_micros("t")})
    a = a.withColumn("_slot", F.explode(F.array(F.col("_slot") - 1, F.col("_slot"), F.col("_slot") + 1)))
    c = candidates.where(F.col("t").isNotNull()).withColumns({"_slot": time_bucket("t", tolerance), "_at": epoch_micros("t")})
    a = a.select(*{*arrival_cols, *[k for k, _ in keys]}, F.col("_at").alias("_ta"), "_slot")
    c = c.select(*{*candidate_cols, *[k for _, k in keys]}, F.col("_at").alias("_tc"), F.col("_slot").alias("_cslot"))
    a = a.select([F.col(x).alias(f"a__{x}") for x in a.columns])
    c = c.select([F.col(x).alias(f"c__{x}") for x in c.columns])
    cond = [a["a___slot"] == c["c___cslot"]]
    for ka, kc in keys:
        left, right = a[f"a__{ka}"], c[f"c__{kc}"]
        cond.append(left.eqNullSafe(right) if null_keys_match else left == right)
    joined = a.join(c, cond, "inner").withColumn(GAP, F.abs(F.col("a___ta") - F.col("c___tc")) / 1e6)
    return joined.where(F.col(GAP) <= tolerance).select(
        *[F.col(f"a__{x}").alias(x) for x in arrival_cols],
        *[F.col(f"c__{x}").alias(x) for x in candidate_cols],
        GAP,
    )


def nearest_per_group(pairs: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keeps, per ``group``, the one row that is smallest by ``order`` (then by the other columns).

    ``order`` must make rows of a group distinct in practice; the remaining
    columns break any full tie so the result never depends on row order.
    """
    group = list(group)
    rest = [c for c in pairs.columns if c not in group and c not in order]
    best = F.min(F.struct(*order, *rest)).alias("_best")
    out = pairs.groupBy(*group).agg(best)
    return out.select(*group, *[F.col(f"_best.{c}").alias(c) for c in [*order, *rest]]).select(*pairs.columns)


@dataclass(frozen=True)
class Tier:
    """One linkage tier.

    ``keys`` are the equal-key column pairs, ``nearest`` the passes that keep one
    pair per group, each as ``(group columns, order columns)``, applied in turn.
    ``candidate_filter`` restricts the attendances this tier may use.
    """

    label: str
    tolerance: int
    keys: tuple[tuple[str, str], ...] = ()
    null_keys_match: bool = True
    nearest: tuple[tuple[tuple[str, ...], tuple[str, ...]], ...] = ()
    candidate_filter: Column | None = field(default=None, compare=False)
    arrival_cols: tuple[str, ...] = ("primary_key",)

    def link(self, arrivals: DataFrame, candidates: DataFrame) -> DataFrame:
        """The tier's pairs: ``primary_key, encntr_id, gap_seconds`` plus any extra arrival columns."""
        if self.candidate_filter is not None:
            candidates = candidates.where(self.candidate_filter)
        if not self.nearest:
            return band_pairs(arrivals, candidates, self.tolerance, self.keys, self.null_keys_match, self.arrival_cols)
        # Every pass keeps a smallest gap, which for each arrival is that to its nearest attendance.
        pairs = nearest_in_time(arrivals, candidates, self.keys, self.null_keys_match, self.arrival_cols).where(F.col(GAP) <= self.tolerance)
        for group, order in self.nearest:
            pairs = nearest_per_group(pairs, group, order)
        return pairs


# Seconds either side of the arrival within which tier 1 accepts an equal key.
EXACT_KEY_TOLERANCE = 86_400
# Seconds either side of the arrival within which tiers 2-4 accept a check-in.
NEAR_TIME_TOLERANCE = 1_800

# Labels written to match_type, in tier order, and for arrivals no tier links.
LABEL_EXACT = "primary_key"
LABEL_VEHICLE = "vehicle_id/arrival_time"
LABEL_CALL = "call_id/arrival_time"
LABEL_TIME = "arrival time only"
LABEL_UNMATCHED = "unmatched"


def default_tiers(main_trust: str) -> list[Tier]:
    """The four tiers of falling confidence.

    1. equal composite key within 24 h, every pair kept;
    2. equal vehicle id (null equals null) within 30 min, nearest per arrival;
    3. equal call id (null equals null) within 30 min, nearest per call number;
    4. time alone within 30 min, attendances of ``main_trust`` only, nearest per
       arrival and then nearest per attendance.
    """
    return [
        Tier(LABEL_EXACT, EXACT_KEY_TOLERANCE, keys=(("primary_key", "ambulance_primary_key"),), null_keys_match=False),
        Tier(
            LABEL_VEHICLE,
            NEAR_TIME_TOLERANCE,
            keys=(("vehicle_callsign", "cleaned_vehicle_id"),),
            nearest=((("primary_key",), (GAP, "encntr_id")),),
        ),
        Tier(
            LABEL_CALL,
            NEAR_TIME_TOLERANCE,
            keys=(("amb_call_number", "cleaned_call_id"),),
            nearest=((("amb_call_number",), (GAP, "primary_key", "encntr_id")),),
            arrival_cols=("primary_key", "amb_call_number"),
        ),
        Tier(
            LABEL_TIME,
            NEAR_TIME_TOLERANCE,
            nearest=((("primary_key",), (GAP, "encntr_id")), (("encntr_id",), (GAP, "primary_key"))),
            candidate_filter=F.col("conveying_ambulance_trust") == F.lit(main_trust),
        ),
    ]


def narrow_arrivals(arrivals: DataFrame) -> DataFrame:
    """The linkage columns of clean arrivals."""
    return arrivals.select("primary_key", "amb_call_number", "vehicle_callsign", F.col("date_time_at_hospital").alias("t"))


def narrow_candidates(candidates: DataFrame) -> DataFrame:
    """The linkage columns of candidate attendances."""
    return candidates.select(
        "encntr_id",
        "ambulance_primary_key",
        "cleaned_call_id",
        "cleaned_vehicle_id",
        "conveying_ambulance_trust",
        F.col("check_in_date_time").alias("t"),
    )


def run_tiers(arrivals: DataFrame, candidates: DataFrame, tiers: Sequence[Tier]) -> dict[str, DataFrame]:
    """Runs ``tiers`` in order; each sees only arrivals (by key) and candidates (by id) unused before.

    Takes narrow frames and returns each tier's materialised pairs by label.
    Every tier reads the materialised inputs minus the materialised pairs of
    the tiers before it, so plans stay shallow however many tiers run.
    """
    base_a, base_c = cut(arrivals), cut(candidates)
    out: dict[str, DataFrame] = {}
    used_a: DataFrame | None = None
    used_c: DataFrame | None = None
    for tier in tiers:
        left_a = base_a if used_a is None else base_a.join(used_a, "primary_key", "left_anti")
        left_c = base_c if used_c is None else base_c.join(used_c, "encntr_id", "left_anti")
        pairs = cut(tier.link(left_a, left_c))
        out[tier.label] = pairs
        keys, ids = pairs.select("primary_key"), pairs.select("encntr_id")
        used_a = keys if used_a is None else used_a.unionByName(keys)
        used_c = ids if used_c is None else used_c.unionByName(ids)
    return out


def assemble_cascade(arrivals: DataFrame, tier_pairs: dict[str, DataFrame], import_time) -> DataFrame:
    """Wide arrivals with ``encntr_id``, ``match_type`` and ``import_datetime``.

    Arrivals no tier linked get ``unmatched`` and a null id. An arrival with
    several tier-1 pairs gets one row per pair.
    """
    links = None
    for label, pairs in tier_pairs.items():
        part = pairs.select("primary_key", "encntr_id", F.lit(label).alias("match_type"))
        links = part if links is None else links.unionByName(part)
    joined = arrivals.join(links, "primary_key", "left")
    return joined.select(
        *arrivals.columns,
        F.col("encntr_id").cast("bigint").alias("encntr_id"),
        F.coalesce(F.col("match_type"), F.lit(LABEL_UNMATCHED)).alias("match_type"),
        wall_clock(import_time).alias("import_datetime"),
    )

"""Jobs of the linkage itself: arrivals, candidates, the four tiers and the cascade.

Each job runs the batch the scheduled run would take (files whose date the
target does not hold yet) with the default parameters of
:func:`eventlink.plans.common.default_params`. Jobs whose output the scheduled
run would refuse to publish raise :class:`eventlink.operators.gates.GateFailed`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlink.operators import gates as G
from eventlink.operators.linkage import (
    GAP,
    LABEL_CALL,
    LABEL_EXACT,
    LABEL_TIME,
    LABEL_UNMATCHED,
    LABEL_VEHICLE,
    NEAR_TIME_TOLERANCE,
    band_pairs,
    narrow_arrivals,
    narrow_candidates,
)
from eventlink.operators.nearest import nearest_in_time
from eventlink.operators.ordering import rank_all
from eventlink.operators.prepare import duplicate_key_counts
from eventlink.plans.common import open_run
from eventlink.schema import ARRIVAL_NAMES, ATTENDANCE_NAMES, CANDIDATE_NAMES, LINKED_NAMES


def clean_site_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """The batch's arrivals at the site with rebuilt timestamps and their arrival key.

    Fails when two arrivals share a key.
    """
    run = open_run(spark, folder)
    G.enforce(G.check_unique_arrival_key(run.arrivals))
    return run.arrivals.select(*ARRIVAL_NAMES)


def site_records_missing_times(spark: SparkSession, folder: str) -> DataFrame:
    """Site arrivals of the batch whose arrival time cannot be built, with the reason."""
    run = open_run(spark, folder)
    a = run.arrivals_with_file
    return a.where(F.col("date_time_at_hospital").isNull()).select(
        "primary_key",
        "file_name",
        F.when(F.col("date_at_hospital").isNull(), "no_date").otherwise("no_time").alias("reason"),
    )


def attendance_window(spark: SparkSession, folder: str) -> DataFrame:
    """Attendances checked in between the padded bounds of the batch's file dates."""
    return open_run(spark, folder).window.select(*ATTENDANCE_NAMES)


def ambulance_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Windowed attendances with ambulance evidence, parsed, with repeated complete keys quarantined."""
    run = open_run(spark, folder)
    G.enforce(G.check_unique_candidate_key(run.candidates))
    return run.candidates.select(*CANDIDATE_NAMES)


def duplicate_candidate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Complete candidate keys that occur more than once before quarantine, most frequent first."""
    counts = duplicate_key_counts(open_run(spark, folder).parsed_candidates)
    ranked = rank_all(counts, [F.desc("n"), F.asc("ambulance_primary_key")])
    return ranked.select("ambulance_primary_key", F.col("n").cast("bigint"), F.col("rank").cast("int"))


def _tier(spark: SparkSession, folder: str, label: str) -> DataFrame:
    return open_run(spark, folder).tier_pairs[label]


def link_exact_key(spark: SparkSession, folder: str) -> DataFrame:
    """Tier 1: every arrival-candidate pair with an equal composite key within 24 hours."""
    return _tier(spark, folder, LABEL_EXACT).select("primary_key", "encntr_id", GAP)


def link_vehicle_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Tier 2: the nearest remaining candidate with the same vehicle within 30 minutes, per arrival."""
    return _tier(spark, folder, LABEL_VEHICLE).select("primary_key", "encntr_id", GAP)


def link_call_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Tier 3: the nearest remaining pair with the same call number within 30 minutes, per call number."""
    return _tier(spark, folder, LABEL_CALL).select("amb_call_number", "primary_key", "encntr_id", GAP)


def link_time_only(spark: SparkSession, folder: str) -> DataFrame:
    """Tier 4: leftovers of the main trust linked by time alone, nearest per arrival then per attendance."""
    return _tier(spark, folder, LABEL_TIME).select("primary_key", "encntr_id", GAP)


def time_band_pairs(spark: SparkSession, folder: str, tolerance: int = NEAR_TIME_TOLERANCE) -> DataFrame:
    """Every arrival-candidate pair within ``tolerance`` seconds, with no key."""
    run = open_run(spark, folder)
    return band_pairs(narrow_arrivals(run.arrivals), narrow_candidates(run.candidates), tolerance)


def link_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Each batch arrival linked to at most one attendance through the four tiers.

    Fails when the output would lose or repeat arrivals, link one encounter
    twice or repeat a key.
    """
    run = open_run(spark, folder)
    linked = run.linked
    G.enforce(
        G.report(
            [G.check_row_conservation(linked, run.arrivals), G.check_one_to_one(linked), G.check_unique_output_key(linked)]
        )
    )
    return linked.select(*LINKED_NAMES)


def unlinked_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate attendances that no tier linked, for manual follow-up."""
    run = open_run(spark, folder)
    used = run.linked.where(F.col("encntr_id").isNotNull()).select("encntr_id").distinct()
    return run.candidates.join(used, "encntr_id", "left_anti").select(*CANDIDATE_NAMES)


def unmatched_arrivals_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """For each unmatched arrival, the candidate nearest in time (any trust, linked or not)."""
    run = open_run(spark, folder)
    unmatched = run.linked.where(F.col("match_type") == LABEL_UNMATCHED)
    arr = unmatched.select("primary_key", F.col("date_time_at_hospital").alias("t"))
    cand = run.candidates.select(
        "encntr_id", "cleaned_call_id", "cleaned_vehicle_id", F.col("check_in_date_time").alias("t")
    )
    near = nearest_in_time(arr, cand, payload=("encntr_id", "cleaned_call_id", "cleaned_vehicle_id"))
    return arr.select("primary_key").join(near, "primary_key", "left").select(
        "primary_key",
        F.col("encntr_id").alias("nearest_encntr_id"),
        F.col(GAP).alias("nearest_gap_seconds"),
        F.col("cleaned_call_id").alias("nearest_call_id"),
        F.col("cleaned_vehicle_id").alias("nearest_vehicle_id"),
    )


def encounter_relinks(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters the batch links to an arrival while the target links them to another key."""
    run = open_run(spark, folder)
    batch = run.linked.where(F.col("encntr_id").isNotNull()).select(
        "encntr_id", F.col("primary_key").alias("batch_primary_key"), F.col("match_type").alias("batch_match_type")
    )
    target = run.target.where(F.col("encntr_id").isNotNull()).select(
        "encntr_id", F.col("primary_key").alias("target_primary_key"), F.col("match_type").alias("target_match_type")
    )
    pairs = batch.join(target, "encntr_id").where(F.col("batch_primary_key") != F.col("target_primary_key"))
    return pairs.select("encntr_id", "batch_primary_key", "target_primary_key", "batch_match_type", "target_match_type")


def target_key_overwrites(spark: SparkSession, folder: str) -> DataFrame:
    """Batch keys that already exist in the target, and whether they are the same arrival."""
    run = open_run(spark, folder)
    new = run.linked.select(
        "primary_key",
        F.col("date_at_hospital").alias("new_date"),
        F.col("encntr_id").alias("new_encntr_id"),
        F.col("time_at_hospital").alias("new_time"),
    )
    old = run.target.select(
        "primary_key",
        F.col("date_at_hospital").alias("old_date"),
        F.col("encntr_id").alias("old_encntr_id"),
        F.col("time_at_hospital").alias("old_time"),
    )
    both = old.join(new, "primary_key")
    same = F.col("old_date").eqNullSafe(F.col("new_date")) & F.col("old_time").eqNullSafe(F.col("new_time"))
    return both.select(
        "primary_key",
        "old_date",
        "new_date",
        F.col("old_encntr_id").cast("bigint"),
        F.col("new_encntr_id").cast("bigint"),
        same.alias("same_arrival"),
    )

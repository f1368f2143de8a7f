"""Cleaning both sides before linkage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlink.config import AMBULANCE_MODE
from eventlink.functions.text import composite_key, is_complete_key, parse_call_identifier
from eventlink.functions.timecols import at_seconds, rollover_timestamp
from eventlink.operators.ordering import rank_within
from eventlink.schema import ARRIVAL_NAMES, CANDIDATE_NAMES, CLOCK_COLUMNS, EXTRACT_NAMES, TIMESTAMP_COLUMNS


def rebuild_timestamps(records: DataFrame) -> DataFrame:
    """Adds the four ``date_time_*`` columns from ``date_at_hospital`` and the clock times.

    The arrival is its date plus its time; a later clock time earlier in the day
    than the arrival time rolls to the next day (at most one day). Any null
    input gives null.
    """
    day, anchor = F.col("date_at_hospital"), F.col(CLOCK_COLUMNS[0])
    cols = {TIMESTAMP_COLUMNS[0]: at_seconds(day, anchor)}
    for clock, ts in zip(CLOCK_COLUMNS[1:], TIMESTAMP_COLUMNS[1:]):
        cols[ts] = rollover_timestamp(day, anchor, F.col(clock))
    return records.withColumns(cols)


def clean_site_arrivals(records: DataFrame, site: str) -> DataFrame:
    """The site's arrivals: upper-case callsign, rebuilt timestamps and ``primary_key``.

    Keeps records whose ``hospital_name`` equals ``site`` exactly. The key is
    ``<call number> - <CALLSIGN>`` with a missing part written ``NA``. Extra
    columns of ``records`` (such as ``file_name``) are kept after the 39.
    """
    site_rows = records.where(F.col("hospital_name") == F.lit(site))
    up = site_rows.withColumn("vehicle_callsign", F.upper("vehicle_callsign"))
    keyed = rebuild_timestamps(up).withColumn("primary_key", composite_key("amb_call_number", "vehicle_callsign"))
    extra = [c for c in records.columns if c not in EXTRACT_NAMES]
    return keyed.select(*ARRIVAL_NAMES, *extra)


def evidence_filter(df: DataFrame) -> DataFrame:
    """Attendances that arrived by ambulance or carry an identifier, trust name or trust code.

    An empty string counts as present.
    """
    return df.where(
        (F.col("arrival_mode_mnemonic") == F.lit(AMBULANCE_MODE))
        | F.col("ambulance_call_identifier").isNotNull()
        | F.col("conveying_ambulance_trust").isNotNull()
        | F.col("conveying_ambulance_trust_code").isNotNull()
    )


def parse_identifiers(df: DataFrame, source: str = "ambulance_call_identifier") -> DataFrame:
    """Adds ``ambulance_id_original``, ``cleaned_call_id``, ``cleaned_vehicle_id``, ``ambulance_primary_key``.

    ``source`` is replaced by the text left after the ids are removed.
    """
    parsed = parse_call_identifier(F.col(source))
    return df.withColumns(
        {
            "ambulance_id_original": F.col(source),
            "cleaned_call_id": parsed["call"],
            "cleaned_vehicle_id": parsed["vehicle"],
            "ambulance_primary_key": parsed["key"],
            source: parsed["rest"],
        }
    )


def duplicate_key_counts(df: DataFrame, key: str = "ambulance_primary_key") -> DataFrame:
    """Complete keys occurring on more than one row, with their row count ``n``."""
    return df.where(is_complete_key(key)).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def quarantine_duplicate_keys(df: DataFrame, key: str = "ambulance_primary_key", order: str = "encntr_id") -> DataFrame:
    """Rewrites every row of a repeated complete key as ``<key> - dupe <n>``.

    ``n`` counts from 1 in ascending ``order``. Such rows can no longer link by
    key but stay available to the other tiers. Only the rows of repeated keys
    are numbered; the counts are aggregated map-side first.
    """
    dups = duplicate_key_counts(df, key).select(key, F.lit(True).alias("_dup"))
    # Repeated keys are few; adaptive execution broadcasts them once their size is known.
    tagged = df.join(dups, key, "left")
    keep = tagged.where(F.col("_dup").isNull()).drop("_dup")
    # Numbered in two levels (slices of the id range, then slice totals), so a key repeated on a large share
    # of all rows is not one task.
    numbered = rank_within(tagged.where(F.col("_dup")).drop("_dup"), [key], order, out="_n")
    renamed = numbered.withColumn(key, F.concat(F.col(key), F.lit(" - dupe "), F.col("_n").cast("string"))).drop("_n")
    return keep.unionByName(renamed).select(*df.columns)


def ambulance_candidates(window: DataFrame) -> DataFrame:
    """Windowed attendances with ambulance evidence, parsed and with repeated complete keys quarantined."""
    parsed = parse_identifiers(evidence_filter(window))
    return quarantine_duplicate_keys(parsed.select(*CANDIDATE_NAMES))

"""Monitoring and profiling jobs over the attendances, the extracts and the target.

All are aggregations, joins and windows on Spark; approximate figures use
Spark's sketches (``approx_count_distinct``, ``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlink.config import AMBULANCE_MODE, DEFAULT_SITE, DEFAULT_VOLUME_MINIMUM
from eventlink.functions.text import composite_key, is_complete_key, normalize_trust_name, parse_call_identifier
from eventlink.functions.timecols import abs_gap_seconds, minutes_between, signed_gap_seconds, start_of_hour, time_bucket
from eventlink.operators.linkage import NEAR_TIME_TOLERANCE
from eventlink.operators.prepare import clean_site_arrivals, evidence_filter, rebuild_timestamps
from eventlink.operators.sizing import cut
from eventlink.plans.common import attendances_of, lines_of, open_run, target_of
from eventlink.schema import EXTRACT_NAMES
from eventlink.sources.extracts import list_extract_files, read_extract_records
from eventlink.sources.tables import attendances_snake, load_table

# Rank error of approximate quantiles: 1 / accuracy of percentile_approx.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation asked of approximate distinct counts.
DISTINCT_RSD = 0.01
# Gap between two arrivals of one vehicle that starts a new shift.
SHIFT_GAP_SECONDS = 14_400


def all_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of every extract file, materialised once for the profiles."""
    return cut(read_extract_records(lines_of(spark, folder)))


def distinct_records(records: DataFrame) -> DataFrame:
    """Records distinct over the 34 extract columns."""
    return records.select(*EXTRACT_NAMES).distinct()


# --- attendances -------------------------------------------------------------------------------


def daily_attendance_volume(spark: SparkSession, folder: str, minimum: int = DEFAULT_VOLUME_MINIMUM) -> DataFrame:
    """Check-ins per day, distinct encounters and ambulance rows, flagging days under the minimum."""
    att = attendances_of(spark, folder).where(F.col("CheckInDateTime").isNotNull())
    out = att.groupBy(F.col("CheckInDateTime").cast("date").alias("check_in_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("ENCNTR_ID").alias("n_encounters"),
        F.count(F.when(F.col("Arrival_Mode_Mnemonic") == AMBULANCE_MODE, 1)).alias("n_ambulance"),
    )
    return out.withColumn("below_minimum", F.col("n_rows") < minimum)


def parse_call_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Every attendance's identifier split into call id, vehicle id, leftover text and key."""
    att = attendances_of(spark, folder)
    p = parse_call_identifier(F.col("Ambulance_Call_Identifier"))
    return att.select(
        F.col("ENCNTR_ID").alias("encntr_id"),
        F.col("Ambulance_Call_Identifier").alias("ambulance_id_original"),
        p["call"].alias("cleaned_call_id"),
        p["vehicle"].alias("cleaned_vehicle_id"),
        p["rest"].alias("rest"),
        p["key"].alias("ambulance_primary_key"),
    )


def identifier_form_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, how staff typed identifiers: both ids, call only, vehicle only, neither, or null."""
    att = attendances_of(spark, folder).where(F.col("CheckInDateTime").isNotNull())
    s = F.col("Ambulance_Call_Identifier")
    p = parse_call_identifier(s)
    form = (
        F.when(s.isNull(), "null")
        .when(p["call"].isNotNull() & p["vehicle"].isNotNull(), "both")
        .when(p["call"].isNotNull(), "call_only")
        .when(p["vehicle"].isNotNull(), "vehicle_only")
        .otherwise("neither")
    )
    month = F.trunc(F.col("CheckInDateTime").cast("date"), "month").alias("month")
    return att.groupBy(month, form.alias("form")).agg(F.count(F.lit(1)).alias("n"))


def duplicate_attendance_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Encounter ids with several rows, and whether all copies are identical."""
    att = attendances_of(spark, folder)
    whole = F.struct(*[F.col(c) for c in att.columns])
    out = att.groupBy(F.col("ENCNTR_ID").alias("encntr_id")).agg(
        F.count(F.lit(1)).alias("n_rows"), (F.count_distinct(whole) == 1).alias("identical")
    )
    return out.where(F.col("n_rows") > 1)


def attendance_reregistrations(spark: SparkSession, folder: str, tolerance: int = NEAR_TIME_TOLERANCE) -> DataFrame:
    """Different encounters with the same complete key checked in within 30 minutes of each other."""
    att = attendances_of(spark, folder).distinct()
    p = parse_call_identifier(F.col("Ambulance_Call_Identifier"))
    rows = att.select(
        F.col("ENCNTR_ID").alias("id"), p["key"].alias("k"), F.col("CheckInDateTime").cast("timestamp_ntz").alias("t")
    ).where(is_complete_key("k") & F.col("t").isNotNull())
    rows = cut(rows.withColumn("slot", time_bucket("t", tolerance)))
    a = rows.select(F.col("id").alias("a_id"), F.col("k").alias("a_k"), F.col("t").alias("a_t"),
                    F.explode(F.array(F.col("slot") - 1, F.col("slot"), F.col("slot") + 1)).alias("a_slot"))
    b = rows.select(F.col("id").alias("b_id"), F.col("k").alias("b_k"), F.col("t").alias("b_t"), F.col("slot").alias("b_slot"))
    pairs = a.join(b, (F.col("a_k") == F.col("b_k")) & (F.col("a_slot") == F.col("b_slot")) & (F.col("a_id") < F.col("b_id")))
    pairs = pairs.withColumn("gap", abs_gap_seconds("a_t", "b_t")).where(F.col("gap") <= tolerance)
    best = pairs.groupBy("a_id", "b_id").agg(F.min(F.struct("gap", "a_k")).alias("m"))
    return best.select(
        F.col("a_id").alias("first_encntr_id"),
        F.col("b_id").alias("second_encntr_id"),
        F.col("m.a_k").alias("ambulance_primary_key"),
        F.col("m.gap").alias("gap_seconds"),
    )


def trust_mix_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Ambulance-evidence encounters per check-in day and normalised conveying trust."""
    att = evidence_filter(attendances_snake(attendances_of(spark, folder)))
    return att.groupBy(
        F.col("check_in_date_time").cast("date").alias("check_in_date"),
        normalize_trust_name("conveying_ambulance_trust").alias("trust"),
    ).agg(F.count_distinct("encntr_id").alias("n"))


# --- target ------------------------------------------------------------------------------------


def match_mix(df: DataFrame, period: Column, name: str) -> DataFrame:
    """Rows per period and match type with their share of the period's rows."""
    counts = df.groupBy(period.alias(name), "match_type").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(name))
    return counts.withColumn("share", (F.col("n") / total).cast("double"))


def target_match_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The existing target's outcome mix per month of arrival."""
    target = target_of(spark, folder)
    return match_mix(target, F.trunc("date_at_hospital", "month"), "month")


def parse_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """The job's text log as one row per run: start, end, outcome and reason."""
    log = load_table(spark, folder, "run_log")
    parts = log.select(
        "line_no",
        F.split_part("line", F.lit(" | "), F.lit(1)).try_cast("timestamp_ntz").alias("at"),
        F.regexp_extract("line", r"(?s)^.*? \|\s+(.*?)\s*$", 1).alias("msg"),
    )
    is_start = F.col("msg") == "started"
    # The log is small and does not grow with the data, so one ordered window is fine.
    after = Window.orderBy("line_no").rowsBetween(1, Window.unboundedFollowing)
    marked = parts.withColumn("close_no", F.when(~is_start, F.col("line_no")))
    nxt = marked.withColumn("next_close", F.min("close_no").over(after))
    starts = nxt.where(is_start).select(F.col("at").alias("started_at"), "next_close")
    closes = parts.where(~is_start).select(F.col("line_no").alias("next_close"), F.col("at").alias("ended_at"), "msg")
    out = starts.join(closes, "next_close", "left")
    status = (
        F.when(F.col("msg").isNull(), "open")
        .when(F.col("msg").startswith("aborted"), "aborted")
        .otherwise(F.col("msg"))
    )
    reason = F.when(
        F.col("msg").startswith("aborted: "), F.regexp_extract("msg", r"(?s)^aborted: \s*(.*)$", 1)
    )
    return out.select("started_at", "ended_at", status.alias("status"), reason.alias("reason"))


# --- extracts ----------------------------------------------------------------------------------


def hospital_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct arrivals per hospital and day, with each hospital's share of the day."""
    recs = distinct_records(all_records(spark, folder))
    counts = recs.groupBy("hospital_name", "date_at_hospital").agg(F.count(F.lit(1)).alias("n_arrivals"))
    day_total = F.sum("n_arrivals").over(Window.partitionBy("date_at_hospital"))
    return counts.withColumn("share", (F.col("n_arrivals") / day_total).cast("double"))


def vehicle_daily_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals, hospitals reached and total turnaround minutes per vehicle and day."""
    recs = distinct_records(all_records(spark, folder)).where(
        F.col("vehicle_callsign").isNotNull() & F.col("date_at_hospital").isNotNull()
    )
    callsign = F.upper(F.regexp_replace("vehicle_callsign", r"^\s+|\s+$", ""))
    return recs.groupBy(callsign.alias("vehicle_callsign"), "date_at_hospital").agg(
        F.count(F.lit(1)).alias("n_arrivals"),
        F.count_distinct("hospital_name").alias("n_hospitals"),
        F.sum("overall_turnaround_tim_emins").alias("total_turnaround"),
    )


def multi_vehicle_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Calls attended by more than one vehicle, with the vehicles and hospitals involved."""
    recs = all_records(spark, folder).where(F.col("amb_call_number").isNotNull())
    out = recs.groupBy("amb_call_number").agg(
        F.array_sort(F.collect_set(F.upper("vehicle_callsign"))).alias("vehicles"),
        F.array_sort(F.collect_set("hospital_name")).alias("hospitals"),
    )
    out = out.withColumn("n_vehicles", F.size("vehicles").cast("bigint")).where(F.col("n_vehicles") > 1)
    return out.select("amb_call_number", "n_vehicles", "vehicles", "hospitals")


def callsign_case_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Calls whose callsigns differ only by letter case."""
    recs = all_records(spark, folder).where(F.col("amb_call_number").isNotNull() & F.col("vehicle_callsign").isNotNull())
    out = recs.groupBy("amb_call_number", F.upper("vehicle_callsign").alias("callsign_upper")).agg(
        F.array_sort(F.collect_set("vehicle_callsign")).alias("spellings")
    )
    return out.where(F.size("spellings") > 1)


def duplicate_extract_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, records repeated within the file and distinct records also found in other files."""
    recs = all_records(spark, folder)
    whole = F.struct(*EXTRACT_NAMES).alias("rec")
    per_file = recs.groupBy("file_name", whole).agg(F.count(F.lit(1)).alias("n"))
    per_file = cut(per_file)
    spread = per_file.groupBy("rec").agg(F.count(F.lit(1)).alias("n_files"))
    tagged = per_file.join(spread, "rec")
    return tagged.groupBy("file_name").agg(
        F.sum("n").alias("n_records"),
        (F.sum("n") - F.count(F.lit(1))).alias("n_repeated_within"),
        F.count(F.when(F.col("n_files") > 1, 1)).alias("n_in_other_files"),
    )


def approx_distinct_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct calls and vehicles per hospital and day, with the exact record count."""
    recs = all_records(spark, folder)
    return recs.groupBy("hospital_name", "date_at_hospital").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.approx_count_distinct("amb_call_number", DISTINCT_RSD).alias("calls"),
        F.approx_count_distinct(F.upper("vehicle_callsign"), DISTINCT_RSD).alias("vehicles"),
    )


def handover_minutes(records: DataFrame) -> Column:
    return minutes_between("date_time_of_handover", "date_time_at_hospital")


def approx_handover_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile of arrival-to-handover minutes per hospital."""
    recs = rebuild_timestamps(distinct_records(all_records(spark, folder)))
    delays = recs.select("hospital_name", handover_minutes(recs).alias("d")).where(F.col("d").isNotNull())
    q = F.percentile_approx("d", [0.5, 0.9], QUANTILE_ACCURACY)
    out = delays.groupBy("hospital_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("hospital_name", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def vehicle_shift_sessions(spark: SparkSession, folder: str, gap_seconds: int = SHIFT_GAP_SECONDS) -> DataFrame:
    """Each vehicle's hospital arrivals grouped into shifts split by gaps over four hours."""
    recs = rebuild_timestamps(distinct_records(all_records(spark, folder)))
    arr = recs.select(F.upper("vehicle_callsign").alias("vehicle_callsign"), F.col("date_time_at_hospital").alias("t")).where(
        F.col("vehicle_callsign").isNotNull() & F.col("t").isNotNull()
    )
    w = Window.partitionBy("vehicle_callsign").orderBy("t")
    gap = signed_gap_seconds(F.col("t"), F.lag("t").over(w))
    starts = arr.withColumn("new", F.when(gap.isNull() | (gap > gap_seconds), 1).otherwise(0))
    sessions = starts.withColumn("session", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return sessions.groupBy("vehicle_callsign", "session").agg(
        F.min("t").alias("session_start"), F.max("t").alias("session_end"), F.count(F.lit(1)).alias("n_arrivals")
    ).drop("session")


def hourly_arrival_vs_checkin(spark: SparkSession, folder: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Hourly site ambulance arrivals (latest file wins per key) against ED ambulance check-ins."""
    recs = all_records(spark, folder)
    site_rows = clean_site_arrivals(recs, site)
    latest = site_rows.groupBy("primary_key").agg(
        F.max(F.struct("file_modified", "file_name", "record_line_no", "date_time_at_hospital")).alias("m")
    )
    arrivals = latest.select(start_of_hour("m.date_time_at_hospital").alias("hour_start")).where(
        F.col("hour_start").isNotNull()
    )
    arr_counts = arrivals.groupBy("hour_start").agg(F.count(F.lit(1)).alias("n_arrivals"))
    att = attendances_of(spark, folder).where(
        (F.col("Arrival_Mode_Mnemonic") == AMBULANCE_MODE) & F.col("CheckInDateTime").isNotNull()
    )
    chk = att.groupBy(start_of_hour("CheckInDateTime").alias("hour_start")).agg(
        F.count_distinct("ENCNTR_ID").alias("n_checkins")
    )
    out = arr_counts.join(chk, "hour_start", "full")
    return out.select(
        F.col("hour_start").cast("timestamp_ntz"),
        F.coalesce("n_arrivals", F.lit(0)).cast("bigint").alias("n_arrivals"),
        F.coalesce("n_checkins", F.lit(0)).cast("bigint").alias("n_checkins"),
    )


def resend_file_diff(spark: SparkSession, folder: str) -> DataFrame:
    """For dates delivered more than once, the arrivals each later file adds, removes or changes."""
    recs = all_records(spark, folder)
    keyed = recs.withColumn("vehicle_callsign", F.upper("vehicle_callsign")).withColumn(
        "primary_key", composite_key("amb_call_number", "vehicle_callsign")
    )
    # a delivered file counts even if no record can be read from it
    files = list_extract_files(lines_of(spark, folder)).select("file_name", "file_date", "file_modified")
    w = Window.partitionBy("file_date").orderBy("file_modified", "file_name")
    pairs = files.withColumn("prev_file", F.lag("file_name").over(w)).where(F.col("prev_file").isNotNull())
    pairs = cut(pairs.select("file_name", "prev_file"))
    one = cut(
        keyed.groupBy("file_name", "hospital_name", "primary_key").agg(
            F.min(F.struct("record_line_no", *EXTRACT_NAMES)).alias("r")
        )
    )
    later = one.join(pairs, "file_name").select(
        F.col("file_name").alias("l_file"), "hospital_name", "primary_key", F.col("r").alias("r")
    ).alias("l")
    successor = pairs.select(F.col("prev_file").alias("file_name"), F.col("file_name").alias("l_file"))
    earlier = one.join(successor, "file_name").select(
        F.col("l_file").alias("e_file"), F.col("hospital_name").alias("e_hospital"), F.col("primary_key").alias("e_key"),
        F.col("r").alias("p"),
    ).alias("e")
    key = (
        (F.col("l.l_file") == F.col("e.e_file"))
        & F.col("l.hospital_name").eqNullSafe(F.col("e.e_hospital"))
        & (F.col("l.primary_key") == F.col("e.e_key"))
    )
    joined = later.join(earlier, key, "full")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"r.{n}").eqNullSafe(F.col(f"p.{n}")), F.lit(n)) for n in EXTRACT_NAMES]),
        lambda x: x.isNotNull(),
    )
    out = joined.select(
        F.coalesce("l_file", "e_file").alias("file_name"),
        F.when(F.col("r").isNull(), F.col("e_hospital")).otherwise(F.col("hospital_name")).alias("hospital_name"),
        F.coalesce("primary_key", "e_key").alias("primary_key"),
        F.when(F.col("p").isNull(), "added").when(F.col("r").isNull(), "removed").otherwise("changed").alias("change"),
        F.when(F.col("p").isNotNull() & F.col("r").isNotNull(), diffs)
        .otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"),
    )
    return out.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


# --- linked batch ------------------------------------------------------------------------------


def site_arrivals_batch(spark: SparkSession, folder: str) -> DataFrame:
    return open_run(spark, folder).arrivals


def turnaround_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Site arrivals whose reported turnaround differs by over a minute from the rebuilt times."""
    a = site_arrivals_batch(spark, folder)
    rebuilt = minutes_between("date_time_vehicle_clear", "date_time_at_hospital")
    out = a.select("primary_key", F.col("overall_turnaround_tim_emins").alias("reported"), rebuilt.alias("rebuilt"))
    out = out.where(F.col("reported").isNotNull() & F.col("rebuilt").isNotNull())
    out = out.withColumn("diff", F.col("reported") - F.col("rebuilt"))
    return out.where(F.abs("diff") > 1.0)


# Handover bands: the feed's flag column for each band, with the band's upper bound in minutes.
HANDOVER_BANDS = [
    ("0-15", "a2h_0m_15m", 15),
    ("15-30", "a2h_15m_30m", 30),
    ("30-60", "a2h_30m_60m", 60),
    ("60-120", "a2h_60m_120m", 120),
    ("over120", "a2h_over120m", None),
]


def breach_flag_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's handover-band flags against the band of the rebuilt handover delay."""
    a = site_arrivals_batch(spark, folder).where(F.col("date_time_of_handover").isNotNull())
    delay = minutes_between("date_time_of_handover", "date_time_at_hospital")
    expected = None
    for label, _, upper in HANDOVER_BANDS:
        if upper is None:
            expected = expected.otherwise(label)
        else:
            expected = F.when(delay <= upper, label) if expected is None else expected.when(delay <= upper, label)
    flags = [F.when(F.col(col) == 1, F.lit(label)) for label, col, _ in HANDOVER_BANDS]
    set_flags = F.filter(F.array(*flags), lambda x: x.isNotNull())
    reported = F.when(F.size(set_flags) == 0, "none").when(F.size(set_flags) > 1, "several").otherwise(set_flags[0])
    return a.groupBy(expected.alias("expected_band"), reported.alias("reported_band")).agg(F.count(F.lit(1)).alias("n"))


def checkin_gap_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of the signed arrival-to-check-in gap of linked pairs, per tier."""
    run = open_run(spark, folder)
    linked = run.linked.where(F.col("encntr_id").isNotNull()).select("encntr_id", "match_type", "date_time_at_hospital")
    checkins = run.candidates.select("encntr_id", "check_in_date_time").distinct()
    gaps = linked.join(checkins, "encntr_id").select(
        "match_type", signed_gap_seconds("check_in_date_time", "date_time_at_hospital").alias("gap")
    )
    q = F.percentile_approx("gap", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = gaps.groupBy("match_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("match_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


# --- reference SQL (DuckDB dialect) over the same tables ---------------------------------------------

DAILY_ATTENDANCE_VOLUME_SQL = """
SELECT CAST(CheckInDateTime AS DATE) AS check_in_date,
       COUNT(*) AS n_rows,
       COUNT(DISTINCT ENCNTR_ID) AS n_encounters,
       COUNT(*) FILTER (WHERE Arrival_Mode_Mnemonic = 'Ambulance') AS n_ambulance,
       COUNT(*) < 175 AS below_minimum
FROM ed_attendances
WHERE CheckInDateTime IS NOT NULL
GROUP BY 1
"""

# Identifier parsing written directly in SQL: call id, removal, vehicle id, bare-digit override.
_PARSED_SQL = """
WITH s1 AS (
  SELECT *, NULLIF(regexp_extract(Ambulance_Call_Identifier, '[0-9]{4,8}'), '') AS call_id
  FROM ed_attendances
), s2 AS (
  SELECT *, upper(CASE WHEN call_id IS NULL THEN Ambulance_Call_Identifier
                       ELSE regexp_replace(Ambulance_Call_Identifier, '(?s)^(.*?)[0-9]{4,8}', '\\1') END) AS after_call
  FROM s1
), s3 AS (
  SELECT *, NULLIF(regexp_extract(after_call, '[A-Z]+[0-9]{2,3}'), '') AS found FROM s2
), s4 AS (
  SELECT *, CASE WHEN found IS NULL THEN after_call
                 ELSE regexp_replace(after_call, '(?s)^(.*?)[A-Z]+[0-9]{2,3}', '\\1') END AS rest FROM s3
), parsed AS (
  SELECT *,
         CASE WHEN NULLIF(regexp_extract(rest, '[0-9]{2,3}'), '') IS NOT NULL
              THEN 'A' || regexp_extract(rest, '[0-9]{2,3}') ELSE found END AS vehicle_id
  FROM s4
)
"""

PARSE_CALL_IDENTIFIERS_SQL = _PARSED_SQL + """
SELECT ENCNTR_ID AS encntr_id, Ambulance_Call_Identifier AS ambulance_id_original,
       call_id AS cleaned_call_id, vehicle_id AS cleaned_vehicle_id, rest,
       coalesce(call_id, 'NA') || ' - ' || coalesce(vehicle_id, 'NA') AS ambulance_primary_key
FROM parsed
"""

IDENTIFIER_FORM_PROFILE_SQL = _PARSED_SQL + """
SELECT CAST(date_trunc('month', CheckInDateTime) AS DATE) AS month,
       CASE WHEN Ambulance_Call_Identifier IS NULL THEN 'null'
            WHEN call_id IS NOT NULL AND vehicle_id IS NOT NULL THEN 'both'
            WHEN call_id IS NOT NULL THEN 'call_only'
            WHEN vehicle_id IS NOT NULL THEN 'vehicle_only'
            ELSE 'neither' END AS form,
       COUNT(*) AS n
FROM parsed
WHERE CheckInDateTime IS NOT NULL
GROUP BY 1, 2
"""

DUPLICATE_ATTENDANCE_ROWS_SQL = """
SELECT ENCNTR_ID AS encntr_id, COUNT(*) AS n_rows,
       COUNT(DISTINCT (LocalPatientIdentifier, CheckInDateTime, CheckOutDateTime, Arrival_Mode_Mnemonic,
                       Ambulance_Call_Identifier, Conveying_Ambulance_Trust, Conveying_Ambulance_Trust_Code)) = 1
         AS identical
FROM ed_attendances
GROUP BY 1
HAVING COUNT(*) > 1
"""

TRUST_MIX_DAILY_SQL = """
SELECT CAST(CheckInDateTime AS DATE) AS check_in_date,
       lower(regexp_replace(trim(Conveying_Ambulance_Trust, ' \t\n\r'), '\\s+', ' ', 'g')) AS trust,
       COUNT(DISTINCT ENCNTR_ID) AS n
FROM ed_attendances
WHERE Arrival_Mode_Mnemonic = 'Ambulance' OR Ambulance_Call_Identifier IS NOT NULL
   OR Conveying_Ambulance_Trust IS NOT NULL OR Conveying_Ambulance_Trust_Code IS NOT NULL
GROUP BY 1, 2
"""

TARGET_MATCH_RATE_BY_MONTH_SQL = """
SELECT month, match_type, n, n / SUM(n) OVER (PARTITION BY month) AS share
FROM (SELECT CAST(date_trunc('month', date_at_hospital) AS DATE) AS month, match_type, COUNT(*) AS n
      FROM linked_arrivals GROUP BY 1, 2)
"""

PARSE_RUN_LOG_SQL = """
WITH parts AS (
  SELECT line_no, TRY_CAST(split_part(line, ' | ', 1) AS TIMESTAMP) AS at, trim(split_part(line, ' | ', 2)) AS msg
  FROM run_log
), starts AS (
  SELECT s.line_no, s.at,
         (SELECT MIN(c.line_no) FROM parts c WHERE c.line_no > s.line_no AND c.msg <> 'started') AS close_no
  FROM parts s WHERE s.msg = 'started'
)
SELECT s.at AS started_at, c.at AS ended_at,
       CASE WHEN c.msg IS NULL THEN 'open' WHEN c.msg LIKE 'aborted%' THEN 'aborted' ELSE c.msg END AS status,
       CASE WHEN c.msg LIKE 'aborted: %' THEN trim(substr(c.msg, 10)) END AS reason
FROM starts s LEFT JOIN parts c ON c.line_no = s.close_no
"""

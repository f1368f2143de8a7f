"""Reference SQL (DuckDB dialect) for the extract reader and the linkage, over the same tables.

An independent statement of what the Spark jobs compute, written the way a
single-node database would: physical lines are regrouped into records with a
running count of double quotes, cells are cut with one regular expression,
and each tier keeps its nearest pair with ``row_number``. Tests compare the
Spark jobs with these statements on small tables.
"""

from __future__ import annotations

from eventlink.config import DEFAULT_MAIN_TRUST, DEFAULT_SITE

# The 34 extract columns with their kinds, as in :mod:`eventlink.schema`.
from eventlink.schema import EXTRACT_COLUMNS

# One CSV cell: a double-quoted run (quotes doubled inside) or anything up to the next comma.
_CELL = r'(?:^|,)("(?:[^"]|"")*"|[^,]*)'
_DMY = r"^\s*(\d{1,2})[^0-9](\d{1,2})[^0-9](\d{4})\s*$"
_DMY_HM = r"^\s*(\d{1,2})[^0-9](\d{1,2})[^0-9](\d{4})\s+(\d{1,2}):(\d{2})\s*$"
_HMS = r"^\s*(\d{1,2}):(\d{2}):(\d{2})\s*$"


def _unquote(c: str) -> str:
    return f"""(CASE WHEN {c} LIKE '"%"' AND length({c}) >= 2
                     THEN replace(substr({c}, 2, length({c}) - 2), '""', '"') ELSE {c} END)"""


def _snake(c: str) -> str:
    s = f"regexp_replace({c}, '([a-z])([A-Z])', '\\1_\\2', 'g')"
    s = f"regexp_replace({s}, '([A-Z])([A-Z][a-z])', '\\1_\\2', 'g')"
    s = f"regexp_replace({s}, '[^A-Za-z0-9]+', '_', 'g')"
    return f"lower(regexp_replace({s}, '^_+|_+$', '', 'g'))"


def _typed(c: str, kind: str) -> str:
    if kind == "string":
        return c
    if kind == "int":
        return f"TRY_CAST({c} AS INTEGER)"
    if kind == "double":
        return f"TRY_CAST({c} AS DOUBLE)"
    if kind == "date":
        y, m, d = (f"regexp_extract({c}, '{_DMY}', {i})" for i in (3, 2, 1))
        return f"CASE WHEN regexp_matches({c}, '{_DMY}') THEN TRY_CAST({y} || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0') AS DATE) END"
    if kind == "datetime":
        y, m, d, h, mi = (f"regexp_extract({c}, '{_DMY_HM}', {i})" for i in (3, 2, 1, 4, 5))
        text = f"{y} || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0') || ' ' || lpad({h}, 2, '0') || ':' || {mi} || ':00'"
        return f"CASE WHEN regexp_matches({c}, '{_DMY_HM}') THEN TRY_CAST({text} AS TIMESTAMP) END"
    h, m, s = (f"CAST(regexp_extract({c}, '{_HMS}', {i}) AS INTEGER)" for i in (1, 2, 3))
    return f"CASE WHEN regexp_matches({c}, '{_HMS}') AND {h} < 24 AND {m} < 60 AND {s} < 60 THEN {h} * 3600 + {m} * 60 + {s} END"


def _cell(name: str) -> str:
    raw = f"(CASE WHEN list_position(names, '{name}') > 0 THEN cells[list_position(names, '{name}')] END)"
    t = f"trim({raw}, ' \t\n\r' || chr(12) || chr(11))"
    return f"(CASE WHEN {t} <> '' AND {t} <> 'NA' THEN {t} END)"


_TYPED_COLUMNS = ",\n       ".join(f"{_typed(_cell(n), k)} AS {n}" for n, k in EXTRACT_COLUMNS)
_NAMES = ", ".join(n for n, _ in EXTRACT_COLUMNS)


def _ts(day: str, secs: str) -> str:
    return f"(CAST({day} AS TIMESTAMP) + to_seconds({secs}))"


def _roll(c: str) -> str:
    return (
        f"CASE WHEN {c} >= time_at_hospital THEN {_ts('date_at_hospital', c)} "
        f"WHEN {c} < time_at_hospital THEN {_ts('date_at_hospital + 1', c)} END"
    )


def _records(files_cte: str) -> str:
    """CTEs ``files``, ``batch`` (= ``files_cte``), ``lines``, ``headers`` and ``records`` (typed)."""
    return f"""
files AS (
  SELECT file_name, MAX(file_modified) AS file_modified,
         CASE WHEN regexp_matches(substr(file_name, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
              THEN TRY_CAST(substr(file_name, 1, 10) AS DATE) END AS file_date
  FROM extract_lines GROUP BY file_name
),
batch AS ({files_cte}),
lines AS (
  SELECT file_name, line_no, regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '') AS line
  FROM extract_lines WHERE file_name IN (SELECT file_name FROM batch)
),
head AS (
  SELECT file_name, line_no, line,
         list_transform(regexp_extract_all(line, '{_CELL}', 1), lambda x: {_unquote('x')}) AS cells
  FROM lines WHERE line_no <= 100
),
headers AS (
  SELECT h.file_name, h.line_no AS header_line_no, list_transform(h.cells, lambda x: {_snake('x')}) AS names
  FROM head h
  JOIN (SELECT file_name, MIN(line_no) AS n FROM head
        WHERE cells[1] || ' ' || cells[2] || ' ' || cells[3] = 'HOSPITAL_NAME CLINIC_ATTENDED AMB_CALL_NUMBER'
        GROUP BY file_name) f ON f.file_name = h.file_name AND f.n = h.line_no
),
body AS (
  SELECT l.file_name, l.line_no, l.line,
         length(l.line) - length(replace(l.line, '"', '')) AS quotes
  FROM lines l JOIN headers h ON h.file_name = l.file_name AND l.line_no > h.header_line_no
),
marked AS (
  SELECT *, CASE WHEN coalesce(SUM(quotes) OVER (PARTITION BY file_name ORDER BY line_no
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 0
                 THEN 1 ELSE 0 END AS starts
  FROM body
),
numbered AS (
  SELECT *, SUM(starts) OVER (PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS rec FROM marked
),
texts AS (
  SELECT file_name, MIN(line_no) AS record_line_no, string_agg(line, chr(10) ORDER BY line_no) AS text
  FROM numbered GROUP BY file_name, rec
),
split AS (
  SELECT t.file_name, t.record_line_no, h.names,
         list_transform(regexp_extract_all(t.text, '{_CELL}', 1), lambda x: {_unquote('x')}) AS cells
  FROM texts t JOIN headers h USING (file_name)
  WHERE trim(t.text) <> ''
),
records AS (
  SELECT s.file_name, s.record_line_no, b.file_date, b.file_modified,
       {_TYPED_COLUMNS}
  FROM split s JOIN batch b USING (file_name)
)"""


_NEW_FILES = "SELECT * FROM files f WHERE NOT EXISTS (SELECT 1 FROM linked_arrivals t WHERE t.date_at_hospital = f.file_date)"

READ_EXTRACT_RECORDS_SQL = f"WITH {_records('SELECT * FROM files')}\nSELECT file_name, {_NAMES} FROM records"

_ARRIVALS = f"""
arrivals AS (
  SELECT coalesce(amb_call_number, 'NA') || ' - ' || coalesce(upper(vehicle_callsign), 'NA') AS primary_key,
         hospital_name, clinic_attended, amb_call_number, date_of_call, date_at_hospital, postcode_sector,
         call_category_gov_standard, nature_of_call, upper(vehicle_callsign) AS vehicle_callsign,
         {", ".join(n for n, _ in EXTRACT_COLUMNS[9:])},
         {_ts('date_at_hospital', 'time_at_hospital')} AS date_time_at_hospital,
         {_roll('time_hospital_notified')} AS date_time_hospital_notified,
         {_roll('time_of_handover')} AS date_time_of_handover,
         {_roll('time_vehicle_clear')} AS date_time_vehicle_clear
  FROM records WHERE hospital_name = '{DEFAULT_SITE}'
)"""

_ARRIVAL_NAMES = (
    "primary_key, " + _NAMES + ", date_time_at_hospital, date_time_hospital_notified, date_time_of_handover, "
    "date_time_vehicle_clear"
)

CLEAN_SITE_ARRIVALS_SQL = f"WITH {_records(_NEW_FILES)},{_ARRIVALS}\nSELECT {_ARRIVAL_NAMES} FROM arrivals"

_WINDOW = """
bounds AS (SELECT MIN(file_date) - 1 AS lo, MAX(file_date) + 2 AS hi FROM batch),
window_rows AS (
  SELECT ENCNTR_ID AS encntr_id, LocalPatientIdentifier AS local_patient_identifier,
         CheckInDateTime AS check_in_date_time, CheckOutDateTime AS check_out_date_time,
         Arrival_Mode_Mnemonic AS arrival_mode_mnemonic, Ambulance_Call_Identifier AS ambulance_call_identifier,
         Conveying_Ambulance_Trust AS conveying_ambulance_trust,
         Conveying_Ambulance_Trust_Code AS conveying_ambulance_trust_code
  FROM ed_attendances, bounds
  WHERE CheckInDateTime >= CAST(bounds.lo AS TIMESTAMP) AND CheckInDateTime <= CAST(bounds.hi AS TIMESTAMP)
)"""

_CANDIDATES = r"""
ev AS (
  SELECT * FROM window_rows
  WHERE arrival_mode_mnemonic = 'Ambulance' OR ambulance_call_identifier IS NOT NULL
     OR conveying_ambulance_trust IS NOT NULL OR conveying_ambulance_trust_code IS NOT NULL
),
p1 AS (SELECT *, NULLIF(regexp_extract(ambulance_call_identifier, '[0-9]{4,8}'), '') AS call_id FROM ev),
p2 AS (
  SELECT *, upper(CASE WHEN call_id IS NULL THEN ambulance_call_identifier
                       ELSE regexp_replace(ambulance_call_identifier, '(?s)^(.*?)[0-9]{4,8}', '\1') END) AS after_call
  FROM p1
),
p3 AS (SELECT *, NULLIF(regexp_extract(after_call, '[A-Z]+[0-9]{2,3}'), '') AS found FROM p2),
p4 AS (
  SELECT *, CASE WHEN found IS NULL THEN after_call
                 ELSE regexp_replace(after_call, '(?s)^(.*?)[A-Z]+[0-9]{2,3}', '\1') END AS rest FROM p3
),
parsed AS (
  SELECT encntr_id, local_patient_identifier, check_in_date_time, check_out_date_time, arrival_mode_mnemonic,
         rest AS ambulance_call_identifier, conveying_ambulance_trust, conveying_ambulance_trust_code,
         ambulance_call_identifier AS ambulance_id_original, call_id AS cleaned_call_id,
         CASE WHEN NULLIF(regexp_extract(rest, '[0-9]{2,3}'), '') IS NOT NULL
              THEN 'A' || regexp_extract(rest, '[0-9]{2,3}') ELSE found END AS cleaned_vehicle_id
  FROM p4
),
keyed AS (
  SELECT *, coalesce(cleaned_call_id, 'NA') || ' - ' || coalesce(cleaned_vehicle_id, 'NA') AS raw_key FROM parsed
),
dupes AS (
  SELECT raw_key FROM keyed WHERE raw_key NOT LIKE '%NA%' GROUP BY raw_key HAVING COUNT(*) > 1
),
candidates AS (
  SELECT encntr_id, local_patient_identifier, check_in_date_time, check_out_date_time, arrival_mode_mnemonic,
         ambulance_call_identifier, conveying_ambulance_trust, conveying_ambulance_trust_code,
         ambulance_id_original, cleaned_call_id, cleaned_vehicle_id,
         CASE WHEN raw_key IN (SELECT raw_key FROM dupes)
              THEN raw_key || ' - dupe ' || row_number() OVER (PARTITION BY raw_key ORDER BY encntr_id)
              ELSE raw_key END AS ambulance_primary_key
  FROM keyed
)"""

_CANDIDATE_NAMES = (
    "encntr_id, local_patient_identifier, check_in_date_time, check_out_date_time, arrival_mode_mnemonic, "
    "ambulance_call_identifier, conveying_ambulance_trust, conveying_ambulance_trust_code, ambulance_id_original, "
    "cleaned_call_id, cleaned_vehicle_id, ambulance_primary_key"
)

_GAP = "abs(epoch_us(a.date_time_at_hospital) - epoch_us(c.check_in_date_time)) / 1e6"

_TIERS = f"""
t1 AS (
  SELECT a.primary_key, c.encntr_id, {_GAP} AS gap_seconds
  FROM arrivals a JOIN candidates c ON a.primary_key = c.ambulance_primary_key
  WHERE {_GAP} <= 86400
),
a2 AS (SELECT * FROM arrivals WHERE primary_key NOT IN (SELECT primary_key FROM t1)),
c2 AS (SELECT * FROM candidates WHERE encntr_id NOT IN (SELECT encntr_id FROM t1)),
t2 AS (
  SELECT primary_key, encntr_id, gap_seconds FROM (
    SELECT a.primary_key, c.encntr_id, {_GAP} AS gap_seconds,
           row_number() OVER (PARTITION BY a.primary_key ORDER BY {_GAP}, c.encntr_id) AS rn
    FROM a2 a JOIN c2 c ON a.vehicle_callsign IS NOT DISTINCT FROM c.cleaned_vehicle_id
    WHERE {_GAP} <= 1800) WHERE rn = 1
),
a3 AS (SELECT * FROM a2 WHERE primary_key NOT IN (SELECT primary_key FROM t2)),
c3 AS (SELECT * FROM c2 WHERE encntr_id NOT IN (SELECT encntr_id FROM t2)),
t3 AS (
  SELECT amb_call_number, primary_key, encntr_id, gap_seconds FROM (
    SELECT a.amb_call_number, a.primary_key, c.encntr_id, {_GAP} AS gap_seconds,
           row_number() OVER (PARTITION BY a.amb_call_number ORDER BY {_GAP}, a.primary_key, c.encntr_id) AS rn
    FROM a3 a JOIN c3 c ON a.amb_call_number IS NOT DISTINCT FROM c.cleaned_call_id
    WHERE {_GAP} <= 1800) WHERE rn = 1
),
a4 AS (SELECT * FROM a3 WHERE primary_key NOT IN (SELECT primary_key FROM t3)),
c4 AS (
  SELECT * FROM c3 WHERE encntr_id NOT IN (SELECT encntr_id FROM t3)
  AND conveying_ambulance_trust = '{DEFAULT_MAIN_TRUST}'
),
t4a AS (
  SELECT primary_key, encntr_id, gap_seconds FROM (
    SELECT a.primary_key, c.encntr_id, {_GAP} AS gap_seconds,
           row_number() OVER (PARTITION BY a.primary_key ORDER BY {_GAP}, c.encntr_id) AS rn
    FROM a4 a, c4 c WHERE {_GAP} <= 1800) WHERE rn = 1
),
t4 AS (
  SELECT primary_key, encntr_id, gap_seconds FROM (
    SELECT *, row_number() OVER (PARTITION BY encntr_id ORDER BY gap_seconds, primary_key) AS rn FROM t4a
  ) WHERE rn = 1
),
links AS (
  SELECT primary_key, encntr_id, 'primary_key' AS match_type FROM t1
  UNION ALL SELECT primary_key, encntr_id, 'vehicle_id/arrival_time' FROM t2
  UNION ALL SELECT primary_key, encntr_id, 'call_id/arrival_time' FROM t3
  UNION ALL SELECT primary_key, encntr_id, 'arrival time only' FROM t4
),
cascade AS (
  SELECT a.*, l.encntr_id, coalesce(l.match_type, 'unmatched') AS match_type,
         (SELECT MAX(file_modified) FROM extract_lines) AS import_datetime
  FROM arrivals a LEFT JOIN links l USING (primary_key)
)"""

_CHAIN = f"WITH {_records(_NEW_FILES)},{_ARRIVALS},{_WINDOW},{_CANDIDATES},{_TIERS}"

ATTENDANCE_WINDOW_SQL = f"WITH {_records(_NEW_FILES)},{_WINDOW}\nSELECT * FROM window_rows"
AMBULANCE_CANDIDATES_SQL = f"{_CHAIN}\nSELECT {_CANDIDATE_NAMES} FROM candidates"
LINK_EXACT_KEY_SQL = f"{_CHAIN}\nSELECT * FROM t1"
LINK_VEHICLE_NEAREST_SQL = f"{_CHAIN}\nSELECT * FROM t2"
LINK_CALL_NEAREST_SQL = f"{_CHAIN}\nSELECT * FROM t3"
LINK_TIME_ONLY_SQL = f"{_CHAIN}\nSELECT * FROM t4"
TIME_BAND_PAIRS_SQL = f"""{_CHAIN}
SELECT a.primary_key, c.encntr_id, {_GAP} AS gap_seconds
FROM arrivals a, candidates c WHERE {_GAP} <= 1800"""
LINK_CASCADE_SQL = f"{_CHAIN}\nSELECT {_ARRIVAL_NAMES}, encntr_id, match_type, import_datetime FROM cascade"
UNLINKED_CANDIDATES_SQL = f"""{_CHAIN}
SELECT {_CANDIDATE_NAMES} FROM candidates
WHERE encntr_id NOT IN (SELECT encntr_id FROM cascade WHERE encntr_id IS NOT NULL)"""

DETECT_HEADER_ROWS_SQL = f"""
WITH head AS (
  SELECT file_name, line_no,
         list_transform(regexp_extract_all(regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', ''),
                                           '{_CELL}', 1), lambda x: {_unquote('x')}) AS cells
  FROM extract_lines WHERE line_no <= 100
)
SELECT file_name,
       MIN(CASE WHEN cells[1] || ' ' || cells[2] || ' ' || cells[3] = 'HOSPITAL_NAME CLINIC_ATTENDED AMB_CALL_NUMBER'
                THEN line_no END) AS header_line_no,
       MIN(CASE WHEN cells[1] || ' ' || cells[2] || ' ' || cells[3] = 'HOSPITAL_NAME CLINIC_ATTENDED AMB_CALL_NUMBER'
                THEN line_no END) - 1 AS preamble_lines
FROM head GROUP BY file_name
"""

"""Column lists and types of the tables the job reads and writes."""

from __future__ import annotations

# The 34 extract columns in snake case, in the order of the published table, with
# their Spark types. Clock times are seconds after midnight.
EXTRACT_COLUMNS: list[tuple[str, str]] = [
    ("hospital_name", "string"),
    ("clinic_attended", "string"),
    ("amb_call_number", "string"),
    ("date_of_call", "date"),
    ("date_at_hospital", "date"),
    ("postcode_sector", "string"),
    ("call_category_gov_standard", "string"),
    ("nature_of_call", "string"),
    ("vehicle_callsign", "string"),
    ("hospital_amb_area", "string"),
    ("time_at_hospital", "clock"),
    ("time_hospital_notified", "clock"),
    ("time_of_handover", "clock"),
    ("time_vehicle_clear", "clock"),
    ("overall_turnaround_tim_emins", "double"),
    ("haspenaltycandidate", "int"),
    ("amb_time_stamp_present", "int"),
    ("acute_time_stamp_present", "int"),
    ("rapid_handover_count", "int"),
    ("arr_vto_ntf_ymins", "double"),
    ("ntf_yto_hov_rmins", "double"),
    ("hov_rto_cl_rmins", "double"),
    ("amb_breach", "int"),
    ("acute_breach", "int"),
    ("a2h_0m_15m", "int"),
    ("a2h_15m_30m", "int"),
    ("a2h_30m_60m", "int"),
    ("a2h_60m_120m", "int"),
    ("a2h_over120m", "int"),
    ("a2h_over45m1", "int"),
    ("extract_from_date", "datetime"),
    ("extract_to_date", "datetime"),
    ("extract_run_date", "datetime"),
    ("late_turnaround_reason", "string"),
]
EXTRACT_NAMES: list[str] = [n for n, _ in EXTRACT_COLUMNS]
TEXT_COLUMNS: frozenset[str] = frozenset(n for n, t in EXTRACT_COLUMNS if t == "string")

# The header line of an extract starts with these three cells, joined by spaces.
HEADER_SENTINEL = "HOSPITAL_NAME CLINIC_ATTENDED AMB_CALL_NUMBER"
# The header is searched for among this many first lines of each file.
HEADER_SEARCH_LINES = 100

# Four clock times of an arrival; the first anchors the other three.
CLOCK_COLUMNS = ["time_at_hospital", "time_hospital_notified", "time_of_handover", "time_vehicle_clear"]
TIMESTAMP_COLUMNS = [
    "date_time_at_hospital",
    "date_time_hospital_notified",
    "date_time_of_handover",
    "date_time_vehicle_clear",
]

# A clean arrival: the key, the 34 extract columns and the four rebuilt timestamps.
ARRIVAL_NAMES: list[str] = ["primary_key", *EXTRACT_NAMES, *TIMESTAMP_COLUMNS]
# A linked output row, as staged and as held by the target table.
LINKED_NAMES: list[str] = [*ARRIVAL_NAMES, "encntr_id", "match_type", "import_datetime"]

# Raw attendance columns, as the warehouse names them.
ATTENDANCE_RAW_COLUMNS = [
    "ENCNTR_ID",
    "LocalPatientIdentifier",
    "CheckInDateTime",
    "CheckOutDateTime",
    "Arrival_Mode_Mnemonic",
    "Ambulance_Call_Identifier",
    "Conveying_Ambulance_Trust",
    "Conveying_Ambulance_Trust_Code",
]
ATTENDANCE_NAMES = [
    "encntr_id",
    "local_patient_identifier",
    "check_in_date_time",
    "check_out_date_time",
    "arrival_mode_mnemonic",
    "ambulance_call_identifier",
    "conveying_ambulance_trust",
    "conveying_ambulance_trust_code",
]
CANDIDATE_NAMES = [
    *ATTENDANCE_NAMES,
    "ambulance_id_original",
    "cleaned_call_id",
    "cleaned_vehicle_id",
    "ambulance_primary_key",
]


def spark_type(kind: str) -> str:
    """Spark SQL type of an extract column kind."""
    return {"string": "string", "date": "date", "clock": "int", "double": "double", "int": "int",
            "datetime": "timestamp_ntz"}[kind]

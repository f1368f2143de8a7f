"""String column expressions: header names, composite keys and identifier parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a CSV cell.
WHITESPACE = " \t\n\r\f\v"
# Placeholder written for a missing part of a composite key.
MISSING_PART = "NA"
# Separator between the parts of a composite key.
KEY_SEPARATOR = " - "

# A call number is the first run of 4 to 8 digits (a longer run gives its first 8).
CALL_PATTERN = "[0-9]{4,8}"
# A vehicle callsign is one or more capital letters followed by 2 or 3 digits.
VEHICLE_PATTERN = "[A-Z]+[0-9]{2,3}"
# Leftover 2 or 3 digits name a vehicle by number alone; it is given the letter A.
BARE_VEHICLE_PATTERN = "[0-9]{2,3}"
BARE_VEHICLE_PREFIX = "A"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snake_case(c: Column | str) -> Column:
    """Header text to snake case: ``CheckInDateTime`` -> ``check_in_date_time``.

    An underscore goes between a lower-case and an upper-case letter, and
    between two capitals where the second starts a lower-case word. Any other
    run of characters that are not ASCII letters or digits becomes one
    underscore; underscores are trimmed from both ends; the result is lower case.
    """
    c = _col(c)
    split = F.regexp_replace(c, r"(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_")
    joined = F.regexp_replace(split, r"[^A-Za-z0-9]+", "_")
    return F.lower(F.regexp_replace(joined, r"^_+|_+$", ""))


def snake_case_name(name: str) -> str:
    """Python twin of :func:`snake_case`, for naming DataFrame columns."""
    import re

    s = re.sub(r"(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", name)
    s = re.sub(r"[^A-Za-z0-9]+", "_", s)
    return s.strip("_").lower()


def composite_key(*parts: Column | str) -> Column:
    """Parts joined by ``' - '``; a null part is written ``NA``."""
    return F.concat_ws(KEY_SEPARATOR, *[F.coalesce(_col(p), F.lit(MISSING_PART)) for p in parts])


def is_complete_key(key: Column | str) -> Column:
    """A key counts as complete when it does not contain the text ``NA`` anywhere."""
    return ~_col(key).contains(MISSING_PART)


def _remove_first(c: Column, pattern: str) -> Column:
    return F.regexp_replace(c, "(?s)^(.*?)" + pattern, "$1")


def parse_call_identifier(c: Column | str) -> dict[str, Column]:
    """Splits free-text ambulance identifiers into call id, vehicle id and key.

    Steps: the call id is the first run of 4 to 8 digits, which is then removed
    and the rest upper-cased; the vehicle id is the first capital letters plus
    2 or 3 digits, which is removed too; if 2 or 3 digits are still left, the
    vehicle id becomes ``A`` plus the first of them, even when one was found.
    Returns the columns ``call``, ``vehicle``, ``rest`` and ``key``.
    """
    s = _col(c)
    call = F.regexp_substr(s, F.lit(CALL_PATTERN))
    after_call = F.upper(F.when(call.isNotNull(), _remove_first(s, CALL_PATTERN)).otherwise(s))
    found = F.regexp_substr(after_call, F.lit(VEHICLE_PATTERN))
    rest = F.when(found.isNotNull(), _remove_first(after_call, VEHICLE_PATTERN)).otherwise(after_call)
    bare = F.regexp_substr(rest, F.lit(BARE_VEHICLE_PATTERN))
    vehicle = F.when(bare.isNotNull(), F.concat(F.lit(BARE_VEHICLE_PREFIX), bare)).otherwise(found)
    return {"call": call, "vehicle": vehicle, "rest": rest, "key": composite_key(call, vehicle)}


def normalize_trust_name(c: Column | str) -> Column:
    """Trust name trimmed, inner white space collapsed, lower-cased; null stays null."""
    return F.lower(F.regexp_replace(F.regexp_replace(_col(c), r"^\s+|\s+$", ""), r"\s+", " "))


def csv_cell(c: Column | str) -> Column:
    """A CSV cell trimmed, with empty and ``NA`` cells read as null."""
    t = F.btrim(_col(c), F.lit(WHITESPACE))
    return F.when((t != "") & (t != MISSING_PART), t)

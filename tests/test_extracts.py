"""The extract reader: headers past a preamble, CSV quoting, column alignment, typing and errors."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlink.functions.text import snake_case_name
from eventlink.operators.ordering import rank_all, rank_within
from eventlink.schema import EXTRACT_NAMES, HEADER_SENTINEL
from eventlink.sources import extracts as X

HEADER = [
    "HOSPITAL_NAME", "CLINIC_ATTENDED", "AMB_CALL_NUMBER", "DATE_OF_CALL", "DATE_AT_HOSPITAL", "POSTCODE_SECTOR",
    "CALL_CATEGORY_GOV_STANDARD", "NATURE_OF_CALL", "VEHICLE_CALLSIGN", "HOSPITAL_AMB_AREA", "TIME_AT_HOSPITAL",
    "TIME_HOSPITAL_NOTIFIED", "TIME_OF_HANDOVER", "TIME_VEHICLE_CLEAR", "OVERALL_TURNAROUND_TIMEmins",
    "HASPENALTYCANDIDATE", "AMB_TIME_STAMP_PRESENT", "ACUTE_TIME_STAMP_PRESENT", "RAPID_HANDOVER_COUNT",
    "ARRVtoNTFYmins", "NTFYtoHOVRmins", "HOVRtoCLRmins", "AMB_BREACH", "ACUTE_BREACH", "A2H_0m_15m", "A2H_15m_30m",
    "A2H_30m_60m", "A2H_60m_120m", "A2H_over120m", "A2H_over45m1", "EXTRACT_FROM_DATE", "EXTRACT_TO_DATE",
    "EXTRACT_RUN_DATE", "LATE_TURNAROUND_REASON",
]


def record(call, callsign, reason="", hospital="Site A", t_arr="23:50:00", t_hand="00:10:00") -> dict:
    """A made-up arrival with the given call, callsign and free text."""
    return {
        "HOSPITAL_NAME": hospital, "CLINIC_ATTENDED": "ED", "AMB_CALL_NUMBER": call, "DATE_OF_CALL": "01/03/2024",
        "DATE_AT_HOSPITAL": "01/03/2024", "POSTCODE_SECTOR": "ZZ1 1", "CALL_CATEGORY_GOV_STANDARD": "Category 2",
        "NATURE_OF_CALL": "Fall, minor", "VEHICLE_CALLSIGN": callsign, "HOSPITAL_AMB_AREA": "Area 1",
        "TIME_AT_HOSPITAL": t_arr, "TIME_HOSPITAL_NOTIFIED": "23:55:00", "TIME_OF_HANDOVER": t_hand,
        "TIME_VEHICLE_CLEAR": "00:25:00", "OVERALL_TURNAROUND_TIMEmins": "35", "HASPENALTYCANDIDATE": "0",
        "AMB_TIME_STAMP_PRESENT": "1", "ACUTE_TIME_STAMP_PRESENT": "1", "RAPID_HANDOVER_COUNT": "NA",
        "ARRVtoNTFYmins": "5", "NTFYtoHOVRmins": "15", "HOVRtoCLRmins": "15.5", "AMB_BREACH": "0", "ACUTE_BREACH": "0",
        "A2H_0m_15m": "0", "A2H_15m_30m": "1", "A2H_30m_60m": "0", "A2H_60m_120m": "0", "A2H_over120m": "0",
        "A2H_over45m1": "0", "EXTRACT_FROM_DATE": "01/03/2024 00:00", "EXTRACT_TO_DATE": "01/03/2024 23:59",
        "EXTRACT_RUN_DATE": "02/03/2024 06:05", "LATE_TURNAROUND_REASON": reason,
    }


def csv_text(header, rows, quote_all=False) -> list[str]:
    out = io.StringIO()
    w = csv.writer(out, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL, lineterminator="\n")
    w.writerow(header)
    for r in rows:
        w.writerow([r.get(h, "") for h in header])
    return out.getvalue().rstrip("\n").split("\n")


def lines_frame(spark, files: dict[str, list[str]]):
    landed = dt.datetime(2024, 3, 2, 7, 0)
    rows = [(name, landed, i + 1, line) for name, ls in files.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name string, file_modified timestamp_ntz, line_no bigint, line string")


@pytest.fixture()
def odd_files():
    # Made-up extract files exercising the awkward cases a real file drop shows.
    reordered = HEADER[:3] + list(reversed(HEADER[3:]))
    short = [h for h in HEADER if h != "LATE_TURNAROUND_REASON"]
    a = ["Daily Arrivals", "Produced: 02/03/2024", ",,,,"] + csv_text(
        HEADER,
        [
            record("10000001", "a101", 'waited, then "escalated"'),
            record("10000002", "A102", "line one\nline two"),
            record("10000003", "A103", ""),
        ],
    )
    a[0] = "\ufeff" + a[0]
    a = [line + "\r" for line in a]
    a.insert(7, "")  # a blank line between records
    b = csv_text(reordered, [record("10000004", " b104 ", "x", hospital="Site B")], quote_all=True)
    c = ["Title"] * 5 + csv_text(short, [record("10000005", "A105")])
    return {"2024-03-01_a.csv": a, "2024-03-01_b_resend.csv": b, "2024-03-02_c.csv": c}


def test_reader_handles_awkward_files(spark, odd_files):
    batch = X.ExtractBatch(lines_frame(spark, odd_files), slice_width=2)
    headers = {r["file_name"]: r["header_line_no"] for r in batch.headers.collect()}
    assert headers == {"2024-03-01_a.csv": 4, "2024-03-01_b_resend.csv": 1, "2024-03-02_c.csv": 6}
    rows = {r["amb_call_number"]: r for r in batch.typed().collect()}
    assert sorted(rows) == ["10000001", "10000002", "10000003", "10000004", "10000005"]
    assert rows["10000001"]["late_turnaround_reason"] == 'waited, then "escalated"'
    assert rows["10000002"]["late_turnaround_reason"] == "line one\nline two"
    assert rows["10000003"]["late_turnaround_reason"] is None
    assert rows["10000005"]["late_turnaround_reason"] is None
    r4 = rows["10000004"]
    assert (r4["hospital_name"], r4["vehicle_callsign"], r4["late_turnaround_reason"]) == ("Site B", "b104", "x")
    r1 = rows["10000001"]
    assert r1["date_at_hospital"] == dt.date(2024, 3, 1)
    assert (r1["time_at_hospital"], r1["time_of_handover"]) == (85800, 600)
    assert r1["hov_rto_cl_rmins"] == 15.5 and r1["rapid_handover_count"] is None
    assert r1["extract_run_date"] == dt.datetime(2024, 3, 2, 6, 5)
    assert r1["nature_of_call"] == "Fall, minor"


def test_reader_names_undated_and_headless_files(spark, odd_files):
    undated = dict(odd_files)
    undated["arrivals.csv"] = odd_files["2024-03-02_c.csv"]
    with pytest.raises(X.ExtractError, match="arrivals.csv"):
        X.ExtractBatch(lines_frame(spark, undated))
    headless = {"2024-03-03_late_header.csv": ["preamble"] * 100 + csv_text(HEADER, [record("1", "A1")])}
    with pytest.raises(X.ExtractError, match="2024-03-03_late_header.csv"):
        X.ExtractBatch(lines_frame(spark, headless))


def test_header_sentinel_is_exact(spark):
    files = {"2024-03-04_x.csv": ["hospital_name,clinic_attended,amb_call_number", ",".join(HEADER)]}
    found = X.detect_header_rows(lines_frame(spark, files)).first()
    assert (found["header_line_no"], found["preamble_lines"]) == (2, 1)
    assert HEADER_SENTINEL == " ".join(HEADER[:3])


def test_rank_within_matches_row_number(spark):
    rows = [(f"f{i % 3}", i * 7 % 101) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, o long").distinct()
    ranked = rank_within(df, ["g"], "o", slice_width=5)
    expected = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("o")))
    assert sorted(ranked.collect()) == sorted(expected.collect())


def python_parse(lines_rows) -> list[tuple]:
    """Reads extract lines with Python's csv module, one file at a time (a plain reference reader)."""
    files: dict[str, list] = {}
    for name, line_no, line in lines_rows:
        files.setdefault(name, []).append((line_no, line))
    out = []
    for name, ls in files.items():
        ls = [(n, line.removeprefix("\ufeff").removesuffix("\r")) for n, line in sorted(ls)]
        start = next(n for n, line in ls[:100] if " ".join(next(csv.reader([line]), [])[:3]) == HEADER_SENTINEL)
        parsed = list(csv.reader(io.StringIO("\n".join(line for n, line in ls if n >= start))))
        names = [snake_case_name(h) for h in parsed[0]]
        for cells in parsed[1:]:
            if not "".join(cells).strip():
                continue
            d = dict(zip(names, cells))
            clean = {k: (v.strip() if v.strip() not in ("", "NA") else None) for k, v in d.items()}
            out.append((name, clean.get("amb_call_number"), clean.get("vehicle_callsign"), clean.get("nature_of_call"),
                        clean.get("late_turnaround_reason")))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reader_matches_python_csv(spark, data_dir, scale):
    lines = spark.read.parquet(os.path.join(data_dir, scale, "extract_lines.parquet"))
    got = X.read_extract_records(lines, slice_width=16).select(
        "file_name", "amb_call_number", "vehicle_callsign", "nature_of_call", "late_turnaround_reason"
    )
    expected = python_parse([tuple(r) for r in lines.select("file_name", "line_no", "line").collect()])
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected


# Made-up free text with quotes in odd places; each file is read on its own.
ODD_QUOTES = {
    "stray": ['cut 5" deep', "plain", 'ended"', '6" by 7"'],
    "over lines": ['"first', 'second ""quoted""', 'third"', "plain", '5" deep', '"x', '', 'y"', "plain"],
    "commas": ['"a, b"', '"a, b', 'c, d"', 'e" f', "plain"],
    "unclosed": ["plain", '"never closed', "one more", "end"],
}


@pytest.mark.parametrize("slice_width", [2, 1_000_000])
def test_records_with_odd_quotes_match_python_csv(spark, slice_width):
    start = "Site A,ED,1,"
    files = {}
    for name, texts in ODD_QUOTES.items():
        files[name] = []
        for text in texts:
            files[name].append(text if files[name] and _open(files[name]) else start + text)
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    body = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {(r["file_name"], r["record_line_no"]): r["text"] for r in X.assemble_records(body, slice_width).collect()}
    for name, lines in files.items():
        expected = [r for r in csv.reader(io.StringIO("\n".join(lines))) if r]
        texts = [text for (file, _), text in sorted(got.items()) if file == name]
        assert [next(csv.reader(io.StringIO(t))) for t in texts] == expected


def _open(lines: list[str]) -> bool:
    """Whether a quoted cell is still open after these lines: a further line then joins the last record."""
    text = "\n".join(lines)
    return len(list(csv.reader(io.StringIO(text + "\nx")))) == len(list(csv.reader(io.StringIO(text))))


def test_stray_quote_keeps_every_record(spark):
    rows = [record("1", "A1", 'cut 5" deep'), record("2", "A2"), record("3", "A3", "x")]
    lines = [",".join(HEADER)] + [",".join(r[h].replace(",", "") for h in HEADER) for r in rows]
    got = X.read_extract_records(lines_frame(spark, {"2024-03-01.csv": lines})).collect()
    assert {r["amb_call_number"]: r["late_turnaround_reason"] for r in got} == {"1": 'cut 5" deep', "2": None, "3": "x"}


def test_each_record_is_split_once(spark):
    lines = [",".join(HEADER)] + [",".join(record("1", "A1")[h].replace(",", "") for h in HEADER)]
    dates = X.read_extract_records(lines_frame(spark, {"2024-03-01.csv": lines})).select("date_at_hospital")
    assert dates._jdf.queryExecution().optimizedPlan().toString().count("StructField(c3,") == 1
    assert [r[0] for r in dates.collect()] == [dt.date(2024, 3, 1)]


def test_quoted_lines_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)
    lines = [("f", i, f'"a{i}",b' if i % 3 else f'"open{i}') for i in range(1, 31)]

    def seen(rows):
        for row in rows:
            read.add(1)
            yield row

    body = spark.createDataFrame(spark.sparkContext.parallelize(lines, 2).mapPartitions(seen), "file_name string, line_no long, line string")
    edges = X.quote_edges(body)
    assert edges.count() == edges.union(edges).count() / 2 > 0
    assert read.value == len(lines)


def test_expected_names_are_snake_case():
    assert [snake_case_name(h) for h in HEADER] == EXTRACT_NAMES


def test_rank_all_matches_a_sort(spark):
    rows = [(i, (i * 7) % 11) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, n int").repartition(6)
    ranked = rank_all(df, [F.desc("n"), F.asc("k")])
    want = {k: i for i, (k, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), 1)}
    assert {r["k"]: r["rank"] for r in ranked.collect()} == want
    assert rank_all(df.limit(0), [F.asc("k")]).count() == 0

"""Scheduled runs that pass their gates, on made-up arrivals and attendances whose links are known."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from test_extracts import HEADER, csv_text, lines_frame, record

from eventlink.config import RunParams
from eventlink.operators.publish import AuditLog, TargetStore, latest_snapshot
from eventlink.plans import publish
from eventlink.plans.publish import Locations, RunStopped, daily_run, replay_runs
from eventlink.plans.run import LinkRun
from eventlink.schema import ATTENDANCE_RAW_COLUMNS, LINKED_NAMES
from eventlink.sources.tables import conform_linked

PARAMS = RunParams(run_time=dt.datetime(2024, 3, 2, 8, 45), as_of=dt.date(2024, 3, 2), volume_minimum=0, site="Site A", main_trust="Trust A")
EXPECTED = {
    ("10000001 - A101", 501),  # equal key
    ("10000002 - A102", 502),  # the vehicle alone
    ("10000003 - A103", None),  # nothing near
}


@pytest.fixture(scope="module")
def day(spark):
    arrivals = [
        record(call, callsign, hospital=site, t_arr=t, t_hand="12:30:00")
        for call, callsign, site, t in [
            ("10000001", "a101", "Site A", "10:00:00"),
            ("10000002", "A102", "Site A", "11:00:00"),
            ("10000003", "A103", "Site A", "20:00:00"),
            ("10000004", "A104", "Site B", "10:00:00"),
        ]
    ]
    attendances = [
        (501, "P1", dt.datetime(2024, 3, 1, 10, 5), None, "Ambulance", "10000001 A101", "Trust A", "T1"),
        (502, "P2", dt.datetime(2024, 3, 1, 11, 10), None, "Ambulance", "A102", "Trust A", "T1"),
        (503, "P3", dt.datetime(2024, 3, 1, 15, 0), None, "Walk-in", None, None, None),
    ]
    kinds = ["long", "string", "timestamp_ntz", "timestamp_ntz", "string", "string", "string", "string"]
    schema = ", ".join(f"{n} {k}" for n, k in zip(ATTENDANCE_RAW_COLUMNS, kinds, strict=True))
    lines = lines_frame(spark, {"2024-03-01_arrivals.csv": ["Daily Arrivals", *csv_text(HEADER, arrivals)]})
    return lines, spark.createDataFrame(attendances, schema)


def deployment(spark, root):
    where = Locations.under(root)
    empty = conform_linked(spark.createDataFrame([], ", ".join(f"{n} string" for n in LINKED_NAMES)))
    return TargetStore(spark, where.target, empty), where


def links(table):
    return {(r["primary_key"], r["encntr_id"]) for r in table.collect()}


def test_run_links_stages_publishes_and_audits(spark, day, scratch_dir):
    store, where = deployment(spark, scratch_dir)
    outcome = daily_run(*day, store, where, PARAMS, run_id="first")
    assert (outcome.status, outcome.reason) == ("finished", None)
    for table in (outcome.target, store.current(), spark.read.parquet(where.staging), latest_snapshot(spark, where.backup)):
        assert links(table) == EXPECTED and table.count() == len(EXPECTED)
    assert {r["import_datetime"] for r in outcome.target.collect()} == {PARAMS.run_time}

    again = daily_run(*day, store, where, PARAMS, run_id="second")
    assert (again.status, links(again.target)) == ("aborted", EXPECTED)
    events = {(r["run_id"], r["status"]) for r in AuditLog(spark, where.audit).read().collect()}
    assert events == {("first", "started"), ("first", "finished"), ("second", "started"), ("second", "aborted")}


@pytest.mark.parametrize("step", ["gates", "staging", "upsert"])
def test_rerun_after_a_stop_ends_with_the_same_tables(spark, day, scratch_dir, step):
    store, where = deployment(spark, scratch_dir)
    with pytest.raises(RunStopped):
        daily_run(*day, store, where, PARAMS, stop_after=step)
    daily_run(*day, store, where, PARAMS)
    assert links(store.current()) == EXPECTED
    assert links(latest_snapshot(spark, where.backup)) == EXPECTED


def test_replay_does_each_run_in_turn(spark, day, scratch_dir):
    lines, attendances = day
    later = lines.selectExpr("replace(file_name, '-01_', '-02_') AS file_name", "file_modified + INTERVAL 1 DAY AS file_modified", "line_no", "replace(replace(line, '01/03/2024', '02/03/2024'), '1000000', '2000000') AS line")
    store, where = deployment(spark, scratch_dir)
    found = links(replay_runs(lines.unionByName(later), attendances, store, where, PARAMS))
    assert found == EXPECTED | {(key.replace("1000000", "2000000"), None) for key, _ in EXPECTED}
    runs = AuditLog(spark, where.audit).read().where("status = 'finished'").count()
    assert runs == 2


def test_replay_links_files_with_a_repeated_key_only_once(spark, day, scratch_dir, monkeypatch):
    """Made-up files: two arrivals of the first share a key, so no later run that holds it can pass."""
    twice = [record("10000001", "A101", t_arr=t) for t in ("10:00:00", "15:00:00")]
    first = lines_frame(spark, {"2024-03-01_arrivals.csv": csv_text(HEADER, twice)})
    later = day[0].selectExpr("'2024-03-02_arrivals.csv' AS file_name", "file_modified + INTERVAL 1 DAY AS file_modified", "line_no", "line")
    wide = lines_frame(spark, {"2024-03-03_arrivals.csv": csv_text([*HEADER, "EXTRA"], twice)}).withColumn("file_modified", F.expr("file_modified + INTERVAL 2 DAYS"))
    linked = []
    monkeypatch.setattr(publish, "daily_run", lambda *a, **k: linked.append(k["run_id"]) or daily_run(*a, **k))
    store, where = deployment(spark, scratch_dir)
    assert replay_runs(first.unionByName(later).unionByName(wide), day[1], store, where, PARAMS).count() == 0
    events = AuditLog(spark, where.audit).read().where("status = 'aborted'").orderBy("run_id").collect()
    assert len(linked) == 1 and len(events) > 2
    assert {e["reason"] for e in events[:-1]} == {"unique_arrival_key"} and events[-1]["reason"] == "column_count"


def test_the_site_is_chosen_before_cells_are_typed(spark, day):
    run = LinkRun(day[0], day[1], conform_linked(None, spark), PARAMS)
    plan = run.extract.typed("Site A")._jdf.queryExecution().optimizedPlan().toString()
    # A plan lists later steps first.
    assert plan.count("= Site A") == 1 and plan.index("AS clinic_attended") < plan.index("= Site A")
    assert run.arrivals.count() == 3

"""Quality gates on passing and failing inputs; upsert, versions, staging and audit."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventlink.operators import gates as G
from eventlink.operators.publish import AuditLog, TargetStore, latest_snapshot, overwrite_staging, snapshot, upsert_by_key
from eventlink.schema import LINKED_NAMES
from eventlink.sources.tables import conform_linked


def volume_frame(spark, n):
    day = dt.datetime(2024, 3, 31, 12, 0)
    rows = [(i, day) for i in range(n)] + [(9999, dt.datetime(2024, 4, 1, 0, 0)), (9998, dt.datetime(2024, 3, 30, 23, 59))]
    return spark.createDataFrame(rows, "ENCNTR_ID long, CheckInDateTime timestamp_ntz")


@pytest.mark.parametrize("n,passed", [(175, True), (174, False)])
def test_source_volume(spark, n, passed):
    row = G.check_source_volume(volume_frame(spark, n), dt.date(2024, 4, 1), 175).first()
    assert (row["observed"], row["passed"]) == (n, passed)


def test_key_gates(spark):
    ok = spark.createDataFrame([("1 - A1",), ("1 - A2",)], "primary_key string")
    bad = spark.createDataFrame([("1 - A1",), ("1 - A1",)], "primary_key string")
    assert G.check_unique_arrival_key(ok).first()["passed"]
    assert G.check_unique_arrival_key(bad).first()["observed"] == 1
    cands = spark.createDataFrame([("1 - A1",), ("1 - NA",), ("1 - NA",)], "ambulance_primary_key string")
    assert G.check_unique_candidate_key(cands).first()["passed"]
    linked = spark.createDataFrame([("a", 1), ("b", 1), ("c", None), ("d", None)], "primary_key string, encntr_id long")
    assert G.check_one_to_one(linked).first()["observed"] == 1
    assert G.check_unique_output_key(linked).first()["passed"]
    assert not G.check_row_conservation(linked, ok).first()["passed"]
    with pytest.raises(G.GateFailed) as err:
        G.enforce(G.report([G.check_unique_output_key(linked), G.check_one_to_one(linked)]))
    assert err.value.check == "one_to_one"


def test_column_count_counts_the_union(spark):
    names = spark.createDataFrame([(["a", "b"],), (["b", "c"],)], "names array<string>")
    row = G.check_column_count(names, expected=3).first()
    assert (row["observed"], row["passed"]) == (3, True)


def linked(spark, rows):
    base = spark.createDataFrame(rows, "primary_key string, hospital_name string")
    for name in LINKED_NAMES:
        if name not in base.columns:
            base = base.withColumn(name, F.lit(None))
    return conform_linked(base)


def test_upsert_replaces_and_inserts_without_deleting(spark, scratch_dir):
    target = linked(spark, [("k1", "a"), ("k2", "b")])
    source = linked(spark, [("k2", None), ("k3", "c")])
    store = TargetStore(spark, os.path.join(scratch_dir, "target"), target)
    once = {r[0]: r[1] for r in store.upsert(source).select("primary_key", "hospital_name").collect()}
    assert once == {"k1": "a", "k2": None, "k3": "c"}
    twice = {r[0]: r[1] for r in store.upsert(source).select("primary_key", "hospital_name").collect()}
    assert twice == once and store.versions() == [1, 2]
    assert sorted(upsert_by_key(target, source).columns) == sorted(LINKED_NAMES)


def test_incomplete_version_is_invisible_and_replaced(spark, scratch_dir):
    store = TargetStore(spark, os.path.join(scratch_dir, "target"), linked(spark, [("k1", "a")]))
    store.upsert(linked(spark, [("k2", "b")]))
    store.write_incomplete(linked(spark, [("junk", "z")]))
    assert store.versions() == [1]
    assert {r[0] for r in store.current().select("primary_key").collect()} == {"k1", "k2"}
    store.upsert(linked(spark, [("k3", "c")]))
    assert {r[0] for r in store.current().select("primary_key").collect()} == {"k1", "k2", "k3"}


def test_staging_is_replaced_and_audit_appends(spark, scratch_dir):
    path = os.path.join(scratch_dir, "staging")
    overwrite_staging(linked(spark, [("k1", "a"), ("k2", "b")]), path)
    assert overwrite_staging(linked(spark, [("k3", "c")]), path).count() == 1
    audit = AuditLog(spark, os.path.join(scratch_dir, "audit"))
    audit.append("r1", "started")
    audit.append("r1", "aborted", "source_volume")
    assert sorted(tuple(r) for r in audit.read().select("run_id", "status", "reason").collect()) == [
        ("r1", "aborted", "source_volume"),
        ("r1", "started", None),
    ]


def test_upsert_rewrites_only_touched_buckets(spark, scratch_dir):
    store = TargetStore(spark, os.path.join(scratch_dir, "target"), linked(spark, [(f"k{i}", "old") for i in range(300)]), buckets=16)
    store.upsert(linked(spark, [("k1", "new")]))
    before = set(store.current().inputFiles())
    table = store.upsert(linked(spark, [("k2", "new"), ("k2b", "new")]))
    after = set(table.inputFiles())
    assert len(before - after) <= 2 and len(before & after) >= 14
    want = {f"k{i}": "old" for i in range(300)} | dict.fromkeys(["k1", "k2", "k2b"], "new")
    assert {r[0]: r[1] for r in table.select("primary_key", "hospital_name").collect()} == want and table.count() == 301
    nothing = TargetStore(spark, os.path.join(scratch_dir, "empty"), linked(spark, [("k1", "a")]).limit(0))
    assert nothing.upsert(linked(spark, [("k1", "a")]).limit(0)).count() == 0
    assert nothing.upsert(linked(spark, [("k1", "a")])).count() == 1


def test_a_crash_during_the_snapshot_leaves_the_old_copy(spark, scratch_dir):
    path = os.path.join(scratch_dir, "backup")
    snapshot(linked(spark, [("k1", "a")]), path)
    failing = linked(spark, [("k2", "b"), ("k3", "c")]).withColumn("hospital_name", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        snapshot(failing, path)
    assert [r[0] for r in latest_snapshot(spark, path).select("primary_key").collect()] == ["k1"]
    assert [r[0] for r in snapshot(linked(spark, [("k4", "d")]), path).select("primary_key").collect()] == ["k4"]

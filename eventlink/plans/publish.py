"""The scheduled run and its publishing steps.

:func:`daily_run` is the job the schedule starts: it links the new extract
files, computes all eight gates and stops, writing nothing, at the first
failing one; otherwise it replaces the staging table, upserts the target by
``primary_key`` as a new version, snapshots the target and records each event
in the audit log.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlink.config import RunParams
from eventlink.functions.timecols import minutes_between
from eventlink.operators import gates as G
from eventlink.operators.publish import AuditLog, TargetStore, latest_snapshot, overwrite_staging, snapshot
from eventlink.operators.sizing import ensure_checkpoint_dir
from eventlink.plans.common import attendances_of, default_params, lines_of, target_of
from eventlink.plans.run import LinkRun, loaded_dates, select_new_files
from eventlink.plans.schedule import NEW_INPUT_GATE, VOLUME_GATE, KnownFailures, checkins_by_day, runs_between, warehouse_is_loaded
from eventlink.schema import LINKED_NAMES
from eventlink.sources.extracts import list_extract_files
from eventlink.sources.manifest import FileManifest
from eventlink.sources.tables import conform_linked


@dataclass(frozen=True)
class Locations:
    """Where one deployment keeps its target, staging table, backup, audit log, file list, ledger of streamed runs and monthly report."""

    target: str
    staging: str
    backup: str
    audit: str
    files: str
    ledger: str
    monthly: str

    @staticmethod
    def under(root: str) -> Locations:
        root = root.rstrip("/")
        return Locations(*[f"{root}/{name}" for name in ("target", "staging", "backup", "audit", "files", "ledger", "monthly")])


def scratch_locations(spark: SparkSession) -> Locations:
    """A fresh set of locations inside the session's shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return Locations.under(f"{base}/eventlink-runs/{uuid.uuid4().hex}")


class RunStopped(RuntimeError):
    """Raised on purpose to stop a run at a named step (used to rehearse restarts)."""


@dataclass
class RunOutcome:
    run_id: str
    status: str
    reason: str | None
    target: DataFrame


def _first_failure(rows) -> str | None:
    for r in sorted(rows, key=lambda r: r["seq"]):
        if not r["passed"]:
            return r["check"]
    return None


def daily_run(
    lines: DataFrame,
    attendances: DataFrame,
    store: TargetStore,
    where: Locations,
    params: RunParams,
    files: DataFrame | None = None,
    run_id: str | None = None,
    stop_after: str | None = None,
) -> RunOutcome:
    """One scheduled run; returns its outcome and the target after it.

    ``files`` overrides the batch (default: files whose date the target does
    not hold, from the stored file list). ``stop_after`` names a step (``gates``, ``staging``, ``upsert``)
    after which the run raises :class:`RunStopped`, as a crash would.
    """
    spark = lines.sparkSession
    audit = AuditLog(spark, where.audit)
    run_id = run_id or f"run-{params.run_time:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    interrupted = audit.interrupted()
    audit.append(run_id, "started")
    try:
        if interrupted and store.versions():
            # The last run may have stopped between the upsert and the snapshot.
            snapshot(store.current(), where.backup)
        if files is None:
            files = select_new_files(FileManifest(spark, where.files).refresh(lines), store.current())
        run = LinkRun(lines, attendances, store.current(), params, files=files)
        first = G.report(
            [G.check_source_volume(attendances, params.as_of, params.volume_minimum), G.check_new_input(run.new_files)]
        ).collect()
        failed = _first_failure(first)
        if failed is None:
            failed = _first_failure(
                [r.asDict() | {"seq": r["seq"] + 2} for r in G.report(run.gate_frames()[2:]).collect()]
            )
        if failed is not None:
            audit.append(run_id, "aborted", failed)
            return RunOutcome(run_id, "aborted", failed, store.current())
        if stop_after == "gates":
            raise RunStopped("gates")
        staged = overwrite_staging(run.linked.select(*LINKED_NAMES), where.staging)
        if stop_after == "staging":
            raise RunStopped("staging")
        merged = store.upsert(staged)
        if stop_after == "upsert":
            raise RunStopped("upsert")
        snapshot(merged, where.backup)
        audit.append(run_id, "finished")
        return RunOutcome(run_id, "finished", None, merged)
    except RunStopped:
        raise
    except Exception as exc:
        audit.append(run_id, "aborted", f"error: {type(exc).__name__}: {exc}")
        raise


def _daily(spark: SparkSession, folder: str, where: Locations | None = None) -> tuple[RunOutcome, Locations]:
    where = where or scratch_locations(spark)
    lines = lines_of(spark, folder)
    store = TargetStore(spark, where.target, target_of(spark, folder))
    outcome = daily_run(lines, attendances_of(spark, folder), store, where, default_params(lines))
    return outcome, where


def daily_link_and_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled run over the tables of ``folder``; returns the target after it."""
    outcome, _ = _daily(spark, folder)
    return conform_linked(outcome.target)


def overwrite_staging_job(spark: SparkSession, folder: str) -> DataFrame:
    """The staging table after the scheduled run (empty when a gate stopped the run)."""
    outcome, where = _daily(spark, folder)
    if outcome.status != "finished":
        return conform_linked(outcome.target).limit(0)
    return conform_linked(spark.read.parquet(where.staging))


def snapshot_target(spark: SparkSession, folder: str) -> DataFrame:
    """The backup copy of the target taken after the scheduled run, read back."""
    outcome, where = _daily(spark, folder)
    if outcome.status == "finished":
        return conform_linked(latest_snapshot(spark, where.backup))
    return conform_linked(snapshot(outcome.target, where.backup))


def upsert_linked_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """The batch's linked rows merged into the target by ``primary_key``, written and read back."""
    from eventlink.plans.linking import link_cascade

    where = scratch_locations(spark)
    store = TargetStore(spark, where.target, target_of(spark, folder))
    return conform_linked(store.upsert(link_cascade(spark, folder)))


def run_audit_events(spark: SparkSession, folder: str) -> DataFrame:
    """The audit rows the scheduled run appends: started, then finished or aborted with a reason."""
    outcome, where = _daily(spark, folder)
    audit = AuditLog(spark, where.audit).read()
    return audit.where(F.col("run_id") == outcome.run_id)


def restart_after_failed_run(spark: SparkSession, folder: str) -> DataFrame:
    """Stops the scheduled run after its gates, after staging and while the upsert writes, reruns it, returns the target.

    The final target equals one uninterrupted run's.
    """
    where = scratch_locations(spark)
    lines = lines_of(spark, folder)
    attendances = attendances_of(spark, folder)
    store = TargetStore(spark, where.target, target_of(spark, folder))
    params = default_params(lines)
    for step in ("gates", "staging"):
        try:
            daily_run(lines, attendances, store, where, params, stop_after=step)
        except RunStopped:
            pass
    # A crash while the upsert writes leaves a version folder without its commit marker.
    store.write_incomplete(conform_linked(store.current()).limit(1))
    outcome = daily_run(lines, attendances, store, where, params)
    return conform_linked(outcome.target)


def latest_file_per_date(lines: DataFrame) -> DataFrame:
    """For every file date, the file delivered last (a resend supersedes the original)."""
    files = list_extract_files(lines)
    best = files.groupBy("file_date").agg(F.max(F.struct("file_modified", "file_name")).alias("m"))
    return best.select(F.col("m.file_name").alias("file_name"), "file_date")


def rebuild_from_all_files(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill: relinks every date from its latest file, loaded or not, and upserts all into the target."""
    where = scratch_locations(spark)
    lines = lines_of(spark, folder)
    store = TargetStore(spark, where.target, target_of(spark, folder))
    outcome = daily_run(
        lines, attendances_of(spark, folder), store, where, default_params(lines), files=latest_file_per_date(lines)
    )
    return conform_linked(outcome.target)


def replay_runs(lines: DataFrame, attendances: DataFrame, store: TargetStore, where: Locations, base: RunParams) -> DataFrame:
    """Does the scheduled runs of the whole period with the date-based rule for new files; returns the final target.

    Each run sees only files landed by its time and the target left by the
    run before; a run with no new files or a failing gate changes nothing.
    Only the list of files, one row each, their columns and the loaded dates are kept at hand.
    """
    spark = lines.sparkSession
    files = FileManifest(spark, where.files).refresh(lines).orderBy("file_modified", "file_name").collect()
    if not files:
        return store.current()
    checkins, known, loaded, events = checkins_by_day(attendances), KnownFailures(lines), None, []
    for run_time in runs_between(files[0]["file_modified"], files[-1]["file_modified"]):
        if loaded is None:
            loaded = {r[0] for r in loaded_dates(store.current()).collect()}
        batch = [(f["file_name"], f["file_date"]) for f in files if f["file_modified"] <= run_time and f["file_date"] not in loaded]
        run_id = f"run-{run_time:%Y%m%dT%H%M}"
        names = [name for name, _ in batch]
        if not warehouse_is_loaded(checkins, run_time, base.volume_minimum):
            failed = VOLUME_GATE
        else:
            failed = known.gate(names) if batch else NEW_INPUT_GATE
        if failed is not None:
            events += [(run_id, run_time, "started", None), (run_id, run_time, "aborted", failed)]
            continue
        new = spark.createDataFrame(batch, "file_name string, file_date date")
        outcome = daily_run(lines, attendances, store, where, base.at(run_time), files=new, run_id=run_id)
        known.note(names, outcome.reason)
        if outcome.status == "finished":
            loaded = None
    AuditLog(spark, where.audit).append_all(events)
    return store.current()


def replay_twice_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The target after the schedule has run over the whole period of the delivered files."""
    where = scratch_locations(spark)
    lines = lines_of(spark, folder)
    store = TargetStore(spark, where.target, target_of(spark, folder))
    return conform_linked(replay_runs(lines, attendances_of(spark, folder), store, where, default_params(lines)))


def linked_after_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """The target after the scheduled run (input of the reports on linked arrivals)."""
    return daily_link_and_upsert(spark, folder)


def handover_delay_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival date of the target: arrivals, handovers, mean and maximum delay, counts over 30 and 60 minutes."""
    t = linked_after_daily_run(spark, folder)
    delay = minutes_between("date_time_of_handover", "date_time_at_hospital")
    d = t.select("date_at_hospital", delay.alias("d"))
    return d.groupBy("date_at_hospital").agg(
        F.count(F.lit(1)).alias("n_arrivals"),
        F.count("d").alias("n_with_handover"),
        F.avg("d").alias("mean_delay"),
        F.count(F.when(F.col("d") > 30, 1)).alias("n_over_30"),
        F.count(F.when(F.col("d") > 60, 1)).alias("n_over_60"),
        F.max("d").alias("max_delay"),
    )


def match_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival date of the target, rows per match type and their share of the day."""
    from eventlink.plans.reports import match_mix

    t = linked_after_daily_run(spark, folder)
    return match_mix(t, F.col("date_at_hospital"), "date_at_hospital")

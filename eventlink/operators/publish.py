"""Publishing linked rows: staging, upsert by key, snapshot and the audit log.

Plain parquet folders have no transactional ``MERGE``, and overwriting a
folder that the same plan reads fails and can leave it empty. The target is
therefore kept as numbered version folders under one root, each dealt into
buckets by a hash of the key. An upsert rewrites only the buckets that its keys fall
into and records, for every bucket, the version that holds it. Readers follow the
newest record, which appears in one step after all its data is written. A run that
stops part-way leaves at most a folder without a record, which readers ignore and
the next attempt overwrites, so the target changes all at once or not at all and a
rerun is safe.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlink.sources.tables import conform_linked

_VERSION = re.compile(r"^v=(\d{8})$")
SUCCESS_MARKER = "_SUCCESS"
# Names, for each bucket of a version, the version that holds it.
RECORD = "buckets.json"
# Buckets of a new target. A batch of k keys rewrites at most k of them, so large targets want more.
BUCKETS = 64
AUDIT_SCHEMA = "run_id string, event_time timestamp_ntz, status string, reason string"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def upsert_by_key(target: DataFrame, source: DataFrame, key: str = "primary_key") -> DataFrame:
    """Rows of ``target`` whose key is not in ``source``, plus every ``source`` row.

    A matched key takes all source values, nulls included; new keys are
    inserted; nothing else is deleted. Applying the same source twice gives
    the same table.
    """
    kept = target.join(source.select(key).distinct(), key, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def _complete_versions(spark: SparkSession, root: str, marker: str) -> list[int]:
    found = [int(m.group(1)) for m in map(_VERSION.match, _children(spark, root)) if m]
    return sorted(n for n in found if _exists(spark, f"{_version(root, n)}/{marker}"))


def _version(root: str, n: int) -> str:
    return f"{root}/v={n:08d}"


class TargetStore:
    """A published table stored as immutable versions of buckets under ``root``.

    ``initial`` is the table as it stood before the first version was written
    here (for example the warehouse table being taken over). The first version
    deals it into ``buckets``; later ones keep that number.
    """

    def __init__(self, spark: SparkSession, root: str, initial: DataFrame | None = None, key: str = "primary_key", buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = initial
        self.key = key
        self.buckets = buckets

    def versions(self) -> list[int]:
        """Numbers of the complete versions, oldest first."""
        return _complete_versions(self.spark, self.root, RECORD)

    def _record(self) -> tuple[int, dict[int, int]]:
        """The number of buckets, and the version that holds each bucket with rows."""
        fs, path = _fs(self.spark, f"{_version(self.root, self.versions()[-1])}/{RECORD}")
        stream = fs.open(path)
        found = json.loads(bytes(stream.readAllBytes()))
        stream.close()
        return found["buckets"], {int(b): v for b, v in found["held"].items()}

    def _read(self, held: dict[int, int]) -> DataFrame:
        if not held:
            return conform_linked(None, self.spark)
        return self.spark.read.parquet(*[f"{_version(self.root, v)}/bucket={b}" for b, v in sorted(held.items())])

    def current(self) -> DataFrame:
        """The newest complete version (or ``initial`` when none exists)."""
        if self.versions():
            return self._read(self._record()[1])
        if self.initial is None:
            raise FileNotFoundError(f"no complete version under {self.root}")
        return self.initial

    def _bucket(self, buckets: int) -> F.Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    def _write(self, df: DataFrame, buckets: int) -> int:
        """Writes rows into the next version folder. What an interrupted attempt left there was never visible."""
        n = (self.versions() or [0])[-1] + 1
        dealt = df.withColumn("bucket", self._bucket(buckets)).repartition("bucket")
        dealt.write.mode("overwrite").partitionBy("bucket").parquet(_version(self.root, n))
        return n

    def _publish(self, n: int, buckets: int, kept: dict[int, int]) -> None:
        """Makes version ``n`` visible: its own buckets, and those kept from earlier versions."""
        own = {int(name.removeprefix("bucket=")): n for name in _children(self.spark, _version(self.root, n)) if name.startswith("bucket=")}
        fs, draft = _fs(self.spark, f"{_version(self.root, n)}/_{RECORD}")
        stream = fs.create(draft, True)
        stream.write(bytearray(json.dumps({"buckets": buckets, "held": kept | own}).encode()))
        stream.close()
        fs.rename(draft, _fs(self.spark, f"{_version(self.root, n)}/{RECORD}")[1])

    def commit(self, df: DataFrame) -> int:
        """Writes ``df`` as the whole next version and returns its number."""
        n = self._write(df, self.buckets)
        self._publish(n, self.buckets, {})
        return n

    def write_incomplete(self, df: DataFrame) -> str:
        """Leaves the next version folder written but not visible, as a crash during the upsert would."""
        return _version(self.root, self._write(df, self.buckets))

    def upsert(self, source: DataFrame) -> DataFrame:
        """Merges ``source`` by key as a new version and returns the new table.

        Only buckets that hold a key of ``source`` are read and written.
        """
        source = conform_linked(source)
        if not self.versions():
            self.commit(upsert_by_key(conform_linked(self.current()), source, self.key))
            return self.current()
        buckets, held = self._record()
        touched = {r[0] for r in source.select(self._bucket(buckets)).distinct().collect()}
        old = self._read({b: v for b, v in held.items() if b in touched})
        n = self._write(upsert_by_key(conform_linked(old), source, self.key), buckets)
        self._publish(n, buckets, {b: v for b, v in held.items() if b not in touched})
        return self.current()


def overwrite_staging(rows: DataFrame, path: str) -> DataFrame:
    """Replaces the staging folder with exactly ``rows`` and returns it read back."""
    conform_linked(rows).write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def snapshot(table: DataFrame, path: str) -> DataFrame:
    """Copies ``table`` beside the copies under ``path`` and returns the copy read back.

    Readers keep to the copy before until the new one is complete. Older copies stay.
    """
    spark, root = table.sparkSession, path.rstrip("/")
    n = (_complete_versions(spark, root, SUCCESS_MARKER) or [0])[-1] + 1
    table.write.mode("overwrite").parquet(_version(root, n))
    return latest_snapshot(spark, path)


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete copy under ``path``."""
    root = path.rstrip("/")
    return spark.read.parquet(_version(root, _complete_versions(spark, root, SUCCESS_MARKER)[-1]))


class AuditLog:
    """Append-only run events: ``run_id, event_time, status, reason``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def append(self, run_id: str, status: str, reason: str | None = None, at: dt.datetime | None = None) -> None:
        self.append_all([(run_id, at or dt.datetime.now(), status, reason)])

    def append_all(self, events: Sequence[tuple[str, dt.datetime, str, str | None]]) -> None:
        """Appends events, given as rows of the log, in one write."""
        if events:
            self.spark.createDataFrame(list(events), AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        if not _exists(self.spark, self.path):
            return self.spark.createDataFrame([], AUDIT_SCHEMA)
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.path)

    def interrupted(self) -> bool:
        """Whether the last run started but neither finished nor aborted."""
        last = self.read().groupBy("run_id").agg(F.max("event_time").alias("at"), F.count_if(F.col("status") != "started").alias("ends"))
        row = last.agg(F.max_by("ends", "at")).first()
        return row[0] == 0

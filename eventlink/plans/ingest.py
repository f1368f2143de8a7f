"""Jobs over the extract files: listing, headers, parsing and per-file profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlink.functions.text import csv_cell, snake_case
from eventlink.operators.prepare import rebuild_timestamps
from eventlink.plans.common import attendances_of, lines_of, target_of
from eventlink.plans.run import loaded_dates, select_new_files
from eventlink.schema import EXTRACT_COLUMNS, EXTRACT_NAMES, TEXT_COLUMNS, TIMESTAMP_COLUMNS, ATTENDANCE_RAW_COLUMNS
from eventlink.sources import extracts as X


def list_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every extract file with the date in its name, when it landed and its number of lines."""
    return X.list_extract_files(lines_of(spark, folder))


def loaded_arrival_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival dates the target already holds, which decide which files are skipped."""
    target = target_of(spark, folder)
    return (
        target.where(F.col("date_at_hospital").isNotNull())
        .groupBy("date_at_hospital")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def select_new_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose date is not yet an arrival date of the target (undated files included)."""
    files = X.list_extract_files(lines_of(spark, folder))
    return select_new_files(files, target_of(spark, folder)).select("file_name", "file_date")


def detect_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The header line of each file, past its preamble."""
    return X.detect_header_rows(lines_of(spark, folder))


def normalize_header_names(spark: SparkSession, folder: str) -> DataFrame:
    """Snake-case forms of every raw header name in the extracts and the attendance table."""
    lines = lines_of(spark, folder)
    names = X.header_names(lines).select(F.explode("raw_names").alias("raw_name"))
    table_names = spark.createDataFrame([(c,) for c in attendances_of(spark, folder).columns], "raw_name string")
    raw = names.unionByName(table_names).distinct()
    return raw.select("raw_name", snake_case(F.col("raw_name")).alias("clean_name"))


def read_extract_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every extract file parsed past its preamble into typed records aligned by column name."""
    return X.read_extract_records(lines_of(spark, folder)).select("file_name", *EXTRACT_NAMES)


def extract_column_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, the expected columns its header lacks and the names it has that are not expected."""
    lines = lines_of(spark, folder)
    batch = X.ExtractBatch(lines)
    names = batch.names
    expected = F.array(*[F.lit(n) for n in EXTRACT_NAMES])
    union = names.select(F.explode("names").alias("n")).agg(F.count_distinct("n")).first()[0]
    per_file = names.select(
        "file_name",
        F.size("raw_names").cast("int").alias("n_columns"),
        F.filter(expected, lambda e: ~F.array_contains(F.col("names"), e)).alias("missing"),
        F.filter(F.col("names"), lambda n: ~F.array_contains(expected, n)).alias("unexpected"),
    )
    return per_file.withColumn("union_columns", F.lit(union).cast("int"))


def rebuild_event_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """The four clock times of every record, all hospitals, as full timestamps across midnight."""
    records = X.read_extract_records(lines_of(spark, folder))
    return rebuild_timestamps(records).select(
        "file_name", "hospital_name", "amb_call_number", "vehicle_callsign", *TIMESTAMP_COLUMNS
    )


def extract_cell_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and present column: data cells, empty or ``NA`` cells, and cells that fail to parse."""
    lines = lines_of(spark, folder)
    batch = X.ExtractBatch(lines)
    raw = batch.raw_cells()
    sums = [F.count(F.lit(1)).alias("n_cells")]
    for n, k in EXTRACT_COLUMNS:
        cell = csv_cell(F.col(n))
        sums.append(F.count(F.when(cell.isNull(), 1)).alias(f"null__{n}"))
        bad = F.lit(0) if n in TEXT_COLUMNS else F.count(F.when(cell.isNotNull() & X.typed_cell(cell, k).isNull(), 1))
        sums.append(bad.alias(f"bad__{n}"))
    per_file = raw.groupBy("file_name").agg(*sums)
    columns = F.array(
        *[F.struct(F.lit(n).alias("column_name"), F.col(f"null__{n}").alias("n_null"), F.col(f"bad__{n}").alias("n_unparsable"))
          for n in EXTRACT_NAMES]
    )
    counts = per_file.select("file_name", "n_cells", F.explode(columns).alias("c")).select(
        "file_name", "c.column_name", "n_cells", "c.n_null", "c.n_unparsable"
    )
    present = batch.names.select("file_name", F.explode("names").alias("column_name")).distinct()
    expected = spark.createDataFrame([(n,) for n in EXTRACT_NAMES], "column_name string")
    present = present.join(F.broadcast(expected), "column_name", "left_semi")
    out = present.join(counts, ["file_name", "column_name"], "left")
    return out.select(
        "file_name",
        "column_name",
        F.coalesce("n_cells", F.lit(0)).cast("bigint").alias("n_cells"),
        F.coalesce("n_null", F.lit(0)).cast("bigint").alias("n_null"),
        F.coalesce("n_unparsable", F.lit(0)).cast("bigint").alias("n_unparsable"),
    )


def file_delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How many hours after the end of its day each file landed; late when over 24 hours."""
    from eventlink.functions.timecols import day_start, signed_gap_seconds

    files = X.list_extract_files(lines_of(spark, folder))
    delay = signed_gap_seconds("file_modified", day_start("file_date", 1)) / 3600.0
    return files.select("file_name", "file_date", delay.alias("delay_hours"), (delay > 24).alias("late"))


def late_arrival_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, records dated before, after or without a date relative to the file's own date."""
    records = X.read_extract_records(lines_of(spark, folder))
    d, f = F.col("date_at_hospital"), F.col("file_date")
    return records.groupBy("file_name", "file_date").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(d < f, 1)).alias("n_late"),
        F.count(F.when(d > f, 1)).alias("n_future"),
        F.count(F.when(d.isNull(), 1)).alias("n_no_date"),
    )


def write_records_partitioned(records: DataFrame, path: str) -> None:
    """Writes records partitioned by ``file_date``, replacing only the dates being written."""
    records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_date").parquet(path)


def write_extract_records_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed records written as a table partitioned by file date, then read back.

    The write uses dynamic partition overwrite, so rewriting a set of files
    replaces exactly the dates of those files and leaves other dates alone.
    """
    from eventlink.plans.publish import scratch_locations

    path = scratch_locations(spark).target.rsplit("/", 1)[0] + "/records"
    records = X.read_extract_records(lines_of(spark, folder)).select("file_name", "file_date", *EXTRACT_NAMES)
    write_records_partitioned(records, path)
    back = spark.read.parquet(path)
    return back.select("file_name", "file_date", *EXTRACT_NAMES)


# --- reference SQL (DuckDB dialect) over the same tables ---------------------------------------------

LIST_EXTRACT_FILES_SQL = """
SELECT file_name,
       CASE WHEN regexp_matches(substr(file_name, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN TRY_CAST(substr(file_name, 1, 10) AS DATE) END AS file_date,
       MAX(file_modified) AS file_modified,
       COUNT(*) AS n_lines
FROM extract_lines GROUP BY file_name
"""

LOADED_ARRIVAL_DATES_SQL = """
SELECT date_at_hospital, COUNT(*) AS n_rows FROM linked_arrivals
WHERE date_at_hospital IS NOT NULL GROUP BY 1
"""

SELECT_NEW_FILES_SQL = """
SELECT file_name, file_date FROM (
  SELECT DISTINCT file_name,
         CASE WHEN regexp_matches(substr(file_name, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN TRY_CAST(substr(file_name, 1, 10) AS DATE) END AS file_date
  FROM extract_lines) f
WHERE NOT EXISTS (SELECT 1 FROM linked_arrivals t WHERE t.date_at_hospital = f.file_date)
"""

FILE_DELIVERY_DELAY_SQL = """
SELECT file_name, file_date,
       epoch(file_modified - CAST(file_date + INTERVAL 1 DAY AS TIMESTAMP)) / 3600.0 AS delay_hours,
       epoch(file_modified - CAST(file_date + INTERVAL 1 DAY AS TIMESTAMP)) / 3600.0 > 24 AS late
FROM (SELECT file_name, MAX(file_modified) AS file_modified,
             CASE WHEN regexp_matches(substr(file_name, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  THEN TRY_CAST(substr(file_name, 1, 10) AS DATE) END AS file_date
      FROM extract_lines GROUP BY file_name, 3)
"""

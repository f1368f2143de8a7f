"""Reading daily arrival extracts.

The extracts land as CSV files with a free preamble of up to 99 lines before the
header, text cells that may be quoted and may hold commas, doubled quotes and
newlines, optional byte-order marks and ``\\r\\n`` endings, and columns in any
order. The reader works on a table of physical lines ``(file_name,
file_modified, line_no, line)``; :mod:`eventlink.sources.files` produces the same
table from a folder of files.

Everything is distributed: the header search reads only the first lines of
each file, records that span lines are found from the quotes of each line without
sending a whole file to one task, and cells are split by ``from_csv`` and
matched to columns by each file's own header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlink.functions.text import MISSING_PART, WHITESPACE, csv_cell, snake_case
from eventlink.functions.timecols import (
    clock_parts,
    clock_seconds,
    date_from_filename,
    parse_dmy,
    parse_dmy_hm,
    seconds_from_parts,
)
from eventlink.operators.ordering import DEFAULT_SLICE_WIDTH, rank_within
from eventlink.operators.sizing import cut, first_row
from eventlink.schema import EXTRACT_COLUMNS, EXTRACT_NAMES, HEADER_SEARCH_LINES, HEADER_SENTINEL

# Splits a CSV line on commas that lie outside double quotes.
_CSV_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_CSV_OPTIONS = {"quote": '"', "escape": '"'}


class ExtractError(ValueError):
    """An extract file cannot be read; the message names the files."""


def clean_line(c: Column | str) -> Column:
    """A physical line without a leading byte-order mark or a trailing carriage return."""
    c = F.col(c) if isinstance(c, str) else c
    cleaned = F.regexp_replace(F.regexp_replace(c, "^\ufeff", ""), "\r$", "")
    return F.when(c.startswith("\ufeff") | c.contains("\r"), cleaned).otherwise(c)  # most lines have neither


def list_extract_files(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name, file_date, file_modified, n_lines``."""
    files = lines.groupBy("file_name").agg(
        F.max("file_modified").alias("file_modified"), F.count(F.lit(1)).alias("n_lines")
    )
    return files.select(
        "file_name",
        date_from_filename("file_name").alias("file_date"),
        F.col("file_modified").cast("timestamp_ntz").alias("file_modified"),
        "n_lines",
    )


def _is_header(line: Column, sentinel: str) -> Column:
    cells = F.from_csv(line, "c0 string, c1 string, c2 string", _CSV_OPTIONS)
    return F.concat(cells["c0"], F.lit(" "), cells["c1"], F.lit(" "), cells["c2"]) == sentinel


def header_lines(
    lines: DataFrame, sentinel: str = HEADER_SENTINEL, max_lines: int = HEADER_SEARCH_LINES
) -> DataFrame:
    """Per file, its first header line among the first ``max_lines`` lines, in one aggregation.

    Returns ``file_name, file_modified, header_line_no, header`` (the cleaned
    header text); the header columns are null when no line matches. Only the
    first lines of each file are read.
    """
    head = lines.where(F.col("line_no") <= max_lines).select(
        "file_name", "file_modified", "line_no", clean_line("line").alias("line")
    )
    found = head.groupBy("file_name").agg(
        F.max("file_modified").alias("file_modified"),
        F.min(F.when(_is_header(F.col("line"), sentinel), F.struct("line_no", "line"))).alias("h"),
    )
    return found.select(
        "file_name",
        F.col("file_modified").cast("timestamp_ntz").alias("file_modified"),
        F.col("h.line_no").cast("bigint").alias("header_line_no"),
        F.col("h.line").alias("header"),
    )


def detect_header_rows(
    lines: DataFrame, sentinel: str = HEADER_SENTINEL, max_lines: int = HEADER_SEARCH_LINES
) -> DataFrame:
    """Per file, the first of its first ``max_lines`` lines whose first three cells equal ``sentinel``.

    Returns ``file_name, header_line_no, preamble_lines``; the line number is
    null when no line matches.
    """
    found = header_lines(lines, sentinel, max_lines)
    return found.select("file_name", "header_line_no", (F.col("header_line_no") - 1).alias("preamble_lines"))


def split_csv_line(c: Column | str) -> Column:
    """A single CSV line as an array of unquoted cells (used for header lines)."""
    c = F.col(c) if isinstance(c, str) else c

    def unquote(x: Column) -> Column:
        inner = F.regexp_replace(F.regexp_replace(x, r'^\s*"', ""), r'"\s*$', "")
        return F.when(x.rlike(r'^\s*".*"\s*$'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(x)

    return F.transform(F.split(c, _CSV_SPLIT), unquote)


def with_header_names(headers: DataFrame) -> DataFrame:
    """Adds ``raw_names`` (the header's cells) and ``names`` (snake case) from the ``header`` text."""
    raw = split_csv_line(F.col("header"))
    return headers.withColumn("raw_names", raw).withColumn("names", F.transform(raw, lambda x: snake_case(x)))


def header_names(lines: DataFrame) -> DataFrame:
    """Per file with a header: ``file_name, header_line_no, raw_names, names``."""
    h = with_header_names(header_lines(lines)).where(F.col("header_line_no").isNotNull())
    return h.select("file_name", "header_line_no", "raw_names", "names")


# Whole cells, each with the comma after it, and then a quoted one that does not close. A quote opens a cell only as its first character.
_ENDS_OPEN = r'^(?:(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^",][^,]*+|),)*+"[^"]*+(?:""[^"]*+)*+\z'


def ends_in_quotes(line: Column) -> Column:
    """Whether a line that starts a record ends inside a quoted cell."""
    return line.rlike(_ENDS_OPEN)


def _followed(df: DataFrame, group: list[str], order: str) -> DataFrame:
    """Adds ``flips`` and ``fixed``: what the rows up to each one, in order, make of a state.

    Each row either sets the state to ``sets`` (0 or 1) or, where that is null,
    turns it over if ``turns`` is 1. The state after a row is ``fixed``, or the
    state before the group where ``fixed`` is null, turned over ``flips`` times.
    """
    so_far = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    flips = df.withColumn("flips", F.sum("turns").over(so_far))
    return flips.withColumn("fixed", F.last((F.col("sets") + F.col("flips")) % 2, ignorenulls=True).over(so_far))


def quote_edges(body: DataFrame, slice_width: int = DEFAULT_SLICE_WIDTH) -> DataFrame:
    """The lines (``file_name, line_no``) at which a cell that spans lines opens or closes, by turns.

    Whether a line ends inside quotes depends on whether it starts inside, so
    both cases are worked out for each line. They are then followed in line
    order, first within slices of line numbers and then over whole slices, so
    that no file has to fit one task. The lines are read and judged once, and
    only those that may be edges, with the last of each slice, are stored.
    """
    outside = ends_in_quotes(F.col("line")).cast("int")
    inside = ends_in_quotes(F.concat(F.lit('"'), F.col("line"))).cast("int")
    # As a generator's output both are worked out once a line, though they are used several times.
    judged = F.inline(F.array(F.struct(outside.alias("a"), inside.alias("b"))))
    quoted = body.where(F.contains("line", F.lit('"'))).select("file_name", "line_no", judged)
    steps = quoted.where("a = 1 OR b = 0").select(
        "file_name",
        "line_no",
        F.floor(F.col("line_no") / slice_width).alias("slice"),
        F.when(F.col("a") == F.col("b"), F.col("a")).alias("sets"),
        (F.col("a") > F.col("b")).cast("int").alias("turns"),
    )
    in_slice = Window.partitionBy("file_name", "slice").orderBy("line_no")
    followed = _followed(steps, ["file_name", "slice"], "line_no").select(
        "file_name",
        "slice",
        "line_no",
        "fixed",
        "flips",
        F.lag("fixed").over(in_slice).alias("fixed_before"),
        F.lag("flips", 1, 0).over(in_slice).alias("flips_before"),
        F.lead("line_no").over(in_slice).isNull().alias("ends"),
    )
    # Where the state before a line is not fixed yet, it depends on the slices before.
    turned = (F.col("fixed_before") + F.col("flips_before")) % 2 != (F.col("fixed") + F.col("flips")) % 2
    local = cut(followed.where(F.col("ends") | F.coalesce(turned, F.lit(True))))
    whole = local.where("ends").select(
        "file_name",
        "slice",
        ((F.col("fixed") + F.col("flips")) % 2).alias("sets"),
        F.when(F.col("fixed").isNull(), F.col("flips") % 2).otherwise(0).alias("turns"),
    )
    after = (F.coalesce("fixed", F.lit(0)) + F.col("flips")) % 2
    in_order = Window.partitionBy("file_name").orderBy("slice")
    entries = _followed(whole, ["file_name"], "slice").select(
        "file_name", "slice", F.lag(after, 1, 0).over(in_order).alias("entry")
    )
    before = (F.coalesce("fixed_before", "entry") + F.col("flips_before")) % 2
    states = local.join(entries, ["file_name", "slice"])
    return states.where(before != (F.coalesce("fixed", "entry") + F.col("flips")) % 2).select("file_name", "line_no")


def assemble_records(body: DataFrame, slice_width: int = DEFAULT_SLICE_WIDTH) -> DataFrame:
    """Joins physical lines into CSV records.

    ``body`` holds ``file_name, line_no, line`` for the lines after each header.
    The lines where quoted cells open and close across line ends, paired in
    order, give the spans of records. Only the lines of such spans are
    regrouped; all other lines are records as they are. A quote that never
    closes runs to the end of its file. Blank records are dropped. Returns
    ``file_name, record_line_no, text``.
    """
    # Two rows per multi-line record at most.
    edges = cut(quote_edges(body, slice_width))
    ranked = rank_within(edges, ["file_name"], "line_no", slice_width)
    pairs = cut(
        ranked.groupBy("file_name", F.floor((F.col("rank") - 1) / 2).alias("pair")).agg(
            F.min("line_no").alias("open_no"), F.max("line_no").alias("close_no"), F.count(F.lit(1)).alias("n")
        )
    )
    stats = first_row(
        pairs.agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count(F.when(F.col("n") == 1, 1)).alias("unclosed"),
        )
    )
    if not stats["pairs"]:
        single = body.select("file_name", F.col("line_no").alias("record_line_no"), F.col("line").alias("text"))
        return single.where(F.trim("text") != "")
    if stats["unclosed"]:
        # An unclosed quote runs to the end of its file.
        last = body.groupBy("file_name").agg(F.max("line_no").alias("last_no"))
        pairs = cut(
            pairs.join(last, "file_name").select(
                "file_name",
                "open_no",
                F.when(F.col("n") == 1, F.col("last_no")).otherwise(F.col("close_no")).alias("close_no"),
            )
        )
    spans = pairs.select(
        "file_name",
        F.col("open_no").alias("record_line_no"),
        F.explode(F.sequence("open_no", "close_no")).alias("line_no"),
    )
    tagged = body.join(spans, ["file_name", "line_no"], "left")
    single = tagged.where(F.col("record_line_no").isNull()).select(
        "file_name", F.col("line_no").alias("record_line_no"), F.col("line").alias("text")
    )
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    multi = (
        tagged.where(F.col("record_line_no").isNotNull())
        .groupBy("file_name", "record_line_no")
        .agg(F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("text"))
    )
    return single.unionByName(multi).where(F.trim("text") != "")


# A cast alone would also accept a type letter after the digits, as in 15d.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def typed_cell(cell: Column, kind: str) -> Column:
    """A cleaned cell cast to the column kind of :data:`EXTRACT_COLUMNS`; null when unparsable."""
    if kind == "string":
        return cell
    if kind == "date":
        return parse_dmy(cell)
    if kind == "clock":
        return clock_seconds(cell)
    if kind == "datetime":
        return parse_dmy_hm(cell)
    return F.when(cell.rlike(NUMBER), cell.try_cast(kind))


def column_positions(names: Column) -> Column:
    """For each of the 34 expected columns, its 1-based position among ``names`` (0 when absent)."""
    return F.array(*[F.array_position(names, n).cast("int") for n in EXTRACT_NAMES])


def raw_extract_cells(records: DataFrame, names: DataFrame, width: int) -> DataFrame:
    """Records split into cells and aligned to the 34 expected columns, untyped and untrimmed.

    ``names`` holds ``file_name, names`` per file and is broadcast (one row per
    file); ``width`` is the widest header. The positions of the expected
    columns are worked out once per file, so each record is aligned by plain
    array lookups. Returns ``file_name, record_line_no`` and one
    string column per expected column (null when the file lacks it).
    """
    schema = ", ".join(f"c{i} string" for i in range(max(width, 1)))
    # As a generator's output a record is split once, however many or few of its cells are read.
    parsed = F.inline(F.array(F.from_csv(F.col("text"), schema, _CSV_OPTIONS)))
    per_file = F.broadcast(names.select("file_name", column_positions(F.col("names")).alias("_pos")))
    cells = F.array(*[F.col(f"c{i}") for i in range(max(width, 1))])
    split = records.join(per_file, "file_name").select("file_name", "record_line_no", "_pos", parsed)
    with_cells = split.select("file_name", "record_line_no", "_pos", cells.alias("_cells"))
    aligned = [
        F.when(F.col("_pos")[i] > 0, F.element_at(F.col("_cells"), F.col("_pos")[i])).alias(n)
        for i, n in enumerate(EXTRACT_NAMES)
    ]
    return with_cells.select("file_name", "record_line_no", *aligned)


def type_extract_cells(raw: DataFrame) -> DataFrame:
    """Trims cells, reads empty and ``NA`` as null and casts each column to its type.

    Done in steps over named columns (trim, null-ify, split clock times, cast),
    so every expression refers to the previous step's result instead of
    repeating it; the plans and the generated code stay small.
    """
    keep = [c for c in raw.columns if c not in set(EXTRACT_NAMES)]
    trimmed = raw.select(*keep, *[F.btrim(F.col(n), F.lit(WHITESPACE)).alias(n) for n in EXTRACT_NAMES])
    cleaned = trimmed.select(
        *keep, *[F.when((F.col(n) != "") & (F.col(n) != MISSING_PART), F.col(n)).alias(n) for n in EXTRACT_NAMES]
    )
    clocks = [n for n, k in EXTRACT_COLUMNS if k == "clock"]
    split = cleaned.select("*", *[clock_parts(F.col(n)).alias(f"_parts_{n}") for n in clocks])
    out = []
    for n, k in EXTRACT_COLUMNS:
        col = seconds_from_parts(F.col(f"_parts_{n}")) if k == "clock" else typed_cell(F.col(n), k)
        out.append(col.alias(n))
    return split.select(*keep, *out)


class ExtractBatch:
    """The parsed view of a set of extract files.

    One aggregation over the first lines of each file gives the per-file
    metadata (landing time, header line and column names); it is materialised
    once and has one row per file.
    Construction fails, naming the files, when a file has no date in its name
    or no header in its first lines.
    """

    def __init__(self, lines: DataFrame, slice_width: int = DEFAULT_SLICE_WIDTH, check: bool = True):
        self.lines = lines
        self.slice_width = slice_width
        meta = with_header_names(header_lines(lines)).withColumn("file_date", date_from_filename("file_name"))
        # One row per file.
        self.meta = cut(meta)
        summary = first_row(
            self.meta.agg(
                F.max(F.size("names")).alias("width"),
                F.sort_array(F.collect_list(F.when(F.col("file_date").isNull(), F.col("file_name")))).alias("undated"),
                F.sort_array(F.collect_list(F.when(F.col("header_line_no").isNull(), F.col("file_name")))).alias(
                    "headless"
                ),
            )
        )
        self.width = summary["width"] or 1
        if check and summary["undated"]:
            raise ExtractError(f"extract file names carry no yyyy-mm-dd date: {list(summary['undated'])}")
        if check and summary["headless"]:
            raise ExtractError(
                f"no header line within the first {HEADER_SEARCH_LINES} lines of: {list(summary['headless'])}"
            )
        self.headers = self.meta.select("file_name", "file_date", "file_modified", "header_line_no")
        self.names = self.meta.where(F.col("header_line_no").isNotNull()).select(
            "file_name", "header_line_no", "raw_names", "names"
        )

    def body(self) -> DataFrame:
        """The physical lines after each file's header, cleaned."""
        hdr = self.headers.select("file_name", "header_line_no")
        return (
            self.lines.join(hdr, "file_name")
            .where(F.col("line_no") > F.col("header_line_no"))
            .select("file_name", "line_no", clean_line("line").alias("line"))
        )

    def records(self) -> DataFrame:
        """One row per CSV record: ``file_name, record_line_no, text``."""
        return assemble_records(self.body(), self.slice_width)

    def raw_cells(self, hospital: str | None = None) -> DataFrame:
        records = self.records()
        if hospital is not None:
            # The header search asks for the hospital's name as the first column, so this needs no other cell.
            records = records.where(csv_cell(F.from_csv("text", "c0 string", _CSV_OPTIONS)["c0"]) == hospital)
        return raw_extract_cells(records, self.names, self.width)

    def typed(self, hospital: str | None = None) -> DataFrame:
        """Typed records with ``file_name, file_date, file_modified, record_line_no`` and the 34 columns.

        With ``hospital``, only its records, chosen before their cells are split and typed.
        """
        meta = self.headers.select("file_name", "file_date", "file_modified")
        return type_extract_cells(self.raw_cells(hospital)).join(meta, "file_name")


def read_extract_records(lines: DataFrame, slice_width: int = DEFAULT_SLICE_WIDTH) -> DataFrame:
    """Typed extract records of every file in ``lines``; see :class:`ExtractBatch`."""
    return ExtractBatch(lines, slice_width).typed()

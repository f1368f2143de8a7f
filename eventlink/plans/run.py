"""One linkage run over a batch of extract files.

:class:`LinkRun` builds every intermediate of a run lazily and materialises the
ones that are reused (the batch's records, the clean arrivals, the candidates
and each tier's pairs) in the checkpoint folder, so later steps and the gates
read short plans. Only metadata reaches the Python driver: the first and last
file name, the two window bounds, the header width and the gate rows.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlink.config import WINDOW_DAYS_AFTER, WINDOW_DAYS_BEFORE, RunParams
from eventlink.operators import gates as G
from eventlink.operators.linkage import (
    assemble_cascade,
    default_tiers,
    narrow_arrivals,
    narrow_candidates,
    run_tiers,
)
from eventlink.operators.prepare import ambulance_candidates, clean_site_arrivals, evidence_filter, parse_identifiers
from eventlink.operators.sizing import cut, first_row
from eventlink.operators.ordering import DEFAULT_SLICE_WIDTH
from eventlink.sources.extracts import ExtractBatch, list_extract_files
from eventlink.sources.tables import scan_time_window
from eventlink.schema import ARRIVAL_NAMES, CANDIDATE_NAMES


def loaded_dates(target: DataFrame) -> DataFrame:
    """Distinct non-null arrival dates already in the target."""
    return target.select("date_at_hospital").where(F.col("date_at_hospital").isNotNull()).distinct()


def select_new_files(files: DataFrame, target: DataFrame) -> DataFrame:
    """Files whose date is not an arrival date in the target; undated files are always new."""
    # Distinct calendar dates: a few hundred rows per year of history.
    dates = F.broadcast(loaded_dates(target))
    return files.join(dates, files["file_date"] == dates["date_at_hospital"], "left_anti")


def files_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of the given files. The range of their names is filtered at the scan."""
    ends = files.agg(F.min("file_name"), F.max("file_name")).first()
    return lines.where(F.col("file_name").between(*ends)).join(files.select("file_name"), "file_name", "left_semi")


def padded_bounds(files: DataFrame) -> tuple[dt.datetime | None, dt.datetime | None]:
    """Midnight a day before the earliest file date and two days after the latest."""
    row = first_row(files.agg(F.min("file_date").alias("lo"), F.max("file_date").alias("hi")))
    if row is None or row["lo"] is None:
        return None, None
    lo = dt.datetime.combine(row["lo"] - dt.timedelta(days=WINDOW_DAYS_BEFORE), dt.time())
    hi = dt.datetime.combine(row["hi"] + dt.timedelta(days=WINDOW_DAYS_AFTER), dt.time())
    return lo, hi


class LinkRun:
    """Links one batch of extract files to the attendances.

    ``files`` is the batch (``file_name, file_date``); by default it is every
    file whose date the target does not hold yet.
    """

    def __init__(
        self,
        lines: DataFrame,
        attendances: DataFrame,
        target: DataFrame,
        params: RunParams,
        files: DataFrame | None = None,
        slice_width: int = DEFAULT_SLICE_WIDTH,
    ):
        self.lines = lines
        self.attendances = attendances
        self.target = target
        self.params = params
        self._files = files
        self.slice_width = slice_width

    @cached_property
    def new_files(self) -> DataFrame:
        if self._files is not None:
            return cut(self._files.select("file_name", "file_date"))
        return cut(select_new_files(list_extract_files(self.lines), self.target).select("file_name", "file_date"))

    @cached_property
    def batch_lines(self) -> DataFrame:
        return files_of(self.lines, self.new_files)

    @cached_property
    def extract(self) -> ExtractBatch:
        return ExtractBatch(self.batch_lines, self.slice_width)

    @cached_property
    def records(self) -> DataFrame:
        """Typed records of the site."""
        # Materialised so later stages do not fuse with the wide typing stage.
        return cut(self.extract.typed(self.params.site))

    @cached_property
    def arrivals_with_file(self) -> DataFrame:
        """Clean site arrivals plus ``file_name`` and ``file_modified``."""
        return cut(clean_site_arrivals(self.records, self.params.site))

    @cached_property
    def arrivals(self) -> DataFrame:
        return self.arrivals_with_file.select(*ARRIVAL_NAMES)

    @cached_property
    def window_bounds(self) -> tuple[dt.datetime | None, dt.datetime | None]:
        return padded_bounds(self.new_files)

    @cached_property
    def window(self) -> DataFrame:
        lo, hi = self.window_bounds
        return scan_time_window(self.attendances, lo, hi)

    @cached_property
    def parsed_candidates(self) -> DataFrame:
        """Candidates before repeated keys are quarantined."""
        return parse_identifiers(evidence_filter(self.window)).select(*CANDIDATE_NAMES)

    @cached_property
    def candidates(self) -> DataFrame:
        return cut(ambulance_candidates(self.window))

    @cached_property
    def tier_pairs(self) -> dict[str, DataFrame]:
        return run_tiers(narrow_arrivals(self.arrivals), narrow_candidates(self.candidates), default_tiers(self.params.main_trust))

    @cached_property
    def linked(self) -> DataFrame:
        return cut(assemble_cascade(self.arrivals, self.tier_pairs, self.params.run_time))

    def gate_frames(self) -> list[DataFrame]:
        """The eight gates in order, all computed even if an earlier one fails."""
        p = self.params
        return [
            G.check_source_volume(self.attendances, p.as_of, p.volume_minimum),
            G.check_new_input(self.new_files),
            G.check_column_count(self.extract.names),
            G.check_unique_arrival_key(self.arrivals),
            G.check_unique_candidate_key(self.candidates),
            G.check_row_conservation(self.linked, self.arrivals),
            G.check_one_to_one(self.linked),
            G.check_unique_output_key(self.linked),
        ]

    def gate_report(self) -> DataFrame:
        return G.report(self.gate_frames())

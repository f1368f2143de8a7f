"""Run parameters with the deployment's defaults."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# The hospital whose emergency department is linked.
DEFAULT_SITE = "Hollin Vale General Hospital"
# The conveying trust whose attendances may be linked on time alone.
DEFAULT_MAIN_TRUST = "Northmoor Ambulance Service Trust"
# Fewest check-ins on the day before a run for the warehouse to count as loaded.
DEFAULT_VOLUME_MINIMUM = 175
# Arrival mode that marks an attendance as an ambulance arrival.
AMBULANCE_MODE = "Ambulance"
# Days before the earliest and after the latest file date that bound the attendances read.
WINDOW_DAYS_BEFORE = 1
WINDOW_DAYS_AFTER = 2


@dataclass(frozen=True)
class RunParams:
    """Parameters of one linkage run.

    ``run_time`` is stamped on every output row as ``import_datetime``;
    ``as_of`` is the run's date for the source-volume gate.
    """

    run_time: dt.datetime
    as_of: dt.date
    volume_minimum: int = DEFAULT_VOLUME_MINIMUM
    site: str = DEFAULT_SITE
    main_trust: str = DEFAULT_MAIN_TRUST

    def at(self, run_time: dt.datetime) -> RunParams:
        """The same parameters for a run at another time (``as_of`` is its date)."""
        return replace(self, run_time=run_time, as_of=run_time.date())

"""Run parameters shared by every job."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class FinanceConfig:
    """Parameters of the finance model.

    ``spine_end`` is exclusive: the default calendar runs from 2020-01-01
    through 2030-12-30.  ``as_of`` is the run date used by the period flags of
    the calendar and by the future-posting check; fixing it makes results
    reproducible.
    """

    fiscal_year_start_month: int = 4
    reporting_currency: str = "USD"
    spine_start: dt.date = dt.date(2020, 1, 1)
    spine_end: dt.date = dt.date(2030, 12, 31)
    lookback_days: int = 3
    as_of: dt.date = field(default_factory=dt.date.today)

    def with_as_of(self, as_of: dt.date) -> "FinanceConfig":
        return replace(self, as_of=as_of)


# The run date the packaged jobs use unless given one (year-end 2025), fixed so
# that their results do not depend on the clock.
DEFAULT_AS_OF = dt.date(2025, 12, 31)


def default_config() -> FinanceConfig:
    return FinanceConfig(as_of=DEFAULT_AS_OF)

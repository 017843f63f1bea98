"""Calendar month ranges in `yyyyMM` format."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column

from parcelflow.functions.dates import month_start

# Default month range for jobs.
FIRST_MONTH = "202401"
LAST_MONTH = "202605"

# Models and alert thresholds are fitted on the months before this one.
FIRST_HOLDOUT_MONTH = "202601"


def first_day(month: str) -> date:
    if not re.fullmatch(r"[0-9]{4}(0[1-9]|1[0-2])", month):
        raise ValueError(f"{month!r} is not a month of the form yyyyMM")
    return date(int(month[:4]), int(month[4:]), 1)


def add_months(month: str, count: int) -> str:
    start = first_day(month)
    year, month_index = divmod(start.year * 12 + start.month - 1 + count, 12)
    return f"{year:04d}{month_index + 1:02d}"


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of months from `first` to `last`."""

    first: str = FIRST_MONTH
    last: str = LAST_MONTH

    def __post_init__(self) -> None:
        if first_day(self.first) > first_day(self.last):
            raise ValueError(
                f"The range ends in {self.last}, before it starts in {self.first}"
            )

    def labels(self) -> list[str]:
        months = [self.first]
        while months[-1] != self.last:
            months.append(add_months(months[-1], 1))
        return months

    def holds(self, date_col: Column | str) -> Column:
        """Return whether a date or timestamp falls within the range."""
        return month_start(date_col).between(
            first_day(self.first), first_day(self.last)
        )

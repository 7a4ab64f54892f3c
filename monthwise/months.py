"""Ranges of report months.

Activity in one month predicts purchases in the next. That next month is the *report month*, and tables
identify it by its last day in ``report_next_end``. For example, July 2022 features are keyed by 2022-08-31.
"""

from dataclasses import dataclass
from datetime import date, datetime

CLIENT_MONTH_KEY = ["client_id", "report_next_end"]

_MIN_MONTH = "0001-01"
_MAX_MONTH = "9999-12"


def month_number(month: str | date) -> int:
    """Convert a month to a sequential number, matching ``functions.dates.month_index`` for columns."""
    month_date = datetime.strptime(month, "%Y-%m") if isinstance(month, str) else month
    return month_date.year * 12 + month_date.month - 1


def month_name(number: int) -> str:
    """Format a month number as ``yyyy-MM``."""
    return f"{number // 12:04d}-{number % 12 + 1:02d}"


@dataclass(frozen=True)
class Months:
    """An inclusive range of months in ``yyyy-MM`` format. Omitting a bound makes the range open-ended."""

    first: str = _MIN_MONTH
    last: str = _MAX_MONTH

    def __post_init__(self) -> None:
        if self.first_number > self.last_number:
            raise ValueError(
                f"The first month {self.first} is after the last month {self.last}"
            )

    def __str__(self) -> str:
        return f"{self.first if self.has_first else ''}..{self.last if self.has_last else ''}"

    @classmethod
    def parse(cls, text: str) -> "Months":
        """Parse a range such as ``2022-02..2023-02``. Either bound may be empty."""
        first, last = text.split("..")
        return cls(first or _MIN_MONTH, last or _MAX_MONTH)

    @classmethod
    def counted(cls, first: str, count: int) -> "Months":
        """Create a range of ``count`` months starting at ``first``."""
        return cls(first, month_name(month_number(first) + count - 1))

    @property
    def first_number(self) -> int:
        return month_number(self.first)

    @property
    def last_number(self) -> int:
        return month_number(self.last)

    @property
    def has_first(self) -> bool:
        return self.first != _MIN_MONTH

    @property
    def has_last(self) -> bool:
        return self.last != _MAX_MONTH

    def count(self) -> int:
        """Return the number of months in the range. Both bounds must be set."""
        self.require_closed()
        return self.last_number - self.first_number + 1

    def require_closed(self) -> None:
        """Raise ``ValueError`` unless both bounds are set, as required by operations that generate a row per month."""
        if not (self.has_first and self.has_last):
            raise ValueError("Give both the first and the last report month")


ALL_MONTHS = Months()

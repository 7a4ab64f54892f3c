"""Month-end date arithmetic. Timestamps are timezone-naive, so results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    datediff,
    expr,
    last_day,
    month,
    when,
    year,
)

from monthwise.functions.columns import ColumnOrName, as_column
from monthwise.months import Months

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` string, returning null for other formats and invalid dates."""
    text = as_column(text).cast("string")
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def is_month_end(date: ColumnOrName) -> Column:
    """Return whether a date is the last day of its month."""
    return as_column(date) == last_day(date)


def month_index(timestamp: ColumnOrName) -> Column:
    """Return a consecutive month number, so that differences and range frames count calendar months."""
    return year(timestamp) * 12 + month(timestamp) - 1


def month_end(index: ColumnOrName) -> Column:
    """Convert a ``month_index`` value to the last day of that month."""
    return last_day(add_months(expr("DATE '0001-01-01'"), as_column(index) - 12))


def is_in_months(date: ColumnOrName, months: Months) -> Column:
    """Return whether a date falls within ``months``."""
    start_date = f"DATE '{months.first}-01'"
    end_date = f"last_day(DATE '{months.last}-01')"
    return as_column(date).between(expr(start_date), expr(end_date))


def shift_months(
    date: ColumnOrName, num_months: int | Column, snap: bool = True
) -> Column:
    """Shift a date by ``num_months`` and snap it to the month end.

    With ``snap=False`` the day of the month is preserved, so 30 November becomes 30 December. Such join keys
    do not match month-end labels; the option exists to reproduce tables that were built that way.
    """
    shifted = add_months(date, num_months)
    return last_day(shifted) if snap else shifted


def event_report_month(event_time: ColumnOrName, snap: bool = True) -> Column:
    """Return the report month for an event: the last day of the following month.

    With ``snap=False``, take the first month end strictly *after* the event date and add one month,
    preserving the day of the month; see ``shift_months``.
    """
    return shift_months(
        event_time if snap else last_day(date_add(event_time, 1)), 1, snap
    )


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole days from ``start`` to ``end``."""
    return datediff(end, start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional seconds between two timezone-naive timestamps. Every day counts as 86,400 seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)").cast("double")

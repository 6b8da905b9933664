"""Date expressions that are independent of the locale and the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.arithmetic import ColumnOrName, as_column

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
# Seasons in display order, three months each, starting in March.
SEASONS = ("Spring", "Summer", "Fall", "Winter")

_MICROS_PER_DAY = 86_400_000_000


def month_name(month: ColumnOrName) -> Column:
    """Return the full English name for a month number."""
    return F.get(F.lit(list(MONTH_NAMES)), as_column(month) - 1)


def day_name(date: ColumnOrName) -> Column:
    """Return the full English weekday name for a date."""
    return F.get(F.lit(list(DAY_NAMES)), F.weekday(date))


def season(month: ColumnOrName) -> Column:
    """Return the season for a month number. A null month defaults to Fall, so every sale has a season."""
    index = (F.pmod(as_column(month) - 3, F.lit(12)) / 3).cast("int")
    return F.coalesce(F.get(F.lit(list(SEASONS)), index), F.lit("Fall"))


def month_index(date: ColumnOrName) -> Column:
    """Return a sequential month index. Subtracting two indices gives the difference in calendar months."""
    return F.year(date) * 12 + F.month(date)


def completed_years(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of full years from ``start`` to ``end``, negative if ``end`` is earlier.

    A year starting on 29 February is complete on 1 March in non-leap years.
    """

    def to_yyyymmdd(date: ColumnOrName) -> Column:
        return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)

    return F.call_function(
        "div", to_yyyymmdd(end) - to_yyyymmdd(start), F.lit(10_000)
    ).cast("int")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(timestamp)
    day_micros = F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(
        F.call_function("div", micros - F.pmod(micros, day_micros), day_micros).cast(
            "int"
        )
    )

"""Ratios and rounding.

Two conventions are in use. Warehouse reports use exact division and round half away from zero, as is
standard in accounting. Exploratory features use double-precision division and round half to even, as
NumPy does. Both return null on division by zero.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column and pass Columns through, as built-in Spark functions do."""
    return F.col(value) if isinstance(value, str) else value


def exact_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2
) -> Column:
    """Divide two integers or decimals and round once, half away from zero.

    Spark's decimal division rounds at about the sixth place, so double rounding can round up a value just
    below the midpoint. Counting half-steps with integer division avoids the intermediate rounding.
    """
    divisor = as_column(denominator)
    half_steps = F.call_function(
        "div", as_column(numerator) * (2 * 10**places), F.when(divisor != 0, divisor)
    )
    return (half_steps * F.lit(Decimal("0.5").scaleb(-places))).cast(
        DecimalType(18, places)
    )


def exact_percent(part: ColumnOrName, whole: ColumnOrName, places: int = 2) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded like :func:`exact_ratio`."""
    return exact_ratio(as_column(part) * 100, whole, places)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as an unrounded percentage of ``whole``."""
    return ratio(part, whole) * 100


def round_double(value: ColumnOrName, places: int = 2) -> Column:
    """Round a double by scaling it, rounding half to even and scaling back.

    Spark's built-in rounding uses the double's decimal string representation and differs from NumPy on
    values such as 1.015.
    """
    return F.rint(as_column(value) * 10**places) / 10**places

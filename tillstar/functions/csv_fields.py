"""Strict parsing and validation of CSV fields.

Spark's CSV reader accepts stray quotes, padded numbers, thousands separators and extra decimal places.
Input files must match their format exactly, which these expressions enforce without leaving the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    TimestampType,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def split_fields(line: Column) -> Column:
    """Split a line into fields, keeping their quotes. Return null if a quote is unclosed or misplaced."""
    terminated_line = F.concat(line, F.lit(","))
    well_formed = terminated_line.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)*+\z")
    quoted_fields = F.regexp_extract_all(
        terminated_line, F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        well_formed, quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape inner ones. Return null if the result is empty."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def _type_pattern(dtype: DataType) -> str | None:
    """Return the regex for a non-empty value of ``dtype``, or None for strings, which are unconstrained."""
    if isinstance(dtype, StringType):
        return None
    if isinstance(dtype, DateType):
        return "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    if isinstance(dtype, DecimalType) and dtype.scale:
        return rf"-?[0-9]+(?:\.[0-9]{{1,{dtype.scale}}})?"
    if isinstance(dtype, IntegralType | DecimalType):
        return "-?[0-9]+"
    if isinstance(dtype, DoubleType):
        return r"-?(?:[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|Infinity|inf|NaN)"
    if isinstance(dtype, TimestampType):
        return (
            _type_pattern(DateType())
            + r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?(?:Z|[-+][0-9]{2}:[0-9]{2})?"
        )
    if isinstance(dtype, BooleanType):
        return "(?i:true|false)"
    raise TypeError(f"CSV fields cannot be read as {dtype.simpleString()}")


def fits_type(expr: str, dtype: DataType) -> str:
    """Build a SQL predicate that checks the format and range of SQL expression ``expr`` for a non-string type."""
    return rf"({expr} rlike r'\A{_type_pattern(dtype)}\z' and try_cast({expr} as {dtype.simpleString()}) is not null)"


def _in_range_pattern(dtype: DataType) -> str | None:
    """Return the regex for numbers with too few digits to overflow ``dtype``, or None if not applicable."""
    if isinstance(dtype, DecimalType):
        max_digits = dtype.precision - dtype.scale
    else:
        max_digits = {IntegerType(): 9, LongType(): 18}.get(dtype)
    return (
        _type_pattern(dtype).replace("[0-9]+", f"[0-9]{{1,{max_digits}}}+")
        if max_digits
        else None
    )


def all_fit_types_fast(exprs: Sequence[str], dtypes: Sequence[DataType]) -> str:
    """Build a SQL predicate that checks, in one regex match, that all ``exprs`` are empty or pass :func:`fits_type`.

    It is also false for numbers long enough that they might overflow. Those must be validated individually.
    """
    concat_args = ", ".join(["','", *(f"coalesce({expr}, '')" for expr in exprs)])
    row_pattern = ",".join(
        f"(?:{_in_range_pattern(dtype) or _type_pattern(dtype)})?" for dtype in dtypes
    )
    range_checks = (
        f"(coalesce({expr}, '') = '' or try_cast({expr} as {dtype.simpleString()}) is not null)"
        for expr, dtype in zip(exprs, dtypes)
        if not _in_range_pattern(dtype)
    )
    return " and ".join(
        [rf"concat_ws({concat_args}) rlike r'\A{row_pattern}\z'", *range_checks]
    )


def count_leading_valid_fields(
    line: Column, fields: Column, dtypes: Sequence[DataType]
) -> Column:
    """Count the leading unquoted ``fields`` of a line that are empty or match their type's format.

    A single regex match on the whole line handles nearly all lines; only the rest are validated field by field.
    """
    patterns = [_type_pattern(dtype) for dtype in dtypes]
    line_pattern = ",".join(
        f'(?:{p}|"(?:{p})?")?' if p else f"(?:{_FIELD_PATTERN})" for p in patterns
    )
    matches = F.zip_with(
        fields, F.lit([p and rf"\A{p}\z" for p in patterns]), lambda x, p: F.rlike(x, p)
    )
    leading_valid_count = F.array_position(F.array_append(matches, False), False) - 1
    return F.when(line.rlike(rf"\A{line_pattern}\z"), len(dtypes)).otherwise(
        leading_valid_count
    )

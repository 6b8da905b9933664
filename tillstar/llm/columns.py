"""Column expressions for per-document text processing. Their cost is linear in the text length."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 128


def sanitized_text() -> Column:
    """Return the ``text`` column, mapping nulls to empty strings and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a single literal of the given type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, backtick-quoted to handle special characters in their names."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct as columns, replacing existing columns with the same names.

    The struct is expanded by a generator expression, so it is evaluated once per row no matter how often
    downstream projections and filters reference its fields.
    """
    inlined = F.inline(F.array(struct_col))
    field_names = {name.lower() for name in df.select(inlined).columns}
    passthrough = (
        column
        for name, column in zip(df.columns, quoted_columns(df))
        if name.lower() not in field_names
    )
    return df.select(*passthrough, inlined)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it inside a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so sums are computed in small blocks, each offset by the preceding blocks' total.
    """

    def scan(numbers: Column, initial: Column) -> Column:
        return F.aggregate(
            numbers,
            F.array(initial).cast("array<int>"),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def split_into_blocks(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(numbers) + 1, F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(numbers, start, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
        )
        return evaluate_once(
            scan(totals, F.lit(0)),
            lambda offsets: F.transform(
                blocks,
                lambda block, i: F.slice(scan(block, offsets[i]), 2, _SCAN_BLOCK_SIZE),
            ),
        )

    return F.flatten(
        evaluate_once(evaluate_once(values, split_into_blocks), scan_blocks)
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span with ``replacement(span)``. Overlapping spans are merged and use the first one's replacement.

    Spans are structs with ``start`` as their first field and an exclusive ``end``, both in code points.
    """

    def rebuild_text(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 allows constant-time slicing. The decoder strips one leading byte order mark, so prepend one.
            encoded_slice = F.substring(
                inputs["wide"], start * 4 + 1, (end - start) * 4
            )
            return F.decode(
                F.concat(F.lit(b"\x00\x00\xfe\xff"), encoded_slice), "UTF-32"
            )

        def render_span(span: Column, i: Column) -> Column:
            # With starts and ends sorted independently, span i overlaps no earlier span if start[i] >= end[i - 1].
            prev_end = inputs["ends"][i]
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), replacement(span)),
            )

        suffix = slice_text(F.element_at(inputs["ends"], -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(inputs["spans"], render_span), ""), suffix
        )

    ends = F.array_prepend(F.sort_array(spans["end"]), 0)
    inputs = F.struct(
        F.encode(text, "UTF-32").alias("wide"),
        F.sort_array(spans).alias("spans"),
        ends.alias("ends"),
    )
    return F.when(F.size(spans) > 0, evaluate_once(inputs, rebuild_text)).otherwise(
        text
    )

"""Parse and validate delivered CSV files line by line, so a malformed line does not affect the others."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField

from tillstar.functions.csv_fields import (
    count_leading_valid_fields,
    split_fields,
    unquote,
)
from tillstar.operators.frames import conform_to_schema, union_by_name
from tillstar.operators.joins import lookup
from tillstar.operators.ordering import add_running_totals
from tillstar.schemas import DELIVERY_LINES, STAR_TABLES, TableSpec
from tillstar.scratch import materialize


def read_delivery_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of files named like ``transactions_000002.csv`` as numbered lines.

    Lines are numbered within each file split and offset by the line counts of the preceding splits, so
    a file of any size is read in parallel and the text is never sorted.
    """
    lines_df = materialize(
        spark.read.text(str(folder)).selectExpr(
            "monotonically_increasing_id() as row",
            "struct(_metadata.file_name, _metadata.file_path, _metadata.file_block_start) as split",
            "value as line_text",
        ),
        "lines",
    )
    split_sizes_df = lines_df.groupBy("split").agg(
        F.min("row").alias("first_row"), F.count("*").alias("size")
    )
    offsets_df = materialize(
        add_running_totals(
            split_sizes_df, ["split"], {"through": F.col("size")}
        ).selectExpr(
            "split",
            "through - size - first_row + 1 as row_to_line_id",
            "min(through - size) over (partition by split.file_path) as lines_before_file",
        ),
        "splits",
    )
    numbered_df = lookup(lines_df, offsets_df, "split").selectExpr(
        "row + row_to_line_id as line_id",
        "split.file_name",
        "regexp_extract(split.file_name, '^[a-z]*', 0) as file_kind",
        "row + row_to_line_id - lines_before_file as line_no",
        "line_text",
    )
    return conform_to_schema(numbered_df, DELIVERY_LINES)


def _with_columns_evaluated_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator, so Spark cannot re-evaluate them in later filters."""
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def _parse_field(index: int, column: StructField) -> Column:
    """Cast a field to its column's type; null if it is empty, out of range, or past the leading valid fields."""
    cast_expr = f"try_cast(get(fields, {index}) as {column.dataType.simpleString()})"
    return F.expr(f"if({index} < well_formed, {cast_expr}, null)")


def _field_parse_error(index: int, column: StructField) -> Column:
    """Return the rejection reason and column name if a non-null field was parsed as null."""
    reason = "bad_date" if isinstance(column.dataType, DateType) else "bad_number"
    parse_failed = f"{column.name} is null and get(fields, {index}) is not null"
    return F.expr(f"if({parse_failed}, array('{reason}', '{column.name}'), null)")


def validate_lines(lines_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse the data lines of one file kind into the declared types and flag validation errors.

    ``reason`` is null for a valid line. Otherwise it is the first applicable error: bad_layout, missing_key,
    then bad_date or bad_number for the leftmost malformed or out-of-range field. ``column_name``
    identifies the invalid column.
    """
    schema = spec.delivered
    line_text = F.col("line_text")
    fields = F.col("fields")
    rows = lines_df.filter((F.col("file_kind") == spec.kind) & (F.col("line_no") > 1))
    rows = _with_columns_evaluated_once(
        rows, fields=F.transform(split_fields(line_text), unquote)
    )
    rows = _with_columns_evaluated_once(
        rows,
        well_formed=count_leading_valid_fields(
            line_text, fields, [column.dataType for column in schema]
        ),
    )
    rows = _with_columns_evaluated_once(
        rows,
        **{
            column.name: _parse_field(index, column)
            for index, column in enumerate(schema)
        },
    )

    first_error = F.coalesce(
        F.expr(
            f"if(fields is null or size(fields) != {len(schema)}, array('bad_layout', null), null)"
        ),
        F.expr(f"if(get(fields, 0) is null, array('missing_key', '{spec.key}'), null)"),
        *(_field_parse_error(index, column) for index, column in enumerate(schema)),
    )
    return _with_columns_evaluated_once(rows, fault=first_error).selectExpr(
        "* except (fields, well_formed, fault)",
        "fault[0] as reason",
        "fault[1] as column_name",
    )


def select_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the typed rows that passed :func:`validate_lines`, with their line id and file name."""
    return validated_df.filter("reason is null").drop(
        "file_kind", "line_no", "line_text", "reason", "column_name"
    )


def select_invalid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed :func:`validate_lines`, with their original text."""
    return validated_df.filter("reason is not null").select(
        *DELIVERY_LINES.names, "reason", "column_name"
    )


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the invalid lines from all four file kinds."""
    return union_by_name(
        select_invalid_lines(validate_lines(lines_df, spec)) for spec in STAR_TABLES
    )

"""Parsing and validation of flight CSV files, each with its own header.

Headers are joined to the records, so a file of any size is parsed within its input partitions,
without a shuffle. Fields are extracted and cast as arrays, because doing so column by column
generates a method that is too large for the JVM to compile.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField

from aerolag.functions.csv_fields import field_value_sql, split_fields
from aerolag.functions.text import INVALID_NUMBER_CHARS
from aerolag.operators.lookup import materialise_lookup
from aerolag.operators.projection import with_column_once
from aerolag.sources.schemas import FLIGHT_RECORD_SCHEMA
from aerolag.sources.tables import read_table
from aerolag.sources.text_files import (
    CsvFiles,
    read_first_lines,
    parse_headers,
    raw_line,
    scan_splits,
    with_line_numbers,
)
from aerolag.storage.scratch import staged

_NUMERIC_FIELDS = [
    column
    for column in FLIGHT_RECORD_SCHEMA
    if isinstance(column.dataType, NumericType)
]
_TEXT_FIELDS = [
    column for column in FLIGHT_RECORD_SCHEMA if column not in _NUMERIC_FIELDS
]

_IS_VALID_SQL = "NOT record.too_many_fields AND record.first_misfit IS NULL"
ERROR_COLUMNS = ("reason", "bad_column", "raw_line")


def read_deliveries(spark: SparkSession, data_dir: str) -> CsvFiles:
    """Read the flight CSV files in ``data_dir`` that have not been loaded yet."""
    return CsvFiles.of_lines(read_table(spark, data_dir, "flight_csv_lines"))


def parse_flight_records(files: CsvFiles, *passthrough_columns: str) -> DataFrame:
    """Return the valid records, mapping fields to schema columns by header name.

    Unknown columns are ignored, and missing ones are null. ``passthrough_columns`` lists the
    columns of ``files.records`` to keep, such as ``file_id`` and ``line_no``.
    """
    return (
        validate_records(files)
        .filter(F.isnull("reason"))
        .select(*passthrough_columns, *FLIGHT_RECORD_SCHEMA.names)
    )


def get_rejected_records(files: CsvFiles) -> DataFrame:
    """Return the invalid records with their source location, rejection reason and raw line.

    The ``reason`` is ``too_many_fields``, or else ``bad_number`` with the leftmost ``bad_column``
    whose value is not a finite number that fits its type.
    """
    return (
        validate_records(files)
        .filter(F.isnotnull("reason"))
        .drop(*FLIGHT_RECORD_SCHEMA.names)
    )


def validate_records(files: CsvFiles) -> DataFrame:
    """Return every record with its source location, typed columns and any validation error."""

    def column_value_sql(column: StructField) -> str:
        if column in _TEXT_FIELDS:
            return f"get(record.texts, {_TEXT_FIELDS.index(column)})"
        return _try_cast_sql(
            f"get(record.numbers, {_NUMERIC_FIELDS.index(column)})", column
        )

    reason_sql = "if(record.too_many_fields, 'too_many_fields', 'bad_number')"
    return _parse_records(files).selectExpr(
        *files.records.drop("raw_line").columns,
        *(
            f"{column_value_sql(column)} AS {column.name}"
            for column in FLIGHT_RECORD_SCHEMA
        ),
        f"if({_IS_VALID_SQL}, NULL, {reason_sql}) AS reason",
        "if(record.too_many_fields, NULL, get(names, record.first_misfit)) AS bad_column",
        f"if({_IS_VALID_SQL}, NULL, raw_line) AS raw_line",
    )


@contextmanager
def parsed_files(spark: SparkSession, *paths: str) -> Iterator[CsvFiles]:
    """Scan ``paths`` once and yield ``CsvFiles`` with the ``validate_records`` output as records.

    Header lines cannot be identified within a split until the lines are numbered. All lines are
    therefore parsed into a scratch table and numbered from there. The table is removed on exit.
    """
    headers = parse_headers(read_first_lines(spark, *paths))
    lines = scan_splits(spark, *paths).withColumn("is_blank", F.length("line") == 0)
    raw_files = CsvFiles(headers, lines.select("*", raw_line()).drop("line"))
    with staged(validate_records(raw_files)) as validated:
        is_record = (F.col("line_no") > 1) & ~F.col("is_blank")
        yield CsvFiles(
            headers, with_line_numbers(validated).filter(is_record).drop("is_blank")
        )


def _parse_records(files: CsvFiles) -> DataFrame:
    """Add the file's column ``names`` and a parsed ``record`` struct to each line.

    The struct holds ``texts`` and ``numbers`` in schema order, a ``too_many_fields`` flag, and
    ``first_misfit``, the position of the first invalid numeric field in the line.
    """
    headers = files.headers.selectExpr(
        "*",
        f"{_positions_sql(_TEXT_FIELDS)} AS text_positions",
        f"{_positions_sql(_NUMERIC_FIELDS)} AS number_positions",
    )
    extract_field_sql = f"position -> {field_value_sql('get(fields, position)')}"
    lines = (
        files.records.join(materialise_lookup(headers), "file_id")
        .withColumn("fields", split_fields(F.col("raw_line")))
        .withColumn(
            "literals", F.expr(f"transform(number_positions, {extract_field_sql})")
        )
        .withColumn("numbers", F.col("literals").try_cast("array<double>"))
    )
    record_sql = f"""struct(
        transform(text_positions, {extract_field_sql}) AS texts,
        numbers,
        size(fields) > size(names) AS too_many_fields,
        least({", ".join(map(_invalid_position_sql, _NUMERIC_FIELDS))}) AS first_misfit
    )"""
    return with_column_once(lines, "record", F.expr(record_sql))


def _positions_sql(columns: list[StructField]) -> str:
    """Build SQL for each column's zero-based position in the header ``names``, or -1 if missing."""
    quoted_names = ", ".join(f"'{column.name}'" for column in columns)
    return f"transform(array({quoted_names}), name -> int(array_position(names, name)) - 1)"


def _invalid_position_sql(column: StructField) -> str:
    """Build SQL for the column's position if its value is invalid, or null otherwise.

    A non-null value is invalid unless it is a finite number that fits the column's type.
    """
    literal, number, position = (
        f"get({array}, {_NUMERIC_FIELDS.index(column)})"
        for array in ("literals", "numbers", "number_positions")
    )
    cast_value = _try_cast_sql(number, column)
    is_integral = isinstance(column.dataType, IntegralType)
    fits_type = (
        f"{cast_value} = {number}"
        if is_integral
        else f"abs({cast_value}) < float('inf')"
    )
    is_invalid = (
        f"({fits_type}) IS NOT TRUE OR {literal} RLIKE '{INVALID_NUMBER_CHARS}'"
    )
    return f"if({literal} IS NOT NULL AND ({is_invalid}), {position}, NULL)"


def _try_cast_sql(value_sql: str, column: StructField) -> str:
    return f"try_cast({value_sql} AS {column.dataType.simpleString()})"

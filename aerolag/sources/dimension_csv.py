"""Parsing and schema inference for dimension CSV files with no declared schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.functions.conditions import holds
from aerolag.functions.csv_fields import field_value_sql, split_fields
from aerolag.functions.text import parse_integer, parse_number
from aerolag.operators.projection import with_column_once
from aerolag.sources.text_files import CsvFiles

# Holds each record's line number in its source file.
SOURCE_LINE_COLUMN = "_line_no"

# Candidate column types, ordered from narrowest to widest.
_TYPES = ("bigint", "double", "string")
_EMPTY_COLUMN_TYPE = "double"


def parse_dimension_records(csv_file: CsvFiles) -> DataFrame:
    """Parse one file into typed records with line numbers and normalised column names.

    Each column gets the narrowest type that fits its non-null values, so a null token never widens
    a numeric column to string. Records with more fields than the header are dropped, and an empty
    file is treated as having a blank header.
    """
    header = csv_file.headers.first()
    names = _deduplicate_column_names(header["names"] if header else [""])

    records = (
        with_column_once(csv_file.records, "fields", split_fields(F.col("raw_line")))
        .filter(F.size("fields") <= len(names))
        .withColumn(
            "fields", F.expr(f"transform(fields, field -> {field_value_sql('field')})")
        )
    )
    types = _infer_types(records)
    columns = [
        F.get("fields", position)
        .try_cast(types.get(position, _EMPTY_COLUMN_TYPE))
        .alias(name)
        for position, name in enumerate(names)
    ]
    return records.select(F.col("line_no").alias(SOURCE_LINE_COLUMN), *columns)


def _infer_types(records: DataFrame) -> dict[int, str]:
    """Infer column types by position, omitting columns that are entirely null."""
    widest_types = (
        records.select(F.posexplode("fields").alias("position", "value"))
        .dropna()
        .groupBy("position")
        .agg(F.max(_narrowest_type(F.col("value"))))
    )
    return {position: _TYPES[index] for position, index in widest_types.collect()}


def _narrowest_type(value: Column) -> Column:
    return (
        F.when(parse_integer(value).isNotNull(), _TYPES.index("bigint"))
        .when(holds(F.abs(parse_number(value)) < float("inf")), _TYPES.index("double"))
        .otherwise(_TYPES.index("string"))
    )


def _deduplicate_column_names(header: list[str]) -> list[str]:
    """Return unique column names, suffixing blank and duplicate names with their position."""
    names: list[str] = []
    for position, name in enumerate(header, start=1):
        name = name or f"column_{position}"
        while name in (SOURCE_LINE_COLUMN, *names):
            name = f"{name}_{position}"
        names.append(name)
    return names

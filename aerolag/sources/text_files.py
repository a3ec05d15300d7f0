"""Read CSV headers and record lines from a table of lines or directly from files."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolag.functions.csv_fields import parse_header
from aerolag.functions.text import decode_utf8
from aerolag.operators.lookup import materialise_lookup
from aerolag.storage.files import HadoopFileSystem
from aerolag.storage.scratch import materialize

_MAX_OPEN_FILES = 16


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files, each with its own header.

    ``headers`` has one row per ``file_id`` with its normalised column ``names``. ``records`` has
    one row per non-empty data line, with its ``file_id``, position in the file and ``raw_line``.
    """

    headers: DataFrame
    records: DataFrame

    @classmethod
    def of_lines(cls, lines: DataFrame) -> Self:
        """Build from a DataFrame of ``file_id``, ``line_no`` (1-based) and ``line`` (bytes)."""
        records = lines.filter((F.col("line_no") > 1) & (F.length("line") > 0))
        return cls(
            parse_headers(lines.filter(F.col("line_no") == 1)),
            records.select("file_id", "line_no", raw_line()),
        )


def parse_headers(header_lines: DataFrame) -> DataFrame:
    """Parse the header ``line`` of each ``file_id`` into normalised column ``names``."""
    return header_lines.select(
        "file_id", parse_header(decode_utf8(F.col("line"))).alias("names")
    )


def raw_line() -> Column:
    """Decode the binary ``line`` column as UTF-8."""
    return decode_utf8(F.col("line")).alias("raw_line")


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read files, directories or globs into ``file_id``, ``line_no`` and ``line`` columns."""
    numbered_df = with_line_numbers(materialize(scan_splits(spark, *paths)))
    return numbered_df.select("file_id", "line_no", "line")


def read_first_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Return the ``file_id`` and first ``line`` of each file without reading the rest.

    Collects one row per file to the driver, which is no more than Spark's own file listing holds.
    """
    listing_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    files = listing_df.select(
        F.col("_metadata.file_path").alias("file_id"), "path"
    ).toArrow()
    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        lines = list(
            pool.map(
                HadoopFileSystem(spark, paths[0]).first_line, files["path"].to_pylist()
            )
        )
    columns = {"file_id": files["file_id"], "line": pa.array(lines, pa.binary())}
    return spark.createDataFrame(pa.table(columns))


def scan_splits(spark: SparkSession, *paths: str) -> DataFrame:
    """Read each ``line`` with its ``file_id``, ``split`` and ``row_id`` (consecutive per split).

    The IDs are valid for a single scan only, because another scan may split the files differently.
    """
    return spark.read.text(list(paths), recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").cast("binary").alias("line"),
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Replace ``split`` and ``row_id`` with ``line_no``.

    The input must be materialized and contain every line. Large files are read in parallel splits,
    so each split's line numbers are offset by the cumulative line count of the preceding splits.
    """
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split")
    )
    offsets = (
        lines.groupBy("file_id", "split")
        .agg(F.count("*").alias("lines"), F.max("row_id").alias("last_id"))
        .select(
            "file_id", "split", (cumulative_lines - F.col("last_id")).alias("offset")
        )
    )
    return (
        lines.join(materialise_lookup(offsets), ["file_id", "split"])
        .withColumn("line_no", F.col("row_id") + F.col("offset"))
        .drop("split", "row_id", "offset")
    )


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each record with quoted line breaks into one row, keeping its first ``line_no``.

    Assumes RFC 4180 quoting: quotes either enclose fields or are escaped by doubling. A line with
    an odd quote count therefore opens or closes a multiline record, and only the lines of those
    records are shuffled. An unterminated record is left as separate lines.
    """
    file_window = Window.partitionBy("file_id").orderBy("line_no")
    spans = (
        lines.filter(F.regexp_count(decode_utf8(F.col("line")), F.lit('"')) % 2 == 1)
        .select(
            "file_id",
            F.col("line_no").alias("first"),
            F.lead("line_no").over(file_window).alias("last"),
            (F.row_number().over(file_window) % 2 == 1).alias("opens"),
        )
        .filter("opens")
        .select(
            "file_id", "first", F.explode(F.sequence("first", "last")).alias("line_no")
        )
    )
    tagged_df = lines.join(materialise_lookup(spans), ["file_id", "line_no"], "left")
    merged_df = (
        tagged_df.filter(F.isnotnull("first"))
        .groupBy("file_id", "first")
        .agg(F.expr("listagg(line, X'0A') WITHIN GROUP (ORDER BY line_no)"))
    )
    return (
        tagged_df.filter(F.isnull("first"))
        .select("file_id", "line_no", "line")
        .union(merged_df)
    )

"""Load flight and code-list CSV files into stored tables."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from aerolag.functions.flights import is_delayed
from aerolag.functions.text import quoted
from aerolag.plans.models.names import refresh_views
from aerolag.sources.dimension_csv import SOURCE_LINE_COLUMN, parse_dimension_records
from aerolag.sources.flight_csv import (
    ERROR_COLUMNS,
    parse_flight_records,
    validate_records,
    parsed_files,
    read_deliveries,
)
from aerolag.sources.schemas import FLIGHT_RECORD_SCHEMA
from aerolag.sources.tables import read_table
from aerolag.sources.text_files import CsvFiles, merge_multiline_records, read_lines
from aerolag.storage.files import HadoopFileSystem
from aerolag.storage.history import FLIGHTS_TABLE, FlightHistory
from aerolag.storage.scratch import scratch_store, staged
from aerolag.storage.store import Store, empty_dataframe

logger = logging.getLogger(__name__)

CODE_LISTS = ("airlines", "airports")
CSV_QUARANTINE = "flights_csv_rejects"
LOAD_REPORT = "flights_load_report"

_CELL_SCHEMA = (
    "table_name string, line_no bigint, column_name string, data_type string, "
    "text_value string, number_value double"
)


def with_delay_label(flights: DataFrame) -> DataFrame:
    """Add ``is_delayed`` to raw flights, including cancelled ones."""
    return flights.withColumn(
        "is_delayed", is_delayed(F.col("departure_delay")).cast("tinyint")
    )


def store_flights(flights: DataFrame, store: Store) -> DataFrame:
    """Label raw flights, atomically overwrite the history with them and return the stored rows."""
    history = FlightHistory(store)
    history.replace(with_delay_label(flights), flights.count())
    refresh_views(store)
    return history.read()


def load_flight_files(
    csv_dir: str, store: Store, *, reload: bool = False, quoted_breaks: bool = False
) -> None:
    """Load every file and directory matching ``flights*`` via ``store_records``.

    The load is skipped if the flights table exists, unless ``reload`` is set. ``quoted_breaks``
    allows line breaks in quoted fields, at the cost of an extra copy of the lines.
    """
    if _should_skip_load(store, FLIGHTS_TABLE, reload):
        return
    names = HadoopFileSystem(store.spark, csv_dir).find(csv_dir, f"{FLIGHTS_TABLE}*")
    if not names:
        raise FileNotFoundError(f"{csv_dir} holds nothing named {FLIGHTS_TABLE}*")
    paths = [f"{csv_dir}/{name}" for name in names]
    if quoted_breaks:
        load_lines(
            CsvFiles.of_lines(merge_multiline_records(read_lines(store.spark, *paths))),
            store,
        )
    else:
        with parsed_files(store.spark, *paths) as parsed:
            store_records(parsed, store)


def load_lines(files: CsvFiles, store: Store) -> None:
    """Validate files whose lines are already numbered, and load them via ``store_records``."""
    with staged(validate_records(files)) as validated:
        store_records(CsvFiles(files.headers, validated), store)


def store_records(parsed: CsvFiles, store: Store) -> None:
    """Overwrite the history with valid records, quarantine the rest and save a per-file report.

    Each flight gets a ``record_id`` that increases in file and line order. The history is
    overwritten last, so the old version remains until all other writes have completed.
    """
    is_rejected = F.isnotnull("reason")
    reason = F.col("reason")
    max_line_no = F.zeroifnull(F.max("line_no"))
    all_file_ids = parsed.headers.select("file_id")
    report = store.save(
        LOAD_REPORT,
        with_delay_label(parsed.records)
        .unionByName(all_file_ids, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            F.count("line_no").alias("records"),
            (F.count("line_no") - F.count(reason)).alias("loaded_rows"),
            F.count_if(reason == "too_many_fields").alias("too_many_fields"),
            F.count_if(reason == "bad_number").alias("bad_number"),
            F.count_if(~is_rejected & (F.col("is_delayed") == 1)).alias(
                "delayed_flights"
            ),
            # The unpartitioned window is cheap: its input has only one row per file.
            (F.sum(max_line_no).over(Window.orderBy("file_id")) - max_line_no).alias(
                "ids_before"
            ),
        ),
    )
    total, loaded = report.agg(F.sum("records"), F.sum("loaded_rows")).fillna(0).first()
    rejects = parsed.records.filter(is_rejected).select(
        "file_id", "line_no", *ERROR_COLUMNS
    )
    store.table(CSV_QUARANTINE).replace(rejects if loaded < total else rejects.limit(0))
    if loaded < total:
        logger.warning(
            "%d records cannot be loaded; see %s", total - loaded, CSV_QUARANTINE
        )

    record_id = (F.col("ids_before") + F.col("line_no")).alias("record_id")
    valid_records = parsed.records.filter(~is_rejected).join(report, "file_id")
    flights = with_delay_label(
        valid_records.select(record_id, *FLIGHT_RECORD_SCHEMA.names)
    )
    FlightHistory(store).replace(flights, loaded)
    refresh_views(store)


def load_report(store: Store) -> DataFrame:
    """Return the last load's per-file record counts, with the history size as ``table_rows``."""
    table_rows = FlightHistory(store).read().agg(F.count("*")).scalar()
    return (
        store.read(LOAD_REPORT).drop("ids_before").withColumn("table_rows", table_rows)
    )


def load_code_list_files(
    csv_dir: str,
    store: Store,
    names: Sequence[str] = CODE_LISTS,
    *,
    reload: bool = False,
    quoted_breaks: bool = False,
) -> None:
    """Load each code list from ``<name>.csv``, with the same options as ``load_flight_files``."""
    for name in names:
        if not _should_skip_load(store, name, reload):
            lines = read_lines(store.spark, f"{csv_dir}/{name}.csv")
            file = CsvFiles.of_lines(
                merge_multiline_records(lines) if quoted_breaks else lines
            )
            store.table(name).replace(
                parse_dimension_records(file).drop(SOURCE_LINE_COLUMN)
            )


def _should_skip_load(store: Store, name: str, reload: bool) -> bool:
    should_skip = not reload and store.table(name).exists()
    if should_skip:
        logger.info("%s is already loaded; ask for a reload to replace it", name)
    return should_skip


def load_code_lists(lines: DataFrame, store: Store) -> dict[str, DataFrame]:
    """Save one typed table per ``file_name`` in ``lines``, and return the tables by name."""
    tables = {}
    for (file_name,) in (
        lines.filter(F.col("line_no") == 1).select("file_name").collect()
    ):
        name = file_name.removesuffix(".csv")
        file_lines = lines.filter(F.col("file_name") == file_name)
        file = CsvFiles.of_lines(file_lines.withColumnRenamed("file_name", "file_id"))
        tables[name] = store.save(name, parse_dimension_records(file))
    return tables


def _unpivot_code_list(name: str, df: DataFrame) -> DataFrame:
    """Unpivot a loaded code list to one row per record and column."""

    def to_cell(field: StructField) -> Column:
        value = F.col(quoted(field.name))
        null = F.lit(None)
        is_text = field.dataType == StringType()
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            (value if is_text else null).cast("string").alias("text_value"),
            (null if is_text else value).cast("double").alias("number_value"),
        )

    cells = F.array(
        *(to_cell(field) for field in df.schema if field.name != SOURCE_LINE_COLUMN)
    )
    return df.select(
        F.lit(name).alias("table_name"),
        F.col(SOURCE_LINE_COLUMN).alias("line_no"),
        F.inline(cells),
    )


def flights_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered flight files into a typed, labelled table and return the stored rows."""
    labelled = with_delay_label(parse_flight_records(read_deliveries(spark, data_dir)))
    return scratch_store(spark, "load").save("delivered_flights", labelled)


def history_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a stored history from delivered files; report loaded and rejected counts per file."""
    store = scratch_store(spark, "reload")
    store_flights(read_table(spark, data_dir, FLIGHTS_TABLE), store)
    load_lines(read_deliveries(spark, data_dir), store)
    return load_report(store)


def dimension_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each code-list file into a table with an inferred schema; return one row per cell."""
    lines = read_table(spark, data_dir, "dimension_csv_lines")
    tables = load_code_lists(lines, scratch_store(spark, "code-lists"))
    cells = (_unpivot_code_list(name, table) for name, table in tables.items())
    return reduce(
        DataFrame.unionByName,
        cells,
        empty_dataframe(spark, StructType.fromDDL(_CELL_SCHEMA)),
    )

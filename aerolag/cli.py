"""Run the flight-delay jobs. Every command is safe to rerun after an interruption."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from aerolag.catalog import find_queries
from aerolag.learning.prediction import (
    CLASSIFIER_MODEL,
    REGRESSOR_MODEL,
    train_classifier,
    train_regressor,
)
from aerolag.learning.risk_board import prepare_risk_model, run_hourly_pipeline
from aerolag.learning.scoring import score_flight_files
from aerolag.learning.tuning import TUNED_MODEL, tune
from aerolag.plans.features.prior import build_delivery_features
from aerolag.plans.features.weather import read_flights_with_weather
from aerolag.plans.feeds.hourly import run_feeds
from aerolag.plans.feeds.live import expire_positions, live_table
from aerolag.plans.feeds.weather import compact_weather, weather_table
from aerolag.plans.history.flow import load_history, serve_history
from aerolag.plans.models.build import build_models
from aerolag.plans.models.names import open_store
from aerolag.plans.models.publish import ServingStore, publish_tables
from aerolag.plans.models.refresh import refresh_summary
from aerolag.plans.models.staging import stg_flights
from aerolag.plans.models.summary import SUMMARY_TABLE
from aerolag.session import build_session
from aerolag.sources.flight_csv import get_rejected_records
from aerolag.sources.monitored import default_monitored_airports
from aerolag.sources.responses import read_responses
from aerolag.sources.tables import read_table
from aerolag.sources.text_files import CsvFiles, read_lines
from aerolag.storage.database import Database
from aerolag.storage.history import FlightHistory
from aerolag.storage.serving import ServingFolder
from aerolag.storage.store import Store
from aerolag.streaming import aircraft, ingest, scoring, summary, traffic, weather
from aerolag.streaming.landing import read_landing

_WEATHER = "weather_responses"
_STATES = "state_responses"
_MONITORED = "monitored_airports"
# Job name -> (start function, streaming source tables, static lookup tables).
_STREAMS = {
    "weather-ingest": (ingest.start_weather_ingest, [_WEATHER], [_MONITORED]),
    "live-ingest": (ingest.start_live_ingest, [_STATES], []),
    "delay-summary": (summary.start_delay_summary, ["flights"], []),
    "weather-windows": (weather.start_weather_windows, [_WEATHER], [_MONITORED]),
    "weather-changes": (weather.start_weather_changes, [_WEATHER], [_MONITORED]),
    "carrier-traffic": (traffic.start_carrier_traffic, [_STATES], []),
    "airport-board": (traffic.start_airport_board, [_STATES, _WEATHER], [_MONITORED]),
    "latest-positions": (aircraft.start_latest_positions, [_STATES], []),
    "aircraft-sessions": (aircraft.start_aircraft_sessions, [_STATES], []),
    "live-scoring": (scoring.start_live_scoring, [_STATES], ["flights", "airlines"]),
}
_ARGUMENTS = {
    "csv_dir": {"help": "folder with airlines.csv, airports.csv and flights*"},
    "files": {
        "help": "flight CSV file, folder or glob; later names correct earlier ones"
    },
    "store": {"help": "folder of the stored tables"},
    "serving": {"help": "folder or JDBC URL of the serving store"},
    "landing": {"help": "folder with one subfolder of landed files per table"},
    "data_dir": {"help": "store, or folder of NAME.parquet, with the input tables"},
    "job": {"choices": _STREAMS},
    "table": {"help": "name of a stored table"},
    "name": {"help": "name of a query, as shown by the list command"},
    "statement": {"help": "SQL over the store's tables and stg_flights"},
    "--reload": {
        "action": "store_true",
        "help": "replace tables that are already loaded",
    },
    "--quoted-breaks": {
        "action": "store_true",
        "help": "allow line breaks in quoted fields",
    },
    "--model": {
        "choices": ("classifier", "regressor", "tuned", "risk"),
        "default": "classifier",
    },
    "--tuned": {
        "action": "store_true",
        "help": "use the tuned model, with the stored weather",
    },
    "--files-per-batch": {
        "type": int,
        "default": 1000,
        "help": "most landed files in one batch",
    },
    "--tables": {"nargs": "+", "default": [SUMMARY_TABLE], "help": "tables to publish"},
    "--lookups": {"help": "data folder with the tables that the job looks up"},
    "--format": {
        "choices": ("parquet", "json"),
        "default": "parquet",
        "help": "of landed files",
    },
    "--every": {"help": "keep running at this interval, such as '1 hour'"},
    "--output": {
        "help": "new folder to write the result to as Parquet, instead of showing it"
    },
}


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """Load the CSV files once, quarantine the bad records and audit the stored tables."""
    _show(
        load_history(args.csv_dir, Store(spark, args.store), **_get_load_options(args))
    )


def _run_build(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the feature table and the delay summary from the stored flights."""
    store = Store(spark, args.store)
    _show(build_models(FlightHistory(store).read(), store))


def _run_publish(spark: SparkSession, args: Namespace) -> None:
    """Replace tables in the serving store and verify their row counts."""
    print(
        publish_tables(
            Store(spark, args.store),
            _open_serving_store(spark, args.serving),
            args.tables,
        )
    )


def _run_history(spark: SparkSession, args: Namespace) -> None:
    """Load the flight files, build the models and publish the summary in a single run."""
    store = Store(spark, args.store)
    serving = _open_serving_store(spark, args.serving)
    print(serve_history(args.csv_dir, store, serving, **_get_load_options(args)))


def _run_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge newly delivered flight files into the history and refresh the summary."""
    _show(refresh_summary(Store(spark, args.store), _read_flight_files(spark, args)))


def _run_rejects(spark: SparkSession, args: Namespace) -> None:
    """List the rejected records in flight files, with their rejection reasons."""
    _write_or_show(get_rejected_records(_read_flight_files(spark, args)), args)


def _run_train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on the stored flights and save it. Tuned and risk models need weather data."""
    store = Store(spark, args.store)
    match args.model:
        case "classifier":
            train_classifier(stg_flights(spark, store.root)).save(
                store, CLASSIFIER_MODEL
            )
        case "regressor":
            train_regressor(stg_flights(spark, store.root)).save(store, REGRESSOR_MODEL)
        case "tuned":
            _show(tune(read_flights_with_weather(spark, store.root), store))
        case "risk":
            prepare_risk_model(read_flights_with_weather(spark, store.root), store)


def _run_features(spark: SparkSession, args: Namespace) -> None:
    """Enrich the flights in the input files with the statistics stored by the last build."""
    _write_or_show(
        build_delivery_features(
            _read_flight_files(spark, args), Store(spark, args.store)
        ),
        args,
    )


def _run_score(spark: SparkSession, args: Namespace) -> None:
    """Predict delay probabilities for the flights in the input files with a saved classifier."""
    model_name = TUNED_MODEL if args.tuned else CLASSIFIER_MODEL
    _write_or_show(
        score_flight_files(
            _read_flight_files(spark, args), Store(spark, args.store), model_name
        ),
        args,
    )


def _run_feeds(spark: SparkSession, args: Namespace) -> None:
    """Ingest the landed weather and aircraft responses and report each polling run."""
    runs = run_feeds(*_read_feed_inputs(spark, args), Store(spark, args.store))
    _show(runs.orderBy("started_at", ascending=False))


def _run_hourly(spark: SparkSession, args: Namespace) -> None:
    """Ingest both feeds, score the tracked flights with the risk model and publish the board."""
    inputs = (
        *_read_feed_inputs(spark, args),
        _read_lookup_table(spark, args, "airlines"),
    )
    print(
        run_hourly_pipeline(
            *inputs, Store(spark, args.store), _open_serving_store(spark, args.serving)
        )
    )


def _run_expire(spark: SparkSession, args: Namespace) -> None:
    """Remove live positions more than 24 hours older than the latest position."""
    expire_positions(live_table(Store(spark, args.store)))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the weather history files and merge corrections into the flight history."""
    store = Store(spark, args.store)
    if (weather_history := weather_table(store)).exists():
        compact_weather(weather_history)
    if (flight_history := FlightHistory(store)).table.exists():
        flight_history.compact()


def _run_unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders that a table no longer needs."""
    for folder in Store(spark, args.store).table(args.table).unused_folders():
        print(folder)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job until all available data is processed, or on a trigger interval."""
    start_job, source_names, lookup_names = _STREAMS[args.job]
    options = {"file_format": args.format, "files_per_batch": args.files_per_batch}
    streams = (
        read_landing(spark, f"{args.landing}/{name}", name, **options)
        for name in source_names
    )
    lookups = (_read_lookup_table(spark, args, name) for name in lookup_names)
    start_job(
        *streams, *lookups, Store(spark, args.store), every=args.every
    ).awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a query by name."""
    _write_or_show(find_queries()[args.name](spark, args.data_dir), args)


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement against a store's tables and models."""
    open_store(Store(spark, args.store))
    _write_or_show(spark.sql(args.statement), args)


def _get_load_options(args: Namespace) -> dict[str, bool]:
    return {"reload": args.reload, "quoted_breaks": args.quoted_breaks}


def _read_feed_inputs(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Read the landed weather and aircraft responses, and the monitored airports."""
    responses = (
        read_responses(spark, f"{args.landing}/{feed}", feed, args.format)
        for feed in (_WEATHER, _STATES)
    )
    return [*responses, _read_lookup_table(spark, args, _MONITORED)]


def _read_flight_files(spark: SparkSession, args: Namespace) -> CsvFiles:
    return CsvFiles.of_lines(read_lines(spark, args.files))


def _read_lookup_table(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    """Read a table from ``--lookups``, or else the store, seeding default airports if missing."""
    store = Store(spark, args.store)
    if args.lookups is None and name == _MONITORED and not store.table(name).exists():
        store.save(name, default_monitored_airports(spark))
    return read_table(spark, args.lookups or args.store, name)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(truncate=False)


def _open_serving_store(spark: SparkSession, location: str) -> ServingStore:
    return (Database if location.startswith("jdbc:") else ServingFolder)(
        spark, location
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="aerolag", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *arguments: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    load_flags = ("--reload", "--quoted-breaks")
    feed_flags = ("--lookups", "--format")
    add_command("load", _run_load, "csv_dir", "store", *load_flags)
    add_command("build", _run_build, "store")
    add_command("publish", _run_publish, "store", "serving", "--tables")
    add_command("history", _run_history, "csv_dir", "store", "serving", *load_flags)
    add_command("merge", _run_merge, "files", "store")
    add_command("rejects", _run_rejects, "files", "--output")
    add_command("train", _run_train, "store", "--model")
    add_command("features", _run_features, "files", "store", "--output")
    add_command("score", _run_score, "files", "store", "--tuned", "--output")
    add_command("feeds", _run_feeds, "landing", "store", *feed_flags)
    add_command("hourly", _run_hourly, "landing", "store", "serving", *feed_flags)
    add_command("expire", _run_expire, "store")
    add_command("compact", _compact, "store")
    add_command("unused", _run_unused, "store", "table")
    add_command(
        "stream",
        _run_stream,
        "job",
        "landing",
        "store",
        *feed_flags,
        "--every",
        "--files-per-batch",
    )
    add_command("query", _run_query, "name", "data_dir", "--output")
    add_command("sql", _run_sql, "store", "statement", "--output")
    subparsers.add_parser("list", help="List the queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in find_queries().items():
            print(f"{name}: {query.__doc__}")
        return
    if args.command == "query" and args.name not in find_queries():
        parser.error(f"there is no query named {args.name!r}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("aerolag").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)

"""Hourly incremental ingestion of the weather and aircraft feeds."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolag.plans.feeds.live import LIVE_TABLE, append_positions, live_table
from aerolag.plans.feeds.weather import WEATHER_TABLE, weather_table
from aerolag.sources.state_feed import positions
from aerolag.sources.tables import read_table
from aerolag.sources.weather_feed import observations
from aerolag.storage.scratch import cached, scratch_store
from aerolag.storage.store import Store, Table

_LAST_RESPONSE_KEY = "response_id"
_RESPONSE_COLUMNS = ("response_id", "started_at")


def run_feeds(
    weather_responses: DataFrame,
    state_responses: DataFrame,
    airports: DataFrame,
    store: Store,
) -> DataFrame:
    """Ingest the weather and then the live flights; return one row per polling run so far.

    An empty feed reports 0 and does not block the other. Response ids increase in arrival order,
    and each table commits the highest ingested id with its rows as a high-water mark. A run
    therefore parses only new responses, and retries are idempotent.
    """
    weather = weather_table(store)
    live = live_table(store)
    weather_counts = _ingest(
        weather_responses,
        parse=lambda batch: observations(batch, airports, *_RESPONSE_COLUMNS),
        table=weather,
        append=weather.append,
        log=store.table(f"{WEATHER_TABLE}_runs"),
    )
    flight_counts = _ingest(
        state_responses,
        parse=lambda batch: positions(batch, *_RESPONSE_COLUMNS),
        table=live,
        append=partial(append_positions, live=live),
        log=store.table(f"{LIVE_TABLE}_runs"),
    )
    return (
        weather_counts.withColumnRenamed("rows", "observations")
        .unionByName(
            flight_counts.withColumnRenamed("rows", "positions"),
            allowMissingColumns=True,
        )
        .groupBy("started_at")
        .agg(
            F.sum("observations").alias("observations"),
            F.sum("positions").alias("positions"),
        )
        .select(
            "started_at",
            F.lit("success").alias("status"),
            F.zeroifnull("observations").alias("weather_airports"),
            airports.agg(F.count("*")).scalar().alias("airports_total"),
            F.zeroifnull("positions").alias("flights_tracked"),
        )
    )


def _ingest(
    responses: DataFrame,
    *,
    parse: Callable[[DataFrame], DataFrame],
    table: Table,
    append: Callable[..., None],
    log: Table,
) -> DataFrame:
    """Append the rows parsed from new responses, log the row count per run and return the log.

    The log is written last, so it never records a response that the table has not committed.
    """
    new_responses = _filter_new_responses(responses, log)
    (last_id,) = new_responses.agg(F.max("response_id")).first()
    marks = {} if last_id is None else {_LAST_RESPONSE_KEY: last_id}
    with cached(parse(new_responses)) as parsed:
        append(
            _filter_new_responses(parsed, table).drop(*_RESPONSE_COLUMNS), marks=marks
        )
        zero_counts = new_responses.select("started_at", F.lit(0).alias("rows"))
        counts = zero_counts.unionByName(
            parsed.select("started_at", F.lit(1).alias("rows"))
        )
        if log.exists():
            counts = counts.unionByName(log.read())
        run_counts = counts.groupBy("started_at").agg(F.sum("rows").alias("rows"))
        log.append(run_counts, dropping=log.partitions(), marks=marks)
    return log.read()


def _filter_new_responses(df: DataFrame, table: Table) -> DataFrame:
    last_id = table.mark(_LAST_RESPONSE_KEY)
    return df if last_id is None else df.filter(F.col("response_id") > last_id)


def preview_feeds(weather: DataFrame, live: DataFrame, limit: int = 10) -> DataFrame:
    """Return the main columns of the latest ``limit`` rows of each feed, numbered from 1."""

    def get_latest_rows(
        feed: str, df: DataFrame, tiebreaker: str, *columns: str
    ) -> DataFrame:
        order = (F.desc("fetched_at"), F.asc(tiebreaker))
        latest = df.orderBy(*order).limit(limit).withColumn("feed", F.lit(feed))
        row_no = F.row_number().over(Window.partitionBy("feed").orderBy(*order))
        return latest.select("feed", row_no.alias("row_no"), *columns)

    weather_columns = ("airport_code", "temp_f", "weather_main", "wind_speed_mph")
    live_columns = ("callsign", "airline_icao", "latitude", "longitude", "velocity")
    return get_latest_rows(
        "weather", weather, "airport_code", *weather_columns
    ).unionByName(
        get_latest_rows("live", live, "icao24", *live_columns), allowMissingColumns=True
    )


def hourly_feed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both feeds into an empty store and report the row counts of each polling run."""
    return run_feeds(
        read_table(spark, data_dir, "weather_responses"),
        read_table(spark, data_dir, "state_responses"),
        read_table(spark, data_dir, "monitored_airports"),
        scratch_store(spark, "feeds"),
    )


def feed_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest rows of each stored feed, as a sanity check after ingestion."""
    return preview_feeds(
        read_table(spark, data_dir, WEATHER_TABLE),
        read_table(spark, data_dir, LIVE_TABLE),
    )

"""Hourly pipeline from raw feed responses to the dashboard's delay risk board."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.instants import EPOCH, HOUR
from aerolag.learning.inputs import TRACKED_INPUTS
from aerolag.learning.model import DelayModel
from aerolag.learning.prediction import train_classifier
from aerolag.operators.asof import asof_join
from aerolag.operators.grouping import (
    GROUP_NAME,
    aggregate_grouping_sets,
    first_per_key,
    key_columns,
)
from aerolag.plans.features.weather import (
    MAX_OBSERVATION_AGE,
    NUMERIC_READINGS,
    read_flights_with_weather,
)
from aerolag.plans.feeds.hourly import run_feeds
from aerolag.plans.feeds.live import LIVE_TABLE, live_table
from aerolag.plans.feeds.weather import (
    WEATHER_TABLE,
    read_weather_between,
    weather_table,
)
from aerolag.plans.models.publish import ServingStore, publish_tables
from aerolag.plans.reports.live import (
    DESIGNATOR_KEY,
    aggregate_by_flight_number,
    with_flight_designator,
)
from aerolag.sources.tables import read_table
from aerolag.storage.layouts import partition_start
from aerolag.storage.scratch import materialize, scratch_store
from aerolag.storage.serving import ServingFolder
from aerolag.storage.store import Store

RISK_MODEL = "delay_risk_model"
USUAL_ORIGINS_TABLE = "usual_origins"
FLIGHT_RISK_TABLE = "tracked_flight_risk"
BOARD_TABLE = "delay_risk_board"

_DIMENSIONS = {
    "airline": ("airline_iata",),
    "airport": ("origin_airport",),
    "weather": ("weather_main",),
}


def prepare_risk_model(flights_with_weather: DataFrame, store: Store) -> None:
    """Build and save the hourly pipeline's model and usual-origin lookup from flight history."""
    origin = F.col("usual_origin").alias("origin_airport")
    usual_origins = aggregate_by_flight_number(flights_with_weather).select(
        *DESIGNATOR_KEY, origin
    )
    store.table(USUAL_ORIGINS_TABLE).replace(usual_origins)
    train_classifier(flights_with_weather, TRACKED_INPUTS).save(store, RISK_MODEL)


def run_hourly_pipeline(
    weather_responses: DataFrame,
    state_responses: DataFrame,
    monitored_airports: DataFrame,
    airlines: DataFrame,
    store: Store,
    serving: ServingStore,
) -> dict[str, int]:
    """Ingest both feeds, score the tracked flights, and publish the board unless it is empty.

    Does not read the flight history. The scores and board are fully overwritten, so, as with
    ingestion, retries create no duplicates. Returns the verified row count per published table.
    """
    model = DelayModel.load(store, RISK_MODEL)
    run_feeds(weather_responses, state_responses, monitored_airports, store)
    scored = model.score(tracked_flights(store, airlines), "delay_probability")
    store.table(BOARD_TABLE).replace(
        build_risk_board(store.save(FLIGHT_RISK_TABLE, scored))
    )
    return publish_tables(store, serving, [BOARD_TABLE])


def tracked_flights(store: Store, airlines: DataFrame) -> DataFrame:
    """Return each live callsign's last-seen time, usual origin and origin weather as of then."""
    live = live_table(store)
    last_seen = (
        live.read().groupBy("callsign").agg(F.max("fetched_at").alias("seen_at"))
    )
    flights = with_flight_designator(last_seen, airlines).join(
        store.read(USUAL_ORIGINS_TABLE), DESIGNATOR_KEY, "left"
    )
    partition_hours = list(map(partition_start, live.partitions())) or [EPOCH]
    recent_weather = read_weather_between(
        weather_table(store),
        min(partition_hours) - MAX_OBSERVATION_AGE,
        max(partition_hours) + HOUR,
    )
    reading_columns = ("weather_main", *NUMERIC_READINGS)
    observations = first_per_key(
        recent_weather.selectExpr(
            "airport_code AS origin_airport",
            "fetched_at AS observed_at",
            *reading_columns
        ),
        ["origin_airport", "observed_at"],
        list(map(F.asc_nulls_last, reading_columns)),
    )
    return asof_join(
        materialize(flights),
        observations,
        key="origin_airport",
        row_time="seen_at",
        event_time="observed_at",
        max_age=MAX_OBSERVATION_AGE,
        period=HOUR,
    )


def build_risk_board(scored: DataFrame) -> DataFrame:
    """Aggregate flight counts and mean delay probability per airline, origin and weather type."""
    measures = {
        "tracked_flights": F.count("*"),
        "observed_flights": F.count("observed_at"),
        "mean_probability": F.avg("delay_probability"),
    }
    totals = aggregate_grouping_sets(
        scored, _DIMENSIONS, *(expr.alias(name) for name, expr in measures.items())
    )
    dimension_value = F.coalesce(*key_columns(_DIMENSIONS)).alias("dimension_value")
    return totals.select(
        F.col(GROUP_NAME).alias("dimension"), dimension_value, *measures
    )


def feeds_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly pipeline on stored copies of both feeds and return the served risk board."""
    store = scratch_store(spark, "feeds")
    serving = ServingFolder(spark, scratch_store(spark, "serving").root)
    weather_table(store).replace(read_table(spark, data_dir, WEATHER_TABLE))
    live_table(store).replace(read_table(spark, data_dir, LIVE_TABLE))
    prepare_risk_model(read_flights_with_weather(spark, data_dir), store)

    input_tables = (
        "weather_responses",
        "state_responses",
        "monitored_airports",
        "airlines",
    )
    published = run_hourly_pipeline(
        *(read_table(spark, data_dir, name) for name in input_tables), store, serving
    )
    return (serving if published else store).read(BOARD_TABLE)

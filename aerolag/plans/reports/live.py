"""Air traffic reports built from live aircraft positions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.conditions import all_not_null
from aerolag.functions.flights import callsign_carrier, callsign_flight_number
from aerolag.functions.geo import great_circle_km
from aerolag.functions.instants import (
    HOUR,
    floor_timestamp,
    follows_within,
    add_interval,
)
from aerolag.operators.asof import asof_join
from aerolag.operators.grouping import last_per_key
from aerolag.operators.lookup import materialise_lookup
from aerolag.operators.sequences import find_runs
from aerolag.operators.spatial import join_nearest
from aerolag.plans.features.weather import MAX_OBSERVATION_AGE
from aerolag.plans.models.staging import ROUTE, stg_flights
from aerolag.sources.tables import read_table

# An aircraft not seen for longer than this (two hourly polls) is assumed to have landed.
MAX_SIGHTING_GAP = timedelta(minutes=150)
# Join key between parsed callsigns and scheduled flights.
DESIGNATOR_KEY = ["airline_iata", "flight_number"]

_COORDINATE_COLUMNS = ("latitude", "longitude")
# The live table spans only a day or two, so time buckets must be short to split a skewed key.
_PERIOD = timedelta(minutes=15)


def _build_carrier_lookup(airlines: DataFrame) -> DataFrame:
    """Deduplicate airlines by ICAO code, taking the minimum IATA code and the minimum name."""
    return airlines.groupBy(F.col("icao_code").alias("airline_icao")).agg(
        F.min("iata_code").alias("airline_iata"), F.min("airline").alias("airline_name")
    )


def _select_known_positions(live: DataFrame, *columns: str) -> DataFrame:
    return live.filter(all_not_null(_COORDINATE_COLUMNS)).select(
        "icao24", "fetched_at", *_COORDINATE_COLUMNS, *columns
    )


def with_flight_designator(df: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add ``airline_iata`` and ``flight_number`` from ``callsign``, or null where unresolved."""
    callsign = F.col("callsign")
    return (
        df.withColumn("airline_icao", callsign_carrier(callsign))
        .join(_build_carrier_lookup(airlines), "airline_icao", "left")
        .withColumn("flight_number", callsign_flight_number(callsign))
        .select(*df.columns, "airline_iata", "flight_number")
    )


def get_airborne_aircraft(
    live: DataFrame, airlines: DataFrame, lookback: timedelta = HOUR
) -> DataFrame:
    """Return the latest position of each aircraft seen within ``lookback`` of the latest poll."""
    cutoff = live.agg(add_interval(F.max("fetched_at"), -lookback)).scalar()
    state_columns = (*_COORDINATE_COLUMNS, "baro_altitude", "velocity", "fetched_at")
    recent = live.filter(F.col("fetched_at") > cutoff)
    latest = last_per_key(
        recent.select("icao24", "callsign", "airline_icao", *state_columns),
        ["icao24"],
        ["fetched_at"],
    )
    return latest.join(_build_carrier_lookup(airlines), "airline_icao", "left").select(
        "icao24", "callsign", "airline_icao", "airline_name", *state_columns
    )


def aggregate_by_flight_number(flights: DataFrame) -> DataFrame:
    """Compute the flight count, delay rate and most frequent route per flight designator."""
    route_rank = F.when(
        all_not_null(ROUTE), F.struct((-F.col("flights")).alias("rarity"), *ROUTE)
    )
    return (
        flights.dropna(subset=DESIGNATOR_KEY)
        .groupBy(*DESIGNATOR_KEY, *ROUTE)
        .agg(F.count("*").alias("flights"), F.sum("is_delayed").alias("delayed"))
        .groupBy(*DESIGNATOR_KEY)
        .agg(
            F.sum("flights").alias("past_flights"),
            (F.sum("delayed") / F.sum("flights")).alias("past_delay_rate"),
            F.min(route_rank)["origin_airport"].alias("usual_origin"),
            F.min(route_rank)["destination_airport"].alias("usual_destination"),
        )
    )


def join_callsign_history(
    live: DataFrame, airlines: DataFrame, flights: DataFrame
) -> DataFrame:
    """Enrich each live callsign with airline and flight delay rates and its most frequent route."""
    airline_rates = flights.groupBy("airline_iata").agg(
        F.avg("is_delayed").alias("airline_delay_rate")
    )
    return (
        with_flight_designator(live.select("callsign").distinct(), airlines)
        .join(materialise_lookup(airline_rates), "airline_iata", "left")
        .join(
            materialise_lookup(aggregate_by_flight_number(flights)),
            DESIGNATOR_KEY,
            "left",
        )
        .select(
            "callsign",
            *DESIGNATOR_KEY,
            "airline_delay_rate",
            F.zeroifnull("past_flights").alias("past_flights"),
            "past_delay_rate",
            "usual_origin",
            "usual_destination",
        )
    )


def join_nearest_airport_weather(
    live: DataFrame, monitored_airports: DataFrame, weather: DataFrame
) -> DataFrame:
    """Join each distinct position to the nearest monitored airport's weather as of that time."""
    # The live table spans about a day, so most of the weather history is too old to match.
    cutoff = live.agg(add_interval(F.min("fetched_at"), -MAX_OBSERVATION_AGE)).scalar()
    observations = weather.filter(F.col("fetched_at") >= cutoff).select(
        "airport_code",
        F.col("fetched_at").alias("observed_at"),
        "weather_main",
        "wind_speed_mph",
        "visibility_m",
    )
    return asof_join(
        join_nearest(
            _select_known_positions(live), monitored_airports, "airport_code"
        ).drop(*_COORDINATE_COLUMNS),
        observations,
        key="airport_code",
        row_time="fetched_at",
        event_time="observed_at",
        max_age=MAX_OBSERVATION_AGE,
        period=HOUR,
    )


def build_flight_tracks(
    live: DataFrame, max_gap: timedelta = MAX_SIGHTING_GAP
) -> DataFrame:
    """Sessionize positions into flights, split on a callsign change or a gap over ``max_gap``."""

    def is_same_flight(previous: Column, current: Column) -> Column:
        within_max_gap = follows_within(
            previous["fetched_at"], current["fetched_at"], max_gap
        )
        return within_max_gap & (previous["callsign"] == current["callsign"])

    tracks = find_runs(
        _select_known_positions(live, "callsign", "baro_altitude").distinct(),
        key="icao24",
        time="fetched_at",
        continues=is_same_flight,
        step=great_circle_km,
        peak="baro_altitude",
        period=_PERIOD,
    )
    return tracks.select(
        "icao24",
        F.col("first.fetched_at").alias("first_seen"),
        F.col("last.fetched_at").alias("last_seen"),
        "first.callsign",
        F.col("length").alias("positions"),
        F.col("step_total").alias("distance_km"),
        F.col("peak").alias("max_altitude_m"),
    )


def aggregate_traffic_by_cell(live: DataFrame) -> DataFrame:
    """Count aircraft and carriers and average altitude and speed per hour and one-degree cell."""
    return (
        _select_known_positions(live, "airline_icao", "baro_altitude", "velocity")
        .distinct()
        .groupBy(
            floor_timestamp("fetched_at", HOUR).alias("hour_start"),
            F.floor("latitude").try_cast("int").alias("cell_lat"),
            F.floor("longitude").try_cast("int").alias("cell_lon"),
        )
        .agg(
            F.count_distinct("icao24").alias("aircraft"),
            F.count_distinct("airline_icao").alias("carriers"),
            F.avg("baro_altitude").alias("avg_altitude_m"),
            F.avg("velocity").alias("avg_velocity"),
        )
    )


def airborne_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report currently airborne flights with their latest position and airline name."""
    return get_airborne_aircraft(
        read_table(spark, data_dir, "live_flights"),
        read_table(spark, data_dir, "airlines"),
    )


def live_flight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match live callsigns to scheduled flights, with their most frequent route and delay rate."""
    return join_callsign_history(
        read_table(spark, data_dir, "live_flights"),
        read_table(spark, data_dir, "airlines"),
        stg_flights(spark, data_dir),
    )


def live_flight_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each live position with the nearest monitored airport and its weather."""
    table_names = ("live_flights", "monitored_airports", "weather_current")
    return join_nearest_airport_weather(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def live_flight_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build flight tracks from hourly positions, with time range, distance and maximum altitude."""
    return build_flight_tracks(read_table(spark, data_dir, "live_flights"))


def airspace_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate airborne traffic per one-degree grid cell and hour, for a heat map."""
    return aggregate_traffic_by_cell(read_table(spark, data_dir, "live_flights"))

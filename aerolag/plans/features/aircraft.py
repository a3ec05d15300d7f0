"""Aircraft rotation features: inbound legs and delay propagation."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.conditions import holds
from aerolag.functions.instants import MINUTE, follows_within, whole_units_between
from aerolag.operators.grouping import last_per_key
from aerolag.operators.sequences import find_runs, with_last_before
from aerolag.plans.features.timeline import read_timed_flights
from aerolag.plans.models.staging import ROUTE

# Legs scheduled further apart than this are treated as independent.
MAX_LEG_GAP = timedelta(hours=24)

_LEG_KEY = ["tail_number", "scheduled_utc"]
# Legs are scheduled on whole minutes, so an aircraft has at most 43,200 per period.
_PERIOD = timedelta(days=30)
# A leg can have any number of duplicate records, so use a much shorter period to limit skew.
_REPORT_PERIOD = timedelta(hours=12)


def _filter_traceable_flights(flights: DataFrame) -> DataFrame:
    return flights.filter(
        (F.col("tail_number") != "") & F.col("scheduled_utc").isNotNull()
    )


def _deduplicate_legs(flights: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record for each aircraft and scheduled departure time."""
    records = _filter_traceable_flights(flights).select(
        *_LEG_KEY, "record_id", *columns
    )
    return last_per_key(records, _LEG_KEY, ["record_id"])


def _null_unless_delayed(flights: DataFrame, *columns: str) -> DataFrame:
    """Set ``columns`` to null for flights that are not delayed."""
    is_delayed = F.col("is_delayed") == 1
    return flights.withColumns(
        {name: F.when(is_delayed, F.col(name)) for name in columns}
    )


def find_inbound_legs(
    flights: DataFrame, max_gap: timedelta = MAX_LEG_GAP
) -> DataFrame:
    """Find the aircraft's previous leg for each flight with a tail number and scheduled time.

    Duplicate records of a departure share the same inbound leg and are never matched to each other.
    """
    inbound_cols = (
        "record_id",
        "arrival_delay_min",
        "scheduled_time",
        "destination_airport",
    )
    leg_pairs = with_last_before(
        _filter_traceable_flights(flights).select(
            *_LEG_KEY, "origin_airport", *inbound_cols
        ),
        key="tail_number",
        time="scheduled_utc",
        columns=inbound_cols,
        period=_REPORT_PERIOD,
    )
    is_recent = follows_within("previous.scheduled_utc", "scheduled_utc", max_gap)
    gap_minutes = whole_units_between("inbound.scheduled_utc", "scheduled_utc", MINUTE)
    same_airport = holds(
        F.col("inbound.destination_airport") == F.col("origin_airport")
    )
    return leg_pairs.withColumn("inbound", F.when(is_recent, F.col("previous"))).select(
        "record_id",
        F.col("inbound.record_id").alias("inbound_record_id"),
        F.col("inbound.arrival_delay_min").alias("inbound_arrival_delay_min"),
        (gap_minutes - F.col("inbound.scheduled_time").cast("double")).alias(
            "planned_turn_min"
        ),
        F.when(F.isnotnull("inbound"), same_airport).alias("same_airport"),
    )


def find_delay_chains(
    flights: DataFrame, max_gap: timedelta = MAX_LEG_GAP
) -> DataFrame:
    """Find chains of two or more legs linked by a propagated delay, with each chain's root leg."""

    def propagates_delay(prev_leg: Column, curr_leg: Column) -> Column:
        return (
            (prev_leg["is_delayed"] == 1)
            & (curr_leg["is_delayed"] == 1)
            & follows_within(
                prev_leg["scheduled_utc"], curr_leg["scheduled_utc"], max_gap
            )
            & (curr_leg["origin_airport"] == prev_leg["destination_airport"])
            & (curr_leg["late_aircraft_delay_min"] > 0)
        )

    # On-time legs only terminate chains, so null their detail columns to reduce shuffle size.
    # Their record ids are only needed for deduplication and are nulled afterwards.
    detail_cols = (*ROUTE, "delay_minutes", "late_aircraft_delay_min")
    legs = _deduplicate_legs(
        _null_unless_delayed(flights, *detail_cols), "is_delayed", *detail_cols
    )
    chains = find_runs(
        _null_unless_delayed(legs, "record_id"),
        key="tail_number",
        time="scheduled_utc",
        continues=propagates_delay,
        step=lambda prev_leg, curr_leg: curr_leg["late_aircraft_delay_min"],
        period=_PERIOD,
        min_length=2,
    )
    return chains.select(
        F.col("first.record_id").alias("root_record_id"),
        "tail_number",
        F.col("first.origin_airport").alias("root_airport"),
        F.col("first.delay_minutes").alias("root_delay_min"),
        F.col("length").alias("legs"),
        F.col("step_total").alias("knock_on_minutes"),
    )


def inbound_aircraft_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's inbound leg, with its arrival delay and planned turnaround time."""
    return find_inbound_legs(read_timed_flights(spark, data_dir))


def delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace knock-on delays back to the flight that started them."""
    return find_delay_chains(read_timed_flights(spark, data_dir))

"""Origin airport congestion features: traffic and delay rate around each flight's departure."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.conditions import holds
from aerolag.functions.instants import SECOND, follows_within
from aerolag.operators.lookup import materialise_lookup
from aerolag.operators.sequences import MovingSum, with_moving_sums
from aerolag.plans.features.timeline import read_timed_flights

NEARBY_WINDOW = timedelta(minutes=30)
RECENT_WINDOW = timedelta(minutes=120)

_PERIOD = timedelta(days=7)


def compute_origin_congestion(
    df: DataFrame,
    nearby_window: timedelta = NEARBY_WINDOW,
    lookback: timedelta = RECENT_WINDOW,
) -> DataFrame:
    """Count other flights scheduled within ``nearby_window`` and those departed in ``lookback``.

    To avoid a pairwise self-join, flights are counted per airport and minute, the counts are summed
    over both windows, and each flight's own contribution is then subtracted.
    """
    flights = df.dropna(subset="scheduled_utc")
    sums = {
        "scheduled_nearby": MovingSum("scheduled", -nearby_window, nearby_window),
        "left_recently": MovingSum("left", -lookback, -SECOND),
        "left_late_recently": MovingSum("left_late", -lookback, -SECOND),
    }
    traffic = (
        with_moving_sums(
            _count_flights_per_minute(flights),
            key="origin_airport",
            time="minute",
            sums=sums,
            period=_PERIOD,
        )
        .filter(F.col("scheduled") > 0)
        .select("origin_airport", F.col("minute").alias("scheduled_utc"), *sums)
    )

    is_early = F.col("departed_utc") < F.col("scheduled_utc")
    self_count = holds(
        is_early & follows_within("departed_utc", "scheduled_utc", lookback)
    ).cast("int")
    recent_departures = F.col("left_recently") - self_count
    recent_delays = F.col("left_late_recently") - self_count * F.col("is_delayed")
    return flights.join(
        materialise_lookup(traffic), ["origin_airport", "scheduled_utc"], "left"
    ).select(
        "record_id",
        (F.col("scheduled_nearby") - 1).alias("nearby_departures"),
        recent_departures.alias("recent_departures"),
        F.try_divide(recent_delays, recent_departures).alias("recent_delay_rate"),
    )


def _count_flights_per_minute(flights: DataFrame) -> DataFrame:
    """Count scheduled, actual and delayed departures per origin airport and minute."""

    def build_event(time_col: str, is_departure: bool) -> Column:
        return F.struct(
            F.col(time_col).alias("minute"), F.lit(is_departure).alias("is_departure")
        )

    events = F.array(
        build_event("scheduled_utc", False), build_event("departed_utc", True)
    )
    is_actual_departure = F.col("is_departure")
    return (
        flights.select("origin_airport", "is_delayed", F.inline(events))
        .dropna(subset="minute")
        .groupBy("origin_airport", "minute")
        .agg(
            F.count_if(~is_actual_departure).alias("scheduled"),
            F.count_if(is_actual_departure).alias("left"),
            F.count_if(is_actual_departure & (F.col("is_delayed") == 1)).alias(
                "left_late"
            ),
        )
    )


def departure_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the traffic and delays at each flight's origin around its scheduled departure."""
    return compute_origin_congestion(read_timed_flights(spark, data_dir))

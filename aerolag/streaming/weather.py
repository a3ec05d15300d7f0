"""Sliding-window aggregates and condition change detection over the weather stream."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolag.functions.instants import HOUR, floor_timestamp, from_epoch_micros
from aerolag.operators.grouping import first_per_key, last_per_key
from aerolag.operators.sequences import with_previous
from aerolag.sources.tables import read_table
from aerolag.sources.weather_feed import observations
from aerolag.storage.layouts import (
    Partition,
    by_hour,
    by_month,
    hour_partition,
    partition_start,
)
from aerolag.storage.scratch import scratch_store
from aerolag.storage.store import Store, Table
from aerolag.streaming.batches import (
    MicroBatch,
    in_hour_partitions,
    shift_hour_partitions,
    start_job,
)
from aerolag.streaming.landing import replay_table

WINDOWS_TABLE = "weather_windows"
CHANGES_TABLE = "weather_changes"

_OBSERVATION_KEY = ["airport_code", "fetched_at"]
_WINDOW_HOURS = 3


def deduplicate_observations(weather_df: DataFrame) -> DataFrame:
    """Deduplicate observations by airport and timestamp, keeping the first response received."""
    return first_per_key(weather_df, _OBSERVATION_KEY, ["response_id"]).drop(
        "response_id"
    )


def aggregate_sliding_windows(weather_df: DataFrame) -> DataFrame:
    """Aggregate weather per airport over three-hour windows starting at every full UTC hour."""
    metrics = {
        "observations": F.count("*"),
        "avg_temp_f": F.avg("temp_f"),
        "max_wind_mph": F.max("wind_speed_mph"),
        "min_visibility_m": F.min("visibility_m"),
        "max_rain_1h_mm": F.max("rain_1h_mm"),
    }
    return (
        weather_df.groupBy(
            "airport_code", F.window("fetched_at", f"{_WINDOW_HOURS} hours", "1 hour")
        )
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(
            "airport_code",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *metrics,
        )
    )


def find_condition_changes(weather_df: DataFrame) -> DataFrame:
    """Return observations whose condition differs from the airport's previous observation."""
    lagged_df = with_previous(
        weather_df,
        key="airport_code",
        time="fetched_at",
        columns=["weather_main"],
        period=HOUR,
    )
    return lagged_df.filter(
        F.col("weather_main") != F.col("previous.weather_main")
    ).select(
        "airport_code",
        F.col("fetched_at").alias("changed_at"),
        F.col("weather_main").alias("new_condition"),
        F.col("previous.fetched_at").alias("previous_at"),
        F.col("previous.weather_main").alias("previous_condition"),
    )


def start_weather_windows(
    responses: DataFrame,
    monitored: DataFrame,
    store: Store,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the sliding-window table, recomputing the windows that overlap a batch's hours."""
    observations_table = store.table(f"{WINDOWS_TABLE}_evidence", by_hour("fetched_at"))
    windows_table = store.table(WINDOWS_TABLE, by_hour("window_end"))

    def process_batch(batch: MicroBatch) -> None:
        batch_hours = batch.append_to(observations_table)
        window_end_hours = shift_hour_partitions(
            batch_hours, range(1, _WINDOW_HOURS + 1)
        )
        weather_df = deduplicate_observations(
            observations_table.read(
                shift_hour_partitions(window_end_hours, range(-_WINDOW_HOURS, 0))
            )
        )
        windows_df = aggregate_sliding_windows(weather_df).filter(
            in_hour_partitions("window_end", window_end_hours)
        )
        windows_table.append(windows_df, dropping=window_end_hours)

    stream = observations(responses, monitored, "response_id").select(
        *_OBSERVATION_KEY,
        "response_id",
        "temp_f",
        "wind_speed_mph",
        "visibility_m",
        "rain_1h_mm",
    )
    return start_job(WINDOWS_TABLE, stream, store, process_batch, every=every)


def start_weather_changes(
    responses: DataFrame,
    monitored: DataFrame,
    store: Store,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the condition changes table, correcting it for late-arriving responses.

    Only the batch's hours and each airport's next hour with a condition are recomputed. A small
    table of the last condition per airport and hour identifies that next hour and the preceding
    condition, regardless of the gap between an airport's observations.
    """
    observations_table = store.table(f"{CHANGES_TABLE}_evidence", by_hour("fetched_at"))
    last_per_hour_table = store.table(
        f"{CHANGES_TABLE}_closing", by_month("fetched_at", key="airport_code")
    )
    changes_table = store.table(CHANGES_TABLE, by_hour("changed_at"))

    def read_observations(hours: set[Partition]) -> DataFrame:
        return deduplicate_observations(observations_table.read(hours)).dropna(
            subset="weather_main"
        )

    def process_batch(batch: MicroBatch) -> None:
        batch_hours = batch.append_to(observations_table)
        _update_last_observations(
            last_per_hour_table, read_observations(batch_hours), batch_hours
        )
        affected_hours = batch_hours | _find_next_observed_hours(
            last_per_hour_table.read(), batch_hours
        )
        context_df = last_per_hour_table.read().filter(
            ~in_hour_partitions("fetched_at", affected_hours)
        )
        changes_df = find_condition_changes(
            context_df.unionByName(read_observations(affected_hours))
        )
        changes_table.append(
            changes_df.filter(in_hour_partitions("changed_at", affected_hours)),
            dropping=affected_hours,
        )

    stream = observations(responses, monitored, "response_id")
    stream = stream.select(*_OBSERVATION_KEY, "response_id", "weather_main")
    return start_job(CHANGES_TABLE, stream, store, process_batch, every=every)


def _update_last_observations(
    table: Table, weather_df: DataFrame, hours: set[Partition]
) -> None:
    """Upsert each airport's last observation in each of the given hours.

    ``weather_df`` must contain all observations for those hours.
    """
    months = {
        (partition_start(hour).date().replace(day=1).isoformat(),) for hour in hours
    }
    hourly_df = weather_df.withColumn("hour", floor_timestamp("fetched_at", HOUR))
    last_per_hour = last_per_key(
        hourly_df, ["airport_code", "hour"], ["fetched_at"]
    ).drop("hour")
    if table.exists():
        last_per_hour = last_per_hour.unionByName(
            table.read(months).filter(~in_hour_partitions("fetched_at", hours))
        )
    table.append(last_per_hour, dropping=months)


def _find_next_observed_hours(
    last_per_hour: DataFrame, hours: set[Partition]
) -> set[Partition]:
    """Return each airport's next hour with an observation after each of the given hours."""
    if not hours:
        return set()
    hour = floor_timestamp("fetched_at", HOUR)
    previous_hour = F.lag(hour).over(
        Window.partitionBy("airport_code").orderBy("fetched_at")
    )
    is_next_observed = F.exists(
        F.lit(list(map(partition_start, hours))),
        lambda start: (start < hour)
        & (F.isnull("before") | (F.col("before") <= start)),
    )
    next_hours = (
        last_per_hour.withColumn("before", previous_hour)
        .filter(is_next_observed)
        .select(F.unix_micros(hour))
    )
    return {
        hour_partition(from_epoch_micros(micros))
        for (micros,) in next_hours.distinct().collect()
    }


def weather_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sliding three-hour weather metrics per airport, counting duplicate responses once."""
    store = scratch_store(spark, "weather-windows")
    responses = replay_table(spark, data_dir, "weather_responses")
    monitored = read_table(spark, data_dir, "monitored_airports")
    start_weather_windows(responses, monitored, store).awaitTermination()
    return store.read(WINDOWS_TABLE).drop("window_end")


def weather_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's weather condition changes, detected in event-time order."""
    store = scratch_store(spark, "weather-changes")
    responses = replay_table(spark, data_dir, "weather_responses")
    monitored = read_table(spark, data_dir, "monitored_airports")
    start_weather_changes(responses, monitored, store).awaitTermination()
    return store.read(CHANGES_TABLE)

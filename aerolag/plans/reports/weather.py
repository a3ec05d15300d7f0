"""Airport weather reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolag.functions.instants import SECOND, utc_date, utc_hour, whole_units_between
from aerolag.operators.lookup import materialise_lookup
from aerolag.sources.tables import read_table

_PRECIPITATION_COLUMNS = {"rain_mm": "rain_1h_mm", "snow_mm": "snow_1h_mm"}


def get_latest_weather(weather: DataFrame, monitored_airports: DataFrame) -> DataFrame:
    """Return each monitored airport's latest observation and its lag behind the latest overall.

    The latest timestamps are computed from just two columns, then semi-joined to the history.
    """
    latest_timestamps = materialise_lookup(
        weather.groupBy("airport_code").agg(F.max("fetched_at").alias("fetched_at"))
    )
    cutoff, max_fetched_at = (
        latest_timestamps.agg(agg_func("fetched_at")).scalar()
        for agg_func in (F.min, F.max)
    )
    latest_observations = (
        weather.filter(F.col("fetched_at") >= cutoff)
        .join(latest_timestamps, ["airport_code", "fetched_at"], "left_semi")
        .distinct()
    )
    return (
        monitored_airports.select("airport_code")
        .join(latest_observations, "airport_code", "left")
        .withColumn(
            "age_seconds", whole_units_between("fetched_at", max_fetched_at, SECOND)
        )
    )


def aggregate_daily_weather(weather: DataFrame) -> DataFrame:
    """Aggregate deduplicated observations per airport and UTC date.

    Precipitation is reported per hour, so readings are averaged within each hour before being
    summed. Ties for the most frequent condition are broken alphabetically.
    """
    daily_key = ("airport_code", "weather_date")
    hourly_stats = (
        weather.distinct()
        .groupBy(
            "airport_code",
            utc_date("fetched_at").alias("weather_date"),
            utc_hour("fetched_at").alias("hour"),
            "weather_main",
        )
        .agg(
            F.count("*").alias("observations"),
            F.min("temp_f").alias("min_temp_f"),
            F.max("temp_f").alias("max_temp_f"),
            F.max("wind_speed_mph").alias("max_wind_mph"),
            F.min("visibility_m").alias("min_visibility_m"),
            *(
                F.sum(name).alias(f"sum_{name}")
                for name in ("temp_f", *_PRECIPITATION_COLUMNS.values())
            ),
            *(
                F.count(name).alias(f"n_{name}")
                for name in ("temp_f", *_PRECIPITATION_COLUMNS.values())
            ),
        )
        .repartition(*daily_key)
    )

    def hourly_mean_contribution(reading: str) -> Column:
        hourly_count = F.sum(f"n_{reading}").over(
            Window.partitionBy(*daily_key, "hour")
        )
        return F.try_divide(f"sum_{reading}", hourly_count)

    frequency = F.sum("observations").over(
        Window.partitionBy(*daily_key, "weather_main")
    )
    hourly_stats = hourly_stats.withColumns(
        {"frequency": frequency}
        | {
            name: hourly_mean_contribution(reading)
            for name, reading in _PRECIPITATION_COLUMNS.items()
        }
    )
    condition_rank = F.when(
        F.isnotnull("weather_main"), F.struct(-F.col("frequency"), "weather_main")
    )
    return hourly_stats.groupBy(*daily_key).agg(
        F.sum("observations").alias("observations"),
        F.min("min_temp_f").alias("min_temp_f"),
        F.try_divide(F.sum("sum_temp_f"), F.sum("n_temp_f")).alias("avg_temp_f"),
        F.max("max_temp_f").alias("max_temp_f"),
        F.max("max_wind_mph").alias("max_wind_mph"),
        F.min("min_visibility_m").alias("min_visibility_m"),
        *(F.sum(name).alias(name) for name in _PRECIPITATION_COLUMNS),
        F.min_by("weather_main", condition_rank).alias("usual_condition"),
    )


def latest_airport_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest weather observation and its age for each monitored airport."""
    return get_latest_weather(
        read_table(spark, data_dir, "weather_current"),
        read_table(spark, data_dir, "monitored_airports"),
    )


def weather_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the weather history into daily metrics per airport."""
    return aggregate_daily_weather(read_table(spark, data_dir, "weather_current"))

"""Batch scoring of new flights with saved models, and probability calibration checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.learning.inputs import WEATHER_INPUTS
from aerolag.learning.model import DelayModel
from aerolag.learning.prediction import (
    CLASSIFIER_MODEL,
    REGRESSOR_MODEL,
    delay_classifier,
    train_classifier,
    with_predicted_minutes,
)
from aerolag.plans.features.timeline import with_scheduled_utc
from aerolag.plans.features.weather import (
    read_flights_with_weather,
    with_origin_weather,
)
from aerolag.plans.models.staging import ROUTE, stage_delivery, stg_flights
from aerolag.sources.flight_csv import read_deliveries
from aerolag.sources.tables import read_table
from aerolag.sources.text_files import CsvFiles
from aerolag.storage.scratch import scratch_store
from aerolag.storage.store import Store

_FLIGHT_COLUMNS = (
    "year",
    "month",
    "day",
    "airline_iata",
    "flight_number",
    *ROUTE,
    "scheduled_hour",
)


def score_flight_files(
    flight_files: CsvFiles,
    store: Store,
    classifier_name: str = CLASSIFIER_MODEL,
    airports: DataFrame | None = None,
    weather: DataFrame | None = None,
) -> DataFrame:
    """Stage the flight files and predict each flight's delay probability with a saved classifier.

    Classifiers with weather features, such as the tuned model, need ``airports`` and ``weather``,
    which default to the store's tables. Also adds ``predicted_minutes`` if a regressor is saved.
    """
    model = DelayModel.load(store, classifier_name)
    flights = stage_delivery(flight_files, "scheduled_departure")
    if any(
        feature.column not in flights.columns
        for feature in model.inputs.numbers.values()
    ):
        airports = store.read("airports") if airports is None else airports
        weather = store.read("weather_current") if weather is None else weather
        flights = with_origin_weather(with_scheduled_utc(flights, airports), weather)
    scored = model.score(flights, "delay_probability")
    prediction_columns = ["delay_probability"]
    if DelayModel.exists(store, REGRESSOR_MODEL):
        scored = with_predicted_minutes(scored, DelayModel.load(store, REGRESSOR_MODEL))
        prediction_columns.append("predicted_minutes")
    return scored.select(
        "file_id", "line_no", *_FLIGHT_COLUMNS, "is_delayed", *prediction_columns
    )


def compute_calibration(scored: DataFrame, num_bins: int = 20) -> DataFrame:
    """Return the mean ``delay_probability`` and observed delay rate per probability bin.

    Bins have equal width. The two rates agree for a well-calibrated model.
    """
    bin_index = F.least(
        F.floor(F.col("delay_probability") * num_bins), F.lit(num_bins - 1)
    )
    return (
        scored.groupBy(bin_index.alias("band"))
        .agg(
            F.count("*").alias("flights"),
            F.avg("delay_probability").alias("predicted_rate"),
            F.avg("is_delayed").alias("observed_rate"),
        )
        .select(
            (F.col("band") / num_bins).alias("band_start"),
            ((F.col("band") + 1) / num_bins).alias("band_end"),
            "flights",
            "predicted_rate",
            "observed_rate",
        )
        .orderBy("band_start")
    )


def new_flight_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier on the full history, then score the newly delivered flights."""
    store = scratch_store(spark, "scoring")
    train_classifier(stg_flights(spark, data_dir)).save(store, CLASSIFIER_MODEL)
    return score_flight_files(read_deliveries(spark, data_dir), store)


def new_flight_weather_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a weather-aware classifier, then score new flights using recent weather."""
    store = scratch_store(spark, "weather-scoring")
    history = read_flights_with_weather(spark, data_dir)
    train_classifier(history, WEATHER_INPUTS).save(store, CLASSIFIER_MODEL)
    return score_flight_files(
        read_deliveries(spark, data_dir),
        store,
        airports=read_table(spark, data_dir, "airports"),
        weather=read_table(spark, data_dir, "weather_current").union(
            read_table(spark, data_dir, "weather_recent")
        ),
    )


def delay_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the classifier's probabilities with observed delay rates on the held-out flights."""
    return compute_calibration(delay_classifier(spark, data_dir))

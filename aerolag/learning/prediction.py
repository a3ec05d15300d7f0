"""Delay prediction models, trained on earlier flights and applied to later ones."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.learning.evaluation import split_in_time
from aerolag.learning.inputs import SCHEDULE_INPUTS, WEATHER_INPUTS, Inputs
from aerolag.learning.model import DelayModel, TrainingSet, logistic_regression
from aerolag.plans.features.weather import read_flights_with_weather
from aerolag.plans.models.staging import stg_flights
from aerolag.storage.scratch import scratch_store

CLASSIFIER_MODEL = "delay_classifier"
REGRESSOR_MODEL = "delay_minutes_regressor"


def train_classifier(
    flights: DataFrame, inputs: Inputs = SCHEDULE_INPUTS
) -> DelayModel:
    """Train a model of departure delay probability, using schedule features by default."""
    return TrainingSet.of(flights, inputs).fit(logistic_regression())


def train_regressor(flights: DataFrame, inputs: Inputs = SCHEDULE_INPUTS) -> DelayModel:
    """Train a ridge regression of departure delay in minutes, solved in a single pass."""
    estimator = LinearRegression(
        labelCol="delay_minutes", weightCol="flights", regParam=0.01, solver="normal"
    )
    return TrainingSet.of(flights, inputs).fit(estimator)


def with_predicted_minutes(flights: DataFrame, regressor: DelayModel) -> DataFrame:
    """Add ``predicted_minutes``, clipped at 0 to match the non-negative target."""
    scored = regressor.score(flights, "predicted_minutes")
    return scored.withColumn(
        "predicted_minutes", F.greatest("predicted_minutes", F.lit(0.0))
    )


def score_with_and_without_weather(
    train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Add ``base_probability`` and ``weather_probability`` from two otherwise identical models."""
    training_set = TrainingSet.of(train_df, WEATHER_INPUTS)
    base_model = training_set.fit(logistic_regression(), SCHEDULE_INPUTS.columns)
    weather_model = training_set.fit(logistic_regression())
    scored = base_model.predict(weather_model.encode(test_df), "base_probability")
    return weather_model.predict(scored, "weather_probability").select(
        *test_df.columns, "base_probability", "weather_probability"
    )


def delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, then predict each held-out flight's delay probability."""
    train_df, test_df = split_in_time(stg_flights(spark, data_dir))
    model = train_classifier(train_df)
    model.save(scratch_store(spark, "classifier"), CLASSIFIER_MODEL)
    scored = model.score(test_df, "delay_probability")
    return scored.select("record_id", "is_delayed", "delay_probability")


def delay_minutes_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the regressor, then predict each held-out flight's delay in minutes."""
    train_df, test_df = split_in_time(stg_flights(spark, data_dir))
    model = train_regressor(train_df)
    model.save(scratch_store(spark, "regressor"), REGRESSOR_MODEL)
    scored = with_predicted_minutes(test_df, model)
    return scored.select(
        "record_id", "delay_minutes", "is_delayed", "predicted_minutes"
    )


def weather_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out flights that have a weather observation, with and without weather features."""
    flights = read_flights_with_weather(spark, data_dir).filter(
        F.isnotnull("observed_at")
    )
    scored = score_with_and_without_weather(*split_in_time(flights))
    return scored.select(
        "record_id", "is_delayed", "base_probability", "weather_probability"
    )

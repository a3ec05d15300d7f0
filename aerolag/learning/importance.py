"""Feature importance for delay models, measured by feature ablation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.learning.evaluation import evaluate, split_in_time
from aerolag.learning.inputs import WEATHER_INPUTS, WEATHER_NUMBERS, rate_column
from aerolag.learning.model import DelayModel, TrainingSet, logistic_regression
from aerolag.plans.features.weather import read_flights_with_weather
from aerolag.storage.scratch import materialize

_FEATURE_GROUPS = {
    "historical": (
        *map(rate_column, ("airline", "origin", "route", "flight")),
        "log_distance",
    ),
    "calendar": (*map(rate_column, ("hour", "month", "dow")), "hour_of_day", "weekend"),
    "weather": tuple(WEATHER_NUMBERS),
}
_NO_MASKED_FEATURE = ""


def compute_feature_importance(
    model: DelayModel, test_df: DataFrame, fill_values: Mapping[str, float]
) -> DataFrame:
    """Measure how a classifier degrades when each feature is replaced by its ``fill_values`` entry.

    This is model-agnostic and needs no retraining: all masked variants of all held-out flights
    are scored in one pass. Results are sorted by descending importance.
    """
    columns = model.inputs.columns
    masked_feature = F.col("feature")
    masked_df = (
        model.cases(test_df)
        .withColumn("feature", F.explode(F.lit([_NO_MASKED_FEATURE, *columns])))
        .withColumns(
            {
                name: F.when(masked_feature == name, fill_values[name]).otherwise(
                    F.col(name)
                )
                for name in columns
            }
        )
    )
    metrics = materialize(
        evaluate(model.predict(masked_df, "probability"), ["feature"])
    )

    baseline = metrics.filter(masked_feature == _NO_MASKED_FEATURE)
    baseline_auc, baseline_loss = (
        baseline.select(name).scalar() for name in ("auc", "log_loss")
    )
    family = F.coalesce(
        *(
            F.when(masked_feature.isin(*names), group)
            for group, names in _FEATURE_GROUPS.items()
        )
    )
    return (
        metrics.filter(masked_feature != _NO_MASKED_FEATURE)
        .select(
            "feature",
            family.alias("family"),
            (F.col("log_loss") - baseline_loss).alias("log_loss_increase"),
            (baseline_auc - F.col("auc")).alias("auc_decrease"),
            baseline_auc.alias("model_auc"),
            "held_out_flights",
        )
        .orderBy(F.desc("log_loss_increase"), "feature")
    )


def delay_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the delay model's historical, calendar and weather features by importance."""
    train_df, test_df = split_in_time(read_flights_with_weather(spark, data_dir))
    training_set = TrainingSet.of(train_df, WEATHER_INPUTS)
    model = training_set.fit(logistic_regression())
    return compute_feature_importance(
        model, test_df, training_set.means(WEATHER_INPUTS.columns)
    )

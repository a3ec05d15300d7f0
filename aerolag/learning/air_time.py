"""Linear regression of air time on distance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.operators.lookup import materialise_lookup
from aerolag.plans.models.staging import stg_flights

_MIN_FLIGHTS = 3


def fit_air_time(flights: DataFrame) -> DataFrame:
    """Return least-squares coefficients and RMSE per airline; null where data is insufficient.

    RMSE is computed in a second pass. Deriving it from the first-pass moments would cause
    catastrophic cancellation when the fit is good.
    """
    miles = F.col("distance_miles")
    minutes = F.col("air_time_min")
    valid_flights = flights.filter(
        F.isnotnull("airline_iata") & (miles > 0) & (minutes > 0)
    )
    can_fit = (F.count("*") >= _MIN_FLIGHTS) & (F.min(miles) < F.max(miles))
    coefficients = valid_flights.groupBy("airline_iata").agg(
        F.count("*").alias("fitted_flights"),
        F.when(can_fit, F.regr_intercept(minutes, miles)).alias("base_minutes"),
        F.when(can_fit, F.regr_slope(minutes, miles)).alias("minutes_per_mile"),
    )
    residual = minutes - F.col("base_minutes") - F.col("minutes_per_mile") * miles
    return (
        valid_flights.join(materialise_lookup(coefficients), "airline_iata")
        .groupBy("airline_iata")
        .agg(
            *(F.max(name).alias(name) for name in coefficients.columns[1:]),
            F.round(F.sqrt(F.avg(residual * residual)), 6).alias("rmse_minutes"),
        )
    )


def air_time_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each airline's air time against distance, to estimate routes that have no history."""
    return fit_air_time(stg_flights(spark, data_dir))

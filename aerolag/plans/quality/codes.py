"""Repair inconsistent codes that split one airline or airport across several groups.

Codes may be padded or lowercase, and some airports are reported as five-digit numeric IDs. No
reference table covers these IDs, so the mapping is inferred from the flight data, relying on a
flight number serving the same route from day to day.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.text import strip_whitespace
from aerolag.operators.grouping import first_per_key
from aerolag.operators.lookup import materialise_lookup
from aerolag.plans.models.staging import ROUTE, stage_flights
from aerolag.plans.models.summary import delay_summary, sort_by_delay_rate
from aerolag.sources.tables import read_table
from aerolag.storage.scratch import materialize

_AIRPORT_NUMBER_PATTERN = r"^[0-9]{5}\z"
_SERVICE_KEY = ["airline", "flight_number"]
_SERVICE_ENDPOINT_KEY = [*_SERVICE_KEY, "end"]


def with_normalised_codes(flights_df: DataFrame) -> DataFrame:
    """Trim and uppercase the airline and airport codes of raw flights, converting blanks to null."""
    normalised_cols = {
        name: F.upper(strip_whitespace(F.col(name))) for name in ("airline", *ROUTE)
    }
    return flights_df.withColumns(
        {name: F.nullif(code, F.lit("")) for name, code in normalised_cols.items()}
    )


def build_airport_crosswalk(flights_df: DataFrame) -> DataFrame:
    """Map each ``airport_number`` to its most likely ``airport_code`` by plurality vote.

    Each occurrence of a numeric ID (counted in ``uses``) votes for the most frequent code, if any,
    for the same airline, flight number and route endpoint. ``agreement`` is the selected code's
    share of the ``votes``. Ties are broken by ascending code.
    """
    code_counts_df = materialize(
        with_normalised_codes(flights_df)
        .unpivot(_SERVICE_KEY, ROUTE, "end", "code")
        .groupBy(*_SERVICE_ENDPOINT_KEY, "code")
        .agg(F.count("*").alias("uses"))
    )
    is_numeric_id = F.col("code").rlike(_AIRPORT_NUMBER_PATTERN)
    top_codes_df = first_per_key(
        code_counts_df.filter(~is_numeric_id),
        _SERVICE_ENDPOINT_KEY,
        [F.desc("uses"), "code"],
    )
    candidate_counts_df = (
        code_counts_df.filter(is_numeric_id)
        .join(
            top_codes_df.select(
                *_SERVICE_ENDPOINT_KEY, F.col("code").alias("candidate")
            ),
            _SERVICE_ENDPOINT_KEY,
            "left",
        )
        .groupBy(F.col("code").alias("airport_number"), "candidate")
        .agg(F.sum("uses").alias("uses"))
    )
    votes = F.when(F.isnotnull("candidate"), F.col("uses")).otherwise(0)
    return candidate_counts_df.groupBy("airport_number").agg(
        F.min_by("candidate", F.struct(-votes, "candidate")).alias("airport_code"),
        F.sum("uses").alias("uses"),
        F.sum(votes).alias("votes"),
        F.try_divide(F.max(votes), F.sum(votes)).alias("agreement"),
    )


def repair_codes(flights_df: DataFrame, min_agreement: float = 0.75) -> DataFrame:
    """Normalise raw codes and replace numeric airport IDs whose mapping meets ``min_agreement``."""
    crosswalk_df = build_airport_crosswalk(flights_df).filter(
        F.col("agreement") >= min_agreement
    )
    lookup_df = materialise_lookup(
        crosswalk_df.select("airport_number", "airport_code")
    )
    repaired_df = with_normalised_codes(flights_df)
    for airport_col in ROUTE:
        repaired_df = (
            repaired_df.join(
                lookup_df, F.col(airport_col) == F.col("airport_number"), "left"
            )
            .withColumn(airport_col, F.coalesce("airport_code", airport_col))
            .select(*flights_df.columns)
        )
    return repaired_df


def airport_number_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the airport code for each five-digit airport ID in the flights table."""
    return build_airport_crosswalk(read_table(spark, data_dir, "flights"))


def repaired_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delay summary using canonical airline and airport codes."""
    repaired_df = repair_codes(read_table(spark, data_dir, "flights"))
    return sort_by_delay_rate(delay_summary(stage_flights(repaired_df)))

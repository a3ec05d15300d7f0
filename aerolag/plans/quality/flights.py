"""Data quality checks for flight records and reconciliation of dropped rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.conditions import all_not_null, first_failed_check
from aerolag.functions.flights import hhmm_to_minutes, flight_date, is_delayed
from aerolag.operators.grouping import GROUP_NAME, aggregate_grouping_sets
from aerolag.plans.history.load import CSV_QUARANTINE
from aerolag.plans.models.staging import ROUTE, date_validation_rules
from aerolag.sources.flight_csv import read_deliveries, get_rejected_records
from aerolag.sources.tables import read_table
from aerolag.storage.scratch import scratch_store

_SUM_TOLERANCE_MIN = 0.5
_FLIGHT_PHASES = ("taxi_out", "air_time", "taxi_in")
_RAW_DELAY_CAUSE_COLUMNS = (
    "air_system_delay",
    "security_delay",
    "airline_delay",
    "late_aircraft_delay",
    "weather_delay",
)


def reconcile_staging(flights_df: DataFrame) -> DataFrame:
    """Aggregate raw flights and delays by airline and staging outcome (kept, or the drop reason)."""
    cancelled = F.col("cancelled")
    checks = {
        "cancelled": ~cancelled.eqNullSafe(1),
        "unknown_status": cancelled == 0,
        **date_validation_rules(),
    }
    outcome = F.coalesce(first_failed_check(checks), F.lit("kept"))
    return flights_df.groupBy(
        F.trim("airline").alias("airline_iata"), outcome.alias("outcome")
    ).agg(
        F.count("*").alias("row_count"),
        F.sum(is_delayed(F.col("departure_delay"))).alias("delayed_flights"),
        F.avg("departure_delay").alias("avg_departure_delay"),
    )


def consistency_rules() -> dict[str, Column]:
    """Return row-level consistency rules for raw flights. A rule is null if any input is null."""

    def sum_matches_total(component_cols: tuple[str, ...], total_col: str) -> Column:
        difference = sum(F.col(name).cast("double") for name in component_cols) - F.col(
            total_col
        )
        return F.abs(difference) <= _SUM_TOLERANCE_MIN

    departure_hhmm = F.col("scheduled_departure")
    return {
        "calendar_date": F.when(
            all_not_null(["year", "month", "day"]), flight_date().isNotNull()
        ),
        "weekday": F.weekday(flight_date()) + 1 == F.col("day_of_week"),
        "scheduled_clock": F.when(
            departure_hhmm.isNotNull(), hhmm_to_minutes(departure_hhmm).isNotNull()
        ),
        "air_time_positive": F.col("air_time") > 0,
        "elapsed_sum": sum_matches_total(_FLIGHT_PHASES, "elapsed_time"),
        "cause_sum": sum_matches_total(_RAW_DELAY_CAUSE_COLUMNS, "arrival_delay"),
    }


def find_rule_violations(flights_df: DataFrame) -> DataFrame:
    """Return one row per raw flight and violated consistency rule."""
    violations = F.array(
        *(F.when(~is_valid, rule) for rule, is_valid in consistency_rules().items())
    )
    return flights_df.select("record_id", F.explode(violations).alias("rule")).dropna(
        subset="rule"
    )


def find_unmatched_codes(
    flights_df: DataFrame, airlines_df: DataFrame, airports_df: DataFrame
) -> DataFrame:
    """Find trimmed codes that are missing from the reference tables, with row counts per column."""
    code_cols = ("airline", *ROUTE)
    code_counts_df = aggregate_grouping_sets(
        flights_df.withColumns({name: F.trim(name) for name in code_cols}),
        {name: (name,) for name in code_cols},
        F.count("*").alias("row_count"),
        F.min("record_id").alias("first_record_id"),
    ).select(
        F.col(GROUP_NAME).alias("column_name"),
        F.coalesce(*code_cols).alias("code"),
        "row_count",
        "first_record_id",
    )

    def get_valid_codes(reference_df: DataFrame, *column_names: str) -> DataFrame:
        column_name = F.explode(F.lit(list(column_names))).alias("column_name")
        return reference_df.select(column_name, F.col("iata_code").alias("code"))

    valid_codes_df = get_valid_codes(airlines_df, "airline").union(
        get_valid_codes(airports_df, *ROUTE)
    )
    return code_counts_df.join(valid_codes_df, ["column_name", "code"], "left_anti")


def flights_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine delivered records that fail to load, with source location and rejection reason."""
    rejected_df = get_rejected_records(read_deliveries(spark, data_dir))
    return scratch_store(spark, "quarantine").save(CSV_QUARANTINE, rejected_df)


def staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw flights with staging, counting retained rows and dropped rows by reason."""
    return reconcile_staging(read_table(spark, data_dir, "flights"))


def flight_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies within raw flight records that staging does not check for."""
    return find_rule_violations(read_table(spark, data_dir, "flights"))


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the airline and airport codes used by flights but missing from the reference tables."""
    return find_unmatched_codes(
        *(
            read_table(spark, data_dir, name)
            for name in ("flights", "airlines", "airports")
        )
    )

"""Incrementally refresh the delay summary as deliveries are merged into the flight history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.plans.history.load import store_flights
from aerolag.plans.history.merge import plan_merge
from aerolag.plans.models.names import refresh_views
from aerolag.plans.models.staging import stage_flights
from aerolag.plans.models.summary import (
    SUMMARY_KEY,
    SUMMARY_TABLE,
    aggregate_by_dimension,
    summary_from_totals,
    sort_by_delay_rate,
)
from aerolag.sources.flight_csv import read_deliveries
from aerolag.sources.schemas import FLIGHT_RECORD_SCHEMA
from aerolag.sources.tables import read_table
from aerolag.sources.text_files import CsvFiles
from aerolag.storage.history import FlightHistory
from aerolag.storage.scratch import scratch_store
from aerolag.storage.store import Store

TOTALS_TABLE = "delay_summary_totals"

_COUNT_COLUMNS = ("total_flights", "delayed_flights", "measured_flights")
# Delays are stored as floats with 24 significant bits; the extra bit covers rounding error in log2.
_SIGNIFICANT_BITS = 25


def compute_exact_totals(staged_df: DataFrame, sign: Column | int = 1) -> DataFrame:
    """Compute additive totals without rounding error. Rows with a ``sign`` of -1 are subtracted.

    Delays of the same binary magnitude are integer multiples of ``2 ** scale``. They are summed as
    integer ``delay_units`` per scale, so correcting even an extreme outlier leaves no residual error.
    """
    sign = F.lit(sign)
    delay = F.col("departure_delay_min")
    exponent = F.floor(F.log2(F.nullifzero(F.abs(delay))))
    delay_units = (delay / F.pow(F.lit(2.0), "scale")).cast("bigint")
    return aggregate_by_dimension(
        staged_df.withColumn("scale", F.zeroifnull(exponent) - _SIGNIFICANT_BITS),
        F.sum(sign).alias("total_flights"),
        F.sum(sign * F.col("is_delayed")).alias("delayed_flights"),
        F.sum(sign * delay.isNotNull().cast("int")).alias("measured_flights"),
        F.sum(sign * delay_units).alias("delay_units"),
        and_by=("scale",),
    )


def summarize_history(store: Store) -> DataFrame:
    """Rebuild the summary from the full history and save the totals for incremental refreshes."""
    history = FlightHistory(store)
    totals_df = compute_exact_totals(stage_flights(history.read()))
    store.save(TOTALS_TABLE, _with_history_state(totals_df, history.state()))
    return _save_summary(store)


def refresh_summary(store: Store, delivery_files: CsvFiles) -> DataFrame:
    """Merge delivery files into the history and apply the changes to the summary incrementally.

    Totals for both the pre-merge and post-merge states are saved before the merge is committed, so
    a run that follows a failure always finds totals matching the current history. A full rebuild
    is only needed if totals are missing or another job has modified the history.
    """
    history = FlightHistory(store)
    if not store.table(TOTALS_TABLE).exists() or _read_current_totals(store).isEmpty():
        summarize_history(store)
    current_totals_df = _read_current_totals(store)

    merge = plan_merge(store, delivery_files)
    if merge.changes:
        added_df = merge.incoming.select(
            *FLIGHT_RECORD_SCHEMA.names, F.lit(1).alias("sign")
        )
        removed_df = merge.replaced.select(
            *FLIGHT_RECORD_SCHEMA.names, F.lit(-1).alias("sign")
        )
        post_merge_df = (
            compute_exact_totals(
                stage_flights(added_df.union(removed_df), "sign"), F.col("sign")
            )
            .unionByName(current_totals_df)
            .groupBy(*SUMMARY_KEY, "scale")
            .agg(
                *(F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, "delay_units"))
            )
            .filter(F.col("total_flights") > 0)
        )
        pre_merge_df = _with_history_state(current_totals_df, history.state())
        store.save(
            TOTALS_TABLE,
            _with_history_state(post_merge_df, merge.state_after).unionByName(
                pre_merge_df
            ),
        )
        merge.commit()
    return _save_summary(store)


def _with_history_state(totals_df: DataFrame, state: str) -> DataFrame:
    return totals_df.withColumn("history_state", F.lit(state))


def _read_current_totals(store: Store) -> DataFrame:
    is_current = F.col("history_state") == FlightHistory(store).state()
    return store.read(TOTALS_TABLE).filter(is_current).drop("history_state")


def _save_summary(store: Store) -> DataFrame:
    delay_sum = F.sum(F.col("delay_units") * F.pow(F.lit(2.0), "scale")).alias(
        "delay_sum"
    )
    count_exprs = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    totals_df = (
        _read_current_totals(store).groupBy(*SUMMARY_KEY).agg(*count_exprs, delay_sum)
    )
    summary_df = store.save(SUMMARY_TABLE, summary_from_totals(totals_df))
    refresh_views(store)
    return sort_by_delay_rate(summary_df)


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary from a scratch copy of the history, then refresh it with the deliveries."""
    store = scratch_store(spark, "refresh")
    store_flights(read_table(spark, data_dir, "flights"), store)
    summarize_history(store)
    return refresh_summary(store, read_deliveries(spark, data_dir))

"""Skew-resistant window operators over each key's time-ordered rows.

A window partitioned only by key would send a hot key to a single task. These operators partition by
key and time period, then resolve the period boundaries in a second pass using at most two rows per
period. That second pass is bounded by the number of periods rather than the number of rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aerolag.functions.conditions import holds
from aerolag.functions.instants import (
    SECOND,
    follows_within,
    period_number,
    add_interval,
)

# An expression over two consecutive rows, passed as (previous, current) structs.
LinkCondition = Callable[[Column, Column], Column]


def with_previous(
    df: DataFrame, *, key: str, time: str, columns: Sequence[str], period: timedelta
) -> DataFrame:
    """Add a ``previous`` struct with the time and ``columns`` of the key's preceding row.

    The lookback is unbounded. Timestamps must be unique within each key.
    """
    lagged = F.lag(F.struct(time, *columns))
    period_window = Window.partitionBy(key, period_number(time, period)).orderBy(time)
    flagged = df.withColumns(
        {
            "previous": lagged.over(period_window),
            "_closes": F.lead(time).over(period_window).isNull(),
        }
    )
    # A key's boundary rows share one window partition; interior rows already have ``previous``.
    is_boundary = F.col("previous").isNull() | F.col("_closes")
    boundary_window = Window.partitionBy(
        key, F.when(~is_boundary, period_number(time, period))
    ).orderBy(time)
    previous = F.coalesce("previous", lagged.over(boundary_window))
    return flagged.select(*df.columns, previous.alias("previous"))


def with_last_before(
    df: DataFrame, *, key: str, time: str, columns: Sequence[str], period: timedelta
) -> DataFrame:
    """Like ``with_previous``, but allow duplicate timestamps, which get the same ``previous``.

    Ties at the latest earlier timestamp go to the row with the greatest ``columns``.
    """
    row = F.struct(time, *columns)

    def get_previous_row(bucket: Column) -> Column:
        window = Window.partitionBy(key, bucket).orderBy("_micros")
        return F.max(row).over(window.rangeBetween(Window.unboundedPreceding, -1))

    bucketed = df.withColumns(
        {"_period": period_number(time, period), "_micros": F.unix_micros(time)}
    )
    is_last = row == F.max(row).over(Window.partitionBy(key, "_period"))
    flagged = bucketed.withColumns(
        {"previous": get_previous_row(F.col("_period")), "_closes": is_last}
    )
    is_boundary = F.col("previous").isNull() | F.col("_closes")
    previous = F.coalesce(
        "previous", get_previous_row(F.when(~is_boundary, F.col("_period")))
    )
    return flagged.select(*df.columns, previous.alias("previous"))


def find_runs(
    df: DataFrame,
    *,
    key: str,
    time: str,
    continues: LinkCondition,
    period: timedelta,
    step: LinkCondition | None = None,
    peak: str | None = None,
    min_length: int = 1,
) -> DataFrame:
    """Aggregate each maximal run of consecutive rows that satisfy ``continues`` (gaps and islands).

    Returns the key, the run's ``first`` and ``last`` rows as structs, its ``length``,
    ``step_total`` (the sum of ``step`` over consecutive row pairs) and the maximum of the ``peak``
    column. Timestamps must be unique within each key.
    """
    row = F.struct(*(name for name in df.columns if name != key))
    period_window = Window.partitionBy(key, "_lane").orderBy(time)
    bucketed = df.withColumn("_lane", period_number(time, period)).withColumns(
        {
            "_opens": F.lag(time).over(period_window).isNull(),
            "_closes": F.lead(time).over(period_window).isNull(),
        }
    )
    # Build the struct after the shuffle to avoid shuffling each row's timestamp twice.
    single_row_runs = bucketed.select(
        key,
        "_lane",
        "_opens",
        "_closes",
        F.col(time).alias("_start"),
        row.alias("first"),
    )
    single_row_runs = single_row_runs.withColumns(
        {
            "last": F.col("first"),
            "length": F.lit(1),
            "step_total": F.lit(0.0),
            "peak": F.col("first")[peak] if peak else F.lit(None).cast("double"),
        }
    )
    is_boundary = F.col("_opens") | F.col("_closes")
    has_min_length = F.col("length") >= min_length
    partial_runs = _merge_partial_runs(
        single_row_runs, key, continues, step, wanted=is_boundary | has_min_length
    )

    # A key's boundary runs share one window partition; interior runs are already complete.
    partial_runs = partial_runs.withColumn(
        "_lane", F.when(~is_boundary, F.col("_lane"))
    )
    runs = _merge_partial_runs(
        partial_runs,
        key,
        lambda a, b: F.col("_opens") & continues(a, b),
        step,
        wanted=has_min_length,
    )
    return runs.select(key, "first", "last", "length", "step_total", "peak")


def _merge_partial_runs(
    runs: DataFrame,
    key: str,
    continues: LinkCondition,
    step: LinkCondition | None,
    wanted: Column,
) -> DataFrame:
    """Merge consecutive partial runs that satisfy ``continues`` within each key and ``_lane``.

    Only results matching the ``wanted`` predicate are kept. Runs with nothing to merge are filtered
    before the aggregation, which has to sort its entire input.
    """
    window = Window.partitionBy(key, "_lane").orderBy("_start")
    prev, curr = F.col("_before"), F.col("first")
    step_value = (
        F.when(F.col("_joins"), step(prev, curr)).otherwise(0.0) if step else F.lit(0.0)
    )
    return (
        runs.withColumn("_before", F.lag("last").over(window))
        .withColumn("_joins", prev.isNotNull() & holds(continues(prev, curr)))
        .withColumns(
            {
                "_run": F.count_if(~F.col("_joins")).over(_cumulative_window(window)),
                "_next_joins": F.lead("_joins").over(window),
            }
        )
        .filter(F.col("_joins") | F.col("_next_joins") | wanted)
        .groupBy(key, "_lane", "_run")
        .agg(
            F.min("_start").alias("_start"),
            F.min_by("first", "_start").alias("first"),
            F.max_by("last", "_start").alias("last"),
            F.sum("length").alias("length"),
            F.sum(F.col("step_total") + step_value).alias("step_total"),
            F.max("peak").alias("peak"),
            F.max("_opens").alias("_opens"),
            F.max("_closes").alias("_closes"),
        )
        .filter(wanted)
    )


def activity_slots(
    df: DataFrame, *, key: str, time: str, max_gap: timedelta
) -> DataFrame:
    """Bucket each key's timestamps into slots and sessionize on gaps longer than ``max_gap``.

    Slots are ``max_gap`` wide, so such gaps only occur between slots and only the slots need
    sorting. Returns the key, ``slot``, its ``first_seen`` and ``last_seen``, ``silent_since``
    (the last timestamp before a gap that ends in this slot, otherwise null) and ``session_start``
    (the first timestamp after the most recent gap).
    """
    window = Window.partitionBy(key).orderBy("slot")
    is_new_session = ~holds(follows_within("_before", "first_seen", max_gap))
    session_start = F.max(F.when(is_new_session, F.col("first_seen"))).over(
        _cumulative_window(window)
    )
    return (
        df.groupBy(key, period_number(time, max_gap).alias("slot"))
        .agg(F.min(time).alias("first_seen"), F.max(time).alias("last_seen"))
        .withColumn("_before", F.lag("last_seen").over(window))
        .withColumn("silent_since", F.when(is_new_session, F.col("_before")))
        .withColumn("session_start", session_start)
        .drop("_before")
    )


@dataclass(frozen=True)
class MovingSum:
    """A sum of ``column`` over the inclusive range ``start`` to ``end``, relative to row time."""

    column: str
    start: timedelta
    end: timedelta


def with_moving_sums(
    df: DataFrame,
    *,
    key: str,
    time: str,
    sums: Mapping[str, MovingSum],
    period: timedelta,
) -> DataFrame:
    """Add per-key moving sums of count columns at one-second resolution; empty frames sum to 0.

    Rows near a period boundary are replicated into the adjacent periods that need them.
    """
    lookback = max(timedelta(0), *(-spec.start for spec in sums.values()))
    lookahead = max(timedelta(0), *(spec.end for spec in sums.values()))
    target_periods = F.sequence(
        period_number(add_interval(time, -lookahead), period),
        period_number(add_interval(time, lookback), period),
    )
    period_window = Window.partitionBy(key, "_period").orderBy("_second")

    def prefix_sum(column: str, offset: timedelta) -> Column:
        frame = period_window.rangeBetween(Window.unboundedPreceding, offset // SECOND)
        return F.coalesce(F.sum(column).over(frame), F.lit(0))

    # Spark recomputes a sliding frame for every row, but updates an expanding frame incrementally.
    def moving_sum(spec: MovingSum) -> Column:
        return prefix_sum(spec.column, spec.end) - prefix_sum(
            spec.column, spec.start - SECOND
        )

    return (
        df.select("*", F.unix_seconds(time).alias("_second"))
        .withColumn("_period", F.explode(target_periods))
        .withColumns({name: moving_sum(spec) for name, spec in sums.items()})
        .filter(F.col("_period") == period_number(time, period))
        .drop("_period", "_second")
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

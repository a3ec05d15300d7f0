"""Aggregations that combine rows map-side before the shuffle, so hot keys do not cause skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolag.functions.conditions import all_not_null

# Maps each grouping set's name to its key columns.
Groupings = Mapping[str, Sequence[str]]

GROUP_NAME = "group_name"


def key_columns(groupings: Groupings) -> list[str]:
    """Return the distinct key columns across all grouping sets."""
    return list(dict.fromkeys(key for keys in groupings.values() for key in keys))


def aggregate_grouping_sets(
    df: DataFrame, groupings: Groupings, *measures: Column
) -> DataFrame:
    """Aggregate by multiple grouping sets in a single scan.

    Returns ``group_name``, all key columns (null if not in the row's grouping set) and the
    measures. A row with a null key is excluded only from the grouping sets that use that key.
    """
    columns = key_columns(groupings)
    aggregated = df.groupingSets(
        [list(keys) for keys in groupings.values()], *columns
    ).agg(F.grouping_id().alias("_grouping"), *measures)

    def in_grouping(keys: Sequence[str]) -> Column:
        bitmask = sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in keys
        )
        return (F.col("_grouping") == bitmask) & all_not_null(keys)

    group_name = F.coalesce(
        *(F.when(in_grouping(keys), name) for name, keys in groupings.items())
    )
    labelled = aggregated.select(group_name.alias(GROUP_NAME), "*").drop("_grouping")
    return labelled.filter(F.col(GROUP_NAME).isNotNull())


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Spark applies the window group limit before the shuffle, so each task emits one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by the ``order_by`` columns."""
    return first_per_key(df, keys, [F.desc(name) for name in order_by])

"""Helpers for combining predicates and reporting failed checks."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions, F.lit(True))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all the columns are non-null."""
    return all_of(F.col(name).isNotNull() for name in columns)


def holds(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that is false or null; null if all pass."""
    return F.coalesce(
        *(F.when(~holds(condition), name) for name, condition in checks.items())
    )

"""Physical table layouts for partition pruning and data skipping."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.functions.instants import utc_date, utc_hour

# Partition column values, as they appear in directory names.
Partition = tuple[str, ...]


@dataclass(frozen=True)
class Layout:
    """Partitioning, clustering and sort order of a table.

    ``partition_by`` columns become directories. Rows with equal ``cluster_by`` values go to the
    same files, which are sorted by the SQL expressions in ``sort_by`` so that readers can skip
    files and pages using Parquet statistics. ``derived`` partition columns are computed on write
    and hidden on read. ``options`` are passed to the Parquet writer.
    """

    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort for writing, coalescing small partitions and splitting skewed ones."""
        if self.derived:
            df = df.withColumns(
                {name: derive() for name, derive in self.derived.items()}
            )
        rebalance_cols = (*self.partition_by, *self.cluster_by)
        if rebalance_cols:
            df = df.hint("rebalance", *rebalance_cols)
        # Precompute sort expressions as columns to avoid evaluating them on every comparison.
        aliases = {
            key: f"_key{n}"
            for n, key in enumerate(self.sort_by)
            if not key.isidentifier()
        }
        keyed_df = df.select(
            "*", *(F.expr(key).alias(name) for key, name in aliases.items())
        )
        sort_cols = [
            aliases.get(key, key) for key in (*self.partition_by, *self.sort_by)
        ]
        return (
            keyed_df.sortWithinPartitions(*sort_cols).drop(*aliases.values())
            if sort_cols
            else df
        )


DEFAULT_LAYOUT = Layout()
# A page is the smallest unit a Parquet reader can skip, and holds 20,000 rows by default.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


def interleaved_sql(*exprs: str, bits: int) -> str:
    """Build a locality-preserving SQL sort key by interleaving the bits of integer expressions.

    The key is the Gray code rank of the interleaved bits, so consecutive keys differ in only one
    dimension. Values are clamped to the range that fits in ``bits``.
    """

    def build_rank_lookup(expr: str, bit_offset: int) -> str:
        ranks = [0]
        for bit in range(bit_offset, bits * len(exprs), len(exprs)):
            ranks += [rank ^ (2 << bit) - 1 for rank in ranks]
        lookup_array = f"array({', '.join(map(str, ranks))})"
        return f"{lookup_array}[least(greatest({expr}, 0), {len(ranks) - 1})]"

    return " ^ ".join(
        build_rank_lookup(expr, bit_offset)
        for bit_offset, expr in enumerate(reversed(exprs))
    )


def by_month(timestamp_col: str, key: str) -> Layout:
    """Return a layout partitioned by the UTC month of ``timestamp_col``, clustered by ``key``."""
    derived = {"utc_month": lambda: F.trunc(utc_date(timestamp_col), "month")}
    return Layout(
        tuple(derived), (key,), (key, timestamp_col), derived, SMALL_PAGE_OPTIONS
    )


def by_day(timestamp_col: str) -> Layout:
    """Return a layout partitioned by the UTC date of ``timestamp_col``."""
    derived = {"utc_date": lambda: utc_date(timestamp_col)}
    return Layout(partition_by=tuple(derived), derived=derived)


def by_hour(timestamp_col: str) -> Layout:
    """Return a layout partitioned by the UTC date and hour of ``timestamp_col``."""
    derived = {
        "utc_date": lambda: utc_date(timestamp_col),
        "utc_hour": lambda: utc_hour(timestamp_col),
    }
    return Layout(partition_by=tuple(derived), derived=derived)


def partition_start(partition: Partition) -> datetime:
    """Return the UTC start time of a month, day or hour partition."""
    date, *hour = partition
    return datetime.fromisoformat(date).replace(
        hour=int(hour[0]) if hour else 0, tzinfo=UTC
    )


def hour_partition(timestamp: datetime) -> Partition:
    """Return the ``by_hour`` partition for a UTC timestamp."""
    return (timestamp.date().isoformat(), str(timestamp.hour))

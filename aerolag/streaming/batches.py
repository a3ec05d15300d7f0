"""Exactly-once writes from a stream to stored tables.

Spark replays a micro-batch if the job stopped before it was checkpointed. Each table records the
last batch ID in the same commit as the rows, so replayed batches can be skipped. Batch IDs are
only meaningful within one checkpoint, so the table also records the checkpoint ID.
"""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from uuid import UUID

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from aerolag.functions.instants import HOUR, floor_timestamp
from aerolag.storage.files import HadoopFileSystem
from aerolag.storage.layouts import Partition, hour_partition, partition_start
from aerolag.storage.store import Store, Table


class CheckpointMismatchError(RuntimeError):
    """A table was filled under another checkpoint, so nobody can tell which rows it has."""


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch of ``job``, where ``number`` is its batch ID within ``checkpoint_id``."""

    job: str
    checkpoint_id: int
    number: int
    rows: DataFrame

    @property
    def marks(self) -> dict[str, int]:
        """Commit metadata that an append must record for ``is_in`` to recognise this batch."""
        return {
            f"batch of {self.job}": self.number,
            f"checkpoint of {self.job}": self.checkpoint_id,
        }

    def is_in(self, table: Table) -> bool:
        """Return whether this batch has already been committed to the table."""
        if table.mark(f"checkpoint of {self.job}") not in (None, self.checkpoint_id):
            raise CheckpointMismatchError(
                f"{table.path} was filled under another checkpoint of {self.job}; "
                "restore that checkpoint, or stream into a new store"
            )
        last_batch_id = table.mark(f"batch of {self.job}")
        return last_batch_id is not None and last_batch_id >= self.number

    def append_to(self, table: Table, df: DataFrame | None = None) -> set[Partition]:
        """Idempotently append the batch, or ``df`` derived from it, and return its partitions."""
        if not self.is_in(table):
            table.append(self.rows if df is None else df, marks=self.marks)
        return table.newest_partitions() if self.is_in(table) else set()


def start_job(
    job_name: str,
    stream: DataFrame,
    store: Store,
    batch_handler: Callable[[MicroBatch], object],
    *,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``batch_handler`` on each micro-batch, resuming from a checkpoint in the store.

    ``every`` is a trigger interval such as ``"1 hour"``. Without it, the job processes all
    available data and stops.
    """
    checkpoint_dir = f"{store.path('checkpoints')}/{job_name}"
    fs = HadoopFileSystem(store.spark, checkpoint_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(fs.read_text(f"{checkpoint_dir}/metadata"))["id"]
        batch_handler(MicroBatch(job_name, UUID(query_id).int, batch_id, batch_df))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def shift_hour_partitions(
    hours: set[Partition], offsets: Iterable[int]
) -> set[Partition]:
    """Return the hour partitions shifted by each of the ``offsets``, given in hours."""
    starts = list(map(partition_start, hours))
    return {
        hour_partition(start + offset * HOUR) for offset in offsets for start in starts
    }


def in_hour_partitions(time_col: str, hours: set[Partition]) -> Column:
    """Return a predicate that is true when ``time_col`` falls in one of the hour partitions."""
    return floor_timestamp(time_col, HOUR).isin(list(map(partition_start, hours)))

"""An LSM-style index of line hashes, stored as levels of sorted runs.

A run is a bucketed, sorted Parquet table, so joining a batch to it does not shuffle the run. Its
directory name encodes the range of batches it covers. A run is active from when Spark writes its
``_SUCCESS`` marker until a compacted run supersedes it, so a job can safely stop at any point.
"""

from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.storage.files import OwnedPaths

_RUN_SCHEMA = "line_hash binary, documents long, keeper long"


@dataclass(frozen=True)
class Run:
    """Metadata for a run covering batches ``first`` to ``last``, compacted ``level`` times."""

    name: str
    first: int
    last: int
    level: int
    buckets: int


class LineRuns:
    """Tracks each line's document count (``documents``) and highest document id (``keeper``).

    Counts are exact up to ``min_documents``. A level that reaches ``fanout`` runs is compacted into
    one run at the next level, so each batch joins against a logarithmic number of runs. New runs
    have ``buckets`` files, defaulting to the number of shuffle partitions. Concurrent writers are
    not supported, and each document must belong to a single batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str,
        min_documents: int = 3,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._folder = index_dir
        self._fanout = fanout
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._is_frequent = F.col("documents") >= min_documents
        self._files = OwnedPaths(spark, index_dir)

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first."""
        names = (
            path.split("/")[0]
            for path in self._files.find(self._folder, "run-*/_SUCCESS")
        )
        committed_runs = (Run(name, *map(int, name.split("-")[1:5])) for name in names)
        active_runs: list[Run] = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.last)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def next_batch(self) -> int:
        """Return the lowest valid id for a new batch."""
        return max((run.last + 1 for run in self.runs()), default=0)

    def add(self, batch_id: int, lines_df: DataFrame) -> None:
        """Index a batch of ``line_hash`` and ``doc_id`` rows; ignore ids below ``next_batch()``.

        Lines that are already frequent in a run with a higher ``keeper`` cannot affect the result,
        so a sort-merge anti-join against each run filters them out.
        """
        if batch_id < self.next_batch():
            return
        updates_df = (
            lines_df.groupBy("line_hash")
            .agg(
                F.count_distinct("doc_id").alias("documents"),
                F.max("doc_id").alias("keeper"),
            )
            .repartition(self._buckets, "line_hash")
        )
        join_condition = (F.col("line_hash") == F.col("known_hash")) & (
            F.col("keeper") < F.col("known_by")
        )
        for run in self.runs():
            frequent_df = self._read(run).filter(self._is_frequent)
            known_df = frequent_df.selectExpr(
                "line_hash AS known_hash", "keeper AS known_by"
            )
            updates_df = updates_df.join(
                known_df.hint("merge"), join_condition, "left_anti"
            )
        self._write(updates_df, batch_id, batch_id, level=0)
        self._compact()

    def frequent_lines(self) -> DataFrame:
        """Return ``line_hash`` and ``keeper`` for lines in at least ``min_documents`` documents."""
        return self._merged(self.runs()).filter(self._is_frequent).drop("documents")

    def _compact(self) -> None:
        while True:
            runs = self.runs()
            runs_to_merge = [run for run in runs if run.level == runs[-1].level]
            if len(runs_to_merge) < self._fanout:
                break
            runs_to_merge = runs[runs.index(runs_to_merge[0]) :]
            merged_df = self._merged(runs_to_merge).repartition(
                self._buckets, "line_hash"
            )
            self._write(
                merged_df,
                runs_to_merge[0].first,
                runs_to_merge[-1].last,
                runs[-1].level + 1,
            )
        self._files.keep_only({f"{self._folder}/{run.name}" for run in runs})

    def _merged(self, runs: list[Run]) -> DataFrame:
        # Spark 4.1 wrongly treats a union of bucketed scans as already partitioned, so aggregating
        # it would leave a line's counts in separate rows. Sort-merge joins are not affected.
        def merge_runs(older_df: DataFrame, newer_df: DataFrame) -> DataFrame:
            newer_df = newer_df.toDF(
                "line_hash", "more_documents", "other_keeper"
            ).hint("merge")
            return older_df.join(newer_df, "line_hash", "full").select(
                "line_hash",
                (F.zeroifnull("documents") + F.zeroifnull("more_documents")).alias(
                    "documents"
                ),
                F.greatest("keeper", "other_keeper").alias("keeper"),
            )

        run_dfs = [self._read(run) for run in runs] or [
            self._spark.createDataFrame([], _RUN_SCHEMA)
        ]
        return reduce(merge_runs, run_dfs)

    def _write(
        self, df: DataFrame, first_batch: int, last_batch: int, level: int
    ) -> None:
        run_name = self._files.new_folder(
            self._folder, f"run-{first_batch}-{last_batch}-{level}-{self._buckets}-"
        )
        table_name = f"line_run_{uuid4().hex}"
        writer = df.write.bucketBy(self._buckets, "line_hash").sortBy("line_hash")
        writer.saveAsTable(
            table_name,
            "parquet",
            path=self._files.qualified(f"{self._folder}/{run_name}"),
        )
        self._forget(table_name)

    def _read(self, run: Run) -> DataFrame:
        table_name = f"line_run_{uuid4().hex}"
        self._spark.sql(
            f"""CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet
            CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS
            LOCATION {{path}}""",
            path=self._files.qualified(f"{self._folder}/{run.name}"),
        )
        df = self._spark.table(table_name)
        self._forget(table_name)
        return df

    def _forget(self, table_name: str) -> None:
        """Drop the catalog entry, needed only to declare bucketing. The data files remain."""
        self._spark.sql(f"DROP TABLE {table_name}")

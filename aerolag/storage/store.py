"""Parquet tables with atomic commits.

Spark's overwrite mode deletes old data before writing the new, and its append mode duplicates rows
when a job is retried. Here every write goes to a new directory, and a commit file then lists the
directories that make up the table::

    flights/data/_write=w3fa0.../year=2024/month=1/part-....parquet
    flights/commits/0000000001.json

A job that fails before committing leaves the table unchanged. Each table supports only one writer
at a time.
"""

import json
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerolag.functions.text import quoted
from aerolag.session import apply_execution_settings
from aerolag.storage.files import OwnedPaths
from aerolag.storage.layouts import DEFAULT_LAYOUT, Layout, Partition

_WRITE_PREFIX = "_write=w"
# A long-running writer deletes its older commit files, since every read has to list them.
_COMMITS_KEPT = 100


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer modifies a table between a job's read and its write."""


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)


class Table:
    """A versioned Parquet table backed by a commit log."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout = DEFAULT_LAYOUT):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._data = f"{path}/data"
        self._commits = f"{path}/commits"
        self._files = OwnedPaths(spark, path)

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self._latest().version

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def mark(self, name: str) -> int | None:
        """Return the progress marker that an append committed under ``name``, or None."""
        return self._latest().marks.get(name)

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions."""
        return {_parse_partition(folder) for folder in self._latest().folders}

    def newest_partitions(self) -> set[Partition]:
        """Return the partitions that the latest write added rows to."""
        folders = self._latest().folders
        return {
            _parse_partition(f)
            for f in folders
            if _parse_write_folder(f) == _parse_write_folder(folders[-1])
        }

    def in_newest_write(self) -> Column:
        """Return a partition-pruning predicate on ``read`` that selects the latest write's rows."""
        column, _, write_id = _parse_write_folder(self._latest().folders[-1]).partition(
            "="
        )
        return F.col(column) == write_id

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to ``partitions``."""
        commit = self._latest()
        if not commit.version:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        schema = StructType.fromJson(commit.schema)
        paths = [
            f"{self._data}/{folder}"
            for folder in commit.folders
            if partitions is None or _parse_partition(folder) in partitions
        ]
        if not paths:
            return empty_dataframe(self.spark, schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self._data)
            .parquet(*paths)
        )
        return df.selectExpr(*map(quoted, schema.names))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._commit(self._latest(), df.schema, self._write(df), marks={})

    def append(
        self,
        df: DataFrame,
        *,
        dropping: Collection[Partition] = (),
        marks: Mapping[str, int] | None = None,
        read_at: int | None = None,
    ) -> None:
        """Append ``df`` and drop the existing rows of the ``dropping`` partitions in one commit.

        ``marks`` are progress markers committed with the data so that a rerun can resume.
        For optimistic concurrency control, a read-modify-write job passes the version it first
        read as ``read_at``. It then fails instead of dropping rows another writer has since added.
        """
        base = self._latest()
        if read_at not in (None, base.version):
            raise ConcurrentWriteError(
                f"{self.path} has changed since version {read_at}"
            )
        schema = StructType.fromJson(base.schema) if base.version else df.schema
        if _column_signatures(schema) != _column_signatures(df.schema):
            raise TypeError(
                f"{self.path} holds {schema.simpleString()}, not {df.dtypes}"
            )
        retained_folders = [
            folder
            for folder in base.folders
            if _parse_partition(folder) not in dropping
        ]
        folders = retained_folders + self._write(df)
        if folders != base.folders or not base.version:
            self._commit(base, schema, folders, {**base.marks, **(marks or {})})

    def unused_folders(self) -> list[str]:
        """List the orphaned directories left by overwritten, expired or uncommitted writes.

        A ``Table`` instance deletes only the directories it wrote itself. Those left by other runs
        are listed here and are safe to delete when no job is using the table.
        """
        active_dirs = set(self._latest().folders)
        active_writes = {_parse_write_folder(folder) for folder in active_dirs}
        depth = max((folder.count("/") for folder in active_dirs), default=0)
        write_dirs = self._files.find(self._data, f"{_WRITE_PREFIX}*")
        partition_dirs = self._files.find(
            self._data, f"{_WRITE_PREFIX}*" + "/*=*" * depth
        )
        orphaned = [d for d in write_dirs if d not in active_writes]
        orphaned += [
            d
            for d in partition_dirs
            if _parse_write_folder(d) in active_writes and d not in active_dirs
        ]
        return [f"{self._data}/{folder}" for folder in orphaned]

    def _latest(self) -> _Commit:
        name = self._files.find_last(self._commits, "*.json")
        if name is None:
            return _Commit()
        return _Commit(**json.loads(self._files.read_text(f"{self._commits}/{name}")))

    def _write(self, df: DataFrame) -> list[str]:
        """Write ``df`` to a new directory and return its partition directories."""
        write_dir = self._files.new_folder(self._data, _WRITE_PREFIX)
        partition_cols = self.layout.partition_by
        apply_execution_settings(df.sparkSession)
        writer = self.layout.arrange(df).write.options(**self.layout.options)
        writer.partitionBy(*partition_cols).parquet(f"{self._data}/{write_dir}")
        return self._files.find(self._data, write_dir + "/*=*" * len(partition_cols))

    def _commit(
        self,
        base: _Commit,
        schema: StructType,
        folders: list[str],
        marks: dict[str, int],
    ) -> None:
        commit = _Commit(base.version + 1, schema.jsonValue(), folders, marks)
        self._files.new_text(
            self._commit_path(commit.version), json.dumps(asdict(commit))
        )
        # Retain the previous version's data for readers that are still scanning it.
        retained_dirs = {
            f"{self._data}/{_parse_write_folder(folder)}"
            for folder in (*base.folders, *folders)
        }
        retained_commits = {
            self._commit_path(commit.version - age) for age in range(_COMMITS_KEPT)
        }
        self._files.keep_only(retained_dirs | retained_commits)

    def _commit_path(self, version: int) -> str:
        return f"{self._commits}/{version:010d}.json"


@dataclass(frozen=True)
class Store:
    """A directory of named tables on storage shared by all executors."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Return the directory of a table or model, escaping ``name`` to keep it under the root."""
        return f"{self.root}/{quote(name, safe='').replace('.', '%2E')}"

    def table(self, name: str, layout: Layout = DEFAULT_LAYOUT) -> Table:
        """Open a table, whether or not it exists yet. ``layout`` is only needed for writes."""
        return Table(self.spark, self.path(name), layout)

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(name).read()

    def save(
        self, name: str, df: DataFrame, layout: Layout = DEFAULT_LAYOUT
    ) -> DataFrame:
        """Overwrite a table and read it back."""
        self.table(name, layout).replace(df)
        return self.read(name)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the columns of ``schema``."""
    null_exprs = (
        f"CAST(NULL AS {c.dataType.simpleString()}) AS {quoted(c.name)}" for c in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def _column_signatures(schema: StructType) -> set[str]:
    return {column.simpleString() for column in schema}


def _parse_write_folder(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition(folder: str) -> Partition:
    return tuple(segment.partition("=")[2] for segment in folder.split("/")[1:])

"""Publish small tables as plain Parquet for consumers that do not use this library."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aerolag.storage.files import HadoopFileSystem, OwnedPaths
from aerolag.storage.scratch import shared_folder
from aerolag.storage.store import Store


@dataclass(frozen=True)
class ServingFolder:
    """A directory with a single plain Parquet file, ``NAME.parquet``, per published table.

    Each table is fully written to a staging directory before being copied over the published file.
    This leaves no stale part files and never deletes anything from the serving directory.
    """

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Return a table's file path, which is always under the serving directory."""
        return f"{Store(self.spark, self.root).path(name)}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a published table as plain Parquet."""
        return self.spark.read.parquet(self.path(name))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a published table and read it back."""
        checkpoint_dir = shared_folder(self.spark)
        owned_paths = OwnedPaths(self.spark, checkpoint_dir)
        staging_dir = (
            f"{checkpoint_dir}/{owned_paths.new_folder(checkpoint_dir, 'publish-')}"
        )
        df.repartition(1).write.option("maxRecordsPerFile", 0).parquet(staging_dir)
        (part_file,) = owned_paths.find(staging_dir, "part-*")
        HadoopFileSystem(self.spark, self.root).fill(
            self.path(name), f"{staging_dir}/{part_file}"
        )
        owned_paths.keep_only(set())
        return self.read(name)

"""Read and write relational database tables through Spark's JDBC source."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Database:
    """A JDBC source and sink for small tables, with a ``Store``-like interface.

    ``options`` are Spark JDBC options, such as ``user`` and ``password``. Unlike in a store,
    overwrites are not atomic: readers can see a partially written table.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    rows_per_insert: int = 500
    max_connections: int = 8

    def read(self, name: str) -> DataFrame:
        """Read a table over JDBC."""
        return self.spark.read.jdbc(self.url, name, properties=dict(self.options))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        write_options = {
            "batchsize": str(self.rows_per_insert),
            "numPartitions": str(self.max_connections),
        }
        df.write.jdbc(
            self.url,
            name,
            mode="overwrite",
            properties={**write_options, **self.options},
        )
        return self.read(name)

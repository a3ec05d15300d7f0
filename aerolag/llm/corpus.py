"""Input cleaning and intermediate table helpers shared by all corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.operators.graph import connected_components
from aerolag.session import overriding
from aerolag.storage.files import OwnedPaths
from aerolag.storage.scratch import shared_folder

# Upstream shuffle files are not read again once a table is written, so they can be deleted.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Hash partitioning only balances the load if each task receives several logical partitions.
_PARTS_PER_TASK = 4


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet table ``{name}.parquet`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return one row per non-null ``key``, selecting only ``key`` and ``columns``.

    For duplicate keys, the row with the greatest ``columns`` values is kept. The check for
    duplicates shuffles only the keys.
    """
    keyed_df = df.select(F.col(key).cast("long"), *columns).filter(
        F.col(key).isNotNull()
    )
    if _is_unique_key(keyed_df, key):
        return keyed_df
    return (
        keyed_df.groupBy(key)
        .agg(F.max(F.struct(*columns)).alias("row"))
        .select(key, "row.*")
    )


def get_document_texts(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` via ``deduplicate_by_id``, with null texts set to empty."""
    return deduplicate_by_id(documents, "doc_id", "text").fillna({"text": ""})


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate documents in the same way as ``get_document_texts``, keeping all columns."""
    keyed_df = documents.filter(F.col("doc_id").isNotNull())
    if _is_unique_key(keyed_df, "doc_id"):
        return keyed_df
    max_text_row = F.max_by(F.struct("*"), F.struct("text"))
    return keyed_df.groupBy("doc_id").agg(max_text_row.alias("row")).select("row.*")


def rewrite_texts(
    documents: DataFrame, changes: DataFrame, rewrite: Callable[[Column], Column]
) -> DataFrame:
    """Update ``text``, and ``n_chars`` if present, for documents that have a row in ``changes``.

    ``rewrite`` may reference columns of ``changes``, even if their names clash with document columns.
    """
    nested_df = documents.select(F.struct("*").alias("row"))
    joined = nested_df.join(changes, F.col("row.doc_id") == F.col("doc_id"), "left")
    is_unchanged = F.isnull("doc_id")
    joined = joined.withColumn(
        "text", F.when(~is_unchanged, rewrite(F.col("row.text")))
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    return joined.select(
        F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def total_text_bytes(texts: DataFrame) -> int:
    """Return the total UTF-8 size of all texts, used to choose the number of buckets."""
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def balanced_partition_size(
    spark: SparkSession, total_size: float, min_size: int, max_size: int
) -> int:
    """Return a clamped partition size that spreads ``total_size`` evenly across shuffle tasks."""
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(max(int(total_size / (_PARTS_PER_TASK * num_tasks)), min_size), max_size)


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new path, by default under the shared folder, and read it back.

    Unlike a checkpoint, the table is compressed and gives Spark an accurate size for join planning.
    """
    spark = df.sparkSession
    path = path or f"{shared_folder(spark)}/corpus-{uuid4().hex}"
    with overriding(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``stored`` whose tables are deleted when the context exits."""
    folder = shared_folder(spark)
    paths = OwnedPaths(spark, folder)
    try:
        yield lambda df: stored(df, f"{folder}/{paths.new_folder(folder, 'corpus-')}")
    finally:
        paths.keep_only(set())


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for data that grows with the corpus, whatever its current size."""
    return df.hint("merge")


def find_linked_components(edges: DataFrame) -> DataFrame:
    """Return the connected ``component`` of each ``node`` in a materialized edge table."""
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    return connected_components(nodes, edges)


def _is_unique_key(df: DataFrame, key: str) -> bool:
    return df.agg(F.count(key) == F.count_distinct(key)).first()[0]

"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from aerolag.session import apply_execution_settings
from aerolag.storage.files import OwnedPaths
from aerolag.storage.store import Store

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    It may be left unconfigured only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="aerolag-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_store(spark: SparkSession, prefix: str) -> Store:
    """Return a new, empty store under the checkpoint directory."""
    return Store(spark, f"{shared_folder(spark)}/{prefix}-{uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    shared_folder(rows.sparkSession)
    apply_execution_settings(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with ``metrics`` aggregated over all rows."""
    # An ``Observation`` would avoid this scan, but in Spark 4.1 its first use makes the session
    # unserialisable, which breaks scoring with newly trained MLlib models.
    materialized_df = materialize(rows)
    metrics_row = materialized_df.agg(
        *(expr.alias(name) for name, expr in metrics.items())
    ).first()
    return materialized_df, metrics_row.asDict()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage a DataFrame as Parquet in the checkpoint directory and delete it on exit.

    Reads inside the ``with`` block benefit from column pruning.
    """
    spark = rows.sparkSession
    checkpoint_dir = shared_folder(spark)
    owned_paths = OwnedPaths(spark, checkpoint_dir)
    staging_dir = (
        f"{checkpoint_dir}/{owned_paths.new_folder(checkpoint_dir, 'staged-')}"
    )
    try:
        rows.write.parquet(staging_dir)
        yield spark.read.schema(rows.schema).parquet(staging_dir)
    finally:
        owned_paths.keep_only(set())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse inside a ``with`` block and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

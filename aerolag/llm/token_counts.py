"""Token counting with a content-hash cache to avoid re-encoding duplicate texts."""

from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.llm.arrays import chunks
from aerolag.llm.corpus import get_document_texts, scratch_tables, stored
from aerolag.llm.tokenizing import TEXT_BATCH_BYTES, SharedTokenizer
from aerolag.storage.files import HadoopFileSystem
from aerolag.storage.scratch import shared_folder

_COUNTS_SCHEMA = "content_digest binary, n_tokens long"


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    cache_path: str | None = None,
    normalise: Callable[[Column], Column] = F.make_valid_utf8,
) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` for each document's normalised text.

    ``cache_path`` points to a Parquet table of counts, keyed by the SHA-256 of the normalised text
    and the digest of the tokenizer file and library version. It defaults to a new table in the
    shared folder. Only distinct uncached texts are encoded, and their counts are appended to the
    cache. Interrupted or concurrent runs can at worst write duplicate counts, which is harmless.

    By default, normalisation only replaces null text with an empty string and repairs invalid
    UTF-8, so counts match the tokenizer's. Rows with a null id are dropped, rows that share an id
    are deduplicated by keeping the maximum text, and other columns are ignored.
    """
    spark = documents.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_file)
    cache_path = cache_path or f"{shared_folder(spark)}/token-counts-{uuid4().hex}"
    texts = get_document_texts(documents).withColumn("text", normalise(F.col("text")))

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, size=TEXT_BATCH_BYTES):
            _, offsets = tokenizer.encoder()(chunk["text"])
            counts = pa.array(np.diff(offsets))
            yield chunk.select(["content_digest"]).append_column("n_tokens", counts)

    with scratch_tables(spark) as write_scratch:
        digests = write_scratch(
            texts.select(
                "doc_id",
                F.octet_length("text").cast("long").alias("n_bytes"),
                F.unhex(F.sha2("text", 256)).alias("content_digest"),
            )
        )
        # Materialize the cache misses so Spark can broadcast a small set and avoid shuffling text.
        cache_misses = write_scratch(
            digests.groupBy("content_digest")
            .agg(F.min("doc_id").alias("doc_id"))
            .join(
                read_cached_counts(spark, cache_path, tokenizer.digest),
                "content_digest",
                "left_anti",
            )
        )
        if not cache_misses.isEmpty():
            new_counts = texts.join(cache_misses, "doc_id").mapInArrow(
                count_batch_tokens, _COUNTS_SCHEMA
            )
            writer = new_counts.withColumn(
                "tokenizer_digest", F.lit(tokenizer.digest)
            ).write
            writer.partitionBy("tokenizer_digest").parquet(cache_path, mode="append")
        cached_counts = read_cached_counts(spark, cache_path, tokenizer.digest).join(
            digests.select("content_digest").distinct(), "content_digest", "left_semi"
        )
        counts = digests.join(write_scratch(cached_counts.distinct()), "content_digest")
        return stored(counts.select("doc_id", "n_bytes", "n_tokens"))


def read_cached_counts(
    spark: SparkSession, cache_path: str, tokenizer_digest: str
) -> DataFrame:
    """Read the cached ``content_digest`` and ``n_tokens`` rows for one tokenizer."""
    if not HadoopFileSystem(spark, cache_path).exists(cache_path):
        return spark.createDataFrame([], _COUNTS_SCHEMA).limit(0)
    cache_df = spark.read.schema(f"{_COUNTS_SCHEMA}, tokenizer_digest string").parquet(
        cache_path
    )
    return cache_df.filter(F.col("tokenizer_digest") == tokenizer_digest).drop(
        "tokenizer_digest"
    )

"""Benchmark contamination detection using approximate substring matching."""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aerolag.llm.arrays import ROW_BYTES, binary_array, chunks
from aerolag.llm.corpus import get_document_texts, scratch_tables, stored
from aerolag.llm.edit_search import PieceIndex, normalise

_MATCHES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "item_id": pa.int64(), "distance": pa.int64()}
)


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_item_bytes: int = 24,
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and edit ``distance`` for each item found in a document.

    Texts are compared as UTF-8 bytes after normalising case, ASCII whitespace and punctuation. An
    item matches if its edit distance to a document substring is at most ``error_rate`` times its
    length. Each line is also searched separately, since a question may leak without its answer,
    and upstream cleaning may have removed the other lines. Items and lines shorter than
    ``min_item_bytes`` would match by chance, so they are not searched on their own. Null texts
    never match.

    Documents with a null id are dropped, and duplicate ids keep the greatest text in sort order.
    Item ids may be null or duplicated. Other columns are ignored.

    Documents are never shuffled. Items are broadcast in shards of about ``broadcast_bytes``, with
    one pass over the documents per shard.
    """
    if not 0 <= error_rate < 0.5:
        raise ValueError("error_rate must be at least 0 and below 0.5")
    spark = documents.sparkSession
    texts = get_document_texts(documents).withColumn("text", F.make_valid_utf8("text"))
    full_items = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    item_lines = full_items.filter(F.col("text").contains("\n")).select(
        "item_id", F.explode(F.split("text", "\n"))
    )
    items = full_items.union(item_lines).dropna(subset="text").distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
    num_shards = total_bytes // broadcast_bytes + 1

    with scratch_tables(spark) as materialize:
        shard_matches = []
        for shard in range(num_shards):
            shard_items = items.filter(
                F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard
            )
            patterns = spark.sparkContext.broadcast(
                _patterns(shard_items.toArrow(), min_item_bytes)
            )
            search = partial(_search_batches, patterns, error_rate)
            shard_matches.append(
                materialize(
                    texts.mapInArrow(search, from_arrow_schema(_MATCHES_SCHEMA))
                )
            )
            patterns.destroy()
        grouped_matches = reduce(DataFrame.union, shard_matches).groupBy(
            "doc_id", "item_id"
        )
        return stored(grouped_matches.agg(F.min("distance").alias("distance")))


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Flag documents that contain benchmark items.

    Returns ``doc_id``, ``contaminated``, ``n_items``, ``item_ids`` and ``min_distance`` (null if
    clean) for every document. See ``find_benchmark_matches`` for matching rules and options.
    """
    match_summary = (
        find_benchmark_matches(documents, benchmark, **options)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_items"),
            F.sort_array(F.collect_list("item_id")).alias("item_ids"),
            F.min("distance").alias("min_distance"),
        )
    )
    doc_ids = documents.select(F.col("doc_id").cast("long")).dropna().distinct()
    return doc_ids.join(match_summary, "doc_id", "left").select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "min_distance",
    )


def _patterns(items: pa.Table, min_bytes: int) -> dict[bytes, set[int | None]]:
    """Map each distinct, non-empty normalised text of at least ``min_bytes`` to its item ids."""
    patterns = {}
    for batch in items.to_batches():
        texts = map(bytes.strip, binary_array(*normalise(batch["text"])).to_pylist())
        for item_id, text in zip(batch["item_id"].to_pylist(), texts):
            if len(text) >= max(min_bytes, 1):
                patterns.setdefault(text, set()).add(item_id)
    return patterns


def _search_batches(
    patterns: Broadcast, error_rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_ids_by_pattern = list(patterns.value.values())
    index = (
        PieceIndex(list(patterns.value), error_rate) if item_ids_by_pattern else None
    )
    for chunk in chunks(batches, size=2 << 20):
        matches = index.search(*normalise(chunk["text"])) if index else {}
        doc_ids = chunk["doc_id"].to_numpy()
        rows = [
            (doc_ids[text_idx], item_id, distance)
            for (text_idx, pattern_idx), distance in matches.items()
            for item_id in item_ids_by_pattern[pattern_idx]
        ]
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_MATCHES_SCHEMA)

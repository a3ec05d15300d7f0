"""Memory-bounded shuffle utilities for billions of small entries and arbitrarily large groups.

One Spark row per token or signature would cost far more than the entry itself. Instead, each task
buffers its entries in an integer matrix with one column per entry, and sends one compressed
*shuffle block* (the ``parcel`` column) to each destination bucket.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.llm.arrays import (
    ROW_BYTES,
    chunks,
    index_in,
    find_run_offsets,
    stable_argsort,
)

ENTRIES_AT_ONCE = 1 << 20

# Maps a task's record batches to (bucket IDs, entries) pairs, with one bucket ID per entry.
Router = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]]

_SHUFFLE_BLOCK_SCHEMA = "bucket long, parcel binary"
_FANOUT = 1024
_LOCAL_FREQUENCY_THRESHOLD = 4


def compress_entries(entries: np.ndarray) -> bytes:
    """Compress entries, splitting them into byte planes so small or sorted values compress well."""
    raw_bytes = np.ascontiguousarray(entries, np.int64).view(np.uint8)
    return zstandard.compress(
        b"".join(raw_bytes[:, plane::8].copy() for plane in range(8)), 1
    )


def decompress_entries(blocks: Iterable[bytes], num_fields: int) -> np.ndarray:
    """Decompress shuffle blocks and concatenate their entries column-wise."""
    planes = [np.frombuffer(zstandard.decompress(block), np.uint8) for block in blocks]
    combined = np.concatenate(
        [plane.reshape(8, num_fields, -1) for plane in planes], axis=2
    )
    entries = np.empty(combined.shape[1:], np.int64)
    for plane in range(8):
        entries.view(np.uint8)[:, plane::8] = combined[plane]
    return entries


def coalesce_arrays(
    arrays: Iterable[np.ndarray], min_entries: int = ENTRIES_AT_ONCE
) -> Iterator[np.ndarray]:
    """Concatenate small arrays along their last axis until they reach ``min_entries`` entries."""
    buffer, num_buffered = [], 0
    for array in arrays:
        buffer.append(array)
        num_buffered += array.shape[-1]
        if num_buffered >= min_entries:
            combined = np.concatenate(buffer, axis=-1)
            buffer = []
            num_buffered = 0
            yield combined
    if num_buffered:
        yield np.concatenate(buffer, axis=-1)


def build_shuffle_blocks(
    df: DataFrame, route: Router, buckets: int, num_fields: int
) -> DataFrame:
    """Pack the entries produced by ``route`` into rows of ``bucket`` and compressed ``parcel``.

    With very many buckets, each task would emit tiny blocks. In that case the shuffle runs in
    stages to keep blocks large: entries are sent to bucket ranges, then merged and split again.
    """
    spans = [1]
    while spans[0] * _FANOUT < buckets:
        spans.insert(0, spans[0] * _FANOUT)

    def reroute(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        blocks = (block.as_py() for batch in batches for block in batch["parcel"])
        for entries in coalesce_arrays(
            decompress_entries([block], num_fields + 1) for block in blocks
        ):
            yield entries[-1], entries[:-1]

    blocks_df = df.mapInArrow(
        partial(_emit_shuffle_blocks, route, spans[0]), _SHUFFLE_BLOCK_SCHEMA
    )
    for span in spans[1:]:
        blocks_df = repartition_by_bucket(blocks_df).mapInArrow(
            partial(_emit_shuffle_blocks, reroute, span), _SHUFFLE_BLOCK_SCHEMA
        )
    return blocks_df


def repartition_by_bucket(blocks_df: DataFrame) -> DataFrame:
    """Repartition and sort shuffle blocks by bucket, splitting skewed buckets across tasks."""
    return blocks_df.hint("rebalance", "bucket").sortWithinPartitions("bucket")


def _emit_shuffle_blocks(
    route: Router, span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one shuffle block per range of ``span`` buckets, preserving entry order.

    If a range covers several buckets, each entry carries its bucket ID as an extra field.
    """
    for buckets, entries in route(batches):
        if span > 1:
            buckets, entries = buckets // span, np.vstack((entries, buckets))
        order = stable_argsort(buckets)
        offsets = find_run_offsets(buckets[order])
        blocks = [
            compress_entries(entries.take(order[start:end], axis=1))
            for start, end in pairwise(offsets)
        ]
        yield pa.record_batch(
            {
                "bucket": buckets[order[offsets[:-1]]],
                "parcel": pa.array(blocks, pa.binary()),
            }
        )


def find_duplicate_entries(
    texts: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], np.ndarray],
    extra_columns: list[str],
    estimated_entries: int,
    materialise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the entries whose key occurs more than once in the corpus.

    ``extract_entries`` returns the key, ``doc_id`` and ``extra_columns`` of each entry in a batch
    of texts. ``estimated_entries`` determines the bucket count. The result has ``doc_id``, the
    extra columns, the key's occurrence count (``holders``) and its minimum ``doc_id``
    (``first_holder``). Unique keys, the vast majority, never become Spark rows.

    A key that is frequent within a task would skew its bucket. Its entries are routed with a
    task-local salt, a single marker entry flags the key in its original bucket, and Spark counts
    it in a final aggregation.
    """
    buckets = estimated_entries // ENTRIES_AT_ONCE + 1
    value_columns = ["doc_id", *extra_columns]
    num_fields = len(["key", *value_columns, "role"])
    regular, salted, marker = range(3)

    def assign_buckets(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = entries[0]
        hot_keys = _find_frequent_keys(keys, _LOCAL_FREQUENCY_THRESHOLD)
        output = np.zeros((num_fields, len(keys) + len(hot_keys)), np.int64)
        data, markers = np.hsplit(output, [len(keys)])
        data[:-1], data[-1] = entries, np.where(
            index_in(keys, hot_keys) < 0, regular, salted
        )
        markers[0], markers[-1] = hot_keys, marker
        return (
            output[0] + np.where(output[-1] == salted, keys.sum(), 0)
        ) % buckets, output

    def route(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return map(
            assign_buckets,
            coalesce_arrays(
                map(extract_entries, chunks(batches)), ENTRIES_AT_ONCE // 2
            ),
        )

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        entries = decompress_entries(bucket["parcel"].to_pylist(), num_fields)
        key_indices = index_in(entries[0], _find_frequent_keys(entries[0], 2))
        order = np.flatnonzero(key_indices >= 0)
        order = order[stable_argsort(key_indices[order])]
        key, *values, role = entries.take(order, axis=1)
        offsets = find_run_offsets(key)
        counts = np.diff(offsets)
        is_salted = np.repeat(
            np.maximum.reduceat(role, offsets[:-1]) != regular, counts
        )
        duplicates = {
            **dict(zip(value_columns, values)),
            "holders": np.repeat(counts, counts),
            "first_holder": np.repeat(
                np.minimum.reduceat(values[0], offsets[:-1]), counts
            ),
            "scattered_key": pa.array(key, mask=~is_salted),
        }
        return pa.table(duplicates).filter(role != marker).sort_by("doc_id")

    columns = [*value_columns, "holders", "first_holder"]
    duplicates_df = materialise(
        build_shuffle_blocks(texts, route, buckets, num_fields)
        .groupBy("bucket")
        .applyInArrow(
            find_bucket_duplicates,
            ", ".join(f"{name} long" for name in [*columns, "scattered_key"]),
        )
    )
    salted_df = duplicates_df.filter("scattered_key IS NOT NULL").select(
        "scattered_key", *value_columns
    )
    key_stats_df = salted_df.groupBy("scattered_key").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("first_holder")
    )
    recounted_df = salted_df.join(materialise(key_stats_df), "scattered_key")
    return (
        duplicates_df.filter("scattered_key IS NULL")
        .select(columns)
        .union(recounted_df.select(columns))
    )


def _find_frequent_keys(keys: np.ndarray, min_count: int) -> np.ndarray:
    """Return the distinct keys that occur at least ``min_count`` times (must be 2 or more)."""
    sorted_keys = np.sort(keys)
    shifted_keys = sorted_keys[min_count - 1 :]
    frequent_keys = shifted_keys[shifted_keys == sorted_keys[: len(shifted_keys)]]
    return frequent_keys[find_run_offsets(frequent_keys)[:-1]]


def assign_tiles(block: Column, num_blocks: Column, num_leading: Column) -> Column:
    """Return the tiles that include ``block``, as an array of (``low``, ``high``) block pairs.

    A group that is too large for one task is split into blocks. Each of the first ``num_leading``
    blocks is paired with every block, including itself, in exactly one tile.
    """
    paired_blocks = F.sequence(
        F.lit(0), F.when(block < num_leading, num_blocks).otherwise(num_leading) - 1
    )
    return F.transform(
        paired_blocks,
        lambda other: F.struct(
            F.least(block, other).alias("low"), F.greatest(block, other).alias("high")
        ),
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about ``target_bytes`` of ``column`` per batch, never splitting a key.

    The input must be sorted by ``key``.
    """
    buffer, buffered_bytes, last_key = [], 0, None
    for batch in batches:
        keys = batch[key].to_numpy()
        row_sizes = pc.binary_length(batch[column]).to_numpy() + ROW_BYTES
        for start, end in pairwise(find_run_offsets(keys)):
            if buffered_bytes >= target_bytes and keys[start] != last_key:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch.slice(start, end - start))
            buffered_bytes = buffered_bytes + int(row_sizes[start:end].sum())
            last_key = keys[start]
    if buffer:
        yield pa.concat_batches(buffer)

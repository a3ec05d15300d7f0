"""Best-fit bin packing of documents into training sequences, in bulk-synchronous steps.

Each step sorts the pending pieces together with the gaps (remaining capacity) of open sequences,
by descending size. Scanning in that order, each gap is pushed onto a stack and each piece pops the
top one, which is the smallest free gap that fits it. The stack height is a running sum, and a piece
is matched to the preceding gap at the same height, so the scan is a window function partitioned by
height. Pieces competing for the same gap get consecutive heights by rank. Each gap is then reduced
by the tokens assigned to it, and the next step begins.
"""

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolag.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    chunks,
    lengths_to_parent_indices,
    concat_ranges,
)
from aerolag.llm.corpus import (
    get_document_texts,
    balanced_partition_size,
    scratch_tables,
    stored,
)
from aerolag.llm.tokenizing import TEXT_BATCH_BYTES, SharedTokenizer

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_MIN_RANGE_ROWS = 32


def pack_documents(
    documents: DataFrame,
    capacity: int = 2048,
    tokenizer_file: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize documents into pieces and assign each piece a ``sequence_id`` and ``offset``."""
    return pack_best_fit(
        tokenize_into_pieces(documents, capacity, tokenizer_file, eos_id), capacity
    )


def tokenize_into_pieces(
    documents: DataFrame,
    capacity: int = 2048,
    tokenizer_file: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` index, ``start``, ``length`` and ``token_ids``.

    Each document is encoded as its tokens followed by ``eos_id``, as little-endian 32-bit integers,
    so a null or empty text yields one token. Only documents longer than ``capacity`` are split; the
    first piece may be shorter and the rest are full. Rows with a null id are dropped, duplicate ids
    are deduplicated by keeping the maximum text, and other columns are ignored.
    """
    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, size=TEXT_BATCH_BYTES):
            ids, offsets = tokenizer.encoder()(chunk["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = lengths_to_parent_indices(piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            end = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            start = (end - capacity).clip(min=0)
            token_ids = binary_array(
                ids.view(np.uint8), lengths_to_offsets(end - start) * ids.itemsize
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "token_ids": token_ids.cast(pa.binary()),
                }
            )

    texts = get_document_texts(documents).withColumn("text", F.make_valid_utf8("text"))
    return texts.mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def pack_best_fit(
    pieces: DataFrame, capacity: int = 2048, range_rows: int = 1_000_000
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length`` (1 to ``capacity``).

    Existing columns with those two names are replaced; all others are preserved. Sequences are
    contiguous and hold at most ``capacity`` tokens. Sequence ids are arbitrary, and negative for
    full-length pieces. Only the piece and gap counts per size are collected to the driver. Rows of
    a frequent size are spread across tasks and sorted in ranges of at most about ``range_rows``.
    """
    spark = pieces.sparkSession
    rows = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    rows_with_id = stored(rows.withColumn("id", F.monotonically_increasing_id()))
    state = rows_with_id.selectExpr(
        "id", "bigint(row.length) AS size", "false AS is_gap"
    )
    state = state.filter(~F.col("size").eqNullSafe(capacity))
    placement_dfs = [
        rows_with_id.selectExpr("id", "id AS sequence_id", "id AS offset").limit(0)
    ]
    num_sequences = 0
    with scratch_tables(spark) as store:
        while True:
            piece_counts, gap_counts = _compute_size_histograms(state, capacity)
            if not piece_counts.any():
                break
            num_new = min_additional_sequences(piece_counts, gap_counts)
            new_sequences = spark.range(
                num_sequences,
                num_sequences + num_new,
                numPartitions=num_new // range_rows + 1,
            )
            num_sequences += num_new
            gap_counts[capacity] += num_new
            state = state.union(
                new_sequences.select("id", F.lit(capacity), F.lit(True))
            )
            step_df = store(
                _apply_placements(
                    _assign_pieces_to_gaps(state, piece_counts, gap_counts, range_rows),
                    capacity,
                )
            )
            placement_dfs.append(
                step_df.filter("offset IS NOT NULL").select(
                    "id", "sequence_id", "offset"
                )
            )
            state = step_df.filter("offset IS NULL").select("id", "size", "is_gap")
        placements = stored(reduce(DataFrame.union, placement_dfs))
    return rows_with_id.join(placements, "id", "left").select(
        "row.*",
        F.coalesce("sequence_id", -1 - F.col("id")).alias("sequence_id"),
        F.zeroifnull("offset").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into ordered ``token_ids`` and ``doc_ids`` per ``sequence_id``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    token_ids = F.reduce(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
        )
    )


def min_additional_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, given the piece and gap counts per size.

    For every size, the pieces at least that large must fit into the gaps at least that large, both
    by total tokens and by count. Opening only this many lets small pieces fill the existing gaps.
    """
    capacity = len(piece_counts) - 1
    sizes = np.arange(len(piece_counts))
    excess_tokens = np.cumsum(((piece_counts - gap_counts) * sizes)[::-1]).max()
    pieces_at_least = np.cumsum(piece_counts[::-1])[::-1]
    gaps_at_least = np.cumsum(gap_counts[::-1])[::-1]
    bounds_by_count = (
        (pieces_at_least[size] - gaps_at_least[size::size].sum()) / (capacity // size)
        for size in np.flatnonzero(piece_counts)
    )
    return ceil(max(0, excess_tokens / capacity, *bounds_by_count))


def _compute_size_histograms(state: DataFrame, capacity: int) -> np.ndarray:
    """Count the pending pieces and the gaps of each size."""
    size = F.when(F.col("size").between(1, capacity), F.col("size"))
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_gap, size, count in state.groupBy("is_gap", size).count().collect():
        if size is None:
            raise ValueError(f"every length must lie between 1 and {capacity}")
        counts[int(is_gap), size] = count
    return counts


def _assign_pieces_to_gaps(
    state: DataFrame, piece_counts: np.ndarray, gap_counts: np.ndarray, range_rows: int
) -> DataFrame:
    """Set ``sequence_id`` to a gap's own id or, for a piece, the id of its matched gap, if any.

    A gap that fits the largest piece several times is split into that many equal slots, so short
    pieces do not need one step each.
    """
    min_size, max_size = map(int, np.flatnonzero(piece_counts)[[0, -1]])
    size, is_gap = F.col("size"), F.col("is_gap")
    num_slots = F.when(
        is_gap, F.greatest(F.floor(size / max_size), F.lit(1))
    ).otherwise(1)
    candidates = state.filter(size >= min_size).select(
        "id",
        "is_gap",
        F.when(is_gap, size).alias("room"),
        F.floor(size / num_slots).alias("size"),
        F.explode(F.sequence(F.lit(1), num_slots)).alias("slot"),
    )

    sizes = np.arange(len(gap_counts))
    slot_counts = (sizes // max_size).clip(min=1)
    rows_per_size = piece_counts + np.bincount(
        sizes // slot_counts, gap_counts * slot_counts, len(gap_counts)
    )
    partition_rows = balanced_partition_size(
        state.sparkSession, rows_per_size.sum(), _MIN_RANGE_ROWS, range_rows
    )
    salt_counts = ", ".join(
        str(int(num_rows // partition_rows) + 1) for num_rows in rows_per_size
    )
    salt = F.pmod(
        F.xxhash64("id", "slot"),
        F.from_json(F.lit(f"[{salt_counts}]"), "array<int>")[size],
    )
    candidates = candidates.withColumn("part", salt)

    # There are two ranges per size, plus two more for every ``partition_rows`` rows.
    range_key = ["size", "is_gap", "part"]
    sort_order = [size.desc(), is_gap.desc(), "part"]
    height_delta = F.when(is_gap, F.col("count")).otherwise(-F.col("count"))
    start_height = F.sum(height_delta).over(Window.orderBy(*sort_order)) - height_delta
    range_starts = (
        candidates.groupBy(range_key)
        .count()
        .select(*range_key, start_height.alias("before"))
    )
    rank = F.row_number().over(Window.partitionBy(range_key).orderBy("id", "slot"))
    height = F.col("before") + F.when(is_gap, rank).otherwise(1 - rank)
    matched_gap_id = F.lag("id").over(Window.partitionBy("height").orderBy(*sort_order))
    return (
        candidates.join(F.broadcast(range_starts), range_key)
        .withColumn("height", height)
        .withColumn(
            "sequence_id", F.when(is_gap, F.col("id")).otherwise(matched_gap_id)
        )
    )


def _apply_placements(assignments: DataFrame, capacity: int) -> DataFrame:
    """Compute each placed piece's ``offset``, shrink the gaps to match, and drop full sequences."""
    is_gap = F.col("is_gap")
    is_unplaced = F.col("sequence_id").isNull()
    sequence_window = Window.partitionBy("sequence_id", "alone").orderBy(
        "id", "slot", "is_gap"
    )
    full_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    tokens = F.col("tokens")
    offset = (
        capacity
        - F.max("room").over(full_window)
        + F.sum(tokens).over(running_window)
        - tokens
    )
    remaining = F.col("room") - F.sum(tokens).over(full_window)
    return (
        assignments.withColumn("alone", F.when(is_unplaced, F.col("id")))
        .withColumn("tokens", F.when(is_gap, 0).otherwise(F.col("size")))
        .withColumns(
            {
                "offset": F.when(~is_gap, offset),
                "size": F.when(is_gap, remaining).otherwise(tokens),
            }
        )
        .filter("slot = 1 AND size > 0")
        .select("id", "size", "is_gap", "sequence_id", "offset")
    )

"""Exact Jaccard similarity self-join on word shingles, based on the pigeonhole principle.

1. Partition each shingle set into segments (see ``set_segments``) and count each segment's
   frequency across the corpus.
2. Select each document's rarest segments. Similar documents select at least one in common, which
   puts them in the same candidate *group*, keyed by the segment's minimum document ID. Most
   documents select only unique segments and are pruned here.
3. In each task, index the segments and one-deletion neighbourhoods of its groups, allocate lookups
   by cost, and verify the candidates against their words.
4. Run connected components on the verified edges to form clusters.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolag.llm.arrays import ROW_BYTES, chunks
from aerolag.llm.corpus import (
    get_document_texts,
    balanced_partition_size,
    hint_shuffle_join,
    find_linked_components,
    scratch_tables,
    stored,
    total_text_bytes,
)
from aerolag.llm.exchange import find_duplicate_entries, assign_tiles, rebatch_by_key
from aerolag.llm.set_segments import (
    partition_into_segments,
    build_shingle_sets,
    find_spanning_edges,
)

BLOCK_BYTES = 1 << 20
# Blocks shrink by up to this factor to use all available parallelism.
_MAX_SPLIT_FACTOR = 32
_MIN_MEMBERS = 16


def cluster_documents(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster similar documents, returning ``doc_id``, ``n_shingles`` and ``component_id``.

    Text is tokenised on ASCII whitespace, and only A to Z are lowercased. A document's shingle set
    holds its distinct ``width``-word n-grams, or a single shingle of all its words if it is
    shorter. Two documents match if their Jaccard similarity is at least ``threshold``, and
    ``component_id`` is the minimum ID in their connected component. Null texts and texts without
    words never match. Rows with a null ID are dropped, duplicate IDs keep the row with the
    greatest text value, and other columns are ignored.

    ``block_bytes`` limits how much text a task holds in memory and does not affect the result.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            _, offsets = build_shingle_sets(chunk["text"], width)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "n_shingles": np.diff(offsets)}
            )

    return (
        get_document_texts(documents)
        .mapInArrow(count_shingles, "doc_id long, n_shingles long")
        .join(
            find_near_duplicates(documents, width, threshold, block_bytes),
            "doc_id",
            "left",
        )
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
    )


def find_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for all but the lowest-ID document of each cluster."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive and threshold above 0 and at most 1")
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    texts = get_document_texts(documents)
    with scratch_tables(documents.sparkSession) as materialise:
        groups = materialise(
            _build_candidate_groups(texts, width, threshold_ratio, materialise)
        )
        candidates = materialise(
            texts.join(hint_shuffle_join(groups), "doc_id", "left_semi").select(
                "doc_id",
                "text",
                F.unhex(F.sha2("text", 256)).alias("digest"),
                F.least(F.octet_length("text") + ROW_BYTES, F.lit(block_bytes)).alias(
                    "bytes"
                ),
            )
        )
        canonical_docs = materialise(
            candidates.groupBy("digest", "bytes").agg(F.min("doc_id").alias("original"))
        )
        members = materialise(
            groups.join(canonical_docs, F.col("doc_id") == F.col("original")).select(
                "group", "doc_id", (F.col("bytes") / block_bytes).alias("weight")
            )
        )
        components = _find_group_components(
            members,
            partial(_verify_candidates, candidates, width, threshold_ratio),
            materialise,
        )
        return stored(
            candidates.join(canonical_docs, "digest")
            .join(components, F.col("original") == F.col("node"), "left")
            .select("doc_id", F.coalesce("component", "original").alias("component_id"))
            .filter("doc_id != component_id")
        )


def _build_candidate_groups(
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    materialise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Pair each ``doc_id`` with every candidate ``group`` in which it may have a match.

    Uses prefix filtering: all documents rank segments in the same order, by corpus frequency. The
    first segment that two similar sets share is preceded by at most as many segments as the sets
    may differ in, so both select it.
    """
    # A word averages about six bytes, and size bands roughly double the segments per set.
    estimated_entries = int(
        total_text_bytes(texts) / 3 * max((1 - threshold) / threshold, 0.1)
    )
    shared_segments = find_duplicate_entries(
        texts,
        partial(_signatures, width, threshold),
        ["band", "spare"],
        estimated_entries,
        materialise,
    )
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        F.desc("holders"), F.desc("first_holder")
    )
    return (
        shared_segments.groupBy("doc_id", "band", "spare", "holders", "first_holder")
        .count()
        .withColumn("chosen", F.sum("count").over(frequency_window) > F.col("spare"))
        .filter("chosen")
        .select(F.col("first_holder").alias("group"), "doc_id")
        .distinct()
    )


def _signatures(width: int, threshold: Fraction, batch: pa.RecordBatch) -> np.ndarray:
    """Return the signature, document ID, band and ``spare`` count of each non-empty segment.

    ``spare`` is the number of non-empty segments that the view can skip. Empty segments rank last.
    The rare view that needs them gets a single entry for all of them, keyed by its band.
    """
    segments = partition_into_segments(
        *build_shingle_sets(batch["text"], width), threshold
    )
    is_nonempty = np.zeros(len(segments.view), bool)
    is_nonempty[segments.segment] = True
    spare_counts = (
        np.bincount(segments.view[is_nonempty], minlength=len(segments.owner))
        - segments.differences
        - 1
    )
    sparse_views = np.flatnonzero(spare_counts < 0)
    keys = np.concatenate(
        (segments.signature[is_nonempty].view(np.int64), segments.band[sparse_views])
    )
    view_fields = np.stack(
        (batch["doc_id"].to_numpy()[segments.owner], segments.band, spare_counts)
    )
    return np.vstack(
        (
            keys,
            view_fields.take(
                np.concatenate((segments.view[is_nonempty], sparse_views)), axis=1
            ),
        )
    )


def _find_group_components(
    members: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    materialise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the ``component`` of each matched ``node`` in candidate groups of any size.

    The first pass compares every block of a group with its first block, which resolves small
    groups and connects most of a large group in linear time. The second pass compares members
    outside a large group's largest component with all its blocks, so no edge between components
    is missed.

    Each block has a total ``weight`` of about 1, or less where that spreads a skewed group across
    more tasks. Blocks outside the largest component stay full-size, since they must be compared
    pairwise.
    """
    group_stats = materialise(
        members.groupBy("group")
        .agg(F.sum("weight").alias("total"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    work_units = (group_stats.agg(F.sum("total")).first()[0] or 0) * _MAX_SPLIT_FACTOR
    target_weight = F.lit(
        balanced_partition_size(members.sparkSession, work_units, 1, _MAX_SPLIT_FACTOR)
        / _MAX_SPLIT_FACTOR
    )
    # Cap the block count, since a first block with very few members would find few edges.
    num_blocks = F.least(
        F.ceil(F.col("total") / target_weight), F.floor(F.col("members") / _MIN_MEMBERS)
    )
    block_counts = group_stats.select(
        "group", F.greatest(num_blocks, F.ceil("total")).alias("blocks")
    )
    first_pass_columns = {
        "label": F.col("doc_id"),
        "block": _assign_block(F.col("blocks")),
        "leading": F.lit(1),
    }
    edges = materialise(
        verify(members.join(block_counts, "group").withColumns(first_pass_columns))
    )
    components = find_linked_components(edges)
    large_groups = block_counts.filter("blocks > 2")
    if large_groups.isEmpty():
        return components

    labelled_members = materialise(
        members.join(large_groups, "group", "left_semi")
        .join(components, F.col("doc_id") == F.col("node"), "left")
        .select(
            "group",
            "doc_id",
            "weight",
            F.coalesce("component", "doc_id").alias("label"),
        )
    )
    # The remaining members are replicated to every block of the largest component, so make those
    # blocks at least as large as the remaining members' blocks.
    remaining_weight = F.sum("weight") - F.max("weight")
    trailing_block_weight = F.least(
        F.greatest(remaining_weight, target_weight), F.lit(1)
    )
    block_layout = materialise(
        labelled_members.groupBy("group", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            F.max_by("label", "weight").alias("bulk"),
            F.ceil(F.max("weight") / trailing_block_weight).alias("trailing"),
            F.ceil(remaining_weight).alias("leading"),
        )
        .filter(F.col("leading") > 0)
    )
    num_leading = F.col("leading")
    num_trailing = F.col("trailing")
    largest_component_block = F.when(
        F.col("label") == F.col("bulk"), num_leading + _assign_block(num_trailing)
    )
    second_pass_columns = {
        "block": largest_component_block.otherwise(_assign_block(num_leading)),
        "blocks": num_leading + num_trailing,
    }
    new_edges = materialise(
        verify(
            labelled_members.join(block_layout, "group").withColumns(
                second_pass_columns
            )
        )
    )
    return (
        components
        if new_edges.isEmpty()
        else find_linked_components(edges.union(new_edges))
    )


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_blocks)


def _verify_candidates(
    texts: DataFrame, width: int, threshold: Fraction, members: DataFrame
) -> DataFrame:
    """Return (``source``, ``target``) edges that connect the similar documents in each tile."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Small tiles share one index. Any cross-tile edges this finds are also valid matches.
        for batch in rebatch_by_key(batches, "tile", "text", BLOCK_BYTES // 4):
            doc_ids, row_indices = np.unique(
                batch["doc_id"].to_numpy(), return_index=True
            )
            labels = batch["label"].to_numpy()[row_indices]
            pairs = find_spanning_edges(
                batch["text"].take(row_indices), labels, width, threshold
            )
            source, target = doc_ids[np.array(pairs, np.int64).reshape(-1, 2).T]
            yield pa.record_batch({"source": source, "target": target})

    tiles = assign_tiles(F.col("block"), F.col("blocks"), F.col("leading"))
    return (
        texts.select("doc_id", "text")
        .join(hint_shuffle_join(members), "doc_id")
        .select("group", "doc_id", "label", "text", F.inline(tiles))
        .select(
            F.xxhash64("group", "low", "high").alias("tile"), "doc_id", "label", "text"
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_edges, "source long, target long")
    )

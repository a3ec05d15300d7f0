"""Near-duplicate embedding detection by collision counting on random 1-D projections.

Similar unit vectors stay close under a random projection. Two vectors collide when one falls in a
window centred on the other, and only pairs with enough collisions are verified.

Even unrelated vectors collide on a third of the projections, so counting over the whole dataset
would be quadratic. Vectors are therefore first bucketed into small cells by random-hyperplane
locality-sensitive hashing (LSH), in several independent hash tables, and collisions are counted
within cells. The number of tables and the minimum collision count follow from the target recall.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from math import acos, ceil, comb, erf, log, log2, pi, sqrt
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.llm.corpus import (
    find_linked_components,
    deduplicate_by_id,
    scratch_tables,
    stored,
)
from aerolag.llm.exchange import assign_tiles

# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
_WINDOW_STDDEVS = 1.5


@dataclass(frozen=True)
class ProjectionSearch:
    """Parameters and random projections for an LSH similarity search."""

    threshold: float
    seed: int
    tables: int
    bits: int
    projections: int
    window: float
    min_collisions: int

    @classmethod
    def calibrated(
        cls,
        num_cells: float,
        threshold: float,
        recall: float,
        projections: int,
        seed: int,
    ) -> Self:
        """Choose parameters that find a pair at the threshold with probability >= ``recall``."""
        max_miss_prob = (1 - recall) / 2
        num_bits = ceil(log2(max(num_cells, 1)))
        table_miss_prob = 1 - (1 - acos(threshold) / pi) ** num_bits
        num_tables = (
            ceil(log(max_miss_prob) / log(table_miss_prob)) if table_miss_prob else 1
        )
        collision_prob = erf(_WINDOW_STDDEVS / sqrt(2))
        binomial_pmf = [
            comb(projections, count)
            * collision_prob**count
            * (1 - collision_prob) ** (projections - count)
            for count in range(projections + 1)
        ]
        min_collisions = int(
            np.searchsorted(np.cumsum(binomial_pmf), max_miss_prob, "right")
        )
        window = _WINDOW_STDDEVS * sqrt(2 - 2 * threshold)
        return cls(
            threshold, seed, num_tables, num_bits, projections, window, min_collisions
        )

    def cells(self, unit_vectors: np.ndarray, table_ids: Sequence[int]) -> np.ndarray:
        """Return each vector's cell (LSH bucket) in each of the given hash tables."""
        planes = self._directions(0, unit_vectors.shape[1], self.tables * self.bits)
        planes = planes.reshape(unit_vectors.shape[1], self.tables, self.bits)[
            :, list(table_ids)
        ]
        return (np.tensordot(unit_vectors, planes, 1) > 0) @ (1 << np.arange(self.bits))

    def collisions(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count the projections on which each candidate falls within each query's window."""
        directions = self._directions(1, queries.shape[1], self.projections)
        counts = np.zeros(
            (len(queries), len(candidates)), np.min_scalar_type(self.projections)
        )
        rank = np.empty(len(candidates), np.min_scalar_type(2 * len(candidates)))
        for centres, projected in zip(
            (queries @ directions).T, (candidates @ directions).T
        ):
            order = np.argsort(projected)
            rank[order] = np.arange(len(candidates))
            bounds = np.searchsorted(
                projected[order], (centres - self.window, centres + self.window)
            )
            start, end = bounds.astype(rank.dtype)[:, :, None]
            # Unsigned subtraction wraps ranks below the window to large values, excluding them.
            counts += rank - start < end - start
        return counts

    def _directions(self, stream_id: int, dimensions: int, count: int) -> np.ndarray:
        return np.random.default_rng((self.seed, stream_id)).standard_normal(
            (dimensions, count)
        )


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    projections: int = 32,
    block_size: int = 1024,
    tables_per_pass: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links`` (degree) and ``component_id``.

    Every edge has a cosine similarity of at least ``threshold`` in double precision, and each such
    pair is found with probability at least ``recall``. Each connected component is labelled with
    its minimum id. Vectors that are null, zero or contain a null or non-finite value have no
    edges, and vectors of different dimensions never match. Rows with a null id are dropped,
    duplicate ids keep the greatest vector in sort order, and other columns are ignored.

    Exact duplicates are searched once. Cells with more than ``block_size`` vectors are split into
    blocks that are compared pairwise. Tasks return counts and spanning edges rather than all
    pairs. Each hash table shuffles the vectors once, so ``tables_per_pass`` bounds disk usage.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    vectors = deduplicate_by_id(embeddings, "vec_id", "embedding")
    valid_vectors = vectors.filter(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    with scratch_tables(embeddings.sparkSession) as materialize:
        unique_vectors = materialize(
            valid_vectors.groupBy("embedding").agg(
                F.min("vec_id").alias("source"), F.count("*").alias("copies")
            )
        )
        num_cells = 2 * unique_vectors.count() / block_size
        search = ProjectionSearch.calibrated(
            num_cells, threshold, recall, projections, seed
        )
        passes = batched(range(search.tables), tables_per_pass)
        pass_edges = (
            _find_edges(unique_vectors, search, table_ids, block_size, materialize)
            for table_ids in passes
        )
        edges = reduce(DataFrame.union, pass_edges)
        degrees = edges.groupBy("source").agg(F.sum("links").alias("links"))
        components = find_linked_components(edges.filter("source != target"))
        clusters = materialize(
            unique_vectors.join(degrees, "source", "left")
            .join(components, F.col("source") == F.col("node"), "left")
            .select(
                "embedding",
                (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "source").alias("component_id"),
            )
            .filter("n_links > 0")
        )
        assignments = stored(
            valid_vectors.join(clusters, "embedding").drop("embedding")
        )
    return vectors.join(assignments, "vec_id", "left").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def _find_edges(
    unique_vectors: DataFrame,
    search: ProjectionSearch,
    table_ids: Sequence[int],
    block_size: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run ``_find_tile_edges`` over all cells of the given hash tables."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"]).to_numpy()
            for length in np.unique(lengths):
                rows = batch.filter(lengths == length)
                cells = search.cells(_l2_normalise(rows["embedding"]), table_ids)
                offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(table_ids)
                yield rows.append_column(
                    "cells", pa.ListArray.from_arrays(offsets, cells.ravel())
                )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, search)

    schema = unique_vectors.withColumn("cells", F.lit(None).cast("array<long>")).schema
    bucketed = materialize(unique_vectors.mapInArrow(assign_cells, schema)).select(
        *unique_vectors.columns,
        F.size("embedding").alias("length"),
        F.explode(F.map_from_arrays(F.lit(list(table_ids)), "cells")).alias(
            "table", "cell"
        ),
    )
    cell_key = ["length", "table", "cell"]
    block_counts = bucketed.groupBy(cell_key).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    return materialize(
        bucketed.join(materialize(block_counts.filter("blocks > 1")), cell_key, "left")
        .fillna({"blocks": 1})
        .withColumn("block", F.pmod(F.xxhash64("source"), "blocks"))
        .select(
            "*",
            F.inline(assign_tiles(F.col("block"), F.col("blocks"), F.col("blocks"))),
        )
        .groupBy(*cell_key, "low", "high")
        .applyInArrow(search_tile, "source long, target long, links long")
    )


def _l2_normalise(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale vectors of equal dimension to unit L2 norm, avoiding overflow on large values."""
    vectors = (
        pc.list_flatten(embeddings).to_numpy().reshape(len(embeddings), -1).astype("f8")
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _find_tile_edges(tile: pa.Table, search: ProjectionSearch) -> pa.Table:
    """Return each matched ``source`` in a tile, its degree and its component's minimum id as ``target``."""
    table_id, low_block, high_block = (
        tile[name][0].as_py() for name in ("table", "low", "high")
    )
    unit_vectors = _l2_normalise(tile["embedding"])
    ids, copy_counts, block_ids = (
        tile[name].to_numpy() for name in ("source", "copies", "block")
    )
    left, right = np.flatnonzero(block_ids == low_block), np.flatnonzero(
        block_ids == high_block
    )

    is_candidate = (
        search.collisions(unit_vectors[left], unit_vectors[right])
        >= search.min_collisions
    )
    if low_block == high_block:
        is_candidate = np.triu(is_candidate, 1)
    row_mask = is_candidate.any(axis=1)
    column_mask = is_candidate.any(axis=0)
    left, right, is_candidate = (
        left[row_mask],
        right[column_mask],
        is_candidate[row_mask][:, column_mask],
    )
    # Skip pairs that share a cell in an earlier hash table to avoid double counting.
    for left_cells, right_cells in zip(
        *(search.cells(unit_vectors[side], range(table_id)).T for side in (left, right))
    ):
        is_candidate &= left_cells[:, None] != right_cells
    row, column = np.nonzero(
        is_candidate & (unit_vectors[left] @ unit_vectors[right].T >= search.threshold)
    )

    sources = np.concatenate((left[row], right[column]))
    targets = np.concatenate((right[column], left[row]))
    degrees = np.bincount(sources, copy_counts[targets], len(ids)).astype(np.int64)
    roots = _find_component_roots(len(ids), sources, targets)
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return pa.table({"source": ids, "target": min_ids[roots], "links": degrees}).filter(
        degrees > 0
    )


def _find_component_roots(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the minimum node index in each node's component, given edges in both directions."""
    roots = np.arange(num_nodes)
    while not np.array_equal(roots[sources], roots[targets]):
        np.minimum.at(roots, roots[sources], roots[targets])
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots

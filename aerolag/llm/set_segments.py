"""Partition-based candidate filtering for similarity joins on shingle sets.

Two sets with Jaccard similarity at least ``t`` differ in at most ``(1 - t) / t`` times the size of
the smaller set. By the pigeonhole principle, hashing shingles into more segments than that leaves
at least one segment equal. An exact segment lookup finds the sets that match on that segment, so
all other sets have at least one difference there. Also probing its one-deletion neighbourhood
raises that bound to two. A set has found all its candidates once these bounds sum to one more than
its maximum allowed number of differences.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aerolag.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    lengths_to_parent_indices,
    index_in,
    concat_ranges,
    find_run_offsets,
    stable_argsort,
    hash_words,
)

# Maximum set size in each size band. A pair is searched for in the band of its smaller set.
_BAND_UPPER_BOUNDS = np.array([256 * 3**band // 2**band for band in range(42)])
_MIN_SEGMENTS = 64


@dataclass(frozen=True)
class Segments:
    """Segmented sets, with one partitioning (a *view*) per band in which a set may have a match."""

    # Per view: set index, band, whether that is the set's own band, maximum allowed differences
    # from a matching set, and segment offsets.
    owner: np.ndarray
    band: np.ndarray
    at_home: np.ndarray
    differences: np.ndarray
    bounds: np.ndarray
    # Per segment: view index, and a hash of the band, segment number and subset.
    view: np.ndarray
    signature: np.ndarray
    # Per shingle of each view: shingle hash and segment index.
    shingle: np.ndarray
    segment: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and each set's offsets.

    A text with fewer than ``width`` words has one shingle; a text with no words has none.
    """
    word_hashes, offsets = hash_words(texts)
    word_counts = np.diff(offsets)
    padding = np.where(word_counts > 0, width - word_counts, 0).clip(min=0)
    word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
    word_counts += padding
    rolling_hash = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        rolling_hash = (
            rolling_hash * GOLDEN_RATIO_64
            + word_hashes[shift : shift + len(rolling_hash)]
        )
    sizes = (word_counts - width + 1).clip(min=0)
    shingles = mix64(
        rolling_hash[concat_ranges(lengths_to_offsets(word_counts)[:-1], sizes)]
    )
    offsets = lengths_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    distinct_idx = np.flatnonzero(is_first[:-1])
    return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)


def partition_into_segments(
    shingles: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> Segments:
    """Partition sorted sets by the leading bits of their hashes; empty sets get no view."""
    numerator, denominator = threshold.as_integer_ratio()
    sizes = np.diff(offsets)
    own_band = np.searchsorted(_BAND_UPPER_BOUNDS, sizes)
    min_band = np.searchsorted(_BAND_UPPER_BOUNDS, -(-sizes * numerator // denominator))
    view_counts = np.where(sizes > 0, own_band - min_band + 1, 0)
    set_ids = lengths_to_parent_indices(view_counts)
    band = concat_ranges(min_band, view_counts)
    # Use 1/8 more segments than needed so even a band's largest set can skip its costliest ones.
    segment_counts = (
        _BAND_UPPER_BOUNDS[band] * (denominator - numerator) // numerator * 9 // 8 + 4
    ).clip(min=_MIN_SEGMENTS)
    segment_offsets = lengths_to_offsets(segment_counts)
    view = lengths_to_parent_indices(segment_counts)

    shingle = shingles[concat_ranges(offsets[set_ids], sizes[set_ids])]
    segment = (shingle >> 34).view(np.int64) * np.repeat(
        segment_counts, sizes[set_ids]
    ) >> 30
    segment += np.repeat(segment_offsets[:-1], sizes[set_ids])
    signature = mix64(band[view] << 40 | concat_ranges(0, segment_counts))
    np.add.at(signature, segment, shingle)
    max_differences = (
        np.minimum(sizes[set_ids], _BAND_UPPER_BOUNDS[band])
        * (denominator - numerator)
        // numerator
    )
    is_own_band = band == own_band[set_ids]
    return Segments(
        set_ids,
        band,
        is_own_band,
        max_differences,
        segment_offsets,
        view,
        signature,
        shingle,
        segment,
    )


def find_spanning_edges(
    texts: pa.Array, labels: np.ndarray, width: int, threshold: Fraction
) -> list[tuple[int, int]]:
    """Return pairs of text indices that form a spanning forest of the similarity graph.

    Texts with equal ``labels`` are treated as already connected. A candidate is verified only if
    it is still in another component, so a cluster of near-duplicates costs about one comparison
    per text.
    """
    shingles, offsets = build_shingle_sets(texts, width)
    sizes, labels = np.diff(offsets), labels.copy()
    shingle_ids = pc.dictionary_encode(shingles).indices.to_numpy()
    in_probe = np.zeros(len(shingles), bool)
    numerator, denominator = threshold.as_integer_ratio()

    def meets_threshold(overlap, size, other_size):
        return overlap * denominator >= numerator * (size + other_size - overlap)

    def count_overlaps(probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_shingles = shingle_ids[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_shingles] = True
        is_shared = in_probe[
            shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_probe[probe_shingles] = False
        return np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )

    @cache
    def get_exact_shingles(index: int) -> set[tuple[bytes, ...]]:
        words = texts[index].as_buffer().to_pybytes().lower().split()
        return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))

    edges = []
    postings, probes, starts, lengths = _plan_probes(
        partition_into_segments(shingles, offsets, threshold)
    )
    for run_start, run_end in pairwise(find_run_offsets(probes)):
        probe = probes[run_start]
        candidates = postings[
            concat_ranges(starts[run_start:run_end], lengths[run_start:run_end])
        ]
        candidates = np.unique(candidates[labels[candidates] != labels[probe]])
        if not len(candidates):
            continue
        for candidate in candidates[
            meets_threshold(
                count_overlaps(probe, candidates), sizes[probe], sizes[candidates]
            )
        ]:
            if labels[candidate] != labels[probe]:
                probe_set = get_exact_shingles(probe)
                candidate_set = get_exact_shingles(candidate)
                if meets_threshold(
                    len(probe_set & candidate_set), len(probe_set), len(candidate_set)
                ):
                    labels[labels == labels[candidate]] = labels[probe]
                    edges.append((probe, candidate))
    return edges


class _InvertedIndex:
    """Inverted index from each signature to the sets that contain it."""

    def __init__(self, signatures: np.ndarray, set_ids: np.ndarray):
        encoded = pc.dictionary_encode(signatures)
        signature_ids = encoded.indices.to_numpy()
        self._signatures = encoded.dictionary
        self._bounds = lengths_to_offsets(np.bincount(signature_ids))
        self.postings = set_ids[stable_argsort(signature_ids)]

    def find(self, signatures: np.ndarray) -> np.ndarray:
        """Return the start offset and length of each signature's posting list."""
        indices = index_in(signatures, self._signatures)
        return np.stack(
            (self._bounds[indices], np.append(np.diff(self._bounds), 0)[indices])
        )


def _plan_probes(segments: Segments) -> tuple[np.ndarray, ...]:
    """Return all postings and the probe set, start and length of each list to scan, sorted by set."""
    set_ids = segments.owner[segments.view]
    is_indexed = segments.at_home[segments.view]
    deletions = segments.signature[segments.segment] - segments.shingle
    deletion_set_ids = set_ids[segments.segment]
    is_deletion_indexed = is_indexed[segments.segment]
    segment_index = _InvertedIndex(segments.signature[is_indexed], set_ids[is_indexed])
    deletion_index = _InvertedIndex(
        deletions[is_deletion_indexed], deletion_set_ids[is_deletion_indexed]
    )

    exact_hits = segment_index.find(segments.signature)
    superset_hits = deletion_index.find(segments.signature)
    subset_hits = segment_index.find(deletions)
    superset_hits[0] += len(segment_index.postings)
    neighbourhood_cost = superset_hits[1].copy()
    np.add.at(neighbourhood_cost, segments.segment, subset_hits[1])
    allocation = allocate(segments, exact_hits[1] - is_indexed, neighbourhood_cost)

    posting_lists = np.hstack(
        (
            np.vstack((set_ids, exact_hits))[
                :, (allocation > 0) & (exact_hits[1] > is_indexed)
            ],
            np.vstack((set_ids, superset_hits))[:, allocation > 1],
            np.vstack((deletion_set_ids, subset_hits))[
                :, (allocation > 1)[segments.segment]
            ],
        )
    )
    posting_lists = posting_lists[:, posting_lists[2] > 0]
    postings = np.concatenate((segment_index.postings, deletion_index.postings))
    return postings, *posting_lists[:, stable_argsort(posting_lists[0])]


def allocate(
    segments: Segments, exact_cost: np.ndarray, neighbourhood_cost: np.ndarray
) -> np.ndarray:
    """Return the number of differences each segment's lookups must account for: 0, 1 or 2.

    Each view greedily selects its cheapest lookups, measured in postings, until they account for
    more than its allowed differences. A neighbourhood lookup is only useful after the exact lookup
    of the same segment, so it is never treated as cheaper.
    """
    costs = np.stack(
        (exact_cost, np.maximum(exact_cost, neighbourhood_cost)), axis=1
    ).ravel()
    order = stable_argsort(
        np.repeat(segments.view, 2) * (costs.max(initial=0) + 1) + costs
    )
    selected = order[concat_ranges(2 * segments.bounds[:-1], segments.differences + 1)]
    return np.bincount(selected // 2, minlength=len(segments.view))

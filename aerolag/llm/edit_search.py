"""Approximate substring matching by edit distance, using a pigeonhole filter.

A pattern that allows ``k`` errors is split into ``k + 1`` pieces, so any match contains at least
one piece exactly. Short pieces produce false positives, so adjacent pieces are grouped into
*stretches* of at most 64 bytes. By the same principle, some stretch has fewer errors than pieces.
A vectorized bit-parallel check applies this to all hits before the few remaining candidates are
fully verified.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aerolag.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    byte_buffer,
    dense_ranks,
    hash_slices,
    sliding_uint64,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)

_WORD_BITS = 64
_HITS_PER_BATCH = 1 << 16
_SPACE = ord(" ")
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
)


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and collapse runs of non-alphanumeric ASCII characters into one space.

    Returns bytes and offsets in the same format as ``byte_buffer``.
    """
    data, offsets = byte_buffer(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8)
    extra_spaces = np.flatnonzero((data[1:] == _SPACE) & (data[:-1] == _SPACE)) + 1
    return np.delete(data, extra_spaces), offsets - np.searchsorted(
        extra_spaces, offsets
    )


def myers_distances(match_masks: Iterable, length, last_bit) -> Iterator:
    """Yield the pattern's minimum edit distance to a substring ending at each text position.

    Implements Myers' bit-parallel algorithm. ``match_masks`` holds a bitmask of matching pattern
    positions for each text symbol. Supports both arbitrary-precision Python integers and arrays
    of machine words.
    """
    full_mask = last_bit | (last_bit - 1)
    vert_pos = full_mask
    vert_neg = last_bit & 0
    distance = length
    for match_mask in match_masks:
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance = distance + (horiz_pos & last_bit != 0) - (horiz_neg & last_bit != 0)
        horiz_pos = horiz_pos << 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
        yield distance


def min_substring_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum edit distance from a non-empty pattern to any substring of ``text``."""
    symbol_masks = [0] * 256
    for position, byte in enumerate(pattern):
        symbol_masks[byte] |= 1 << position
    match_masks = (symbol_masks[byte] for byte in text)
    return min(
        myers_distances(match_masks, len(pattern), 1 << len(pattern) - 1),
        default=len(pattern),
    )


class PieceIndex:
    """Index of pattern pieces, allowing each pattern ``error_rate`` times its byte length in edits."""

    def __init__(self, patterns: list[bytes], error_rate: float):
        self._patterns = patterns
        self._data, offsets = byte_buffer(pa.array(patterns, pa.large_binary()))
        self._lengths = np.diff(offsets)
        self._budgets = np.floor(self._lengths * error_rate + 1e-9).astype(np.int64)

        pattern_idx = lengths_to_parent_indices(self._budgets + 1)
        piece_number = concat_ranges(0, self._budgets + 1)
        length = self._lengths[pattern_idx]
        num_pieces = self._budgets[pattern_idx] + 1
        pieces_per_stretch = (_WORD_BITS // -(-length // num_pieces)).clip(min=1)
        stretch_number = (
            piece_number * -(-num_pieces // pieces_per_stretch) // num_pieces
        )
        self._pattern = pattern_idx
        self._offset = piece_number * length // num_pieces
        self._start = offsets[pattern_idx] + self._offset
        self._size = (piece_number + 1) * length // num_pieces - self._offset
        self._hash = hash_slices(self._data, self._start, self._size)

        run_offsets = find_run_offsets(pattern_idx, stretch_number)
        self._stretch = lengths_to_parent_indices(np.diff(run_offsets))
        self._stretch_errors = np.diff(run_offsets) - 1
        self._stretch_start = self._start[run_offsets[:-1]]
        self._stretch_size = np.add.reduceat(self._size, run_offsets[:-1]).clip(
            max=_WORD_BITS
        )

        # Index pieces by prefix hash, with a prefilter table that rejects most text positions.
        self._head_mask = LOW_BYTE_MASKS[min(self._size.min(), 8)]
        prefix_hashes = (
            sliding_uint64(self._data)[self._start] & self._head_mask
        ) * GOLDEN_RATIO_64
        self._by_head = np.argsort(prefix_hashes)
        self._heads = prefix_hashes[self._by_head]
        self._unused_bits = _WORD_BITS - min(len(prefix_hashes).bit_length() + 7, 25)
        self._maybe = np.zeros(1 << _WORD_BITS - self._unused_bits, bool)
        self._maybe[prefix_hashes >> self._unused_bits] = True

    def search(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], int]:
        """Map each (text, pattern) index pair within the error budget to its minimum distance."""
        windows = [np.empty((4, 0), np.int64)]
        for positions, piece_idx in self._exact_hits(data):
            is_candidate = self._stretch_fits(data, positions, piece_idx)
            positions = positions[is_candidate]
            piece_idx = piece_idx[is_candidate]
            text_idx = np.searchsorted(offsets, positions, "right") - 1
            pattern_idx = self._pattern[piece_idx]
            aligned_start = positions - self._offset[piece_idx]
            max_errors = self._budgets[pattern_idx]
            start = np.maximum(aligned_start - max_errors, offsets[text_idx])
            end = np.minimum(
                aligned_start + self._lengths[pattern_idx] + max_errors,
                offsets[text_idx + 1],
            )
            windows.append(_merged(np.stack((text_idx, pattern_idx, start, end))))

        matches = {}
        for text_idx, pattern_idx, start, end in _merged(np.hstack(windows)).T.tolist():
            distance = min_substring_distance(
                self._patterns[pattern_idx], data[start:end].tobytes()
            )
            if distance <= matches.get(
                (text_idx, pattern_idx), self._budgets[pattern_idx]
            ):
                matches[text_idx, pattern_idx] = distance
        return matches

    def _exact_hits(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions and piece indices of all exact piece matches in bounded batches."""
        prefix_hashes = (sliding_uint64(data)[:-1] & self._head_mask) * GOLDEN_RATIO_64
        candidates = np.flatnonzero(
            self._maybe.take((prefix_hashes >> self._unused_bits).view(np.int64))
        )
        range_starts = np.searchsorted(self._heads, prefix_hashes[candidates])
        counts = (
            np.searchsorted(self._heads, prefix_hashes[candidates], "right")
            - range_starts
        )
        for start, end in pairwise(
            find_run_offsets(np.cumsum(counts) // _HITS_PER_BATCH)
        ):
            positions = np.repeat(candidates[start:end], counts[start:end])
            piece_idx = self._by_head[
                concat_ranges(range_starts[start:end], counts[start:end])
            ]
            sizes = np.minimum(self._size[piece_idx], len(data) - positions)
            is_match = hash_slices(data, positions, sizes) == self._hash[piece_idx]
            if is_match.any():
                yield positions[is_match], piece_idx[is_match]

    def _stretch_fits(
        self, data: np.ndarray, positions: np.ndarray, piece_idx: np.ndarray
    ) -> np.ndarray:
        """Check whether the text around each hit matches its stretch within the allowed errors."""
        stretch_idx = self._stretch[piece_idx]
        unique_stretches, stretch_rank = dense_ranks(stretch_idx)
        sizes = self._stretch_size[unique_stretches]
        symbols = self._data[
            concat_ranges(self._stretch_start[unique_stretches], sizes)
        ]
        symbol_masks = np.zeros(256 * len(unique_stretches), np.uint64)
        np.add.at(
            symbol_masks,
            256 * lengths_to_parent_indices(sizes) + symbols,
            1 << concat_ranges(0, sizes).view("u8"),
        )

        size = self._stretch_size[stretch_idx]
        max_errors = self._stretch_errors[stretch_idx]
        start = (
            positions
            - (self._start[piece_idx] - self._stretch_start[stretch_idx])
            - max_errors
        )
        match_masks = (
            symbol_masks[256 * stretch_rank + data.take(start + step, mode="clip")]
            for step in range((size + 2 * max_errors).max())
        )
        min_distances = size
        for distances in myers_distances(
            match_masks, size, 1 << (size - 1).view(np.uint64)
        ):
            min_distances = np.minimum(min_distances, distances)
        return min_distances <= max_errors


def _merged(windows: np.ndarray) -> np.ndarray:
    """Merge overlapping windows for each text and pattern. Assumes windows are not nested."""
    text_idx, pattern_idx, start, end = windows[:, np.lexsort(windows[::-1])]
    first_idx = find_run_offsets(
        text_idx, pattern_idx, np.cumsum(start > np.roll(end, 1))
    )[:-1]
    return np.stack(
        (
            text_idx[first_idx],
            pattern_idx[first_idx],
            start[first_idx],
            np.maximum.reduceat(end, first_idx),
        )
    )

"""Vectorized NumPy helpers for processing Arrow batches of text."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The odd number nearest to 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian word.
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# Per-row overhead added to the text size, so that chunks of very short texts are also bounded.
ROW_BYTES = 256

_LONG_SLICE_BYTES = 128


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``size`` bytes of ``column``."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + ROW_BYTES
        )
        for start, end in pairwise(find_run_offsets(cumulative_bytes // size)):
            yield batch.slice(start, end - start)
        # Release unused memory so a reused worker does not accumulate each operator's peak usage.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian 64-bit word starting at each byte offset, zero-padded at the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers.

    Sorting values is several times faster, so indices are packed into the low bits when they fit.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return (
        np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys)))
        & (1 << index_bits) - 1
    )


def dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of non-negative integer keys and each key's dense rank."""
    order = stable_argsort(keys)
    sorted_keys = keys[order]
    run_offsets = find_run_offsets(sorted_keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = lengths_to_parent_indices(np.diff(run_offsets))
    return sorted_keys[run_offsets[:-1]], ranks


def index_in(
    values: np.ndarray | pa.Array, value_set: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the first index of each value in ``value_set``, or -1 if it is absent."""
    return (
        pc.index_in(values, pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit words."""
    values = values.view(np.uint64)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each slice."""
    words = sliding_uint64(data)
    hashes = mix64(
        lengths.view(np.uint64) * GOLDEN_RATIO_64
        ^ words[starts] & LOW_BYTE_MASKS[lengths.clip(max=8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SLICE_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        word = (
            words[starts[pending] + offset]
            & LOW_BYTE_MASKS[remaining_bytes.clip(max=8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ word)
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offsets into it.

    Words are split on ASCII whitespace, and ASCII letters are lowercased before hashing.
    """
    data, offsets = byte_buffer(pc.ascii_lower(texts))
    is_whitespace = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] != is_whitespace[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & ~is_whitespace)
    ends = np.flatnonzero(is_boundary[1:] & ~is_whitespace) + 1
    return hash_slices(data, starts, ends - starts), np.searchsorted(starts, offsets)

"""Exact deduplication of long substrings using a distributed merge sort of suffixes.

A *window* is a substring of ``length`` bytes within one document. Each window has an *anchor* (its
minimizer): the position in its first three quarters whose following bytes have the lowest hash.
Equal windows have their anchor at the same offset, so only suffixes that start at anchors need
sorting, about one in 150 for 400-byte windows.

1. Anchors with a unique *seed* (the first quarter window of their suffix) are filtered out.
2. Tasks sort the remaining suffixes and shuffle them, as front-coded runs, into buckets by seed.
3. Each bucket merges its runs with a loser tree, which also yields the longest common prefix (LCP)
   array.
4. A window is repeated if it fully matches at another anchor, both before and after the anchor.

Hashes are only used to select and partition suffixes. Every removal is verified by comparing bytes.

The same algorithm finds repeated word passages, with windows and positions measured in words.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from aerolag.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    lengths_to_offsets,
    byte_buffer,
    chunks,
    hash_slices,
    sliding_uint64,
    stable_argsort,
    hash_words,
)
from aerolag.llm.corpus import (
    get_document_texts,
    scratch_tables,
    stored,
    total_text_bytes,
)
from aerolag.llm.exchange import find_duplicate_entries
from aerolag.llm.string_merge import (
    front_code,
    front_decode,
    merge_runs,
    common_prefix_lengths,
)

_SUFFIXES_AT_ONCE = 30_000
# Words can be arbitrarily long, so a suffix gains one unit of weight per this many bytes.
_SUFFIX_BYTES = 1024
_WINDOWS_AT_ONCE = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)

# A (doc_id, position) pair. A suffix with no location is kept only so that others can match it.
Location = tuple[int, int]
_NO_LOCATION = (0, -1)

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_REPEAT_TYPE = pa.struct({"doc_id": pa.int64(), "start": pa.int64(), "end": pa.int64()})
_RUNS_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "shared": pa.list_(pa.int32()),
        "tails": pa.list_(pa.binary()),
        "before": pa.list_(pa.binary()),
        "doc_ids": pa.list_(pa.int64()),
        "anchors": pa.list_(pa.int64()),
        "settled": pa.list_(_REPEAT_TYPE),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
    }
)


class _Suffix(NamedTuple):
    """The bytes covered by all windows of one anchor, split at the anchor position."""

    after: bytes
    before: bytes
    crowded: bool


class _TextUnit(NamedTuple):
    """The unit in which window lengths are measured (bytes or words).

    ``sketch`` maps texts to one byte per unit for anchor selection. ``split`` splits a text into
    units, ``join`` combines units into a string, and ``size`` counts the complete units in any
    prefix of such a string. ``width`` is the estimated bytes per unit, used to size buckets.
    """

    sketch: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    size: Callable[[bytes], int]
    width: int


def _word_sketch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = hash_words(texts)
    return hashes.astype(np.uint8), offsets


_BYTE_UNIT = _TextUnit(sketch=byte_buffer, split=bytes, join=bytes, size=len, width=1)
_WORD_UNIT = _TextUnit(
    sketch=_word_sketch,
    split=bytes.split,
    join=lambda words: b" ".join([*words, b""]),
    size=lambda string: string.count(b" "),
    width=4,
)


def remove_repeated_substrings(
    documents: DataFrame, length: int = 400, hot_seed_threshold: int = 100_000
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    Returns one row per document: ``doc_id``, its UTF-8 size ``n_bytes``, the maximal ``removed``
    spans ``[start, end)``, and the ``kept`` bytes, which may be cut inside a multibyte character.
    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries, and null text is treated as empty. Rows with a null id
    are dropped, duplicate ids are deduplicated by keeping the maximum text, and other columns are
    ignored.

    A seed with more than ``hot_seed_threshold`` anchors would skew its bucket. Its windows are
    sorted as individual suffixes and spread across all buckets, which does not change the result.
    """
    texts = get_document_texts(documents)
    spans = _find_repeated_spans(texts, _BYTE_UNIT, length, hot_seed_threshold)
    # This join and the join with the anchors reuse the same shuffle of the texts.
    return texts.join(spans, "doc_id", "left").mapInArrow(
        _remove_spans, from_arrow_schema(_RESULT_SCHEMA)
    )


def find_repeated_passages(
    documents: DataFrame, length: int = 51, hot_seed_threshold: int = 100_000
) -> DataFrame:
    """Find the words covered by a sequence of ``length`` words that occurs more than once.

    Returns one row per maximal passage, regardless of its size in bytes: ``doc_id`` and the word
    positions ``[start, end)``. Words are delimited by any run of ASCII whitespace and are compared
    byte for byte. All other behaviour matches ``remove_repeated_substrings``.
    """
    spans = _find_repeated_spans(
        get_document_texts(documents), _WORD_UNIT, length, hot_seed_threshold
    )
    return spans.mapInArrow(_emit_passages, from_arrow_schema(pa.schema(_REPEAT_TYPE)))


def _find_repeated_spans(
    texts: DataFrame, unit: _TextUnit, length: int, hot_seed_threshold: int
) -> DataFrame:
    """Return the sorted, possibly overlapping ``spans`` of each document with repeated windows."""
    if length < 1:
        raise ValueError("length must be positive")
    seed = max(1, length // 4)
    with scratch_tables(texts.sparkSession) as store:
        candidate_anchors = find_duplicate_entries(
            texts,
            partial(_select_anchors, unit=unit, length=length, seed=seed),
            ["start", "anchor", "end", "weight"],
            2 * total_text_bytes(texts) // unit.width // (length - seed + 2),
            store,
        ).withColumn("crowded", F.col("holders") > hot_seed_threshold)
        num_windows = F.col("end") - F.col("start") - length + 1
        suffix_weight = F.when(F.col("crowded"), num_windows).otherwise(1) * F.col(
            "weight"
        )
        anchors = stored(
            candidate_anchors.groupBy("doc_id").agg(
                F.collect_list(F.struct("start", "anchor", "end", "crowded")).alias(
                    "anchors"
                ),
                F.sum(suffix_weight).alias("suffixes"),
            )
        )
    num_buckets = (
        anchors.agg(F.sum("suffixes")).first()[0] or 0
    ) // _SUFFIXES_AT_ONCE + 1

    def find_bucket_repeats(runs: pa.Table) -> pa.Table:
        return _merge_bucket(runs, unit, length, seed)

    return (
        texts.join(anchors.drop("suffixes"), "doc_id")
        .mapInArrow(
            partial(
                _build_sorted_runs,
                unit=unit,
                length=length,
                seed=seed,
                buckets=num_buckets,
            ),
            from_arrow_schema(_RUNS_SCHEMA),
        )
        .groupBy("bucket")
        .applyInArrow(find_bucket_repeats, from_arrow_schema(pa.schema(_REPEAT_TYPE)))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _select_anchors(
    batch: pa.RecordBatch, unit: _TextUnit, length: int, seed: int
) -> np.ndarray:
    """Return each anchor's seed hash, document id, positions (start, anchor, end) and weight."""
    data, offsets = unit.sketch(batch["text"])
    num_windows = len(data) - length + 1
    if num_windows <= 0:
        return np.empty((6, 0), np.int64)
    change_points, minimizers = _window_minima(
        data, num_windows, length - seed + 1, min(seed, 8)
    )
    split_points = np.unique(
        np.concatenate((change_points, offsets, offsets - length + 1)).clip(
            0, num_windows
        )
    )
    start = split_points[:-1]
    end = split_points[1:] - 1 + length
    doc_idx = np.searchsorted(offsets, start, "right") - 1
    within_doc = end <= offsets[doc_idx + 1]
    start = start[within_doc]
    end = end[within_doc]
    doc_idx = doc_idx[within_doc]
    anchor = minimizers[np.searchsorted(change_points, start, "right") - 1]
    seed_hash = hash_slices(data, anchor, np.full(len(anchor), seed)).view(np.int64)
    positions = np.stack((start, anchor, end)) - offsets[doc_idx]
    bytes_per_unit = (
        pc.binary_length(batch["text"]).to_numpy()[doc_idx] // np.diff(offsets)[doc_idx]
    )
    weight = 1 + (end - start) * bytes_per_unit // _SUFFIX_BYTES
    return np.vstack(
        (seed_hash, batch["doc_id"].to_numpy()[doc_idx], positions, weight)
    )


def _window_minima(
    data: np.ndarray, num_windows: int, choices: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows where the anchor may change, and their anchors (leftmost on ties)."""
    words = sliding_uint64(data)
    change_points = []
    anchors = []
    for start in range(0, num_windows, _WINDOWS_AT_ONCE):
        stop = min(start + _WINDOWS_AT_ONCE, num_windows) + choices - 1
        minima = (
            words[start:stop] & LOW_BYTE_MASKS[ngram_size]
        ) * GOLDEN_RATIO_64 & ~_POSITION_MASK
        minima |= np.arange(start, stop, dtype=np.uint64)
        covered = 1
        while covered < choices:
            step = min(covered, choices - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        change_idx = np.append(0, np.flatnonzero(minima[1:] != minima[:-1]) + 1)
        change_points.append(change_idx + start)
        anchors.append((minima[change_idx] & _POSITION_MASK).view(np.int64))
    return np.concatenate(change_points), np.concatenate(anchors)


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch],
    unit: _TextUnit,
    length: int,
    seed: int,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Sort each batch of suffixes and partition it into one front-coded run per bucket."""
    confirmed_repeats: list[tuple[int, int, int]] = []
    distinct_suffixes = (
        entry
        for suffix_batch in _batch_suffixes(_suffixes(batches, unit))
        for entry in _deduplicate_suffixes(suffix_batch, unit, confirmed_repeats)
    )
    for suffix_batch in _batch_suffixes(
        _split_hot_seeds(distinct_suffixes, unit, length)
    ):
        runs = defaultdict(list)
        for suffix, location in sorted(
            _deduplicate_suffixes(suffix_batch, unit, confirmed_repeats)
        ):
            prefix = unit.split(suffix.after)[: length if suffix.crowded else seed]
            prefix_hash = xxh3_64_intdigest(unit.join(prefix))
            runs[prefix_hash % buckets].append((suffix.after, suffix.before, *location))
        rows = []
        for run_idx, (bucket, run) in enumerate(runs.items()):
            after, *other_columns = zip(*run)
            rows.append(
                (
                    bucket,
                    *front_code(after),
                    *other_columns,
                    confirmed_repeats[run_idx :: len(runs)],
                )
            )
        confirmed_repeats.clear()
        yield pa.record_batch(list(zip(*rows)), schema=_RUNS_SCHEMA)


def _batch_suffixes(
    entries: Iterable[tuple[_Suffix, Location]],
) -> Iterator[list[tuple[_Suffix, Location]]]:
    """Group entries into batches of ``_SUFFIXES_AT_ONCE`` suffixes, or fewer if they are long."""
    batch, weight = [], 0
    for suffix, location in entries:
        batch.append((suffix, location))
        weight += 1 + (len(suffix.before) + len(suffix.after)) // _SUFFIX_BYTES
        if weight >= _SUFFIXES_AT_ONCE:
            yield batch
            batch, weight = [], 0
    if batch:
        yield batch


def _suffixes(
    batches: Iterator[pa.RecordBatch], unit: _TextUnit
) -> Iterator[tuple[_Suffix, Location]]:
    for chunk in chunks(batches):
        texts = list(map(unit.split, chunk["text"].cast(pa.large_binary()).to_pylist()))
        doc_ids = chunk["doc_id"].to_pylist()
        anchors = chunk["anchors"]
        columns = (pc.list_parent_indices(anchors), *anchors.flatten().flatten())
        for row, start, anchor, end, is_hot in zip(
            *(column.to_pylist() for column in columns)
        ):
            after = unit.join(texts[row][anchor:end])
            before = unit.join(texts[row][start:anchor])
            yield _Suffix(after, before, is_hot), (doc_ids[row], anchor)


def _deduplicate_suffixes(
    entries: Iterable[tuple[_Suffix, Location]],
    unit: _TextUnit,
    settled: list[tuple[int, int, int]],
) -> Iterator[tuple[_Suffix, Location]]:
    """Yield distinct suffixes, appending the spans of duplicates to ``settled`` as known repeats."""
    locations_by_suffix = defaultdict(list)
    for suffix, location in entries:
        locations_by_suffix[suffix].append(location)
    for suffix, locations in locations_by_suffix.items():
        if len(locations) > 1:
            settled += (
                (
                    doc_id,
                    anchor - unit.size(suffix.before),
                    anchor + unit.size(suffix.after),
                )
                for doc_id, anchor in locations
                if anchor >= 0
            )
        yield suffix, locations[0] if len(locations) == 1 else _NO_LOCATION


def _split_hot_seeds(
    entries: Iterable[tuple[_Suffix, Location]], unit: _TextUnit, length: int
) -> Iterator[tuple[_Suffix, Location]]:
    """Expand each suffix with a hot seed into one suffix per window."""
    for suffix, (doc_id, anchor) in entries:
        if not suffix.crowded:
            yield suffix, (doc_id, anchor)
            continue
        units = unit.split(suffix.before + suffix.after)
        start = anchor - unit.size(suffix.before)
        for shift in range(len(units) - length + 1):
            location = (doc_id, start + shift) if anchor >= 0 else _NO_LOCATION
            yield _Suffix(unit.join(units[shift : shift + length]), b"", True), location


def _merge_bucket(runs: pa.Table, unit: _TextUnit, length: int, seed: int) -> pa.Table:
    """Merge the runs of one bucket and return the repeated spans among its suffixes."""
    run_lcps = runs["shared"].to_pylist()
    tails = runs["tails"].to_pylist()
    cursors = [
        count(start) for start in lengths_to_offsets([len(run) for run in run_lcps])
    ]
    merged = merge_runs(list(map(front_decode, run_lcps, tails)))
    order, lcps = np.array([(next(cursors[run]), lcp) for run, lcp in merged]).T

    def get_sorted_column(name: str) -> pa.ChunkedArray:
        return pc.list_flatten(runs[name]).take(order)

    strings = [
        string for run in map(front_decode, run_lcps, tails) for string, _ in run
    ]
    after = [strings[index] for index in order]
    before = get_sorted_column("before").to_pylist()
    lcps = _prefix_sizes(after, lcps, unit)
    sizes = np.array(list(map(unit.size, after)))
    left_extent, right_extent = _repeated_extents(
        lcps, sizes, before, unit, length, seed
    )
    anchors = get_sorted_column("anchors").to_numpy()
    repeats = pa.table(
        [get_sorted_column("doc_ids"), anchors - left_extent, anchors + right_extent],
        pa.schema(_REPEAT_TYPE),
    )
    confirmed_repeats = pc.list_flatten(runs["settled"]).combine_chunks()
    repeats = repeats.filter((right_extent > 0) & (anchors >= 0))
    return pa.concat_tables([repeats, pa.Table.from_struct_array(confirmed_repeats)])


def _prefix_sizes(
    strings: list[bytes], ends: Iterable[int], unit: _TextUnit
) -> np.ndarray:
    """Count the complete units in each string before its byte offset in ``ends``."""
    return np.array([unit.size(string[:end]) for string, end in zip(strings, ends)])


def _repeated_extents(
    lcps: np.ndarray,
    sizes: np.ndarray,
    before: list[bytes],
    unit: _TextUnit,
    length: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far repeated windows extend left and right of each anchor, in suffix order.

    Windows that start ``offset`` units before their anchors are equal if their suffixes fall in the
    same LCP interval and their reversed left contexts do too, in the contexts' own LCP array.
    """
    num_suffixes = len(before)
    contexts = [unit.join(unit.split(context)[::-1]) for context in before]
    context_order = sorted(range(num_suffixes), key=contexts.__getitem__)
    contexts = [contexts[index] for index in context_order]
    context_lcps = _prefix_sizes(contexts, common_prefix_lengths(contexts), unit)
    context_rank = np.argsort(context_order)
    context_sizes = np.array(list(map(unit.size, before)))

    left_extent = np.zeros(num_suffixes, np.int64)
    right_extent = np.zeros(num_suffixes, np.int64)
    for offset in range(length - seed + 1):
        valid_idx = np.flatnonzero(
            (offset <= context_sizes) & (length - offset <= sizes)
        )
        window_keys = np.cumsum(lcps < length - offset)[valid_idx] * (num_suffixes + 1)
        window_keys += np.cumsum(context_lcps < offset)[context_rank[valid_idx]]
        order = stable_argsort(window_keys)
        duplicate_ranks = np.flatnonzero(np.diff(window_keys[order]) == 0)
        repeated_idx = valid_idx[
            order[np.concatenate((duplicate_ranks, duplicate_ranks + 1))]
        ]
        left_extent[repeated_idx] = offset
        right_extent[repeated_idx] = np.maximum(
            right_extent[repeated_idx], length - offset
        )
    return left_extent, right_extent


def _merge_spans(span_lists: pa.Array) -> list[list[tuple[int, int]]]:
    """Merge overlapping or adjacent spans in each document's sorted span list."""
    merged = [[] for _ in range(len(span_lists))]
    columns = (pc.list_parent_indices(span_lists), *span_lists.flatten().flatten())
    for row, start, end in zip(*(column.to_pylist() for column in columns)):
        spans = merged[row]
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], end))
        else:
            spans.append((start, end))
    return merged


def _emit_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_spans = zip(batch["doc_id"].to_pylist(), _merge_spans(batch["spans"]))
        rows = [(doc_id, *span) for doc_id, spans in doc_spans for span in spans]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _REPEAT_TYPE))


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove each document's spans from its text."""
    for chunk in chunks(batches):
        texts = chunk["text"].cast(pa.large_binary()).to_pylist()
        removed_spans = _merge_spans(chunk["spans"])
        cleaned_texts = list(map(_text_outside_spans, texts, removed_spans))
        yield pa.record_batch(
            [chunk["doc_id"], list(map(len, texts)), removed_spans, cleaned_texts],
            _RESULT_SCHEMA,
        )


def _text_outside_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
    return b"".join(text[start:end] for start, end in batched(boundaries, 2))

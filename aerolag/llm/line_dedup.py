"""Cross-document line deduplication to remove boilerplate such as notices and navigation."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from aerolag.llm.arrays import chunks
from aerolag.llm.corpus import (
    get_document_texts,
    hint_shuffle_join,
    scratch_tables,
    stored,
)
from aerolag.llm.line_runs import LineRuns
from aerolag.storage.scratch import shared_folder

_LINES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "line": pa.int32(), "line_hash": pa.binary()}
)
_MAX_UTF8_CHAR_BYTES = 4


def dedup_lines(
    documents: DataFrame, min_length: int = 20, min_documents: int = 3, batches: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the deduplicated ``text`` per document.

    Texts are split on line feeds; a null or empty text is a single empty line. The dedup key is the
    line trimmed of ASCII whitespace, with A to Z lower-cased. If a key has at least ``min_length``
    characters and appears in at least ``min_documents`` documents, only the highest ``doc_id``
    keeps it, including any repeats there. Rows with a null id are dropped, duplicate ids are
    deduplicated by keeping the maximum text, and other columns are ignored.

    The corpus is indexed in ``batches`` by descending id, which bounds each step and lets later
    batches skip known duplicates. The number of batches does not affect the result.
    """
    dropped_df = find_duplicate_lines(documents, min_length, min_documents, batches)
    return _apply_line_removals(get_document_texts(documents), dropped_df)


def find_duplicate_lines(
    documents: DataFrame, min_length: int = 20, min_documents: int = 3, batches: int = 4
) -> DataFrame:
    """Return the ``dropped`` line numbers for each ``doc_id`` that ``dedup_lines`` would modify."""
    spark = documents.sparkSession
    runs = LineRuns(spark, f"{shared_folder(spark)}/lines-{uuid4().hex}", min_documents)
    with scratch_tables(spark) as materialise:
        lines_df = materialise(
            compute_line_hashes(get_document_texts(documents), min_length)
        )
        for batch_id, batch_df in enumerate(_split_by_doc_id_desc(lines_df, batches)):
            runs.add(batch_id, batch_df)
        return _collect_dropped_lines(lines_df, materialise(runs.frequent_lines()))


def dedup_batch(
    documents: DataFrame, runs: LineRuns, batch_id: int, min_length: int = 20
) -> DataFrame:
    """Deduplicate a new batch against itself and all batches in ``runs``, as in ``dedup_lines``.

    Earlier batches are not reprocessed. Replaying the same batch id does not double-count it.
    """
    texts_df = get_document_texts(documents)
    with scratch_tables(documents.sparkSession) as materialise:
        lines_df = materialise(compute_line_hashes(texts_df, min_length))
        runs.add(batch_id, lines_df)
        return _apply_line_removals(
            texts_df,
            _collect_dropped_lines(lines_df, materialise(runs.frequent_lines())),
        )


def compute_line_hashes(texts_df: DataFrame, min_length: int) -> DataFrame:
    """Return ``doc_id``, the zero-based ``line`` number and a 128-bit ``line_hash`` per line.

    Lines whose dedup key is shorter than ``min_length`` characters are skipped.
    """
    return texts_df.mapInArrow(
        partial(_hash_line_batches, min_length), from_arrow_schema(_LINES_SCHEMA)
    )


def remove_lines(text: Column, dropped_indices: Column) -> Column:
    """Return ``text`` with the lines at ``dropped_indices`` removed."""

    def join_remaining_lines(lines: Column) -> Column:
        indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_indices
        )
        return F.array_join(
            F.transform(indices, lambda index: F.get(lines, index)), "\n"
        )

    # Binding the lines to a lambda variable splits the text once instead of once per line.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]


def _apply_line_removals(texts_df: DataFrame, dropped_df: DataFrame) -> DataFrame:
    text = F.col("text")
    dropped_indices = F.col("dropped")
    return texts_df.join(dropped_df, "doc_id", "left").select(
        "doc_id",
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
        F.zeroifnull(F.array_size(dropped_indices)).cast("long").alias("n_dropped"),
        F.when(dropped_indices.isNull(), text)
        .otherwise(remove_lines(text, dropped_indices))
        .alias("text"),
    )


def _hash_line_batches(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    skip_decode_bytes = min_length * _MAX_UTF8_CHAR_BYTES
    for chunk in chunks(batches):
        texts = chunk["text"].cast(pa.large_binary()).to_pylist()
        rows = [
            (doc_id, line_number, xxh3_128_digest(key))
            for doc_id, text in zip(chunk["doc_id"].to_pylist(), texts)
            for line_number, key in enumerate(
                map(bytes.strip, text.lower().split(b"\n"))
            )
            if len(key) >= skip_decode_bytes
            or len(key.decode(errors="replace")) >= min_length
        ]
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_LINES_SCHEMA)


def _split_by_doc_id_desc(lines_df: DataFrame, batches: int) -> list[DataFrame]:
    """Split lines into descending ``doc_id`` ranges with roughly equal row counts."""
    quantiles = [i / batches for i in range(batches, 0, -1)]
    upper_bounds = (
        lines_df.agg(F.percentile_approx("doc_id", quantiles, 100)).first()[0] or []
    )
    doc_id = F.col("doc_id")
    predicates = [
        F.lit(False),
        *(doc_id > bound for bound in dict.fromkeys(upper_bounds[1:])),
        F.lit(True),
    ]
    return [
        lines_df.filter(above_lower & ~above_upper)
        for above_upper, above_lower in pairwise(predicates)
    ]


def _collect_dropped_lines(lines_df: DataFrame, frequent_df: DataFrame) -> DataFrame:
    duplicates_df = lines_df.join(frequent_df, "line_hash").filter(
        F.col("doc_id") != F.col("keeper")
    )
    return hint_shuffle_join(
        stored(
            duplicates_df.groupBy("doc_id").agg(F.collect_list("line").alias("dropped"))
        )
    )

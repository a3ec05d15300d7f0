"""Test line deduplication and the runs that persist line counts across batches."""

import pytest

from aerolag.llm.line_dedup import dedup_batch, dedup_lines
from aerolag.llm.line_runs import LineRuns
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import collect_sorted_by_id, documents

NOTICE = "exactly twenty chars"
PAIRED = "a long line in only two documents"
SHORT = "é" * 19


@pytest.mark.parametrize("batches", [1, 5])
def test_keeps_frequent_line_only_in_document_with_highest_id(spark, batches):
    cases = [
        (f"{NOTICE}\nown\n{NOTICE}\n{SHORT}\n", (5, 2, f"own\n{SHORT}\n")),
        (f" \t{NOTICE.upper()}\r", (1, 1, "")),
        (f"{PAIRED}\n{PAIRED}\n{SHORT}", (3, 0, f"{PAIRED}\n{PAIRED}\n{SHORT}")),
        (f"{PAIRED}\n{NOTICE}\n {NOTICE}", (3, 1, f"{PAIRED}\n {NOTICE}")),
        (f"\n{NOTICE}", (2, 1, "")),
        (f"{NOTICE}\n{SHORT}\n{NOTICE}", (3, 0, f"{NOTICE}\n{SHORT}\n{NOTICE}")),
        (None, (1, 0, "")),
    ]
    deduped_df = dedup_lines(
        documents(spark, (text for text, _ in cases)), batches=batches
    )
    assert collect_sorted_by_id(deduped_df, "n_lines", "n_dropped", "text") == [
        expected for _, expected in cases
    ]


def test_runs_compact_by_level_skip_known_frequent_lines_and_add_batches_idempotently(
    spark, tmp_path
):
    def add_batch(batch_id, *lines):
        runs = LineRuns(spark, str(tmp_path), min_documents=2, fanout=2, buckets=2)
        runs.add(batch_id, make_df(spark, "line_hash binary, doc_id long", lines))
        return runs

    add_batch(0, (b"common", 9), (b"common", 8), (b"once", 9), (b"once", 9))
    add_batch(0, (b"once", 9))
    add_batch(1, (b"later", 7))
    runs = add_batch(2, (b"common", 5), (b"later", 5))
    assert [(run.first, run.last, run.level) for run in runs.runs()] == [
        (0, 1, 1),
        (2, 2, 0),
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / runs.runs()[-1].name)), [(b"later", 1, 5)]
    )
    assert_same_rows(runs.frequent_lines(), [(b"common", 9), (b"later", 7)])

    runs = add_batch(3, (b"common", 20))
    assert [(run.first, run.last, run.level) for run in runs.runs()] == [(0, 3, 2)]
    assert_same_rows(runs.frequent_lines(), [(b"common", 20), (b"later", 7)])


def test_deduplicates_new_batch_against_previous_batches(spark, tmp_path):
    runs = LineRuns(spark, str(tmp_path), buckets=2)

    def dedup_and_count_dropped(batch_id, *doc_ids):
        batch_df = make_df(
            spark, "doc_id long, text string", ((n, f"{n}\n{NOTICE}") for n in doc_ids)
        )
        return collect_sorted_by_id(dedup_batch(batch_df, runs, batch_id), "n_dropped")

    assert (dedup_and_count_dropped(0, 8, 9), dedup_and_count_dropped(1, 7)) == (
        [0, 0],
        [1],
    )

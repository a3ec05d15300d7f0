"""Test corpus queries on sample, edge-case and empty tables, and the pipeline on injected bad data."""

from hashlib import sha256
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from aerolag.expected_sql import expected_sql
from aerolag.llm import queries
from aerolag.llm.corpus import read_corpus_table, stored
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    apply_random_edits,
)
from tests.parallel import run_ahead

EXPECTED_COLUMNS = {
    queries.repeated_substrings: "doc_id n_bytes n_removed n_spans kept_sha256 n_repeated_words",
    queries.similar_documents: "doc_id n_shingles component_id",
    queries.page_texts: "page_id url text n_chars",
    queries.deduplicated_lines: "doc_id n_lines n_dropped kept_sha256",
    queries.language_model_scores: "doc_id held_out n_tokens n_known train_tokens base_score score",
    queries.similar_embeddings: "vec_id n_links component_id kept",
    queries.contaminated_documents: "doc_id contaminated n_items item_ids min_distance",
    queries.document_languages: "doc_id held_out lang_pred score mixture",
    queries.document_token_counts: "doc_id n_bytes n_tokens over_limit",
    queries.packed_sequences: "doc_id piece start length ids_crc32 sequence_id offset",
    corpus_pipeline.run: "doc_id piece start length ids_crc32 sequence_id offset",
}
QUERIES = {query.__name__: query for query in EXPECTED_COLUMNS}
SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}
CONFLICTING_COLUMNS = "row count score dropped component_id unwanted_id group host source id size a.b".split()


def write_tables(data_dir, **rows_by_table):
    """Write the input tables with extra columns that collide with names the operators use."""
    for name, fields in SCHEMAS.items():
        records = [dict(zip(fields, row)) for row in rows_by_table.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(fields))
        for column in (*CONFLICTING_COLUMNS, "n_chars"):
            table = table.append_column(column, pa.array([7] * len(table), pa.int64()))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def folders(sample_dir, tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS,
        "word " * 50_000,
        "z" * 30_000,
        generate_text(Random(1), 40_000),
    ]
    ids = [*range(len(texts)), 0, 3, 3, None, None]
    texts += ["other text", "twice", "twice", "no id", None]
    edge_case_dir = write_tables(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[(n, text, "aa" if n != 4 else None) for n, text in zip(ids, texts)],
        pages=[(n, text and text[:9], text) for n, text in zip(ids, texts)],
        embeddings=[
            (n, None if t is None else [1.0] * (len(t) % 4)) for n, t in zip(ids, texts)
        ],
        benchmark=[(None, "ver " * 20), (1, None), (1, ""), (2, "x"), (2, "x")],
    )
    empty_dir = write_tables(tmp_path_factory.mktemp("empty-corpus"))
    return {"sample": sample_dir("sf0.001"), "odd": edge_case_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def result_of(request, spark, spark_without_broadcast, folders):
    def run_query(name, tables):
        session = spark_without_broadcast if tables == "odd" else spark
        return QUERIES[name](session, folders[tables]).toArrow()

    with run_ahead(request, run_query, "name", "tables") as get_result:
        yield get_result


@pytest.fixture(scope="module")
def sample(folders):
    return pq.read_table(f"{folders['sample']}/documents.parquet").sort_by("doc_id")


def parametrize_on_sample(*names):
    return pytest.mark.parametrize(
        ("name", "tables"), [(name, "sample") for name in names]
    )


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_query_returns_expected_columns_and_each_id_once(result_of, name, tables):
    result = result_of(name, tables)
    assert result.column_names == EXPECTED_COLUMNS[QUERIES[name]].split()
    first_rows = [row for row in result.to_pylist() if not row.get("piece")]
    ids_with_letters = [0, 3, 4, 6, 7, 8, 9, 10]
    expected = (
        []
        if tables == "empty"
        else ids_with_letters if name == "run" else list(range(11))
    )
    assert sorted(row[result.column_names[0]] for row in first_rows) == expected


@parametrize_on_sample("deduplicated_lines", "similar_documents")
def test_query_matches_reference_sql(result_of, sample, name, tables):
    with duckdb.connect() as connection:
        expected = (
            connection.register("documents", sample)
            .sql(expected_sql(name))
            .to_arrow_table()
        )
    assert result_of(name, tables).schema.types == expected.schema.types
    assert_same_rows(result_of(name, tables), expected)


@parametrize_on_sample("repeated_substrings")
def test_repeated_substrings_in_sample_match_brute_force(
    result_of, sample, name, tables
):
    texts = sample["text"].to_pylist()
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            num_spans,
            sha256(remaining).hexdigest(),
        )
        for doc_id, text, (remaining, num_spans) in zip(
            sample["doc_id"].to_pylist(),
            texts,
            brute_force.remove_repeated_spans(texts, 400),
        )
    ]
    repeated_positions = brute_force.find_repeated_word_positions(texts, 51)
    expected = [
        (*row, len(positions)) for row, positions in zip(expected, repeated_positions)
    ]
    assert_same_rows(result_of(name, tables), expected)


def test_counts_repeated_passage_over_fifty_words_even_if_too_short_to_remove(
    spark, tmp_path
):
    passages = [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("ab", (51, 50))
    ]
    texts = [f"{n} {passage} {n}" for passage in passages for n in range(2)]
    data_dir = write_tables(tmp_path, documents=list(enumerate(texts)))
    actual = collect_sorted_by_id(
        queries.repeated_substrings(spark, data_dir), "n_removed", "n_repeated_words"
    )
    assert actual == [(0, 51), (0, 51), (0, 0), (0, 0)]


@parametrize_on_sample("document_languages")
def test_identifies_language_of_held_out_sample_documents(
    result_of, sample, name, tables
):
    predictions = result_of(name, tables).sort_by("doc_id").to_pandas()
    assert (predictions["lang_pred"] == sample["lang"].to_pandas())[
        predictions["held_out"]
    ].mean() > 0.9


def test_each_stage_removes_only_its_injected_bad_data(spark, tmp_path):
    rng = Random(2)
    clean_rows = [
        (generate_text(rng, 150, lang), lang) for lang in ("aa", "bb", "cc") * 4
    ]
    item = generate_text(rng, 30)
    notice = "this notice is on many pages"
    injected_rows = [
        ("1234 5678", "aa"),
        *((f"{generate_text(rng, 80)}\n{notice}", "aa") for _ in range(3)),
        (apply_random_edits(rng, clean_rows[0][0], 2), None),
        (f"{generate_text(rng, 99)} {item}", "aa"),
    ]
    rows = [(n, *row) for n, row in enumerate(clean_rows + injected_rows)]
    data_dir = write_tables(tmp_path, documents=rows, benchmark=[(1, item)])

    docs_df = read_corpus_table(spark, data_dir, "documents")
    expected = {row["doc_id"]: row for row in docs_df.toArrow().to_pylist()}
    deduped_texts = {
        n: expected[n]["text"].removesuffix(f"\n{notice}") for n in (13, 14)
    }
    expected_changes = [(12, {}), (None, deduped_texts), (16, {}), (17, {})]
    for (_, stage), (dropped_id, updated_texts) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        docs_df = stored(stage(spark, docs_df, data_dir))
        expected.pop(dropped_id, None)
        for n, text in updated_texts.items():
            expected[n] |= {"text": text, "n_chars": len(text)}
        assert docs_df.toArrow().sort_by("doc_id").to_pylist() == list(
            expected.values()
        )


def test_drops_contaminated_documents_after_dedup_removes_longest_leaked_line(
    spark, tmp_path
):
    # The documents and the three-line benchmark item are synthetic.
    rng = Random(5)
    first = generate_text(rng, 30)[:55] + "a"
    middle = generate_text(rng, 40)
    last = "kako mi"
    item = f"{first}\n{middle}\n{last}"
    texts = [generate_text(rng, 150) for _ in range(4)]
    texts += [
        f"{generate_text(rng, 70)} {item} {generate_text(rng, 70)}" for _ in range(3)
    ]
    rows = [(n, text, "aa") for n, text in enumerate(texts)]
    data_dir = write_tables(tmp_path, documents=rows, benchmark=[(1, item)])

    docs_df = read_corpus_table(spark, data_dir, "documents")
    deduped_texts = collect_sorted_by_id(
        corpus_pipeline.drop_shared_lines(spark, docs_df, data_dir), "text"
    )
    assert [
        n
        for n, text in enumerate(deduped_texts)
        if first in text and middle not in text
    ] == [4, 5]
    assert collect_sorted_by_id(corpus_pipeline.run(spark, data_dir), "doc_id") == [
        0,
        1,
        2,
        3,
    ]

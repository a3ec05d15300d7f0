"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the
last preserve their input columns, including any extra ones. Every stage drops rows with a null ID
and deduplicates by ID, keeping a row with the maximum text value. Empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.llm.corpus import (
    deduplicate_documents,
    read_corpus_table,
    stored,
    rewrite_texts,
)
from aerolag.llm.decontamination import find_benchmark_matches
from aerolag.llm.jaccard_join import find_near_duplicates
from aerolag.llm.language_id import identify_languages, train_language_profiles
from aerolag.llm.line_dedup import remove_lines, find_duplicate_lines
from aerolag.llm.queries import packing_plan

MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with null text, no letters, or a language score below the minimum.

    Language profiles are trained on the documents that have a ``lang`` label. If there are none,
    languages cannot be scored, so only documents without letters are dropped.
    """
    docs = deduplicate_documents(docs)
    profiles = train_language_profiles(docs)
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    rejected = identify_languages(docs, profiles).filter(
        F.col("score") < MIN_LANGUAGE_SCORE
    )
    return _exclude_docs(docs, stored(rejected.select("doc_id")))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in three or more documents, and update ``n_chars``.

    Documents are kept even if all their lines are removed, and null text stays null.
    """
    docs = deduplicate_documents(docs)
    return rewrite_texts(
        docs,
        find_duplicate_lines(docs),
        lambda text: remove_lines(text, F.col("dropped")),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    docs = deduplicate_documents(docs)
    return _exclude_docs(docs, find_near_duplicates(docs, width=5, threshold=0.8))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    docs = deduplicate_documents(docs)
    return _exclude_docs(
        docs,
        find_benchmark_matches(docs, read_corpus_table(spark, sf_dir, "benchmark")),
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into sequences of at most 2,048 tokens."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    excluded_ids = excluded_docs.select(F.col("doc_id").alias("unwanted_id"))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["unwanted_id"], "left_anti"
    )

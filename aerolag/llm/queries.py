"""Queries that run each corpus operator on a full table in a data directory, with compact output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.llm.corpus import hint_shuffle_join, read_corpus_table, stored
from aerolag.llm.decontamination import flag_contamination
from aerolag.llm.embedding_dedup import cluster_embeddings
from aerolag.llm.html_extraction import extract_main_text
from aerolag.llm.jaccard_join import cluster_documents
from aerolag.llm.language_id import identify_languages, train_language_profiles
from aerolag.llm.language_model import train_language_model
from aerolag.llm.line_dedup import dedup_lines
from aerolag.llm.packing import pack_best_fit, tokenize_into_pieces
from aerolag.llm.substring_dedup import (
    remove_repeated_substrings,
    find_repeated_passages,
)
from aerolag.llm.token_counts import count_tokens

TOKEN_LIMIT = 512


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte repeats and return each document's removal counts and remaining-text hash.

    A repeated passage of more than 50 words may be under 400 bytes and so be retained.
    ``n_repeated_words`` counts the input words in such passages, whether or not they are removed.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    word_count = F.sum(F.col("end") - F.col("start")).alias("n_repeated_words")
    repeat_counts = stored(
        find_repeated_passages(documents, length=51).groupBy("doc_id").agg(word_count)
    )
    removal_stats = remove_repeated_substrings(documents, length=400).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    return removal_stats.join(
        hint_shuffle_join(repeat_counts), "doc_id", "left"
    ).fillna({"n_repeated_words": 0})


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.85 over four-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return cluster_documents(documents, width=4, threshold=0.85)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate lines removed per document and a hash of the remaining text."""
    cleaned = dedup_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained on 90% of them."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(10) == 0
    model = train_language_model(documents.filter(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges and cluster at cosine 0.9, marking the first per cluster as kept."""
    clusters = cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )
    return clusters.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the matching items."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return flag_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the languages of all documents using profiles trained on two thirds of them."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    predictions = identify_languages(
        documents, train_language_profiles(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed ``TOKEN_LIMIT``."""
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_plan`` for all documents."""
    return packing_plan(read_corpus_table(spark, data_dir, "documents"))


def packing_plan(documents: DataFrame) -> DataFrame:
    """Return each piece's placement in 2,048-token sequences, with a checksum instead of token ids."""
    pieces = tokenize_into_pieces(documents).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )
    return pack_best_fit(pieces.drop("token_ids"))


def _assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold, deterministically across runs and engines."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds

"""Tests that compare token IDs and cached counts with the tokenizer libraries' output."""

from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from aerolag.llm.token_counts import count_tokens
from aerolag.llm.tokenizing import load_encoder, tokenizer_path
from tests.llm.brute_force import token_ids
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)

WHITESPACE_EDGE_CASES = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "᠎",
]
WHITESPACE_EDGE_CASES += [
    "'s",
    "'",
    "the",
    "é",
    "à",
    "ß",
    "42",
    ".",
    "<|endoftext|>",
    "<|",
    "\U0001f600",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(WHITESPACE_EDGE_CASES) | st.text(max_size=3)).map("".join),
    min_size=1,
)


def encode_to_token_ids(encode, texts):
    ids, offsets = encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module")
def encode():
    return load_encoder("tokenizers", Path(tokenizer_path()).read_bytes())


@settings(max_examples=400)
@given(TEXTS)
def test_per_word_encoding_matches_library_token_ids(encode, texts):
    assert encode_to_token_ids(encode, texts) == list(map(token_ids, texts))


def test_word_cache_eviction_does_not_change_token_ids(encode, monkeypatch):
    monkeypatch.setattr("aerolag.llm.tokenizing._REMEMBERED_WORDS", 100)
    rng = Random(1)
    for texts in (
        [generate_text(rng, 900, "cc"), generate_text(rng, 9)] for _ in range(4)
    ):
        assert encode_to_token_ids(encode, texts) == list(map(token_ids, texts))


def test_cache_adds_only_distinct_misses_and_is_keyed_by_tokenizer(spark, tmp_path):
    cache_path = str(tmp_path / "cache")

    def get_counts_and_cache_size(texts, name="byte_bpe_50k.json", **options):
        counts_df = count_tokens(
            documents(spark, texts), tokenizer_path(name), cache_path, **options
        )
        return (
            collect_sorted_by_id(counts_df, "n_tokens"),
            spark.read.parquet(cache_path).count(),
        )

    texts = [*EDGE_CASE_TEXTS, *["a copy"] * 5]
    expected = [len(token_ids(text)) for text in texts]
    assert get_counts_and_cache_size(texts) == (expected, 8)
    assert get_counts_and_cache_size([*texts, "new"]) == ([*expected, 1], 9)
    assert get_counts_and_cache_size(["A COPY"], normalise=F.lower) == ([2], 9)

    piece_model = "piece_bpe_32k.model"
    word_model = "word_bpe_49k.json"
    piece_ids = SentencePieceProcessor(model_file=tokenizer_path(piece_model)).encode(
        "12 34"
    )
    assert get_counts_and_cache_size(["12 34"], piece_model) == ([len(piece_ids)], 10)
    assert get_counts_and_cache_size(["12 34"], word_model) == (
        [len(token_ids("12 34", word_model))],
        11,
    )

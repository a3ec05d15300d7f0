"""Test the compact trie and the sharded language model against brute-force n-gram counts."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from aerolag.llm.elias_fano import EliasFano
from aerolag.llm.language_model import train_language_model
from aerolag.llm.ngram_trie import LOG_QUANTISATION_STEP, Trie
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)

INTEGER_LISTS = st.lists(
    st.integers(0, 70) | st.integers(0, 1 << 40), min_size=1, max_size=300
)


@given(INTEGER_LISTS, INTEGER_LISTS)
def test_elias_fano_access_and_successor_search_match_numpy(values, extra_targets):
    values, targets = np.sort(values), np.array(values + extra_targets)
    encoded = EliasFano.of(values)
    indices, is_match = encoded.successor(targets)
    assert np.array_equal(encoded.get(np.arange(len(values))), values)
    assert np.array_equal(indices, np.searchsorted(values, targets))
    assert np.array_equal(is_match, np.isin(targets, values))


def test_saved_trie_is_compact_and_supports_memory_mapped_lookups(tmp_path):
    ngrams = np.random.default_rng(0).integers(0, 1000, (2, 100_000))
    empty_stats = dict.fromkeys(("context", "total", "kinds"), np.zeros(0, np.int64))
    trie = Trie.of(ngrams, np.ones(100_000, np.int64), 0.9, empty_stats)
    path = tmp_path / "trie"
    trie.save(f"file:{path}")
    mapped_trie = Trie.open(f"file:{path}")
    assert np.array_equal(mapped_trie.look_up(ngrams), trie.look_up(ngrams))
    assert not mapped_trie.successors[0].words.high.flags.writeable
    assert path.stat().st_size < 2.5 * 100_000


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_brute_force_regardless_of_sharding(spark, monkeypatch, order):
    monkeypatch.setattr("aerolag.llm.exchange._FANOUT", 4)
    rng = Random(order)
    train_texts = [
        generate_text(rng, 60).replace(" mi", " the ") for _ in range(80)
    ] + ["the " * 3000, None]
    texts = [
        *train_texts[-6:],
        *(generate_text(rng, 50, lang) for lang in ("aa", "aa", "bb")),
        *EDGE_CASE_TEXTS,
    ]
    expected = np.array(brute_force.log_probabilities(train_texts, texts, order, 0.9))

    def train_and_score(**limits):
        model = train_language_model(documents(spark, train_texts), order, **limits)
        scored_df = model.score(documents(spark, texts))
        return np.array(
            collect_sorted_by_id(
                scored_df, "n_tokens", "n_known", "base_score", "score"
            )
        )

    unsharded = train_and_score()
    sharded = train_and_score(shard_tokens=400, broadcast_words=20)
    assert np.allclose(unsharded, sharded, rtol=1e-12)
    assert np.allclose(unsharded[:, :3], expected[:, :3], rtol=1e-12)
    max_quantisation_error = expected[:, 0] * (order - 1) * LOG_QUANTISATION_STEP / 2
    assert (np.abs(unsharded[:, 3] - expected[:, 3]) <= max_quantisation_error).all()


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    scored_df = train_language_model(documents(spark, [])).score(
        documents(spark, ["a b", None])
    )
    assert collect_sorted_by_id(scored_df, "n_tokens", "n_known", "score") == [
        (3, 0, 0.0),
        (1, 0, 0.0),
    ]

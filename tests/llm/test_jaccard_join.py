"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from aerolag.llm.jaccard_join import cluster_documents
from aerolag.llm.set_segments import (
    allocate,
    partition_into_segments,
    build_shingle_sets,
    find_spanning_edges,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    apply_random_edits,
)


def generate_near_duplicate_texts(rng, width, threshold):
    """Generate texts near the size band boundaries, with variants above and below the threshold."""
    texts = []
    for num_words in (1, 3, 6, 12, 40, 250, 262, 280, 390, 600):
        original = generate_text(rng, num_words)
        max_edits = int(1.5 * num_words * (1 - threshold) / width) + 1
        texts += [
            apply_random_edits(rng, original, rng.randint(0, max_edits))
            for _ in range(6)
        ]
    return texts


@pytest.mark.parametrize("threshold", ["1/2", "4/5", "17/20", "1"])
@pytest.mark.parametrize("width", [1, 4])
@pytest.mark.parametrize("seed", range(4))
def test_spanning_edges_match_brute_force_components(seed, width, threshold):
    threshold = Fraction(threshold)
    texts = (
        generate_near_duplicate_texts(Random(seed), width, threshold)
        + EDGE_CASE_TEXTS[1:]
    )
    edges = find_spanning_edges(
        pa.array(texts), np.arange(len(texts)), width, threshold
    )
    expected = brute_force.similarity_classes(texts, width, threshold)
    assert brute_force.connected_components(len(texts), edges) == expected
    assert len(edges) == len(texts) - len(set(expected))


def test_neighbourhood_only_allocation_matches_brute_force(monkeypatch):
    def allocate_neighbourhoods_only(segments, equal_cost, near_cost):
        return allocate(segments, np.arange(len(equal_cost)), 0 * near_cost)

    monkeypatch.setattr(
        "aerolag.llm.set_segments.allocate", allocate_neighbourhoods_only
    )
    texts = generate_near_duplicate_texts(Random(9), 2, 0.8)
    threshold = Fraction(4, 5)
    edges = find_spanning_edges(pa.array(texts), np.arange(len(texts)), 2, threshold)
    expected = brute_force.similarity_classes(texts, 2, threshold)
    assert brute_force.connected_components(len(texts), edges) == expected


def test_allocation_prefers_low_cost_neighbourhoods_to_high_cost_segments():
    text = pa.array([" ".join(map(str, range(16)))])
    segments = partition_into_segments(*build_shingle_sets(text, 1), Fraction(4, 5))
    equal_cost, near_cost = np.full((2, len(segments.view)), 1000)
    equal_cost[:3], near_cost[:2] = (0, 1, 5), (2, 3)
    assert allocate(segments, equal_cost, near_cost).tolist() == [2, 2, 1] + [0] * (
        len(segments.view) - 3
    )


def test_clusters_transitively_with_inclusive_threshold_and_isolates_blank_texts(spark):
    def make_text(start, end):
        return " ".join(f"w{n}" for n in range(start, end + 3))

    texts = [
        make_text(0, 17),
        make_text(0, 20),
        make_text(0, 23),
        make_text(100, 116),
        make_text(100, 119),
    ]
    texts += ["Two  WORDS", "two\twords\n", "É", "é", None, "", " ", None]
    clusters_df = cluster_documents(documents(spark, texts), width=4, threshold=0.85)
    assert collect_sorted_by_id(clusters_df, "n_shingles", "component_id") == [
        *((17, 0), (20, 0), (23, 0), (16, 3), (19, 4)),
        *((1, 5), (1, 5), (1, 7), (1, 8), (0, 9), (0, 10), (0, 11), (0, 12)),
    ]


def test_skewed_input_split_into_many_blocks_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("aerolag.llm.exchange.ENTRIES_AT_ONCE", 2000)
    monkeypatch.setattr("aerolag.llm.jaccard_join.BLOCK_BYTES", 4)
    rng = Random(5)
    base_text = generate_text(rng, 90)
    long_text = generate_text(rng, 20_000)
    texts = generate_near_duplicate_texts(rng, 5, 0.8) + [
        apply_random_edits(rng, base_text, 4) for _ in range(150)
    ]
    texts += [apply_random_edits(rng, base_text, 5)] * 60 + [
        long_text,
        apply_random_edits(rng, long_text, 300),
    ]
    rng.shuffle(texts)
    clusters_df = cluster_documents(documents(spark, texts), block_bytes=8000)
    expected = brute_force.similarity_classes(texts, 5, Fraction(4, 5))
    assert collect_sorted_by_id(clusters_df, "component_id") == expected


def test_skewed_input_fitting_one_block_matches_brute_force_when_split_across_tasks(
    spark,
):
    rng = Random(7)
    base_text = generate_text(rng, 200)
    texts = [
        apply_random_edits(rng, base_text, rng.choice((1, 1, 1, 4, 7)))
        for _ in range(400)
    ]
    expected = brute_force.similarity_classes(texts, 5, Fraction(4, 5))
    assert 1 < len(set(expected)) < len(texts) / 2
    assert (
        collect_sorted_by_id(cluster_documents(documents(spark, texts)), "component_id")
        == expected
    )

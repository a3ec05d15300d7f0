"""Test embedding near-duplicate detection against all-pairs cosine similarity."""

import numpy as np

from aerolag.llm.embedding_dedup import ProjectionSearch, cluster_embeddings
from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.corpora import collect_sorted_by_id


def random_unit_vectors(rng, count):
    vectors = rng.standard_normal((count, 48))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_vectors_at_cosine(rng, vectors, cosine):
    orthogonal = random_unit_vectors(rng, len(vectors))
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def collect_embedding_classes(spark, vectors, **options):
    df = make_df(spark, "vec_id long, embedding array<double>", enumerate(vectors))
    return collect_sorted_by_id(
        cluster_embeddings(df, **options), "n_links", "component_id"
    )


def test_calibrated_search_meets_target_recall_with_few_false_positives():
    rng = np.random.default_rng(1)
    vectors = random_unit_vectors(rng, 1000)
    search = ProjectionSearch.calibrated(1, 0.9, 0.98, 32, seed=0)
    is_candidate = (
        search.collisions(vectors, random_vectors_at_cosine(rng, vectors, 0.9))
        >= search.min_collisions
    )
    assert is_candidate.diagonal().mean() >= 0.98
    assert is_candidate.mean() < 0.01


def test_matches_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(2)
    above = random_unit_vectors(rng, 300)
    below = random_unit_vectors(rng, 300)
    vectors = [
        above,
        random_vectors_at_cosine(rng, above, 0.90001),
        below,
        random_vectors_at_cosine(rng, below, 0.89999),
    ]
    link_counts = [
        n
        for n, _ in collect_embedding_classes(
            spark, np.vstack(vectors).tolist(), block_size=256
        )
    ]
    assert np.mean(link_counts[:600]) >= 0.98
    assert (max(link_counts[:600]), max(link_counts[600:])) == (1, 0)


def test_counts_each_link_once_when_dense_cluster_spans_blocks(spark):
    rng = np.random.default_rng(3)
    cluster = random_vectors_at_cosine(
        rng, random_unit_vectors(rng, 1).repeat(120, axis=0), 0.995
    )
    vectors = rng.permutation(
        np.vstack(
            [cluster, cluster[:1].repeat(30, axis=0), random_unit_vectors(rng, 100)]
        )
    )
    adjacency = vectors @ vectors.T >= 0.9
    expected = zip(
        adjacency.sum(axis=1) - 1,
        brute_force.connected_components(250, np.argwhere(adjacency)),
    )
    assert collect_embedding_classes(spark, vectors.tolist(), block_size=40) == list(
        expected
    )


def test_invalid_vectors_form_singleton_clusters(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [1.0, np.inf]] * 2
    valid = [
        [1.0, 1.0],
        [1e300, 1e300],
        [1e-300, 1e-300],
        [-1.0, -1.0],
        [1.0, 1.0, 0.0],
    ]
    singletons = [(0, vec_id) for vec_id in range(3, 17)]
    assert (
        collect_embedding_classes(spark, valid + invalid) == [(2, 0)] * 3 + singletons
    )

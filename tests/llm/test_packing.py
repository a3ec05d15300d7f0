"""Test that packing is valid, about as efficient as sequential best fit, and lossless."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from aerolag.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from tests.parallel import run_ahead

RNG = Random(6)
LENGTH_DISTRIBUTIONS = {
    "long tail": [int(RNG.lognormvariate(3.3, 1)) % 100 + 1 for _ in range(1500)],
    "all tiny": [1] * 1000,
    "just over a third": [34] * 101,
    "one common size": [17] * 500 + [RNG.randint(1, 100) for _ in range(1000)],
    "complements": [*range(1, 101), *range(1, 100)],
}


@pytest.fixture(scope="module")
def packing_of(request, spark):
    def pack(name):
        pieces_df = make_df(
            spark, "id long, length int", enumerate(LENGTH_DISTRIBUTIONS[name])
        )
        return collect_sorted_by_id(
            pack_best_fit(pieces_df, 100, range_rows=40),
            "sequence_id",
            "offset",
            "length",
        )

    with run_ahead(request, pack, "name") as get_result:
        yield get_result


@pytest.mark.parametrize("name", LENGTH_DISTRIBUTIONS)
def test_packing_is_contiguous_and_about_as_efficient_as_sequential_best_fit(
    packing_of, name
):
    placements = packing_of(name)
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert [length for _, _, length in placements] == LENGTH_DISTRIBUTIONS[name]
    assert max(sequence_lengths.values()) <= 100
    assert len(sequence_lengths) <= 1.01 * brute_force.best_fit_decreasing(
        LENGTH_DISTRIBUTIONS[name], 100
    )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 15,
        " a" * 16,
        " a" * 31,
        generate_text(Random(1), 500),
    ]
    packed_df = pack_documents(documents(spark, texts), capacity=16)
    sequences = dict(
        collect_sorted_by_id(assemble_sequences(packed_df), "sequence_id", "token_ids")
    )
    reconstructed = [[] for _ in texts]
    for row in sorted(packed_df.collect()):
        assert row.start == len(reconstructed[row.doc_id])
        assert row.length == 16 or row.piece == 0
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        reconstructed[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    assert reconstructed == [[*brute_force.token_ids(text), 0] for text in texts]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_best_fit(make_df(spark, "length int", [(length,)]), 10)

"""Test fuzzy matching of synthetic benchmark items against brute-force edit distance."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from aerolag.llm.arrays import byte_buffer
from aerolag.llm.decontamination import flag_contamination
from aerolag.llm.edit_search import PieceIndex, min_substring_distance
from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)


@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_edit_distance_matches_brute_force(pattern, text):
    pair = pattern.encode(), text.encode()
    assert min_substring_distance(*pair) == brute_force.min_substring_edit_distance(
        *pair
    )


@pytest.mark.parametrize("error_rate", [0.0, 0.02, 0.1, 0.3])
def test_piece_index_finds_all_matches_within_error_rate(error_rate):
    rng = Random(7)
    patterns = [bytes(rng.choices(b"abcd", k=size)) for size in (5, 30, 64, 65, 150)]

    def corrupt(pattern):
        text = bytearray(pattern)
        for _ in range(
            int(len(pattern) * error_rate * rng.uniform(1, 2.2)) + rng.randint(0, 1)
        ):
            pos = rng.randrange(len(text))
            text[pos : pos + rng.randint(0, 1)] = rng.choices(
                b"abcd", k=rng.randint(0, 1)
            )
        return bytes(rng.choices(b"abcd", k=rng.randint(0, 3))) + bytes(text)

    texts = [corrupt(pattern) for pattern in patterns for _ in range(8)] + [b""]
    expected = {
        (t, p): distance
        for t, text in enumerate(texts)
        for p, pattern in enumerate(patterns)
        if (distance := brute_force.min_substring_edit_distance(pattern, text))
        <= len(pattern) * error_rate
    }
    assert expected
    assert (
        PieceIndex(patterns, error_rate).search(*byte_buffer(pa.array(texts)))
        == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 1000])
def test_flags_exact_and_fuzzy_matches_but_not_clean_documents(spark, broadcast_bytes):
    rng = Random(4)
    item = generate_text(rng, 50)[:99] + "z"
    question = generate_text(rng, 30, "cc")
    answer = generate_text(rng, 30)
    items = [
        (1, item),
        (2, item),
        (3, f"{question}\n{answer}"),
        (4, "ka"),
        (5, None),
        (6, "?!"),
    ]
    clean = (False, [], None)
    cases = [
        (f"{generate_text(rng, 30_000)} {item}", (True, [1, 2], 0)),
        (item.upper().replace(" ", ",\n "), (True, [1, 2], 0)),
        (item[:50] + "Q" * 10 + item[50:], (True, [1, 2], 10)),
        (item[:50] + "Q" * 11 + item[50:], clean),
        (f"{generate_text(rng, 9)} {question.upper()}?", (True, [3], 0)),
        *(
            (text, clean)
            for text in (
                item[:50],
                item[50:],
                generate_text(rng, 3000),
                *EDGE_CASE_TEXTS,
            )
        ),
    ]
    flagged_df = flag_contamination(
        documents(spark, (text for text, _ in cases)),
        make_df(spark, "item_id long, text string", items),
        broadcast_bytes=broadcast_bytes,
    )
    assert collect_sorted_by_id(
        flagged_df, "contaminated", "item_ids", "min_distance"
    ) == [row for _, row in cases]


def test_lines_and_whole_items_have_same_minimum_match_length(spark):
    rng = Random(6)
    long_enough = "what is the tallest peak"
    too_short = "name the longest rivers"
    assert (len(long_enough), len(too_short)) == (24, 23)
    items = [
        (1, f"{long_enough}?\n{generate_text(rng, 40)}\n{too_short}."),
        (2, long_enough),
        (3, too_short),
    ]
    leaks = [long_enough, long_enough.replace("tallest", "tellast"), too_short]
    flagged_df = flag_contamination(
        documents(
            spark,
            (
                f"{generate_text(rng, 20)} {leak} {generate_text(rng, 20)}"
                for leak in leaks
            ),
        ),
        make_df(spark, "item_id long, text string", items),
    )
    assert collect_sorted_by_id(flagged_df, "item_ids", "min_distance") == [
        ([1, 2], 0),
        ([1, 2], 2),
        ([], None),
    ]

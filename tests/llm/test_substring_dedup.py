"""Test substring deduplication against brute-force sliding window counts."""

from os.path import commonprefix
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from aerolag.llm import string_merge, substring_dedup
from aerolag.llm.string_merge import front_code, front_decode, merge_runs
from aerolag.llm.substring_dedup import (
    remove_repeated_substrings,
    find_repeated_passages,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)


def merged(runs):
    return merge_runs([front_decode(*front_code(run)) for run in runs])


def collect_repeated_passages(spark, texts, *args):
    spans_by_doc = [[] for _ in texts]
    for doc_id, *span in sorted(
        find_repeated_passages(documents(spark, texts), *args).collect()
    ):
        spans_by_doc[doc_id].append(tuple(span))
    return spans_by_doc


@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=40).map(str.encode)).map(sorted), max_size=7
    )
)
def test_merge_returns_sorted_order_and_common_prefix_lengths(runs):
    cursors = [iter(run) for run in runs]
    actual = [
        (next(cursors[run_index]), prefix_length)
        for run_index, prefix_length in merged(runs)
    ]
    strings = sorted(string for run in runs for string in run)
    assert actual == [
        (b, len(commonprefix([a, b]))) for a, b in zip([b"", *strings], strings)
    ]


def test_merge_skips_comparing_known_prefixes(monkeypatch):
    runs = [[b"x" * 300 + bytes([row, run]) for row in range(50)] for run in range(8)]
    merge_iter = merged(runs)
    original_common_prefix = string_merge.common_prefix
    starts = []
    monkeypatch.setattr(
        string_merge,
        "common_prefix",
        lambda a, b, start: starts.append(start) or original_common_prefix(a, b, start),
    )
    assert len(list(merge_iter)) == 400
    assert sum(start < 300 for start in starts) == len(runs) - 1


def test_removes_repeats_at_minimum_length_and_keeps_shorter_ones(spark):
    rng = Random(1)
    exact, short, self_repeat, split_text = (
        generate_text(rng, 200)[:size] for size in (400, 399, 450, 500)
    )
    texts = [
        *(f"{n}{exact}{n}{short}{n}" for n in range(2)),
        f"<{self_repeat}|{self_repeat}>",
        *(split_text[:250], split_text[250:], split_text),
        *("a" * 400, "b" * 401, "é" * 201),
        generate_text(rng, 20_000, "cc") + exact,
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_sorted_by_id(
        remove_repeated_substrings(documents(spark, texts)), "kept", "removed"
    )
    assert actual[0] == (f"00{short}0".encode(), [{"start": 1, "end": 401}])
    assert [
        (remaining, len(spans)) for remaining, spans in actual
    ] == brute_force.remove_repeated_spans(texts, 400)


@pytest.mark.parametrize(
    ("length", "crowded_seed"), [(13, 100_000), (40, 100_000), (40, 3)]
)
def test_substring_removal_matches_brute_force_on_overlapping_fragments(
    spark, monkeypatch, length, crowded_seed
):
    monkeypatch.setattr(substring_dedup, "_SUFFIXES_AT_ONCE", 150)
    monkeypatch.setattr(substring_dedup, "_WINDOWS_AT_ONCE", 500)
    monkeypatch.setattr("aerolag.llm.exchange.ENTRIES_AT_ONCE", 300)
    monkeypatch.setattr("aerolag.llm.exchange._FANOUT", 2)
    rng = Random(length)
    source = "".join(rng.choices("abé", k=3000))

    def sample_fragment():
        start = int(rng.random() ** 3 * 2900)
        return source[start : start + rng.randrange(2 * length)]

    texts = [
        "".join(sample_fragment() for _ in range(rng.randrange(6))) for _ in range(150)
    ]
    texts += [source[2000:2100]] * 40
    deduped_df = remove_repeated_substrings(
        documents(spark, texts), length, crowded_seed
    )
    actual = [
        (remaining, len(spans))
        for remaining, spans in collect_sorted_by_id(deduped_df, "kept", "removed")
    ]
    assert actual == brute_force.remove_repeated_spans(texts, length)


def test_passages_match_on_whole_words_ignoring_whitespace(spark):
    words, repeated_words = ([f"{prefix}{n}" for n in range(51)] for prefix in "éz")
    passage = " ".join([*words[:25], "middle", *words[26:]])
    expected = {
        f"one two {passage} three": [(2, 53)],
        passage.replace(" ", " \t\r\n"): [(0, 51)],
        " ".join([*repeated_words, "and", *repeated_words, *repeated_words]): [
            (0, 51),
            (52, 154),
        ],
        passage.replace("middle", "Middle"): [],
        f"x{passage}": [],
        f"{passage}x": [],
        passage[: passage.index("middle")]: [],
        passage[passage.index("middle") :]: [],
        "a " * 51: [],
        "b " * 52: [(0, 52)],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    assert collect_repeated_passages(spark, list(expected)) == list(expected.values())


@pytest.mark.parametrize(
    ("length", "crowded_seed"), [(3, 100_000), (51, 100_000), (20, 3)]
)
def test_passage_detection_matches_brute_force_on_overlapping_fragments(
    spark, monkeypatch, length, crowded_seed
):
    monkeypatch.setattr(substring_dedup, "_SUFFIXES_AT_ONCE", 150)
    monkeypatch.setattr(substring_dedup, "_WINDOWS_AT_ONCE", 500)
    rng = Random(length)
    source = rng.choices(
        ["a", "A", "aa", "a\0", "ba", "é", "a\xa0a", "long" * 60], k=3000
    )

    def sample_fragment():
        start = int(rng.random() ** 3 * 2900)
        return rng.choice(" \n\v").join(
            source[start : start + rng.randrange(2 * length)]
        )

    texts = [
        " ".join(sample_fragment() for _ in range(rng.randrange(6))) for _ in range(150)
    ]
    texts += [" ".join(source[2000:2100])] * 40
    spans_by_doc = collect_repeated_passages(spark, texts, length, crowded_seed)
    positions = [
        [pos for span in spans for pos in range(*span)] for spans in spans_by_doc
    ]
    assert positions == brute_force.find_repeated_word_positions(texts, length)

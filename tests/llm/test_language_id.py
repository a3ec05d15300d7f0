"""Test language identification and mixtures on held-out texts in three synthetic languages."""

from random import Random

import pytest

from aerolag.llm.language_id import identify_languages, train_language_profiles
from tests.builders import make_df
from tests.llm.corpora import SYLLABLES, collect_sorted_by_id, documents, generate_text

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def profiles(spark):
    rng = Random(1)
    rows = [
        (generate_text(rng, 100, lang), lang)
        for lang in ["aa"] * 60 + ["bb"] * 10 + ["cc"] * 10
    ]
    return train_language_profiles(
        make_df(spark, LABELLED_SCHEMA, [*rows, (None, "dd"), ("unlabelled", None)])
    )


def test_identifies_held_out_monolingual_texts_of_any_length(spark, profiles):
    rng = Random(2)
    cases = [
        (lang, num_words) for lang in SYLLABLES for num_words in (3, 3, 10, 200, 20_000)
    ]
    docs_df = documents(
        spark, (generate_text(rng, num_words, lang) for lang, num_words in cases)
    )
    actual = collect_sorted_by_id(
        identify_languages(docs_df, profiles), "lang_pred", "mixture", "score"
    )
    assert [row[:2] for row in actual] == [
        (lang, [{"lang": lang, "share": 1.0}]) for lang, _ in cases
    ]
    assert all(0.6 < score <= 1 for _, _, score in actual)


def test_mixture_reports_second_language_share_and_ignores_single_foreign_word(
    spark, profiles
):
    rng = Random(3)
    primary = generate_text(rng, 300, "cc")
    secondary = generate_text(rng, 100, "bb")
    docs_df = documents(spark, [f"{secondary} {primary}", f"{primary} ung {primary}"])
    bilingual, monolingual = collect_sorted_by_id(
        identify_languages(docs_df, profiles), "mixture"
    )
    expected_share = len(secondary.encode()) / len(f"{secondary} {primary}".encode())
    assert [entry["lang"] for entry in bilingual] == ["cc", "bb"]
    assert bilingual[1]["share"] == pytest.approx(expected_share, abs=0.03)
    assert [entry["lang"] for entry in monolingual] == ["cc"]


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    docs_df = documents(spark, [None, "", "12 + 3 = €15 \U0001f600", "語"])
    *no_letter_preds, (unseen_script_pred, score) = collect_sorted_by_id(
        identify_languages(docs_df, profiles), "lang_pred", "score"
    )
    assert no_letter_preds == [("und", 0.0)] * 3
    assert unseen_script_pred in SYLLABLES and score < 0.6


def test_predicts_undetermined_when_trained_without_labels(spark):
    empty_profiles = train_language_profiles(
        make_df(spark, LABELLED_SCHEMA, [("text", None)])
    )
    assert collect_sorted_by_id(
        identify_languages(documents(spark, ["text"]), empty_profiles), "lang_pred"
    ) == ["und"]


def test_rejects_too_many_languages_to_broadcast(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_profiles(
            make_df(spark, LABELLED_SCHEMA, [("text", lang) for lang in "abc"]),
            max_languages=2,
        )

"""Helpers for building small test corpora. All words, pages and benchmark items are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

SYLLABLES = {
    "aa": "ka ko ki ta to mi mo na nu ra ru shi".split(),
    "bb": "ber ung sch ein ach ver lich keit zü tä".split(),
    "cc": "eau ment tion que elle oi ré ça vi les".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "x",
    "12 34",
    "İß \U0001f600 z ",
    "a\x00b",
]


def generate_text(rng: Random, num_words: int, language: str = "aa") -> str:
    """Generate a text of random words with one to three syllables each."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Apply random word substitutions, insertions and deletions to a text."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1), "bb"
        ).split()
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with three partitions and sequential IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts)).repartition(
        3, "doc_id"
    )


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` as tuples (scalars for one column), sorted by the first column of ``df``."""
    table = df.toArrow().sort_by(df.columns[0])
    values = [table[name].to_pylist() for name in columns]
    return values[0] if len(columns) == 1 else list(zip(*values))

"""Language identification for documents that may contain several languages.

Each language is modelled as a distribution over hashed byte n-grams. A document is a sequence of
short monolingual segments, each sampled according to the document's mixture weights.
Expectation-maximisation (EM) estimates those weights, and a language is included in the mixture
only if it improves the likelihood by more than a penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aerolag.llm.arrays import lengths_to_offsets, chunks, index_in
from aerolag.llm.corpus import get_document_texts

UNDETERMINED = "und"

_NGRAM_LENGTHS = (2, 4)
_SEGMENT_LENGTH = 32
_FEATURE_BITS = 17
_NUM_FEATURES = 1 << _FEATURE_BITS
# The odd number nearest to 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower() if chr(byte).isalpha() else " ")
    for byte in range(256)
)
# Interpolation weight for smoothing each language's distribution with the mean of all languages.
_SMOOTHING_WEIGHT = 0.01
# Strength of the uniform prior, in segments. Prevents overconfidence on very short texts.
_PRIOR = 0.1
_ITERATIONS = 8
_EPSILON = np.float32(1e-30)

_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "mixture": pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()})),
    }
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted language labels and a feature-by-language matrix of log probabilities."""

    languages: list[str]
    log_probabilities: np.ndarray


def train_language_profiles(
    labelled_df: DataFrame, max_languages: int = 256
) -> LanguageProfiles:
    """Train n-gram profiles on the rows with non-null ``text`` and ``lang``.

    Profiles take 0.5 MB per language and are broadcast, so more than ``max_languages`` distinct
    labels raises ``ValueError``.
    """
    labelled_df = labelled_df.select("text", "lang").dropna()
    label_rows = (
        labelled_df.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(label_rows) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")
    languages = sorted(row.lang for row in label_rows)
    if not languages:
        return LanguageProfiles([], np.zeros((_NUM_FEATURES, 0), np.float32))

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * _NUM_FEATURES, np.int64)
        for chunk in chunks(batches):
            data, segment_counts = _segment_texts(
                chunk["text"].cast(pa.large_binary()).to_pylist()
            )
            lang_offsets = np.repeat(
                index_in(chunk["lang"], languages) * _NUM_FEATURES, segment_counts
            )
            for features in _hash_ngram_features(data):
                np.add.at(counts, (features + lang_offsets[:, None]).ravel(), 1)
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": indices, "count": counts[indices]})

    grouped_counts = labelled_df.mapInArrow(
        count_features, "cell long, count long"
    ).groupBy("cell")
    totals = grouped_counts.agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), _NUM_FEATURES))
    counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    for padding_features in _hash_ngram_features(_segment_texts([b""])[0]):
        counts[:, padding_features[0, 0]] = 0
    probs = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
    # Unseen features get the same probability in every language, so they carry no signal.
    smoothed = (
        (1 - _SMOOTHING_WEIGHT) * probs
        + _SMOOTHING_WEIGHT * probs.mean(axis=0)
        + _EPSILON
    )
    relative_log_probs = np.log(smoothed / smoothed.max(axis=0))
    return LanguageProfiles(
        languages, np.ascontiguousarray(relative_log_probs.T, np.float32)
    )


def identify_languages(
    documents: DataFrame,
    profiles: LanguageProfiles,
    max_mixed: int = 3,
    penalty: float = 10.0,
) -> DataFrame:
    """Return ``doc_id``, primary language ``lang_pred``, ``score`` and ``mixture`` per document.

    The mixture lists up to ``max_mixed`` languages by descending share. Each additional language
    must improve the log likelihood by ``penalty`` plus half the log of the text length. The score,
    from 0 to 1, is the primary language's share in the unconstrained mixture of all languages.
    Ties are broken alphabetically. Null texts and texts without letters get ``und`` with score 0,
    as do all texts if the profiles are empty. Rows with a null id are dropped, duplicate ids are
    deduplicated by keeping the maximum text, and other columns are ignored.
    """
    languages = profiles.languages or [UNDETERMINED]
    log_probs = (
        profiles.log_probabilities
        if profiles.languages
        else np.zeros((_NUM_FEATURES, 1), "f4")
    )
    log_probs_bc = documents.sparkSession.sparkContext.broadcast(log_probs)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array(languages)
        for chunk in chunks(batches):
            data, segment_counts = _segment_texts(
                chunk["text"].cast(pa.large_binary()).to_pylist()
            )
            shares, full_shares = _MixtureModels(
                data, segment_counts, log_probs_bc.value
            ).select(max_mixed, penalty)
            is_identifiable = chunk["legible"].to_numpy(zero_copy_only=False)
            ranking = np.argsort(-shares.T, axis=1, kind="stable")
            sorted_shares = np.take_along_axis(shares.T, ranking, axis=1).astype(
                np.float64
            )
            in_mixture = (sorted_shares > 0) & is_identifiable[:, None]
            components = pa.StructArray.from_arrays(
                [labels.take(ranking[in_mixture]), sorted_shares[in_mixture]],
                ["lang", "share"],
            )
            columns = [
                chunk["doc_id"],
                pc.if_else(is_identifiable, labels.take(ranking[:, 0]), UNDETERMINED),
                full_shares[ranking[:, 0], np.arange(len(chunk))]
                .astype(np.float64)
                .clip(0, 1)
                * is_identifiable,
                pa.ListArray.from_arrays(
                    lengths_to_offsets(in_mixture.sum(axis=1)), components
                ),
            ]
            yield pa.record_batch(columns, schema=_RESULT_SCHEMA)

    is_identifiable = F.col("text").rlike(r"\p{L}") & F.lit(bool(profiles.languages))
    texts_df = get_document_texts(documents).withColumn("legible", is_identifiable)
    return texts_df.mapInArrow(predict_batches, from_arrow_schema(_RESULT_SCHEMA))


def _segment_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return normalised text bytes padded to whole segments, and the segment count of each text.

    Each text is prefixed with spaces so that no n-gram spans two texts.
    """
    separator = b" " * (max(_NGRAM_LENGTHS) - 1)
    segment_counts = [
        (len(separator) + len(text)) // _SEGMENT_LENGTH + 1 for text in texts
    ]
    padded = [
        (separator + text).ljust(count * _SEGMENT_LENGTH)
        for text, count in zip(texts, segment_counts)
    ]
    return np.frombuffer(
        b"".join([*padded, separator]).translate(_NORMALISATION_TABLE), np.uint8
    ), np.array(segment_counts)


def _hash_ngram_features(data: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a segment-by-position matrix of hashed feature indices for each n-gram length."""
    windows = np.ndarray(
        len(data) // _SEGMENT_LENGTH * _SEGMENT_LENGTH, "<u4", data, strides=(1,)
    ).copy()
    for length in _NGRAM_LENGTHS:
        hashes = (windows & np.uint32((1 << 8 * length) - 1)) * _HASH_MULTIPLIER
        yield (hashes >> 32 - _FEATURE_BITS).reshape(-1, _SEGMENT_LENGTH)


class _MixtureModels:
    """Per-document mixture models for a batch of documents. Matrices have one row per language."""

    def __init__(
        self,
        data: np.ndarray,
        segment_counts: np.ndarray,
        log_probabilities: np.ndarray,
    ):
        self._sizes = segment_counts
        self._starts = lengths_to_offsets(segment_counts)[:-1]
        log_likelihoods = np.zeros(
            (segment_counts.sum(), log_probabilities.shape[1]), np.float32
        )
        for features in _hash_ngram_features(data):
            for feature_ids in features.T:
                log_likelihoods += log_probabilities.take(feature_ids, axis=0)
        # Each byte appears in several overlapping n-grams, so rescale to count it only once.
        log_likelihoods = np.ascontiguousarray(log_likelihoods.T) / sum(_NGRAM_LENGTHS)
        self._likelihoods = np.exp(
            (log_likelihoods - log_likelihoods.max(axis=0)).clip(
                min=np.log(_EPSILON) / 2
            )
        )
        is_letter = (
            data[: segment_counts.sum() * _SEGMENT_LENGTH] != ord(" ")
        ).reshape(-1, _SEGMENT_LENGTH)
        self._weights = is_letter.mean(axis=1, dtype=np.float32)

    def select(self, max_mixed: int, penalty: float) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's shares for its best language subset and for the full mixture.

        The candidate subsets are the top k languages of the full mixture, up to ``max_mixed``.
        """
        full_shares, _ = self._fit(
            np.ones((len(self._likelihoods), len(self._sizes)), np.float32)
        )
        rank = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
        language_penalty = penalty + np.log(self._sizes) / 2
        best_shares = full_shares
        best_score = np.full(len(self._sizes), -np.inf)
        for k in range(1, min(max_mixed, len(full_shares)) + 1):
            shares, log_likelihood = self._fit(
                full_shares * (rank < k), _ITERATIONS // 2 * (k > 1)
            )
            score = log_likelihood - language_penalty * k
            best_shares = np.where(score > best_score, shares, best_shares)
            best_score = np.maximum(score, best_score)
        return best_shares, full_shares

    def _fit(
        self, initial_shares: np.ndarray, iterations: int = _ITERATIONS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run EM on languages with a positive initial share; return shares and log likelihoods."""
        active_mask = (initial_shares > 0).astype(np.float32)
        prior = _PRIOR * active_mask / active_mask.sum(axis=0)
        shares = initial_shares / initial_shares.sum(axis=0)
        for _ in range(iterations):
            joint = self._joint(shares)
            joint *= self._weights / joint.sum(axis=0)
            expected_counts = np.add.reduceat(joint, self._starts, axis=1) + prior
            shares = expected_counts / expected_counts.sum(axis=0)
        log_likelihoods = np.log(self._joint(shares).sum(axis=0))
        return shares, np.add.reduceat(log_likelihoods, self._starts, dtype=np.float64)

    def _joint(self, shares: np.ndarray) -> np.ndarray:
        return np.repeat(shares, self._sizes, axis=1) * self._likelihoods

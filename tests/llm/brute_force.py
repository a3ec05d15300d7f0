"""Brute-force reference implementations of the corpus operators."""

import os
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from functools import cache
from itertools import combinations
from math import log10

from tokenizers import Tokenizer


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def remove_repeated_spans(
    texts: list[str | None], length: int
) -> list[tuple[bytes, int]]:
    """Return the remaining bytes and the number of removed spans for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        t[i : i + length] for t in encoded for i in range(len(t) - length + 1)
    )
    results = []
    for text in encoded:
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                mask[start : start + length] = b"\1" * length
        remaining = bytes(
            byte for byte, is_repeated in zip(text, mask) if not is_repeated
        )
        results.append((remaining, (b"\0" + mask).count(b"\0\1")))
    return results


def find_repeated_word_positions(
    texts: list[str | None], length: int
) -> list[list[int]]:
    """Return each text's word positions covered by a repeated sequence of ``length`` words."""
    tokenized = [(text or "").encode().split() for text in texts]
    windows = [
        [tuple(w[i : i + length]) for i in range(len(w) - length + 1)]
        for w in tokenized
    ]
    counts = Counter(window for text_windows in windows for window in text_windows)
    return [
        sorted(
            {
                i + k
                for i, window in enumerate(text_windows)
                if counts[window] > 1
                for k in range(length)
            }
        )
        for text_windows in windows
    ]


def connected_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node index in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def similarity_classes(
    texts: list[str | None], width: int, threshold: Fraction
) -> list[int]:
    shingle_sets = [shingles(text, width) for text in texts]
    edges = (
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if not left.isdisjoint(right)
        and len(left & right) >= threshold * len(left | right)
    )
    return connected_components(len(texts), edges)


def log_probabilities(
    train_texts: list[str | None], texts: list[str | None], order: int, discount: float
) -> list[tuple[int, int, float, float]]:
    """Return total and known token counts, and unigram and interpolated log10 probabilities per text."""

    def extract_ngrams(text):
        padded = [None] * (order - 1) + split_words(text) + [None]
        return [tuple(padded[i : i + order]) for i in range(len(padded) - order + 1)]

    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for text in train_texts for ngram in extract_ngrams(text)):
        for start in range(order):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1
    totals = {context: counts.total() for context, counts in counts_by_context.items()}
    smoothed_total = totals.get((), 0) + 0.1 * (len(counts_by_context[()]) + 1)

    def score_ngram(ngram):
        prob = unigram_prob = (counts_by_context[()][ngram[-1]] + 0.1) / smoothed_total
        for start in reversed(range(order - 1)):
            if counts := counts_by_context.get(ngram[start:-1]):
                discounted_count = max(counts[ngram[-1]] - discount, 0)
                prob = (discounted_count + discount * len(counts) * prob) / totals[
                    ngram[start:-1]
                ]
        return 1, ngram[-1] in counts_by_context[()], log10(unigram_prob), log10(prob)

    return [
        tuple(map(sum, zip(*map(score_ngram, extract_ngrams(text))))) for text in texts
    ]


def min_substring_edit_distance(pattern: bytes, text: bytes) -> int:
    """Return the pattern's minimum edit distance to any substring, using dynamic programming."""
    row = [0] * (len(text) + 1)
    for i, pattern_byte in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_byte in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_byte != text_byte),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> int:
    """Return the number of sequences used by sequential best-fit decreasing bin packing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            (space, index) for index, space in enumerate(free_space) if space >= length
        ]
        if candidates:
            free_space[min(candidates)[1]] -= length
        else:
            free_space.append(capacity - length)
    return len(free_space)

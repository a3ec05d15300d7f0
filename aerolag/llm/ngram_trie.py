"""One shard of an n-gram model: a trie of Elias-Fano levels in a memory-mapped Arrow file.

An n-gram is a column of word codes: the target word, then its context, nearest word first. Each
context length has two levels. The context level stores interpolation weights, with each context a
child of the next shorter one. The successor level stores the words observed after each context and
their discounted probabilities.
"""

from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, fields, is_dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

from aerolag.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    dense_ranks,
    mix64,
    index_in,
    find_run_offsets,
)
from aerolag.llm.elias_fano import EliasFano, PackedIntegers

# Log10 probabilities are quantised to multiples of this step, for a relative error of at most 1.8%
# in the probability. All shards use the same step, so scores do not depend on the sharding.
LOG_QUANTISATION_STEP = 1 / 64


class NgramCounts(NamedTuple):
    """Counts for one context length, with nodes encoded as ``parent * len(vocabulary) + word``.

    ``examples`` holds the index of one representative input n-gram for each context.
    """

    contexts: np.ndarray
    context_hashes: np.ndarray
    examples: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    grams: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class TrieLevel:
    """The child nodes of a parent level, each with a quantised probability.

    A child is stored as its word code offset by the last value of the previous sibling group. This
    keeps the level monotonic, so a lookup is a single successor search relative to its context.
    """

    pointers: EliasFano
    words: EliasFano
    values: PackedIntegers

    @classmethod
    def of(
        cls, parents: np.ndarray, words: np.ndarray, probabilities: np.ndarray
    ) -> Self:
        """Encode nodes sorted by parent and word. Every parent must have a child."""
        pointers = lengths_to_offsets(np.bincount(parents))
        bases = lengths_to_offsets(words[pointers[1:] - 1] + 1)
        quantised = np.rint(-np.log10(probabilities) / LOG_QUANTISATION_STEP).astype(
            np.int64
        )
        return cls(
            EliasFano.of(pointers),
            EliasFano.of(np.append(0, bases[parents] + words + 1)),
            PackedIntegers.of(quantised, int(quantised.max()).bit_length()),
        )

    def find(
        self, parents: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node and probability of each (parent, word) pair, or -1 and 0 if not found."""
        radix = int(words.max(initial=0)) + 1
        unique_keys, inverse = dense_ranks(parents * radix + words)
        parents, words = np.divmod(unique_keys, radix)
        offsets = find_run_offsets(parents)
        unique_parents = parents[offsets[:-1]]
        run_lengths = np.diff(offsets)
        bases = np.repeat(
            self.words.get(self.pointers.get(unique_parents)), run_lengths
        )
        positions, is_match = self.words.successor(bases + words + 1)
        found = is_match & (
            positions <= np.repeat(self.pointers.get(unique_parents + 1), run_lengths)
        )
        probabilities = np.zeros(len(unique_keys))
        probabilities[found] = 10 ** (
            -LOG_QUANTISATION_STEP * self.values.get(positions[found] - 1)
        )
        return np.where(found, positions - 1, -1)[inverse], probabilities[inverse]


@dataclass(frozen=True)
class Trie:
    """A shard's vocabulary, with a context level and a successor level per context length."""

    vocabulary: np.ndarray
    contexts: list[TrieLevel]
    successors: list[TrieLevel]

    @classmethod
    def of(
        cls,
        ngrams: np.ndarray,
        counts: np.ndarray,
        discount: float,
        global_stats: Mapping[str, np.ndarray],
    ) -> Self:
        """Build a trie from n-gram counts using interpolated absolute discounting.

        ``global_stats`` holds the total (``total``) and distinct (``kinds``) successor counts for
        each ``context`` hash whose n-grams are split across shards.
        """
        vocabulary, levels = count_levels(ngrams, counts)
        contexts, successors = [], []
        for level in levels:
            stats_indices = index_in(level.context_hashes, global_stats["context"])
            totals = np.where(
                stats_indices < 0,
                level.totals,
                np.append(global_stats["total"], 0)[stats_indices],
            )
            distinct_counts = np.where(
                stats_indices < 0,
                level.kinds,
                np.append(global_stats["kinds"], 0)[stats_indices],
            )
            weights = discount * distinct_counts / totals
            contexts.append(
                TrieLevel.of(*np.divmod(level.contexts, len(vocabulary)), weights)
            )
            context_ids, word_ids = np.divmod(level.grams, len(vocabulary))
            discounted_probs = (level.counts - discount) / totals[context_ids]
            successors.append(TrieLevel.of(context_ids, word_ids, discounted_probs))
        return cls(vocabulary, contexts, successors)

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's higher-order probability term and its unigram backoff weight."""
        targets, *history = index_in(ngrams.ravel(), self.vocabulary).reshape(
            ngrams.shape
        )
        ngram_probs = np.zeros(len(targets))
        backoff_weights = np.ones(len(targets))
        rows = np.arange(len(targets))
        nodes = np.zeros(len(targets), np.int64)
        for words, contexts, successors in zip(history, self.contexts, self.successors):
            in_vocab = words[rows] >= 0
            nodes, weights = contexts.find(nodes[in_vocab], words[rows[in_vocab]])
            rows = rows[in_vocab][nodes >= 0]
            weights = weights[nodes >= 0]
            nodes = nodes[nodes >= 0]
            ngram_probs[rows] *= weights
            backoff_weights[rows] *= weights
            in_vocab = targets[rows] >= 0
            ngram_probs[rows[in_vocab]] += successors.find(
                nodes[in_vocab], targets[rows[in_vocab]]
            )[1]
        return ngram_probs, backoff_weights

    def save(self, uri: str) -> None:
        """Write the trie as an uncompressed Arrow file to allow zero-copy reads."""
        filesystem, path = _resolve_filesystem(uri)
        filesystem.create_dir(path.rpartition("/")[0])
        table = pa.Table.from_pylist([asdict(self)])
        with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
            sink, table.schema
        ) as writer:
            writer.write_table(table)

    @classmethod
    def open(cls, uri: str) -> Self:
        """Load a saved trie, memory-mapping local files and reading remote ones into memory."""
        filesystem, path = _resolve_filesystem(uri)
        with filesystem.open_input_file(path) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        return cls(
            batch["vocabulary"].values.to_numpy(),
            [_deserialise(TrieLevel, level) for level in batch["contexts"].values],
            [_deserialise(TrieLevel, level) for level in batch["successors"].values],
        )


def count_levels(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, Iterator[NgramCounts]]:
    """Return the vocabulary and the counts for each context length, summing duplicate n-grams."""
    encoded = pc.dictionary_encode(ngrams.ravel())
    vocabulary = encoded.dictionary.to_numpy()
    targets, *history = encoded.indices.to_numpy().reshape(ngrams.shape)

    def iter_levels() -> Iterator[NgramCounts]:
        nodes = np.zeros(len(counts), np.int64)
        hashes = np.ones(1, np.uint64)
        for words in history:
            contexts, nodes = dense_ranks(nodes * len(vocabulary) + words)
            parent_ids, word_ids = np.divmod(contexts, len(vocabulary))
            hashes = mix64(
                hashes[parent_ids] * GOLDEN_RATIO_64
                + vocabulary[word_ids].view(np.uint64)
            )
            unique_ngrams, ngram_ids = dense_ranks(nodes * len(vocabulary) + targets)
            totals = np.bincount(nodes, counts)
            distinct_counts = np.bincount(unique_ngrams // len(vocabulary))
            ngram_counts = np.bincount(ngram_ids, counts)
            example_indices = np.empty(len(contexts), np.int64)
            example_indices[nodes] = np.arange(len(nodes))
            yield NgramCounts(
                contexts,
                hashes.view(np.int64),
                example_indices,
                totals,
                distinct_counts,
                unique_ngrams,
                ngram_counts,
            )

    return vocabulary, iter_levels()


def _deserialise(target_type: type, scalar: pa.Scalar):
    if is_dataclass(target_type):
        return target_type(
            *(
                _deserialise(field.type, scalar[field.name])
                for field in fields(target_type)
            )
        )
    return scalar.values.to_numpy() if target_type is np.ndarray else scalar.as_py()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Hadoop URI."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), "/" + uri.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))

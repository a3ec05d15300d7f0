"""Text scoring with a distributed n-gram language model that need not fit on one machine.

The model is not pruned. N-grams are sharded by their nearest context word, so one shard serves
lookups of all orders for a token, and each shard is stored as a trie file in the shared folder.
Scoring shuffles tokens to their shard; the model is never broadcast or shuffled.

Texts are split on ASCII whitespace, A to Z are lower-cased, and words are keyed by 63-bit hashes.
Each text ends with one end token, which also pads the context of its first words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from aerolag.llm.arrays import (
    GOLDEN_RATIO_64,
    chunks,
    index_in,
    concat_ranges,
    find_run_offsets,
    stable_argsort,
    hash_words,
)
from aerolag.llm.corpus import get_document_texts, scratch_tables, stored
from aerolag.llm.exchange import (
    ENTRIES_AT_ONCE,
    repartition_by_bucket,
    coalesce_arrays,
    build_shuffle_blocks,
    decompress_entries,
)
from aerolag.llm.ngram_trie import Trie, count_levels
from aerolag.storage.files import HadoopFileSystem
from aerolag.storage.scratch import shared_folder

# Word hashes are made negative, reserving non-negative codes for the ranks of frequent words.
_SIGN_BIT = np.int64(-(1 << 63))
_END_TOKEN = -1
_NO_WORD_SENTINEL = 1 << 62
_BINS_PER_DOUBLING = 8
_METRIC_COLUMNS = ("n_tokens", "n_known", "base_score", "score")
_PARTIAL_SCORES_SCHEMA = """doc_id long, n_tokens long, n_known long, base_score double, score double,
    word long, own double, weight double"""
_PARTIAL_SUMS_SCHEMA = """context long, first_shard long, slices long, history array<long>, total long,
    kinds long"""


@dataclass(frozen=True)
class _Sharding:
    """Assigns n-grams to shards and dictionary-encodes frequent words for the shuffle."""

    order: int
    shards: int
    slice_tokens: int
    frequent: Broadcast

    def tokens(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield shard ids along with each token's n-gram and document id."""
        for entries in self._blocks(batches):
            yield self._encode(entries[:-1]), entries

    def counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield shard ids and partial n-gram counts; sorting by hash groups most duplicates."""
        for entries in self._blocks(batches):
            ngrams = entries[:-1]
            hashes = np.zeros(entries.shape[1], np.uint64)
            for words in ngrams.view(np.uint64):
                hashes = (hashes + words) * GOLDEN_RATIO_64
            sort_indices = stable_argsort(
                ngrams[1].view(np.uint64) >> 44 << 20 | hashes >> 44
            )
            ngrams = ngrams.take(sort_indices, axis=1)
            offsets = find_run_offsets(*ngrams)
            ngrams = ngrams.take(offsets[:-1], axis=1)
            shard_ids = self._encode(ngrams)
            yield shard_ids, np.vstack((ngrams, np.diff(offsets)))

    def slices(self, codes: np.ndarray) -> np.ndarray:
        """Return the number of shards that each context word's n-grams are split across."""
        slice_counts = np.append(-(-self.frequent.value[1] // self.slice_tokens), 1)
        return slice_counts.clip(max=self.shards)[codes.clip(min=-1)]

    def _blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Return blocks holding each token's word, context (nearest word first) and document id."""
        return coalesce_arrays(
            _extract_ngrams(chunk, self.order) for chunk in chunks(batches)
        )

    def _encode(self, ngrams: np.ndarray) -> np.ndarray:
        """Replace frequent words with their ranks in place and return each n-gram's shard id."""
        targets = ngrams[0].copy()
        previous_words = ngrams[1].copy()
        ranks = index_in(ngrams.ravel(), self.frequent.value[0]).reshape(ngrams.shape)
        np.copyto(ngrams, ranks, where=ranks >= 0)
        return (previous_words + targets % self.slices(ngrams[1])) % self.shards


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the ``count`` of every ``word``, and the trie ``file`` of every shard."""

    tokens: int
    distinct_tokens: int
    pseudocount: float
    vocabulary: DataFrame
    files: DataFrame
    sharding: _Sharding

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per document.

        The scores are the log10 probabilities of the text under the unigram model and the full
        model, respectively. A null or empty text is one end token, and a model trained on no data
        scores 0. Rows with a null id are dropped, duplicate ids are deduplicated by keeping the
        maximum text, and other columns are ignored.
        """
        mass = self.tokens + self.pseudocount * (self.distinct_tokens + 1)
        sharding = self.sharding
        texts_df = get_document_texts(documents)
        blocks_df = build_shuffle_blocks(
            texts_df, sharding.tokens, sharding.shards, sharding.order + 1
        )
        lookup_results_df = repartition_by_bucket(
            blocks_df.join(self.files, "bucket", "left")
        ).mapInArrow(
            partial(_score_frequent_words, sharding, self.pseudocount, mass),
            _PARTIAL_SCORES_SCHEMA,
        )
        unigram_prob = (F.zeroifnull("count") + self.pseudocount) / mass
        with scratch_tables(documents.sparkSession) as materialise:
            partial_scores_df = materialise(lookup_results_df)
            frequent_scores_df = partial_scores_df.filter("word IS NULL").select(
                "doc_id", *_METRIC_COLUMNS
            )
            rare_scores_df = (
                partial_scores_df.filter("word IS NOT NULL")
                .join(self.vocabulary, "word", "left")
                .select(
                    "doc_id",
                    F.lit(1),
                    F.isnotnull("count").cast("long"),
                    F.log10(unigram_prob),
                    F.log10(F.col("own") + F.col("weight") * unigram_prob),
                )
            )
            sums = (F.sum(name).alias(name) for name in _METRIC_COLUMNS)
            return stored(
                frequent_scores_df.union(rare_scores_df).groupBy("doc_id").agg(*sums)
            )


def train_language_model(
    documents: DataFrame,
    order: int = 2,
    discount: float = 0.9,
    pseudocount: float = 0.1,
    shard_tokens: int = 2_000_000,
    broadcast_words: int = 1 << 18,
) -> LanguageModel:
    """Train an interpolated n-gram model with absolute discounting on all documents.

    Unigram smoothing adds ``pseudocount`` to every word and to one unknown word. A shard holds the
    n-grams of about ``shard_tokens`` tokens. To avoid hot keys, the counts of at most
    ``broadcast_words`` frequent words are broadcast and the rest are joined. Neither limit affects
    the scores. Nulls and duplicate ids are handled as in ``LanguageModel.score``.
    """
    if order < 2 or not 0 < discount < 1 or pseudocount <= 0:
        raise ValueError("need order >= 2, 0 < discount < 1 and pseudocount > 0")
    spark = documents.sparkSession
    model_dir = f"{shared_folder(spark)}/language-model-{uuid4().hex}"
    model_dir = HadoopFileSystem(spark, model_dir).qualified(model_dir)
    texts_df = get_document_texts(documents)
    grouped_counts = texts_df.mapInArrow(_count_words, "word long, count long").groupBy(
        "word"
    )
    vocabulary_df = stored(
        grouped_counts.agg(F.sum("count").alias("count")), f"{model_dir}/vocabulary"
    )
    num_tokens, vocab_size, top_words = _get_top_words(vocabulary_df, broadcast_words)
    top_words_bc = spark.sparkContext.broadcast(
        (top_words["word"].to_numpy(), top_words["count"].to_numpy())
    )
    sharding = _Sharding(
        order, num_tokens // shard_tokens + 1, shard_tokens // 4 + 1, top_words_bc
    )

    def write_shard_trie(shard: pa.Table, global_stats: pa.Table) -> pa.Table:
        entries = decompress_entries(shard["parcel"].to_pylist(), order + 1)
        stats = {
            name: global_stats[name].to_numpy()
            for name in ("context", "total", "kinds")
        }
        # A split context's weight applies even in shards that hold none of its successors,
        # so add a placeholder n-gram for it.
        placeholders = np.full((order + 1, len(global_stats)), _NO_WORD_SENTINEL)
        placeholders[1:-1] = (
            pc.list_flatten(global_stats["history"]).to_numpy().reshape(-1, order - 1).T
        )
        placeholders[-1] = 1
        entries = np.hstack((entries, placeholders))
        # Each task attempt writes a unique file; only the committed attempt's path is recorded.
        trie_path = f"{model_dir}/tries/{shard['bucket'][0]}-{uuid4().hex}.arrow"
        Trie.of(entries[:-1], entries[-1], discount, stats).save(trie_path)
        return pa.table({"bucket": shard["bucket"][:1], "file": [trie_path]})

    shards = build_shuffle_blocks(
        texts_df, sharding.counts, sharding.shards, order + 1
    ).groupBy("bucket")
    grouped_stats = _aggregate_split_contexts(shards, sharding).groupBy("bucket")
    files_df = shards.cogroup(grouped_stats).applyInArrow(
        write_shard_trie, "bucket long, file string"
    )
    files_df = stored(files_df, f"{model_dir}/files")
    return LanguageModel(
        num_tokens, vocab_size, pseudocount, vocabulary_df, files_df, sharding
    )


def _get_top_words(
    vocabulary_df: DataFrame, max_words: int
) -> tuple[int, int, pa.Table]:
    """Return the token count, vocabulary size and up to ``max_words`` words, most frequent first.

    The cut-off comes from a histogram of the counts, so no task has to sort the whole vocabulary.
    """
    bin_col = F.floor(F.log2("count") * _BINS_PER_DOUBLING)
    histogram = sorted(
        vocabulary_df.groupBy(bin_col).agg(F.count("*"), F.sum("count")).collect()
    )[::-1]
    cumulative_words = list(accumulate(num_words for _, num_words, _ in histogram))
    top_bins = [
        bin_id
        for (bin_id, _, _), num_words in zip(histogram, cumulative_words)
        if num_words <= max_words
    ]
    top_words = (
        vocabulary_df.filter(bin_col.isin(top_bins))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    return (
        sum(num_tokens for _, _, num_tokens in histogram),
        max(cumulative_words, default=0),
        top_words,
    )


def _aggregate_split_contexts(shards: GroupedData, sharding: _Sharding) -> DataFrame:
    """Sum each split ``context`` across shards and replicate it to every ``bucket`` it spans."""

    def compute_partial_sums(shard: pa.Table) -> pa.Table:
        entries = decompress_entries(shard["parcel"].to_pylist(), sharding.order + 1)
        entries = entries[:, sharding.slices(entries[1]) > 1]
        _, levels = count_levels(entries[:-1], entries[-1])
        sums = [
            (
                level.context_hashes,
                level.examples,
                level.totals.astype(np.int64),
                level.kinds,
            )
            for level in levels
        ]
        context_hashes, example_indices, totals, distinct_counts = np.hstack(sums)
        history = entries[1:-1, example_indices]
        offsets = np.arange(len(context_hashes) + 1, dtype=np.int32) * len(history)
        return pa.table(
            {
                "context": context_hashes,
                "first_shard": sharding.frequent.value[0][history[0]] % sharding.shards,
                "slices": sharding.slices(history[0]),
                "history": pa.ListArray.from_arrays(offsets, history.T.ravel()),
                "total": totals,
                "kinds": distinct_counts,
            }
        )

    return (
        shards.applyInArrow(compute_partial_sums, _PARTIAL_SUMS_SCHEMA)
        .groupBy("context", "first_shard", "slices")
        .agg(
            F.any_value("history").alias("history"),
            F.sum("total").alias("total"),
            F.sum("kinds").alias("kinds"),
        )
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .withColumn("bucket", (F.col("first_shard") + F.col("slice")) % sharding.shards)
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all texts and the token count of each text."""
    hashes, offsets = hash_words(texts)
    return (
        np.insert(hashes.view(np.int64) | _SIGN_BIT, offsets[1:], _END_TOKEN),
        np.diff(offsets) + 1,
    )


def _extract_ngrams(batch: pa.RecordBatch, order: int) -> np.ndarray:
    tokens, lengths = _tokenize(batch["text"])
    positions = concat_ranges(0, lengths)
    history = (
        np.where(positions < lag, _END_TOKEN, np.roll(tokens, lag))
        for lag in range(1, order)
    )
    return np.stack((tokens, *history, np.repeat(batch["doc_id"].to_numpy(), lengths)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokens = (_tokenize(chunk["text"])[0] for chunk in chunks(batches))
    for words in coalesce_arrays(tokens, 6 * ENTRIES_AT_ONCE):
        words.sort()
        offsets = find_run_offsets(words)
        yield pa.record_batch({"word": words[offsets[:-1]], "count": np.diff(offsets)})


def _score_frequent_words(
    sharding: _Sharding,
    pseudocount: float,
    mass: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum frequent-word metrics per document and emit rare words for the vocabulary join."""
    unigram_probs = (sharding.frequent.value[1] + pseudocount) / mass
    for batch in batches:
        for start, end in pairwise(find_run_offsets(batch["bucket"].to_numpy())):
            trie_path = batch["file"][start].as_py()
            trie = (
                Trie.open(trie_path)
                if trie_path
                else Trie(np.zeros(0, np.int64), [], [])
            )
            blocks = (
                decompress_entries([block.as_py()], sharding.order + 1)
                for block in batch["parcel"][start:end]
            )
            for entries in coalesce_arrays(blocks, ENTRIES_AT_ONCE // 2):
                ngram_probs, backoff_weights = trie.look_up(entries[:-1])
                yield from _parts(
                    entries[-1], entries[0], ngram_probs, backoff_weights, unigram_probs
                ).to_batches()


def _parts(
    doc_ids: np.ndarray,
    words: np.ndarray,
    ngram_probs: np.ndarray,
    backoff_weights: np.ndarray,
    unigram_probs: np.ndarray,
) -> pa.Table:
    tokens = pa.table(
        {
            "doc_id": doc_ids,
            "word": words,
            "own": ngram_probs,
            "weight": backoff_weights,
        }
    )
    is_frequent = words >= 0
    doc_ids = doc_ids[is_frequent]
    base_probs = unigram_probs[words[is_frequent]]
    offsets = find_run_offsets(doc_ids)
    starts = offsets[:-1]
    sums = {
        "doc_id": doc_ids[starts],
        "n_tokens": np.diff(offsets),
        "n_known": np.diff(offsets),
        "base_score": np.add.reduceat(np.log10(base_probs), starts),
        "score": np.add.reduceat(
            np.log10(
                ngram_probs[is_frequent] + backoff_weights[is_frequent] * base_probs
            ),
            starts,
        ),
    }
    return pa.concat_tables(
        [pa.table(sums), tokens.filter(~is_frequent)], promote_options="default"
    )

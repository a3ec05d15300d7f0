"""Extract the main text of web pages, using a suffix array to detect each host's template text.

Scripts, menus and similar boilerplate are removed per page based on markup. Unmarked boilerplate,
such as a sharing prompt inside the article, is only detectable across pages. To find it, the words
of a host's pages are concatenated and their suffixes sorted. An interval of suffixes that share a
prefix and come from many distinct pages identifies template text. All other word runs are kept.

Large hosts get one suffix array per shard of their distinct pages. A run that occurs on a given
fraction of the host's pages reaches that fraction in at least one shard, so per-shard candidate
generation has no false negatives. Every shard then counts all candidates, and the host-level totals
determine which are template text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from aerolag.llm.arrays import (
    lengths_to_offsets,
    chunks,
    dense_ranks,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    stable_argsort,
)
from aerolag.llm.corpus import deduplicate_by_id, scratch_tables, stored
from aerolag.llm.html_blocks import extract_page_text
from aerolag.operators.lookup import materialise_lookup

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
_MIN_PAGES_PER_SHARD = 64
_CANDIDATES_SCHEMA = (
    "page_id long, url string, host string, text string, marked boolean"
)
_TEXTS_SCHEMA = "page_id long, url string, text string"
_RUN_COUNTS_SCHEMA = "host string, run string, pages long"


def extract_main_text(
    pages: DataFrame,
    min_words: int = 8,
    min_pages: int = 5,
    article_share: float = 0.6,
    unmarked_share: float = 0.4,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main ``text``, with one line per block.

    A run of ``min_words`` words, or an entire shorter block, is removed as template text if it
    occurs on at least ``min_pages`` distinct pages of a host and on a minimum fraction of them:
    ``article_share`` for text marked up as an article, ``unmarked_share`` otherwise. Duplicate
    pages count once, so syndicated articles stay intact.

    Hosts with more than ``shard_bytes`` of HTML are processed in shards of about that size. Pages
    are still counted across the whole host, so this setting does not affect the result. Pages
    without a host are filtered by markup only, and null HTML yields empty text. Rows with a null
    ID are dropped, duplicate IDs keep the row with the greatest HTML value, and other columns are
    ignored.
    """
    rule = _TemplateRule(min_words, min_pages, article_share, unmarked_share)
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), _HOST_PATTERN, 1)
    host_pages = deduplicate_by_id(pages, "page_id", "html", "url").fillna({"html": ""})
    host_pages = host_pages.withColumn("host", host)
    shard_counts = host_pages.groupBy("host").agg(_shard_count("html", shard_bytes))
    large_hosts = materialise_lookup(shard_counts.filter("shards > 1"))
    small_host_pages = host_pages.join(large_hosts, "host", "left_anti").mapInArrow(
        _read, _CANDIDATES_SCHEMA
    )
    small_host_texts = small_host_pages.groupBy("host").applyInArrow(
        lambda table: rule.clean_host(table), _TEXTS_SCHEMA
    )
    if large_hosts.isEmpty():
        return small_host_texts

    large_host_pages = stored(
        host_pages.join(large_hosts, "host", "left_semi").mapInArrow(
            _read, _CANDIDATES_SCHEMA
        )
    )
    template_runs = _find_host_templates(large_host_pages, rule, shard_bytes)
    template_hosts = materialise_lookup(
        large_hosts.join(template_runs, "host", "left_semi")
    )
    cleaned_texts = (
        _group_by_shard(large_host_pages.join(template_hosts, "host"), "page_id")
        .cogroup(_replicate_to_shards(template_runs.join(template_hosts, "host")))
        .applyInArrow(lambda shard, runs: rule.clean_shard(shard, runs), _TEXTS_SCHEMA)
    )
    unchanged_texts = large_host_pages.join(template_hosts, "host", "left_anti").select(
        "page_id", "url", "text"
    )
    return small_host_texts.union(cleaned_texts).union(unchanged_texts)


@dataclass(frozen=True)
class _TemplateRule:
    """Thresholds for detecting and removing template text in a whole host or one of its shards."""

    min_words: int
    min_pages: int
    article_share: float
    unmarked_share: float

    def needed(self, is_article: np.ndarray, num_pages: int) -> np.ndarray:
        """Return, per page, how many distinct pages must contain a run for it to be removed.

        ``num_pages`` is the host's number of distinct non-empty pages.
        """
        thresholds = ceil(self.article_share * num_pages), ceil(
            self.unmarked_share * num_pages
        )
        return np.where(is_article, *thresholds).clip(min=self.min_pages)

    def least_needed(self, num_pages: Column) -> Column:
        """Return the lowest threshold that ``needed`` can produce for any page."""
        min_share = min(self.article_share, self.unmarked_share)
        return F.greatest(F.ceil(num_pages * min_share), F.lit(self.min_pages))

    def clean_host(self, pages: pa.Table) -> pa.Table:
        """Remove template text from all pages of one host."""
        distinct_pages = _deduplicate_pages(pages)
        texts = distinct_pages["text"].combine_chunks()
        num_nonempty = np.count_nonzero(pc.binary_length(texts).to_numpy())
        if pages["host"][0].as_py() and num_nonempty >= self.min_pages:
            thresholds = self.needed(distinct_pages["marked"].to_numpy(), num_nonempty)
            texts = remove_frequent_runs(texts, thresholds, self.min_words)
        return _expand_duplicates(distinct_pages, texts)

    def propose(self, shard: pa.Table) -> pa.Table:
        """Return candidate runs that meet the host's threshold, scaled to this shard's size."""
        suffix_array = _SuffixArray(shard["text"].combine_chunks(), self.min_words)
        num_host_pages = shard["filled"][0].as_py()
        min_count = shard["least"][0].as_py()
        runs = suffix_array.runs(
            suffix_array.pages * num_host_pages >= min_count * len(shard)
        )
        return pa.table({"host": pa.repeat(shard["host"][0], len(runs)), "run": runs})

    def count(self, shard: pa.Table, candidates: pa.Table) -> pa.Table:
        """Count the distinct pages in this shard that contain each candidate run."""
        suffix_array = self._with_runs(shard, candidates)
        is_candidate = suffix_array.page >= len(shard)
        runs = candidates.select(["host", "run"]).take(
            suffix_array.page[is_candidate] - len(shard)
        )
        return runs.append_column(
            "pages", pa.array(suffix_array.pages[is_candidate] - 1)
        )

    def clean_shard(self, shard: pa.Table, template_runs: pa.Table) -> pa.Table:
        """Remove runs from a shard if their host-level ``pages`` count meets the threshold."""
        if not len(shard):
            return shard.select(["page_id", "url", "text"])
        distinct_pages = _deduplicate_pages(shard)
        suffix_array = self._with_runs(distinct_pages, template_runs)
        is_template = suffix_array.page >= len(distinct_pages)
        page_counts = np.zeros(suffix_array.interval[-1] + 1, np.int64)
        page_counts[suffix_array.interval[is_template]] = template_runs["pages"].take(
            suffix_array.page[is_template] - len(distinct_pages)
        )
        thresholds = self.needed(
            distinct_pages["marked"].to_numpy(), template_runs["filled"][0].as_py()
        )
        texts = suffix_array.without(
            page_counts[suffix_array.interval]
            >= thresholds.take(suffix_array.page, mode="clip")
        )
        return _expand_duplicates(distinct_pages, texts)

    def _with_runs(self, pages: pa.Table, runs: pa.Table) -> "_SuffixArray":
        """Build a suffix array over the pages, with each run appended as a separate text.

        Each run adds exactly one suffix, which shares an interval with the run's occurrences.
        """
        texts = pa.concat_arrays([*pages["text"].chunks, *runs["run"].chunks])
        return _SuffixArray(texts, self.min_words)


def _find_host_templates(
    pages: DataFrame, rule: _TemplateRule, shard_bytes: int
) -> DataFrame:
    """Return one row per ``host`` and ``run`` that is frequent enough to be template text.

    ``filled`` counts the host's distinct non-empty pages, and ``pages`` those containing the run.
    """
    with scratch_tables(pages.sparkSession) as materialise:
        eligible_pages = pages.filter("host != '' AND text != ''")
        distinct_pages = materialise(
            eligible_pages.select("host", "text", "marked").distinct()
        )
        host_stats = materialise_lookup(
            distinct_pages.groupBy("host").agg(
                _shard_count("text", shard_bytes),
                F.count("*").alias("filled"),
                rule.least_needed(F.count("*")).alias("least"),
            )
        )
        shard_candidates = _group_by_shard(
            distinct_pages.join(host_stats, "host"), "text"
        ).applyInArrow(lambda shard: rule.propose(shard), "host string, run string")
        candidates = materialise(shard_candidates.distinct())
        host_stats = materialise_lookup(
            host_stats.join(candidates, "host", "left_semi")
        )
        run_counts = (
            _group_by_shard(distinct_pages.join(host_stats, "host"), "text")
            .cogroup(_replicate_to_shards(candidates.join(host_stats, "host")))
            .applyInArrow(
                lambda shard, runs: rule.count(shard, runs), _RUN_COUNTS_SCHEMA
            )
            .groupBy("host", "run")
            .agg(F.sum("pages").alias("pages"))
        )
        return stored(
            run_counts.join(host_stats, "host")
            .filter("pages >= least")
            .drop("shards", "least")
        )


def _shard_count(column: str, shard_bytes: int) -> Column:
    by_size = F.ceil(F.sum(F.octet_length(column) + F.lit(1)) / shard_bytes)
    by_pages = F.floor(F.count("*") / _MIN_PAGES_PER_SHARD)
    return F.greatest(F.least(by_size, by_pages), F.lit(1)).alias("shards")


def _group_by_shard(pages: DataFrame, key: str) -> GroupedData:
    return pages.withColumn("shard", F.pmod(F.xxhash64(key), "shards")).groupBy(
        "host", "shard"
    )


def _replicate_to_shards(runs: DataFrame) -> GroupedData:
    shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    # Spark rejects a cogroup whose sides share columns from one source, so re-alias them with toDF.
    return runs.toDF(*runs.columns).withColumn("shard", shard).groupBy("host", "shard")


def _deduplicate_pages(pages: pa.Table) -> pa.Table:
    return pages.group_by(["text", "marked"], use_threads=False).aggregate(
        [("page_id", "list"), ("url", "list")]
    )


def _expand_duplicates(distinct_pages: pa.Table, texts: pa.Array) -> pa.Table:
    return pa.table(
        {
            "page_id": pc.list_flatten(distinct_pages["page_id_list"]),
            "url": pc.list_flatten(distinct_pages["url_list"]),
            "text": texts.take(pc.list_parent_indices(distinct_pages["page_id_list"])),
        }
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "html"):
        parsed_pages = [extract_page_text(html) for html in chunk["html"].to_pylist()]
        texts = pa.array(["\n".join(page.blocks) for page in parsed_pages], pa.string())
        is_article = pa.array([page.marked for page in parsed_pages], pa.bool_())
        metadata = chunk.select(["page_id", "url", "host"])
        yield metadata.append_column("text", texts).append_column("marked", is_article)


def remove_frequent_runs(
    texts: pa.Array, thresholds: np.ndarray, min_words: int
) -> pa.Array:
    """Remove frequent runs of ``min_words`` words, and frequent shorter lines, from each text.

    A run is removed from text ``i`` if it occurs in at least ``thresholds[i]`` texts.
    """
    suffix_array = _SuffixArray(texts, min_words)
    return suffix_array.without(suffix_array.pages >= thresholds[suffix_array.page])


class _SuffixArray:
    """Word-level suffix array over positions that start a ``min_words``-word run or a line.

    For each suffix, ``page`` is its page index, ``interval`` identifies the suffixes that start
    with the same run, and ``pages`` is the number of distinct pages in that interval.
    """

    def __init__(self, texts: pa.Array, min_words: int):
        lines = pc.split_pattern(texts, "\n")
        words = pc.split_pattern(lines.flatten(), " ")
        line_lengths = pc.list_value_length(words).to_numpy().astype(np.int64)
        self._texts = texts
        self._words = words.flatten()
        self._min_words = min_words
        self._page_of_line = pc.list_parent_indices(lines).to_numpy()
        self._line = line_ids = lengths_to_parent_indices(line_lengths)
        self._left = suffix_lengths = lengths_to_offsets(line_lengths)[1:][
            line_ids
        ] - np.arange(len(line_ids))
        ranks = _prefix_ranks(
            self._words.dictionary_encode().indices.to_numpy(),
            suffix_lengths,
            min_words,
        )

        suffixes = np.flatnonzero(
            (suffix_lengths >= min_words) | (suffix_lengths == line_lengths[line_ids])
        )
        self._suffixes = suffixes = suffixes[stable_argsort(ranks[suffixes])]
        self.interval, self.page = (
            ranks[suffixes],
            self._page_of_line[line_ids[suffixes]],
        )
        page_intervals = self.interval[find_run_offsets(self.interval, self.page)[:-1]]
        self.pages = np.bincount(page_intervals)[self.interval]

    def runs(self, mask: np.ndarray) -> pa.Array:
        """Return the distinct runs that start the suffixes selected by ``mask``."""
        starts = self._suffixes[mask][find_run_offsets(self.interval[mask])[:-1]]
        lengths = self._left[starts].clip(max=self._min_words)
        return _join_strings(
            self._words.take(concat_ranges(starts, lengths)), lengths, " "
        )

    def without(self, mask: np.ndarray) -> pa.Array:
        """Return the texts without the runs that start the suffixes selected by ``mask``."""
        starts = self._suffixes[mask]
        if not len(starts):
            return self._texts

        keep_mask = np.ones(len(self._line), bool)
        for offset in range(self._min_words):
            keep_mask[starts[self._left[starts] > offset] + offset] = False
        word_counts = np.bincount(
            self._line[keep_mask], minlength=len(self._page_of_line)
        )
        cleaned_lines = _join_strings(
            self._words.filter(keep_mask), word_counts[word_counts > 0], " "
        )
        line_counts = np.bincount(
            self._page_of_line[word_counts > 0], minlength=len(self._texts)
        )
        return _join_strings(cleaned_lines, line_counts, "\n")


def _prefix_ranks(
    tokens: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Rank line-bounded suffixes by their first ``depth`` tokens, using prefix doubling."""
    ranks, prefix_length = tokens.astype(np.int64), 1
    while prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        next_ranks = np.where(suffix_lengths > step, np.roll(ranks, -step) + 1, 0)
        _, ranks = dense_ranks(ranks * (len(ranks) + 1) + next_ranks)
        prefix_length += step
    return ranks


def _join_strings(parts: pa.Array, counts: np.ndarray, separator: str) -> pa.Array:
    lists = pa.LargeListArray.from_arrays(lengths_to_offsets(counts), parts)
    return pc.binary_join(lists, pa.scalar(separator, parts.type))

"""Join strategy selection for lookup tables whose size is only known at runtime.

Spark overestimates the size of an aggregate over a large table, so it would shuffle the whole fact
table before finding that the aggregate is small. These functions materialize and measure the lookup
first, and broadcast it only if it fits within ``spark.aerolag.broadcastLimitBytes``. Otherwise both
sides get a new shuffle, the plan shape that adaptive query execution needs to split skewed keys.

Tables read directly from files do not need this, because Spark already knows their size.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from aerolag.functions.text import quoted
from aerolag.storage.scratch import materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.aerolag.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_WORD_BYTES = 8
# The Bloom filter is a table of 64-bit words. Each key sets a few bits in a single word.
_KEYS_PER_WORD = 6
_BITS_PER_KEY = 4
_FILTER_ROW_BYTES = 4 * _WORD_BYTES


def materialise_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a join hint based on its size."""
    materialized, metrics = materialize_with_metrics(
        df, size=F.sum(_estimate_row_bytes(df))
    )
    return _with_join_hint(materialized, metrics["size"])


def materialise_lookups(
    df: DataFrame, tag_col: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Materialize ``df`` and split it by ``tag_col`` into lookups, each with its own join hint."""
    row_bytes = _estimate_row_bytes(df)
    predicates = {name: F.col(tag_col) == name for name in names}
    materialized, sizes = materialize_with_metrics(
        df,
        **{
            name: F.sum(F.when(predicate, row_bytes))
            for name, predicate in predicates.items()
        },
    )
    return {
        name: _with_join_hint(materialized.filter(predicate), sizes[name])
        for name, predicate in predicates.items()
    }


def sparse_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: Literal["left", "semi"],
) -> DataFrame:
    """Join to a lookup that matches few rows, avoiding a shuffle of the unmatched rows.

    If ``lookup`` is too large to broadcast, a Bloom filter of its join keys is broadcast instead,
    and only rows that pass the filter are shuffled for the exact join. The filter is capped at the
    same broadcast limit, so its false positive rate grows with the number of keys. Both inputs are
    scanned more than once and should be stored or materialized.
    """
    count, size = lookup.agg(
        F.count("*"), F.zeroifnull(F.sum(_estimate_row_bytes(lookup)))
    ).first()
    broadcast_limit = _get_broadcast_limit(df)
    num_words = min(count // _KEYS_PER_WORD + 1, broadcast_limit // _FILTER_ROW_BYTES)
    # Equal values of different types have different hashes.
    key_types_match = df.select(*join_keys).dtypes == lookup.select(*join_keys).dtypes
    if size <= broadcast_limit or num_words < 1 or not key_types_match:
        return df.join(_with_join_hint(lookup, size), list(join_keys), how)

    probe_df, build_df = (
        side.withColumn("_digest", F.xxhash64(*join_keys)) for side in (df, lookup)
    )
    word_index, mask = _bloom_word_and_mask(F.col("_digest"), num_words)
    bloom = build_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = probe_df.join(F.broadcast(bloom), word_index == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    candidates, unmatched = (
        probed.filter(cond).drop("_digest", *bloom.columns)
        for cond in (may_match, ~may_match)
    )
    joined = candidates.join(_with_join_hint(lookup, size), list(join_keys), how)
    return (
        joined
        if how == "semi"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def _bloom_word_and_mask(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a key's hash."""
    one = F.lit(1).cast("bigint")
    *bit_hashes, word_hash = (
        F.shiftrightunsigned(key_hash, 6 * i) for i in range(_BITS_PER_KEY + 1)
    )
    bits = (
        F.call_function("shiftleft", one, h.bitwiseAND(63).cast("int"))
        for h in bit_hashes
    )
    return word_hash % num_words, reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def _with_join_hint(df: DataFrame, size_bytes: int | None) -> DataFrame:
    return (
        F.broadcast(df)
        if (size_bytes or 0) <= _get_broadcast_limit(df)
        else df.hint("merge")
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size in bytes of each row in an in-memory hash table."""
    size_exprs = [f"bigint({_WORD_BYTES * (len(df.columns) + 2)})"]
    for field in df.schema:
        name = quoted(field.name)
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"zeroifnull(octet_length({name}) + {_WORD_BYTES})")
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            # Two JSON characters (a digit and a comma) can take a full 8-byte word in memory.
            size_exprs.append(
                f"zeroifnull(octet_length(to_json({name})) * {_WORD_BYTES // 2})"
            )
    return F.expr(" + ".join(size_exprs))

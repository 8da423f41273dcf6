"""Bloom filter pruning of a large table before a shuffle, for key sets of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Filter size in 64-bit words. The false positive rate stays below 10% for up to ten million keys.
FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 4


def maybe_among(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], words: int = FILTER_WORDS
) -> DataFrame:
    """Return the rows whose ``on`` columns occur in ``keys``, plus some false positives, without shuffling ``rows``.

    The keys are aggregated into a blocked Bloom filter, which is broadcast as at most ``words`` rows of two numbers.
    More keys raise the false positive rate but never that size limit. Follow this with an exact join. The join keys
    must have the same types on both sides. As in a regular join, null keys never match.
    """
    return _join_bloom_filter(rows, keys, on, words, "left_semi")


def surely_not_among(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], words: int = FILTER_WORDS
) -> DataFrame:
    """Return the rows that the Bloom filter rejects: the exact complement of ``maybe_among``."""
    return _join_bloom_filter(rows, keys, on, words, "left_anti")


def _join_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], words: int, how: str
) -> DataFrame:
    word_index, bit_mask = _place(on, words)
    bloom_df = keys.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    match_conditions = [
        bloom_df["word"] == word_index,
        bloom_df["bits"].bitwiseAND(bit_mask) == bit_mask,
    ]
    return rows.join(
        broadcast(bloom_df),
        [*match_conditions, *(col(name).isNotNull() for name in on)],
        how,
    )


def _place(on: Sequence[str], words: int) -> tuple[Column, Column]:
    """Hash a row's key to a word index in the filter and a bit mask within that word."""
    key_hash = xxhash64(*on)
    positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(words)), reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )

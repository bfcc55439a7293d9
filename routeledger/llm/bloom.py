"""A Bloom filter built from native Spark expressions, to prefilter a large table before a shuffle.

All bits for a key fall in one 64-bit word, so a membership test is a single array lookup (Putze et
al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). The array is a scalar subquery, which
Spark sends to the executors with the stage that uses it.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeledger.session import materialize

_BITS_SET_PER_KEY = 5
_KEYS_PER_WORD = 2
_WORDS_PER_PAGE = 1024
_BYTES_PER_WORD = 8


def _bit_mask(key: Column) -> Column:
    """Return the bit mask for a key, derived from its low 32 bits."""
    offsets = (
        F.shiftright(key, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_SET_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in offsets
    )
    return reduce(Column.bitwiseOR, bits)


def _collect_ordered(order_col: str, value_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]


class BloomFilter:
    """A Bloom filter over about `n_keys` 64-bit hashes in the single column of `keys_df`.

    The false positive rate is about 0.1%. The size is capped at `max_bytes` or 8 KiB, whichever is
    larger, and the rate rises if the cap leaves less than four bytes per key.
    """

    def __init__(self, keys_df: DataFrame, n_keys: int, max_bytes: int):
        target_words = min(
            n_keys // _KEYS_PER_WORD + _WORDS_PER_PAGE, max_bytes // _BYTES_PER_WORD
        )
        self._n_words = max(target_words, _WORDS_PER_PAGE)
        key = F.col(keys_df.columns[0])
        masks_df = keys_df.select(
            self._word_of(key).alias("word"), _bit_mask(key).alias("bits")
        )
        zeros_df = keys_df.sparkSession.range(self._n_words).selectExpr("int(id)", "0L")
        words_df = (
            masks_df.union(zeros_df).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        )
        pages = words_df.groupBy(F.expr(f"word DIV {_WORDS_PER_PAGE}").alias("page"))
        pages = pages.agg(_collect_ordered("word", "bits").alias("words"))
        bitset_df = pages.agg(
            F.flatten(_collect_ordered("page", "words")).alias("words")
        )
        self._words = materialize(bitset_df, "bloom-filter")

    def may_hold(self, key: Column) -> Column:
        """Return whether the filter might contain `key`, with no false negatives.

        `key` is referenced several times, so pass a plain column rather than an expression.
        """
        word = F.get(self._words.scalar(), self._word_of(key))
        return F.bitwise_not(word).bitwiseAND(_bit_mask(key)) == 0

    def _word_of(self, key: Column) -> Column:
        return (F.shiftrightunsigned(key, 32) % self._n_words).cast("int")

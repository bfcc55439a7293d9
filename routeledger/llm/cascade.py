"""Exact set membership at a few bytes per key, using a Bloom filter cascade.

The first filter contains the member keys. The second contains the non-members that are false
positives of the first, the third the members that are false positives of the second, and so on
until a level has no false positives (Larisch et al., "CRLite", 2017). Lookups are exact for every
key in the universe that the cascade was built over. Spark sets the bits and finds the false
positives; only the bit arrays are collected to the driver.
"""

import math
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from hashlib import shake_128

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeledger.llm.batches import batched_udf, shared
from routeledger.session import materialize

# A filter with n hash functions has a false positive rate of 1 / 2 ** n.
MIN_HASHES = 5
_MAX_HASHES = 32
_WORD_BITS = 64


@dataclass(frozen=True)
class _BloomLevel:
    level: int
    n_hashes: int
    n_words: int
    bits: bytes = b""

    def positions(self, key: str) -> Iterator[int]:
        """Return the key's bit positions, salted by level so that levels collide independently."""
        digest = shake_128(f"{self.level}:{key}".encode()).digest(8 * self.n_hashes)
        hashes = struct.unpack(f"<{self.n_hashes}Q", digest)
        return (hash_value % (self.n_words * _WORD_BITS) for hash_value in hashes)

    def __contains__(self, key: str) -> bool:
        return all(self.bits[bit >> 3] >> (bit & 7) & 1 for bit in self.positions(key))


@dataclass(frozen=True)
class BloomCascade:
    """Supports `key in cascade`: exact within the universe, with false positives outside it."""

    filters: Sequence[_BloomLevel]

    def __contains__(self, key: str) -> bool:
        levels_passed = next(
            (bloom.level for bloom in self.filters if key not in bloom),
            len(self.filters),
        )
        return levels_passed % 2 == 1

    @property
    def n_bytes(self) -> int:
        return sum(len(bloom.bits) for bloom in self.filters)


def _build_level(
    keys_df: DataFrame, n_keys: int, level: int, n_hashes: int
) -> _BloomLevel:
    empty_filter = _BloomLevel(
        level, n_hashes, math.ceil(n_keys * n_hashes / math.log(2) / _WORD_BITS)
    )
    positions_udf = batched_udf(
        lambda: lambda key: list(empty_filter.positions(key)), "array<long>"
    )
    bits_df = keys_df.select(F.explode(positions_udf("key")).alias("bit"))
    by_word = bits_df.groupBy(F.expr(f"bit DIV {_WORD_BITS}"))
    indices, values = (
        by_word.agg(F.expr(f"bit_or(1L << int(bit % {_WORD_BITS}))")).toArrow().columns
    )
    words = np.zeros(empty_filter.n_words, "<i8")
    words[indices.to_numpy()] = values.to_numpy()
    return replace(empty_filter, bits=words.tobytes())


def _filter_by_bloom(keys_df: DataFrame, bloom: _BloomLevel) -> DataFrame:
    load_bloom = shared(keys_df.sparkSession, bloom)
    return keys_df.filter(
        batched_udf(lambda: load_bloom().__contains__, "boolean")("key")
    )


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, first_level_hashes: int | None = None
) -> BloomCascade:
    """Build a cascade that distinguishes the keys in `members_df` from the rest of `universe_df`.

    Both inputs need a string column `key`. Null keys are dropped, duplicates do not affect lookups,
    and an empty `members_df` matches nothing. By default the first filter uses enough hashes that
    its false positives do not outnumber the members. The cascade then takes under 8 bytes per
    member, and only the distinct keys that pass the first filter are shuffled.
    """
    include_df = materialize(
        members_df.select("key").dropna().distinct(), "listed-keys"
    )
    exclude_df = universe_df.select("key").dropna()
    filters = []
    while n_keys := include_df.count():
        n_hashes = MIN_HASHES
        if not filters:
            n_hashes = first_level_hashes or max(
                (exclude_df.count() // n_keys).bit_length(), MIN_HASHES
            )
        filters.append(
            _build_level(include_df, n_keys, len(filters), min(n_hashes, _MAX_HASHES))
        )
        false_positives_df = _filter_by_bloom(exclude_df, filters[-1])
        if len(filters) == 1:
            false_positives_df = materialize(
                false_positives_df.distinct(), "passed-keys"
            ).join(include_df, "key", "anti")
        include_df, exclude_df = (
            materialize(false_positives_df, "cascade-mistakes"),
            include_df,
        )
    return BloomCascade(filters)

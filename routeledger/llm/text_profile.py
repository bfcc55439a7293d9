"""Text profiles: ten surface metrics, each binned and then encoded together as one integer.

The metrics need no vocabulary, so they work for any language with whitespace-delimited words. There
are only `PROFILE_COUNT` profiles, so a corpus of any size can be aggregated to a count per profile.
"""

import math
import operator
import string
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column

# The values at which each metric enters the next bin. All metrics but the first two are ratios.
BIN_EDGES = {
    "words": (1, 10, 50),
    "word_length": (3, 8, 12),
    "symbols": (0.01, 0.04, 0.1),
    "digits": (0.1, 0.3),
    "punctuation": (0.005, 0.08, 0.16),
    "capital_words": (0.1, 0.3, 0.6),
    "plain_words": (0.25, 0.5, 0.7),
    "doubled_words": (0.1, 0.3, 0.6),
    "repeated_phrases": (0.15, 0.35, 0.6),
    "repeated_lines": (0.3, 0.6),
}
_BIN_COUNTS = tuple(len(edges) + 1 for edges in BIN_EDGES.values())
_FEATURE_OFFSETS = np.cumsum((0, *_BIN_COUNTS[:-1]))
FEATURE_COUNT = sum(_BIN_COUNTS)
PROFILE_COUNT = math.prod(_BIN_COUNTS)

_PUNCTUATION = b".,;:!?'\"()-"
_SYMBOLS = string.punctuation.encode().translate(None, _PUNCTUATION)
_DIGITS = string.digits.encode()


def measure(text: str) -> dict[str, float]:
    encoded, words = text.encode(), text.split()
    lines = [line for line in text.splitlines() if line]
    n_trigrams = max(len(words) - 2, 0)
    n_distinct_trigrams = len(set(zip(words, words[1:], words[2:])))

    def char_ratio(charset: bytes) -> float:
        return (len(encoded) - len(encoded.translate(None, charset))) / max(
            len(text), 1
        )

    def per_word(count: int) -> float:
        return count / max(len(words), 1)

    return {
        "words": len(words),
        "word_length": per_word(sum(map(len, words))),
        "symbols": char_ratio(_SYMBOLS),
        "digits": char_ratio(_DIGITS),
        "punctuation": char_ratio(_PUNCTUATION),
        "capital_words": per_word(sum(map(str.isupper, words))),
        "plain_words": per_word(sum(map(str.isalpha, words))),
        "doubled_words": per_word(sum(map(operator.eq, words, words[1:]))),
        "repeated_phrases": per_word(n_trigrams - n_distinct_trigrams),
        "repeated_lines": (len(lines) - len(set(lines))) / max(len(lines), 1),
    }


def profile_of(text: str) -> int:
    metrics, profile = measure(text), 0
    for name, edges in BIN_EDGES.items():
        profile = profile * (len(edges) + 1) + bisect_right(edges, metrics[name])
    return profile


def feature_indices(profiles: np.ndarray) -> np.ndarray:
    """Decode each profile into a row of one-hot feature indices, one per metric."""
    return np.stack(np.unravel_index(profiles, _BIN_COUNTS), axis=-1) + _FEATURE_OFFSETS


def feature_columns(profile: Column) -> Iterator[Column]:
    """Yield the Spark expressions equivalent to `feature_indices`."""
    for index, n_bins in enumerate(_BIN_COUNTS):
        stride = math.prod(_BIN_COUNTS[index + 1 :])
        yield (profile / stride).cast("int") % n_bins + int(_FEATURE_OFFSETS[index])

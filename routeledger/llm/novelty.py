"""Distinguish random strings from identifiers by their compressibility.

Each candidate is compressed after its surrounding text, using Zstandard with a dictionary of
identifiers. An identifier consists of known substrings, so it adds few bytes to the output. The
marginal size of a key depends on its length, alphabet and context, so the threshold is calibrated
per candidate against random strings of the same length and alphabet in the same context.
"""

import re
import statistics
import string
from collections.abc import Iterator, Sequence
from hashlib import shake_128

import zstandard

from routeledger.llm.candidates import (
    SENSITIVE_WORDS,
    Candidate,
    is_sensitive,
    split_identifiers,
)

# Words that commonly appear in identifiers and placeholders.
COMMON_IDENTIFIERS = tuple(
    """access account address admin algorithm application argument attribute authentication bucket
    buffer builder cache callback certificate change client column config configuration connection
    content context count create current data database default description development directory
    dummy element enabled encoded encryption endpoint environment error example exception expiry
    factory field file filter format function generate generator handler header here identifier
    index input insert instance interface internal invalid length local location manager message
    method missing model name number object option output parameter parser partition path
    placeholder prefix private production property provider public query reader refresh registry
    replace request required resolver resource response result sample schema security server
    service session settings source storage store stream string system table target test timeout
    type update user validate validator value variable version writer your
    0123456789 1234567890 abcdefghijklmnopqrstuvwxyz""".split()
)

_ALPHABETS = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
_HEX = re.compile(r"[0-9a-f-]+|[0-9A-F-]+")
_WORD_OR_NUMBER = re.compile(r"[A-Z]?[a-z_./-]{1,19}|[A-Z_./-]{1,19}|[\d_./-]{1,19}")
_SYMBOLS = re.compile(r"[\W_]+")
_RUN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")
# Log odds that a letter comes from a word rather than a random string, for four letter classes.
_LETTER_LOG_ODDS = {"aeinorst": 0.75, "cdfghlmpuy": -0.3, "bkvw": -1.0, "jqxz": -2.0}
_VOWEL = re.compile("[aeiouy]")

_CONTEXT_CHARS = 256
_BASELINE_TRIALS = 6
_STANDARD_DEVIATIONS = 3
# A string that is not natural language may be a key with a well-known prefix, or one embedded in
# the fixed fields of a key file. Its threshold is relaxed to this fraction, or to this many bytes
# as long as that is at least half the original threshold.
_KEY_SIZE_RATIO = 0.8
_KEY_SIZE_BYTES = 24
# The output shrinks by this many bytes when an added string triggers Huffman coding of the context.
_CODING_STEP = 3


def _is_natural_language(text: str) -> bool:
    """Return whether token lengths, vowels and letter frequencies suggest an identifier or phrase.

    Random strings switch character class often, which produces short tokens. The more long tokens
    a string has, the less evidence is required from its letter frequencies.
    """
    tokens = _RUN.findall(text)
    letters = "".join(split_identifiers(text))
    total_length = sum(map(len, tokens))
    log_odds = sum(
        weight * sum(map(letters.count, group))
        for group, weight in _LETTER_LOG_ODDS.items()
    )
    log_odds += sum(
        2.5 if len(token) > 2 and _VOWEL.search(token.lower()) else -1
        for token in tokens[1:]
    )
    return (
        len(letters) >= 0.7 * total_length > 0
        and total_length >= 3 * len(tokens) - 2 * len(_SYMBOLS.findall(text))
        and len(_VOWEL.findall(letters)) >= 0.15 * len(letters)
        and log_odds >= -1
    )


def _is_plain_identifier(payload: str) -> bool:
    """Return whether the payload has separators, as in a variable or path, or a sensitive word."""
    return bool(_SYMBOLS.search(payload)) or is_sensitive(payload)


def extract_context(text: str, candidate: Candidate) -> str:
    """Return the text after and before a candidate, excluding copies it would compress against."""
    start, end, _ = candidate
    candidate_text = text[start:end]
    radius = _CONTEXT_CHARS + end - start
    before = text[max(start - radius, 0) : start].rpartition(candidate_text)[2][
        -_CONTEXT_CHARS:
    ]
    after = text[end : end + radius].partition(candidate_text)[0][:_CONTEXT_CHARS]
    return f"{after}\n{before}"


def _random_baseline_samples(payload: str) -> Iterator[bytes]:
    """Generate deterministic pseudorandom strings with the payload's length and alphabet."""
    payload_chars = set(payload)
    char_classes = (
        set(chars) for chars in _ALPHABETS if not payload_chars.isdisjoint(chars)
    )
    alphabet = payload_chars.union(*char_classes)
    if _HEX.fullmatch(payload):
        alphabet &= payload_chars.union(string.hexdigits)
    table = ("".join(sorted(alphabet)).encode() * 256)[:256]
    return (
        shake_128(bytes([seed])).digest(len(payload)).translate(table)
        for seed in range(_BASELINE_TRIALS)
    )


class NoveltyScorer:
    """Scores a candidate's marginal compressed size relative to the minimum expected of a key."""

    def __init__(self, identifiers: Sequence[str] = ()):
        words = dict.fromkeys([*identifiers, *COMMON_IDENTIFIERS, *SENSITIVE_WORDS])
        case_variants = "".join(
            f"_{word.upper()}_{word}_{word.capitalize()}" for word in words
        )
        dictionary = zstandard.ZstdCompressionDict(
            case_variants.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        # The highest compression levels skip short matches, which are needed to detect identifiers.
        params = zstandard.ZstdCompressionParameters.from_level(
            6,
            source_size=4 * _CONTEXT_CHARS,
            dict_size=len(case_variants),
            min_match=4,
            write_content_size=False,
        )
        dictionary.precompute_compress(compression_params=params)
        self._compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )

    def __call__(self, text: str, candidate: Candidate) -> float:
        """Return the novelty score. Words and numbers are common near sensitive keywords in code
        and prose, so they are scored only when assigned to one. Plain identifiers always score 0.
        """
        payload = candidate.payload(text)
        context = extract_context(text, candidate).encode()
        is_natural = _is_natural_language(payload)
        if is_natural and (not candidate.is_value or _is_plain_identifier(payload)):
            return 0.0
        if not candidate.is_value and _WORD_OR_NUMBER.fullmatch(payload):
            return 0.0
        context_size = len(self._compressor.compress(context))
        payload_size, *baseline_sizes = (
            len(self._compressor.compress(context + sample)) - context_size
            for sample in (payload.encode(), *_random_baseline_samples(payload))
        )
        threshold = statistics.fmean(
            baseline_sizes
        ) - _STANDARD_DEVIATIONS * statistics.stdev(baseline_sizes)
        if not is_natural:
            relaxed_threshold = min(
                threshold * _KEY_SIZE_RATIO,
                statistics.fmean(baseline_sizes) - _CODING_STEP,
            )
            threshold = min(relaxed_threshold, max(_KEY_SIZE_BYTES, threshold / 2))
        return payload_size / max(threshold, 1)

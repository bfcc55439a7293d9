"""A weighted lexicon, and the Aho-Corasick automaton that finds its terms in one pass."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import ahocorasick

from routeledger.llm.folding import (
    folded_words,
    folded_variants,
    skeleton,
    is_spelling_variant,
)


@dataclass(frozen=True)
class Lexicon:
    """Terms with log-odds weights that are added to `bias`.

    A term is a word or phrase. A trailing `*` makes it a prefix match. Unaccented terms also match
    their accented forms. Matches inside a phrase from `exceptions` are ignored.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -3.0


# Common abusive English terms, context-dependent ones, and harmless phrases that contain either.
_ABUSIVE_TERMS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "cretin*",
    "dumbass*",
    "fuck*",
    "go to hell",
    "idiot*",
    "imbecile*",
    "kill yourself",
    "moron*",
    "piece of shit",
    "scumbag*",
)
_RUDE_TERMS = (
    "dumb",
    "fool",
    "garbage",
    "hate you",
    "jerk",
    "scum",
    "shut up",
    "stupid",
    "trash",
)
_ALLOWLISTED_TERMS = (
    "bastard file",
    "dumb luck",
    "dumb terminal",
    "garbage collect*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash can",
    "trash cans",
)

BASIC_LEXICON = Lexicon(
    dict.fromkeys(_ABUSIVE_TERMS, 4.0) | dict.fromkeys(_RUDE_TERMS, 2.0),
    _ALLOWLISTED_TERMS,
)


def _join_and_pad(words: Sequence[str]) -> str:
    return f" {' '.join(words)} "


class TermFinder:
    """Counts the words and lexicon term matches in a text."""

    def __init__(self, lexicon: Lexicon):
        self._automaton = ahocorasick.Automaton()
        for term in lexicon.weights:
            self._add(term, counts_as=term)
        for phrase in lexicon.exceptions:
            self._add(phrase, counts_as="")
        self._automaton.make_automaton()

    def _add(self, phrase: str, counts_as: str) -> None:
        if words := folded_words(phrase):
            pattern = (
                _join_and_pad(words).rstrip()
                if phrase.endswith("*")
                else _join_and_pad(words)
            )
            key = skeleton(pattern)
            self._automaton.add_word(
                key, [*self._automaton.get(key, []), (pattern, counts_as)]
            )

    def _matches(self, padded_text: str) -> Iterator[tuple[int, str, str]]:
        for end_index, entries in (
            self._automaton.iter(skeleton(padded_text)) if self._automaton else ()
        ):
            for pattern, term in entries:
                start = end_index + 1 - len(pattern)
                if is_spelling_variant(padded_text[start : end_index + 1], pattern):
                    yield start, pattern, term

    def __call__(self, text: str) -> tuple[int, Counter]:
        """Return the word count and each term's maximum count across the normalized text variants."""
        primary, *alternatives = folded_variants(text)
        return len(primary), reduce(
            or_, map(self._terms, alternatives), self._terms(primary)
        )

    def _terms(self, words: Sequence[str]) -> Counter:
        """Count term matches, skipping any contained in a longer term or exception match."""
        matches = sorted(
            self._matches(_join_and_pad(words)), key=lambda m: (m[0], -len(m[1]), m[2])
        )
        term_counts, max_end = Counter(), 0
        for start, pattern, term in matches:
            if (end := start + len(pattern.rstrip())) > max_end:
                max_end = end
                if term:
                    term_counts[term] += 1
        return term_counts

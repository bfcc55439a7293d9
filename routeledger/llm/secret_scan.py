"""Detect and redact passwords, keys and tokens.

Three regular expressions match well-known secret formats. Other strings in a sensitive context
are reported if they compress as poorly as random strings (see `novelty`).
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeledger.llm.batches import batched_udf
from routeledger.llm.candidates import CandidateFinder, split_identifiers
from routeledger.llm.documents import sanitize_utf8, whole_text
from routeledger.llm.novelty import NoveltyScorer, extract_context

PATTERN_KINDS = ("assign", "access", "hex")
DICTIONARY_PARTS = 2_000
PLACEHOLDER = "[REDACTED]"

_KINDS = (*PATTERN_KINDS, "novel")
_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ASSIGNMENT_KEYWORDS = ("passw", "secret", "token", "key")
_MIN_ASSIGNED_VALUE_LENGTH = 6
_BARE_SECRETS = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}

_SPANS_SCHEMA = (
    "array<struct<kind string, start long, end long, value_start long, novelty double>>"
)


class Span(NamedTuple):
    """Code point offsets, end exclusive. For assignments, `start` is the name, not the value."""

    kind: str
    start: int
    end: int
    value_start: int
    novelty: float | None = None


@dataclass(frozen=True)
class Sensitivity:
    """Minimum length to score a string (`least_length`) and score to report it (`least_novelty`).

    A novelty of 1 is just below the typical range for random strings. Well below 12 characters,
    words compress no better than keys.
    """

    least_length: int = 12
    least_novelty: float = 1.0


def _find_bare_spans(text: str) -> Iterator[Span]:
    for kind, pattern in _BARE_SECRETS.items():
        for match in pattern.finditer(text):
            yield Span(kind, *match.span(), match.start())


def _find_assignment_spans(text: str) -> Iterator[Span]:
    lowercase_text = text.lower()
    if any(keyword in lowercase_text for keyword in _ASSIGNMENT_KEYWORDS):
        for match in _ASSIGNMENT.finditer(text):
            if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH:
                yield Span("assign", *match.span(), match.start(2))


def make_secret_finder(
    identifiers: Sequence[str] = (), sensitivity: Sensitivity = Sensitivity()
) -> Callable[[str], list[Span]]:
    """Build a function that returns a text's secret spans, sorted by start offset, then kind."""
    find_candidates = CandidateFinder(sensitivity.least_length)
    score_novelty = NoveltyScorer(identifiers)

    def find_secrets(text: str) -> list[Span]:
        spans = [*_find_bare_spans(text), *_find_assignment_spans(text)]
        covered = bytearray(len(text))
        for span in spans:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        for candidate in find_candidates(text):
            novelty = 0 in covered[candidate.start : candidate.end] and score_novelty(
                text, candidate
            )
            if novelty and novelty >= sensitivity.least_novelty:
                spans.append(
                    Span(
                        "novel",
                        candidate.start,
                        candidate.end,
                        candidate.start,
                        novelty,
                    )
                )
        return sorted(spans, key=lambda span: (span.start, _KINDS.index(span.kind)))

    return find_secrets


def learn_identifiers(
    docs: DataFrame,
    vocab_size: int = DICTIONARY_PARTS,
    sensitivity: Sensitivity = Sensitivity(),
) -> list[str]:
    """Return the top `vocab_size` identifier parts near candidates, by ascending document count.

    These adapt the scanner to the corpus vocabulary and exclude the candidates themselves. Every
    document is counted, ties are broken alphabetically, and empty input returns an empty list.
    """
    finder = CandidateFinder(sensitivity.least_length)

    def extract_identifier_parts(text: str) -> list[str]:
        contexts = (
            finder.strings.sub(" ", extract_context(text, candidate))
            for candidate in finder(text)
        )
        return list(
            {
                part
                for context in contexts
                for part in split_identifiers(context)
                if 4 <= len(part) <= 24
            }
        )

    parts = batched_udf(lambda: extract_identifier_parts, "array<string>")(whole_text())
    counts = (
        docs.select(F.explode(parts).alias("part"))
        .groupBy("part")
        .count()
        .filter("count > 1")
    )
    top_parts = counts.orderBy(F.desc("count"), "part").limit(vocab_size).collect()
    return [row.part for row in reversed(top_parts)]


def scan_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    sensitivity: Sensitivity = Sensitivity(),
) -> DataFrame:
    """Return each row's `doc_id` and the `spans` of the secrets found in its full text.

    Spans of the same kind never overlap, but spans of different kinds may. A key wrapped across
    lines is a single span. Null or empty text has no spans. Duplicate rows and rows with a null id
    are scanned normally, other columns are ignored, and empty input returns no rows. No shuffle is
    required.
    """
    find_secrets_udf = batched_udf(
        lambda: make_secret_finder(identifiers, sensitivity), _SPANS_SCHEMA
    )
    return docs.select("doc_id", find_secrets_udf(whole_text()).alias("spans"))


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    segments, position = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= position:
            segments += [text[position:start], PLACEHOLDER]
        position = max(position, end)
    return "".join([*segments, text[position:]])


def redact_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    sensitivity: Sensitivity = Sensitivity(),
) -> DataFrame:
    """Replace each secret value in the `text` column with `PLACEHOLDER`.

    Overlapping secrets are merged into one placeholder. Null text and text without secrets are
    unchanged, except that invalid UTF-8 bytes become U+FFFD. `n_chars` is recomputed if present;
    no other column changes. All rows are kept, even duplicates, and empty input returns no rows.
    """

    def make_redactor() -> Callable[[str | None], str | None]:
        find_secrets = make_secret_finder(identifiers, sensitivity)
        return lambda text: text and _redact_spans(text, find_secrets(text))

    redacted = docs.withColumn(
        "text", batched_udf(make_redactor, "string")(sanitize_utf8())
    )
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast("long"))
    return redacted


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")

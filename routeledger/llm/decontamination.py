"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each benchmark item is split into sliding word windows, and each window is a set of shingles. A
passage that contains `needed` of a window's n shingles must contain at least one of any
n - needed + 1 of them. Shingles are therefore sorted by corpus frequency, and only that many of the
rarest (the prefix) are joined to the documents (Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008). Each match determines the window's start position. Length and position
filters drop matches where the window does not fit, and the rest are verified against the words.

Only built-in Spark operations are used. The corpus is tokenized once, and a size-bounded Bloom
filter restricts the scan output to the positions of benchmark shingles. Context words are fetched
afterwards for the few that are prefix tokens. Shuffle volume therefore scales with the number of
matches, regardless of benchmark size.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeledger.functions import computed_once
from routeledger.llm.bloom import BloomFilter
from routeledger.llm.documents import document_key, whole_text, exclude_documents
from routeledger.session import materialize

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BYTES_PER_WORD = 24


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria and size limits for benchmark data broadcast to executors.

    A window matches when at least a `containment` fraction of its shingles appear at their expected
    offsets, so 1 requires an exact match. Tables estimated to exceed `broadcast_bytes` use a
    shuffle join instead, and each Bloom filter is capped at `filter_bytes`. Neither limit affects
    the result.
    """

    window_words: int = 10
    shingle_words: int = 5
    containment: float = 1.0
    broadcast_bytes: int = 64 * 2**20
    filter_bytes: int = 32 * 2**20

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "a shingle must fit in a window, and containment must lie in (0, 1]"
            )

    @property
    def shingles_per_window(self) -> int:
        return self.window_words - self.shingle_words + 1

    def shared(self, df: DataFrame, size_bytes: float) -> DataFrame:
        return F.broadcast(df) if size_bytes <= self.broadcast_bytes else df


EXACT_MATCH = MatchConfig()


def _words() -> Column:
    """Tokenize into runs of digits, letters and non-ASCII characters, lowercasing only A-Z."""
    text = whole_text()
    lowercased = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0).alias("words")


def _windows(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each distinct `window` per item, with its shingle `width`."""
    tokenized = items.select(F.col("item_id").cast("string"), _words()).filter(
        "size(words) > 0"
    )
    last_start = F.greatest(F.size("words") - config.window_words + 1, F.lit(1))
    starts = tokenized.withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
    window = F.slice("words", F.col("start"), config.window_words).alias("window")
    windows = starts.select("item_id", window).distinct()
    return windows.withColumn(
        "width", F.least(F.size("window"), F.lit(config.shingle_words))
    )


def _window_shingles(windows: DataFrame, config: MatchConfig) -> DataFrame:
    offsets = F.explode(F.sequence(F.lit(0), F.size("window") - F.col("width")))
    words = (
        F.when(F.col("width") > i, F.get("window", F.col("offset") + i))
        for i in range(config.shingle_words)
    )
    with_offsets = (
        windows.select("window", "width").distinct().withColumn("offset", offsets)
    )
    return with_offsets.withColumn("shingle", F.xxhash64(*words))


def _matches(
    docs: DataFrame, widths: Sequence[int], shingle_filter: BloomFilter
) -> DataFrame:
    """Return each 1-based `position` whose `shingle` passes the benchmark's Bloom filter.

    Each row of `docs` also emits a sentinel row at position 0.
    """
    position = F.col("position")
    with_positions = docs.select(document_key(), _words()).withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.size("words")))
    )
    hashes = (
        F.xxhash64(*(F.get("words", position - 1 + i) for i in range(n)))
        for n in widths
    )
    hashed = with_positions.select(
        "*", F.posexplode(F.array(*hashes)).alias("nth", "shingle")
    )
    is_candidate = F.when(position > 0, shingle_filter.may_hold(F.col("shingle")))
    filtered = hashed.filter(is_candidate.otherwise(F.col("nth") == 0))
    return filtered.select(
        "document", F.size("words").alias("n_words"), "position", "shingle"
    )


def _prefix_filter_tokens(
    window_shingles: DataFrame, counts: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each window's rarest shingles as `token`, enough that every match contains one."""
    sort_key = F.struct(F.zeroifnull("count").alias("count"), "shingle", "offset")
    ordered = (
        window_shingles.join(counts, "shingle", "left")
        .groupBy("window", "width")
        .agg(F.sort_array(F.collect_list(sort_key)).alias("by_rarity"))
        .withColumn(
            "needed", F.ceil(F.round(F.size("by_rarity") * config.containment, 9))
        )
    )
    prefix = F.slice(
        "by_rarity", 1, (F.size("by_rarity") - F.col("needed") + 1).cast("int")
    )
    tokens = ordered.select("window", "width", "needed", F.inline(prefix)).filter(
        "count > 0"
    )
    return tokens.drop("count").withColumnRenamed("shingle", "token")


def _start() -> Column:
    """Return the window's start position, given that its shingle at `offset` is at `position`."""
    return F.col("position") - F.col("offset")


def _is_within_bounds() -> Column:
    """Check that a shingle matches a prefix token whose window fits within the document there."""
    fits = (_start() >= 1) & (_start() + F.size("window") - 1 <= F.col("n_words"))
    return (F.col("shingle") == F.col("token")) & fits


def _is_contained() -> Column:
    width = F.col("width")

    def matches_at(offset: Column) -> Column:
        doc_words = F.slice(
            "context", _start() - F.col("context_start") + offset + 1, width
        )
        return doc_words == F.slice("window", offset + 1, width)

    n_matched = F.size(
        F.filter(F.sequence(F.lit(0), F.size("window") - width), matches_at)
    )
    return _is_within_bounds() & F.when(_start() >= 1, n_matched >= F.col("needed"))


def _with_context(
    candidates: DataFrame, docs: DataFrame, config: MatchConfig
) -> DataFrame:
    """Attach to each candidate all words that a window containing it could cover.

    A second Bloom filter prunes documents with no candidates before the join.
    """
    candidate_set = F.collect_set(F.struct("position", "shingle")).alias("candidates")
    by_document = materialize(
        candidates.groupBy("document").agg(candidate_set), "leak-candidates"
    )
    keys = by_document.select(F.xxhash64("document").alias("key"))
    doc_filter = BloomFilter(keys, by_document.count(), config.filter_bytes)
    keyed = docs.select(document_key(), "text")
    keyed = keyed.withColumn("key", computed_once(F.xxhash64("document")))
    texts = keyed.filter(doc_filter.may_hold(F.col("key"))).join(
        by_document, "document"
    )

    exploded = texts.select("document", "candidates", _words()).select(
        "*", F.inline("candidates")
    )
    context_start = F.greatest(
        F.col("position") - config.shingles_per_window + 1, F.lit(1)
    )
    context_words = config.window_words + config.shingles_per_window - 1
    return exploded.select(
        "document",
        "position",
        "shingle",
        F.size("words").alias("n_words"),
        context_start.alias("context_start"),
        F.slice("words", context_start, context_words).alias("context"),
    )


def _find_matches(
    docs: DataFrame, items: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return `n_words` for each row of `docs`, and the `span` of each matched item window."""
    windows = materialize(_windows(items, config), "benchmark-windows")
    row_bytes = F.octet_length(F.concat_ws("", "item_id", "window"))
    row_bytes += _BYTES_PER_WORD * (F.size("window") + 2)
    n_windows, window_bytes, widths = windows.agg(
        F.count("*"),
        F.zeroifnull(F.sum(row_bytes)),
        F.sort_array(F.collect_set("width")),
    ).first()

    window_shingles = _window_shingles(windows, config)
    shingles = materialize(
        window_shingles.select("shingle").distinct(), "benchmark-shingles"
    )
    shingle_filter = BloomFilter(shingles, shingles.count(), config.filter_bytes)
    scanned = materialize(
        _matches(docs, widths or [1], shingle_filter), "shingle-matches"
    )
    matches = scanned.filter("position > 0")
    prefixes = _prefix_filter_tokens(
        window_shingles, matches.groupBy("shingle").count(), config
    )
    prefixes = materialize(prefixes, "benchmark-prefixes")

    index = config.shared(
        prefixes, window_bytes * max(prefixes.count() / max(n_windows, 1), 1)
    )
    candidates = _with_context(
        matches.join(index, _is_within_bounds(), "semi"), docs, config
    )
    span = F.struct(
        _start().alias("first"), (_start() + F.size("window") - 1).alias("last")
    )
    verified = candidates.join(index, _is_contained()).withColumn("span", span)
    with_item_ids = verified.join(config.shared(windows, window_bytes), "window")
    occurrences = with_item_ids.select("document", "span", "item_id")
    return scanned.filter("position = 0").select("document", "n_words"), occurrences


def find_contamination(
    docs: DataFrame, items: DataFrame, config: MatchConfig = EXACT_MATCH
) -> DataFrame:
    """Report the overlap between each row's full text and benchmark `items` (`item_id`, `text`).

    Returns `doc_id`, `n_words`, `hit_words` (1-based positions of the words in any match) and
    `item_ids` (sorted as strings). An item shorter than a window is treated as a single window.
    Null and empty texts have no words and never match. Duplicate items count once, and items with
    a null id contribute to `hit_words` but not `item_ids`. Duplicate documents are preserved, ids
    may be null, and other columns are ignored. Empty `items` yields no hits; empty `docs`, no rows.
    """
    word_counts, occurrences = _find_matches(docs, items, config)
    positions = F.transform(
        F.collect_set("span"), lambda s: F.sequence(s["first"], s["last"])
    )
    hits = occurrences.groupBy("document").agg(
        F.sort_array(F.array_distinct(F.flatten(positions))).alias("hit_words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    # Duplicate rows are never collected into an array, so any number of them is safe.
    return word_counts.join(materialize(hits, "leaks"), "document", "left").select(
        "document.doc_id",
        F.col("n_words").cast("long"),
        *(
            F.coalesce(name, F.array()).alias(name)
            for name in ("hit_words", "item_ids")
        ),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: MatchConfig = EXACT_MATCH
) -> DataFrame:
    """Drop rows in which `find_contamination` finds a match, returning the rest unchanged.

    Null and empty texts are kept. Duplicate rows are kept or dropped together, and rows that share
    an id (including null) are each evaluated on their own text. Empty input yields no rows.
    """
    _, occurrences = _find_matches(docs, items, config)
    return exclude_documents(
        docs, materialize(occurrences.select("document").distinct(), "contaminated")
    )

"""Allow or block web pages by URL without joining them to the rules table.

Each URL expands to a few lookup keys: every domain suffix of its host paired with every path prefix
that a rule could specify, plus the words in its host. The keys of all pages form the universe of a
Bloom filter cascade, which tests exactly which keys have a rule. A second cascade, over the rule
keys, tests which of those block. Both are broadcast, so pages are classified without a shuffle.
"""

import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger.functions import computed_once
from routeledger.llm.batches import batched_udf, shared
from routeledger.llm.cascade import build_cascade
from routeledger.llm.documents import whole_text
from routeledger.session import materialize

ALLOW, BLOCK = "allow", "block"

# Host keywords that indicate gambling, pornography or pharmacy spam.
BLOCKED_HOST_WORDS = (
    "betting",
    "casino",
    "casinos",
    "pills",
    "porn",
    "porno",
    "viagra",
    "xxx",
)

# Limits the two cascades of each pass to about 100 MB.
RULES_PER_PASS = 10_000_000

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Never occurs in a host or path. Separates the two in a key, and wraps the word in a keyword key.
_KEY_MARKER = "#"
_MATCH_TYPE = "struct<length int, host_length int, rule string, blocks boolean>"


def create_rules_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a small list of (host, path, verdict) tuples."""
    return spark.createDataFrame(
        list(rules), "host string, path string, verdict string"
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_rule_keys(rules: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    """Return each distinct `key` of the rules and blocked words, with a `blocks` flag."""
    verdict_error = F.raise_error(
        F.lit(f"the verdict of a rule must be {ALLOW} or {BLOCK}")
    )
    verdict = F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict")).otherwise(
        verdict_error
    )
    key = F.concat_ws(_KEY_MARKER, _ascii_lower(whole_text("host")), whole_text("path"))
    valid_rules = rules.filter(F.col("host") != "").select(
        key.alias("key"), verdict.alias("verdict")
    )
    word_keys = F.lit(
        [f"{_KEY_MARKER}{word}{_KEY_MARKER}" for word in blocked_words]
    ).cast("array<string>")
    words = rules.sparkSession.range(1).select(F.explode(word_keys).alias("key"))
    keys = valid_rules.union(words.select(_ascii_lower(F.col("key")), F.lit(BLOCK)))
    return keys.groupBy("key").agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))


def _build_url_keys(rule_keys: DataFrame) -> Column:
    """Build lookup keys from `host` and `path` for the label counts and path lengths in the rules.

    A rule set can have only a few hundred of either, so long URLs do not produce more keys.
    """
    host, path = (
        F.split_part("key", F.lit(_KEY_MARKER), F.lit(part)) for part in (1, 2)
    )
    sizes = rule_keys.filter(host != "").agg(
        F.collect_set(F.size(F.split(host, r"\."))), F.collect_set(F.length(path))
    )
    label_counts, path_lengths = (
        F.lit(sorted(values)).cast("array<int>") for values in sizes.first()
    )
    path_prefixes = F.array_distinct(
        F.transform(path_lengths, lambda n: F.left("path", n))
    )

    def get_domain_suffix(n_labels: Column) -> Column:
        return F.call_function("substring_index", F.col("host"), F.lit("."), -n_labels)

    def build_domain_keys(domain: Column) -> Column:
        return F.transform(
            path_prefixes, lambda prefix: F.concat_ws(_KEY_MARKER, domain, prefix)
        )

    domains = F.array_distinct(F.transform(label_counts, get_domain_suffix))
    words = F.regexp_extract_all("host", F.lit("[a-z]+"), 0)
    return F.concat(
        F.flatten(F.transform(domains, build_domain_keys)),
        F.transform(
            words, lambda word: F.concat(F.lit(_KEY_MARKER), word, F.lit(_KEY_MARKER))
        ),
    )


def _with_longest_match(urls: DataFrame, rule_keys: DataFrame) -> DataFrame:
    """Update `best` to each URL's longest match so far. Keyword matches have length zero."""
    keyed_urls = urls.withColumn("keys", computed_once(_build_url_keys(rule_keys)))
    universe = keyed_urls.select(F.explode("keys").alias("key"))
    cascades = build_cascade(rule_keys, universe), build_cascade(
        rule_keys.filter("blocks"), rule_keys
    )
    get_cascades = shared(urls.sparkSession, cascades)

    def make_matcher():
        rule_cascade, block_cascade = get_cascades()

        def build_match(key: str) -> tuple[int, int, str, bool]:
            host, _, path = key.partition(_KEY_MARKER)
            rule = host and host + path
            return len(rule), len(host), rule, key in block_cascade

        return lambda keys: max(
            (build_match(key) for key in keys if key in rule_cascade), default=None
        )

    best_match = F.greatest("best", batched_udf(make_matcher, _MATCH_TYPE)("keys"))
    return keyed_urls.withColumn("best", best_match).drop("keys")


def _apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_words: Sequence[str],
    rules_per_pass: int,
) -> DataFrame:
    """Return each input row as a `page` struct with its `host`, `path`, `rule` and `verdict`."""
    host, path = (
        F.regexp_extract(whole_text("url"), _URL_PATTERN, group) for group in (1, 2)
    )
    urls = pages.select(
        F.struct("*").alias("page"),
        _ascii_lower(host).alias("host"),
        path.alias("path"),
        F.lit(None).cast(_MATCH_TYPE).alias("best"),
    )
    rule_keys = materialize(_build_rule_keys(rules, blocked_words), "url-rules")
    n_passes = -(-rule_keys.count() // rules_per_pass)
    for pass_index in range(n_passes):
        urls = materialize(urls, "judged-urls") if pass_index else urls
        urls = _with_longest_match(
            urls, rule_keys.filter(F.pmod(F.xxhash64("key"), n_passes) == pass_index)
        )
    verdict = F.when(F.col("best.blocks"), BLOCK).otherwise(ALLOW)
    return urls.withColumns(
        {"rule": F.nullif("best.rule", F.lit("")), "verdict": verdict}
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_words: Sequence[str] = BLOCKED_HOST_WORDS,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Classify each page by `url`, returning `page_id`, `host`, `path`, `rule` and `verdict`.

    The host follows the first `://` and is ASCII-lowercased; the path ends at `?` or `#`. A rule
    (`host`, `path`, `verdict`) matches its host and all subdomains by path prefix. The longest rule
    takes precedence, with ties broken by the longer host. If no rule matches, a page is blocked
    only if a run of letters in its host equals one of `blocked_words`.

    A URL that is null or lacks `://` gets an empty host and path and is allowed. Duplicate pages
    are preserved, ids may be null, other columns are ignored, and empty input returns no rows. A
    rule without a host matches nothing, one without a path matches every path, and one with
    conflicting verdicts blocks. Rule sets larger than `rules_per_pass` are applied in multiple
    passes, which bounds the broadcast size without changing the result.
    """
    classified = _apply_url_rules(
        pages.select("page_id", "url"), rules, blocked_words, rules_per_pass
    )
    return classified.select("page.page_id", "host", "path", "rule", "verdict")


def drop_blocked(
    pages: DataFrame,
    rules: DataFrame,
    blocked_words: Sequence[str] = BLOCKED_HOST_WORDS,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Return the rows that `classify_urls` allows, unchanged and with duplicates preserved."""
    classified = _apply_url_rules(pages, rules, blocked_words, rules_per_pass)
    return classified.filter(F.col("verdict") == ALLOW).select("page.*")

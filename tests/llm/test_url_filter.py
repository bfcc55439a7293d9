"""Tests comparing the URL filter with a brute-force rule scan. All URLs are synthetic."""

import random
import re

import pytest

from routeledger.llm.cascade import build_cascade
from routeledger.llm.jobs import URL_RULES, url_verdicts
from routeledger.llm.url_filter import (
    BLOCKED_HOST_WORDS,
    drop_blocked,
    classify_urls,
    create_rules_table,
)
from tests.llm.support import sort_rows, read_stored_rows, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string")


def reference_verdicts(pages, rules):
    def classify_url(url):
        host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
        host, slash, tail = host_and_path.partition("/")
        host, path = re.sub("[A-Z]", lambda m: m[0].lower(), host), slash + tail
        matching_rules = [
            (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
            for domain, path_prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        has_blocked_word = any(
            word in BLOCKED_HOST_WORDS for word in re.findall("[a-z]+", host)
        )
        return (
            host,
            path,
            *max(
                matching_rules, default=(None, "block" if has_blocked_word else "allow")
            )[-2:],
        )

    return sort_rows((page_id, *classify_url(url)) for page_id, url in pages)


def test_cascade_is_exact_despite_first_filter_false_positives(spark):
    universe_df = spark.range(40_000).selectExpr("string(id % 20000) AS key")
    members_df = spark.range(0, 30_000, 7).selectExpr("string(id) AS key")
    default_cascade, single_hash_cascade = (
        build_cascade(members_df, universe_df, n_hashes) for n_hashes in (None, 1)
    )
    for cascade in (default_cascade, single_hash_cascade):
        assert [n for n in range(20_000) if str(n) in cascade] == list(
            range(0, 20_000, 7)
        )
    assert (
        len(single_hash_cascade.filters) > 3
        and default_cascade.n_bytes < 2 * members_df.count()
    )


@pytest.mark.parametrize("rules_per_pass", [1000, 100])
def test_overlapping_rules_match_reference(spark, rules_per_pass):
    rng = random.Random(2)

    def generate_host_and_path(max_labels):
        host = ".".join(
            rng.choices(["a", "b", "ab", "é", "casino"], k=rng.randint(2, max_labels))
        )
        return host, "/"[: rng.randrange(9)] and "/" + "".join(
            rng.choices("x/", k=max_labels - 2)
        )

    rules = [
        (*generate_host_and_path(rng.randint(2, 4)), verdict)
        for verdict in ["allow", "block"] * 85
    ]
    pages = [(i, "http://" + "".join(generate_host_and_path(6))) for i in range(3000)]
    verdicts_df = classify_urls(
        make_pages_df(spark, pages),
        create_rules_table(spark, rules),
        rules_per_pass=rules_per_pass,
    )
    assert collect_sorted_rows(verdicts_df) == reference_verdicts(pages, rules)


def test_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "x://net",
        "x://NET/",
        "x://a.net?b/",
        "x://.net/",
    ]
    urls += [
        "x://planet/",
        "x://badexample.net/en/",
        "x://É.Example.NET/en/#a",
        "x://a.net:80/",
    ]
    urls += [
        "x://example.net/EN/",
        "a?b=x://a.org/fr/\n?c://d",
        "x://cheap-pills4u.com/de/",
    ]
    urls += [
        "x://spills.com/",
        "x://casino.org/fr/",
        f"x://{'a.' * 50_000}net{'/b' * 50_000}",
    ]
    rows = [*enumerate(urls), (5, urls[5]), (None, urls[6])]
    pages_df = with_conflicting_columns(make_pages_df(spark, rows))
    rules_df = create_rules_table(spark, URL_RULES)
    assert collect_sorted_rows(classify_urls(pages_df, rules_df)) == reference_verdicts(
        rows, URL_RULES
    )

    allowed_df = drop_blocked(
        pages_df, rules_df.selectExpr("*", "1 AS key", "2 AS blocks")
    )
    expected = (
        row for row in rows if reference_verdicts([row], URL_RULES)[0][-1] == "allow"
    )
    assert allowed_df.columns == pages_df.columns and collect_sorted_rows(
        allowed_df, "page_id", "url"
    ) == sort_rows(expected)


def test_edge_case_rules(spark):
    pages_df = make_pages_df(spark, [(1, "x://a.b"), (2, "x://c/d"), (3, "x:///e")])
    rules = [
        ("B", None, "block"),
        ("c", "/", "allow"),
        ("c", "/", "block"),
        (None, "/", "block"),
    ]
    assert collect_sorted_rows(
        classify_urls(pages_df, create_rules_table(spark, rules)), "rule", "verdict"
    ) == [
        ("b", "block"),
        ("c/", "block"),
        (None, "allow"),
    ]
    with pytest.raises(Exception, match="must be allow or block"):
        classify_urls(pages_df, create_rules_table(spark, [("b", "/", "deny")]))


def test_empty_tables(spark):
    verdicts_df = classify_urls(
        make_pages_df(spark, [(1, "x://a/b")]), create_rules_table(spark, []), ()
    )
    assert collect_sorted_rows(verdicts_df) == [(1, "a", "/b", None, "allow")]
    assert (
        classify_urls(
            make_pages_df(spark, []), create_rules_table(spark, URL_RULES)
        ).count()
        == 0
    )


def test_classifies_sample_pages_without_join_or_shuffle(spark, sample_dir):
    verdicts_df = url_verdicts(spark, sample_dir)
    assert not re.search("Join|Exchange|html", get_physical_plan(verdicts_df))
    pages = read_stored_rows(sample_dir, "pages", "page_id", "url")
    assert collect_sorted_rows(verdicts_df) == reference_verdicts(pages, URL_RULES)

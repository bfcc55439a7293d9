"""Tests comparing the prefix-filtered decontamination join with a brute-force reference."""

import math
import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from routeledger.llm.bloom import BloomFilter
from routeledger.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from routeledger.llm.jobs import contamination_report
from routeledger.session import materialize
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows


def make_items_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def meets_containment_threshold(passage, window, containment):
    width = min(3, len(window))
    matches = [
        passage[i : i + width] == window[i : i + width]
        for i in range(len(window) - width + 1)
    ]
    return len(passage) == len(window) and sum(matches) >= math.ceil(
        containment * len(matches)
    )


def reference_contamination(docs, items, containment=1.0):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_window[words[start : start + 10]].add(item_id)
    window_lengths = set(map(len, item_ids_by_window))

    def match_document(doc_id, words):
        matched_positions, matched_item_ids = set(), set()
        for length in window_lengths:
            for start in range(len(words) - length + 1):
                passage = words[start : start + length]
                windows = (
                    item_ids_by_window.keys() & {passage}
                    if containment == 1
                    else item_ids_by_window
                )
                for window in (
                    w
                    for w in windows
                    if meets_containment_threshold(passage, w, containment)
                ):
                    matched_positions.update(range(start + 1, start + length + 1))
                    matched_item_ids |= item_ids_by_window[window]
        return (
            doc_id,
            len(words),
            sorted(matched_positions),
            sorted(map(str, matched_item_ids - {None})),
        )

    return sort_rows(match_document(doc_id, tokenize(text)) for doc_id, text in docs)


@pytest.mark.parametrize(
    "matching",
    [
        MatchConfig(),
        MatchConfig(broadcast_bytes=0),
        MatchConfig(shingle_words=3, containment=0.6),
    ],
)
def test_dense_overlaps_and_short_items(spark, set_conf, record_plans, matching):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = record_plans("routeledger.llm.decontamination")
    rng = random.Random(5)

    def generate_text(n_words):
        return " ".join(
            rng.choices(["a", "A,", "b", "é", "É"], [8, 8, 8, 1, 1], k=n_words)
        )

    docs = [(i, generate_text(rng.randrange(60))) for i in range(40)]
    items = [
        (i, generate_text(length))
        for i, length in enumerate([7, 9, 10, 11, 25, 25], start=8)
    ]
    items += [(1, "É"), (2, "é b"), (3, "b é a")]
    result = find_contamination(
        documents(spark, docs), make_items_df(spark, items), matching
    )
    assert collect_sorted_rows(result) == reference_contamination(
        docs, items, matching.containment
    )
    assert ("Broadcast" in "".join([*plans, get_physical_plan(result)])) == (
        matching.broadcast_bytes > 0
    )


@pytest.mark.parametrize("max_bytes, most_wrong", [(2**20, 300), (30_000, 5000)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, max_bytes, most_wrong
):
    keys = spark.range(120_000).select("id", F.xxhash64("id").alias("key"))
    bloom = BloomFilter(keys.filter("id < 20000").select("key"), 20_000, max_bytes)
    candidates = keys.filter(bloom.may_hold(F.col("key")))
    true_positives, total_positives = candidates.agg(
        F.count_if(F.col("id") < 20_000), F.count("*")
    ).first()
    assert true_positives == 20_000 and total_positives - true_positives < most_wrong


@pytest.mark.parametrize("filter_bytes, most_rows", [(2**20, 800), (0, 100_000)])
def test_filters_shingles_before_shuffle_when_broadcast_is_disabled(
    spark, set_conf, monkeypatch, filter_bytes, most_rows
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    steps = {}

    def materialize_spy(df, label):
        steps[label] = get_physical_plan(df), materialize(df, label)
        return steps[label][1]

    monkeypatch.setattr("routeledger.llm.decontamination.materialize", materialize_spy)
    items = [(i, prose(f"item {i}", 60)) for i in range(400)]
    docs = [
        (i, f"{prose(i, 200)} {items[i][1][:150] if i < 5 else ''}") for i in range(500)
    ]
    match_config = MatchConfig(broadcast_bytes=0, filter_bytes=filter_bytes)
    result = find_contamination(
        documents(spark, docs), make_items_df(spark, items), match_config
    )

    assert collect_sorted_rows(result) == reference_contamination(docs, items)
    scan_plan, matches = steps["shingle-matches"]
    assert not re.search("Exchange|context", scan_plan) and matches.count() < most_rows
    assert (
        steps["leak-candidates"][1].count(),
        "Broadcast" in get_physical_plan(result),
    ) == (5, False)


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    long_text_suffix = " ".join(prose(4, 70_000).split()[-12:])
    items = [
        (1, prose(1)[40:200]),
        (1, prose(1)[40:200]),
        (2, None),
        (3, "?"),
        (4, long_text_suffix),
    ]
    items += [(None, prose(3)), (5, "😀 ΟΔΟΣ"), (6, "😀 οδος")]
    docs = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    benchmark = with_conflicting_columns(make_items_df(spark, items))
    result = find_contamination(docs, benchmark)
    assert collect_sorted_rows(result) == reference_contamination(
        make_edge_case_documents(), items
    )

    clean_docs = drop_contaminated(docs, benchmark)
    expected = [
        row
        for row in make_edge_case_documents()
        if not reference_contamination([row], items)[0][2]
    ]
    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(clean_docs, "doc_id", "text") == sort_rows(expected)


def test_duplicate_rows_remain_distributed_across_partitions(spark):
    docs = spark.range(0, 30_000, 1, 3).selectExpr(
        "7L AS doc_id", "'one leaked answer' AS text"
    )
    result = find_contamination(docs, make_items_df(spark, [(1, "leaked answer")]))
    by_partition = result.selectExpr("*", "spark_partition_id() AS task").groupBy(
        *result.columns, "task"
    )
    counts = by_partition.count().collect()
    assert all(row[:4] == (7, 3, [2, 3], ["1"]) for row in counts)
    assert len(counts) > 1 and sum(row["count"] for row in counts) == 30_000


def test_empty_tables(spark):
    rows, empty_rows = [(1, "a b")], []
    assert collect_sorted_rows(
        find_contamination(documents(spark, rows), make_items_df(spark, empty_rows))
    ) == [(1, 2, [], [])]
    assert (
        find_contamination(
            documents(spark, empty_rows), make_items_df(spark, rows)
        ).count()
        == 0
    )


def test_sample_report_matches_brute_force_without_python_udfs(
    spark, sample_dir, record_plans
):
    plans = record_plans("routeledger.llm.decontamination")
    docs = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    items = read_stored_rows(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            bool(positions),
        )
        for doc_id, n_words, positions, ids in reference_contamination(docs, items)
    ]
    report = contamination_report(spark, sample_dir)
    assert collect_sorted_rows(report) == expected and any(row[-1] for row in expected)
    assert "Python" not in "".join([*plans, get_physical_plan(report)])

"""Check operators for arbitrarily large groups against pure Python reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from routeledger.analytics import reason_spelling_groups
from routeledger.operators.components import connected_components
from routeledger.operators.ordering import exact_medians, order_report, running_sums
from tests.support import collect_sorted_rows, trip, write_tables


@pytest.fixture
def skewed(spark, set_conf):
    """Return (key, id, amount) rows and their DataFrame; one hot key spans range partitions."""
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    keys = ["hot"] * 600 + [None] * 101 + [f"key {n % 40}" for n in range(150)]
    rows = [
        (key, n, Decimal(rng.randrange(-90, 90)) / 10**7) for n, key in enumerate(keys)
    ]
    return rows, spark.createDataFrame(
        rows, "key string, id long, amount decimal(30,7)"
    )


def group_by_key(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups


def test_running_sums_accumulate_across_range_partitions(skewed):
    rows, df = skewed
    expected = []
    for group in group_by_key(rows).values():
        group.sort(key=lambda row: (-row[2], row[1]))
        sums = list(accumulate(row[2] for row in group))
        expected += [
            (row[1], index + 1, sums[index], sums[-1])
            for index, row in enumerate(group)
        ]

    measures = {"place": F.lit(1), "sum": F.col("amount")}
    result_df = running_sums(df, ["key"], [F.desc("amount"), "id"], measures)
    assert collect_sorted_rows(result_df, "id", "place", "sum", "sum_total") == sorted(
        expected
    )


def test_medians_are_exact(skewed):
    rows, df = skewed
    expected = {
        (key, statistics.median(row[2] for row in group), len(group))
        for key, group in group_by_key(rows).items()
    }
    assert set(collect_sorted_rows(exact_medians(df, ["key"], "amount"))) == expected


def test_subtotals_are_sorted_after_detail_rows(spark):
    rows = [("a", "10"), ("a", "2"), ("a", None), ("b", "1")]
    report_df = spark.createDataFrame(rows[::-1], "site string, route string")
    assert (
        list(map(tuple, order_report(report_df, ["site", "route"]).collect())) == rows
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


def assert_components(spark, edges):
    components = reference_components({node for edge in edges for node in edge}, edges)
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        collect_sorted_rows(
            connected_components(spark.createDataFrame(edges, "a int, b int"))
        )
        == expected
    )


def test_connected_components_on_random_graphs(spark):
    rng = random.Random(2)
    node_ranges = (
        range(100 * edge_count, 100 * edge_count + 40) for edge_count in range(60)
    )
    edges = [
        tuple(rng.choices(nodes, k=2))
        for edge_count, nodes in enumerate(node_ranges)
        for _ in range(edge_count)
    ]
    assert_components(spark, edges)


def test_connected_components_on_long_chain(spark):
    nodes = random.Random(5).sample(range(200), 200)
    assert_components(spark, list(zip(nodes, nodes[1:])))


def one_edit_apart(left, right):
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_spelling_groups_detect_typo_in_middle_of_long_cause(spark, tmp_path):
    # Synthetic causes of about 100,000 characters.
    padding = "аб" * 25_000
    trips = [trip(reason=padding + middle + padding) for middle in ("", "в", "гд")]
    groups_df = reason_spelling_groups(spark, write_tables(tmp_path, trips=trips))
    assert collect_sorted_rows(
        groups_df, F.length("cause") - 100_000, "group_causes"
    ) == [(0, 2), (1, 2), (2, 1)]


def test_spelling_groups_match_all_pairs_comparison(spark, tmp_path):
    # Synthetic misspellings: random words over a small alphabet yield many single-edit chains.
    rng = random.Random(11)
    words = ["".join(rng.choices("аб😀", k=rng.randint(3, 7))) for _ in range(220)]
    causes = (
        words + words[:40] + ["я" * 1500 + suffix for suffix in ("а", "б", "", "вв")]
    )
    ignored_reasons = [None, "", " , заметка", "Опоздание р/с"]
    raw_reasons = [f" {cause.upper()}, заметка" for cause in causes]
    trips = [trip(reason=text) for text in raw_reasons + ignored_reasons]

    counts = Counter(causes)
    eligible_causes = [cause for cause in counts if len(cause) >= 5]
    edges = [pair for pair in combinations(eligible_causes, 2) if one_edit_apart(*pair)]
    expected = []
    for cause, group in reference_components(counts, edges).items():
        canonical = min(group, key=lambda spelling: (-counts[spelling], spelling))
        expected.append(
            (cause, counts[cause], canonical, len(group), sum(map(counts.get, group)))
        )

    groups_df = reason_spelling_groups(spark, write_tables(tmp_path, trips=trips))
    assert collect_sorted_rows(groups_df) == sorted(expected)

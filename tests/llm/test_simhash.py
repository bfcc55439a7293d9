"""Tests for SimHash near-duplicate classes against a brute-force reference implementation."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from routeledger.llm.documents import (
    BLOOM_FILTER_BYTES,
    document_key,
    prune_to_documents,
)
from routeledger.llm.forests import component_roots
from routeledger.llm.jobs import simhash_components
from routeledger.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_classes,
    neighbourhoods,
)
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    bits = "".join("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return int(bits or "0", 2)


def reference_edges(fingerprints, max_distance):
    pairs = combinations(sorted(set(fingerprints)), 2)
    return {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance}


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_classes(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = [value for _, value in doc_fingerprints]
    components = reference_components(fingerprints, reference_edges(fingerprints, 3))

    def get_class_id(value):
        return min(
            (
                i
                for i, v in doc_fingerprints
                if v in components[value] and i is not None
            ),
            default=None,
        )

    return sort_rows(
        (doc_id, f"{value:016x}", get_class_id(value))
        for doc_id, value in doc_fingerprints
    )


def generate_random_walks(steps):
    """Generate long chains of similar fingerprints, plus a skewed group sharing a full segment."""
    rng, fingerprints = random.Random(7), []
    for _ in range(4):
        value = rng.getrandbits(64)
        for _ in range(steps):
            for bit in rng.sample(range(64), rng.choice([1, 2, 3, 3, 3, 4])):
                value ^= 1 << bit
            fingerprints.append(value - 2**63)
    return sorted({*fingerprints, *(rng.getrandbits(14) for _ in range(150))})


@pytest.mark.parametrize("max_distance", [0, 3, 4])
def test_neighbour_pairs_match_reference_with_skewed_buckets(spark, max_distance):
    fingerprints = generate_random_walks(40)
    nodes = spark.createDataFrame([(value,) for value in fingerprints], "node long")
    adjacency_rows = neighbourhoods(nodes, max_distance, tile_size=8).collect()
    pairs = {
        tuple(sorted((row.node, neighbour)))
        for row in adjacency_rows
        for neighbour in row.near
    }
    assert pairs == reference_edges(fingerprints, max_distance)
    assert all(len(row.near) <= 24 for row in adjacency_rows)


def test_finds_connected_components_with_edges_split_across_tasks(spark, set_conf):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    fingerprints = generate_random_walks(25)
    edges = reference_edges(fingerprints, 3)
    edges_df = spark.createDataFrame(
        [(a, [b]) for a, b in edges], "node long, near array<long>"
    )
    roots = {
        node: min(component)
        for node, component in reference_components(fingerprints, edges).items()
    }
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        collect_sorted_rows(component_roots(edges_df, links_at_once=16), "node", "root")
        == expected
    )


def test_edge_case_classes_match_reference(spark):
    rows = make_edge_case_documents() + [
        (7, prose(1).upper()),
        (8, "two words"),
        (9, "Two\x0bwords"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert collect_sorted_rows(near_duplicate_classes(docs)) == reference_classes(rows)


def test_deduplication_keeps_one_row_per_class(spark):
    long_text = prose(5, 3000)
    rows = [
        (9, long_text),
        (8, long_text + " more"),
        (None, long_text),
        (1, "a"),
        (1, "a"),
        (1, "b"),
    ]
    rows += [(None, "c"), (None, "c"), (4, None), (5, "")]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "document") == [
        (1, "a", "own"),
        (1, "b", "own"),
        (4, None, "own"),
        (8, long_text + " more", "own"),
        (None, "c", "own"),
    ]


@pytest.mark.parametrize("filter_bytes", [BLOOM_FILTER_BYTES, 0])
def test_pruning_keeps_each_selected_document_once_for_any_bloom_filter_size(
    spark, filter_bytes
):
    docs = spark.range(66_000).selectExpr(
        "id % 60000 AS doc_id", "string(id % 60000) AS text"
    )
    selected_keys = docs.filter("doc_id % 3 != 0").select(document_key()).distinct()
    pruned_df = prune_to_documents(
        docs, docs.select(document_key()), selected_keys, filter_bytes
    )
    assert collect_sorted_rows(pruned_df) == [
        (i, str(i)) for i in range(60_000) if i % 3
    ]


def test_unique_documents_are_not_shuffled(spark):
    deduped_df = drop_near_duplicates(documents(spark, [(1, "a"), (2, "a"), (3, "b")]))
    first_branch = re.search(r"Union.*?Scan", get_physical_plan(deduped_df), re.DOTALL)[
        0
    ]
    assert "Exchange" not in first_branch and collect_sorted_rows(deduped_df) == [
        (1, "a"),
        (3, "b"),
    ]


def get_broadcast_join_keys(plans):
    """Return the first left-side join key of each broadcast hash join."""
    return re.findall(
        r"\) BroadcastHashJoin.*\nLeft keys \[\d+\]: \[(\w+)", "\n".join(plans)
    )


@pytest.fixture
def stored_documents(spark, tmp_path):
    """Return Parquet-backed documents small enough to qualify for automatic broadcast joins."""
    documents(spark, [(1, "a"), (2, "a"), (3, "b")]).write.parquet(
        str(tmp_path / "documents")
    )
    return spark.read.parquet(str(tmp_path / "documents"))


def test_deduplication_broadcasts_only_skewed_buckets(stored_documents, record_plans):
    search_plans = record_plans("routeledger.llm.forests")
    pruning_plans = record_plans("routeledger.llm.documents")
    deduped_df = drop_near_duplicates(stored_documents)
    assert collect_sorted_rows(deduped_df) == [(1, "a"), (3, "b")]
    assert get_broadcast_join_keys(
        [*search_plans, *pruning_plans, get_physical_plan(deduped_df)]
    ) == ["slot"]


def test_class_assignment_broadcasts_only_skewed_buckets(
    stored_documents, record_plans
):
    search_plans = record_plans("routeledger.llm.forests")
    classes = near_duplicate_classes(stored_documents)
    assert collect_sorted_rows(classes) == reference_classes(
        [(1, "a"), (2, "a"), (3, "b")]
    )
    assert get_broadcast_join_keys([*search_plans, get_physical_plan(classes)]) == [
        "slot"
    ]


def test_empty_table_has_no_classes(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_sample_corpus_classes_match_reference(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_sorted_rows(
        simhash_components(spark, sample_dir)
    ) == reference_classes(rows)

"""Tests for the Merkle manifest against an in-memory reference implementation."""

from hashlib import sha256
from itertools import batched

import pytest

from routeledger.llm.jobs import document_proofs
from routeledger.llm.merkle import Manifest, TreeLayout, root_from_proof, proof_digest
from tests.llm.support import (
    sort_rows,
    make_edge_case_documents,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

FIELDS = TreeLayout().fields


def table(spark, rows):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    return spark.createDataFrame(rows, schema)


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def reference_tree(nodes, fanout):
    """Return the Merkle root and the inclusion proof for each leaf."""
    proofs, subtree_size = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = list(batched(nodes, fanout))
        for leaf_index, proof in enumerate(proofs):
            parent, slot = divmod(leaf_index // subtree_size, fanout)
            proof.append(
                ("".join(groups[parent][:slot]), "".join(groups[parent][slot + 1 :]))
            )
        nodes, subtree_size = [
            digest(*group) for group in groups
        ], subtree_size * fanout
    return nodes[0], proofs


def reference_proofs(rows, fanout=2):
    """Return the document ID, leaf hash, subroot, root and proof for each row."""
    langs = sorted(
        {row[2] for row in rows}, key=lambda v: (v is not None, (v or "").encode())
    )
    groups = [
        sorted(
            (row[0] is not None, row[0], compute_leaf_hash(row))
            for row in rows
            if row[2] == lang
        )
        for lang in langs
    ]
    trees = [reference_tree([leaf for *_, leaf in group], fanout) for group in groups]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in trees], fanout)
    return sort_rows(
        (doc_id, leaf, subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for (_, doc_id, leaf), leaf_proof in zip(group, leaf_proofs)
    )


@pytest.mark.parametrize("fanout, block_nodes", [(2, 4), (3, 10), (4, 1024)])
def test_small_trees_match_reference_across_layouts(spark, fanout, block_nodes):
    langs = [None, "", "é", "z", "😀", "\uffff", *"abcdefghijklm"]
    rows = [
        (-7 * i, "s", lang, i, "t") for n, lang in enumerate(langs, 1) for i in range(n)
    ]
    manifest = Manifest(
        table(spark, rows), TreeLayout(fanout=fanout, block_nodes=block_nodes)
    )
    expected = reference_proofs(rows, fanout)
    assert collect_sorted_rows(manifest.proofs()) == expected
    assert manifest.root() == expected[0][3]
    assert {row.subroot for row in manifest.subroots().collect()} == {
        row[2] for row in expected
    }


def test_edge_case_rows_have_valid_proofs(spark):
    rows = [
        (i, None, "en" if text else None, None, text)
        for i, text in make_edge_case_documents()
    ]
    docs = with_conflicting_columns(table(spark, rows)).selectExpr(
        "*", "1 AS tree", "2 AS key"
    )
    result = Manifest(docs).verify(docs).withColumn("digest", proof_digest())
    assert collect_sorted_rows(result) == [
        (*row, row[3], True, digest(*map("".join, row[4])))
        for row in reference_proofs(rows)
    ]


def test_single_leaf_is_root_and_empty_table_has_no_root(spark):
    row = (1, "s", "en", 0, "")
    assert collect_sorted_rows(Manifest(table(spark, [row])).proofs()) == [
        (1, *[compute_leaf_hash(row)] * 3, [])
    ]
    empty = Manifest(table(spark, []))
    assert empty.root() is None and empty.verify(table(spark, [row])).count() == 0


def test_verify_checks_each_row_of_modified_copy(spark):
    rows = [(i, "s", "en", 1, "text") for i in range(6)]
    copy = [
        rows[0],
        rows[0],
        (1, "s", "en", 1, "texts"),
        (2, "s", "de", 1, "text"),
        rows[4],
    ]
    copy += [(5, "se", "n", 1, "text"), (6, "s", "en", 1, "added")]
    result = Manifest(table(spark, rows)).verify(table(spark, copy))
    assert collect_sorted_rows(
        result.selectExpr("doc_id", "verified", "folded_root IS NULL")
    ) == [(i, i in (0, 4), i == 3) for i in range(6)]


def test_duplicate_rows_do_not_cause_partition_skew(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = spark.range(20_000).selectExpr("7L AS doc_id", "'en' AS lang")
    proofs = Manifest(docs, TreeLayout(fields=["doc_id"])).proofs()
    valid_df = proofs.filter(root_from_proof("leaf") == proofs.root).selectExpr(
        "spark_partition_id() task"
    )
    counts = [count for _, count in valid_df.groupBy("task").count().collect()]
    assert sum(counts) == 20_000 and max(counts) < 10_000


def test_sample_corpus_proofs_use_one_shuffle_and_one_sort(spark, sample_dir):
    proofs = document_proofs(spark, sample_dir)
    plan = get_physical_plan(proofs)
    assert (
        plan.count(") Exchange") == plan.count(") Sort") == 1 and "Python" not in plan
    )
    assert collect_sorted_rows(proofs) == reference_proofs(
        read_stored_rows(sample_dir, "documents", *FIELDS)
    )


def test_changes_since_counts_inserted_deleted_updated_and_duplicate_rows(spark):
    def build_manifest(rows):
        df = spark.createDataFrame(rows, "doc_id long, lang string, text string")
        return Manifest(df, TreeLayout(fields=("doc_id", "lang", "text")))

    unchanged = [(1, "de", "a"), (2, "en", "b"), (None, None, None)]
    before = build_manifest(
        [*unchanged, (3, "en", "old"), (4, "en", "gone"), (5, "en", "moved")]
    )
    after = build_manifest(
        [
            *unchanged,
            *unchanged[1:],
            (3, "en", "new"),
            (5, "fr", "moved"),
            (6, "fr", "come"),
        ]
    )
    assert collect_sorted_rows(after.changes_since(before)) == [
        (2, 1, 0),
        (3, 1, 1),
        (4, 0, 1),
        (5, 1, 1),
        (6, 1, 0),
        (None, 1, 0),
    ]
    assert after.changes_since(after).isEmpty()

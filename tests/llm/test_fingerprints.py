"""Tests for homomorphic paragraph fingerprints."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from routeledger.llm.fingerprints import (
    compare_versions,
    compare_with_next,
    delete_paragraphs,
    fingerprint_documents,
    fingerprint_groups,
    from_hex,
    insert_paragraphs,
    multiset_hash,
    replace_suffix,
    to_hex,
)
from routeledger.llm.succession import find_successors
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows


def reference_fingerprint(text):
    digests = [
        hashlib.sha512(line.encode()).digest()
        for line in (text or "").split("\n")
        if line
    ]
    return [
        sum(2 * digest[lane] - 255 for digest in digests) % 2**32 for lane in range(64)
    ]


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_edge_cases_match_reference_without_python_udf_or_shuffle(spark):
    result = fingerprint_documents(
        with_conflicting_columns(documents(spark, make_edge_case_documents()))
    )
    assert collect_sorted_rows(result) == sort_rows(
        (i, reference_fingerprint(text)) for i, text in make_edge_case_documents()
    )
    assert "EvalPython" not in get_physical_plan(
        result
    ) and "Exchange" not in get_physical_plan(result)
    assert fingerprint_documents(documents(spark, [])).count() == 0


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    texts = ["a\nb\nb", "b\n\na\nb\n", "a\nb", "a\n" * 65_536, ""]
    docs = documents(spark, enumerate(texts))
    fingerprints = [
        value for _, value in collect_sorted_rows(fingerprint_documents(docs))
    ]
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]
    assert fingerprints[3] != fingerprints[4]


def test_stored_fingerprint_updates_incrementally(spark):
    stored = from_hex(to_hex(multiset_hash(F.lit("a\nb\nc\nb"))))
    updated = insert_paragraphs(delete_paragraphs(stored, F.lit("b\na")), F.lit("d"))
    assert spark.range(1).select(updated).first()[0] == reference_fingerprint("d\nc\nb")


def test_similarity_approximates_paragraph_jaccard_index(spark):
    new_texts = [
        make_paragraphs(range(shift, shift + 100)) for shift in (0, 10, 50, 100)
    ] + [None]
    rows = [
        (i, make_paragraphs(range(100)), new_text)
        for i, new_text in enumerate(new_texts)
    ] + [(9, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, new string")
    compared = compare_versions(with_conflicting_columns(docs), {"new": "new"})
    similarities = [
        value for _, value in collect_sorted_rows(compared, "doc_id", "near_new")
    ]
    assert similarities[1:4] == pytest.approx([90 / 110, 50 / 150, 0], abs=0.15)
    assert (similarities[0], similarities[4], similarities[5]) == (1, 0, 1)


def test_group_fingerprint_is_sum_of_document_fingerprints(spark):
    fingerprints = fingerprint_documents(
        documents(spark, [(1, "a\nb"), (1, "c\na"), (2, None)])
    )
    assert collect_sorted_rows(fingerprint_groups(fingerprints, ["doc_id"])) == [
        (1, reference_fingerprint("a\na\nb\nc")),
        (2, [0] * 64),
    ]
    assert collect_sorted_rows(fingerprint_groups(fingerprints.filter("false"))) == [
        ([0] * 64,)
    ]


def test_replace_suffix_matches_full_recomputation(spark):
    rng = random.Random(4)
    parts = ("".join(rng.choices("ab😀\n", k=rng.randrange(7))) for _ in range(1500))
    edits = spark.createDataFrame(
        [*zip(parts, parts, parts), (None,) * 3], ["kept", "old", "new"]
    )
    before = multiset_hash(F.concat("kept", "old"))
    for row in edits.withColumn(
        "after", replace_suffix(before, "kept", "old", "new")
    ).collect():
        assert row.after == reference_fingerprint((row.kept or "") + (row.new or ""))


@pytest.mark.parametrize("n_keys", [500, 5000])
def test_find_successors_scales_range_partitions_with_key_count(
    spark, record_plans, n_keys
):
    plans = record_plans("routeledger.llm.succession")
    keys = spark.range(3 * n_keys).selectExpr(f"pow(id % {n_keys}, 3) AS key")
    sorted_keys = [float(number**3) for number in range(n_keys)]
    expected = list(zip(sorted_keys, [3] * n_keys, [*sorted_keys[1:], 0]))
    assert collect_sorted_rows(find_successors(keys, "key", 100)) == expected
    assert f"NULLS FIRST, {n_keys // 100 + 1})" in plans[-1]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, "all alone")],
        [row for row in make_edge_case_documents()[3:] * 2 if row != (None, None)],
    ],
    ids=["empty", "lone", "odd"],
)
def test_compare_with_next_returns_prefix_of_next_document(spark, rows):
    texts = {doc_id: text or "" for doc_id, text in rows}
    ids = sorted(texts, key=lambda doc_id: (doc_id is not None, doc_id))
    next_texts = {
        doc_id: texts[next_id] for doc_id, next_id in zip(ids, ids[1:] + ids[:1])
    }
    docs = with_conflicting_columns(documents(spark, rows))
    compared = compare_with_next(docs, lambda n_chars: n_chars / 2, keys_per_range=2)
    assert collect_sorted_rows(
        compared, "doc_id", "fingerprint", "next_opening", F.col("near_next") == 1
    ) == (
        sort_rows(
            (
                i,
                fingerprint := reference_fingerprint(text),
                next_texts[i][: len(texts[i]) // 2],
            )
            + (fingerprint == reference_fingerprint(next_texts[i]),)
            for i, text in rows
        )
    )


def test_compare_with_next_hashes_and_shuffles_texts_once(spark, sample_dir):
    compared = compare_with_next(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    compared.toArrow()
    assert (
        get_physical_plan(compared).partition("Initial Plan")[0].count("ReusedExchange")
        == 1
    )

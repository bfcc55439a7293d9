"""Tests for importance resampling and radix sort against pure-Python reference implementations."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from routeledger.llm.jobs import resampling_ranks
from routeledger.llm.radix import descending_key, radix_rank
from routeledger.llm.resampling import ResamplingConfig, importance_ranks, resample
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def hash_ngrams_to_buckets(text):
    words = tokenize(text)
    ngrams = (words[i : i + n] for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return [crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]


def reference_ranks(docs, target, percent=5):
    source_counts, target_counts = (
        Counter(b for _, text in rows for b in hash_ngrams_to_buckets(text))
        for rows in (docs, target)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    rows, eligible = [], []
    for doc_id, text in docs:
        id_hash = int(
            sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8],
            16,
        )
        weights = [log_ratios[b] for b in hash_ngrams_to_buckets(text)]
        score = sum(weights) + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        rows.append([doc_id, len(weights), sum(weights), score, None])
        eligible += rows[-1:] * (len(tokenize(text)) >= 20)
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[4] = rank
    return sort_rows(rows)


@pytest.mark.parametrize(
    "values, digit_bits",
    [
        ([-(2**63), -1, 0, 1, 2**63 - 1, None], 22),
        (range(-9, 9), 2),
        ([5], 8),
        ([None], 8),
    ],
    ids=["extremes", "small", "constant", "null"],
)
def test_radix_sort_is_stable(spark, values, digit_bits):
    rng = random.Random(3)
    rows = [(i, rng.choice(values), rng.choice(values), 0) for i in range(300)]
    df = spark.createDataFrame(rows, "position int, row long, keys long, rank int")
    ranked = radix_rank(df, [descending_key("row"), F.col("keys")], digit_bits)
    rows.sort(
        key=lambda row: (row[1] is None, -(row[1] or 0), row[2] is None, row[2] or 0)
    )
    assert collect_sorted_rows(ranked) == sort_rows(
        (*row[:3], rank) for rank, row in enumerate(rows, start=1)
    )


def test_radix_rank_distributes_skewed_key_across_tasks(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranked = radix_rank(spark.range(20_000), [F.lit(7)])
    assert (
        ranked.filter("rank = id + 1").count() == 20_000
        and len(ranked.inputFiles()) > 4
    )


def test_handles_edge_cases_in_source_and_target(spark):
    target_rows = [(1, prose(1)), (1, prose(1)), (2, None), (None, "ÉÉN 😀 ΟΔΟΣ")]
    source_df, target_df = (
        with_conflicting_columns(documents(spark, rows))
        for rows in (make_edge_case_documents(), target_rows)
    )
    ranks = importance_ranks(source_df, target_df, ResamplingConfig(percent=80))
    assert collect_sorted_rows(ranks) == reference_ranks(
        make_edge_case_documents(), target_rows, percent=80
    )


def test_handles_empty_source_or_target(spark):
    rows = [(i, prose(i)) for i in range(20)]
    empty_df = documents(spark, [])
    assert collect_sorted_rows(
        importance_ranks(documents(spark, rows), empty_df)
    ) == reference_ranks(rows, [])
    assert importance_ranks(empty_df, documents(spark, rows)).count() == 0


def test_resample_selects_documents_similar_to_target_and_preserves_columns(spark):
    def make_target_text(seed):
        return " ".join(
            random.Random(seed).choices(["tram", "depot", "fare", "stop"], k=60)
        )

    rows = [(i, make_target_text(i) if i % 20 == 0 else prose(i)) for i in range(100)]
    docs = with_conflicting_columns(documents(spark, rows))
    sampled_df = resample(
        docs, documents(spark, [(i, make_target_text(-i)) for i in range(1, 50)])
    )
    assert (
        sampled_df.columns == docs.columns
        and collect_sorted_rows(sampled_df, "doc_id", "text") == rows[::20]
    )


def test_sample_corpus_ranks_match_reference(spark, sample_dir):
    docs = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    target = read_stored_rows(sample_dir, "benchmark", "item_id", "text")
    ranks = resampling_ranks(spark, sample_dir)
    assert {dtype for _, dtype in ranks.dtypes} == {"bigint"}
    assert collect_sorted_rows(ranks) == reference_ranks(docs, target)

"""Tests for the positive-unlabelled quality classifier. Junk text is synthetically corrupted."""

import numpy as np
import pytest

from routeledger.llm.jobs import quality_scores
from routeledger.llm.quality import (
    NoTrustedDocumentsWarning,
    estimate_prior,
    drop_low_quality,
    train_quality_model,
    risk_gradient,
    score_quality,
)
from routeledger.llm.text_profile import (
    FEATURE_COUNT,
    PROFILE_COUNT,
    feature_indices,
    measure,
    profile_of,
)
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " ~~ "),
    lambda text: f"{text.split()[0]} " * 150,
    lambda text: " ".join(str(ord(char) * 7919) for char in text[:150]),
)


def make_trusted_ids_df(spark, ids):
    return spark.createDataFrame([(doc_id,) for doc_id in ids], "doc_id long")


def make_corpus(n_clean, n_junk):
    clean_rows = [(i, prose(i, 30 + i % 150)) for i in range(n_clean)]
    return clean_rows + [
        (10_000 + i, TEXT_CORRUPTIONS[i % 4](prose(-i))) for i in range(n_junk)
    ]


def test_text_metrics_match_hand_computed_values():
    metrics = measure("GO go go go go 42 #\nGO go go go go 42 #")
    assert metrics["words"] == 14
    assert metrics["capital_words"] == 2 / 14
    assert metrics["doubled_words"] == 6 / 14
    assert metrics["repeated_lines"] == 0.5
    assert (metrics["digits"], metrics["symbols"]) == (4 / 39, 2 / 39)
    assert profile_of("") == 0 < profile_of(prose(1)) < PROFILE_COUNT


def test_prior_is_estimated_from_top_ranked_positive_bins():
    ranking, positive_counts, total_counts = np.array(
        [[3, 2, 1], [600, 400, 0], [4200, 2800, 3000]]
    )
    assert estimate_prior(ranking, positive_counts, total_counts) == pytest.approx(0.7)


@pytest.mark.parametrize("n_junk", [0, 40, 400])
def test_rejects_junk_without_negative_labels(spark, n_junk):
    docs = documents(spark, make_corpus(400, n_junk))
    model = train_quality_model(docs, make_trusted_ids_df(spark, range(0, 400, 3)))
    assert model.prior == pytest.approx(400 / (400 + n_junk), abs=0.05)
    assert collect_sorted_rows(drop_low_quality(docs, model), "doc_id") == [
        (i,) for i in range(400)
    ]


def test_scores_edge_case_rows_and_preserves_columns(spark):
    rows = make_corpus(100, 20) + make_edge_case_documents()
    docs = with_conflicting_columns(documents(spark, rows))
    trusted_ids = make_trusted_ids_df(spark, [*range(10, 60), 10, None, 777])
    scores = [
        score
        for (score,) in collect_sorted_rows(score_quality(docs, trusted_ids), "score")
    ]
    assert len(scores) == len(rows) and 0 <= scores[0] and scores[-1] <= 1
    filtered_df = drop_low_quality(docs, train_quality_model(docs, trusted_ids))
    assert filtered_df.columns == docs.columns
    assert get_physical_plan(filtered_df).count("apply(") == 1
    assert filtered_df.count() == sum(score >= 0.3 for score in scores)


@pytest.mark.parametrize("n_trusted", [8, 19])
def test_rejects_junk_with_few_trusted_documents(spark, n_trusted):
    docs = documents(spark, make_corpus(400, 100))
    model = train_quality_model(
        docs, make_trusted_ids_df(spark, range(0, 17 * n_trusted, 17))
    )
    retained_ids = collect_sorted_rows(drop_low_quality(docs, model), "doc_id")
    assert len(retained_ids) >= 380 and retained_ids[-1] < (400,)


def test_single_trusted_outlier_does_not_filter_out_corpus(spark):
    docs = documents(spark, make_corpus(400, 4))
    assert (
        drop_low_quality(
            docs, train_quality_model(docs, make_trusted_ids_df(spark, [10_000]))
        ).count()
        >= 400
    )


def test_warns_and_returns_neutral_scores_without_trusted_documents(spark):
    with pytest.warns(NoTrustedDocumentsWarning, match="none of 10 documents"):
        scores = score_quality(
            documents(spark, make_corpus(5, 5)), make_trusted_ids_df(spark, [777])
        )
    assert set(collect_sorted_rows(scores, "score")) == {(0.5,)}
    assert (
        score_quality(documents(spark, []), make_trusted_ids_df(spark, [])).count() == 0
    )


def make_corpus_with_counts():
    """Return document profiles, the trusted mask and the per-profile counts used for training."""
    profiles = np.array([profile_of(text) for _, text in make_corpus(150, 50)])
    is_trusted = (np.arange(200) % 3 == 0) & (np.arange(200) < 150)
    unique_profiles, inverse = np.unique(profiles, return_inverse=True)
    return (
        profiles,
        is_trusted,
        (unique_profiles, np.bincount(inverse, is_trusted), np.bincount(inverse)),
    )


def test_prior_matches_per_document_reference():
    profiles, is_trusted, (unique_profiles, *counts) = make_corpus_with_counts()
    ranking = np.sin(profiles)
    n_trusted = is_trusted.sum()

    def compute_inverse_bound(rates):
        overall_rate, trusted_rate = rates
        trusted_lower_bound = trusted_rate - ((1 - trusted_rate) / n_trusted) ** 0.5
        return trusted_lower_bound / (
            overall_rate + len(profiles) ** -0.5 + n_trusted**-0.5
        )

    tail_rates = [
        ((ranking >= cutoff).mean(), (ranking[is_trusted] >= cutoff).mean())
        for cutoff in ranking
    ]
    overall_rate, trusted_rate = max(tail_rates, key=compute_inverse_bound)
    expected = min(overall_rate / trusted_rate, 1)
    assert estimate_prior(np.sin(unique_profiles), *counts) == pytest.approx(expected)


@pytest.mark.parametrize("prior", [0.3, 0.75, 3.0], ids=["low", "right", "clipped"])
def test_gradient_matches_finite_differences_of_per_document_risk(prior):
    profiles, is_trusted, counts = make_corpus_with_counts()

    def compute_risk(weights):
        scores = 1 / (
            1 + np.exp(-weights[feature_indices(profiles)].sum(axis=1) - weights[-1])
        )
        negative_risk = scores.mean() - prior * scores[is_trusted].mean()
        return prior * (1 - scores[is_trusted]).mean() + max(negative_risk, 0)

    weights = np.random.default_rng(1).normal(0, 0.3, FEATURE_COUNT + 1)
    expected = [
        (compute_risk(weights + h) - compute_risk(weights - h)) / 2e-6
        for h in 1e-6 * np.eye(len(weights))
    ]
    assert risk_gradient(*counts, prior)(weights) == pytest.approx(expected, abs=1e-7)


def test_predicts_held_out_labels(spark, sample_dir):
    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = quality_scores(spark, sample_dir).filter("held_out").collect()
    is_correct = [
        row.predicted == labels[row.doc_id] for row in rows if row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0

"""Train a quality classifier with positive-unlabelled (PU) learning, without negative examples.

The corpus is a mixture of high-quality (positive) and low-quality (negative) text. The positive
fraction, or class prior, is estimated from the subset most similar to the trusted documents (Garg
et al., "Mixture Proportion Estimation and PU Learning", 2021). The loss on negatives is the corpus
loss minus the prior-weighted loss on trusted text, clamped at zero during training (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

Spark aggregates document counts by text profile, and the model is fitted to those counts. Training
therefore uses every document in a single scan, without sampling.
"""

import warnings
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeledger.llm.batches import batched_udf
from routeledger.llm.documents import whole_text
from routeledger.llm.fitting import minimize_with_adam, sigmoid
from routeledger.llm.text_profile import (
    FEATURE_COUNT,
    feature_columns,
    feature_indices,
    profile_of,
)
from routeledger.operators.joins import join_lookup
from routeledger.session import materialize

QUALITY_THRESHOLD = 0.3

_RANKING_RIDGE = 1.0
_RISK_RIDGE = 0.05


class NoTrustedDocumentsWarning(UserWarning):
    """The corpus has no trusted documents, so the model trained on it rejects nothing."""


@dataclass(frozen=True)
class QualityModel:
    """A logistic model: one weight per feature bin, then a bias, and the estimated class prior."""

    weights: np.ndarray
    prior: float

    def score(self, profile: Column) -> Column:
        weights = F.lit(self.weights.tolist())
        logit = sum(F.get(weights, feature) for feature in feature_columns(profile))
        return 1 / (1 + F.exp(-logit - float(self.weights[-1])))


def _logits(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return weights[features].sum(axis=1) + weights[-1]


def _gradient(
    features: np.ndarray, logit_gradient_fn: Callable, ridge: float
) -> Callable:
    """Build the weight gradient function from one mapping scores to per-profile logit gradients."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        logit_grad = logit_gradient_fn(sigmoid(_logits(weights, features)))
        feature_grad = np.bincount(
            features.ravel(), logit_grad.repeat(features.shape[1]), FEATURE_COUNT
        )
        return np.append(feature_grad + ridge * weights[:-1], logit_grad.sum())

    return gradient


def risk_gradient(
    profiles: np.ndarray,
    trusted_counts: np.ndarray,
    corpus_counts: np.ndarray,
    prior: float,
    ridge: float = 0,
) -> Callable[[np.ndarray], np.ndarray]:
    """Build the non-negative risk gradient: positive @ (1 - scores) + max(0, negative @ scores)."""
    positive = prior * trusted_counts / trusted_counts.sum()
    negative = corpus_counts / corpus_counts.sum() - positive

    def logit_gradient(scores: np.ndarray) -> np.ndarray:
        return (negative * (negative @ scores > 0) - positive) * scores * (1 - scores)

    return _gradient(feature_indices(profiles), logit_gradient, ridge)


def estimate_prior(
    scores: np.ndarray, trusted_counts: np.ndarray, corpus_counts: np.ndarray
) -> float:
    """Estimate the positive class prior from per-profile trusted and total document counts.

    The top-ranked profiles are assumed to be all positive, so their fraction of the corpus equals
    the prior times their fraction of the trusted documents. The cutoff minimises the upper bound
    of that ratio. With n trusted documents, however atypical, the estimate is at least 1 / n.
    """
    order = np.argsort(-scores, kind="stable")
    trusted_cdf, corpus_cdf = (
        np.cumsum(n[order]) / n.sum() for n in (trusted_counts, corpus_counts)
    )
    trusted_cdf, corpus_cdf = trusted_cdf[trusted_cdf > 0], corpus_cdf[trusted_cdf > 0]
    trusted_lower_bound = trusted_cdf - np.sqrt(
        (1 - trusted_cdf).clip(0) / trusted_counts.sum()
    )
    cutoff = np.argmax(
        trusted_lower_bound
        / (corpus_cdf + corpus_counts.sum() ** -0.5 + trusted_counts.sum() ** -0.5)
    )
    return float(
        np.clip(corpus_cdf[cutoff] / trusted_cdf[cutoff], 1 / trusted_counts.sum(), 1)
    )


def fit_counts(
    profiles: np.ndarray, trusted_counts: np.ndarray, corpus_counts: np.ndarray
) -> QualityModel:
    """Fit a model to per-profile trusted and total document counts."""
    zero_weights = np.zeros(FEATURE_COUNT + 1)
    n_trusted = trusted_counts.sum()
    if not n_trusted:
        if corpus_counts.sum():
            warnings.warn(
                f"none of {corpus_counts.sum()} documents is trusted",
                NoTrustedDocumentsWarning,
            )
        return QualityModel(zero_weights, prior=1.0)
    features = feature_indices(profiles)
    positive = trusted_counts / n_trusted
    unlabelled = corpus_counts / corpus_counts.sum()

    def log_loss_gradient(scores: np.ndarray) -> np.ndarray:
        return unlabelled * scores - positive * (1 - scores)

    ranker_weights = minimize_with_adam(
        _gradient(features, log_loss_gradient, _RANKING_RIDGE / n_trusted), zero_weights
    )
    prior = estimate_prior(
        _logits(ranker_weights, features), trusted_counts, corpus_counts
    )
    gradient = risk_gradient(
        profiles, trusted_counts, corpus_counts, prior, _RISK_RIDGE / n_trusted
    )
    return QualityModel(minimize_with_adam(gradient, ranker_weights), prior)


def _profile_column() -> Column:
    return batched_udf(lambda: profile_of, "int")(whole_text()).alias("profile")


def _fit_profiles(profiles: DataFrame, trusted_ids: DataFrame) -> QualityModel:
    labels = (
        trusted_ids.select("doc_id").distinct().withColumn("is_trusted", F.lit(True))
    )
    counts = (
        join_lookup(profiles, labels, ["doc_id"])
        .groupBy("profile")
        .agg(F.count("is_trusted").alias("trusted"), F.count("*").alias("corpus"))
    )
    return fit_counts(
        *(column.to_numpy() for column in counts.toArrow().sort_by("profile"))
    )


def train_quality_model(docs: DataFrame, trusted_ids: DataFrame) -> QualityModel:
    """Train on all `docs`, using those whose `doc_id` is in `trusted_ids` as positive examples.

    Null and duplicate ids in `trusted_ids` are ignored. One trusted document is enough to train.
    With none, the model scores every text 0.5 and, unless `docs` is also empty, a
    `NoTrustedDocumentsWarning` is issued, which a warnings filter can turn into an error.
    """
    return _fit_profiles(docs.select("doc_id", _profile_column()), trusted_ids)


def score_quality(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Train as in `train_quality_model` and return each row's `doc_id` and a `score` from 0 to 1.

    Full texts are read once, and null text is treated as empty. Duplicate rows and rows with a
    null id are counted and scored normally. Other columns are ignored, and empty input returns no
    rows.
    """
    profiles = materialize(docs.select("doc_id", _profile_column()), "text-profiles")
    model = _fit_profiles(profiles, trusted_ids)
    return profiles.select("doc_id", model.score(F.col("profile")).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `min_score`, unchanged.

    Scores depend only on the text, with null treated as empty, so duplicate rows are kept or
    dropped together regardless of id. Empty input returns no rows.
    """
    return docs.filter(model.score(_profile_column()) >= min_score)

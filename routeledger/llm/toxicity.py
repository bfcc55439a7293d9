"""Toxicity scoring with a weighted lexicon.

Each text is normalised and matched against the lexicon. The weights of the matched terms are
summed, divided by a length norm and converted to a score by the logistic function. A lexicon can be
handwritten or learned from labelled documents, in any language with whitespace-delimited words.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeledger.llm.batches import batched_udf
from routeledger.llm.documents import whole_text
from routeledger.llm.fitting import minimize_with_adam, sigmoid
from routeledger.llm.folding import folded_words
from routeledger.llm.lexicon import BASIC_LEXICON, Lexicon, TermFinder
from routeledger.session import materialize

_PASSAGE_LENGTH_WORDS = 100
_STEM_LENGTHS = range(3, 8)
_MIN_FORMS_PER_STEM = 3
_MIN_TOXIC_COUNT = 3
_MIN_TERM_WEIGHT = 2.7
_MIN_CLEAN_RATIO = 0.5
_TRAINING_PASSES = 2
_Z_SCORE = 2.0

_SCORE_SCHEMA = (
    "score double, n_words long, terms array<struct<term string, count long>>"
)


def _length_norm(n_words):
    """Return the length normalisation factor.

    Longer texts need more matches, but the factor grows sublinearly so that length does not mask
    an entire abusive passage.
    """
    return np.sqrt(1 + n_words / _PASSAGE_LENGTH_WORDS)


def _score_toxicity(lexicon: Lexicon) -> Column:
    def make_scorer():
        find_terms = TermFinder(lexicon)

        def score_text(text: str) -> tuple:
            n_words, term_counts = find_terms(text)
            weighted_sum = sum(
                lexicon.weights[term] * count for term, count in term_counts.items()
            )
            score = sigmoid(lexicon.bias + weighted_sum / _length_norm(n_words))
            return score, n_words, sorted(term_counts.items())

        return score_text

    return batched_udf(make_scorer, _SCORE_SCHEMA)(whole_text()).alias("rating")


def score_toxicity(docs: DataFrame, lexicon: Lexicon = BASIC_LEXICON) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, `n_words` and the matched `terms` for each row.

    Full texts are scored in a single scan with no shuffle. Null or empty text gets the lowest
    score. Duplicate rows and rows with a null id are scored as usual, other columns are ignored,
    and empty input returns no rows.
    """
    return docs.select("doc_id", _score_toxicity(lexicon)).select("doc_id", "rating.*")


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` distinct texts with their `label`, by hash of `doc_id`."""
    sampled_labels = labels.select("doc_id", "label").dropna()
    sampled_labels = sampled_labels.orderBy(
        F.xxhash64("doc_id"), "doc_id", "label"
    ).limit(max_examples)
    texts = docs.select("doc_id", whole_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    label = F.max("label").alias("label")
    deduplicated = texts.groupBy("doc_id").agg(F.max("text").alias("text"), label)
    return deduplicated.groupBy("text").agg(label)


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion."""
    z = _Z_SCORE
    margin = z * F.sqrt(successes * (1 - successes / trials) + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)


def _count_document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the total (`uses`) and `toxic` examples that contain each normalised `word`."""
    distinct_words = batched_udf(
        lambda: lambda text: list(set(folded_words(text))), "array<string>"
    )
    return (
        examples.select("label", F.explode(distinct_words("text")).alias("word"))
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("uses"))
    )


def _select_predictive_terms(
    word_counts: DataFrame, base_rate: float
) -> dict[str, float]:
    """Return words and stems that predict toxicity, each with a conservative log odds ratio."""
    stems = (
        F.when(
            F.length("word") >= length,
            F.concat(F.substring("word", 1, length), F.lit("*")),
        )
        for length in _STEM_LENGTHS
    )
    toxic_rate = _wilson_lower_bound(F.col("toxic"), F.col("uses"))
    terms = (
        word_counts.select(
            "toxic", "uses", F.explode(F.array("word", *stems)).alias("term")
        )
        .dropna()
        .groupBy("term")
        .agg(
            F.count_if(F.col("toxic") > 0).alias("forms"),
            *(F.sum(name).alias(name) for name in ("toxic", "uses")),
        )
        .filter(F.col("toxic") >= _MIN_TOXIC_COUNT)
        .filter(~F.col("term").endswith("*") | (F.col("forms") >= _MIN_FORMS_PER_STEM))
        .withColumn(
            "weight", F.log(toxic_rate / (1 - toxic_rate) * (1 - base_rate) / base_rate)
        )
        .filter(F.col("weight") >= _MIN_TERM_WEIGHT)
    )
    return dict(sorted(terms.select("term", "weight").collect()))


def _drop_redundant_terms(weights: dict[str, float]) -> dict[str, float]:
    """Drop terms that would shadow a shorter stem of equal or greater weight."""
    return {
        term: weight
        for term, weight in weights.items()
        if all(weights.get(stem, 0) < weight for stem in _shorter_stems(term))
    }


def _shorter_stems(term: str) -> set[str]:
    return {f"{term.rstrip('*')[:length]}*" for length in _STEM_LENGTHS} - {term}


def _find_stem_exceptions(word_counts: DataFrame, terms: Iterable[str]) -> list[str]:
    """Return false positives: words that match a stem but occur mostly in non-toxic examples."""
    stems = [term.removesuffix("*") for term in terms if term.endswith("*")]
    matches_stem = F.lit(False)
    for length in set(map(len, stems)):
        matches_stem |= F.substring("word", 1, length).isin(stems)
    clean_ratio = _wilson_lower_bound(F.col("uses") - F.col("toxic"), F.col("uses"))
    exceptions = word_counts.filter(matches_stem & (clean_ratio >= _MIN_CLEAN_RATIO))
    return [word for (word,) in exceptions.select("word").collect()]


def _fit_term_weights(initial_lexicon: Lexicon, scored: pa.Table) -> Lexicon:
    """Rescale the term weights by logistic regression, regularised towards the initial values."""
    terms = list(initial_lexicon.weights)
    initial_weights = np.array(list(initial_lexicon.weights.values()))
    labels = scored["label"].to_numpy()
    matches = scored["terms"].combine_chunks()
    matched_terms, counts = matches.flatten().flatten()
    example_idx = pc.list_parent_indices(matches).to_numpy()
    term_idx = pc.index_in(matched_terms, pa.array(terms, pa.string())).to_numpy()
    normalised_counts = (
        counts.to_numpy() / _length_norm(scored["n_words"].to_numpy())[example_idx]
    )

    def apply_deltas(deltas: np.ndarray) -> tuple[float, np.ndarray]:
        """Apply deltas laid out as [bias, shared log weight, *per-term log weights]."""
        return initial_lexicon.bias + deltas[0], initial_weights * np.exp(
            deltas[1] + deltas[2:]
        )

    l2_penalty = np.concatenate([[0.1, 1.0], np.full(len(terms), 4.0)])

    def gradient(deltas: np.ndarray) -> np.ndarray:
        bias, weights = apply_deltas(deltas)
        contributions = weights[term_idx] * normalised_counts
        error = (
            sigmoid(bias + np.bincount(example_idx, contributions, len(labels)))
            - labels
        )
        term_gradients = np.bincount(
            term_idx, error[example_idx] * contributions, len(terms)
        )
        return (
            np.concatenate([[error.sum(), term_gradients.sum()], term_gradients])
            + l2_penalty * deltas
        )

    bias, weights = apply_deltas(
        minimize_with_adam(gradient, np.zeros(len(l2_penalty)))
    )
    return Lexicon(
        dict(zip(terms, weights.tolist())), initial_lexicon.exceptions, float(bias)
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = BASIC_LEXICON,
    max_examples: int = 30_000,
) -> Lexicon:
    """Extend the `seed` lexicon with words and stems that predict toxicity, then fit all weights.

    Non-toxic words that happen to start with a stem are added as exceptions.

    `labels` has `doc_id` and `label` (1 for toxic, else 0). At most `max_examples` of its rows
    are used regardless of corpus size, which also bounds the lexicon size. Rows with nulls are
    skipped, and duplicate texts count once, as toxic if any duplicate is. Returns `seed` unchanged
    if either class has no examples, such as when an input is empty.
    """
    examples = materialize(
        _sample_examples(docs, labels, max_examples), "toxicity-examples"
    )
    learned_weights = {}
    exceptions = []
    unmatched = examples
    for _ in range(_TRAINING_PASSES):
        base_rate = unmatched.agg(F.avg("label")).first()[0]
        if base_rate in (None, 0, 1):
            if unmatched is examples:
                return seed
            break
        word_counts = materialize(_count_document_frequencies(unmatched), "word-uses")
        candidate_terms = [
            *seed.weights,
            *_select_predictive_terms(word_counts, base_rate),
        ]
        exceptions = sorted(
            {*exceptions, *_find_stem_exceptions(word_counts, candidate_terms)}
        )
        new_weights = _select_predictive_terms(
            word_counts.filter(~F.col("word").isin(exceptions)), base_rate
        )
        learned_weights = new_weights | learned_weights
        # Exclude examples that match a learned term so that the next pass can find rarer terms.
        unmatched = examples.filter(
            F.size(_score_toxicity(Lexicon(learned_weights, exceptions))["terms"]) == 0
        )
    weights = {**seed.weights, **_drop_redundant_terms(learned_weights)}
    if not weights:
        return seed
    initial_lexicon = Lexicon(weights, (*seed.exceptions, *exceptions), seed.bias)
    scored = examples.select(
        "label", F.xxhash64("text").alias("order"), _score_toxicity(initial_lexicon)
    )
    return _fit_term_weights(
        initial_lexicon,
        scored.select("label", "order", "rating.*").toArrow().sort_by("order"),
    )

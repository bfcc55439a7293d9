"""Tests for toxicity scoring. The insults are synthetic test data and do not target anyone."""

import math
import random
import time
import zlib
from collections import Counter

import pytest

from routeledger.llm.folding import folded_words
from routeledger.llm.inputs import load_training_labels
from routeledger.llm.jobs import toxicity_scores
from routeledger.llm.lexicon import BASIC_LEXICON, Lexicon, TermFinder
from routeledger.llm.toxicity import learn_lexicon, score_toxicity
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LEXICON = Lexicon(
    {"idiot*": 4, "idiotic": 1, "loser": 4, "trash": 2, "shut up": 2}, ["trash can"]
)


def find_terms(text):
    return dict(TermFinder(LEXICON)(text)[1])


@pytest.mark.parametrize(
    "disguise",
    [
        "LOSER",
        "l0s3r",
        "1oser",
        "lоѕеr",
        "lo$er",
        "lö\u200bser",
        "ｌｏｓｅｒ",
        "loser!!",
    ],
)
def test_matches_obfuscated_words(disguise):
    assert find_terms(f"what a {disguise} again") == {"loser": 1}


@pytest.mark.parametrize(
    "disguise, word",
    [
        ("ΜΟRΟΝ", "moron"),
        ("moroη", "moron"),
        ("ΗΑΤΕ", "hate"),
        ("ΥΟU", "you"),
        ("ıdıøt", "idiot"),
        ("ʟᴏꜱᴇʀ", "loser"),
        ("stսpid", "stupid"),
        ("6ar8a9e", "garbage"),
        ("cra2y", "crazy"),
    ],
)
def test_folds_homoglyphs_and_leetspeak_to_latin_letters(disguise, word):
    assert folded_words(disguise) == [word]


@pytest.mark.parametrize("word", ["μηνυμα", "невежа"])
def test_greek_and_cyrillic_terms_match_case_insensitively(word):
    text = f"{word} {word.upper()} {word.capitalize()}"
    assert TermFinder(Lexicon({word: 1}))(text)[1] == {word: 3}


@pytest.mark.parametrize("marks", ["\u0301\u0316", "\u0301\uff9e"])
def test_matches_word_with_many_combining_marks_within_time_limit(marks):
    start_time = time.process_time()
    assert find_terms(f"what a los{marks * 100_000}er") == {"loser": 1}
    assert time.process_time() - start_time < 5


def test_leading_symbol_is_tried_as_both_letter_and_punctuation():
    term_counts = TermFinder(BASIC_LEXICON)("@sshole, !diot! says @moron to a@diot")[1]
    assert term_counts == {"asshole*": 1, "idiot*": 1, "moron*": 1}


def reference_score(text, lexicon):
    """Compute the score by brute force, checking every phrase at every word without an automaton."""
    words, matches = folded_words(text), []
    for phrase in [*lexicon.weights, *lexicon.exceptions]:
        pattern = phrase.removesuffix("*")
        for word_index in range(len(words)):
            candidate = " ".join(words[word_index : word_index + len(pattern.split())])
            if (
                candidate == pattern
                or phrase.endswith("*")
                and candidate.startswith(pattern)
            ):
                start = sum(len(word) + 1 for word in words[:word_index])
                matches.append((start, start + len(pattern), phrase))
    outermost_counts = Counter(
        m[2]
        for m in matches
        if not any(o != m and o[0] <= m[0] and m[1] <= o[1] for o in matches)
    )
    weighted_sum = sum(
        lexicon.weights.get(phrase, 0) * count
        for phrase, count in outermost_counts.items()
    )
    return 1 / (
        1 + math.exp(-lexicon.bias - weighted_sum / math.sqrt(1 + len(words) / 100))
    )


def test_scores_match_brute_force_reference(spark):
    words = "idiot 1D10TS idiotic idiotical l0ser losers closer trash can cans shut up a".split()
    rng = random.Random(6)
    texts = [
        rng.choice([" ", ",\n"]).join(rng.choices(words, k=n % 25)) for n in range(300)
    ]
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, enumerate(texts)), LEXICON), "doc_id", "score"
    )
    expected = [reference_score(text.replace("1", "i"), LEXICON) for text in texts]
    assert [score for _, score in scores] == pytest.approx(expected, abs=1e-12)


def test_numbers_and_punctuation_are_not_folded_to_letters():
    assert folded_words("Route 455, @home! b!t sale$$$") == [
        "route",
        "455",
        "home",
        "bit",
        "sale",
    ]


def test_matches_only_whole_words_and_stems_preferring_longest_match():
    assert find_terms("closer losers loser loser") == {"loser": 2}
    assert find_terms("Idiots, idiotic; shut\n  up") == {
        "idiot*": 1,
        "idiotic": 1,
        "shut up": 1,
    }


def test_accented_term_requires_matching_accents():
    assert TermFinder(Lexicon({"pâté": 1}))("pate pâte PÂTÉ")[1] == {"pâté": 1}


def test_exception_suppresses_only_matches_within_its_span():
    assert find_terms("the trash can is full") == {}
    assert find_terms("trash can trash, trash cannot") == {"trash": 2}


def test_score_is_normalized_by_document_length(spark):
    filler = prose(1, 3000)
    texts = ["you loser", f"{filler} you loser", filler, filler + " loser" * 40]
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, enumerate(texts)), LEXICON), "doc_id", "score"
    )
    short_score, long_score, clean_score, toxic_suffix_score = (
        score for _, score in scores
    )
    assert min(short_score, toxic_suffix_score) > 0.5 > long_score > clean_score


def test_learned_stem_generalizes_to_unseen_word_forms(spark):
    forms = ["zorgak", "zorgim", "zorgul", "zorgen"]
    texts = [
        prose(i, 60) + f" {forms[i % 4]} {forms[i % 3]}" * (i % 5 == 0)
        for i in range(150)
    ]
    label_rows = [(i, int(i % 5 == 0)) for i in range(150)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, label int")
    docs_df = documents(spark, enumerate(texts))
    lexicon = learn_lexicon(docs_df, labels_df, Lexicon({}), max_examples=120)
    unseen_df = documents(
        spark, [(1, f"{prose(900, 40)} z0rgoth zorgeth"), (2, prose(901, 40))]
    )
    scores = collect_sorted_rows(score_toxicity(unseen_df, lexicon), "doc_id", "score")
    assert [score >= 0.5 for _, score in scores] == [True, False]


def test_benign_word_matching_learned_stem_becomes_exception(spark):
    forms = ["zorgak", "zorgim", "zorgul", "zorgen", "zorgyt"]
    suffixes = {0: " ".join(forms), 5: " ".join(forms), 1: "zorgonzola"}
    texts = [f"{prose(i, 60)} {suffixes.get(i % 10, '')}" for i in range(200)]
    label_rows = [(i, int(i % 5 == 0)) for i in range(200)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, label int")
    lexicon = learn_lexicon(documents(spark, enumerate(texts)), labels_df, Lexicon({}))
    assert lexicon.exceptions == ("zorgonzola",)
    unseen_df = documents(spark, [(1, "Zorgonzola! " * 5), (2, "Zorgoth! " * 5)])
    scores = collect_sorted_rows(score_toxicity(unseen_df, lexicon), "doc_id", "score")
    assert [score >= 0.5 for _, score in scores] == [False, True]


def test_small_training_set_reweights_seed_lexicon_without_adding_terms(spark):
    texts = [prose(i, 60) + " trash" * (i < 3) for i in range(10)]
    labels_df = spark.createDataFrame(
        [(i, int(i < 3)) for i in range(10)], "doc_id long, label int"
    )
    docs_df = documents(spark, enumerate(texts))
    lexicon = learn_lexicon(docs_df, labels_df, LEXICON)
    assert lexicon.weights.keys() == LEXICON.weights.keys()
    assert score_toxicity(docs_df, LEXICON).filter("score >= 0.5").isEmpty()
    flagged_df = score_toxicity(docs_df, lexicon).filter("score >= 0.5")
    assert collect_sorted_rows(flagged_df, "doc_id") == [(0,), (1,), (2,)]


def test_scores_every_edge_case_document(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    label_rows = [(1, 1), (1, 0), (1, 1), (2, 0), (3, None), (None, 1), (99, 0)]
    lexicon = learn_lexicon(
        docs_df, spark.createDataFrame(label_rows, "doc_id long, label int")
    )
    scores = collect_sorted_rows(score_toxicity(docs_df, lexicon), "n_words", "score")
    assert len(scores) == len(make_edge_case_documents())
    assert all(0 <= scores[0][1] <= score <= 1 for _, score in scores)
    assert scores[0][0] == 0 and scores[-1][0] == 70_000


def test_empty_inputs_leave_lexicon_unchanged(spark):
    docs_df = documents(spark, [])
    labels_df = spark.createDataFrame([], "doc_id long, label int")
    assert learn_lexicon(docs_df, labels_df) == BASIC_LEXICON
    assert score_toxicity(docs_df, Lexicon({})).count() == 0


def test_held_out_labels_are_predicted_and_excluded_from_training(spark, sample_dir):
    true_labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, sample_dir).collect()
    held_out = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in true_labels
    }
    assert held_out.keys() == {
        i for i in true_labels if zlib.crc32(str(i).encode()) % 5 == 0
    }
    training_ids = {
        row.doc_id for row in load_training_labels(spark, sample_dir, "toxic").collect()
    }
    assert training_ids == true_labels.keys() - held_out.keys()
    assert sum(
        true_labels[i] == predicted for i, predicted in held_out.items()
    ) >= 0.96 * len(held_out)

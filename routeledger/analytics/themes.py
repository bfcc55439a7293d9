"""Recurring themes in the notes of incidents that match no responsibility rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger import rules
from routeledger.functions import ratio, total
from routeledger.operators.filters import having
from routeledger.operators.joins import join_lookup
from routeledger.operators.ordering import first_per_key
from routeledger.plans.inputs import attributed_incidents
from routeledger.schemas import cast_decimals_to_double
from routeledger.session import materialize, repartition_if_small
from routeledger.sources.dataset import Dataset

# Fallback for notes with no theme. Phrases never contain parentheses, so it cannot collide.
OTHER_THEME = "(other)"

_CLAUSE_END = r'[,;.:!?()"«»\r\n]'
# A token is a word plus any preceding prepositions and particles, which mean little on their own.
_WORD = r"((?:\p{L}{1,3} (?=\p{L}))*+\p{L}++)"
_BIGRAMS_SQL = """
    transform(
        sequence(1, greatest(size(words) - 1, 1)),
        start -> array_join(slice(words, start, 2), ' ')
    )
"""


def extract_note_phrases(notes: DataFrame) -> DataFrame:
    """Return one row per note and `phrase`: a bigram within a clause, or a one-word clause."""
    clauses = notes.withColumn(
        "clause", F.explode(F.array_distinct(F.split(F.lower("note"), _CLAUSE_END)))
    )
    words = clauses.withColumn("words", F.regexp_extract_all("clause", F.lit(_WORD)))
    phrases = words.withColumn("phrase", F.explode(F.expr(_BIGRAMS_SQL)))
    return phrases.filter("phrase != ''").drop("note", "clause", "words").distinct()


def select_informative_phrases(
    phrase_counts: DataFrame, notes: DataFrame, min_entries: int, min_nats: float
) -> DataFrame:
    """Return recurring phrases with a `weight` measuring how well they predict the logged event.

    The weight is the phrase's contribution to the mutual information between phrases and events,
    minus a bias correction of half a nat per additional event. Boilerplate appended to every kind
    of entry carries almost no information regardless of frequency, and is filtered out.
    """
    total_entries = notes.agg(F.sum("entries")).scalar()
    event_counts = notes.groupBy("event").agg(F.sum("entries").alias("event_entries"))
    joint_counts = phrase_counts.groupBy("phrase", "event").agg(
        F.sum("entries").alias("entries")
    )
    entries = F.col("entries")
    fit = (
        F.sum(entries * F.log(entries / F.col("event_entries")))
        - (F.count("*") - 1) / 2
    )
    weight = F.round(F.col("fit") - entries * F.log(entries / total_entries), 3)
    return (
        join_lookup(joint_counts, event_counts, ["event"])
        .groupBy("phrase")
        .agg(F.sum(entries).alias("entries"), fit.alias("fit"))
        .withColumn("weight", weight)
        .filter((entries >= min_entries) & (F.col("weight") >= entries * min_nats))
        .select("phrase", "weight")
    )


def _mode_per_phrase(phrases: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Return the mode of `value_col` per phrase as `output_col`, with its share of the entries."""
    counts = phrases.groupBy("phrase", value_col).agg(F.sum("entries").alias("entries"))
    return counts.groupBy("phrase").agg(
        F.max(F.struct("entries", value_col))[value_col].alias(output_col),
        ratio(F.max("entries"), F.sum("entries")).alias(f"{output_col}_share"),
    )


def incident_note_themes(
    spark: SparkSession, data_dir: str, least_entries: int = 3, least_nats: float = 0.2
) -> DataFrame:
    """Find themes in the notes of unclassified incidents and acts, as candidates for new rules.

    Each note is assigned to its highest-weighted phrase. A theme needs at least `least_entries`
    entries and `least_nats` nats of information about the event per entry. All other notes go to
    the OTHER_THEME row, so every entry with a note is counted exactly once. `suggested_category`
    is the most common category among classified entries with the same phrase.
    """
    entries = having(attributed_incidents(Dataset(spark, data_dir)), "reason_event")
    note_totals = entries.groupBy(
        F.col("reason_event").alias("note"),
        F.coalesce("event", F.lit("")).alias("event"),
        "category",
    ).agg(
        F.count_distinct("kind", "id").alias("entries"), total("damage").alias("damage")
    )
    notes = materialize(
        note_totals.withColumn("note_id", F.unhex(F.md5("note"))), "notes"
    )

    counts = (
        extract_note_phrases(repartition_if_small(notes.drop("damage"), "note_id"))
        .groupBy("phrase", "event", "category")
        .agg(F.sum("entries").alias("entries"))
    )
    phrase_counts = materialize(counts, "phrase-usage")

    is_unclassified = F.col("category") == rules.UNKNOWN_CATEGORY
    unclassified_notes = notes.filter(is_unclassified)
    weights = select_informative_phrases(
        phrase_counts, notes, least_entries, least_nats
    )
    weighted = join_lookup(
        extract_note_phrases(unclassified_notes), weights, ["phrase"], "inner"
    )
    note_key = ["note_id", "event"]
    phrase_order = [F.desc("weight"), F.length("phrase").desc(), "phrase"]
    top_phrases = materialize(
        first_per_key(weighted, note_key, phrase_order), "chosen-phrases"
    )
    sizes = top_phrases.groupBy("phrase").agg(F.sum("entries").alias("size"))
    frequent = join_lookup(
        top_phrases, sizes.filter(F.col("size") >= least_entries), ["phrase"], "semi"
    )
    labeled_notes = unclassified_notes.join(
        frequent.select(*note_key, "phrase"), note_key, "left"
    ).fillna(OTHER_THEME, "phrase")
    themes = labeled_notes.groupBy("phrase").agg(
        F.sum("entries").alias("entries"),
        F.sum("damage").alias("damage"),
        F.max(F.struct("entries", "note"))["note"].alias("example_note"),
    )
    suggestions = _mode_per_phrase(
        phrase_counts.filter(~is_unclassified), "category", "suggested_category"
    )
    return cast_decimals_to_double(
        themes.join(_mode_per_phrase(labeled_notes, "event", "usual_event"), "phrase")
        .join(suggestions, "phrase", "left")
        .withColumnRenamed("phrase", "theme")
    )

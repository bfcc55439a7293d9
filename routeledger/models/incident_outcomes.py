"""Predict incident responsibility and act withdrawal from each record's event and note."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger import rules
from routeledger.operators.incidents import ACTS, responsibility_category
from routeledger.rules import DEFAULT_CUTOFF
from routeledger.session import cached, repartition_if_small
from routeledger.sources.dataset import Dataset

# Terms are hashed into this many features, so model size does not grow with the vocabulary.
FEATURE_COUNT = 2**13


def with_terms(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add `terms`: the distinct words of the full note, plus one `name=value` term per field."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce("reason_event", F.lit(""))), F.lit(r"(\p{L}+)")
    )
    field_terms = F.array(
        *(F.concat_ws("=", F.lit(name), F.lower(F.trim(name))) for name in fields)
    )
    return repartition_if_small(records, "id").withColumn(
        "terms", F.array_union(field_terms, words)
    )


def classify(train_df: DataFrame, predict_df: DataFrame) -> DataFrame | None:
    """Train on `terms` and an integer `label`; add class probabilities (`chances`) to `predict_df`.

    Duplicate examples are first aggregated into one weighted row. Returns None if `train_df` is
    empty.
    """
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=FEATURE_COUNT
    )
    with cached(train_df.groupBy("terms", "label").count()) as examples:
        summary = examples.selectExpr("min(label)", "max(label)", "sum(count)")
        min_label, max_label, n_examples = summary.first()
        if n_examples is None:
            return None
        if min_label == max_label:
            return predict_df.withColumn("chances", F.lit([0.0] * max_label + [1.0]))
        regression = LogisticRegression(
            weightCol="count",
            regParam=5 / n_examples,
            standardization=False,
            maxIter=25,
            tol=1e-4,
        )
        model = regression.fit(hashing_tf.transform(examples))
    scored = model.transform(hashing_tf.transform(predict_df))
    return scored.select(
        *predict_df.columns, vector_to_array(F.col("probability")).alias("chances")
    )


def suggest_responsibility(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict responsibility categories, training on labelled incidents dated before `cutoff`.

    For comparison, `known_category` holds the category of any department recorded since.
    """
    categories = F.lit(list(rules.CATEGORIES.values()))
    known_category = F.nullif(
        responsibility_category("responsible_department"), F.lit(rules.UNKNOWN_CATEGORY)
    )
    incidents = (
        with_terms(Dataset(spark, data_dir)["forecast_incidents"], ["event"])
        .withColumn("known_category", known_category)
        .withColumn("label", F.array_position(categories, F.col("known_category")) - 1)
    )
    is_training = (
        F.isnotnull("label")
        & F.isnotnull("date_event")
        & (F.col("date_event") < cutoff)
    )
    scored = classify(incidents.filter(is_training), incidents.filter(~is_training))
    if scored is None:
        scored = incidents.filter("false").withColumn("chances", F.lit([1.0]))
    confidence = F.array_max("chances")
    predicted_index = F.array_position("chances", confidence).cast("int")
    return scored.select(
        "id",
        "known_category",
        F.element_at(categories, predicted_index).alias("suggested_category"),
        F.round(confidence, 6).alias("confidence"),
    )


def act_withdrawal_chance(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict withdrawal probability for acts on or after `cutoff`, training on earlier acts."""
    acts = (
        with_terms(
            Dataset(spark, data_dir)["confirmed_acts"],
            ["event", "responsible_department"],
        )
        .withColumn("withdrawn", ACTS.cancelled())
        .withColumn("label", F.col("withdrawn").cast("int"))
    )
    is_training = F.col("date_event") < cutoff
    scored = classify(acts.filter(is_training), acts.filter(~is_training))
    if scored is None:
        scored = acts.filter(~is_training).withColumn("chances", F.lit([0.5, 0.5]))
    probability = F.round(F.zeroifnull(F.get("chances", 1)), 6)
    return scored.select(
        "id", "date_event", "withdrawn", probability.alias("withdrawal_probability")
    )

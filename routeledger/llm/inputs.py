"""Load input tables, tokenizer files and training labels."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger.llm.encoding import TokenizerFile

_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def load_tokenizer(name: str, tokenizer_dir: str | None = None) -> TokenizerFile:
    """Load a tokenizer from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return TokenizerFile(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split reserved for model evaluation."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % _FOLDS
    return fold.eqNullSafe(0)


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load `doc_id` and `label` from one column of `labels`, excluding held-out documents.

    Null labels and documents with conflicting labels are dropped.
    """
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    non_null_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    label_bounds = non_null_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("most")
    )
    return label_bounds.filter("label = most").drop("most")


def load_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the `doc_id` of each training document labelled as high quality."""
    return (
        load_training_labels(spark, data_dir, "quality")
        .filter("label = 1")
        .select("doc_id")
    )

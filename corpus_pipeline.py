"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input directory. All but the
last preserve the input columns. Every stage treats null text as empty, reads text without
truncation, allows null or duplicate ids, and returns an empty result for empty input.
Duplicate rows are kept or dropped together, except in the second stage, which deduplicates them.
"""

from pyspark.sql import DataFrame, SparkSession

from routeledger.llm.decontamination import drop_contaminated
from routeledger.llm.inputs import read_table, load_tokenizer, load_trusted_documents
from routeledger.llm.jobs import PACKING_TOKENIZER
from routeledger.llm.packing import pack_documents, explode_pieces
from routeledger.llm.quality import drop_low_quality, train_quality_model
from routeledger.llm.secret_scan import learn_identifiers, redact_secrets
from routeledger.llm.simhash import drop_near_duplicates
from routeledger.session import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on `docs` and its trusted subset."""
    return drop_low_quality(
        docs, train_quality_model(docs, load_trusted_documents(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder without dropping any documents."""
    return redact_secrets(docs, learn_identifiers(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each chunk with its token ids and position."""
    return explode_pieces(pack_documents(docs, load_tokenizer(PACKING_TOKENIZER)))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scans", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is written as Parquet under `spark.checkpoint.dir` and read back, so
    losing an executor never triggers recomputation of an earlier stage.
    """
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir), name)
    return df

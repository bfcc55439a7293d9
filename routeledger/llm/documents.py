"""The document schema shared by all operators, and helpers for filtering by document key.

A document table has an integer `doc_id`, a `text` and any additional columns. Null text is treated
as empty, and invalid UTF-8 bytes are replaced with U+FFFD. Ids may be null or duplicated, so a
document is identified by both its id and its text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeledger.functions import ColumnOrName, computed_once, to_column
from routeledger.llm.bloom import BloomFilter
from routeledger.session import materialize

BLOOM_FILTER_BYTES = 32 * 2**20


def sanitize_utf8(column: ColumnOrName = "text") -> Column:
    """Replace invalid UTF-8, which Spark allows in strings but which would fail a Python task."""
    return F.make_valid_utf8(to_column(column).cast("string"))


def whole_text(column: ColumnOrName = "text") -> Column:
    return F.coalesce(sanitize_utf8(column), F.lit(""))


def document_key() -> Column:
    """Build the non-null `document` join key.

    Its fields are declared nullable to match the schema after a write. Otherwise, joining against
    a stored key would require a cast and therefore a second shuffle.
    """
    key = F.struct("doc_id", F.xxhash64(whole_text()))
    return key.cast("struct<doc_id long, text_hash long>").alias("document")


def _unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def select_distinct_documents(docs: DataFrame, keep_keys: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all columns, for each `document` in `keep_keys`.

    Rows are deduplicated before the shuffle, and the join reuses that shuffle.
    """
    key = _unique_column_name(docs, "document")
    deduped = docs.withColumn(key, document_key()).dropDuplicates([key])
    return deduped.join(
        keep_keys.select(F.col("document").alias(key)), key, "semi"
    ).drop(key)


def prune_to_documents(
    docs: DataFrame,
    all_keys: DataFrame,
    keep_keys: DataFrame,
    filter_bytes: int = BLOOM_FILTER_BYTES,
) -> DataFrame:
    """Like `select_distinct_documents`, but optimized for when most documents are kept and unique.

    `all_keys` holds the `document` key of every row of `docs`, and `keep_keys` must be unique. A
    Bloom filter tracks the documents with rows to remove. Only texts that pass the filter are
    shuffled; the rest stay in their partitions. An undersized filter does not affect the result.
    """
    deltas = all_keys.selectExpr("document", "1 AS rows").union(
        keep_keys.selectExpr("document", "-1")
    )
    net_counts = deltas.groupBy("document").agg(
        F.sum("rows").alias("surplus"), (F.min("rows") < 0).alias("is_wanted")
    )
    to_prune = materialize(net_counts.filter("surplus > 0"), "contested-documents")
    bloom = BloomFilter(
        to_prune.select(F.xxhash64("document")), to_prune.count(), filter_bytes
    )

    key = _unique_column_name(docs, "document")
    hashed = docs.withColumn(key, computed_once(F.xxhash64(document_key())))
    is_candidate = bloom.may_hold(F.col(key))
    candidates = (
        hashed.filter(is_candidate)
        .withColumn(key, document_key())
        .dropDuplicates([key])
    )
    # Candidates are already partitioned by this key, so a broadcast would only add driver load.
    drop_keys = (
        to_prune.filter("NOT is_wanted")
        .select(F.col("document").alias(key))
        .hint("merge")
    )
    return (
        hashed.filter(~is_candidate)
        .drop(key)
        .union(candidates.join(drop_keys, key, "anti").drop(key))
    )


def exclude_documents(docs: DataFrame, drop_keys: DataFrame) -> DataFrame:
    """Return the rows of `docs`, with all columns, whose `document` key is not in `drop_keys`."""
    key = _unique_column_name(docs, "document")
    keyed = docs.withColumn(key, document_key())
    return keyed.join(drop_keys.select(F.col("document").alias(key)), key, "anti").drop(
        key
    )

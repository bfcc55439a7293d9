"""Cached token counting, so that each text is encoded only once per tokenizer.

The cache is a Parquet table of counts, keyed by a digest of the tokenizer's file and library
version and a digest of the content. Duplicates within a corpus and texts already seen in an
earlier crawl only need to be hashed.
"""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger.llm.documents import (
    document_key,
    select_distinct_documents,
    whole_text,
)
from routeledger.llm.encoding import BYTES_PER_ID, TokenizerFile
from routeledger.operators.joins import join_lookup
from routeledger.session import materialize, scratch_dir
from routeledger.sources.folders import Folder


class TokenCountCache:
    """Append-only cache of token counts for one tokenizer.

    Duplicate entries written by retries or concurrent jobs are deduplicated on read.
    """

    def __init__(self, spark: SparkSession, cache_dir: str, tokenizer: TokenizerFile):
        self._spark = spark
        self._path = f"{cache_dir}/tokenizer_digest={tokenizer.version_digest}"
        Folder.at(spark, self._path).create()

    def read(self) -> DataFrame:
        cached_counts = self._spark.read.schema(
            "content_digest binary, n_tokens long"
        ).parquet(self._path)
        return cached_counts.groupBy("content_digest").agg(
            F.min("n_tokens").alias("n_tokens")
        )

    def append(self, counts: DataFrame) -> None:
        counts.write.mode("append").parquet(self._path)


def _content_digest() -> Column:
    return F.unhex(F.substring(F.sha2("text", 256), 1, 32)).alias("content_digest")


def _compute_token_counts(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    encode = tokenizer.shared(texts.sparkSession)

    @F.arrow_udf("long")
    def token_count(batch: pa.Array) -> pa.Array:
        return pc.divide(pc.binary_length(encode(batch)), BYTES_PER_ID)

    return texts.select(_content_digest(), token_count("text").alias("n_tokens"))


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str | None = None,
    normalise: Callable[[Column], Column] = whole_text,
) -> DataFrame:
    """Return each row's `doc_id` with the `n_bytes` (UTF-8) and `n_tokens` of its normalised text.

    Only distinct texts that miss the cache are encoded, and their counts are appended to it.
    Without a `cache_dir`, an empty cache is created in shared scratch space.

    The output of `normalise` is used for both hashing and encoding. The default only replaces null
    with an empty string, since any other change could affect the count. Duplicate rows and rows
    with a null id are counted as usual, other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    cache = TokenCountCache(
        spark, cache_dir or scratch_dir(spark, "token-counts"), tokenizer
    )
    texts = docs.select("doc_id", whole_text(normalise(F.col("text"))).alias("text"))
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    digests = materialize(
        texts.select(document_key(), _content_digest(), n_bytes), "digests"
    )

    distinct_digests = digests.groupBy("content_digest").agg(
        F.min("document").alias("document")
    )
    cache_misses = distinct_digests.join(cache.read(), "content_digest", "anti").select(
        "document"
    )
    cache_misses = materialize(cache_misses, "cache-misses")
    if not cache_misses.isEmpty():
        cache.append(
            _compute_token_counts(
                select_distinct_documents(texts, cache_misses), tokenizer
            )
        )
    token_counts = join_lookup(digests, cache.read(), ["content_digest"])
    return token_counts.select("document.doc_id", "n_bytes", "n_tokens")

"""Select the documents most similar to a target dataset using importance resampling.

The corpus and target are each modelled as a bag of hashed word n-grams. A document's weight is its
log-likelihood ratio under the two models. Taking the top weights after adding Gumbel noise samples
without replacement (Xie et al., "Data Selection for Language Models via Importance Resampling",
2023). Log values are stored as fixed-point thousandths, so sums are independent of term order.

The corpus is scanned twice, once to count n-grams and once to score against an array of log
ratios. Its text is never shuffled. Scores are ranked with a radix sort.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeledger.llm.batches import batched_udf, limit_batch_bytes
from routeledger.llm.documents import (
    document_key,
    select_distinct_documents,
    whole_text,
)
from routeledger.llm.radix import descending_key, radix_rank
from routeledger.session import materialize

_FIXED_POINT_SCALE = 1000
_WORDS_PER_BATCH = 2**16

# Every non-alphanumeric ASCII character is a word separator, and only A-Z are lowercased.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_WORD_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


@dataclass(frozen=True)
class ResamplingConfig:
    """Resampling settings. N-grams of up to `longest_run` words are hashed into `buckets` buckets.

    Of the documents with at least `least_words` words, `percent` percent are sampled, rounded down.
    """

    buckets: int = 10_000
    longest_run: int = 3
    least_words: int = 20
    percent: int = 5
    seed: int = 42

    def __post_init__(self):
        if self.buckets < 1 or self.longest_run < 1 or not 0 <= self.percent <= 100:
            raise ValueError(
                "buckets and runs must be positive, and percent must lie in [0, 100]"
            )

    def feature_buckets(self, words: list[bytes]) -> Iterator[np.ndarray]:
        """Yield batches of n-gram bucket indices. Each n-gram's CRC extends that of its prefix."""
        for start in range(0, len(words), _WORDS_PER_BATCH):
            end = start + _WORDS_PER_BATCH
            space_prefixed = [
                b" " + word for word in words[start : end + self.longest_run - 1]
            ]
            ngram_hashes = list(map(crc32, words[start:end]))
            all_hashes = ngram_hashes.copy()
            for offset in range(1, self.longest_run):
                ngram_hashes = list(map(crc32, space_prefixed[offset:], ngram_hashes))
                all_hashes += ngram_hashes
            yield np.array(all_hashes, np.int64) % self.buckets

    def noise(self) -> Column:
        """Derive Gumbel noise from only the seed and `doc_id`, so retries are deterministic."""
        digest = F.sha2(F.concat_ws("", F.lit(f"{self.seed}:"), "doc_id"), 256)
        uniform = (
            F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5
        ) / 2.0**32
        return F.floor(-_FIXED_POINT_SCALE * F.ln(-F.ln(uniform)))


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_NORMALIZATION_TABLE).split()


def bucket_counts(
    docs: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> np.ndarray:
    """Count features per bucket across all full texts. Each task emits one partial aggregate."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(config.buckets, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                for buckets in config.feature_buckets(_words(text)):
                    np.add.at(counts, buckets, 1)
        (nonzero_buckets,) = counts.nonzero()
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    limit_batch_bytes(docs.sparkSession)
    partial_counts = docs.select(whole_text().alias("text")).mapInArrow(
        count_partition, "bucket long, count long"
    )
    buckets, totals = partial_counts.groupBy("bucket").sum("count").toArrow().columns
    counts = np.zeros(config.buckets, np.int64)
    counts[buckets.to_numpy()] = totals.to_numpy()
    return counts


def bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Compute each bucket's target-to-corpus log probability ratio with add-one smoothing."""
    corpus_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (corpus_counts, target_counts)
    )
    ratios = (
        (target_counts + 1.0) * corpus_total / ((corpus_counts + 1.0) * target_total)
    )
    return np.array(
        [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios], np.int64
    )


def _score_documents(
    docs: DataFrame, log_ratios: np.ndarray, config: ResamplingConfig
) -> DataFrame:
    def compute_weight(text: str) -> tuple[int, int, int]:
        words, n_features, weight = _words(text), 0, 0
        for buckets in config.feature_buckets(words):
            n_features += len(buckets)
            weight += int(log_ratios[buckets].sum())
        return len(words), n_features, weight

    weights = batched_udf(
        lambda: compute_weight, "n_words long, n_features long, weight long"
    )(whole_text())
    weighted = docs.select(document_key(), weights.alias("weights"))
    flattened = weighted.select("document", "document.doc_id", "weights.*")
    return flattened.withColumn("score", F.col("weight") + config.noise())


def _rank_documents(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig
) -> DataFrame:
    log_ratios = bucket_log_ratios(
        bucket_counts(docs, config), bucket_counts(target, config)
    )
    scored = materialize(
        _score_documents(docs, log_ratios, config), "importance-scores"
    )
    is_eligible = F.col("n_words") >= config.least_words
    ranked = radix_rank(
        scored.filter(is_eligible), [descending_key("score"), F.col("doc_id")]
    )
    sample_size = config.percent * ranked.count() // 100
    with_sample_rank = ranked.withColumn(
        "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
    )
    return with_sample_rank.unionByName(
        scored.filter(~is_eligible), allowMissingColumns=True
    )


def importance_ranks(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_features`, `weight`, `score` and `rank` (null if unsampled).

    `target` only needs a `text` column. Ranks start at 1 in descending score order, with ties
    broken by ascending id. Texts are read in full; null or empty text has no features and weight 0.
    Duplicate rows are each counted and get consecutive ranks. A null id is treated as an empty
    string for noise and sorts last in ties. An empty target is treated as uniform over the buckets,
    and an empty corpus returns no rows. Other columns are ignored.
    """
    return _rank_documents(docs, target, config).drop("document", "n_words")


def resample(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return the documents sampled by `importance_ranks`, deduplicated and with all columns."""
    return select_distinct_documents(
        docs, _rank_documents(docs, target, config).filter("rank IS NOT NULL")
    )

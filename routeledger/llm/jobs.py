"""Jobs that run each operator with its default settings on a full table in an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger.llm.chat import format_chats
from routeledger.llm.decontamination import find_contamination
from routeledger.llm.extraction import extract_main_text
from routeledger.llm.fingerprints import fingerprint_documents, to_hex
from routeledger.llm.inputs import (
    is_held_out,
    read_table,
    load_tokenizer,
    load_training_labels,
    load_trusted_documents,
)
from routeledger.llm.merkle import Manifest
from routeledger.llm.packing import pack_documents, explode_pieces
from routeledger.llm.quality import QUALITY_THRESHOLD, score_quality
from routeledger.llm.resampling import importance_ranks
from routeledger.llm.secret_scan import (
    DICTIONARY_PARTS,
    PATTERN_KINDS,
    Sensitivity,
    learn_identifiers,
    scan_secrets,
    format_spans,
)
from routeledger.llm.simhash import near_duplicate_classes
from routeledger.llm.token_counts import count_tokens
from routeledger.llm.toxicity import learn_lexicon, score_toxicity
from routeledger.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rules_table

TOXICITY_THRESHOLD = 0.5
TOKEN_LIMIT = 512
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"

# Default URL rules as (host, path, verdict), used when no rules table is provided.
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def _apply_threshold(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the training labels."""
    docs = read_table(spark, data_dir, "documents")
    lexicon = learn_lexicon(docs, load_training_labels(spark, data_dir, "toxic"))
    return _apply_threshold(score_toxicity(docs, lexicon), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the high-quality training documents."""
    docs = read_table(spark, data_dir, "documents")
    return _apply_threshold(
        score_quality(docs, load_trusted_documents(spark, data_dir)), QUALITY_THRESHOLD
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its near-duplicate connected component."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a hex fingerprint for each document, independent of paragraph order."""
    fingerprints = fingerprint_documents(read_table(spark, data_dir, "documents"))
    return fingerprints.withColumn("fingerprint", to_hex("fingerprint"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format logged conversations for training, dropping any that are a prefix of another."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def secret_report(
    spark: SparkSession,
    data_dir: str,
    least_length: int = Sensitivity.least_length,
    dictionary_parts: int = DICTIONARY_PARTS,
) -> DataFrame:
    """Report each document's secret count per pattern, a digest of those spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    docs = read_table(spark, data_dir, "documents")
    sensitivity = Sensitivity(least_length)
    identifiers = learn_identifiers(docs, dictionary_parts, sensitivity)
    return scan_secrets(docs, identifiers, sensitivity).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark passages and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    counts = find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
    )
    return counts.withColumn("contaminated", F.col("n_hit") > 0)


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents over `TOKEN_LIMIT`."""
    tokenizer = load_tokenizer(COUNTING_TOKENIZER, tokenizer_dir)
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer, cache_dir
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each document piece."""
    tokenizer = load_tokenizer(PACKING_TOKENIZER, tokenizer_dir)
    sequences = pack_documents(read_table(spark, data_dir, "documents"), tokenizer)
    return explode_pieces(sequences).drop("ids")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's leaf hash, inclusion proof and roots from the corpus Merkle manifest."""
    return Manifest(read_table(spark, data_dir, "documents")).proofs()


def resampling_ranks(
    spark: SparkSession, data_dir: str, target: str = "benchmark"
) -> DataFrame:
    """Score each document's similarity to the target table's texts and rank those sampled."""
    return importance_ranks(
        *(read_table(spark, data_dir, name) for name in ("documents", target))
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules_path: str | None = None
) -> DataFrame:
    """Allow or block each page using the Parquet rules at `rules_path`, or `URL_RULES` by default."""
    rules = (
        spark.read.parquet(rules_path)
        if rules_path
        else create_rules_table(spark, URL_RULES)
    )
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


JOBS = {
    job.__name__: job
    for job in (
        toxicity_scores,
        quality_scores,
        simhash_components,
        document_fingerprints,
        formatted_chats,
        page_texts,
        secret_report,
        contamination_report,
        document_token_counts,
        packed_pieces,
        document_proofs,
        resampling_ranks,
        url_verdicts,
    )
}

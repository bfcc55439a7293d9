"""Tests for handling invalid UTF-8 text. All malformed samples are synthetic."""

import pytest

from routeledger.llm.chat import format_chats
from routeledger.llm.decontamination import find_contamination
from routeledger.llm.extraction import extract_main_text
from routeledger.llm.fingerprints import fingerprint_documents
from routeledger.llm.inputs import load_tokenizer
from routeledger.llm.jobs import COUNTING_TOKENIZER, PACKING_TOKENIZER
from routeledger.llm.packing import pack_documents
from routeledger.llm.quality import score_quality
from routeledger.llm.resampling import importance_ranks
from routeledger.llm.secret_scan import redact_secrets, scan_secrets
from routeledger.llm.simhash import near_duplicate_classes
from routeledger.llm.token_counts import count_tokens
from routeledger.llm.toxicity import score_toxicity
from routeledger.llm.url_filter import classify_urls, create_rules_table
from tests.support import collect_sorted_rows

MALFORMED_UTF8_SAMPLES = [
    b"caf\xe9 \xff token=made-up-value",
    b"cut in a letter \xe2\x82",
    b"sound",
]
OPERATORS = {
    "toxicity": score_toxicity,
    "simhash": near_duplicate_classes,
    "fingerprints": fingerprint_documents,
    "chat": lambda docs: format_chats(
        docs.selectExpr("1L AS conv_id", "doc_id AS turn", "text AS role", "text")
    ),
    "quality": lambda docs: score_quality(docs, docs),
    "extraction": lambda docs: extract_main_text(
        docs.selectExpr("doc_id AS page_id", "'//host' AS url", "text AS html")
    ),
    "secret_scan": scan_secrets,
    "redaction": redact_secrets,
    "decontamination": lambda docs: find_contamination(
        docs, docs.toDF("item_id", "text")
    ),
    "token_counts": lambda docs: count_tokens(docs, load_tokenizer(COUNTING_TOKENIZER)),
    "packing": lambda docs: pack_documents(docs, load_tokenizer(PACKING_TOKENIZER)),
    "resampling": lambda docs: importance_ranks(docs, docs.filter("doc_id = 0")),
    "url_filter": lambda docs: classify_urls(
        docs.selectExpr("doc_id AS page_id", "concat('http://host/', text) AS url"),
        create_rules_table(docs.sparkSession, [("host", "/caf", "block")]),
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_invalid_utf8_is_decoded_as_replacement_character(spark, name):
    def run_operator(texts):
        raw_df = spark.createDataFrame(
            list(enumerate(texts)), "doc_id long, text binary"
        )
        return collect_sorted_rows(
            OPERATORS[name](raw_df.selectExpr("doc_id", "string(text) AS text"))
        )

    assert run_operator(MALFORMED_UTF8_SAMPLES) == run_operator(
        text.decode(errors="replace").encode() for text in MALFORMED_UTF8_SAMPLES
    )

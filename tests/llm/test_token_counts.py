"""Tests for encoding parity with the tokenizer libraries and for the token count cache."""

import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from routeledger.llm.encoding import TokenizerFile
from routeledger.llm.inputs import load_tokenizer
from routeledger.llm.jobs import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    document_token_counts,
)
from routeledger.llm.token_counts import count_tokens
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_documents,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import list_data_files, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\r\t.,'!<1sdéΣİ\u0301\u00a0\u2003\u3000\x85\x1c\x00😀",
    *("  ", "word", "'ll", "<|endoftext|>"),
]


@cache
def encoder(name):
    return load_tokenizer(name).encoder()


def encode_token_ids(encode, texts):
    return [np.frombuffer(ids, "<u4").tolist() for ids in encode(texts).to_pylist()]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
@settings(deadline=None, database=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text()
    )
)
def test_per_word_encoding_matches_library_token_ids(library_ids, name, texts):
    batch = pa.array(["sliced off", *texts], pa.string())[1:]
    assert encode_token_ids(encoder(name), batch) == [
        library_ids(name, text) for text in texts
    ]


def test_position_dependent_tokenizer_encodes_whole_texts(library_ids, tmp_path):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], COUNTING_TOKENIZER).read_text()
    prefix_space_json = tokenizer_json.replace(" false", "false").replace(
        '_space":false', '_space":true'
    )
    (tmp_path / "spaced.json").write_text(prefix_space_json)
    encode = TokenizerFile(tmp_path / "spaced.json").encoder()
    assert encode_token_ids(encode, pa.array(["a.\nb"])) == [
        library_ids(COUNTING_TOKENIZER, " a.\nb")
    ]


def test_counts_edge_case_documents_without_truncation(spark, library_ids):
    tokenizer = load_tokenizer(COUNTING_TOKENIZER)
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, make_edge_case_documents())),
        tokenizer,
    )
    assert collect_sorted_rows(counts_df) == sort_rows(
        (i, len((text or "").encode()), len(library_ids(COUNTING_TOKENIZER, text)))
        for i, text in make_edge_case_documents()
    )
    assert count_tokens(documents(spark, []), tokenizer).count() == 0


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, store_dir):
    def get_token_counts(name, *texts, **options):
        docs_df = documents(spark, enumerate(texts))
        counts_df = count_tokens(docs_df, load_tokenizer(name), store_dir, **options)
        return [n for _, n in collect_sorted_rows(counts_df, "doc_id", "n_tokens")]

    assert get_token_counts(COUNTING_TOKENIZER, "one two", "one two", None, "") == [
        2,
        2,
        0,
        0,
    ]
    cache_files = list_data_files(store_dir)
    assert get_token_counts(COUNTING_TOKENIZER, "ONE TWO", "", normalise=F.lower) == [
        2,
        0,
    ]
    assert list_data_files(store_dir) == cache_files
    assert get_token_counts(COUNTING_TOKENIZER, "one two", "one two three") == [2, 3]
    assert spark.read.parquet(store_dir).count() == 3

    model_file = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file)
    texts = ["one two", "12345"]
    assert get_token_counts("piece_bpe_32k.model", *texts) == list(
        map(len, model.encode(texts))
    )
    assert spark.read.parquet(store_dir).count() == 5


def test_sample_corpus_token_counts_match_library(spark, sample_dir, library_ids):
    texts = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    sizes = [
        (i, len(t.encode()), len(library_ids(COUNTING_TOKENIZER, t))) for i, t in texts
    ]
    expected = sorted((*row, row[-1] > 512) for row in sizes)
    assert collect_sorted_rows(document_token_counts(spark, sample_dir)) == expected

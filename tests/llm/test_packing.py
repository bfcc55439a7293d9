"""Tests for the sum-of-squares bin packing heuristic and packed sequence round trips."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from routeledger.llm.inputs import load_tokenizer
from routeledger.llm.jobs import PACKING_TOKENIZER, packed_pieces
from routeledger.llm.packing import (
    OpenWindows,
    PackingConfig,
    Piece,
    pack,
    pack_documents,
)
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def run_packing(lengths, **settings):
    pieces = (
        Piece(i, length, 0, bytes(4 * length)) for i, length in enumerate(lengths)
    )
    return list(pack(pieces, PackingConfig(**settings)))


def test_best_level_minimises_sum_of_squares():
    rng, window_size = random.Random(1), 12
    for _ in range(300):
        levels = rng.choices(range(1, window_size), k=rng.randrange(15))
        length = rng.randint(1, window_size)
        windows = OpenWindows(window_size)
        for level in levels:
            windows.put([], level)

        def compute_cost(level):
            counts = Counter([*levels, level + length]) - Counter([level])
            return sum(count**2 for fill, count in counts.items() if fill < window_size)

        candidates = sorted(
            (level for level in {0, *levels} if level + length <= window_size),
            reverse=True,
        )
        assert windows.best_level(length) == min(candidates, key=compute_cost)


def reference_packing(doc_lengths, window_size):
    """Pack (doc_id, length) pairs by evaluating the sum of squares for every open window."""
    windows = []

    def get_fill(window):
        return sum(length for *_, length in window)

    for doc_id, doc_length in doc_lengths:
        for start in range(0, doc_length, window_size):
            piece = doc_id, start, min(window_size, doc_length - start)

            def compute_cost(candidate):
                levels = [get_fill(w) for w in windows if w is not candidate] + [
                    get_fill([*candidate, piece])
                ]
                return sum(
                    count**2
                    for fill, count in Counter(levels).items()
                    if fill < window_size
                )

            candidates = [
                w
                for w in [*reversed(windows), []]
                if get_fill(w) + piece[2] <= window_size
            ]
            best = min(
                candidates, key=lambda window: (compute_cost(window), -get_fill(window))
            )
            windows = [window for window in windows if window is not best] + [
                [*best, piece]
            ]
    return sorted(windows)


def test_pack_documents_matches_reference(spark, library_ids):
    docs = documents(
        spark, [(i, prose(i, i * i % 47)) for i in range(150)]
    ).repartition(1)
    sorted_rows = docs.orderBy(F.xxhash64("doc_id")).collect()
    doc_lengths = [
        (doc_id, len(library_ids(PACKING_TOKENIZER, text)) + 1)
        for doc_id, text in sorted_rows
    ]
    no_gap_fill_config = PackingConfig(window=64, max_gap=64)
    sequences = pack_documents(
        docs, load_tokenizer(PACKING_TOKENIZER), no_gap_fill_config
    ).collect()
    windows = [
        [tuple(piece[:3]) for piece in sequence.pieces] for sequence in sequences
    ]
    assert sorted(windows) == reference_packing(doc_lengths, 64)


def test_documents_with_complementary_lengths_are_not_split():
    windows = run_packing([6, 7, 4, 3, 25, 5], window=10)
    assert sorted([len(piece) for piece in window] for window in windows) == [
        [5, 5],
        [6, 4],
        [7, 3],
        [10],
        [10],
    ]


@pytest.mark.parametrize("max_open", [3, 1000])
def test_splits_documents_too_long_to_share_a_window(max_open):
    windows = run_packing([51] * 200, window=100, max_gap=2, max_open=max_open)
    fill_levels = sorted(sum(map(len, window)) for window in windows)
    assert (
        sum(fill_levels) == 51 * 200 and 98 <= fill_levels[1] and fill_levels[-1] <= 100
    )


def test_every_token_of_edge_case_rows_is_packed_exactly_once(spark, library_ids):
    docs = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    tokenizer = load_tokenizer(PACKING_TOKENIZER)
    config = PackingConfig(window=500, pad_id=7)
    actual = Counter()
    for sequence in pack_documents(docs, tokenizer, config).collect():
        ids, position = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            assert offset == position
            position += length
            actual.update(
                (doc_id, doc_tokens, *pair)
                for pair in enumerate(ids[offset:position], start)
            )
        assert position == sequence.n_tokens
        assert ids[position:] == (
            [] if position.bit_count() == 1 else [7] * (500 - position)
        )
    encoded = [
        (i, [*library_ids(PACKING_TOKENIZER, text), 2])
        for i, text in make_edge_case_documents()
    ]
    assert actual == Counter(
        (i, len(ids), *pair) for i, ids in encoded for pair in enumerate(ids)
    )
    assert pack_documents(documents(spark, []), tokenizer).count() == 0


def test_sample_corpus_is_packed_densely_without_shuffle(
    spark, sample_dir, library_ids
):
    texts = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ids_by_doc = {
        i: np.array([*library_ids(PACKING_TOKENIZER, text), 2], "<u4")
        for i, text in texts
    }
    manifest = packed_pieces(spark, sample_dir)
    doc_offsets = defaultdict(int)
    fill_levels = defaultdict(int)
    for piece in sorted(manifest.collect()):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
        fill_levels[piece.sequence_id] += piece.length
    assert doc_offsets == {i: len(token_ids) for i, token_ids in ids_by_doc.items()}
    assert max(fill_levels.values()) <= 4096 and sum(
        fill_levels.values()
    ) > 0.99 * 4096 * len(fill_levels)
    assert "Exchange" not in get_physical_plan(manifest)

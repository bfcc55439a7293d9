"""Helpers for building small synthetic test corpora."""

import random
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo".split()
WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]

# Column names used internally by the operators, which may collide with a caller's columns.
CONFLICTING_COLUMNS = (
    "document",
    "document_",
    "score",
    "rating",
    "profile",
    "label",
    "node",
    "root",
    "fingerprint",
    "words",
    "position",
    "shingle",
    "window",
    "spans",
    "n_tokens",
    "start",
    "ids",
    "host",
    "paths",
    "part",
    "turns",
    "conversation",
    "count",
    "a.b",
)


def prose(seed, n_words=120):
    """Generate sentences and lines of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = rng.choices(WORDS, k=n_words)
    sentences = (
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def make_edge_case_documents():
    """Return rows with null, empty and very long texts, null and duplicate IDs, and a duplicate row."""
    return [
        (1, prose(1)),
        (1, prose(1)),
        (1, prose(2)),
        (2, None),
        (3, ""),
        (4, " \n\t "),
        (None, prose(3)),
        (None, None),
        (-(2**63), "Één 😀 ΟΔΟΣ İ \x00 e\u0301\u00a0x"),
        (2**63 - 1, prose(4, 70_000)),
        (5, "x" * 20_000),
    ]


def documents(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS))


def read_stored_rows(data_dir, table_name, *columns):
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def sort_rows(rows):
    """The order of `tests.support.rows_of`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )

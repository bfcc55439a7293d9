"""Homomorphic fingerprints of the multiset of a text's paragraphs.

Each paragraph is hashed to a vector of 64 lanes, and a fingerprint is the sum of these vectors
modulo 2 ** 32 (after Bellare and Micciancio, "A New Paradigm for Collision-free Hashing", 1997).
Fingerprints ignore paragraph order but count duplicates, and can be updated incrementally by
adding or subtracting the changed paragraphs without reading the rest.

Each paragraph contributes a small signed odd integer to each lane. The sum is therefore also a
random projection of the paragraph counts, which `tanimoto_similarity` uses to estimate the overlap
of two texts. Accidental collisions are negligible, but the hash is not secure against an adversary.

A fingerprint is an array of longs, and only built-in Spark expressions are used.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeledger.functions import ColumnOrName
from routeledger.llm.documents import document_key, whole_text
from routeledger.llm.succession import KEYS_PER_RANGE, with_next_document

LANES = 64
_MODULUS = 2**32


def from_hex(hex_string: ColumnOrName) -> Column:
    """Parse a hex string into an array of longs, eight digits per element."""
    groups = F.regexp_extract_all(hex_string, F.lit(".{8}"), 0)
    return F.transform(groups, lambda group: F.conv(group, 16, 10).cast("long"))


def to_hex(fingerprint: ColumnOrName) -> Column:
    groups = F.transform(fingerprint, lambda lane: F.lpad(F.hex(lane), 8, "0"))
    return F.lower(F.array_join(groups, ""))


def _digest_bytes(paragraph: Column) -> Column:
    def unpack_bytes(word: Column) -> Column:
        return F.array(
            *(F.shiftright(word, bits).bitwiseAND(255) for bits in (24, 16, 8, 0))
        )

    return F.flatten(F.transform(from_hex(F.sha2(paragraph, 512)), unpack_bytes))


def _wrap_uint32(lane: Column) -> Column:
    return lane.bitwiseAND(_MODULUS - 1)


def multiset_hash(text: ColumnOrName) -> Column:
    """Compute the fingerprint of a text's non-empty lines. Null or empty text yields all zeros."""

    def add(acc: Column, paragraph: Column) -> Column:
        return F.zip_with(
            acc, _digest_bytes(paragraph), lambda lane, byte: lane + 2 * byte - 255
        )

    paragraphs = F.array_remove(F.split(whole_text(text), "\n"), "")
    zeros = F.array_repeat(F.lit(0).cast("long"), LANES)
    return F.transform(F.aggregate(paragraphs, zeros, add), _wrap_uint32)


def insert_paragraphs(fingerprint: ColumnOrName, text: ColumnOrName) -> Column:
    """Return the fingerprint after inserting the paragraphs of `text` anywhere in the document."""
    return F.zip_with(
        fingerprint, multiset_hash(text), lambda lane, delta: _wrap_uint32(lane + delta)
    )


def delete_paragraphs(fingerprint: ColumnOrName, text: ColumnOrName) -> Column:
    """Return the fingerprint after deleting the paragraphs of `text` from the document."""
    return F.zip_with(
        fingerprint, multiset_hash(text), lambda lane, delta: _wrap_uint32(lane - delta)
    )


def replace_suffix(
    fingerprint: ColumnOrName,
    prefix: ColumnOrName,
    old: ColumnOrName,
    new: ColumnOrName,
) -> Column:
    """Return the fingerprint after changing the text that follows `prefix` from `old` to `new`.

    Within the prefix, only the paragraph where the change begins is rehashed.
    """
    partial_paragraph = F.substring_index(whole_text(prefix), "\n", -1)
    without_suffix = delete_paragraphs(
        fingerprint, F.concat(partial_paragraph, whole_text(old))
    )
    return insert_paragraphs(
        without_suffix, F.concat(partial_paragraph, whole_text(new))
    )


def tanimoto_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the fraction of paragraphs two texts share, from 0 to 1, to within about 0.06.

    This is the Tanimoto coefficient of their fingerprints, and is exactly 1 only if they are equal.
    """

    def to_signed(lane: Column) -> Column:
        return (_wrap_uint32(lane + _MODULUS // 2) - _MODULUS // 2).cast("double")

    def sum_over_lanes(term_fn) -> Column:
        terms = F.zip_with(
            left, right, lambda a, b: term_fn(to_signed(a), to_signed(b))
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)

    dot_product = F.greatest(sum_over_lanes(lambda a, b: a * b), F.lit(0.0))
    squared_distance = sum_over_lanes(lambda a, b: (a - b) ** 2)
    return F.coalesce(
        F.try_divide(dot_product, dot_product + squared_distance), F.lit(1.0)
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and the `fingerprint` of its full text, without a shuffle.

    Duplicate rows and null ids get no special handling. Other columns are ignored, and empty
    input yields no rows.
    """
    return docs.select("doc_id", multiset_hash("text").alias("fingerprint"))


def compare_versions(docs: DataFrame, versions: Mapping[str, str]) -> DataFrame:
    """Compare each row's `text` with its other `versions`, a mapping of name to text column.

    Adds `fingerprint`, plus `<name>_fingerprint` and the similarity `near_<name>` for each version.
    Existing columns with these names are overwritten. Null text is treated as empty.
    """
    hash_cols = {
        f"{name}_fingerprint": multiset_hash(column)
        for name, column in versions.items()
    }
    return docs.withColumns(
        {"fingerprint": multiset_hash("text"), **hash_cols}
    ).withColumns(
        {
            f"near_{name}": tanimoto_similarity("fingerprint", f"{name}_fingerprint")
            for name in versions
        }
    )


def compare_with_next(
    docs: DataFrame,
    prefix_length: Callable[[Column], Column] = lambda n_chars: F.lit(0),
    keys_per_range: int = KEYS_PER_RANGE,
) -> DataFrame:
    """Compare each document with the next in id order, such as consecutive revisions of a page.

    Returns `doc_id`, `text`, `n_chars`, `fingerprint`, the similarity `near_next`, and
    `next_opening`: a prefix of the next text, whose length in characters is `prefix_length` applied
    to the current text's length. Each text is hashed once.

    The last document wraps around to the first, so a single document is compared with itself. Null
    ids sort first, and ties on id are broken by text hash. Duplicate rows count as one document,
    but each produces an output row. Null text is treated as empty, other columns are ignored, and
    empty input yields no rows.
    """

    def build_next_columns(n_chars: Column) -> dict[str, Column]:
        return {
            "next_opening": F.left("text", n_chars),
            "next_fingerprint": F.col("fingerprint"),
        }

    texts = docs.select(document_key(), whole_text().alias("text"))
    fingerprinted = texts.withColumn("fingerprint", multiset_hash("text"))
    prefix_chars = prefix_length(F.length("text")).cast("int")
    return with_next_document(
        fingerprinted, prefix_chars, build_next_columns, keys_per_range
    ).select(
        "document.doc_id",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "fingerprint",
        tanimoto_similarity("fingerprint", "next_fingerprint").alias("near_next"),
        "next_opening",
    )


def fingerprint_groups(fingerprints: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute one `fingerprint` over all paragraphs in each group, such as a source or a corpus.

    Use it to check whether two copies contain the same text, regardless of ordering or document
    boundaries. Rows are partially aggregated within each task, so groups may be of any size.
    """
    lanes = (F.col("fingerprint")[lane].cast("decimal(20,0)") for lane in range(LANES))
    sums = ((F.zeroifnull(F.sum(lane)) % _MODULUS).cast("long") for lane in lanes)
    return fingerprints.groupBy(*keys).agg(F.array(*sums).alias("fingerprint"))

"""Detect near duplicates using SimHash and multi-index hashing.

Fingerprints are split into segments. Two fingerprints within Hamming distance d differ by at most
d // segments bits in at least one segment, so it is enough to probe a small Hamming ball around
each segment and verify the full distance of each candidate (Norouzi et al., "Fast Search in Hamming
Space with Multi-Index Hashing", 2012). The search is exact. Two 32-bit segments keep random
collisions to a handful even among tens of billions of fingerprints.

Only distinct fingerprints are searched, so exact duplicates add no search cost.

Tables that grow with the corpus use sort-merge joins. Spark estimates their size from compressed
files and would otherwise build a broadcast many times that size on the driver.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeledger.llm.batches import batched_udf
from routeledger.llm.documents import document_key, prune_to_documents, whole_text
from routeledger.llm.forests import component_roots
from routeledger.operators.joins import join_lookup
from routeledger.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_SEGMENTS = 2
_SEGMENT_BITS = 64 // _SEGMENTS
_SHINGLES_PER_BATCH = 65_536


def simhash(data: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bitwise majority of a text's XXH64 shingle hashes as a signed long (ties give 0).

    Words are split on ASCII whitespace, and A-Z are lowercased. Text with fewer than
    `shingle_words` words is a single shingle, and text with no words returns 0.
    """
    words = data.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def _bucket_keys(fingerprint: Column) -> Column:
    """Return one bucket key per fingerprint segment: the segment index followed by its bits."""
    keys = (
        F.shiftrightunsigned(fingerprint, segment * _SEGMENT_BITS).bitwiseAND(
            2**_SEGMENT_BITS - 1
        )
        + (segment << _SEGMENT_BITS)
        for segment in range(_SEGMENTS)
    )
    return F.array(*keys)


def _hamming_ball_masks(radius: int) -> Iterator[int]:
    for distance in range(radius + 1):
        for bits in combinations(range(_SEGMENT_BITS), distance):
            yield sum(1 << bit for bit in bits)


def neighbourhoods(
    nodes: DataFrame, max_distance: int, tile_size: int = 256
) -> DataFrame:
    """Return partial adjacency lists (`near`) per fingerprint (`node`) that cover every edge.

    Skewed buckets are salted into tiles of about `tile_size` fingerprints, and each probe joins to
    all of a bucket's tiles. This keeps rows small and lets AQE split a hot bucket across tasks.
    """
    entries = nodes.select("node", F.explode(_bucket_keys(F.col("node"))).alias("slot"))
    tile_counts = entries.groupBy("slot").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    bucket_index = (
        entries.join(
            materialize(tile_counts.filter("tiles > 1"), "crowded-slots"),
            "slot",
            "left",
        )
        .groupBy("slot", F.pmod(F.xxhash64("node"), F.col("tiles")))
        .agg(F.collect_list("node").alias("members"))
    )
    # Probe each pair of buckets only once, from the higher key to the lower.
    flip_masks = F.lit(list(_hamming_ball_masks(max_distance // _SEGMENTS))).cast(
        "array<long>"
    )
    probes = (
        entries.withColumn("flip", F.explode(flip_masks))
        .filter("slot ^ flip <= slot")
        .selectExpr("node", "slot ^ flip AS slot")
    )

    def is_neighbour(other: Column) -> Column:
        return F.bit_count(other.bitwiseXOR(F.col("node"))).between(1, max_distance)

    # Force a sort-merge join: the planner estimates one probe per node, but each node has dozens.
    matches = probes.join(bucket_index.hint("merge"), "slot").filter(
        F.exists("members", is_neighbour)
    )
    return matches.select("node", F.filter("members", is_neighbour).alias("near"))


def _fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    simhash_udf = batched_udf(
        lambda: partial(simhash, shingle_words=shingle_words), "long"
    )
    fingerprints = docs.select(
        document_key(), simhash_udf(whole_text().cast("binary")).alias("node")
    )
    return materialize(fingerprints, "simhashes")


def _assign_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with its component `root` and its own `first` document."""
    sort_key = F.struct(F.isnull("document.doc_id").alias("lacks_id"), "document")
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min(sort_key).alias("first")), "nodes"
    )
    roots = component_roots(neighbourhoods(nodes, max_distance)).hint("merge")
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _select_representatives(components: DataFrame) -> DataFrame:
    return components.groupBy("root").agg(F.min("first")["document"].alias("document"))


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (16 hex digits) and `component_id`.

    Fingerprints within Hamming distance `max_distance` are linked, and each connected component is
    identified by its lowest `doc_id`. Null and empty texts have fingerprint 0 and are linked
    normally. Duplicate rows are preserved. Rows with a null id are also linked, and a component of
    only such rows has a null id. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = _fingerprints(docs, shingle_words)
    components = _assign_components(fingerprints, max_distance)
    component_ids = _select_representatives(components).selectExpr(
        "root", "document.doc_id AS component_id"
    )
    labelled_nodes = join_lookup(
        components.select("node", "root"), component_ids.hint("merge"), ["root"]
    )
    return fingerprints.join(labelled_nodes.hint("merge"), "node").selectExpr(
        "document.doc_id",
        "lpad(lower(hex(node)), 16, '0') AS fingerprint",
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each component of `near_duplicate_classes`.

    The row with the lowest id is kept. Null ids sort last, and ties are broken by text hash. Among
    rows with the same id and text, an arbitrary one is kept. Empty input returns no rows.
    """
    fingerprints = _fingerprints(docs, shingle_words)
    return prune_to_documents(
        docs,
        fingerprints,
        _select_representatives(_assign_components(fingerprints, max_distance)),
    )

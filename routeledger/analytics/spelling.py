"""Clustering of spelling variants in manually entered loss reasons."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeledger.functions import clean_reason, loss_cause
from routeledger.operators.components import connected_components
from routeledger.operators.filters import having
from routeledger.operators.joins import join_lookup
from routeledger.session import materialize, repartition_if_small
from routeledger.sources.dataset import Dataset


def _prefix_suffix_hashes(texts: DataFrame) -> DataFrame:
    """Hash the prefix (`before`) and suffix (`after`) around each character and insertion point.

    A substring's hash is the XOR of its character hashes, each including the character's offset
    from the start (prefixes) or end (suffixes) of the text. Cumulative XORs then produce all
    hashes in one pass, regardless of text length.
    """
    # Prepend a sentinel so the insertion point before the first character also gets a row.
    padded_text = F.concat(F.lit("^"), "text")
    chars = (
        repartition_if_small(texts.repartition("node"), "node")
        .withColumn("length", F.length(padded_text))
        .select(
            "node",
            "length",
            F.posexplode(F.split(padded_text, "")).alias("place", "letter"),
        )
    )
    forward_hash = F.xxhash64("letter", "place")
    reverse_hash = F.xxhash64("letter", F.col("length") - F.col("place"))
    text_window = Window.partitionBy("node")
    prefix_window = text_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hashes = chars.select(
        "node",
        forward_hash.alias("own"),
        F.bit_xor(forward_hash).over(prefix_window).alias("through"),
        F.bit_xor(reverse_hash)
        .over(text_window)
        .bitwiseXOR(F.bit_xor(reverse_hash).over(prefix_window))
        .alias("after"),
    )
    return hashes.selectExpr(
        "node", "explode(array(through, through ^ own)) AS before", "after"
    )


def find_single_edit_edges(texts: DataFrame) -> DataFrame:
    """Return enough (`node`, `hub`) edges to connect all rows whose `text` is one edit apart.

    Two texts are one edit apart if and only if they share a (prefix, suffix) pair. Texts sharing
    a pair are linked to the minimum node among them, which avoids pairwise comparisons.
    """
    hashes = _prefix_suffix_hashes(texts)
    shared_hashes = (
        hashes.groupBy("before", "after")
        .agg(F.min("node").alias("hub"), F.count("*").alias("texts"))
        .filter("texts > 1")
    )
    return hashes.join(shared_hashes, ["before", "after"]).select("node", "hub")


def reason_spelling_groups(
    spark: SparkSession, data_dir: str, min_length: int = 5
) -> DataFrame:
    """Map each loss cause to the most frequent spelling reachable through single-character edits.

    Causes shorter than `min_length` are not clustered, since one edit can produce another word.
    """
    reasons = having(Dataset(spark, data_dir)["trips"], "reason")
    cause = loss_cause(clean_reason("reason")).alias("cause")
    cause_counts = (
        reasons.groupBy(cause)
        .agg(F.count("*").alias("trip_count"))
        .filter("cause != ''")
    )
    # Frequent spellings sort first and become hubs, so most edges already point to a root.
    node = F.struct(
        (-F.col("trip_count")).alias("rarity"), F.unhex(F.md5("cause")).alias("digest")
    )
    causes = materialize(cause_counts.withColumn("node", node), "causes")

    texts = causes.selectExpr("node", "cause AS text").filter(
        F.length("text") >= min_length
    )
    roots = connected_components(find_single_edit_edges(texts))
    members = causes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    groups = members.groupBy("root").agg(
        F.min(F.struct("node.rarity", "cause"))["cause"].alias("main_cause"),
        F.count("*").alias("group_causes"),
        F.sum("trip_count").alias("group_trips"),
    )
    return join_lookup(members, groups, ["root"]).drop("root", "node")

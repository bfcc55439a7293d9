"""Build a table's Merkle manifest: one root hash for all rows and a short inclusion proof per row.

Each group's rows are the leaves of one tree, and the groups' subroots are the leaves of another.
Each level is a pivot on child slot: conditional aggregates spread each parent's children into
`fanout` columns. The parent is the hash of these columns, and a child's siblings are the same
columns excluding its own.

Levels are processed in tiers. A tier partitions every tree into blocks of about a thousand nodes,
so all pivots within a block share one shuffle of digests. A billion leaves need three tiers, no
task has to process a whole group, and texts and completed proofs are never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeledger.functions import ColumnOrName, total
from routeledger.operators.joins import join_lookup
from routeledger.operators.ordering import running_sums
from routeledger.session import materialize

_BLOCK_KEYS = ["tree", "block"]


@dataclass(frozen=True)
class TreeLayout:
    """Tree settings: the `fields` hashed into each leaf, the sort `key` and the `group` column.

    A parent has up to `fanout` children. `block_nodes` sizes the tiers and does not affect digests.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    group: str = "lang"
    fanout: int = 2
    block_nodes: int = 1024

    def __post_init__(self):
        if not 2 <= self.fanout <= self.block_nodes:
            raise ValueError(
                "a parent needs at least two children, and they must fit in a block"
            )

    def leaf(self) -> Column:
        """Hash a row's fields, encoding each as `<byte length>:<text>`, or `-` if null."""
        values = (F.col(name).cast("string") for name in self.fields)
        length_prefixed = (
            F.concat(F.octet_length(value), F.lit(":"), value) for value in values
        )
        return _hash(*(F.coalesce(field, F.lit("-")) for field in length_prefixed))


def _hash(*parts: ColumnOrName) -> Column:
    """Return the SHA-256 hex digest of the concatenated non-null parts."""
    return F.sha2(F.concat_ws("", *parts), 256)


def root_from_proof(leaf: ColumnOrName, proof: ColumnOrName = "proof") -> Column:
    """Recompute the root hash from a leaf and its proof. Return null for a null leaf."""

    def hash_with_siblings(node: Column, step: Column) -> Column:
        return F.sha2(F.concat(step["left"], node, step["right"]), 256)

    return F.aggregate(proof, leaf, hash_with_siblings)


def proof_digest(proof: ColumnOrName = "proof") -> Column:
    """Hash all the siblings in a proof, ordered from leaf to root and left to right."""
    return _hash(F.transform(proof, lambda step: F.concat(step["left"], step["right"])))


@dataclass(frozen=True)
class _Tier:
    """Consecutive `levels` of every tree, over rows with `tree`, `index`, `width` and `node` columns.

    A tree already reduced to one node passes through the remaining levels unchanged.
    """

    fanout: int
    levels: int

    def tops(self, nodes: DataFrame) -> DataFrame:
        """Compute the root of each block, which becomes an input node of the next tier."""
        df = self._in_blocks(nodes)
        for level in range(self.levels):
            pivoted = df.groupBy(*self._run(level), "width").agg(
                *(child.alias(name) for name, child in self._children(level).items())
            )
            df = pivoted.withColumn("node", self._parent(level))
        width = F.expr(f"(width - 1) DIV {self.fanout**self.levels} + 1").alias("width")
        return df.select("tree", F.col("block").alias("index"), width, "node")

    def proofs(self, nodes: DataFrame, parent_proofs: DataFrame) -> DataFrame:
        """Derive each node's `proof`, `subroot` and `root` from those of the tier above.

        The pivots use window functions here and all share a single sort.
        """
        df = self._in_blocks(nodes)
        for level in range(self.levels):
            sibling_window = Window.partitionBy(*self._run(level))
            pivoted = df.withColumns(
                {
                    name: child.over(sibling_window)
                    for name, child in self._children(level).items()
                }
            )
            df = pivoted.withColumns(
                {f"step_{level}": self._siblings(level), "node": self._parent(level)}
            )
        steps = F.array_compact(
            F.array(*(f"step_{level}" for level in range(self.levels)))
        )
        block_proofs = parent_proofs.selectExpr(
            "tree", "index AS block", "proof", "subroot", "root"
        )
        return df.join(block_proofs, _BLOCK_KEYS).select(
            *(name for name in nodes.columns if name != "node"),
            F.concat(steps, "proof").alias("proof"),
            "subroot",
            "root",
        )

    def _in_blocks(self, nodes: DataFrame) -> DataFrame:
        slots = (
            f"index DIV {self.fanout**level} % {self.fanout} AS slot_{level}"
            for level in range(self.levels)
        )
        block = f"index DIV {self.fanout**self.levels} AS block"
        return (
            nodes.selectExpr("*", block)
            .repartition(*_BLOCK_KEYS)
            .selectExpr("*", *slots)
        )

    def _run(self, level: int) -> list[str]:
        """Return the grouping columns shared by the children of one parent."""
        return [
            *_BLOCK_KEYS,
            *(
                f"slot_{upper_level}"
                for upper_level in range(self.levels - 1, level, -1)
            ),
        ]

    def _children(self, level: int) -> dict[str, Column]:
        return {
            f"child_{slot}": F.expr(f"max(if(slot_{level} = {slot}, node, NULL))")
            for slot in range(self.fanout)
        }

    def _is_needed(self, level: int) -> Column:
        return F.col("width") > self.fanout**level

    def _parent(self, level: int) -> Column:
        children = (f"child_{slot}" for slot in range(self.fanout))
        return F.when(self._is_needed(level), _hash(*children)).otherwise(
            F.col("child_0")
        )

    def _siblings(self, level: int) -> Column:
        def concat_siblings(comparison: str) -> Column:
            siblings = (
                F.expr(f"if({slot} {comparison} slot_{level}, child_{slot}, NULL)")
                for slot in range(self.fanout)
            )
            return F.concat_ws("", *siblings)

        step = F.struct(
            concat_siblings("<").alias("left"), concat_siblings(">").alias("right")
        )
        return F.when(self._is_needed(level), step)


class _Forest:
    """The materialized tiers of a set of trees, from indexed `leaves` to their roots in `tops`."""

    def __init__(self, nodes: DataFrame, order_by: Sequence[str], layout: TreeLayout):
        numbered = running_sums(nodes, ["tree"], order_by, {"number": F.lit(1)})
        indexed = numbered.selectExpr(
            *nodes.columns, "number - 1 AS index", "number_total AS width"
        )
        self.leaves = self.tops = materialize(indexed, "merkle-leaves")
        self._tiers: list[tuple[_Tier, DataFrame]] = []
        max_width = self.leaves.agg(F.max("width")).first()[0] or 1
        while max_width > 1 or not self._tiers:
            levels = 1
            while layout.fanout**levels < min(
                max_width, layout.block_nodes // layout.fanout + 1
            ):
                levels += 1
            tier = _Tier(layout.fanout, levels)
            self._tiers.append((tier, self.tops))
            self.tops = materialize(tier.tops(self.tops), "merkle-tier")
            max_width = -(-max_width // layout.fanout**levels)

    def proofs(self, leaves: DataFrame, parent_proofs: DataFrame) -> DataFrame:
        """Propagate proofs from the tree roots down to `leaves`, which may have extra columns."""
        (leaf_tier, _), *upper_tiers = self._tiers
        for tier, nodes in reversed(upper_tiers):
            parent_proofs = tier.proofs(nodes, parent_proofs)
        return leaf_tier.proofs(
            leaves, materialize(parent_proofs, "merkle-block-proofs")
        )


def _null_safe_key(df: DataFrame, col_name: str) -> Column:
    """Wrap a column in a struct, which is never null, for use as a null-safe join key."""
    return F.struct(col_name).cast(
        f"struct<value {dict(df.select(col_name).dtypes)[col_name]}>"
    )


class Manifest:
    """A table's Merkle trees, built in a single table scan and materialized to shared storage.

    Every row is a leaf, including duplicates. Leaves are sorted by key within each group and groups
    by value, both ascending with nulls first; key ties are broken by leaf hash. Null and empty
    fields hash differently, texts are hashed in full, and columns outside the layout are ignored.
    An empty table has no proofs, and its root is None.
    """

    def __init__(self, df: DataFrame, layout: TreeLayout = TreeLayout()):
        self.layout = layout
        # A unique id lets duplicate rows be split across range partitions like any other rows.
        leaves = self._leaves_of(df).withColumn("copy", F.monotonically_increasing_id())
        self._groups = _Forest(
            materialize(leaves, "row-hashes"), ["key", "node", "copy"], layout
        )
        subroots = self._groups.tops.selectExpr("0 AS tree", "tree AS group", "node")
        self._whole = _Forest(subroots, ["group"], layout)

    def root(self) -> str | None:
        root_row = self._whole.tops.first()
        return root_row and root_row.node

    def subroots(self) -> DataFrame:
        """Return each group's `subroot`, for comparing two tables group by group."""
        group = F.col("tree.value").alias(self.layout.group)
        return self._groups.tops.select(group, F.col("node").alias("subroot"))

    def proofs(self) -> DataFrame:
        """Return the key, `leaf`, `subroot`, `root` and `proof` of each row.

        A proof has one step per level, containing the `left` and `right` sibling hashes.
        """
        return self._proofs(self._groups.leaves)

    def verify(self, replica_df: DataFrame) -> DataFrame:
        """Verify each proof against the row with the same key in a replica of the table.

        Adds `folded_root`, recomputed from that row, and `verified`, true if it equals the root.
        For duplicate keys, an unchanged row is used if there is one, otherwise the row with the
        smallest leaf hash. A key missing from the replica has a null `folded_root` and fails
        verification. Added rows have no proof; use `changes_since` on the replica's manifest to
        list them.
        """
        replica_hashes = materialize(
            self._leaves_of(replica_df).select("key", "node"), "copy-hashes"
        )
        unchanged = replica_hashes.distinct().withColumn("unchanged", F.col("node"))
        min_hashes = replica_hashes.groupBy("key").agg(F.min("node").alias("least"))
        candidates = join_lookup(self._groups.leaves, unchanged, ["key", "node"])
        candidates = join_lookup(candidates, min_hashes, ["key"]).select(
            *self._groups.leaves.columns,
            F.coalesce("unchanged", "least").alias("tried"),
        )
        recomputed = self._proofs(candidates, "tried").withColumn(
            "folded_root", root_from_proof("tried")
        )
        return recomputed.drop("tried").withColumn(
            "verified", F.expr("folded_root <=> root")
        )

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Count `rows_added` and `rows_removed` per key since a manifest with the same layout.

        An updated row counts as one of each, and duplicates are counted. Neither table is
        rescanned, and groups with an unchanged subroot are skipped.
        """
        subroots, previous_subroots = (
            manifest._groups.tops.select("tree", "node")
            for manifest in (self, previous)
        )
        unchanged = materialize(
            subroots.intersect(previous_subroots).select("tree"), "unchanged-groups"
        )
        signed_leaves = self._groups.leaves.selectExpr(
            "tree", "key", "node", "1 AS sign"
        ).union(previous._groups.leaves.selectExpr("tree", "key", "node", "-1"))
        grouped = signed_leaves.join(unchanged, "tree", "anti").groupBy("key", "node")
        deltas = grouped.agg(F.sum("sign").alias("gain"))
        delta = F.col("gain")
        return (
            deltas.filter(delta != 0)
            .groupBy(F.col("key.value").alias(self.layout.key))
            .agg(
                total(delta, delta > 0).alias("rows_added"),
                total(-delta, delta < 0).alias("rows_removed"),
            )
        )

    def _leaves_of(self, df: DataFrame) -> DataFrame:
        return df.select(
            _null_safe_key(df, self.layout.group).alias("tree"),
            _null_safe_key(df, self.layout.key).alias("key"),
            self.layout.leaf().alias("node"),
        )

    def _proofs(self, leaves: DataFrame, *extra_cols: str) -> DataFrame:
        empty_proof = F.array().cast("array<struct<left string, right string>>")
        root = self._whole.tops.withColumns(
            {"proof": empty_proof, "subroot": F.col("node"), "root": F.col("node")}
        )
        group_proofs = self._whole.proofs(
            self._whole.leaves.withColumn("own", F.col("node")), root
        )
        subroot_proofs = group_proofs.selectExpr(
            "group AS tree", "0L AS index", "proof", "own AS subroot", "root"
        )
        leaf_proofs = self._groups.proofs(
            leaves.withColumn("leaf", F.col("node")), subroot_proofs
        )
        key = F.col("key.value").alias(self.layout.key)
        return leaf_proofs.select(key, "leaf", "subroot", "root", "proof", *extra_cols)

"""Deduplication of cumulative chat log snapshots, and rendering of the result for training.

A service that logs every request stores a new snapshot each time a chat grows, so training on the
raw log would repeat the early turns. This module computes a rolling hash for every prefix of every
conversation. A conversation whose full hash matches a proper prefix of another is an earlier
snapshot, and is removed with an anti-join.

Turns are hashed and rendered in parts of bounded size, which are merged only at the end. Only
built-in Spark operations are used, and the text of a typical conversation is shuffled once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeledger.llm.documents import sanitize_utf8, whole_text
from routeledger.operators.ordering import running_sums
from routeledger.session import materialize

TURNS_PER_PART = 1_000

_TURN_SORT_KEYS = ("is_unnumbered", "turn", "role", "opening", "digest")
_TEXT_PREFIX_LENGTH = 8


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as `opening`, the role, a newline, the text, `closing` and a newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def heading(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), self._defused(turn["role"]), F.lit("\n"))

    def body(self, turn: Column) -> Column:
        return F.concat(self._defused(turn["text"]), F.lit(self.closing))

    def _defused(self, text: Column) -> Column:
        """Escape template markers in logged text with a space, to prevent turn injection."""
        for marker in filter(None, (self.opening, self.closing)):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


CHAT_ML = ChatTemplate()


def _digest(*columns: Column) -> Column:
    return F.unhex(F.substring(F.sha2(F.concat(*columns), 256), 1, 32))


def _part_key(conv_id: Column, part: Column, id_type: str) -> Column:
    """Build a non-null join key for a conversation part that needs no cast once materialized."""
    return (
        F.struct(conv_id, part)
        .cast(f"struct<conv_id {id_type}, part int>")
        .alias("place")
    )


def _assign_parts(
    turns_df: DataFrame, turns_per_part: int, id_type: str
) -> tuple[DataFrame, bool]:
    """Return the turns with a `digest` and part key (`place`), and whether any chat was split."""
    role = F.coalesce(sanitize_utf8("role"), F.lit("unknown"))
    turns_df = turns_df.select(
        F.struct("conv_id").alias("conversation"),
        F.isnull("turn").alias("is_unnumbered"),
        F.col("turn").cast("long"),
        _digest(F.length(role), F.lit(":"), role, whole_text()).alias("digest"),
        role.alias("role"),
        F.substring(whole_text(), 1, _TEXT_PREFIX_LENGTH).alias("opening"),
        whole_text().alias("text"),
    )
    counts_df = turns_df.groupBy("conversation").count()
    long_chats_df = materialize(
        counts_df.filter(F.col("count") > turns_per_part), "long-conversations"
    )
    assigned_df = turns_df.withColumn("part", F.lit(0))
    if has_long_chats := not long_chats_df.isEmpty():
        long_turns_df = turns_df.join(long_chats_df, "conversation", "semi").distinct()
        numbered_df = running_sums(
            long_turns_df, ["conversation"], _TURN_SORT_KEYS, {"number": F.lit(1)}
        )
        part = F.expr(f"(number - 1) DIV {turns_per_part}").alias("part")
        assigned_df = assigned_df.join(
            long_chats_df, "conversation", "anti"
        ).unionByName(numbered_df.select(*turns_df.columns, part))
    part_key = _part_key(F.col("conversation.conv_id"), F.col("part"), id_type)
    return assigned_df.withColumn("place", part_key), has_long_chats


def _collect_turns(assigned_df: DataFrame, *columns: str) -> DataFrame:
    """Collect each part's deduplicated, sorted `turns`, with their digests and `columns`."""
    sorted_turns = F.sort_array(F.collect_set(F.struct(*_TURN_SORT_KEYS, *columns)))
    return assigned_df.groupBy("place").agg(sorted_turns.alias("turns"))


def _rolling_hashes(digests: Column) -> Column:
    """Return, for each turn, a 128-bit hash of all turns up to and including it."""

    def append_hash(hashes: Column, digest: Column) -> Column:
        return F.array_append(hashes, _digest(F.element_at(hashes, -1), digest))

    initial = F.array(F.lit(b"")).cast("array<binary>")
    return F.aggregate(
        digests, initial, append_hash, lambda hashes: F.slice(hashes, 2, F.size(hashes))
    )


def _conversation_prefixes(assigned_df: DataFrame) -> DataFrame:
    """Return each conversation `prefix`, the part where it ends (`place`) and an `is_whole` flag.

    A prefix is identified by its rolling hash within its part and a hash of the preceding parts.
    """
    hashes = _rolling_hashes(F.col("turns.digest")).alias("hashes")
    hashed_df = materialize(
        _collect_turns(assigned_df).select("place", hashes), "prefix-hashes"
    )
    part_window = Window.partitionBy("place.conv_id").orderBy("place.part")
    preceding_window = part_window.rowsBetween(Window.unboundedPreceding, -1)
    part_hash = F.xxhash64("place.part", F.element_at("hashes", -1))
    history_df = hashed_df.select(
        "place",
        F.bit_xor(part_hash).over(preceding_window).alias("history"),
        F.lead("place").over(part_window).isNull().alias("is_last"),
    )
    exploded_df = hashed_df.join(history_df, "place").select(
        "*",
        F.size("hashes").alias("size"),
        F.posexplode("hashes").alias("index", "hash"),
    )
    return exploded_df.selectExpr(
        "place",
        "struct(history, hash) AS prefix",
        "is_last AND index = size - 1 AS is_whole",
    )


def _maximal_parts(prefixes_df: DataFrame, id_type: str) -> DataFrame:
    """Return part keys and copy counts of conversations that are not a proper prefix of another."""
    lowest_id = F.min(F.struct(F.isnull("place.conv_id"), "place"))["place"]
    conversations = prefixes_df.filter("is_whole").groupBy("prefix")
    conversations = conversations.agg(
        lowest_id.alias("last"), F.count("*").alias("n_copies")
    )
    proper_prefixes_df = prefixes_df.filter("NOT is_whole").select("prefix").distinct()
    parts_df = conversations.join(proper_prefixes_df, "prefix", "anti").withColumn(
        "part", F.explode(F.sequence(F.lit(0), "last.part"))
    )
    part_key = _part_key(F.col("last.conv_id"), F.col("part"), id_type)
    return parts_df.select(
        part_key, "n_copies", (F.col("last.part") > 0).alias("is_long")
    )


def _training_spans(rendered_turns: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["heading"])
        end = start + F.length(turn["body"])
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["is_trained"], appended).otherwise(acc["spans"])
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    empty_state = F.struct(F.lit(0), F.array())
    initial = empty_state.cast(
        "struct<length long, spans array<struct<start long, end long>>>"
    )
    return F.aggregate(rendered_turns, initial, add_turn, lambda acc: acc["spans"])


def _merge_parts(parts_df: DataFrame) -> DataFrame:
    """Merge rendered parts into one row per conversation, shifting spans by each part's offset."""
    running_length = F.sum(F.length("text")).over(
        Window.partitionBy("conv_id").orderBy("part")
    )

    def shift_span(span: Column) -> Column:
        return F.struct(
            *(
                (span[field] + F.col("before")).alias(field)
                for field in ("start", "end")
            )
        )

    offsets_df = parts_df.withColumn("before", running_length - F.length("text"))
    part = F.struct(
        "part", "text", F.transform("trained_spans", shift_span).alias("spans")
    )
    sorted_parts = F.sort_array(F.collect_list("placed"))
    return (
        offsets_df.withColumn("placed", part)
        .groupBy("conv_id")
        .agg(
            F.min("part").alias("part"),
            F.sum("n_turns").cast("int").alias("n_turns"),
            F.max("n_copies").alias("n_copies"),
            F.array_join(sorted_parts["text"], "").alias("text"),
            F.flatten(sorted_parts["spans"]).alias("trained_spans"),
        )
    )


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = CHAT_ML,
    turns_per_part: int = TURNS_PER_PART,
    in_parts: bool = False,
) -> DataFrame:
    """Render the conversations in `turns_df`, dropping any that are a prefix of another.

    The input needs the columns `conv_id`, `turn`, `role` and `text`. The output has `conv_id`,
    `part`, `n_turns`, `n_copies`, the rendered `text`, and `trained_spans`: the end-exclusive code
    point ranges written by the trained role. By default each conversation produces one row, part 0,
    regardless of length. If a conversation is too large for one row, set `in_parts` to emit a row
    per `turns_per_part` turns; otherwise `turns_per_part` does not affect the result.

    Conversations are compared by their ordered roles and texts, regardless of turn numbering. Among
    duplicates the lowest id is kept, and `n_copies` holds their count. Duplicate rows count once.
    Turns with the same number are ordered by role, text prefix and hash, and unnumbered turns sort
    last. Null text is treated as empty, a null role as `unknown`, and rows with a null id form one
    conversation. Other columns are ignored, and empty input produces no rows.
    """

    def render_turn(turn: Column) -> Column:
        return F.struct(
            template.heading(turn).alias("heading"),
            template.body(turn).alias("body"),
            (turn["role"] == template.trained_role).alias("is_trained"),
        )

    id_type = dict(turns_df.dtypes)["conv_id"]
    assigned_df, has_long_chats = _assign_parts(turns_df, turns_per_part, id_type)
    maximal_df = _maximal_parts(_conversation_prefixes(assigned_df), id_type)
    deduplicated_df = _collect_turns(assigned_df, "text").join(maximal_df, "place")
    lines = F.transform(
        "pieces", lambda turn: F.concat(turn["heading"], turn["body"], F.lit("\n"))
    )
    rendered_df = deduplicated_df.withColumn(
        "pieces", F.transform("turns", render_turn)
    ).select(
        "place.*",
        F.size("turns").alias("n_turns"),
        "n_copies",
        F.array_join(lines, "").alias("text"),
        _training_spans(F.col("pieces")).alias("trained_spans"),
        "is_long",
    )
    if has_long_chats and not in_parts:
        single_part_df = rendered_df.filter("NOT is_long").drop("is_long")
        return single_part_df.unionByName(_merge_parts(rendered_df.filter("is_long")))
    return rendered_df.drop("is_long")

"""Rank rows by integer keys with a distributed least-significant-digit radix sort.

Each pass is a stable counting sort on one digit. Rows are grouped into blocks by current position.
A row's next position is the number of rows with a smaller digit, plus those with the same digit in
earlier blocks, plus those with the same digit earlier in its own block (Zagha and Blelloch, "Radix
Sort for Vector Multiprocessors", 1991).

No sampling is required. For n rows, both the block count and the block size are about sqrt(n), so
no group is much larger than sqrt(n), regardless of key skew.
"""

from collections.abc import Iterator, Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeledger.session import materialize

_CELL_KEYS = ["block", "digit"]


def descending_key(key: str) -> Column:
    """Reverse a key's sort order using bitwise NOT, which unlike negation cannot overflow."""
    return F.bitwise_not(F.col(key).cast("long"))


def _key_digits(key: Column, low: int, high: int, digit_bits: int) -> Iterator[Column]:
    """Yield the digits that can vary among keys from `low` to `high`, least significant first.

    The most significant digit is relative to that of `low`, which also sorts negative keys first.
    """
    shift = 0
    while (high >> shift) - (low >> shift) >= 2**digit_bits:
        yield F.shiftright(key, shift).bitwiseAND(2**digit_bits - 1)
        shift += digit_bits
    if high >> shift > low >> shift:
        yield F.shiftright(key, shift) - (low >> shift)


def _composite_key_digits(
    keyed_df: DataFrame, n_keys: int, digit_bits: int
) -> list[Column]:
    """Return the composite key's digits, always at least one so positions become consecutive."""
    keys = [F.col("keys")[index] for index in reversed(range(n_keys))]
    key_stats = keyed_df.agg(
        *(F.struct(F.min(k), F.max(k), F.bool_or(k.isNull())) for k in keys)
    ).first()
    digits = []
    for key, (low, high, has_nulls) in zip(keys, key_stats):
        if low is not None:
            digits += _key_digits(F.coalesce(key, F.lit(low)), low, high, digit_bits)
            digits += [key.isNull()] if has_nulls else []
    return [digit.cast("long") for digit in digits or [F.lit(0)]]


def _exclusive_prefix_sum(partition_col: str, order_col: str) -> Column:
    return F.sum("count").over(
        Window.partitionBy(partition_col).orderBy(order_col)
    ) - F.col("count")


def _digit_offsets(keyed_df: DataFrame, digits: Sequence[Column]) -> DataFrame:
    """Compute the `start` offset of each `digit` in each `pass`, independent of row order."""
    exploded = keyed_df.select(F.posexplode(F.array(*digits)).alias("pass", "digit"))
    digit_counts = exploded.groupBy("pass", "digit").count()
    return digit_counts.select(
        "pass", "digit", _exclusive_prefix_sum("pass", "digit").alias("start")
    )


def _counting_sort_pass(
    df: DataFrame, digit: Column, digit_offsets: DataFrame, block_size: int
) -> DataFrame:
    bucketed = df.withColumns(
        {"digit": digit, "block": F.expr(f"position DIV {block_size}")}
    )
    # The offsets are small enough to broadcast: at most one row per digit value.
    cells = (
        bucketed.groupBy(*_CELL_KEYS).count().join(F.broadcast(digit_offsets), "digit")
    )
    cell_offsets = cells.select(
        *_CELL_KEYS,
        (F.col("start") + _exclusive_prefix_sum("digit", "block")).alias("first"),
    )
    index_in_cell = (
        F.row_number().over(Window.partitionBy(*_CELL_KEYS).orderBy("position")) - 1
    )
    with_offsets = bucketed.withColumn("in_cell", index_in_cell).join(
        cell_offsets.hint("merge"), _CELL_KEYS
    )
    return with_offsets.selectExpr("row", "keys", "first + in_cell AS position")


def radix_rank(
    df: DataFrame, keys: Sequence[Column], digit_bits: int = 12
) -> DataFrame:
    """Add a consecutive, 1-based `rank` column ordered by ascending integer `keys`.

    Null keys sort last, and ties preserve input order. An existing `rank` column is replaced, and
    empty input returns no rows. Every pass shuffles all columns and is materialized to shared
    storage, so keep the input narrow.
    """
    keyed_df = df.select(
        F.struct("*").alias("row"),
        F.array(*(key.cast("long") for key in keys)).alias("keys"),
        F.monotonically_increasing_id().alias("position"),
    )
    keyed_df = materialize(keyed_df, "radix-keys")
    digits = _composite_key_digits(keyed_df, len(keys), digit_bits)
    block_size = isqrt(keyed_df.count()) + 1
    digit_offsets = materialize(_digit_offsets(keyed_df, digits), "radix-starts")
    for pass_index, digit in enumerate(digits):
        pass_offsets = digit_offsets.filter(F.col("pass") == pass_index)
        keyed_df = materialize(
            _counting_sort_pass(keyed_df, digit, pass_offsets, block_size), "radix-pass"
        )
    ranked_row = F.col("row").withField("rank", F.col("position") + 1)
    return keyed_df.select(ranked_row.alias("row")).select("row.*")

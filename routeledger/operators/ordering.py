"""Operators that depend on the order of rows within a group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeledger.functions import ColumnOrName
from routeledger.session import materialize


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key. Each task deduplicates locally before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def order_report(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort a report with null keys last, so that subtotals follow their detail rows."""
    return report.orderBy(*(F.asc_nulls_last(key) for key in keys))


def union_levels(detail: DataFrame, *totals: DataFrame) -> DataFrame:
    """Union tables of different grain by column name, filling missing columns with nulls."""
    for level in totals:
        detail = detail.unionByName(level, allowMissingColumns=True)
    return detail


def number_runs(
    rows: DataFrame, keys: Sequence[str], order_by: str, value_column: str
) -> DataFrame:
    """Add `run_no`, incremented when `value_column` differs from the previous row (null-safe).

    Each key is processed by one task, so aggregate to a bounded grain, such as days or minutes, first.
    """
    window = Window.partitionBy(*keys).orderBy(order_by)
    flagged = rows.withColumn(
        "_changed", ~F.lag(value_column).over(window).eqNullSafe(F.col(value_column))
    )
    return flagged.withColumn("run_no", F.count_if("_changed").over(window)).drop(
        "_changed"
    )


def running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compute running sums within groups of any size.

    Each entry of `measures` adds two columns: `<name>`, the sum up to and including the row, and
    `<name>_total`, the sum over its group. A running sum of 1 gives the row number.

    A plain window would process a whole group in one task. Instead, rows are range-partitioned
    evenly, summed within each partition and offset by the totals of preceding partitions. Range
    boundaries are sampled, so the partitioned rows are materialized to keep both steps consistent.
    """
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        ),
        "ranges",
    ).withColumn("_group", F.struct(*keys))

    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    subtotals = partitioned.groupBy("_group", "_range").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    offsets = subtotals.select(
        "_group",
        "_range",
        *(
            F.sum(name).over(preceding_window).alias(f"_{name}_before")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in measures),
    )
    local_sums = partitioned.withColumns(
        {name: F.sum(measure).over(local_window) for name, measure in measures.items()}
    )

    def add_offset(name: str) -> Column:
        # Reduce precision to 37, since Spark loses a digit of scale when adding 38-digit decimals.
        dtype = dict(local_sums.dtypes)[name].replace("decimal(38,", "decimal(37,")
        offset, local_sum = (
            F.zeroifnull(column).cast(dtype) for column in (f"_{name}_before", name)
        )
        return (offset + local_sum).alias(name)

    return local_sums.join(offsets, ["_group", "_range"]).select(
        *(f"`{name}`" for name in rows.columns),
        *map(add_offset, measures),
        *(f"{name}_total" for name in measures),
    )


def exact_medians(rows: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Compute the exact `median` and `value_count` of non-null values in groups of any size.

    For an even count, the median is the mean of the two middle values.
    """
    histogram = (
        rows.filter(F.col(value_column).isNotNull())
        .groupBy(*keys, value_column)
        .count()
    )
    cumulative_counts = running_sums(
        histogram, keys, [value_column], {"reached": F.col("count")}
    )
    # The middle values are those with at most half of the group on either side of them.
    middle_values = cumulative_counts.filter(
        "2 * reached >= reached_total AND 2 * (reached - count) <= reached_total"
    )
    return middle_values.groupBy(*keys).agg(
        F.avg(value_column).alias("median"), F.max("reached_total").alias("value_count")
    )

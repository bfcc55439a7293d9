"""General-purpose column expression helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def total(column: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum a column with an optional filter, returning 0 instead of null if there are no values."""
    values = column if condition is None else F.when(condition, to_column(column))
    return F.coalesce(F.sum(values), F.lit(0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null for a zero divisor. Adding 0.0 normalizes -0.0 to 0.0."""
    return F.try_divide(to_column(numerator).cast("double"), denominator) + 0.0


def computed_once(column: Column) -> Column:
    """Wrap a column to block predicate pushdown without changing its value.

    Spark pushes a filter down by inlining the column's full expression, so an expensive parse
    would otherwise be re-evaluated for every reference.
    """
    return F.explode(F.array(column))

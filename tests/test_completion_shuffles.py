"""Tests that the completion matrix is pivoted to wide format only after the shuffle."""

import re

from routeledger.catalog import JOBS
from routeledger.operators.completion import completion_matrix
from routeledger.session import materialize
from tests.example import EXAMPLE_TABLES
from tests.support import get_physical_plan, collect_sorted_rows, write_tables


def test_shuffles_narrow_rows_once_before_pivot(spark, tmp_path):
    subtotals_df = JOBS["completion_subtotals"](
        spark, write_tables(tmp_path, **EXAMPLE_TABLES)
    )
    matrix_df = completion_matrix(materialize(subtotals_df, "subtotals"))
    assert re.findall(
        r"\(\d+\) Exchange\nInput \[(\d+)\]", get_physical_plan(matrix_df)
    ) == ["6"]
    assert collect_sorted_rows(
        matrix_df.filter("route = '20'"), "d01", "d02", "month_total"
    ) == [(0, None, 0)]

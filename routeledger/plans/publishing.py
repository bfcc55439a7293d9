"""Text file layout for each report: sort order, row labels and column headers."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeledger import rules
from routeledger.functions import ColumnOrName, day_label, folder_name, month_name
from routeledger.operators.completion import day_column
from routeledger.operators.damage import CATEGORY_MEASURES
from routeledger.operators.plan_fact import MEASURES
from routeledger.plans.warehouse import Warehouse
from routeledger.schemas import conform_to_schema, to_ddl
from routeledger.session import run_concurrently
from routeledger.sources.report_files import LINE_NUMBER, export_report, read_report

# Business-facing display names for the report columns.
COLUMN_HEADERS = {
    "month_name": "Месяц",
    "scope": "Охват",
    "day": "Дата",
    "site": "Площадка",
    "fleet_column": "Колонна",
    "route": "Маршрут",
    "plan_trips": "План рейсов",
    "fact_trips": "Факт рейсов",
    "delta_trips": "Дельта рейсов",
    "plan_km": "План км",
    "fact_km": "Факт км",
    "delta_km": "Дельта км",
    "plan_cost": "План стоимость",
    "fact_cost": "Факт стоимость",
    "delta_cost": "Дельта стоимость",
    "max_damage": "Пот. макс. ущ",
    "completion_pct": "% выполнения",
    "month_total": rules.MONTH_TOTAL_LABEL,
    "forecast_count": "число событий",
    "forecast_damage": "прогноз ущерба",
    "forecast_share": "доля от максимума",
    "confirmed_damage": "подтверждённый ущерб",
}

_LINE_SUMMARY_SCHEMA = {
    "report": "string",
    "report_month": "string",
    "scope": "string",
    "line_no": "bigint",
    "month_name": "string",
    "row_label": "string",
    "figure": "double",
}


def _get_headers(*columns: str) -> dict[str, str]:
    return {column: COLUMN_HEADERS[column] for column in columns}


def _export(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    headers: Mapping[str, str],
    overwrite_partitions: Sequence[str],
) -> list[str]:
    """Export a report with the month name and scope as its leading columns."""
    scope = F.col("scope") if "scope" in df.columns else F.lit(rules.COMPANY)
    labelled_df = df.withColumns(
        {
            "scope": scope,
            "scope_folder": folder_name(scope),
            "month_name": month_name(F.col("report_month").cast("date")),
        }
    )
    all_headers = {**_get_headers("month_name", "scope"), **headers}
    return export_report(
        labelled_df, path, partition_by, order_by, all_headers, overwrite_partitions
    )


class Publisher:
    """Writes stored reports to `reports/<name>/<month>/<scope>`, overwriting the given months."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._published: dict[str, set[str]] = defaultdict(set)

    def plan_fact(self, daily: DataFrame, months: Sequence[str]) -> None:
        labelled_df = daily.withColumn("day", day_label("service_date"))
        self._write(
            "plan_fact_report",
            labelled_df,
            ["service_date"],
            _get_headers("day", *MEASURES),
            months,
        )

    def completion(
        self, matrix: DataFrame, months: Sequence[str], days: Sequence[date]
    ) -> None:
        """Write each month with its own header, since only its `days` with trips get a column."""
        order_by = ["fleet_column", F.col("row_level") == "column", "route"]

        def write_month(month: str) -> None:
            month_days = sorted(
                day for day in days if day.isoformat().startswith(month)
            )
            headers = (
                _get_headers("fleet_column", "route")
                | {day_column(day.day): f"{day:%d.%m}" for day in month_days}
                | _get_headers("month_total")
            )
            month_df = matrix.filter(F.col("report_month") == month)
            path = f"{self._path('completion_report')}/report_month={month}"
            if _export(
                month_df,
                path,
                ["scope_folder"],
                order_by,
                headers,
                [rules.COMPANY.lower()],
            ):
                self._published["completion_report"].add(month)

        run_concurrently(
            self._warehouse.spark, *(partial(write_month, month) for month in months)
        )

    def site_summary(self, summary: DataFrame, months: Sequence[str]) -> None:
        order_by = ["site", F.asc_nulls_last("fleet_column")]
        headers = _get_headers(
            "site", "fleet_column", "plan_trips", "fact_trips", "completion_pct"
        )
        self._write("site_completion_summary", summary, order_by, headers, months)

    def mileage(self, mileage: DataFrame, months: Sequence[str]) -> None:
        headers = _get_headers(
            "route", "plan_trips", "fact_trips", "plan_km", "fact_km"
        )
        self._write("route_mileage_report", mileage, ["route"], headers, months)

    def damage(self, matrix: DataFrame, months: Sequence[str]) -> None:
        headers = _get_headers("day") | {
            f"{prefix}_{measure}": f"{category}: {COLUMN_HEADERS[measure]}"
            for prefix, category in rules.CATEGORIES.items()
            for measure in CATEGORY_MEASURES
        }
        labelled_df = matrix.withColumn("day", day_label("date_event"))
        self._write("damage_report", labelled_df, ["date_event"], headers, months)

    def read_back(
        self, report: str, label_columns: Sequence[str], measure: str
    ) -> DataFrame:
        """Read the line number, label and one measure from each published line of a report."""
        spark = self._warehouse.spark
        path = self._path(report)
        months = sorted(self._published[report])
        if not months:
            return spark.createDataFrame([], to_ddl(_LINE_SUMMARY_SCHEMA))
        row_label = F.concat_ws(
            "/", *(f"`{COLUMN_HEADERS[column]}`" for column in label_columns)
        )
        summary_columns = [
            F.lit(report).alias("report"),
            "report_month",
            F.col(LINE_NUMBER).alias("line_no"),
            F.col(COLUMN_HEADERS["scope"]).alias("scope"),
            F.col(COLUMN_HEADERS["month_name"]).alias("month_name"),
            row_label.alias("row_label"),
            F.col(f"`{COLUMN_HEADERS[measure]}`").alias("figure"),
        ]
        readers = (
            partial(read_report, spark, path, f"report_month={month}")
            for month in months
        )
        monthly_dfs = (
            lines.select(*summary_columns)
            for lines in run_concurrently(spark, *readers)
        )
        return conform_to_schema(
            reduce(DataFrame.union, monthly_dfs), _LINE_SUMMARY_SCHEMA
        )

    def _path(self, report: str) -> str:
        return self._warehouse.path(f"reports/{report}")

    def _write(
        self,
        report: str,
        df: DataFrame,
        order_by: Sequence[ColumnOrName],
        headers: Mapping[str, str],
        months: Sequence[str],
    ) -> None:
        partition_by = ["report_month", "scope_folder"]
        written_months = _export(
            df, self._path(report), partition_by, order_by, headers, months
        )
        self._published[report].update(written_months)

"""Parsing and validation of the monitoring system's daily CSV exports.

An export is a set of files with the same `report_day` and `exported_at`. Files arrive as bytes and
are validated line by line with built-in string functions. Spark's CSV reader is unsuitable because
it silently repairs invalid encodings and unclosed quotes, both of which must be reported.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeledger.functions import computed_once, parse_day
from routeledger.session import repartition_if_small

FILE_KIND = "daily_csv"

# Maps each column name to its CSV header, in file order.
HEADERS = {
    "service_date": "Дата",
    "route": "Маршрут",
    "duty": "Наряд",
    "vehicle_no": "Борт",
    "direction": "Направление",
    "reason": "Причина",
    "planned_start": "План начало",
    "actual_start": "Факт начало",
}
TRIP_FIELDS = ("route", "reason", "direction", "planned_start", "duty")

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^;]*+'


def export_files(inbox_df: DataFrame) -> DataFrame:
    """Return the inbox files that belong to a daily export."""
    return inbox_df.filter(
        (F.col("file_kind") == FILE_KIND) & F.isnotnull("report_day")
    )


def recent_exports(files_df: DataFrame, count: int = 1) -> DataFrame:
    """Return the latest `count` exports for each day.

    `recency` ranks them, with 1 as the latest, and `exports` is the day's total export count.
    """
    day_window = Window.partitionBy("report_day")
    exports_df = files_df.select("report_day", "exported_at").distinct()
    ranked_df = exports_df.withColumns(
        {
            "recency": F.row_number().over(day_window.orderBy(F.desc("exported_at"))),
            "exports": F.count("*").over(day_window),
        }
    )
    return ranked_df.filter(F.col("recency") <= count)


def filter_files_by_exports(files_df: DataFrame, exports_df: DataFrame) -> DataFrame:
    """Return the files belonging to the exports selected by `recent_exports`.

    The number of selected exports per calendar day is bounded, so they are safe to broadcast.
    """
    return repartition_if_small(files_df, "file_id").join(
        F.broadcast(exports_df), ["report_day", "exported_at"]
    )


def _unquote(field: Column) -> Column:
    quoted_pattern = rf'(?s)^"({_QUOTED_TEXT_PATTERN})"(.*)'
    unescaped = F.regexp_replace(F.regexp_extract(field, quoted_pattern, 1), '""', '"')
    unquoted = F.concat(unescaped, F.regexp_extract(field, quoted_pattern, 2))
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _split_fields(line: Column) -> Column:
    """Split a line into fields, or return null if it has an unclosed quote.

    Most lines contain no quotes and take the fast path.
    """
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(";")), F.lit(f"({_FIELD_PATTERN});")
    )
    return F.when(~line.contains('"'), F.split(line, ";")).when(
        line.rlike(rf"^{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+\z"),
        F.transform(fields, _unquote),
    )


def export_lines(files_df: DataFrame) -> DataFrame:
    """Parse each non-empty line into trip fields, with the raw text and `cause` if it is rejected.

    File-level errors are reported on line 1, and a rejected file produces no other rows.
    """
    file_columns = [name for name in files_df.columns if name != "body"]
    text = F.col("body").cast("string")
    file_error = (
        F.when(F.octet_length("body") == 0, "empty_file")
        .when(~F.is_valid_utf8(text), "not_utf8")
        .when(
            ~text.rlike(rf"^\uFEFF?{';'.join(HEADERS.values())}(?:\r?\n|\z)"),
            "wrong_header",
        )
    )
    first_line = F.array(F.substring_index(F.make_valid_utf8(text), "\n", 1))
    lines = F.when(F.isnull("file_cause"), F.split(text, r"\r?\n")).otherwise(
        first_line
    )
    lines_df = (
        files_df.withColumn("file_cause", computed_once(file_error))
        .select(
            *file_columns, "file_cause", F.posexplode(lines).alias("position", "line")
        )
        .filter("position = 0 OR line != ''")
        .withColumn("fields", computed_once(_split_fields(F.col("line"))))
    )

    def get_field(name: str) -> Column:
        return F.nullif(F.get("fields", list(HEADERS).index(name)), F.lit("")).alias(
            name
        )

    line_error = (
        F.when(F.col("position") == 0, F.col("file_cause"))
        .when(F.isnull("fields"), "unclosed_quote")
        .when(F.size("fields") != len(HEADERS), "wrong_field_count")
        .when(
            ~parse_day(get_field("service_date")).eqNullSafe(F.col("report_day")),
            "wrong_day",
        )
    )
    return lines_df.select(
        *file_columns,
        (F.col("position") + 1).alias("line_no"),
        "line",
        line_error.alias("cause"),
        *map(get_field, TRIP_FIELDS),
    ).withColumn("line", F.when(F.isnotnull("cause"), F.col("line")))


def accepted_trips(lines_df: DataFrame) -> DataFrame:
    """Return the valid trip records from the output of `export_lines`."""
    return lines_df.filter("line_no > 1 AND cause IS NULL").selectExpr(
        "file_id",
        "report_day AS service_date",
        *TRIP_FIELDS,
        "exported_at",
        "'export' AS origin",
    )


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the rejected files and lines from the output of `export_lines`."""
    return lines_df.filter("cause IS NOT NULL").drop(*TRIP_FIELDS)

"""Readers for XLSX workbooks: monthly trips and route distances, capacities and tariffs.

Each task parses one workbook at a time, and the format limits a sheet to about a million rows.
Column resolution, layout validation and type conversion all happen in Spark.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from routeledger.functions import parse_day, route_key
from routeledger.schemas import TRIP_COLUMNS
from routeledger.session import fits_one_task, repartition_by_cores
from routeledger.sources import xlsx
from routeledger.sources.exports import HEADERS

# Pickle the parser by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

# Excel serial dates count days from this epoch; the range covers the years 1 to 9999.
_EXCEL_EPOCH = "1899-12-30"
_SERIAL_DATE_RANGE = (-693_593, 2_958_465)


@dataclass(frozen=True)
class Layout:
    """The sheet and column mapping for one workbook type.

    `sheet` is a sheet name, or None for the first sheet. Each column is resolved by its header in
    row 1 (the leftmost if duplicated), or by its 1-based position if the sheet has no header row.
    """

    columns: Mapping[str, str | int]
    sheet: str | None = None

    @property
    def headings(self) -> list[str]:
        return [
            column_ref
            for column_ref in self.columns.values()
            if isinstance(column_ref, str)
        ]

    def position(self, name: str) -> Column:
        column_ref = self.columns[name]
        if isinstance(column_ref, int):
            return F.lit(column_ref)
        return F.array_position("header", column_ref).cast("int")

    def text(self, name: str) -> Column:
        """Return the cell as text. Numbers use plain decimal notation, with no trailing `.0`."""
        return F.get("texts", self.position(name) - 1)

    def number(self, name: str) -> Column:
        """Return the cell value if it is stored as a number, otherwise null."""
        return F.get("numbers", self.position(name) - 1)

    def day_text(self, name: str) -> Column:
        """Return the cell as text, formatting Excel serial dates as `dd.MM.yyyy`."""
        serial = self.number(name)
        day = F.date_add(
            F.lit(_EXCEL_EPOCH).cast("date"), F.floor(serial).try_cast("int")
        )
        formatted = F.when(
            serial.between(*_SERIAL_DATE_RANGE), F.date_format(day, "dd.MM.yyyy")
        )
        return F.coalesce(formatted, self.text(name))


# Layouts of the four workbook types. Tariff sheets also have one column per period, with a
# header such as `01.07.2025-30.09.2025`.
TRIPS = Layout({name: HEADERS[name] for name in TRIP_COLUMNS}, sheet="CSV без 557")
DISTANCES = Layout(
    {
        "route": "Маршрут",
        "valid_from": "Дата",
        "km_forward": "от НП",
        "km_reverse": "от КП",
    }
)
CAPACITIES = Layout({"route": 1, "capacity": 2})
TARIFFS = Layout({"route": "Маршрут"}, sheet="Sheet1")

TRIP_LAYOUTS = {"trip_workbook": TRIPS}
ROUTE_LAYOUTS = {
    "distance_workbook": DISTANCES,
    "capacity_workbook": CAPACITIES,
    "tariff_workbook": TARIFFS,
}

_FILE_COLUMNS = ("file_id", "file_path", "file_kind", "exported_at")
_DATE_CELL = "valid_from"
_PERIOD_HEADER_PATTERN = r"^([0-9.]{10})-([0-9.]{10})\z"


def _lookup_by_file_kind(**values: Column) -> Column:
    """Select the value that matches each row's `file_kind`."""
    return F.coalesce(
        *(F.when(F.col("file_kind") == kind, values[kind]) for kind in values)
    )


def read_sheet_rows(inbox_df: DataFrame, layouts: Mapping[str, Layout]) -> DataFrame:
    """Read all rows of inbox workbooks of the given types, with any workbook error in `fault`."""
    sheet = _lookup_by_file_kind(
        **{kind: F.lit(layout.sheet) for kind, layout in layouts.items()}
    )
    required_headers = _lookup_by_file_kind(
        **{kind: F.lit(layout.headings) for kind, layout in layouts.items()}
    )
    missing_headers = F.array_except(required_headers.cast("array<string>"), "header")

    files_df = inbox_df.where(F.col("file_kind").isin(*layouts)).select(
        *_FILE_COLUMNS, "body"
    )
    schema = StructType(
        [*files_df.drop("body").schema, *from_arrow_schema(xlsx.SHEET_SCHEMA)]
    )
    # Parsing costs far more than scanning, so even a single input split is worth repartitioning.
    partitioned_df = (
        repartition_by_cores(files_df, "file_id")
        if fits_one_task(files_df)
        else files_df
    )
    return (
        partitioned_df.withColumn("sheet", sheet.cast("string"))
        .mapInArrow(xlsx.unpack_sheets, schema)
        .withColumn(
            "fault",
            F.coalesce("fault", F.when(F.size(missing_headers) > 0, "missing_column")),
        )
        .withColumn("header_rows", F.least(F.size(required_headers), F.lit(1)))
    )


def data_rows(rows_df: DataFrame) -> DataFrame:
    """Filter `read_sheet_rows` output to the rows below the header in valid workbooks."""
    return rows_df.where("fault IS NULL AND sheet_row > header_rows")


def rejected_workbooks(rows_df: DataFrame) -> DataFrame:
    """Return one row per invalid workbook in `read_sheet_rows` output, with its `cause`."""
    return rows_df.where("sheet_row = 0 AND fault IS NOT NULL").selectExpr(
        *_FILE_COLUMNS,
        "fault AS cause",
        "CAST(NULL AS int) AS sheet_row",
        "CAST(NULL AS int) AS sheet_column",
        "nullif(array_join(header, ';'), '') AS text",
    )


def workbook_trips(rows_df: DataFrame) -> DataFrame:
    """Extract the six trip columns as strings, dropping rows where all six are null."""
    cells = {name: TRIPS.text(name) for name in TRIP_COLUMNS}
    cells["service_date"] = TRIPS.day_text("service_date")
    trips_df = data_rows(rows_df).select(
        "file_id",
        "file_kind",
        "sheet_row",
        *(cell.alias(name) for name, cell in cells.items()),
    )
    return trips_df.dropna(how="all", subset=list(TRIP_COLUMNS))


def _cell_spec(
    position: Column,
    measure: str,
    valid_from: Column | None = None,
    valid_to: Column | None = None,
) -> Column:
    """Build a struct of a cell's column position, measure name and validity period."""
    return F.struct(position, F.lit(measure), F.lit(valid_from), F.lit(valid_to)).cast(
        "struct<sheet_column:int, measure:string, valid_from:date, valid_to:date>"
    )


def _distance_columns() -> Column:
    valid_from = parse_day(DISTANCES.day_text(_DATE_CELL))
    names = ("km_forward", "km_reverse", _DATE_CELL)
    return F.array(
        *(_cell_spec(DISTANCES.position(name), name, valid_from) for name in names)
    )


def _tariff_columns() -> Column:
    def parse_period_header(header: Column, offset: Column) -> Column:
        bounds = (
            parse_day(F.regexp_extract(header, _PERIOD_HEADER_PATTERN, group))
            for group in (1, 2)
        )
        return _cell_spec(offset + 1, "tariff", *bounds)

    return F.filter(
        F.transform("header", parse_period_header),
        lambda period: period["valid_from"].isNotNull()
        & period["valid_to"].isNotNull(),
    )


def unpivot_route_cells(rows_df: DataFrame) -> DataFrame:
    """Unpivot route sheets to one row per numeric or date cell, skipping rows with no route."""
    route = _lookup_by_file_kind(
        distance_workbook=DISTANCES.text("route"),
        capacity_workbook=CAPACITIES.text("route"),
        tariff_workbook=route_key(TARIFFS.text("route"), upper=True),
    )
    cell_specs = _lookup_by_file_kind(
        distance_workbook=_distance_columns(),
        capacity_workbook=F.array(
            _cell_spec(CAPACITIES.position("capacity"), "capacity")
        ),
        tariff_workbook=_tariff_columns(),
    )
    offset = F.col("sheet_column") - 1
    return (
        data_rows(rows_df)
        .withColumn("route", route)
        .where("route IS NOT NULL")
        .select("*", F.inline(cell_specs))
        .withColumns(
            {"amount": F.get("numbers", offset), "text": F.get("texts", offset)}
        )
    )


def route_measures(cells_df: DataFrame) -> DataFrame:
    """Filter `unpivot_route_cells` output to distances, capacities and tariffs."""
    return cells_df.where(F.col("measure") != _DATE_CELL)


def invalid_cells(cells_df: DataFrame) -> DataFrame:
    """Return non-empty route cells that lack the expected number or date, with the `cause`."""
    is_date = F.col("measure") == _DATE_CELL
    is_unparsed = F.when(is_date, F.isnull("valid_from")).otherwise(F.isnull("amount"))
    cause = F.when(is_date, "not_a_date").otherwise("not_a_number")
    return cells_df.where(is_unparsed & F.isnotnull("text")).select(
        *_FILE_COLUMNS, cause.alias("cause"), "sheet_row", "sheet_column", "text"
    )

"""Test helpers for building small input tables and files and for comparing results."""

import io
import re
import zipfile
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from itertools import count
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from routeledger.schemas import INPUT_SCHEMAS, TARIFF_TYPE
from routeledger.specs import build_spec_sql

PERIODS = ("p20250101_20250331", "p20250401_20250630", "p20250701_20250930")
SCHEMAS = {
    **INPUT_SCHEMAS,
    "trips": {**INPUT_SCHEMAS["trips"], "actual_start": "string"},
    "route_tariffs": {"route": "string", **dict.fromkeys(PERIODS, TARIFF_TYPE)},
}
EXPORT_HEADER = "Дата;Маршрут;Наряд;Борт;Направление;Причина;План начало;Факт начало"

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_STRING_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}
_file_ids = count(1)


def _to_arrow_array(dtype, values):
    if dtype.startswith("decimal"):
        decimals = [None if value is None else Decimal(str(value)) for value in values]
        return pa.array(decimals, pa.decimal128(*map(int, re.findall(r"\d+", dtype))))
    parse = _STRING_PARSERS.get(dtype, str)
    return pa.array(
        [parse(v) if isinstance(v, str) else v for v in values], _ARROW_TYPES[dtype]
    )


def table(table_name, rows):
    """Build an Arrow input table from tuples in schema order. Dates may be ISO strings."""
    columns = SCHEMAS[table_name].items()
    return pa.table(
        {
            name: _to_arrow_array(dtype, [row[i] for row in rows])
            for i, (name, dtype) in enumerate(columns)
        }
    )


def write_tables(data_dir, **rows_by_table):
    """Write all input tables as Parquet and return the directory. Unspecified tables are empty."""
    for table_name in SCHEMAS:
        Path(data_dir, f"{table_name}.parquet").mkdir(parents=True)
        append_rows(data_dir, table_name, rows_by_table.get(table_name, []))
    return str(data_dir)


def append_rows(data_dir, table_name, rows):
    """Atomically add a Parquet part file to a table created by `write_tables`."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(table(table_name, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(part_path)


def trip(
    route="10",
    day="01.04.2025",
    reason=None,
    direction="от НП",
    start="06:00",
    duty="1",
    exported_at="2025-07-01 06:00",
    actual_start=None,
):
    return route, day, reason, direction, start, duty, exported_at, actual_start


def make_inbox_file(kind, body, exported_at="2025-07-02 06:00", report_day=None):
    file_id = next(_file_ids)
    return file_id, f"{kind}/{file_id}", kind, report_day, exported_at, body


def make_export_file(report_day, exported_at, *lines):
    body = "\n".join([EXPORT_HEADER, *lines, ""]).encode()
    return make_inbox_file("daily_csv", body, exported_at, report_day)


def zip_workbook(sheets, shared_strings_xml=""):
    """Build XLSX bytes from a mapping of sheet names to row XML and the shared strings XML."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    office_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
    sheets_xml, relationships_xml, parts = "", "", {}
    # Number the parts in reverse to simulate a workbook whose sheets were reordered.
    for sheet_id, (name, rows_xml) in zip(range(len(sheets), 0, -1), sheets.items()):
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
        )
        relationships_xml += f'<Relationship Id="rId{sheet_id}" Target="worksheets/sheet{sheet_id}.xml"/>'
        parts[f"xl/worksheets/sheet{sheet_id}.xml"] = (
            f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    parts["xl/workbook.xml"] = (
        f'<workbook {main_xmlns} xmlns:r="{office_ns}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f'<Relationships xmlns="{package_ns}">{relationships_xml}</Relationships>'
    )
    if shared_strings_xml:
        parts["xl/sharedStrings.xml"] = f"<sst {main_xmlns}>{shared_strings_xml}</sst>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for part_name, part_xml in parts.items():
            archive.writestr(part_name, part_xml)
    return buffer.getvalue()


def make_workbook(sheets):
    """Build XLSX bytes from each sheet's rows. Odd rows use shared strings, even rows inline ones."""
    shared_strings = []

    def render_cell(row_number, column_index, value):
        cell_ref = f"{chr(ord('A') + column_index)}{row_number}"
        if not isinstance(value, str):
            return f'<c r="{cell_ref}"><v>{value}</v></c>'
        text_xml = f'<t xml:space="preserve">{escape(value)}</t>'
        if row_number % 2 == 0:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{text_xml}</is></c>'
        shared_strings.append(f"<si>{text_xml}</si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number, values):
        cells = (
            render_cell(row_number, i, value)
            for i, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>' if values else ""

    xml_by_sheet = {
        name: "".join(
            render_row(row_number, values)
            for row_number, values in enumerate(rows, start=1)
        )
        for name, rows in sheets.items()
    }
    return zip_workbook(xml_by_sheet, "".join(shared_strings))


def trip_workbook(*rows):
    headers = ["Маршрут", "Дата", "Причина", "Направление", "План начало", "Наряд"]
    return make_inbox_file(
        "trip_workbook", make_workbook({"CSV без 557": [headers, *rows]})
    )


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table_name} AS FROM '{file_pattern}'")
    return connection


def use_merged_trips(connection, *other_sources):
    """Replace the `trips` view with the result of merging the exports into the trips."""
    merged_sql = f"""
        SELECT * REPLACE (strftime(service_date, '%d.%m.%Y') AS service_date)
        FROM ({build_spec_sql("merge_exports_into_trips")})
    """
    union_sql = " UNION ALL BY NAME ".join(
        ["FROM trips WHERE false", merged_sql, *other_sources]
    )
    connection.execute(f"CREATE TABLE history AS {union_sql}")
    connection.execute("CREATE OR REPLACE VIEW trips AS FROM history")


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples, sorted with nulls last for deterministic comparison."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_matches_spec(df, spec_name, connection):
    """Assert that the columns, types and rows match the named SQL spec, and return the row count."""
    actual = df.toArrow()
    expected = connection.sql(build_spec_sql(spec_name)).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_counts, expected_counts = (
        Counter(zip(*result.to_pydict().values())) for result in (actual, expected)
    )
    assert sorted(actual_counts - expected_counts, key=repr) == sorted(
        expected_counts - actual_counts, key=repr
    )
    return actual.num_rows


def get_physical_plan(df):
    """Return the physical plan as text. After an action, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


_injected_failures = {}


def with_failure_injection(method):
    """Wrap a table write method so that `stopping_at` can inject failures into it."""

    def wrapper(stored_table, *args, **kwargs):
        write = partial(method, stored_table, *args, **kwargs)
        return (
            _injected_failures[stored_table.path](write)
            if stored_table.path in _injected_failures
            else write()
        )

    return wrapper


@contextmanager
def stopping_at(table_path, after_writing=False, skip=0):
    """Simulate a crash on a write to the given table and assert that the job fails with it."""
    write_counter = count()

    def inject_failure(write):
        if next(write_counter) < skip:
            return write()
        if after_writing:
            write()
        raise RuntimeError("stopped on purpose")

    _injected_failures[table_path] = inject_failure
    try:
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
    finally:
        del _injected_failures[table_path]


def list_data_files(root_dir, substring=""):
    """Return the relative part file paths containing `substring`. Each write adds new file names."""
    paths = {str(path.relative_to(root_dir)) for path in Path(root_dir).rglob("part-*")}
    matching_paths = {path for path in paths if substring in path}
    assert matching_paths
    return matching_paths

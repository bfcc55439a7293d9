"""Tests for reading workbooks and merging planner revisions. The corrupt files are synthetic."""

import io
import re
import zipfile
from datetime import date, timedelta
from html import unescape

from hypothesis import given, settings
from hypothesis import strategies as st

from routeledger import plans
from routeledger.plans.revisions import quarantined_versions
from routeledger.plans.warehouse import Warehouse
from routeledger.sources import xlsx
from routeledger.sources.landing import read_workbooks
from routeledger.sources.workbooks import Layout
from tests.support import (
    connect_duckdb,
    make_inbox_file,
    collect_sorted_rows,
    make_workbook,
    write_tables,
    zip_workbook,
)

TRIP_SHEET = "CSV без 557"
TRIP_HEADERS = ["Маршрут", "Дата", "Причина", "Направление", "План начало", "Наряд"]
DISTANCE_HEADERS = ["Маршрут", "Дата", "от НП", "от КП"]
SUMMER = "01.07.2025-30.09.2025"
AUTUMN = "01.10.2025-31.12.2025"
JULY_1 = date(2025, 7, 1)
SEPTEMBER_30 = date(2025, 9, 30)


def make_workbook_file(kind, rows, sheet="Sheet1", exported_at="2025-07-02 06:00"):
    return make_inbox_file(
        f"{kind}_workbook", make_workbook({sheet: rows, "Other": [["x"]]}), exported_at
    )


def test_read_sheet_parses_all_cell_representations():
    strings_xml = "<si><r><t>Сх</t></r><r><t>од</t></r><rPh><t>reading</t></rPh></si><si><t/></si>"
    rows_xml = (
        '<row><c t="s"><v>0</v></c><c t="s"><v>1</v></c><c><v>4.4E1</v></c></row>'
        '<row r="7"><c r="B7"><v>8.6999999999999993</v></c><c t="e"><v>#N/A</v></c><c/></row>'
        '<row><c r="AA8"><v>1E-7</v></c></row>'
    )
    assert xlsx.read_sheet(zip_workbook({"Only": rows_xml}, strings_xml), None) == [
        (1, ["Сход", None, "44"], [None, None, 44]),
        (7, [None, "8.7", "#N/A", None], [None, 8.7, None, None]),
        (8, [None] * 26 + ["0.0000001"], [None] * 26 + [1e-7]),
    ]


CELL_STRATEGY = st.one_of(
    st.none(),
    st.text(st.characters(categories=["L", "N", "P", "S", "Zs"]), min_size=1),
    st.floats(allow_nan=False, allow_infinity=False),
)


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(CELL_STRATEGY, max_size=5), max_size=5))
def test_round_trip_preserves_cell_values_and_positions(rows):
    expected = {
        (row_number, col_index): value
        for row_number, row in enumerate(rows, start=1)
        for col_index, value in enumerate(row)
        if value is not None
    }
    actual = {
        (row_number, col_index): text if value is None else float(text)
        for row_number, texts, values in xlsx.read_sheet(
            make_workbook({"Sheet": rows}), "Sheet"
        )
        for col_index, (text, value) in enumerate(zip(texts, values))
        if text is not None
    }
    assert actual == expected


def test_reads_valid_trip_workbooks_and_rejects_invalid_ones(
    spark, tmp_path, store_dir
):
    rows = [
        [
            "Наряд",
            "Борт",
            "Дата",
            "Маршрут",
            "Причина",
            "Направление",
            "План начало",
            "Маршрут",
        ],
        [3.0, 101, 45745.75, 44, "", "от НП", "06:00", "ignored"],
        [],
        [None, 102],
        [2.5, None, "1.4.25", " 17А ", "Сход"],
        [None, None, 1e12],
    ]
    valid_workbook = make_workbook({"Свод": [["Сводка"]], TRIP_SHEET: rows})
    bodies = [
        valid_workbook,
        valid_workbook[:-30],
        zip_workbook({TRIP_SHEET: '<row r="1"><c t="s"><v>5</v></c></row>'}),
        make_workbook({"CSV": rows}),
        make_workbook({TRIP_SHEET: [TRIP_HEADERS[1:], ["x"]]}),
    ]
    files = [make_inbox_file("trip_workbook", body) for body in bodies]

    trips_df = plans.read_trip_workbooks(
        spark, write_tables(tmp_path, inbox_files=files), store_dir
    )

    assert collect_sorted_rows(trips_df.drop("file_id")) == [
        (2, "44", "29.03.2025", None, "от НП", "06:00", "3"),
        (5, " 17А ", "1.4.25", "Сход", None, None, "2.5"),
        (6, None, "1000000000000", None, None, None, None),
    ]
    rejects = collect_sorted_rows(
        Warehouse(spark, store_dir).workbook_rejects.read(), "file_id", "cause"
    )
    causes = [cause for _, cause in rejects]
    assert causes == ["unreadable", "unreadable", "missing_sheet", "missing_column"]


def parse_trips_with_regex(body):
    """Yield the trip rows of a sample workbook by parsing its XML with regular expressions."""
    if not zipfile.is_zipfile(io.BytesIO(body)):
        return
    archive = zipfile.ZipFile(io.BytesIO(body))
    workbook_xml, strings_xml, sheet_xml = (
        archive.read(f"xl/{part}.xml").decode()
        for part in ("workbook", "sharedStrings", "worksheets/sheet2")
    )
    if f'name="{TRIP_SHEET}"' not in workbook_xml:
        return
    shared_strings = re.findall(r"<t [^>]*>([^<]*)</t>", strings_xml)
    headers, rows = {}, {}
    cell_pattern = r'(?s)<c r="(\D)(\d+)"(.*?)>(.*?)</c>'
    for col_letter, row_number, attrs, inner_xml in re.findall(cell_pattern, sheet_xml):
        text = re.sub("<.*?>", "", inner_xml)
        text = unescape(shared_strings[int(text)] if 't="s"' in attrs else text)
        if row_number == "1":
            headers[col_letter] = text
        elif headers[col_letter] == "Дата" and "t=" not in attrs:
            day = date(1899, 12, 30) + timedelta(days=int(text))
            rows.setdefault(int(row_number), {})["Дата"] = f"{day:%d.%m.%Y}"
        else:
            rows.setdefault(int(row_number), {})[headers[col_letter]] = text or None
    for row_number, cells in rows.items():
        yield row_number, *map(cells.get, TRIP_HEADERS)


def test_sample_trip_workbooks_match_reference_parser(spark, sample_dir):
    files = connect_duckdb(sample_dir).sql(
        "SELECT file_id, body FROM inbox_files WHERE file_kind ^@ 'trip'"
    )
    expected = [
        (file_id, *row)
        for file_id, body in files.fetchall()
        for row in parse_trips_with_regex(body)
    ]
    assert expected
    assert collect_sorted_rows(plans.read_trip_workbooks(spark, sample_dir)) == sorted(
        expected
    )


def test_reference_workbooks_load_into_one_typed_table(spark, tmp_path, store_dir):
    distances = [
        ["от КП", "Дата", "Маршрут", "от НП"],
        [9, 45839, 44, "8,5"],
        [1, 1, None, 1],
    ]
    files = [
        make_workbook_file(
            "distance", [*distances, [None, "скоро", "2а", 0]], sheet="Длины"
        ),
        make_workbook_file("capacity", [[44, 85], ["2а "], [None, 10]]),
        make_workbook_file("tariff", [[SUMMER, "Маршрут", "Прим."], [1.5, "2а", 7]]),
        make_workbook_file("tariff", [["Маршрут", SUMMER], [44, 2]], sheet="Лист1"),
    ]

    data_dir = write_tables(tmp_path, inbox_files=files)
    measures = collect_sorted_rows(
        plans.load_reference_workbooks(spark, data_dir, store_dir)
    )

    assert [row[1:] for row in measures] == [
        (2, 1, "km_reverse", "44", JULY_1, None, 9),
        (2, 4, "km_forward", "44", JULY_1, None, None),
        (4, 1, "km_reverse", "2а", None, None, None),
        (4, 4, "km_forward", "2а", None, None, 0),
        (1, 2, "capacity", "44", None, None, 85),
        (2, 2, "capacity", "2а ", None, None, None),
        (2, 1, "tariff", "2А", JULY_1, SEPTEMBER_30, 1.5),
    ]
    assert collect_sorted_rows(
        Warehouse(spark, store_dir).workbook_rejects.read(), "cause", "text"
    ) == [
        ("missing_sheet", None),
        ("not_a_date", "скоро"),
        ("not_a_number", "8,5"),
    ]


def test_distance_revision_merge_is_idempotent(spark, tmp_path, store_dir):
    base_rows = [
        (2, "44", "2025-01-01", 99, 99),
        (1, "44", "2025-01-01", 10, 11),
        (3, "44", "2025-07-01", 12, 13),
        (4, "44", None, 1, 1),
    ]
    newer_rows = [
        DISTANCE_HEADERS,
        [44, "1.7.2025", 20.12345, None],
        [44, 45839, 77, 77],
    ]
    older_rows = [
        DISTANCE_HEADERS,
        [44, 45839, 88, 88],
        [44, "01.03.2025", 5, 6],
        [44, "н/д", 1, 1],
    ]
    files = [
        make_workbook_file("distance", newer_rows, exported_at="2025-07-03 06:00"),
        make_workbook_file("distance", older_rows),
    ]
    data_dir = write_tables(tmp_path, route_distances=base_rows, inbox_files=files)

    first_run = collect_sorted_rows(
        plans.merge_distance_versions(spark, data_dir, store_dir)
    )
    second_run = collect_sorted_rows(
        plans.merge_distance_versions(spark, data_dir, store_dir)
    )

    assert first_run == [
        ("44", date(2025, 1, 1), date(2025, 2, 28), 10, 11, "kept"),
        ("44", date(2025, 3, 1), date(2025, 6, 30), 5, 6, "inserted"),
        ("44", JULY_1, None, 20.12345, None, "updated"),
    ]
    assert [row[:-1] for row in second_run] == [row[:-1] for row in first_run]
    quarantined_df = quarantined_versions(Warehouse(spark, store_dir)).read()
    assert collect_sorted_rows(quarantined_df, "source", "src_order") == [
        ("sheet", 4),
        ("workbook", 4),
    ]


def test_rate_upsert_is_idempotent_and_accepts_new_periods(spark, tmp_path, store_dir):
    data_dir = write_tables(
        tmp_path,
        route_capacity=[
            (1, "44", 80),
            (2, "44", 85),
            (3, "2", 50),
            (4, "2", None),
            (5, "7", 40),
        ],
        route_tariffs=[
            ("2а", None, None, 1.1),
            ("2А", None, None, 3.2549),
            (None, 1, 1, 1),
        ],
        inbox_files=[
            make_workbook_file(
                "capacity",
                [[44, 90], [44, 95], [44, "много"]],
                exported_at="2025-07-03 06:00",
            ),
            make_workbook_file("capacity", [[44, 10], [2, 55]]),
            make_workbook_file(
                "tariff", [["Маршрут", SUMMER, AUTUMN], ["2а", 3.2549, 3.5]]
            ),
        ],
    )

    first_run = collect_sorted_rows(
        plans.upsert_route_rates(spark, data_dir, store_dir)
    )
    second_run = collect_sorted_rows(
        plans.upsert_route_rates(spark, data_dir, store_dir)
    )

    assert first_run == [
        ("capacity", "2", None, None, 55, None, "inserted"),
        ("capacity", "44", None, None, 95, 85, "updated"),
        ("capacity", "7", None, None, 40, 40, "kept"),
        ("tariff", "2А", JULY_1, SEPTEMBER_30, 3.2549, 3.2549, "kept"),
        ("tariff", "2А", date(2025, 10, 1), date(2025, 12, 31), 3.5, None, "inserted"),
    ]
    assert second_run == [(*row[:5], row[4], "kept") for row in first_run]


def test_reads_workbooks_from_directory_with_or_without_headers(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(
        make_workbook({"First": [[44, 85]], "Named": [["Км"], [8.5]]})
    )
    (tmp_path / "b.xlsx").write_bytes(make_workbook({"First": [[], ["2а"]]}))
    by_position_df = read_workbooks(
        spark, f"{tmp_path}/*.xlsx", Layout({"route": 1, "places": 2})
    )
    by_header_df = read_workbooks(
        spark, str(tmp_path), Layout({"km": "Км"}, sheet="Named")
    )
    assert collect_sorted_rows(by_position_df.drop("src_file")) == [
        (1, "44", "85"),
        (2, "2а", None),
    ]
    assert collect_sorted_rows(by_header_df.drop("src_file")) == [(2, "8.5")]

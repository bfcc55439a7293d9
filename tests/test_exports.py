"""Tests for daily export ingestion. The malformed files and lines are synthetic."""

from datetime import date
from itertools import permutations

import pytest

from routeledger import plans
from routeledger.plans.warehouse import Warehouse
from tests.support import (
    EXPORT_HEADER,
    list_data_files,
    make_export_file,
    make_inbox_file,
    collect_sorted_rows,
    trip,
    write_tables,
)

DAY = "2025-07-01"
MORNING = "2025-07-02 06:00"
EVENING = "2025-07-02 18:00"


def make_export_line(route):
    return f"01.07.2025;{route};1;;от НП;;06:00;"


def test_lines_are_accepted_unchanged_or_quarantined_with_cause(
    spark, tmp_path, store_dir
):
    lines = [
        '1.7.2025; 44 ;03;101;от НП;"Сход; у остановки ""Парк""";6:00;',
        "",
        '"01.07.2025";"";;;;труба 5" лопнула;;',
        "01.07.2025;44;1",
        "01.07.2025;44;1;;от НП;Сход;лишнее;6:00;",
        '01.07.2025;44;1;;от НП;"Сход;6:00;',
        '01.07.2025;44;1;;от НП;"Сход"";6:00;',
        "02.07.2025;44;1;;от НП;;6:00;",
        "Итого;140;;;;;;",
    ]
    body = ("\ufeff" + "\r\n".join([EXPORT_HEADER, *lines])).encode()
    invalid_bodies = [
        b"",
        "Отчёт не сформирован\n".encode(),
        f"{EXPORT_HEADER}\n".encode() + b"\xff",
    ]
    files = [
        make_inbox_file("daily_csv", content, MORNING, DAY)
        for content in [body, *invalid_bodies]
    ]

    trips_df = plans.ingest_daily_exports(
        spark, write_tables(tmp_path, inbox_files=files), store_dir
    )

    assert collect_sorted_rows(trips_df.drop("file_id", "service_date")) == [
        (" 44 ", 'Сход; у остановки "Парк"', "от НП", "6:00", "03"),
        (None, 'труба 5" лопнула', None, None, None),
    ]
    assert collect_sorted_rows(
        Warehouse(spark, store_dir).export_rejects.read(), "line_no", "cause"
    ) == [
        (1, "empty_file"),
        (1, "not_utf8"),
        (1, "wrong_header"),
        (5, "wrong_field_count"),
        (6, "wrong_field_count"),
        (7, "unclosed_quote"),
        (8, "unclosed_quote"),
        (9, "wrong_day"),
        (10, "wrong_day"),
    ]


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    reason = 'я;"' * 100_000
    escaped_reason = reason.replace('"', '""')
    files = [
        make_export_file(DAY, MORNING, f'01.07.2025;44;1;;от НП;"{escaped_reason}";;')
    ]
    trips_df = plans.ingest_daily_exports(
        spark, write_tables(tmp_path, inbox_files=files)
    )
    assert collect_sorted_rows(trips_df, "reason") == [(reason,)]


@pytest.mark.parametrize("order", list(permutations([MORNING, EVENING])))
def test_keeps_latest_export_regardless_of_load_order(
    spark, tmp_path, store_dir, order
):
    for i, exported_at in enumerate(order):
        files = [make_export_file(DAY, exported_at, make_export_line(exported_at))]
        batch_dir = write_tables(tmp_path / str(i), inbox_files=files)
        trips_df = plans.ingest_daily_exports(spark, batch_dir, store_dir)
    assert collect_sorted_rows(trips_df, "route") == [(EVENING,)]


def test_newer_invalid_export_clears_rows_for_its_day(spark, tmp_path, store_dir):
    valid_dir = write_tables(
        tmp_path / "1",
        inbox_files=[make_export_file(DAY, MORNING, make_export_line("44"))],
    )
    invalid_dir = write_tables(
        tmp_path / "2", inbox_files=[make_inbox_file("daily_csv", b"", EVENING, DAY)]
    )
    assert plans.ingest_daily_exports(spark, valid_dir, store_dir).count() == 1
    assert plans.ingest_daily_exports(spark, invalid_dir, store_dir).count() == 0


def test_merge_result_is_independent_of_batching_and_load_order(spark, tmp_path):
    stored_trips = [trip("input", "1.7.2025"), trip("input", "2.7.2025")]
    first_file, second_file = (
        make_export_file(DAY, MORNING, make_export_line(route)) for route in ("1", "2")
    )
    valid_file = make_export_file("2025-07-02", MORNING, "02.07.2025;3;;;;;;")
    invalid_file = make_inbox_file("daily_csv", b"", EVENING, "2025-07-02")
    batch_dirs = [
        write_tables(tmp_path / str(i), trips=stored_trips, inbox_files=files)
        for i, files in enumerate(
            [[first_file, valid_file], [second_file, invalid_file]]
        )
    ]
    for i, order in enumerate(permutations(batch_dirs)):
        for batch_dir in order:
            merged_df = plans.merge_exports_into_trips(
                spark, batch_dir, f"{tmp_path}/store-{i}"
            )
        assert collect_sorted_rows(merged_df, "route", "service_date") == [
            ("1", date(2025, 7, 1)),
            ("2", date(2025, 7, 1)),
            ("input", date(2025, 7, 2)),
        ]


def test_merge_overwrites_only_exported_days_and_is_idempotent(
    spark, tmp_path, store_dir
):
    stored_trips = [
        trip("old", "1.7.2025"),
        trip("kept", "30.06.2025"),
        trip("undated", "н/д"),
    ]
    files = [
        make_export_file(DAY, MORNING, make_export_line("new")),
        make_export_file("2025-06-30", MORNING),
    ]
    plans.merge_exports_into_trips(
        spark, write_tables(tmp_path / "1", trips=stored_trips), store_dir
    )
    june_files = list_data_files(f"{store_dir}/trips", "2025-06")

    batch_dir = write_tables(tmp_path / "2", trips=stored_trips, inbox_files=files)
    for _ in range(2):
        merged_df = plans.merge_exports_into_trips(spark, batch_dir, store_dir)
        assert collect_sorted_rows(merged_df, "route", "service_date", "origin") == [
            ("kept", date(2025, 6, 30), "stored"),
            ("new", date(2025, 7, 1), "export"),
            ("undated", None, "stored"),
        ]
    assert list_data_files(f"{store_dir}/trips", "2025-06") == june_files


def test_ingests_exports_from_landing_directory(spark, tmp_path, store_dir):
    route_by_path = {
        "20250702T060000/north.csv": "old",
        "20250703T060000/north.csv": "1",
        "20250703T060000/south.csv": "2",
    }
    for relative_path, route in route_by_path.items():
        file_path = tmp_path / "landing" / DAY / relative_path
        file_path.parent.mkdir(parents=True, exist_ok=True)
        file_path.write_text(
            f"{EXPORT_HEADER}\n{make_export_line(route)}\n", encoding="utf-8"
        )
    trips_df = plans.ingest_daily_csv(spark, str(tmp_path / "landing"), store_dir)
    assert collect_sorted_rows(trips_df, "route") == [("1",), ("2",)]

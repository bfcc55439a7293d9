"""Tests for model accuracy on holdout dates and behaviour with sparse training data."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from routeledger import models
from routeledger.models.loss_factors import fit_loss_factors
from routeledger.specs import build_spec_sql
from tests.example import EXAMPLE_TABLES
from tests.support import connect_duckdb, collect_sorted_rows, trip, write_tables


def to_pandas(df):
    return df.toArrow().to_pandas()


def assert_non_model_columns_match(result, data_dir, query):
    """Assert that the model-independent columns selected by the query match its output exactly."""
    expected = connect_duckdb(data_dir).sql(query)
    actual_rows = result[expected.columns].itertuples(index=False, name=None)
    assert Counter(actual_rows) == Counter(expected.fetchall())


def test_trip_loss_risk_beats_overall_rate_baseline(spark, large_sample_dir):
    timed_trips_sql = (
        f"({build_spec_sql('service_trips')}) WHERE start_minute IS NOT NULL"
    )
    baseline_sql = f"SELECT count(reason) / count(*) FROM {timed_trips_sql} AND service_date < '2025-06-01'"
    ((baseline_rate,),) = connect_duckdb(large_sample_dir).sql(baseline_sql).fetchall()
    predictions = to_pandas(models.trip_loss_risk(spark, large_sample_dir))
    holdout_sql = f"""
        SELECT route, service_date, start_minute // 60 AS start_hour,
               count(*) AS plan_trips, count(reason) AS lost_trips
        FROM {timed_trips_sql} AND service_date >= '2025-06-01' GROUP BY ALL
    """
    assert_non_model_columns_match(predictions, large_sample_dir, holdout_sql)

    def log_loss(probability):
        completed_trips = predictions.plan_trips - predictions.lost_trips
        return -(
            predictions.lost_trips * np.log(probability)
            + completed_trips * np.log(1 - probability)
        ).sum()

    assert predictions.loss_probability.between(0, 1, inclusive="neither").all()
    assert log_loss(predictions.loss_probability) < 0.98 * log_loss(baseline_rate)


@pytest.mark.parametrize("history", [[], [trip(reason="Сход")] * 500, [trip()] * 500])
def test_trip_loss_risk_has_no_label_leakage(spark, tmp_path, history):
    holdout_trips = [
        trip("new", "02.06.2025"),
        trip("also new", "02.06.2025", reason="Сход"),
    ]
    holdout_trips += [trip("10", "02.06.2025", start="24:10")]
    risks = models.trip_loss_risk(
        spark, write_tables(tmp_path, trips=history + holdout_trips)
    )
    (_, completed_trip_risk), (_, lost_trip_risk) = collect_sorted_rows(
        risks, "lost_trips", "loss_probability"
    )
    assert 0 < completed_trip_risk == lost_trip_risk < 1


def test_site_forecast_beats_historical_mean_baseline(spark, large_sample_dir):
    daily_counts = connect_duckdb(large_sample_dir).sql(f"""
        SELECT site, service_date, count(*) AS plan_trips, count(reason) AS lost_trips
        FROM ({build_spec_sql("priced_trips")})
        WHERE planned_start IS NOT NULL AND site IN ('Витебский', 'Горская', 'Зеленогорск')
        GROUP BY ALL ORDER BY ALL
        """).df()
    historical_mean = (
        daily_counts[daily_counts.service_date < "2025-06-01"]
        .groupby("site")
        .lost_trips.mean()
    )
    june_counts = daily_counts[daily_counts.service_date.dt.month == 6]

    forecast = to_pandas(models.forecast_site_losses(spark, large_sample_dir))
    forecast = forecast.sort_values(["site", "service_date"])

    count_columns = ["plan_trips", "lost_trips"]
    assert (
        forecast[count_columns].values.tolist()
        == june_counts[count_columns].values.tolist()
    )
    absolute_error = (forecast.forecast_lost - forecast.lost_trips).abs().sum()
    assert absolute_error < 0.2 * forecast.lost_trips.sum()
    assert (
        absolute_error
        < (forecast.site.map(historical_mean) - forecast.lost_trips).abs().sum()
    )


def test_site_forecast_falls_back_to_company_rate_without_history(spark, tmp_path):
    trips = [trip(), trip(reason="Сход"), *[trip(day="03.06.2025")] * 4]
    allocations = [
        *EXAMPLE_TABLES["route_allocations"],
        (9, "10", "2025-06-03", None, "5", "Зеленогорск"),
    ]
    data_dir = write_tables(tmp_path, trips=trips, route_allocations=allocations)
    forecast = models.forecast_site_losses(spark, data_dir)
    assert collect_sorted_rows(forecast, "site", "forecast_lost") == [
        ("Зеленогорск", 2)
    ]


def test_clusters_explain_most_profile_variance(spark, large_sample_dir):
    routes = to_pandas(models.route_loss_clusters(spark, large_sample_dir))
    profiles_sql = f"""
        SELECT route, count(*) AS lost_trips,
               count(*) FILTER (start_minute < 600) / lost_trips AS morning_share,
               count(*) FILTER (start_minute BETWEEN 600 AND 899) / lost_trips AS midday_share,
               count(*) FILTER (start_minute BETWEEN 900 AND 1199) / lost_trips AS evening_share,
               count(*) FILTER (start_minute >= 1200) / lost_trips AS late_share
        FROM ({build_spec_sql("service_trips")})
        WHERE reason IS NOT NULL AND start_minute IS NOT NULL
        GROUP BY route HAVING lost_trips >= 10
    """
    assert_non_model_columns_match(routes, large_sample_dir, profiles_sql)
    shares = routes.filter(like="_share")
    residuals = shares - shares.groupby(routes.cluster_id).transform("mean")
    assert set(routes.cluster_id) == {0, 1, 2, 3}
    assert (residuals**2).values.sum() < 0.5 * (
        (shares - shares.mean()) ** 2
    ).values.sum()


def test_identical_profiles_share_cluster_with_few_routes(spark, tmp_path):
    losses = {
        "a": ("9:59", 10),
        "b": ("0:00", 20),
        "c": ("20:00", 10),
        "rare": ("12:00", 9),
    }
    trips = [
        trip(route, reason="Сход", start=start)
        for route, (start, count) in losses.items()
        for _ in range(count)
    ]
    clusters = models.route_loss_clusters(spark, write_tables(tmp_path, trips=trips))
    expected = [("a", 1, 0), ("b", 1, 0), ("c", 0, 1)]
    assert (
        collect_sorted_rows(clusters, "route", "morning_share", "cluster_id")
        == expected
    )


def test_suggested_responsibility_meets_accuracy_threshold(spark, large_sample_dir):
    suggestions = to_pandas(models.suggest_responsibility(spark, large_sample_dir))
    scored_entries_sql = f"""
        SELECT id, if(responsible_department IS NULL, NULL, nullif(category, 'Неизвестно'))
                   AS known_category
        FROM ({build_spec_sql("logged_entries")})
        WHERE kind = 'forecast'
          AND (known_category IS NOT NULL AND date_event < '2025-06-01') IS NOT TRUE
    """
    assert_non_model_columns_match(suggestions, large_sample_dir, scored_entries_sql)
    labelled = suggestions.dropna(subset="known_category")
    assert suggestions.suggested_category.notna().all()
    assert suggestions.confidence.between(0, 1).all()
    assert (labelled.known_category == labelled.suggested_category).mean() > 0.85


@pytest.mark.parametrize("departments", [[], ["ОЭДО"], ["ОЭДО", "ОЭДО", "Ремзона"]])
def test_only_categories_seen_in_training_are_suggested(spark, tmp_path, departments):
    training_entries = [("2025-04-01", department) for department in departments]
    entries = [(None, "ЦДС"), ("2025-04-01", "Склад"), *training_entries]
    incidents = [
        (incident_id, day, None, None, None, None, None, department, None, None)
        for incident_id, (day, department) in enumerate(entries)
    ]
    data_dir = write_tables(tmp_path, forecast_incidents=incidents)
    suggestions = models.suggest_responsibility(spark, data_dir)
    expected = [(0, "Другое", "ОЭДО"), (1, None, "ОЭДО")] if departments else []
    assert collect_sorted_rows(suggestions.drop("confidence")) == expected


def test_withdrawal_probability_meets_auc_threshold(spark, large_sample_dir):
    acts = to_pandas(models.act_withdrawal_chance(spark, large_sample_dir))
    holdout_sql = """
        SELECT id, date_event, add_info IS NOT DISTINCT FROM 'Нарушение снято' AS withdrawn
        FROM confirmed_acts WHERE date_event >= '2025-06-01'
    """
    assert_non_model_columns_match(acts, large_sample_dir, holdout_sql)
    num_positive = acts.withdrawn.sum()
    num_negative = (~acts.withdrawn).sum()
    rank_sum = acts.withdrawal_probability.rank()[acts.withdrawn].sum()
    assert (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    ) > 0.72


@pytest.mark.parametrize(
    ("statuses", "chance"), [([], 0.5), ([None], 0), (["Нарушение снято"], 1)]
)
def test_withdrawal_probability_with_sparse_training_data(
    spark, tmp_path, statuses, chance
):
    entries = [
        ("2025-06-01", None),
        (None, None),
        *(("2025-05-31", status) for status in statuses),
    ]
    acts = [(act_id, *entry, *[None] * 6) for act_id, entry in enumerate(entries)]
    predictions = models.act_withdrawal_chance(
        spark, write_tables(tmp_path, confirmed_acts=acts)
    )
    assert collect_sorted_rows(
        predictions, "id", "withdrawn", "withdrawal_probability"
    ) == [(0, False, chance)]


def reference_alternating_factors(cells):
    table = pd.DataFrame(cells, columns=["route", "column", "plan", "lost"])
    plan, lost = (
        table.pivot(index="route", columns="column", values=name).fillna(0)
        for name in ("plan", "lost")
    )
    expected_losses = plan.values * lost.values.sum() / plan.values.sum()
    route_losses = lost.values.sum(axis=1)
    column_losses = lost.values.sum(axis=0)
    column_factors = np.ones(plan.shape[1])
    previous_factors = 0
    while np.abs(column_factors - previous_factors).max() > 1e-10:
        route_factors = (route_losses + 20) / (expected_losses @ column_factors + 20)
        previous_factors = column_factors
        column_factors = (column_losses + 20) / (route_factors @ expected_losses + 20)
    keys = [("route", name) for name in plan.index] + [
        ("column", name) for name in plan.columns
    ]
    return dict(zip(keys, [*route_factors, *column_factors]))


def assert_factors(factors_df, cells):
    rows = collect_sorted_rows(factors_df)
    factors = {(kind, name): factor for kind, name, _, _, factor in rows}
    assert factors == pytest.approx(reference_alternating_factors(cells), rel=0.003)
    planned_trips = Counter()
    for route, column, plan, _ in cells:
        planned_trips.update({("route", route): plan, ("column", column): plan})
    assert {(kind, name): plan for kind, name, plan, _, _ in rows} == planned_trips


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_loss_factors_match_reference_implementation(spark, request, data):
    data_dir = request.getfixturevalue(data)
    cells = connect_duckdb(data_dir).sql(
        f"SELECT route, fleet_column, count(*), count(reason) FROM ({build_spec_sql('allocated_trips')})"
        " WHERE planned_start IS NOT NULL AND fleet_column IS NOT NULL GROUP BY ALL"
    )
    assert_factors(models.route_column_loss_factors(spark, data_dir), cells.fetchall())


@pytest.mark.parametrize(
    "cells",
    [
        [("a", "1", 50, 0), ("b", "2", 5, 0)],
        [("a", "1", 10**6, 300_000), ("a", "2", 10**6, 20_000), ("b", "3", 10**6, 100)],
    ],
    ids=["no losses", "few large routes"],
)
def test_loss_factors_handle_extreme_counts(spark, cells):
    schema = "route string, fleet_column string, plan_trips long, lost_trips long"
    assert_factors(fit_loss_factors(spark.createDataFrame(cells, schema)), cells)

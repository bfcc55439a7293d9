"""Tests that company and site plan-fact metrics share a single shuffle of the price groups."""

import re

import pytest

from routeledger.operators.counts import aggregate_trip_counts
from routeledger.operators.filters import explode_scopes
from routeledger.operators.plan_fact import (
    PRICE_GROUP,
    daily_plan_fact,
    plan_fact_by_scope,
)
from routeledger.operators.prepare import prepare_trips
from routeledger.session import materialize
from routeledger.sources.dataset import Dataset
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def prepared(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    trips = prepare_trips(
        dataset["trips"], *dataset.route_sheets, dataset["route_allocations"]
    )
    return materialize(trips, "prepared")


@pytest.mark.parametrize("tallied", [False, True])
def test_price_groups_are_shuffled_once_for_all_scopes(prepared, tallied):
    input_df = (
        aggregate_trip_counts(prepared, [*PRICE_GROUP, "site"]) if tallied else prepared
    )
    report = plan_fact_by_scope(input_df)
    shuffle_keys = re.findall(r"hashpartitioning\((.*)\)", get_physical_plan(report))
    assert [key for key in shuffle_keys if "scope#" in key and "route#" in key] == []
    assert (
        collect_sorted_rows(report)
        == collect_sorted_rows(daily_plan_fact(explode_scopes(input_df), by=["scope"]))
        != []
    )

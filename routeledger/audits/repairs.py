"""Impact of known flaws in the input data and reporting conventions on the plan-fact report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger import rules
from routeledger.functions import tidy_route
from routeledger.operators.counts import aggregate_trip_counts
from routeledger.operators.filters import (
    exclude_routes,
    service_trips,
    repartition_small_trips,
    with_service_day,
)
from routeledger.operators.lookups import (
    ROUTE_DAY,
    attach_route_terms,
    tariff_summary,
    with_distance,
)
from routeledger.operators.ordering import union_levels
from routeledger.operators.plan_fact import daily_plan_fact
from routeledger.operators.versions import without_resends
from routeledger.periods import require_period
from routeledger.plans.warehouse import with_month
from routeledger.schemas import cast_decimals_to_double
from routeledger.session import materialize
from routeledger.sources.dataset import Dataset

_METRIC_COLUMNS = ("plan_trips", "fact_trips", "fact_cost", "max_damage")


def plan_fact_repair_impact(
    spark: SparkSession, data_dir: str, period: str = rules.DEFAULT_PERIOD
) -> DataFrame:
    """Compute monthly company metrics as reported and with each repair applied in isolation.

    The repairs deduplicate resent trips, normalize trip route names, keep one tariff per route,
    and include price groups in which every trip was lost.
    """
    data = Dataset(spark, data_dir)
    distances, capacity, tariffs = data.route_sheets
    period = require_period(period, tariffs.columns).name
    deduped_tariffs = tariff_summary(tariffs, period).select(
        "route", F.col("tariff").alias(period)
    )

    group_cols = [*ROUTE_DAY, "direction"]
    trips = with_service_day(repartition_small_trips(data["trips"]))
    counts = materialize(
        aggregate_trip_counts(service_trips(trips), group_cols), "trip-counts"
    )
    normalized_route_counts = exclude_routes(
        counts.withColumn("route", tidy_route("route")),
        rules.EXCLUDED_TRIP_ROUTES,
        keep_null=False,
    )

    def price_scenarios(
        tariffs_df: DataFrame, **counts_by_repair: DataFrame
    ) -> DataFrame:
        labeled = (
            df.withColumn("repair", F.lit(name))
            for name, df in counts_by_repair.items()
        )
        enriched = attach_route_terms(
            union_levels(*labeled), distances, capacity, tariffs_df, period
        )
        return with_distance(enriched)

    trip_scenarios = price_scenarios(
        tariffs,
        none=counts,
        tidy_routes=normalized_route_counts,
        resends_once=aggregate_trip_counts(
            service_trips(without_resends(trips)), group_cols
        ),
    )
    daily = union_levels(
        daily_plan_fact(
            trip_scenarios.union(price_scenarios(deduped_tariffs, one_tariff=counts)),
            by=["repair"],
        ),
        daily_plan_fact(
            price_scenarios(tariffs, lost_groups=counts),
            count_lost_groups=True,
            by=["repair"],
        ),
    )
    by_month = with_month(daily).groupBy("report_month", "repair")
    return cast_decimals_to_double(
        by_month.agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
    )

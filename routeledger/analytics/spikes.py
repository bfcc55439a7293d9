"""Detection and root cause analysis of spikes in the company's daily maximum penalty."""

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeledger.analytics.reliability import MAD_TO_SIGMA
from routeledger.functions import (
    iso_weekday,
    loss_cause,
    max_damage,
    ratio,
    start_hour,
    times,
    total,
    trip_cost,
)
from routeledger.operators.filters import (
    completed_trips,
    having,
    project_trips,
    service_trips,
)
from routeledger.operators.joins import join_lookup
from routeledger.operators.lookups import ROUTE_DAY
from routeledger.operators.ordering import first_per_key
from routeledger.operators.plan_fact import PRICE_GROUP
from routeledger.operators.prepare import enrich_trips
from routeledger.rules import DEFAULT_PERIOD, PENALTY_FEE
from routeledger.session import materialize
from routeledger.sources.dataset import Dataset

FACTORS = ("site", "fleet_column", "route", "start_hour", "cause")

# Placeholder for a missing factor value, since null acts as a wildcard in segments.
MISSING_LABEL = "(none)"


def aggregate_daily_penalties(dataset: Dataset, period: str) -> DataFrame:
    """Aggregate the company's daily `max_damage` into one cell per combination of FACTORS.

    Only trips that deviate from the plan contribute and, as in the daily report, only if their
    price group has a completed trip. Unplanned trips contribute a negative amount.
    """
    trips = service_trips(project_trips(dataset["trips"]))
    service_keys = [*ROUTE_DAY, "direction"]
    off_plan = (
        trips.filter("isnull(planned_start) = isnull(reason)")
        .groupBy(
            *service_keys,
            "duty",
            start_hour("planned_start").cast("string").alias("start_hour"),
            loss_cause("reason").alias("cause"),
        )
        .agg(F.sum(F.when(F.isnull("reason"), -1).otherwise(1)).alias("lost"))
    )
    priced = enrich_trips(
        materialize(off_plan, "off-plan"),
        *dataset.route_sheets,
        dataset["route_allocations"],
        period,
    )
    active_services = completed_trips(trips).select(*service_keys).distinct()
    return (
        join_lookup(
            having(priced, *PRICE_GROUP), active_services, service_keys, "left_semi"
        )
        .fillna(MISSING_LABEL, list(FACTORS))
        .groupBy("service_date", *FACTORS)
        .agg(
            max_damage(F.sum("lost"), F.sum(times("lost", trip_cost()))).alias("damage")
        )
    )


def flag_spike_days(cells: DataFrame, threshold: float) -> DataFrame:
    """Return daily penalties with a `spike` flag and the mean of comparable non-spike days.

    Weekdays and weekends are scored separately using a robust z-score. The scale is at least one
    penalty fee and at least 5% of the median, to avoid false positives on low-variance history.
    """
    days = cells.groupBy("service_date").agg(
        F.sum("damage").cast("double").alias("day_damage")
    )
    day_type_window = Window.partitionBy("weekend")
    damage = F.col("day_damage")
    median = F.col("median")
    mad = F.median(F.abs(damage - median)).over(day_type_window)
    scale = F.greatest(MAD_TO_SIGMA * mad, median / 20, F.lit(PENALTY_FEE))
    baseline_damage = F.when(~F.col("spike"), damage)
    return (
        days.withColumn("weekend", iso_weekday("service_date") > 5)
        .withColumn("median", F.median(damage).over(day_type_window))
        .withColumn("day_score", (damage - median) / scale)
        .withColumn("spike", F.col("day_score") > threshold)
        .withColumn("usual_day_damage", F.avg(baseline_damage).over(day_type_window))
        .withColumn("ordinary_days", F.count(baseline_damage).over(day_type_window))
    )


def _pool_baseline_cells(cells: DataFrame, days: DataFrame) -> DataFrame:
    """Aggregate cells by `spike_date`, pooling baseline (non-spike) days under a null date."""
    return (
        cells.join(days, "service_date")
        .withColumn("spike_date", F.when(F.col("spike"), F.col("service_date")))
        .groupBy("weekend", "spike_date", *FACTORS)
        .agg(F.sum("damage").alias("damage"))
    )


def _aggregate_by_segment(
    cells: DataFrame, keys: list[str], max_factors: int, **aggs: Column
) -> DataFrame:
    """Aggregate by `segment`, a struct with up to `max_factors` factors set and the rest null."""
    subsets = [
        s for size in range(1, max_factors + 1) for s in combinations(FACTORS, size)
    ]
    grouped = cells.groupingSets(
        [[*keys, *subset] for subset in subsets], *keys, *FACTORS
    )
    totals = grouped.agg(
        *(expr.cast("double").alias(name) for name, expr in aggs.items())
    )
    return totals.select(*keys, F.struct(*FACTORS).alias("segment"), *aggs)


def aggregate_spike_segments(
    pooled_cells: DataFrame, days: DataFrame, max_factors: int
) -> DataFrame:
    """Return each segment's penalty per spike day and its total over comparable baseline days."""
    segments = _aggregate_by_segment(
        pooled_cells, ["weekend", "spike_date"], max_factors, on_day=total("damage")
    )
    baseline = F.sum(F.when(F.isnull("spike_date"), F.col("on_day")))
    return (
        segments.withColumn(
            "ordinary", baseline.over(Window.partitionBy("weekend", "segment"))
        )
        .withColumnRenamed("spike_date", "service_date")
        .join(days, ["service_date", "weekend"])
    )


def _subtract_selected_cells(
    segments: DataFrame, pooled_cells: DataFrame, selected: DataFrame, max_factors: int
) -> DataFrame:
    """Subtract cells covered by each day's selected segments from spike-day and baseline totals."""

    def covers_cell(segment: Column) -> Column:
        return reduce(
            and_, (F.coalesce(segment[name], name) == F.col(name) for name in FACTORS)
        )

    selected_by_day = selected.groupBy("service_date", "weekend").agg(
        F.collect_list("segment").alias("taken")
    )
    covered_totals = _aggregate_by_segment(
        pooled_cells.join(selected_by_day, "weekend").filter(
            F.exists("taken", covers_cell)
        ),
        ["service_date"],
        max_factors,
        taken_on_day=total("damage", F.col("spike_date") == F.col("service_date")),
        taken_ordinary=total("damage", F.isnull("spike_date")),
    )
    return segments.join(
        covered_totals, ["service_date", "segment"], "left"
    ).withColumns(
        {
            name: F.col(name) - F.zeroifnull(f"taken_{name}")
            for name in ("on_day", "ordinary")
        }
    )


def _top_segment_per_day(segments: DataFrame) -> DataFrame:
    """Return each day's top segment by the expectation-based Poisson scan statistic.

    The statistic favours segments that cover much of the excess and little else, so it does not
    default to the broadest or the narrowest segment.
    """
    actual = F.col("on_day")
    baseline = F.zeroifnull("ordinary") / F.col("ordinary_days")
    expected = F.greatest(baseline, F.lit(0)) + PENALTY_FEE
    score = F.round(actual * F.log(actual / expected) - (actual - expected), 3)
    candidates = segments.filter(actual > expected).withColumn(
        "usual_segment_damage", baseline
    )
    sort_order = [
        score.desc(),
        *(F.asc_nulls_last(f"segment.{name}") for name in FACTORS),
    ]
    return first_per_key(candidates, ["service_date"], sort_order)


def select_top_segments(
    pooled_cells: DataFrame, days: DataFrame, segments_per_day: int, max_factors: int
) -> DataFrame:
    """Greedily select each day's top segments, excluding covered cells after each round."""
    segments = materialize(
        aggregate_spike_segments(pooled_cells, days, max_factors), "segments"
    )
    residuals, selected = segments, []
    for rank in range(1, segments_per_day + 1):
        best = _top_segment_per_day(residuals).select(
            *segments.columns, "usual_segment_damage"
        )
        selected.append(
            materialize(best.withColumn("segment_rank", F.lit(rank)), "picks")
        )
        residuals = _subtract_selected_cells(
            segments, pooled_cells, reduce(DataFrame.union, selected), max_factors
        )
    return reduce(DataFrame.union, selected)


def explain_loss_spikes(
    spark: SparkSession,
    data_dir: str,
    period: str = DEFAULT_PERIOD,
    threshold: float = 2.5,
    segments_per_day: int = 3,
    max_factors: int = 3,
) -> DataFrame:
    """Return the segments that explain each spike in the daily maximum penalty.

    A segment sets up to `max_factors` of site, fleet column, route, hour and cause; the others
    are null. Each trip is attributed only to the day's first matching segment, so
    `share_of_rise` is additive within a day.
    """
    cells = materialize(
        aggregate_daily_penalties(Dataset(spark, data_dir), period), "penalty-cells"
    )
    days = materialize(flag_spike_days(cells, threshold), "penalty-days")
    pooled_cells = materialize(_pool_baseline_cells(cells, days), "pooled-cells")
    excess = F.col("on_day") - F.col("usual_segment_damage")
    return select_top_segments(
        pooled_cells, days, segments_per_day, max_factors
    ).select(
        "service_date",
        "day_damage",
        "usual_day_damage",
        "day_score",
        "segment_rank",
        "segment.*",
        F.col("on_day").alias("segment_damage"),
        "usual_segment_damage",
        excess.alias("excess_damage"),
        ratio(excess, F.col("day_damage") - F.col("usual_day_damage")).alias(
            "share_of_rise"
        ),
    )

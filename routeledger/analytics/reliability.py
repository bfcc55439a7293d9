"""Daily and intraday reliability metrics for routes and duties.

Trips are pre-aggregated by day or by minute of day. This bounds each window partition by the
number of days or minutes, regardless of the route's trip volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeledger import rules
from routeledger.functions import computed_once, minute_of_day, month_label, ratio
from routeledger.operators.counts import aggregate_trip_counts
from routeledger.operators.filters import completed_trips, having, service_trips
from routeledger.operators.lookups import ROUTE_DAY
from routeledger.operators.ordering import number_runs
from routeledger.sources.dataset import Dataset

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826

_MINUTES_PER_DAY = 24 * 60


def _route_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_trip_counts(
        service_trips(Dataset(spark, data_dir)["trips"]), ROUTE_DAY
    )


def _disrupted_timetables(
    trips: DataFrame, keys: Sequence[str], least_missed: int
) -> DataFrame:
    """Return one row per planned `minute` for groups with at least `least_missed` missed minutes.

    A minute is flagged `missed` when none of its trips ran. The collected sets are bounded by the
    number of minutes in a day.
    """
    timed = having(trips, *keys).withColumn(
        "minute", computed_once(minute_of_day("planned_start"))
    )
    timetables = timed.groupBy(*keys).agg(
        F.collect_set("minute").alias("planned"),
        F.collect_set(F.when(F.isnull("reason"), F.col("minute"))).alias("run"),
    )
    return (
        timetables.filter(F.size("planned") - F.size("run") >= least_missed)
        .withColumn("minute", F.explode("planned"))
        .selectExpr(*keys, "minute", "NOT array_contains(run, minute) AS missed")
    )


def rolling_route_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 7- and 28-calendar-day completion rates per route, across month boundaries."""
    route_window = Window.partitionBy("route").orderBy(F.unix_date("service_date"))
    window_7d = route_window.rangeBetween(-6, 0)
    window_28d = route_window.rangeBetween(-27, 0)
    planned = F.sum("plan_trips")
    actual = F.sum("fact_trips")
    return _route_day_totals(spark, data_dir).select(
        *ROUTE_DAY,
        "plan_trips",
        "fact_trips",
        ratio(actual.over(window_7d), planned.over(window_7d)).alias("completion_7d"),
        ratio(actual.over(window_28d), planned.over(window_28d)).alias(
            "completion_28d"
        ),
        F.count("*").over(window_28d).cast("int").alias("active_days_28d"),
    )


def low_completion_streaks(
    spark: SparkSession, data_dir: str, threshold_pct: int = 90, min_days: int = 3
) -> DataFrame:
    """Find streaks of operating days with route completion below `threshold_pct` percent."""
    operating_days = _route_day_totals(spark, data_dir).filter("plan_trips > 0")
    flagged_days = operating_days.withColumns(
        {
            "low": F.col("fact_trips") * 100 < F.col("plan_trips") * threshold_pct,
            "final_day": F.max("service_date").over(Window.partitionBy("route")),
        }
    )
    return (
        number_runs(flagged_days, ["route"], "service_date", "low")
        .filter("low")
        .groupBy("route", "run_no")
        .agg(
            F.min("service_date").alias("first_date"),
            F.max("service_date").alias("last_date"),
            F.count("*").cast("int").alias("low_days"),
            F.sum("plan_trips").alias("plan_trips"),
            F.sum("fact_trips").alias("fact_trips"),
            F.bool_or(F.col("service_date") == F.col("final_day")).alias("ongoing"),
        )
        .filter(F.col("low_days") >= min_days)
        .drop("run_no")
    )


def route_day_anomalies(
    spark: SparkSession,
    data_dir: str,
    min_days: int = 14,
    min_lost_trips: int = 3,
    min_mad: float = 0.01,
    threshold: float = 3.5,
) -> DataFrame:
    """Find days on which a route's loss rate was anomalously high.

    `score` is a robust z-score based on the route's median loss rate and median absolute
    deviation (MAD), so outliers do not inflate the baseline.
    """
    route_window = Window.partitionBy("route")
    deviation = F.col("loss_rate") - F.col("usual_rate")
    mad = F.greatest(F.median(F.abs(deviation)).over(route_window), F.lit(min_mad))
    return (
        _route_day_totals(spark, data_dir)
        .filter("plan_trips > 0")
        .withColumn("loss_rate", ratio("lost_trips", "plan_trips"))
        .withColumns(
            {
                "usual_rate": F.median("loss_rate").over(route_window),
                "days": F.count("*").over(route_window),
            }
        )
        .withColumn("score", deviation / (MAD_TO_SIGMA * mad))
        .filter(F.col("days") >= min_days)
        .filter((F.col("lost_trips") >= min_lost_trips) & (F.col("score") > threshold))
        .select(
            *ROUTE_DAY, "plan_trips", "lost_trips", "loss_rate", "usual_rate", "score"
        )
    )


def duty_outages(
    spark: SparkSession, data_dir: str, least_missed: int = 2
) -> DataFrame:
    """Find each duty's streaks of consecutive missed departures and when service resumed."""
    keys = [*ROUTE_DAY, "duty"]
    trips = service_trips(Dataset(spark, data_dir)["trips"])
    departure_window = Window.partitionBy(*keys).orderBy("minute")
    departures = _disrupted_timetables(trips, keys, least_missed).withColumns(
        {
            "next_minute": F.lead("minute").over(departure_window),
            "departures": F.count("*").over(Window.partitionBy(*keys)),
        }
    )
    return (
        number_runs(departures, keys, "minute", "missed")
        .filter("missed")
        .groupBy(*keys, "run_no")
        .agg(
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
            F.count("*").cast("int").alias("missed_departures"),
            F.max_by("next_minute", "minute").alias("resumed_minute"),
            (F.count("*") == F.max("departures")).alias("whole_duty"),
        )
        .filter(F.col("missed_departures") >= least_missed)
        .drop("run_no")
    )


def service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find service gaps where lost trips pushed the headway above the scheduled maximum."""
    keys = [*ROUTE_DAY, "heading"]
    is_forward = F.col("direction").isin(*rules.FORWARD_DIRECTIONS)
    trips = service_trips(Dataset(spark, data_dir)["trips"]).withColumn(
        "heading", F.when(is_forward, "forward").when(~is_forward, "reverse")
    )
    departure_window = Window.partitionBy(*keys).orderBy("minute")
    minute = F.col("minute")
    run_minute = F.when(~F.col("missed"), minute)
    prev_run_minute = F.max(run_minute).over(
        departure_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    headways = _disrupted_timetables(trips, keys, least_missed=1).withColumns(
        {
            "planned_gap": minute - F.lag("minute").over(departure_window),
            "actual_gap": run_minute - prev_run_minute,
        }
    )
    longest_then_earliest = F.col("actual_gap") * _MINUTES_PER_DAY - minute
    return (
        headways.groupBy(*keys)
        .agg(
            F.count("*").cast("int").alias("planned_departures"),
            F.count(run_minute).cast("int").alias("run_departures"),
            F.max("planned_gap").alias("planned_gap_minutes"),
            F.max("actual_gap").alias("actual_gap_minutes"),
            F.max_by(minute - F.col("actual_gap"), longest_then_earliest).alias(
                "gap_start_minute"
            ),
        )
        .filter("actual_gap_minutes > planned_gap_minutes")
    )


def departure_punctuality(
    spark: SparkSession, data_dir: str, early_minutes: int = 1, late_minutes: int = 5
) -> DataFrame:
    """Return on-time departure metrics for completed trips per route and month.

    Complements the completion rate, which counts late trips as completed. Delays wrap around
    midnight using the shorter interval, so 23:58 to 0:03 is five minutes late.
    """
    raw_trips = Dataset(spark, data_dir).with_extra("trips", actual_start="string")
    raw_delay = minute_of_day("actual_start") - minute_of_day("planned_start")
    half_day = _MINUTES_PER_DAY // 2
    trip_delays = completed_trips(service_trips(raw_trips)).withColumn(
        "delay",
        computed_once(F.pmod(raw_delay + half_day, _MINUTES_PER_DAY) - half_day),
    )
    delay = F.col("delay")
    is_on_time = delay.between(-early_minutes, late_minutes)
    return (
        having(trip_delays, "delay")
        .groupBy(month_label("service_date").alias("report_month"), "route")
        .agg(
            F.count("*").alias("timed_trips"),
            F.count_if(delay < -early_minutes).alias("early_trips"),
            F.count_if(delay > late_minutes).alias("late_trips"),
            (F.count_if(is_on_time) / F.count("*")).alias("on_time_share"),
            (F.sum(delay) / F.count("*")).alias("mean_delay_minutes"),
            F.max(delay).alias("worst_delay_minutes"),
        )
    )

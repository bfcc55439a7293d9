"""Deduplicate scheduled trips that the monitoring system exported more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeledger.operators.filters import having

SCHEDULED_TRIP_KEY = ("route", "service_date", "direction", "planned_start", "duty")


def latest_versions(trips: DataFrame) -> DataFrame:
    """Return one row per complete trip key, with the most recently exported `reason`.

    Ties on export time resolve to the lowest reason, nulls first. `versions` is the trip's row
    count, and `amended` is true if the reason differs between those rows.
    """
    age = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' - exported_at")
    latest = F.min(F.struct(age.alias("age"), "reason"))
    version_count = F.count("*")
    reason_count = F.count("reason")
    is_amended = (reason_count > 0) & (
        (reason_count < version_count) | (F.min("reason") != F.max("reason"))
    )
    # Spark uses sort-based aggregation for strings; a leading hash key short-circuits most comparisons.
    grouped = having(trips, *SCHEDULED_TRIP_KEY).groupBy(
        F.xxhash64(*SCHEDULED_TRIP_KEY), *SCHEDULED_TRIP_KEY
    )
    return grouped.agg(
        latest["reason"].alias("reason"),
        version_count.alias("versions"),
        is_amended.alias("amended"),
    ).select(*SCHEDULED_TRIP_KEY, "reason", "versions", "amended")


def without_resends(trips: DataFrame) -> DataFrame:
    """Deduplicate trips with `latest_versions`, passing through rows with a null in any key column."""
    null_key_trips = trips.filter(
        " OR ".join(f"{name} IS NULL" for name in SCHEDULED_TRIP_KEY)
    )
    return latest_versions(trips).unionByName(
        null_key_trips.selectExpr(
            *SCHEDULED_TRIP_KEY, "reason", "1L AS versions", "false AS amended"
        )
    )

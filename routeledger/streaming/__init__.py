"""Streaming jobs that incrementally update stored tables as new input files arrive.

Each job processes the files added since its last run, updates its tables under `store_dir`, stops
and returns the result. Rerunning it with the same `store_dir` resumes from its checkpoint.
`files_per_batch` limits the micro-batch size. If `poll_seconds` is set, the job keeps running and
polls for new files at that interval.

Rows can arrive weeks late and must not be dropped, so watermarks cannot be used to evict state.
State that grows with trip volume is kept in a journal on shared storage, not in the state store.
"""

from routeledger.streaming.bursts import stream_incident_bursts
from routeledger.streaming.incidents import (
    stream_damage_totals,
    stream_priced_incidents,
)
from routeledger.streaming.trips import (
    stream_daily_exports,
    stream_plan_fact,
    stream_route_completion,
    stream_trip_corrections,
)

__all__ = [
    "stream_daily_exports",
    "stream_damage_totals",
    "stream_incident_bursts",
    "stream_plan_fact",
    "stream_priced_incidents",
    "stream_route_completion",
    "stream_trip_corrections",
]

"""Registry of all jobs in the library, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from routeledger import analytics, audits, models, plans, steps, streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (plans, audits, analytics, models, streaming, steps)
    for name in package.__all__
}

"""Override report input tables with the tables stored by the ingestion jobs."""

from collections.abc import Sequence

from routeledger.plans.revisions import revised_sheets
from routeledger.plans.snapshot import database_copies
from routeledger.plans.warehouse import Warehouse
from routeledger.sources.dataset import Dataset

STORED_INPUTS = {"routes": revised_sheets, "database": database_copies}


def with_stored_inputs(
    data: Dataset, warehouse: Warehouse, stored: Sequence[str]
) -> Dataset:
    """Return the dataset with the `stored` inputs read from the store. Raises if one is missing.

    `routes` selects the distance history and route rates; `database` the five snapshot tables.
    """
    if unknown := set(stored) - STORED_INPUTS.keys():
        choices = ", ".join(STORED_INPUTS)
        raise ValueError(
            f"unknown stored inputs {sorted(unknown)}; choose from {choices}"
        )
    for name in stored:
        data = data.replacing(name, **STORED_INPUTS[name](warehouse))
    return data

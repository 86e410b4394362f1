"""Registry of plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from beaconlake.plans import (
    audits,
    change_capture,
    fleet,
    geography,
    ingestion,
    layers,
    panels,
    predictions,
    spreadsheets,
    streams,
)

Plan = Callable[..., DataFrame]

_PLAN_MODULES = (
    ingestion,
    layers,
    spreadsheets,
    panels,
    audits,
    change_capture,
    streams,
    fleet,
    geography,
    predictions,
)


def discover_plans() -> dict[str, Plan]:
    return {
        name: member
        for module in _PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

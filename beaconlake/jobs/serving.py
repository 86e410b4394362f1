"""Serve a single dashboard panel or CSV export from the Silver and Gold tables without modifying them."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.analytics import dashboard
from beaconlake.analytics.dashboard import SELECT_ALL, Selection
from beaconlake.jobs import exports
from beaconlake.layers import gold, silver
from beaconlake.sources.warehouse import Warehouse, get_affected_partitions


@dataclass(frozen=True)
class Request:
    """A viewer's selection and request time, bound to one snapshot of Silver (``readings``) and Gold (``days``)."""

    readings: DataFrame
    days: DataFrame
    selection: Selection
    now: datetime

    @classmethod
    def of(
        cls, warehouse: Warehouse, selection: Selection, now: datetime | None
    ) -> "Request":
        layers = warehouse.read_existing(silver.TABLE), warehouse.read_existing(
            gold.TABLE
        )
        return cls(*layers, selection, now or datetime.now(timezone.utc))

    def readings_for(self, dates: DataFrame) -> DataFrame:
        """Return Silver readings, pruning the partitions not needed for ``dates`` where possible."""
        partitions = get_affected_partitions(silver.TABLE, dates)
        return (
            self.readings
            if partitions is None
            else self.readings.where(
                F.col("event_date").cast("string").isin(partitions)
            )
        )


@dataclass(frozen=True)
class Panel:
    """A dashboard panel. ``readings`` is a SQL expression for the number of readings a row covers, if applicable."""

    compute: Callable[[Request], DataFrame]
    readings: str | None = None


def _make_gold_panel(
    compute: Callable[[DataFrame, Selection], DataFrame], reading_count_expr: str
) -> Panel:
    return Panel(
        lambda request: compute(request.days, request.selection), reading_count_expr
    )


def _count_live_readings(request: Request) -> DataFrame:
    dates = dashboard.get_live_event_dates(request.days, request.now, request.selection)
    return dashboard.live_count(
        request.readings_for(dates), request.now, request.selection
    )


def _get_latest_events(request: Request) -> DataFrame:
    dates = dashboard.get_latest_event_dates(request.days, request.selection)
    return dashboard.latest_events(request.readings_for(dates), request.selection)


PANELS = {
    "device_options": Panel(lambda request: dashboard.get_device_options(request.days)),
    "date_bounds": Panel(lambda request: dashboard.get_date_bounds(request.days)),
    "kpi_row": _make_gold_panel(dashboard.kpi_row, "total_readings"),
    "live_count": Panel(_count_live_readings, "live_count"),
    "reading_trend": _make_gold_panel(dashboard.reading_trend, "total_readings"),
    "top_devices": _make_gold_panel(dashboard.top_devices, "total_readings"),
    "device_positions": _make_gold_panel(dashboard.device_positions, "total_readings"),
    "device_summary": _make_gold_panel(dashboard.device_summary, "readings"),
    "quality_breakdown": _make_gold_panel(dashboard.quality_breakdown, "reading_count"),
    "worst_offenders": _make_gold_panel(dashboard.worst_offenders, "delayed"),
    "latest_events": Panel(_get_latest_events, "1"),
}

EXPORTS = {
    "export_gold_csv": (exports.export_gold, gold.TABLE),
    "export_events_csv": (exports.export_events, silver.TABLE),
    "export_device_summary_csv": (exports.export_device_summary, gold.TABLE),
}


def serve(
    warehouse: Warehouse,
    name: str,
    selection: Selection = SELECT_ALL,
    now: datetime | None = None,
) -> DataFrame:
    """Return the named panel or export, reading only the dates it needs. ``now`` defaults to the current time."""
    if name in EXPORTS:
        export, table = EXPORTS[name]
        return export(warehouse, warehouse.read_existing(table), selection)
    if name not in PANELS:
        raise ValueError(f"{name!r} is none of {', '.join(PANELS | EXPORTS)}")
    return PANELS[name].compute(Request.of(warehouse, selection, now))

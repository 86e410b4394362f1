"""Materialize every dashboard panel so that viewers read small precomputed tables."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.analytics.dashboard import SELECT_ALL, Selection
from beaconlake.jobs.serving import PANELS, Request
from beaconlake.sources.warehouse import Table, Warehouse

# Each table version contains one folder per panel.
_PANELS_TABLE = Table("dashboard", "panels", {})


def refresh_dashboard(
    warehouse: Warehouse, selection: Selection = SELECT_ALL, now: datetime | None = None
) -> DataFrame:
    """Overwrite the stored panels, and return each panel's row count and the number of readings it covers.

    All panels are computed from the same snapshot of Silver and Gold and are published atomically.
    They are small independent jobs, so they are submitted concurrently.
    """
    request = Request.of(warehouse, selection, now)
    wrap_target = inheritable_thread_target(warehouse.spark)
    with warehouse.replacing(_PANELS_TABLE) as folder, ThreadPoolExecutor(
        len(PANELS)
    ) as pool:
        futures = [
            pool.submit(wrap_target(_store), request, name, f"{folder}/{name}")
            for name in PANELS
        ]
        return reduce(DataFrame.unionByName, [future.result() for future in futures])


def read_stored_panels(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the panels from the last successful refresh by name, or an empty dict if there hasn't been one."""
    folders = warehouse.folders(_PANELS_TABLE)
    return {
        name: warehouse.spark.read.parquet(f"{folder}/{name}")
        for folder in folders
        for name in PANELS
    }


def _store(request: Request, name: str, folder: str) -> DataFrame:
    panel = PANELS[name]
    panel_df = panel.compute(request)
    panel_df.write.parquet(folder)
    stored = panel_df.sparkSession.read.schema(panel_df.schema).parquet(folder)
    reading_count = (
        F.lit(None)
        if panel.readings is None
        else F.coalesce(F.sum(F.expr(panel.readings)), F.lit(0))
    )
    return stored.agg(
        F.lit(name).alias("panel"),
        F.count("*").alias("row_count"),
        reading_count.cast("bigint").alias("readings"),
    )

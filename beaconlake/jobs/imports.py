"""Import saved CSV exports, given as ``file_name`` and ``file_text``, into typed tables.

Each file's layout is detected from its header, so every job accepts the same mixed set of files. Invalid lines are
written to a quarantine table with their file name, line number and error reason.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import quality
from beaconlake.jobs.exports import EVENTS_LAYOUT, GOLD_LAYOUT, SUMMARY_LAYOUT
from beaconlake.layers import gold
from beaconlake.sources import csv_files
from beaconlake.sources.scratch import materialize, materialize_with_metrics
from beaconlake.sources.warehouse import Table, Warehouse

_LINEAGE_COLUMNS = {"file_name": "string", "line_number": "int"}

# Spark adds a 4 MB open cost per file by default, so a 128 MB partition holds only 32 files of a few kilobytes each.
# Lowering the open cost raises that to about a thousand.
_OPEN_COST = "spark.sql.files.openCostInBytes"
_DOWNLOAD_OPEN_COST = "128k"


def _keep_latest_saved(lines: DataFrame) -> DataFrame:
    value_columns = (name for name in gold.COLUMNS if name not in gold.KEYS)
    latest = F.max(F.struct(*_LINEAGE_COLUMNS, *value_columns)).alias("winner")
    return lines.groupBy(*gold.KEYS).agg(latest).select(*gold.KEYS, "winner.*")


EVENT_LINES = Table(
    "imported",
    "events",
    _LINEAGE_COLUMNS | EVENTS_LAYOUT.columns | {"data_quality_severity": "string"},
)
SUMMARY_LINES = Table(
    "imported", "device_summaries", _LINEAGE_COLUMNS | SUMMARY_LAYOUT.columns
)
GOLD_HISTORY = Table(
    "imported",
    "gold_history",
    gold.COLUMNS | _LINEAGE_COLUMNS,
    "event_date",
    sort_by=("device_id",),
    fold=_keep_latest_saved,
)
QUARANTINE = Table(
    "imported", "bad_lines", _LINEAGE_COLUMNS | {"line": "string", "problem": "string"}
)


def _with_severity(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "data_quality_severity", quality.severity_of_label(F.col("status"))
    )


# Maps each file kind to its layout, its target table and the transform applied to its valid lines.
_FILE_KINDS = {
    "event": (EVENTS_LAYOUT, EVENT_LINES, _with_severity),
    "summary": (SUMMARY_LAYOUT, SUMMARY_LINES, lambda lines: lines),
    "gold": (GOLD_LAYOUT, GOLD_HISTORY, _keep_latest_saved),
}


def _load_files(
    warehouse: Warehouse,
    files: DataFrame,
    kind: str,
    load: str,
    parse: Callable[[DataFrame, csv_files.Layout], DataFrame] = csv_files.parse_lines,
) -> tuple[DataFrame, DataFrame]:
    """Load the files of one kind. Return all parsed data lines and the valid rows as stored."""
    layout, table, transform = _FILE_KINDS[kind]
    lines = materialize(parse(files, layout), "lines")
    warehouse.append(
        QUARANTINE, lines.where(F.col("problem").isNotNull()), f"{kind}-{load}"
    )
    # The history table always appends; the other tables overwrite an earlier load with the same name.
    stored = warehouse.append(
        table,
        transform(lines.where(F.col("problem").isNull())),
        None if table.fold else load,
    )
    return lines, stored


def import_events(
    warehouse: Warehouse, files: DataFrame, load: str = "all"
) -> DataFrame:
    """Load event-explorer files, mapping status labels back to severities."""
    return _load_files(warehouse, files, "event", load)[1]


def import_summaries(
    warehouse: Warehouse, files: DataFrame, load: str = "all"
) -> DataFrame:
    """Load device-summary files without further transformation."""
    return _load_files(warehouse, files, "summary", load)[1]


def import_gold_history(
    warehouse: Warehouse, files: DataFrame, load: str = "all"
) -> DataFrame:
    """Upsert Gold files by device and day, and return the full history.

    File names start with the save timestamp, so the greatest name takes precedence, then the last line in the file.
    The import is therefore idempotent and independent of load order.
    """
    _load_files(warehouse, files, "gold", load)
    return warehouse.read(GOLD_HISTORY).drop("line_number")


@contextmanager
def _pack_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the file open cost so scans pack more small files per partition, within the usual size limit."""
    original_open_cost = spark.conf.get(_OPEN_COST)
    spark.conf.set(_OPEN_COST, _DOWNLOAD_OPEN_COST)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_COST, original_open_cost)


def _parse_downloads(
    files: DataFrame, layout: csv_files.Layout, any_long: bool
) -> DataFrame:
    """Parse files, repartitioning only the large ones. A shuffle would just move a small file whole to another task."""
    lines = csv_files.parse_lines(files.where(~F.col("is_long")), layout, spread=False)
    return (
        lines.unionByName(csv_files.parse_lines(files.where("is_long"), layout))
        if any_long
        else lines
    )


def import_folder(warehouse: Warehouse, folder: str, load: str = "all") -> DataFrame:
    """Load each file in a folder into the table matching its layout, and return a per-file report.

    Reloading under the same ``load`` name is idempotent. Use a different name for another folder to keep both.
    """
    with _pack_small_files(warehouse.spark):
        raw_files = csv_files.with_is_long(
            csv_files.read_text_files(warehouse.spark, folder)
        )
        files, metrics = materialize_with_metrics(
            raw_files, "downloads", long_files=F.count_if("is_long")
        )
    parse = partial(_parse_downloads, any_long=metrics["long_files"] > 0)
    text = F.col("file_text")
    loaded = (
        _load_files(warehouse, files, kind, load, parse)[0].select(
            *_LINEAGE_COLUMNS, "device_id", "problem"
        )
        for kind in _FILE_KINDS
    )
    is_valid = F.col("problem").isNull()
    file_stats = (
        reduce(DataFrame.union, loaded)
        .groupBy("file_name")
        .agg(
            F.count_if(is_valid).alias("good_lines"),
            F.count_if(~is_valid).alias("quarantined_lines"),
            F.countDistinct(F.when(is_valid, F.col("device_id"))).alias("device_count"),
            F.min(F.when(~is_valid, F.col("line_number"))).alias("first_bad_line"),
        )
    )
    header_matches = (
        F.when(layout.heads(text), kind) for kind, (layout, _, _) in _FILE_KINDS.items()
    )
    kind = F.coalesce(
        *header_matches, F.when(text.isin("", "\ufeff"), "empty").otherwise("unknown")
    )
    report = files.select("file_name", kind.alias("layout")).join(
        file_stats, "file_name", "left"
    )
    return report.fillna(0, ["good_lines", "quarantined_lines", "device_count"])

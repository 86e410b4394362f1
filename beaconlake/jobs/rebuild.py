"""Build and test the Bronze, Silver and Gold tables. Each step reads the table written by the previous step."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.functions import clock, quality
from beaconlake.layers import bronze, envelopes, gold, silver
from beaconlake.operators.checks import (
    REPORT_COLUMNS,
    accepted_values,
    not_null,
    run_checks,
)
from beaconlake.sources.warehouse import Table, Warehouse

_log = logging.getLogger(__name__)

LAYERS = {"bronze": bronze.TABLE, "silver": silver.TABLE, "gold": gold.TABLE}
VIEWS = {
    "bronze": "bronze_iot_events",
    "silver": silver.TABLE.name,
    "gold": gold.TABLE.name,
}

DATA_TESTS = {
    "silver": (
        not_null("event_id"),
        not_null("device_id"),
        not_null("latitude"),
        not_null("longitude"),
        accepted_values("data_quality_severity", quality.SEVERITIES),
    ),
    "gold": (not_null("device_id"), not_null("event_date"), not_null("reading_count")),
}

TEST_REPORT = Table("analytics", "data_test_report", REPORT_COLUMNS)


class DataQualityError(RuntimeError):
    """Raised when stored data fails a quality check."""


@dataclass(frozen=True)
class DataTestResult:
    """The result of a data test run: the stored report and the names of the failed tests."""

    report: DataFrame
    failed: tuple[str, ...]

    @property
    def passed(self) -> bool:
        return not self.failed

    def raise_if_failed(self) -> None:
        if self.failed:
            raise DataQualityError(f"data tests failed: {', '.join(self.failed)}")


def load_bronze(
    warehouse: Warehouse, records: DataFrame, load: str = "topic"
) -> DataFrame:
    """Write the readable CDC records to Bronze as one load, leaving other loads unchanged."""
    return warehouse.append(bronze.TABLE, bronze.from_topic(records), load)


def rebuild_silver(warehouse: Warehouse) -> DataFrame:
    """Overwrite Silver with the readings from the Bronze table."""
    return warehouse.replace(
        silver.TABLE, silver.from_bronze(warehouse.read_existing(bronze.TABLE))
    )


def rebuild_gold(warehouse: Warehouse) -> DataFrame:
    """Overwrite Gold with daily per-device aggregates of the Silver table."""
    return warehouse.replace(
        gold.TABLE, gold.from_silver(warehouse.read_existing(silver.TABLE))
    )


def run_data_tests(warehouse: Warehouse) -> DataTestResult:
    """Run every declared test on the stored tables and save the report. Failures are logged, not raised."""
    reports = (
        run_checks(model, warehouse.read(LAYERS[model]), checks)
        for model, checks in DATA_TESTS.items()
    )
    report = warehouse.replace(TEST_REPORT, reduce(DataFrame.unionByName, reports))
    failed_rows = report.where(~F.col("passed")).collect()
    failed_names = tuple(
        sorted(f"{row.test_name}({row.model}.{row.column_name})" for row in failed_rows)
    )
    if failed_names:
        _log.warning(
            "Data tests failed in %s: %s", warehouse.root, ", ".join(failed_names)
        )
    return DataTestResult(report, failed_names)


def register_layers(warehouse: Warehouse) -> None:
    """Register the layers as temporary views and, for a persistent warehouse, in the catalog.

    The catalog can't merge deltas on read, so Gold's entry keeps its previous state while it has uncompacted deltas.
    """
    for layer, table in LAYERS.items():
        if not warehouse.exists(table):
            continue
        warehouse.read(table).createOrReplaceTempView(VIEWS[layer])
        if warehouse.catalog_prefix is not None and warehouse.is_settled(table):
            warehouse.register(table)


def run_all(warehouse: Warehouse, records: DataFrame | None = None) -> DataTestResult:
    """Load any ``records`` into Bronze, rebuild Silver and Gold, register the layers and run the data tests."""
    if records is not None:
        load_bronze(warehouse, records)
    rebuild_silver(warehouse)
    rebuild_gold(warehouse)
    register_layers(warehouse)
    return run_data_tests(warehouse)


def build_layer_report(warehouse: Warehouse) -> DataFrame:
    """Return the row, device and reading counts and the test results for each stored layer."""
    layer_inputs = {
        "bronze": (
            envelopes.from_bronze(warehouse.read(bronze.TABLE)),
            F.lit(None).cast("bigint"),
        ),
        "silver": (warehouse.read(silver.TABLE), F.count("*")),
        "gold": (
            warehouse.read(gold.TABLE),
            F.coalesce(F.sum("reading_count"), F.lit(0)),
        ),
    }
    tests = warehouse.read(TEST_REPORT).select("model", "passed").collect()
    layer_stats = (
        df.agg(
            F.lit(layer).alias("layer"),
            F.count("*").alias("row_count"),
            F.countDistinct("device_id").alias("device_count"),
            reading_count.alias("reading_count"),
            F.lit(sum(test.model == layer for test in tests)).alias("tests_run"),
            F.lit(sum(test.model == layer and not test.passed for test in tests)).alias(
                "tests_failed"
            ),
        )
        for layer, (df, reading_count) in layer_inputs.items()
    )
    return reduce(DataFrame.unionByName, layer_stats)


def backfill_snapshot(warehouse: Warehouse, source: DataFrame) -> DataFrame:
    """Load an existing operational table into Bronze as snapshot envelopes, and rebuild Silver."""
    stored = warehouse.append(
        bronze.TABLE,
        bronze.from_rows(source, envelopes.SNAPSHOT, clock.now()),
        "snapshot",
    )
    source_count = source.count()
    stored_count = stored.count()
    if source_count != stored_count:
        raise DataQualityError(
            f"the source has {source_count} rows, but its snapshot has {stored_count}"
        )
    return rebuild_silver(warehouse)


def append_batch(warehouse: Warehouse, readings: DataFrame, load: str) -> DataFrame:
    """Append readings to Silver, write a Gold row for each affected device-day, and return the stored readings."""
    stored = warehouse.append(silver.TABLE, readings, load)
    warehouse.append(gold.TABLE, gold.from_silver(stored), load)
    return stored

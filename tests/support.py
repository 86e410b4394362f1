"""Test helpers for collecting and comparing results and running the plans' reference SQL in DuckDB."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from itertools import takewhile
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from beaconlake import settings
from beaconlake.plans import sql
from beaconlake.sources.manifest import Manifest, Part

INPUT_TABLES = (
    "cdc_topic",
    "raw_topic",
    "iot_events",
    "device_messages",
    "export_files",
    "dashboard_selections",
)

# Use a time zone with a DST transition within the test data, and thresholds low enough that a few hundred rows
# exercise every code path for skewed keys and large tables.
STRESS_CONF = {
    "spark.sql.session.timeZone": "America/Los_Angeles",
    settings.SLICE_ROWS.key: "7",
    settings.CELL_BLOCK_ROWS.key: "2",
    settings.GRAPH_BLOCK_EDGES.key: "30",
    settings.BOUNDARY_BYTES.key: "6000",
    "spark.sql.autoBroadcastJoinThreshold": "6kb",
}


def records(frame: DataFrame) -> list[dict]:
    return frame.toArrow().to_pylist()


def tuples(frame: DataFrame) -> list[tuple]:
    return [tuple(record.values()) for record in records(frame)]


def _sort_key(value: object) -> tuple:
    if isinstance(value, tuple | list):
        return (2, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, float(f"{value:.10g}"))
    return (0, 0) if value is None else (2, value)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-8)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding error."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=False
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def run_sql(data_dir: str, query: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. The query may reference the shared SQL definitions."""
    return connect(data_dir).sql(sql.with_definitions(query)).fetchall()


def assert_matches_sql(result: DataFrame, name: str, data_dir: str) -> None:
    expected = connect(data_dir).sql(sql.statement(name))
    assert_same_rows(tuples(result.select(*expected.columns)), expected.fetchall())


@contextmanager
def configured(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def caches_at_publishing(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that records, at each manifest publish, how many RDDs persisted in the block are still cached."""
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    publish = Manifest.publish
    initial_rdd_ids = set(get_persistent_rdds())
    counts = []

    def count_and_publish(manifest: Manifest, parts: Iterable[Part]) -> Manifest:
        counts.append(len(set(get_persistent_rdds()) - initial_rdd_ids))
        return publish(manifest, parts)

    with patch.object(Manifest, "publish", count_and_publish):
        yield counts


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter populated on exit with the block's ``tasks``, ``rows_read`` and ``rows_shuffled`` metrics."""
    context = spark.sparkContext._jsc.sc()

    def iter_stages() -> Iterator:
        context.listenerBus().waitUntilEmpty()
        store = context.statusStore()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = store.stageList(None, False, False, no_quantiles, None)
        return (
            stages_newest_first.apply(index)
            for index in range(stages_newest_first.size())
        )

    metrics = Counter()
    last_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    yield metrics
    for stage in takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_stages()
    ):
        metrics.update(
            tasks=stage.numCompleteTasks(),
            rows_read=stage.inputRecords(),
            rows_shuffled=stage.shuffleWriteRecords(),
        )


def physical_plan(frame: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        frame.explain()
    return output.getvalue()


def data_files(directory: str | Path) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def count_parquet_rows(files: Iterable[Path]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def remove_batch_commit(root: str, batch_id: int) -> None:
    """Delete a batch's checkpoint commit markers to simulate a stream crashing just before the commit."""
    markers = list(Path(root).glob(f"checkpoints/*/commits/*{batch_id}*"))
    assert markers
    for marker in markers:
        marker.unlink()


def metres_between(start: Sequence[float], end: Sequence[float]) -> float:
    """Return the great-circle distance in metres between two (latitude, longitude) pairs."""
    lat_term, lon_term = (
        math.sin(math.radians(end[axis] - start[axis]) / 2) ** 2 for axis in (0, 1)
    )
    haversine = (
        lat_term
        + math.cos(math.radians(start[0])) * math.cos(math.radians(end[0])) * lon_term
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(min(haversine, 1)))

"""Buffer each change topic partition into loads, flushed on record count, size or time, whichever comes first.

Each load boundary depends on the previous one. To avoid scanning a whole partition in one task, it is split into
blocks of records. Loads are short, so a block has few possible entry positions (where its first load starts), and
each block computes an exit position for all of them. Chaining these small transition tables resolves each block's
actual entry position.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beaconlake import schemas, settings
from beaconlake.operators import groups, measures
from beaconlake.operators.timeline import Timeline
from beaconlake.sources.scratch import materialize
from beaconlake.sources.topics import CONTINUOUS, TriggerConfig, Topic
from beaconlake.sources.warehouse import Table, Warehouse
from beaconlake.streaming import hops
from beaconlake.streaming.batches import consume

OPEN = "open"

_RUN_COLUMNS = {
    "topic_partition": "bigint",
    "first_offset": "bigint",
    "last_offset": "bigint",
    "opened_at": "timestamp_ntz",
    "record_count": "bigint",
    "size_bytes": "bigint",
}
_LOAD_COLUMNS = _RUN_COLUMNS | {"flush_reason": "string"}
_SPAN_KEYS = ["topic_partition", "span"]
_BLOCK_KEYS = ["topic_partition", "block"]


def _get_latest_load_states(loads: DataFrame) -> DataFrame:
    """Return the latest state of each load. Every batch re-emits open loads, which only grow until they close."""
    is_closed = F.col("flush_reason") != OPEN
    state = F.struct(
        "record_count",
        is_closed,
        "last_offset",
        "opened_at",
        "size_bytes",
        "flush_reason",
    )
    latest_df = loads.groupBy("topic_partition", "first_offset").agg(
        F.max(state).alias("state")
    )
    return latest_df.select("topic_partition", "first_offset", "state.*")


LOADS = Table("raw", "loads", _LOAD_COLUMNS, fold=_get_latest_load_states)
OPEN_LOADS = Table("raw", "open_loads", _RUN_COLUMNS)


@dataclass(frozen=True)
class FlushLimits:
    """Flush thresholds: reaching ``records`` or ``size_bytes``, or a record arriving ``seconds`` after the first."""

    records: int = 100
    size_bytes: int = 5_000_000
    seconds: int = 10

    def __post_init__(self) -> None:
        if min(self.records, self.size_bytes, self.seconds) < 1:
            raise ValueError(f"every limit must be positive: {self}")


DEFAULT_FLUSH_LIMITS = FlushLimits()


def buffer_bronze(
    topic: Topic,
    warehouse: Warehouse,
    batching: TriggerConfig = CONTINUOUS,
    limits: FlushLimits = DEFAULT_FLUSH_LIMITS,
) -> StreamingQuery:
    """Append the change topic to Bronze and record its loads. Open loads carry over to the next micro-batch."""

    def process_batch(records: DataFrame, load: str) -> None:
        if warehouse.has_load(OPEN_LOADS, load):
            return
        hops.ingest_batch(warehouse, records, load)
        loads = warehouse.append(
            LOADS, split_into_loads(records, warehouse.read(OPEN_LOADS), limits), load
        )
        warehouse.replace(OPEN_LOADS, loads.where(F.col("flush_reason") == OPEN), load)

    return consume(topic, warehouse, "buffer", batching, process_batch)


def split_into_loads(
    records: DataFrame, open_loads: DataFrame, limits: FlushLimits
) -> DataFrame:
    """Group ``records`` into loads in offset order, continuing each partition's open load."""
    record_runs_df = records.select(
        "topic_partition",
        F.col("topic_offset").alias("first_offset"),
        F.col("topic_offset").alias("last_offset"),
        F.col("appended_at").alias("opened_at"),
        F.lit(1).alias("record_count"),
        F.coalesce(F.octet_length("msg_value"), F.lit(0)).alias("size_bytes"),
    )
    indexed_df = _add_run_positions(record_runs_df.unionByName(open_loads))

    # Blocks overlap: each also includes the later records that a load starting in it could contain.
    length = max(settings.SLICE_ROWS.of(records), limits.records)
    position = F.col("position")
    last_block = F.floor(position / length)
    first_block = F.floor(F.greatest(position - limits.records, F.lit(0)) / length)
    blocks_df = indexed_df.withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    )

    # Both passes read the same rows and columns of ``blocks_df``, so Spark computes and shuffles it once.
    key_ddl = "topic_partition bigint, block bigint"
    transitions_df = groups.map_groups(
        blocks_df,
        _BLOCK_KEYS,
        ["position"],
        partial(_compute_block_transitions, limits=limits, length=length),
        f"{key_ddl}, exits array<bigint>",
    )
    entries_df = groups.map_groups(
        transitions_df,
        ["topic_partition"],
        ["block"],
        _resolve_block_entries,
        f"{key_ddl}, entry bigint",
    )
    # There is one entry per block. Without the hint, Spark would broadcast a small batch's records and reshuffle them.
    joined_df = blocks_df.join(entries_df.hint("shuffle_hash"), _BLOCK_KEYS)
    build_loads = partial(_build_block_loads, limits=limits, length=length)
    return groups.map_groups(
        joined_df, _BLOCK_KEYS, ["position"], build_loads, schemas.to_ddl(_LOAD_COLUMNS)
    )


def _add_run_positions(runs: DataFrame) -> DataFrame:
    """Add ``position``, the zero-based index of each run within its topic partition.

    Runs are ranked within their span of offsets, then shifted by the cumulative count of the preceding spans.
    """
    # A null offset sorts first.
    span = F.floor(
        F.coalesce("first_offset", F.lit(-(2**63))) / settings.SLICE_ROWS.of(runs)
    )
    bucketed_df = runs.withColumn("span", span)
    counts_df = materialize(
        measures.summarize(bucketed_df, _SPAN_KEYS, {"runs": measures.count()}), "spans"
    )
    starts_df = (
        Timeline.of(counts_df, ["topic_partition"], ["span"])
        .with_preceding(start=measures.total(F.col("runs")))
        .rows
    )
    ranked_df = bucketed_df.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy(*_SPAN_KEYS).orderBy("first_offset")),
    )
    position = F.coalesce("start", F.lit(0)) + F.col("rank") - 1
    return ranked_df.join(starts_df, _SPAN_KEYS).select(
        *_RUN_COLUMNS, position.alias("position")
    )


def _prefix_sums(runs: pa.Table, column: str) -> np.ndarray:
    return np.cumulative_sum(runs[column].to_numpy(), include_initial=True)


def _find_flush_boundaries(
    runs: pa.Table, starts: np.ndarray, limits: FlushLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exclusive end index and flush reason of a load starting at each row."""
    block_sizes = groups.sizes(starts, len(runs))
    block_ends = np.repeat(starts + block_sizes, block_sizes)
    cumulative_counts = _prefix_sums(runs, "record_count")
    cumulative_bytes = _prefix_sums(runs, "size_bytes")
    count_stops = np.searchsorted(
        cumulative_counts, cumulative_counts[:-1] + limits.records
    )
    size_stops = np.searchsorted(
        cumulative_bytes, cumulative_bytes[:-1] + limits.size_bytes
    )

    # Broker timestamps can go backwards, so search a sparse table of range maxima for the first record to time out.
    times = runs["opened_at"].cast(pa.int64()).to_numpy()
    range_max = [np.append(times, np.iinfo(np.int64).max)]
    for level in range(min(limits.records, len(runs)).bit_length() - 1):
        range_max.append(
            np.maximum(
                range_max[-1],
                range_max[-1].take(
                    np.arange(len(times) + 1) + (1 << level), mode="clip"
                ),
            )
        )
    time_stops = np.arange(1, len(times) + 1)
    for level in reversed(range(len(range_max))):
        time_stops += (
            range_max[level][time_stops] < times + limits.seconds * 1_000_000
        ) << level

    candidates = np.array([count_stops, size_stops, block_ends, time_stops])
    return (
        candidates.min(axis=0),
        np.array(["count", "size", OPEN, "time"])[candidates.argmin(axis=0)],
    )


def _compute_block_transitions(
    runs: pa.Table, starts: np.ndarray, limits: FlushLimits, length: int
) -> pa.Table:
    """Map each possible entry position of a block to the resulting entry position of the next block."""
    stops, _ = _find_flush_boundaries(runs, starts, limits)
    exits = []
    for start, size in zip(starts, groups.sizes(starts, len(runs)), strict=True):
        jumps = np.arange(size + 1)
        jumps[: min(size, length)] = stops[start : start + min(size, length)] - start
        while (jumps != (next_jumps := jumps[jumps])).any():
            jumps = next_jumps
        exits.append(jumps[: limits.records + 1] - length)
    return runs.select(_BLOCK_KEYS).take(starts).append_column("exits", pa.array(exits))


def _resolve_block_entries(blocks: pa.Table, _starts: np.ndarray) -> pa.Table:
    entries, next_entry = [], 0
    for block, exits in zip(blocks["block"].to_pylist(), blocks["exits"], strict=True):
        entries.append(next_entry if block else 0)
        next_entry = exits[entries[-1]].as_py()
    return blocks.select(_BLOCK_KEYS).append_column(
        "entry", pa.array(entries, pa.int64())
    )


def _build_block_loads(
    runs: pa.Table, starts: np.ndarray, limits: FlushLimits, length: int
) -> pa.Table:
    stops, reasons = _find_flush_boundaries(runs, starts, limits)
    load_starts = []
    for start, size in zip(starts, groups.sizes(starts, len(runs)), strict=True):
        row = start + runs["entry"][start].as_py()
        while row < start + min(size, length):
            load_starts.append(row)
            row = stops[row]
    first_rows = np.array(load_starts, np.int64)
    loads = {column: runs[column].take(first_rows) for column in _RUN_COLUMNS}
    for column in ("record_count", "size_bytes"):
        sums = _prefix_sums(runs, column)
        loads[column] = sums[stops[first_rows]] - sums[first_rows]
    last_offsets = runs["last_offset"].take(stops[first_rows] - 1)
    flush_reasons = pa.array(reasons[first_rows].tolist(), pa.string())
    return pa.table(
        loads | {"last_offset": last_offsets, "flush_reason": flush_reasons}
    )

"""Compact the small files that frequent flushes leave in each Bronze date partition, without changing any records."""

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from beaconlake import schemas
from beaconlake.jobs.rebuild import DataQualityError
from beaconlake.layers import bronze, envelopes, silver
from beaconlake.operators.joins import Lookup
from beaconlake.sources.scratch import materialize
from beaconlake.sources.warehouse import Warehouse

TARGET_BYTES = 128_000_000

_DATE_COLUMN = bronze.TABLE.partition_by
_HASH_COLUMN = "record_hash"


@dataclass(frozen=True)
class _Tallied:
    """Hashed records with an observation that collects their count and checksum on the first action on ``rows``."""

    rows: DataFrame
    tally: Observation

    @classmethod
    def of(cls, records: DataFrame) -> "_Tallied":
        observation = Observation()
        return cls(
            records.withColumn(_HASH_COLUMN, _record_hash()).observe(
                observation, *_checksum_aggregates()
            ),
            observation,
        )

    def totals(self) -> dict:
        try:
            return self.tally.get
        except Py4JJavaError:
            # Spark reports no observed metrics for a job with an empty result.
            return self.recount()

    def recount(self) -> dict:
        return self.rows.agg(*_checksum_aggregates()).first().asDict()


def compact_bronze(warehouse: Warehouse, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact date partitions that have more files than their size requires, and return statistics for every date.

    The new files replace the old ones atomically, and only after their record count and checksum are verified.
    Each file is scanned once: old files for the rewrite and new files for the report. Counts and checksums are
    collected during those scans.
    """
    bronze_df = warehouse.read_existing(bronze.TABLE)
    stats_before_df = _summarize_files_by_date(warehouse).toDF(
        _DATE_COLUMN, "files_before", "bytes_before"
    )
    # Small enough to collect: one row per date on which the broker ran.
    partition_stats = stats_before_df.withColumn(
        _DATE_COLUMN, F.col(_DATE_COLUMN).cast("string")
    ).collect()
    target_file_counts = {
        day: target_count
        for day, file_count, size_bytes in partition_stats
        if file_count > (target_count := math.ceil(size_bytes / target_bytes))
    }
    needs_compaction = F.col(_DATE_COLUMN).cast("string").isin(list(target_file_counts))
    summary_df = _summarize_records(bronze_df.where(~needs_compaction))
    if target_file_counts:
        old = _Tallied.of(bronze_df.where(needs_compaction))
        compacted_summary_df = warehouse.rewrite(
            bronze.TABLE,
            target_file_counts,
            _in_files(old.rows, target_file_counts),
            partial(_validate_and_summarize, old),
        )
        summary_df = summary_df.unionByName(compacted_summary_df)

    stats_after_df = _summarize_files_by_date(warehouse).select(
        _DATE_COLUMN, F.col("files").alias("files_after")
    )
    return summary_df.join(stats_before_df, _DATE_COLUMN).join(
        stats_after_df, _DATE_COLUMN
    )


def _summarize_files_by_date(warehouse: Warehouse) -> DataFrame:
    partition_sizes = warehouse.partition_sizes(bronze.TABLE)
    arrow_table = pa.Table.from_pylist(
        [
            {_DATE_COLUMN: day, "files": file_count, "bytes": size_bytes}
            for day, (file_count, size_bytes) in partition_sizes.items()
        ],
        pa.schema(
            {_DATE_COLUMN: pa.string(), "files": pa.int64(), "bytes": pa.int64()}
        ),
    )
    return warehouse.spark.createDataFrame(arrow_table).withColumn(
        _DATE_COLUMN, F.col(_DATE_COLUMN).cast("date")
    )


def _summarize_records(records: DataFrame) -> DataFrame:
    return (
        envelopes.from_bronze(records)
        .groupBy(_DATE_COLUMN)
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(silver.is_reading()).alias("reading_count"),
            F.countDistinct("device_id").alias("device_count"),
        )
    )


def _record_hash() -> Column:
    return F.xxhash64(F.to_json(F.struct(*bronze.TABLE.columns)))


def _checksum_aggregates() -> list[Column]:
    return [
        F.count("*").alias("records"),
        F.sum(F.col(_HASH_COLUMN).cast("decimal(20, 0)")).alias("checksum"),
    ]


def _in_files(records: DataFrame, target_file_counts: dict[str, int]) -> DataFrame:
    """Repartition into one Spark partition per target file, distributing records by their precomputed hash."""
    partition_offsets = accumulate(target_file_counts.values(), initial=0)
    file_plan_df = records.sparkSession.createDataFrame(
        list(
            zip(
                target_file_counts,
                target_file_counts.values(),
                partition_offsets,
                strict=False,
            )
        ),
        f"{_DATE_COLUMN} string, files int, first_file int",
    )
    joined_df = Lookup.of(
        file_plan_df.withColumn(_DATE_COLUMN, F.col(_DATE_COLUMN).cast("date")), "files"
    ).attach_to(records, [_DATE_COLUMN])
    partition_id = F.col("first_file") + F.pmod(_HASH_COLUMN, "files").cast("int")
    repartitioned_df = joined_df.withColumn("file", partition_id).repartitionById(
        sum(target_file_counts.values()), "file"
    )
    return repartitioned_df.sortWithinPartitions(
        _DATE_COLUMN, *schemas.TOPIC_POSITION
    ).select(*bronze.TABLE.columns)


def _validate_and_summarize(old: _Tallied, written: DataFrame) -> DataFrame:
    """Summarize the new files by date, raising if their record count or checksum differs from the old files."""
    new = _Tallied.of(written)
    summary_df = materialize(_summarize_records(new.rows), "bronze-contents")
    _require_matching_totals(old, new)
    return summary_df


def _require_matching_totals(old: _Tallied, new: _Tallied) -> None:
    # Observed metrics double-count re-executed tasks, so confirm a mismatch by recomputing them.
    if old.totals() != new.totals() and old.recount() != new.recount():
        raise DataQualityError(
            "the compacted files differ from the old ones, which stay in use"
        )

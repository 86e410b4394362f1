"""Layered Parquet tables under one root directory, where each batch writes only its own rows.

Each write is identified by a *load* name, such as one micro-batch of one stream. Loads are idempotent, which turns
Spark's at-least-once retries into exactly-once writes. In tables whose rows update each other, a load is a delta
that is merged on read. Size-tiered compaction keeps the number of parts low while rewriting each row only a
logarithmic number of times. Each table supports one writer at a time, and files are never deleted.
"""

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake import schemas
from beaconlake.functions import clock
from beaconlake.sources import scratch
from beaconlake.sources.files import StorePath
from beaconlake.sources.manifest import Manifest, Part

_PART_COLUMN = "part"
_FULL_LOAD = "full"
# Reserved load name for compacted parts. It can't collide with a valid caller-supplied name.
_MERGED_LOAD = "(merged)"
# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Both the part count that triggers compaction of a tier and the size ratio between tiers. Small parts share one tier.
_COMPACTION_FAN_IN = 8
_SMALL_PART_BYTES = 1 << 17
# Larger parts only benefit from compaction in merge-on-read tables.
_LARGE_PART_BYTES = 4 << 30
# Maximum number of partition values to collect. A longer list would prune little.
_MAX_LISTED_PARTITIONS = 1_000


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    ``fold`` merges the rows of several loads, in any order and grouping, into the equivalent of one combined load.
    Writes shuffle rows to limit the files per partition, unless ``in_order`` marks them as already in partition order.
    """

    layer: str
    name: str
    columns: schemas.Columns
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    fold: Callable[[DataFrame], DataFrame] | None = None
    in_order: bool = False


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions within the context. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_affected_partitions(table: Table, rows: DataFrame) -> list[str] | None:
    """Return the distinct partition values of ``rows`` as used in directory names, or None if there are too many."""
    values = (
        rows.select(F.col(table.partition_by).cast("string"))
        .distinct()
        .take(_MAX_LISTED_PARTITIONS + 1)
    )
    return (
        [value for (value,) in values]
        if len(values) <= _MAX_LISTED_PARTITIONS
        else None
    )


@dataclass(frozen=True)
class Warehouse:
    """The tables and stream checkpoints under ``root``.

    ``catalog_prefix`` is prepended to each layer's database name so that warehouses can share a catalog; None opts
    out of catalog registration. ``period_seconds`` is the time span of a partition in the fine-grained streaming
    tables. Shorten it for a large fleet.
    """

    spark: SparkSession
    root: str
    catalog_prefix: str | None = ""
    period_seconds: int = clock.DAY

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Open the warehouse under ``root``, or a new empty one in the shared scratch directory if it is omitted."""
        if root is not None:
            return cls(spark, str(root).rstrip("/"))
        return cls(
            spark, scratch.new_scratch_path(spark, "warehouse"), catalog_prefix=None
        )

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def claim(self, layer: str, name: str) -> str:
        """Mark a directory as owned by this warehouse and return its path. Raise if it exists without that marker."""
        folder = f"{self.root}/{layer}/{name}"
        ownership_marker = StorePath(self.spark, f"{self.root}/{layer}/_owned.{name}")
        if not ownership_marker.exists():
            if StorePath(self.spark, folder).exists():
                raise FileExistsError(f"{folder} wasn't made by this warehouse")
            ownership_marker.touch()
        return folder

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint location for ``job``. The first call permanently pins the partition period."""
        folder = f"{self.root}/checkpoints"
        period_marker = f"_period.{self.period_seconds}"
        markers = [
            name
            for name in StorePath(self.spark, folder).names()
            if name.startswith("_period.")
        ]
        if not markers:
            StorePath(self.spark, f"{folder}/{period_marker}").touch()
        elif markers != [period_marker]:
            raise ValueError(
                f"this warehouse is partitioned in periods of {markers[0].removeprefix('_period.')} seconds"
            )
        return f"{folder}/{job}"

    def period(self, timestamp: Column) -> Column:
        """Return the index of the time partition containing ``timestamp``."""
        return F.floor(clock.epoch_seconds(timestamp) / self.period_seconds)

    def exists(self, table: Table) -> bool:
        return self._manifest(table).version > 0

    def has_load(self, table: Table, load: str) -> bool:
        manifest = self._manifest(table)
        return (
            any(part.load == load for part in manifest.parts)
            or manifest.merged_mark(load).exists()
        )

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of the table, which is empty if it was never written. Later writes don't affect it."""
        return self._rows(table, self._manifest(table).parts)

    def read_existing(self, table: Table) -> DataFrame:
        """Like ``read``, but raise if the table is missing, so jobs don't overwrite valid results with empty output."""
        if not self.exists(table):
            raise FileNotFoundError(f"there is no table at {self.path(table)}")
        return self.read(table)

    def read_touched(self, table: Table, rows: DataFrame) -> DataFrame:
        """List and read only the partitions affected by ``rows``, or the whole table if there are too many."""
        parts = self._manifest(table).parts
        if not parts or (values := get_affected_partitions(table, rows)) is None:
            return self._rows(table, parts)
        affected = {f"{table.partition_by}={value}" for value in values}
        pruned = (
            replace(
                part, without=[*part.without, *self._partitions(table, part) - affected]
            )
            for part in parts
        )
        return self._rows(table, list(pruned))

    def folders(self, table: Table) -> list[str]:
        """Return the directories of the table's current parts."""
        return [self._folder(table, part.name) for part in self._manifest(table).parts]

    def partition_sizes(self, table: Table) -> dict[str, tuple[int, int]]:
        """Return the data file count and total bytes of each non-null partition, without opening the files."""
        totals = {}
        for part in self._manifest(table).parts:
            for name in self._partitions(table, part):
                if (value := name.partition("=")[2]) != _NULL_PARTITION:
                    sizes = StorePath(
                        self.spark, f"{self._folder(table, part.name)}/{name}"
                    ).data_file_sizes()
                    file_count, size_bytes = totals.get(value, (0, 0))
                    totals[value] = (file_count + len(sizes), size_bytes + sum(sizes))
        return totals

    def retired_folders(self, table: Table) -> list[str]:
        """Return the directories the table no longer references. They can be expired once active readers finish."""
        version = self._manifest(table).version
        active_folders = set(self.folders(table))
        prefix = f"{_PART_COLUMN}=v"
        names = [
            name
            for name in StorePath(self.spark, self.path(table)).names()
            if name.startswith(prefix)
        ]
        candidates = (
            name
            for name in names
            if int(name.removeprefix(prefix).partition("-")[0]) <= version
        )
        return sorted(
            {f"{self.path(table)}/{name}" for name in candidates} - active_folders
        )

    def replace(
        self, table: Table, rows: DataFrame, load: str = _FULL_LOAD
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored."""
        with self.replacing(table, load) as folder:
            _write(table, _rebalance_for_write(table, rows), folder)
        return self._scan(table, [folder])

    @contextmanager
    def replacing(self, table: Table, load: str = _FULL_LOAD) -> Iterator[str]:
        """Yield a new output directory, and commit it as the whole table if the block exits without an error."""
        manifest = self._claimed(table)
        name = manifest.new_part_name()
        yield self._folder(table, name)
        replace(manifest, generation=manifest.generation + 1).publish(
            [self._measured(table, name, _validate_load_name(load))]
        )

    def append(
        self, table: Table, rows: DataFrame, load: str | None = None
    ) -> DataFrame:
        """Append ``rows`` as one load and return them as stored. Any ``table.fold`` must already be applied to them.

        An earlier load with the same name is replaced, unless it has been compacted, in which case it is kept and
        this write is treated as a retry. ``load`` can be omitted if appending the rows twice is harmless.
        """
        manifest = self._claimed(table)
        part = self._store(
            table,
            manifest,
            _rebalance_for_write(table, rows),
            _validate_load_name(load or uuid.uuid4().hex),
        )
        return self._add(table, manifest, part)

    def append_split(
        self,
        table: Table,
        rejects: Table,
        rows: DataFrame,
        is_rejected: Column,
        load: str,
    ) -> DataFrame:
        """Like ``append``, but route rows matching ``is_rejected`` to ``rejects``. ``rows`` has both tables' columns.

        Both tables are written in one pass, which avoids caching or recomputing an expensive input. Rejected rows are
        written as an extra partition of ``table``, whose directory is then moved to become a part of ``rejects``.
        """
        if table.partition_by is None or rejects.partition_by is not None:
            raise ValueError(
                f"{table.name} has to be partitioned, and {rejects.name} must not be"
            )
        load = _validate_load_name(load)
        manifest = self._claimed(table)
        rejects_manifest = self._claimed(rejects)
        name = manifest.new_part_name()
        rejects_name = rejects_manifest.new_part_name()

        # Stage under ``rejects``: if a crash left the extra partition under ``table``, its catalog table would break.
        staging_path = self._folder(rejects, rejects_manifest.new_part_name())
        combined_df = _rebalance_for_write(
            replace(table, columns={**table.columns, **rejects.columns}), rows
        )
        partition = F.when(is_rejected, rejects_name).otherwise(
            F.col(table.partition_by).cast("string")
        )
        _write(
            table, combined_df.withColumn(table.partition_by, partition), staging_path
        )

        rejects_path = StorePath(
            self.spark, f"{staging_path}/{table.partition_by}={rejects_name}"
        )
        rejects_path.make_folder()
        rejects_path.move_to(StorePath(self.spark, self._folder(rejects, rejects_name)))
        StorePath(self.spark, self.path(table)).make_folder()
        StorePath(self.spark, staging_path).move_to(
            StorePath(self.spark, self._folder(table, name))
        )
        self._add(
            rejects, rejects_manifest, self._measured(rejects, rejects_name, load)
        )
        return self._add(table, manifest, self._measured(table, name, load))

    def settle(self, table: Table) -> None:
        """Compact all of a table's deltas into one part, which can be read without a shuffle."""
        manifest = self._manifest(table)
        if _has_deltas(table, manifest.parts):
            self._merge(table, manifest, manifest.parts)

    def is_settled(self, table: Table) -> bool:
        return not _has_deltas(table, self._manifest(table).parts)

    def rewrite(
        self,
        table: Table,
        values: Collection[str],
        rows: DataFrame,
        validate: Callable[[DataFrame], DataFrame | None],
    ) -> DataFrame | None:
        """Overwrite the partitions in ``values`` with ``rows``, writing one file per task and partition.

        ``validate`` receives the written rows and can raise to abort the commit. Returns its result.
        """
        manifest = self._claimed(table)
        new_part = self._store(table, manifest, rows, _MERGED_LOAD)
        validation_result = validate(self._rows(table, [new_part]))
        rewritten = {f"{table.partition_by}={value}" for value in values}
        parts = [new_part]
        for part in manifest.parts:
            partitions = self._partitions(table, part)
            if partitions & rewritten:
                manifest.merged_mark(part.load).touch()
            if partitions - rewritten:
                parts.append(
                    replace(
                        part, without=sorted({*part.without, *(partitions & rewritten)})
                    )
                )
        manifest.publish(parts)
        return validation_result

    def register(self, table: Table) -> str:
        """Register the table's current snapshot as the SQL view ``layer.name``, and return that name."""
        parts = self._manifest(table).parts
        if _has_deltas(table, parts):
            raise ValueError(
                f"SQL can't fold the deltas of {table.name}; settle it first"
            )
        database = f"{self.catalog_prefix or ''}{table.layer}"
        view_name = f"{database}.{table.name}"
        files_table = f"{database}.{table.name}_files"
        location = StorePath(self.spark, self.path(table)).uri()
        if not self.spark.catalog.tableExists(files_table):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :folder",
                args={"folder": location.rpartition("/")[0]},
            )
            self.spark.sql(
                f"CREATE TABLE {files_table} ({_stored_schema(table)}) USING parquet "
                f"PARTITIONED BY ({', '.join([_PART_COLUMN, *_partition_columns(table)])}) LOCATION :folder COMMENT :folder",
                args={"folder": location},
            )
        elif self.spark.catalog.getTable(files_table).description != location:
            raise ValueError(
                f"{view_name} belongs to another warehouse; choose a different catalog prefix"
            )
        self.spark.sql(f"REPAIR TABLE {files_table} SYNC PARTITIONS")

        def build_filter(part: Part) -> str:
            exclusions = (
                f"{table.partition_by} IS DISTINCT FROM '{folder.partition('=')[2]}'"
                for folder in part.without
            )
            return " AND ".join([f"{_PART_COLUMN} = '{part.name}'", *exclusions])

        full_parts = ", ".join(
            ["NULL", *(f"'{part.name}'" for part in parts if not part.without)]
        )
        predicate = " OR ".join(
            [
                f"{_PART_COLUMN} IN ({full_parts})",
                *(build_filter(part) for part in parts if part.without),
            ]
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT * EXCEPT ({_PART_COLUMN}) FROM {files_table} WHERE {predicate}"
        )
        return view_name

    def _manifest(self, table: Table) -> Manifest:
        return Manifest.current(self.spark, self.path(table))

    def _claimed(self, table: Table) -> Manifest:
        return Manifest.current(self.spark, self.claim(table.layer, table.name))

    def _folder(self, table: Table, part_name: str) -> str:
        return f"{self.path(table)}/{_PART_COLUMN}={part_name}"

    def _partitions(self, table: Table, part: Part) -> set[str]:
        names = StorePath(self.spark, self._folder(table, part.name)).names()
        return {
            name for name in names if name.startswith(f"{table.partition_by}=")
        } - set(part.without)

    def _measured(self, table: Table, name: str, load: str) -> Part:
        return Part(
            name, load, StorePath(self.spark, self._folder(table, name)).size_bytes()
        )

    def _store(
        self, table: Table, manifest: Manifest, rows: DataFrame, load: str
    ) -> Part:
        name = manifest.new_part_name()
        _write(table, rows, self._folder(table, name))
        return self._measured(table, name, load)

    def _add(self, table: Table, manifest: Manifest, part: Part) -> DataFrame:
        if not manifest.merged_mark(part.load).exists():
            manifest = manifest.publish(
                [*(other for other in manifest.parts if other.load != part.load), part]
            )
        while parts_to_compact := _select_parts_to_compact(table, manifest.parts):
            manifest = self._merge(table, manifest, parts_to_compact)
        return self._rows(table, [part])

    def _merge(
        self, table: Table, manifest: Manifest, parts_to_compact: Sequence[Part]
    ) -> Manifest:
        rows = self._rows(table, parts_to_compact)
        compacted = self._store(
            table,
            manifest,
            _rebalance_for_write(replace(table, in_order=False), rows),
            _MERGED_LOAD,
        )
        for part in parts_to_compact:
            manifest.merged_mark(part.load).touch()
        return manifest.publish(
            [
                *(part for part in manifest.parts if part not in parts_to_compact),
                compacted,
            ]
        )

    def _rows(self, table: Table, parts: Sequence[Part]) -> DataFrame:
        folders = []
        for part in parts:
            folder = self._folder(table, part.name)
            folders += (
                [f"{folder}/{name}" for name in self._partitions(table, part)]
                if part.without
                else [folder]
            )
        rows = self._scan(table, folders)
        return (
            _cast_to_schema(table, table.fold(rows))
            if _has_deltas(table, parts)
            else rows
        )

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if folders:
            reader = self.spark.read.schema(_stored_schema(table)).option(
                "basePath", self.path(table)
            )
            return reader.parquet(*folders).select(*table.columns)
        null_columns = (
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in table.columns.items()
        )
        return self.spark.range(0).selectExpr(*null_columns).limit(0)


def _validate_load_name(load: str) -> str:
    if not load.replace("-", "").replace("_", "").isalnum():
        raise ValueError(
            f"a load is named with letters, digits, '-' and '_', not {load!r}"
        )
    return load


def _has_deltas(table: Table, parts: Sequence[Part]) -> bool:
    return table.fold is not None and len(parts) > 1


def _select_parts_to_compact(table: Table, parts: Sequence[Part]) -> list[Part]:
    """Return the parts of a size tier that has reached the compaction threshold, or an empty list if none has."""
    size_tiers = defaultdict(list)
    for part in parts:
        if table.fold or part.size_bytes < _LARGE_PART_BYTES:
            size_tiers[
                math.floor(
                    math.log(
                        max(part.size_bytes / _SMALL_PART_BYTES, 1), _COMPACTION_FAN_IN
                    )
                )
            ].append(part)
    return next(
        (tier for tier in size_tiers.values() if len(tier) >= _COMPACTION_FAN_IN), []
    )


def _partition_columns(table: Table) -> list[str]:
    return [table.partition_by] if table.partition_by else []


def _stored_schema(table: Table) -> str:
    return schemas.to_ddl({**table.columns, _PART_COLUMN: "string"})


def _cast_to_schema(table: Table, rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        *(f"CAST(`{name}` AS {data_type})" for name, data_type in table.columns.items())
    )


def _rebalance_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Cluster rows by partition to produce well-sized files. Rebalancing splits skewed partitions."""
    rows = _cast_to_schema(table, rows)
    if table.partition_by is None or table.in_order:
        return rows
    return rows.hint("rebalance", table.partition_by).sortWithinPartitions(
        table.partition_by, *table.sort_by
    )


def _write(table: Table, rows: DataFrame, folder: str) -> None:
    # Envelopes are read in full, and variant shredding doubles both their write time and their read time.
    writer = rows.write.option("spark.sql.variant.inferShreddingSchema", "false")
    writer.partitionBy(*_partition_columns(table)).parquet(folder)

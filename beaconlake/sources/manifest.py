"""Versioned manifests that track a table's data directories.

Data is only ever written to new directories. A small manifest file lists the active ones, and a change commits
atomically when the next manifest version is created. A failed writer leaves only an unreferenced directory, and
readers keep the snapshot they started with.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import SparkSession

from beaconlake.sources.files import StorePath


@dataclass(frozen=True)
class Part:
    """A table data directory written by one ``load``. ``without`` lists partitions that have since been overwritten."""

    name: str
    load: str
    size_bytes: int
    without: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class Manifest:
    """One version of the table in ``folder``. Version 0 means the table has never been written.

    ``generation`` counts full table overwrites.
    """

    spark: SparkSession
    folder: str
    version: int = 0
    generation: int = 0
    parts: tuple[Part, ...] = ()

    @classmethod
    def current(cls, spark: SparkSession, table_dir: str) -> "Manifest":
        """Load the latest version. Uses binary search instead of listing, as a stream commits thousands a day."""
        empty_manifest = cls(spark, table_dir)
        upper_bound = 1
        while empty_manifest._file(upper_bound).exists():
            upper_bound *= 2
        latest_version = bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda version: not empty_manifest._file(version).exists(),
        )
        if not latest_version:
            return empty_manifest
        metadata = json.loads(empty_manifest._file(latest_version).read_text())
        return cls(
            spark,
            table_dir,
            latest_version,
            metadata["generation"],
            tuple(Part(**part) for part in metadata["parts"]),
        )

    def merged_mark(self, load_id: str) -> StorePath:
        """Return the marker path for a load compacted into another part. The marker is written before compaction."""
        return StorePath(
            self.spark, f"{self.folder}/_merged/{self.generation}/{load_id}"
        )

    def new_part_name(self) -> str:
        return f"v{self.version + 1}-{uuid.uuid4().hex[:8]}"

    def publish(self, parts: Iterable[Part]) -> "Manifest":
        """Commit ``parts`` as the next version. Fails if another writer has committed since this version was read."""
        next_manifest = replace(self, version=self.version + 1, parts=tuple(parts))
        metadata = {
            "generation": self.generation,
            "parts": [asdict(part) for part in next_manifest.parts],
        }
        self._file(next_manifest.version).write_once(json.dumps(metadata))
        return next_manifest

    def _file(self, version: int) -> StorePath:
        return StorePath(self.spark, f"{self.folder}/_versions/{version:010d}.json")

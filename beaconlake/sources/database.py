"""JDBC access to the operational table in a relational database."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake import schemas


@dataclass(frozen=True)
class DatabaseTable:
    """An existing table with the ``schemas.OPERATIONAL_ROW`` schema. Pass credentials in ``properties``."""

    url: str
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def _options(self) -> dict[str, str]:
        return {"preferTimestampNTZ": "true", "fetchsize": "10000", **self.properties}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full table in parallel, partitioned by id range."""
        bounds_query = (
            f"(SELECT MIN(id) AS lowest, MAX(id) AS highest FROM {self.name}) extremes"
        )
        min_id, max_id = spark.read.jdbc(
            self.url, bounds_query, properties=self._options()
        ).first()
        df = spark.read.jdbc(
            self.url,
            self.name,
            "id",
            min_id or 0,
            max_id or 0,
            self.connections,
            properties=self._options(),
        )
        return df.select(
            *(
                F.col(name).cast(data_type).alias(name)
                for name, data_type in schemas.OPERATIONAL_ROW.items()
            )
        )

    def append_new(self, batch_df: DataFrame) -> None:
        """Insert only the rows whose ids aren't already in the table, making batch retries idempotent.

        Each topic partition's ids form a single range, so only those ranges are queried for existing rows.
        """
        id_ranges = (
            batch_df.groupBy("topic_partition").agg(F.min("id"), F.max("id")).collect()
        )
        if not id_ranges:
            return
        predicates = [
            f"id BETWEEN {min_id} AND {max_id}" for _, min_id, max_id in id_ranges
        ]
        existing_df = batch_df.sparkSession.read.jdbc(
            self.url, self.name, predicates=predicates, properties=self._options()
        )
        new_df = batch_df.join(existing_df.select("id"), "id", "left_anti").select(
            *schemas.OPERATIONAL_ROW
        )
        new_df.write.option("numPartitions", self.connections).jdbc(
            self.url, self.name, "append", self._options()
        )

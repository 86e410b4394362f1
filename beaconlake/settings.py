"""Size thresholds read from the Spark session config. They control partitioning and don't affect results."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be configured like any Spark property."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the session of ``df``, or the default if unset."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Rows of a single key processed as one slice. Skewed keys with several times this many rows are split.
SLICE_ROWS = Setting("spark.beaconlake.sliceRows", 25_000)

# Points of a single grid cell that are compared with their neighbours as one block.
CELL_BLOCK_ROWS = Setting("spark.beaconlake.cellBlockRows", 512)

# Edges held in memory per task during graph contraction.
GRAPH_BLOCK_EDGES = Setting("spark.beaconlake.graphBlockEdges", 200_000)

# Maximum size in bytes of the broadcast slice boundaries. Slices grow as needed to stay within this limit.
BOUNDARY_BYTES = Setting("spark.beaconlake.boundaryBytes", 64 << 20)


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return Spark's auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)

"""Vectorized processing of many small groups.

``applyInPandas`` incurs a Python call and a conversion per group, and that overhead dominates when half of all ids
have a single row. Here a kernel receives thousands of complete groups per batch and processes them in one pass.
"""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Serialize kernels by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules["beaconlake"])

Kernel = Callable[[pa.Table, np.ndarray], pa.Table]

_IS_GROUP_START = "_opens_group"


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    kernel: Kernel,
    schema: StructType | str,
) -> DataFrame:
    """Apply ``kernel(table, starts)`` to complete, sorted groups; ``starts`` holds each group's first row index.

    Each group must fit in memory, so the caller must bound its size, e.g. with ``Timeline`` slices.
    """

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches):
            yield from kernel(
                table.drop_columns(_IS_GROUP_START),
                np.flatnonzero(table[_IS_GROUP_START]),
            ).to_batches()

    is_start = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) == 1
    return (
        df.withColumn(_IS_GROUP_START, is_start)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(apply_kernel, schema)
    )


def map_partitions(
    df: DataFrame, kernel: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Apply ``kernel`` to each non-empty partition. The caller must bound the partition size."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            yield from kernel(pa.Table.from_batches(all_batches)).to_batches()

    return df.mapInArrow(apply_kernel, schema)


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Realign Arrow batches to group boundaries so that no group is split across batches."""
    pending = []
    for batch in batches:
        starts = np.flatnonzero(batch[_IS_GROUP_START])
        if len(starts) and (pending or starts[-1] > 0):
            yield pa.Table.from_batches([*pending, batch.slice(0, starts[-1])])
            pending = [batch.slice(starts[-1])]
        else:
            pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)


def sizes(starts: np.ndarray, num_rows: int) -> np.ndarray:
    """Return the number of rows in each group."""
    return np.diff(starts, append=num_rows)

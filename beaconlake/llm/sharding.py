"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar 1998; Schindelhauer and Schomaker 2005).

Each shard is scored from a hash of the record key and the shard index, and the record goes to the highest-scoring
shard. Scores are independent across shards, so adding a shard or increasing its weight only moves records into that
shard, and disabling a shard only moves that shard's records.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.llm import frames

_FRACTION_BITS = 52


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """Return a key's shard as an index into ``weights``. Keys are distributed in proportion to the weights.

    A zero weight disables a shard without renumbering the others. Keys are hashed as strings, so widening the key
    type does not change assignments. Null is treated like any other key.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError("shard weights must be finite, not negative and not all zero")

    def score_shard(weight: Column, shard: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(key.cast("string"), shard), 64 - _FRACTION_BITS
        )
        uniform = (hash_bits + 0.5) / float(1 << _FRACTION_BITS)
        return F.struct((-weight / F.log(uniform)).alias("score"), shard.alias("shard"))

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    records: DataFrame,
    key: str,
    weights: Sequence[float],
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard in deterministic pseudorandom order.

    Records with the same key share a shard. For skewed keys, pass columns that distinguish their records as
    ``tie_breakers`` to distribute the numbering across tasks. Duplicate rows get consecutive slots. Existing ``shard``
    and ``slot`` columns are overwritten, all other columns are preserved, and empty input produces empty output.
    """
    key_cols = [F.col(name).cast("string") for name in (key, *tie_breakers)]
    sort_hash = F.xxhash64(*key_cols)
    sharded = records.withColumn("shard", shard_for_key(F.col(key), weights))
    return frames.with_offsets(
        sharded,
        ["shard"],
        frames.hash_bucket(records, sort_hash),
        [sort_hash, *key_cols],
        slot=F.lit(1),
    )


def find_reassignments(
    records: DataFrame, key: str, weights: Sequence[float], new_weights: Sequence[float]
) -> DataFrame:
    """Return the records reassigned under ``new_weights``, with ``shard`` and ``new_shard``. Requires no shuffle."""
    shard_cols = {
        "shard": shard_for_key(F.col(key), weights),
        "new_shard": shard_for_key(F.col(key), new_weights),
    }
    return records.withColumns(shard_cols).where(F.col("shard") != F.col("new_shard"))


def write(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Multiple tasks can write to the same shard. Each file contains a contiguous, sorted range of slots.
    """
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)

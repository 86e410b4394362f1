"""Equi-joins that stay balanced when join keys are skewed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake import settings
from beaconlake.operators.columns import hashable_columns, named, unique_column_name
from beaconlake.sources.scratch import materialize_with_metrics

# Skewed keys are broadcast as 64-bit hashes with a count, so this limit caps the broadcast at a few megabytes.
_MAX_SKEWED_KEYS = 200_000
_SAMPLES_PER_BLOCK = 16

_ROW_OVERHEAD_BYTES = 32
_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    block_rows: int | None = None,
) -> DataFrame:
    """Inner or left join ``skewed_df`` with ``other_df``, salting skewed keys to balance the tasks.

    Rows of a skewed key are split into blocks of about ``block_rows`` by row hash, so they should be distinct.
    Matching rows in ``other_df`` are replicated to every block. Key sizes are estimated in a separate scan of
    ``skewed_df``; the estimate only affects balance, and the result always equals that of an unsalted join.
    Neither side is broadcast.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    block_rows = block_rows or 4 * settings.SLICE_ROWS.of(skewed_df)
    stride = max(1, block_rows // _SAMPLES_PER_BLOCK)
    hash_col, blocks_col, salt_col = (
        unique_column_name(skewed_df, stem, other_df)
        for stem in ("_key_hash", "_blocks", "_salt")
    )
    hashed_key = F.xxhash64(*keys).alias(hash_col)
    skewed_keys = (
        skewed_df.where(F.xxhash64(*hashable_columns(skewed_df)) % stride == 0)
        .groupBy(hashed_key)
        .agg(F.floor(F.count("*") * stride / block_rows).cast("int").alias(blocks_col))
        .where(F.col(blocks_col) > 1)
        .orderBy(F.desc(blocks_col))
        .limit(_MAX_SKEWED_KEYS)
        .toArrow()
    )
    if skewed_keys.num_rows == 0:
        return skewed_df.join(other_df.hint("merge"), list(keys), how)

    skewed_keys_df = F.broadcast(skewed_df.sparkSession.createDataFrame(skewed_keys))
    block_count = F.coalesce(blocks_col, F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        sized_df = df.select("*", hashed_key).join(skewed_keys_df, hash_col, "left")
        return sized_df.withColumn(salt_col, salt).drop(hash_col, blocks_col)

    salted_df = add_salt(
        skewed_df, F.pmod(F.hash(*hashable_columns(skewed_df)), block_count)
    )
    replicated_df = add_salt(other_df, F.explode(F.sequence(F.lit(0), block_count - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*keys, salt_col], how).drop(
        salt_col
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    variable_width_cols = [
        name for name, dtype in df.dtypes if dtype.startswith(_VARIABLE_WIDTH_TYPES)
    ]
    lengths = (
        F.coalesce(F.octet_length(named(name).cast("string")), F.lit(0))
        for name in variable_width_cols
    )
    return sum(lengths, F.lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)))


@dataclass(frozen=True)
class Lookup:
    """The materialized smaller side of a join and its size. Uses a broadcast join if it fits, else a salted join."""

    rows: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame, label: str) -> "Lookup":
        """Materialize ``df`` and estimate its in-memory size in the same pass."""
        materialized_df, metrics = materialize_with_metrics(
            df, label, size=F.sum(estimate_row_bytes(df))
        )
        return cls(materialized_df, metrics["size"] or 0)

    @property
    def fits(self) -> bool:
        """Whether the rows are small enough to broadcast."""
        return self.size_bytes <= settings.get_broadcast_threshold(self.rows)

    def attach_to(
        self, skewed_df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Inner or left join ``skewed_df`` with this lookup table."""
        if self.fits:
            return skewed_df.join(F.broadcast(self.rows), list(keys), how)
        return salted_join(skewed_df, self.rows, keys, how)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row without shuffling a whole group to one task, as a window would."""
    return Lookup.of(df.groupBy(*keys).agg(*aggregates), "totals").attach_to(df, keys)

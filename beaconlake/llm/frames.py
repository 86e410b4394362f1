"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconlake.llm import arrays
from beaconlake.operators.columns import named, unique_column_name
from beaconlake.operators.components import COMPONENT, with_component
from beaconlake.operators.joins import with_group_totals
from beaconlake.sources.scratch import materialize

TextKernel = Callable[[list[bytes]], pa.Array]

# Bytes of text per kernel call. Bounds memory use and keeps the kernel's arrays in the CPU cache.
_KERNEL_BYTES = 1 << 18
_BUCKETS_PER_PARTITION = 4


def apply_text_kernel(
    text: Column | str, make_kernel: Callable[[], TextKernel], return_type: str
) -> Column:
    """Apply a kernel to whole texts as an Arrow UDF, initializing it once per task.

    The kernel takes UTF-8 texts, with nulls replaced by empty strings, and returns one ``return_type`` value each.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for texts in batches:
            chunks = arrays.runs(pc.binary_length(texts).to_numpy(), _KERNEL_BYTES)
            yield pa.concat_arrays(
                [kernel(texts[chunk].to_pylist()) for chunk in chunks]
            )

    return F.arrow_udf(apply, return_type)(F.coalesce(text, F.lit("")).cast("binary"))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hash_bucket(df: DataFrame, hash_value: Column) -> Column:
    """Bucket a 64-bit hash by its leading bits.

    Buckets are uniform, preserve hash order, and are numerous enough to spread a single group across all tasks.
    """
    return F.shiftright(
        hash_value,
        64 - (_BUCKETS_PER_PARTITION * get_shuffle_partitions(df)).bit_length(),
    )


def with_offsets(
    df: DataFrame,
    keys: Sequence[str],
    bucket_expr: Column,
    order_by: Sequence[Column | str],
    **amounts: Column
) -> DataFrame:
    """Add the exclusive prefix sum of each amount per group, without shuffling a whole group to one task.

    Rows are ordered by ``bucket_expr`` and then by ``order_by``. Each bucket is summed independently and then offset
    by the totals of the preceding buckets. Null is a valid key.
    """
    bucket_col = unique_column_name(df, "_place")
    offset_col = unique_column_name(df, "_carry")

    def prefix_sum(
        amount: Column | str, partition: Column | str, ordering: Sequence[Column | str]
    ) -> Column:
        preceding = (
            Window.partitionBy(partition)
            .orderBy(*ordering)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(amount).over(preceding), F.lit(0))

    group = F.struct(*keys) if keys else F.lit(0)
    bucketed_df = df.withColumn(
        bucket_col, F.struct(group.alias("group"), bucket_expr.alias("lane"))
    )
    totals = bucketed_df.groupBy(bucket_col).agg(
        *(F.sum(col).alias(name) for name, col in amounts.items())
    )
    starts = (
        prefix_sum(name, F.col(bucket_col)["group"], [F.col(bucket_col)["lane"]]).alias(
            name
        )
        for name in amounts
    )
    joined_df = bucketed_df.join(
        totals.select(bucket_col, F.struct(*starts).alias(offset_col)), bucket_col
    )
    offsets = {
        name: F.col(offset_col)[name] + prefix_sum(col, bucket_col, order_by)
        for name, col in amounts.items()
    }
    return joined_df.withColumns(offsets).drop(bucket_col, offset_col)


def with_component_id(
    df: DataFrame, node_col: str, id_col: str, edges: DataFrame
) -> DataFrame:
    """Add ``component_id``, the smallest ``id_col`` in the connected component of ``node_col`` under ``edges``."""
    labelled_df = materialize(with_component(df, node_col, edges), "components")
    return with_group_totals(
        labelled_df, [COMPONENT], F.min(id_col).alias("component_id")
    ).drop(COMPONENT)


def document_key() -> Column:
    """Return a document's join key: its id, which may be null or non-unique, and a hash of its text."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def join_verdicts(
    documents: DataFrame, verdicts: DataFrame, verdict: Column
) -> tuple[DataFrame, str]:
    """Inner-join documents to ``verdicts`` on ``key``. Return the result and the name of the added verdict column.

    Rows with the same id and text are deduplicated, keeping the one with the smallest hash of its non-text columns.
    """
    key_col, verdict_col, rank_col = (
        unique_column_name(documents, prefix)
        for prefix in ("_key", "_verdict", "_turn")
    )
    lookup = verdicts.select(F.col("key").alias(key_col), verdict.alias(verdict_col))
    # Identical key types avoid a cast in the join, so the window can reuse the join's partitioning.
    df = documents.withColumn(
        key_col, document_key().cast(lookup.schema[key_col].dataType)
    ).join(lookup, key_col)
    metadata_cols = [named(name) for name in documents.columns if name != "text"]
    window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(F.struct(*metadata_cols).cast("string"))
    )
    return (
        df.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) == 1)
        .drop(key_col, rank_col),
        verdict_col,
    )

"""Exact nearest neighbour search over binary codes using incremental multi-index hashing.

Rows are hash-partitioned by row id into shards small enough for one task to index, so frequent codes don't cause
skew. Queries are replicated to every shard in blocks. Within a shard, the search radius grows by one bit in one
segment at a time. After step ``d`` every code within ``d`` bits has been verified, so a query is complete once its
k-th best distance is at most ``d``. The per-shard results are then merged.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.llm import frames, multi_index
from beaconlake.operators import ranking
from beaconlake.sources.scratch import materialize_with_metrics


def sign_code(vector: Column) -> Column:
    """Quantize a vector to a binary code with one bit per element, set if positive, and padded to whole bytes.

    The code is null if the vector is null or empty, or has a null or non-finite element.
    """

    def encode_byte(index: Column) -> Column:
        bits = (
            F.when(F.get(vector, 8 * index + bit) > 0, 128 >> bit).otherwise(0)
            for bit in range(8)
        )
        return F.lpad(F.hex(sum(bits)), 2, "0")

    is_valid = (F.size(vector) > 0) & F.forall(vector, lambda x: F.abs(x) < math.inf)
    indexes = F.sequence(F.lit(0), F.shiftright(F.size(vector) - 1, 3))
    return F.when(
        is_valid, F.unhex(F.array_join(F.transform(indexes, encode_byte), ""))
    )


def find_nearest_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 10,
    *,
    shard_rows: int = 1 << 20,
    query_rows: int = 1 << 16,
) -> DataFrame:
    """Return each query's ``k`` nearest rows as ``query_id``, 1-based ``rank``, ``vec_id`` and Hamming ``distance``.

    Both inputs need ``vec_id`` and a binary ``code``; extra columns are ignored. Only codes of equal length are
    compared, and null or empty codes are skipped on both sides. A query that also appears in ``rows`` matches itself.
    Ties are broken by ascending id, nulls last. Duplicate rows count as separate neighbours, while duplicate queries
    are deduplicated. If fewer than ``k`` comparable rows exist, all of them are returned.

    Each task holds about ``shard_rows`` rows and ``query_rows`` queries. These only affect performance.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    has_code = F.length("code") > 0
    query_df = (
        queries.where(has_code)
        .select(F.col("vec_id").alias("query_id"), "code")
        .distinct()
    )
    query_df, num_queries = _materialize_with_row_ids(query_df, "queries")
    index_df, num_rows = _materialize_with_row_ids(
        rows.where(has_code).select("vec_id", "code"), "codes"
    )
    num_shards = max(
        math.ceil(num_rows / shard_rows),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    num_blocks = max(math.ceil(num_queries / query_rows), 1)

    partition_keys = ("width", "shard", "block")

    def distribute(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed_df = df.withColumns(
            {
                "width": F.length("code"),
                bucket_col: F.pmod(F.hash("serial"), F.lit(num_buckets)),
            }
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        # The search is compute-heavy relative to its input size, so stop Spark from coalescing partitions by size.
        return replicated_df.repartition(
            frames.get_shuffle_partitions(df), *partition_keys
        )

    query_id_type = dict(query_df.dtypes)["query_id"]
    vec_id_type = dict(index_df.dtypes)["vec_id"]
    candidates = (
        distribute(query_df, "block", num_blocks, "shard", num_shards)
        .groupBy(*partition_keys)
        .cogroup(
            distribute(index_df, "shard", num_shards, "block", num_blocks)
            .drop("serial")
            .groupBy(*partition_keys)
        )
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k),
            f"serial long, query_id {query_id_type}, vec_id {vec_id_type}, distance int",
        )
    )
    top_k = ranking.top_n_per_group(
        candidates,
        ["serial"],
        [F.asc("distance"), F.asc_nulls_last("vec_id")],
        k,
        "rank",
    )
    return top_k.select("query_id", "rank", "vec_id", "distance")


def _materialize_with_row_ids(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` with a stable ``serial`` id, unique even for duplicate rows. Also return the row count."""
    numbered_df = df.withColumn("serial", F.monotonically_increasing_id())
    materialized_df, metrics = materialize_with_metrics(
        numbered_df, label, codes=F.count("*")
    )
    return materialized_df, metrics["codes"] or 0


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    k = min(k, len(shard))
    distances = neighbours = np.zeros((len(block), k), np.int64)
    if neighbours.size:
        bits = 8 * block["width"][0].as_py()
        codes = _to_uint64_words(shard["code"], bits)
        candidates = _first_k_per_code(codes, k)
        distances, indexes = _search(
            _to_uint64_words(block["code"], bits), codes[candidates], bits, k
        )
        neighbours = candidates[indexes]
    results = block.select(["serial", "query_id"]).take(
        np.repeat(np.arange(len(block)), k)
    )
    results = results.append_column("vec_id", shard["vec_id"].take(neighbours.ravel()))
    return results.append_column("distance", pa.array(distances.ravel(), pa.int32()))


def _to_uint64_words(codes: pa.ChunkedArray, bits: int) -> np.ndarray:
    """Pack each code into a row of 64-bit words."""
    code_bytes = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(
        -1, bits // 8
    )
    return np.pad(code_bytes, [(0, 0), (0, -bits % 64 // 8)]).view(np.uint64)


def _first_k_per_code(codes: np.ndarray, k: int) -> np.ndarray:
    """Return the indexes of each code's first ``k`` occurrences. Later duplicates can never be in a top ``k``."""
    order = np.lexsort(codes.T)
    excess_duplicates = order[k:][(codes[order[k:]] == codes[order[:-k]]).all(axis=1)]
    return np.delete(np.arange(len(codes)), excess_duplicates)


def _segment_keys(words: np.ndarray, segment: range) -> np.ndarray:
    word, shift = divmod(segment.start, 64)
    value = words[:, word] >> shift
    if shift + len(segment) > 64:
        value |= words[:, word + 1] << (64 - shift)
    return (value & ((1 << len(segment)) - 1)).astype(np.int64)


def _search(
    queries: np.ndarray, codes: np.ndarray, bits: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and indexes of each query's ``k`` nearest codes, sorted by distance and then index."""
    # Segments of log2(n) bits give about one code per bucket.
    segments = multi_index.segments(bits, math.ceil(bits / len(codes).bit_length()))
    tables = [
        multi_index.SegmentTable(_segment_keys(codes, segment), len(segment))
        for segment in segments
    ]

    # A neighbour's score is distance * len(codes) + index. Initialize with sentinels worse than any real score.
    top_k = np.tile((bits + 1) * len(codes) + np.arange(k), (len(queries), 1))
    active_queries = np.arange(len(queries))
    searched_distance = 0
    while len(active_queries):
        radius, segment_idx = divmod(searched_distance, len(segments))
        keys = _segment_keys(queries[active_queries], segments[segment_idx])
        for key_idx, row in tables[segment_idx].matches(
            keys, multi_index.flips(len(segments[segment_idx]), radius)
        ):
            query_idx = active_queries[key_idx]
            distance = np.bitwise_count(queries[query_idx] ^ codes[row]).sum(
                axis=1, dtype=np.int64
            )
            _merge_top_k(top_k, query_idx, distance * len(codes) + row)
        active_queries = active_queries[
            top_k[active_queries, -1] // len(codes) > searched_distance
        ]
        searched_distance += 1
    return np.divmod(top_k, len(codes))


def _merge_top_k(top_k: np.ndarray, query_idx: np.ndarray, score: np.ndarray) -> None:
    """Merge scores into each query's sorted top-k list in place, deduplicating matches from multiple segments."""
    is_better = score < top_k[query_idx, -1]
    changed = np.unique(query_idx[is_better])
    stride = top_k[changed].max(initial=0) + 1
    merged = np.union1d(
        changed[:, None] * stride + top_k[changed],
        query_idx[is_better] * stride + score[is_better],
    )
    top_k[changed] = (
        merged[
            np.searchsorted(merged, changed * stride)[:, None]
            + np.arange(top_k.shape[1])
        ]
        % stride
    )

import math
from collections import Counter
from itertools import chain, combinations

import numpy as np
from pyspark.sql import functions as F

from beaconlake.llm import embedding_dedup
from tests.llm import corpus
from tests.support import assert_same_rows, tuples

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows, min_cosine):
    def normalize(vector):
        is_valid = (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else None

    unit_vectors = {
        row: normalize(vector)
        for row, (_, vector, label) in enumerate(rows)
        if label is not None
    }
    valid_indices = [row for row, vector in unit_vectors.items() if vector is not None]
    pairs = [
        (left, right)
        for left, right in combinations(valid_indices, 2)
        if (rows[left][2], len(unit_vectors[left]))
        == (rows[right][2], len(unit_vectors[right]))
        and unit_vectors[left] @ unit_vectors[right] >= min_cosine
    ]
    ids = [row[0] for row in rows]
    degrees = Counter(chain.from_iterable(pairs))
    component_ids = corpus.compute_component_ids(ids, pairs)
    return [
        (ids[row], degrees[row], component_ids[row], ids[row] == component_ids[row])
        for row in range(len(rows))
    ]


def make_edge_case_vectors():
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(500, 5)) * [3, 3, 1, 0.3, 0.3]
    near_duplicates = random_vectors[0] + rng.normal(0, 0.02, (120, 5))
    vectors = [
        *random_vectors.tolist(),
        *near_duplicates.tolist(),
        *[random_vectors[1].tolist()] * 100,
    ]
    rows = [
        (int(n), vector, int(n % 7 == 0))
        for n, vector in zip(rng.permutation(len(vectors)), vectors, strict=True)
    ]
    invalid = [
        None,
        [],
        [0.0] * 5,
        [1.0, None, 0.0, 0.0, 0.0],
        [math.nan] * 5,
        [math.inf, 1.0, 1.0, 1.0, 1.0],
    ]
    edge_cases = [
        *invalid,
        *invalid,
        [1e200, 1e200],
        [1e-200, 1e-200],
        [1.0, 1.0, 0.0],
        [2.0],
        [3.0],
        [-1.0],
    ]
    rows += [(1_000 + n, vector, 0) for n, vector in enumerate(edge_cases)]
    return [
        *rows,
        rows[5],
        (None, rows[6][1], rows[6][2]),
        (2_000, vectors[0], None),
        (2_001, vectors[0], None),
    ]


def test_small_blocks_match_brute_force(strained):
    rows = make_edge_case_vectors()
    embeddings = corpus.with_conflicting_columns(strained.createDataFrame(rows, SCHEMA))
    result_df = embedding_dedup.find_near_duplicates(
        embeddings, axes=3, sample_rows=50, block_rows=24
    )
    assert_same_rows(tuples(result_df), brute_force_dedup(rows, 0.98))


def test_single_ungrouped_block_matches_brute_force(spark):
    rows = make_edge_case_vectors()
    result_df = embedding_dedup.find_near_duplicates(
        spark.createDataFrame(rows, SCHEMA), 0.995, group=None
    )
    assert_same_rows(
        tuples(result_df),
        brute_force_dedup([(vec_id, vector, 0) for vec_id, vector, _ in rows], 0.995),
    )


def test_prunes_distant_block_pairs(spark):
    angle = F.col("id") * (2 * math.pi / 4_000)
    unit_circle_df = spark.range(4_000).select(
        F.lit("").alias("pool"),
        F.col("id").alias("node"),
        F.array(F.cos(angle), F.sin(angle)).alias("embedding"),
    )
    sorted_df, last_block = embedding_dedup._sort_by_grid(
        unit_circle_df, np.eye(2), 0.02, 50
    )
    assert last_block == 79
    assert (
        embedding_dedup._find_candidate_block_pairs(sorted_df, last_block, 0.02).count()
        < 80 * 81 / 2 / 10
    )


def test_prunes_distant_tile_pairs():
    points = np.arange(8_192.0)[:, None]
    all_rows = slice(0, 8_192)
    assert (
        len(
            list(
                embedding_dedup._iter_candidate_tile_pairs(
                    points, all_rows, all_rows, 1.5
                )
            )
        )
        == 32 + 31
    )


def test_block_size_scales_with_row_count_up_to_memory_limit():
    block_sizes = [
        embedding_dedup._choose_block_rows(num_rows, 64, 1_000)
        for num_rows in (0, 10**6, 10**7, 10**10)
    ]
    assert block_sizes == [4_096, 4_096, 10_000, 65_536]
    assert [
        embedding_dedup._choose_block_rows(10**10, dim, 1_000)
        for dim in (16_384, 10**7)
    ] == [256, 1]


def test_empty_input_returns_no_rows(spark):
    assert (
        tuples(embedding_dedup.find_near_duplicates(spark.createDataFrame([], SCHEMA)))
        == []
    )

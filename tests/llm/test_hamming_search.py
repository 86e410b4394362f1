import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from beaconlake.llm import hamming_search, multi_index, queries
from tests.llm import corpus
from tests.support import assert_same_rows, tuples

SCHEMA = "vec_id long, code binary"


def brute_force_top_k(query_rows, rows, k):
    for query_id, query in set(query_rows):
        distances = [
            (
                (int.from_bytes(query) ^ int.from_bytes(code)).bit_count(),
                vec_id is None,
                vec_id,
            )
            for vec_id, code in rows
            if query and code and len(code) == len(query)
        ]
        for rank, (distance, _, vec_id) in enumerate(sorted(distances)[:k], 1):
            yield query_id, rank, vec_id, distance


@pytest.mark.parametrize("sizes", [{}, {"shard_rows": 150, "query_rows": 20}])
def test_search_matches_brute_force(spark, sizes):
    rng = random.Random(0)
    duplicate_code = rng.randbytes(8)
    codes = [duplicate_code if n % 3 == 0 else rng.randbytes(8) for n in range(900)]
    codes += [*(rng.randbytes(17) for _ in range(200)), b"\x01", b"\xfe", None, b""]
    rows = [*enumerate(codes), (1, codes[1]), (None, codes[1])]
    query_rows = [
        *rows[::25],
        *rows[-7:],
        rows[0],
        (5_000, rng.randbytes(8)),
        (5_001, b"unmatched length"),
    ]
    input_dfs = (
        corpus.with_conflicting_columns(spark.createDataFrame(data, SCHEMA))
        for data in (query_rows, rows)
    )
    assert_same_rows(
        tuples(hamming_search.find_nearest_neighbours(*input_dfs, 7, **sizes)),
        list(brute_force_top_k(query_rows, rows, 7)),
    )


def test_search_radius_stops_at_kth_neighbour_distance(monkeypatch):
    radii = []
    original_flips = multi_index.flips
    monkeypatch.setattr(
        multi_index,
        "flips",
        lambda bits, radius: radii.append(radius) or original_flips(bits, radius),
    )
    codes = np.random.default_rng(0).integers(2**64, size=(50_000, 1), dtype=np.uint64)
    distances, indices = hamming_search._search(
        codes[[7]] ^ np.uint64(0b11111), codes, 64, 1
    )
    assert (distances.item(), indices.item(), radii) == (5, 7, [0, 0, 0, 0, 1, 1])


def test_sign_codes(spark):
    vectors = [
        [1.0, -1.0, 0.0, 2.0],
        [1.0] * 9,
        [0.0],
        [],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
    ]
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], "vector array<double>"
    )
    codes = [
        code for (code,) in tuples(df.select(hamming_search.sign_code(F.col("vector"))))
    ]
    assert codes == [b"\x90", b"\xff\x80", b"\x00", None, None, None, None, None]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    non_empty_df = spark.createDataFrame([(1, b"a")], SCHEMA)
    assert tuples(hamming_search.find_nearest_neighbours(empty_df, non_empty_df)) == []
    assert tuples(hamming_search.find_nearest_neighbours(non_empty_df, empty_df)) == []


def test_query_has_full_recall(spark, small_tables):
    vectors = tuples(
        queries.table(spark, small_tables, "embeddings").select("vec_id", "embedding")
    )
    rows = [
        (vec_id, np.packbits(np.array(vector) > 0).tobytes())
        for vec_id, vector in vectors
    ]
    expected = brute_force_top_k([row for row in rows if row[0] % 50 == 0], rows, 10)
    assert_same_rows(tuples(queries.nearest_codes(spark, small_tables)), list(expected))

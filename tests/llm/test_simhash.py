import random
import re
from itertools import combinations

import pytest
import xxhash

from beaconlake.llm import queries, simhash
from tests.llm import corpus
from tests.support import assert_same_rows, physical_plan, tuples


def reference_fingerprint(text, shingle_size=4):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [
            words[start : start + shingle_size]
            for start in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (left, right)
        for left, right in pairs
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= max_distance
    ]


def reference_clusters(rows):
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    return list(
        zip(
            ids,
            fingerprints,
            corpus.compute_component_ids(
                ids, find_near_duplicate_pairs(fingerprints, 4)
            ),
            strict=True,
        )
    )


def test_edge_case_documents_match_reference(odd_documents):
    expected = [
        (doc_id, to_signed_int64(value), component_id)
        for doc_id, value, component_id in reference_clusters(
            corpus.make_edge_case_rows()
        )
    ]
    assert_same_rows(tuples(simhash.near_duplicates(odd_documents)), expected)


@pytest.mark.parametrize(
    ("distance", "segments", "block_rows"),
    [(4, None, 16_384), (4, 2, 40), (6, 5, 25), (0, 3, 50)],
)
def test_edges_produce_same_components_as_brute_force(
    spark, distance, segments, block_rows
):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    fingerprints = {flip_random_bits(centre, rng.randint(0, 3)) for _ in range(300)}
    for _ in range(150):
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            flip_random_bits(base, distance),
            flip_random_bits(base, distance + 1),
        }
    fingerprints = list(fingerprints)
    index_by_fingerprint = {
        to_signed_int64(value): index for index, value in enumerate(fingerprints)
    }
    df = spark.createDataFrame(
        [(value,) for value in index_by_fingerprint], "fingerprint long"
    )
    edges = tuples(
        simhash.find_edges(df, distance, segments=segments, block_rows=block_rows)
    )

    ids = range(len(fingerprints))
    expected_pairs = find_near_duplicate_pairs(fingerprints, distance)
    actual_pairs = [
        (index_by_fingerprint[source], index_by_fingerprint[target])
        for source, target in edges
    ]
    assert corpus.compute_component_ids(
        ids, actual_pairs
    ) == corpus.compute_component_ids(ids, expected_pairs)
    assert len(edges) <= len(expected_pairs)


def test_cost_model_prefers_wider_segments_for_large_corpus():
    def choose_segment_count(num_rows):
        return min(
            (2, 3),
            key=lambda segments: simhash._estimate_cost(
                simhash._plan_segments(segments, num_rows, 4, 16_384), num_rows
            ),
        )

    assert (choose_segment_count(10**5), choose_segment_count(10**10)) == (3, 2)


def test_keeps_one_document_per_component_and_preserves_columns(odd_documents):
    component_ids = {
        component_id
        for _, _, component_id in reference_clusters(corpus.make_edge_case_rows())
    }
    deduplicated_df = simhash.drop_near_duplicates(odd_documents)
    assert deduplicated_df.schema == odd_documents.schema
    assert "hashpartitioning(cast(" not in physical_plan(deduplicated_df)
    assert_same_rows(
        tuples(deduplicated_df),
        [row for row in set(tuples(odd_documents)) if row[0] in component_ids],
    )


def test_empty_input_returns_no_rows(no_documents):
    assert tuples(simhash.near_duplicates(no_documents)) == []


def test_query_formats_fingerprints_as_hex(spark, small_tables):
    clusters = reference_clusters(
        tuples(queries.table(spark, small_tables, "documents").select("doc_id", "text"))
    )
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in clusters
    ]
    assert_same_rows(tuples(queries.simhash_duplicates(spark, small_tables)), expected)

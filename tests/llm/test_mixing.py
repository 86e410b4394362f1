import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from beaconlake.llm import mixing, queries
from tests.llm import corpus
from tests.support import assert_same_rows, configured, records, tuples

WEIGHTS = {"web": 2.0, "books": 3.0, "tiny": 4.0, None: 1.0, "unwanted": 0.0}
BLOCK_TOKENS = 16


def reference_targets(sizes, weights, budget, max_epochs=3):
    """Compute token targets by iteratively capping sources at ``max_epochs`` and redistributing the remaining budget."""
    targets = {source: 0.0 for source in sizes if not weights[source]}
    while remaining_sources := sizes.keys() - targets.keys():
        tokens_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining_sources
        )
        allocations = {
            source: tokens_per_weight * weights[source] for source in remaining_sources
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in remaining_sources
            if allocations[source] > max_epochs * sizes[source]
        }
        targets |= capped or allocations
    return targets


def totals(rows, key_col, value_col):
    sums = Counter()
    for row in rows:
        sums[row[key_col]] += row[value_col]
    return sums


def build_mixing_plan(documents, **options):
    return mixing.plan(
        documents,
        mixing.weight_by_name(WEIGHTS),
        mixing.word_count("text"),
        block_tokens=BLOCK_TOKENS,
        **options,
    )


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(0)
    sources = (
        ["web"] * 500 + ["books"] * 150 + ["tiny"] * 4 + [None] * 90 + ["unwanted"] * 30
    )
    return corpus.make_documents(
        spark,
        [
            (n, corpus.prose(rng, rng.randint(0, 90)), "en", s)
            for n, s in enumerate(sources)
        ],
    )


@pytest.fixture(scope="module")
def mix(documents):
    return build_mixing_plan(documents)


@pytest.fixture(scope="module")
def pieces(mix):
    return sorted(
        records(mix.pieces), key=lambda piece: (piece["slot"], piece["place"])
    )


def test_each_source_is_sampled_evenly_to_its_target(mix):
    rows = records(mix.uptake())
    sizes = totals(rows, "source", "size")
    targets = reference_targets(sizes, WEIGHTS, sizes.total())
    assert targets["tiny"] == 3 * sizes["tiny"]
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(targets)
    assert dict(totals(rows, "source", "taken")) == pytest.approx(targets, abs=0.5001)
    for row in rows:
        epochs = row["target"] / row["source_size"]
        assert (
            math.floor(epochs) * row["size"]
            <= row["taken"]
            <= math.ceil(epochs) * row["size"]
        )


def test_blocks_are_full_and_preserve_source_order(pieces):
    slot_tokens = Counter()
    doc_offsets = Counter()
    slots_by_source = defaultdict(set)
    for piece in pieces:
        assert (piece["place"], piece["start"]) == (
            slot_tokens[piece["slot"]],
            doc_offsets[piece["doc_id"], piece["epoch"]],
        )
        slot_tokens[piece["slot"]] += piece["length"]
        doc_offsets[piece["doc_id"], piece["epoch"]] += piece["length"]
        slots_by_source[piece["source"]].add(piece["slot"])
    assert sorted(slot for slots in slots_by_source.values() for slot in slots) == list(
        range(len(slot_tokens))
    )
    assert all(
        slot_tokens[slot] == BLOCK_TOKENS
        for slots in slots_by_source.values()
        for slot in slots - {max(slots)}
    )


def test_every_schedule_prefix_matches_target_proportions(pieces):
    schedule = np.array([piece["source"] for piece in pieces if piece["place"] == 0])
    assert len(schedule) > 2_000
    for source in set(schedule):
        source_mask = schedule == source
        assert np.abs(np.cumsum(source_mask - source_mask.mean())).max() < 4


def test_resampled_documents_follow_schedule_order(mix, documents, pieces):
    sampled_tokens = Counter()
    for piece in pieces:
        sampled_tokens[piece["doc_id"], piece["size"], piece["epoch"]] += piece[
            "length"
        ]
    expected = [
        doc_id
        for (doc_id, size, _), length in sampled_tokens.items()
        if 2 * length >= size
    ]
    rows = tuples(mix.resample(documents).select("doc_id", F.spark_partition_id()))
    assert [doc_id for doc_id, _ in rows] == expected
    partition_sizes = Counter(partition for _, partition in rows)
    assert len(partition_sizes) > 1 and max(partition_sizes.values()) < 1.3 * min(
        partition_sizes.values()
    )


def test_golden_step_is_coprime_with_point_count():
    assert all(
        math.gcd(mixing.golden_step(num_points), num_points) == 1
        for num_points in [*range(300), 510_510, 10**12]
    )
    assert mixing.golden_step(832_040) == 514_229


def test_mix_depends_on_seed_but_not_partitioning(spark, documents, pieces):
    expected = [tuple(piece.values())[:-1] for piece in pieces]
    with configured(
        spark,
        {
            "spark.sql.shuffle.partitions": "9",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert_same_rows(
            tuples(build_mixing_plan(documents.repartition(5)).pieces.drop("key")),
            expected,
        )
    assert set(tuples(build_mixing_plan(documents, seed=1).pieces.drop("key"))) != set(
        expected
    )


def test_oversized_budget_is_capped_at_max_epochs(documents):
    rows = records(build_mixing_plan(documents, share=10.0, max_epochs=2).uptake())
    assert all(
        row["taken"] == (2 * row["size"] if WEIGHTS[row["source"]] else 0)
        for row in rows
    )


def test_edge_case_documents_are_weighted_and_resampled_intact(odd_documents):
    mix = queries.plan_mix(odd_documents)
    rows = records(mix.uptake())
    sizes = {
        row[0]: len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or ""))
        for row in corpus.make_edge_case_rows()
    }
    assert_same_rows(
        [(row["doc_id"], row["size"]) for row in rows], list(sizes.items())
    )
    targets = reference_targets(
        totals(rows, "source", "size"),
        {"": 5, "Books": 2, "web": 1, None: 5},
        sum(sizes.values()),
    )
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(targets)

    repeat_counts = {
        row["doc_id"]: int(row["taken"] / max(row["size"], 1) + 0.5) for row in rows
    }
    expected = [
        row for row in set(tuples(odd_documents)) for _ in range(repeat_counts[row[0]])
    ]
    assert_same_rows(tuples(mix.resample(odd_documents)), expected)


def test_samples_no_tokens_from_empty_tables_or_texts(no_documents, odd_documents):
    assert tuples(queries.plan_mix(no_documents).uptake()) == []
    empty_text_mix = queries.plan_mix(odd_documents.withColumn("text", F.lit("")))
    assert set(tuples(empty_text_mix.uptake().select("size", "target", "taken"))) == {
        (0, 0.0, 0)
    }

"""Tests that compare the skew-resistant operators with naive reference implementations."""

import itertools
import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from beaconlake.operators import groups, measures, proximity
from beaconlake.operators.checks import accepted_values, not_null, run_checks
from beaconlake.operators.components import with_component
from beaconlake.operators.joins import Lookup, salted_join
from beaconlake.operators.ranking import percentiles, top_n_per_group
from beaconlake.operators.timeline import SLICE, Timeline, with_row_number
from tests.support import (
    assert_same_rows,
    configured,
    metres_between,
    physical_plan,
    tuples,
)


@pytest.fixture
def skewed(strained):
    """Return a skewed DataFrame in which half the rows share a hot key, and most of those share a time value."""
    rng = random.Random(0)
    keys = ["hot"] * 40 + [f"key-{i}" for i in range(40)]
    values = [None, *range(9)]
    rows = [
        (rng.choice(keys), rng.choice([0, 0, i]), i, rng.choice(values))
        for i in range(900)
    ]
    return strained.createDataFrame(
        rows, "key string, time bigint, id bigint, value bigint"
    )


def test_timeline_splits_hot_key_evenly(skewed):
    slice_sizes = Counter(
        tuples(Timeline.of(skewed, ["key"], ["time", "id"]).sliced.select("key", SLICE))
    )
    assert sum(slice_sizes.values()) == 900
    assert max(slice_sizes.values()) < 60


def test_timeline_matches_window_functions(skewed):
    value = F.col("value")
    timeline = Timeline.of(skewed, ["key"], ["time", "id"]).with_previous()
    actual_df = (
        timeline.with_preceding(before=measures.total(value))
        .with_following(after=measures.least(value))
        .rows
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = skewed.select(
        "id",
        F.lag("id").over(window),
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min(value).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert_same_rows(
        tuples(
            actual_df.select(
                "id", F.col("previous.id").alias("last"), "before", "after"
            )
        ),
        tuples(expected_df),
    )


@pytest.mark.parametrize("one_start_in", [2, 101])
def test_runs_continue_across_slices(skewed, one_start_in):
    is_run_start = F.col("id") % one_start_in == 0
    aggregations = {"rows": measures.count(), "lowest": measures.least(F.col("id"))}
    numbered_df = skewed.withColumn(
        "run",
        F.count_if(is_run_start).over(Window.partitionBy("key").orderBy("time", "id")),
    )
    expected_df = measures.summarize(numbered_df, ["key", "run"], aggregations).drop(
        "run"
    )
    timeline = Timeline.of(skewed, ["key"], ["time", "id"])
    is_even = F.col("rows") % 2 == 0
    assert_same_rows(
        tuples(timeline.runs(is_run_start, **aggregations)), tuples(expected_df)
    )
    assert_same_rows(
        tuples(timeline.runs(is_run_start, is_even, **aggregations)),
        tuples(expected_df.where(is_even)),
    )


def test_row_numbering_avoids_single_partition(skewed):
    numbered_df = with_row_number(skewed.select("id"), ["id"], "place", first=1)
    assert sorted(tuples(numbered_df)) == [(i, i + 1) for i in range(900)]
    assert "SinglePartition" not in physical_plan(numbered_df)


def test_percentiles_match_nearest_rank_method(skewed):
    percentiles_df = percentiles(
        skewed, ["key"], "time", "count", {"median": 50, "tail": 99}
    )
    rows = tuples(skewed)
    for key, count, median, p99 in tuples(percentiles_df):
        times = sorted(time for row_key, time, *_ in rows if row_key == key)
        assert (count, median, p99) == (
            len(times),
            *(times[math.ceil(p * count / 100) - 1] for p in (50, 99)),
        )


@pytest.mark.parametrize("built_in_limit", ["1000", "1"])
def test_top_n_per_group(skewed, built_in_limit):
    with configured(
        skewed.sparkSession,
        {"spark.sql.optimizer.windowGroupLimitThreshold": built_in_limit},
    ):
        actual = tuples(top_n_per_group(skewed, ["key"], [F.desc("id")], 3, "place"))
    ranked_df = skewed.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy(F.desc("id")))
    )
    assert_same_rows(actual, tuples(ranked_df.where("place <= 3")))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(skewed, how):
    right_df = skewed.sparkSession.createDataFrame(
        [("hot", 1), ("hot", 2), ("key-1", 3), (None, 4)], "key string, n int"
    )
    salted_df = salted_join(skewed, right_df, ["key"], how)
    assert "_salt" in physical_plan(salted_df)
    assert_same_rows(tuples(salted_df), tuples(skewed.join(right_df, "key", how)))


def test_salted_join_preserves_columns_of_any_name_and_type(skewed):
    extra_columns = {
        "a.b": "id",
        "c`d": "id",
        "_SALT": "id",
        "tags": "map(id, value)",
        "raw": "parse_json(string(id))",
    }
    left_df = skewed.withColumns(
        {name: F.expr(expr) for name, expr in extra_columns.items()}
    )
    right_df = skewed.sparkSession.createDataFrame(
        [("hot", 1, 2)], "key string, _blocks int, _key_hash int"
    )
    salted_df = salted_join(left_df, right_df, ["key"], "left")
    expected_df = left_df.join(right_df, "key", "left")
    assert salted_df.dtypes == expected_df.dtypes
    assert_same_rows(
        *(
            tuples(df.select(F.struct("*").cast("string")))
            for df in (salted_df, expected_df)
        )
    )
    assert Lookup.of(left_df, "awkward").rows.dtypes == left_df.dtypes


@pytest.mark.parametrize(("width", "fits"), [(1, True), (1_000, False)])
def test_lookup_is_broadcast_only_within_size_threshold(skewed, width, fits):
    notes_df = skewed.select("key", F.repeat("key", width).alias("note")).distinct()
    joined_df = Lookup.of(notes_df, "notes").attach_to(skewed, ["key"])
    assert ("BroadcastHashJoin [key" in physical_plan(joined_df)) == fits
    assert ("SortMergeJoin [key" in physical_plan(joined_df)) != fits
    assert joined_df.count() == 900


def test_map_groups_passes_complete_sorted_groups_to_kernel(skewed):
    def summarize_groups(table: pa.Table, starts) -> pa.Table:
        sizes = groups.sizes(starts, table.num_rows)
        ids = table["id"].to_numpy()
        return pa.table(
            {"size": sizes, "first": ids[starts], "last": ids[starts + sizes - 1]}
        )

    with configured(
        skewed.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "11"}
    ):
        actual = tuples(
            groups.map_groups(
                skewed,
                ["key"],
                ["id"],
                summarize_groups,
                "size bigint, first bigint, last bigint",
            )
        )
    assert_same_rows(
        actual,
        tuples(
            skewed.groupBy("key")
            .agg(F.count("*"), F.min("id"), F.max("id"))
            .drop("key")
        ),
    )


def test_connected_components_of_chain_star_and_isolated_nodes(strained):
    chain = random.Random(0).sample(range(400), 400)
    star_edges = [(400, leaf) for leaf in range(401, 600)]
    edges = [
        *itertools.pairwise(chain),
        *star_edges,
        (600, 601),
        (601, 600),
        (602, 602),
    ]
    labelled = tuples(
        with_component(
            strained.range(604),
            "id",
            strained.createDataFrame(edges, "a bigint, b bigint"),
        )
    )
    components = {
        label: {node for node, node_label in labelled if node_label == label}
        for _, label in labelled
    }
    assert sorted(components.values(), key=min) == [
        set(range(400)),
        set(range(400, 600)),
        {600, 601},
        {602},
        {603},
    ]
    assert all(label in nodes for label, nodes in components.items())


@pytest.fixture(scope="module")
def points() -> list[tuple]:
    """Return coincident points plus clusters of varying spread at a depot, on the antimeridian and at the pole."""
    rng = random.Random(0)
    positions = [(47.25, 19.75)] * 120 + [
        (-30.0, 0.0),
        (-30.0, 0.04),
        (-30.0, 0.1),
        (90.0, 0.0),
        (90.0, 90.0),
    ]
    for latitude, longitude in [(47.25, 19.75), (0.0, 180.0), (89.99, 0.0)] * 80:
        sigma = 10 ** rng.uniform(-7, -1)
        positions.append(
            (
                min(rng.gauss(latitude, sigma), 90.0),
                (rng.gauss(longitude, sigma) + 180) % 360 - 180,
            )
        )
    return [(f"p{i}", *position) for i, position in enumerate(positions)]


def test_pairs_within_radius_match_brute_force(strained, points):
    points_df = strained.createDataFrame(
        points, "name string, latitude double, longitude double"
    )
    pairs_df = proximity.find_pairs_within_radius(points_df, points_df, 50).select(
        "seeker.name", F.col("target.name").alias("other")
    )
    expected = [
        (a[0], b[0])
        for a in points
        for b in points
        if metres_between(a[1:], b[1:]) <= 50
    ]
    assert sorted(tuples(pairs_df)) == sorted(expected)


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_nearest_neighbours_match_brute_force(request, session, points):
    points_df = request.getfixturevalue(session).createDataFrame(
        points, "name string, latitude double, longitude double"
    )
    expected = []
    for name, *position in points:
        distances = (
            (metres_between(position, other_position), other)
            for other, *other_position in points
            if other != name
        )
        ranked = sorted(
            (round(metres, 3), other, metres)
            for metres, other in distances
            if metres <= 5_000
        )
        expected += [
            (name, rank, other, metres)
            for rank, (_, other, metres) in enumerate(ranked[:3], 1)
        ]
    assert_same_rows(
        tuples(proximity.find_nearest_neighbours(points_df, "name", 3, 5_000)), expected
    )


def test_checks_count_violations_and_accepted_values_allows_null(spark):
    df = spark.createDataFrame(
        [("a", "ok"), (None, "odd"), (None, None)], "device string, state string"
    )
    report_df = run_checks(
        "model",
        df,
        [
            not_null("device"),
            accepted_values("state", ["ok"]),
            accepted_values("device", ["a"]),
        ],
    )
    assert tuples(report_df) == [
        ("model", "device", "not_null", 3, 2, False),
        ("model", "state", "accepted_values", 3, 1, False),
        ("model", "device", "accepted_values", 3, 0, True),
    ]

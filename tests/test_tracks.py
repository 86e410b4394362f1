"""Test track algorithms against sequential reference implementations that process one device and one fix at a time."""

import itertools
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from beaconlake import settings
from beaconlake.plans import geography, inputs
from beaconlake.tracks import simplify
from tests import made_up
from tests.made_up import make_row
from tests.support import run_sql, assert_same_rows, configured, records, tuples

START = datetime(2026, 3, 10, 6)
TOLERANCE = 0.0002

CASES = [
    ("spark", "medium_tables"),
    ("spark", "odd_tables"),
    ("strained", "odd_tables"),
]


@pytest.fixture(params=CASES, ids="-".join)
def case(request) -> tuple:
    """Return a (SparkSession, data directory) pair."""
    return tuple(map(request.getfixturevalue, request.param))


def load_tracks(data_dir: str, group_key: str) -> dict:
    fix_struct = "{'id': id, 'time': event_timestamp, 'y': latitude, 'x': longitude}"
    return dict(
        run_sql(
            data_dir,
            f"SELECT {group_key}, list({fix_struct} ORDER BY event_timestamp, id) FROM fixes GROUP BY ALL",
        )
    )


def to_complex_points(track: list[dict]) -> np.ndarray:
    return np.array([complex(fix["x"], fix["y"]) for fix in track])


def write_single_device_tables(folder, positions) -> str:
    rows = [
        make_row(index, "a", *position, START + timedelta(seconds=index))
        for index, position in enumerate(positions)
    ]
    return made_up.write_tables(folder, iot_events=rows)


def test_smoothing_matches_sequential_kalman_filter(case):
    expected = []
    for device, track in load_tracks(case[1], "device_id").items():
        estimate = to_complex_points(track)[0]
        variance = 25.0
        expected.append(
            (track[0]["id"], device, estimate.imag, estimate.real, variance)
        )
        for previous_fix, fix in itertools.pairwise(track):
            predicted_variance = (
                variance + (fix["time"] - previous_fix["time"]).total_seconds()
            )
            gain = predicted_variance / (predicted_variance + 25)
            estimate = estimate + gain * (complex(fix["x"], fix["y"]) - estimate)
            variance = 25 * gain
            expected.append((fix["id"], device, estimate.imag, estimate.real, variance))
    assert_same_rows(tuples(geography.smooth_tracks(*case)), expected)


def distances_from_chord(points: np.ndarray) -> np.ndarray:
    offsets = points - points[0]
    chord = points[-1] - points[0]
    projection = (offsets * chord.conjugate()).real / abs(chord) ** 2 if chord else 0
    return abs(offsets - np.clip(projection, 0, 1) * chord)


def douglas_peucker(points: np.ndarray) -> list[int]:
    retained_indices = set()
    segments = [(0, len(points) - 1)]
    while segments:
        first, last = segments.pop()
        retained_indices |= {first, last}
        distances = distances_from_chord(points[first : last + 1])
        if distances.max() > TOLERANCE:
            segments += itertools.pairwise([first, first + distances.argmax(), last])
    return sorted(retained_indices)


def assert_shape_preserved(spark, data_dir: str) -> int:
    """Assert that simplified tracks stay within tolerance of the originals and return the number of retained fixes."""
    retained_fixes = tuples(geography.simplify_tracks(spark, data_dir))
    assert set(retained_fixes) <= set(
        run_sql(
            data_dir,
            "SELECT id, device_id, event_timestamp, latitude, longitude FROM fixes",
        )
    )
    retained_ids = {fix[0] for fix in retained_fixes}
    assert len(retained_ids) == len(retained_fixes)
    for track in load_tracks(data_dir, "(device_id, event_date)").values():
        retained_indices = [
            index for index, fix in enumerate(track) if fix["id"] in retained_ids
        ]
        assert (retained_indices[0], retained_indices[-1]) == (0, len(track) - 1)
        for first, last in itertools.pairwise(retained_indices):
            assert (
                distances_from_chord(to_complex_points(track[first : last + 1])).max()
                <= TOLERANCE + 1e-12
            )
    return len(retained_fixes)


def test_simplify_preserves_shape_with_as_few_fixes_as_douglas_peucker(case):
    tracks = load_tracks(case[1], "(device_id, event_date)").values()
    assert assert_shape_preserved(*case) <= 1.01 * sum(
        len(douglas_peucker(to_complex_points(track))) for track in tracks
    )


def test_simplify_retains_same_fixes_regardless_of_block_size(spark, tmp_path):
    noise = np.random.default_rng(0).normal(size=(300_000, 2)) @ [1, 1j]
    steps = np.arange(45_000)
    vertices = [(-1) ** index * (index + 9) * 1e-3 for index in range(301)]
    tracks = {
        "parked": noise * 1e-5,
        "zigzag": steps * 1e-6 + 1j * np.interp(steps / 150, range(301), vertices),
        "wandering": np.cumsum(noise[:60_000]) * 1e-5,
    }
    rows = [
        make_row(
            index,
            device,
            10 + point.imag,
            10 + point.real,
            START + timedelta(milliseconds=index),
        )
        for device, points in tracks.items()
        for index, point in enumerate(points)
    ]
    fixes = inputs.load_position_fixes(
        spark, made_up.write_tables(tmp_path, iot_events=rows)
    )
    expected = [
        (device, index)
        for device, points in tracks.items()
        for index in douglas_peucker(10 + 10j + points)
    ]
    assert_same_rows(
        tuples(simplify.simplify(fixes).select("device_id", "id")), expected
    )
    with configured(spark, {settings.SLICE_ROWS.key: "500"}):
        assert_same_rows(
            tuples(
                simplify.simplify(fixes, block_rows=5_000).select("device_id", "id")
            ),
            expected,
        )


def test_blockwise_simplify_breaks_ties_by_earliest_fix(strained, tmp_path):
    positions = [(10.0, 10.0), (10.0, 11.0), (11.0, 10.0)] * 200
    simplified_df = simplify.simplify(
        inputs.load_position_fixes(
            strained, write_single_device_tables(tmp_path, positions)
        ),
        block_rows=100,
    )
    assert sorted(fix["id"] for fix in records(simplified_df)) == douglas_peucker(
        np.array(positions) @ [1j, 1]
    )


def test_simplify_handles_widening_zigzag(spark, tmp_path):
    zigzag = [
        (10 + (-1) ** index * index * 1e-4, 10 + index * 1e-3)
        for index in range(20_000)
    ]
    assert (
        assert_shape_preserved(spark, write_single_device_tables(tmp_path, zigzag))
        > 19_990
    )


def min_total_distance(points: np.ndarray) -> float:
    """Return the minimum total distance to the points, using nested ternary search since the cost is convex."""

    def minimize(cost, low: float, high: float) -> float:
        for _ in range(45):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            low, high = (low, right) if cost(left) < cost(right) else (left, high)
        return cost(low)

    def min_cost_at_longitude(x: float) -> float:
        return minimize(
            lambda y: abs(points - complex(x, y)).sum(),
            points.imag.min(),
            points.imag.max(),
        )

    return (
        minimize(min_cost_at_longitude, points.real.min(), points.real.max())
        if len(points) > 1
        else 0
    )


def assert_homes_are_medians(spark, data_dir: str) -> None:
    tracks = load_tracks(data_dir, "device_id")
    homes = tuples(geography.device_home_positions(spark, data_dir))
    assert sorted(home[:2] for home in homes) == sorted(
        (device, len(track)) for device, track in tracks.items()
    )
    for device, count, latitude, longitude in homes:
        points = to_complex_points(tracks[device])
        assert (
            abs(points - complex(longitude, latitude)).sum()
            <= 1.001 * min_total_distance(points) + 1e-6 * count
        )


def test_home_positions_are_geometric_medians(case):
    assert_homes_are_medians(*case)


@pytest.mark.parametrize("slice_rows", ["25000", "20"])
def test_home_positions_handle_degenerate_distributions(spark, tmp_path, slice_rows):
    rng = random.Random(0)

    def sample_cluster(
        count: int, latitude: float, longitude: float, stddev: float
    ) -> list[tuple]:
        return [
            (rng.gauss(latitude, stddev), rng.gauss(longitude, stddev))
            for _ in range(count)
        ]

    positions_by_device = {
        "parked": [(5.0, 5.0)] * 400,
        "parked with strays": [(5.0, 5.0)] * 300 + sample_cluster(100, 0, 0, 20),
        "between two depots": sample_cluster(500, 10, 10, 0.005)
        + sample_cluster(499, 10, 11, 0.005),
        "on a line": [
            (1 + index**2 * 1e-5, 2 + index**2 * 2e-5) for index in range(400)
        ],
        "in a corner": [(1.0, 1.0)] * 201 + [(1.0, 2.0)] * 140 + [(2.0, 1.0)] * 140,
    }
    fixes = [
        (device, *position)
        for device, positions in positions_by_device.items()
        for position in positions
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        iot_events=[make_row(row_id, *fix, START) for row_id, fix in enumerate(fixes)],
    )
    with configured(spark, {settings.SLICE_ROWS.key: slice_rows}):
        assert_homes_are_medians(spark, data_dir)


def test_stitching_assigns_each_fix_to_one_track(case):
    stitched_rows = records(geography.stitch_device_tracks(*case))
    assert sorted((fix["id"],) for fix in stitched_rows) == sorted(
        run_sql(case[1], "SELECT id FROM fixes")
    )
    for track_id, fixes in itertools.groupby(
        sorted(stitched_rows, key=lambda fix: fix["track_id"]),
        lambda fix: fix["track_id"],
    ):
        fixes = list(fixes)
        assert track_id == min(fix["id"] for fix in fixes)
        assert (
            len(
                {
                    fix["id_kind"] if fix["id_kind"] == "one_off" else fix["device_id"]
                    for fix in fixes
                }
            )
            == 1
        )


def test_stitching_splits_only_shared_device_ids(spark, tmp_path):
    def make_track(
        device: str,
        day: int,
        second: int,
        latitude: float,
        degrees_per_step: float = 0.001,
    ) -> list[tuple]:
        start = START + timedelta(days=day, seconds=second)
        steps = [step for step in range(30) if step not in (11, 12)]
        return [
            (
                device,
                latitude + n * degrees_per_step,
                20.0,
                start + timedelta(seconds=30 * n),
            )
            for n in steps
        ]

    fixes = make_track("clock jump", 1, 13, 10.5)
    for day in range(4):
        fixes += (
            make_track("clock jump", day, 0, 10.0)
            + make_track("repeats", day, 0, 11.0) * 2
        )
        fixes += [
            fix[:1] + (fix[1] + (n % 5 == 0),) + fix[2:]
            for n, fix in enumerate(make_track("strays", day, 0, 12.0))
        ]
        # The second device moves at 65 m/s.
        fixes += make_track("shared", day, 0, 13.0) + make_track(
            "shared", day, 13, 15.0, 0.0175
        )
    data_dir = made_up.write_tables(
        tmp_path,
        iot_events=[make_row(row_id, *fix) for row_id, fix in enumerate(fixes)],
    )
    tracks = (
        geography.stitch_device_tracks(spark, data_dir)
        .select("device_id", "id_kind", "track_id")
        .distinct()
    )
    assert sorted(tuples(tracks.groupBy("device_id", "id_kind").count())) == [
        ("clock jump", "own", 1),
        ("repeats", "own", 1),
        ("shared", "shared", 8),
        ("strays", "own", 1),
    ]


@pytest.mark.parametrize(
    "disguise",
    [lambda fix: "same", lambda fix: f"id-{fix['id']}"],
    ids=["shared", "one_off"],
)
def test_stitching_recovers_devices_with_masked_ids(
    spark, medium_tables, tmp_path, disguise
):
    # Exclude the most frequent device ID: it is already shared, so it has no ground truth.
    *tracks, _ = (
        track
        for track in sorted(load_tracks(medium_tables, "device_id").values(), key=len)
        if len(track) > 20
    )
    rows = [
        make_row(fix["id"], disguise(fix), fix["y"], fix["x"], fix["time"])
        for track in tracks
        for fix in track
    ]
    stitched_df = geography.stitch_device_tracks(
        spark, made_up.write_tables(tmp_path, iot_events=rows)
    )
    stitched_rows = sorted(
        tuples(stitched_df.select("track_id", "event_timestamp", "id"))
    )

    device_by_fix = {
        fix["id"]: index for index, track in enumerate(tracks) for fix in track
    }
    is_correct = [
        device_by_fix[a[2]] == device_by_fix[b[2]]
        for a, b in itertools.pairwise(stitched_rows)
        if a[0] == b[0]
    ]
    track_by_fix = {fix_id: track_id for track_id, _, fix_id in stitched_rows}
    true_links = [link for track in tracks for link in itertools.pairwise(track)]
    max_gap = timedelta(seconds=95)
    is_recovered = [
        track_by_fix[a["id"]] == track_by_fix[b["id"]]
        for a, b in true_links
        if b["time"] - a["time"] < max_gap
    ]
    assert np.mean(is_correct) > 0.98
    assert np.mean(is_recovered) > 0.9

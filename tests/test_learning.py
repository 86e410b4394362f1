"""Tests that compare models with simple baselines on held-out days and check for temporal data leakage."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from beaconlake.plans import predictions
from beaconlake.plans.predictions import CUTOFF
from beaconlake.sources import tables
from tests import made_up
from tests.made_up import compact, make_cdc_envelope, make_row
from tests.support import run_sql, assert_same_rows, metres_between, records, tuples

CASES_SQL = f"""SELECT id, (latitude, longitude), (previous.latitude, previous.longitude) FROM legs
    WINDOW track AS (PARTITION BY device_id ORDER BY event_timestamp, id)
    QUALIFY event_timestamp >= '{CUTOFF}' AND leg_seconds > 0 AND lag(leg_seconds) OVER track > 0
        AND lag(event_timestamp, 2) OVER track >= event_timestamp - INTERVAL 120 SECOND"""

KNOWN_DEVICES_SQL = f"""SELECT device_id, NOT bool_or(event_date BETWEEN '2026-03-22' AND '2026-03-28'),
        -epoch(max(event_timestamp) FILTER (event_timestamp < '{CUTOFF}'))
    FROM timed_rows GROUP BY device_id HAVING min(event_timestamp) < '{CUTOFF}'"""

LATER_READINGS_SQL = f"""WITH past AS (SELECT * FROM timed_rows WHERE ingested_at NOTNULL AND event_timestamp < '{CUTOFF}')
    SELECT id, device_id, is_delayed, coalesce(share, (SELECT avg(is_delayed::INT) FROM past))
    FROM timed_rows LEFT JOIN (SELECT device_id, avg(is_delayed::INT) AS share FROM past GROUP BY ALL) USING (device_id)
    WHERE ingested_at NOTNULL AND event_timestamp >= '{CUTOFF}'"""

PROFILES_SQL = """SELECT device_id, count(*), count(DISTINCT event_date), avg(is_delayed::INT)
    FROM timed_rows WHERE ingested_at NOTNULL GROUP BY device_id"""


def area_under_roc(labels: np.ndarray, scores: np.ndarray) -> float:
    return float(np.mean(np.sign(scores[labels, None] - scores[~labels]) + 1) / 2)


def validate_and_align_with_baseline(
    result_df, data_dir: str, baseline_sql: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return aligned labels, risk scores and baseline scores, after asserting that all non-score columns match."""
    actual = sorted(tuples(result_df))
    baseline = sorted(run_sql(data_dir, baseline_sql))
    assert [row[:-1] for row in actual] == [row[:-1] for row in baseline]
    assert all(0 <= row[-1] <= 1 for row in actual)
    return tuple(
        np.array([row[index] for row in rows])
        for rows, index in ((actual, -2), (actual, -1), (baseline, -1))
    )


@pytest.fixture
def rewritten(medium_tables, tmp_path):
    """Return a factory that copies the operational table, transforming or dropping rows at or after a timestamp."""

    def write_copy(transform, since: datetime = CUTOFF) -> str:
        rows = pq.read_table(tables.table_path(medium_tables, "iot_events")).to_pylist()
        transformed = (
            transform(row) if (row["event_timestamp"] or datetime.min) >= since else row
            for row in rows
        )
        return made_up.write_tables(
            tmp_path, iot_events=[row for row in transformed if row]
        )

    return write_copy


@pytest.fixture(scope="module", params=["plain", "flooded"])
def history(request, medium_tables, tmp_path_factory) -> str:
    """Provide the operational table unchanged, or with duplicates of one delayed message as a third of its rows."""
    if request.param == "plain":
        return medium_tables
    rows = pq.read_table(tables.table_path(medium_tables, "iot_events")).to_pylist()
    duplicates = [
        make_row(row_id, "stuck", 47.25, 19.75, datetime(2026, 3, 10, 10), 300)
        for row_id in range(len(rows) // 2)
    ]
    return made_up.write_tables(
        tmp_path_factory.mktemp("flooded"), iot_events=rows + duplicates
    )


def test_delay_risk_is_comparable_to_per_device_rate_baseline(spark, history):
    labels, risk, baseline = validate_and_align_with_baseline(
        predictions.delay_risk_model(spark, history), history, LATER_READINGS_SQL
    )
    assert area_under_roc(labels, risk) >= area_under_roc(labels, baseline) - 0.08
    assert np.mean((risk - labels) ** 2) <= 1.15 * np.mean((baseline - labels) ** 2)


def test_delay_risk_ignores_holdout_ingestion_times(spark, medium_tables, rewritten):
    delayed_dir = rewritten(
        lambda row: row | {"ingested_at": row["ingested_at"] and datetime(2027, 1, 1)}
    )
    assert_same_rows(
        *(
            tuples(predictions.delay_risk_model(spark, data_dir).drop("is_delayed"))
            for data_dir in (medium_tables, delayed_dir)
        )
    )


def test_dropout_risk_is_comparable_to_recency_baseline(spark, medium_tables):
    labels, risk, baseline = validate_and_align_with_baseline(
        predictions.device_dropout_model(spark, medium_tables),
        medium_tables,
        KNOWN_DEVICES_SQL,
    )
    assert area_under_roc(labels, risk) >= area_under_roc(labels, baseline) - 0.05


@pytest.mark.parametrize(
    "plan", [predictions.device_dropout_model, predictions.reading_volume_forecast]
)
def test_predictions_do_not_depend_on_holdout_data(
    spark, medium_tables, rewritten, plan
):
    result_dfs = (
        plan(spark, data_dir)
        for data_dir in (medium_tables, rewritten(lambda row: None))
    )
    assert_same_rows(
        *(tuples(df.drop("went_silent", "actual_readings")) for df in result_dfs)
    )


def hourly_counts(data_dir: str) -> dict:
    return defaultdict(
        int,
        run_sql(
            data_dir,
            "SELECT date_trunc('hour', event_timestamp), count(*) FROM timed_rows GROUP BY ALL",
        ),
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, history):
    counts = hourly_counts(history)
    forecasts = tuples(predictions.reading_volume_forecast(spark, history))
    squared_error = sum(
        (forecast - counts[hour]) ** 2 for hour, _, forecast in forecasts
    )
    assert squared_error < sum(
        (counts[hour - timedelta(days=7)] - counts[hour]) ** 2 for hour, *_ in forecasts
    )


def test_forecast_captures_weekly_peak_and_ignores_one_off_spike(spark, tmp_path):
    peak_hour, spike_hour = 30, 100 - 168
    counts = {
        hour: 200 if hour % 168 == peak_hour else 900 if hour == spike_hour else 5
        for hour in range(-3 * 168, 0)
    }
    rows = [
        make_row(0, "a", 1.0, 1.0, CUTOFF + timedelta(hours=hour))
        for hour, n in counts.items()
        for _ in range(n)
    ]
    forecasts = sorted(
        tuples(
            predictions.reading_volume_forecast(
                spark, made_up.write_tables(tmp_path, iot_events=rows)
            )
        )
    )
    expected = [200 if hour == peak_hour else 5 for hour in range(168)]
    assert [forecast for *_, forecast in forecasts] == pytest.approx(expected)


@pytest.mark.parametrize("stray_share", [0, 1 / 3])
def test_position_model_outperforms_last_position_baseline(
    spark, rewritten, stray_share
):
    rng = random.Random(0)
    outlier = {"latitude": 47.25, "longitude": 19.75}
    data_dir = rewritten(
        lambda row: row | outlier if rng.random() < stray_share else row,
        since=datetime.min,
    )
    predicted = {
        case_id: position
        for case_id, _, *position in tuples(
            predictions.next_position_model(spark, data_dir)
        )
    }
    cases = run_sql(data_dir, CASES_SQL)
    error = sum(
        min(metres_between(predicted[case_id], actual), 500)
        for case_id, actual, _ in cases
    )
    assert len(predicted) == len(cases)
    assert error <= 0.9 * sum(
        min(metres_between(previous, actual), 500) for _, actual, previous in cases
    )


def test_devices_sharing_an_id_are_distinguished_by_reporting_phase(spark, tmp_path):
    position_by_phase = {1: (10.0, 10.0), 9: (-40.0, 179.9), 21: (50.0, -120.0)}
    seconds = [
        30 * cycle + phase for cycle in range(-50, 50) for phase in position_by_phase
    ]
    rows = [
        make_row(
            second,
            "shared",
            *position_by_phase[second % 30],
            CUTOFF + timedelta(seconds=second),
        )
        for second in seconds
    ]
    predicted = tuples(
        predictions.next_position_model(
            spark, made_up.write_tables(tmp_path, iot_events=rows)
        )
    )
    assert len(predicted) == 150
    assert all(
        metres_between(position, position_by_phase[second % 30]) < 1
        for second, _, *position in predicted
        if second >= 30
    )


def test_position_model_has_no_target_leakage(spark, medium_tables, rewritten):
    [(case_id, event_ts)] = run_sql(
        medium_tables,
        f"SELECT id, event_timestamp FROM fixes SEMI JOIN ({CASES_SQL}) USING (id) LIMIT 1",
    )
    modified_dir = rewritten(lambda row: row | {"latitude": 1.0}, since=event_ts)
    result_dfs = (
        predictions.next_position_model(spark, data_dir).where(f"id = {case_id}")
        for data_dir in (medium_tables, modified_dir)
    )
    assert_same_rows(*map(tuples, result_dfs))


def test_segments_are_compact_and_converged(spark, medium_tables):
    rows = tuples(predictions.device_segments(spark, medium_tables))
    features = np.array(
        [
            (np.log(count), np.log(days), delay_rate)
            for _, count, days, delay_rate, _ in rows
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row[-1] for row in rows])
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * (features**2).sum()
    assert (
        np.mean(
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.95
    )


def test_identical_devices_share_a_segment(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path,
        iot_events=[
            make_row(row_id, f"d{row_id % 7}", 1, 1, CUTOFF) for row_id in range(21)
        ],
    )
    assert [
        row["segment"] for row in records(predictions.device_segments(spark, data_dir))
    ] == [0] * 7


def test_models_return_expected_rows_on_edge_case_data(strained, odd_tables):
    validate_and_align_with_baseline(
        predictions.delay_risk_model(strained, odd_tables),
        odd_tables,
        LATER_READINGS_SQL,
    )
    validate_and_align_with_baseline(
        predictions.device_dropout_model(strained, odd_tables),
        odd_tables,
        KNOWN_DEVICES_SQL,
    )
    assert_same_rows(
        tuples(predictions.device_segments(strained, odd_tables).drop("segment")),
        run_sql(odd_tables, PROFILES_SQL),
    )

    positions = tuples(predictions.next_position_model(strained, odd_tables))
    assert sorted(row[0] for row in positions) == sorted(
        row[0] for row in run_sql(odd_tables, CASES_SQL)
    )
    assert all(
        abs(latitude) <= 90 and abs(longitude) <= 180
        for *_, latitude, longitude in positions
    )

    counts = hourly_counts(odd_tables)
    forecasts = sorted(
        tuples(predictions.reading_volume_forecast(strained, odd_tables))
    )
    assert [row[:2] for row in forecasts] == [
        (hour, counts[hour])
        for hour in (CUTOFF + timedelta(hours=n) for n in range(168))
    ]
    assert all(0 <= forecast < np.inf for *_, forecast in forecasts)

    scored_df = predictions.anomalous_device_days(strained, odd_tables).select(
        "device_id", "event_date", "reading_count"
    )
    assert_same_rows(
        tuples(scored_df),
        run_sql(
            odd_tables, "SELECT device_id, event_date, reading_count FROM device_days"
        ),
    )


def test_new_device_is_scored_against_fleet_baseline(spark, tmp_path):
    counts = {"flooding": 900} | {f"usual {i}": 4 + i % 3 for i in range(60)}
    rows = [
        make_row(0, device, 47.0, 19.0, CUTOFF)
        for device, count in counts.items()
        for _ in range(count)
    ]
    topic_records = made_up.make_topic_records(
        [(CUTOFF, compact(make_cdc_envelope("c", None, row, CUTOFF))) for row in rows]
    )
    scored_days = records(
        predictions.anomalous_device_days(
            spark, made_up.write_tables(tmp_path, cdc_topic=topic_records)
        )
    )
    assert all(day["anomaly_score"] is not None for day in scored_days)
    assert [
        (day["device_id"], day["cause"]) for day in scored_days if day["is_anomalous"]
    ] == [("flooding", "volume")]


def test_injected_anomalies_are_detected_with_correct_cause(spark, tmp_path):
    rng = random.Random(0)
    rows = [make_row(0, "newcomer", 1.0, 1.0, CUTOFF, 9_999)]
    for device, base_count, base_lag in (("quiet", 8, 1), ("busy and slow", 60, 500)):
        for day in range(1, 15):
            has_anomalies = device == "quiet"
            count = 120 if has_anomalies and day == 3 else base_count + rng.randrange(3)
            lag, spread = 600 if has_anomalies and day == 6 else base_lag, (
                1 if has_anomalies and day == 9 else 0.001
            )
            rows += [
                make_row(
                    0,
                    device,
                    47 + rng.random() * spread,
                    19.0,
                    datetime(2026, 3, day),
                    lag,
                )
                for _ in range(count)
            ]
    topic_records = made_up.make_topic_records(
        [(CUTOFF, compact(make_cdc_envelope("c", None, row, CUTOFF))) for row in rows]
    )
    scored_df = predictions.anomalous_device_days(
        spark, made_up.write_tables(tmp_path, cdc_topic=topic_records)
    )
    assert sorted(
        tuples(
            scored_df.where("is_anomalous").select("device_id", "event_date", "cause")
        )
    ) == [
        ("quiet", date(2026, 3, 3), "volume"),
        ("quiet", date(2026, 3, 6), "lag"),
        ("quiet", date(2026, 3, 9), "movement"),
    ]

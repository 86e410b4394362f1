"""Tests that compare sketch estimates and samples with exact results."""

from collections import Counter

import numpy as np
import pytest

from beaconlake.analytics import estimates
from beaconlake.layers import silver
from beaconlake.plans import fleet
from beaconlake.sources import tables
from tests.support import run_sql, assert_same_rows, tuples


@pytest.fixture(params=["medium_tables", "odd_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_device_estimates_are_within_tolerance_for_every_period(spark, data_dir):
    counts_sql = "count(*), count(DISTINCT device_id) FROM readings"
    exact_rows = run_sql(
        data_dir,
        f"""SELECT 'day', event_date, {counts_sql} GROUP BY ALL
        UNION ALL SELECT 'week', date_trunc('week', event_date)::DATE, {counts_sql} GROUP BY ALL
        UNION ALL SELECT 'all', min(event_date), {counts_sql}""",
    )
    for actual, expected in zip(
        sorted(tuples(fleet.approx_active_devices(spark, data_dir))),
        sorted(exact_rows),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.05, abs=1)


def test_merged_daily_sketches_are_accurate_at_high_cardinality(spark):
    readings = spark.range(600_000).selectExpr(
        "string(id % 250000) device_id",
        "date_add('2026-03-02', int(id % 7)) event_date",
    )
    [overall] = (
        estimates.estimate_active_devices(estimates.build_daily_sketches(readings))
        .where("period = 'all'")
        .collect()
    )
    assert overall.device_estimate == pytest.approx(250_000, rel=0.03)


def test_lag_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    lags_by_day = dict(
        run_sql(
            data_dir,
            "SELECT event_date, list(lag_seconds) FROM readings WHERE lag_seconds NOTNULL GROUP BY ALL",
        )
    )
    actual = tuples(fleet.approx_lag_quantiles(spark, data_dir))
    assert {day: count for day, count, *_ in actual} == {
        day: len(lags) for day, lags in lags_by_day.items()
    }
    for day, _, *quantiles in actual:
        lags = np.array(lags_by_day[day])
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            assert (
                np.mean(lags < estimate) - 0.005
                <= probability
                <= np.mean(lags <= estimate) + 0.005
            )


def test_heavy_hitters_match_exact_frequency_threshold(spark, data_dir):
    reference_sql = """SELECT device_id, count(*), sum(count(*)) OVER () AS total FROM messages
        WHERE device_id IS NOT NULL GROUP BY device_id QUALIFY count(*) * 1000 >= total"""
    assert_same_rows(
        tuples(fleet.approx_chatty_devices(spark, data_dir)),
        run_sql(data_dir, reference_sql),
    )


def test_stratified_sample_is_uniform_and_meets_stratum_quotas(spark, data_dir):
    rank_sql = """SELECT (id, device_id, event_date, if(is_delayed, 'delayed', 'on_time'), count(*) OVER stratum),
            (row_number() OVER (stratum ORDER BY id) - 0.5) / count(*) OVER stratum
        FROM timed_rows WHERE latitude NOTNULL AND longitude NOTNULL
        WINDOW stratum AS (PARTITION BY event_date, is_delayed)"""
    relative_ranks = dict(run_sql(data_dir, rank_sql))
    sample = tuples(fleet.spot_check_sample(spark, data_dir))
    assert len(set(sample)) == len(sample)
    assert Counter(row[2:] for row in sample) == {
        source_row[2:]: min(source_row[4], 50) for source_row in relative_ranks
    }
    assert np.mean([relative_ranks[row] for row in sample]) == pytest.approx(
        0.5, abs=0.04
    )


def test_stratified_sample_is_independent_of_partitioning(spark, medium_tables):
    readings = silver.readings(tables.read_operational_table(spark, medium_tables))
    assert_same_rows(
        *(
            tuples(estimates.draw_stratified_sample(df))
            for df in (readings, readings.repartition(7))
        )
    )

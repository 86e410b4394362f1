from datetime import date, datetime

import pytest

from beaconlake.analytics import dashboard
from beaconlake.analytics.dashboard import Selection
from beaconlake.layers import gold
from beaconlake.plans import inputs
from beaconlake.sources.scratch import materialize
from tests.support import run_sql, assert_same_rows, records, tuples

FIRST, LAST = date(2026, 3, 16), date(2026, 3, 28)

SELECTIONS = {
    "false": Selection([]),
    "device_id IN ('', 'twin ')": Selection(["", "twin ", "twin ", "o'nobody"]),
    "device_id = 'busy'": Selection(
        ["busy", "busy", *(f"unknown-{index}" for index in range(500))]
    ),
    f"event_date = '{FIRST}'": Selection(start=FIRST),
    f"event_date <= '{FIRST}'": Selection(end=FIRST),
    f"device_id = 'busy' AND event_date BETWEEN '{FIRST}' AND '{LAST}'": Selection(
        ["busy"], FIRST, LAST
    ),
    f"event_date BETWEEN '{LAST}' AND '{FIRST}'": Selection(None, LAST, FIRST),
}


@pytest.fixture(scope="module")
def readings(spark, odd_tables):
    return materialize(inputs.readings(spark, odd_tables), "readings")


@pytest.fixture(scope="module")
def days(readings):
    return materialize(gold.from_silver(readings), "days")


@pytest.mark.parametrize("condition", SELECTIONS)
def test_every_panel_applies_selection_filter(readings, days, odd_tables, condition):
    selection = SELECTIONS[condition]
    [(selected_count, delayed_count)] = run_sql(
        odd_tables,
        f"SELECT count(*), count(*) FILTER (is_delayed) FROM readings WHERE {condition}",
    )

    def sum_column(panel, column: str) -> int:
        return sum(row[column] or 0 for row in records(panel))

    assert (
        sum_column(dashboard.kpi_row(days, selection), "total_readings")
        == selected_count
    )
    assert (
        sum_column(dashboard.reading_trend(days, selection), "total_readings")
        == selected_count
    )
    assert (
        sum_column(dashboard.top_devices(days, selection, limit=999), "total_readings")
        == selected_count
    )
    assert (
        sum_column(dashboard.device_positions(days, selection), "total_readings")
        == selected_count
    )
    assert (
        sum_column(dashboard.device_summary(days, selection), "readings")
        == selected_count
    )
    assert (
        sum_column(dashboard.quality_breakdown(days, selection), "reading_count")
        == selected_count
    )
    assert (
        sum_column(dashboard.worst_offenders(days, selection, limit=999), "delayed")
        == delayed_count
    )
    assert dashboard.latest_events(readings, selection).count() == min(
        selected_count, 300
    )


def test_live_count_applies_device_filter_and_ignores_date_range(readings, odd_tables):
    actual_df = dashboard.live_count(
        readings, datetime(2026, 3, 16), Selection(["busy"], date(2000, 1, 1))
    )
    reference_sql = "SELECT count(*) FROM readings WHERE device_id = 'busy' AND ingested_at >= '2026-03-15 23:55:00'"
    assert tuples(actual_df) == run_sql(odd_tables, reference_sql) != [(0,)]


@pytest.mark.parametrize(
    "selection", [dashboard.SELECT_ALL, Selection(["busy"], FIRST, LAST)]
)
def test_pruning_by_gold_event_dates_preserves_results(readings, days, selection):
    def prune_to(dates):
        pruned_df = readings.join(dates, "event_date", "left_semi")
        assert pruned_df.count() < readings.count() * 0.7
        return pruned_df

    now = datetime(2026, 3, 30, 18)
    live_df = prune_to(dashboard.get_live_event_dates(days, now, selection))
    latest_df = prune_to(dashboard.get_latest_event_dates(days, selection, 20))
    assert tuples(dashboard.live_count(live_df, now, selection)) == tuples(
        dashboard.live_count(readings, now, selection)
    )
    assert_same_rows(
        *(
            tuples(dashboard.latest_events(df, selection, 20))
            for df in (latest_df, readings)
        )
    )


def test_device_tables_are_sorted_by_reading_count_descending(days):
    for panel, column in (
        (dashboard.device_positions, "total_readings"),
        (dashboard.device_summary, "readings"),
    ):
        sort_keys = [(-row[column], row["device_id"]) for row in records(panel(days))]
        assert sort_keys == sorted(sort_keys)

"""Tests that compare each plan with its reference SQL on typical, edge-case (with key splitting) and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from beaconlake.plans import catalogue, sql
from tests.support import STRESS_CONF, assert_matches_sql, configured, tuples

PLANS = catalogue.discover_plans()
SETTINGS = {"small_tables": {}, "odd_tables": STRESS_CONF, "empty_tables": {}}


@pytest.fixture(scope="module")
def comparisons(request, spark) -> dict[tuple[str, str], Future]:
    """Return a future for each selected comparison. Query planning dominates the runtime, so they run concurrently."""

    def compare(name: str, data_dir: str, conf: dict[str, str]) -> None:
        session = spark.newSession()
        with configured(session, conf):
            assert_matches_sql(PLANS[name](session, data_dir), name, data_dir)

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    cases = [(params["name"], params["tables"]) for params in selected_params]
    with ThreadPoolExecutor(4) as pool:
        return {
            (name, tables): pool.submit(
                compare, name, request.getfixturevalue(tables), SETTINGS[tables]
            )
            for name, tables in cases
        }


@pytest.mark.parametrize("tables", SETTINGS)
@pytest.mark.parametrize("name", sql.names())
def test_matches_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", sorted(set(PLANS) - set(sql.names())))
def test_plans_without_sql_handle_empty_tables(spark, empty_tables, name):
    rows = tuples(PLANS[name](spark, empty_tables))
    assert [row[1:] for row in rows] == (
        [(0, 0.0)] * 168 if name == "reading_volume_forecast" else []
    )

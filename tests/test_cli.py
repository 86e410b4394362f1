import re
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from beaconlake.cli import main
from beaconlake.plans import catalogue
from beaconlake.sources import tables
from tests import made_up
from tests.support import run_sql, records


def test_help_lists_every_plan(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(catalogue.discover_plans()) <= set(capsys.readouterr().out.split())


def test_documentation_lists_every_plan():
    page = (Path(__file__).parents[1] / "docs" / "plans.md").read_text(encoding="utf-8")
    assert re.findall(r"^\| `(\w+)`", page, re.MULTILINE) == list(
        catalogue.discover_plans()
    )


def test_run_applies_plan_options_and_writes_output(spark, odd_tables, tmp_path):
    output = str(tmp_path / "result")
    arguments = [
        "--output",
        output,
        "run",
        "live_count",
        odd_tables,
        "--devices",
        "busy",
        "--now",
        "2026-03-16",
    ]
    assert main(arguments, spark) == 0
    [(expected,)] = run_sql(
        odd_tables,
        "SELECT count(*) FROM readings WHERE device_id = 'busy' AND ingested_at >= '2026-03-15 23:55'",
    )
    assert records(spark.read.parquet(output)) == [{"live_count": expected}]


def test_live_count_defaults_to_current_time(spark, tmp_path):
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    output = str(tmp_path / "result")
    rows = [
        made_up.make_row(1, "a", 1.0, 1.0, now - timedelta(minutes=age))
        for age in (1, 20)
    ]
    topic = made_up.make_topic_records(
        [
            (now, made_up.compact(made_up.make_cdc_envelope("c", None, row, now)))
            for row in rows
        ]
    )
    assert (
        main(
            [
                "--output",
                output,
                "run",
                "live_count",
                made_up.write_tables(tmp_path, cdc_topic=topic),
            ],
            spark,
        )
        == 0
    )
    assert records(spark.read.parquet(output)) == [{"live_count": 1}]


def test_pipeline_runs_end_to_end_and_failed_data_test_sets_exit_code(
    spark, odd_tables, tmp_path, capsys
):
    root = str(tmp_path / "warehouse")
    assert (
        main(
            [
                "follow",
                root,
                "bronze",
                tables.table_path(odd_tables, "cdc_topic"),
                "--drain",
            ],
            spark,
        )
        == 0
    )
    assert main(["rebuild", root], spark) == 1
    assert "not_null(silver.event_id)" in capsys.readouterr().err

    assert (
        main(
            [
                "sql",
                root,
                "SELECT sum(reading_count) FROM analytics.gold_daily_device_metrics",
            ],
            spark,
        )
        == 0
    )
    [(expected,)] = run_sql(odd_tables, "SELECT count(*) FROM readings")
    assert f"|{expected} " in capsys.readouterr().out

    assert main(["serve", root, "export_gold_csv", "--devices"], spark) == 0
    assert f"{root}/exports/gold/" in capsys.readouterr().out

"""Command-line interface. See ``python -m beaconlake --help``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from beaconlake.analytics.dashboard import Selection
from beaconlake.jobs import compaction, imports, intake, rebuild, serving
from beaconlake.jobs.refresh import refresh_dashboard
from beaconlake.layers import gold
from beaconlake.plans import catalogue
from beaconlake.session import build_session
from beaconlake.sources.database import DatabaseTable
from beaconlake.sources.topics import TriggerConfig, FolderTopic, KafkaTopic, Topic
from beaconlake.sources.warehouse import Warehouse
from beaconlake.streaming import buffer, delivery, hops, monitors, sessions
from beaconlake.streaming.buffer import FlushLimits

_STREAMS = {
    "land": hops.land,
    "archive": hops.archive,
    "bronze": hops.ingest_bronze,
    "buffer": buffer.buffer_bronze,
    "silver": hops.append_silver,
    "gold": hops.refresh_gold,
    "replica": hops.replicate,
    "changes_to_gold": hops.changes_to_gold,
    "messages_to_gold": hops.messages_to_gold,
    "series": monitors.feed_series,
    "delays": monitors.watch_delays,
    "activity": monitors.count_activity,
    "positions": monitors.track_positions,
    "deduplicate": delivery.deduplicate,
    "sessions": sessions.track,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. Return 1 if data quality checks fail, or if a path is missing or unexpectedly exists."""
    options = _build_parser().parse_args(argv)
    try:
        result_df = options.command(spark or build_session(), options)
    except (rebuild.DataQualityError, FileNotFoundError, FileExistsError) as error:
        print(error, file=sys.stderr)
        return 1
    if result_df is not None and options.output:
        result_df.write.parquet(options.output)
    elif result_df is not None:
        result_df.show(options.rows, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="beaconlake",
        description="Device telemetry jobs and reports on Spark.",
        epilog="@FILE stands for the arguments in that file, one per line. Use it to keep credentials out of sight.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")
    subparsers = parser.add_subparsers(required=True)

    def add_warehouse_command(name: str, command: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=command.__doc__)
        subparser.add_argument("root", help="the folder of the warehouse")
        subparser.set_defaults(command=command)
        return subparser

    ingest_parser = add_warehouse_command("ingest", _ingest)
    ingest_parser.add_argument(
        "waiting", help="the folder in which device messages arrive, as Parquet files"
    )
    ingest_parser.add_argument(
        "--only", choices=intake.BOTH_HOPS, help="run just this hop"
    )
    _add_stream_options(ingest_parser)
    follow_parser = add_warehouse_command("follow", _run_stream)
    follow_parser.add_argument("stream", choices=_STREAMS)
    _add_stream_options(follow_parser)
    add_warehouse_command("rebuild", _rebuild)
    add_warehouse_command("compact", _compact).add_argument(
        "--target-bytes", type=int, default=compaction.TARGET_BYTES
    )
    serve_parser = add_warehouse_command("serve", _serve)
    serve_parser.add_argument("name", choices=serving.PANELS | serving.EXPORTS)
    for dashboard_parser in (
        serve_parser,
        add_warehouse_command("refresh", _refresh_dashboard),
    ):
        dashboard_parser.add_argument(
            "--now", type=datetime.fromisoformat, help="by default the clock"
        )
        _add_selection_options(dashboard_parser)
    import_parser = add_warehouse_command("import", _import_folder)
    import_parser.add_argument("folder", help="the folder of CSV downloads")
    import_parser.add_argument(
        "--load",
        default="all",
        help="a name under which loading again replaces these lines",
    )
    add_warehouse_command("sql", _run_sql).add_argument("statement")

    run_parser = subparsers.add_parser(
        "run", help="Run a plan over a folder of input tables."
    )
    plan_subparsers = run_parser.add_subparsers(required=True, metavar="PLAN")
    for name, plan in catalogue.discover_plans().items():
        _add_plan_options(
            plan_subparsers.add_parser(
                name, help=inspect.getdoc(plan).replace("``", "")
            ),
            plan,
        )
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    key_value_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    parser.add_argument(
        "topic",
        help="a folder of Parquet records or, with --servers, the name of a Kafka topic",
    )
    parser.add_argument("--servers", help="Kafka bootstrap servers")
    parser.add_argument(
        "--kafka-option", **key_value_kwargs, help="such as kafka.security.protocol=SSL"
    )
    parser.add_argument(
        "--database", help="the JDBC URL of a database in which messages also land"
    )
    parser.add_argument("--database-table", default="iot_events")
    parser.add_argument(
        "--database-option", **key_value_kwargs, help="such as user=loader"
    )
    _add_flush_options(parser)
    parser.add_argument("--max-records", type=int, help="the most records in one batch")
    parser.add_argument(
        "--max-bytes",
        type=int,
        default=TriggerConfig.max_bytes,
        help="the most bytes in a folder's batch",
    )
    parser.add_argument(
        "--period-seconds",
        type=int,
        default=Warehouse.period_seconds,
        help="span of a partition",
    )
    parser.add_argument(
        "--drain", action="store_true", help="stop once the waiting records are done"
    )


def _add_flush_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--flush-records", "--min-records", type=int, default=FlushLimits.records
    )
    parser.add_argument("--flush-bytes", type=int, default=FlushLimits.size_bytes)
    parser.add_argument("--flush-seconds", type=int, default=FlushLimits.seconds)


def _add_selection_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--devices", nargs="*", help="by default all")
    parser.add_argument("--start", type=date.fromisoformat)
    parser.add_argument("--end", type=date.fromisoformat)


def _add_plan_options(parser: argparse.ArgumentParser, plan: catalogue.Plan) -> None:
    parser.add_argument("data_dir")
    parser.set_defaults(command=_run_plan, plan=plan)
    for name, parameter in inspect.signature(plan).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        if name == "selection":
            _add_selection_options(parser)
        elif name == "limits":
            _add_flush_options(parser)
        elif name == "root":
            parser.add_argument(flag, help="keep the tables in this warehouse")
        elif name == "strict":
            parser.add_argument(
                flag, action="store_true", help="fail if a data test does"
            )
        elif name == "now":
            parser.add_argument(
                flag, type=datetime.fromisoformat, help="by default the clock"
            )
        elif isinstance(parameter.default, datetime):
            parser.add_argument(
                flag, type=datetime.fromisoformat, default=parameter.default
            )
        elif parameter.annotation is int:
            parser.add_argument(flag, type=int, default=parameter.default)


def _build_selection(options: argparse.Namespace) -> Selection:
    return Selection(options.devices, options.start, options.end)


def _build_flush_limits(options: argparse.Namespace) -> FlushLimits:
    return FlushLimits(
        options.flush_records, options.flush_bytes, options.flush_seconds
    )


def _build_batching(options: argparse.Namespace) -> TriggerConfig:
    return TriggerConfig(
        options.flush_records,
        options.flush_seconds,
        options.max_records,
        options.max_bytes,
        options.drain,
    )


def _build_topic(options: argparse.Namespace) -> Topic:
    if options.servers:
        return KafkaTopic(options.servers, options.topic, dict(options.kafka_option))
    return FolderTopic(options.topic)


def _build_database_table(options: argparse.Namespace) -> DatabaseTable | None:
    return options.database and DatabaseTable(
        options.database, options.database_table, dict(options.database_option)
    )


def _build_composite_args(
    func: Callable, options: argparse.Namespace
) -> dict[str, object]:
    """Build the keyword arguments of ``func`` that combine several CLI options."""
    builders = {
        "selection": _build_selection,
        "limits": _build_flush_limits,
        "database": _build_database_table,
    }
    return {
        name: builder(options)
        for name, builder in builders.items()
        if name in inspect.signature(func).parameters
    }


def _run_plan(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    parameters = inspect.signature(options.plan).parameters
    passthrough_kwargs = {
        name: value for name, value in vars(options).items() if name in parameters
    }
    return options.plan(
        spark, **passthrough_kwargs, **_build_composite_args(options.plan, options)
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish device messages to the raw topic and ingest them from it, resuming each stage from its checkpoint."""
    warehouse = Warehouse(spark, options.root, period_seconds=options.period_seconds)
    stages = [options.only] if options.only else intake.BOTH_HOPS
    intake.run(
        warehouse,
        options.waiting,
        _build_topic(options),
        _build_database_table(options),
        stages,
        _build_batching(options),
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a stream from a topic into the warehouse, resuming from its checkpoint."""
    start_stream = _STREAMS[options.stream]
    warehouse = Warehouse(spark, options.root, period_seconds=options.period_seconds)
    start_stream(
        _build_topic(options),
        warehouse,
        _build_batching(options),
        **_build_composite_args(start_stream, options),
    ).awaitTermination()


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild Silver and Gold from the Bronze table and run data quality checks."""
    quality_result = rebuild.run_all(Warehouse.at(spark, options.root))
    quality_result.raise_if_failed()
    return quality_result.report


def _compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compact Bronze's small files and merge Gold's deltas. Stop the streams that write to them first."""
    warehouse = Warehouse.at(spark, options.root)
    warehouse.settle(gold.TABLE)
    return compaction.compact_bronze(warehouse, options.target_bytes)


def _serve(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Serve one dashboard panel or CSV export from the Silver and Gold tables."""
    result_df = serving.serve(
        Warehouse.at(spark, options.root),
        options.name,
        _build_selection(options),
        options.now,
    )
    if options.name in serving.EXPORTS:
        print("The files are in", result_df.inputFiles()[0].rpartition("/")[0])
    return result_df


def _refresh_dashboard(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Materialize every dashboard panel from the Silver and Gold tables."""
    return refresh_dashboard(
        Warehouse.at(spark, options.root), _build_selection(options), options.now
    )


def _import_folder(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a folder of CSV downloads and report each file's import status."""
    return imports.import_folder(
        Warehouse.at(spark, options.root), options.folder, options.load
    )


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Query the Bronze, Silver and Gold tables by name."""
    rebuild.register_layers(Warehouse.at(spark, options.root))
    return spark.sql(options.statement)

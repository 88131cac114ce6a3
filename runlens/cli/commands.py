"""Parse command-line arguments and dispatch to the selected job."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import SparkSession

from runlens.cli.reports import REPORTS, open_warehouse, run_report
from runlens.functions.numbers import BYTES_PER_MB
from runlens.jobs import backfill, capture, load, maintenance, upkeep
from runlens.jobs.daily_usage import DailyStageUsage, read_daily_usage
from runlens.model import ENTITIES, STAGE
from runlens.reports.recent import table_counts
from runlens.session import build_session
from runlens.sinks.warehouse import Warehouse
from runlens.sources.events import read_events
from runlens.streaming import capture as live_capture
from runlens.streaming import reports as live_reports
from runlens.streaming.load import load_incremental
from runlens.streaming.runner import StreamOptions
from runlens.streaming.sessions import read_activity_sessions, stream_activity_sessions

Command = Callable[[SparkSession, Namespace], None]

_ENTITIES_BY_NAME = {entity.name: entity for entity in ENTITIES}
_STREAMS = {
    **{e.plural: partial(live_capture.stream_records, entity=e) for e in ENTITIES},
    "progress": live_capture.stream_run_progress,
    "sessions": stream_activity_sessions,
    "job-status": live_reports.stream_job_status,
    "stage-performance": live_reports.stream_stage_performance,
}
_READERS = {
    **{e.plural: partial(live_capture.read_records, entity=e) for e in ENTITIES},
    "progress": live_capture.read_run_progress,
    "sessions": read_activity_sessions,
    "job-status": live_reports.read_job_status,
    "stage-performance": live_reports.read_stage_performance,
    "alerts": live_capture.read_slow_stage_alerts,
    "daily-usage": read_daily_usage,
}
_PATH_ARGUMENT_HELP = {
    "events": "Parquet file or folder of lifecycle events",
    "event_logs": "folder of Spark event logs, rolled or not",
    "logs": "folder of driver logs",
    "landing": "folder of applications*.jsonl, jobs*.jsonl and stages*.jsonl",
    "source": "folder to follow: of events, or of logs or landing files for the two reports",
    "output": "folder to write to",
    "folder": "folder that the table is kept in",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.run(build_session(), options)


def _create_tables(spark: SparkSession, options: Namespace) -> None:
    """Create the namespace and the metric tables if absent, and describe them."""
    open_warehouse(spark, options).describe().show(100, truncate=False)


def _capture_log(spark: SparkSession, options: Namespace) -> None:
    """Convert lifecycle events to text files of tagged metric lines."""
    capture.write_metric_log(spark, options.events, options.output).groupBy(
        "tag"
    ).count().show()


def _capture_records(spark: SparkSession, options: Namespace) -> None:
    """Convert lifecycle events to a Parquet table of per-run records for one entity."""
    capture.write_records(
        spark, options.events, _ENTITIES_BY_NAME[options.entity], options.output
    )


def _capture_tables(spark: SparkSession, options: Namespace) -> None:
    """Convert lifecycle events to records and insert them into the metric tables."""
    warehouse = open_warehouse(spark, options)
    backfill.backfill_from_events(warehouse, read_events(spark, options.events))
    table_counts(warehouse.read_all()).show()


def _trace(spark: SparkSession, options: Namespace) -> None:
    """Write a readable message for every lifecycle event."""
    capture.write_trace(spark, options.events, options.output)


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the metric tables from Spark event logs."""
    warehouse = open_warehouse(spark, options)
    backfill.backfill_from_folder(warehouse, options.event_logs)
    table_counts(warehouse.read_all()).show()


def _export_events(spark: SparkSession, options: Namespace) -> None:
    """Append new events from Spark event logs to a lifecycle events directory."""
    backfill.export_events(spark, options.event_logs, options.output)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load landing files and mark them as processed, then show counts and the latest records."""
    warehouse = open_warehouse(spark, options)
    load.load_landing_folder(
        warehouse, options.landing, append=_append(warehouse, options)
    ).show()
    for preview_df in load.preview_tables(warehouse).values():
        preview_df.show()


def _load_shared(spark: SparkSession, options: Namespace) -> None:
    """Load landing files, allowing concurrent shared loads into the same tables."""
    warehouse = open_warehouse(spark, options)
    load.load_shared(warehouse, options.landing, options.label, options.files).show()


def _load_logs(spark: SparkSession, options: Namespace) -> None:
    """Load tagged metric lines from driver logs."""
    warehouse = open_warehouse(spark, options)
    load.load_driver_logs(
        warehouse, options.logs, append=_append(warehouse, options)
    ).show()


def _load_incremental(spark: SparkSession, options: Namespace) -> None:
    """Load only the files that have landed since the last run."""
    warehouse = open_warehouse(spark, options)
    load_incremental(
        warehouse,
        options.landing,
        _build_stream_options(options),
        archive=options.retire_to,
    ).awaitTermination()
    table_counts(warehouse.read_all()).show()


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Write compacted copies of the metric tables, laid out for data skipping on time filters."""
    tables = open_warehouse(spark, options).read_all()
    table_counts(
        maintenance.compact_tables(tables, options.output, options.file_rows)
    ).show()


def _compact_live(spark: SparkSession, options: Namespace) -> None:
    """Compact the metric tables in place."""
    warehouse = open_warehouse(spark, options)
    _print_replaced_folders(
        upkeep.compact_live_tables(warehouse, options.file_mb * BYTES_PER_MB)
    )


def _maintain(spark: SparkSession, options: Namespace) -> None:
    """Load landing files and mark them as processed, then compact the tables in place."""
    warehouse = open_warehouse(spark, options)
    file_bytes = options.file_mb * BYTES_PER_MB
    _print_replaced_folders(
        upkeep.maintain_tables(warehouse, options.landing, file_bytes)
    )


def _expire(spark: SparkSession, options: Namespace) -> None:
    """Move applications past the retention period, with their jobs and stages, to an archive."""
    warehouse = open_warehouse(spark, options)
    retention = timedelta(days=options.retention_days)
    archive = Warehouse(spark, options.archive_namespace, options.archive_location)
    _print_replaced_folders(
        upkeep.expire_history(warehouse, archive, retention, options.as_of)
    )


def _print_replaced_folders(folders: Sequence[str]) -> None:
    for folder in folders:
        print(f"no longer used: {folder}")


def _deduplicate(spark: SparkSession, options: Namespace) -> None:
    """Write deduplicated copies of the metric tables and count the keys that had duplicates."""
    tables = open_warehouse(spark, options).read_all()
    maintenance.deduplicate_tables(tables, options.output).groupBy(
        "entity"
    ).count().show()


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Stream updates to a table of records, progress, sessions or report windows."""
    start_query = _STREAMS[options.table]
    start_query(
        spark, options.source, options.output, _build_stream_options(options)
    ).awaitTermination()


def _stream_tables(spark: SparkSession, options: Namespace) -> None:
    """Update the three metric tables from a stream of lifecycle events."""
    live_capture.stream_to_tables(
        open_warehouse(spark, options), options.events, _build_stream_options(options)
    ).awaitTermination()


def _stream_alerts(spark: SparkSession, options: Namespace) -> None:
    """Alert when a live stage runs much longer than its historical baseline in the stage table."""
    history = open_warehouse(spark, options).read(STAGE)
    live_capture.stream_slow_stage_alerts(
        spark,
        options.events,
        options.output,
        _build_stream_options(options),
        history,
        options.factor,
    ).awaitTermination()


def _show(spark: SparkSession, options: Namespace) -> None:
    """Show the current rows of a table maintained by a streaming query or load job."""
    _READERS[options.table](spark, options.folder).show(options.rows, truncate=80)


def _report(spark: SparkSession, options: Namespace) -> None:
    """Show the first rows of a report, or write all of it as Parquet."""
    report_df = run_report(spark, options)
    if options.output:
        report_df.write.parquet(options.output)
    else:
        report_df.show(options.rows, truncate=80)


def _append(warehouse: Warehouse, options: Namespace) -> load.AppendFn | None:
    return (
        DailyStageUsage(warehouse, options.daily_usage).append
        if options.daily_usage
        else None
    )


def _build_stream_options(options: Namespace) -> StreamOptions:
    return StreamOptions(options.checkpoint, options.interval, options.max_files)


def _build_table_parser(required: bool) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--namespace", required=required, help="namespace of the metric tables"
    )
    parser.add_argument("--location", help="folder of the tables, if they are external")
    parser.add_argument(
        "--table-format", default="parquet", help="default: %(default)s"
    )
    return parser


def _build_stream_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--checkpoint", required=True, help="folder for progress and state"
    )
    parser.add_argument(
        "--interval", help='keep running, with a batch every "30 seconds" or so'
    )
    parser.add_argument("--max-files", type=int, help="most files in one batch")
    return parser


def _build_report_parser() -> ArgumentParser:
    parser = ArgumentParser(
        add_help=False, parents=[_build_table_parser(required=False)]
    )
    parser.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    parser.add_argument(
        "--archive", help="read every input from this telemetry archive"
    )
    for name in ("events", "event_logs", "logs", "landing", "output"):
        parser.add_argument(
            f"--{name.replace('_', '-')}", help=_PATH_ARGUMENT_HELP[name]
        )
    parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="ISO time; default: now"
    )
    parser.add_argument(
        "--lookback-minutes", type=float, default=60, help="default: %(default)s"
    )
    parser.add_argument(
        "--train-until",
        type=datetime.fromisoformat,
        help="default: a week before --as-of",
    )
    return parser


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="runlens", description="Execution telemetry of Spark applications"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    table_args = _build_table_parser(required=True)
    stream_args = _build_stream_parser()
    summary_args = ArgumentParser(add_help=False)
    summary_args.add_argument(
        "--daily-usage", help="folder of a daily stage summary to keep current"
    )
    display_args = ArgumentParser(add_help=False)
    display_args.add_argument(
        "--rows", type=int, default=50, help="rows to show; default: %(default)s"
    )

    def add_command(
        name: str, handler: Command, path_args: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        for arg_name in path_args.split():
            subparser.add_argument(arg_name, help=_PATH_ARGUMENT_HELP[arg_name])
        subparser.set_defaults(run=handler)
        return subparser

    add_command("create-tables", _create_tables, "", table_args)
    add_command("capture-log", _capture_log, "events output")
    records_parser = add_command("capture-records", _capture_records, "events output")
    records_parser.add_argument("--entity", choices=_ENTITIES_BY_NAME, required=True)
    add_command("capture-tables", _capture_tables, "events", table_args)
    add_command("trace", _trace, "events output")
    add_command("backfill", _backfill, "event_logs", table_args)
    add_command("export-events", _export_events, "event_logs output")
    add_command("load", _load, "landing", table_args, summary_args)
    load_shared_parser = add_command("load-shared", _load_shared, "landing", table_args)
    load_shared_parser.add_argument(
        "--label", default="load", help="goes into the names of the added files"
    )
    load_shared_parser.add_argument(
        "--files", default="*", help="pattern of the file names to take"
    )
    add_command("load-logs", _load_logs, "logs", table_args, summary_args)
    incremental_parser = add_command(
        "load-incremental", _load_incremental, "landing", table_args, stream_args
    )
    incremental_parser.add_argument(
        "--retire-to", help="folder to move loaded files to"
    )
    file_size_args = ArgumentParser(add_help=False)
    file_size_args.add_argument(
        "--file-mb", type=int, default=upkeep.DEFAULT_FILE_BYTES // BYTES_PER_MB
    )
    add_command("maintain", _maintain, "landing", table_args, file_size_args)
    add_command("compact-live", _compact_live, "", table_args, file_size_args)
    expire_parser = add_command("expire", _expire, "", table_args)
    expire_parser.add_argument(
        "--archive-namespace", required=True, help="namespace of the old rows"
    )
    expire_parser.add_argument(
        "--archive-location", help="folder of its tables, if they are external"
    )
    expire_parser.add_argument("--retention-days", type=float, required=True)
    expire_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="ISO time; default: now"
    )
    compact_parser = add_command("compact", _compact, "output", table_args)
    compact_parser.add_argument(
        "--file-rows", type=int, default=maintenance.DEFAULT_FILE_ROWS
    )
    add_command("deduplicate", _deduplicate, "output", table_args)
    stream_parser = add_command("stream", _stream, "source output", stream_args)
    stream_parser.add_argument("--table", choices=_STREAMS, required=True)
    add_command("stream-tables", _stream_tables, "events", table_args, stream_args)
    alerts_parser = add_command(
        "stream-alerts", _stream_alerts, "events output", table_args, stream_args
    )
    alerts_parser.add_argument(
        "--factor", type=float, default=3.0, help="default: %(default)s"
    )
    add_command("show", _show, "folder", display_args).add_argument(
        "--table", choices=_READERS, required=True
    )
    add_command("report", _report, "", _build_report_parser(), display_args)
    return parser

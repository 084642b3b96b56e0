"""Maintain and query trip history. Each command is one pipeline step for a scheduler to run."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame

from annals.jobs import ParameterError, find_jobs, parse_parameters
from annals.operators.quality import CHECKS, QualityError, require_min_rows
from annals.plans import corrections, erasure, intake, revenue, runs, upkeep
from annals.plans.fact import load_fact
from annals.session import build_session
from annals.sources.batches import BatchFeed, BatchOrderError, rollback_last_batch
from annals.sources.tables import SchemaError, conform_to_schema
from annals.sources.warehouse import NotPublishedError, Warehouse
from annals.streaming import gate, history, ingest, monitoring
from annals.streaming.inbox import drain, read_file_stream
from annals.trips import (
    SOURCE_SCHEMA,
    TABLE_SCHEMAS,
    read_change_feed,
    read_history,
    read_messages,
    read_table,
)
from annals.views import register_views

# Maps each stream name to its job and the table whose schema its input files must match.
STREAMS = {
    "messages-to-silver": (ingest.messages_to_silver, "change_messages"),
    "deduplicate": (ingest.deduplicate_events, "trip_changes"),
    "merge-batches": (history.merge_batches, "trip_changes"),
    "gated-run": (gate.gate_batches, "trip_changes"),
    "timeline": (history.keep_timeline, "trip_changes"),
    "current-state": (history.keep_current_state, "trip_changes"),
    "hourly-quality": (monitoring.count_by_hour, "trip_changes"),
    "edit-sessions": (monitoring.track_sessions, "trip_changes"),
}

_HANDLED_ERRORS = (
    QualityError,
    BatchOrderError,
    SchemaError,
    NotPublishedError,
    ParameterError,
    AnalysisException,
    StreamingQueryException,
)

_ARGUMENTS = {
    "--data": {
        "required": True,
        "help": "the folder of the input tables, each NAME.parquet",
    },
    "--warehouse": {"required": True, "help": "the folder of the stored tables"},
    "--source-table": {
        "help": "take the raw trips from this catalog table and not from --data"
    },
    "--strict": {
        "dest": "enforce",
        "action": "store_const",
        "const": CHECKS,
        "default": runs.STRUCTURAL_CHECKS,
        "help": "also stop at events that change nothing",
    },
    "--compact": {
        "action": "store_true",
        "help": "compact the history after each merge",
    },
    "--release": {"type": int, "help": "read this earlier release and not the latest"},
    "--out": {
        "help": "write the result as Parquet to this new folder, and do not show it"
    },
    "--out-table": {
        "help": "save the result as this new catalog table, and do not show it"
    },
    "--inbox": {"required": True, "help": "the folder in which Parquet files arrive"},
    "--every": {
        "help": "keep running at this interval, like '1 minute'; otherwise stop when done"
    },
    "--set": {
        "dest": "parameters",
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "give one of the job's parameters a value, like time=2025-02-01",
    },
    "batch_id": {"type": int},
    "cutoff": {"help": "a UTC date or time, like 2025-03-17"},
    "column": {"help": "the name of a field of the events' images"},
    "type": {"help": "a Spark SQL type, like double"},
    "statement": {
        "help": "Spark SQL over views like fact, bronze, silver, history and ledger"
    },
    "stream": {"choices": STREAMS},
    "job": {
        "choices": find_jobs(),
        "metavar": "NAME",
        "help": "a name that 'jobs' lists",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if a quality check fails or the step is rejected."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    args = _build_parser().parse_args(argv)
    try:
        args.command(args)
    except _HANDLED_ERRORS as error:
        print(f"annals: {error}", file=sys.stderr)
        if isinstance(error, QualityError):
            _show_violations(error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="annals", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *arguments: str) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    add_command("load-fact", _load_fact, "--data", "--warehouse", "--source-table")
    add_command("adopt", _adopt_history, "--data", "--warehouse")
    add_command(
        "run-batch",
        _run_batch,
        "batch_id",
        "--data",
        "--warehouse",
        "--strict",
        "--compact",
    )
    add_command(
        "run-pending", _run_pending, "--data", "--warehouse", "--strict", "--compact"
    )
    add_command(
        "run-adjustments",
        _run_adjustments,
        "batch_id",
        "--data",
        "--warehouse",
        "--strict",
    )
    add_command(
        "run-messages", _run_messages, "batch_id", "--data", "--warehouse", "--strict"
    )
    add_command("run-rules", _run_rules, "--data", "--warehouse")
    add_command(
        "rebuild", _rebuild, "--data", "--warehouse", "--source-table", "--strict"
    )
    add_command("undo", _rollback, "--warehouse")
    add_command("compact", _compact, "--warehouse")
    add_command("backfill", _backfill, "--warehouse")
    add_command("archive", _archive, "cutoff", "--warehouse")
    add_command("track", _add_tracked_column, "column", "type", "--warehouse")
    add_command("start-revenue", _init_revenue, "--warehouse")
    add_command("erase", _erase, "--data", "--warehouse")
    add_command("left-behind", _list_orphaned_dirs, "--warehouse")
    add_command(
        "sql", _sql, "statement", "--warehouse", "--release", "--out", "--out-table"
    )
    add_command("stream", _stream, "stream", "--inbox", "--warehouse", "--every")
    add_command("job", _run_job, "job", "--data", "--set", "--out", "--out-table")
    add_command("jobs", _list_jobs)
    return parser


def _load_fact(args: argparse.Namespace) -> None:
    """Reset all tables and load the raw trips into the fact table."""
    require_min_rows(load_fact(_open_warehouse(args), _read_source_trips(args)))


def _adopt_history(args: argparse.Namespace) -> None:
    """Repair and import the input history table as the baseline for later batches."""
    runs.import_history(_open_warehouse(args), read_history(build_session(), args.data))


def _run_batch(args: argparse.Namespace) -> None:
    """Process one batch through bronze, silver, history and the quality checks."""
    runs.run_batch(
        _open_warehouse(args),
        _load_feed(args),
        args.batch_id,
        args.enforce,
        args.compact,
    )


def _run_pending(args: argparse.Namespace) -> None:
    """Process all pending batches. This also resumes an interrupted run."""
    runs.run_pending(
        _open_warehouse(args), _load_feed(args), args.enforce, args.compact
    )


def _run_adjustments(args: argparse.Namespace) -> None:
    """Process the back-office adjustments through all layers as one batch."""
    adjustments_df = read_table(build_session(), args.data, "trip_adjustments")
    intake.run_adjustments(
        _open_warehouse(args), adjustments_df, args.batch_id, args.enforce
    )


def _run_messages(args: argparse.Namespace) -> None:
    """Process the raw messages through all layers as one batch."""
    messages_df = read_messages(build_session(), args.data)
    intake.run_messages(_open_warehouse(args), messages_df, args.batch_id, args.enforce)


def _run_rules(args: argparse.Namespace) -> None:
    """Apply all pending batches of correction rules."""
    rules_df = read_table(build_session(), args.data, "correction_rules")
    corrections.run_pending_rules(_open_warehouse(args), rules_df)


def _rebuild(args: argparse.Namespace) -> None:
    """Load the fact table, run all batches and compact the history."""
    runs.run_all(
        _open_warehouse(args), _read_source_trips(args), _load_feed(args), args.enforce
    )


def _rollback(args: argparse.Namespace) -> None:
    """Restore all tables to their state before the last batch."""
    rollback_last_batch(_open_warehouse(args))


def _compact(args: argparse.Namespace) -> None:
    """Compact the history into fewer files, clustered by trip and version start time."""
    runs.compact_history(_open_warehouse(args))


def _backfill(args: argparse.Namespace) -> None:
    """Backfill the history with late-arriving events."""
    upkeep.backfill_history(_open_warehouse(args))


def _archive(args: argparse.Namespace) -> None:
    """Archive history versions that ended on or before the cutoff."""
    upkeep.archive_history(_open_warehouse(args), args.cutoff)


def _add_tracked_column(args: argparse.Namespace) -> None:
    """Add a tracked column to all layers."""
    upkeep.add_tracked_column(_open_warehouse(args), args.column, args.type)


def _init_revenue(args: argparse.Namespace) -> None:
    """Aggregate revenue by pickup date and ZIP code. Each later batch refreshes the result."""
    revenue.start_revenue(_open_warehouse(args))


def _erase(args: argparse.Namespace) -> None:
    """Permanently delete the requested trips from all tables and withdraw all earlier releases."""
    requests_df = read_table(build_session(), args.data, "erasure_requests")
    for table, deleted_count in erasure.erase_trips(
        _open_warehouse(args), requests_df
    ).items():
        print(f"{table} lost {deleted_count} rows")
    print(
        "The old files are no longer served. Delete what left-behind lists to be rid of them."
    )


def _list_orphaned_dirs(args: argparse.Namespace) -> None:
    """List orphaned directories that only withdrawn releases used and are safe to delete."""
    for path in _open_warehouse(args).left_behind():
        print(path)


def _sql(args: argparse.Namespace) -> None:
    """Query the warehouse tables."""
    warehouse = _open_warehouse(args)
    release = (
        warehouse.latest() if args.release is None else warehouse.release(args.release)
    )
    register_views(release)
    _output_result(release.spark.sql(args.statement), args)


def _stream(args: argparse.Namespace) -> None:
    """Process files arriving in a directory, resuming from the last checkpoint."""
    job, table = STREAMS[args.stream]
    writer = job(
        read_file_stream(build_session(), args.inbox, TABLE_SCHEMAS[table]),
        _open_warehouse(args),
    )
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        drain(writer)


def _run_job(args: argparse.Namespace) -> None:
    """Run a built-in job on the input tables."""
    job = find_jobs()[args.job]
    parameters = parse_parameters(job, args.parameters)
    _output_result(job(build_session(), args.data, **parameters), args)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in sorted(find_jobs().items()):
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _load_feed(args: argparse.Namespace) -> BatchFeed:
    return BatchFeed(read_change_feed(build_session(), args.data))


def _read_source_trips(args: argparse.Namespace) -> DataFrame:
    if args.source_table:
        return conform_to_schema(
            build_session().table(args.source_table), SOURCE_SCHEMA
        )
    return read_table(build_session(), args.data, "source_trips")


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.out_table:
        result_df.write.saveAsTable(
            args.out_table, **({"path": args.out} if args.out else {})
        )
    elif args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=False)


def _show_violations(error: QualityError) -> None:
    if error.report and "single_current" in error.failed:
        error.report.offending_rows().show(truncate=False)

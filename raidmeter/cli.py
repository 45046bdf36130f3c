"""Command-line interface: one subcommand per job, plus one that runs any query by name."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidmeter.jobs import (
    archive_report,
    csv_report,
    ingest,
    merge_recordings,
    ranking_audit,
    ranking_export,
    split_logs,
    text_report,
)
from raidmeter.jobs.merge_uploads import MergedLogs
from raidmeter.jobs.meter_refresh import DamageMeters
from raidmeter.log_format import DEFAULT_LOG_FORMAT, LogFormat
from raidmeter.plans.archive import read_event_log
from raidmeter.plans.catalog import QUERIES
from raidmeter.session import build_session
from raidmeter.sources import outputs
from raidmeter.sources.log_folder import list_files
from raidmeter.sources.tables import SCHEMAS, read_table
from raidmeter.streaming.feeds import watch_log_files, watch_table
from raidmeter.streaming.fights import LiveEncounters, LiveMeters, LiveRotations
from raidmeter.streaming.job import LiveJob
from raidmeter.streaming.lines import FileReports, LineIngest, TermCounts
from raidmeter.streaming.rates import CombatSessions, LiveTimeline, SlidingRates

_STREAMING_EVENT_JOBS = {
    "timeline": LiveTimeline,
    "sliding-rates": SlidingRates,
    "sessions": CombatSessions,
    "encounters": LiveEncounters,
    "meters": LiveMeters,
    "rotations": LiveRotations,
}

_ARGUMENTS = {
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "one of the queries that 'list' shows",
    },
    "job": {"choices": _STREAMING_EVENT_JOBS, "help": "what to keep up to date"},
    "archive": {"help": "folder with the archive's Parquet tables"},
    "logs": {"help": "folder of log files"},
    "landing": {"help": "folder in which Parquet files of new rows land"},
    "terms": {"help": "Parquet table with term_id and term"},
    "output": {"help": "folder for the results"},
    "--output": {"help": "folder for the result; without it, the first rows are shown"},
    "--csv": {"action": "store_true", "help": "write CSV rather than Parquet"},
    "--player": {"default": "", "help": "name of the player who recorded the logs"},
    "--text": {"default": "b", "help": "further text whose lines are counted"},
    "--factor": {
        "type": int,
        "default": 100,
        "help": "most plausible multiple of the median",
    },
    "--sep": {"default": ",", "help": "separator in CSV outputs"},
    "--no-header": {"action": "store_true", "help": "write CSV without a header"},
    "--single-file": {
        "action": "store_true",
        "help": "write each CSV output as one file",
    },
    "--year": {
        "type": int,
        "default": DEFAULT_LOG_FORMAT.year,
        "help": "year in which the logs begin",
    },
    "--fields": {
        "type": int,
        "nargs": 4,
        "default": (),
        "metavar": ("ACTOR", "TARGET", "SPELL", "AMOUNT"),
        "help": "field numbers, from 0, if they are not the standard ones",
    },
    "--until": {
        "type": date.fromisoformat,
        "help": "leave out this day's month and later ones; by default, the present month",
    },
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--compact-every": {
        "type": int,
        "help": "merge the stored loads after this many batches",
    },
    "--compact": {
        "action": "store_true",
        "help": "afterwards, merge the stored loads and print the folders that may be removed",
    },
}
_FORMAT_ARGS = ("--year", "--fields")
_CSV_ARGS = ("--sep", "--no-header", "--single-file")
_STREAMING_ARGS = ("--every", "--compact-every", "--compact")


def _get_log_format(args: Namespace) -> LogFormat:
    return LogFormat(*args.fields, year=args.year)


def _get_csv_style(args: Namespace) -> outputs.CsvStyle:
    return outputs.CsvStyle(args.sep, not args.no_header, args.single_file)


def _write_file_listing(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the ID-to-path mapping to ``files``; return it with ``recorded_by`` set to ``--player``."""
    files = list_files(spark, args.logs)
    outputs.write_csv(
        files.hint("rebalance"), f"{args.output}/files", _get_csv_style(args)
    )
    return files.withColumn("recorded_by", F.lit(args.player))


def _run_streaming_job(job: LiveJob, stream: DataFrame, args: Namespace) -> None:
    job.run(stream, args.every, args.compact_every)
    if args.compact:
        print(*job.tables.compact(), sep="\n")


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a query over an archive."""
    result = QUERIES[args.name](spark, args.archive)
    if not args.output:
        result.show(truncate=False)
    elif args.csv:
        print(outputs.write_csv(result, args.output, _get_csv_style(args)))
    else:
        print(outputs.write_parquet(result, args.output))


def _run_csv_report(spark: SparkSession, args: Namespace) -> None:
    """Write line counts, a preview, rankings and timelines for each log file's earliest fight."""
    csv_report.run(
        spark,
        args.logs,
        args.output,
        _write_file_listing(spark, args),
        text=args.text,
        log_format=_get_log_format(args),
        csv=_get_csv_style(args),
    )


def _run_text_report(spark: SparkSession, args: Namespace) -> None:
    """Write unit totals and the player's rotation for each log file's first fight."""
    recorders = _write_file_listing(spark, args)
    text_report.run(
        spark,
        args.logs,
        args.output,
        recorders,
        log_format=_get_log_format(args),
        csv=_get_csv_style(args),
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest new log files into an event table and a quarantine table."""
    ingest.run(spark, args.logs, args.output, log_format=_get_log_format(args))


def _run_archive_report(spark: SparkSession, args: Namespace) -> None:
    """Write all result tables for the archive's raw lines."""
    lines = read_table(spark, args.archive, "log_lines")
    archive_report.run(lines, args.output, _get_log_format(args)).show(truncate=False)


def _write_rankings(spark: SparkSession, args: Namespace) -> None:
    """Write the damage and healing rankings of all players as text."""
    ranking_export.run(read_event_log(spark, args.archive), args.output)


def _audit_rankings(spark: SparkSession, args: Namespace) -> None:
    """Quarantine outlier amounts and write the leaderboard entries that they inflate."""
    inflated_entries = ranking_audit.run(
        read_event_log(spark, args.archive), args.output, args.factor
    )
    outputs.write_parquet(inflated_entries, f"{args.output}/entries")


def _split_logs(spark: SparkSession, args: Namespace) -> None:
    """Split the archive's raw lines into one log file per encounter."""
    split_logs.run(
        read_table(spark, args.archive, "log_lines"), args.output, _get_log_format(args)
    )


def _merge_recordings(spark: SparkSession, args: Namespace) -> None:
    """Merge all recordings of each fight into one deduplicated event table."""
    merge_recordings.run(read_event_log(spark, args.archive), args.output)


def _merge_uploads(spark: SparkSession, args: Namespace) -> None:
    """Merge the archive's uploads into one deduplicated copy of each log."""
    merged_logs = MergedLogs(spark, args.output)
    merged_logs.load(read_table(spark, args.archive, "log_files"))
    if args.compact:
        print(*merged_logs.table.compact(), sep="\n")


def _refresh_meters(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the damage meters through the last complete month."""
    meters = DamageMeters(spark, args.output)
    meters.refresh(
        read_table(spark, args.archive, "combat_events"), args.until or date.today()
    )
    print(f"last month loaded: {meters.last_month()}", file=sys.stderr)
    if args.compact:
        print(*meters.tables.compact(), sep="\n")


def _stream_events(spark: SparkSession, args: Namespace) -> None:
    """Keep a table up to date from a stream of combat events."""
    stream = watch_table(spark, args.landing, SCHEMAS["combat_events"])
    _run_streaming_job(
        _STREAMING_EVENT_JOBS[args.job](spark, args.output), stream, args
    )


def _stream_lines(spark: SparkSession, args: Namespace) -> None:
    """Parse a stream of raw lines into an event table and a quarantine table."""
    stream = watch_table(spark, args.landing, SCHEMAS["log_lines"])
    _run_streaming_job(
        LineIngest(spark, args.output, LogFormat(*args.fields)), stream, args
    )


def _stream_term_counts(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly counts of the incoming lines that contain each search term."""
    stream = watch_table(spark, args.landing, SCHEMAS["log_lines"])
    _run_streaming_job(
        TermCounts(spark, args.output, spark.read.parquet(args.terms)), stream, args
    )


def _stream_file_reports(spark: SparkSession, args: Namespace) -> None:
    """Report on the first fight of each log file as it lands."""
    job = FileReports(spark, args.output, _get_log_format(args))
    _run_streaming_job(job, watch_log_files(spark, args.logs), args)


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], None], Sequence[str]]
] = {
    "query": (_run_query, ["name", "archive", "--output", "--csv", *_CSV_ARGS]),
    "csv-report": (
        _run_csv_report,
        ["logs", "output", "--player", "--text", *_FORMAT_ARGS, *_CSV_ARGS],
    ),
    "text-report": (
        _run_text_report,
        ["logs", "output", "--player", *_FORMAT_ARGS, *_CSV_ARGS],
    ),
    "ingest": (_ingest, ["logs", "output", *_FORMAT_ARGS]),
    "archive-report": (_run_archive_report, ["archive", "output", *_FORMAT_ARGS]),
    "rankings": (_write_rankings, ["archive", "output"]),
    "audit-rankings": (_audit_rankings, ["archive", "output", "--factor"]),
    "split-logs": (_split_logs, ["archive", "output", *_FORMAT_ARGS]),
    "merge-recordings": (_merge_recordings, ["archive", "output"]),
    "merge-uploads": (_merge_uploads, ["archive", "output", "--compact"]),
    "refresh-meters": (_refresh_meters, ["archive", "output", "--until", "--compact"]),
    "watch-events": (_stream_events, ["job", "landing", "output", *_STREAMING_ARGS]),
    "watch-lines": (_stream_lines, ["landing", "output", "--fields", *_STREAMING_ARGS]),
    "watch-terms": (
        _stream_term_counts,
        ["landing", "terms", "output", *_STREAMING_ARGS],
    ),
    "watch-files": (
        _stream_file_reports,
        ["logs", "output", *_FORMAT_ARGS, *_STREAMING_ARGS],
    ),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("raidmeter", description="Combat-log analytics on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="Show the queries and what they answer.")
    for name, (action, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{inspect.getdoc(query)}")
    else:
        args.action(build_session(), args)

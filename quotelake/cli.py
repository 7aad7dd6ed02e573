"""Command-line interface with one subcommand per job."""

import argparse
import datetime
import hashlib
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quotelake.jobs import (
    class_history,
    compact,
    curate,
    end_to_end,
    increments,
    merge,
    reports,
)
from quotelake.jobs.audit import audit_table
from quotelake.jobs.produce import new_polls, produce
from quotelake.jobs.validate import validate_records
from quotelake.plans.cleaning import clean_quotes
from quotelake.plans.monitoring import THROTTLING_RULE
from quotelake.plans.producer import DEFAULT_TICKERS
from quotelake.plans.reports import STANDARD_REPORTS, Period
from quotelake.queries.index import QUERIES
from quotelake.schemas import INPUT_SCHEMAS
from quotelake.session import build_session
from quotelake.sources.catalog import register
from quotelake.sources.curated import Layout, create_curated_table, curated_table
from quotelake.sources.results import store_result
from quotelake.sources.tables import read_input
from quotelake.streaming import (
    alarms,
    bar_check,
    cleaning,
    delivery,
    indicators,
    latest,
    windows,
)
from quotelake.streaming.feed import FILE_FORMATS, Feed, cluster_batch_bytes
from quotelake.streaming.running import Until
from quotelake.workspace import scratch

Command = Callable[[SparkSession, Namespace], None]

_SOURCE_TARGET_ARGS = ("source", "target")

_QUOTE_STREAMS = {
    "indicators": indicators.indicators,
    "alerts": indicators.alerts,
    "candles": windows.candles,
    "sector-activity": windows.sector_activity,
    "sessions": windows.feed_sessions,
    "latest-price": latest.latest_prices,
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quotelake").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    spark = build_session(f"quotelake {args.command}")
    if args.layout:
        create_curated_table(spark, args.target, args.layout)
    args.run(spark, args)


def _produce(spark: SparkSession, args: Namespace) -> None:
    """Build quotes for new polls and publish them to a stream."""
    tickers = DEFAULT_TICKERS if args.tickers == [] else args.tickers
    bars = read_input(spark, args.bars, "minute_bars")
    companies = read_input(spark, args.companies, "company_info")
    consumer_id = (
        "all"
        if tickers is None
        else hashlib.sha256(" ".join(sorted(tickers)).encode()).hexdigest()
    )
    with new_polls(spark, args.polls, args.stream, args.before, consumer_id) as polls:
        produce(polls, bars, companies, args.stream, tickers, args.shards)


def _deliver(spark: SparkSession, args: Namespace) -> None:
    """Ingest a stream into the raw zone."""
    delivery.deliver(
        _build_feed(spark, args, "stream_records"), args.target, args.until
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a raw zone into a few files per day."""
    compact.compact_folder(spark, args.source, args.target, args.since).orderBy(
        "delivery_date"
    ).show()


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Split raw quote records into valid and quarantined ones."""
    validate_records(read_input(spark, args.source, "raw_quotes"), args.target)


def _curate(spark: SparkSession, args: Namespace) -> None:
    """Build the curated table from raw quote records."""
    curate.curate_table(read_input(spark, args.source, "raw_quotes"), args.target)


def _curate_files(spark: SparkSession, args: Namespace) -> None:
    """Build the curated table from raw zone files."""
    curate.curate_raw_zone(spark, args.source, args.target)


def _curate_incremental(spark: SparkSession, args: Namespace) -> None:
    """Curate the raw quote records that have arrived since the last run."""
    increments.curate_increment(spark, args.source, args.target, args.before)


def _curate_files_incremental(spark: SparkSession, args: Namespace) -> None:
    """Curate the raw files added since the last run."""
    increments.curate_new_files(spark, args.source, args.target)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert late or corrected quotes into the curated table."""
    with scratch(spark):
        merge.merge_quotes(
            clean_quotes(read_input(spark, args.source, "raw_quotes")), args.target
        )


def _rebuild_month(spark: SparkSession, args: Namespace) -> None:
    """Backfill one month of the curated table."""
    raw_quotes = read_input(spark, args.source, "raw_quotes")
    curate.rebuild_month(raw_quotes, args.target, args.year, args.month)


def _audit(spark: SparkSession, args: Namespace) -> None:
    """List the ticker-months in which the curated table differs from the raw data."""
    _store_or_show(
        audit_table(read_input(spark, args.source, "raw_quotes"), args.target),
        args,
        "audit",
    )


def _merge_class_history(spark: SparkSession, args: Namespace) -> None:
    """Merge company snapshots into the sector and industry history."""
    class_history.merge_snapshots(
        read_input(spark, args.source, "company_info"), args.target
    )


def _register(spark: SparkSession, args: Namespace) -> None:
    """Register the curated table in the catalog."""
    register(curated_table(spark, args.location), args.table)


def _run_reports(spark: SparkSession, args: Namespace) -> None:
    """Run standard reports on the registered table and store their results."""
    if args.location:
        _register(spark, args)
    period = Period(
        args.year or args.date.year, args.month or args.date.month, args.date
    )
    reports.run_reports(spark, args.table, period, args.results, args.names).show(
        truncate=False
    )


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run an ad hoc Spark SQL statement on the registered table."""
    if args.location:
        _register(spark, args)
    _store_or_show(spark.sql(args.statement), args, "sql")


def _run_end_to_end(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline on a stream and store the risk summary."""
    records = _build_feed(spark, args, "stream_records")
    end_to_end.stream_to_risk_report(records, args.target, args.year, args.table).show()


def _run_scheduled(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline on new polls and store this run's report."""
    tables = read_input(spark, args.bars, "minute_bars"), read_input(
        spark, args.companies, "company_info"
    )
    end_to_end.polls_to_report(
        args.polls, *tables, args.target, args.number, args.before, args.table
    ).show()


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a job on a stream of raw quote records."""
    _QUOTE_STREAMS[args.job](
        _build_feed(spark, args, "raw_quotes"), args.target, args.until
    )


def _stream_clean(spark: SparkSession, args: Namespace) -> None:
    """Parse, validate and deduplicate a stream of messages."""
    cleaning.clean_messages(
        _build_feed(spark, args, "stream_records"), args.target, args.until
    )


def _stream_bar_check(spark: SparkSession, args: Namespace) -> None:
    """Check a stream of quotes against a stream of minute bars."""
    quotes = _build_feed(spark, args, "raw_quotes")
    bars = _build_feed(spark, args, "minute_bars", args.bars)
    bar_check.check_against_bars(quotes, bars, args.target, args.until)


def _stream_alarm(spark: SparkSession, args: Namespace) -> None:
    """Monitor a stream of metrics for sustained throttling."""
    alarms.detect_consecutive_breaches(
        _build_feed(spark, args, "metric_points"),
        THROTTLING_RULE,
        args.target,
        args.until,
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of input tables."""
    _store_or_show(QUERIES[args.name](spark, args.data), args, args.name)


def _store_or_show(result: DataFrame, args: Namespace, name: str) -> None:
    if args.output:
        store_result(result, f"{args.output}/{name}")
    else:
        result.show(truncate=False)


def _build_feed(
    spark: SparkSession, args: Namespace, table: str, path: str | None = None
) -> Feed:
    watermark_delay = datetime.timedelta(minutes=args.disorder_minutes)
    batch_bytes = (
        None
        if args.until is Until.STOPPED
        else args.batch_bytes or cluster_batch_bytes(spark)
    )
    return Feed(
        spark,
        path or args.source,
        INPUT_SCHEMAS[table],
        watermark_delay,
        batch_bytes,
        args.format,
    )


def _parse_timestamp(text: str) -> datetime.datetime:
    parsed = datetime.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=datetime.UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quotelake", description="Stock quote jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    today = datetime.datetime.now(datetime.UTC).date()

    def add_command(
        name: str, handler: Command, path_args: Sequence[str] = _SOURCE_TARGET_ARGS
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler, layout=None)
        for path_arg in path_args:
            command.add_argument(f"--{path_arg}", required=True, metavar="PATH")
        return command

    def add_curation_command(name: str, handler: Command) -> argparse.ArgumentParser:
        command = add_command(name, handler)
        command.add_argument(
            "--layout", type=Layout, choices=list(Layout), help="of a new table"
        )
        return command

    def add_query_command(
        name: str, handler: Command, path_args: Sequence[str]
    ) -> argparse.ArgumentParser:
        command = add_command(name, handler, path_args)
        command.add_argument(
            "--output", metavar="PATH", help="store the result below this folder"
        )
        return command

    def add_stream_command(
        name: str, handler: Command, path_args: Sequence[str] = _SOURCE_TARGET_ARGS
    ) -> argparse.ArgumentParser:
        command = add_command(name, handler, path_args)
        command.add_argument("--disorder-minutes", type=float, default=60)
        command.add_argument(
            "--batch-bytes",
            type=int,
            help="when catching up; by default 128 MB per core",
        )
        command.add_argument("--format", choices=FILE_FORMATS, default="parquet")
        command.set_defaults(until=Until.CAUGHT_UP)
        if handler is not _run_end_to_end:
            command.add_argument("--until", type=Until, choices=list(Until))
        return command

    command = add_command("produce", _produce, ["polls", "bars", "companies", "stream"])
    command.add_argument(
        "--tickers", nargs="*", help="only these; without values, the standard twelve"
    )
    command.add_argument("--shards", type=int, default=16)
    command.add_argument(
        "--before", type=_parse_timestamp, help="leave later polls to the next run"
    )

    add_stream_command("deliver", _deliver)
    command = add_command("compact", _compact)
    command.add_argument(
        "--since", type=datetime.date.fromisoformat, help="leave earlier days alone"
    )
    add_command("validate", _validate)
    add_curation_command("curate", _curate)
    add_curation_command("curate-files", _curate_files)
    command = add_curation_command("curate-new", _curate_incremental)
    command.add_argument(
        "--before", type=_parse_timestamp, help="leave later arrivals to the next run"
    )
    add_curation_command("curate-new-files", _curate_files_incremental)
    add_command("merge", _merge)
    command = add_command("rebuild-month", _rebuild_month)
    command.add_argument("--year", type=int, required=True)
    command.add_argument("--month", type=int, required=True)
    add_query_command("audit", _audit, _SOURCE_TARGET_ARGS)
    add_command("class-history", _merge_class_history)

    add_command("register", _register, ["location"]).add_argument(
        "--table", default=reports.DEFAULT_TABLE
    )
    sql_command = add_query_command("sql", _run_sql, [])
    sql_command.add_argument("statement")
    command = add_command("reports", _run_reports, ["results"])
    for subparser in (sql_command, command):
        subparser.add_argument("--table", default=reports.DEFAULT_TABLE)
        subparser.add_argument(
            "--location", metavar="PATH", help="register this folder as the table first"
        )
    command.add_argument(
        "--names", nargs="+", choices=STANDARD_REPORTS, default=list(STANDARD_REPORTS)
    )
    command.add_argument("--date", type=datetime.date.fromisoformat, default=today)
    command.add_argument("--year", type=int, help="by default that of --date")
    command.add_argument("--month", type=int, help="by default that of --date")
    command = add_stream_command("end-to-end", _run_end_to_end)
    command.add_argument("--table", default=reports.DEFAULT_TABLE)
    command.add_argument("--year", type=int, default=today.year)
    command = add_command(
        "scheduled-run", _run_scheduled, ["polls", "bars", "companies", "target"]
    )
    command.add_argument(
        "--number", type=int, required=True, help="of the run; a retry keeps it"
    )
    command.add_argument(
        "--before", type=_parse_timestamp, help="leave later polls to the next run"
    )
    command.add_argument("--table", default=reports.DEFAULT_TABLE)

    add_stream_command("stream", _run_stream).add_argument(
        "job", choices=_QUOTE_STREAMS
    )
    add_stream_command("stream-clean", _stream_clean)
    add_stream_command(
        "stream-bar-check", _stream_bar_check, ["source", "bars", "target"]
    )
    add_stream_command("stream-alarm", _stream_alarm)

    add_query_command("query", _run_query, ["data"]).add_argument(
        "name", choices=QUERIES, metavar="NAME"
    )
    return parser

"""Command-line interface: `python -m barmill <command> ...`. Paths can be any URI that Spark can read."""

import argparse
import inspect
import re
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barmill.dataset import Dataset
from barmill.defaults import DEFAULT_DAY, DEFAULT_MONTH, DEFAULT_YEAR
from barmill.models import queries as model_queries
from barmill.operators import queries as operator_queries
from barmill.operators.calendar import month_of, month_start
from barmill.plans import (
    build,
    compaction,
    convert,
    load,
    merge,
    repair,
    status,
    takeover,
    tolerant,
)
from barmill.plans import queries as plan_queries
from barmill.plans.warehouse import Warehouse
from barmill.quality import queries as quality_queries
from barmill.reports import dashboard
from barmill.reports import queries as report_queries
from barmill.securities import queries as security_queries
from barmill.series import queries as series_queries
from barmill.session import start_session
from barmill.sources import queries as source_queries
from barmill.sources.lake import Lake
from barmill.sources.objects import SkippedObjectsError, list_objects
from barmill.streaming.ingest import CsvIngestJob, DailyFact, Deduplication
from barmill.streaming.job import stream_lake
from barmill.streaming.monitors import LateBarRouting, MarketActivity
from barmill.streaming.prices import PriceAlerts, PriceBoard
from barmill.streaming.sessions import TradingSessions

QUERY_MODULES = (
    source_queries,
    operator_queries,
    plan_queries,
    quality_queries,
    report_queries,
    series_queries,
    security_queries,
    model_queries,
)
# Streaming jobs that read from the lake, mapped to the static lookup tables they need.
LAKE_STREAMS = {
    Deduplication: (),
    DailyFact: (),
    MarketActivity: (),
    TradingSessions: (),
    PriceBoard: (),
    PriceAlerts: (Dataset.candles,),
    LateBarRouting: (Dataset.lake_files,),
}


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions, keyed by name. Each takes a session and a data directory."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def day(text: str) -> date:
    """Parse a date argument in strict `yyyy-MM-dd` format."""
    if not re.fullmatch(r"\d{4}-\d\d-\d\d", text):
        raise ValueError(text)
    return date.fromisoformat(text)


def month(text: str) -> str:
    """Validate a month argument and normalize it to `yyyy-MM`."""
    return month_of(month_start(text))


def _report_outcome(build_result: build.Build | None) -> int:
    if build_result and not build_result.passed:
        print(
            f"{build_result.failing_rows} staged bars have no isin; the fact was left as it was.",
            file=sys.stderr,
        )
        return 1
    return 0


def _output_result(df: DataFrame, args: argparse.Namespace) -> int:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
    return 0


def _convert(spark: SparkSession, args: argparse.Namespace) -> int:
    """Convert a year or a day of landing CSV files and write them to the lake."""
    lake = Lake(spark, args.data)
    period = args.date or args.year
    options = {
        name: getattr(args, name) for name in ("strict", "check_only", "allow_mark")
    }
    result = convert.convert_landing(args.landing, lake, period, **options)
    print(
        f"Accepted {result.good_lines} bars from {result.files_read} files in {len(result.days)} day folders."
    )
    print(
        f"Refused {result.bad_lines} lines, and {result.files_with_bad_header} files for their header."
    )
    return 0


def _import_lake(spark: SparkSession, args: argparse.Namespace) -> int:
    """Import date-partitioned Parquet files, such as those written by pandas, into the lake."""
    print(
        f"Imported {len(takeover.import_lake(args.source, Lake(spark, args.data)))} day folders."
    )
    return 0


def _take_over(spark: SparkSession, args: argparse.Namespace) -> int:
    """Migrate a legacy loader's Parquet lake and CSV ledger, then build the models."""
    return _report_outcome(
        takeover.migrate_lake_and_ledger(
            args.source,
            args.ledger,
            Lake(spark, args.data),
            Warehouse(spark, args.data),
        )
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load a single day or the months listed in a manifest, then refresh the models."""
    warehouse = Warehouse(spark, args.data)
    options = {"build_models": not args.no_build}
    days, invalid = (
        ([args.date], [])
        if args.file in load.NO_MANIFEST
        else load.days_of_manifests(spark, args.file)
    )
    if args.objects:
        listing = list_objects(spark, args.objects)
        result = tolerant.load_objects(
            listing, args.objects, warehouse, days, skip_bad=args.skip_bad, **options
        )
        print(
            f"{tolerant.read_skipped_objects(warehouse).count()} objects are skipped."
        )
    else:
        result = load.load_days(Lake(spark, args.data), warehouse, days, **options)
    for load_date, outcome in result.outcomes.items():
        print(load_date, outcome, result.rows_appended.get(load_date, 0))
    for name in invalid:
        print(f"Manifest {name} is invalid and was ignored.", file=sys.stderr)
    return _report_outcome(result.build) or int(bool(invalid))


def _retry_skipped(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the skipped objects that have been restored, and show those that are still skipped."""
    warehouse = Warehouse(spark, args.data)
    result = tolerant.retry_skipped(args.objects, warehouse)
    _output_result(tolerant.read_skipped_objects(warehouse), args)
    return _report_outcome(result.build)


def _compact(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compact a table's date partitions that have too many files for their row count."""
    table = getattr(Warehouse(spark, args.data), args.table)
    print(f"Compacted {len(compaction.compact(table, args.rows_per_file))} folders.")
    return 0


def _build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Refresh the staging and daily fact tables from the raw table."""
    return _report_outcome(
        (build.rebuild if args.full else build.refresh)(Warehouse(spark, args.data))
    )


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> int:
    """Backfill lake files that arrived or were redelivered after their day was recorded as loaded."""
    lake = Lake(spark, args.data)
    warehouse = Warehouse(spark, args.data)
    for load_date in repair.reload_revised(lake, warehouse):
        print(load_date, "reloaded")
    _output_result(repair.catch_up(lake, warehouse), args)
    return _report_outcome(build.refresh(warehouse))


def _roll_back(spark: SparkSession, args: argparse.Namespace) -> int:
    """Roll back the days that introduced null identifiers, then build without them."""
    rollback = repair.roll_back_failed_days(Warehouse(spark, args.data))
    for load_date in rollback.days:
        print(load_date, "withdrawn")
    return _report_outcome(rollback.build)


def _correct(spark: SparkSession, args: argparse.Namespace) -> int:
    """Upsert a day's lake partition into the current bars table, keeping the latest delivery of each bar."""
    lake = Lake(spark, args.data)
    warehouse = Warehouse(spark, args.data)
    merge_id = merge.merge_corrections(
        warehouse, lake.bars.read_partitions([args.date]), lake.files.read()
    )
    return _output_result(
        merge.read_current_bars(warehouse, merge_id).groupBy("merge_action").count(),
        args,
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Split the staged bars into clean and quarantined sets, and show counts by failed rules."""
    warehouse = Warehouse(spark, args.data)
    build.validate_and_store_bars(warehouse, warehouse.staging.read())
    return _output_result(
        build.read_quarantined_bars(warehouse).groupBy("broken_rules").count(), args
    )


def _status(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show the size of each layer and the pipeline status of each day, latest first."""
    warehouse = Warehouse(spark, args.data)
    print(
        *[
            f"{name}={size}"
            for name, size in status.layer_sizes(warehouse)._asdict().items()
        ]
    )
    return _output_result(
        status.day_status(warehouse).orderBy("load_date", ascending=False), args
    )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show a month's dashboard tiles from the stored fact table."""
    return _output_result(
        dashboard.build_tiles(
            Warehouse(spark, args.data).fact_month(args.month), args.month
        ),
        args,
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run Spark SQL against the stored raw_bars, staging_bars and daily_fact tables."""
    Warehouse(spark, args.data).register_views()
    return _output_result(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run one of the queries shown by the `list` command."""
    return _output_result(
        named_queries()[args.name](spark, args.data, **_period_kwargs(args)), args
    )


def _period_kwargs(args: argparse.Namespace) -> dict:
    return {
        name: getattr(args, name)
        for name in ("month", "year")
        if getattr(args, name) is not None
    }


def _ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    """Stream new landing files into a separate raw table."""
    job = CsvIngestJob(
        spark, f"{args.data}/streams", args.landing, allow_mark=args.allow_mark
    )
    job.start(job.source(args.files_per_batch), args.interval).awaitTermination()
    return 0


def _stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run one of the streaming jobs on new lake files."""
    dataset = Dataset(spark, args.data)
    job_class = next(
        job_class for job_class in LAKE_STREAMS if job_class.name == args.job
    )
    job = job_class(
        spark,
        f"{args.data}/streams",
        *[load_lookup(dataset) for load_lookup in LAKE_STREAMS[job_class]],
    )
    job.start(
        stream_lake(dataset.lake, args.files_per_batch), args.interval
    ).awaitTermination()
    return _output_result(job.result(), args)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barmill", description="Load, check and analyse one-minute price bars."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name the queries and say what they return.")

    def add_command(
        name: str,
        handler: Callable,
        *,
        shows_rows: bool = False,
        streaming: bool = False,
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--data",
            required=True,
            help="the folder that holds the lake and the warehouse",
        )
        if shows_rows:
            subparser.add_argument(
                "--output", help="write the whole result to this new Parquet folder"
            )
            subparser.add_argument(
                "--rows",
                type=int,
                default=20,
                help="rows to show (default: %(default)s)",
            )
        if streaming:
            subparser.add_argument(
                "--interval",
                help="keep running, and look for files this often: '1 minute'",
            )
            subparser.add_argument(
                "--files-per-batch", type=int, help="most files to take into one batch"
            )
        return subparser.add_argument

    add_arg = add_command("convert", _convert)
    add_arg(
        "--landing",
        required=True,
        help="the folder that holds the dated folders of CSV files",
    )
    add_arg("--year", type=int, default=DEFAULT_YEAR, help="default: %(default)s")
    add_arg("--date", type=day, help="convert only this day's folder")
    add_arg(
        "--strict",
        action="store_true",
        help="fail on a bad line or header instead of setting it aside",
    )
    add_arg(
        "--check-only",
        action="store_true",
        help="write only the table of rejected lines",
    )
    add_arg(
        "--allow-mark",
        action="store_true",
        help="accept a byte order mark before the header",
    )
    add_arg = add_command("import-lake", _import_lake)
    add_arg(
        "--source",
        required=True,
        help="the folder that holds the dated folders of Parquet files",
    )
    add_arg = add_command("take-over", _take_over)
    add_arg(
        "--source",
        required=True,
        help="the folder that holds the dated folders of Parquet files",
    )
    add_arg("--ledger", required=True, help="the CSV file of finished loads")
    add_arg = add_command("load", _load)
    add_arg(
        "--date",
        type=day,
        default=DEFAULT_DAY,
        help="yyyy-MM-dd (default: %(default)s)",
    )
    add_arg(
        "--file",
        default="",
        help="a JSON manifest of months, or a glob of several; replaces --date",
    )
    add_arg(
        "--no-build",
        action="store_true",
        help="leave the models to a later load or build",
    )
    add_arg(
        "--objects",
        help="load from these dated folders of Parquet objects, each checked first, not from the lake",
    )
    add_arg(
        "--skip-bad",
        action="store_true",
        help="with --objects: note and pass over damaged objects",
    )
    add_arg = add_command("retry-skipped", _retry_skipped, shows_rows=True)
    add_arg(
        "--objects",
        required=True,
        help="the folder that the skipped objects were to be loaded from",
    )
    add_arg = add_command("compact", _compact)
    add_arg(
        "--table",
        choices=["raw", "staging", "current", "withdrawn"],
        default="raw",
        help="default: %(default)s",
    )
    add_arg(
        "--rows-per-file",
        type=int,
        default=compaction.ROWS_PER_FILE,
        help="default: %(default)s",
    )
    add_command("build", _build)(
        "--full", action="store_true", help="redo all days, not only the changed ones"
    )
    add_command("catch-up", _catch_up, shows_rows=True)
    add_command("roll-back", _roll_back)
    add_command("correct", _correct, shows_rows=True)(
        "--date", type=day, required=True, help="yyyy-MM-dd"
    )
    add_command("validate", _validate, shows_rows=True)
    add_command("status", _status, shows_rows=True)
    add_arg = add_command("dashboard", _dashboard, shows_rows=True)
    add_arg(
        "--month",
        type=month,
        default=DEFAULT_MONTH,
        help="yyyy-MM (default: %(default)s)",
    )
    add_command("sql", _sql, shows_rows=True)("statement")
    add_arg = add_command("query", _query, shows_rows=True)
    add_arg("name", choices=sorted(named_queries()), metavar="name")
    add_arg("--month", type=month, help="for the queries that cover one month")
    add_arg("--year", type=int, help="for the queries that cover one year")
    add_arg = add_command("ingest", _ingest, streaming=True)
    add_arg(
        "--landing",
        required=True,
        help="the folder that holds the dated folders of CSV files",
    )
    add_arg(
        "--allow-mark",
        action="store_true",
        help="accept a byte order mark before the header",
    )
    add_command("stream", _stream, shows_rows=True, streaming=True)(
        "job", choices=[job.name for job in LAKE_STREAMS]
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0, or 1 if input was rejected or a build was blocked. Invalid arguments exit with 2."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, function in sorted(named_queries().items()):
            print(f"{name:30}{inspect.getdoc(function).splitlines()[0]}")
        return 0
    if args.command == "query":
        for name in (
            _period_kwargs(args).keys()
            - inspect.signature(named_queries()[args.name]).parameters
        ):
            parser.error(f"{args.name} takes no --{name}")
    if args.command == "load" and args.skip_bad and not args.objects:
        parser.error("--skip-bad needs --objects")
    try:
        return args.run(start_session(args.master), args)
    except (convert.BadDeliveryError, SkippedObjectsError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1

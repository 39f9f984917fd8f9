"""Load clinic records through bronze, silver and gold, and report on them."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardlake.jobs import JOBS, JOBS_BY_TOPIC
from wardlake.plans.incremental import compact_table
from wardlake.plans.medallion import MedallionRun
from wardlake.plans.specs import APPOINTMENT_FEED, FeedSpec, apply_config
from wardlake.reports import REPORTS, run_report
from wardlake.session import build_session
from wardlake.sources.datasets import (
    TRIGGER_BYTES_SETTING,
    read_csv,
    read_dataset,
    stream_dataset,
)
from wardlake.sources.warehouse import LAYERS, Warehouse
from wardlake.streaming import (
    billing_match,
    ingest,
    monitors,
    treatment_sessions,
    upsert,
)

EXIT_GATE_FAILED = 3

# Maps each Parquet stream name to its job factory and input datasets.
STREAMS = {
    "bronze": (ingest.land_messages, ["raw_appointments"]),
    "silver": (upsert.maintain_silver, ["raw_appointments"]),
    "department-days": (upsert.maintain_category_days, ["raw_appointments"]),
    "quality": (monitors.monitor_quality, ["appointment_updates"]),
    "waits": (monitors.monitor_waits, ["raw_appointments"]),
    "bill-matches": (billing_match.match_bills, ["raw_appointments", "billing"]),
    "sessions": (treatment_sessions.maintain_sessions, ["treatments"]),
}
CSV_STREAM = "exports"


def _load_feed_and_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[FeedSpec, Warehouse]:
    config = tomllib.loads(args.config.read_text("utf-8")) if args.config else {}
    return apply_config(
        config, APPOINTMENT_FEED, Warehouse(spark, args.warehouse, args.prefix)
    )


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return _load_feed_and_warehouse(spark, args)[1]


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=40)


def _list_jobs(_: argparse.Namespace) -> int:
    """List the jobs."""
    for topic, jobs in JOBS_BY_TOPIC.items():
        print(topic)
        for job in jobs:
            print(f"  {job.__name__:30}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run_layers(args: argparse.Namespace) -> int:
    """Load a delivery through bronze, silver and gold. Exit with code 3 if a quality gate fails."""
    spark = build_session()
    spec, warehouse = _load_feed_and_warehouse(spark, args)
    if args.report_only:
        spec = spec.reporting_only()

    def read_source() -> DataFrame:
        if args.table:
            return spark.table(args.table)
        if args.csv:
            return read_csv(spark, args.csv, args.schema)
        return read_dataset(spark, args.data, spec.dataset)

    run = MedallionRun(warehouse, spec, args.delivery)
    passed = run.attempt(read_source)
    run.log.stored_summary().show(vertical=True, truncate=False)
    return 0 if passed else EXIT_GATE_FAILED


def _run_job(args: argparse.Namespace) -> int:
    """Run one job on a folder of raw datasets."""
    job, spark = JOBS[args.name], build_session()
    options = {}
    if args.warehouse:
        if "warehouse" not in inspect.signature(job).parameters:
            raise SystemExit(
                f"{args.name} keeps no tables; save its result with --output"
            )
        options["warehouse"] = _warehouse(spark, args)
    _write_or_show(job(spark, args.data, **options), args)
    return 0


def _run_report(args: argparse.Namespace) -> int:
    """Generate a report from the stored silver tables."""
    _write_or_show(run_report(args.name, _warehouse(build_session(), args)), args)
    return 0


def _run_sql(args: argparse.Namespace) -> int:
    """Run a SQL statement against the warehouse tables."""
    spark = build_session()
    _warehouse(spark, args).open_tables()
    _write_or_show(spark.sql(args.statement), args)
    return 0


def _compact(args: argparse.Namespace) -> int:
    """Compact a table by applying its merged changes and combining small files."""
    compact_table(_warehouse(build_session(), args).table(args.layer, args.table))
    return 0


def _run_stream(args: argparse.Namespace) -> int:
    """Run a streaming job that updates a table as files arrive in a folder."""
    spark = build_session()
    warehouse = _warehouse(spark, args)
    if args.max_bytes:
        spark.conf.set(TRIGGER_BYTES_SETTING, args.max_bytes)
    if args.name == CSV_STREAM:
        job = ingest.ingest_exports(args.data, warehouse)
    else:
        make_job, datasets = STREAMS[args.name]
        job = make_job(
            *[stream_dataset(spark, args.data, name) for name in datasets], warehouse
        )
    if args.every:
        job.run(processingTime=args.every)
    else:
        job.catch_up()
    return 0


def _add_warehouse_args(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--warehouse", required=required, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--prefix", default="hospital", help="how the database names begin"
    )
    parser.add_argument(
        "--config", type=Path, help="a TOML file that names databases or a feed"
    )


def _add_output_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, action) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list_jobs)

    run = add_command("run", _run_layers)
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="a folder of raw datasets")
    source.add_argument("--table", help="a raw table in the catalog")
    source.add_argument("--csv", help="CSV files with a header")
    run.add_argument(
        "--schema", help="the columns of the CSV files, as in 'id bigint, ...'"
    )
    run.add_argument(
        "--delivery", help="a name under which a broken run can be resumed"
    )
    run.add_argument(
        "--report-only", action="store_true", help="go on after a failed gate"
    )
    _add_warehouse_args(run)

    job = add_command("job", _run_job)
    job.add_argument("name", choices=JOBS, metavar="name", help="see the list command")
    job.add_argument("--data", required=True, help="a folder of raw datasets")
    _add_warehouse_args(job, required=False)
    _add_output_args(job)

    report = add_command("report", _run_report)
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    _add_warehouse_args(report)
    _add_output_args(report)

    sql = add_command("sql", _run_sql)
    sql.add_argument("statement")
    _add_warehouse_args(sql)
    _add_output_args(sql)

    compact = add_command("compact", _compact)
    compact.add_argument("layer", choices=LAYERS)
    compact.add_argument("table")
    _add_warehouse_args(compact)

    stream = add_command("stream", _run_stream)
    stream.add_argument("name", choices=[*STREAMS, CSV_STREAM])
    stream.add_argument(
        "--data", required=True, help="a folder of datasets, or of CSV exports"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, as in '1 minute'"
    )
    stream.add_argument(
        "--max-bytes", type=int, help="the most input for one micro-batch"
    )
    _add_warehouse_args(stream)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardlake").setLevel(logging.INFO)
    return args.action(args)

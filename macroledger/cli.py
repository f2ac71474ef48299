"""Command-line interface for scheduled and manual runs."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from macroledger.catalog import Catalog
from macroledger.jobs import all_jobs
from macroledger.plans.etl.raw_layer import load_snapshots
from macroledger.plans.etl.runs import run_pipeline
from macroledger.plans.etl.upkeep import repair, revise
from macroledger.plans.reports.definitions import publish
from macroledger.session import build_session
from macroledger.sources.files import Folder, materialize
from macroledger.sources.inputs import read_input, stream_input
from macroledger.sources.warehouse import Warehouse
from macroledger.streaming.ingest import incremental_refresh

log = logging.getLogger(__name__)

# Job parameters that can be set from the CLI, mapped to their flags.
JOB_OPTIONS = {
    "output_dir": "--output-dir",
    "date_start": "--start",
    "date_end": "--end",
    "as_of": "--as-of",
}


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_warehouse(args: argparse.Namespace) -> Warehouse:
    spark = _get_spark_session()
    return Warehouse(
        Folder(spark, args.warehouse), Catalog.read(spark, args.data), args.database
    )


def _run_pipeline_with_report(args: argparse.Namespace) -> dict:
    warehouse = _build_warehouse(args)
    payloads = read_input(warehouse.spark, args.data, "payloads")
    result = run_pipeline(
        payloads, warehouse, args.start, args.end, every_response=args.every_response
    ).or_raise()
    report = warehouse.new_report()
    outcomes = materialize(result.outcomes, report)
    return {
        "status": result.status,
        "message": result.message,
        "responses": dict(outcomes.groupBy("status").count().collect()),
        "new_rows": result.appended.count(),
        "report": report.path,
    }


def _run(args: argparse.Namespace) -> int:
    try:
        report = _run_pipeline_with_report(args)
    except Exception as exc:
        log.exception("The run failed")
        report = {"status": "error", "message": str(exc)}
    print(json.dumps(report))
    return 0 if report["status"] == "ok" else 1


def _publish(args: argparse.Namespace) -> None:
    if not args.database:
        raise SystemExit("publish needs --database")
    publish(_build_warehouse(args))


def _refresh(args: argparse.Namespace) -> None:
    warehouse = _build_warehouse(args)
    payloads = stream_input(
        warehouse.spark, args.data, "payloads", args.files_per_batch
    )
    incremental_refresh(payloads, warehouse)


def _restore(args: argparse.Namespace) -> None:
    warehouse = _build_warehouse(args)
    load_snapshots(Folder(warehouse.spark, args.raw), warehouse)


def _revise(args: argparse.Namespace) -> None:
    warehouse = _build_warehouse(args)
    revise(warehouse, read_input(warehouse.spark, args.data, "observations"))


def _run_job(args: argparse.Namespace) -> None:
    job = all_jobs()[args.name]
    options = {name: getattr(args, name) for name in JOB_OPTIONS if getattr(args, name)}
    for name in options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{args.name} does not take {JOB_OPTIONS[name]}")
    result = job(_get_spark_session(), args.data, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    warehouse_parser = argparse.ArgumentParser(add_help=False, parents=[data_parser])
    warehouse_parser.add_argument(
        "--warehouse",
        required=True,
        help="the folder of the curated tables and the raw layer",
    )
    warehouse_parser.add_argument(
        "--database", help="the SQL database in which the tables are registered"
    )

    parser = argparse.ArgumentParser(
        prog="macroledger", description="Economic indicator series on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    run = add_command(
        "run", _run, "load the newest response of every series", warehouse_parser
    )
    run.add_argument(
        "--start",
        type=date.fromisoformat,
        help="the first date to load (default: 2015-01-01)",
    )
    run.add_argument(
        "--end", type=date.fromisoformat, help="the last date to load (default: today)"
    )
    run.add_argument(
        "--every-response",
        action="store_true",
        help="load all responses, in order of arrival",
    )
    refresh = add_command(
        "refresh",
        _refresh,
        "load the responses that have landed since the last refresh",
        warehouse_parser,
    )
    refresh.add_argument(
        "--files-per-batch",
        type=int,
        help="default: as many as suit the size of the cluster",
    )
    restore = add_command(
        "restore",
        _restore,
        "rebuild the tables from the snapshots of earlier runs",
        warehouse_parser,
    )
    restore.add_argument(
        "--raw", required=True, help="the raw layer that holds the snapshots"
    )
    add_command(
        "repair",
        lambda args: repair(_build_warehouse(args)),
        "recompute the tables' measures",
        warehouse_parser,
    )
    add_command(
        "revise",
        _revise,
        "merge revised and backfilled observations into the tables",
        warehouse_parser,
    )
    add_command(
        "publish", _publish, "create or replace the dashboard's views", warehouse_parser
    )
    job = add_command("job", _run_job, "run one of the ready-made jobs", data_parser)
    job.add_argument("name", choices=all_jobs(), metavar="name")
    job.add_argument(
        "--output-dir",
        help="where the job keeps its own tables (default: a new shared folder)",
    )
    job.add_argument(
        "--start",
        dest="date_start",
        type=date.fromisoformat,
        help="the first date to load",
    )
    job.add_argument(
        "--end",
        dest="date_end",
        type=date.fromisoformat,
        help="the last date to load (default: today)",
    )
    job.add_argument(
        "--as-of", type=date.fromisoformat, help="the day to report on (default: today)"
    )
    job.add_argument(
        "--save",
        help="a new folder for the result, as Parquet (default: show its first rows)",
    )
    add_command("list", _list_jobs, "list the ready-made jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("macroledger").setLevel(logging.INFO)
    return args.action(args) or 0

"""Command-line interface: ``python -m accrue`` or ``spark-submit accrue/__main__.py``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from accrue.catalog import discover_jobs
from accrue.operators.forest import PRODUCTION_MODEL_NAME
from accrue.periods import Period, RunCalendar
from accrue.plans.daily_run import full_estimation_run
from accrue.plans.reports.extract import land_sources
from accrue.plans.reports.revenue import REPORT
from accrue.sources.jdbc import Database
from accrue.sources.origins import StaleOutputError
from accrue.sources.tables import SchemaError
from accrue.sources.warehouse import Warehouse

RESULTS_DIR = "results"


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("accrue").setLevel(logging.INFO)
    try:
        options.command(options)
    except (SchemaError, StaleOutputError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="accrue", description="Estimate late-arriving revenue."
    )
    subparsers = parser.add_subparsers(required=True)
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--run-date", required=True, type=date.fromisoformat, help="YYYY-MM-DD"
    )
    common.add_argument("--input", required=True, help="folder of the source tables")
    common.add_argument("--output", required=True, help="folder for tables and models")

    run = subparsers.add_parser(
        "run", parents=[common], help="do or resume the whole daily run"
    )
    run.add_argument("--view", help="also publish the report as this catalog view")
    run.set_defaults(command=_run_pipeline)

    job = subparsers.add_parser(
        "job", parents=[common], help="run one job and store its result"
    )
    job.add_argument("name", choices=sorted(discover_jobs()), metavar="NAME")
    job.add_argument(
        "--every", help="keep a stream running at this interval, like '5 minutes'"
    )
    job.add_argument("--forest", help="name of the stored forest to score with")
    job.set_defaults(command=_run_job)

    extract = subparsers.add_parser(
        "extract", help="copy the sources out of a SQL database"
    )
    extract.add_argument(
        "--connection", required=True, type=Path, help="JSON file of JDBC options"
    )
    extract.add_argument(
        "--first", required=True, type=date.fromisoformat, help="first day"
    )
    extract.add_argument(
        "--last", required=True, type=date.fromisoformat, help="last day"
    )
    extract.add_argument("--readers", type=int, default=8, help="connections at once")
    extract.add_argument(
        "--output", required=True, help="new folder for the source tables"
    )
    extract.set_defaults(command=_run_extract)

    subparsers.add_parser("list", help="name the jobs").set_defaults(command=_list_jobs)
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("accrue").getOrCreate()


def _run_pipeline(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    calendar = RunCalendar(options.run_date)
    stages_df = full_estimation_run(spark, options.input, calendar, options.output)
    if options.view:
        Warehouse(spark, options.output).replace_lasting_view(REPORT, options.view)
    stages_df.orderBy("position").show(truncate=False)


def _run_job(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.name]
    job_params = inspect.signature(job).parameters
    if options.every and "every" not in job_params:
        raise SystemExit(
            f"accrue: {options.name} is not a stream, so --every does not apply"
        )
    if options.forest and "forest" not in job_params:
        raise SystemExit(f"accrue: {options.name} does not load a forest by name")
    kwargs = {
        "calendar": RunCalendar(options.run_date),
        "output_dir": options.output,
        "every": options.every,
        "forest": options.forest or PRODUCTION_MODEL_NAME,
    }
    spark = _get_spark_session()
    result_df = job(
        spark,
        options.input,
        **{key: kwargs[key] for key in kwargs if key in job_params},
    )
    warehouse = Warehouse(spark, options.output)
    table_name = f"{RESULTS_DIR}/{options.name}"
    warehouse.replace(table_name, result_df)
    warehouse.read(table_name).show()
    print("stored in", *warehouse.folders(table_name))


def _run_extract(options: argparse.Namespace) -> None:
    jdbc_options = json.loads(options.connection.read_text(encoding="utf-8"))
    database = Database(jdbc_options.pop("url"), jdbc_options)
    period = Period(options.first, options.last)
    land_sources(
        _get_spark_session(), database, options.output, period, options.readers
    )


def _list_jobs(_: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0]
        for name, job in discover_jobs().items()
    }
    print(
        "\n".join(
            f"{name:32}{summary}".replace("``", "")
            for name, summary in summaries.items()
        )
    )

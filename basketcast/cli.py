"""Build purchase-propensity features, labels, models and scores from loyalty-card data."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketcast.config import Settings
from basketcast.jobs import discover_jobs, parameters, get_job_summary
from basketcast.models.purchase import TRAINING_PERIODS
from basketcast.operators.windows import SNAPSHOT_DAYS
from basketcast.plans.feature_run import build_features
from basketcast.plans.preparation import prepare
from basketcast.plans.scoring_run import score_daily
from basketcast.session import build_session
from basketcast.sources.warehouse import Warehouse


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--storage", required=True, help="shared folder for tables and models"
    )
    common.add_argument(
        "--database", default=Settings.database, help="default: %(default)s"
    )
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    common.add_argument(
        "--show", type=int, default=20, metavar="N", help="result rows to print"
    )

    parser = argparse.ArgumentParser(prog="basketcast", description=__doc__)
    add_command = parser.add_subparsers(dest="command", required=True).add_parser
    add_command("list", help="list the jobs")

    prepare_parser = add_command(
        "prepare", parents=[common], help="load the eight CSV files into the database"
    )
    prepare_parser.add_argument("csv_dir")
    prepare_parser.add_argument(
        "--reset", action="store_true", help="drop the whole database first"
    )

    features_parser = add_command(
        "features", parents=[common], help="fill the feature table from the database"
    )
    features_parser.add_argument(
        "--days", type=int, default=SNAPSHOT_DAYS, help="default: %(default)s"
    )

    score_parser = add_command(
        "score", parents=[common], help="go from CSV files to scores"
    )
    score_parser.add_argument("csv_dir")

    run_parser = add_command("run", parents=[common], help="run one job")
    run_parser.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="see the list command"
    )
    run_parser.add_argument(
        "--data", metavar="DIR", help="raw Parquet tables; default: the database"
    )
    run_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="one day to label or snapshot"
    )
    run_parser.add_argument(
        "--save-as", metavar="TABLE", help="store the job's result as this table"
    )
    for subparser in (score_parser, run_parser):
        subparser.add_argument(
            "--training-periods",
            type=int,
            default=TRAINING_PERIODS,
            metavar="N",
            help="closed periods that a purchase model learns from; default: %(default)s",
        )
    return parser


def _run_job(
    spark: SparkSession, settings: Settings, arguments: argparse.Namespace
) -> DataFrame:
    if arguments.command == "prepare":
        return prepare(spark, settings, arguments.csv_dir, arguments.reset)
    if arguments.command == "features":
        return build_features(spark, settings, arguments.days)
    if arguments.command == "score":
        return score_daily(
            spark, settings, arguments.csv_dir, arguments.training_periods
        )
    warehouse = Warehouse(spark, settings)
    job = discover_jobs()[arguments.job]
    available_kwargs = {
        "warehouse": warehouse,
        "as_of": arguments.as_of,
        "training_periods": arguments.training_periods,
    }
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in parameters(job)
    }
    result = job(spark, arguments.data or warehouse.folder, **job_kwargs)
    return warehouse.replace(arguments.save_as, result) if arguments.save_as else result


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:30}{get_job_summary(job)}")
        return
    if getattr(arguments, "as_of", None) and "as_of" not in parameters(
        discover_jobs()[arguments.job]
    ):
        parser.error(f"{arguments.job} does not take --as-of")
    try:
        settings = Settings(arguments.storage, arguments.database)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = _run_job(build_session(arguments.master), settings, arguments)
    result.show(arguments.show, truncate=40)

"""Command-line interface for running the prediction pipeline, running other jobs and inspecting output directories."""

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from panelmend.jobs import find_jobs, run_job
from panelmend.plans.deliveries import report_files
from panelmend.plans.modelling import score_delivery
from panelmend.plans.schema import CONTINUOUS_FEATURES, RAW_HEADERS
from panelmend.plans.staged_run import STAGES, StagedRun
from panelmend.session import get_or_create_session
from panelmend.sources.csv_folder import CsvFolder
from panelmend.sources.store import Store


def main(arguments: Sequence[str] | None = None) -> int:
    command = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("panelmend").setLevel(logging.INFO)
    try:
        command.action(get_or_create_session(), command)
    except (FileExistsError, FileNotFoundError, RuntimeError, ValueError) as error:
        print(f"panelmend: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="panelmend", description="Clean and classify monthly credit records."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    validate = commands.add_parser(
        "validate", help="report each file of a delivery as accepted or refused"
    )
    validate.add_argument("input_dir")
    validate.set_defaults(action=_validate)

    run = commands.add_parser(
        "run", help="load, clean, train and predict, replacing earlier results"
    )
    run.add_argument("input_dir")
    resume = commands.add_parser(
        "resume",
        help="do the stages that an earlier run left unfinished, with its options",
    )
    resume.set_defaults(input_dir=None)
    for subparser in (run, resume):
        subparser.add_argument("output_dir")
        subparser.add_argument(
            "--until", choices=STAGES, default=STAGES[-1], help="the last stage to do"
        )
        subparser.add_argument("--epochs", type=int)
        subparser.add_argument(
            "--numeric-features",
            action="store_const",
            const=CONTINUOUS_FEATURES,
            help="train on the scaled numeric fields too",
        )
        subparser.set_defaults(action=_run_stages)

    score = commands.add_parser(
        "score", help="predict for a new delivery with the model of an earlier run"
    )
    for name in ("input_dir", "model_dir", "output_dir"):
        score.add_argument(name)
    score.set_defaults(action=_score)

    status = commands.add_parser(
        "status",
        help="print the contents, finished stages and metrics of an output folder",
    )
    status.add_argument("output_dir")
    status.set_defaults(action=_status)

    unused = commands.add_parser(
        "unused", help="list the folders of earlier versions, which are safe to remove"
    )
    unused.add_argument("output_dir")
    unused.set_defaults(action=_unused)

    job_command = commands.add_parser(
        "job", help="run a job on a folder of Parquet tables; 'job --help' lists them"
    )
    job_subparsers = job_command.add_subparsers(metavar="NAME", required=True)
    for name, job in find_jobs().items():
        job_parser = job_subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        job_parser.add_argument("data_dir")
        job_parser.add_argument("output_dir")
        job_parser.set_defaults(action=_run_job, job=job)
    return parser


def _validate(spark: SparkSession, command: argparse.Namespace) -> None:
    report_files(CsvFolder(spark, command.input_dir, RAW_HEADERS).validate())


def _run_stages(spark: SparkSession, command: argparse.Namespace) -> None:
    run = StagedRun(
        spark,
        command.output_dir,
        command.input_dir,
        continuous=command.numeric_features,
    )
    if command.epochs is not None:
        run.options = replace(run.options, epochs=command.epochs)
    if command.input_dir is not None:
        run.run_stage(STAGES[0])
    run.resume(command.until)


def _score(spark: SparkSession, command: argparse.Namespace) -> None:
    score_delivery(spark, command.input_dir, command.model_dir, command.output_dir)


def _status(spark: SparkSession, command: argparse.Namespace) -> None:
    snapshot = Store(spark, command.output_dir).snapshot()
    print(
        json.dumps(
            {
                "version": snapshot.version,
                "contents": snapshot.contents(),
                **snapshot.notes,
            },
            indent=2,
        )
    )


def _unused(spark: SparkSession, command: argparse.Namespace) -> None:
    for folder in Store(spark, command.output_dir).snapshot().unused_folders():
        print(folder)


def _run_job(spark: SparkSession, command: argparse.Namespace) -> None:
    result_df = run_job(command.job, spark, command.data_dir, command.output_dir)
    print(
        f"{command.job.__name__} gave {result_df.count()} rows; see 'panelmend status {command.output_dir}'"
    )

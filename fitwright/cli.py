"""CLI: ``python -m fitwright <job> <input> [options]``. Options are derived from each job's function signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fitwright.errors import LostProgress, NotEnoughData
from fitwright.plans import (
    clustering,
    flood,
    intents,
    projection,
    rasters,
    recommender,
    regression,
    text,
    trees,
)
from fitwright.session import build_session
from fitwright.sources.releases import publish_table
from fitwright.streaming import chat, exams, imagery, points, ratings

_BATCH_MODULES = (
    flood,
    rasters,
    recommender,
    intents,
    text,
    trees,
    regression,
    clustering,
    projection,
)
_STREAMING_MODULES = imagery, ratings, chat, exams, points


def get_jobs() -> dict[str, Callable]:
    """Return all batch and streaming jobs, keyed by name."""
    return {
        job.__name__: job
        for module in (*_BATCH_MODULES, *_STREAMING_MODULES)
        for job in module.JOBS
    }


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, help="a path or URI")
        return
    arg_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    options = {
        "type": arg_type,
        "help": None if parameter.default is None else "default: %(default)s",
    }
    if arg_type is bool:
        options = {"action": argparse.BooleanOptionalAction}
    elif arg_type is DataFrame:
        options = {"help": "the location of a Parquet table"}
    elif typing.get_origin(parameter.annotation) is Sequence:
        options["nargs"] = "+"
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}", default=parameter.default, **options
    )


def _build_parser(offered: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fitwright", description="Machine learning as Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in offered.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
        alias = (
            []
            if any(parameter.name == "output" for parameter in parameters)
            else ["--output"]
        )
        subparser.add_argument(
            "--result", *alias, help="where to publish the table that the job returns"
        )
    return parser


def main(
    arguments: Sequence[str] | None = None,
    offered: dict[str, Callable] | None = None,
    settings: dict[str, str] | None = None,
) -> None:
    """Run the selected job from ``offered`` (default: ``get_jobs()``) and show the first rows of its result.

    ``settings`` is extra Spark configuration for those jobs, applied only when a new session is created.
    """
    offered = offered or get_jobs()
    options = vars(_build_parser(offered).parse_args(arguments))
    job = offered[options.pop("job")]
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fitwright").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session(settings=settings)
    result_location = options.pop("result")
    if options.get("manifest"):
        options["manifest"] = spark.read.parquet(options["manifest"])
    try:
        result_df = job(spark, **options)
    except (NotEnoughData, LostProgress, FileNotFoundError) as error:
        raise SystemExit(f"fitwright: {error}") from error
    if result_df is None:
        return
    if result_location:
        result_df = publish_table(result_df, result_location, "result")
    result_df.show(truncate=60)

"""Command-line interface: ``python -m fitloom JOB --input DATA_DIR --output OUTPUT_DIR``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from fitloom import plans, storage, streaming
from fitloom.plans.files.raw import load_raw_files
from fitloom.plans.files.wide_study import study_wide_csv
from fitloom.session import build_session
from fitloom.sources.outputs import OutputFolder

JOB_PACKAGES = (plans, streaming)
# These jobs take a path to raw files instead of a directory of tables.
FILE_JOBS = (load_raw_files, study_wide_csv)


def discover_jobs(
    packages: Sequence[ModuleType] = JOB_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions listed in ``__all__`` by the given packages or modules and their submodules, by name."""
    jobs = {}
    for package in packages:
        submodules = pkgutil.walk_packages(
            getattr(package, "__path__", []), f"{package.__name__}."
        )
        for module in [
            package,
            *(importlib.import_module(module_info.name) for module_info in submodules),
        ]:
            jobs |= {
                name: getattr(module, name) for name in getattr(module, "__all__", ())
            }
    return jobs


def run_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    data_dir: str,
    output_dir: str,
    **job_kwargs: float,
) -> DataFrame:
    """Run a job and write the returned DataFrame to ``result``, alongside the job's other outputs."""
    output_kwargs = (
        {"output_dir": output_dir}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    return OutputFolder(spark, output_dir).write_table(
        "result", job(spark, data_dir, **output_kwargs, **job_kwargs)
    )


def build_parser(
    packages: Sequence[ModuleType] = JOB_PACKAGES,
) -> argparse.ArgumentParser:
    """Build one subcommand per job, with its docstring as help and an option per int, float or str parameter."""
    parser = argparse.ArgumentParser(
        prog="fitloom", description="Run one job over Parquet tables or raw files."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    file_jobs = {job.__name__: job for job in FILE_JOBS if plans in packages}
    for name, job in sorted((discover_jobs(packages) | file_jobs).items()):
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        input_help = (
            "file, folder or glob"
            if name in file_jobs
            else "folder with a <table>.parquet per table"
        )
        subparser.add_argument(
            "--input", dest="data_dir", required=True, help=input_help
        )
        subparser.add_argument(
            "--output",
            dest="output_dir",
            required=True,
            help="folder to write to, or to resume in",
        )
        subparser.add_argument(
            "--master", help="Spark master URL, unless spark-submit sets one"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            if arg_type := {"int": int, "float": float, "str": str}.get(
                param.annotation
            ):
                flag = "--" + param.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    type=arg_type,
                    default=param.default,
                    help="default: %(default)s",
                )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = JOB_PACKAGES
) -> None:
    """Run the job named on the command line and show the first rows of its result."""
    options = vars(build_parser(packages).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with build_session(options.pop("master")) as spark:
        try:
            run_job(spark, **options).show(truncate=40)
        finally:
            storage.clear_scratch(spark)

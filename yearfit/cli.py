"""Command-line interface: run any job on a directory of song tables, or the text jobs on arbitrary files.

Each job's subcommand, options and help text are generated from its function's signature and docstring.
"""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from yearfit import plans, streaming
from yearfit.plans import ingest, text_files
from yearfit.sources.lines import SONG_LINE_FORMAT, LineFormat, infer_feature_count

Job = Callable[..., DataFrame]

_FILE_JOBS = (
    ingest.ingest_files,
    text_files.profile_file,
    text_files.histogram_of_file,
    text_files.evaluate_files,
    text_files.evaluate_files_scaled,
    text_files.predict_file,
    text_files.report_on_files,
)

_OPTION_HELP = {
    "data_dir": "folder that holds the song tables",
    "train_path": "training text file, or a folder of them",
    "test_path": "held-out text file, or a folder of them",
    "output": "where the job keeps its tables or its model",
    "interval": "keep running with this trigger interval, such as '1 minute', instead of ending when caught up",
}


def _discover_table_jobs() -> Iterator[Job]:
    """Yield the public functions in the job modules whose first two parameters are ``spark, data_dir``."""
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_public_member = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_member and list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]:
                    yield function


TABLE_JOBS = {job.__name__: job for job in _discover_table_jobs()}
JOBS = {job.__name__: job for job in _FILE_JOBS} | TABLE_JOBS


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print its result or write it as Parquet. Invalid input exits with a message, not a traceback."""
    options = vars(_build_parser().parse_args(argv))
    job_name = options.pop("job")
    result_path = options.pop("result")
    num_rows = options.pop("show")
    spark = SparkSession.builder.appName(f"yearfit {job_name}").getOrCreate()
    try:
        result = JOBS[job_name](spark, **_with_line_format(spark, **options))
        if result_path:
            result.write.parquet(result_path)
        else:
            result.orderBy(result.columns[:3]).show(num_rows, truncate=60)
    except (ValueError, ArithmeticError, PySparkException) as error:
        raise SystemExit(f"yearfit {job_name}: {error}") from error


def _with_line_format(spark: SparkSession, **options) -> dict:
    """Return the options with ``width``, ``sep`` and ``strict``, if present, combined into a single ``fmt`` option."""
    if "width" in options:
        width = options.pop("width")
        fmt = LineFormat(sep=options.pop("sep"), strict=options.pop("strict"))
        if width is None:
            width = infer_feature_count(spark, options["train_path"], fmt.sep)
        options["fmt"] = replace(fmt, width=width)
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="yearfit", description="Profile songs and model their release years."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(command, parameter)
        command.add_argument(
            "--result",
            metavar="PATH",
            help="write the result here as Parquet instead of printing it",
        )
        command.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=200,
            help="rows to print (default: 200)",
        )
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name, default = parameter.name, parameter.default
    if isinstance(default, LineFormat):
        command.add_argument(
            "--width",
            type=int,
            help="features per line (default: as in most training lines)",
        )
        command.add_argument(
            "--sep",
            default=SONG_LINE_FORMAT.sep,
            help="field separator (default: '%(default)s')",
        )
        command.add_argument(
            "--strict", action="store_true", help="fail on any invalid line"
        )
    elif default is parameter.empty:
        command.add_argument(name, help=_OPTION_HELP[name])
    else:
        arg_type = str if default is None else type(default)
        help_text = _OPTION_HELP.get(name, "default: %(default)s")
        command.add_argument(
            f"--{name.replace('_', '-')}",
            type=arg_type,
            default=default,
            help=help_text,
        )

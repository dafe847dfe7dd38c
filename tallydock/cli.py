"""Command-line interface: ``python -m tallydock <job> [options]``."""

import argparse
import inspect
import json
import os
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from tallydock.plans import archive, maintenance, provider_files
from tallydock.plans.analysis import identity, lifecycle, market, quality, stock
from tallydock.plans.intake import (
    configuration,
    folder_checks,
    folders,
    mail,
    mail_checks,
    tracking,
)
from tallydock.plans.report import exports, weekly
from tallydock.plans.report.database import export_query, extract_load_totals
from tallydock.plans.retail import checks as retail_checks
from tallydock.plans.retail import folders as retail_folders
from tallydock.plans.retail import load as retail_load
from tallydock.plans.retail import resume
from tallydock.plans.sheets import cells, workbooks
from tallydock.plans.sheets.folders import tidy_folders
from tallydock.plans.video import checks as video_checks
from tallydock.plans.video import folders as video_folders
from tallydock.plans.video import from_intake
from tallydock.plans.video import load as video_load
from tallydock.plans.video.database import stage_vod_in_database
from tallydock.runtime.scratch import discarding_scratch
from tallydock.runtime.session import build_session
from tallydock.sources.database import Database
from tallydock.streaming import intake, loads, mail_folder, store_sales
from tallydock.streaming.runner import DEFAULT_STREAM_OPTIONS, Pace

_JOB_MODULES = (
    folders,
    mail,
    folder_checks,
    mail_checks,
    configuration,
    tracking,
    workbooks,
    cells,
    provider_files,
    retail_load,
    retail_folders,
    resume,
    retail_checks,
    video_load,
    video_folders,
    from_intake,
    video_checks,
    archive,
    maintenance,
    weekly,
    exports,
    market,
    lifecycle,
    quality,
    identity,
    stock,
    intake,
    mail_folder,
    loads,
    store_sales,
)
# Registered explicitly because they require a database or take no input tables.
_OTHER_JOBS = (tidy_folders, export_query, extract_load_totals, stage_vod_in_database)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``(spark, tables_dir)``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "tables_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then show the first rows of its result or write the full result to Parquet."""
    options = vars(_build_parser().parse_args(argv))
    job, master, result_path = (
        options.pop(name) for name in ("job", "master", "result")
    )
    if "url" in options:
        options["database"] = _build_database_config(
            *(
                options.pop(name)
                for name in ("url", "property", "password", "connections")
            )
        )
    spark = build_session(master)
    with discarding_scratch(spark):
        result_df = job(spark, **options)
        if result_path:
            result_df.write.parquet(result_path)
        else:
            result_df.show()


def _get_job_options() -> dict[str, tuple[str, dict]]:
    """Map each simple job parameter to its CLI flag and ``add_argument`` keyword arguments."""
    today = date.today()
    return {
        "tables_dir": ("--tables", {"help": "folder of the input tables"}),
        "output_root": (
            "--output",
            {
                "required": True,
                "help": "folder of the job's tables; reuse it between runs",
            },
        ),
        "drive_root": (
            "--drive",
            {"help": "folder that the paths of the real folders start from"},
        ),
        "folders": (
            "--folders",
            {"help": "CSV file with a header, and a line for each folder to read"},
        ),
        "ledger_root": (
            "--ledgers",
            {"help": "folder with a subfolder of ledger files for each provider"},
        ),
        "mail_folder": ("--mail", {"help": "folder of .eml files"}),
        "sql_file": ("--sql", {"help": "file with the SELECT statement"}),
        "split_by": (
            "--split-by",
            {"help": "integer column whose ranges the connections share"},
        ),
        "bounds_table": (
            "--bounds-table",
            {"help": "table to take that column's range from"},
        ),
        "table": ("--table", {"help": "the database's staging table"}),
        "import_statement": (
            "--import-statement",
            {"help": "what the database runs once all rows are in"},
        ),
        "compression": (
            "--compression",
            {"default": argparse.SUPPRESS, "help": "gzip (default) or none"},
        ),
        "run_date": (
            "--run-date",
            {"type": date.fromisoformat, "default": today, "help": "default: today"},
        ),
        "run_dates": (
            "--run-date",
            {"type": date.fromisoformat, "nargs": "+", "default": [today]},
        ),
        "run_time": (
            "--run-time",
            {
                "type": datetime.fromisoformat,
                "default": datetime.now(),
                "help": "default: now",
            },
        ),
        "retake_changed": (
            "--retake-changed",
            {"action": "store_true", "help": "take changed files again"},
        ),
        "convert_workbooks": (
            "--convert-workbooks",
            {"action": "store_true", "help": "also load Excel files"},
        ),
        "kept_currency": (
            "--kept-currency",
            {"default": argparse.SUPPRESS, "help": "sources booked in it keep it"},
        ),
        "drop_zeros": (
            "--drop-zeros",
            {"action": "store_true", "help": "do not stage records without sales"},
        ),
        "sheets": (
            "--sheets",
            {"nargs": "+", "default": argparse.SUPPRESS, "help": "the sheets to read"},
        ),
        "header_row": (
            "--header-row",
            {"type": int, "default": argparse.SUPPRESS, "help": "row of the headings"},
        ),
        "runs": ("--runs", {"type": int, "help": "stop after this many restarts"}),
        "pace": (
            "--every",
            {
                "type": Pace,
                "default": DEFAULT_STREAM_OPTIONS,
                "help": "keep running, e.g. '5 minutes'",
            },
        ),
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallydock", description="Run one intake, load or report job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    options = _get_job_options()
    for job in (*jobs().values(), *_OTHER_JOBS):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--result", help="save the returned rows to this new Parquet folder"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in options:
                flag, flag_kwargs = options[parameter.name]
                default_kwargs = {"required": parameter.default is parameter.empty}
                subparser.add_argument(
                    flag, dest=parameter.name, **default_kwargs | flag_kwargs
                )
            elif parameter.name == "database":
                _add_database_flags(subparser)
            elif is_dataclass(parameter.default):
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=partial(_overridden, parameter.default),
                    default=parameter.default,
                    help=f"JSON file with the fields of {type(parameter.default).__name__} to change",
                )
    return parser


def _add_database_flags(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--url", required=True, help="JDBC URL of the database")
    parser.add_argument(
        "--property",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as user=reports",
    )
    parser.add_argument(
        "--password-env",
        dest="password",
        type=_secret,
        help="variable that holds the password",
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="the most to open at once",
    )


def _secret(variable: str) -> str:
    if variable not in os.environ:
        raise argparse.ArgumentTypeError(f"the environment has no variable {variable}")
    return os.environ[variable]


def _build_database_config(
    url: str, property_args: list[str], password: str | None, max_connections: int
) -> Database:
    properties = dict(arg.partition("=")[::2] for arg in property_args)
    return Database(
        url,
        properties | ({} if password is None else {"password": password}),
        max_connections,
    )


def _overridden[Settings](defaults: Settings, path: str) -> Settings:
    try:
        return replace(defaults, **json.loads(Path(path).read_text("utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error

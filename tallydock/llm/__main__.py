"""Command-line interface: ``python -m tallydock.llm <job> --tables <folder> [--result <folder>]``."""

import argparse
import inspect
from collections.abc import Sequence

from tallydock.llm import queries
from tallydock.runtime.scratch import discarding_scratch
from tallydock.runtime.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run an operator on its input table, then show the first rows or write the full result to Parquet."""
    parser = argparse.ArgumentParser(
        prog="tallydock.llm", description="Run one corpus job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__:
            subparser = subparsers.add_parser(name, help=inspect.getdoc(job))
            subparser.set_defaults(job=job)
            subparser.add_argument(
                "--tables", required=True, help="folder of the corpus tables"
            )
            subparser.add_argument(
                "--master", help="Spark master, unless spark-submit sets it"
            )
            subparser.add_argument(
                "--result", help="save the returned rows to this new Parquet folder"
            )
            if "output_root" in inspect.signature(job).parameters:
                subparser.add_argument(
                    "--output",
                    dest="output_root",
                    required=True,
                    help="folder of the job's files",
                )
    options = vars(parser.parse_args(argv))
    job, tables_dir, master, result_path = (
        options.pop(name) for name in ("job", "tables", "master", "result")
    )
    spark = build_session(master)
    with discarding_scratch(spark):
        result_df = job(spark, tables_dir, **options)
        if result_path:
            result_df.write.parquet(result_path)
        else:
            result_df.show()


if __name__ == "__main__":
    main()

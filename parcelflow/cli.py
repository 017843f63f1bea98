"""Command-line interface: `python -m parcelflow JOB DATA_DIR [options]`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from parcelflow.jobs import Job, all_jobs
from parcelflow.settings import build_session
from parcelflow.sources.csv_files import csv_writer

_OPTION_HELP = {
    "output_dir": "folder for the job's tables and reports",
    "source": "the table to work on, as Parquet or CSV, such as the previous stage's",
    "month": "the month, as yyyyMM",
    "first_month": "the first month covered, as yyyyMM",
    "last_month": "the last month covered, as yyyyMM",
    "file_prefix": "text in front of Listing and Sold in the names of the monthly files",
    "rates": "weekly mortgage rates, as a table or a two-column CSV file",
    "districts": "school districts, as a table or a GeoJSON file",
    "districts_by_key": "give a row the districts of all rows with its listing key",
    "page_files": "folder of pages saved as JSON files, to use instead of the feed_pages table",
    "date_formats": "Spark datetime patterns to try on dates that are not ISO",
    "csv": "also write every table as CSV under the feed's field names",
    "account": "also report the filled cells and code points of each input column",
    "reach": "how many interquartile ranges beyond a quartile a value may lie",
}


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="folder that holds the input tables or files")
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        option = f"--{name.replace('_', '-')}"
        default = parameter.default
        help_text = _OPTION_HELP.get(name, "")
        if name == "output_dir":
            parser.add_argument(option, required=True, help=help_text)
        elif default is False:
            parser.add_argument(option, action="store_true", help=help_text)
        elif default == ():
            parser.add_argument(option, nargs="+", default=default, help=help_text)
        elif default in (None, ""):
            parser.add_argument(option, default=default, help=help_text)
        else:
            help_text += f" (default: {default})"
            parser.add_argument(
                option, default=default, type=type(default), help=help_text
            )
    parser.add_argument(
        "--save", metavar="PATH", help="write the whole result to this new folder"
    )
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print without --save"
    )
    parser.add_argument(
        "--spark-log", default="ERROR", help="Spark's log level (default: ERROR)"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="parcelflow", description="Real-estate jobs for Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        job_parser.set_defaults(job=job)
        _add_options(job_parser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, output_path, file_format, num_rows = (
        options.pop(name) for name in ("job", "save", "format", "rows")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("parcelflow").setLevel(logging.INFO)

    spark = build_session(f"parcelflow {job.__name__}")
    spark.sparkContext.setLogLevel(options.pop("spark_log"))
    result_df = job(spark, **options)
    if output_path is None:
        result_df.show(num_rows, truncate=40)
    else:
        writer = (
            csv_writer(result_df)
            if file_format == "csv"
            else result_df.write.format(file_format)
        )
        writer.mode("errorifexists").save(output_path)

"""Command-line interface: ``python -m ledgerloom --help``. Options that a command does not use are rejected."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from ledgerloom.jobs.retention import retire
from ledgerloom.jobs.runs import refresh_and_publish, run_from_files
from ledgerloom.jobs.warehouse import Warehouse
from ledgerloom.plans.catalogue import discover_queries, get_query_inputs
from ledgerloom.rules import SettingsError, require
from ledgerloom.session import build_session, short_lived_results
from ledgerloom.settings import Settings, parse_settings
from ledgerloom.sources.commits import ConcurrentWriteError
from ledgerloom.sources.deliveries import read_landing_folder
from ledgerloom.sources.tables import SCHEMAS

# The CLI flag for each query input, followed by the inputs that are required by any command that uses them.
_OPTION_FLAGS = {
    "settings": "--settings",
    "as_of": "--as-of",
    "market": "--no-market",
    "cleaned_dir": "--cleaned",
    "keep_publications": "--keep",
    "quote_max_age_days": "--quote-max-age",
    "quote_batch_size": "--quote-batch-size",
    "output_dir": "--out",
    "force": "--force",
    "run_dates": "--run-dates",
}
_REQUIRED_INPUTS = ("as_of", "output_dir", "run_dates")
_FORWARDED_ARGUMENTS = ("settings", "output_dir", "force", "run_dates")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, clean up its intermediate results, and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log = logging.getLogger("ledgerloom")
    log.setLevel(logging.INFO)
    try:
        with short_lived_results():
            options.command(options)
    except (
        SettingsError,
        FileNotFoundError,
        ConcurrentWriteError,
        AnalysisException,
    ) as error:
        log.error("%s", error)
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    def add_option(
        parser: argparse.ArgumentParser, name: str, help_text: str, **kwargs: object
    ) -> None:
        parser.add_argument(
            _OPTION_FLAGS[name],
            dest=name,
            default=argparse.SUPPRESS,
            help=help_text,
            **kwargs,
        )

    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--master", help="Spark master, if not started by spark-submit"
    )
    common_parser = argparse.ArgumentParser(add_help=False, parents=[spark_parser])
    common_parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    add_option(
        common_parser, "settings", "TOML file with settings and rules", type=Path
    )
    add_option(
        common_parser,
        "as_of",
        "the day that the reports speak for",
        type=date.fromisoformat,
    )
    add_option(
        common_parser,
        "market",
        "leave out quotes, snapshot and quality report",
        action="store_false",
    )
    add_option(
        common_parser,
        "output_dir",
        "folder for stored tables and reports; reuse it to resume or update",
    )
    add_option(
        common_parser,
        "keep_publications",
        "retire superseded rows and all but so many publications",
        type=int,
    )
    add_option(
        common_parser, "force", "rebuild what is stored already", action="store_true"
    )

    parser = argparse.ArgumentParser(
        prog="ledgerloom", description="Company fundamentals on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name and describe the queries").set_defaults(
        command=_list_queries
    )

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a query on a folder of Parquet tables"
    )
    run_parser.set_defaults(command=_run_query)
    run_parser.add_argument("query", choices=discover_queries(), metavar="QUERY")
    run_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    add_option(
        run_parser,
        "cleaned_dir",
        "output folder of write_year_partitions, to skip cleaning the raw tables",
    )
    add_option(
        run_parser,
        "run_dates",
        "the past days to backfill",
        type=date.fromisoformat,
        nargs="+",
    )
    add_option(
        run_parser,
        "quote_max_age_days",
        "days after which a ticker's quotes are stale",
        type=int,
    )
    add_option(
        run_parser, "quote_batch_size", "tickers per request of a fetch plan", type=int
    )

    landing_parser = subparsers.add_parser(
        "from-folder",
        parents=[common_parser],
        help="publish the reports from downloaded files",
    )
    landing_parser.set_defaults(command=_run_landing_folder)
    landing_parser.add_argument(
        "landing", help="folder laid out as <dataset>/<folder>/<file>"
    )
    landing_parser.add_argument("--quotes", help="Parquet table of quote responses")
    landing_parser.add_argument(
        "--whole-files",
        action="store_true",
        help="read through Spark, up to 2 GB a file",
    )
    landing_parser.add_argument(
        "--refresh",
        action="store_true",
        help="keep a file's stored rows if its new copy fails",
    )

    compact_parser = subparsers.add_parser(
        "compact",
        parents=[spark_parser],
        help="fold in merges, and list superseded folders",
    )
    compact_parser.set_defaults(command=_compact)
    compact_parser.add_argument("folder", help="the output folder of earlier runs")
    compact_parser.add_argument(
        "--keep", type=int, default=1, help="the number of publications to keep"
    )
    return parser


def _validate_options(
    options: argparse.Namespace, command: str, accepted_inputs: set[str]
) -> tuple[Settings, dict]:
    """Validate the options against the command's inputs, and return the settings and the arguments to forward."""
    provided = {
        name: value for name, value in vars(options).items() if name in _OPTION_FLAGS
    }
    unused_flags = [
        _OPTION_FLAGS[name] for name in provided if name not in accepted_inputs
    ]
    require(not unused_flags, f"{command} has no use for {', '.join(unused_flags)}")
    toml_text = (
        provided.pop("settings").read_text(encoding="utf-8")
        if "settings" in provided
        else ""
    )
    settings = replace(
        parse_settings(toml_text),
        **{
            name: value
            for name, value in provided.items()
            if name not in _FORWARDED_ARGUMENTS
        },
    )
    missing_flags = [
        _OPTION_FLAGS[name]
        for name in _REQUIRED_INPUTS
        if name in accepted_inputs
        and name not in {*provided, *tomllib.loads(toml_text)}
    ]
    require(not missing_flags, f"{command} needs {', '.join(missing_flags)}")
    return settings, {
        name: value for name, value in provided.items() if name in _FORWARDED_ARGUMENTS
    }


def _save_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.parquet(options.save, compression="zstd")
    else:
        result.show(truncate=40)


def _list_queries(_options: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:32}{inspect.getdoc(query).splitlines()[0]}"
            for name, query in discover_queries().items()
        )
    )


def _run_query(options: argparse.Namespace) -> None:
    accepted_inputs = get_query_inputs(options.query)
    settings, arguments = _validate_options(options, options.query, accepted_inputs)
    if "settings" in accepted_inputs:
        arguments["settings"] = settings
    _save_or_show(
        discover_queries()[options.query](
            build_session(options.master), options.data, **arguments
        ),
        options,
    )


def _run_landing_folder(options: argparse.Namespace) -> None:
    settings, arguments = _validate_options(
        options, "from-folder", get_query_inputs("scheduled_run")
    )
    require(
        settings.market or not options.quotes,
        "from-folder has no use for --quotes while the market switch is off",
    )
    spark = build_session(options.master)
    force = "force" in arguments
    responses = (
        spark.read.schema(SCHEMAS["quote_responses"]).parquet(options.quotes)
        if options.quotes
        else None
    )
    files = read_landing_folder(
        spark, options.landing, by_range=False if options.whole_files else None
    )
    warehouse = Warehouse(spark, arguments["output_dir"], settings.store_buckets)
    if options.refresh:
        run = refresh_and_publish(
            files, responses, warehouse, settings.as_of, settings, force
        )
    else:
        run = run_from_files(files, responses, warehouse, settings, force)
    _save_or_show(run.metrics, options)


def _compact(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(options.master), options.folder)
    require(warehouse.stored_tables(), f"nothing is stored under {options.folder}")
    for superseded in retire(warehouse, options.keep):
        print(superseded.folder)

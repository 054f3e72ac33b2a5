"""Command-line interface. Required function parameters become positional arguments; the rest become options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from brokerbook.commands import COMMANDS
from brokerbook.ingest.csv_export import BadFileError
from brokerbook.jobs import discover_jobs
from brokerbook.session import build_session
from brokerbook.tables import MARKET_TABLES, Table

log = logging.getLogger("brokerbook")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command or job, show or save its result, and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    save_to = options.pop("save_to", None)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    try:
        result = function(spark, **options)
    except BadFileError as error:
        log.error("the load stopped at %s", error)
        return 1
    if save_to:
        result.write.parquet(save_to)
    elif result is not None:
        result.show(truncate=40)
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "brokerbook", description="Load, check and report on a broker's book."
    )
    command_parsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        _add_subcommand(command_parsers, command.__name__, command)
    run_parser = command_parsers.add_parser(
        "run", help="Run a job that reads a store and leaves it unchanged."
    )
    job_parsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        _add_subcommand(job_parsers, name, job).add_argument(
            "--save-to", help="write the returned rows to a new Parquet folder"
        )
    return parser


def market_table(name: str) -> Table:
    tables = {table.name: table for table in MARKET_TABLES}
    if name not in tables:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(tables)}")
    return tables[name]


def _add_subcommand(
    subparsers, name: str, function: Callable
) -> argparse.ArgumentParser:
    converters = {date: date.fromisoformat, Table: market_table, str | None: str}
    parser = subparsers.add_parser(
        name.replace("_", "-"), help=function.__doc__, description=function.__doc__
    )
    parser.set_defaults(function=function)
    _session, *params = inspect.signature(function, eval_str=True).parameters.values()
    for param in params:
        converter = converters.get(param.annotation, param.annotation)
        flag = f"--{param.name.replace('_', '-')}"
        if param.default is param.empty:
            parser.add_argument(param.name, type=converter)
        elif converter is bool:
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(
                flag, type=converter, default=param.default, help="default: %(default)s"
            )
    return parser

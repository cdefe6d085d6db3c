"""The options of each command."""

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable
from datetime import date

from tillhouse.cli import commands
from tillhouse.models.catalog import define_models
from tillhouse.plans.dashboards import PAGES
from tillhouse.plans.dimensions import DIMENSIONS
from tillhouse.plans.refresh import TEST_MODES
from tillhouse.sources.files import FORMAT_OPTIONS, MULTILINE_TABLES
from tillhouse.sources.schemas import RAW_TABLES

DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
FORMAT_ARG_OPTIONS = {"choices": list(FORMAT_OPTIONS), "default": "parquet"}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser("tillhouse", description="A retail warehouse on Spark.")
    parser.add_argument(
        "--master", help="the Spark master, if not left to spark-submit"
    )
    _add_key_value_arg(
        parser,
        "--conf",
        "KEY=VALUE",
        "a Spark setting, which overrides the recommended one",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *option_groups: Callable) -> ArgumentParser:
        own = subparsers.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        own.set_defaults(command=run)
        for add_options in option_groups:
            add_options(own)
        return own

    refresh = command(commands.refresh, _source, _warehouse, _incremental)
    refresh.add_argument("--tests", choices=TEST_MODES, default="record")
    refresh.add_argument("--run-id", help="repeat the id of a broken run to resume it")

    load = command(commands.load, _source, _warehouse, _incremental)
    _add_name_list_arg(load, "--table", RAW_TABLES)
    load.add_argument(
        "--reconcile", action="store_true", help="compare with the source afterwards"
    )
    load.add_argument(
        "--merge", action="store_true", help="upsert the rows instead of replacing all"
    )
    _add_name_list_arg(
        command(commands.reload, _source, _warehouse), "--table", tuple(DIMENSIONS)
    )
    command(commands.resync, _source, _warehouse, _output)

    build = command(commands.build, _warehouse)
    _add_name_list_arg(build, "--model", tuple(define_models()))
    build.add_argument(
        "--alone", action="store_true", help="leave upstream models as they are"
    )
    build.add_argument(
        "--accepted-only", action="store_true", help="leave out quarantined lines"
    )
    update = command(commands.update, _warehouse)
    update.add_argument(
        "--screen", action="store_true", help="quarantine bad lines from now on"
    )

    test = command(commands.test, _warehouse)
    _add_name_list_arg(test, "--model", (*RAW_TABLES, *define_models()))

    command(commands.quarantine, _warehouse)
    history = command(commands.history, _warehouse)
    history.add_argument("--table", choices=RAW_TABLES, default="ecom_customer")

    follow = command(commands.follow, _warehouse)
    follow.add_argument("job", choices=list(commands.STREAMING_JOBS))
    follow.add_argument(
        "--inbox", required=True, help="the folder in which extracts arrive"
    )
    follow.add_argument("--format", **FORMAT_ARG_OPTIONS)
    follow.add_argument(
        "--poll-every", help="keep watching, for example every '10 minutes'"
    )

    command(commands.dashboards, _warehouse)
    export = command(commands.export, _warehouse)
    export.add_argument(
        "--target", required=True, help="the folder that the reporting tool reads"
    )
    export.add_argument(
        "--archive", help="where earlier exports go; TARGET-editions by default"
    )
    export.add_argument("--format", **FORMAT_ARG_OPTIONS)
    export.add_argument(
        "--database", help="also point views in this database at the export"
    )

    report = command(commands.report, _warehouse, _slicers, _output)
    report.add_argument(
        "name", choices=list(commands.REPORTS), metavar="NAME", help="%(choices)s"
    )
    command(commands.page, _warehouse, _slicers, _output).add_argument(
        "name", choices=list(PAGES)
    )
    command(commands.sql, _warehouse, _output).add_argument("statement")
    query = command(commands.query, _output)
    query.add_argument(
        "name", choices=list(commands.QUERIES), metavar="NAME", help="%(choices)s"
    )
    query.add_argument("--source", required=True, help="a folder of Parquet extracts")
    query.add_argument("--as-of", **DATE_ARG_OPTIONS, help="the day to take for today")

    command(commands.describe)
    command(commands.superseded, _warehouse).add_argument(
        "--keep-versions", type=int, default=2
    )
    return parser


def _source(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, help="a folder of extracts, or a jdbc: address"
    )
    parser.add_argument("--source-format", **FORMAT_ARG_OPTIONS)
    parser.add_argument("--schema", help="the database schema that holds the tables")
    parser.add_argument(
        "--jdbc-options", help="a JSON file with the login and reader options"
    )
    parser.add_argument(
        "--readers", type=int, default=16, help="most connections per table"
    )
    _add_key_value_arg(
        parser, "--rename", "TABLE=NAME", "the name under which the source has a table"
    )
    parser.add_argument(
        "--allow-missing-columns",
        action="store_true",
        help="load an extract that has lost a column",
    )
    parser.add_argument(
        "--multiline",
        action="append",
        default=list(MULTILINE_TABLES),
        metavar="TABLE",
        help="a further table with line breaks in its CSV values; may be repeated",
    )


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="the root folder of the warehouse"
    )
    parser.add_argument("--as-of", **DATE_ARG_OPTIONS, help="the day to take for today")


def _incremental(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--incremental", action="store_true", help="load only recent order lines"
    )
    parser.add_argument(
        "--lookback-days", type=int, default=0, help="days to load again"
    )


def _slicers(parser: ArgumentParser) -> None:
    parser.add_argument("--first-day", **DATE_ARG_OPTIONS)
    parser.add_argument("--last-day", **DATE_ARG_OPTIONS)
    parser.add_argument(
        "--period", action="append", help="2023, 2023-Q1 or 2023-11; may be repeated"
    )
    for label in ("--segment", "--market", "--category"):
        parser.add_argument(label, action="append", help="may be repeated")


def _output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for the whole result, instead of a preview"
    )
    parser.add_argument("--format", **FORMAT_ARG_OPTIONS)


def _add_name_list_arg(
    parser: ArgumentParser, option: str, choices: tuple[str, ...]
) -> None:
    described = "one of %(choices)s; may be repeated, and all are taken by default"
    parser.add_argument(
        option, action="append", choices=choices, metavar="NAME", help=described
    )


def _add_key_value_arg(
    parser: ArgumentParser, option: str, form: str, meaning: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        key, separator, value = text.partition("=")
        if not separator:
            raise ArgumentTypeError(f"expected {form}")
        return key, value

    repeated = {
        "action": "append",
        "default": [],
        "help": f"{meaning}; may be repeated",
    }
    parser.add_argument(option, type=pair, metavar=form, **repeated)

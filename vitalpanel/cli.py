"""Command-line interface with one subcommand per query and one option per query parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from vitalpanel.epidemic import queries as epidemic
from vitalpanel.longevity import queries as longevity
from vitalpanel.places import queries as places
from vitalpanel.plans import (
    epidemic_tables,
    life_cleaning,
    life_loading,
    life_updates,
    studies,
    training,
)
from vitalpanel.session import build_session
from vitalpanel.streaming import daily_reports, revision_feed, yearly_panel

Query = Callable[..., DataFrame]

_MODULES = (
    studies,
    life_loading,
    life_cleaning,
    life_updates,
    epidemic_tables,
    training,
    epidemic,
    longevity,
    places,
    daily_reports,
    revision_feed,
    yearly_panel,
)

_PARSERS = {int: int, float: float, date: date.fromisoformat}


def discover_queries(modules: Sequence[ModuleType] = _MODULES) -> dict[str, Query]:
    """Return the public functions whose first parameters are ``spark`` and ``data_dir``, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    args = vars(_build_parser(discover_queries(modules)).parse_args(argv))
    query = args.pop("query")
    output_path = args.pop("save")
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("vitalpanel").setLevel(logging.INFO)
    result_df = query(build_session(), **args)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(n=30, truncate=40)


def _build_parser(queries: dict[str, Query]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vitalpanel", description="Run one query or job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in queries.items():
        docstring = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--save", help="a new folder for the result; otherwise it is shown"
        )
        for parameter in list(inspect.signature(query).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_PARSERS.get(parameter.annotation, str),
                nargs="+" if isinstance(parameter.default, tuple) else None,
                default=parameter.default,
                help="default: %(default)s",
            )
    return parser

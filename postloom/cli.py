"""Command-line interface: one subcommand per plan, with its keyword-only parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from postloom.plans import (
    analytics,
    field_rules,
    hashtags,
    learning,
    loads,
    maintenance,
    publishing,
    streams,
    validation,
)
from postloom.session import build_session
from postloom.sources.outputs import write_csv, write_json, write_parquet

PLAN_MODULES = (
    loads,
    validation,
    field_rules,
    maintenance,
    publishing,
    analytics,
    hashtags,
    streams,
    learning,
)
WRITERS = {"parquet": write_parquet, "json": write_json, "csv": write_csv}
CONVERTERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def get_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all public plan functions, keyed by name."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected plan, then save its result or show the first rows."""
    options = vars(_build_parser().parse_args(argv))
    plan = get_plans()[options.pop("plan")]
    data_dir = options.pop("data_dir")
    master = options.pop("master")
    num_rows = options.pop("show")
    output_path = options.pop("save")
    writer = WRITERS[options.pop("format")]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("postloom").setLevel(logging.INFO)

    result_df = plan(build_session(master), data_dir, **options)
    if output_path:
        writer(result_df, output_path)
    else:
        result_df.show(num_rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "postloom", description="Validate, store and analyse posts."
    )
    subparsers = parser.add_subparsers(dest="plan", metavar="PLAN", required=True)
    for name, plan in get_plans().items():
        command = subparsers.add_parser(
            name, help=plan.__doc__, description=plan.__doc__
        )
        command.add_argument(
            "data_dir", help="the folder of input tables, or a pattern of files"
        )
        command.add_argument(
            "--master", help="the Spark master; leave it out under spark-submit"
        )
        command.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
        command.add_argument("--save", help="a new folder for the whole result")
        command.add_argument(
            "--format", choices=WRITERS, default="parquet", help="of that folder"
        )
        for parameter in inspect.signature(plan).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_build_argument_options(parameter),
                )
    return parser


def _build_argument_options(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    converter = CONVERTERS.get(parameter.annotation, str)
    if parameter.default is parameter.empty:
        return {"type": converter, "required": True}
    return {
        "type": converter,
        "default": parameter.default,
        "help": "default: %(default)s",
    }

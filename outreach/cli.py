"""Run any job from the command line: `python -m outreach JOB DATA_DIR [--option value ...]`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType, NoneType, UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from outreach.model import QUICK_FOREST, ModelSettings
from outreach.operators.labels import LabelRules
from outreach.operators.rule import RuleWeights
from outreach.operators.table_checks import ShapeLimits
from outreach.periods import DateWindow, Split
from outreach.plans import (
    dashboard,
    experiments,
    features,
    ingest,
    labels,
    mart,
    model,
    previews,
    profiling,
    promotion,
    revenue,
    rule,
    sensitivity,
    stored,
    targeting,
)
from outreach.session import build_session
from outreach.sources.schemas import EXPORTED_TABLES, Table
from outreach.sources.storage import write_table
from outreach.streaming import Pace
from outreach.streaming import jobs as streams

_JOB_MODULES = (
    *(ingest, features, labels, rule, targeting, model, promotion, dashboard, mart),
    *(profiling, revenue, stored, sensitivity, experiments, streams),
)

# Parsers for argument types that cannot be constructed directly from a string.
_ARG_PARSERS: dict[type, Callable[[str], object]] = {
    date: date.fromisoformat,
    DateWindow: DateWindow.parse,
    Split: Split.parse,
    Table: lambda name: {table.name: table for table in EXPORTED_TABLES}[name],
    bool: json.loads,
    ModelSettings: lambda text: (
        QUICK_FOREST if text == "quick" else ModelSettings(**json.loads(text))
    ),
    LabelRules: lambda text: LabelRules(**json.loads(text)),
    sensitivity.Scenario: lambda text: _build_scenario(**json.loads(text)),
    RuleWeights: lambda text: RuleWeights(**json.loads(text)),
    ShapeLimits: lambda text: ShapeLimits(**json.loads(text)),
    Pace: lambda text: Pace(**json.loads(text)),
}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `modules` whose first parameter is `spark`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def preview(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Preview a model-based job using a small random forest that trains in seconds."""
    preview_jobs = discover_jobs([previews])
    if name not in preview_jobs:
        raise ValueError(
            f"'{name}' has no preview; choose one of {sorted(preview_jobs)}"
        )
    return preview_jobs[name](spark, data_dir)


def _get_commands() -> dict[str, Callable[..., DataFrame]]:
    return {**discover_jobs(), "preview": preview}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one argument per job parameter."""
    parser = argparse.ArgumentParser(prog="outreach", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in _get_commands().items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        subparser.add_argument(
            "--save", help="write the result here as Parquet; do not show it"
        )
        hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter, hints[parameter.name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("outreach").setLevel(logging.INFO)
    job = _get_commands()[options.pop("job")]
    output_path = options.pop("save")
    result_df = job(SparkSession.getActiveSession() or build_session(), **options)
    if output_path:
        write_table(result_df, output_path)
    else:
        result_df.show(50, truncate=False)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, hint
) -> None:
    if get_origin(hint) is UnionType:
        hint = next(member for member in get_args(hint) if member is not NoneType)
    is_list = get_origin(hint) is Sequence
    arg_type = get_args(hint)[0] if is_list else hint
    arg_options = {
        "type": _ARG_PARSERS.get(arg_type, arg_type),
        "nargs": "+" if is_list else None,
    }
    if parameter.default is inspect.Parameter.empty:
        parser.add_argument(parameter.name, **arg_options)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(flag, default=parameter.default, **arg_options)


def _build_scenario(rules: dict | None = None, **kwargs) -> sensitivity.Scenario:
    return sensitivity.Scenario(rules=LabelRules(**rules or {}), **kwargs)

"""Run a job from the command line. Options are generated from the job function's parameters."""

from __future__ import annotations

import inspect
import logging
from argparse import (
    SUPPRESS,
    ArgumentParser,
    ArgumentTypeError,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import partial
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from footcast import plans, streaming
from footcast.feature_spec import FeatureSpec
from footcast.functions.seasons import SeasonPrior
from footcast.period import Period
from footcast.runtime import SESSION_SETTINGS

Job = Callable[..., DataFrame]

# Maps each parameter type to its parser and the metavar shown in the help text.
_VALUE_PARSERS: dict[type, tuple[Callable[[str], Any], str]] = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "NUMBER"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DDTHH:MM"),
    Period: (Period.parse, "FIRST..LAST"),
    SeasonPrior: (SeasonPrior.parse, "SPLITS+SHIFT"),
    FeatureSpec: (FeatureSpec.from_file, "FILE.json"),
}


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in ``plans`` and ``streaming``, keyed by name."""
    modules = (
        module
        for pkg in (plans, streaming)
        for module in iter_modules(pkg.__path__, f"{pkg.__name__}.")
    )
    return {
        name: job
        for module in modules
        for name, job in get_module_jobs(import_module(module.name)).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's public functions that take a SparkSession and return a DataFrame, keyed by name."""
    jobs = {}
    for name, member in vars(module).items():
        if (
            inspect.isfunction(member)
            and member.__module__ == module.__name__
            and not name.startswith("_")
        ):
            type_hints = get_type_hints(member)
            if (
                type_hints.get("spark") is SparkSession
                and type_hints.get("return") is DataFrame
            ):
                jobs[name] = member
    return jobs


def build_argument_parser(offered: Mapping[str, Job] | None = None) -> ArgumentParser:
    parser = ArgumentParser(
        prog="footcast",
        description="Run a job; 'footcast JOB --help' shows its settings.",
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (offered or discover_jobs()).items():
        text = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=text.partition("\n")[0],
            description=text,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        type_hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter, type_hints[parameter.name])
        subparser.add_argument(
            "--save-result",
            metavar="PATH",
            help="a new Parquet folder; without it, rows are shown",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    options = vars(build_argument_parser(offered).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("save_result")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("footcast").setLevel(logging.INFO)

    spark = (
        SparkSession.builder.appName(f"footcast {job.__name__}")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    result_df = job(spark, **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=40)


def _add_option(
    parser: ArgumentParser, parameter: inspect.Parameter, param_type: Any
) -> None:
    if get_origin(param_type) is UnionType:
        (param_type,) = set(get_args(param_type)) - {NoneType}
    is_sequence = get_origin(param_type) is Sequence
    value_parser, metavar = _VALUE_PARSERS[
        get_args(param_type)[0] if is_sequence else param_type
    ]
    is_required = parameter.default is parameter.empty
    default = parameter.default
    display_default = (
        " ".join(map(str, default)) if isinstance(default, tuple) else default
    )
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=partial(_read_value, value_parser, metavar),
        metavar="PATH" if parameter.name.endswith(("_dir", "_files")) else metavar,
        nargs="+" if is_sequence else None,
        required=is_required,
        default=SUPPRESS,
        help=None if is_required or default is None else f"default: {display_default}",
    )


def _read_value(read: Callable[[str], Any], form: str, text: str) -> Any:
    try:
        return read(text)
    except (ValueError, OSError) as error:
        raise ArgumentTypeError(f"expected {form}: {error}") from error

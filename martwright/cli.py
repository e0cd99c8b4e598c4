"""Command-line interface. Each command is a function whose parameters become its options."""

import inspect
import logging
from argparse import Action, ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from enum import Enum
from types import ModuleType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from martwright import commands
from martwright.learning import queries as learning
from martwright.quality import queries as quality
from martwright.quality.results import RunFailed
from martwright.reports import queries as reports
from martwright.session import start_session

log = logging.getLogger(__name__)

# Command groups that expose each query in a module as a subcommand.
QUERY_GROUPS = {"report": reports, "audit": quality, "fit": learning}

_ARGUMENT_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    parser: ArgumentParser | None = None,
) -> int:
    """Run a command and write or print its result. `parser` defaults to `build_parser()`.

    The exit code is 1 if a data test or the job failed, and 2 if the request was invalid.
    """
    options = vars((parser or build_parser()).parse_args(argv))
    job = options.pop("_job")
    spark_conf = options.pop("conf")
    output_options = {
        name: options.pop(name) for name in ("order_by", "output", "show")
    }
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    spark = spark or start_session(spark_conf)
    try:
        result, exit_code = job(spark, **options), 0
    except RunFailed as exc:
        log.error("%s", exc)
        result, exit_code = exc.report.frame(spark), 1
    except (FileNotFoundError, ValueError) as exc:
        log.error("%s", exc)
        result, exit_code = None, 2
    if result is not None:
        _write_or_show(result, **output_options)
    return exit_code


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="martwright", description="Marketplace analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    add_commands(subparsers.add_parser, commands)
    for name, module in QUERY_GROUPS.items():
        group = _add_documented_parser(subparsers.add_parser, name, module)
        add_commands(
            group.add_subparsers(required=True, metavar="name").add_parser, module
        )
    return parser


def get_public_functions(
    module: ModuleType,
) -> dict[str, Callable[..., DataFrame | None]]:
    """Return the public functions defined in `module`, keyed by name."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def _write_or_show(
    df: DataFrame, order_by: list[str] | None, output: str | None, show: int
) -> None:
    df = df.orderBy(order_by) if order_by else df
    if output:
        df.write.parquet(output)
    else:
        df.show(show, truncate=False)


def add_commands(add_parser: Callable[..., ArgumentParser], module: ModuleType) -> None:
    """Register each public function in `module` as a subcommand."""
    for name, job in get_public_functions(module).items():
        command = _add_documented_parser(add_parser, name.replace("_", "-"), job)
        command.set_defaults(_job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            command.add_argument(
                "--" + parameter.name.replace("_", "-"),
                **_build_argument_kwargs(parameter),
            )
        command.add_argument(
            "--order-by", nargs="+", metavar="COLUMN", help="sort the result"
        )
        command.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        command.add_argument(
            "--show", type=int, default=50, help="otherwise, the rows to print"
        )
        command.add_argument("--conf", action=_Pairs, help="Spark settings")


def _add_documented_parser(
    add_parser: Callable[..., ArgumentParser], name: str, doc_source: object
) -> ArgumentParser:
    docstring = inspect.getdoc(doc_source)
    summary = docstring.splitlines()[0]
    return add_parser(
        name,
        help=summary,
        description=docstring,
        formatter_class=RawDescriptionHelpFormatter,
    )


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    param_type = parameter.annotation
    default = parameter.default
    if get_origin(param_type) is UnionType:
        param_type = get_args(param_type)[0]
    if param_type is bool:
        return {"action": "store_true"}
    if get_origin(param_type) is Mapping:
        return {"action": _Pairs}
    kwargs = {"required": True} if default is parameter.empty else {"default": default}
    if kwargs.get("default"):
        kwargs["help"] = "default: %(default)s"
    if get_origin(param_type) is Sequence:
        return {**kwargs, "nargs": "+"}
    if issubclass(param_type, Enum):
        kwargs["choices"] = list(param_type)
    return {**kwargs, "type": _ARGUMENT_PARSERS.get(param_type, param_type)}


class _Pairs(Action):
    """Argparse action that collects `name=value` arguments into a dictionary."""

    def __init__(self, **kwargs: Any):
        super().__init__(nargs="+", metavar="NAME=VALUE", **kwargs)

    def __call__(
        self, parser: ArgumentParser, namespace: Namespace, words: list[str], *_
    ) -> None:
        if not all("=" in pair for pair in words):
            parser.error(f"{self.option_strings[0]} takes NAME=VALUE")
        existing = getattr(namespace, self.dest) or {}
        setattr(
            namespace, self.dest, existing | dict(pair.split("=", 1) for pair in words)
        )

"""Command-line interface: `python -m gridtally list` and `python -m gridtally NAME DATA_DIR`."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from gridtally import plans, streaming
from gridtally.functions.local_time import TimeRange, to_instant
from gridtally.session import build_session
from gridtally.sources.inputs import InputError

# Maps the parameter annotations that are exposed as CLI options to their argparse types.
_OPTION_TYPES = {str: str, str | None: str, int: int}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find all public `(spark, data_dir, ...) -> DataFrame` functions in plans and streaming."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                signature = inspect.signature(function)
                is_query = list(signature.parameters)[:2] == ["spark", "data_dir"]
                if (
                    is_query
                    and signature.return_annotation is DataFrame
                    and name[0] != "_"
                ):
                    queries[name] = function
    return dict(sorted(queries.items()))


def _get_summary_line(query: Callable) -> str:
    return inspect.getdoc(query).splitlines()[0]


def _add_options(parser: argparse.ArgumentParser, query: Callable) -> None:
    parser.add_argument("data_dir", help="folder with the input tables")
    parser.add_argument(
        "--result", help="write the result to this new folder; else it is shown"
    )
    parser.add_argument(
        "--result-format", choices=["parquet", "csv"], default="parquet"
    )
    for parameter in list(inspect.signature(query).parameters.values())[2:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        if parameter.name == "as_of":
            help_text = "ISO time, local unless it has an offset; default: now"
            parser.add_argument(flag, type=to_instant, help=help_text)
        elif parameter.name == "shown":
            kwargs = {"nargs": 2, "metavar": ("FROM", "TO"), "type": to_instant}
            parser.add_argument(
                flag, **kwargs, help="hours to chart; default: the last thirty days"
            )
        elif parameter.annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.annotation in _OPTION_TYPES:
            required = parameter.default is parameter.empty
            parser.add_argument(
                flag,
                type=_OPTION_TYPES[parameter.annotation],
                required=required,
                default=argparse.SUPPRESS,
                help=(
                    None
                    if required or not parameter.default
                    else f"default: {parameter.default}"
                ),
            )


def main(argv: Sequence[str] | None = None) -> None:
    queries = discover_queries()
    parser = argparse.ArgumentParser(
        "gridtally", description="Electricity imbalance settlement."
    )
    subparsers = parser.add_subparsers(
        dest="name", required=True, metavar="list | NAME"
    )
    subparsers.add_parser("list")
    for name, query in queries.items():
        _add_options(
            subparsers.add_parser(name, description=inspect.getdoc(query)), query
        )

    options = vars(parser.parse_args(argv))
    name = options.pop("name")
    if name == "list":
        print(
            "\n".join(
                f"{name:30} {_get_summary_line(query)}"
                for name, query in queries.items()
            )
        )
        return
    output_path = options.pop("result")
    result_format = options.pop("result_format")
    if options.get("shown"):
        options["shown"] = TimeRange(*options["shown"])
    try:
        result = queries[name](build_session(), **options)
    except InputError as error:
        parser.exit(1, f"gridtally: {error}\n")
    if output_path:
        result.write.format(result_format).option("header", True).save(output_path)
    else:
        result.show(truncate=False)

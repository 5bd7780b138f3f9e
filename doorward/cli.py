"""Command-line interface: `python -m doorward JOB --input FOLDER [options]`.

Each job function in `doorward.jobs` becomes a subcommand, with its parameters exposed as options.
"""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from doorward import jobs
from doorward.functions.secrets import SCHEMES, PasswordScheme
from doorward.operators.policy import Policy
from doorward.session import build_session
from doorward.sources.jdbc import Database
from doorward.sources.snapshots import Folders
from doorward.streaming.runner import StreamOptions


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    modules = (
        import_module(f"{jobs.__name__}.{module.name}")
        for module in pkgutil.iter_modules(jobs.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="doorward", description="Identity and access analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--input",
            "--state",
            required=True,
            help="export or snapshot folder to read",
        )
        command.add_argument(
            "--requests",
            help="folder of the incoming tables, if they are not in the input folder",
        )
        command.add_argument(
            "--result",
            help="new folder for the whole result; without it the first rows are shown",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = (
                "--output"
                if parameter.name == "output_dir"
                else f"--{parameter.name.replace('_', '-')}"
            )
            command.add_argument(
                flag, dest=parameter.name, **_get_argument_options(parameter)
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job, input_dir, requests_dir, result_dir = (
        options.pop(name) for name in ("job", "input", "requests", "result")
    )
    result = job(
        build_session(f"doorward {job.__name__}"),
        Folders(input_dir, requests_dir) if requests_dir else input_dir,
        **options,
    )
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(50, truncate=60)


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    """Return the `add_argument` keyword arguments for a job parameter."""
    schemes = ", ".join(SCHEMES)
    overrides = {
        "output_dir": {
            "required": True,
            "help": "folder to write to; give the same one again to resume",
        },
        "log_dir": {"required": True, "help": "folder of the daily log"},
        "clock": {
            "required": True,
            "type": datetime.fromisoformat,
            "help": "such as 2024-01-30T12:00:00",
        },
        "scheme": {
            "type": _scheme,
            "help": f"for new hashes: {schemes} (default: scrypt)",
        },
        "schemes": {"type": _scheme, "nargs": "+", "help": "accepted in stored hashes"},
        "user_ids": {
            "type": int,
            "nargs": "+",
            "help": "accounts to delete from a database that is already loaded",
        },
        "policy": {
            "type": _make_json_loader(Policy),
            "help": "JSON file with roles, permissions and grants",
        },
        "database": {
            "type": _make_json_loader(Database),
            "help": "JSON file with url, properties and connections",
        },
        "options": {
            "type": _make_json_loader(StreamOptions),
            "help": "JSON file with files_per_batch and every",
        },
    }
    default = parameter.default
    if parameter.name in overrides:
        return {"default": default, **overrides[parameter.name]}
    parse_options = (
        {"nargs": "+"} if isinstance(default, tuple) else {"type": type(default)}
    )
    return {"default": default, "help": "default: %(default)s", **parse_options}


def _scheme(name: str) -> PasswordScheme:
    if name not in SCHEMES:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(SCHEMES)}")
    return SCHEMES[name]


def _make_json_loader(config_class: type) -> Callable[[str], object]:
    def load_json_file(path: str) -> object:
        try:
            return config_class(**json.loads(Path(path).read_text("utf-8")))
        except (OSError, TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return load_json_file

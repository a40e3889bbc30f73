"""Run any job from the command line: ``python -m kinoptic JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Sequence
from typing import Any

from kinoptic import streaming
from kinoptic.models import architectures
from kinoptic.models.network import Network
from kinoptic.plans import activity, catalog, evaluation, features, files, fundus
from kinoptic.session import create_session

JOBS: dict[str, Callable] = {
    name: getattr(package, name)
    for package in (files, activity, fundus, catalog, features, evaluation, streaming)
    for name in package.__all__
}
_MODEL_FAMILIES = {**architectures.IMAGE_FAMILIES, "recurrent": architectures.recurrent}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword-only parameters as options."""
    parser = argparse.ArgumentParser("kinoptic", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder that holds the input")
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the returned rows to this new Parquet folder",
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY and not param.annotation.startswith(
                "Mapping"
            ):
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    default=argparse.SUPPRESS,
                    **_argument_kwargs(param),
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then write its result to Parquet or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    output_path = options.pop("save")
    result_df = job(create_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)


def _argument_kwargs(param: inspect.Parameter) -> dict[str, Any]:
    """Return the ``add_argument`` kwargs that parse a job parameter as a boolean flag, a string or JSON."""
    default = param.default
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction, "help": f"default: {default}"}
    if isinstance(default, Network):
        return {
            "type": _network,
            "help": 'JSON, such as {"family": "recurrent", "kind": "bigru", "units": 64}',
        }
    if dataclasses.is_dataclass(default):
        return {
            "type": lambda text: dataclasses.replace(default, **json.loads(text)),
            "help": f"JSON with changes to {json.dumps(dataclasses.asdict(default))}",
        }
    is_string = param.annotation.startswith("str")
    return {
        "type": str if is_string else json.loads,
        "help": f"default: {json.dumps(default)}",
    }


def _network(text: str) -> Network:
    config = json.loads(text)
    family = config.pop("family", None)
    if family not in _MODEL_FAMILIES:
        raise argparse.ArgumentTypeError(
            f"family must be one of {', '.join(_MODEL_FAMILIES)}"
        )
    return _MODEL_FAMILIES[family](**config)

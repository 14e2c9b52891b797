"""Command-line interface: ``python -m clipworks <query> --data-dir <collection> [--output <folder>]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from clipworks.queries import (
    clips,
    frames,
    intake,
    labels,
    manifests,
    models,
    reports,
    runs,
    streams,
    training,
    videos,
)
from clipworks.session import create_session

_MODULES = (
    intake,
    manifests,
    labels,
    reports,
    videos,
    frames,
    clips,
    models,
    training,
    runs,
    streams,
)
_HELP = {
    "data_dir": "the folder that holds the collection's tables",
    "output": "the folder in which to publish a new version; by default a new one under spark.checkpoint.dir",
    "clips_dir": "the output of a job that prepares clips, to use in place of the collection's clips",
    "dataset_dir": "the output of index_to_dataset or finalize_splits",
    "features_dir": "the output of a job that embeds frames, to use in place of the collection's features",
    "model_dir": "the output of a training job, to use in place of the collection's models",
    "backbone": "a Parquet table of backbone weights, or an .onnx file that takes frames of [n, 3, height, width]",
    "video_dir": "a folder of files named <video_id>.mp4",
}


def discover_queries(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions defined in ``modules``, keyed by name."""
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if default is parameter.empty or default is None:
        parser.add_argument(
            flag, required=default is parameter.empty, help=_HELP.get(parameter.name)
        )
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "clipworks", description="Prepare, audit and model training data with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in discover_queries(modules).items():
        doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(query=query)
        for parameter in list(inspect.signature(query).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing its top",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    options = vars(_build_parser(modules).parse_args(argv))
    query = options.pop("query")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clipworks").setLevel(logging.INFO)
    result_df = query(create_session(f"clipworks {query.__name__}"), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(30, truncate=40)

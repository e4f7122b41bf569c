"""Run a job from the command line, exposing its keyword arguments as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from types import NoneType
from typing import Any, get_args, get_origin, get_type_hints

from mailsift.catalog import discover_jobs
from mailsift.session import build_session
from mailsift.sources.filesystem import literal_glob

# Help text for common options. Job-specific options are documented in the job's description.
OPTION_HELP = {
    "data_dir": "folder of the input tables",
    "root": "folder with one folder of mail files per fold",
    "output": "folder to write to, and to continue from",
    "stop_file": "stop-word file to use; None for no stop words",
    "test_fold": "fold that is set aside for the test",
    "test_index": "position of the test fold among the folds, from 0",
    "mode": "kind of features: signed, unsigned or lexicon",
    "width": "number of hash buckets",
    "widths": "numbers of hash buckets to compare",
    "refit": "test with a model of all other folds, not with the last validation model",
    "every": "keep running and look for new files at this interval, such as '1 minute'",
    "files_per_batch": "most input files in one batch",
}

log = logging.getLogger("mailsift")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and print the first rows of its result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    num_rows = options.pop("show")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    start_time = time.monotonic()
    try:
        result = job(spark, **options)
    except (ValueError, FileNotFoundError) as exc:
        parser.exit(2, f"{parser.prog}: {exc}\n")
    if result is not None:
        if save_path is not None:
            result.write.parquet(save_path)
            result = spark.read.parquet(literal_glob(save_path))
        result.show(num_rows, truncate=60)
    log.info("%s took %.1f s", job.__name__, time.monotonic() - start_time)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="mailsift",
        description="Train, evaluate and run spam classifiers on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter, hints[parameter.name])
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to print (default: 20)",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to this new Parquet folder",
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, hint: Any
) -> None:
    help_text = OPTION_HELP.get(parameter.name, "")
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, help=help_text)
        return
    if parameter.name == "output":
        parser.add_argument("--output", required=True, help=help_text)
        return
    if hint is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(hint) is Sequence:
        kwargs = {"nargs": "*", "type": _get_type_converter(get_args(hint)[0])}
    else:
        kwargs = {"type": _get_type_converter(hint)}
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        flag,
        default=parameter.default,
        help=f"{help_text} (default: %(default)s)",
        **kwargs,
    )


def _get_type_converter(hint: Any) -> Callable[[str], Any]:
    """Return an argparse converter for a type hint. Optional types parse the string ``None`` as None."""
    if NoneType not in get_args(hint):
        return hint
    (inner_type,) = set(get_args(hint)) - {NoneType}

    def optional(text: str) -> Any:
        return None if text == "None" else inner_type(text)

    return optional

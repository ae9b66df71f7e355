"""Command-line interface: ``python -m trailmill JOB DATA_DIR [options]``.

Each job's keyword-only parameters become CLI options, and its docstring becomes the help text.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Iterator, Sequence

from trailmill.jobs import JOBS
from trailmill.session import build_session
from trailmill.streaming.runner import StreamRun


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name, data_dir, output_dir, num_rows = (
        options.pop(key) for key in ("job", "data_dir", "output", "show")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("trailmill").setLevel(logging.INFO)
    result_df = JOBS[job_name](build_session(), data_dir, **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(num_rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trailmill", description="Load, label, audit and analyse GPS recordings."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for job_name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job_name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument("data_dir", help="folder that holds the input")
        subparser.add_argument(
            "--output", help="write the result to this new folder as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            help="rows to print without --output; default: 50",
        )
        for option in _iter_job_options(job):
            option_type = next(
                iter(typing.get_args(option.annotation)), option.annotation
            )
            flag = "--" + option.name.replace("_", "-")
            subparser.add_argument(
                flag,
                type=option_type,
                default=option.default,
                help="default: %(default)s",
            )
    return parser


def _iter_job_options(job: Callable) -> Iterator[inspect.Parameter]:
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            yield parameter
        elif parameter.name == "stream_options":
            yield from _iter_job_options(StreamRun)

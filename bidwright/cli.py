"""Command-line interface: `python -m bidwright <job> --data <folder> --out <folder>`."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date, datetime
from inspect import Parameter, getdoc, signature
from typing import Any, get_args

from bidwright.jobs import Job, discover_jobs
from bidwright.session import get_session
from bidwright.sources.inputs import resolve_locations
from bidwright.storage.tables import store
from bidwright.streaming.runner import RunMode

_RESERVED_PARAMETERS = ("spark", "data", "out_dir", "mode")
_PARSERS: dict[type, Callable[[str], Any]] = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. If the job does not write its own output, write its result under `--out`."""
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    parameters = signature(job).parameters
    if not args.data and not args.input:
        parser.error("name the inputs with --data or --input")

    options = {
        name: getattr(args, name)
        for name in parameters
        if name not in _RESERVED_PARAMETERS
    }
    if "out_dir" in parameters:
        options["out_dir"] = args.out
    if "mode" in parameters:
        options["mode"] = RunMode(
            args.final, args.every, args.batch_limit, args.disorder
        )
    locations = {
        **(resolve_locations(args.data) if args.data else {}),
        **dict(args.input),
    }

    result_df = job(get_session(args.job), locations, **options)
    if result_df is not None and "out_dir" not in parameters:
        result_df = store(result_df, f"{args.out}/{args.job}")
    if result_df is not None and args.show:
        result_df.show(args.show, truncate=60)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bidwright", description="Real-time ad bidding and its analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in sorted(jobs.items()):
        help_text = getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        subparser.add_argument(
            "--data", help="a folder that holds <table>.parquet for each input"
        )
        subparser.add_argument(
            "--input",
            action="append",
            default=[],
            type=_parse_table_location,
            metavar="TABLE=LOCATION",
            help="a single input",
        )
        subparser.add_argument(
            "--out", required=True, help="the job's own folder; give it again to resume"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="N",
            help="print N rows of the result",
        )
        for parameter in signature(job).parameters.values():
            if parameter.name == "mode":
                _add_mode_arguments(subparser)
            elif parameter.name not in _RESERVED_PARAMETERS:
                _add_parameter(subparser, parameter)
    return parser


def _add_mode_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "run mode", "By default a run takes the input that is there and ends."
    )
    exclusive_group = group.add_mutually_exclusive_group()
    exclusive_group.add_argument(
        "--final",
        action="store_true",
        help="the input is complete: close the last batches, for good",
    )
    exclusive_group.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a trigger such as '10 seconds'",
    )
    group.add_argument(
        "--batch-limit",
        type=int,
        help="the most files or Kafka records per micro-batch",
    )
    group.add_argument(
        "--disorder",
        default=RunMode.disorder,
        help="how far rows may come out of arrival order",
    )


def _add_parameter(parser: argparse.ArgumentParser, parameter: Parameter) -> None:
    parameter_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    flag = f"--{parameter.name.replace('_', '-')}"
    is_required = parameter.default is Parameter.empty
    if parameter_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
        return
    parser.add_argument(
        flag,
        type=_PARSERS.get(parameter_type, parameter_type),
        required=is_required,
        default=None if is_required else parameter.default,
        help=None if is_required else "default: %(default)s",
    )


def _parse_table_location(text: str) -> tuple[str, str]:
    table, _, location = text.partition("=")
    if not location:
        raise argparse.ArgumentTypeError(f"expected TABLE=LOCATION, got {text!r}")
    return table, location

"""The command line: `python -m bidwright.llm <query> --data <folder> --out <folder>`."""

import argparse
from collections.abc import Callable, Mapping
from inspect import getdoc

from pyspark.sql import DataFrame, SparkSession

from bidwright.session import get_session


def run_from_command_line(
    queries: Mapping[str, Callable[[SparkSession, str], DataFrame]],
) -> None:
    """Run the query named on the command line and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in queries.items():
        subparser = subparsers.add_parser(
            name, help=getdoc(query).splitlines()[0], description=getdoc(query)
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="a folder that holds <table>.parquet for each input",
        )
        subparser.add_argument(
            "--out", required=True, help="a new folder for the result"
        )
    args = parser.parse_args()
    queries[args.query](get_session(args.query), args.data).write.parquet(args.out)

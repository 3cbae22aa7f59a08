"""Entry point for `python -m hourcast.llm <query> --tables <folder>` and `spark-submit`."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hourcast.errors import HourcastError
from hourcast.llm.queries import QUERIES
from hourcast.runtime import session_builder


def main(argv: Sequence[str] | None = None) -> int:
    """Run a corpus query and show the first rows of its result. Returns the exit status."""
    parser = argparse.ArgumentParser(
        prog="hourcast.llm", description="Prepare text corpora on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--tables", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output",
            help="new folder for the whole result as Parquet, instead of showing it",
        )
        subparser.set_defaults(query=query)
    arguments = parser.parse_args(argv)
    try:
        result = arguments.query(
            SparkSession.getActiveSession() or session_builder().getOrCreate(),
            arguments.tables,
        )
    except HourcastError as error:
        print(f"hourcast.llm: {error}", file=sys.stderr)
        return 1
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command-line entry point for running a corpus operator on a directory of tables."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skirmish.catalog import get_module_queries
from skirmish.llm import queries
from skirmish.scratch import scratch_scope
from skirmish.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and write its result as Parquet, reusing the active Spark session if there is one."""
    queries_by_name = get_module_queries(queries)
    parser = argparse.ArgumentParser(
        prog="python -m skirmish.llm", description=queries.__doc__
    )
    parser.add_argument(
        "name", help="one of: %(choices)s", choices=queries_by_name, metavar="NAME"
    )
    parser.add_argument("--corpus", help="folder of the tables", required=True)
    parser.add_argument(
        "--output", help="new folder for the result, as Parquet", required=True
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.name)
    with scratch_scope():
        queries_by_name[args.name](spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()

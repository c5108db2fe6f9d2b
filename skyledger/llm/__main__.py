"""``python -m skyledger.llm NAME SNAPSHOT``: run one corpus operator on a snapshot's tables."""

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from skyledger.llm import queries
from skyledger.session import build_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line and show the result or write it to Parquet."""
    parser = ArgumentParser(
        prog="python -m skyledger.llm",
        epilog="\n".join(
            f"{name:22} {query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=QUERIES, metavar="NAME")
    parser.add_argument(
        "data_dir", help="a folder that holds each table as <name>.parquet"
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="write all rows to a new Parquet folder"
    )
    args = parser.parse_args(argv)

    result_df = QUERIES[args.name](build_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()

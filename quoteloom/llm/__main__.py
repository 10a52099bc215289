"""Run a corpus query from the command line: ``python -m quoteloom.llm NAME DATA_DIR OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from quoteloom.llm.queries import QUERIES
from quoteloom.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    queries = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="quoteloom.llm",
        description="Run a corpus query over a data folder.",
        epilog="\n".join(
            f"{name}: {inspect.getdoc(query)}" for name, query in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=queries, metavar="name")
    parser.add_argument(
        "data_dir",
        help="the folder that holds the tables documents, benchmark and pages",
    )
    parser.add_argument("output", help="a new Parquet folder for the result")
    args = parser.parse_args(argv)
    queries[args.name](
        get_session(f"quoteloom {args.name}"), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()

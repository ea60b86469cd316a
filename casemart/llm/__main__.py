"""Run a corpus operator on a data directory, and write or show its result."""

import argparse
import inspect
from collections.abc import Sequence

from casemart.llm import queries
from casemart.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(
        prog="python -m casemart.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=queries_by_name, metavar="NAME")
    parser.add_argument(
        "--input", required=True, metavar="PATH", help="the data folder"
    )
    parser.add_argument(
        "--output", metavar="PATH", help="a new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    result = queries_by_name[args.name](build_session("casemart"), args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()

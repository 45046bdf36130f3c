"""CLI for the corpus queries: ``python -m raidmeter.llm <query> <corpus> <output>``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from raidmeter.llm import queries
from raidmeter.session import build_session
from raidmeter.sources.outputs import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query, write the result as Parquet and print the output path."""
    parser = ArgumentParser(
        "raidmeter.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            subparser.add_argument(
                "corpus", help="folder with the corpus's Parquet tables"
            )
            subparser.add_argument("output", help="folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    print(write_parquet(args.query(build_session(), args.corpus), args.output))


if __name__ == "__main__":
    main()

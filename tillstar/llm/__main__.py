"""Run one text operator over a corpus folder and save its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from tillstar.llm import queries
from tillstar.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI, exposing each predefined query as a subcommand and its optional parameters as options."""
    parser = argparse.ArgumentParser(prog="python -m tillstar.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ != queries.__name__ or name.startswith("_"):
            continue
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("--input", required=True, help="the corpus folder")
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        for param in inspect.signature(query).parameters.values():
            if param.default is not param.empty:
                arg_type = str if param.default is None else type(param.default)
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    type=arg_type,
                    default=param.default,
                )

    options = vars(parser.parse_args(argv))
    query, input_path, output_path = (
        options.pop(name) for name in ("query", "input", "output")
    )
    query(build_session(), input_path, **options).write.parquet(output_path)


if __name__ == "__main__":
    main()

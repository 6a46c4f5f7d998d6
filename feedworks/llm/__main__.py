"""Run a corpus query over a folder of tables, and write its result as Parquet."""

from __future__ import annotations

import argparse

from feedworks.llm import queries
from feedworks.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="python -m feedworks.llm", description=__doc__
    )
    parser.add_argument(
        "query", help="a function of feedworks.llm.queries, such as line_dedup"
    )
    parser.add_argument("--input", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args()
    getattr(queries, args.query)(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()

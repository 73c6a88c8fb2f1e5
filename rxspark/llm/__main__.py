"""CLI for running a single operator: `python -m rxspark.llm <job> --data-dir <folder> --save <folder>`."""

import sys

from rxspark import cli
from rxspark.llm import queries

if __name__ == "__main__":
    sys.exit(
        cli.main(
            parser=cli.build_parser(
                cli.find_module_jobs(queries), "Prepare a text corpus for training."
            )
        )
    )

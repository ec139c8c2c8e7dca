"""Command-line interface for the corpus jobs: `python -m stintwise.llm <job> <data folder> <result folder>`."""

import argparse
from collections.abc import Sequence

from stintwise.llm import jobs
from stintwise.runtime import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="stintwise.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in jobs.__all__:
        subparser = subparsers.add_parser(
            name, help=getattr(jobs, name).__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "data_dir", help="folder that holds the input tables as <name>.parquet"
        )
        subparser.add_argument("result_dir", help="new folder for the result")
    args = parser.parse_args(argv)
    getattr(jobs, args.job)(build_session(), args.data_dir).write.parquet(
        args.result_dir
    )


if __name__ == "__main__":
    main()

"""Run a corpus job from the command line and write its result as Parquet."""

import argparse
import inspect

from tastevin.llm import jobs
from tastevin.runtime import build_session


def main() -> None:
    """Start a Spark session and run the selected job."""
    parser = argparse.ArgumentParser(prog="tastevin.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in jobs.__all__:
        description = inspect.getdoc(getattr(jobs, name)).replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=description)
        job_parser.add_argument(
            "data_dir", help="folder with one <table>.parquet per table"
        )
        job_parser.add_argument("result", help="new Parquet folder for the result")
    args = parser.parse_args()
    with build_session() as spark:
        getattr(jobs, args.job)(spark, args.data_dir).write.parquet(args.result)


if __name__ == "__main__":
    main()

"""Apply a text operator to the tables in a directory and write its report as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from annals.jobs import ParameterError, find_module_jobs, parse_parameters
from annals.llm import jobs
from annals.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m annals.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_module_jobs(jobs).items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--out", required=True, help="a new folder for the result"
        )
        subparser.add_argument(
            "--set", action="append", default=[], metavar="NAME=VALUE"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    try:
        parameters = parse_parameters(args.job, args.set)
    except ParameterError as error:
        parser.error(str(error))
    args.job(build_session(), args.data, **parameters).write.parquet(args.out)


if __name__ == "__main__":
    main()

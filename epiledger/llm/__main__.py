"""Apply one corpus operator to a directory of tables and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from epiledger.llm.queries import JOBS
from epiledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="epiledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument("corpus", help="input folder")
        job_parser.add_argument("output", help="new folder for the result")
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session(f"epiledger {args.job.__name__}")
    args.job(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()

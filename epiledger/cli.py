"""Clean, store and analyse daily case and vaccination reports."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from epiledger.catalog import discover_jobs
from epiledger.feeds import FEEDS, Feed
from epiledger.operators.submissions import MissingColumnsError
from epiledger.plans.loading import load_extraction
from epiledger.session import build_session
from epiledger.sources.extraction import FeedUnavailableError, extract_endpoints
from epiledger.sources.landing import LOCATIONS_SCHEMA
from epiledger.warehouse.store import LoadRefusedError, StoreNotFoundError, Warehouse

_MAX_DISPLAY_ROWS = 40
_HANDLED_ERRORS = (
    LoadRefusedError,
    MissingColumnsError,
    FeedUnavailableError,
    StoreNotFoundError,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the live ETL or a named job. A job's CLI options come from its function signature.

    If a job rejects its input, exit with the error message and status 1 so schedulers detect it.
    """
    jobs = discover_jobs()
    args = vars(_build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("epiledger").setLevel(logging.INFO)
    command = args.pop("command")
    spark = build_session(f"epiledger {command}")
    save_path = args.pop("save", None)
    try:
        result_df = (jobs | {"etl": etl})[command](spark, **args)
    except _HANDLED_ERRORS as exc:
        raise SystemExit(str(exc)) from exc
    if save_path:
        result_df.write.parquet(save_path)
    elif result_df is not None:
        result_df.show(_MAX_DISPLAY_ROWS)


def etl(
    spark: SparkSession,
    warehouse: str,
    locations: str,
    endpoint: Sequence[tuple[Feed, str]] = (),
    fallback: Sequence[tuple[Feed, str]] = (),
) -> None:
    """Fetch the three feeds, or read their CSV fallbacks, and load them into a warehouse."""
    locations_df = spark.read.schema(LOCATIONS_SCHEMA).parquet(locations)
    extraction = extract_endpoints(
        spark, dict(endpoint), dict(fallback), f"{warehouse}/extraction"
    )
    load_extraction(extraction, locations_df, Warehouse(spark, warehouse))


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="epiledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")

    def add_command(name: str, func: Callable) -> argparse.ArgumentParser:
        doc = inspect.getdoc(func)
        return subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
        )

    etl_parser = add_command("etl", etl)
    etl_parser.add_argument("warehouse")
    etl_parser.add_argument(
        "--endpoint", action="append", type=_parse_feed_option, metavar="FEED=URL"
    )
    etl_parser.add_argument(
        "--fallback", action="append", type=_parse_feed_option, metavar="FEED=CSV_PATH"
    )
    etl_parser.add_argument(
        "--locations", required=True, help="Parquet table of codes and populations"
    )
    for name, job in jobs.items():
        _add_options(add_command(name, job), job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    _, dir_param, *params = inspect.signature(job).parameters.values()
    parser.add_argument(dir_param.name, help="input folder")
    parser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    for param in params:
        flag = f"--{param.name.replace('_', '-')}"
        kwargs = _argparse_kwargs(param.annotation)
        if param.name == "strict":
            parser.set_defaults(strict=True)
        elif param.name == "output":
            parser.add_argument(flag, required=True, help="folder for the job's tables")
        else:
            parser.add_argument(flag, help=f"default: {param.default}", **kwargs)


def _argparse_kwargs(kind: type) -> dict:
    """Return the ``add_argument`` keyword arguments for a parameter of the given type."""
    if kind is bool:
        return {"action": "store_true"}
    if get_origin(kind) is Sequence:
        return {"nargs": "+", **_argparse_kwargs(get_args(kind)[0])}
    if get_args(kind):
        return _argparse_kwargs(get_args(kind)[0])
    return {"type": date.fromisoformat if kind is date else kind}


def _parse_feed_option(text: str) -> tuple[Feed, str]:
    name, _, value = text.partition("=")
    feeds = {feed.name: feed for feed in FEEDS}
    if name not in feeds or not value:
        raise argparse.ArgumentTypeError(
            f"expected FEED=VALUE with a feed of {', '.join(feeds)}"
        )
    return feeds[name], value

"""Helpers for building and writing small test input tables."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from epiledger.feeds import FEEDS
from epiledger.sources.landing import LOCATIONS_SCHEMA, PAGES_SCHEMA, SOURCES_SCHEMA
from epiledger.warehouse.schema import build_fact_spec

SCHEMAS = {
    "locations": LOCATIONS_SCHEMA,
    "stored_states": LOCATIONS_SCHEMA,
    "feed_sources": SOURCES_SCHEMA,
    "api_pages": PAGES_SCHEMA,
    "raw_case_backfill": (
        "seq bigint, state string, submission_date string, tot_death string, tot_cases string, "
        "footnote string"
    ),
    **{f"raw_{feed.name}": feed.landed_schema for feed in FEEDS},
    **{
        f"stored_{feed.name}": f"id bigint, {build_fact_spec(feed).schema}"
        for feed in FEEDS
    },
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2021-01-01."""
    return date(2020, 12, 31) + timedelta(days=number)


def make_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    columns = [column.replace("`", "").split() for column in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[data_type])
            for index, (name, data_type) in enumerate(columns)
        }
    )


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def list_data_files(directory: Path) -> set[Path]:
    """List Parquet files recursively. Spark never reuses file names, so rewrites change the set."""
    return set(directory.rglob("*.parquet"))


def write_tables(directory: Path, **rows: Sequence[tuple]) -> str:
    """Write every input table to a directory. Tables not given in ``rows`` are written empty."""
    directory.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(schema, rows.get(name, ()))
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def with_arrival_metadata(rows: Sequence[tuple]) -> list[tuple]:
    """Add a 1-based ``seq`` and arrival timestamps one minute apart to raw rows."""
    start = datetime(2021, 2, 1)
    return [
        (seq, *row, start + timedelta(minutes=seq))
        for seq, row in enumerate(rows, start=1)
    ]


def with_row_numbers(rows: Sequence[tuple]) -> list[tuple]:
    """Prepend a 1-based row number to each row."""
    return [(row_number, *row) for row_number, row in enumerate(rows, start=1)]

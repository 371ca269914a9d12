"""Keyed Parquet tables with idempotent upserts.

An upsert rewrites only the files that contain keys from the batch, so its cost scales with the
batch rather than the table. Merged rows are written once to a staging directory and published by
moving files. If the application crashes between moves, the next writer completes them. Replaced
files are moved to ``root/_replaced`` and are never deleted by this module. Each table supports one
writer at a time.

Keys are validated and looked up in packed form: one row per location and month, with a bitmask of
days. A 128-bit checksum of the same rows detects whether they are already stored.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    bit_xor,
    bool_and,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    expr,
    flatten,
    isnull,
    lit,
    struct,
    when,
)

from epiledger.feeds import CODE, DATE, MONTH
from epiledger.functions.calendar import (
    collect_days,
    in_date_range,
    is_in_days,
    month_start,
)
from epiledger.operators.constraints import count_keys
from epiledger.operators.merging import (
    Resolver,
    batch_wins,
    merge_rows,
    row_hashes,
    stored_wins,
)
from epiledger.operators.shaping import align_to_schema
from epiledger.storage import Folder, ManagedFolder

log = logging.getLogger(__name__)

# Small pages of sorted rows let Parquet's page index skip other locations within a file too.
_ROWS_PER_PAGE = 2000
# Minimum row count that justifies a separate task and output file.
_MIN_TASK_ROWS = 40_000

_SCHEMA_FILE = "schema.txt"
_MOVES_FILE = "moves.json"
_READY_MARKER = "ready"
_RECOVERED_MARKER = "recovered"


class KeyViolationError(ValueError):
    """A batch has null or duplicate keys."""


class SchemaMismatchError(ValueError):
    """An existing table's schema does not match its spec."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name, columns with their SQL types, and primary key.

    A monthly table includes the report date in its key and is partitioned by month. ``file_rows``
    caps the rows per file, which bounds the rewrite cost of changing one row. ``task_rows`` roughly
    caps the rows sorted per task, which bounds task memory regardless of shuffle settings.
    """

    name: str
    columns: Mapping[str, str]
    keys: Sequence[str]
    monthly: bool = False
    file_rows: int = 2_000_000
    task_rows: int = 1_000_000

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def with_columns(self, **columns: str) -> TableSpec:
        return replace(self, columns={**self.columns, **columns})


@dataclass(frozen=True)
class ValidatedBatch:
    """Rows aligned to a table's schema, with keys verified to be unique and non-null.

    ``days`` lists the report dates if the table is monthly, and ``codes`` holds the minimum and
    maximum location code, if any. Both are used for data skipping when scanning the table.
    """

    rows: DataFrame
    row_count: int
    days: Sequence[str]
    codes: Sequence[str]


@dataclass(frozen=True)
class UpsertResult:
    """Input, inserted and changed row counts for an upsert."""

    batch_rows: int
    inserted: int = 0
    changed: int = 0


class Table:
    """A table at ``root/<name>``, with its schema and staged writes in ``root/_meta/<name>``."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.folder = Folder(spark, f"{root}/{spec.name}")
        self._meta = Folder(spark, f"{root}/_meta/{spec.name}")
        self._replaced = Folder(spark, f"{root}/_replaced/{spec.name}")
        self._partitioning = [MONTH] if spec.monthly else []
        self._sort_order = [*self._partitioning, *spec.keys]
        self._packed_keys = [
            MONTH if spec.monthly and key == DATE else key for key in spec.keys
        ]

    def open_for_writing(self) -> Table:
        """Create the table or validate its existing schema, and recover any interrupted write."""
        entries = self._meta.names()
        stored_schema = (
            self._meta.read_text(_SCHEMA_FILE) if _SCHEMA_FILE in entries else ""
        )
        if not stored_schema:
            self.folder.create()
            self._meta.write_text(_SCHEMA_FILE, self.spec.schema)
        elif stored_schema != self.spec.schema:
            raise SchemaMismatchError(
                f"{self.folder.path} has the columns ({stored_schema}), not ({self.spec.schema})."
            )
        for staging_dir in (
            self._meta / name for name in entries if name != _SCHEMA_FILE
        ):
            if staging_dir.holds(_READY_MARKER) and not staging_dir.holds(
                _RECOVERED_MARKER
            ):
                log.warning("Finishing the interrupted write in %s", staging_dir.path)
                self._move_files(staging_dir)
                staging_dir.write_text(_RECOVERED_MARKER)
        return self

    def read(
        self, start: date | Column | None = None, end: date | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to a report date range with partition pruning."""
        df = self._scan().filter(in_date_range(start, end))
        if self.spec.monthly and start is not None:
            df = df.filter(col(MONTH) >= month_start(lit(start)))
        if self.spec.monthly and end is not None:
            df = df.filter(col(MONTH) <= end)
        return df.select(*self.spec.columns)

    def read_days(self, days: Sequence[str]) -> DataFrame:
        """Read the given YYYY-MM-DD dates from a monthly table, pruning other partitions."""
        return (
            self._scan().filter(_date_partition_filter(days)).select(*self.spec.columns)
        )

    def read_last_month(self) -> DataFrame:
        """Read a monthly table's latest partition, which contains its latest date."""
        latest_month = [
            name.removeprefix(f"{MONTH}=")
            for name in _list_data_entries(self.folder)[-1:]
        ]
        return (
            self._scan()
            .filter(is_in_days(MONTH, latest_month))
            .select(*self.spec.columns)
        )

    def check(self, batch_df: DataFrame) -> ValidatedBatch:
        """Align a batch to the table's schema and validate its keys, without writing anything.

        Raises:
            KeyViolationError: If a key is null or duplicated.
        """
        aligned_df = self._in_layout(batch_df)
        has_null_key = reduce(or_, map(isnull, self._packed_keys))
        has_duplicate_key = col("row_count") > bit_count("day_bits")
        code_aggs = [F.min(CODE), F.max(CODE)] if CODE in self.spec.keys else []
        month_stats = self._per_month(
            self._pack(aligned_df),
            bool_or(has_null_key | has_duplicate_key).alias("is_unsound"),
            bit_or("day_bits").alias("day_bits"),
            array(*code_aggs).alias("codes"),
        )
        if any(row.is_unsound for row in month_stats):
            raise self._key_violation(aligned_df)
        code_bounds = sorted(code for row in month_stats for code in row.codes)
        return ValidatedBatch(
            aligned_df,
            sum(row.row_count for row in month_stats),
            sorted(
                day
                for row in month_stats
                for day in _decode_day_bitmask(row.month, row.day_bits)
            ),
            code_bounds[:1] + code_bounds[-1:],
        )

    def upsert(
        self, batch: DataFrame | ValidatedBatch, resolver: Resolver = batch_wins
    ) -> UpsertResult:
        """Insert new keys and resolve conflicts with ``resolver``, leaving other rows unchanged.

        The batch is evaluated several times, so materialize or cache it if it is expensive.
        """
        if isinstance(batch, DataFrame):
            batch = self.check(batch)
        self.open_for_writing()
        pending, affected_files = self._pending(batch)
        if not pending.row_count:
            result = UpsertResult(batch.row_count)
        elif affected_files:
            result = replace(
                self._merge(pending, affected_files, resolver),
                batch_rows=batch.row_count,
            )
        else:
            self._append(pending.rows, pending.row_count)
            result = UpsertResult(batch.row_count, inserted=pending.row_count)
        log.info("%s: %s", self.spec.name, result)
        return result

    def seed(self, df: DataFrame, resolver: Resolver = stored_wins) -> None:
        """Backfill the table with rows that are unique by key, such as a copy of another table.

        Existing rows take precedence by default, so reseeding does not revert any upsert.
        """
        self.open_for_writing()
        if _list_data_entries(self.folder):
            self.upsert(df, resolver)
        else:
            self._append(self._in_layout(df), df.count())

    def stage(self, df: DataFrame) -> ManagedFolder:
        """Write data files to a staging directory. They do not affect the table until published."""
        return self._write(self._in_layout(df))

    def publish(
        self,
        staging_dir: ManagedFolder,
        replaced_files: Sequence[str] = (),
        months: Sequence[str] | None = None,
    ) -> None:
        """Replace ``replaced_files`` with the staged files, optionally only in the given months."""
        prefixes = (
            ("",) if months is None else tuple(f"{MONTH}={month}/" for month in months)
        )
        moves = {
            "out": [name for name in replaced_files if name.startswith(prefixes)],
            "in": [
                name
                for name in self._files_in(staging_dir / "rows")
                if name.startswith(prefixes)
            ],
        }
        staging_dir.write_text(_MOVES_FILE, json.dumps(moves))
        staging_dir.write_text(_READY_MARKER)
        self._move_files(staging_dir)
        staging_dir.remove(first=_READY_MARKER)

    def _write(self, df: DataFrame) -> ManagedFolder:
        """Stage rows that already include the month partition column, if the table has one.

        Recomputing that column here would add a second sort to a merge.
        """
        columns = {**self.spec.columns, **dict.fromkeys(self._partitioning, "date")}
        staging_dir = ManagedFolder(self._meta, "staged")
        (
            align_to_schema(df, columns)
            .sortWithinPartitions(*self._sort_order)
            .write.option("maxRecordsPerFile", self.spec.file_rows)
            .option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
            .partitionBy(*self._partitioning)
            .parquet(f"{staging_dir.path}/rows")
        )
        return staging_dir

    def _task_count(self, row_count: int) -> int:
        """Return a task count that respects ``task_rows`` and uses all cores given enough rows."""
        parallelism = min(
            self.spark.sparkContext.defaultParallelism, row_count // _MIN_TASK_ROWS
        )
        return max(1, parallelism, ceil(row_count / self.spec.task_rows))

    def _append(self, df: DataFrame, row_count: int) -> None:
        partitioned_df = df.repartitionByRange(
            self._task_count(row_count), *self._sort_order
        )
        self.publish(self.stage(partitioned_df))

    def _merge(
        self, batch: ValidatedBatch, affected_files: list[str], resolver: Resolver
    ) -> UpsertResult:
        outcome = col("merge_outcome")
        is_inserted = outcome == "inserted"
        is_changed = outcome == "changed"
        aggs = [
            count_if(is_inserted).alias("inserted"),
            count_if(is_changed).alias("changed"),
        ]
        if self.spec.monthly:
            aggs.append(
                collect_days(when(is_inserted | is_changed, col(MONTH))).alias("months")
            )
        observation = Observation()
        stored_df = self._scan(affected_files)
        num_tasks = self._task_count(stored_df.count() + batch.row_count)
        merged_df = merge_rows(
            stored_df, batch.rows, self._sort_order, resolver, num_tasks
        )
        staging_dir = self._write(merged_df.observe(observation, *aggs))
        metrics = observation.get
        if metrics["inserted"] or metrics["changed"]:
            self.publish(staging_dir, affected_files, metrics.get("months"))
        else:
            staging_dir.remove(first=_READY_MARKER)
        return UpsertResult(batch.row_count, metrics["inserted"], metrics["changed"])

    def _pending(self, batch: ValidatedBatch) -> tuple[ValidatedBatch, list[str]]:
        """Return the batch filtered to changed months, and the files that contain its keys."""
        if not batch.row_count or not _list_data_entries(self.folder):
            return batch, []
        month_stats = self._look_up(batch)
        changed_stats = [row for row in month_stats if not row.is_stored]
        unchanged_months = [
            row.month for row in month_stats if row.is_stored and row.month
        ]
        pending = replace(
            batch,
            rows=batch.rows.filter(~is_in_days(MONTH, unchanged_months)),
            row_count=sum(row.row_count for row in changed_stats),
        )
        return pending, [name for row in changed_stats for name in row.files]

    def _look_up(self, batch: ValidatedBatch) -> list[Row]:
        """Compare the batch with the table and return one row per month.

        ``files`` lists the files that contain keys from the batch, and ``is_stored`` is true if
        the table already has identical rows.
        """
        stored_df = self._scan()
        if batch.days:
            stored_df = stored_df.filter(_date_partition_filter(batch.days))
        if batch.codes:
            stored_df = stored_df.filter(col(CODE).between(*batch.codes))
        hashes = dict(
            zip(("high", "low"), row_hashes(batch.rows.select(*self.spec.columns)))
        )
        checksums = [
            bit_xor(hash_expr).alias(name) for name, hash_expr in hashes.items()
        ]
        packed_batch_df = self._pack(batch.rows, *checksums)
        packed_stored_df = self._pack(
            stored_df, *checksums, within=["_metadata.file_name"]
        )
        file_stats_df = packed_stored_df.select(
            *self._packed_keys, struct("*").alias("held")
        )
        file_path = col("held.file_name")
        if self.spec.monthly:
            file_path = concat(lit(f"{MONTH}="), MONTH, lit("/"), file_path)
        has_matching_key = col("held.day_bits").bitwiseAND(col("day_bits")) != 0
        compare_columns = ["day_bits", *hashes]
        comparison_df = (
            packed_batch_df.join(file_stats_df, self._packed_keys, "left")
            .groupBy(*packed_batch_df.columns)
            .agg(
                collect_list(when(has_matching_key, file_path)).alias("files"),
                array(*(bit_xor(f"held.{name}") for name in compare_columns)).alias(
                    "held"
                ),
            )
        )
        return self._per_month(
            comparison_df,
            array_distinct(flatten(collect_set("files"))).alias("files"),
            bool_and(col("held").eqNullSafe(array(*compare_columns))).alias(
                "is_stored"
            ),
        )

    def _pack(
        self, df: DataFrame, *aggs: Column, within: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate by packed key into a row count and a ``day_bits`` mask with one bit per day."""
        bit_index = f"dayofmonth({DATE}) - 1" if self.spec.monthly else "0"
        return df.groupBy(*self._packed_keys, *within).agg(
            F.count("*").alias("row_count"),
            bit_or(expr(f"shiftleft(1L, {bit_index})")).alias("day_bits"),
            *aggs,
        )

    def _per_month(self, packed_df: DataFrame, *aggs: Column) -> list[Row]:
        """Aggregate packed keys by ``month``, which is None unless the table is monthly."""
        month = col(MONTH) if self.spec.monthly else lit(None)
        grouped = packed_df.groupBy(month.cast("string").alias("month"))
        return grouped.agg(F.sum("row_count").alias("row_count"), *aggs).collect()

    def _key_violation(self, df: DataFrame) -> KeyViolationError:
        violations_df = count_keys(df, self.spec.keys).filter(
            col("violation").isNotNull()
        )
        example = F.min(struct("violation", *self.spec.keys))
        count, key = violations_df.agg(F.count("*"), example).first()
        return KeyViolationError(
            f"The batch for {self.spec.name} has {count} unsound keys, such as {key.asDict()}."
        )

    def _move_files(self, staging_dir: Folder) -> None:
        moves = json.loads(staging_dir.read_text(_MOVES_FILE))
        data_dir = staging_dir / "rows"
        for name in moves["out"]:
            self.folder.move(name, self._replaced)
        for name in moves["in"]:
            data_dir.move(name, self.folder)

    def _files_in(self, folder: Folder) -> list[str]:
        entries = _list_data_entries(folder)
        if not self.spec.monthly:
            return entries
        return [
            f"{partition}/{name}"
            for partition in entries
            for name in _list_data_entries(folder / partition)
        ]

    def _in_layout(self, df: DataFrame) -> DataFrame:
        aligned_df = align_to_schema(df, self.spec.columns)
        return (
            aligned_df.withColumn(MONTH, month_start())
            if self.spec.monthly
            else aligned_df
        )

    def _scan(self, files: Sequence[str] = ("",)) -> DataFrame:
        partition_ddl = f", {MONTH} date" if self.spec.monthly else ""
        reader = self.spark.read.schema(self.spec.schema + partition_ddl)
        paths = [f"{self.folder.path}/{name}" for name in files]
        return reader.option("basePath", self.folder.path).parquet(*paths)


def _list_data_entries(folder: Folder) -> list[str]:
    return [name for name in folder.names() if not name.startswith(("_", "."))]


def _decode_day_bitmask(month: str | None, day_bits: int) -> list[str]:
    return [f"{month[:-2]}{n + 1:02}" for n in range(31) if month and day_bits >> n & 1]


def _date_partition_filter(days: Sequence[str]) -> Column:
    months = sorted({f"{day[:-2]}01" for day in days})
    return is_in_days(MONTH, months) & is_in_days(DATE, days)

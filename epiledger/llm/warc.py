"""Read and write WARC archives of web pages, deduplicating payloads with revisit records.

Tasks stream the files through PyArrow, so archives can be on any filesystem it supports.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    octet_length,
    raise_error,
    struct,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from epiledger.llm.joins import content_key, join_findings, with_group_aggregates
from epiledger.llm.warc_records import (
    gzip_member,
    header_block,
    labelled_digest,
    read_records,
)
from epiledger.llm.words import sanitize_utf8
from epiledger.storage import Folder, write_table

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 1 << 22
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new or empty directory.

    Null HTML becomes an empty payload. Duplicate payloads of at least ``min_revisit_bytes`` are
    stored only for the smallest id, and the rest become revisit records. Null ids sort last, and
    rows tied for the smallest id are all stored. A null URL becomes ``about:blank``. Long pages are
    not truncated, other columns are ignored, and empty input produces no files. Returns each file's
    ``path`` and number of ``records``.
    """
    target = Folder(pages.sparkSession, output_dir)
    if target.names():
        raise FileExistsError(f"{output_dir} is not empty.")
    target.create()
    target_uri = target.uri
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        "page_id",
        sanitize_utf8("url").alias("url"),
        sanitize_utf8("html").alias("html"),
    )
    revisits = write_table(_find_revisits(pages, min_revisit_bytes), "revisits")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _page_record(date, *row) for batch in batches for row in _iter_rows(batch)
        )
        if (first := next(members, None)) is not None:
            path = f"{target_uri}/pages-{TaskContext.get().partitionId():05}.warc.gz"
            count = _write_atomically(chain([first], members), path)
            yield pa.record_batch({"path": [path], "records": [count]})

    joined = join_findings(pages, revisits, content_key("page_id", "html"), "left")
    return write_table(
        joined.mapInArrow(write_partition, "path string, records long"), "warc_files"
    )


def read_warc(
    spark: SparkSession, input_dir: str, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read a directory's ``*.warc.gz`` files in parallel, scanning each file sequentially.

    Returns ``path``, ``offset``, ``headers``, ``http_headers``, ``payload`` and ``problem``.
    Records that are corrupt, fail a digest check or are too large are flagged, not dropped.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(input_dir)
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for path in (
            unquote(path) for batch in batches for path in batch["path"].to_pylist()
        ):
            fs, fs_path = _resolve_filesystem(path)
            with fs.open_input_file(fs_path) as stream:
                for record in read_records(stream, max_record_bytes):
                    rows.append({"path": path, **vars(record)})
                    if (
                        batch_bytes := batch_bytes + len(record.payload) + 1024
                    ) > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    paths = files.select(col("_metadata.file_path").alias("path"))
    return paths.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def archived_pages(records: DataFrame) -> DataFrame:
    """Extract page metadata from records written by ``write_warc``, failing on invalid records.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full payload,
    ``record_type``, ``refers_to`` (the original page id for a revisit) and ``url``.
    """
    headers = col("headers")
    error_message = concat_ws(
        " ", "path", lit("at"), "offset", lit("has a problem:"), "problem"
    )
    is_valid = col("problem").isNull()
    record_type = when(is_valid, headers["warc-type"]).otherwise(
        raise_error(error_message)
    )
    return records.select(
        headers["page-id"].cast("long").alias("page_id"),
        col("http_headers")["content-length"].cast("long").alias("payload_bytes"),
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        record_type.alias("record_type"),
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Find rows whose payload duplicates that of an earlier id, without shuffling payloads."""
    digests = pages.where(octet_length("html") >= min_bytes).select(
        "page_id",
        "url",
        content_key("page_id", "html").alias("row_key"),
        content_key("html").alias("digest"),
    )
    duplicates = with_group_aggregates(
        write_table(digests, "payload_digests"),
        ["digest"],
        "row_key",
        col("copies") > 1,
        copies=F.count("*"),
        first=F.min(struct(col("page_id").isNull(), "page_id", "url")),
    )
    revisits = duplicates.where(~col("page_id").eqNullSafe(col("first.page_id")))
    references = revisits.select("row_key", "first.page_id", "first.url")
    return references.toDF("row_key", "first_id", "first_url").distinct()


def _iter_rows(batch: pa.RecordBatch) -> Iterator[list]:
    return ([value.as_py() for value in row] for row in zip(*batch.columns))


def _page_record(
    date: str,
    page_id: int | None,
    url: str,
    html: str,
    first_id: int | None,
    first_url: str | None,
) -> bytes:
    payload = html.encode()
    http_header_bytes = header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    headers = {
        "WARC-Type": "response" if first_id is None else "revisit",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(url),
        "WARC-Payload-Digest": labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-Id": page_id,
    }
    if first_id is None:
        return gzip_member(headers, http_header_bytes + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To-Target-URI": _escape_uri(first_url),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-Id": first_id,
    }
    return gzip_member(headers | revisit_headers, http_header_bytes)


def _escape_uri(url: str) -> str:
    """Percent-encode invalid URI characters, such as newlines that would allow header injection."""
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") or "about:blank"


def _write_atomically(members: Iterable[bytes], path: str) -> int:
    """Write to a unique temporary file and rename it, so task retries do not duplicate output."""
    fs, fs_path = _resolve_filesystem(path)
    temp_path = f"{fs_path}.{uuid.uuid4().hex}.open"
    count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for count, member in enumerate(members, start=1):
            stream.write(member)
    fs.move(temp_path, fs_path)
    return count


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + path.lstrip("/")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )

"""Tests for WARC round trips and handling of corrupt archives."""

import base64
import gzip
import hashlib
from io import BytesIO
from random import Random

import pytest
from pyspark.errors import PySparkException

from epiledger.llm.queries import ARCHIVED_PAGES_SQL, archive_pages
from epiledger.llm.warc import archived_pages, read_warc, write_warc
from epiledger.llm.warc_records import gzip_member, read_records
from tests.comparing import assert_tables_equal, collect_column, run_sql, collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, PAGES_SCHEMA, with_conflicting_columns
from tests.tables import make_df

VALID_MEMBER = gzip_member({"WARC-Type": "resource"}, b"hello")


def read_payloads_or_errors(
    archive: bytes, max_record_bytes: int = 1 << 20
) -> list[bytes | str]:
    records = read_records(BytesIO(archive), max_record_bytes)
    return [
        record.problem.split(":")[0] if record.problem else record.payload
        for record in records
    ]


def make_tampered_member(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(VALID_MEMBER).replace(old, new))


def test_blocks_are_delimited_by_length_regardless_of_content():
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        Random(0).randbytes(100_000),
        VALID_MEMBER,
        bytes(500_000),
    ]
    members = [gzip_member({}, block) for block in blocks]
    assert read_payloads_or_errors(b"".join(members)) == blocks
    offsets = [
        record.offset for record in read_records(BytesIO(b"".join(members)), 1 << 20)
    ]
    assert offsets == [sum(map(len, members[:count])) for count in range(5)]


@pytest.mark.parametrize(
    ("member", "problem"),
    [
        (make_tampered_member(b"hello", b"jello"), "wrong block digest"),
        (make_tampered_member(b"Length: 5", b"Length: 4"), "wrong content length"),
        (make_tampered_member(b"Length: 5", b"Length: x"), "wrong content length"),
        (make_tampered_member(b"WARC/", b"HTTP/"), "not a WARC record"),
        (
            gzip_member({"WARC-Payload-Digest": "sha1:AAAA"}, b"hello"),
            "wrong payload digest",
        ),
        (gzip_member({}, bytes(2 << 20)), "too large"),
        (VALID_MEMBER[:-6] + b"\xff" + VALID_MEMBER[-5:], "broken gzip member"),
        (VALID_MEMBER[:40], "broken gzip member"),
        (b"junk" * 9000, "broken gzip member"),
    ],
    ids=range(9),
)
def test_reader_reports_corrupt_member_and_continues(member, problem):
    assert read_payloads_or_errors(VALID_MEMBER + member + VALID_MEMBER) == [
        b"hello",
        problem,
        b"hello",
    ]
    assert read_payloads_or_errors(member) == [problem]


def test_base32_payload_digest_is_checked_against_http_body():
    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    headers = {
        "content-type": "application/http",
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    assert read_payloads_or_errors(
        gzip_member(headers, b"HTTP/1.1 200 OK\r\nA: b\r\n\r\nbody")
    ) == [b"body"]


def test_edge_case_pages_round_trip_with_duplicates_as_revisits(
    spark, tmp_path, without_broadcasts
):
    large_text, small_text = "é" * 50, "x" * 99
    rows = [
        (n, f"http://a.invalid/{n}", text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(n, None, large_text) for n in (21, 20, 20, 22, 22, None)]
    rows += [
        (n, "http://a.invalid/\r\nWARC-Type: forged", small_text) for n in (30, 31)
    ]
    output_dir = tmp_path / "with space 100%"
    files_df = write_warc(
        with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows)), str(output_dir)
    )
    assert sum(collect_column(files_df, "records")) == len(rows)
    for file in output_dir.iterdir():
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1")

    expected_pages, expected_payloads = [], []
    for page_id, _, text in sorted(
        rows, key=lambda row: -1 if row[0] is None else row[0]
    ):
        payload = (text or "").encode()
        is_revisit = page_id in (21, 22, None)
        type_and_ref = ("revisit", 20) if is_revisit else ("response", None)
        expected_pages.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
        expected_payloads.append(b"" if is_revisit else payload)
    records_df = read_warc(spark, str(output_dir))
    assert collect_sorted(archived_pages(records_df).drop("url")) == expected_pages
    assert sorted(collect_column(records_df, "payload")) == sorted(expected_payloads)
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, PAGES_SCHEMA, rows), str(output_dir))


def test_empty_input_writes_no_records_and_corrupt_record_fails_listing(
    spark, tmp_path
):
    assert write_warc(make_df(spark, PAGES_SCHEMA, []), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()
    (tmp_path / "damaged.warc.gz").write_bytes(make_tampered_member(b"hello", b"jello"))
    with pytest.raises(PySparkException, match="wrong block digest"):
        archived_pages(read_warc(spark, str(tmp_path))).collect()


def test_archive_pages_matches_reference_sql(spark, medium_dir):
    assert_tables_equal(
        archive_pages(spark, medium_dir), run_sql(medium_dir, ARCHIVED_PAGES_SQL)
    )

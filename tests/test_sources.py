"""Test paginated API and CSV sources. All hosts, responses and malformed inputs are synthetic."""

import json
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from epiledger import CASES, FEEDS, VAX_NATIONAL, VAX_STATE
from epiledger.feeds import RAW_FIELDS
from epiledger.operators.submissions import MissingColumnsError
from epiledger.plans.extraction import (
    extract_feeds,
    extract_live_api,
    page_schema_drift,
)
from epiledger.sources import http
from epiledger.sources.csv_files import read_feed_csv
from epiledger.sources.csv_text import parse_csv_records
from epiledger.sources.extraction import (
    FeedUnavailableError,
    extract_endpoints,
    extract_live,
)
from epiledger.sources.landing import SOURCES_SCHEMA
from tests.comparing import collect_column, collect_sorted
from tests.tables import make_df, write_tables


def make_fake_transport(record_counts: dict[str, int], failing_offsets: dict[str, int]):
    """Return a transport that serves `record_counts[host]` numbered records, up to two per page."""

    def fake_get(url, timeout):
        parts = urlsplit(url)
        query = parse_qs(parts.query)
        offset = int(query["$offset"][0])
        limit = min(int(query["$limit"][0]), 2)
        if failing_offsets.get(parts.netloc) == offset:
            return 503, None
        indices = range(offset, min(offset + limit, record_counts[parts.netloc]))
        return 200, json.dumps([{"tot_cases": index} for index in indices])

    return fake_get


def test_live_sources_fetch_all_pages_or_fall_back_entirely(spark):
    record_counts = {
        "long.invalid": 45,
        "even.invalid": 8,
        "empty.invalid": 0,
        "flaky.invalid": 45,
    }
    rows = [
        (n, "cases", 2, "tot_cases\nold", f"https://{host}/")
        for n, host in enumerate(record_counts)
    ]
    sources_df = make_df(spark, f"{SOURCES_SCHEMA}, url string", rows)
    extraction = extract_live(
        sources_df, transport=make_fake_transport(record_counts, {"flaky.invalid": 10})
    )

    assert collect_sorted(extraction.manifest.drop("feed")) == [
        (0, "api", None, None, 23, 45),
        (1, "api", None, None, 5, 8),
        (2, "api", None, None, 1, 0),
        (3, "fallback", "http_error", 10, 5, 10),
    ]
    assert collect_sorted(
        extraction.raw(CASES).select("source_id", "position", "tot_cases")
    ) == [
        *((0, n, str(n)) for n in range(45)),
        *((1, n, str(n)) for n in range(8)),
        (3, 0, "old"),
    ]
    assert extraction.raw(VAX_STATE).columns == [
        "source_id",
        "split",
        "position",
        *VAX_STATE.fields,
    ]


def test_uncapped_endpoint_is_read_in_pages_of_50_000(spark):
    def fake_get(url, timeout):
        query = parse_qs(urlsplit(url).query)
        remaining = 60_000 - int(query["$offset"][0])
        return 200, json.dumps([{}] * min(remaining, int(query["$limit"][0])))

    rows = [(0, "cases", 40, None, "https://large.invalid/")]
    extraction = extract_live(
        make_df(spark, f"{SOURCES_SCHEMA}, url string", rows), transport=fake_get
    )
    assert extraction.manifest.select("good_pages", "page_records").collect() == [
        (2, 60_000)
    ]


def test_requests_specify_fields_stable_order_and_pagination(spark, tmp_path):
    def echo_request(url, timeout):
        return 200, json.dumps([{"date": url, "booster_cum": timeout}])

    fallback_path = tmp_path / "fallback.csv"
    fallback_path.write_text(",".join(RAW_FIELDS) + "\nfrom,file\n")
    urls = {VAX_NATIONAL: "https://portal.invalid/doses.json?region=all"}
    extraction = extract_endpoints(
        spark, urls, dict.fromkeys(FEEDS, str(fallback_path)), transport=echo_request
    )

    request = extraction.raw(VAX_NATIONAL).first()
    assert request.booster_cum == "30.0"
    assert parse_qs(urlsplit(request.date).query) == {
        "region": ["all"],
        "$select": ["date,administered_cum,series_complete_cum,booster_cum"],
        "$order": ["date DESC,administered_cum,series_complete_cum,booster_cum"],
        "$limit": ["50000"],
        "$offset": ["0"],
    }
    assert collect_column(extraction.raw(CASES), "state") == ["file"]


def test_extraction_raises_when_failed_feed_has_no_fallback(spark, tmp_path):
    with pytest.raises(FeedUnavailableError):
        extract_endpoints(
            spark, dict.fromkeys(FEEDS, (tmp_path / "absent").as_uri()), {}
        )


def test_extraction_falls_back_when_endpoint_ignores_offset(spark):
    rows = [(0, "cases", 1, "state\nold", "https://stuck.invalid/")]
    sources_df = make_df(spark, f"{SOURCES_SCHEMA}, url string", rows)
    extraction = extract_live(
        sources_df, transport=lambda url, timeout: (200, '[{"state": "again"}]')
    )
    assert extraction.records.select("origin", "state").collect() == [
        ("fallback", "old")
    ]


def test_live_job_falls_back_when_url_is_unreachable_or_missing(spark, tmp_path):
    landing_dir = write_tables(tmp_path, feed_sources=[(7, "cases", 2, "state\nold")])
    unreachable_url = tmp_path.as_uri() + "/{feed}/{source_id}"
    for url_template, failure in [
        (unreachable_url, "no_response"),
        (None, "missing_page"),
    ]:
        records_df = extract_live_api(
            spark, landing_dir, str(tmp_path / "landed"), url_template
        )
        assert collect_column(records_df, "state") == ["old"]
        assert collect_column(
            spark.read.parquet(f"{tmp_path}/landed/manifest"), "failure"
        ) == [failure]


def write_landing_pages(tmp_path, bodies: list[str]) -> str:
    return write_tables(
        tmp_path,
        feed_sources=[(n, "cases", 9, "state\nold") for n in range(len(bodies))],
        api_pages=[(n, n, 0, 200, body) for n, body in enumerate(bodies)],
    )


def test_json_parsing_preserves_numeric_literals_and_strings(spark, tmp_path):
    expected_by_token = {
        number: number
        for number in ("1.50", "1e3", "12345678.0", "-0", "-1.0E+400", "17")
    }
    expected_by_token |= {
        r'"\": 1.50, \\"': '": 1.50, \\',
        "true": "true",
        "null": None,
    }
    bodies = [
        f'[{{"tot_cases" :\n{token} ,"x":[2.0],"y":0.10}}]'
        for token in expected_by_token
    ]
    records_df = extract_feeds(spark, write_landing_pages(tmp_path, bodies)).orderBy(
        "source_id"
    )
    assert records_df.select("origin", "tot_cases").collect() == [
        ("api", text) for text in expected_by_token.values()
    ]


def test_extraction_and_schema_drift_require_single_valid_json_array(spark, tmp_path):
    suffixes = [',"x":1', ',"x":[]', "}}", '},"page":{"x":[]', ",[]", " 1.5"]
    malformed_bodies = ['[{"state":"A"}]' + suffix for suffix in suffixes] + [
        '[{"state":01.5}]',
        "[{1.5:1}]",
    ]
    valid_body = '[{"state":"A","n":{"k":1,"k":2}},{"n":null},{"n":"7"}]'
    landing_dir = write_landing_pages(tmp_path, [valid_body, *malformed_bodies])
    records_df = extract_feeds(spark, landing_dir).orderBy("source_id", "position")
    assert collect_column(records_df, "state") == [
        "A",
        None,
        None,
        *["old"] * len(malformed_bodies),
    ]
    assert collect_sorted(
        page_schema_drift(spark, landing_dir).filter("records_with > 0")
    ) == [
        ("cases", "n", False, 3, 0, 1, 1, 0),
        ("cases", "state", True, 1, 2, 0, 0, 0),
    ]


def test_http_get_returns_response_body(tmp_path):
    page_path = tmp_path / "page.json"
    page_path.write_text('["é"]', encoding="utf-8-sig")
    assert http.http_get(page_path.as_uri(), 1)[1] == '["é"]'


@pytest.mark.parametrize(
    ("error", "result"),
    [(TimeoutError(), (None, None)), (HTTPError("", 429, "", None, None), (429, None))],
)
def test_http_get_returns_failure_without_raising(monkeypatch, error, result):
    def raise_error(url, timeout):
        raise error

    monkeypatch.setattr(http, "urlopen", raise_error)
    assert http.http_get("https://portal.invalid/", 1) == result


def test_csv_text_is_parsed_with_per_file_headers(spark):
    csv_texts = [
        'a,b\r\n 1 ,"x,""y"""\r\n\r\n"",\\\r\n',
        '\N{BYTE ORDER MARK}"b",extra,a\n"two\n\nlines",5" nail,3\nshort\n  \n,,',
        "a,b\n",
        None,
    ]
    records_df = parse_csv_records(
        make_df(spark, "id int, text string", list(enumerate(csv_texts))), "text", "ab"
    )
    assert collect_sorted(records_df) == [
        (0, 0, " 1 ", 'x,"y"'),
        (0, 1, None, "\\"),
        (1, 0, "3", "two\n\nlines"),
        (1, 1, None, "short"),
        (1, 2, None, "  "),
        (1, 3, None, None),
    ]


def test_long_quoted_field_is_not_truncated(spark):
    field = 'say "hello",\n' * 50_000
    text = 'a\n"' + field.replace('"', '""') + '"'
    assert collect_column(
        parse_csv_records(make_df(spark, "text string", [(text,)]), "text", "a"), "a"
    ) == [field]


def read_column_in_file_order(spark, csv_dir, column: str) -> list:
    return collect_column(
        read_feed_csv(spark, str(csv_dir), CASES).orderBy("split", "position"), column
    )


def test_csv_reader_handles_multiline_fields_blank_lines_and_short_rows(
    spark, tmp_path
):
    header = b"remark,state,submission_date,tot_cases,tot_death\r\n"
    (tmp_path / "cases.csv").write_bytes(
        header + b'"two\r\nlines", A \r\n\r\nshort\r\n'
    )
    assert read_column_in_file_order(spark, tmp_path, "state") == [" A ", None]


def test_csv_files_with_different_headers_preserve_order_across_splits(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    files = {
        "a [1].csv": ("x,tot_cases", "-,{}", range(300)),
        "b.csv": ("tot_cases,x", '{},"two\nlines"', range(300, 600)),
        "c.csv": ("x,tot_cases", "-,{}", range(600, 1500)),
    }
    for name, (header, row_template, values) in files.items():
        lines = [
            f"{header},state,submission_date,tot_death",
            *map(row_template.format, values),
        ]
        (tmp_path / name).write_text("\n".join(lines))
    assert read_column_in_file_order(spark, tmp_path, "tot_cases") == [
        str(n) for n in range(1500)
    ]
    assert len(set(read_column_in_file_order(spark, tmp_path, "split"))) > 2 * len(
        files
    )


def test_rejects_fallback_file_missing_required_column(spark, tmp_path):
    (tmp_path / "whole.csv").write_text(",".join(RAW_FIELDS))
    (tmp_path / "partial.csv").write_text(
        ",".join(RAW_FIELDS).replace("tot_death", "deaths")
    )
    with pytest.raises(MissingColumnsError, match=r"tot_death.*partial\.csv"):
        extract_endpoints(spark, {}, dict.fromkeys(FEEDS, str(tmp_path)))

"""Small input tables of edge-case rows. All values, including corrupt text, are synthetic."""

import csv
import io
import json
from datetime import date, datetime, time, timedelta
from random import Random

from epiledger.feeds import CASES, FEEDS, Feed
from tests.tables import with_row_numbers

LOCATIONS = [
    ("CA", 40_000),
    ("US", None),
    ("TINY", 7),
    ("ZERO", 0),
    ("MINUS", -5),
    ("ÅLAND", 3_000),
    ("lower", 900),
    (' Q,\n"x" ', 1_500),
    ("SILENT", 100),
]
STORED_STATES = [
    ("CA", 39_000),
    ("US", 90_000),
    *LOCATIONS[2:6],
    ("RETIRED", 800),
    ("BLANK", None),
]

_BAD_CODES = [None, "", "ca", " CA ", "\tCA", "åland", "ZZ", "tıny"]
_EDGE_CASE_DATES = [
    *(
        None,
        "",
        "2022",
        "2022-3-1",
        "2022-02-30",
        "09/14/2021",
        "0000-01-01",
        "2022-03-011",
    ),
    *("0202-03-01", "1582-10-10", "9999-12-31"),
    *(
        "\t2022-03-01",
        "2022-03-01\n",
        "2022-03-01t00:00",
        "+2022-03-01",
        "２０２２-03-01",
    ),
]
_EDGE_CASE_NUMBERS = [
    *(
        "",
        " ",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "2f",
        "0x1p3",
        "1,234",
        "<5",
        "1 2",
        "--",
        "e",
    ),
    *(
        "١٢",
        "\t4",
        "4\n",
        "-1",
        "-3.5",
        "-0",
        "0.0",
        "+7",
        " 12 ",
        "1.25e2",
        "5e-1",
        "x" * 3000,
    ),
]
_DATE_TEMPLATES = [
    "{}T00:00:00.000",
    "{}T00:00:00.000",
    "{}",
    " {} ",
    "{} noon",
    "{}T23:59:59-11:00",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = Random(seed)
    sources, pages = _make_sources_and_pages(rng)
    return {
        "locations": LOCATIONS,
        "stored_states": STORED_STATES,
        "feed_sources": sources,
        "api_pages": pages,
        "raw_case_backfill": _make_backfill(rng),
        **{f"raw_{feed.name}": _submissions(rng, feed) for feed in FEEDS},
        **{f"stored_{feed.name}": _make_facts(rng, feed) for feed in FEEDS},
    }


def _make_record(
    rng: Random, feed: Feed, report_date: date, gap_share: float = 0.2
) -> list:
    """Generate one submission's raw fields, skewed so about a third of records share a location."""

    def random_measure() -> str | None:
        if rng.random() < gap_share:
            return None
        return (
            rng.choice(_EDGE_CASE_NUMBERS)
            if rng.random() < 0.2
            else str(rng.randrange(3000))
        )

    use_report_date = rng.random() > 0.05
    use_known_code = rng.random() > 0.06
    date_template = rng.choice(_DATE_TEMPLATES if use_report_date else _EDGE_CASE_DATES)
    fields = [date_template and date_template.format(report_date)]
    if feed.code_field:
        codes = ["CA"] * 3 + [code for code, _ in LOCATIONS[:-1]]
        fields.append(rng.choice(codes if use_known_code else _BAD_CODES))
    return fields + [random_measure() for _ in feed.measures]


def _submissions(rng: Random, feed: Feed) -> list[tuple]:
    """Generate submissions whose ``seq`` is independent of arrival time."""
    start_dates = (date(2021, 10, 24), date(2022, 3, 8), date(2022, 5, 24))
    rows = []
    for report_date in (
        start + timedelta(days=n) for start in start_dates for n in range(14)
    ):
        gap_share = rng.choice([0.1, 0.1, 0.9])
        for _ in range(rng.choice([2, 14, 40] if feed.code_field else [0, 1, 1, 10])):
            record = _make_record(rng, feed, report_date, gap_share)
            for _ in range(rng.choice([1, 1, 1, 3])):
                delay = timedelta(
                    hours=rng.choice([-24, 0, 2.5, 6, 24, 72, 168, 192, 700])
                )
                rows.append((*record, datetime.combine(report_date, time()) + delay))
    seqs = rng.sample(range(-len(rows), 4 * len(rows)), len(rows))
    return [(seq, *row) for seq, row in zip(seqs, rows)]


def _make_backfill(rng: Random) -> list[tuple]:
    rows = []
    for seq in range(150):
        report_date = date(2021, 7, 25) + timedelta(days=rng.randrange(20))
        date_text, code, cases, _, deaths, _ = _make_record(
            rng, CASES, report_date, gap_share=0.4
        )
        footnote = rng.choice([None, 'says "see\nbelow", é'])
        rows += [(seq, code, date_text, deaths, cases, footnote)] * rng.choice(
            [1, 1, 5]
        )
    return rows


def _make_facts(rng: Random, feed: Feed) -> list[tuple]:
    """Generate time series with gaps, nulls, fractions, spikes, ties and decreasing totals."""
    codes = [code for code, _ in STORED_STATES] + ["lower", ' Q,\n"x" ']
    rows = []
    for key in ([code] for code in codes) if feed.code_field else [[]]:
        reporting_rate = (
            0.9 if key in (["CA"], []) else rng.choice([0.02, 0.3, 0.95, 0.95])
        )
        null_rates = [
            rng.choice([0, 0.1, 0.1, 0.1, 0.1, 0.1, 1]) for _ in feed.measures
        ]
        for n in range(92):
            values = []
            for measure, null_rate in zip(feed.measures, null_rates):
                if measure in feed.daily_measures:
                    value = rng.choice([0, 0, 0, 0, 0, 0.5, 1, 2, 3] * 4 + [40, 500])
                else:
                    value = n // 4 * 110 + rng.choice([0, 0, 0.25, 300])
                values.append(None if rng.random() < null_rate else value)
            if rng.random() < reporting_rate:
                rows.append((*key, date(2021, 8, 1) + timedelta(days=n), *values))
    rng.shuffle(rows)
    return with_row_numbers(rows)


def _make_sources_and_pages(rng: Random) -> tuple[list[tuple], list[tuple]]:
    """Generate sources and pages covering every pagination outcome, plus unreachable pages."""
    bad_responses = [
        *(
            (None, None),
            (None, "[]"),
            (500, "[]"),
            (400, "[{}]"),
            (200, None),
            (200, ""),
        ),
        *(
            (200, "{}"),
            (200, "null"),
            (200, "[null]"),
            (200, "[{}, 1]"),
            (200, "[[{}]]"),
        ),
        *(
            (200, '[{"state": "CA"'),
            (200, "[{}] and more"),
            (200, "[{}]]"),
            (200, "<html>"),
        ),
    ]
    last_pages = [*bad_responses, "missing", "missing", *["short"] * 14]
    sources = []
    pages = [(999, 0, 200, '[{"state": "CA"}]')]
    for source_id, last_page in enumerate(last_pages):
        feed = FEEDS[source_id % len(FEEDS)]
        limit = rng.choice([1, 4, 9])
        sources.append((source_id, feed.name, limit, _make_csv_file(rng, feed)))
        num_full_pages = rng.choice([0, 1, 3])
        for page_no in range(num_full_pages):
            body = _make_json_page(rng, feed, limit + rng.choice([0, 0, 2]))
            pages.append((source_id, page_no * limit, rng.choice([200, 399]), body))
        last_offset = num_full_pages * limit
        if last_page == "short":
            last_page = (200, _make_json_page(rng, feed, rng.randrange(limit)))
        if last_page != "missing":
            pages.append((source_id, last_offset, *last_page))
        for unreachable_offset in (
            -limit,
            last_offset + limit,
            last_offset + 2 * limit + 1,
        ):
            pages.append(
                (source_id, unreachable_offset, 200, _make_json_page(rng, feed, limit))
            )
    rng.shuffle(pages)
    return sources, with_row_numbers(pages)


def _make_recent_record(rng: Random, feed: Feed) -> dict:
    report_date = date(2022, 5, 25) + timedelta(days=rng.randrange(12))
    return dict(zip(feed.fields, _make_record(rng, feed, report_date)))


def _make_json_page(rng: Random, feed: Feed, num_records: int) -> str:
    overrides = [
        {},
        {feed.fields[-1]: 17},
        {"STATE": "shouted", "note": None},
        {"review": {"state": "open", "flags": ["}]"]}, "checked": True},
        {"tot_cases": "1", "booster_cum": "2"},
    ]
    records = [
        _make_recent_record(rng, feed) | rng.choice(overrides)
        for _ in range(num_records)
    ]
    partial_records = [
        {k: v for k, v in record.items() if rng.random() > 0.05} for record in records
    ]
    return json.dumps(partial_records, indent=rng.choice([None, 1]))


def _make_csv_file(rng: Random, feed: Feed) -> str | None:
    header = [*feed.fields[: rng.choice([-1, None])], "remark", "State"]
    rng.shuffle(header)
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerow(header)
    for _ in range(rng.choice([0, 15, 15, 15])):
        remark = rng.choice(["", "a\\", 'one, "two"', "two\n\nlines"])
        record = _make_recent_record(rng, feed) | {"remark": remark}
        writer.writerow(
            [record.get(name) for name in header][: rng.choice([None] * 6 + [0, 3])]
        )
    return rng.choice(
        [buffer.getvalue()] * 4 + [buffer.getvalue().rstrip("\r\n")] * 3 + ["", None]
    )

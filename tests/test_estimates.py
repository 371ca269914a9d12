"""Check that sketch-based estimates stay within their error bounds."""

import math
from collections import Counter, defaultdict
from datetime import datetime

from epiledger.plans import estimates
from epiledger.sql_specs import load_spec
from tests.comparing import run_sql
from tests.tables import with_row_numbers, write_tables


def test_quantile_rank_error_is_within_half_a_percent(spark, medium_dir):
    exact_sql = """
        SELECT strftime(report_date, '%Y-%m') AS month, new_cases / population * 100000 AS rate
        FROM stored_cases JOIN stored_states USING (state_code)
        WHERE state_code != 'US' AND population > 0 AND new_cases IS NOT NULL
        ORDER BY rate
    """
    rates = defaultdict(list)
    for row in run_sql(medium_dir, exact_sql).to_pylist():
        rates[row["month"]].append(row["rate"])
        rates["all"].append(row["rate"])

    quantiles = estimates.approx_incidence_quantiles(spark, medium_dir).collect()
    assert len(quantiles) == 5 * len(rates)
    for period, percentile, count, estimate in quantiles:
        assert count == len(rates[period])
        min_rank = max(math.floor((percentile / 100 - 0.005) * count), 1)
        max_rank = min(math.ceil((percentile / 100 + 0.005) * count), count)
        assert rates[period][min_rank - 1] <= estimate <= rates[period][max_rank - 1]


def test_distinct_counts_are_within_five_percent(spark, medium_dir):
    exact_sql = f"""
        SELECT feed, coalesce(month, 'all'), count(*), count(DISTINCT state_code),
            count(DISTINCT (state_code, report_date))
        FROM (
            SELECT *, strftime(received_at, '%Y-%m') AS month
            FROM ({load_spec("screened_submissions")})
        )
        WHERE state_code IS NOT NULL AND report_date IS NOT NULL
        GROUP BY feed, ROLLUP (month)
    """
    expected = sorted(
        tuple(row.values()) for row in run_sql(medium_dir, exact_sql).to_pylist()
    )
    actual = sorted(estimates.approx_distinct_reports(spark, medium_dir).collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for row, expected_row in zip(actual, expected):
        for estimate, count in zip(row[3:], expected_row[3:]):
            assert abs(estimate - count) <= max(0.05 * count, 2)


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    counts = Counter({"HOT": 20_000, "": 600, "LIGHT": 299, None: 5_000})
    counts.update(f"ONCE{n}" for n in range(60_000 - 20_899))
    rows = [
        (None, code, *[None] * 4, datetime(2022, 1, 9)) for code in counts.elements()
    ]
    landing_dir = write_tables(tmp_path, raw_cases=with_row_numbers(rows))

    heavy_hitters = estimates.approx_heavy_submitters(spark, landing_dir).collect()
    assert {row.code_text for row in heavy_hitters} == {"HOT", ""}
    for row in heavy_hitters:
        assert row.month_rows == 60_000
        assert abs(row.approx_rows - counts[row.code_text]) <= 300

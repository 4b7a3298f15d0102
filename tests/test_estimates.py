"""Tests that approximate aggregates stay within their error bounds."""

from collections import defaultdict

import pytest

from plenaria.queries import bills, dashboard
from plenaria.queries.definitions import expand_dependencies
from tests.support import get_data_dir, run_duckdb_sql, collect_sorted

EXACT_COUNTS_SQL = """-- uses: clean_events
    SELECT label, count(*),
        count(DISTINCT (council_id, bill_id)) FILTER (bill_id IS NOT NULL),
        count(DISTINCT (council_id, author)) FILTER (author IS NOT NULL),
        count(DISTINCT (council_id, session_date))
    FROM (
        SELECT *, unnest([strftime(session_date, '%Y-%m'), session_year::VARCHAR, 'all']) AS label
        FROM clean_events
    )
    GROUP BY label
"""
EXACT_DAYS_SQL = """-- uses: bill_lifecycle
    SELECT current_status, days_in_process FROM bill_lifecycle WHERE bill_id <> ''
"""


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else get_data_dir("sf0.1")


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    _, exact = run_duckdb_sql(expand_dependencies(EXACT_COUNTS_SQL), data_dir)
    estimated = collect_sorted(dashboard.approx_monthly_kpis(spark, data_dir))
    assert estimated == [
        (
            label,
            n_events,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )
        for label, n_events, *distinct_counts in sorted(exact)
    ]


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, data_dir):
    days_by_status = defaultdict(list)
    for status, n_days in run_duckdb_sql(expand_dependencies(EXACT_DAYS_SQL), data_dir)[
        1
    ]:
        days_by_status[status].append(n_days)
    rows = bills.approx_days_in_process(spark, data_dir).collect()
    assert {row.current_status: row.n_bills for row in rows} == {
        s: len(d) for s, d in days_by_status.items()
    }
    for status, n_bills, *values in rows:
        for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
            assert value in days_by_status[status]
            assert (
                sum(d < value for d in days_by_status[status])
                <= (quantile + 0.005) * n_bills
            )
            assert (
                sum(d <= value for d in days_by_status[status])
                >= (quantile - 0.005) * n_bills
            )


def test_empty_input_returns_only_grand_total(spark, empty_dir):
    assert collect_sorted(dashboard.approx_monthly_kpis(spark, empty_dir)) == [
        ("all", 0, 0, 0, 0)
    ]
    assert bills.approx_days_in_process(spark, empty_dir).isEmpty()

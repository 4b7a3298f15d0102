"""Check that every query with a SQL definition returns exactly the same rows as that SQL."""

import pytest

from plenaria.queries.catalog import QUERIES
from plenaria.queries.definitions import load_definition, has_definition
from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    get_data_dir,
    precompute_results,
    settings,
)

QUERIES_WITH_SQL = [name for name in QUERIES if has_definition(name)]


def precompute_comparisons(request, spark, data_dir):
    def compare_with_sql(name):
        return assert_matches_sql(
            QUERIES[name](spark, data_dir), load_definition(name), data_dir
        )

    return precompute_results(request, compare_with_sql)


class TestOnSampleTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def n_matching_rows(request, spark):
        yield from precompute_comparisons(request, spark, get_data_dir("sf0.01"))

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query(self, n_matching_rows, name):
        assert n_matching_rows[name].result() > 0


class TestOnEdgeCasesWithLargeScalePlans:
    @pytest.fixture(scope="class")
    @staticmethod
    def n_matching_rows(request, spark, odd_dir):
        with settings(spark, LARGE_SCALE_CONF):
            yield from precompute_comparisons(request, spark, odd_dir)

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query(self, n_matching_rows, name):
        assert n_matching_rows[name].result() > 0


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def n_matching_rows(request, spark, empty_dir):
        yield from precompute_comparisons(request, spark, empty_dir)

    # load_event_base fails when there are no input files; see the event CSV tests.
    @pytest.mark.parametrize(
        "name", [name for name in QUERIES_WITH_SQL if name != "load_event_base"]
    )
    def test_query(self, n_matching_rows, name):
        has_overall_row = name in ("quality_score", "extraction_stats")
        assert n_matching_rows[name].result() == has_overall_row

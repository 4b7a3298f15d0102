import pytest

from plenaria.llm import definitions, queries
from tests.support import assert_matches_sql, get_data_dir


@pytest.mark.parametrize(
    ("query", "table", "statement"),
    [
        (queries.duplicate_groups, "documents", definitions.DUPLICATE_GROUPS_SQL),
        (queries.nearest_embeddings, "embeddings", definitions.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["duplicate_groups", "nearest_embeddings"],
)
def test_query_matches_reference_sql(spark, query, table, statement):
    data_dir = get_data_dir("sf0.01")
    create_view_sql = f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet';"
    assert (
        assert_matches_sql(
            query(spark, data_dir), create_view_sql + statement, data_dir
        )
        > 0
    )

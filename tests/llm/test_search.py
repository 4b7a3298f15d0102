import math
import random

import pytest
from pyspark.sql.functions import col, lit

from plenaria.llm import queries
from plenaria.llm.search import quantize, top_inner_products
from tests.llm.support import COLLIDING_COLUMN_NAMES, load_sample_rows
from tests.support import get_data_dir, collect_sorted


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id BIGINT, vector ARRAY<BIGINT>").coalesce(2)
    return df.withColumns(
        dict.fromkeys([*COLLIDING_COLUMN_NAMES, "column"], lit("extra"))
    )


def brute_force_top_k(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> list[tuple]:
    hits = []
    for query_id, query in query_rows:
        scores = [
            (
                max(
                    min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1), -(2**63)
                ),
                vec_id,
            )
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        top_k = sorted(scores, key=lambda hit: (-hit[0], hit[1]))[:k]
        hits += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(hits)


@pytest.mark.parametrize("density", [0.05, 0.3, 1])
def test_sparse_and_dense_vectors_match_brute_force_across_blocks(spark, density):
    rng = random.Random(0)
    rows = [
        (vec_id, [rng.randint(-3, 3) * (rng.random() < density) for _ in range(24)])
        for vec_id in range(-100, 200)
    ]
    rows += [(vec_id, rows[0][1]) for vec_id in range(200, 350)]
    result_df = top_inner_products(
        make_vectors_df(spark, rows[::4]), make_vectors_df(spark, rows), 5, 2000
    )
    assert collect_sorted(result_df) == brute_force_top_k(rows[::4], rows, 5)


def test_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, []),
        (2, [7]),
        (3, [2**40, -1, 5]),
        (4, [-(2**63), 0]),
        (5, [70_000, 70_000]),
    ]
    invalid_rows = [(6, None), (7, [1, None]), (None, [9])]
    vectors_df = make_vectors_df(spark, valid_rows + valid_rows[1:2] + invalid_rows)
    assert collect_sorted(
        top_inner_products(vectors_df, vectors_df, 9)
    ) == brute_force_top_k(valid_rows, valid_rows + valid_rows[1:2], 9)


def test_empty_input_or_self_match_returns_no_rows(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    for queries_df, candidates_df in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert top_inner_products(queries_df, candidates_df, 5).count() == 0


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    embeddings = [
        [0.999, -0.001, -0.0],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf, 1.0],
    ]
    embeddings_df = spark.createDataFrame(
        [(row,) for row in embeddings], "embedding ARRAY<FLOAT>"
    )
    actual = [
        row[0] for row in embeddings_df.select(quantize(col("embedding"))).collect()
    ]
    assert actual == [[255, -1, 0], [], None, None, None, None]


def test_query_matches_brute_force_on_sample_data(spark):
    rows = [
        (row[0], [math.floor(256 * x) for x in row[1]])
        for row in load_sample_rows("embeddings")
    ]
    result_df = queries.nearest_embeddings(spark, get_data_dir("sf0.001"))
    assert collect_sorted(result_df) == brute_force_top_k(
        [row for row in rows if row[0] % 50 == 0], rows, 5
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]

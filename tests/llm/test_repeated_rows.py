"""Test that results stay complete and work stays linear with heavily duplicated rows or ids."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from plenaria.llm import mixing, near_duplicates, repeated_spans, search
from tests.llm.support import make_documents_df, make_document_rows, generate_text
from tests.support import LARGE_SCALE_CONF, settings, collect_sorted

N_REPEATS = 300


@pytest.fixture
def row_counts(monkeypatch):
    """Return a helper that spies on a function and records the output row count of each call."""

    def spy_on(module, name: str) -> list[int]:
        original_fn, counts = getattr(module, name), []

        def wrapper(*args) -> DataFrame:
            df = original_fn(*args)
            counts.append(df.count())
            return df

        monkeypatch.setattr(module, name, wrapper)
        return counts

    return spy_on


def test_edge_between_duplicated_rows_is_confirmed_once(spark, row_counts):
    edge_counts = row_counts(near_duplicates, "_confirm")
    rows = (
        make_document_rows(
            [
                generate_text(1, 100),
                f"{generate_text(1, 100)} kata",
                generate_text(2, 100),
            ]
        )
        * N_REPEATS
    )
    result_df = near_duplicates.find_near_duplicates(make_documents_df(spark, rows))
    assignment_counts = Counter(collect_sorted(result_df, "doc_id", "component_id"))
    assert assignment_counts == dict.fromkeys([(0, 0), (1, 0), (2, 2)], N_REPEATS)
    assert edge_counts == [1]


def test_shared_doc_id_does_not_fan_out_candidate_pairs(spark, row_counts):
    pair_counts = row_counts(near_duplicates, "_with_sets")
    texts = [generate_text(n, 100) for n in range(N_REPEATS)]
    rows = make_document_rows(texts) + [(-1, f"{text} kata") for text in texts]
    result_df = near_duplicates.find_near_duplicates(make_documents_df(spark, rows))
    assert collect_sorted(result_df, "component_id") == [(-1,)] * len(rows)
    assert pair_counts == [N_REPEATS]


def test_suffix_arrays_index_two_duplicates_and_all_duplicates_get_spans(
    spark, row_counts
):
    indexed_counts = row_counts(repeated_spans, "_witnesses")
    passage = generate_text(1, 100)
    rows = [(None, passage, "ka", "web")] * N_REPEATS + make_document_rows(
        [f"<{passage}>", generate_text(2, 100)]
    )
    result_df = repeated_spans.find_repeated_spans(
        make_documents_df(spark, rows)
    ).select("row.doc_id", "spans")
    assert Counter(
        (doc_id, *map(tuple, spans)) for doc_id, spans in result_df.collect()
    ) == {
        (None, (0, len(passage))): N_REPEATS,
        (0, (1, len(passage) + 1)): 1,
        (1,): 1,
    }
    assert indexed_counts == [2 + 1]


def test_duplicate_candidates_are_capped_but_still_fill_top_k(spark, row_counts):
    candidate_counts = row_counts(search, "_rankable_copies")
    rows = [(1, [1, 1]), (2, [9, 9])] + [(3, [2, 3])] * N_REPEATS
    vectors_df = spark.createDataFrame(rows, "vec_id BIGINT, vector ARRAY<BIGINT>")
    result_df = search.top_inner_products(
        vectors_df.filter("vec_id = 1"), vectors_df, k=3
    )
    assert collect_sorted(result_df) == [(1, 1, 2, 18), (1, 2, 3, 5), (1, 3, 3, 5)]
    assert candidate_counts == [2 + 3]


def test_mix_spreads_duplicate_rows_across_partitions(spark):
    rows = [(7, "one two", "ka", "hot")] * N_REPEATS + make_document_rows(
        ["one two"] * 2 * N_REPEATS
    )
    with settings(spark, LARGE_SCALE_CONF):
        mixed_df = mixing.mix_sources(
            make_documents_df(spark, rows), {"hot": 1, "web": 1}
        )
        rows_per_partition = Counter(
            collect_sorted(
                mixed_df.filter("source = 'hot'").select(spark_partition_id())
            )
        )
    assert rows_per_partition.total() == 1.5 * N_REPEATS
    assert max(rows_per_partition.values()) < N_REPEATS

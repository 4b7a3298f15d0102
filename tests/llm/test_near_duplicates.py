import itertools
import random

import pytest

from plenaria.llm import near_duplicates, queries
from plenaria.llm.near_duplicates import (
    LshForestConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
    split_words,
)
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    find_connected_components,
    get_data_dir,
    settings,
)


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    shingle_sets = []
    for doc_id, text, *_ in rows:
        tokens = split_words(text, lower=True)
        starts = range(max(len(tokens) - 4, bool(tokens)))
        shingle_sets.append(
            (doc_id, {tuple(tokens[start : start + 5]) for start in starts})
        )
    edges = [
        (id_a, id_b)
        for (id_a, set_a), (id_b, set_b) in itertools.combinations(shingle_sets, 2)
        if None not in (id_a, id_b)
        and set_a
        and 7 * len(set_a & set_b) >= 3 * (len(set_a) + len(set_b))
    ]
    component_ids = {
        doc_id: min(component)
        for component in find_connected_components(edges)
        for doc_id in component
    }
    return [
        (n, len(shingles), component_ids.get(n, n), component_ids.get(n, n) == n)
        for n, shingles in shingle_sets
    ]


def make_word_sequence(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    tokens = text.split()
    for index in random.Random(seed).sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{seed}"
    return " ".join(tokens)


def test_thresholds_transitive_matches_and_edge_cases_match_brute_force(spark):
    texts = [
        *(
            make_word_sequence(0, 44),
            make_word_sequence(0, 34),
            make_word_sequence(100, 144),
            make_word_sequence(100, 133),
        ),
        *(make_word_sequence(start, start + 60) for start in range(400, 200, -7)),
        *("a b c", "A\tB\nC ", "a b c d", "É", "é", "x " * 5, "x " * 500),
        *(
            apply_random_edits(generate_text(n // 4, 100), n % 4 + 1, n)
            for n in range(200, 260)
        ),
    ]
    rows = make_document_rows(texts) + make_edge_case_rows()
    expected = brute_force_near_duplicates(rows)
    assert [row[2] for row in expected[:5]] == [0, 0, 2, 3, 4] and expected[32][2] == 4
    assert_same_rows(
        find_near_duplicates(make_documents_df(spark, rows)).collect(), expected
    )


def test_dense_clusters_match_brute_force_with_large_scale_conf(spark):
    passage = make_word_sequence(0, 120)
    texts_with_passage = [f"{passage} {generate_text(n, 50)}" for n in range(150)]
    texts = texts_with_passage + [
        apply_random_edits(text, 4, n) for n, text in enumerate(texts_with_passage[:40])
    ]
    texts += [
        apply_random_edits(make_word_sequence(500, 620), 3, n) for n in range(120)
    ] + [make_word_sequence(500, 620)]
    # These match only each other, and only through shingles common to the whole cluster.
    texts += [
        f"{make_word_sequence(0, 80)} {generate_text(n, 12)}" for n in (300, 301)
    ] + [passage]
    lsh_config = LshForestConfig(n_neighbours=1)
    with settings(spark, LARGE_SCALE_CONF):
        actual = find_near_duplicates(
            make_documents_df(spark, make_document_rows(texts)), lsh_config
        ).collect()
    assert_same_rows(actual, brute_force_near_duplicates(make_document_rows(texts)))


def test_candidate_pair_count_is_linear_for_large_duplicate_groups(spark, monkeypatch):
    original_confirm = near_duplicates._confirm
    candidate_counts = []

    def confirm_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_confirm(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    texts = [
        apply_random_edits(make_word_sequence(0, 150), 1, n) for n in range(1500)
    ] + [make_word_sequence(200, 300)] * 1500
    result_df = find_near_duplicates(
        make_documents_df(spark, make_document_rows(texts))
    )
    assert sorted(result_df.groupBy("component_id").count().collect()) == [
        (0, 1500),
        (1500, 1500),
    ]
    assert sum(candidate_counts) < 5 * 1500


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    text = generate_text(1, 80)
    rows = [
        (3, text),
        (3, text),
        (4, apply_random_edits(text, 1, 0)),
        (5, None),
        (6, None),
        (None, text),
    ]
    docs_df = make_documents_df(spark, rows)
    input_rows = docs_df.collect()
    assert_same_rows(
        drop_near_duplicates(docs_df).collect(), [input_rows[0], *input_rows[3:]]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_shingles(spark, rows):
    assert find_near_duplicates(
        make_documents_df(spark, rows)
    ).collect() == brute_force_near_duplicates(rows)


def test_query_matches_brute_force_on_sample_data(spark):
    actual = queries.duplicate_groups(spark, get_data_dir("sf0.001")).collect()
    assert_same_rows(actual, brute_force_near_duplicates(load_sample_rows()))
    assert not all(row.kept for row in actual)

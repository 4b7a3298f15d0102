import random
from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from plenaria.llm import queries
from plenaria.llm.decision_list import (
    Condition,
    Rule,
    build_first_match_expr,
    learn_rules,
)
from plenaria.llm.quality import classify_quality
from tests.llm.support import (
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
    split_words,
)
from tests.support import assert_same_rows, get_data_dir, collect_sorted

COUNT_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def compute_expected_counts(doc_id: int | None, text: str | None, *_) -> tuple:
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    return (
        doc_id,
        len(tokens),
        sum(len(token.decode()) for token in tokens),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens),
    )


def test_counts_match_brute_force_and_only_base_rules_apply_without_labels(spark):
    eight_words = generate_text(0, 8)
    texts = [
        *("a " * n for n in (7, 8, 9, 19)),
        *(f"{eight_words} {generate_text(9, n)} {eight_words}" for n in (37, 38)),
        *(eight_words, eight_words, generate_text(9, 20)),
        "a\n\n \n \na\na\r\na\r\n b\n\xa0\n\xa0",
        "<p>#1 & 50% | $3*</p>",
    ]
    rows = make_document_rows(texts) + make_edge_case_rows()
    classified_df = classify_quality(
        make_documents_df(spark, rows), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert_same_rows(
        collect_sorted(classified_df, *COUNT_COLUMNS),
        (compute_expected_counts(*row) for row in rows),
    )
    assert classified_df.filter("kept = base_failed").count() == 0


def test_sequential_covering_recovers_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    examples = dict(zip(["a", "b", "c", "noise"], rng.random((4, 4000))))
    true_labels = (examples["a"] > 0.7) & (examples["b"] <= 0.5) | (
        examples["c"] <= 0.08
    )
    rules = learn_rules(
        examples, true_labels ^ (rng.random(4000) < 0.03), 0.8, min_covered=10
    )
    rule_features = sorted(
        sorted({c.feature for c in rule.conditions}) for rule in rules
    )
    assert rule_features == [["a", "b"], ["c"]]
    assert (
        np.any([rule.covers(examples) for rule in rules], axis=0) == true_labels
    ).mean() > 0.99


def test_random_labels_and_constant_features_yield_no_rules():
    rng = np.random.default_rng(1)
    examples = {"noise": rng.random(2000), "constant": np.ones(2000)}
    assert learn_rules(examples, rng.random(2000) < 0.2, 0.8, min_covered=10) == []


def test_returns_first_matching_rule(spark):
    rules = [
        Rule((Condition("x", ">", 0.5), Condition("x", "<=", 1.5))),
        Rule((Condition("x", ">", 0.5),)),
    ]
    result_df = spark.range(3).select(
        "id", build_first_match_expr(rules, {"x": col("id")}).alias("rule")
    )
    assert collect_sorted(result_df) == [
        (0, None),
        (1, "x > 0.5 AND x <= 1.5"),
        (2, "x > 0.5"),
    ]


def test_handles_null_and_duplicate_labels(spark):
    # Synthetic low-quality text: prose with a symbol after every word.
    texts = [
        generate_text(i, 60).replace(" ", "# " if i % 3 == 0 else " ")
        for i in range(90)
    ]
    labels = [(i, int(i % 3 > 0)) for i in range(60)] * 2 + [
        (None, 0),
        (1, None),
        (2, 0),
        (999, 0),
    ]
    classified_df = classify_quality(
        make_documents_df(spark, make_document_rows(texts)),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )
    assert collect_sorted(classified_df, "doc_id", "kept") == [
        (i, i % 3 > 0) for i in range(90)
    ]


def test_low_lexical_diversity_rule_keeps_very_long_text(spark):
    # Synthetic low-quality text: a few distinct words repeated in random order.
    low_quality_texts = [
        " ".join(random.Random(i).choices(generate_text(i, 12).split(), k=90))
        for i in range(30)
    ]
    texts = [
        *low_quality_texts,
        *(generate_text(i, 90) for i in range(60)),
        generate_text(0, 100_000),
    ]
    labels_df = spark.createDataFrame(
        [(i, int(i >= 30)) for i in range(90)], LABEL_SCHEMA
    )
    classified_df = classify_quality(
        make_documents_df(spark, make_document_rows(texts)), labels_df
    )
    assert collect_sorted(classified_df, "doc_id", "kept") == [
        (i, i >= 30) for i in range(91)
    ]


def test_empty_input(spark):
    assert (
        classify_quality(
            make_documents_df(spark, []), spark.createDataFrame([(1, 0)], LABEL_SCHEMA)
        ).count()
        == 0
    )


def test_held_out_accuracy_on_sample_data(spark):
    docs_df, labels_df = (
        queries.read_table(spark, get_data_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    classified_df = classify_quality(
        docs_df, labels_df.filter("doc_id % 3 > 0")
    ).filter("NOT base_failed")
    held_out_rows = collect_sorted(
        classified_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id"),
        "kept",
        "quality",
    )
    assert sum(not kept for kept, _ in held_out_rows) > 3
    assert np.mean([kept == quality for kept, quality in held_out_rows]) > 0.97


def test_query_matches_brute_force_on_sample_data(spark):
    classified_df = queries.classify_document_quality(spark, get_data_dir("sf0.001"))
    assert_same_rows(
        collect_sorted(classified_df, *COUNT_COLUMNS),
        (compute_expected_counts(*row) for row in load_sample_rows()),
    )

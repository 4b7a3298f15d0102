import math
import pickle
import time
import timeit
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from plenaria.llm import batches, hmm, queries
from plenaria.llm.language_model import build_vocabulary, encode, score, score_documents
from tests.llm.support import (
    SYLLABLES,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
    split_words,
)
from tests.support import LARGE_SCALE_CONF, get_data_dir, settings

END_TOKEN = b" "
ROWS = make_document_rows(
    generate_text(n, 60, lang) for n in range(10) for lang in SYLLABLES
)


def assert_matches_unigrams(scored_rows, rows, is_held_out):
    tokenized_docs = [
        (row[0], split_words(row[1], lower=True) + [END_TOKEN]) for row in rows
    ]
    counts = Counter(
        t
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for t in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            *(
                doc_id,
                is_held_out(doc_id),
                len(tokens),
                sum(t in counts for t in tokens),
            ),
            *(
                counts.total(),
                math.fsum(
                    math.log10((counts[t] + 0.1) / smoothed_total) for t in tokens
                ),
            ),
        )
        for doc_id, tokens in tokenized_docs
    ]
    actual = [tuple(row[:-1]) for row in scored_rows]
    for actual_row, expected_row in zip(
        sorted(actual, key=str), sorted(expected, key=str), strict=True
    ):
        assert actual_row == (
            *expected_row[:-1],
            pytest.approx(expected_row[-1], rel=1e-9),
        )
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_scores_edge_case_rows(spark):
    rows = ROWS + make_edge_case_rows() + [(90, "KA É é unseen", "ka", "web")]
    scored_df = score_documents(
        make_documents_df(spark, rows), col("doc_id") > 25, n_iterations=1
    )
    assert_matches_unigrams(
        scored_df.collect(), rows, lambda doc_id: (doc_id or 0) > 25
    )


@pytest.mark.parametrize("rows", [[], ROWS[:2]])
def test_empty_training_set(spark, rows):
    scored_df = score_documents(
        make_documents_df(spark, rows), lit(True), n_iterations=1
    )
    assert_matches_unigrams(scored_df.collect(), rows, lambda doc_id: True)


def test_distributed_baum_welch_matches_local_step_and_increases_likelihood(spark):
    docs_df = make_documents_df(spark, ROWS, n_partitions=3).select("doc_id", "text")
    vocabulary = build_vocabulary(docs_df)
    encoded_df = encode(docs_df, vocabulary)
    symbols = encoded_df.toArrow()["symbols"].combine_chunks()
    initial_model = hmm.maximize(
        np.random.default_rng(0).random((4 + vocabulary.n_symbols, 3))
    )
    trained_model = hmm.baum_welch(
        encoded_df.repartition(3), initial_model, n_iterations=1
    )
    for actual, expected in zip(
        trained_model, hmm.maximize(hmm.expected_counts(initial_model, symbols))
    ):
        assert actual == pytest.approx(expected)
    assert trained_model.emissions.sum(axis=0) == pytest.approx(1)
    assert (
        hmm.log_likelihoods(trained_model, symbols).sum()
        > hmm.log_likelihoods(initial_model, symbols).sum()
    )


def test_tail_word_probabilities_sum_to_class_probability(spark):
    docs_df = make_documents_df(spark, ROWS).select("doc_id", "text")
    known_words = sorted(
        {
            word.decode()
            for row in ROWS
            for word in split_words(row[1])
            if word.endswith(b"a")
        }
    )
    eval_df = make_documents_df(
        spark, make_document_rows([*known_words, "unseena"])
    ).select("doc_id", "text")
    with settings(spark, LARGE_SCALE_CONF):
        vocabulary = build_vocabulary(docs_df, max_symbol_words=0, max_carried_words=20)
        uniform_model = hmm.maximize(np.ones((3 + vocabulary.n_symbols, 2)))
        scored_rows = score(
            encode(eval_df, vocabulary), vocabulary, uniform_model
        ).collect()
    # All symbols are equally likely, and each document has two: the "a" class and the end token.
    assert sum(10**row.score for row in scored_rows) == pytest.approx(
        vocabulary.n_symbols**-2
    )
    assert sum(row.n_known for row in scored_rows) == 2 * len(known_words) + 1


def test_rare_words_in_large_vocabulary_are_scored_by_context(spark):
    train_texts = [
        " ".join(f"{lang}{n % 20}y {lang}{n}x" for n in range(start, start + 100))
        for lang in "ab"
        for start in range(0, 20_000, 100)
    ]
    # Both words have the same count and last byte, and over 16,000 other words rank above them.
    eval_texts = [f"a1y a2y a3y {word} a4y a5y" for word in ("a9999x", "b9999x")]
    docs_df = make_documents_df(spark, make_document_rows(eval_texts + train_texts * 3))
    scored_df = score_documents(docs_df, col("doc_id") < 2)
    in_context, out_of_context = sorted(scored_df.filter("held_out").collect())
    assert in_context.base_score == pytest.approx(out_of_context.base_score)
    assert in_context.score > out_of_context.score + 0.5


def test_distributed_emission_table_matches_in_memory_model_scores(spark):
    long_word = "ka" * 40
    rows = ROWS + [
        (30, f"{long_word} " * 3, "ka", "web"),
        (31, "ka unseen", "ka", "web"),
    ]
    docs_df = make_documents_df(spark, rows).select("doc_id", "text")
    with settings(spark, LARGE_SCALE_CONF):
        vocabulary = build_vocabulary(
            docs_df.filter("doc_id < 31"), max_carried_words=10
        )
        encoded_df = encode(docs_df, vocabulary)
        initial_model = hmm.initialize_model(
            encoded_df, vocabulary.n_symbols, 3, n_carried=262
        )
        scored_rows = score(
            encoded_df, vocabulary, hmm.baum_welch(encoded_df, initial_model, 2)
        ).collect()

    table = encoded_df.toArrow().sort_by("doc_id")
    symbols = table["symbols"].combine_chunks()
    counts = Counter(word for row in rows[:-1] for word in split_words(row[1]))
    frequent_words = sorted(
        (word for word in counts if counts[word] >= 3), key=lambda w: (-counts[w], w)
    )
    symbol_by_word = {
        word: 256 + rank for rank, word in enumerate([END_TOKEN, *frequent_words])
    }
    for row, symbol_bytes in zip(rows, symbols.to_pylist(), strict=True):
        expected_symbols = [
            symbol_by_word.get(word, word[-1])
            for word in [*split_words(row[1]), END_TOKEN]
        ]
        assert (
            np.frombuffer(symbol_bytes, hmm.SYMBOL_DTYPE).tolist() == expected_symbols
        )
    emissions = np.vstack(
        [
            initial_model.emissions,
            *[initial_model.tail.base] * initial_model.tail.n_symbols,
        ]
    )
    local_model = hmm.Model(initial_model.initial, initial_model.transitions, emissions)
    for _ in range(2):
        local_model = hmm.maximize(hmm.expected_counts(local_model, symbols))
    expected = (
        hmm.log_likelihoods(local_model, symbols) / math.log(10)
        + table["log_shares"].to_numpy()
    )
    assert [row.score for row in sorted(scored_rows)] == pytest.approx(expected)


def test_model_outperforms_unigram_baseline_on_held_out_sample_data(spark):
    scored_rows = queries.compute_document_likelihoods(
        spark, get_data_dir("sf0.001")
    ).collect()
    assert_matches_unigrams(
        scored_rows,
        load_sample_rows(),
        lambda doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0,
    )
    held_out_rows = [row for row in scored_rows if row.held_out]
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


def test_pickling_model_does_not_slow_down_expected_counts():
    rng = np.random.default_rng(0)
    codes = rng.integers(500, size=50_000).astype(hmm.SYMBOL_DTYPE)
    symbols = batches.to_binary_array(codes, np.arange(0, 50_001, 100))
    sequences = pa.table({"_block": np.zeros(len(symbols), int), "symbols": symbols})
    model = hmm.maximize(rng.random((509, 8)))
    models = model, pickle.loads(pickle.dumps(model))
    count_fns = [hmm._Block(sequences, None, m).expected_counts for m in models]
    assert count_fns[1]()[1] == pytest.approx(hmm.expected_counts(model, symbols))
    timers = [timeit.Timer(count_fn, timer=time.thread_time) for count_fn in count_fns]
    original_time, unpickled_time = np.min(
        [[timer.timeit(1) for timer in timers] for _ in range(20)], axis=0
    )
    assert unpickled_time < 2 * original_time

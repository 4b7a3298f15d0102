import hashlib
import random
import re
from collections import Counter

import pytest

from plenaria.llm import queries
from plenaria.llm.repeated_spans import (
    find_repeated_passages,
    find_repeated_spans,
    remove_repeated_spans,
)
from tests.llm.support import (
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
    split_words,
)
from tests.support import LARGE_SCALE_CONF, assert_same_rows, get_data_dir, settings


def brute_force_repeated_windows(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(row[1] or "").encode() for row in rows]
    windows = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    spans = []
    for text, doc_windows in zip(texts, windows):
        repeat_mask = bytearray(len(text))
        for start in (
            i for i, window in enumerate(doc_windows) if window_counts[window] > 1
        ):
            repeat_mask[start : start + length] = b"x" * length
        spans.append(tuple(match.span() for match in re.finditer(b"x+", repeat_mask)))
    return [(row[0], row[1], doc_spans) for row, doc_spans in zip(rows, spans)]


def brute_force_repeated_passages(rows: list[tuple]) -> list[tuple]:
    tokenized_docs = [tuple(split_words(row[1])) for row in rows]
    ngram_counts = Counter(
        tokens[i : i + 51] for tokens in tokenized_docs for i in range(len(tokens) - 50)
    )
    expected = []
    for row, tokens in zip(rows, tokenized_docs):
        word_offsets = [
            word.span() for word in re.finditer(rb"\S+", (row[1] or "").encode())
        ]
        repeat_mask = bytearray(len(tokens))
        for start in (
            i for i in range(len(tokens) - 50) if ngram_counts[tokens[i : i + 51]] > 1
        ):
            repeat_mask[start : start + 51] = b"x" * 51
        runs = [run.span() for run in re.finditer(b"x+", repeat_mask)]
        expected.append(
            (
                *row[:2],
                tuple((word_offsets[a][0], word_offsets[b - 1][1]) for a, b in runs),
            )
        )
    return expected


def brute_force_repeat_lengths(rows: list[tuple]) -> list[tuple]:
    expected = []
    passages = (
        doc_passages for _, _, doc_passages in brute_force_repeated_passages(rows)
    )
    for (doc_id, text, spans), doc_passages in zip(
        brute_force_repeated_windows(rows, 400), passages
    ):
        text_bytes = bytearray((text or "").encode())
        n_bytes = len(text_bytes)
        for start, stop in reversed(spans):
            del text_bytes[start:stop]
        removal_stats = (
            n_bytes,
            n_bytes - len(text_bytes),
            len(spans),
            hashlib.sha256(text_bytes).hexdigest(),
        )
        expected.append(
            (
                doc_id,
                *removal_stats,
                sum(stop - start for start, stop in doc_passages),
                len(doc_passages),
            )
        )
    return expected


def assert_finds_all_spans(spark, rows, length, **options):
    result_rows = find_repeated_spans(
        make_documents_df(spark, rows), length, **options
    ).collect()
    actual = [
        (row.doc_id, row.text, tuple(map(tuple, spans))) for row, spans in result_rows
    ]
    assert_same_rows(actual, brute_force_repeated_windows(rows, length))


def test_boundaries_periodic_text_and_edge_cases_match_brute_force(spark):
    first, second, third, fourth = (generate_text(n, 200)[:400] for n in range(20, 24))
    texts = [
        *(f"<{first}>", f"[{first}]", f"<{second[:399]}>", f"[{second[:399]}]"),
        *(third[:200], third[200:], third, first + fourth, f"{fourth}|{fourth}"),
        *(
            "a" * 400,
            "b" * 401,
            "c" * 70_000,
            "Der " * 101,
            f"{generate_text(30, 20)} " * 9,
        ),
        generate_text(1, 30_000)[90_000:99_000],
    ]
    assert_finds_all_spans(
        spark, make_document_rows(texts) + make_edge_case_rows(), 400
    )


@pytest.mark.parametrize("length", [1, 9, 24])
def test_sharding_frequent_anchors_finds_all_repeats(spark, length):
    rng = random.Random(length)

    def generate_noise():
        return "".join(rng.choices("abé", k=rng.randrange(25)))

    texts = [
        f"{generate_noise()}{'a common passage!'[: length * 3 // 4]}{generate_noise()}"
        for _ in range(200)
    ]
    with settings(spark, LARGE_SCALE_CONF):
        assert_finds_all_spans(
            spark, make_document_rows(texts + texts[:1] * 30), length, shard_bytes=4096
        )


def test_word_level_passages_match_brute_force(spark):
    reflowed_text = generate_text(7, 120).replace(" ", "\v\r\n")
    rows = (
        [row[:4] for row in load_sample_rows()]
        + make_edge_case_rows()
        + make_document_rows(["a " * 52, reflowed_text])
    )
    expected = brute_force_repeated_passages(rows)
    result_rows = find_repeated_passages(make_documents_df(spark, rows)).collect()
    actual = [
        (row.doc_id, row.text, tuple(map(tuple, spans))) for row, spans in result_rows
    ]
    assert_same_rows(actual, expected)


def test_sharding_passages_finds_all_repeats(spark):
    rng = random.Random(5)

    def generate_noise():
        return " ".join(rng.choices("abé", k=rng.randrange(12)))

    rows = make_document_rows(
        f"{generate_noise()} {generate_text(42, 44)} {generate_noise()}"
        for _ in range(200)
    )
    result_rows = find_repeated_passages(
        make_documents_df(spark, rows), shard_bytes=4096
    ).collect()
    actual = [
        (row.doc_id, row.text, tuple(map(tuple, spans))) for row, spans in result_rows
    ]
    assert_same_rows(actual, brute_force_repeated_passages(rows))


def test_removal_preserves_columns_and_utf8_character_boundaries(spark):
    passage = generate_text(1, 100)
    # In UTF-8, "é" and "ũ" share their last byte, and "é" and "è" share their first.
    texts = [
        f"one é{passage}é two",
        f"three ũ{passage}è four",
        f"{passage}\n",
        None,
        " ",
    ]
    docs_df = make_documents_df(spark, make_document_rows(texts))
    cleaned_df = remove_repeated_spans(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert sorted(cleaned_df.select("doc_id", "text", "spans").collect()) == [
        (0, "one  two", "extra"),
        (1, "three  four", "extra"),
        (3, None, "extra"),
        (4, " ", "extra"),
    ]


def test_empty_input(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_data(spark):
    expected = brute_force_repeat_lengths(load_sample_rows())
    assert any(0 < row[2] < row[1] for row in expected)
    assert_same_rows(
        queries.summarize_span_removals(spark, get_data_dir("sf0.001")).collect(),
        expected,
    )


def test_query_reports_passages_over_50_words_but_under_400_bytes(spark, tmp_path):
    over_fifty_words = generate_text(40, 51)
    fifty_words = generate_text(41, 50)
    texts = [
        f"one {over_fifty_words} two",
        f"three {over_fifty_words} four",
        f"five {fifty_words}",
        f"six {fifty_words}",
    ]
    rows = (
        make_document_rows(texts)
        + make_edge_case_rows()
        + [(doc_id, over_fifty_words, "ka", "web") for doc_id in (None, -201)]
    )
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.summarize_span_removals(spark, str(tmp_path)).collect()
    assert_same_rows(actual, brute_force_repeat_lengths(rows))
    stats_by_doc_id = {
        row.doc_id: (row.n_removed, row.n_passage_bytes, row.n_passages)
        for row in actual
    }
    assert [stats_by_doc_id[doc_id] for doc_id in range(4)] == [
        (0, len(over_fifty_words), 1)
    ] * 2 + [(0, 0, 0)] * 2

import string
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from plenaria.llm import bpe, queries
from plenaria.scale.scratch import materialize
from tests.llm.support import (
    make_documents_arrow,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted


def test_each_stage_transforms_previous_stage_output(spark):
    passage = generate_text(99, 100)
    clean_rows = [
        (n, generate_text(100 + n, 150), "ka", "abc"[n % 3]) for n in range(30)
    ]
    dirty_rows = [
        (30, "1234 ...", "ka", "a"),
        (31, clean_rows[0][1], "ka", "b"),
        (32, f"{clean_rows[1][1]} kata", "ka", "c"),
        (33, f"{generate_text(33, 150)}<{passage}", "ka", "a"),
        (34, f"{passage}>{generate_text(34, 150)}", "ka", "a"),
    ]
    docs_df = make_documents_df(spark, clean_rows + dirty_rows + make_edge_case_rows())
    docs_df = input_df = docs_df.withColumn("n_chars", length("text").cast("bigint"))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, "unused"))
        assert docs_df.dtypes == input_df.dtypes
        stage_outputs.append(docs_df.collect())
    lang_filtered, deduplicated, trimmed, mixed = (
        {row.doc_id: row for row in rows if row.doc_id in range(35)}
        for rows in stage_outputs
    )
    assert set(lang_filtered) == set(range(35)) - {30}
    assert set(deduplicated) == set(trimmed) == set(lang_filtered) - {31, 32}
    assert (trimmed[33].text, trimmed[34].text) == (
        f"{generate_text(33, 150)}<",
        f">{generate_text(34, 150)}",
    )
    assert all(
        trimmed[n].text == text and trimmed[n].n_chars == len(text)
        for n, text, *_ in clean_rows
    )
    assert trimmed[33].n_chars == len(trimmed[33].text)
    assert mixed == trimmed and Counter(row.doc_id for row in stage_outputs[-1])[0] == 3

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "unused")
    decoded_df = bpe.decode(encoded_df, queries.load_default_vocabulary()).select(
        "doc_id", "text"
    )
    assert_same_rows(decoded_df.collect(), (row[:2] for row in stage_outputs[-1]))


def test_removes_repeated_passages_over_50_words_or_400_bytes(spark):
    over_fifty_words = " ".join(string.ascii_letters[:51])
    fifty_words = " ".join(string.ascii_letters[:1:-1])
    enclosing_span = f"{generate_text(1, 90).replace(' ', '-')} {over_fifty_words} {generate_text(2, 5)}"
    texts = [
        f"one {over_fifty_words} two",
        f"três {over_fifty_words}\nfour",
        over_fifty_words,
    ]
    texts += [
        f"five {fifty_words} six",
        f"seven {fifty_words} eight",
        f"<{enclosing_span}>",
        f"[{enclosing_span}]",
    ]
    result_df = corpus_pipeline.remove_repeated_spans(
        spark, make_documents_df(spark, make_document_rows(texts)), "unused"
    )
    expected = {
        0: "one  two",
        1: "três \nfour",
        3: texts[3],
        4: texts[4],
        5: "<>",
        6: "[]",
    }
    assert dict(collect_sorted(result_df, "doc_id", "text")) == expected


def test_failed_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    pq.write_table(
        make_documents_arrow(make_document_rows("abc")), tmp_path / "documents.parquet"
    )
    dirs = (str(tmp_path), str(tmp_path / "output"))
    started_stages = []

    def patch_stages(**conditions):
        def make_filter_stage(name):
            return lambda spark, docs_df, _: started_stages.append(
                name
            ) or docs_df.filter(conditions[name])

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [(n, make_filter_stage(n)) for n in conditions]
        )

    patch_stages(first="doc_id > 0", second="CAST(raise_error('stopped') AS BOOLEAN)")
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_with_checkpoints(spark, *dirs)
    patch_stages(first="doc_id > 0", second="doc_id < 2")
    for _ in range(2):
        assert collect_sorted(
            corpus_pipeline.run_with_checkpoints(spark, *dirs), "text"
        ) == [("b",)]
    assert started_stages == ["first", "second", "second"]


def test_empty_input(spark, tmp_path):
    table = make_documents_arrow([])
    table = table.append_column("n_chars", pc.utf8_length(table["text"]))
    pq.write_table(table, tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

import zlib

import numpy as np
import pyarrow as pa
import pytest

from plenaria.llm import crf, queries
from plenaria.llm.language import identify, filter_by_language_score, train_identifier
from tests.llm.support import (
    SYLLABLES,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)
from tests.support import assert_same_rows, get_data_dir

LABELLED_ROWS = [
    (1000 + 3 * n + lang_index, generate_text(n, 80, lang), lang, "web")
    for n in range(20, 32)
    for lang_index, lang in enumerate(SYLLABLES)
]


@pytest.fixture(scope="module")
def identifier(spark):
    return train_identifier(
        make_documents_df(spark, LABELLED_ROWS + make_edge_case_rows())
    )


def predict_languages(spark, identifier, texts):
    docs_df = make_documents_df(spark, make_document_rows(texts), n_partitions=1)
    return [row[0] for row in docs_df.select(identify("text", identifier)).collect()]


def test_detects_language_switches_at_correct_word_offsets(spark, identifier):
    quoted_text = f"{generate_text(2, 5, 'жи')} 1999 {generate_text(3, 3, 'жи')}"
    mixed_text = (
        f"{generate_text(1, 12, 'ør')} {quoted_text} {generate_text(4, 30).upper()}"
    )
    (prediction,) = predict_languages(spark, identifier, [mixed_text])
    assert prediction.runs == [(0, "ør"), (12, "жи"), (21, "ka")]
    assert (prediction.lang, prediction.score) == (
        "ka",
        pytest.approx(30 / 50, abs=0.02),
    )


def test_prediction_uses_full_text(spark, identifier):
    (prediction,) = predict_languages(
        spark, identifier, [f"{generate_text(1, 5000)} {generate_text(1, 6000, 'ør')}"]
    )
    assert prediction.lang == "ør"


def test_learned_transitions_favour_same_language(identifier):
    assert identifier.languages == sorted(SYLLABLES)
    assert list(identifier.tagger.transitions.argmax(axis=1)) == [0, 1, 2]


def test_texts_without_letters_are_undetermined(spark, identifier):
    assert (
        predict_languages(spark, identifier, [None, "", " \n", "12 ½ 👏"])
        == [("und", 0.0, [])] * 4
    )


def test_filter_keeps_rows_with_identified_language_unchanged(spark, identifier):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    rows_with_letters = [
        row for row in docs_df.collect() if any(map(str.isalpha, row.text or ""))
    ]
    assert_same_rows(
        filter_by_language_score(docs_df, identifier, min_score=0).collect(),
        rows_with_letters,
    )
    multilingual_text = " ".join(generate_text(1, 20, lang) for lang in SYLLABLES)
    assert (
        filter_by_language_score(
            make_documents_df(spark, make_document_rows([multilingual_text])),
            identifier,
        ).count()
        == 0
    )


def test_training_does_not_depend_on_partitioning(spark, identifier):
    retrained = train_identifier(
        make_documents_df(
            spark, (LABELLED_ROWS + make_edge_case_rows())[::-1], n_partitions=5
        )
    )
    assert np.array_equal(retrained.tagger.weights, identifier.tagger.weights)


def test_training_set_includes_rare_languages(spark, monkeypatch):
    rows = [(n, f"word{n}", f"lang{min(n, 400 - n):03}", "web") for n in range(401)]
    # Fitting this many labels is slow, so stub train_tagger to return its training examples.
    monkeypatch.setattr(
        crf,
        "train_tagger",
        lambda texts, labels, *_: dict(zip(texts.to_pylist(), labels)),
    )
    languages, label_by_text = train_identifier(make_documents_df(spark, rows))
    assert len(languages) == 201
    assert all(languages[label_by_text[text]] == lang for _, text, lang, _ in rows)


def test_empty_training_set_predicts_undetermined(spark):
    untrained_identifier = train_identifier(make_documents_df(spark, []))
    assert predict_languages(spark, untrained_identifier, ["kaki"])[0].lang == "und"
    assert (
        filter_by_language_score(
            make_documents_df(spark, []), untrained_identifier
        ).count()
        == 0
    )


def test_gradient_matches_finite_differences():
    texts = pa.array(["ab ab c", "ab c", "c d", "d ab"])
    tagger = crf.train_tagger(texts, np.array([0, 0, 1, 1]), 2)
    features = tagger.features(pa.array(["ab", "c", "d"]))
    codes = np.array([[0, 1, 2], [2, 2, 0]])
    labels = np.array([[1, 0, 0], [1, 0, 1]])

    def compute_log_likelihood():
        emission_score = sum(
            tagger.weights[label, features.ids[features.owners == code]].sum()
            - tagger.weights[:, features.ids[features.owners == code]].sum(axis=1).max()
            for code, label in zip(codes.ravel(), labels.ravel())
        )
        transition_score = tagger.transitions[labels[:, :-1], labels[:, 1:]].sum()
        log_normalizer = (
            tagger.trellis(features, codes.ravel(), np.array([3, 3]))
            .log_weights()
            .sum()
        )
        return (
            emission_score
            + transition_score
            + tagger.initial[labels[:, 0]].sum()
            - log_normalizer
        )

    (feature_ids, weight_grad), (_, initial_grad), (_, transition_grad) = (
        crf.compute_gradient(tagger, features, codes, labels)
    )
    for params, index, analytic_grad in [
        (tagger.weights, (1, feature_ids[0]), weight_grad[0, 1]),
        (tagger.weights, (0, feature_ids[-1]), weight_grad[-1, 0]),
        (tagger.initial, 0, initial_grad[0]),
        (tagger.transitions, (0, 1), transition_grad[0, 1]),
    ]:
        baseline = compute_log_likelihood()
        params[index] += 1e-3
        assert (compute_log_likelihood() - baseline) / 1e-3 == pytest.approx(
            analytic_grad, abs=0.02
        )
        params[index] -= 1e-3


def test_held_out_accuracy_on_sample_data(spark):
    expected_langs = {row[0]: row[2] for row in load_sample_rows()}
    predictions = queries.identify_document_languages(
        spark, get_data_dir("sf0.001")
    ).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(expected_langs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == expected_langs[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.95
    )

"""Tests that evaluate models on held-out data. Speeches and names built here are synthetic."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Window
from pyspark.sql.functions import col, row_number

from plenaria import labels
from plenaria.columns import BILL_KEY, CHRONOLOGICAL_ORDER
from plenaria.learning import approval, entities, kmeans, outcomes, topics
from plenaria.operators.cleaning import clean_events
from plenaria.operators.mentions import extract_bill_speech
from plenaria.queries import inputs, learning
from plenaria.queries.definitions import expand_dependencies
from plenaria.sources.store import get_current_snapshot, read_output
from plenaria.sources.tables import read_table
from tests import made_up
from tests.support import (
    assert_matches_sql,
    get_data_dir,
    recorded_shuffles,
    settings,
    collect_sorted,
)

NEW_YEAR = dt.datetime(2026, 1, 1, tzinfo=dt.UTC)
SPLIT_DATES = dt.date(2025, 7, 1), dt.date(2026, 1, 1)

LABELLED_MENTIONS_SQL = f"""-- uses: first_mentions
    SELECT transcript_id, bill_id, received_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AS held_out,
        arg_max(reviewed_status, review_id) FILTER (reviewed_status IN {labels.STATUSES})
            AS reviewed_status
    FROM first_mentions
    JOIN transcripts USING (transcript_id)
    LEFT JOIN status_reviews USING (transcript_id, bill_id)
    GROUP BY 1, 2, 3
"""
NEW_BILLS_SQL = """-- uses: clean_events
    SELECT council_id, bill_id, min(session_date) AS first_date,
        coalesce(min(session_date) FILTER (status ILIKE '%aprovado%') - first_date <= 180, false)
            AS approved
    FROM clean_events
    WHERE bill_id <> ''
    GROUP BY 1, 2
    HAVING first_date >= DATE '2026-01-01'
        AND coalesce(first(status ORDER BY session_date, row_id), '') NOT ILIKE '%aprovado%'
"""


@pytest.fixture(scope="module")
def sample():
    return get_data_dir("sf0.01")


def test_outcome_model_beats_rule_baseline_without_label_leakage(
    spark, sample, tmp_path
):
    transcripts = inputs.transcripts(spark, sample)
    reviews = read_table(spark, sample, "status_reviews")
    result = outcomes.learn_outcomes(transcripts, reviews, f"{tmp_path}/all", NEW_YEAR)
    assert result.accuracy.n_labelled > 200
    assert result.accuracy.model > 0.8 > 0.6 > result.accuracy.rules

    train_transcripts = transcripts.filter(col("received_at") < NEW_YEAR)
    train_reviews = reviews.join(train_transcripts, "transcript_id", "semi")
    train_only_result = outcomes.learn_outcomes(
        transcripts.repartition(3), train_reviews, f"{tmp_path}/blind", NEW_YEAR
    )
    columns = ("transcript_id", "bill_id", "predicted_status")
    assert collect_sorted(train_only_result.predictions, *columns) == collect_sorted(
        result.predictions, *columns
    )

    model = PipelineModel.load(
        f"{get_current_snapshot(spark, f'{tmp_path}/all')}/{outcomes.MODEL}"
    )
    unseen_df = made_up.transcripts(
        spark, "PL 7/2025. O texto não foi aprovado e vai ao arquivo."
    )
    (row,) = outcomes.predict(model, extract_bill_speech(unseen_df)).collect()
    assert (row.rule_status, row.predicted_status) == (labels.APPROVED, labels.REJECTED)


def test_every_first_mention_has_latest_valid_label_and_valid_prediction(
    spark, odd_dir
):
    result = learning.learned_status(spark, odd_dir)
    assert_matches_sql(
        result.drop("predicted_status"),
        expand_dependencies(LABELLED_MENTIONS_SQL),
        odd_dir,
    )
    assert {status for (status,) in collect_sorted(result, "predicted_status")} <= set(
        labels.STATUSES
    )


@pytest.mark.parametrize(
    ("label", "predicted"),
    [(None, labels.UNIDENTIFIED), (labels.REFERRED, labels.REFERRED)],
)
def test_outcome_model_handles_zero_or_one_label(spark, tmp_path, label, predicted):
    transcripts = made_up.transcripts(spark, "PL 7/2025 aprovado", "PL 8/2025")
    reviews = made_up.table(spark, "status_reviews", [(1, 0, "7/2025", label)])
    result = outcomes.learn_outcomes(transcripts, reviews, str(tmp_path), NEW_YEAR)
    assert collect_sorted(result.predictions, "predicted_status") == [(predicted,)] * 2
    assert result.accuracy == (0, None, None)


def test_forecast_ranks_new_bills_without_temporal_leakage(spark, sample, tmp_path):
    events = inputs.events(spark, sample)
    forecast = approval.forecast_approvals(events, f"{tmp_path}/all", *SPLIT_DATES)
    rows = forecast.bills.collect()
    pos_scores = [row.probability for row in rows if row.approved]
    neg_scores = [row.probability for row in rows if not row.approved]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores
    )
    assert u_statistic / (len(pos_scores) * len(neg_scores)) == pytest.approx(
        forecast.area_under_roc, abs=0.005
    )
    assert forecast.area_under_roc > 0.58
    snapshot_dir = get_current_snapshot(spark, f"{tmp_path}/all")
    assert PipelineModel.load(f"{snapshot_dir}/{approval.MODEL_DIR}").stages

    event_rank = row_number().over(
        Window.partitionBy(*BILL_KEY).orderBy(*CHRONOLOGICAL_ORDER)
    )
    censored_events = events.withColumn("step", event_rank).filter(
        "step = 1 OR session_date < '2026-01-01'"
    )
    censored_forecast = approval.forecast_approvals(
        censored_events, f"{tmp_path}/blind", *SPLIT_DATES
    )
    assert censored_forecast.area_under_roc is None
    assert {
        r[:2]: r.probability for r in censored_forecast.bills.collect()
    } == pytest.approx({r[:2]: r.probability for r in rows})


def test_forecast_scores_every_new_open_bill(spark, odd_dir):
    result = learning.approval_forecast(spark, odd_dir)
    assert (
        assert_matches_sql(
            result.drop("probability"), expand_dependencies(NEW_BILLS_SQL), odd_dir
        )
        > 0
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_sorted(result, "probability")
    )


@pytest.mark.parametrize(("history", "probability"), [([], 0.5), ([{}], 0.0)])
def test_forecast_handles_zero_or_one_training_bill(
    spark, tmp_path, history, probability
):
    new_event = {
        "session_date": "2026-02-03",
        "bill_id": "1/2026",
        "author": None,
        "status": None,
    }
    events = clean_events(made_up.stored(spark, *history, new_event))
    forecast = approval.forecast_approvals(events, str(tmp_path), *SPLIT_DATES)
    assert collect_sorted(forecast.bills, "probability") == [(probability,)]


def test_forecast_rejects_split_dates_with_unresolved_training_labels(spark, tmp_path):
    with pytest.raises(ValueError, match="must be known"):
        approval.forecast_approvals(
            spark.range(0), str(tmp_path), dt.date(2025, 12, 1), SPLIT_DATES[1]
        )


def generate_filler_words(n):
    return list(map("".join, itertools.product("bcdfgkpqwxz", repeat=5)))[:n]


TOPIC_TERMS = [
    "creche merenda escola uniforme alunos".split(),
    "posto vacina sus upa farmácia".split(),
    "ônibus ciclovia tarifa estacionamento táxi".split(),
]


def generate_topic_debates(n_bills):
    rng = random.Random(7)
    boilerplate = [
        "senhor presidente",
        "caros colegas",
        "como falei nesta tribuna",
        "todo mundo sabe",
    ]

    def generate_debate(bill_no):
        sentences = (
            f"{rng.choice(boilerplate)}, {rng.choice(TOPIC_TERMS[bill_no % 3])}."
            for _ in range(8)
        )
        return f"PL {bill_no}/2025. {' '.join(sentences)} {'Aprovado.' * (bill_no % 3 == 0)}"

    return [generate_debate(bill_no) for bill_no in range(n_bills)]


def assert_recovers_topics(rows, n_bills):
    assert len(rows) == n_bills
    for row in rows:
        assert set(row.topic_terms.split(", ")) == set(
            TOPIC_TERMS[int(row.bill_id[:-5]) % 3]
        )


def test_topic_model_recovers_synthetic_topics_despite_boilerplate(spark, tmp_path):
    transcripts = made_up.transcripts(spark, *generate_topic_debates(90))
    topics_df = topics.fit_bill_topics(transcripts, str(tmp_path), n_topics=3)
    assert_recovers_topics(topics_df.collect(), 90)
    summary_df = learning.topic_summary(
        spark, "unused", topics_dir=f"{tmp_path}/{topics.BILLS_DIR}"
    )
    assert collect_sorted(summary_df, "n_bills", "approval_pct") == [
        (30, 0.0),
        (30, 0.0),
        (30, 100.0),
    ]
    centroids_df = read_output(spark, f"{tmp_path}/{topics.CENTROIDS_DIR}")
    assert collect_sorted(centroids_df.select("topic_id").distinct()) == [
        (0,),
        (1,),
        (2,),
    ]


def test_topic_model_does_not_shuffle_individual_debate_tokens(spark, tmp_path):
    transcripts = made_up.transcripts(spark, *generate_topic_debates(90))
    with recorded_shuffles() as shuffles:
        topics_df = topics.fit_bill_topics(transcripts, str(tmp_path), n_topics=3)
    assert collect_sorted(topics.topic_summary(topics_df), "n_bills") == [(30,)] * 3
    debate_shuffles = [columns for columns in shuffles if "transcript_id" in columns]
    assert debate_shuffles and not {"word", "words", "uses", "feature"} & set().union(
        *debate_shuffles
    )


def test_topics_match_subjects_without_shuffling_debate_features(spark, tmp_path):
    transcripts = made_up.transcripts(spark, *generate_topic_debates(90))
    review_rows = [(n, 1, f"{n}/2025", TOPIC_TERMS[n % 3][0]) for n in range(90)]
    with settings(
        spark, {"spark.plenaria.maxCarriedWords": "15"}
    ), recorded_shuffles() as shuffles:
        topics_df = topics.fit_bill_topics(transcripts, str(tmp_path), n_topics=3)
    mapping_df = topics.map_topics_to_subjects(
        topics_df, made_up.table(spark, "subject_reviews", review_rows)
    )
    assert collect_sorted(mapping_df, "subject", "n_agreeing") == [
        (terms[0], 30) for terms in TOPIC_TERMS
    ]
    assert not any({"transcript_id", "feature"} <= columns for columns in shuffles)


def test_centroid_initialization_sorts_only_sampled_points(spark, monkeypatch):
    points = spark.range(200, numPartitions=4).selectExpr(
        "id AS draw",
        "array(id % 2) AS features",
        f"array({kmeans.FIXED_POINT_SCALE}L) AS values",
    )
    sorted_dfs, order_by = [], type(points).orderBy
    monkeypatch.setattr(
        type(points), "orderBy", lambda *a: sorted_dfs.append(a[0]) or order_by(*a)
    )
    monkeypatch.setattr(kmeans, "_START_POINTS", 10)
    assert sorted(kmeans.fit(points, k=2, seed=1).values.tolist()) == [[0, 1], [1, 0]]
    assert [df.count() for df in sorted_dfs if "features" in df.columns] == [10]


def test_topic_model_recovers_topics_despite_many_more_frequent_words(spark, tmp_path):
    filler = " ".join(generate_filler_words(50_000))
    texts = [
        *generate_topic_debates(9),
        *(f"PL {bill_no}/2024. {filler}" for bill_no in range(10)),
    ]
    topics_df = topics.fit_bill_topics(
        made_up.transcripts(spark, *texts), str(tmp_path), n_topics=3
    )
    assignments = collect_sorted(
        topics_df.filter("bill_id LIKE '%2025'"), "bill_id", "topic_id"
    )
    topic_ids = [topic_id for _, topic_id in assignments]
    assert topic_ids == topic_ids[:3] * 3 and len(set(topic_ids)) == 3


def test_topics_match_reviewed_subjects_regardless_of_partitioning(
    spark, sample, tmp_path
):
    transcripts = read_table(spark, sample, "transcripts")
    topics_df = topics.fit_bill_topics(transcripts.repartition(4), f"{tmp_path}/four")
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        refit_df = topics.fit_bill_topics(
            transcripts.repartition(7), f"{tmp_path}/seven"
        )
    assert collect_sorted(refit_df) == collect_sorted(topics_df)
    mappings = topics.map_topics_to_subjects(
        topics_df, read_table(spark, sample, "subject_reviews")
    ).collect()
    assert len({row.subject for row in mappings}) >= 9
    assert sum(row.n_agreeing for row in mappings) > 0.8 * sum(
        row.n_filed for row in mappings
    )


@pytest.mark.parametrize("text", ["PL 7/2025", "PL 7/2025 sobre a creche"])
def test_assigns_topic_to_bill_with_minimal_text(spark, tmp_path, text):
    topics_df = topics.fit_bill_topics(
        made_up.transcripts(spark, text, None, ""), str(tmp_path)
    )
    assert collect_sorted(topics_df, "bill_id", "topic_id") == [("7/2025", 0)]


# Hand-annotated ground truth: sentence -> (people, places, organisations).
ANNOTATED_SENTENCES = {
    "Ontem João Pereira esteve em Petrópolis com Maria Souza, da Petrobras, e voltou ao Rio de "
    "Janeiro.": (
        ["João Pereira", "Maria Souza"],
        ["Petrópolis", "Rio de Janeiro"],
        ["Petrobras"],
    ),
    "Senhor Presidente, o Prefeito Municipal vetou a Lei Orgânica em Março.": (
        [],
        [],
        [],
    ),
    "O Prefeito Municipal Caio Neves visitou obras na Rua Tupi.": (
        ["Caio Neves"],
        ["Tupi"],
        [],
    ),
    "o vereador rui tavares visitou obras.": (["Rui Tavares"], [], []),
    "Vossa Excelência ouviu a Secretaria de Obras.": ([], [], ["Secretaria de Obras"]),
    f"falou o senhor Lobo Branco {'do lobo branco e ' * 99}": (["Lobo Branco"], [], []),
    "Lemos o edital.\nA DRA. LIA MOTA ESTEVE EM PETRÓPOLIS": (
        ["Lia Mota"],
        ["Petrópolis"],
        [],
    ),
}


@pytest.mark.parametrize("n_unrelated", [0, 50_000])
def test_entities_match_annotations_regardless_of_vocabulary_size(spark, n_unrelated):
    filler = " ".join(["E", *generate_filler_words(n_unrelated)])
    transcripts = made_up.transcripts(
        spark, *ANNOTATED_SENTENCES, filler, filler, filler.upper()
    )
    actual = collect_sorted(
        entities.named_entities(transcripts), "transcript_id", "entity", "entity_type"
    )
    entity_types = (entities.PERSON, entities.PLACE, entities.ORGANISATION)
    assert actual == sorted(
        (transcript_id, name, entity_type)
        for transcript_id, annotations in enumerate(ANNOTATED_SENTENCES.values())
        for entity_type, names in zip(entity_types, annotations)
        for name in names
    )


def test_extracts_entities_by_cue_word_and_recurrence_regardless_of_case(spark):
    session_text = (
        "Câmara de Serra Azul\nIdioma: português\n"
        "Zilda Prado, presente. Hoje a vereadora Dra. Ana da Luz visitou a creche no bairro\n"
        "Alvorada e falou à CCJ. Ouvimos o HINO e o hino. Senhor presidente, o PL 7/2025 segue."
    )
    no_cue_text = "Ontem vi Zilda Prádo em Alvorada. Depois li o Projeto de Lei."
    lowercase_text = (
        "o vereador rui tavares visitou a creche no bairro alvorada e falou à ccj."
    )
    transcripts = made_up.transcripts(
        spark,
        session_text,
        no_cue_text,
        lowercase_text,
        lowercase_text.upper(),
        "",
        None,
    )
    actual = collect_sorted(
        entities.named_entities(transcripts), "transcript_id", "entity", "entity_type"
    )
    uncased_entities = [
        ("Alvorada", "place"),
        ("CCJ", "organisation"),
        ("Rui Tavares", "person"),
    ]
    assert actual == [
        (0, "Alvorada", "place"),
        (0, "Ana da Luz", "person"),
        (0, "CCJ", "organisation"),
        (0, "Câmara de Serra Azul", "organisation"),
        (0, "Zilda Prado", "person"),
        (1, "Alvorada", "place"),
        (1, "Zilda Prado", "person"),
        *(
            (transcript_id, *entity)
            for transcript_id in (2, 3)
            for entity in uncased_entities
        ),
    ]


def test_sample_entities_agree_with_reviews_and_roster(spark, sample):
    entities_df = learning.named_entities(spark, sample)
    metrics_df = entities.evaluate_entities(
        entities_df, read_table(spark, sample, "entity_reviews")
    )
    recall = dict(collect_sorted(metrics_df, "entity_type", "recall_pct"))
    assert min(recall["person"], recall["place"]) > 90 and recall["organisation"] > 75

    roster = inputs.roster(spark, sample).collect()
    member_names = {
        (m.council_id, name.lower())
        for m in roster
        for name in [m.member_name, *m.aliases]
    }
    # Titles such as "doutora" are cue words and are not part of the extracted name.
    member_names |= {
        (council_id, name.partition(" ")[2]) for council_id, name in member_names
    }
    council_ids = {member.council_id for member in roster}
    confusion_matrix = Counter()
    for row in entities_df.collect():
        if row.council_id in council_ids:
            is_member = (row.council_id, row.entity.lower()) in member_names
            confusion_matrix[
                row.entity_type == entities.PERSON, is_member
            ] += row.n_mentions
    assert confusion_matrix[True, True] > 5000
    assert confusion_matrix[True, True] > 9 * confusion_matrix[True, False]
    assert confusion_matrix[True, True] > 9 * confusion_matrix[False, True]


@pytest.mark.parametrize(
    "name", ["learned_status", "approval_forecast", "named_entities", "topic_summary"]
)
def test_empty_tables_return_empty_results(spark, empty_dir, name):
    assert getattr(learning, name)(spark, empty_dir).collect() == []

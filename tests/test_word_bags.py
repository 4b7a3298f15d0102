"""Tests for bag-of-words vectorization, using synthetic data."""

import math
import re

import pytest

from plenaria.learning import word_bags
from plenaria.learning.kmeans import FIXED_POINT_SCALE
from plenaria.scale import limits
from plenaria.scale.scratch import materialize
from tests.support import get_executed_plan, settings, collect_sorted

LONG_WORD = "z" * 100


@pytest.mark.parametrize("n_carried", ["0", "2", "100"])
def test_vectors_match_for_broadcast_and_joined_weights(spark, n_carried):
    documents = [
        (1, ["a", "o", "b"]),
        (1, ["a", "c"]),
        (2, ["o"]),
        (3, []),
        (4, None),
        (5, [LONG_WORD]),
    ]
    vocabulary_rows = [
        ("o", -0.5, 1, 2),
        ("a", 0.5, 7, 1),
        ("b", 0.25, 7, 1),
        ("c", 2.0, 3, 1),
    ]
    vocabulary = spark.createDataFrame(
        [*vocabulary_rows, (LONG_WORD, 1.0, 9, 1)],
        "word STRING, weight DOUBLE, feature BIGINT, n_bags BIGINT",
    )
    bags = word_bags.count_words(
        spark.createDataFrame(documents, ["id", "words"]), ["id"]
    )
    with settings(spark, {limits.MAX_CARRIED_WORDS.setting: n_carried}):
        vectors = word_bags.build_unit_vectors(bags, vocabulary, ["id"])
    values = [
        2 * FIXED_POINT_SCALE,
        math.ceil((1 + math.log(2)) * 0.5 * FIXED_POINT_SCALE) + FIXED_POINT_SCALE // 4,
    ]
    normalized = [
        math.floor(value / math.hypot(*values) * FIXED_POINT_SCALE) for value in values
    ]
    assert collect_sorted(vectors, "id", "features", "values") == [
        (1, [3, 7], normalized),
        (5, [9], [FIXED_POINT_SCALE]),
    ]


@pytest.mark.parametrize("n_carried, most_shuffled", [("21", 0), ("5", 40)])
def test_only_bags_that_need_vocabulary_join_are_shuffled(
    spark, n_carried, most_shuffled
):
    documents = [(n or None, ["o", "a", f"rare{n}"]) for n in range(1000)]
    rare_word_rows = [
        (f"rare{n}", -0.1 if n % 50 else 2.0, 10 + n, 1) for n in range(1000)
    ]
    vocabulary = spark.createDataFrame(
        [("o", -0.5, 1, 1000), ("a", 0.5, 7, 1000), *rare_word_rows],
        "word STRING, weight DOUBLE, feature BIGINT, n_bags BIGINT",
    )
    bags = materialize(
        word_bags.count_words(spark.createDataFrame(documents, ["id", "words"]), ["id"])
    )
    conf = {
        limits.MAX_CARRIED_WORDS.setting: n_carried,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        vectors = word_bags.build_unit_vectors(bags, vocabulary, ["id"])
        actual = sorted((row.id or 0, row.features) for row in vectors.collect())
    assert actual == [(n, [7] if n % 50 else [10 + n, 7]) for n in range(1000)]

    plan = get_executed_plan(vectors)
    bag_shuffle_stages = re.findall(
        r"\((\d+)\) ShuffleQueryStage\nOutput .*\buses#", plan
    )
    row_counts = dict(
        re.findall(r"ShuffleQueryStage \((\d+)\).*rowCount=([^)]+)", plan)
    )
    assert (
        most_shuffled / 2
        <= sum(float(row_counts[stage]) for stage in bag_shuffle_stages)
        <= most_shuffled
    )

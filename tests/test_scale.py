"""Check that skew-handling code paths match the default results and distribute the work."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc_nulls_last,
    expr,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from plenaria.operators import partnerships
from plenaria.operators.cleaning import clean_events
from plenaria.scale import graphs, groups, joins, limits, pairs
from plenaria.scale.scratch import (
    materialize,
    materialize_step,
    release_tables,
    new_scratch_path,
)
from tests import made_up
from tests.support import (
    assert_same_rows,
    find_connected_components,
    get_executed_plan,
    settings,
    collect_sorted,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_ARROW_BATCHES_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows have a null key, many tied on the sort value."""
    return spark.range(3000, numPartitions=6).select(
        "id",
        when(col("id") % 3 != 0, col("id") % 100).alias("key"),
        when(col("id") % 2 == 0, F.hash("id") % 50).alias("value"),
    )


def test_row_number_and_lag_match_window_functions_for_oversized_group(spark, skewed):
    order = [desc_nulls_last("value"), asc("id")]
    window = Window.partitionBy("key").orderBy(*order)
    with settings(spark, {limits.MAX_GROUP_ROWS.setting: "100"}):
        assert groups.split_by_group_size(skewed, ["key"]).n_oversized == 1000
        assert_same_rows(
            groups.with_row_number(skewed, ["key"], order, "n").collect(),
            skewed.withColumn("n", row_number().over(window)).collect(),
        )
        assert_same_rows(
            groups.with_previous_row(skewed, ["key"], order, ["value", "id"]).collect(),
            skewed.withColumn(
                "previous", lag(struct("value", "id")).over(window)
            ).collect(),
        )


def test_lookup_against_aggregate_allows_aqe_skew_join(spark):
    key = expr("if(id % 3 = 0, 0, id % 999)")
    df = materialize(spark.range(60_000, numPartitions=8).withColumn("key", key))
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        joined = joins.lookup(df, df.groupBy("key").count(), ["key"])
        assert len(joined.collect()) == 60_000
        assert "skew=true" in get_executed_plan(joined)


def test_salted_lookup_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = skewed.filter("key IS NULL OR key < 50").groupBy("key").count()
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, NO_BROADCAST_CONF | no_coalesce_conf):
        joined = joins.salted_lookup(skewed, lookup_df, ["key"], "id", rows_per_key=25)
        rows = joined.withColumn("task", spark_partition_id()).collect()
    assert_same_rows(
        (row[:-1] for row in rows), joins.lookup(skewed, lookup_df, ["key"]).collect()
    )
    assert max(Counter(row.task for row in rows if row.key is None).values()) < 300


def test_salted_lookup_caps_replication_at_shuffle_partition_count(spark, monkeypatch):
    lookup_dfs = []
    lookup = joins.lookup
    monkeypatch.setattr(
        joins, "lookup", lambda *args: lookup_dfs.append(args[1]) or lookup(*args)
    )
    df = spark.range(5000).withColumn("key", lit(1))
    joins.salted_lookup(df, df.groupBy("key").count(), ["key"], "id", rows_per_key=2)
    assert lookup_dfs[-1].count() == limits.get_shuffle_partitions(spark)


def test_tiled_join_generates_each_pair_once(spark):
    members = [(size, member) for size in (1, 2, 5, 6, 41) for member in range(size)]
    df = spark.createDataFrame(members, "size INT, member INT")
    with settings(spark, {limits.MAX_PAIRED_MEMBERS.setting: "5"}):
        actual = collect_sorted(
            pairs.generate_ordered_pairs(df, ["size"], "member", "member")
        )
    assert actual == [
        (n, *pair) for n in (2, 5, 6, 41) for pair in combinations(range(n), 2)
    ]


@pytest.mark.parametrize("max_group_rows", ["100000", "40"])
def test_connected_components_handle_long_chains(spark, max_group_rows):
    rng = random.Random(4)
    chain = [f"n{i}" for i in rng.sample(range(400), 400)]
    nodes = [
        "",
        "é",
        "z",
        "👏",
        "\N{REPLACEMENT CHARACTER}",
        "a\0b",
        "a\0c",
        *chain[:90],
    ]
    edges_by_scope = {
        1: list(pairwise(chain)),
        2: [(rng.choice(nodes), rng.choice(nodes)) for _ in range(60)],
        3: list(pairwise(nodes[2:5])) + [("a\0b", "é"), ("a\0c", "")],
    }
    expected = [
        (scope, node, min(component))
        for scope, edges in edges_by_scope.items()
        for component in find_connected_components([*edges, ("alone", "alone")])
        for node in component
    ]
    edge_rows = [
        (scope, *edge) for scope, edges in edges_by_scope.items() for edge in edges
    ]
    with settings(
        spark,
        SMALL_ARROW_BATCHES_CONF | {limits.MAX_GROUP_ROWS.setting: max_group_rows},
    ):
        components = graphs.with_connected_component(
            spark.createDataFrame(
                [row[:2] for row in expected], "scope INT, node STRING"
            ),
            spark.createDataFrame(edge_rows, "scope INT, node_1 STRING, node_2 STRING"),
            *(["scope"], "node", "root"),
        )
        assert_same_rows(components.collect(), expected)


@pytest.mark.parametrize("max_group_rows", ["100000", "150"])
def test_influence_equals_pagerank_over_all_pairs(spark, max_group_rows):
    rng = random.Random(6)
    rows = [
        (
            council,
            f"2025-01-{rng.randint(1, 28):02d}",
            rng.choice([None, "", *map(str, range(n))]),
        )
        for council, n in enumerate([1, 4, 30, 200])
        for _ in range(n * 2)
    ]
    authors_by_session = defaultdict(set)
    for council, day, author in rows:
        authors_by_session[council, day] |= (
            set() if author is None else {(council, author)}
        )
    weights = defaultdict(Counter)
    for authors in authors_by_session.values():
        for a, b in permutations(authors, 2):
            weights[a][b] += 1
    n_authors = Counter(council for council, _ in weights)
    scores = {a: 1 / n_authors[a[0]] for a in weights}
    for _ in range(20):
        scores = {
            a: 0.15 / n_authors[a[0]]
            + 0.85
            * sum(
                scores[b] * weight / weights[b].total()
                for b, weight in partners.items()
            )
            for a, partners in weights.items()
        }

    fields = ("council_id", "session_date", "author")
    events = clean_events(
        made_up.stored(spark, *(dict(zip(fields, row)) for row in rows))
    )
    with settings(
        spark,
        SMALL_ARROW_BATCHES_CONF | {limits.MAX_GROUP_ROWS.setting: max_group_rows},
    ):
        actual = collect_sorted(partnerships.compute_author_influence(events))
    assert actual == [
        (*a, len(weights[a]), pytest.approx(scores[a], rel=1e-12))
        for a in sorted(scores)
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert Path(file.removeprefix("file://")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_release_tables_deletes_only_materialized_tables(spark):
    df = materialize(spark.range(3, numPartitions=1))
    file = Path(df.inputFiles()[0].removeprefix("file://"))
    release_tables(spark.read.parquet(str(file.parent)), df.select("id"))
    assert file.exists()
    release_tables(df)
    assert not file.parent.exists()


def test_materialize_step_deletes_intermediates_and_keeps_input_and_result(spark):
    input_df = materialize(spark.range(3, numPartitions=1))
    intermediate_files = []

    def step():
        intermediate_df = materialize(input_df.filter("id > 0"))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id < 2")

    assert collect_sorted(materialize_step(step)) == [(1,)] and input_df.count() == 3
    assert [
        Path(file.removeprefix("file://")).exists() for file in intermediate_files
    ] == [False]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context))


def test_blocs_and_top_pairs_are_found_despite_skewed_date(spark):
    one_off_rows = [{"author": f"guest {i}"} for i in range(300)]
    days = ("2025-03-07", "2025-03-14", "2025-03-21")
    recurring_rows = [
        {"author": author, "session_date": day} for day in days for author in "abcde"
    ]
    events = clean_events(made_up.stored(spark, *one_off_rows, *recurring_rows))
    blocs = partnerships.find_author_blocs(events)
    assert collect_sorted(blocs.filter("bloc_size > 1")) == [
        (1, author, "a", 5) for author in "abcde"
    ]
    top_pairs = collect_sorted(
        partnerships.top_pairs(events), "author_1", "author_2", "frequency"
    )
    assert top_pairs == [(*pair, 3) for pair in combinations("abcde", 2)]


@pytest.mark.parametrize("n_dates", [1, 3])
def test_large_session_avoids_quadratic_self_join(spark, monkeypatch, n_dates):
    n_authors = 20_000
    join_row_counts = []
    tiled_join = pairs.tiled_join

    def tiled_join_spy(*args):
        joined = materialize(tiled_join(*args))
        join_row_counts.append(joined.count())
        return joined

    for module in (pairs, partnerships):
        monkeypatch.setattr(module, "tiled_join", tiled_join_spy)
    events = spark.range(n_authors * n_dates).selectExpr(
        "id AS row_id",
        "1L AS council_id",
        f"date_add(DATE '2025-03-01', int(id DIV {n_authors})) AS session_date",
        f"format_string('%05d', id % {n_authors}) AS author",
    )
    top_pairs = collect_sorted(
        partnerships.top_pairs(events), "author_1", "author_2", "frequency"
    )
    assert top_pairs == [("00000", f"{i:05d}", n_dates) for i in range(1, 11)]
    blocs = partnerships.find_author_blocs(events).groupBy("bloc_size").count()
    assert collect_sorted(blocs) == [(n_authors if n_dates == 3 else 1, n_authors)]
    influence = partnerships.compute_author_influence(events)
    scores = influence.groupBy(
        "n_partners", F.round("score", 12).alias("score")
    ).count()
    assert collect_sorted(scores) == [(n_authors - 1, 1 / n_authors, n_authors)]
    assert sum(join_row_counts) < 11 * n_authors * n_dates

"""Check that query plans avoid unnecessary reads, shuffles and computation."""

import re

import pytest

from plenaria.operators import dating
from plenaria.operators.extraction import extract_events
from plenaria.queries import inputs
from plenaria.queries.catalog import QUERIES
from tests import made_up
from tests.support import (
    LARGE_SCALE_CONF,
    get_data_dir,
    get_executed_plan,
    settings,
    collect_sorted,
)


@pytest.fixture(autouse=True)
def many_splits(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        yield


def get_query_plan(spark, query_name):
    return get_executed_plan(QUERIES[query_name](spark, get_data_dir("sf0.001")))


def test_min_date_filter_is_pushed_down_and_columns_are_pruned(spark):
    plan = get_query_plan(spark, "top_authors")
    assert "GreaterThanOrEqual(session_date,2024-01-01)" in plan
    assert "struct<council_id:bigint,session_date:string,author:string>" in plan


@pytest.mark.parametrize(
    ("name", "start", "end"),
    [
        ("filter_events", "2024-03-01", "2026-06-30"),
        ("headline_figures", "2025-01-01", "2025-12-31"),
    ],
)
def test_both_date_range_bounds_are_pushed_down(spark, name, start, end):
    bounds = rf"GreaterThanOrEqual\(session_date,{start}\).*LessThanOrEqual\(session_date,{end}\)"
    assert re.search(f"PushedFilters: .*{bounds}", get_query_plan(spark, name))


@pytest.mark.parametrize("name", ["view_kpis", "view_searches"])
def test_saved_regexes_are_not_evaluated_on_view_event_join(spark, name):
    assert not re.search(
        r"(?i)(rlike|regexp).*(bill_pattern|search_term)", get_query_plan(spark, name)
    )


def test_match_members_does_not_shuffle_marked_text(spark):
    with settings(
        spark, LARGE_SCALE_CONF | {"spark.plenaria.maxAliasesPerRow": "1000"}
    ):
        shuffle_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(spark, "match_members")
        )
    assert "text#" in "".join(shuffle_inputs) and "marked#" not in "".join(
        shuffle_inputs
    )


def test_only_pages_of_undated_videos_are_parsed(spark, monkeypatch):
    parsed_dfs, title_dates = [], dating.title_dates
    monkeypatch.setattr(
        dating,
        "title_dates",
        lambda *args: parsed_dfs.append(args[0]) or title_dates(*args),
    )
    undated_id, dated_id, _ = video_ids = [letter * 11 for letter in "abc"]
    texts = [
        made_up.VIDEO_URL_PREFIX + undated_id,
        f"{made_up.VIDEO_URL_PREFIX}{dated_id} 1 de maio de 2025",
    ]
    page_rows = [
        made_up.make_page_row(n, video_id, "07/03/2025")
        for n, video_id in enumerate(video_ids)
    ]
    pages = made_up.table(spark, "video_pages", page_rows)
    session_dates = dating.resolve_session_dates(
        made_up.transcripts(spark, *texts), pages
    )
    assert [str(day) for _, day, _ in collect_sorted(session_dates)] == [
        "2025-03-07",
        "2025-05-01",
    ]
    assert [collect_sorted(df, "page_id") for df in parsed_dfs] == [[(0,)]]


def test_extraction_stats_does_not_materialize_attendees_or_statuses(
    spark, monkeypatch
):
    materialized_cols = []
    materialize = dating.materialize
    monkeypatch.setattr(
        dating,
        "materialize",
        lambda df: materialized_cols.extend(df.columns) or materialize(df),
    )
    QUERIES["extraction_stats"](spark, get_data_dir("sf0.001"))
    assert "authors" in materialized_cols and not {"attendees", "statuses"} & set(
        materialized_cols
    )


@pytest.mark.parametrize(
    "name", ["earliest_events", "dedupe_events", "top_approval_rates"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, name):
    assert re.search(r"row_number\(\), \d+, Partial", get_query_plan(spark, name))


@pytest.mark.parametrize(
    "name",
    [
        "body_dates",
        "bill_mentions",
        "mention_contexts",
        "classify_status",
        "vote_blocks",
    ],
)
def test_text_parsing_uses_no_shuffle_or_python_udf(spark, name):
    assert not re.search("Exchange|Python", get_query_plan(spark, name))


def test_extract_events_scans_text_once_without_shuffling_it(spark):
    readers = (inputs.transcripts, inputs.roster, inputs.titles)
    plan = get_executed_plan(
        extract_events(*(read(spark, get_data_dir("sf0.001")) for read in readers))
    )
    assert plan.count("transcripts.parquet") == 1
    assert (
        plan.count("Projeto") == 2
    ), "once to cut the text and once to read a piece's id"
    assert plan.count("tier, 1") == 1, "no filter repeats the search for authors"
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffle_inputs and not any(
        re.search(r"\b(text|html)#", columns) for columns in shuffle_inputs
    )
    assert not re.search("Python|Cartesian|NestedLoop", plan)

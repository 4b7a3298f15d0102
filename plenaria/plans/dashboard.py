"""Jobs that build and publish the dashboard tables."""

import logging
from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.columns import COUNCIL_KEY, VIEW_KEY
from plenaria.operators import authors, bills, overview, partnerships
from plenaria.operators.cleaning import clean_events
from plenaria.operators.extraction import extract_events
from plenaria.operators.filters import (
    Selection,
    filter_events,
    filter_by_value,
    search_events,
)
from plenaria.operators.pages import AuthorPages, BillPages, author_pages, bill_pages
from plenaria.operators.views import (
    find_invalid_views,
    select_view_events,
    search_view_events,
)
from plenaria.plans.extraction import EVENT_ORDER
from plenaria.rules import DEFAULT_RULES, Rules
from plenaria.scale.groups import materialize_groups
from plenaria.scale.scratch import materialize, release_tables
from plenaria.sources.event_csv import EVENT_CSV, read_event_csv, write_event_csv
from plenaria.sources.store import (
    StoredTable,
    write_snapshot,
    publish_tables,
    run_concurrently,
)

logger = logging.getLogger(__name__)

_HISTORY_TABLES = {
    "bill_timeline": bills.bill_timeline,
    "bill_lifecycle": bills.bill_lifecycle,
}
_SELECTION_TABLES = {
    "detail": overview.detail_table,
    "status_distribution": overview.status_distribution,
    "monthly_counts": overview.monthly_counts,
    "top_authors": authors.top_authors,
    "top_approval_rates": authors.top_approval_rates,
    "author_profile": authors.author_profile,
    "author_status_distribution": authors.author_status_distribution,
    "author_monthly_counts": authors.author_monthly_counts,
    "author_bills": authors.author_bills,
}


def refresh_dashboard(
    events: DataFrame, output_dir: str, selection: Selection
) -> dict[str, DataFrame]:
    """Atomically replace all dashboard tables and return the published tables by name.

    ``selection`` applies to every table except the bill history tables, which use all events.
    """
    spark = events.sparkSession
    columns = [*COUNCIL_KEY, "row_id", *overview.DETAIL_COLUMNS]
    history_dfs = filtered_dfs = materialize_groups(
        filter_events(events, selection).select(columns), COUNCIL_KEY
    )
    if selection != Selection():
        history_dfs = materialize_groups(
            events.select(columns).drop("attendees"), COUNCIL_KEY
        )
    date_bounds = _build_and_union(overview.date_bounds, history_dfs)
    builders = {
        "headline": partial(
            overview.headline_figures, _union_all(filtered_dfs), date_bounds
        ),
        **{
            name: partial(_build_and_union, build, history_dfs)
            for name, build in _HISTORY_TABLES.items()
        },
        "top_pairs": partial(_compute_top_pairs, *filtered_dfs),
        **{
            name: partial(_build_and_union, build, filtered_dfs)
            for name, build in _SELECTION_TABLES.items()
        },
        "activity_pivot": partial(
            overview.activity_pivot,
            _build_and_union(overview.activity_cells, filtered_dfs),
        ),
    }
    tables = dict(zip(builders, run_concurrently(spark, list(builders.values()))))
    published = publish_tables(spark, output_dir, tables)
    release_tables(*filtered_dfs, *history_dfs)
    return published


def transcripts_to_dashboard(
    transcripts: DataFrame,
    roster: DataFrame,
    titles: DataFrame,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Extract events to CSV, reload them as the dashboard does, and write the headline KPIs.

    Returns the KPIs for every council with a transcript, including councils with no events.
    """
    spark = transcripts.sparkSession
    extracted = materialize(extract_events(transcripts, roster, titles, rules))
    transcript_counts = transcripts.groupBy(*COUNCIL_KEY).agg(
        F.count("*").alias("n_transcripts")
    )
    with write_snapshot(spark, output_dir) as snapshot_dir:
        write_event_csv(extracted, f"{snapshot_dir}/{EVENT_CSV}", EVENT_ORDER)
        events = clean_events(
            read_event_csv(spark, f"{snapshot_dir}/{EVENT_CSV}"), rules.first_day
        )
        council_stats = transcript_counts.join(
            overview.date_bounds(events), list(COUNCIL_KEY), "left"
        )
        overview.headline_figures(events, council_stats).write.parquet(
            f"{snapshot_dir}/headline"
        )
    return spark.read.parquet(f"{snapshot_dir}/headline")


def publish_view_author_pages(
    views: DataFrame, events: DataFrame, output_dir: str
) -> AuthorPages:
    """Publish a page for each author available in each saved view, and report invalid views."""
    report_invalid_views(views, "bill_pattern", output_dir)
    pages = author_pages(select_view_events(views, events), VIEW_KEY)
    return AuthorPages(
        **publish_tables(events.sparkSession, output_dir, pages._asdict())
    )


def publish_view_bill_pages(
    views: DataFrame, events: DataFrame, output_dir: str
) -> BillPages:
    """Publish a page for each bill matching a view's filters or search; report invalid views."""
    for field in ("bill_pattern", "search_term"):
        report_invalid_views(views, field, output_dir)
    pages = bill_pages(
        events,
        select_view_events(views, events),
        search_view_events(views, events),
        VIEW_KEY,
    )
    return BillPages(**publish_tables(events.sparkSession, output_dir, pages._asdict()))


def publish_author_pages(
    events: DataFrame, output_dir: str, selection: Selection, author: str | None = None
) -> AuthorPages:
    """Publish pages from the filtered events for ``author``, or for all authors if omitted."""
    # Filter by author last: relative date ranges end at the council's latest session, not the author's.
    pages = author_pages(
        filter_by_value(filter_events(events, selection), "author", author), COUNCIL_KEY
    )
    return AuthorPages(
        **publish_tables(events.sparkSession, output_dir, pages._asdict())
    )


def publish_bill_pages(
    events: DataFrame,
    output_dir: str,
    selection: Selection = Selection(),
    term: str | None = None,
    bill_id: str | None = None,
) -> BillPages:
    """Publish pages for the bills that match ``selection`` or the search ``term``.

    With a search term and no filters, only matches are included. ``bill_id`` limits output to one bill.
    """
    is_search_only = term and selection == Selection()
    filtered = events.limit(0) if is_search_only else filter_events(events, selection)
    search_hits = search_events(events, term)
    input_dfs = (
        filter_by_value(df, "bill_id", bill_id)
        for df in (events, filtered, search_hits)
    )
    pages = bill_pages(*input_dfs, COUNCIL_KEY)
    return BillPages(**publish_tables(events.sparkSession, output_dir, pages._asdict()))


def report_invalid_views(views: DataFrame, field: str, output_dir: str) -> DataFrame:
    """Write and return the views with an invalid ``field``, so their owners can be notified."""
    table = StoredTable(views.sparkSession, f"{output_dir}/invalid_{field}")
    table.replace(find_invalid_views(views, field))
    invalid_views = table.read()
    if count := invalid_views.count():
        logger.warning("%d views have an invalid %s; see %s", count, field, table.path)
    return invalid_views


def _compute_top_pairs(bucketed: DataFrame, *oversized: DataFrame) -> DataFrame:
    bucketed_pairs = partnerships.top_pairs(bucketed, is_bucketed=True)
    return _union_all([bucketed_pairs, *map(partnerships.top_pairs, oversized)])


def _build_and_union(
    build: Callable[[DataFrame], DataFrame], parts: Iterable[DataFrame]
) -> DataFrame:
    """Apply ``build`` to each part and union the results. Parts must be disjoint by council."""
    return _union_all(map(build, parts))


def _union_all(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), parts)

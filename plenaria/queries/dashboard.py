"""Dashboard queries: filters, overview metrics, saved views and exports."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from plenaria.operators import estimates, filters, overview, views
from plenaria.operators.filters import Selection
from plenaria.plans import dashboard, reports
from plenaria.queries import examples, inputs
from plenaria.scale.scratch import materialize, new_scratch_path
from plenaria.sources.store import StoredTable


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: Selection = examples.HALF_YEAR_FILTER,
) -> DataFrame:
    """Publish all dashboard tables and return the headline KPIs per council."""
    events = inputs.events(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    return dashboard.refresh_dashboard(events, output_dir, selection)["headline"]


def transcripts_to_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute headline KPIs per council end to end from transcripts, via the event CSV."""
    input_dfs = inputs.read_extraction_inputs(spark, data_dir)
    headline = dashboard.transcripts_to_dashboard(
        *input_dfs, output_dir or new_scratch_path(spark)
    )
    count_columns = ("n_transcripts", "n_events", "n_bills", "n_sessions", "n_approved")
    return headline.select(
        "council_id", *count_columns, "approval_pct", "top_author", "last_date"
    )


def headline_figures(
    spark: SparkSession, data_dir: str, selection: Selection = examples.ONE_YEAR_FILTER
) -> DataFrame:
    """Return each council's full date range and its KPIs for ``selection``; writes no output."""
    filtered = filters.filter_events(
        inputs.events(spark, data_dir, selection), selection
    )
    return overview.headline_figures(
        filtered, overview.date_bounds(inputs.events(spark, data_dir))
    )


def filter_events(
    spark: SparkSession, data_dir: str, selection: Selection = examples.ALL_FILTERS
) -> DataFrame:
    """Return events that match all of the date range, author, status and bill pattern filters."""
    filtered = filters.filter_events(
        inputs.events(spark, data_dir, selection), selection
    )
    return filtered.drop("votes", "attendees")


def filter_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events from each council's last 30, 90 and 180 days."""
    events = inputs.events(spark, data_dir)
    return filters.filter_recent(events.drop("votes", "attendees", "source_file"))


def facet_values(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = examples.ALL_FILTERS,
    author_search: str = "",
) -> DataFrame:
    """Return each council's status, author and bill facet values for ``selection``."""
    return filters.get_facet_values(
        inputs.events(spark, data_dir, selection), selection, author_search
    )


def approved_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that count as approvals."""
    return filters.approved_events(inputs.events(spark, data_dir)).drop(
        "votes", "attendees"
    )


def detail_table(
    spark: SparkSession,
    data_dir: str,
    sort_by: str = "session_date",
    ascending: bool = False,
) -> DataFrame:
    """Return all events with a per-council row number in the requested sort order."""
    return overview.detail_table(inputs.events(spark, data_dir), sort_by, ascending)


def export_view(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: Selection = examples.ONE_YEAR_FILTER,
) -> DataFrame:
    """Write today's CSV export of the filtered events, newest first, and return its rows."""
    events = inputs.events(spark, data_dir, selection)
    output_dir = output_dir or new_scratch_path(spark)
    export_dir = reports.export_view(events, output_dir, dt.date.today(), selection)
    return reports.read_export(spark, export_dir)


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each status per council."""
    return overview.status_distribution(inputs.events(spark, data_dir))


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts per council and month."""
    return overview.monthly_counts(inputs.events(spark, data_dir))


def activity_pivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the activity heatmap pivoted by year and return each council's unpivoted cells."""
    cells = materialize(overview.activity_cells(inputs.events(spark, data_dir)))
    StoredTable(spark, output_dir or new_scratch_path(spark)).replace(
        overview.activity_pivot(cells)
    )
    return cells


def approx_monthly_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and estimate distinct bills, authors and sessions per period."""
    sketch_table = StoredTable(spark, output_dir or new_scratch_path(spark))
    sketch_table.replace(
        estimates.build_monthly_sketches(inputs.events(spark, data_dir))
    )
    return estimates.estimate_distinct_counts(sketch_table.read())


def view_detail_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each saved view's filtered, sorted events; report views with an invalid pattern."""
    saved_views = inputs.read_views(spark, data_dir)
    dashboard.report_invalid_views(
        saved_views, "bill_pattern", output_dir or new_scratch_path(spark)
    )
    return views.view_detail_tables(saved_views, inputs.events(spark, data_dir))


def view_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs for each saved view."""
    return views.view_kpis(
        inputs.read_views(spark, data_dir), inputs.events(spark, data_dir)
    )


def view_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author, status and bill facet values for each saved view."""
    return views.view_facets(
        inputs.read_views(spark, data_dir), inputs.events(spark, data_dir)
    )


def view_searches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the bills matching each saved view's search; report views with an invalid term."""
    saved_views = inputs.read_views(spark, data_dir)
    dashboard.report_invalid_views(
        saved_views, "search_term", output_dir or new_scratch_path(spark)
    )
    return views.view_searches(saved_views, inputs.events(spark, data_dir))


def author_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each saved view's author pages and chart tables, and return the pages' events."""
    saved_views = inputs.read_views(spark, data_dir)
    events = inputs.events(spark, data_dir)
    return dashboard.publish_view_author_pages(
        saved_views, events, output_dir or new_scratch_path(spark)
    ).events


def bill_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each saved view's bill pages and search hits, and return the full bill histories."""
    saved_views = inputs.read_views(spark, data_dir)
    events = inputs.events(spark, data_dir)
    return dashboard.publish_view_bill_pages(
        saved_views, events, output_dir or new_scratch_path(spark)
    ).history

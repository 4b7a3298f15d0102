"""Run the jobs from a command line or with spark-submit."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from plenaria.functions.text import is_valid_pattern
from plenaria.operators.cleaning import to_storage_format, clean_events, with_row_id
from plenaria.operators.dating import title_dates
from plenaria.operators.extraction import parse_sessions, explode_session_events
from plenaria.operators.filters import Selection, prefilter_by_period, filter_by_value
from plenaria.operators.overview import SORT_COLUMNS
from plenaria.plans import archive, dashboard, event_base, extraction, reports
from plenaria.queries.catalog import QUERIES
from plenaria.rules import DEFAULT_RULES, Rules
from plenaria.scale.scratch import materialize
from plenaria.session import build_session
from plenaria.sources import store
from plenaria.sources.folders import read_files
from plenaria.sources.store import read_output
from plenaria.sources.tables import stream_table
from plenaria.streaming import events as event_streams
from plenaria.streaming import transcripts as transcript_streams
from plenaria.streaming.sinks import await_all

Arguments = argparse.Namespace

_PATH_ARG_HELP = {
    "inbox": "folder with one subfolder of transcript files per council",
    "csv": "output of extract or publish, or folder with <council_id>/complete.csv or basic.csv",
    "transcripts": "table of transcripts",
    "roster": "table of council members",
    "pages": "table of stored video pages",
    "events": "table of events",
    "data": "folder of input tables",
    "output": "where the result is stored",
}


def diagnose(spark: SparkSession, args: Arguments) -> None:
    """Test-read the inbox and show what needs attention."""
    diagnosis = archive.diagnose_folders(
        spark, args.inbox, read_output(spark, args.roster)
    )
    store.publish_tables(spark, args.output, diagnosis._asdict())
    diagnosis.problems.show(truncate=False)


def extract(spark: SparkSession, args: Arguments) -> None:
    """Turn the inbox into the event CSV, the report and an audit of the run."""
    lookups = _read_roster_and_pages(spark, args)
    extraction.run_extraction(
        args.inbox, *lookups, args.output, _rules(args), args.per_council
    )


def extract_new(spark: SparkSession, args: Arguments) -> None:
    """Extract the transcripts that no earlier run has finished."""
    transcripts, roster, pages = _read_extraction_inputs(spark, args)
    extraction.IncrementalExtraction(roster, pages, args.output, _rules(args)).run(
        transcripts
    )


def retry_undated(spark: SparkSession, args: Arguments) -> None:
    """Add the events of transcripts that extract-new left undated and whose title has arrived."""
    lookups = _read_roster_and_pages(spark, args)
    extraction.IncrementalExtraction(
        *lookups, args.output, _rules(args)
    ).retry_undated()


def rebuild(spark: SparkSession, args: Arguments) -> None:
    """Replace the event table with an extraction of the whole archive."""
    extraction.rebuild_events(
        *_read_extraction_inputs(spark, args), args.output, _rules(args)
    )


def headlines(spark: SparkSession, args: Arguments) -> None:
    """Extract the whole archive to the event CSV and compute the headline figures from it."""
    dashboard.transcripts_to_dashboard(
        *_read_extraction_inputs(spark, args), args.output, _rules(args)
    )


def upsert(spark: SparkSession, args: Arguments) -> None:
    """Merge the inbox into an archive, which starts from --transcripts."""
    stored = archive.TranscriptArchive(spark, args.output)
    if not stored.table.exists():
        stored.load(read_output(spark, args.transcripts))
    stored.merge(read_files(spark, args.inbox)).show(truncate=False)


def load(spark: SparkSession, args: Arguments) -> None:
    """Load published or delivered event CSVs, and set malformed lines and stray folders aside."""
    event_base.load_csv_folder(spark, args.csv, args.output, _rules(args))


def validate(spark: SparkSession, args: Arguments) -> None:
    """Quarantine the stored events that break a rule."""
    event_base.validate_event_base(
        _read_stored_events(spark, args), args.output, _rules(args)
    )


def merge(spark: SparkSession, args: Arguments) -> None:
    """Add newly extracted events to an event base, which starts from --events."""
    base = event_base.EventBase(spark, args.output)
    if not base.table.exists():
        base.merge(read_output(spark, args.events))
    sessions = parse_sessions(*_read_extraction_inputs(spark, args), _rules(args))
    base.merge(materialize(explode_session_events(sessions)))


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Replace the events of re-extracted files in an event base, which starts from --events."""
    base = event_base.EventBase(spark, args.output)
    if not base.table.exists():
        base.load(read_output(spark, args.events))
    base.replace_files(
        parse_sessions(*_read_extraction_inputs(spark, args), _rules(args))
    )


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Replace all tables of the dashboard."""
    events = clean_events(_read_stored_events(spark, args), _rules(args).first_day)
    dashboard.refresh_dashboard(events, args.output, _build_selection(spark, args))


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the event CSV with the report's detail and summary."""
    reports.publish_report(
        _read_stored_events(spark, args), args.output, args.per_council
    )


def export(spark: SparkSession, args: Arguments) -> None:
    """Export a filtered, sorted view as a dated CSV."""
    selection = _build_selection(spark, args)
    stored = prefilter_by_period(_read_stored_events(spark, args), selection)
    events = clean_events(stored, _rules(args).first_day)
    layout = {
        "sort_by": args.sort_by,
        "ascending": args.ascending,
        "per_council": args.per_council,
    }
    reports.export_view(events, args.output, args.day, selection, **layout)


def author_page(spark: SparkSession, args: Arguments) -> None:
    """Build the page of one author of a council, or of all, under your own filters."""
    events = _read_clean_events(spark, args)
    selection = _build_selection(spark, args)
    pages = dashboard.publish_author_pages(events, args.output, selection, args.author)
    pages.events.orderBy("author", "position").show()


def bill_page(spark: SparkSession, args: Arguments) -> None:
    """Build the page of one bill of a council, or of those that your filters or search find."""
    request = (
        _build_selection(spark, args),
        _validate_pattern(spark, "--search", args.search),
        args.bill_id,
    )
    pages = dashboard.publish_bill_pages(
        _read_clean_events(spark, args), args.output, *request
    )
    pages.history.orderBy("bill_id", "step").show()


def follow_events(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate arriving events and keep the monthly figures and every bill's status current."""
    stream = stream_table(spark, args.events, "bill_events")
    rules = _rules(args)
    jobs = [
        event_streams.stream_dedupe_events(stream, f"{args.output}/base", args.every),
        event_streams.stream_monthly_status(
            stream, f"{args.output}/monthly", args.every, rules
        ),
        event_streams.stream_bill_status(
            stream, f"{args.output}/status", args.every, rules
        ),
    ]
    await_all(jobs)


def follow_transcripts(spark: SparkSession, args: Arguments) -> None:
    """Extract arriving transcripts, count them per day, and date them as their pages arrive."""
    stream = stream_table(spark, args.transcripts, "transcripts")
    fetches = stream_table(spark, args.pages, "video_pages")
    roster, pages = _read_roster_and_pages(spark, args)
    titles = title_dates(pages, _rules(args))
    options = {"every": args.every, "rules": _rules(args)}
    jobs = [
        transcript_streams.stream_intake_counts(
            stream, f"{args.output}/intake", **options
        ),
        transcript_streams.stream_title_dating(
            stream,
            fetches,
            f"{args.output}/dating",
            max_disorder=args.max_disorder,
            **options,
        ),
        transcript_streams.stream_extract_events(
            stream, roster, titles, f"{args.output}/extraction", **options
        ),
    ]
    await_all(jobs)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query; show its first rows, or store them all with --output."""
    run = QUERIES[args.name]
    selection = _build_selection(spark, args)
    options = {
        "selection": None if selection == Selection() else selection,
        "term": _validate_pattern(spark, "--search", args.search),
        "author": args.author,
        "bill_id": args.bill_id,
        "topics_dir": args.topics,
    }
    given = {name: value for name, value in options.items() if value is not None}
    accepted = inspect.signature(run).parameters
    if refused := given.keys() - accepted.keys():
        raise SystemExit(
            f"plenaria: {args.name} takes no {' or '.join(sorted(refused))}"
        )
    if args.output and "output_dir" in accepted:
        given["output_dir"] = f"{args.output}/job"
    result = run(spark, args.data, **given)
    if args.output:
        store.StoredTable(spark, args.output).replace(result)
    else:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser(prog="plenaria", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(job: Callable, paths: str, *option_groups: Callable) -> None:
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for path in paths.split():
            command.add_argument(
                f"--{path}", required=True, metavar="PATH", help=_PATH_ARG_HELP[path]
            )
        for add_options in option_groups:
            add_options(command)

    add(diagnose, "inbox roster output")
    add(extract, "inbox roster pages output", _rule_options, _layout_options)
    add(extract_new, "transcripts roster pages output", _rule_options)
    add(retry_undated, "roster pages output", _rule_options)
    add(rebuild, "transcripts roster pages output", _rule_options)
    add(headlines, "transcripts roster pages output", _rule_options)
    add(upsert, "transcripts inbox output")
    add(load, "csv output", _rule_options)
    add(validate, "events output", _rule_options)
    add(merge, "events transcripts roster pages output", _rule_options)
    add(backfill, "events transcripts roster pages output", _rule_options)
    add(refresh, "events output", _rule_options, _filter_options)
    add(publish, "events output", _layout_options)
    add(
        export,
        "events output",
        _rule_options,
        _filter_options,
        _export_options,
        _layout_options,
    )
    add(author_page, "events output", _page_options, _author_options)
    add(bill_page, "events output", _page_options, _bill_options)
    add(follow_events, "events output", _rule_options, _stream_options)
    add(
        follow_transcripts,
        "transcripts roster pages output",
        _rule_options,
        _join_options,
    )
    add(query, "data", _query_options, _filter_options, _author_options, _bill_options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``. Missing input ends the program with a plain message."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("plenaria").setLevel(logging.INFO)
    try:
        args.job(SparkSession.getActiveSession() or build_session(), args)
    except FileNotFoundError as error:
        raise SystemExit(f"plenaria: {error}") from error


def _rule_options(command: argparse.ArgumentParser) -> None:
    term = (DEFAULT_RULES.first_year, DEFAULT_RULES.last_year)
    command.add_argument(
        "--term", nargs=2, type=int, default=term, metavar=("FIRST", "LAST")
    )
    command.add_argument(
        "--video-link", default=DEFAULT_RULES.video_link, help="text before an id"
    )


def _filter_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--last-days", type=int, help="counted back from the latest session"
    )
    command.add_argument("--start", type=dt.date.fromisoformat)
    command.add_argument("--end", type=dt.date.fromisoformat)
    command.add_argument("--authors", nargs="+", default=())
    command.add_argument("--statuses", nargs="+", default=())
    command.add_argument("--bill", help="regular expression to find in the bill id")


def _page_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--council", type=int, required=True)
    _rule_options(command)
    _filter_options(command)


def _author_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--author", help="answer for this author alone")


def _bill_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--bill-id", help="answer for this bill alone")
    command.add_argument(
        "--search", help="regular expression to find in bill, author or status"
    )


def _export_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--day", type=dt.date.fromisoformat, default=dt.date.today())
    command.add_argument("--sort-by", choices=SORT_COLUMNS, default=SORT_COLUMNS[0])
    command.add_argument("--ascending", action="store_true")


def _layout_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--per-council", action="store_true", help="one CSV folder per council"
    )


def _stream_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--every", help='keep running, with a batch each "1 minute" or the like'
    )


def _join_options(command: argparse.ArgumentParser) -> None:
    _stream_options(command)
    command.add_argument(
        "--max-disorder",
        help='how late a row can be, such as "1 day"; lets old join state expire',
    )


def _query_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name:28}{run.__doc__}" for name, run in QUERIES.items()
    )
    kept = "where the result is stored, with the query's models and other tables under job/"
    command.add_argument("--output", metavar="PATH", help=kept)
    command.add_argument(
        "--topics", metavar="PATH", help="a stored result of bill_topics"
    )


def _rules(args: Arguments) -> Rules:
    return Rules(*args.term, video_link=args.video_link)


def _validate_pattern(
    spark: SparkSession, option: str, pattern: str | None
) -> str | None:
    if pattern and spark.range(1).filter(is_valid_pattern(lit(pattern))).isEmpty():
        raise SystemExit(f"plenaria: {option} {pattern} is not a regular expression")
    return pattern


def _build_selection(spark: SparkSession, args: Arguments) -> Selection:
    bill = _validate_pattern(spark, "--bill", args.bill)
    return Selection(
        args.last_days, args.start, args.end, args.authors, args.statuses, bill
    )


def _read_roster_and_pages(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    return read_output(spark, args.roster), read_output(spark, args.pages)


def _read_extraction_inputs(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, ...]:
    return read_output(spark, args.transcripts), *_read_roster_and_pages(spark, args)


def _read_clean_events(spark: SparkSession, args: Arguments) -> DataFrame:
    stored = filter_by_value(
        _read_stored_events(spark, args), "council_id", args.council
    )
    return clean_events(stored, _rules(args).first_day)


def _read_stored_events(spark: SparkSession, args: Arguments) -> DataFrame:
    return with_row_id(to_storage_format(read_output(spark, args.events)))

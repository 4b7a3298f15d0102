"""Read and write event CSVs: UTF-8, Portuguese headers, and quotes escaped by doubling.

Files written by this library are read with Spark's CSV source. Files delivered by councils are
edited by hand, so they are parsed line by line and each malformed line is rejected with a reason.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    format_string,
    from_csv,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from plenaria.columns import COUNCIL_KEY, EVENT_FIELDS
from plenaria.functions.text import null_if_empty
from plenaria.labels import COUNCIL_HEADING, EVENT_HEADINGS
from plenaria.scale.groups import estimate_num_partitions, with_running_totals
from plenaria.scale.joins import lookup
from plenaria.scale.scratch import materialize
from plenaria.sources import filesystem
from plenaria.sources.store import find_published_dir

# Name of the event CSV directory within a published snapshot.
EVENT_CSV = "events_csv"

HEADER_LINE = ",".join(EVENT_HEADINGS.values())

# File kinds that a council delivers: its full event dataset, or a smaller fallback.
COMPLETE = "complete"
BASIC = "basic"

_INPUT_FILE_GLOB = f"*/{{{COMPLETE},{BASIC}}}.csv"
_OUTPUT_FILE_GLOBS = {False: "part-*.csv", True: "council_id=*/part-*.csv"}

_CSV_OPTIONS = {
    "escape": '"',
    # If unset, this defaults to the NUL character, which is then dropped from the data.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^",]*+)'


def write_event_csv(
    events: DataFrame,
    folder: str,
    order: Sequence[Column | str],
    per_council: bool = False,
    headings: Mapping[str, str] = EVENT_HEADINGS,
) -> None:
    """Write events sorted by council and ``order`` to numbered part files, each with a header.

    By default the first column identifies the council, which avoids small files when there are
    many councils. With ``per_council``, the output is partitioned by ``council_id=<id>`` instead.

    Fields may contain line breaks, so the files are not splittable. The partition count is
    therefore estimated from the size of ``events`` to keep the size of each file bounded.
    """
    council_col = (
        col("council_id") if per_council else col("council_id").alias(COUNCIL_HEADING)
    )
    n_files = estimate_num_partitions(events.select(*COUNCIL_KEY, *headings))
    partitioned_df = events.repartitionByRange(n_files, *COUNCIL_KEY, *order)
    output_df = partitioned_df.sortWithinPartitions(*COUNCIL_KEY, *order).select(
        council_col,
        *(col(column).alias(heading) for column, heading in headings.items()),
    )
    writer = output_df.write.options(
        header=True, lineSep="\n", emptyValue="", **_CSV_OPTIONS
    )
    (writer.partitionBy(*COUNCIL_KEY) if per_council else writer).csv(folder)


def read_event_csv(
    spark: SparkSession,
    folder: str,
    per_council: bool = False,
    headings: Mapping[str, str] = EVENT_HEADINGS,
) -> DataFrame:
    """Read ``write_event_csv`` output as strings, with a ``row_id`` ordering each council's rows.

    Empty fields are read as null. A file whose header does not match fails the job.
    """
    part_number = regexp_extract("_metadata.file_name", r"^part-([0-9]+)", 1).try_cast(
        "int"
    )
    row_id = struct(
        part_number.alias("part"), monotonically_increasing_id().alias("row")
    )
    return _read_csv_output(
        spark, folder, per_council, headings, row_id.alias("row_id")
    )


def find_csv_output(spark: SparkSession, path: str) -> str | None:
    """Return the directory of this library's CSV output at or published under ``path``, if any."""
    output_dir = path.rstrip("/").removesuffix(f"/{EVENT_CSV}")
    folder = find_published_dir(spark, output_dir, EVENT_CSV) or path
    has_part_files = any(
        filesystem.glob(spark, folder, pattern)
        for pattern in _OUTPUT_FILE_GLOBS.values()
    )
    return folder if has_part_files else None


def read_exported_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``write_event_csv`` output in either layout, with a unique ``line_id`` in write order."""
    per_council = not filesystem.glob(spark, folder, _OUTPUT_FILE_GLOBS[False])
    df = _read_csv_output(spark, folder, per_council, EVENT_HEADINGS, _block())
    return _add_line_numbers(df).select("line_id", *COUNCIL_KEY, *EVENT_FIELDS)


def read_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the raw lines of every ``<root>/<council_id>/complete.csv`` and ``basic.csv``.

    ``line_id`` is sequential across all files, while ``line_no`` restarts in each file.
    """
    if not filesystem.glob(spark, root, _INPUT_FILE_GLOB):
        raise FileNotFoundError(f"no event CSV found in any council's folder of {root}")
    lines_df = spark.read.text(filesystem.build_glob(root, _INPUT_FILE_GLOB)).select(
        _council_id_from_path(),
        substring_index("_metadata.file_name", ".", 1).alias("file_kind"),
        col("value").alias("csv_line"),
        _block(),
    )
    return _add_line_numbers(lines_df.filter(isnotnull("council_id")))


def stray_folders(spark: SparkSession, *roots: str) -> DataFrame:
    """Return each ``folder`` directly under ``roots`` with CSV files but no council ID as its name."""
    roots_with_csv = [root for root in roots if filesystem.glob(spark, root, "*/*.csv")]
    patterns = [filesystem.build_glob(root, "*/*.csv") for root in roots_with_csv]
    if not patterns:
        return spark.range(0).select(lit("").alias("folder"))
    files_df = (
        spark.read.format("binaryFile")
        .load(patterns)
        .filter(isnull(_council_id_from_path()))
    )
    return files_df.select(
        regexp_replace("path", "/[^/]*$", "").alias("folder")
    ).distinct()


def select_preferred_lines(lines_df: DataFrame) -> DataFrame:
    """Select each council's complete file, even if header-only, falling back to its basic file."""
    complete_df = lines_df.filter(col("file_kind") == COMPLETE)
    basic_df = lines_df.filter(col("file_kind") == BASIC)
    complete_councils_df = materialize(complete_df.select(*COUNCIL_KEY).distinct())
    return complete_df.unionByName(
        lookup(basic_df, complete_councils_df, COUNCIL_KEY, "left_anti")
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each well-formed data line into seven string columns. Empty fields become null."""
    schema = ", ".join(f"{field} STRING" for field in EVENT_FIELDS)
    fields = inline(array(from_csv("csv_line", schema, _CSV_OPTIONS)))
    return (
        _filter_data_lines(lines_df)
        .filter(_is_well_formed())
        .select("line_id", *COUNCIL_KEY, fields)
        .withColumns({field: null_if_empty(field) for field in EVENT_FIELDS})
    )


def find_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the data lines that ``parse_lines`` rejects, with a ``reason`` column."""
    line = col("csv_line")
    n_fields = (
        regexp_count(regexp_replace(line, _QUOTED_FIELD_PATTERN, ""), lit(",")) + 1
    )
    reason = when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        format_string(f"expected {len(EVENT_FIELDS)} fields, found %d", n_fields),
    ).otherwise("a quote is unclosed or does not enclose a whole field")
    return (
        _filter_data_lines(lines_df)
        .filter(~_is_well_formed())
        .withColumn("reason", reason)
    )


def _read_csv_output(
    spark: SparkSession,
    folder: str,
    per_council: bool,
    headings: Mapping[str, str],
    position_col: Column,
) -> DataFrame:
    fields = [f"`{heading}` STRING" for heading in headings.values()]
    schema = ", ".join(
        fields if per_council else [f"`{COUNCIL_HEADING}` BIGINT", *fields]
    )
    reader = spark.read.schema(schema).options(
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        lineSep="\n",
        **_CSV_OPTIONS,
    )
    df = reader.csv(filesystem.build_glob(folder, _OUTPUT_FILE_GLOBS[per_council]))
    council_col = col(COUNCIL_HEADING).alias("council_id")
    if per_council:
        df = df.filter(isnotnull(_council_id_from_path()))
        council_col = _council_id_from_path()
    renamed_cols = [col(heading).alias(column) for column, heading in headings.items()]
    return df.select(position_col, council_col, *renamed_cols)


def _council_id_from_path() -> Column:
    raw_id = regexp_extract(
        "_metadata.file_path", r"/(?:council_id=)?(-?[0-9]+)/[^/]*$", 1
    )
    return raw_id.try_cast("bigint").alias("council_id")


def _block() -> Column:
    """Return a key for the row's file split that sorts each council's splits in write order."""
    name_length = length("_metadata.file_name").alias("name_length")
    return struct(
        name_length, "_metadata.file_path", "_metadata.file_block_start"
    ).alias("block")


def _add_line_numbers(df: DataFrame) -> DataFrame:
    """Add ``line_id`` and ``line_no`` from the cumulative row counts of the file splits.

    A task assigns consecutive IDs within a split, so each split only needs an offset.
    """
    indexed_df = materialize(df.withColumn("place", monotonically_increasing_id()))
    splits_df = indexed_df.groupBy("block").agg(
        count("*").alias("n"), F.max("place").alias("last")
    )
    cumulative_df = with_running_totals(
        materialize(splits_df), [], ["block"], {"end": col("n")}
    )
    file_offset = F.min(col("end") - col("n")).over(
        Window.partitionBy("block.file_path")
    )
    offsets_df = cumulative_df.select(
        "block", expr("end - last AS shift"), file_offset.alias("before_file")
    )
    return lookup(indexed_df, materialize(offsets_df), ["block"]).select(
        expr("place + shift AS line_id"),
        *df.drop("block").columns,
        expr("place + shift - before_file AS line_no"),
    )


def _filter_data_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(~col("csv_line").isin("", HEADER_LINE))


def _is_well_formed() -> Column:
    # Spark's parser silently repairs unbalanced quotes, so validate the line before parsing it.
    return col("csv_line").rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(EVENT_FIELDS) - 1}}}\z"
    )

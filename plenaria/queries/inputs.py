"""Readers that load and prepare the input tables for the queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length

from plenaria.operators.cleaning import clean_events
from plenaria.operators.dating import title_dates
from plenaria.operators.filters import Selection, prefilter_by_period
from plenaria.scale.groups import repartition_if_small
from plenaria.sources.tables import read_table


def stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw event base."""
    return read_table(spark, data_dir, "bill_events")


def events(
    spark: SparkSession, data_dir: str, period_filter: Selection = Selection()
) -> DataFrame:
    """Read and clean the events, pushing the filter's custom date range down to the scan."""
    return clean_events(prefilter_by_period(stored(spark, data_dir), period_filter))


def transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transcripts. Parsing is CPU-heavy, so small tables are repartitioned to use all cores."""
    return repartition_if_small(read_table(spark, data_dir, "transcripts"))


def inbox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inbox table with the same schema as a direct read of the inbox folders."""
    files = read_table(spark, data_dir, "inbox_files")
    n_bytes = octet_length("content").cast("bigint")
    return files.withColumns({"n_bytes": n_bytes, "problem": lit(None).cast("string")})


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the council member roster."""
    return read_table(spark, data_dir, "roster")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored video pages."""
    return read_table(spark, data_dir, "video_pages")


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's title and the date parsed from it."""
    return title_dates(pages(spark, data_dir))


def read_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved dashboard views."""
    return read_table(spark, data_dir, "saved_views")


def read_extraction_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the transcripts, roster and video pages."""
    return transcripts(spark, data_dir), roster(spark, data_dir), pages(spark, data_dir)

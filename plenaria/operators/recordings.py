"""Detect sessions that were recorded more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from plenaria.columns import SESSION_KEY
from plenaria.operators.bills import has_bill
from plenaria.scale.graphs import with_connected_component
from plenaria.scale.joins import lookup
from plenaria.scale.scratch import materialize


def same_session_recordings(events: DataFrame) -> DataFrame:
    """Group same-date files that are connected by shared bills and therefore double-count them.

    A group is named after its first file in code-point order.
    """
    file_bills = events.filter(has_bill() & (col("source_file") != "")).select(
        *SESSION_KEY, "source_file", "bill_id"
    )
    # Link each file to the first file with the same bill to connect them without generating all pairs.
    file_bounds = file_bills.groupBy(*SESSION_KEY, "bill_id").agg(
        F.min("source_file").alias("source_file_2"),
        F.max("source_file").alias("last_file"),
    )
    shared_bills = materialize(
        file_bounds.filter("source_file_2 < last_file").drop("last_file")
    )
    edge_sources = file_bills.withColumnRenamed("source_file", "source_file_1")
    edges = lookup(edge_sources, shared_bills, [*SESSION_KEY, "bill_id"])
    components = materialize(
        with_connected_component(
            file_bills, edges, SESSION_KEY, "source_file", "main_file"
        )
    )
    group_key = [*SESSION_KEY, "main_file"]
    group_sizes = components.groupBy(*group_key).agg(
        count_distinct("source_file").alias("n_files"),
        count_distinct("bill_id").alias("n_bills"),
    )
    return lookup(components.drop("bill_id").distinct(), group_sizes, group_key)

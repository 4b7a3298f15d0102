"""Reconcile stored events against a new extraction to show what would change."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, isnotnull, isnull, struct, when

from plenaria.columns import EVENT_KEY, FILE_KEY
from plenaria.operators.cleaning import to_storage_format, dedupe_events, trim_fields
from plenaria.scale.joins import lookup
from plenaria.scale.scratch import materialize

_COMPARED_COLUMNS = ("session_date", "author", "status")


def reconcile_event_base(
    stored_events: DataFrame, extracted_events: DataFrame
) -> DataFrame:
    """Compare stored and extracted events for each bill in the files present in both inputs.

    ``verdict`` is "only_stored", "only_new", "same" or "changed". For changed rows,
    ``changed_fields`` lists the fields that differ.
    """

    def pack_compared_columns(events: DataFrame, struct_name: str) -> DataFrame:
        return materialize(
            events.select(*EVENT_KEY, struct(*_COMPARED_COLUMNS).alias(struct_name))
        )

    def filter_to_shared_files(events: DataFrame, other: DataFrame) -> DataFrame:
        return lookup(events, other.select(*FILE_KEY).distinct(), FILE_KEY, "left_semi")

    new_events = pack_compared_columns(to_storage_format(extracted_events), "new")
    comparable_events = filter_to_shared_files(
        stored_events.filter(isnotnull("bill_id")), new_events
    )
    old_events = pack_compared_columns(
        dedupe_events(trim_fields(comparable_events)), "old"
    )
    changed_fields = concat_ws(
        ",",
        *(
            when(~expr(f"old.{field} <=> new.{field}"), field)
            for field in _COMPARED_COLUMNS
        ),
    )
    verdict = (
        when(isnull("new"), "only_stored")
        .when(isnull("old"), "only_new")
        .when(changed_fields == "", "same")
        .otherwise("changed")
    )
    return old_events.join(
        filter_to_shared_files(new_events, old_events), list(EVENT_KEY), "full"
    ).select(
        *EVENT_KEY,
        verdict.alias("verdict"),
        when(verdict == "changed", changed_fields).alias("changed_fields"),
        col("old.status").alias("stored_status"),
        col("new.status").alias("new_status"),
    )

"""Data quality checks for stored events: completeness, duplicates, rule violations and a summary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_format,
    datediff,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    split,
    when,
    year,
)

from plenaria import labels
from plenaria.columns import COUNCIL_KEY, EVENT_KEY, FILE_KEY
from plenaria.functions.bills import build_bill_id_pattern
from plenaria.functions.dates import parse_iso_date
from plenaria.functions.outcomes import is_complete, percentage
from plenaria.functions.text import strip
from plenaria.rules import DEFAULT_RULES, Rules
from plenaria.scale.groups import split_by_key_uniqueness
from plenaria.scale.joins import lookup
from plenaria.scale.scratch import materialize


def with_overall_row(per_council: DataFrame) -> DataFrame:
    """Append a grand total row with a null ``council_id`` to the per-council counts.

    Unlike a rollup, this produces the total row even when the input is empty.
    """
    count_columns = per_council.drop(*COUNCIL_KEY).columns
    council_id_and_null = explode(array("council_id", lit(None)))
    zero_row = per_council.limit(0).agg(
        *(count(column).alias(column) for column in count_columns)
    )
    return (
        per_council.withColumn("council_id", council_id_and_null)
        .unionByName(zero_row, allowMissingColumns=True)
        .groupBy(*COUNCIL_KEY)
        .agg(*(F.sum(column).alias(column) for column in count_columns))
    )


def quality_score(stored_events: DataFrame) -> DataFrame:
    """Compute the percentage of events with an outcome and a roll call, per council and overall."""
    per_council = stored_events.groupBy(*COUNCIL_KEY).agg(
        count("*").alias("n_events"), count_if(is_complete()).alias("n_complete")
    )
    score = percentage("n_complete", "n_events", if_empty=0.0)
    return with_overall_row(per_council).withColumn("quality_pct", score)


def duplicate_stats(stored_events: DataFrame) -> DataFrame:
    """Count the rows removed by deduplication and the keys with conflicting rows, per council."""
    versions = stored_events.groupBy(
        *EVENT_KEY, "session_date", "author", "status"
    ).count()
    key_counts = versions.groupBy(*EVENT_KEY).agg(
        F.sum("count").alias("n_rows"), count("*").alias("n_versions")
    )
    return key_counts.groupBy(*COUNCIL_KEY).agg(
        F.sum("n_rows").alias("n_before"),
        count("*").alias("n_after"),
        (F.sum("n_rows") - count("*")).alias("n_removed"),
        count_if(col("n_versions") > 1).alias("n_conflicting"),
    )


def find_invalid_events(
    stored_events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return rows the extractor could not have produced, unchanged, with a ``broken_rules`` column."""

    def is_false_or_null(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    date = parse_iso_date(col("session_date"))
    violation_checks = {
        "bad_date": date.isNull(),
        "date_out_of_range": ~year(date).between(rules.first_year, rules.last_year),
        "bad_bill": is_false_or_null(
            col("bill").rlike(rf"\A{build_bill_id_pattern(rules)}\z")
        ),
        "missing_author": is_false_or_null(strip("author") != ""),
        "unknown_status": is_false_or_null(strip("status").isin(*labels.STATUSES)),
        "missing_source": is_false_or_null(col("source_file") != ""),
        "repeated_key": col("row_id") > col("first_row"),
    }
    violations = concat_ws(
        ",", *(when(condition, rule) for rule, condition in violation_checks.items())
    )
    return (
        _with_first_row_id(
            stored_events.withColumn("bill", strip("bill_id")), [*FILE_KEY, "bill"]
        )
        .filter(violations != "")
        .select(*stored_events.columns, split(violations, ",").alias("broken_rules"))
    )


def explode_violations(invalid_events: DataFrame) -> DataFrame:
    """Explode the output of ``find_invalid_events`` into one row per event and violated rule."""
    return invalid_events.select(
        "row_id", explode("broken_rules").alias("rule_name"), *COUNCIL_KEY
    )


def build_summary_report(events: DataFrame) -> DataFrame:
    """Return eleven labelled metrics per council as strings, numbered in display order."""
    first_date = F.min("session_date")
    last_date = F.max("session_date")
    status = col("status")
    # Use decimal arithmetic so that ties are represented exactly and round half to even.
    quality_pct = bround(
        count_if(is_complete()).cast("decimal(19,0)") * 100 / count("*"), 1
    )
    metrics = {
        "Total de Registros": count("*"),
        "PLs Únicos": count_distinct("bill_id"),
        "Autores Únicos": count_distinct("author"),
        "Data Inicial": date_format(first_date, "dd/MM/yyyy"),
        "Data Final": date_format(last_date, "dd/MM/yyyy"),
        "Período (dias)": datediff(last_date, first_date),
        "Aprovados": count_if(status.contains("Aprovado")),
        "Em Discussão": count_if(status == labels.DISCUSSING),
        "Encaminhados": count_if(status.contains("Encaminhado")),
        "Não Identificados": count_if(status == labels.UNIDENTIFIED),
        "Qualidade (%)": concat(quality_pct.cast("string"), lit("%")),
    }
    values = array(*(value.cast("string") for value in metrics.values()))
    metric_rows = posexplode(map_from_arrays(lit(list(metrics)), "values"))
    return (
        events.groupBy(*COUNCIL_KEY)
        .agg(values.alias("values"))
        .select(*COUNCIL_KEY, metric_rows.alias("position", "metric", "metric_value"))
        .withColumn("position", col("position") + 1)
    )


def _with_first_row_id(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``first_row``, the minimum row id per key, to rows whose key may be duplicated."""
    unique_rows, possible_duplicates = split_by_key_uniqueness(rows, key)
    possible_duplicates = materialize(possible_duplicates)
    first_row_ids = possible_duplicates.groupBy(*key).agg(
        F.min("row_id").alias("first_row")
    )
    return lookup(possible_duplicates, first_row_ids, key).unionByName(
        unique_rows, allowMissingColumns=True
    )

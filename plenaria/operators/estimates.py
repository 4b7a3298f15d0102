"""Approximate metrics across all councils, computed from fixed-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
    zeroifnull,
)

from plenaria.operators.bills import bill_lifecycle, has_bill
from plenaria.operators.overview import month_start

# 2^14 registers: about 8 kB per sketch and a standard error of 0.8%.
_SKETCH_LOG_SIZE = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

_SKETCH_COLUMNS = {"bills": "bill_id", "authors": "author", "sessions": "session_date"}


def build_monthly_sketches(events: DataFrame) -> DataFrame:
    """Build monthly event counts and HyperLogLog sketches of bills, authors and sessions."""

    def build_sketch(column: str) -> Column:
        key_hash = when(isnotnull(column), xxhash64("council_id", column))
        return hll_sketch_agg(key_hash, _SKETCH_LOG_SIZE)

    return events.groupBy(month_start()).agg(
        count("*").alias("n_events"),
        *(build_sketch(column).alias(name) for name, column in _SKETCH_COLUMNS.items()),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month ("2025-03"), per year and overall ("all").

    ``sketches`` is the output of ``build_monthly_sketches``.
    """
    aggregations = [
        zeroifnull(F.sum("n_events")).alias("n_events"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(f"n_{name}")
            for name in _SKETCH_COLUMNS
        ),
    ]
    periods = array(
        date_format("month_start", "yyyy-MM"), date_format("month_start", "yyyy")
    )
    by_period = sketches.withColumn("period_label", explode(periods)).groupBy(
        "period_label"
    )
    overall = sketches.agg(lit("all").alias("period_label"), *aggregations)
    return by_period.agg(*aggregations).unionByName(overall)


def approx_days_in_process(events: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of bills' days in process for each current status."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "days_in_process",
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    return (
        bill_lifecycle(events.filter(has_bill()))
        .groupBy("current_status")
        .agg(
            count("*").alias("n_bills"),
            *(
                quantiles[i].alias(f"p{percentile}_days")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )

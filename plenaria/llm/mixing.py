"""Weighted source mixing by systematic sampling, using only built-in DataFrame functions.

Each source gets a target word count, which determines the expected number of copies per document.
A running total of the expected copies is computed per source, starting from a random offset, and a
document is sampled once for each integer boundary its interval crosses. Documents are ordered by
size, so all sizes are sampled evenly and each source deviates from its target by less than the size
of its largest document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from plenaria.llm.corpus import WORD_PATTERN, hash_to_uniform
from plenaria.scale import limits
from plenaria.scale.groups import first_per_key, with_running_totals
from plenaria.scale.joins import lookup
from plenaria.scale.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Decimal sums are exact, so sampling boundaries do not depend on how the rows are partitioned.
_COPY_COUNT_TYPE = "decimal(18, 12)"


def plan_mix(
    docs: DataFrame, weights: Weights, max_repeats: int = 3, seed: int = 0
) -> DataFrame:
    """Compute how many copies of each row to sample for a mix the same size as the corpus.

    ``docs`` must have ``doc_id``, ``source`` and ``text`` columns. ``weights`` is either a mapping
    from source to weight, where missing sources get 0, or a sequence assigned round-robin to the
    sources in code-point order. Each target is capped at ``max_repeats`` times the source's size,
    and the excess is redistributed among the other sources by weight.

    Returns ``doc_id``, ``source``, ``size`` (in words), ``source_size``, the source's ``target``,
    ``n_copies``, ``taken`` (words sampled) and ``check`` (row checksum). Null is treated as a
    separate source and sorts last. Null text has size 0, and a source with no words is not sampled.
    Duplicate rows and null ids are sampled like any other row. The plan is deterministic for a
    given input and ``seed``, and is empty for empty input.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            word_count.alias("size"),
            _row_checksum().alias("check"),
            # Only a tiebreaker, so that otherwise identical rows can be range-partitioned too.
            monotonically_increasing_id().alias("copy"),
        )
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _compute_capped_targets(
        materialize(_assign_source_weights(sources, weights)), max_repeats
    )

    rate = coalesce(try_divide("target", "source_size"), lit(0)).cast(_COPY_COUNT_TYPE)
    with_rates = lookup(
        doc_sizes, materialize(targets.withColumn("expected", rate)), ["source"]
    )
    order_by = ["size", xxhash64("check", lit(seed)), "copy"]
    cumulative = with_running_totals(
        with_rates, ["source"], order_by, {"so_far": col("expected")}
    )
    offset = hash_to_uniform("source", lit(seed)).cast(_COPY_COUNT_TYPE)
    interval_end = col("so_far").cast("decimal(30, 12)") + offset
    n_copies = (floor(interval_end) - floor(interval_end - col("expected"))).cast("int")
    return cumulative.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        n_copies.alias("n_copies"),
        (n_copies * col("size")).alias("taken"),
        "check",
    )


def mix_sources(
    docs: DataFrame, weights: Weights, max_repeats: int = 3, seed: int = 0
) -> DataFrame:
    """Return each row of ``docs``, with all columns, as many times as ``plan_mix`` specifies.

    Rows with the same ``doc_id``, ``source`` and ``text`` are deduplicated, and the remaining row
    is replicated by their combined copy count.
    """
    # Non-null keys allow a plain equi-join, which reuses the window's shuffle.
    join_keys = ["id", "check"]
    doc_id = zeroifnull("doc_id").alias("id")
    plan = plan_mix(docs, weights, max_repeats, seed).filter("n_copies > 0")
    copy_counts = materialize(
        plan.groupBy(doc_id, "check").agg(F.sum("n_copies").alias("n_copies"))
    )
    keyed_docs = docs.select(
        doc_id, _row_checksum().alias("check"), struct("*").alias("row")
    )
    sampled = first_per_key(keyed_docs, join_keys, join_keys).join(
        copy_counts, join_keys
    )
    max_copies = limits.MAX_GROUP_ROWS.of(docs.sparkSession)
    if not copy_counts.filter(col("n_copies") > max_copies).isEmpty():
        sampled = _split_copies_across_tasks(sampled, max_copies)
    return sampled.select("row", explode(sequence(lit(1), "n_copies"))).select("row.*")


def _split_copies_across_tasks(sampled: DataFrame, max_copies: int) -> DataFrame:
    """Split each row's ``n_copies`` into chunks of at most ``max_copies``, spread across tasks."""
    starts = sequence(lit(0), col("n_copies") - 1, lit(max_copies))
    return (
        sampled.withColumn("start", explode(starts))
        .repartition(
            limits.get_shuffle_partitions(sampled.sparkSession), "check", "start"
        )
        .withColumn("n_copies", least(col("n_copies") - col("start"), lit(max_copies)))
    )


def _row_checksum() -> Column:
    return xxhash64("doc_id", "source", isnull("source"), "text")


def _assign_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            weight_rows, "source STRING, weight DOUBLE"
        )
        return lookup(sources, weights_df, ["source"]).fillna({"weight": 0.0})
    ranked = with_running_totals(
        sources, [], [asc_nulls_last("source")], {"rank": lit(1)}
    )
    weight_array = lit([float(weight) for weight in weights])
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", "source_size", get(weight_array, weight_index).alias("weight")
    )


def _compute_capped_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Compute targets by water-filling: the same words per unit weight, up to each source's cap.

    Sources reach their caps in ascending order of cap / weight. Treating any prefix of that order
    as capped and distributing the remainder by weight gives a lower bound on the true level, and
    the correct prefix gives it exactly. The level is therefore the maximum over all prefixes, so
    no iteration is needed.
    """
    cap = col("source_size") * max_repeats
    weight = col("weight")
    total_size, total_cap = sources.agg(
        F.sum("source_size"), F.sum(when(weight > 0, cap))
    ).first()
    cap_ratio_desc = [try_divide(cap, weight).desc(), "source"]
    uncapped_totals = with_running_totals(
        sources.filter(weight > 0), [], cap_ratio_desc, {"caps": cap, "weights": weight}
    )
    remainder = col("caps") + ((total_size or 0) - (total_cap or 0))
    level = uncapped_totals.agg(F.max(remainder / col("weights"))).first()[0] or 0.0
    return sources.select(
        "source", "source_size", least(cap, weight * level).alias("target")
    )

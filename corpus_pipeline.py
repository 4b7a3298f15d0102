"""Pipeline that turns raw documents into a tokenized training mix.

Each stage is a function of ``(spark, docs, sf_dir)``. Its result is written as Parquet and read
back as the next stage's ``docs``, so losing an executor recomputes at most part of one stage.
Every stage except the last preserves its input columns, including extra columns of any name.
All stages process texts of any length without truncation and return no rows for empty input.

    spark-submit corpus_pipeline.py --data DATA --output OUTPUT
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from plenaria.llm import language, mixing, near_duplicates, queries, repeated_spans
from plenaria.scale.scratch import materialize_step, release_tables
from plenaria.session import build_session
from plenaria.sources.store import StoredTable, get_current_snapshot


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no dominant labelled language.

    Rows with a null ``lang`` or id are scored like any other, and duplicate rows are kept or
    dropped together.
    """
    identifier = language.train_identifier(docs.filter(~queries.is_language_holdout()))
    return language.filter_by_language_score(docs, identifier)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Rows with a null id are always kept. Null texts and texts without words are never duplicates.
    """
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_spans(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans, drop documents left empty, and recompute ``n_chars``.

    A span has at least 400 bytes or more than 50 words. Null texts and texts below both thresholds
    are unchanged. Longer rows that are duplicated are dropped.
    """
    cleaned = repeated_spans.remove_repeated_spans(
        docs, min_words=repeated_spans.MIN_WORDS
    )
    return cleaned.withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of words.

    A null text counts as zero words. Null texts, null ids and duplicate rows are sampled like any
    other row.
    """
    return mixing.mix_sources(docs, queries.SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ``ids``, token count and digests for every row, including duplicates.

    A null text is treated as empty and has no tokens.
    """
    return queries.digest_tokens(docs, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_spans),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = queries.read_table(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_step(partial(stage, spark, docs, sf_dir))
        release_tables(previous_docs)
    return docs


def run_with_checkpoints(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Like ``run``, but checkpoint each stage's result to the table ``<output_dir>/<stage>``.

    The pipeline resumes after the last checkpointed stage, so an interrupted job can simply be
    rerun. Use a different ``output_dir`` for different input documents.
    """
    tables = [StoredTable(spark, f"{output_dir}/{name}") for name, _ in STAGES]
    n_done = max(
        (n for n, table in enumerate(tables, start=1) if table.exists()), default=0
    )
    docs = tables[n_done - 1].read() if n_done else queries.read_table(spark, data_dir)
    for (_, stage), table in zip(STAGES[n_done:], tables[n_done:]):
        materialize_step(partial(stage, spark, docs, data_dir), table.replace)
        docs = table.read()
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Call ``run_with_checkpoints`` from the CLI and print the last stage's Parquet directory."""
    parser = argparse.ArgumentParser(
        description="Turn documents into the tokens of a mix."
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="where stages are stored and resumed from"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    run_with_checkpoints(spark, args.data, args.output)
    print(get_current_snapshot(spark, f"{args.output}/{STAGES[-1][0]}"))


if __name__ == "__main__":
    main()

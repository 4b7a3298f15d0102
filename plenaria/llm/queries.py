"""Queries that run the operators with production settings on full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from plenaria.llm import (
    bpe,
    language,
    language_model,
    mixing,
    near_duplicates,
    quality,
    repeated_spans,
    search,
    sharding,
    url_filter,
)
from plenaria.llm.corpus import document_key, in_fold
from plenaria.llm.url_filter import ALLOW, BLOCK, SiteRule
from plenaria.scale.joins import lookup
from plenaria.scale.scratch import materialize, materialize_step, new_scratch_path

# Assigned round-robin to the sources in order.
SOURCE_WEIGHTS = (1, 2, 3)

SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards and return a manifest built from the written files."""
    sharded_docs = sharding.write_shards(
        read_table(spark, data_dir), output_dir or new_scratch_path(spark)
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    manifest = materialize(
        sharded_docs.select("doc_id", "shard", n_bytes.alias("n_bytes"))
    )
    shard_sizes = manifest.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"))
    max_shard_bytes = lit(sharding.MAX_SHARD_BYTES).cast("bigint")
    return lookup(manifest, shard_sizes, ["shard"]).withColumn(
        "max_shard_bytes", max_shard_bytes
    )


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the data mix."""
    plan = mixing.plan_mix(read_table(spark, data_dir), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "n_copies"
    )


def classify_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document is kept, with its counts and any learned rule rejecting it."""
    docs = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    classified = quality.classify_quality(docs, labels)
    return classified.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules and the rules mined from their verdicts."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = url_filter.filter_urls(pages, SITE_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the 75% training split."""
    docs = read_table(spark, data_dir)
    is_holdout = is_language_holdout()
    prediction = language.identify(
        "text", language.train_identifier(docs.filter(~is_holdout))
    )
    return docs.select(
        "doc_id", is_holdout.alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        size("found.runs").alias("n_runs"),
    )


def compute_document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under language models fitted on the 90% training split."""
    return language_model.score_documents(
        read_table(spark, data_dir), in_fold(0, n_folds=10)
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its cluster of exact and near duplicates."""
    return near_duplicates.find_near_duplicates(read_table(spark, data_dir))


def summarize_span_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount of repeated text in each document and a digest of the remaining text.

    Only repeats of at least 400 bytes are removed. A passage of over 50 words can be shorter than
    that, so ``n_passage_bytes`` and ``n_passages`` count all such passages, removed or not.
    """
    docs = read_table(spark, data_dir).select("doc_id", "text")
    join_keys = ["id", "check"]
    text, spans = col("text"), col("spans")
    span_bytes = aggregate(
        spans, lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    n_span_bytes = span_bytes.cast("bigint")
    n_spans = size(spans).cast("bigint")

    def compute_passage_stats() -> DataFrame:
        docs_with_passages = repeated_spans.find_repeated_passages(docs).select(
            "row.*", spans
        )
        metrics = [n_span_bytes.alias("n_passage_bytes"), n_spans.alias("n_passages")]
        return (
            docs_with_passages.filter(n_spans > 0)
            .select(*document_key(), *metrics)
            .distinct()
        )

    # Each search materializes the corpus, so finish and release the first before the second starts.
    passage_stats = materialize_step(compute_passage_stats)
    docs_with_spans = repeated_spans.find_repeated_spans(docs).select("row.*", spans)
    removals = docs_with_spans.select(
        *document_key(),
        "doc_id",
        zeroifnull(octet_length(text)).cast("bigint").alias("n_bytes"),
        n_span_bytes.alias("n_removed"),
        n_spans.alias("n_spans"),
        sha2(repeated_spans.remove_span_bytes(text, spans), 256).alias("kept_sha256"),
    )
    return (
        lookup(removals, passage_stats, join_keys)
        .drop(*join_keys)
        .fillna(0, ["n_passage_bytes", "n_passages"])
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th embedding."""
    vector = search.quantize(col("embedding")).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return search.top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def compute_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return digest_tokens(read_table(spark, data_dir))


def is_language_holdout() -> Column:
    """Return whether a document is in the 25% holdout used to evaluate language identification."""
    return in_fold(2, n_folds=4)


def load_default_vocabulary() -> bpe.Vocabulary:
    """Load the production vocabulary from the directory given by ``TOKENIZER_DIR``."""
    return bpe.load_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def digest_tokens(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Encode, decode and hash documents; ``extra_columns`` may add ``ids`` or decoded ``text``."""
    return bpe.round_trip(docs, load_default_vocabulary()).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
        *extra_columns,
    )

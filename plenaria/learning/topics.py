"""Cluster bills into topics based on the text of their debates.

Debates contain boilerplate that is too varied for a stop word list. However, topical words tend to
repeat within a debate, while boilerplate words are spread at random. Words are therefore weighted
by burstiness (Church and Gale's residual IDF, 1995) and hashed into features, and the debates are
clustered with k-means.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    expm1,
    floor,
    inline,
    lit,
    log,
    log2,
    max_by,
    mode,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from plenaria.columns import BILL_KEY
from plenaria.functions.outcomes import is_approved, percentage
from plenaria.functions.text import extract_words
from plenaria.learning import kmeans, word_bags
from plenaria.operators.mentions import extract_bill_speech
from plenaria.rules import DEFAULT_RULES, Rules
from plenaria.scale.groups import first_per_key, top_k_per_group
from plenaria.scale.scratch import materialize, materialize_step, release_tables
from plenaria.sources.store import publish_tables

# Output tables: bills with their topics, and the model's word weights and centroids.
BILLS_DIR = "bills"
WORDS_DIR = "words"
CENTROIDS_DIR = "centres"

_DEBATE_KEY = ["transcript_id", "bill_id"]
_TERMS_PER_LABEL = 5


def fit_bill_topics(
    transcripts: DataFrame,
    output_dir: str,
    n_topics: int = 10,
    seed: int = 1,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Fit and save a topic model, and return each bill's topic, transcript count and approval.

    A bill gets the most frequent topic among its debates that contain a positively weighted word,
    or topic 0 if there are none. ``topic_terms`` lists the topic's highest-weighted words, and
    topic IDs follow its sort order. ``approved`` is true if the fixed rules find an approval in any
    debate. The result is deterministic.
    """
    spark = transcripts.sparkSession
    debates = materialize(
        extract_bill_speech(transcripts, rules).select(
            "council_id",
            *_DEBATE_KEY,
            extract_words("speech").alias("words"),
            is_approved("rule_status").alias("approved"),
        )
    )
    bags = materialize_step(lambda: word_bags.count_words(debates, _DEBATE_KEY))
    vocabulary = materialize(
        _compute_burstiness_weights(bags.select(inline("uses")), debates)
    )
    sampling_hash = xxhash64(*_DEBATE_KEY, lit(seed))
    points = materialize_step(
        lambda: word_bags.build_unit_vectors(bags, vocabulary, _DEBATE_KEY).withColumn(
            "draw", sampling_hash
        )
    )
    release_tables(bags)
    centroids = kmeans.fit(points, n_topics, seed)
    clustered = points.withColumn("cluster", kmeans.assign_cluster(centroids))
    assignments = materialize(clustered.select(*_DEBATE_KEY, "cluster"))
    topics = _assign_topic_ids(clustered.select("cluster", "norm", inline("terms")))

    bills = (
        debates.join(assignments.join(topics, "cluster"), _DEBATE_KEY, "left")
        .groupBy(*BILL_KEY)
        .agg(
            zeroifnull(mode("topic_id", deterministic=True)).alias("topic_id"),
            count("*").alias("n_transcripts"),
            bool_or("approved").alias("approved"),
        )
        .join(topics, "topic_id")
        .select(*BILL_KEY, "topic_id", "topic_terms", "n_transcripts", "approved")
    )
    weights = vocabulary.filter("weight > 0").drop("n_bags")
    model_tables = {
        WORDS_DIR: weights,
        CENTROIDS_DIR: _centroids_to_df(spark, centroids).join(topics, "cluster"),
    }
    published = publish_tables(spark, output_dir, {BILLS_DIR: bills, **model_tables})
    release_tables(debates, vocabulary, points, assignments)
    return published[BILLS_DIR]


def topic_summary(topics: DataFrame) -> DataFrame:
    """Aggregate the output of ``fit_bill_topics`` into counts and approval rates per topic."""
    totals = topics.groupBy("topic_id", "topic_terms").agg(
        count_distinct("council_id").alias("n_councils"),
        count("*").alias("n_bills"),
        count_if("approved").alias("n_approved"),
    )
    return totals.withColumn("approval_pct", percentage("n_approved", "n_bills"))


def map_topics_to_subjects(topics: DataFrame, filings: DataFrame) -> DataFrame:
    """Return each topic's most common ``subject`` and purity, using each bill's latest subject."""
    latest_subjects = filings.filter(col("subject") != "").groupBy(*BILL_KEY)
    latest_subjects = latest_subjects.agg(
        max_by("subject", "filing_id").alias("subject")
    )
    counts = topics.join(latest_subjects, list(BILL_KEY)).groupBy(
        "topic_id", "topic_terms", "subject"
    )
    counts = counts.agg(count("*").alias("n_agreeing"))
    totals = counts.groupBy("topic_id").agg(F.sum("n_agreeing").alias("n_filed"))
    top_subjects = first_per_key(counts, ["topic_id"], [desc("n_agreeing"), "subject"])
    purity = percentage("n_agreeing", "n_filed")
    return top_subjects.join(totals, "topic_id").withColumn("purity_pct", purity)


def _compute_burstiness_weights(
    word_counts: DataFrame, debates: DataFrame
) -> DataFrame:
    """Compute each word's ``weight``, the log ratio of expected to observed document frequency.

    The expected frequency depends on debate length, so debates are bucketed by length.
    """
    length = size("words")
    buckets = debates.filter(length > 0).groupBy(floor(2 * log2(length)))
    buckets = sorted(buckets.agg(count("*"), F.sum(length)).collect())
    rate = F.sum("count") / max(sum(n_words for _, _, n_words in buckets), 1)
    expected_doc_freq = sum(
        (-n * expm1(-rate * n_words / n) for _, n, n_words in buckets), lit(0.0)
    )
    return (
        word_counts.groupBy("word")
        .agg(
            log(expected_doc_freq / count("*")).alias("weight"),
            count("*").alias("n_bags"),
        )
        .withColumn("feature", pmod(xxhash64("word"), lit(kmeans.N_FEATURES)))
    )


def _assign_topic_ids(terms: DataFrame) -> DataFrame:
    """Return one row per ``cluster`` with its ``topic_id`` and ``topic_terms``."""
    normalized_value = floor(col("value") / col("norm") * kmeans.FIXED_POINT_SCALE)
    term_weights = terms.groupBy("cluster", "word").agg(
        F.sum(normalized_value).alias("mass")
    )
    top_terms = top_k_per_group(
        term_weights, ["cluster"], [desc("mass"), "word"], _TERMS_PER_LABEL
    )
    label = array_join(
        sort_array(collect_list(struct("position", "word")))["word"], ", "
    )
    labels = top_terms.groupBy("cluster").agg(label).collect() or [(0, "")]
    clusters, labels = zip(*sorted(labels, key=lambda row: row[::-1]))
    ids = pa.array(range(len(labels)), pa.int32())
    table = pa.table({"cluster": clusters, "topic_id": ids, "topic_terms": labels})
    return broadcast(terms.sparkSession.createDataFrame(table))


def _centroids_to_df(spark: SparkSession, centroids: kmeans.Centroids) -> DataFrame:
    clusters, columns = centroids.values.nonzero()
    entries = [
        clusters,
        centroids.features[columns],
        centroids.values[clusters, columns],
    ]
    return spark.createDataFrame(pa.table(entries, ["cluster", "feature", "value"]))

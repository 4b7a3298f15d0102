"""URL filtering with site rules, falling back to mined association rules for unmatched URLs.

FP-growth mines the sets of URL tokens that predict a verdict. Rules that meet the support and
confidence thresholds and are not redundant are indexed by their rarest token, so a URL is only
compared with rules whose index token it contains.

See Li, Han and Pei, "CMAR: Classification Based on Multiple Class-Association Rules", ICDM 2001.
"""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from plenaria.llm.corpus import ascii_lower
from plenaria.llm.fp_growth import grow_rules
from plenaria.scale import limits
from plenaria.scale.joins import lookup
from plenaria.scale.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = r"[\p{L}\p{M}]+|\p{N}+"
_RULES_SCHEMA = pa.schema(
    {
        "tokens": pa.list_(pa.string()),
        "verdict": pa.string(),
        "support": pa.int64(),
        "confidence": pa.float64(),
        "key": pa.string(),
    }
)


class SiteRule(NamedTuple):
    """A verdict for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def apply_site_rules(pages: DataFrame, rules: Sequence[SiteRule]) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, its longest matching ``rule`` and the ``verdict``.

    Ties go to the earlier rule; if none matches, ``rule`` and ``verdict`` are null. The host is
    everything between "://" and the path, ASCII-lowercased. A null URL, or one without "://", has
    an empty host and path. Existing columns with these names are replaced.
    """
    host, path = col("host"), col("path")
    best_match = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        fields = [
            lit(rule.host + rule.path).alias("rule"),
            lit(rule.verdict).alias("verdict"),
        ]
        best_match = best_match.when(is_match, struct(*fields))
    parsed = pages.withColumns(
        {"host": ascii_lower(_extract_url_part(1)), "path": _extract_url_part(2)}
    )
    return parsed.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def tokenize_url() -> Column:
    """Return the distinct words and numbers in ``url``, prefixed by part, e.g. "host:casino"."""

    def tokenize_part(part: str, group: int) -> Column:
        words = regexp_extract_all(
            ascii_lower(_extract_url_part(group)), lit(_TOKEN_PATTERN), 0
        )
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.005,
    min_count: int = 5,
    min_confidence: float = 0.95,
) -> DataFrame:
    """Mine rules with ``tokens``, ``verdict``, ``support``, ``confidence`` and an index ``key``.

    ``labelled`` needs a ``url`` and a ``verdict``; rows with a null are dropped and the rest are
    deduplicated. A rule must hold for at least a ``min_support`` fraction of these examples, and
    for at least ``min_count`` of them.

    All tokens of every URL are mined, and rule length is unbounded. Tokens present in every URL are
    not discriminative and are excluded. All rules for one ``key`` are mined in a single task.
    """
    examples = materialize(
        labelled.select("url", "verdict")
        .dropna()
        .distinct()
        .withColumn("tokens", tokenize_url())
    )
    n_examples = examples.count()
    support_threshold = max(min_support * n_examples, min_count, 1)
    if n_examples < support_threshold:
        return labelled.sparkSession.createDataFrame(
            [], from_arrow_schema(_RULES_SCHEMA)
        )
    url_tokens = examples.select("url", "verdict", explode("tokens").alias("token"))
    frequent_tokens = materialize(
        _find_frequent_tokens(url_tokens, n_examples, support_threshold)
    )

    tokens_by_frequency = sort_array(collect_list(struct("n_urls", "token")))["token"]
    transactions = (
        lookup(url_tokens, frequent_tokens, ["token"], "inner")
        .groupBy("url", "verdict")
        .agg(tokens_by_frequency.alias("present"))
        .groupBy("present", col("verdict").cast("string").alias("label"))
        .count()
    )
    # Each key keeps only the more frequent tokens, so a hot key's URLs aggregate into few rows.
    prefix_path = F.slice("present", col("place") + 2, size("present"))
    candidate_rules = (
        transactions.select("*", posexplode("present").alias("place", "key"))
        .groupBy("key", prefix_path.alias("commoner"), "label")
        .agg(F.sum("count").alias("count"))
        # Mining is CPU-heavy on little data, so repartition explicitly to prevent AQE coalescing.
        .repartition(limits.get_shuffle_partitions(labelled.sparkSession), "key")
        .groupBy("key")
        .applyInArrow(
            lambda group: _mine_rules_for_key(group, support_threshold, min_confidence),
            from_arrow_schema(_RULES_SCHEMA),
        )
    )
    return materialize(_drop_redundant_rules(materialize(candidate_rules)))


def apply_mined_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Fill each null ``verdict`` from the best rule matching the ``url``, or with ``default``.

    Rules are ranked by highest confidence, then highest support, then fewest tokens. ``mined_rule``
    lists the selected rule's tokens, replacing any existing column of that name. All rows are
    preserved, including those with null or duplicate URLs.
    """
    sort_keys = [
        -col("confidence"),
        -col("support"),
        size("tokens"),
        "tokens",
        "verdict",
    ]
    unclassified_urls = pages.where("verdict IS NULL").select("url").distinct()
    matches = _join_matching_rules(
        unclassified_urls.withColumn("present", tokenize_url()), rules
    )
    best_rules = matches.groupBy("url").agg(F.min(struct(*sort_keys)).alias("best"))
    joined = lookup(pages.select("url", struct("*").alias("row")), best_rules, ["url"])
    mined_rule = when(isnull("row.verdict"), array_join("best.tokens", " "))
    verdict = coalesce("row.verdict", "best.verdict", lit(default))
    updated_row = (
        col("row").withField("verdict", verdict).withField("mined_rule", mined_rule)
    )
    return joined.select(updated_row.alias("row")).select("row.*")


def filter_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], labelled: DataFrame | None = None
) -> DataFrame:
    """Add a ``verdict`` to every page from its site rule, else a mined rule, else "allow".

    Rules are mined from the ``labelled`` URLs if given, otherwise from the pages that match a site
    rule. Empty input produces an empty result.
    """
    classified = apply_site_rules(pages, site_rules)
    return apply_mined_rules(
        classified, mine_rules(classified if labelled is None else labelled)
    )


def _extract_url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _URL_PARTS_PATTERN, group)


def _find_frequent_tokens(
    url_tokens: DataFrame, n_examples: int, support_threshold: float
) -> DataFrame:
    """Return the tokens eligible for a rule, with the number of URLs containing each."""
    return (
        url_tokens.groupBy("token", "verdict")
        .count()
        .groupBy("token")
        .agg(F.sum("count").alias("n_urls"), F.max("count").alias("support"))
        .where((col("support") >= support_threshold) & (col("n_urls") < n_examples))
        .select("token", "n_urls")
    )


def _mine_rules_for_key(
    pattern_base: pa.Table, support_threshold: float, min_confidence: float
) -> pa.Table:
    """Mine the frequent, confident rules whose rarest token is this pattern base's ``key``."""
    key = pattern_base["key"][0].as_py()
    transactions = list(
        zip(
            *(pattern_base[name].to_pylist() for name in ("commoner", "label", "count"))
        )
    )
    rules = []
    for verdict in pattern_base["label"].unique().to_pylist():
        examples = [
            (items, n, 0) if label == verdict else (items, 0, n)
            for items, label, n in transactions
        ]
        for tokens, support, confidence in grow_rules(
            key, examples, support_threshold, min_confidence
        ):
            rules.append(
                dict(
                    zip(
                        _RULES_SCHEMA.names, (tokens, verdict, support, confidence, key)
                    )
                )
            )
    return pa.Table.from_pylist(rules, _RULES_SCHEMA)


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose tokens are all in ``present``, using ``key`` as join key."""
    postings = df.withColumn("key", explode("present"))
    has_all_tokens = size(array_except("tokens", "present")) == 0
    return lookup(postings, rules, ["key"], "inner").where(has_all_tokens)


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop a rule if a proper subset of its tokens gives its verdict with no lower confidence."""
    supersets = rules.select(
        col("tokens").alias("present"), struct("*").alias("longer")
    )
    redundant = _join_matching_rules(supersets, rules).where(
        (size("tokens") < size("present"))
        & (col("verdict") == col("longer.verdict"))
        & (col("confidence") >= col("longer.confidence"))
    )
    return rules.join(redundant.select("longer.*"), ["tokens", "verdict"], "left_anti")

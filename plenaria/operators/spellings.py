"""Fuzzy matching of author names across aliases, truncation, missing accents and typos.

Two strings are one edit apart exactly when deleting a character from one gives the other, or when
deleting the same position from both gives the same string. Joining on these deletion variants
therefore finds every typo without comparing all pairs of names. Only variant hashes are computed,
so the cost is linear in name length, and each match is then verified against the actual names.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_remove,
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    get,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from plenaria.columns import AUTHOR_KEY, COUNCIL_KEY
from plenaria.functions.spelling import (
    fold_case_and_accents,
    is_word_prefix,
    is_within_one_edit,
)
from plenaria.operators.cleaning import trim_fields
from plenaria.scale import limits
from plenaria.scale.graphs import with_connected_component
from plenaria.scale.joins import lookup
from plenaria.scale.scratch import materialize

# Rules for matching a spelling to a member, highest priority first.
MATCH_RULES = ("name", "alias", "prefix", "typo")

# A variant's slot is the position of the deleted character, or one of these sentinel values.
_FULL_TEXT_VARIANT = 0
_PREFIX_VARIANT = -1

_VARIANT_KEY = [*COUNCIL_KEY, "variant"]
_EDGE_COLUMNS = ("id_1", "id_2")


def count_author_spellings(stored_events: DataFrame) -> DataFrame:
    """Count events per council and author spelling, and add the normalized name as ``folded``."""
    return (
        trim_fields(stored_events)
        .filter(col("author") != "")
        .groupBy(*AUTHOR_KEY)
        .agg(count("*").alias("n_events"))
        .withColumn("folded", fold_case_and_accents("author"))
    )


def resolve_author_names(stored_events: DataFrame, roster: DataFrame) -> DataFrame:
    """Resolve each author spelling to a roster member by the first of ``MATCH_RULES`` that matches.

    Case and accents are ignored. A spelling may be a member's name, one of their aliases, the
    leading words of their name, or one edit away from it. ``n_candidates`` is the number of members
    tied for the best match; ties are broken by the lowest ``member_id``.
    """
    spellings = materialize(count_author_spellings(stored_events))
    name_forms = materialize(_get_member_name_forms(roster))
    matches = (
        _find_exact_matches(spellings, name_forms)
        .unionByName(_find_fuzzy_matches(spellings, name_forms))
        .distinct()
    )
    matches_per_rule = matches.groupBy(*AUTHOR_KEY, "rule").agg(
        count("*").cast("int").alias("n_candidates"),
        F.min(struct("member_id", "member_name")).alias("member"),
    )
    best_matches = matches_per_rule.groupBy(*AUTHOR_KEY).agg(
        F.min(struct("rule", "n_candidates", "member")).alias("best")
    )
    rule_name = get(lit(list(MATCH_RULES)), col("best.rule"))
    return spellings.join(best_matches, list(AUTHOR_KEY), "left").select(
        *AUTHOR_KEY,
        "n_events",
        coalesce(rule_name, lit("none")).alias("match_rule"),
        zeroifnull("best.n_candidates").alias("n_candidates"),
        "best.member.*",
    )


def cluster_author_spellings(stored_events: DataFrame) -> DataFrame:
    """Cluster spellings that likely refer to the same author, without using a roster.

    Two spellings are linked if, ignoring case and accents, they are at most one edit apart or one
    is a word prefix of the other. Links are transitive, so a bare first name can merge two different
    people. A cluster's ``main_spelling`` is its most frequent one.
    """
    spellings = materialize(count_author_spellings(stored_events))
    components = materialize(
        with_connected_component(
            spellings, _build_spelling_edges(spellings), COUNCIL_KEY, "folded", "group"
        )
    )
    cluster_stats = components.groupBy(*COUNCIL_KEY, "group").agg(
        min_by("author", struct(-col("n_events"), "author")).alias("main_spelling"),
        count("*").alias("group_size"),
    )
    return lookup(components, cluster_stats, [*COUNCIL_KEY, "group"]).drop(
        "folded", "group"
    )


def _rule_priority(name: str) -> Column:
    return lit(MATCH_RULES.index(name))


def _get_member_name_forms(roster: DataFrame) -> DataFrame:
    """Return each member's normalized name and aliases, with the priority of their match rule."""
    member_columns = (*COUNCIL_KEY, "member_id", "member_name")
    exploded_names = posexplode(concat(array("member_name"), "aliases")).alias(
        "index", "written"
    )
    rule = when(col("index") == 0, _rule_priority("name")).otherwise(
        _rule_priority("alias")
    )
    name_forms = roster.select(*member_columns, exploded_names)
    return name_forms.select(
        *member_columns,
        fold_case_and_accents("written").alias("folded"),
        rule.alias("rule"),
    )


def _find_exact_matches(spellings: DataFrame, name_forms: DataFrame) -> DataFrame:
    matches = spellings.join(name_forms, [*COUNCIL_KEY, "folded"])
    return matches.select(*AUTHOR_KEY, "rule", "member_id", "member_name")


def _find_fuzzy_matches(spellings: DataFrame, name_forms: DataFrame) -> DataFrame:
    """Match spellings that are a word prefix of, or one edit away from, a member's official name."""
    members = name_forms.filter(col("rule") == _rule_priority("name")).drop("rule")
    unmatched_names = _distinct_texts_with_ids(
        spellings.join(name_forms, [*COUNCIL_KEY, "folded"], "left_anti")
    )
    official_names = _distinct_texts_with_ids(members)
    left = _suffix_pair_columns(_generate_variant_hashes(unmatched_names), 1)
    right = _suffix_pair_columns(_generate_variant_hashes(official_names), 2)
    substitutions = lookup(
        left.filter(col("slot") > _FULL_TEXT_VARIANT),
        right,
        [*_VARIANT_KEY, "slot"],
        "inner",
    )
    candidates = (
        substitutions.select(*_EDGE_COLUMNS)
        .union(_join_variants_to_full_texts(left, right))
        .union(_join_variants_to_full_texts(right, left))
    )
    rule = when(
        is_word_prefix("folded_1", "folded_2"), _rule_priority("prefix")
    ).otherwise(_rule_priority("typo"))
    matches = _verify_candidates(
        candidates, unmatched_names, official_names
    ).withColumn("rule", rule)
    for suffix, side in enumerate((spellings, members), start=1):
        side = side.withColumnRenamed("folded", f"folded_{suffix}")
        matches = lookup(matches, side, [*COUNCIL_KEY, f"folded_{suffix}"], "inner")
    return matches.select(*AUTHOR_KEY, "rule", "member_id", "member_name")


def _build_spelling_edges(spellings: DataFrame) -> DataFrame:
    """Build enough edges to connect each cluster, with at most two per spelling and variant.

    Spellings that share a variant are linked to it if it is itself a spelling. Those that also
    share the deletion position are linked to a single representative among them.
    """
    texts = _distinct_texts_with_ids(spellings)
    variants = _generate_variant_hashes(texts)
    deletions = variants.filter(col("slot") > _FULL_TEXT_VARIANT)
    deletion_key = [*_VARIANT_KEY, "slot"]
    representatives = deletions.groupBy(*deletion_key).agg(
        F.min("id").alias("id_1"), count("*").alias("n_sharing")
    )
    substitutions = lookup(
        _suffix_pair_columns(deletions, 2),
        representatives.filter("n_sharing > 1"),
        deletion_key,
        "inner",
    )
    candidates = substitutions.select(*_EDGE_COLUMNS).union(
        _join_variants_to_full_texts(
            _suffix_pair_columns(variants, 2), _suffix_pair_columns(variants, 1)
        )
    )
    return _verify_candidates(candidates.filter("id_1 != id_2"), texts, texts)


def _distinct_texts_with_ids(df: DataFrame) -> DataFrame:
    texts = df.select(*COUNCIL_KEY, "folded").distinct()
    return materialize(texts.withColumn("id", monotonically_increasing_id()))


def _generate_variant_hashes(texts: DataFrame) -> DataFrame:
    """Hash each full text, each of its single-character deletions, and each of its word prefixes.

    A text's hash is the XOR of its (character, position) hashes. Cumulative XORs then give each
    variant's hash by combining the characters before the slot with those after it, shifted left.
    """
    characters = array_prepend(array_remove(split("folded", ""), ""), "")
    character_rows = texts.repartition(
        limits.get_shuffle_partitions(texts.sparkSession), "id"
    ).select(*COUNCIL_KEY, "id", posexplode(characters).alias("slot", "character"))
    slot = col("slot")
    char_hash, shifted_hash = (
        when(slot > _FULL_TEXT_VARIANT, xxhash64("character", slot - shift)).otherwise(
            0
        )
        for shift in (0, 1)
    )
    text_window = Window.partitionBy("id").orderBy("slot")
    running_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_hash = bit_xor(char_hash).over(running_window).bitwiseXOR(char_hash)
    suffix_hash = (
        bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(bit_xor(shifted_hash).over(running_window))
    )
    full_hash = bit_xor(char_hash).over(full_window)
    variant_hash = when(slot == _FULL_TEXT_VARIANT, full_hash).otherwise(
        prefix_hash.bitwiseXOR(suffix_hash)
    )
    hashed_rows = character_rows.withColumns(
        {"variant": variant_hash, "before": prefix_hash}
    )

    prefix_variant = struct(
        col("before").alias("variant"), lit(_PREFIX_VARIANT).alias("slot")
    )
    n_variants = when(col("character") == " ", 2).otherwise(1)
    variants = F.slice(array(struct("variant", "slot"), prefix_variant), 1, n_variants)
    return materialize(hashed_rows.select(*COUNCIL_KEY, "id", inline(variants)))


def _suffix_pair_columns(df: DataFrame, suffix: int) -> DataFrame:
    return df.withColumnsRenamed({"id": f"id_{suffix}", "folded": f"folded_{suffix}"})


def _join_variants_to_full_texts(longer: DataFrame, shorter: DataFrame) -> DataFrame:
    """Return id pairs where a variant hash in ``longer`` equals a full-text hash in ``shorter``."""
    full_texts = shorter.filter(col("slot") == _FULL_TEXT_VARIANT).drop("slot")
    return lookup(longer, full_texts, _VARIANT_KEY, "inner").select(*_EDGE_COLUMNS)


def _verify_candidates(
    candidates: DataFrame, left_texts: DataFrame, right_texts: DataFrame
) -> DataFrame:
    """Attach both texts; keep pairs whose left is a word prefix of, or within one edit of, the right."""
    pairs = lookup(
        candidates.distinct(), _suffix_pair_columns(left_texts, 1), ["id_1"], "inner"
    )
    pairs = lookup(
        pairs,
        _suffix_pair_columns(right_texts, 2).drop(*COUNCIL_KEY),
        ["id_2"],
        "inner",
    )
    return pairs.filter(
        is_word_prefix("folded_1", "folded_2")
        | is_within_one_edit("folded_1", "folded_2")
    )

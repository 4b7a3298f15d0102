"""Quality filtering with two base rules and a decision list learned from labelled documents.

Each text is scanned once and reduced to counts. Training and classification use only those counts,
and the learned rules are native Spark expressions that report why a document was rejected.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit

from plenaria.llm import batches
from plenaria.llm.batches import Words
from plenaria.llm.corpus import take_bounded_sample, hash_to_uniform
from plenaria.llm.decision_list import Rule, build_first_match_expr, learn_rules
from plenaria.scale.scratch import materialize

MIN_WORDS = 20
MAX_REPEATED_PCT = 30
REPEAT_WINDOW = 8
# Long texts naturally reuse words, so distinct words are counted per window of this many words.
VARIETY_WINDOW = 100

# The ASCII characters counted by each column.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".,;:",
    "n_exclamations": "!?",
}
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_distinct_words",
    "n_repeat_words",
)

# Features available to the learned rules, as (numerator, denominator) count columns.
_RATIO_FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
}


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and counts over each row's full ``text``; all 0 if it is null or empty.

    ``word_chars`` counts the code points in words. Blank lines are ignored, and ``n_dup_lines``
    counts lines that duplicate an earlier one. ``n_repeat_words`` counts the words covered by an
    8-gram that occurs more than once in the text.
    """
    counts_schema = ", ".join(f"{name} BIGINT" for name in _COUNT_COLUMNS)
    return batches.map_column(
        docs.select("doc_id", "text"), "text", _compute_batch_statistics, counts_schema
    )


def learn_quality_rules(
    statistics: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    min_precision: float = 0.8,
    min_covered: int = 5,
) -> list[Rule]:
    """Learn rules that reject low-quality documents which pass the base rules.

    ``labels`` has ``doc_id`` and ``quality``, where 0 means low quality. The rules are fitted on at
    most ``max_examples`` labelled documents. Null ids and null labels are ignored, and a document
    with conflicting labels counts as good. Returns no rules if there are no labels.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("quality") == 0).alias("is_bad")).dropna()
    )
    features = _build_feature_columns()
    labelled = materialize(
        statistics.filter(~_fails_base_rules())
        .join(doc_labels, "doc_id")
        .select(
            "doc_id", "is_bad", *(value.alias(name) for name, value in features.items())
        )
    )
    sample_key = hash_to_uniform(*labelled.columns)
    sample = take_bounded_sample(
        labelled, labelled.count(), sample_key, max_examples
    ).toArrow()
    examples = {name: sample[name].to_numpy() for name in features}
    return learn_rules(
        examples, sample["is_bad"].to_numpy(), min_precision, min_covered
    )


def apply_quality_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``base_failed``, the first learned ``rule`` that rejects the row, and ``kept``."""
    matched_rule = build_first_match_expr(rules, _build_feature_columns())
    classified = statistics.withColumns(
        {"base_failed": _fails_base_rules(), "rule": matched_rule}
    )
    return classified.withColumn("kept", ~col("base_failed") & isnull("rule"))


def classify_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DataFrame:
    """Compute statistics, learn rules from the labelled documents and classify every input row.

    Null and empty texts fail the base rules. Duplicate rows and null ids get no special handling.
    """
    statistics = materialize(compute_text_statistics(docs))
    return apply_quality_rules(
        statistics, learn_quality_rules(statistics, labels, max_examples)
    )


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PCT * n_words
    )


def _build_feature_columns() -> dict[str, Column]:
    return {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in _RATIO_FEATURES.items()
    }


def _compute_batch_statistics(texts: pa.Array) -> batches.Columns:
    words = Words.split(texts)
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    has_word = (batches.byte_lengths(pc.ascii_trim_whitespace(lines.vocabulary)) > 0)[
        lines.codes
    ]
    n_lines = lines.count(has_word)
    window_ids = np.cumsum(
        batches.concat_ranges(0, words.lengths) % VARIETY_WINDOW == 0
    )
    return {
        "n_words": words.lengths,
        **_count_characters(texts),
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - lines.count(has_word & _is_first_in_group(lines.codes, lines.owners)),
        "n_distinct_words": words.count(_is_first_in_group(words.codes, window_ids)),
        "n_repeat_words": words.count(_in_repeated_window(words)),
    }


def _count_characters(texts: pa.Array) -> batches.Columns:
    """Map each byte to a character class and count each class per text."""
    other_class = len(_CHARACTER_CLASSES)
    ignored_class = len(_CHARACTER_CLASSES) + 1
    byte_to_class = np.full(256, other_class, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values()):
        byte_to_class[list(characters.encode())] = class_id
    byte_to_class[list(string.whitespace.encode())] = ignored_class
    byte_to_class[0x80:0xC0] = ignored_class  # UTF-8 continuation bytes.

    data, offsets = batches.flatten_bytes(texts)
    n_classes = ignored_class + 1
    bin_ids = np.repeat(np.arange(len(texts)) * n_classes, np.diff(offsets))
    bin_ids += byte_to_class[data]
    counts = (
        np.bincount(bin_ids, minlength=len(texts) * n_classes).reshape(-1, n_classes).T
    )
    return {
        "word_chars": counts[:ignored_class].sum(axis=0),
        **dict(zip(_CHARACTER_CLASSES, counts)),
    }


def _is_first_in_group(codes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return a mask that selects one arbitrary occurrence of each code in each group."""
    keys = groups << 32 | codes
    order = np.argsort(keys)
    is_first = np.empty(len(keys), bool)
    is_first[order] = batches.is_run_start(keys[order])
    return is_first


def _in_repeated_window(words: Words) -> np.ndarray:
    window_hashes = batches.hash_windows(words.hashes(), REPEAT_WINDOW)
    starts = np.flatnonzero(
        words.owners[: len(window_hashes)] == words.owners[REPEAT_WINDOW - 1 :]
    )
    keys = window_hashes[starts] + words.owners[starts].astype(np.uint64)
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(~batches.is_run_start(keys[order]))
    repeated_starts = starts[order[np.concatenate([duplicate_idx - 1, duplicate_idx])]]
    is_covered = np.zeros(len(words.codes), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[repeated_starts + shift] = True
    return is_covered

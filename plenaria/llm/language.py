"""Word-level language identification for texts that may contain code-switching.

A conditional random field (CRF) is trained on a bounded sample of labelled documents and sent to
the executors, where forward-backward computes per-word language probabilities without a shuffle.
Each document is assigned the language with the highest expected word count.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    isnull,
    length,
    lit,
    substring,
    when,
)

from plenaria.llm import batches, crf
from plenaria.llm.batches import Words
from plenaria.llm.chains import sum_by_code
from plenaria.llm.corpus import hash_to_uniform
from plenaria.scale.groups import top_k_per_group

UNDETERMINED = "und"

_RESULT_SCHEMA = (
    "lang STRING, score DOUBLE, runs ARRAY<STRUCT<first_word: BIGINT, lang: STRING>>"
)
# Size limit for one tagging batch, measured as text bytes times the number of languages.
_BATCH_CELLS = 16 * 2**20


class LanguageIdentifier(NamedTuple):
    """A trained CRF tagger and the languages that its labels map to."""

    languages: list[str]
    tagger: crf.Tagger


def train_identifier(
    docs: DataFrame,
    max_documents: int = 300,
    excerpt_chars: int = 1500,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``, ignoring rows where either is null or the text has no letters.

    There is no limit on the number of languages. The sample has at most ``max_documents`` texts
    per language, each cut to ``excerpt_chars`` characters from a random offset. ``doc_id`` is only
    used for sampling. Without training data, every text is classified as undetermined.
    """
    labelled = docs.select("doc_id", "text", "lang").filter("lang IS NOT NULL")
    lang_counts = labelled.groupBy("lang").count()
    sample_key = hash_to_uniform(
        "doc_id", lit(seed), when(isnull("doc_id"), col("text"))
    )
    max_offset = greatest(length("text") - excerpt_chars, lit(0))
    start = (hash_to_uniform("doc_id", lit(seed + 1)) * max_offset).cast("int") + 1
    candidates = (
        labelled.join(broadcast(lang_counts), "lang")
        .filter(sample_key * col("count") < 2 * max_documents + 100)
        .select(
            "lang",
            sample_key.alias("draw"),
            substring("text", start, excerpt_chars).alias("text"),
        )
    )
    sample = top_k_per_group(candidates, ["lang"], ["draw", "text"], max_documents)
    sample = sample.filter(col("text").rlike(r"\pL")).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("position", "ascending")])
    labels = pc.dictionary_encode(sample["lang"].combine_chunks())
    languages = labels.dictionary.to_pylist() or [UNDETERMINED]
    texts = sample["text"].combine_chunks()
    tagger = crf.train_tagger(texts, labels.indices.to_numpy(), len(languages), seed)
    return LanguageIdentifier(languages, tagger)


def identify(text: Column | str, identifier: LanguageIdentifier) -> Column:
    """Return a struct of the text's predicted ``lang``, its ``score`` and same-language word ``runs``.

    ``score`` is the expected fraction of words in that language, counting only words that contain
    a letter. Each run extends from its zero-based ``first_word`` to the start of the next run.
    Null texts and texts without letters get "und", a score of 0 and no runs.
    """

    @arrow_udf(_RESULT_SCHEMA)
    def identify_language(texts: pa.Array) -> pa.Array:
        max_bytes = _BATCH_CELLS // max(len(identifier.languages), 4)
        slices = batches.slice_by_size(batches.byte_lengths(texts), max_bytes)
        return pa.concat_arrays(
            [_tag_batch(texts[s].fill_null(""), identifier) for s in slices]
        )

    return identify_language(text)


def filter_by_language_score(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.4
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``min_score`` for a known language.

    Rows are returned unchanged. Null texts and texts without letters are dropped. Duplicate rows
    are either all kept or all dropped.
    """
    prediction = identify("text", identifier)
    return docs.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _tag_batch(texts: pa.Array, identifier: LanguageIdentifier) -> pa.StructArray:
    words = Words.split(texts)
    features = identifier.tagger.features(words.vocabulary)
    posteriors = identifier.tagger.trellis(
        features, words.codes, words.lengths
    ).posteriors()
    has_letter = features.has_letter[words.codes]
    n_letter_words = words.count(has_letter)
    # Exclude words without letters by summing them into an extra last row, which is discarded.
    lang_totals = sum_by_code(
        np.where(has_letter, words.owners, len(texts)), posteriors, len(texts) + 1
    )
    lang_ids = np.where(
        n_letter_words > 0, lang_totals[:-1].argmax(axis=1), len(identifier.languages)
    )
    scores = np.minimum(
        lang_totals[:-1].max(axis=1) / np.maximum(n_letter_words, 1), 1.0
    )

    lang_names = pa.array([*identifier.languages, UNDETERMINED])
    runs = _build_language_runs(
        words, posteriors.argmax(axis=1), lang_names, n_letter_words > 0
    )
    fields = [lang_names.take(lang_ids), scores, runs]
    return pa.StructArray.from_arrays(fields, ["lang", "score", "runs"])


def _build_language_runs(
    words: Words, labels: np.ndarray, lang_names: pa.Array, is_identified: np.ndarray
) -> pa.Array:
    starts = np.flatnonzero(batches.is_run_start(words.owners, labels))
    starts = starts[is_identified[words.owners[starts]]]
    text_indices = words.owners[starts]
    fields = [
        starts - batches.lengths_to_offsets(words.lengths)[text_indices],
        lang_names.take(labels[starts]),
    ]
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(words.lengths) + 1)).astype(
            np.int32
        ),
        pa.StructArray.from_arrays(fields, ["first_word", "lang"]),
    )

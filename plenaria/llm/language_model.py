"""Text scoring with a hidden Markov language model and a unigram baseline.

Counts for all training words are kept in a distributed table. Every word that occurs at least three
times gets its own emission symbol, with no limit on vocabulary size. Rarer words are grouped into
classes by their last byte: the HMM emits the class, and the word's count determines its probability
within that class.

Counts for a bounded number of frequent words are broadcast with each task, and the rest are looked
up with a join. This keeps the hot keys, and most tokens, out of every shuffle.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    conv,
    count,
    count_if,
    desc,
    get,
    isnull,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    shiftleft,
    sort_array,
    substring,
    when,
    zeroifnull,
)

from plenaria.llm import batches, hmm
from plenaria.llm.batches import Words
from plenaria.llm.hmm import SYMBOL_DTYPE
from plenaria.scale.groups import with_row_number
from plenaria.scale.joins import lookup
from plenaria.scale.scratch import materialize, release_tables

# Additive smoothing applied to every token count, including the unknown token's.
SMOOTHING = 0.1

# Symbol id layout: one class per last byte, then the end-of-text symbol, then the frequent words.
_N_CLASSES = 256
_END_SYMBOL = _N_CLASSES
# Placeholder for a word outside the broadcast vocabulary, resolved by joining the full table.
_UNRESOLVED_SYMBOL = np.iinfo(SYMBOL_DTYPE).max
_MIN_COUNT_FOR_SYMBOL = 3
_MAX_BROADCAST_WORD_BYTES = 64
_COUNT_BATCH_BYTES = 16 * 2**20


class Vocabulary(NamedTuple):
    """A table of training ``word``, ``count`` and ``symbol``, and its broadcast subset ``carried``."""

    table: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int
    carried: pa.Table
    n_symbol_words: int
    class_totals: np.ndarray

    @property
    def n_symbols(self) -> int:
        """The number of distinct symbols the HMM can emit."""
        return _END_SYMBOL + 1 + self.n_symbol_words


def score_documents(
    docs: DataFrame,
    held_out: Column,
    n_states: int = 8,
    n_iterations: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then ``score`` every row.

    Tokens are the ASCII-lowercased words of ``text`` plus an end-of-text token; null text is treated
    as empty. Duplicate rows are counted and scored once per occurrence, and ``doc_id`` may be null.
    Without training rows, every token is unknown. Empty input returns an empty result.
    """
    flagged_docs = docs.select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), "text"
    )
    vocabulary = build_vocabulary(flagged_docs.filter("NOT held_out"))
    encoded = encode(flagged_docs, vocabulary)
    training = encoded.filter("NOT held_out")
    initial_model = hmm.initialize_model(training, vocabulary.n_symbols, n_states, seed)
    return score(
        encoded, vocabulary, hmm.baum_welch(training, initial_model, n_iterations)
    )


def build_vocabulary(
    docs: DataFrame,
    max_symbol_words: int | None = None,
    max_carried_words: int = 250_000,
) -> Vocabulary:
    """Count all tokens and assign symbol ids to the frequent words.

    A word's ``symbol`` is null if it is too rare, or if ``max_symbol_words`` is set and the word is
    not among that many most frequent ones. ``max_carried_words`` limits the broadcast vocabulary;
    it trades task memory against shuffle size and does not affect results.
    """
    partial_counts = docs.select("text").mapInArrow(
        _count_words, "word STRING, count BIGINT"
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    is_frequent = col("count") >= _MIN_COUNT_FOR_SYMBOL
    frequent = word_counts.filter(is_frequent).withColumn("is_frequent", is_frequent)
    ranked = with_row_number(frequent, ["is_frequent"], [desc("count"), "word"], "rank")
    has_symbol = (
        lit(True) if max_symbol_words is None else col("rank") <= max_symbol_words
    )
    symbol = when(has_symbol, _END_SYMBOL + col("rank").cast("bigint")).alias("symbol")
    table = materialize(
        ranked.select("word", "count", symbol).unionByName(
            word_counts.filter(~is_frequent), allowMissingColumns=True
        )
    )
    release_tables(word_counts)
    broadcast_vocab = (
        table.filter(is_frequent & (octet_length("word") <= _MAX_BROADCAST_WORD_BYTES))
        .orderBy(desc("count"), "word")
        .limit(max_carried_words)
        .toArrow()
        .combine_chunks()
    )
    last_byte = when(isnull("symbol"), substring(col("word").cast("binary"), -1, 1))
    class_stats = table.groupBy(last_byte).agg(F.sum("count"), count("*")).collect()
    class_totals = np.full(_N_CLASSES, SMOOTHING)
    for byte, n_occurrences, n_words in class_stats:
        if byte is not None:
            class_totals[byte[0]] += n_occurrences + SMOOTHING * n_words
    n_texts = docs.count()
    return Vocabulary(
        table,
        n_texts,
        n_tokens=n_texts + sum(n_occurrences for _, n_occurrences, _ in class_stats),
        n_distinct=min(n_texts, 1) + sum(n_words for _, _, n_words in class_stats),
        carried=broadcast_vocab,
        n_symbol_words=sum(n_words for byte, _, n_words in class_stats if byte is None),
        class_totals=class_totals,
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with its symbols and the statistics ``score`` needs; materialize the result."""
    broadcast_words = vocabulary.carried["word"].combine_chunks()
    n_broadcast = len(broadcast_words)
    word_symbols = np.append(vocabulary.carried["symbol"].fill_null(0).to_numpy(), 0)
    log_counts = np.append(
        np.log10(vocabulary.carried["count"].to_numpy() + SMOOTHING), 0
    )
    log_class_totals = np.log10(vocabulary.class_totals)

    def encode_batch(texts: pa.Array) -> batches.Columns:
        words = Words.split(pc.ascii_lower(texts))
        ranks = (
            pc.index_in(words.vocabulary, broadcast_words)
            .fill_null(n_broadcast)
            .to_numpy()
        )
        classes = _get_word_classes(words.vocabulary)
        has_symbol = word_symbols[ranks] > 0
        uses_class = ~has_symbol & (ranks < n_broadcast)
        log_in_class_probs = np.where(
            uses_class, log_counts[ranks] - log_class_totals[classes], 0
        )
        symbols = np.full(len(words.codes) + len(texts), _END_SYMBOL, SYMBOL_DTYPE)
        positions = np.arange(len(words.codes)) + words.owners
        symbols[positions] = np.where(has_symbol, word_symbols[ranks], classes)[
            words.codes
        ]
        is_rare = (ranks == n_broadcast)[words.codes]
        symbols[positions[is_rare]] = _UNRESOLVED_SYMBOL
        return {
            "n_tokens": words.lengths + 1,
            "symbols": batches.to_binary_array(
                symbols, batches.lengths_to_offsets(words.lengths + 1)
            ),
            "log_counts": words.total(log_counts[ranks][words.codes]),
            "log_shares": words.total(log_in_class_probs[words.codes]),
            "rare_words": pa.ListArray.from_arrays(
                batches.lengths_to_offsets(words.count(is_rare)).astype(np.int32),
                words.vocabulary.take(words.codes[is_rare]),
            ),
        }

    added_schema = (
        "n_tokens BIGINT, symbols BINARY, log_counts DOUBLE, log_shares DOUBLE, "
        "rare_words ARRAY<STRING>"
    )
    encoded = batches.map_column(
        docs, "text", encode_batch, added_schema, 4 * batches.BATCH_BYTES
    )
    encoded = materialize(encoded.withColumn("row", monotonically_increasing_id()))
    rare_word_stats = materialize(_look_up_rare_words(encoded, vocabulary))
    joined = encoded.drop("rare_words").join(rare_word_stats, "row", "left")
    joined = joined.withColumns(
        {
            "log_counts": col("log_counts") + zeroifnull("log_rare_counts"),
            "log_shares": col("log_shares") + zeroifnull("log_rare_shares"),
            "n_unknown": zeroifnull("n_unknown"),
        }
    ).drop("log_rare_counts", "log_rare_shares")
    resolved = materialize(
        joined.mapInArrow(_fill_unresolved_symbols, joined.drop("rare_symbols").schema)
    )
    release_tables(encoded, rare_word_stats)
    return resolved


def score(encoded: DataFrame, vocabulary: Vocabulary, model: hmm.Model) -> DataFrame:
    """Compute each text's log10 probability under the HMM (``score``) and unigrams (``base_score``).

    ``n_known`` is how many of the text's ``n_tokens`` were seen in training, and ``train_tokens``
    is the total number of training tokens.
    """
    log_end_count = math.log10(vocabulary.n_texts + SMOOTHING)
    log_total = math.log10(
        vocabulary.n_tokens + SMOOTHING * (vocabulary.n_distinct + 1)
    )
    score_cols = {
        "n_known": col("n_tokens") - col("n_unknown") - int(not vocabulary.n_texts),
        "train_tokens": lit(vocabulary.n_tokens).cast("bigint"),
        "base_score": col("log_counts") + log_end_count - col("n_tokens") * log_total,
        "score": col("log_likelihood") / math.log(10) + col("log_shares"),
    }
    temp_cols = ["row", "log_counts", "log_shares", "log_likelihood", "n_unknown"]
    return (
        hmm.with_log_likelihoods(encoded, model)
        .withColumns(score_cols)
        .drop(*temp_cols)
    )


def _look_up_rare_words(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Look up the non-broadcast words and aggregate their symbols and score terms per row."""
    occurrences = encoded.select("row", posexplode("rare_words").alias("place", "word"))
    last_byte = conv(F.hex(substring(col("word").cast("binary"), -1, 1)), 16, 10).cast(
        "int"
    )
    log_count = log10(zeroifnull("count") + SMOOTHING)
    log_in_class_prob = log_count - get(
        lit(np.log10(vocabulary.class_totals)), last_byte
    )
    # Pack position (high 32 bits) and symbol (low 32 bits): a bigint sorts faster than a struct.
    packed = shiftleft(col("place").cast("bigint"), 32) + coalesce("symbol", last_byte)
    return (
        lookup(occurrences, vocabulary.table, ["word"])
        .groupBy("row")
        .agg(
            sort_array(collect_list(packed)).alias("rare_symbols"),
            F.sum(log_count).alias("log_rare_counts"),
            F.sum(when(isnull("symbol"), log_in_class_prob)).alias("log_rare_shares"),
            count_if(isnull("count")).alias("n_unknown"),
        )
    )


def _fill_unresolved_symbols(
    parts: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches.split_batches_by_size(parts, "symbols"):
        data, offsets = batches.flatten_bytes(batch["symbols"])
        symbols = data.view(SYMBOL_DTYPE).copy()
        symbols[symbols == _UNRESOLVED_SYMBOL] = (
            batch["rare_symbols"].flatten().to_numpy().astype(SYMBOL_DTYPE)
        )
        resolved = batches.to_binary_array(symbols.view(np.uint8), offsets).cast(
            batch["symbols"].type
        )
        output = batch.drop_columns("rare_symbols")
        yield output.set_column(
            output.schema.get_field_index("symbols"), "symbols", resolved
        )


def _count_words(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches.split_batches_by_size(parts, "text", _COUNT_BATCH_BYTES):
        words = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"])).flatten()
        distinct_words, counts = pc.value_counts(words).flatten()
        word_counts = pa.record_batch([distinct_words, counts], names=["word", "count"])
        yield word_counts.filter(pc.not_equal(distinct_words, ""))


def _get_word_classes(words: pa.Array) -> np.ndarray:
    data, offsets = batches.flatten_bytes(words)
    return data[offsets[1:] - 1]

"""Convert texts to bags of words, and bags to weighted unit vectors.

Each bag stays in a single row, because one row per word would need a shuffle at every step. All
positive weights are broadcast to tasks if they fit. Otherwise only the words with the highest
document frequency are broadcast, and only bags with another positively weighted word are shuffled
to join its weight.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    desc,
    explode,
    inline,
    octet_length,
    struct,
)
from pyspark.sql.types import StructType

from plenaria.learning.kmeans import FIXED_POINT_SCALE
from plenaria.scale import limits
from plenaria.scale.groups import sparse_lookup
from plenaria.scale.joins import lookup
from plenaria.scale.scratch import materialize

_WORD_COUNTS_TYPE = "ARRAY<STRUCT<word: STRING, count: BIGINT>>"
_VECTOR_SCHEMA = (
    "norm DOUBLE, features ARRAY<BIGINT>, values ARRAY<BIGINT>, "
    "terms ARRAY<STRUCT<word: STRING, value: BIGINT>>"
)
_MAX_BROADCAST_WORD_BYTES = 64


def count_words(texts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count ``words`` per ``key``, returning a ``uses`` array of (``word``, ``count``) structs.

    ``texts`` is read several times, so it should be materialized.
    """
    bags = texts.select(
        *key, arrow_udf(_count_words_batch, _WORD_COUNTS_TYPE)("words").alias("uses")
    )
    duplicate_keys = materialize(
        texts.groupBy(*key).count().filter("count > 1").select(*key)
    )
    if duplicate_keys.isEmpty():
        return bags
    merged = (
        lookup(texts, duplicate_keys, key, "left_semi")
        .select(*key, explode("words").alias("word"))
        .groupBy(*key, "word")
        .count()
        .groupBy(*key)
        .agg(collect_list(struct("word", "count")).alias("uses"))
    )
    return lookup(bags, duplicate_keys, key, "left_anti").unionByName(merged)


def build_unit_vectors(
    bags: DataFrame, vocabulary: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Convert bags to sparse unit vectors, with features sorted by descending value.

    Bags with no positively weighted word are dropped. ``vocabulary`` provides the ``weight``,
    ``feature`` and ``n_bags`` of each ``word``. A vector's ``terms`` lists the contributing words,
    each with its ``value`` before division by ``norm``.
    """
    positive_vocab = vocabulary.filter("weight > 0")
    broadcast_vocab = _collect_broadcast_vocabulary(positive_vocab)
    if positive_vocab.count() > len(broadcast_vocab):
        # Broadcast boilerplate words too, or every occurrence would be shuffled for the lookup.
        broadcast_vocab = _collect_broadcast_vocabulary(vocabulary)
        bags = sparse_lookup(
            bags,
            materialize(
                _join_rare_word_weights(
                    bags, positive_vocab, broadcast_vocab["word"], key
                )
            ),
            key,
        )

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = _flatten_bags(batch["uses"])
            vocab_indices = pc.index_in(terms["word"], broadcast_vocab["word"])
            for name in ("weight", "feature"):
                terms = terms.append_column(
                    name, broadcast_vocab[name].take(vocab_indices)
                )
            terms = terms.filter(pc.greater(terms["weight"], 0))
            if "fetched" in batch.schema.names:
                terms = pa.concat_tables([terms, _flatten_bags(batch["fetched"])])
            columns = {name: batch[name] for name in key} | _vectorize_batch(
                terms, len(batch)
            )
            yield pa.record_batch(columns).filter(columns["norm"] > 0)

    return bags.mapInArrow(
        vectorize,
        StructType([*bags.select(*key).schema, *StructType.fromDDL(_VECTOR_SCHEMA)]),
    )


def _collect_broadcast_vocabulary(vocabulary: DataFrame) -> pa.Table:
    """Collect the words with the highest document frequency, up to the broadcast limit."""
    return (
        vocabulary.filter(octet_length("word") <= _MAX_BROADCAST_WORD_BYTES)
        .orderBy(desc("n_bags"), "word")
        .limit(limits.MAX_CARRIED_WORDS.of(vocabulary.sparkSession))
        .toArrow()
        .combine_chunks()
    )


def _join_rare_word_weights(
    bags: DataFrame,
    positive_vocab: DataFrame,
    broadcast_words: pa.ChunkedArray,
    key: Sequence[str],
) -> DataFrame:
    """Return each bag's counts and weights for the words that are not broadcast."""

    @arrow_udf(_WORD_COUNTS_TYPE)
    def drop_broadcast_words(word_counts: pa.Array) -> pa.Array:
        terms = _flatten_bags(word_counts)
        return _nest_bags(
            terms.filter(pc.invert(pc.is_in(terms["word"], broadcast_words))),
            len(word_counts),
        )

    rare_terms = lookup(
        bags.select(*key, inline(drop_broadcast_words("uses"))),
        positive_vocab,
        ["word"],
        "inner",
    )
    term = struct("word", "count", "weight", "feature")
    return rare_terms.groupBy(*key).agg(collect_list(term).alias("fetched"))


def _count_words_batch(words: pa.Array) -> pa.Array:
    tokens = pa.table({"bag": _get_parent_indices(words), "word": words.flatten()})
    counts = tokens.group_by(["bag", "word"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return _nest_bags(counts.rename_columns(["bag", "word", "count"]), len(words))


def _vectorize_batch(terms: pa.Table, n_bags: int) -> dict[str, np.ndarray | pa.Array]:
    values = np.ceil(
        (1 + np.log(terms["count"].to_numpy()))
        * terms["weight"].to_numpy()
        * FIXED_POINT_SCALE
    )
    terms = terms.append_column("value", pa.array(values.astype(np.int64)))
    entries = (
        terms.group_by(["bag", "feature"], use_threads=False)
        .aggregate([("value", "sum")])
        .sort_by(
            [
                ("bag", "ascending"),
                ("value_sum", "descending"),
                ("feature", "descending"),
            ]
        )
    )
    bag_indices = entries["bag"].to_numpy()
    sums = entries["value_sum"].to_numpy().astype(float)
    norms = np.sqrt(np.bincount(bag_indices, sums * sums, n_bags))
    scaled = np.floor(sums / norms[bag_indices] * FIXED_POINT_SCALE).astype(np.int64)
    return {
        "norm": norms,
        "features": _build_list_array(
            entries["feature"].combine_chunks(), bag_indices, n_bags
        ),
        "values": _build_list_array(pa.array(scaled), bag_indices, n_bags),
        "terms": _nest_bags(terms.select(["bag", "word", "value"]), n_bags),
    }


def _get_parent_indices(lists: pa.Array) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).fill_null(0))


def _flatten_bags(lists: pa.Array) -> pa.Table:
    """Flatten lists of structs into one row per struct, with the list's index in ``bag``."""
    items = lists.flatten()
    return pa.table(
        [_get_parent_indices(lists), *items.flatten()],
        ["bag", *(f.name for f in items.type)],
    )


def _nest_bags(rows: pa.Table, n_bags: int) -> pa.Array:
    """Group rows into one list of structs per bag; the inverse of ``_flatten_bags``."""
    bag_indices, *fields = (
        column.combine_chunks() for column in rows.sort_by("bag").columns
    )
    items = pa.StructArray.from_arrays(fields, rows.column_names[1:])
    return _build_list_array(items, bag_indices.to_numpy(), n_bags)


def _build_list_array(
    items: pa.Array, bag_indices: np.ndarray, n_bags: int
) -> pa.Array:
    offsets = np.searchsorted(bag_indices, np.arange(n_bags + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), items)

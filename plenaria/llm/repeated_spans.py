"""Exact substring deduplication: remove long repeated strings using sharded suffix arrays.

A suffix array only finds repeats within its own shard, so identical windows must be co-located:

1. Windows are grouped by anchor. A window with a unique anchor cannot be repeated and is skipped.
2. The rest are routed by the location of one canonical occurrence of their anchor. Adjacent windows
   usually get the same route, so a duplicated passage is shuffled as one contiguous *piece*.
3. Each shard builds a suffix array over its pieces and finds repeats by longest common prefix.
4. A hot anchor that is too frequent for one shard is salted across several. Those shards then
   exchange a 128-bit digest of each distinct window to find cross-shard repeats.

Word-level passages are found in the same way, with each word replaced by a fixed-width hash that
the suffix array treats as one symbol.

See Lee et al., "Deduplicating Training Data Makes Language Models Better", ACL 2022.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    log2,
    pmod,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from plenaria.functions.text import bind_once
from plenaria.llm import batches
from plenaria.llm.anchors import SEGMENT_BYTES, RecodeFn, compute_anchor_runs
from plenaria.llm.batches import Words
from plenaria.llm.corpus import document_key
from plenaria.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from plenaria.scale.groups import top_k_per_group
from plenaria.scale.joins import lookup
from plenaria.scale.scratch import materialize, materialize_step, release_tables

MIN_BYTES = 400
MIN_WORDS = 51
SHARD_BYTES = 2 * 2**20

# Limits how much work must be redone when a task fails.
_MAX_SHARDS_PER_TASK = 64

_WORD_HASH_BYTES = 8
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])

_DOC_KEY = ["id", "check"]
# A run of consecutive repeated windows in a document, as the offsets of its first and last window.
_REPEATS_SCHEMA = pa.schema(
    {"id": pa.int64(), "check": pa.int64(), "first": pa.int32(), "last": pa.int32()}
)
# The packed digests that one shard sends to one bucket. Known repeats have an offset of -1.
_DIGESTS_SCHEMA = pa.schema({"bucket": pa.int64(), "windows": pa.binary()})
_WINDOW_DTYPE = np.dtype(
    [("digest", "<u8", 2), ("id", "<i8"), ("check", "<i8"), ("offset", "<i4")]
)


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each input row as a ``row`` struct, with the repeated ``spans`` of its ``text``.

    A span is a maximal UTF-8 byte range [``start``, ``stop``) covered by substrings of length
    ``min_bytes`` that also occur elsewhere, in the same text or in another. Every occurrence
    counts, including the first, so duplicate rows are fully covered. Null, empty and shorter texts
    have no spans. ``doc_id`` may be null or duplicated. Empty input gives an empty result.
    ``shard_bytes`` sets the size of the suffix arrays and does not affect the result.
    """
    return _find_spans(docs, min_bytes, shard_bytes)


def find_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Like ``find_repeated_spans``, but for runs of ``min_words`` words of any byte length.

    Words are compared by 64-bit hash, ignoring the whitespace between them. Spans start and end
    on word boundaries.
    """
    with_hash_spans = _find_spans(
        docs, min_words * _WORD_HASH_BYTES, shard_bytes, _hash_words
    )
    to_text_spans_udf = arrow_udf(
        _to_text_spans, "ARRAY<STRUCT<start: INT, stop: INT>>"
    )
    text = when(size("spans") > 0, col("row.text").cast("binary"))
    return with_hash_spans.withColumn("spans", to_text_spans_udf(text, "spans"))


def remove_span_bytes(
    text: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Return the bytes outside the spans; ``whole_characters`` also drops partial characters."""

    def remove_spans(data: Column) -> Column:
        def align(offset: Column, direction: int) -> Column:
            return (
                _align_to_char_boundary(data, offset, direction)
                if whole_characters
                else offset
            )

        starts = array_prepend(transform(spans, lambda span: align(span["stop"], 1)), 0)
        stops = array_append(
            transform(spans, lambda span: align(span["start"], -1)), length(data)
        )
        parts = zip_with(
            starts,
            stops,
            lambda start, stop: substr(data, start + 1, stop - start).cast("string"),
        )
        return array_join(parts, "").cast("binary")

    return bind_once(coalesce(text, lit("")).cast("binary"), remove_spans)


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, min_words: int | None = None
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text``, keeping all columns.

    If ``min_words`` is set, the spans from ``find_repeated_passages`` are removed too. Both
    searches run on the original texts. A row is dropped if it had a span and only whitespace
    remains. Texts without spans, including nulls, are unchanged.
    """
    if min_words is None:
        with_spans = find_repeated_spans(docs, min_bytes)
    else:
        with_spans = _find_spans_and_passages(docs, min_bytes, min_words)
    remaining_text = remove_span_bytes(
        col("row.text"), col("spans"), whole_characters=True
    ).cast("string")
    has_no_spans = size("spans") == 0
    text = when(has_no_spans, col("row.text")).otherwise(remaining_text)
    return (
        with_spans.where(has_no_spans | remaining_text.rlike(r"\S"))
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _find_spans(
    docs: DataFrame, min_bytes: int, shard_bytes: int, recode: RecodeFn | None = None
) -> DataFrame:
    """Return each ``row`` with the repeated ``spans`` of its text, after ``recode`` if given."""
    texts = docs.select(*document_key(), col("text").cast("binary").alias("bytes"))
    runs = materialize(compute_anchor_runs(texts, min_bytes, recode))
    pieces = materialize(
        _route_candidate_windows(runs, max(shard_bytes // SEGMENT_BYTES, 1))
    )
    release_tables(runs)
    # This is the only shuffle of the full corpus. Later steps shuffle only documents with pieces.
    rows = docs.select(*document_key(), struct("*").alias("row"))
    rows = materialize(lookup(rows, pieces, _DOC_KEY))
    candidates = rows.where(isnotnull("pieces"))
    n_shards, n_buckets = _count_shards_and_buckets(pieces, min_bytes, shard_bytes)
    data = col("row.text").cast("binary").alias("data")
    search_input = _witnesses(candidates).select(*_DOC_KEY, "pieces", data)
    if recode:
        search_input = batches.map_column(
            search_input, "data", lambda texts: {"data": recode(texts)}, "data BINARY"
        )
    symbol_width = _WORD_HASH_BYTES if recode else 1
    repeats = _find_repeats(search_input, min_bytes, symbol_width, n_shards, n_buckets)
    release_tables(pieces)

    def to_span(run: Column) -> Column:
        return struct(
            run["first"].alias("start"), (run["last"] + min_bytes).alias("stop")
        )

    merged_runs = _merge_ranges(
        col("windows"), lambda a, b: b["first"] <= a["last"] + min_bytes
    )
    doc_spans = materialize(
        repeats.groupBy(*_DOC_KEY)
        .agg(sort_array(collect_set(struct("first", "last"))).alias("windows"))
        .select(*_DOC_KEY, transform(merged_runs, to_span).alias("spans"))
    )
    return (
        lookup(candidates, doc_spans, _DOC_KEY)
        .unionByName(rows.where(isnull("pieces")), allowMissingColumns=True)
        .select("row", coalesce("spans", array()).alias("spans"))
    )


def _find_spans_and_passages(
    docs: DataFrame, min_bytes: int, min_words: int
) -> DataFrame:
    """Return each ``row`` with byte- and word-level ``spans``, which may overlap but never nest."""

    def find_passages() -> DataFrame:
        row_without_text = col("row").withField("text", lit("")).alias("rest")
        passages = find_repeated_passages(docs, min_words)
        return passages.select("row.doc_id", "row.text", row_without_text, "spans")

    with_passages = materialize_step(find_passages)
    with_spans = find_repeated_spans(with_passages, min_bytes)
    release_tables(with_passages)
    # Sorting starts and stops independently and zipping them covers the same bytes.
    all_spans = concat("row.spans", "spans")
    spans = zip_with(
        sort_array(all_spans["start"]),
        sort_array(all_spans["stop"]),
        lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
    )
    row = col("row.rest").withField("text", col("row.text"))
    return with_spans.select(row.alias("row"), spans.alias("spans"))


def _hash_words(texts: pa.Array) -> pa.Array:
    words = Words.split(texts.cast(pa.large_binary()).view(pa.large_string()))
    return batches.to_binary_array(
        words.hashes(), batches.lengths_to_offsets(words.lengths)
    )


def _to_text_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Map spans over ``_hash_words`` output to text offsets, excluding partly covered hashes."""
    text_spans = []
    for text, doc_spans in zip(texts.to_pylist(), spans.to_pylist()):
        if doc_spans:
            is_in_word = _IS_WORD_BYTE[np.frombuffer(text, np.uint8)]
            word_boundaries = np.flatnonzero(
                np.diff(is_in_word, prepend=False, append=False)
            )
            for span in doc_spans:
                span["start"] = int(
                    word_boundaries[2 * math.ceil(span["start"] / _WORD_HASH_BYTES)]
                )
                span["stop"] = int(
                    word_boundaries[2 * (span["stop"] // _WORD_HASH_BYTES) - 1]
                )
        text_spans.append(doc_spans)
    return pa.array(text_spans, spans.type)


def _route_candidate_windows(runs: DataFrame, runs_per_route: int) -> DataFrame:
    """Return each document's ``pieces``: ranges of candidate windows, each with a ``route`` key.

    ``n_rows`` is the number of identical copies of the document in the input.
    """
    segment_id = xxhash64("check").bitwiseAND(-(2**32)) + expr(
        f"first DIV {SEGMENT_BYTES}"
    )
    runs = runs.withColumn("stretch", segment_id)
    # Round up to a power of two so that adjacent anchors usually get the same number of salts.
    n_salts = F.pow(2, ceil(log2(ceil(count("*") / runs_per_route)))).cast("bigint")
    anchor_stats = runs.groupBy("anchor").agg(
        F.sum("n_places").alias("n_all"),
        F.min("stretch").alias("home"),
        n_salts.alias("n_shares"),
    )
    route = xxhash64("home", pmod(xxhash64("stretch"), "n_shares"), "n_shares")
    run = struct(
        "first", "last", route.alias("route"), (col("n_shares") > 1).alias("is_dealt")
    )
    pieces = _merge_ranges(
        col("runs"),
        lambda a, b: (a["route"] == b["route"]) & (a["last"] + 1 == b["first"]),
    )
    return (
        lookup(runs, anchor_stats.where("n_all > 1"), ["anchor"], "inner")
        .groupBy(*_DOC_KEY)
        .agg(sort_array(collect_set(run)).alias("runs"), count("*").alias("n_runs"))
        .select(
            *_DOC_KEY,
            pieces.alias("pieces"),
            expr("n_runs DIV size(runs)").alias("n_rows"),
        )
    )


def _witnesses(candidates: DataFrame) -> DataFrame:
    """Keep at most two copies of each row. Copies share routes, so two suffice to find a repeat."""
    has_excess_copies = col("n_rows") > 2
    capped_rows = top_k_per_group(
        candidates.where(has_excess_copies), _DOC_KEY, _DOC_KEY, 2
    ).drop("position")
    return candidates.where(~has_excess_copies).union(capped_rows)


def _merge_ranges(
    ranges: Column, should_merge: Callable[[Column, Column], Column]
) -> Column:
    """Merge consecutive sorted [``first``, ``last``] ranges for which ``should_merge`` is true."""
    merges_with_next = zip_with(ranges, F.slice(ranges, 2, size(ranges)), should_merge)

    def merge(merge_flags: Column) -> Column:
        first_ranges = F.filter(
            ranges, lambda _, i: ~get(merge_flags, i - 1).eqNullSafe(True)
        )
        last_ranges = F.filter(
            ranges, lambda _, i: ~get(merge_flags, i).eqNullSafe(True)
        )
        return zip_with(
            first_ranges, last_ranges, lambda a, b: a.withField("last", b["last"])
        )

    return bind_once(merges_with_next, merge)


def _count_shards_and_buckets(
    pieces: DataFrame, window_bytes: int, shard_bytes: int
) -> tuple[int, int]:
    """Return the number of shards for the pieces and of buckets for the cross-shard digests."""
    n_windows = col("last") - col("first") + 1
    totals = [
        F.sum(n_windows + window_bytes),
        F.sum(when(col("is_dealt"), 8 * n_windows)),
    ]
    sizes = pieces.select(inline("pieces")).agg(*map(zeroifnull, totals)).first()
    n_cores = pieces.sparkSession.sparkContext.defaultParallelism
    return tuple(max(math.ceil(n_bytes / shard_bytes), n_cores) for n_bytes in sizes)


def _find_repeats(
    candidates: DataFrame,
    window_bytes: int,
    symbol_width: int,
    n_shards: int,
    n_buckets: int,
) -> DataFrame:
    """Extract the pieces from their texts, search each shard, and match digests across shards.

    The texts consist of ``symbol_width``-byte symbols, and windows start on symbol boundaries.
    """

    def align(piece: Column) -> Column:
        first, last = piece["first"], piece["last"]
        piece = piece.withField("first", first + pmod(-first, symbol_width))
        return piece.withField("last", last - last % symbol_width)

    def with_bytes(data: Column) -> Column:
        def extract_bytes(p: Column) -> Column:
            return substr(data, p["first"] + 1, p["last"] - p["first"] + window_bytes)

        pieces = F.filter(transform("pieces", align), lambda p: p["first"] <= p["last"])
        return transform(
            pieces, lambda piece: piece.withField("bytes", extract_bytes(piece))
        )

    piece_rows = candidates.select(
        *_DOC_KEY, inline(bind_once(col("data"), with_bytes))
    )
    n_cores = candidates.sparkSession.sparkContext.defaultParallelism
    # Shards are small but CPU-heavy, so set the partition count explicitly to avoid AQE coalescing.
    n_tasks = max(min(n_shards, 16 * n_cores), n_shards // _MAX_SHARDS_PER_TASK)
    shard_results = materialize(
        piece_rows.withColumn("shard", pmod("route", n_shards))
        .drop("last", "route")
        .repartition(n_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _search_shard(shard, window_bytes, symbol_width, n_buckets),
            from_arrow_schema(pa.unify_schemas([_REPEATS_SCHEMA, _DIGESTS_SCHEMA])),
        )
    )
    local_repeats = shard_results.where("bucket IS NULL").select(*_REPEATS_SCHEMA.names)
    buckets = (
        shard_results.where("bucket IS NOT NULL")
        .select(*_DIGESTS_SCHEMA.names)
        .groupBy("bucket")
    )
    return local_repeats.union(
        buckets.applyInArrow(_match_digests, from_arrow_schema(_REPEATS_SCHEMA))
    )


def _search_shard(
    pieces: pa.Table, window_bytes: int, symbol_width: int, n_buckets: int
) -> pa.Table:
    """Return the shard's repeated windows and digests of windows that may occur in other shards."""
    index = _ShardIndex(pieces, window_bytes // symbol_width, symbol_width)
    tables = [index.repeats(), _pack_digests(index.dealt_windows(), n_buckets)]
    return pa.concat_tables(tables, promote_options="default")


class _ShardIndex:
    """Index that groups the windows of a shard's concatenated pieces into equivalence classes.

    ``window_length`` and all positions are in symbols of ``symbol_width`` bytes. Returned offsets
    are in bytes.
    """

    def __init__(self, pieces: pa.Table, window_length: int, symbol_width: int):
        self.pieces = pieces
        self.length = window_length
        self.width = symbol_width
        # Keep at most two copies of each piece, which is enough to detect a repeat.
        encoded = pc.dictionary_encode(pieces["bytes"].combine_chunks())
        piece_codes = encoded.indices.to_numpy()
        n_copies = np.minimum(np.bincount(piece_codes), 2)
        indexed_pieces = encoded.dictionary.take(
            batches.lengths_to_parent_indices(n_copies)
        )
        data, offsets = batches.flatten_bytes(indexed_pieces)
        self.text = data.view(f"<u{symbol_width}")
        offsets = offsets // symbol_width
        # The window range of each piece's first copy, and the shift from there to document offsets.
        self.starts = offsets[batches.lengths_to_offsets(n_copies)[piece_codes]]
        self.stops = (
            self.starts
            + batches.byte_lengths(pieces["bytes"]) // symbol_width
            - window_length
            + 1
        )
        self.shifts = pieces["first"].to_numpy() // symbol_width - self.starts

        # Equal windows are adjacent in the suffix array. Ignore those that cross a piece boundary.
        suffixes = build_suffix_array(self.text)
        self.classes = np.empty_like(suffixes)
        self.classes[suffixes] = np.cumsum(
            (compute_permuted_lcp(self.text, suffixes) < window_length)[suffixes]
        )
        is_window = np.arange(len(suffixes)) + window_length <= np.repeat(
            offsets[1:], np.diff(offsets)
        )
        class_sizes = np.bincount(self.classes[is_window], minlength=len(suffixes) + 1)
        self.is_repeated = is_window & (class_sizes > 1)[self.classes]

    def repeats(self) -> pa.Table:
        """Return the runs of repeated windows in each piece."""
        boundaries = np.flatnonzero(
            np.diff(self.is_repeated, prepend=False, append=False)
        )
        run_firsts = boundaries[::2]
        run_lasts = boundaries[1::2] - 1
        first_run_idx = np.searchsorted(run_lasts, self.starts)
        counts = np.searchsorted(run_firsts, self.stops) - first_run_idx
        piece_idx = batches.lengths_to_parent_indices(counts)
        run_idx = batches.concat_ranges(first_run_idx, counts)
        first = (
            np.maximum(run_firsts[run_idx], self.starts[piece_idx])
            + self.shifts[piece_idx]
        )
        last = (
            np.minimum(run_lasts[run_idx], self.stops[piece_idx] - 1)
            + self.shifts[piece_idx]
        )
        offsets = first * self.width, last * self.width
        return pa.table(
            [*self.pieces.select(_DOC_KEY).take(piece_idx), *offsets],
            schema=_REPEATS_SCHEMA,
        )

    def dealt_windows(self) -> np.ndarray:
        """Return one window per equivalence class whose anchor was salted across shards."""
        salted_idx = np.flatnonzero(self.pieces["is_dealt"].to_numpy())
        salted_idx = salted_idx[
            np.unique(self.starts[salted_idx], return_index=True)[1]
        ]
        counts = (self.stops - self.starts)[salted_idx]
        piece_idx = np.repeat(salted_idx, counts)
        positions = batches.concat_ranges(self.starts[salted_idx], counts)
        unique_idx = np.sort(np.unique(self.classes[positions], return_index=True)[1])
        piece_idx = piece_idx[unique_idx]
        positions = positions[unique_idx]

        text = self.text.tobytes()
        window_bytes = self.length * self.width
        starts = positions * self.width
        digests = [
            xxhash.xxh3_128_digest(text[start : start + window_bytes])
            for start in starts.tolist()
        ]
        windows = np.empty(len(positions), _WINDOW_DTYPE)
        windows["digest"] = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
        for name in _DOC_KEY:
            windows[name] = self.pieces[name].to_numpy()[piece_idx]
        offsets = (positions + self.shifts[piece_idx]) * self.width
        windows["offset"] = np.where(self.is_repeated[positions], -1, offsets)
        return windows


def _pack_digests(windows: np.ndarray, n_buckets: int) -> pa.Table:
    """Pack digests into one row per bucket, since per-row overhead far exceeds a digest's size."""
    buckets = (windows["digest"][:, 0] % n_buckets).astype(np.int64)
    bucket_ids, counts = np.unique(buckets, return_counts=True)
    sorted_bytes = windows[np.argsort(buckets, kind="stable")].view(np.uint8)
    packed = batches.to_binary_array(
        sorted_bytes, batches.lengths_to_offsets(counts) * _WINDOW_DTYPE.itemsize
    )
    return pa.table([bucket_ids, packed], schema=_DIGESTS_SCHEMA)


def _match_digests(bucket: pa.Table) -> pa.Table:
    """Return the windows that are unique within their shard but also occur in another shard."""
    windows = batches.flatten_bytes(bucket["windows"].combine_chunks())[0].view(
        _WINDOW_DTYPE
    )
    windows = windows[np.lexsort(windows["digest"].T)]
    is_group_start = batches.is_run_start(*windows["digest"].T)
    matches = windows[
        ~(is_group_start & np.append(is_group_start[1:], True))
        & (windows["offset"] >= 0)
    ]
    return pa.table(
        [matches[name].copy() for name in (*_DOC_KEY, "offset", "offset")],
        schema=_REPEATS_SCHEMA,
    )


def _align_to_char_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary from ``offset`` in ``direction`` (1 or -1)."""
    boundary = offset + 3 * direction
    for distance in (2, 1, 0):
        position = offset + distance * direction
        is_continuation_byte = substring(data, position + 1, 1).between(
            lit(b"\x80"), lit(b"\xbf")
        )
        boundary = when(is_continuation_byte, boundary).otherwise(position)
    return boundary

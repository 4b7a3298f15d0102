"""Byte-level BPE encoding and decoding with a vocabulary in the ``tokenizers`` JSON format.

Each task splits its texts into chunks at boundaries that no token can span, and encodes each
distinct chunk only once. Merges are applied from a priority queue of ranks over a doubly linked
list of symbols, so a word of n bytes takes O(n log n) steps. Neither encoding nor decoding
requires a shuffle.
"""

import heapq
import json
import re
import string
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from plenaria.llm import batches

# BPE merges stay within a pre-token: a contraction, word, number, punctuation or whitespace run.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Bytes that map to their own code point in a vocabulary file. The rest are remapped from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_MAX_CACHED_CHUNKS = 500_000
_MAX_CACHED_CHUNK_BYTES = 64


class Vocabulary(NamedTuple):
    """BPE lookups: id to bytes, byte to id, id pair to (rank, merged id) and added token to id."""

    spellings: list[bytes]
    byte_ids: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    added: dict[str, int]


def load_vocabulary(path: str) -> Vocabulary:
    """Load a tokenizer file on the driver, rejecting anything but plain byte-level BPE."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if not _is_plain_byte_level(spec):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte.update({chr(0x100 + i): byte for i, byte in enumerate(non_printable)})

    ids = spec["model"]["vocab"]
    added = {token["content"]: token["id"] for token in spec["added_tokens"]}
    token_bytes = [b""] * (max([*ids.values(), *added.values()]) + 1)
    for token, token_id in {**ids, **added}.items():
        token_bytes[token_id] = (
            token.encode() if token in added else bytes(map(char_to_byte.get, token))
        )
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    )
    merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
    byte_ids = [ids[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
    return Vocabulary(token_bytes, byte_ids, merges, added)


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full ``text``, returning ``doc_id`` and the token ``ids``.

    Null or empty text yields an empty list. Added tokens found in the text map to their ids, and
    no special tokens are inserted. Duplicate rows and null ``doc_id`` values are preserved.
    """
    df = docs_df.select("doc_id", "text")
    return batches.map_column(df, "text", _Encoder(vocabulary), "ids ARRAY<INT>")


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, replacing any existing one.

    Null lists, null ids and unknown ids decode to an empty string. Invalid UTF-8 becomes U+FFFD.
    """
    df = encoded_df.drop("text")
    decoder = _Decoder(vocabulary)

    def decode_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for rows in batches.slice_by_size(
                _lengths(batch["ids"]), batches.BATCH_BYTES // 4
            ):
                yield batch[rows].append_column("text", decoder(batch["ids"][rows]))

    return df.mapInArrow(
        decode_batches, StructType(list(df.schema)).add("text", StringType())
    )


def round_trip(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode each text in a single pass, using one Python worker per task."""
    encoder = _Encoder(vocabulary)
    decoder = _Decoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> batches.Columns:
        encoded = encoder(texts)
        return {**encoded, "text": decoder(encoded["ids"])}

    df = docs_df.select("doc_id", "text")
    return batches.map_column(
        df, "text", encode_and_decode, "ids ARRAY<INT>, text STRING"
    )


def merge_symbols(
    symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Merge adjacent symbols until no merge applies, lowest rank first and leftmost on ties."""
    end = len(symbols)
    # The sentinel -1 marks removed symbols and both ends of the list. It never matches a merge.
    symbols = [*symbols, -1]
    prev_index = list(range(-1, end))
    next_index = list(range(1, end + 2))
    candidates = map(merges.get, zip(symbols, symbols[1:]))
    queue = [(merge[0], left, merge) for left, merge in enumerate(candidates) if merge]
    heapq.heapify(queue)
    while queue:
        _, left, merge = heapq.heappop(queue)
        right = next_index[left]
        if merges.get((symbols[left], symbols[right])) is not merge:
            continue  # Stale entry: one of the symbols has changed since it was queued.
        symbols[left], symbols[right] = merge[1], -1
        next_index[left] = successor = next_index[right]
        prev_index[successor] = left
        if new_merge := merges.get((symbols[prev_index[left]], merge[1])):
            heapq.heappush(queue, (new_merge[0], prev_index[left], new_merge))
        if new_merge := merges.get((merge[1], symbols[successor])):
            heapq.heappush(queue, (new_merge[0], left, new_merge))
    return [symbol for symbol in symbols if symbol >= 0]


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (spec.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(model.get(option) for option in model_options)
        and not any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or " " in token["content"]
            for token in spec["added_tokens"]
        )
    )


def _lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


class _Decoder:
    """Decodes batches of token id lists by concatenating the bytes of each token."""

    def __init__(self, vocabulary: Vocabulary):
        self.unknown = len(vocabulary.spellings)
        self.spellings = pa.array([*vocabulary.spellings, b""], pa.large_binary())

    def __call__(self, lists: pa.Array) -> pa.Array:
        ids = lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids > self.unknown), self.unknown, ids)
        data, offsets = batches.flatten_bytes(self.spellings.take(ids))
        joined = batches.to_binary_array(
            data, offsets[batches.lengths_to_offsets(_lengths(lists))]
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


class _Encoder:
    """Encodes batches of texts, using a bounded per-task cache of encoded chunks."""

    def __init__(self, vocabulary: Vocabulary):
        self.byte_ids, self.merges, self.added = vocabulary[1:]
        # Regex engines differ in their Unicode letter classes, so use the one from ``tokenizers``.
        self.splitter = Split(Regex(_PRETOKENIZE_PATTERN), "isolated")
        longest_first = map(re.escape, sorted(self.added, key=len, reverse=True))
        self.added_token = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        # A space followed by one of these bytes always starts a new pre-token.
        self.opens_piece = np.arange(256) > 0x20
        self.opens_piece[
            [*_UNICODE_SPACE_LEAD_BYTES, *(token.encode()[0] for token in self.added)]
        ] = False
        # So does ASCII punctuation after a letter, unless it could be part of an added token.
        self.is_letter = np.isin(np.arange(256), list(string.ascii_letters.encode()))
        punctuation = set(string.punctuation).difference(*self.added)
        self.is_sign = np.isin(np.arange(256), [ord(char) for char in punctuation])
        self.cache: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> batches.Columns:
        data, text_offsets = batches.flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_indices = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[space_indices] = self.opens_piece[data[space_indices + 1]]
        punct_indices = np.flatnonzero(self.is_sign[data])
        is_boundary[punct_indices] = self.is_letter[data[punct_indices - 1]]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = pc.dictionary_encode(batches.to_binary_array(data, chunk_offsets))

        get_cached = self.cache.get
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        packed = [
            get_cached(chunk) or self._encode_chunk(chunk) for chunk in distinct_chunks
        ]
        ids, offsets = batches.flatten_bytes(
            pa.array(packed, pa.large_binary()).take(chunks.indices)
        )
        starts = offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4
        return {
            "ids": pa.ListArray.from_arrays(starts.astype(np.int32), ids.view(np.int32))
        }

    def _encode_chunk(self, chunk: bytes) -> bytes:
        ids = array("i")
        for segment in self.added_token.split(chunk.decode(errors="replace")):
            if segment in self.added:
                ids.append(self.added[segment])
                continue
            for pre_token in self._pieces(segment):
                symbols = [self.byte_ids[byte] for byte in pre_token.encode()]
                ids.fromlist(merge_symbols(symbols, self.merges))
        packed = ids.tobytes()
        if len(chunk) <= _MAX_CACHED_CHUNK_BYTES:
            if len(self.cache) >= _MAX_CACHED_CHUNKS:
                self.cache.clear()
            self.cache[chunk] = packed
        return packed

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() and text.removeprefix(" ").isalpha():
            return [text]
        return [pre_token for pre_token, _ in self.splitter.pre_tokenize_str(text)]

"""Shared executor-side utilities for size-bounded batching, tokenization and ragged arrays."""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 2 * 2**20

# 2**64 divided by the golden ratio: an odd multiplier that spreads values over the high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

Columns = Mapping[str, np.ndarray | pa.Array | list]


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Columns],
    output_ddl: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace a string or binary ``column`` with the columns declared in ``output_ddl``.

    ``func`` receives batches of about ``max_bytes``, with nulls replaced by empty values, and must
    return one result per input value.
    """
    passthrough_schema = df.drop(column).schema
    schema = StructType(
        [*passthrough_schema.fields, *StructType.fromDDL(output_ddl).fields]
    )
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, column, max_bytes):
            columns = {name: batch[name] for name in passthrough_schema.names}
            columns.update(func(batch[column].fill_null("")))
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def split_batches_by_size(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` exceeds ``max_bytes`` by at most one value."""
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch[column]), max_bytes):
            yield batch[row_slice]


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices whose total size exceeds ``limit`` by at most one item each."""
    starts = np.flatnonzero(
        is_run_start(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(sizes)])
    ]


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the length in bytes of each string or binary value, or 0 for nulls."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of ``values``, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data of any fixed-width dtype; the inverse of ``flatten_bytes``."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any key changes."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


class Words(NamedTuple):
    """The flattened words of a batch of texts, dictionary-encoded with a per-batch vocabulary."""

    codes: np.ndarray
    vocabulary: pa.Array
    owners: np.ndarray
    lengths: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace. ``texts`` must not contain nulls."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, token_lists: pa.Array) -> "Words":
        """Dictionary-encode the non-empty strings in each list."""
        encoded = pc.dictionary_encode(token_lists.flatten())
        codes = encoded.indices.to_numpy()
        is_word = byte_lengths(encoded.dictionary) > 0
        mask = is_word[codes]
        text_indices = lengths_to_parent_indices(
            pc.list_value_length(token_lists).to_numpy()
        )[mask]
        return cls(
            (np.cumsum(is_word) - 1)[codes[mask]],
            encoded.dictionary.filter(is_word),
            text_indices,
            np.bincount(text_indices, minlength=len(token_lists)),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        return vocab_hashes[self.codes]

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.bincount(self.owners[mask], minlength=len(self.lengths))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.bincount(self.owners, values, len(self.lengths)).astype(np.float64)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes, indexed by the window's start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for shift in range(width):
        combined += hashes[shift : shift + n_windows]
        combined *= GOLDEN_RATIO_64
    return combined

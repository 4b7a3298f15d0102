"""Compute anchors (minimizers) for sliding byte windows.

A window's anchor is the minimum hash over its substrings of half the window length. Identical
windows have the same anchor, and adjacent windows usually share one. See Schleimer, Wilkerson and
Aiken, "Winnowing", SIGMOD 2003.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from plenaria.llm import batches

# Runs are split shortly after each multiple of this offset, even if periodic text keeps its anchor.
SEGMENT_BYTES = 2048

_WINDOWS_PER_CHUNK = 2**15

# Maps texts to the bytes that are searched instead of the originals.
RecodeFn = Callable[[pa.Array], pa.Array]


def compute_anchor_runs(
    texts: DataFrame, window_length: int, recode: RecodeFn | None = None
) -> DataFrame:
    """Group the sliding windows of each row's ``bytes`` into runs that share an ``anchor``.

    Each run has the row's ``id`` and ``check``, the offsets of its ``first`` and ``last`` window,
    and ``n_places``, the number of positions at which the anchor occurs in its windows.
    """

    def scan_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches_by_size(record_batches, "bytes"):
            data, offsets = batches.flatten_bytes(
                recode(batch["bytes"]) if recode else batch["bytes"]
            )
            if len(data) < window_length:
                continue
            rows, runs = _find_runs(data, offsets, window_length)
            yield pa.record_batch(
                {key: batch[key].take(rows) for key in ("id", "check")} | runs
            )

    schema = "id BIGINT, check BIGINT, anchor BIGINT, first INT, last INT, n_places INT"
    eligible_texts = texts.filter(length("bytes") >= (1 if recode else window_length))
    return eligible_texts.select("id", "check", "bytes").mapInArrow(
        scan_batches, schema
    )


def _find_runs(
    data: np.ndarray, offsets: np.ndarray, window_length: int
) -> tuple[np.ndarray, dict]:
    firsts, positions, anchors = map(
        np.concatenate, zip(*_iter_minimizers(data, window_length))
    )
    is_new = batches.is_run_start(positions)
    firsts, positions, anchors = firsts[is_new], positions[is_new], anchors[is_new]

    # Texts were scanned as one concatenated buffer, so clip each run to the text with its anchor.
    rows = np.searchsorted(offsets, positions, side="right") - 1
    lasts = np.minimum(
        np.append(firsts[1:] - 1, len(data)), offsets[rows + 1] - window_length
    )
    firsts, lasts = np.maximum(firsts - offsets[rows], 0), lasts - offsets[rows]
    rows, anchors, firsts, lasts = (
        a[firsts <= lasts] for a in (rows, anchors, firsts, lasts)
    )

    run_starts = np.flatnonzero(
        batches.is_run_start(rows, anchors, firsts // SEGMENT_BYTES)
    )
    n_positions = np.diff(run_starts, append=len(rows))
    return rows[run_starts], {
        "anchor": anchors[run_starts].view(np.int64),
        "first": firsts[run_starts].astype(np.int32),
        "last": lasts[run_starts + n_positions - 1].astype(np.int32),
        "n_places": n_positions.astype(np.int32),
    }


def _iter_minimizers(
    data: np.ndarray, window_length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the window offsets where the minimizer changes, with its new position and hash."""
    kgram_length = (window_length + 1) // 2
    n_kgrams = window_length - kgram_length + 1
    n_bytes = _WINDOWS_PER_CHUNK + window_length - 1
    inverse = np.uint64(pow(int(batches.GOLDEN_RATIO_64), -1, 2**64))
    inverse_powers, powers = (
        np.cumprod(np.full(n_bytes + 1, base))
        for base in (inverse, batches.GOLDEN_RATIO_64)
    )
    indices = np.arange(n_bytes, dtype=np.uint64)
    index_mask = np.uint64(2 ** n_bytes.bit_length() - 1)

    for start in range(0, len(data) - window_length + 1, _WINDOWS_PER_CHUNK):
        chunk = data[start : start + n_bytes]
        # Each k-gram's polynomial hash is a rescaled difference of prefix sums.
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * inverse_powers[: len(chunk)], out=prefix_sums[1:])
        hashes = (prefix_sums[kgram_length:] - prefix_sums[:-kgram_length]) * powers[
            kgram_length : len(prefix_sums)
        ]
        # Pack the position into the low bits so the minimum gives its location; ties go leftmost.
        minima = hashes & ~index_mask | indices[: len(hashes)]
        span = 1
        while span < n_kgrams:
            step = min(span, n_kgrams - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        firsts = np.flatnonzero(batches.is_run_start(minima))
        positions = (minima[firsts] & index_mask).astype(np.int64)
        yield start + firsts, start + positions, hashes[positions]

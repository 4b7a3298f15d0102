"""Suffix arrays by induced sorting (SA-IS), and permuted longest common prefix (PLCP) arrays.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting", DCC
2009, and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", CPM 2009.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from plenaria.llm import batches

# Below this block size, a sequential loop is faster than vectorized induction.
_MIN_BLOCK_SIZE = 256
_MAX_BLOCK_SIZE = 2**16


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of the sorted suffixes of an array of bytes or wider symbols."""
    if text.itemsize == 1:
        ranks = text.astype(np.int16)
    else:
        ranks = np.unique(text, return_inverse=True)[1].astype(np.int32)
    return _sort_suffixes(np.append(ranks + 1, ranks.dtype.type(0)))[1:]


def compute_permuted_lcp(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its suffix array predecessor, indexed by text position.

    If the same symbol precedes both suffixes, the value is reducible: it is one less than at the
    previous position. Only the irreducible pairs are compared.
    """
    phi = np.empty(len(text), np.int64)
    phi[suffixes] = np.append(len(text), suffixes)[:-1]
    is_reducible = (np.roll(text, 1) == text[phi - 1]) & (phi > 0) & (phi < len(text))
    is_reducible[:1] = False
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = irreducible + _common_prefix_lengths(
        text, irreducible, phi[irreducible]
    )
    return np.repeat(match_ends, np.diff(irreducible, append=len(text))) - np.arange(
        len(text)
    )


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a string terminated by a unique 0 sentinel."""
    if np.bincount(symbols).max() == 1:
        return np.argsort(symbols)
    is_s_type = _classify_suffixes(symbols)
    is_lms = is_s_type & ~np.append(True, is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    lms_by_symbol = lms_positions[np.argsort(symbols[lms_positions], kind="stable")]
    _, s_suffixes = _induce_l_and_s_suffixes(lms_by_symbol, symbols, is_s_type)
    lms_order = (np.cumsum(is_lms) - 1)[s_suffixes[is_lms[s_suffixes]]]
    sorted_lms = lms_positions[
        _sort_suffixes(_rank_lms_substrings(symbols, lms_positions, lms_order))
    ]

    l_suffixes, s_suffixes = _induce_l_and_s_suffixes(sorted_lms, symbols, is_s_type)
    is_l_slot, _ = _compute_bucket_layout(symbols[l_suffixes], symbols[s_suffixes])
    suffixes = np.empty(len(symbols), np.int64)
    suffixes[is_l_slot], suffixes[~is_l_slot] = l_suffixes, s_suffixes
    return suffixes


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Flag the S-type suffixes (smaller than the next), based on the next differing symbol."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_ascending = (symbols[:-1] < symbols[1:])[run_ends]
    return np.append(np.repeat(is_ascending, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the reduced string: the dense rank of each LMS substring."""
    starts = lms_positions[lms_order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_order]
    is_new = batches.is_run_start(lengths)
    same_length = np.flatnonzero(~is_new)
    offsets = batches.concat_ranges(starts[same_length], lengths[same_length])
    prev_offsets = offsets + np.repeat(
        starts[same_length - 1] - starts[same_length], lengths[same_length]
    )
    is_new[
        np.repeat(same_length, lengths[same_length])[
            symbols[offsets] != symbols[prev_offsets]
        ]
    ] = True
    ranks = np.empty(len(lms_positions), np.int16 if is_new.sum() < 2**15 else np.int32)
    ranks[lms_order] = np.cumsum(is_new) - 1
    return ranks


def _induce_l_and_s_suffixes(
    lms_positions: np.ndarray, symbols: np.ndarray, is_s_type: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the L-type suffixes with a forward scan, then the S-type ones with a backward scan."""
    l_suffixes = _induce_sort(lms_positions, symbols, ~is_s_type[:-1])
    seeds = l_suffixes[np.append(False, is_s_type)[l_suffixes]]
    s_suffixes = _induce_sort(seeds[::-1], symbols.max() - symbols, is_s_type[:-1])
    return l_suffixes, np.append(s_suffixes, len(symbols) - 1)[::-1]


def _compute_bucket_layout(
    front: np.ndarray, back: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the slots for ``front`` symbols, and the offset of each symbol's bucket."""
    n_symbols = int(max(front.max(initial=0), back.max(initial=0))) + 1
    sizes = np.column_stack(
        [np.bincount(part, minlength=n_symbols) for part in (front, back)]
    )
    is_front = np.repeat(np.tile([True, False], n_symbols), sizes.ravel())
    return is_front, batches.lengths_to_offsets(sizes.sum(axis=1))


def _induce_sort(
    seeds: np.ndarray, symbols: np.ndarray, should_induce: np.ndarray
) -> np.ndarray:
    """Scan the buckets, appending each entry's preceding suffix to its bucket if ``should_induce``.

    All entries up to the first empty slot are final, so they are processed as one block.
    """
    is_induced, heads = _compute_bucket_layout(
        symbols[:-1][should_induce], symbols[seeds]
    )
    slots = np.full(len(is_induced), -1)
    slots[~is_induced] = seeds
    prev_bucket = np.full_like(symbols, -1)
    np.copyto(prev_bucket[1:], symbols[:-1], where=should_induce)

    offset, lookahead = 0, _MAX_BLOCK_SIZE
    while offset < len(slots):
        block = slots[offset : offset + lookahead]
        if block[min_index := block.argmin()] < 0:
            block = block[:min_index]
        if len(block) < _MIN_BLOCK_SIZE:
            block = slots[offset : offset + 4 * _MIN_BLOCK_SIZE]
            _append_sequential(block.data, prev_bucket.data, heads.data, slots.data)
        else:
            _append_vectorized(block, prev_bucket, heads, slots)
        offset = offset + len(block)
        lookahead = min(4 * len(block), _MAX_BLOCK_SIZE)
    return slots[is_induced]


def _append_sequential(
    block: memoryview, prev_bucket: memoryview, heads: memoryview, slots: memoryview
) -> None:
    for suffix in block:
        bucket = prev_bucket[suffix]
        if bucket >= 0:
            head = heads[bucket]
            slots[head], heads[bucket] = suffix - 1, head + 1


def _append_vectorized(
    block: np.ndarray, prev_bucket: np.ndarray, heads: np.ndarray, slots: np.ndarray
) -> None:
    buckets = prev_bucket.take(block)
    order = buckets.argsort(kind="stable")[np.count_nonzero(buckets < 0) :]
    buckets = buckets.take(order)
    run_starts = batches.is_run_start(buckets).nonzero()[0]
    unique_buckets = buckets.take(run_starts)
    counts = buckets.searchsorted(unique_buckets, side="right") - run_starts
    target_slots = (heads.take(unique_buckets) - run_starts).repeat(counts) + np.arange(
        len(order)
    )
    slots[target_slots] = block.take(order) - 1
    heads[unique_buckets] += counts


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing windows of doubling width."""
    max_lengths = len(text) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    padded = np.concatenate([text, np.zeros(_MAX_BLOCK_SIZE, text.dtype)])
    active, width = np.arange(len(left)), 16
    while len(active):
        windows = sliding_window_view(padded, width)
        offsets = lengths[active]
        is_mismatch = (
            windows[left[active] + offsets] != windows[right[active] + offsets]
        )
        first_mismatch = is_mismatch.argmax(axis=1)
        is_full_match = (first_mismatch == 0) & ~is_mismatch[:, 0]
        lengths[active] = offsets = offsets + np.where(
            is_full_match, width, first_mismatch
        )
        active = active[is_full_match & (offsets < max_lengths[active])]
        width = min(2 * width, _MAX_BLOCK_SIZE)
    return np.minimum(lengths, max_lengths)

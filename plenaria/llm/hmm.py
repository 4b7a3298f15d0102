"""A hidden Markov model over symbol sequences, trained with distributed Baum-Welch.

Each sequence is a binary ``symbols`` column of 32-bit integers with a unique ``row`` id. Emission
probabilities for the lowest symbol ids (the head) are broadcast with each task. Counts for the
remaining symbols (the tail) stay in a distributed table, from which each block of sequences fetches
only the rows it needs. Each iteration computes expected counts per block and aggregates them into
the next table. Only the broadcast parameters are collected to the driver.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, substring, xxhash64
from pyspark.sql.types import StructType

from plenaria.llm import batches, count_table
from plenaria.llm.chains import ChainParams, Trellis, sum_by_code
from plenaria.llm.corpus import take_bounded_sample, hash_to_uniform
from plenaria.llm.count_table import COUNT_SHARD_SCHEMA, CountTable
from plenaria.scale.scratch import materialize, release_tables

SYMBOL_DTYPE = np.dtype("<u4")

# Additive smoothing for emission, transition and initial-state counts, split across the states.
_PSEUDO_COUNT = 0.5
_BLOCK_BYTES = 16 * 2**20


class TailEmissions(NamedTuple):
    """Per-state emission parameters for tail symbols: probability = ``base + per_count * count``."""

    n_symbols: int
    base: np.ndarray
    per_count: np.ndarray


class Model(NamedTuple):
    """HMM parameters, with broadcast head ``emissions`` and distributed ``counts`` for the ``tail``."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray
    tail: TailEmissions | None = None
    counts: CountTable | None = None


def initialize_model(
    sequences: DataFrame,
    n_symbols: int,
    n_states: int,
    seed: int = 0,
    max_sequences: int = 1500,
    prefix_length: int = 100,
    n_iterations: int = 12,
    n_carried: int = 2**14,
) -> Model:
    """Return a warm-start model for ``baum_welch``, which then trains on the full sequences.

    After random initialization, the first ``n_iterations`` only break the symmetry between states.
    That needs no full corpus scan, so they run on the first ``prefix_length`` symbols of at most
    ``max_sequences`` sequences. Symbol ids from ``n_carried`` upward form the tail and all start
    with the same emission probabilities.
    """
    prefixes = sequences.select(
        substring("symbols", 1, prefix_length * SYMBOL_DTYPE.itemsize).alias("symbols"),
        hash_to_uniform("doc_id", "symbols", lit(seed)).alias("draw"),
    )
    sample = take_bounded_sample(
        prefixes, sequences.count(), col("draw"), max_sequences
    )
    codes, lengths = _unpack_symbols(sample.toArrow()["symbols"].combine_chunks())
    codes = np.minimum(codes, n_carried)
    symbols = batches.to_binary_array(codes, batches.lengths_to_offsets(lengths))
    frequencies = np.bincount(codes, minlength=min(n_symbols, n_carried + 1))
    noise = np.random.default_rng(seed).gamma(4, size=(len(frequencies), n_states))
    transition_prior = 1 + 9 * n_states * np.eye(n_states)
    model = maximize(
        np.vstack([np.ones(n_states), transition_prior, frequencies[:, None] * noise])
    )
    for _ in range(n_iterations):
        model = maximize(expected_counts(model, symbols))
    if (n_tail := n_symbols - n_carried) <= 0:
        return model
    tail = TailEmissions(n_tail, model.emissions[-1] / n_tail, np.zeros(n_states))
    return model._replace(emissions=model.emissions[:-1], tail=tail)


def baum_welch(sequences: DataFrame, model: Model, n_iterations: int) -> Model:
    """Train the model with ``n_iterations`` of Baum-Welch over all full-length sequences."""
    n_carried, n_states = model.emissions.shape
    blocks, n_blocks = _assign_blocks(sequences.select("row", "symbols"))
    n_buckets = model.counts.n_buckets if model.counts else n_blocks
    requests = _build_count_requests(blocks, model, n_buckets)

    def compute_count_shards(block: _Block) -> pa.Table:
        return count_table.pack_count_shards(
            block.number, *block.expected_counts(), n_buckets
        )

    for iteration in range(n_iterations):
        shards = _map_blocks(
            blocks, requests, model, compute_count_shards, COUNT_SHARD_SCHEMA
        )
        buckets = materialize(
            count_table.aggregate_count_shards(shards, n_buckets, n_states)
        )
        table = CountTable(buckets, n_buckets, n_states)
        # The caller owns the initial model's count table, so do not release it.
        if iteration and model.counts:
            release_tables(model.counts.buckets)
        counts = table.head(1 + n_states + n_carried)
        if model.tail:
            model = maximize(counts, model.tail.n_symbols)._replace(counts=table)
        else:
            model = maximize(counts[:-1])
            release_tables(table.buckets)
    release_tables(requests)
    return model


def with_log_likelihoods(sequences: DataFrame, model: Model) -> DataFrame:
    """Replace the ``symbols`` column with each sequence's ``log_likelihood`` (natural log)."""
    schema = (
        sequences.drop("symbols")
        .withColumn("log_likelihood", lit(0.0))
        .schema.toNullable()
    )

    def score_block(block: _Block) -> pa.Table:
        passthrough = block.sequences.drop_columns(["symbols", "_block"])
        return pa.table(
            [*passthrough.columns, block.log_likelihoods()], names=schema.names
        )

    blocks, n_blocks = _assign_blocks(sequences)
    requests = _build_count_requests(
        blocks, model, model.counts.n_buckets if model.counts else n_blocks
    )
    return _map_blocks(blocks, requests, model, score_block, schema)


def log_likelihoods(chain: ChainParams | Model, symbols: pa.Array) -> np.ndarray:
    """Return the exact log-likelihood (natural log) of each sequence of head symbols."""
    return Trellis(chain, *_unpack_symbols(symbols)).log_weights()


def expected_counts(chain: ChainParams | Model, symbols: pa.Array) -> np.ndarray:
    """E-step: return stacked initial-state, transition and emission counts, one column per state."""
    codes, lengths = _unpack_symbols(symbols)
    initial, transitions, posteriors = Trellis(chain, codes, lengths).expected_counts()
    return np.vstack(
        [initial, transitions, sum_by_code(codes, posteriors, len(chain.emissions))]
    )


def maximize(counts: np.ndarray, n_tail: int = 0) -> Model:
    """M-step: return the smoothed maximum-likelihood model for the output of ``expected_counts``.

    If ``n_tail`` is nonzero, the last row holds the total count of the ``n_tail`` tail symbols.
    """
    n_states = counts.shape[1]
    occupancy = counts[1 + n_states :].sum(axis=0) + 1
    pseudo_counts = _PSEUDO_COUNT * occupancy / occupancy.sum()
    smoothed = counts + pseudo_counts
    state_probs = smoothed[: 1 + n_states]
    emission_counts = smoothed[1 + n_states :]
    state_probs /= state_probs.sum(axis=1, keepdims=True)
    if not n_tail:
        return Model(
            state_probs[0],
            state_probs[1:],
            emission_counts / emission_counts.sum(axis=0),
        )
    totals = emission_counts.sum(axis=0) + (n_tail - 1) * pseudo_counts
    tail = TailEmissions(n_tail, pseudo_counts / totals, 1 / totals)
    return Model(state_probs[0], state_probs[1:], emission_counts[:-1] / totals, tail)


def _unpack_symbols(symbols: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = batches.flatten_bytes(symbols)
    return data.view(SYMBOL_DTYPE), np.diff(offsets) // SYMBOL_DTYPE.itemsize


def _assign_blocks(sequences: DataFrame) -> tuple[DataFrame, int]:
    """Add a hash-based ``_block`` id to each sequence; return the result and the block count."""
    n_bytes = sequences.agg(F.sum(length("symbols"))).first()[0] or 0
    n_cores = sequences.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(n_bytes / _BLOCK_BYTES), n_cores)
    return sequences.withColumn("_block", pmod(xxhash64("row"), n_blocks)), n_blocks


def _get_tail_symbols(symbols: pa.Array, n_carried: int) -> np.ndarray:
    codes = _unpack_symbols(symbols)[0]
    codes = np.sort(codes[codes >= n_carried])
    return codes[batches.is_run_start(codes)]


def _build_count_requests(blocks: DataFrame, model: Model, n_buckets: int) -> DataFrame:
    """Build request shards listing the count table rows each block needs for its tail symbols."""
    if model.tail is None:
        return blocks.sparkSession.createDataFrame([], COUNT_SHARD_SCHEMA)
    n_carried, n_states = model.emissions.shape

    def build_request(block: pa.Table) -> pa.Table:
        row_ids = (
            1
            + n_states
            + _get_tail_symbols(block["symbols"].combine_chunks(), n_carried)
        )
        empty_counts = np.empty((len(row_ids), 0))
        return count_table.pack_count_shards(
            block["_block"][0].as_py(), row_ids, empty_counts, n_buckets
        )

    grouped = blocks.select("_block", "symbols").groupBy("_block")
    return materialize(grouped.applyInArrow(build_request, COUNT_SHARD_SCHEMA))


def _map_blocks(
    blocks: DataFrame,
    requests: DataFrame,
    model: Model,
    block_fn: Callable[["_Block"], pa.Table],
    schema: StructType,
) -> DataFrame:
    shards = requests.limit(0) if model.counts is None else model.counts.fetch(requests)
    broadcast_model = model._replace(counts=None)

    def process_block(sequences: pa.Table, count_shards: pa.Table) -> pa.Table:
        return block_fn(_Block(sequences, count_shards, broadcast_model))

    return (
        blocks.groupBy("_block")
        .cogroup(shards.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


class _Block:
    """A block of sequences, with HMM parameters for the head and the tail symbols it contains."""

    def __init__(self, sequences: pa.Table, count_shards: pa.Table, model: Model):
        self.sequences = sequences
        self.number = sequences["_block"][0].as_py()
        self.symbols = sequences["symbols"].combine_chunks()
        self.n_carried, self.n_states = model.emissions.shape
        self.tail = _get_tail_symbols(self.symbols, self.n_carried)
        emissions = np.pad(model.emissions, ((0, len(self.tail)), (0, 0)))
        if len(self.tail):
            row_ids, counts = count_table.unpack_count_shards(
                count_shards, self.n_states
            )
            tail_emissions = emissions[self.n_carried :]
            tail_emissions[np.searchsorted(self.tail, row_ids - 1 - self.n_states)] = (
                counts
            )
            tail_emissions *= model.tail.per_count
            tail_emissions += model.tail.base
        self.chain = ChainParams(model.initial, model.transitions, emissions)

    def log_likelihoods(self) -> np.ndarray:
        """Return the exact log-likelihood (natural log) of each sequence."""
        log_probs = np.empty(len(self.symbols))
        for indices, codes, lengths in self._batches():
            log_probs[indices] = Trellis(self.chain, codes, lengths).log_weights()
        return log_probs

    def expected_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the count table row ids this block contributes to, and its counts for them."""
        n_state_rows = 1 + self.n_states
        counts = np.zeros(
            (n_state_rows + len(self.chain.emissions), self.n_states), order="F"
        )
        for _, codes, lengths in self._batches():
            initial, transitions, posteriors = Trellis(
                self.chain, codes, lengths
            ).expected_counts()
            counts[:n_state_rows] += np.vstack([initial, transitions])
            # Avoid np.add.at, which is many times slower on arrays derived from an unpickled model.
            for emission_counts, state_posteriors in zip(
                counts[n_state_rows:].T, posteriors.T
            ):
                emission_counts += np.bincount(
                    codes, state_posteriors, len(emission_counts)
                )
        return (
            np.append(
                np.arange(n_state_rows + self.n_carried), n_state_rows + self.tail
            ),
            counts,
        )

    def _batches(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        # Batch by similar length, since a batch takes as many steps as its longest sequence.
        sizes = batches.byte_lengths(self.symbols)
        order = np.argsort(-sizes, kind="stable")
        for batch_slice in batches.slice_by_size(
            sizes[order], get_batch_bytes(self.chain)
        ):
            symbols, lengths = _unpack_symbols(self.symbols.take(order[batch_slice]))
            codes = symbols.astype(np.intp)
            in_tail = symbols >= self.n_carried
            codes[in_tail] = self.n_carried + np.searchsorted(
                self.tail, symbols[in_tail]
            )
            yield order[batch_slice], codes, lengths


def get_batch_bytes(chain: ChainParams) -> int:
    """Return the batch size, in bytes of symbols, that gives a trellis of about two million cells."""
    return 2**21 * SYMBOL_DTYPE.itemsize // len(chain.initial)

"""A linear-chain conditional random field that labels words using spelling features.

A word's features are its hashed character n-grams and affixes, and its membership in each label's
lexicon. See Lafferty, McCallum and Pereira, "Conditional Random Fields", ICML 2001.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plenaria.llm import batches
from plenaria.llm.batches import Words
from plenaria.llm.chains import ChainParams, Trellis, sum_by_code

_HASH_BITS = 16
# Lengths include the spaces padding each word, so the n-grams already cover short affixes.
_NGRAM_LENGTHS = (1, 2, 3)
_AFFIX_LENGTHS = (4, 5)

_STEPS_PER_LABEL = 20
_SEQUENCES_PER_STEP = 48
_SEQUENCE_WORDS = 48
_MEAN_RUN_WORDS = 24
_LEARNING_RATE = 0.1
_CHAIN_LEARNING_RATE = 0.5


class Features(NamedTuple):
    """Sparse vocabulary features: the feature ``ids``, with each one's word index in ``owners``."""

    ids: np.ndarray
    owners: np.ndarray
    has_letter: np.ndarray


class Tagger(NamedTuple):
    """A CRF model: the lexicon, its entry-by-label membership matrix and the log-space weights."""

    lexicon: pa.Array
    listed: np.ndarray
    weights: np.ndarray
    initial: np.ndarray
    transitions: np.ndarray

    def features(self, vocabulary: pa.Array) -> Features:
        """Extract the features of each word in ``vocabulary``."""
        normalized = _normalize_words(vocabulary)
        ids, word_indices = _extract_spelling_features(normalized)
        entries = pc.index_in(normalized, self.lexicon)
        matches, labels = np.nonzero(self.listed[entries.drop_null().to_numpy()])
        ids.append(2**_HASH_BITS + labels)
        word_indices.append(
            np.flatnonzero(entries.is_valid().to_numpy(zero_copy_only=False))[matches]
        )
        has_letter = pc.match_substring_regex(normalized, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return Features(np.concatenate(ids), np.concatenate(word_indices), has_letter)

    def trellis(
        self, features: Features, codes: np.ndarray, lengths: np.ndarray
    ) -> Trellis:
        """Run the forward pass over word sequences. Words without letters score labels equally."""
        ids, word_indices, has_letter = features
        scores = [
            np.bincount(word_indices, row.take(ids), len(has_letter))
            for row in self.weights
        ]
        scores = np.array(scores) * has_letter
        log_params = (
            self.initial,
            self.transitions,
            (scores - scores.max(axis=0)).clip(min=-30).T,
        )
        params = ChainParams(
            *(np.exp(param, dtype=np.float32, order="C") for param in log_params)
        )
        return Trellis(params, codes, lengths)


def train_tagger(
    texts: pa.Array, labels: np.ndarray, n_labels: int, seed: int = 0
) -> Tagger:
    """Train a tagger on single-label texts by maximizing the conditional likelihood with AdaGrad.

    Runs of words from different texts are spliced together to create training sequences that
    switch labels at known positions.
    """
    words = Words.split(texts)
    tagger = Tagger(
        *_build_lexicons(words, labels, n_labels),
        weights=np.zeros((n_labels, 2**_HASH_BITS + n_labels)),
        initial=np.zeros(n_labels),
        transitions=np.zeros((n_labels, n_labels)),
    )
    params = (tagger.weights.T, tagger.initial, tagger.transitions)
    accumulators = [np.full(param.shape, 1e-2) for param in params]
    learning_rates = (_LEARNING_RATE, _CHAIN_LEARNING_RATE, _CHAIN_LEARNING_RATE)
    rng = np.random.default_rng(seed)
    for _ in range(_STEPS_PER_LABEL * n_labels if len(words.codes) else 0):
        positions = _sample_spliced_sequences(len(words.codes), rng)
        vocab_indices, codes = np.unique(words.codes[positions], return_inverse=True)
        features = tagger.features(words.vocabulary.take(vocab_indices))
        grads = compute_gradient(
            tagger, features, codes, labels[words.owners[positions]]
        )
        for param, acc, lr, (rows, grad) in zip(
            params, accumulators, learning_rates, grads
        ):
            acc[rows] += grad**2
            param[rows] += lr * grad / np.sqrt(acc[rows])
    return tagger


def compute_gradient(
    tagger: Tagger, features: Features, codes: np.ndarray, true_labels: np.ndarray
) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """Return ``(rows, gradient)`` pairs for the feature, initial and transition weights.

    Each gradient is the observed counts minus the expected counts. ``codes`` and ``true_labels``
    have one row per sequence.
    """
    n_sequences, length = true_labels.shape
    n_labels = len(tagger.initial)
    n_words = len(features.has_letter)
    trellis = tagger.trellis(features, codes.ravel(), np.full(n_sequences, length))
    initial_counts, transition_counts, posteriors = trellis.expected_counts()
    observed = np.eye(n_labels)[true_labels]
    errors = sum_by_code(
        codes.ravel(), observed.reshape(-1, n_labels) - posteriors, n_words
    )
    errors *= features.has_letter[:, None]
    ids, positions = np.unique(features.ids, return_inverse=True)
    return [
        (ids, sum_by_code(positions, errors[features.owners], len(ids))),
        (slice(None), observed[:, 0].sum(axis=0) - initial_counts),
        (
            slice(None),
            np.einsum("sti,stj->ij", observed[:, :-1], observed[:, 1:])
            - transition_counts,
        ),
    ]


def _normalize_words(vocabulary: pa.Array) -> pa.Array:
    trimmed = pc.ascii_trim(
        vocabulary.cast(pa.string()), string.punctuation + string.digits
    )
    return pc.utf8_lower(trimmed)


def _extract_spelling_features(
    words: pa.Array,
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    padded = pc.binary_join_element_wise("", words, "", " ")
    lengths = pc.utf8_length(padded).to_numpy()
    chars = batches.flatten_bytes(padded)[0].tobytes().decode().encode("utf-32-le")
    chars = np.frombuffer(chars, np.uint32)
    char_to_word = batches.lengths_to_parent_indices(lengths)
    offsets = batches.lengths_to_offsets(lengths)

    ids, word_indices = [], []
    hashes = np.ones(len(chars), np.uint32)
    for length in (*_NGRAM_LENGTHS, *_AFFIX_LENGTHS):
        last_chars = chars[length - 1 :]
        hashes = (hashes[: len(last_chars)] ^ last_chars) * np.uint32(
            batches.GOLDEN_RATIO_64 >> 32
        )
        if length in _NGRAM_LENGTHS:
            starts = np.flatnonzero(
                char_to_word[: len(hashes)] == char_to_word[length - 1 :]
            )
        else:
            has_affix = lengths >= length
            starts = np.concatenate(
                [offsets[:-1][has_affix], offsets[1:][has_affix] - length]
            )
        ids.append((hashes[starts] >> (32 - _HASH_BITS)).astype(np.intp))
        word_indices.append(char_to_word[starts])
    return ids, word_indices


def _build_lexicons(
    words: Words, labels: np.ndarray, n_labels: int
) -> tuple[pa.Array, np.ndarray]:
    """Build each label's lexicon from the normalized words found in at least two of its texts.

    Requiring two texts prevents a text from leaking its label through its own words.
    """
    normalized = pc.dictionary_encode(_normalize_words(words.vocabulary))
    text_word_pairs = np.unique(
        words.owners << 32 | normalized.indices.to_numpy()[words.codes]
    )
    doc_freq = np.zeros((len(normalized.dictionary), n_labels), np.int32)
    np.add.at(
        doc_freq, (text_word_pairs & 0xFFFFFFFF, labels[text_word_pairs >> 32]), 1
    )
    in_lexicon = (doc_freq > 1).any(axis=1)
    return normalized.dictionary.filter(in_lexicon), doc_freq[in_lexicon] > 1


def _sample_spliced_sequences(n_words: int, rng: np.random.Generator) -> np.ndarray:
    """Sample runs of consecutive word positions from random offsets, one row per sequence."""
    n_positions = _SEQUENCES_PER_STEP * _SEQUENCE_WORDS
    run_ids = np.cumsum(rng.random(n_positions) < 1 / _MEAN_RUN_WORDS)
    positions = rng.integers(n_words, size=run_ids[-1] + 1)[run_ids] + np.arange(
        n_positions
    )
    return (positions % n_words).reshape(_SEQUENCES_PER_STEP, _SEQUENCE_WORDS)

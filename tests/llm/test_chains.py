import itertools

import numpy as np
import pytest

from plenaria.llm.chains import ChainParams, Trellis


def test_forward_backward_matches_brute_force_path_enumeration():
    rng = np.random.default_rng(0)
    params = ChainParams(rng.random(3), rng.random((3, 3)), rng.random((4, 3)))
    sequences = [[1, 0], [], [3, 3, 0, 2, 1], [2], [0, 1]]
    log_weights = []
    initial_counts = np.zeros(3)
    transition_counts = np.zeros((3, 3))
    posteriors = []
    for codes in sequences:
        paths = [list(path) for path in itertools.product(range(3), repeat=len(codes))]
        weights = [
            params.initial[path[:1]].prod()
            * params.transitions[path[:-1], path[1:]].prod()
            * params.emissions[codes, path].prod()
            for path in paths
        ]
        log_weights.append(np.log(sum(weights)))
        posteriors.append(np.zeros((len(codes), 3)))
        for path, path_prob in zip(paths, np.divide(weights, sum(weights))):
            initial_counts[path[:1]] += path_prob
            np.add.at(transition_counts, (path[:-1], path[1:]), path_prob)
            posteriors[-1][range(len(codes)), path] += path_prob

    trellis = Trellis(
        params, np.array(sum(sequences, [])), np.array(list(map(len, sequences)))
    )
    assert trellis.log_weights() == pytest.approx(log_weights)
    assert trellis.posteriors() == pytest.approx(np.vstack(posteriors))
    for actual, expected in zip(
        trellis.expected_counts(),
        (initial_counts, transition_counts, np.vstack(posteriors)),
    ):
        assert actual == pytest.approx(expected)


def test_long_sequence_does_not_underflow():
    params = ChainParams(np.full(2, 0.5), np.full((2, 2), 0.5), np.full((1, 2), 1e-9))
    trellis = Trellis(params, np.zeros(5000, int), np.array([5000]))
    assert trellis.log_weights() == pytest.approx([5000 * np.log(1e-9)])

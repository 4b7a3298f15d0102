import os.path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plenaria.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.support import generate_text


def assert_matches_naive_sort(data: bytes) -> None:
    text = np.frombuffer(data, np.uint8)
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == expected
    permuted_lcp = compute_permuted_lcp(text, suffix_array)
    for prev_start, start in zip([len(data), *expected], expected):
        assert permuted_lcp[start] == len(
            os.path.commonprefix([data[prev_start:], data[start:]])
        )


def make_fibonacci_word(min_length: int) -> bytes:
    previous, current = b"a", b"ab"
    while len(current) < min_length:
        previous, current = current, current + previous
    return current


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([0, 1, 255]), max_size=60).map(bytes))
def test_short_strings(data):
    assert_matches_naive_sort(data)


@pytest.mark.parametrize(
    "data",
    [b"\0" * 1500, b"ab" * 800, make_fibonacci_word(1500), bytes(range(256)) * 3],
    ids=["run", "periodic", "fibonacci", "rising"],
)
def test_degenerate_strings(data):
    assert_matches_naive_sort(data)


def test_text_long_enough_for_block_processing():
    assert_matches_naive_sort(
        (
            generate_text(1, 2500) + generate_text(1, 100) + generate_text(2, 300, "жи")
        ).encode()
    )

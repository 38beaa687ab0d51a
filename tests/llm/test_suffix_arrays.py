"""Suffix arrays and common prefixes against plain sorting."""

import numpy as np
import pytest

from wordtally.llm.suffix_arrays import common_prefixes, suffix_array


def common(a, b, barrier):
    length = 0
    while length < min(len(a), len(b)) and a[length] == b[length] != barrier:
        length += 1
    return length


@pytest.mark.parametrize("letters", [1, 2, 3, 200])
def test_order_and_prefixes(letters):
    random = np.random.default_rng(letters)
    for size in [*range(12), 50, 200] * 10:
        codes = random.integers(0, letters, size)
        if size % 3 == 0:
            codes = np.tile(codes[:size // 3], 3)
        listed = codes.tolist()
        want = sorted(range(len(listed)), key=lambda place: listed[place:])
        order = suffix_array(codes)
        assert order.tolist() == want
        for barrier in (-1, 0):
            prefixes = common_prefixes(codes, order, barrier)
            for before, place in zip(want, want[1:]):
                assert prefixes[place] == common(listed[before:], listed[place:], barrier)

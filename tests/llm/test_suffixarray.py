"""Suffix arrays and common prefixes against plain sorting."""

import numpy as np
import pytest

from daypulse.llm.suffixarray import common_prefixes, suffix_array


@pytest.mark.parametrize("letters", [1, 2, 4, 300])
def test_suffix_array(letters):
    rng = np.random.default_rng(letters)
    for n in (1, 2, 3, 10, 50, 120):
        for copies in (1, 4):
            text = np.tile(rng.integers(1, letters + 1, n), copies)
            plain = text.tolist()
            order = suffix_array(text)
            assert order.tolist() == sorted(range(len(plain)), key=lambda i: plain[i:])

            shared = common_prefixes(text, order)
            for before, at in zip(order, order[1:]):
                same = 0
                while max(before, at) + same < len(plain) and plain[before + same] == plain[at + same]:
                    same += 1
                assert shared[at] == same

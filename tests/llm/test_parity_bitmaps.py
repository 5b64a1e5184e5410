"""Parity bitmaps never rule out a similar pair, and rule out most others."""

import numpy as np

from barforge.llm.near_duplicates import parity, possible_partners


def test_similar_pairs_stay():
    rng = np.random.default_rng(1)
    ruled_out = 0
    for n in [1, 2, 5, 15, 16, 17, 33, 64, 65, 129, 500, 1025] * 20:
        first = rng.integers(0, 2**64, n, dtype=np.uint64)
        kept = int(rng.integers(n // 2, n + 1))
        second = np.append(first[:kept], rng.integers(0, 2**64, int(rng.integers(0, n // 4 + 1)), dtype=np.uint64))
        if not len(second):
            continue
        similar = 100 * kept >= 80 * (n + len(second) - kept)
        bitmaps = [np.frombuffer(parity(s), "<u8") for s in (first, second)]
        found = possible_partners(bitmaps, np.array([n, len(second)]), np.array([1, 2]), 80)
        assert found.all() or not similar
        ruled_out += not found.any()
    assert ruled_out > 50

"""Sketches never refuse a pair of similar sets."""

import numpy as np

from ballpark.llm.jaccard_join import _sketch


def test_sketches_differ_in_no_more_bits_than_sets_in_shingles():
    random = np.random.default_rng(5)
    for size in (1, 30, 1_000, 20_000):
        for changed in (0, 1, size // 10, size):
            left = random.integers(0, 2**64, size, np.uint64)
            right = np.concatenate([left[changed:], random.integers(0, 2**64, changed, np.uint64)])
            bits = np.bitwise_count((_sketch(left) ^ _sketch(right)).view(np.uint64)).sum()
            assert bits <= len(np.setxor1d(left, right))

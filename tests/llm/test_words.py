"""Hashes of words and windows in long texts."""

import tracemalloc

import numpy as np

from ebbtide.llm.words import Words, stretch_hashes


def test_equal_stretches_have_equal_hashes_wherever_they_are():
    draw = np.random.default_rng(4)
    passage = draw.integers(97, 123, 90_000).astype(np.uint8)
    data = np.concatenate([passage, draw.integers(97, 123, 200_001).astype(np.uint8), passage])
    starts = np.array([290_001, 5, 290_006, 0, 7])
    ends = np.array([380_001, 60, 290_061, 90_000, 7])
    hashes = stretch_hashes(data, starts, ends)
    assert hashes[0] == hashes[3] and hashes[1] == hashes[2]
    assert len(set(hashes.tolist())) == 3


def test_memory_beside_the_hashes_does_not_grow_with_the_text():
    data = np.frombuffer(b"seven words that come again and again " * 200_000, np.uint8)
    tracemalloc.start()
    try:
        words = Words(data, np.array([0, len(data)]), lower=False)
        assert len(words.hashes) == 1_400_000
        assert tracemalloc.get_traced_memory()[1] < 12 * len(data)
    finally:
        tracemalloc.stop()

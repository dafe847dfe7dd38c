import re
import string

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydock.llm.hamming_trie import Tries
from tallydock.llm.queries import simhash_groups


def reference_fingerprint(text: str | None) -> int:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    ids = np.array(list(fingerprints))
    values = np.array(list(fingerprints.values()), np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = ids
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, ids.max()).min(1), labels
    ):
        labels = new_labels
    return dict(zip(ids.tolist(), labels.tolist()))


@settings(deadline=None)
@given(
    st.sets(st.integers(0, 2**10 - 1), min_size=1, max_size=60),
    st.integers(0, 4),
    st.sampled_from([0, 27, 54]),
)
def test_trie_search_finds_each_pair_within_hamming_distance_once(
    numbers, max_distance, shift
):
    values = np.array(sorted(numbers), np.uint64) << shift
    root = np.array([0])
    actual = [
        sorted(pair)
        for pairs in Tries.over(values, root).close_pairs(root, root, max_distance)
        for pair in zip(*pairs)
    ]
    assert (
        sorted(actual)
        == np.argwhere(
            np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance, 1)
        ).tolist()
    )

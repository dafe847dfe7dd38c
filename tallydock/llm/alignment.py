"""Longest common subsequence (LCS) in linear space (Hirschberg, 1975)."""

from collections.abc import Sequence
from functools import lru_cache

import numpy as np


def find_lcs_indices(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence of ``left`` and ``right``."""
    common_items = set(left).intersection(right)
    indices = [i for i, item in enumerate(left) if item in common_items]
    left, right = [left[i] for i in indices], [
        item for item in right if item in common_items
    ]
    # Fast path: pages from the same template are usually equal once items unique to either side are removed.
    return (
        indices
        if left == right
        else [indices[i] for i in _align_sequences(np.array(left), np.array(right))]
    )


def _align_sequences(left: np.ndarray, right: np.ndarray) -> list[int]:
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    left_inner = left[prefix_len : len(left) - suffix_len]
    right_inner = right[prefix_len : len(right) - suffix_len]
    if len(left_inner) <= 1 or len(right_inner) <= 1:
        indices = np.flatnonzero(np.isin(left_inner, right_inner))[:1].tolist()
    else:
        mid = len(left_inner) // 2
        split = np.argmax(
            _compute_lcs_lengths(left_inner[:mid], right_inner)
            + _compute_lcs_lengths(left_inner[mid:][::-1], right_inner[::-1])[::-1]
        )
        indices = _align_sequences(left_inner[:mid], right_inner[:split]) + [
            mid + i for i in _align_sequences(left_inner[mid:], right_inner[split:])
        ]
    return [
        *range(prefix_len),
        *(prefix_len + i for i in indices),
        *range(len(left) - suffix_len, len(left)),
    ]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    return int(np.argmin(np.append(left[: len(right)] == right[: len(left)], False)))


def _compute_lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``.

    Each row of the DP table is a bit vector with a 0 wherever the length increases (Crochemore et al., 2001).
    """

    @lru_cache(1024)
    def get_match_mask(item: int) -> int:
        return int.from_bytes(np.packbits(right == item, bitorder="little"), "little")

    row = full_mask = (1 << len(right)) - 1
    for item in left.tolist():
        matched = row & get_match_mask(item)
        row = (row + matched | row ^ matched) & full_mask
    increments = np.frombuffer(
        (row ^ full_mask).to_bytes(len(right) // 8 + 1, "little"), np.uint8
    )
    return np.append(
        0,
        np.unpackbits(increments, count=len(right), bitorder="little").cumsum(
            dtype=np.int64
        ),
    )

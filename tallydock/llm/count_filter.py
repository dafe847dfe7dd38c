"""A log-frequency Bloom filter (Talbot and Osborne, 2007) that stores approximate counts in a few bits per key.

A count is quantised to its bit length, or *level*, and the key is inserted once for each level up to that one.
A lookup probes successive levels until the first miss, so it never underestimates a level.
"""

import numpy as np

_BITS_PER_ENTRY = 12
_NUM_HASHES = 5
_LEVEL_HASH_STEP = 0x9E3779B97F4A7C15


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter for distinct keys as an array of 64-bit cells, sized for about 1% false positives per probe."""
    levels = np.frexp(counts)[1]
    cells = np.zeros(levels.sum(dtype=np.int64) * _BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(cells, *_locate_entry_bits(keys, level, len(cells)))
    return cells


def lookup_levels(
    cells: np.ndarray, keys: np.ndarray, extents: np.ndarray | None = None
) -> np.ndarray:
    """Return each key's level, or 0 if the key is not in the filter.

    For concatenated filters, ``extents`` has one row per key with the offset and size of its filter, in cells.
    """
    offsets, sizes = np.broadcast_to(
        [0, len(cells)] if extents is None else extents, (len(keys), 2)
    ).T
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.arange(len(keys))
    for level in range(1, 64):
        cell_indices, bitmasks = _locate_entry_bits(
            keys[active_indices], level, sizes[active_indices].astype(np.uint64)
        )
        if not len(
            active_indices := active_indices[
                cells[offsets[active_indices] + cell_indices] & bitmasks == bitmasks
            ]
        ):
            break
        levels[active_indices] = level
    return levels


def estimate_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate each count as the geometric mean of the lowest and highest count at its level."""
    upper_bounds = 2.0 ** np.arange(64)
    return np.sqrt(upper_bounds / 2 * (upper_bounds - 1))[levels]


def _locate_entry_bits(
    keys: np.ndarray, level: int, num_cells: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's cell index and bitmask. Its bits share one cell, so a probe costs one memory access."""
    hashes = splitmix64(keys + level * _LEVEL_HASH_STEP % 2**64)
    bitmasks = np.zeros(len(keys), np.uint64)
    for shift in range(0, 6 * _NUM_HASHES, 6):
        bitmasks |= np.uint64(1) << (hashes >> shift & 63)
    return ((hashes >> 32) * num_cells >> 32).astype(np.intp), bitmasks

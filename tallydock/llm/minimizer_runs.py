"""Find all periodic runs in numeric sequences using minimizers at doubling scales.

Scale ``s`` detects periods ``q`` with ``s < q <= 2s`` using hashes of ``2s`` items. Within a run, two windows
``q`` apart contain the same hashes, so their minima are equal and also ``q`` apart. The window width is the
largest that fits twice into the shortest run, and each hash covers a full period, so it cannot recur at a
smaller distance. Every run therefore produces two consecutive equal minimizers. This seed is then extended by
comparing the items directly, so hashes only generate candidates and every match is verified exactly.
"""

from collections.abc import Iterator

import numpy as np

# Up to this period, windows would be so narrow that comparing the sequence with a shifted copy is cheaper.
_DIRECT_SCAN_PERIODS = 8
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
# The odd multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def find_runs(
    items: np.ndarray, lengths: np.ndarray, min_repeats: int, min_length: int
) -> np.ndarray:
    """Return ``(start, length, period)`` rows, sorted by start and period, for the sequences concatenated in ``items``.

    ``lengths`` must be in descending order, no two sequences may share a value, and ``min_repeats`` must be at least 3.
    """
    run_arrays = [
        _find_runs_at_lag(items, lag, max(min_length, min_repeats * lag))
        for lag in range(1, _DIRECT_SCAN_PERIODS + 1)
    ]
    hashes = _mix_hashes(items.astype(np.uint64))
    scale = 1
    # Sequences too short for the current scale are at the end, so truncating the array drops them.
    while active_length := lengths[
        lengths >= min_repeats * (max(scale, _DIRECT_SCAN_PERIODS) + 1)
    ].sum():
        hashes = hashes[: active_length - scale + 1]
        hashes = _mix_hashes(hashes[:-scale] * _HASH_MULTIPLIERS[0] + hashes[scale:])
        if scale >= _DIRECT_SCAN_PERIODS:
            positions, periods = _find_seeds(
                hashes, _find_minimizers(hashes, (min_repeats - 3) * scale + 1), scale
            )
            runs = np.array(
                list(_extend_seeds(items, positions, periods)), np.int64
            ).reshape(-1, 3)
            run_arrays.append(
                runs[runs[:, 1] >= np.maximum(min_length, min_repeats * runs[:, 2])]
            )
        scale *= 2
    # Deduplicate by (start, length). Periods were found in ascending order, so the first row has the smallest.
    runs = np.concatenate(run_arrays)
    runs = runs[np.unique(runs[:, 0] << 32 | runs[:, 1], return_index=True)[1]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _find_runs_at_lag(items: np.ndarray, lag: int, min_length: int) -> np.ndarray:
    """Return the maximal runs with period ``lag``: contiguous ranges where items equal those ``lag`` positions later."""
    matches = np.flatnonzero(items[lag:] == items[:-lag])
    run_starts = np.flatnonzero(np.diff(matches, prepend=-2) > 1)
    lengths = np.diff(run_starts, append=len(matches)) + lag
    return np.column_stack(
        [matches[run_starts], lengths, np.full(len(run_starts), lag)]
    )[lengths >= min_length]


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values ^= values >> np.uint64(31)
    values *= _HASH_MULTIPLIERS[1]
    values ^= values >> np.uint64(29)
    return values


def _find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the distinct positions of each sliding window's leftmost minimum hash, in linear time (van Herk, 1992)."""
    num_windows = len(hashes) - width + 1
    keys = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.pad(keys, (0, -len(keys) % width), mode="edge").reshape(-1, width)
    prefix_min = np.minimum.accumulate(blocks, axis=1).ravel()
    suffix_min = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    positions = (
        np.minimum(suffix_min[:num_windows], prefix_min[width - 1 :][:num_windows])
        & _LOW_32_BITS_MASK
    ).astype(np.int64)
    return positions[np.diff(positions, prepend=-1) > 0]


def _find_seeds(
    hashes: np.ndarray, minimizers: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimizers whose next equal minimizer is at a distance in ``(scale, 2 * scale]``, and those distances."""
    positions = minimizers[np.argsort(hashes[minimizers], kind="stable")]
    distances = np.diff(positions)
    is_seed = (
        (np.diff(hashes[positions]) == 0)
        & (distances > scale)
        & (distances <= 2 * scale)
    )
    return positions[:-1][is_seed], distances[is_seed]


def _extend_seeds(
    items: np.ndarray, positions: np.ndarray, periods: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Extend seeds in both directions, skipping same-period seeds within a run so that it is scanned only once."""
    seeds = np.sort(periods << 32 | positions)
    seed_index = 0
    while seed_index < len(seeds):
        period, position = divmod(int(seeds[seed_index]), 2**32)
        forward_length = _common_prefix_length(
            items[position:], items[position + period :]
        )
        backward_length = _common_prefix_length(
            items[:position][::-1], items[: position + period][::-1]
        )
        yield position - backward_length, backward_length + forward_length + period, period
        seed_index = np.searchsorted(
            seeds, seeds[seed_index] + forward_length, side="right"
        )


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    """Return the number of equal leading items. The chunk size doubles, so the cost is proportional to the result."""
    limit, matched = min(len(first), len(second)), 0
    while matched < limit:
        stop = min(2 * matched + 256, limit)
        mismatches = first[matched:stop] != second[matched:stop]
        if mismatches.any():
            return matched + int(mismatches.argmax())
        matched = stop
    return limit

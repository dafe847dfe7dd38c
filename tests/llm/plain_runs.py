"""Brute-force reference implementation of periodic run detection that checks every period at every word."""

import numpy as np


def reference_runs(
    words: list, min_repeats: int = 4, min_words: int = 6
) -> list[tuple[int, int, int]]:
    """Return the periodic runs as ``(start, length, period)`` tuples, sorted by start and then period."""
    vocabulary = {}
    word_ids = np.array(
        [vocabulary.setdefault(word, len(vocabulary)) for word in words]
    )
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        breaks = [
            -1,
            *np.flatnonzero(word_ids[period:] != word_ids[:-period]),
            len(words) - period,
        ]
        for i in np.flatnonzero(
            np.diff(breaks) - 1 + period >= max(min_words, min_repeats * period)
        ):
            min_periods.setdefault(
                (int(breaks[i]) + 1, int(breaks[i + 1] - breaks[i]) - 1 + period),
                period,
            )
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_runs(words: list, runs: list[tuple[int, int, int]]) -> list:
    """Return the words with everything after the first period of each run removed."""
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]

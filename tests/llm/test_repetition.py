import random
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydock.llm.minimizer_runs import find_runs
from tests.llm.plain_runs import collapse_runs, reference_runs


def detect_runs(
    tokens: list[int], min_repeats: int = 4, min_words: int = 6
) -> list[tuple]:
    runs = find_runs(
        np.array(tokens, np.int64), np.array([len(tokens)]), min_repeats, min_words
    )
    return [tuple(run) for run in runs.tolist()]


def make_nested_repeats(rng: random.Random, depth: int) -> list[int]:
    """Generate nested repeats over a small alphabet, separated by noise, with some just too short to be runs."""
    if depth == 0:
        return rng.choices(range(3), k=rng.randint(1, 6))
    unit = [
        token
        for _ in range(rng.randint(1, 2))
        for token in make_nested_repeats(rng, depth - 1)
    ]
    return (unit * 6)[
        : len(unit) * rng.randint(1, 5) + rng.randint(-1, 2)
    ] + make_nested_repeats(rng, 0)


def assert_matches_reference(rows: list, texts: dict[int, str | None]) -> None:
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        words = (texts[row.doc_id] or "").encode().split()
        expected_runs = reference_runs(words)
        assert [tuple(run) for run in row.runs] == expected_runs
        assert row.text.encode().split() == collapse_runs(words, expected_runs)


@settings(max_examples=300, deadline=None)
@given(st.integers(), st.integers(0, 3), st.integers(3, 6), st.integers(1, 40))
def test_minimizer_runs_match_brute_force(seed, depth, min_repeats, min_words):
    tokens = make_nested_repeats(random.Random(seed), depth)
    assert detect_runs(tokens, min_repeats, min_words) == reference_runs(
        tokens, min_repeats, min_words
    )


@pytest.mark.parametrize("min_repeats", [3, 4, 5])
def test_minimum_run_length_boundary_for_each_period(min_repeats):
    for period in range(2, 270):
        run = list(range(1000 * period, 1001 * period)) * min_repeats
        assert detect_runs(run, min_repeats) == [(0, len(run), period)]
        assert detect_runs([1, 2, *run, 3], min_repeats) == [(2, len(run), period)]
        assert detect_runs([1, 2, *run[1:], 3], min_repeats) == []


def test_adversarial_sequences_for_hashing_and_seeding_match_brute_force():
    thue_morse = [i.bit_count() % 2 for i in range(2**11)]
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 2000:
        previous, fibonacci = fibonacci, fibonacci + previous
    for tokens in (
        thue_morse,
        thue_morse * 4,
        fibonacci,
        ([0] * 99 + [1]) * 5,
        [0] * 3000,
    ):
        assert detect_runs(tokens, 3) == reference_runs(tokens, 3)


def test_detects_run_of_million_identical_words_within_time_limit():
    start_time = time.monotonic()
    assert detect_runs([7] * 10**6) == [(0, 10**6, 1)]
    assert time.monotonic() - start_time < 20

import math
import random
from collections import Counter

import numpy as np
import pytest
from tallydock.llm.count_filter import build_filter, lookup_levels
from tallydock.llm.queries import ngram_scores


def reference_scores(
    training_texts: list[str], texts: list[str], order: int, novelty: float
) -> list[float]:
    """Return each text's log10 probability under a dictionary-based reference n-gram model with quantised counts."""

    def ngrams_by_position(text):
        tokens = ("", *text.split(), "")
        return [
            [tokens[end - n : end] for n in range(1, min(order, end) + 1)]
            for end in range(2, len(tokens) + 1)
        ]

    counts = Counter(
        ngram
        for text in training_texts
        for ngrams in ngrams_by_position(text)
        for ngram in ngrams
    )
    unigram_total = (
        sum(count + 0.5 for ngram, count in counts.items() if len(ngram) == 1) + 0.5
    )

    def quantised_count(ngram):
        upper_bound = 2 ** counts[ngram].bit_length()
        return math.sqrt(upper_bound / 2 * (upper_bound - 1))

    def probability(unigram, *higher_order_ngrams):
        prob = (quantised_count(unigram) + 0.5) / unigram_total
        for ngram in higher_order_ngrams:
            if context_count := quantised_count(ngram[:-1]):
                prob = (
                    quantised_count(ngram) + novelty * context_count**0.5 * prob
                ) / (context_count + novelty * context_count**0.5)
        return prob

    return [
        sum(math.log10(probability(*ngrams)) for ngrams in ngrams_by_position(text))
        for text in texts
    ]


def test_count_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = rng.zipf(1.8, len(keys))
    count_filter = build_filter(keys, counts)
    levels = np.array([int(count).bit_length() for count in counts])
    assert (lookup_levels(count_filter, keys) >= levels).all() and np.mean(
        lookup_levels(count_filter, keys) > levels
    ) < 0.02
    assert (
        np.mean(lookup_levels(count_filter, absent_keys) > 0) < 0.02
        and count_filter.nbytes <= 1.5 * levels.sum() + 8
    )

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from tallydock.llm import divergence
from tallydock.llm.count_trees import CountForest
from tallydock.llm.queries import source_divergence


def reference_audit(
    docs: list[tuple], min_documents: int, top_k: int = 50
) -> tuple[list[tuple], list[tuple]]:
    """Compute pairwise source distances and overrepresented terms from ``(text, lang, source)`` rows by brute force."""
    term_counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for text, lang, source in docs:
        terms = re.findall(
            rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        term_counts[lang or "", source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def smoothed_distribution(lang: str, counts: Counter) -> dict[bytes, int]:
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        total = sum(counts[term] + 5 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocabulary}

    def rank_by_value(group: tuple, values: dict[bytes, int]) -> list[tuple]:
        sorted_items = sorted(values, key=lambda item: (-values[item], item))
        return [
            (*group, item.decode(), values[item], rank)
            for rank, item in enumerate(sorted_items, start=1)
        ]

    distributions = {
        group: smoothed_distribution(group[0], counts)
        for group, counts in term_counts.items()
    }
    distances, top_terms = [], []
    for lang in list(doc_freqs):
        groups = [group for group in term_counts if group[0] == lang]
        baseline = smoothed_distribution(
            lang, sum((term_counts[group] for group in groups), Counter())
        )
        for group in groups:
            group_dist, other_groups = distributions[group], (
                other for other in groups if other != group
            )
            distances += rank_by_value(
                group,
                {
                    o[1].encode(): sum(
                        abs(group_dist[t] - distributions[o][t]) for t in baseline
                    )
                    for o in other_groups
                },
            )
            excess = {
                term: group_dist[term] - baseline[term]
                for term in baseline
                if term_counts[group][term]
            }
            top_terms += rank_by_value(
                group, {term: value for term, value in excess.items() if value > 0}
            )[:top_k]
    return sorted(distances), sorted(top_terms)


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("blocks", [(0, 0, 0), (0, 0, 1)])
def test_tile_source_pairs_are_independent_of_row_order(blocks):
    tile = {
        "lang": "en",
        "terms": 2,
        "segment": 0,
        "low_block": blocks[0],
        "high_block": blocks[-1],
    }
    groups = [
        tile
        | {
            "source": source,
            "source_no": source_no,
            "block": blocks[source_no],
            "total": total,
        }
        for source_no, (source, total) in enumerate([("a", 10), ("b", 0), ("c", 30)])
    ]
    leaves = pa.array(
        [[(0, 10)], None, [(1, 30)]],
        pa.list_(pa.struct({"leaf": pa.int64(), "count": pa.int64()})),
    )
    trees = pa.Table.from_pylist(groups).append_column("leaves", leaves)
    expected = [
        ("en", "a", "b", 500_000_000),
        ("en", "a", "c", 1_250_000_000),
        ("en", "b", "c", 750_000_000),
    ]
    for order in permutations(range(len(trees))):
        rows = divergence._compute_tile_distances(
            trees.take(list(order)), 2, 5
        ).to_pylist()
        assert sorted(tuple(row.values()) for row in rows) == (
            expected[1:] if blocks[-1] else expected
        )


def test_identical_subtrees_are_deduplicated_and_pair_costs_are_computed_once():
    counts = np.zeros((3, 2**16), np.int64)
    counts[0, ::2], counts[1, ::2], counts[2, 5] = 4, 4, 9
    forest, evaluated_pairs = CountForest(counts), []

    def abs_difference(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        evaluated_pairs.extend(zip(forest.leaf_counts[left], forest.leaf_counts[right]))
        return abs(forest.leaf_counts[left] - forest.leaf_counts[right])

    assert forest.node_count() <= 3 * 17
    assert forest.price(0, 2, abs_difference) == abs(counts[0] - counts[2]).sum()
    assert sorted(evaluated_pairs) == [(0, 0), (0, 9), (4, 0)]
    assert forest.price(0, 1, abs_difference) == 0

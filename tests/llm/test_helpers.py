import numpy as np
import pyarrow as pa

from tallydock.llm.batches import pieces
from tallydock.llm.sampling import collect_bounded_sample


def test_batch_slices_cover_all_rows_without_splitting_any():
    assert list(pieces(np.array([4, 4, 4, 30, 0, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(pieces(np.array([], int), 10)) == []


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        collect_bounded_sample(
            spark.range(0, 5000, 1, num_partitions), "id", 0.5, 100, "id"
        )
        for num_partitions in (1, 7)
    )
    assert len(first) == 100 and first == second

"""Shared entry point for running Python on the executors, for binary processing with no Spark built-in."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched, starmap

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import tallydock

# Pickle task functions by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(tallydock)

_BATCH_ROWS = 10_000
_BATCH_BYTES = 32 * 1024 * 1024


def flat_map(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    *,
    arguments: Sequence[str],
    keep: Sequence[str],
    returns: str,
    threads: int = 1,
) -> DataFrame:
    """Call ``func`` with each row's ``arguments`` columns and emit one row per tuple it yields.

    The result has the ``keep`` columns, which pass through in Arrow format, followed by those declared in
    ``returns``. Output batches are flushed by size, since small payloads can expand to large ones.
    For an I/O-bound function, set ``threads`` to run several calls concurrently in each task.
    """
    keep, arguments = list(keep), list(arguments)
    result_schema = StructType.fromDDL(returns)
    result_types = {
        field.name: to_arrow_type(field.dataType) for field in result_schema
    }

    def build_batch(
        input_batch: pa.RecordBatch, row_indices: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        passthrough_arrays = input_batch.select(keep).take(row_indices).columns
        result_arrays = [
            pa.array(values, dtype)
            for values, dtype in zip(zip(*results), result_types.values())
        ]
        return pa.RecordBatch.from_arrays(
            passthrough_arrays + result_arrays, names=keep + list(result_types)
        )

    def apply_func(arg_tuples: Iterable[tuple]) -> Iterator[Iterable[tuple]]:
        if threads == 1:
            yield from starmap(func, arg_tuples)
            return
        with ThreadPoolExecutor(threads) as pool:
            for chunk in batched(arg_tuples, threads):
                yield from pool.map(func, *zip(*chunk))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, results, buffered_bytes = [], [], 0
            arg_tuples = zip(*(batch[name].to_pylist() for name in arguments))
            for row_index, row_results in enumerate(apply_func(arg_tuples)):
                for result in row_results:
                    row_indices.append(row_index)
                    results.append(result)
                    buffered_bytes += sum(
                        len(value) for value in result if isinstance(value, bytes)
                    )
                    if len(results) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                        yield build_batch(batch, row_indices, results)
                        row_indices, results, buffered_bytes = [], [], 0
            if results:
                yield build_batch(batch, row_indices, results)

    input_df = df.select(*dict.fromkeys(keep + arguments))
    return input_df.mapInArrow(
        process_partition,
        StructType([input_df.schema[name] for name in keep] + result_schema.fields),
    )

"""Detect and collapse consecutive repetition, which is common in generated text, spam and broken scraper output.

A *run* is a maximal span of words in which each word equals the word one *period* earlier, using the smallest
such period. Each document is processed within its partition, so no shuffle is needed.
"""

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallydock.llm.batches import pieces
from tallydock.llm.minimizer_runs import find_runs
from tallydock.llm.words import dictionary_encode_words, text_or_empty

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = (
    "text string, runs array<struct<start: bigint, length: bigint, period: bigint>>"
)
_WORD_SPLIT_PATTERN = re.compile(rb"(\S+)")
# Texts are searched in chunks of about this size so that the working arrays fit in the CPU cache.
_CHUNK_BYTES = 2**20


def collapse_runs(
    docs: DataFrame, *, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Return ``doc_id``, ``text`` with each run collapsed to one period, and the detected ``runs`` per row.

    A run must span at least ``min_repeats`` periods and ``min_words`` words. Each has a zero-based ``start``, a
    ``length`` and a ``period``, all in words. Runs are sorted by start, then period. They may overlap or nest,
    and a word is removed if it falls after the first period of any run. Words are compared exactly. Retained
    words keep their leading whitespace, and a text without runs is unchanged.

    A null text is treated as empty. There is no limit on text length or period length. Duplicate rows are
    preserved, other columns are ignored, and an empty input returns no rows.
    """
    if min_repeats < 3:
        raise ValueError(
            "Minimizers are only sure to find runs of three periods or more"
        )

    def collapse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pieces(
                pc.binary_length(batch["text"]).to_numpy(), _CHUNK_BYTES
            ):
                doc_ids, texts = batch[chunk].columns
                runs = _find_runs_per_text(texts, min_repeats, min_words)
                yield pa.record_batch(
                    [doc_ids, _collapse_texts(texts, runs), runs],
                    ["doc_id", "text", "runs"],
                )

    input_df = docs.select("doc_id", text_or_empty().alias("text"))
    return input_df.mapInArrow(
        collapse_partition,
        StructType([input_df.schema["doc_id"], *StructType.fromDDL(_RESULT_SCHEMA)]),
    )


def _find_runs_per_text(
    texts: pa.Array, min_repeats: int, min_words: int
) -> pa.ListArray:
    word_ids, word_counts, _ = dictionary_encode_words(texts)
    longest_first = np.argsort(-word_counts, kind="stable")
    lengths = word_counts[longest_first]
    starts = np.cumsum(lengths) - lengths
    source_indices = np.repeat(
        (np.cumsum(word_counts) - word_counts)[longest_first] - starts, lengths
    ) + np.arange(len(word_ids))
    # Put the text index in the high 32 bits so that words never match across texts and no run crosses a text boundary.
    word_keys = np.repeat(longest_first << 32, lengths) | word_ids[source_indices]
    runs = find_runs(word_keys, lengths, min_repeats, min_words)

    text_indices = word_keys[runs[:, 0]] >> 32
    runs[:, 0] -= starts[np.argsort(longest_first)][text_indices]
    order = np.argsort(text_indices, kind="stable")
    offsets = np.searchsorted(text_indices[order], np.arange(len(texts) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(runs[order].T), _RUN_FIELDS)
    )


def _collapse_texts(texts: pa.Array, runs: pa.ListArray) -> pa.Array:
    has_runs = pc.greater(pc.list_value_length(runs), 0)
    collapsed = map(
        _remove_repeats, texts.filter(has_runs), runs.filter(has_runs).to_pylist()
    )
    return pc.replace_with_mask(texts, has_runs, pa.array(list(collapsed), texts.type))


def _remove_repeats(text: pa.Scalar, runs: list[dict]) -> str:
    """Remove the words after the first period of each run.

    The split alternates whitespace and words, so word n is part 2n + 1 and its leading whitespace is part 2n.
    """
    parts = _WORD_SPLIT_PATTERN.split(text.as_buffer().to_pybytes())
    keep_mask = np.ones(len(parts), bool)
    for run in runs:
        keep_mask[
            2 * (run["start"] + run["period"]) : 2 * (run["start"] + run["length"])
        ] = False
    return b"".join(compress(parts, keep_mask.tolist())).decode(errors="replace")

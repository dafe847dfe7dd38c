"""Tokenization helpers. Words are separated by ASCII whitespace: space, and tab through carriage return."""

from collections.abc import Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Same seed as Spark's xxhash64, so hashes computed in Python and SQL match.
_SEED = 42


def text_or_empty(column: str = "text") -> Column:
    """Return the column with nulls replaced by an empty string."""
    return F.coalesce(column, F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a non-null text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def tokenize_lowercase(utf8: bytes) -> list[bytes]:
    """Split UTF-8 text into words, lowercasing ASCII letters only."""
    return utf8.lower().split()


def hash_items(items: Iterable[bytes]) -> np.ndarray:
    """Return the unsigned XXH64 hash of each item."""
    return np.fromiter(map(xxh64_intdigest, items, repeat(_SEED)), np.uint64)


def dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize non-null texts and return the flattened word ids, the word count per text and the vocabulary."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(pc.binary_length(trimmed), 0), None, trimmed)
    )
    encoded = words.flatten().dictionary_encode()
    counts = pc.list_value_length(words).fill_null(0)
    return (
        encoded.indices.to_numpy().astype(np.int64),
        counts.to_numpy().astype(np.int64),
        encoded.dictionary,
    )

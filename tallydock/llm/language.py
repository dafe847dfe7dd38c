"""Language identification with a bidirectional byte-level recurrent network.

Each text is split into windows that are processed in parallel, so one very long document takes no more steps
than many short ones. The network predicts language probabilities for every byte. These are pooled per window and
averaged over a document's windows, so the result approximates the fraction of its text in each language.
"""

import math
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.llm.batches import pieces, runs
from tallydock.llm.byte_gru import PAD_TOKEN, Adam, Network
from tallydock.llm.sampling import sample_rows, hash_to_uniform
from tallydock.runtime.scratch import materialize
from tallydock.runtime.tasks import flat_map

UNDETERMINED = "und"

_WINDOW_BYTES = 64
# Predictions for adjacent bytes are correlated, so this many bytes count as one independent prediction.
_BYTES_PER_PREDICTION = 16
# Windows per batch: large enough to amortize NumPy overhead, small enough for one step's arrays to fit in cache.
_INFERENCE_BATCH_SIZE = 768
_CHUNK_BYTES = 2**20
_TRAINING_BATCH_SIZE = 96
_STEPS_PER_PARTITION = 2000
_LEARNING_RATE = 0.03


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels in class order. ``network`` is None if there are no languages."""

    languages: tuple[str, ...]
    network: Network | None


def fit_language_model(
    docs: DataFrame,
    *,
    max_documents: int = 1_000,
    units: int | None = None,
    steps: int = 300,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, skipping rows with a null language or no letters.

    Training uses a sample of at most ``max_documents``, balanced across languages where there is enough data,
    and every window of each sampled document, regardless of length. Windows are oversampled until the languages
    are balanced and there are at least ``steps`` batches. They are streamed, so memory use is bounded.
    ``units`` is the hidden state size per direction: 8 by default, and larger for more than four languages.

    Training is deterministic for the same rows. Duplicate rows count separately, and other columns are ignored.
    """
    labelled_df = docs.where(F.col("lang").isNotNull() & _has_letter())
    doc_counts = dict(labelled_df.groupBy("lang").count().take(max_documents + 1))
    if len(doc_counts) > max_documents:
        raise ValueError(
            f"There are more languages than max_documents={max_documents} can hold"
        )
    if not doc_counts:
        return LanguageModel((), None)
    fraction = _lookup_by_language(
        {
            lang: max_documents / len(doc_counts) / count
            for lang, count in doc_counts.items()
        }
    )
    sample_df = sample_rows(
        labelled_df.select("doc_id", "lang", F.col("text").cast("binary")),
        "doc_id",
        fraction,
        max_documents,
    )
    exploded_df = flat_map(
        sample_df,
        _iter_windows,
        arguments=["text"],
        keep=["doc_id", "lang"],
        returns="start bigint, bytes binary",
    )
    windows_df = materialize(exploded_df, "training-windows")
    window_counts = dict(windows_df.groupBy("lang").count().collect())
    if not window_counts:
        return LanguageModel((), None)

    languages = tuple(sorted(window_counts))
    target_count = max(
        *window_counts.values(), steps * _TRAINING_BATCH_SIZE / len(window_counts)
    )
    repeats = F.floor(
        target_count / _lookup_by_language(window_counts)
        + hash_to_uniform(F.struct("doc_id", "start"), "repeat")
    )
    label = _lookup_by_language(
        {lang: index for index, lang in enumerate(languages)}
    ).alias("label")
    training_df = windows_df.withColumn(
        "turn", F.explode(F.sequence(F.lit(1), repeats))
    )
    training_df = training_df.select(
        F.xxhash64("doc_id", "start", "turn").alias("place"), label, "bytes"
    )
    units = units or 4 * max(2, math.ceil(math.sqrt(len(languages))))
    return LanguageModel(languages, _train_network(training_df, len(languages), units))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for each row, using the full ``text``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Duplicate rows are preserved; other columns are ignored.
    """
    return docs.select("doc_id", _predict_language(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in ``languages`` (default: all in the model) with a score of at least ``min_score``.

    Rows are returned unchanged. If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(_has_letter())
    prediction = _predict_language(model)
    allowed_languages = list(model.languages if languages is None else languages)
    return docs.where(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def detect_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Split each text where the most likely language changes, returning ``doc_id, start, end, lang_pred``.

    Offsets are zero-based code point positions, and ``end`` is exclusive. ``und`` texts produce no spans.
    """

    @F.arrow_udf("array<struct<start: bigint, end: bigint, lang_pred: string>>")
    def detect_spans(texts: pa.Array) -> pa.Array:
        span_type = pa.struct(
            {"start": pa.int64(), "end": pa.int64(), "lang_pred": pa.string()}
        )
        return pa.array(
            [
                spans
                for chunk in _iter_text_chunks(texts)
                for spans in _predict_spans(model, chunk)
            ],
            pa.list_(span_type),
        )

    return docs.select("doc_id", F.inline(detect_spans(_prepare_model_input(model))))


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _prepare_model_input(model: LanguageModel) -> Column:
    return (
        F.when(_has_letter() & F.lit(bool(model.languages)), F.col("text"))
        .otherwise("")
        .cast("binary")
    )


def _predict_language(model: LanguageModel) -> Column:
    class_names = pa.array([UNDETERMINED, *model.languages])

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        scores = np.concatenate(
            [_pool_probabilities(model, chunk) for chunk in _iter_text_chunks(texts)]
        )
        # Prepend a zero column for UNDETERMINED. It is the argmax only for skipped texts, whose scores are all zero.
        scores = np.pad(scores, ((0, 0), (1, 0)))
        return pa.StructArray.from_arrays(
            [class_names.take(scores.argmax(1)), scores.max(1)], ["lang_pred", "score"]
        )

    return predict(_prepare_model_input(model))


def _iter_text_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    sizes = np.fromiter((len(text.as_buffer()) for text in texts), np.int64)
    return (
        texts[chunk_slice].to_pylist() for chunk_slice in pieces(sizes, _CHUNK_BYTES)
    )


def _encode_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return an ASCII-lowercased token matrix with one column per window, and the text index of each window."""
    window_counts = np.array(
        [-(-len(text) // _WINDOW_BYTES) for text in texts], np.int64
    )
    tokens = np.full(window_counts.sum() * _WINDOW_BYTES, PAD_TOKEN, np.int16)
    for text, start in zip(
        texts, (np.cumsum(window_counts) - window_counts) * _WINDOW_BYTES
    ):
        tokens[start : start + len(text)] = np.frombuffer(text.lower(), np.uint8)
    return tokens.reshape(-1, _WINDOW_BYTES).T, np.repeat(
        np.arange(len(texts)), window_counts
    )


def _read(
    model: LanguageModel, windows: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    for start in range(0, windows.shape[1], _INFERENCE_BATCH_SIZE):
        batch_slice = slice(start, start + _INFERENCE_BATCH_SIZE)
        yield batch_slice, model.network.probabilities(
            np.ascontiguousarray(windows[:, batch_slice], np.intp)
        )


def _pool_probabilities(model: LanguageModel, texts: Sequence[bytes]) -> np.ndarray:
    windows, text_indices = _encode_windows(texts)
    text_sums = np.zeros((len(texts), len(model.languages)))
    for batch_slice, probabilities in _read(model, windows):
        window_sums = probabilities.sum(1).astype(np.float64)
        byte_counts = window_sums.sum(0)
        sharpened = (window_sums / byte_counts) ** np.maximum(
            byte_counts / _BYTES_PER_PREDICTION, 1
        )
        np.add.at(
            text_sums,
            text_indices[batch_slice],
            (sharpened / sharpened.sum(0) * byte_counts).T,
        )
    return text_sums / np.maximum(text_sums.sum(1, keepdims=True), 1e-9)


def _predict_spans(
    model: LanguageModel, texts: Sequence[bytes]
) -> Iterator[list[tuple]]:
    windows, text_indices = _encode_windows(texts)
    labels = np.zeros(windows.shape[::-1], np.int32)
    for batch_slice, probabilities in _read(model, windows):
        labels[batch_slice] = probabilities.argmax(0).T
    for text, first_window in zip(
        texts, np.searchsorted(text_indices, range(len(texts)))
    ):
        is_char_start = np.frombuffer(text, np.uint8) >> 6 != 0b10
        char_labels = labels[first_window:].ravel()[: len(text)][is_char_start]
        yield [
            (run.start, run.stop, model.languages[char_labels[run.start]])
            for run in runs(char_labels)
        ]


def _lookup_by_language(values: dict[str, float]) -> Column:
    return F.create_map(*(F.lit(item) for pair in values.items() for item in pair))[
        F.col("lang")
    ]


def _iter_windows(text: bytes) -> Iterator[tuple[int, bytes]]:
    return (
        (start, text[start : start + _WINDOW_BYTES])
        for start in range(0, len(text), _WINDOW_BYTES)
    )


def _train_network(training_df: DataFrame, num_classes: int, units: int) -> Network:
    """Train for one epoch in random ``place`` order, streaming one partition at a time to the driver."""
    rng = np.random.default_rng(0)
    steps = math.ceil(training_df.count() / _TRAINING_BATCH_SIZE)
    network = Network.untrained(num_classes, units, rng)
    optimiser = Adam(network.parameters)
    positions = np.arange(_WINDOW_BYTES)[:, None]
    sort_columns = training_df.columns
    sorted_df = training_df.repartitionByRange(
        math.ceil(steps / _STEPS_PER_PARTITION), *sort_columns
    ).sortWithinPartitions(*sort_columns)
    for step, batch in enumerate(
        batched(sorted_df.toLocalIterator(), _TRAINING_BATCH_SIZE)
    ):
        _, labels, texts = zip(*batch)
        windows = _encode_windows(texts)[0]
        indices = np.arange(len(batch))
        # Swap suffixes between pairs for about a third of the windows, so the network learns language boundaries.
        cut_points = rng.integers(1, 3 * _WINDOW_BYTES, len(batch))[
            np.minimum(indices, indices[::-1])
        ]
        source_indices = np.where(positions < cut_points, indices, indices[::-1])
        gradients = network.gradients(
            windows[positions, source_indices], np.array(labels)[source_indices]
        )
        optimiser.step(gradients, _LEARNING_RATE * (1 - step / steps))
    return network

"""Run streaming queries so that each micro-batch is written to the output tables exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallydock.runtime.scratch import discarding_scratch, materialize
from tallydock.sinks.store import Commit, TableStore


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size options. By default, a stream processes all available input and then stops."""

    # Processing-time trigger interval, such as "5 minutes". If set, the stream keeps running.
    every: str | None = None
    # Approximate maximum input size per micro-batch when processing a table's backlog.
    max_batch_bytes: int = 2**38


DEFAULT_STREAM_OPTIONS = Pace()


def run_stream(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[DataFrame, Commit], None],
    options: Pace,
) -> None:
    """Call ``process_batch(batch_df, commit)`` for each micro-batch, and publish its writes as one commit.

    Checkpoints are stored in ``<root>/_streams/<name>``. After a restart, Spark replays the last batch;
    it is skipped if its commit was already published.
    """

    def process_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        commit_label = f"{name}_{batch_id}"
        if not store.has_commit(commit_label):
            with discarding_scratch(store.spark), store.commit(commit_label) as commit:
                process_batch(batch_df, commit)

    _run_query(stream_df, store, name, process_idempotently, options)


def run_listing_stream(
    listings_df: DataFrame,
    store: TableStore,
    name: str,
    process_listing: Callable[[DataFrame], None],
    options: Pace,
) -> None:
    """Materialize each `read_listing_stream` batch and pass it to ``process_listing``, which commits any new data."""

    def materialize_and_process(listing_df: DataFrame, batch_id: int) -> None:
        with discarding_scratch(store.spark):
            process_listing(materialize(listing_df, "listing"))

    _run_query(listings_df, store, name, materialize_and_process, options)


def _run_query(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    options: Pace,
) -> None:
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{store.root}/_streams/{name}"
    )
    query = writer.foreachBatch(process_batch).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

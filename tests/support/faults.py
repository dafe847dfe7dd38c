"""Fault injection helpers that fail a job immediately before or after a commit is published."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tallydock.sinks.store import TableStore


@contextmanager
def stopped_before_publishing(label: str = "run"):
    """Inject and expect a job failure after the labelled commit finishes all writes but before it is published."""
    original_commit = TableStore.commit

    @contextmanager
    def failing_commit(store, commit_label="run"):
        with original_commit(store, commit_label) as transaction:
            yield transaction
            transaction.wait()
            if commit_label == label:
                raise RuntimeError("stopped for the test")

    with patch.object(TableStore, "commit", failing_commit), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


@contextmanager
def stopped_after_publishing(label: str):
    """Inject and expect a stream failure after the labelled commit is published but before progress is checkpointed."""
    original_commit = TableStore.commit

    @contextmanager
    def failing_commit(store, commit_label="run"):
        with original_commit(store, commit_label) as transaction:
            yield transaction
        if commit_label == label:
            raise RuntimeError("stopped for the test")

    with patch.object(TableStore, "commit", failing_commit), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield

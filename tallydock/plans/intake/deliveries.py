"""Delivery state across intake runs: which copies have succeeded, and which file is stored at each target."""

from collections.abc import Sequence
from concurrent.futures import Future
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallydock.operators import delivery
from tallydock.operators.joins import semi_join_recent
from tallydock.runtime.scratch import materialize
from tallydock.sinks.keyed_log import KeyedLog
from tallydock.sinks.store import Commit, TableStore


class Manifest(NamedTuple):
    """One run's copies, as an immediately available scratch table and as a future for the persisted rows."""

    rows: DataFrame
    stored: Future[DataFrame]


class DeliveryLog:
    """One run's view of a manifest table and of ``winners_log``, which holds one manifest row per target.

    From earlier runs it reads only the copies of the given materialized ``files`` and the winning rows of their
    targets, so the shuffle size does not grow with the history.
    """

    def __init__(
        self,
        store: TableStore,
        manifest_table: str,
        winners_log: KeyedLog,
        files: DataFrame,
        file_key: Sequence[str],
    ):
        self._store = store
        self._manifest = manifest_table
        self._winners = winners_log
        self._file_key = list(file_key)
        self.settled = delivery.get_successful_copies(
            store.read(manifest_table, f"{winners_log.schema}, status string")
        )
        if store.has(manifest_table):
            self.settled = materialize(
                semi_join_recent(self.settled, files, file_key[0]), "settled-copies"
            )

    def deliver(
        self,
        out: Commit,
        copies: DataFrame,
        payloads: DataFrame,
        copy_key: list[str],
        precedence: Sequence[str] = (),
    ) -> Manifest:
        """Write and record the copies that no earlier run has completed; see `delivery.deliver`."""
        pending_copies, current_winners = copies, None
        if self._store.has(self._manifest):
            pending_copies = copies.join(self.settled, copy_key, "anti").select(
                copies.columns
            )
            current_winners = self._winners.lookup(self._store, pending_copies)
        result = delivery.deliver(
            pending_copies,
            payloads,
            self._file_key,
            f"{self._store.root}/files",
            current_winners,
            precedence,
        )
        out.meanwhile(lambda: self._winners.add(out, result.winners))
        out.append(delivery.UNFILED_TABLE, result.unfiled)
        return Manifest(result.manifest, out.append(self._manifest, result.manifest))

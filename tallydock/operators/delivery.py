"""Execute planned file copies. A *copy* writes one file to a ``destination`` and ``target_name``.

When several files share a target, the one with the highest key wins. Winners from previous runs are included
in conflict resolution, so a retried copy never overwrites newer data with older data.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.payloads import build_fingerprint_columns
from tallydock.operators.joins import fetch_payloads, skew_join
from tallydock.runtime.scratch import materialize
from tallydock.runtime.sizing import repartition_if_small
from tallydock.sinks.files import safe_file_path, write_files
from tallydock.sinks.store import TableStore

TARGET_KEY = ["destination", "target_name"]

DELIVERED = "delivered"
SUPERSEDED = "superseded"
FAILED = "failed"

# Fallback table for deliveries whose names are not valid file names, such as names longer than 255 bytes.
UNFILED_TABLE = "unfiled_deliveries"
_UNFILED_SCHEMA = "destination string, target_name string, payload binary, payload_file string, delivered_at timestamp"


class DeliveryResult(NamedTuple):
    """The result of a run: all copies, those delivered to their target, and those that cannot be stored as files."""

    manifest: DataFrame
    winners: DataFrame
    unfiled: DataFrame


def deliver(
    copies: DataFrame,
    payloads: DataFrame,
    file_key: Sequence[str],
    root: str,
    previous_winners: DataFrame | None = None,
    precedence: Sequence[str] = (),
) -> DeliveryResult:
    """Write the copies under ``root``, skipping any superseded by the ``previous_winners`` of their targets.

    The manifest adds ``kept``, the fingerprint (see `build_fingerprint_columns`), ``status``, ``error``, and the
    payload location: ``stored_path`` or ``stored_table``. Conflicts are resolved on metadata alone, by the
    ``precedence`` columns and then the file key, so the outcome is independent of task order and payloads are
    joined last and read once. ``payloads`` is a materialized table with the file key and ``payload``; if it has
    a ``payload_file`` column, it must also include the fingerprint columns.
    """
    plan = materialize(
        _with_kept_flag(copies, [*precedence, *file_key], previous_winners), "copies"
    )
    default_columns = {
        "payload_file": F.lit(None).cast("string"),
        **build_fingerprint_columns(),
    }
    provided_columns = [
        column for column in ("payload", *default_columns) if column in payloads.columns
    ]
    loaded = fetch_payloads(
        repartition_if_small(
            payloads.select(*file_key, *provided_columns), file_key[0]
        ),
        plan,
        file_key,
    )
    loaded = loaded.withColumns(
        {
            name: value
            for name, value in default_columns.items()
            if name not in provided_columns
        }
    )

    is_winner = F.col("kept")
    path = F.col("stored_path")
    loaded = loaded.withColumn(
        "stored_path", F.when(is_winner, safe_file_path(*map(F.col, TARGET_KEY)))
    )
    loaded = loaded.withColumn(
        "unfiled",
        F.when(is_winner & path.isNull(), F.struct("payload", "payload_file")),
    )
    written = materialize(write_files(loaded, root), "written")

    error = F.col("error")
    result_columns = {
        "status": F.when(error.isNotNull(), FAILED)
        .when(is_winner, DELIVERED)
        .otherwise(SUPERSEDED),
        "stored_path": F.when(error.isNull(), path),
        "stored_table": F.when(is_winner & path.isNull(), UNFILED_TABLE),
    }
    unfiled = written.dropna(subset="unfiled").select(
        *TARGET_KEY, "unfiled.*", F.current_timestamp().alias("delivered_at")
    )
    written = written.drop("unfiled")
    return DeliveryResult(
        _propagate_write_errors(written).withColumns(result_columns),
        written.where(is_winner & error.isNull()),
        unfiled,
    )


def get_successful_copies(manifest: DataFrame) -> DataFrame:
    """Return the copies that were delivered, or superseded by a newer file delivered to the same target."""
    return manifest.where(F.col("status") != FAILED)


def get_failed_copies(manifest: DataFrame) -> DataFrame:
    """Return the copies whose target could not be written."""
    return manifest.where(F.col("status") == FAILED)


def read_unfiled_deliveries(store: TableStore) -> DataFrame:
    """Return the latest payload of each delivery in the fallback table, keyed by full destination and target name."""
    latest = F.max_by(F.struct("payload", "payload_file"), "delivered_at").alias(
        "latest"
    )
    return (
        store.read(UNFILED_TABLE, _UNFILED_SCHEMA)
        .groupBy(TARGET_KEY)
        .agg(latest)
        .select(*TARGET_KEY, "latest.*")
    )


def _with_kept_flag(
    copies: DataFrame, rank_columns: Sequence[str], previous_winners: DataFrame | None
) -> DataFrame:
    rank_key = F.struct(*rank_columns)
    candidates = copies.select(*TARGET_KEY, *rank_columns)
    if previous_winners is not None:
        candidates = candidates.union(previous_winners.select(candidates.columns))
    winners = candidates.groupBy(TARGET_KEY).agg(F.max(rank_key).alias("winner"))
    return skew_join(copies, winners, TARGET_KEY).select(
        *copies.columns, (rank_key == F.col("winner")).alias("kept")
    )


def _propagate_write_errors(written: DataFrame) -> DataFrame:
    """Propagate a winning file's write error to the copies it superseded, so that all of them are retried."""
    failed_writes = written.dropna(subset="error")
    if failed_writes.isEmpty():
        return written
    target_errors = failed_writes.groupBy(TARGET_KEY).agg(
        F.min("error").alias("blocked")
    )
    error = F.when(F.col("kept"), F.col("error")).otherwise(F.col("blocked"))
    return (
        skew_join(written, target_errors, TARGET_KEY, "left")
        .withColumn("error", error)
        .select(written.columns)
    )

"""Column expressions for metadata about binary file contents."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def build_fingerprint_columns(payload: Column | str = "payload") -> dict[str, Column]:
    """Return the ``size_bytes`` and ``sha256`` columns for a binary payload."""
    return {
        "size_bytes": F.octet_length(payload).cast("bigint"),
        "sha256": F.sha2(payload, 256),
    }

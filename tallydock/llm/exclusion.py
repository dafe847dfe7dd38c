"""Exclude and deduplicate documents by ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.runtime.scratch import materialize
from tallydock.runtime.sizing import with_join_hint


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``doc_id``. A small ID set is broadcast to avoid shuffling the text."""
    ids = materialize(excluded.select("doc_id"), "unwanted-ids")
    return docs.join(with_join_hint(ids), docs["doc_id"] == ids["doc_id"], "anti")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the first row per ``doc_id``, ordered by ``text`` (nulls last) and then by the row's JSON representation.

    The IDs are checked first, so the text is only shuffled if there are duplicates.
    """
    if docs.groupBy("doc_id").count().where(F.col("count") > 1).isEmpty():
        return docs
    rows = docs.select(F.struct("*").alias("row"))
    first_row = F.min_by(
        "row", F.struct(F.isnull("row.text"), "row.text", F.to_json("row"))
    ).alias("first")
    return rows.groupBy("row.doc_id").agg(first_row).select("first.*")

"""Read a filesystem folder of ``.eml`` files into a DataFrame of messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.text import extract_or_null
from tallydock.operators.joins import anti_join_history
from tallydock.runtime.scratch import materialize
from tallydock.sources.folders import (
    has_no_problem,
    select_scan_problems,
    read_listed_files,
)

_MIN_MESSAGE_ID = -(2**63)


def message_id(file_name: Column) -> Column:
    """Parse the numeric ID from a file name like ``17.eml``. Any other name is hashed to a negative ID."""
    numeric_id = extract_or_null(file_name, r"^(0|-?[1-9][0-9]*)\.eml\z").try_cast(
        "bigint"
    )
    return F.coalesce(numeric_id, F.xxhash64(file_name).bitwiseOR(_MIN_MESSAGE_ID))


def read_new_messages(
    listing_df: DataFrame, processed_df: DataFrame, root: str, keep_in: str
) -> tuple[DataFrame, DataFrame]:
    """Return messages in a materialized listing whose ``message_id`` is not in ``processed_df``, and any scan problems.

    A message's content is stored inline in ``raw_message`` or in a ``payload_file`` under ``keep_in``.
    """
    eml_files_df = listing_df.where(F.col("file_name").ilike("%.eml")).withColumn(
        "message_id", message_id(F.col("file_name"))
    )
    unprocessed_df = materialize(
        anti_join_history(eml_files_df, processed_df, ["message_id"]), "unhandled"
    )
    contents_df = materialize(
        read_listed_files(unprocessed_df, root, keep_in), "messages"
    )
    messages_df = contents_df.where(has_no_problem()).select(
        "message_id", F.col("payload").alias("raw_message"), "payload_file"
    )
    return messages_df, select_scan_problems(listing_df, contents_df)

"""Read the per-provider ledgers, which list the names of files that have already been ingested."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.text import trimmed, trim_to_null

ENTRY_KEY = ["provider", "entry_name"]


def read_ledger_files(files_df: DataFrame) -> DataFrame:
    """Parse files of ``name[,checksum]`` lines into ``(provider, entry_name, checksum, line_count)``.

    Each provider's lines are ordered by file arrival, then line number. A name's checksum comes from its last line.
    """
    text = F.make_valid_utf8(F.col("payload").cast("string"))
    lines_df = files_df.select(
        F.col("folder").alias("provider"),
        "file_id",
        F.posexplode(F.split(text, "\n")).alias("line_no", "line"),
    )
    name, checksum = (
        F.split_part("line", F.lit(","), F.lit(field_no)) for field_no in (1, 2)
    )
    return (
        lines_df.withColumn("entry_name", trimmed(name))
        .where(F.col("entry_name") != "")
        .groupBy(ENTRY_KEY)
        .agg(
            F.max_by(trim_to_null(checksum), F.struct("file_id", "line_no")).alias(
                "checksum"
            ),
            F.count("*").alias("line_count"),
        )
    )

"""Store pages as WARC files, with an index for looking up records by URL, site or domain without a full scan."""

import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm.capture_index import (
    CAPTURES_SCHEMA,
    DIRECTORY_SCHEMA,
    find_captures,
    write_index_blocks,
)
from tallydock.llm.http_messages import page_markup
from tallydock.llm.member_files import (
    iter_gzip_members,
    new_file,
    find_next_member_offset,
    read_range,
)
from tallydock.llm.urls import surt_key
from tallydock.llm.warc_records import parse_page_identity, decode_page, encode_page
from tallydock.llm.words import text_or_empty
from tallydock.operators.joins import skew_join
from tallydock.runtime.filesystem import SharedFolder
from tallydock.runtime.scratch import materialize
from tallydock.runtime.sizing import with_join_hint, get_shuffle_partitions
from tallydock.runtime.tasks import flat_map
from tallydock.sinks.store import TableStore

_RECORDS_SCHEMA = """page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint,
    payload_digest string, charset string, payload binary"""
_RECORD_TYPES = [
    pa.int64(),
    pa.string(),
    pa.string(),
    pa.int64(),
    pa.int64(),
    pa.string(),
    pa.string(),
    pa.binary(),
]
_SCAN_RESULT_SCHEMA = (
    "page_id bigint, url string, offset bigint, length bigint, fault string"
)
# Requested records that start in the same file chunk of this size are fetched with a single range read.
_READ_BYTES = 2**20
_MAX_UNICODE_CHAR = "\U0010ffff"


class WebArchive:
    """A WARC archive stored under ``root``, which defaults to a new folder in the checkpoint directory.

    ``records/`` holds the WARC files and ``blocks/`` the index. The block directory is committed last and is the
    source of truth for which files belong to the archive, so partial runs and task retries have no visible effect.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self._store = TableStore(spark, root)
        self._folder = SharedFolder(self._store.root)

    def write(
        self,
        pages: DataFrame,
        *,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        block_lines: int = 1_000,
    ) -> None:
        """Overwrite the archive with one record per row, using the UTF-8 ``html`` as the payload (empty if null).

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is written as
        a response and the rest as revisits. Duplicate rows produce duplicate records, and rows with a null id are
        dropped. A null ``url`` is recorded as ``about:blank``. Other columns are ignored.
        """
        date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )
        payload = text_or_empty("html").cast("binary").alias("payload")
        pages = pages.select(
            F.col("page_id").cast("bigint"),
            "url",
            surt_key(F.col("url")).alias("key"),
            payload,
        )
        pages = pages.where(F.col("page_id").isNotNull()).withColumn(
            "content", F.unhex(F.sha2("payload", 256))
        )
        canonical_ids = pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
            "content"
        )
        canonical_ids = canonical_ids.agg(
            F.min("page_id").alias("first_id"), F.count("*").alias("copies")
        )
        canonical_ids = materialize(
            canonical_ids.where(F.col("copies") > 1).drop("copies"), "repeated-payloads"
        )
        pages = skew_join(pages, with_join_hint(canonical_ids), "content", "left")
        pages = pages.select(
            "key",
            "page_id",
            "url",
            "payload",
            F.nullif("first_id", "page_id").alias("refers_to"),
        )
        captures = materialize(
            pages.mapInArrow(
                partial(_write_records, self._folder, date), CAPTURES_SCHEMA
            ),
            "captures",
        )
        with self._store.commit() as commit:
            commit.replace(
                "directory", write_index_blocks(captures, self._folder, block_lines)
            )

    def index_files(self, subfolder: str, *, block_lines: int = 1_000) -> DataFrame:
        """Rebuild the index from a crawler's ``.warc.gz`` files in a subfolder of the root.

        The files are read once and not modified. Responses and revisits are indexed, with a hash of the record id
        as ``page_id``. After a corrupt record, or a gzip member that is not exactly one record, indexing resumes at
        the next valid record. Returns the start of each skipped range as ``file``, ``offset`` and ``fault``.
        """
        root = self._store.root
        reader = self._store.spark.read.options(
            pathGlobFilter="*.warc.gz", recursiveFileLookup=True
        )
        files = reader.load(f"{root}/{subfolder}", "binaryFile")
        files = files.select(F.substr("path", F.lit(len(root) + 2)).alias("file"))
        scanned = flat_map(
            files,
            partial(_scan_warc_file, self._folder),
            arguments=["file"],
            keep=["file"],
            returns=_SCAN_RESULT_SCHEMA,
        )
        scanned = materialize(
            scanned.withColumn("key", surt_key(F.col("url"))), "captures"
        )
        is_valid = F.isnull("fault")
        with self._store.commit() as commit:
            commit.replace(
                "directory",
                write_index_blocks(scanned.where(is_valid), self._folder, block_lines),
            )
            errors = commit.replace(
                "faults", scanned.where(~is_valid).select("file", "offset", "fault")
            )
        return errors.result()

    @property
    def directory(self) -> DataFrame:
        """The block directory, with one row per index block."""
        return self._store.read("directory", DIRECTORY_SCHEMA)

    def captures_of(self, urls: DataFrame) -> DataFrame:
        """Look up the record locations of each ``url`` as ``key, page_id, file, offset, length``. See `surt_key`."""
        key = surt_key(F.col("url"))
        return find_captures(
            self.directory,
            self._folder,
            urls.select(key.alias("low"), key.alias("high")),
        )

    def captures_under(self, prefix: str = "") -> DataFrame:
        """Look up record locations by key prefix, such as ``org,example,news)/2024/``. Returns all by default."""
        bounds = F.lit(prefix).alias("low"), F.lit(
            prefix + 2 * _MAX_UNICODE_CHAR
        ).alias("high")
        return find_captures(
            self.directory,
            self._folder,
            self._store.spark.range(0, 1, 1, 1).select(*bounds),
        )

    def read(self, captures: DataFrame, *, with_payload: bool = True) -> DataFrame:
        """Read the records at the given locations as `WarcRecord` columns. The ``payload`` of a revisit is null."""
        locations = captures.select(
            "file",
            F.floor(F.col("offset") / _READ_BYTES).alias("stretch"),
            "offset",
            "length",
        )
        # Set the partition count explicitly: these rows are tiny compared with the records they fetch.
        locations = locations.repartition(
            get_shuffle_partitions(locations), "file", "stretch"
        ).sortWithinPartitions("file", "offset")
        records = locations.mapInArrow(
            partial(_read_records, self._folder, with_payload), _RECORDS_SCHEMA
        )
        return records if with_payload else records.drop("payload")

    def pages(self) -> DataFrame:
        """Return all pages as ``page_id``, ``url`` and ``html``, with revisits resolved to their payloads.

        A revisit without ``refers_to`` is matched to a response by digest. If none matches, ``html`` is null.
        """

        @F.arrow_udf("string")
        def decode_html(payloads: pa.Array, charsets: pa.Array) -> pa.Array:
            return pa.array(
                map(page_markup, payloads.to_pylist(), charsets.to_pylist()),
                pa.string(),
            )

        records = materialize(self.read(self.captures_under()), "records")
        is_response = F.col("record_type") == "response"
        responses = records.where(is_response).withColumnRenamed("page_id", "holder")
        canonical_ids = responses.groupBy("payload_digest").agg(
            F.min("holder").alias("first_id")
        )
        response_id = F.coalesce(
            F.when(is_response, F.col("page_id")), "refers_to", "first_id"
        ).alias("holder")
        page_refs = skew_join(records, canonical_ids, "payload_digest", "left").select(
            "page_id", "url", response_id, "payload_digest"
        )
        join_keys = ["holder", "payload_digest"]
        decoded = responses.dropDuplicates(join_keys).select(
            *join_keys, decode_html("payload", "charset").alias("html")
        )
        return skew_join(page_refs, decoded.hint("merge"), join_keys, "left").select(
            "page_id", "url", "html"
        )


def _scan_warc_file(folder: SharedFolder, name: str) -> Iterator[tuple]:
    offset, error_reported = 0, False
    while offset is not None:
        try:
            for member in iter_gzip_members(folder, name, offset):
                if id_and_url := parse_page_identity(member.beginning, member.size):
                    yield *id_and_url, offset, member.length, None
                offset, error_reported = offset + member.length, False
            return
        except (EOFError, ValueError, zlib.error) as error:
            if not error_reported:
                yield None, None, offset, None, str(error)
            offset, error_reported = find_next_member_offset(folder, name, offset), True


def _write_records(
    folder: SharedFolder, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    with new_file(folder, "records", ".warc.gz") as (name, stream):
        for batch in chain([first_batch], batches):
            offsets, lengths = [], []
            for row in zip(*batch.drop_columns("key").columns):
                offsets.append(stream.tell())
                lengths.append(
                    stream.write(encode_page(*(value.as_py() for value in row), date))
                )
            locations = {
                "file": pa.repeat(name, len(batch)),
                "offset": offsets,
                "length": lengths,
            }
            yield pa.record_batch(
                {"key": batch["key"], "page_id": batch["page_id"], **locations}
            )


def _read_records(
    folder: SharedFolder, with_payload: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    locations = chain.from_iterable(
        zip(*batch.to_pydict().values()) for batch in batches
    )
    for (name, _), chunk_locations in groupby(locations, lambda location: location[:2]):
        spans = [(offset, offset + length) for _, _, offset, length in chunk_locations]
        base_offset = spans[0][0]
        data = read_range(folder, name, base_offset, spans[-1][1] - base_offset)
        records = (
            decode_page(data[start - base_offset : stop - base_offset])
            for start, stop in spans
        )
        records = [
            record if with_payload else record._replace(payload=None)
            for record in records
        ]
        yield pa.record_batch(
            list(map(pa.array, zip(*records), _RECORD_TYPES)), list(records[0]._fields)
        )

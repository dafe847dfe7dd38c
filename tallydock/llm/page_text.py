"""Main text extraction that removes boilerplate by diffing each web page against its neighbours on the same host.

Pages with similar paths on a host share a template. Each host's pages are therefore sorted by path, each page's
lines are aligned with those of its nearest pages, and the shared lines are removed. If a host mixes templates
under one path, they are distinguished by their last line and sorted separately.

Diffing alone is not enough: comments and adverts vary between pages, two articles may quote the same paragraph,
and a host may have only one page. `article_lines` handles these cases using the markup around the template slots.
"""

import zlib
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.llm.alignment import find_lcs_indices
from tallydock.llm.article_lines import select_main_lines
from tallydock.llm.html_lines import read_lines
from tallydock.llm.ordering import with_cumulative_offset
from tallydock.llm.urls import extract_host, extract_path
from tallydock.llm.words import text_or_empty
from tallydock.operators.joins import skew_join
from tallydock.runtime.scratch import materialize

# Number of pages on each side that a page is compared with.
_NEIGHBOUR_RADIUS = 2
# Neighbours are found within buckets of this many pages, so a large host does not cause partition skew.
_PAGES_PER_BUCKET = 64


def extract_main_text(pages: DataFrame, *, use_markup: bool = True) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``shared_lines`` (the number of lines removed by diffing) per row.

    ``text`` has one line per block of the article. It is empty if no lines remain or ``html`` is null.
    Identical pages on a host are treated as one page and get the same text. A page whose ``url`` has no host
    has no neighbours. Duplicate rows are preserved and other columns are ignored. If ``use_markup`` is false,
    only diffing is applied. Pages are never truncated, and an empty input returns no rows.
    """
    html = F.make_valid_utf8(text_or_empty("html"))
    host = extract_host(F.col("url"))
    path = extract_path(F.col("url"))
    page_hash = F.unhex(F.md5(F.concat_ws("/", host, html))).alias("identity")
    outlines = (
        pages.where(host != "")
        .select(
            host.alias("host"),
            path.alias("path"),
            page_hash,
            _compute_page_outline(html).alias("outline"),
        )
        .groupBy("host", "identity")
        .agg(F.min("path").alias("path"), F.first("outline").alias("outline"))
    )
    outlines_with_neighbours = _with_neighbours(materialize(outlines, "outlines"))
    templates = outlines_with_neighbours.select(
        "identity", _detect_template("outline", "neighbours").alias("shared")
    )

    # The full pages are shuffled only once, for the join with their templates. Compression halves their size.
    compressed_pages = pages.select(
        "page_id",
        "url",
        page_hash,
        _serialize_page(html.cast("binary")).alias("packed"),
    )
    article = _extract_article("packed", "shared", use_markup).alias("article")
    joined = skew_join(compressed_pages, templates, "identity", "left")
    return joined.select("page_id", "url", article).select(
        "page_id", "url", "article.*"
    )


def find_template_lines(
    hashes: Sequence[int], sizes: Sequence[int], neighbours: Sequence[Sequence[int]]
) -> tuple[list[int], list[int]]:
    """Return the indices of a page's shared lines and of its constant lines.

    A shared line occurs in at least two neighbours, or in the only one. A constant line occurs in every neighbour,
    provided there are at least two. A neighbour that also contains the page's longest line is treated as another
    version of the page and ignored, unless all neighbours contain that line.
    """
    alignments = [find_lcs_indices(hashes, neighbour) for neighbour in neighbours]
    partial_matches = [indices for indices in alignments if len(indices) < len(hashes)]
    template_matches = [
        indices for indices in partial_matches if sizes.index(max(sizes)) not in indices
    ] or partial_matches
    match_counts = sorted(
        Counter(index for indices in template_matches for index in indices).items()
    )
    shared = [
        index for index, count in match_counts if count >= min(2, len(template_matches))
    ]
    return shared, [
        index for index, count in match_counts if count >= max(2, len(template_matches))
    ]


def _with_template_family(outlines: DataFrame) -> DataFrame:
    """Add ``family``: the hash of the page's last line if another page on the host also ends with it, else null."""
    with_last_line = outlines.withColumn(
        "closing", F.try_element_at("outline.hashes", F.lit(-1))
    )
    families = (
        with_last_line.groupBy("host", "closing").count().where(F.col("count") > 1)
    )
    families = families.select("host", "closing", F.col("closing").alias("family"))
    return skew_join(with_last_line, families, ["host", "closing"], "left").drop(
        "closing"
    )


def _with_neighbours(outlines: DataFrame) -> DataFrame:
    """Add the line hashes of the host's nearest pages. Pages near a bucket boundary are replicated across it."""
    position = F.col("place")
    buckets = F.array_distinct(
        F.array(
            *(
                F.floor((position + offset) / _PAGES_PER_BUCKET)
                for offset in (-_NEIGHBOUR_RADIUS, _NEIGHBOUR_RADIUS)
            )
        )
    )
    bucket_window = Window.partitionBy("stretch").orderBy("place")

    def get_neighbour_hashes(offset: int) -> Column:
        same_host = F.lag("host", offset).over(bucket_window) == F.col("host")
        return F.when(same_host, F.lag("outline.hashes", offset).over(bucket_window))

    neighbours = F.array_compact(
        F.array(
            *(
                get_neighbour_hashes(offset)
                for offset in range(-_NEIGHBOUR_RADIUS, _NEIGHBOUR_RADIUS + 1)
                if offset
            )
        )
    )
    return (
        with_cumulative_offset(
            _with_template_family(outlines),
            "place",
            ["host", "family", "path", "identity"],
        )
        .withColumn("stretch", F.explode(buckets))
        .withColumn("neighbours", neighbours)
        .where(F.col("stretch") == F.floor(position / _PAGES_PER_BUCKET))
    )


def _compute_page_outline(html: Column) -> Column:
    def compute_outline(markup: str) -> tuple[list[int], list[int]]:
        texts = [line.text for line in read_lines(markup)]
        return [zlib.crc32(text.encode()) - 2**31 for text in texts], [
            len(text) for text in texts
        ]

    @F.arrow_udf("struct<hashes: array<int>, sizes: array<int>>")
    def outline_udf(pages: pa.Array) -> pa.Array:
        fields = dict.fromkeys(["hashes", "sizes"], pa.list_(pa.int32()))
        return pa.array(
            [compute_outline(markup.as_py()) for markup in pages], pa.struct(fields)
        )

    return outline_udf(html)


def _detect_template(outline_col: str, neighbours: str) -> Column:
    @F.arrow_udf("struct<shared: array<int>, constant: array<int>>")
    def template_udf(outlines: pa.Array, neighbour_lists: pa.Array) -> pa.Array:
        pages = zip(outlines.to_pylist(), neighbour_lists.to_pylist())
        fields = dict.fromkeys(["shared", "constant"], pa.list_(pa.int32()))
        return pa.array(
            [
                find_template_lines(**outline, neighbours=neighbour_hashes)
                for outline, neighbour_hashes in pages
            ],
            pa.struct(fields),
        )

    return template_udf(outline_col, neighbours)


def _serialize_page(html: Column) -> Column:
    @F.arrow_udf("binary")
    def compress_udf(pages: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        return pa.array(
            [compressor.compress(markup.as_py()) for markup in pages], pa.binary()
        )

    return compress_udf(html)


def _extract_article(page_col: str, template_col: str, use_markup: bool) -> Column:
    def extract_text(
        compressed_page: bytes, template: dict[str, list[int]] | None
    ) -> tuple[str, int]:
        shared, constant = map(set, template.values()) if template else ((), ())
        lines, num_removed = select_main_lines(
            read_lines(zstandard.decompress(compressed_page).decode()),
            shared,
            use_markup,
            constant,
        )
        return "\n".join(line.text for line in lines), num_removed

    @F.arrow_udf("struct<text: string, shared_lines: int>")
    def article_udf(pages: pa.Array, templates: pa.Array) -> pa.Array:
        results = [
            extract_text(page.as_py(), template)
            for page, template in zip(pages, templates.to_pylist())
        ]
        return pa.array(
            results, pa.struct({"text": pa.string(), "shared_lines": pa.int32()})
        )

    return article_udf(page_col, template_col)

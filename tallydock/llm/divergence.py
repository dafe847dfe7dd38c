"""Measure how each source's term distribution diverges from other sources and from its language overall.

A *term* is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. A language's vocabulary holds
the terms that meet a minimum document frequency. A *group* is a (language, source) pair, and its *share* of a
vocabulary term is the smoothed frequency in parts per billion, plus one. Integer arithmetic keeps results exact.

Terms are assigned IDs by descending frequency and split into segments. Each task holds one segment's count trees
for two blocks of sources, so its memory is bounded regardless of vocabulary size and number of sources.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.llm.batches import pieces
from tallydock.llm.count_trees import CountForest
from tallydock.llm.ordering import with_cumulative_offset
from tallydock.llm.words import dictionary_encode_words, text_or_empty
from tallydock.operators.joins import skew_join
from tallydock.runtime.scratch import materialize

_GROUP_COLUMNS = ["lang", "source"]
_TERM_COUNTS_SCHEMA = "lang string, term string, sources array<string>, documents array<int>, counts array<int>"
_FIXED_POINT_SCALE = 10**9
_CHUNK_BYTES = 8 * 2**20
# Byte translation table applied before splitting text on spaces.
_TERM_BYTE_LOOKUP = np.array(
    [
        ord(chr(byte).lower() if chr(byte) in string.ascii_letters else " ")
        for byte in range(128)
    ]
    + [*range(128, 256)],
    np.uint8,
)


@dataclass(frozen=True)
class SourceProfiles:
    """Materialized vocabulary term counts, used by both reports.

    ``counts`` has ``lang, source, term, term_id, count, lang_count`` for nonzero counts. ``groups`` has one row per
    group with its ``source_no`` and ``total``, and its language's ``sources``, ``terms`` and ``lang_total``.
    """

    counts: DataFrame
    groups: DataFrame
    smoothing: int

    def distances(self, *, tree_height: int = 13, block_sources: int = 64) -> DataFrame:
        """Return ``(lang, source, other, distance, rank)`` with the L1 distance between two sources' shares.

        Each group is compared with all others in its language, ranked by descending distance and then by name. An
        empty vocabulary gives a distance of 0. Both parameters control task size and do not affect the result.
        """
        width, smoothing = 2**tree_height, self.smoothing

        def compute_distances(tile_trees: pa.Table) -> pa.Table:
            return _compute_tile_distances(tile_trees, width, smoothing)

        leaves = self.counts.groupBy(
            *_GROUP_COLUMNS, F.shiftright("term_id", tree_height).alias("segment")
        ).agg(
            F.collect_list(
                F.struct((F.col("term_id") % width).alias("leaf"), "count")
            ).alias("leaves")
        )
        last_segment = F.shiftright(
            F.greatest(F.col("terms") - 1, F.lit(0)), tree_height
        )
        block, last_block = (
            F.floor(index / block_sources)
            for index in (F.col("source_no"), F.col("sources") - 1)
        )
        tile_keys = ["lang", "segment", "low_block", "high_block"]
        trees = (
            self.groups.withColumn(
                "segment", F.explode(F.sequence(F.lit(0), last_segment))
            )
            .join(leaves, [*_GROUP_COLUMNS, "segment"], "left")
            .withColumn("partner", F.explode(F.sequence(F.lit(0), last_block)))
            .withColumns({"block": block, "low_block": F.least(block, "partner")})
            .withColumn("high_block", F.greatest(block, "partner"))
        )
        partials = trees.groupBy(tile_keys).applyInArrow(
            compute_distances,
            "lang string, first string, second string, distance bigint",
        )
        totals = partials.groupBy("lang", "first", "second").agg(
            F.sum("distance").alias("distance")
        )
        symmetric_pairs = F.stack(F.lit(2), "first", "second", "second", "first").alias(
            "source", "other"
        )
        return _with_group_rank(
            totals.select("lang", symmetric_pairs, "distance"), "distance", "other"
        )

    def typical_terms(self, top: int = 50) -> DataFrame:
        """Return ``(lang, source, term, excess, rank)`` for each group's most overrepresented terms.

        Terms that occur in the group are ranked by how far their share exceeds the language's, then in UTF-8 order.
        """
        excess = self._share("count", "total") - self._share("lang_count", "lang_total")
        terms = skew_join(self.counts, self.groups, _GROUP_COLUMNS).select(
            *_GROUP_COLUMNS, "term", excess.alias("excess")
        )
        return _with_group_rank(
            terms.where(F.col("excess") > 0), "excess", "term"
        ).where(F.col("rank") <= top)

    def _share(self, count_col: str, total_col: str) -> Column:
        scaled = (F.col(count_col) + self.smoothing).cast(
            "decimal(20,0)"
        ) * _FIXED_POINT_SCALE
        return 1 + F.call_function(
            "div",
            scaled,
            F.nullif(F.col(total_col) + self.smoothing * F.col("terms"), F.lit(0)),
        )


def profile_sources(
    docs: DataFrame, *, min_documents: int = 30, smoothing: int = 5
) -> SourceProfiles:
    """Count terms by ``lang`` and ``source``, tokenizing each ``text`` once and in full.

    A term must occur in at least ``min_documents`` of a language's documents. ``smoothing`` is added to each count.
    Nulls in the three columns are treated as empty strings, and groups with no terms are retained. Duplicate rows
    count as separate documents, other columns are ignored, and empty input produces empty reports.
    """
    if smoothing < 1:
        raise ValueError("Without smoothing, a group that has no terms has no shares")
    inputs = docs.select(
        *(text_or_empty(name).alias(name) for name in (*_GROUP_COLUMNS, "text"))
    )
    # A single shuffle colocates all of a term's partial counts: one small row per chunk that contains it.
    partial_counts = inputs.mapInArrow(_count_terms, _TERM_COUNTS_SCHEMA).repartition(
        "lang", "term"
    )
    source_counts = F.inline(F.arrays_zip("sources", "documents", "counts")).alias(
        "source", "documents", "count"
    )
    by_source = partial_counts.select("lang", "term", source_counts).groupBy(
        "lang", "term", "source"
    )
    by_source = by_source.agg(
        *(F.sum(name).alias(name) for name in ("documents", "count"))
    )
    term_window = Window.partitionBy("lang", "term")
    lang_totals = {
        "documents": F.sum("documents").over(term_window),
        "lang_count": F.sum("count").over(term_window),
    }
    frequent_terms = materialize(
        by_source.withColumns(lang_totals).where(F.col("documents") >= min_documents),
        "kept-terms",
    )

    vocabulary = materialize(
        frequent_terms.select(
            "lang", (-F.col("lang_count")).alias("rarity"), "term"
        ).distinct(),
        "terms",
    )
    indexed_terms = with_cumulative_offset(vocabulary, "place", vocabulary.columns)
    lang_stats = indexed_terms.groupBy("lang").agg(
        F.min("place").alias("first_place"),
        F.count("*").alias("terms"),
        (-F.sum("rarity")).alias("lang_total"),
    )
    term_id = (F.col("place") - F.col("first_place")).alias("term_id")
    term_ids = skew_join(indexed_terms, lang_stats, "lang").select(
        "lang", "term", term_id
    )
    counts = materialize(
        frequent_terms.drop("documents").join(term_ids, ["lang", "term"]), "term-counts"
    )
    return SourceProfiles(
        counts,
        materialize(_build_group_stats(inputs, counts, lang_stats), "source-groups"),
        smoothing,
    )


def _build_group_stats(
    docs: DataFrame, counts: DataFrame, lang_stats: DataFrame
) -> DataFrame:
    group_counts = docs.select(*_GROUP_COLUMNS, F.lit(0).alias("count")).unionByName(
        counts.select(*_GROUP_COLUMNS, "count")
    )
    totals = group_counts.groupBy(_GROUP_COLUMNS).agg(F.sum("count").alias("total"))
    # Each window partition has one row per source, about as many as a single group has in the distance report.
    lang_window = Window.partitionBy("lang")
    source_cols = {
        "source_no": F.row_number().over(lang_window.orderBy("source")) - 1,
        "sources": F.count("*").over(lang_window),
    }
    return (
        totals.withColumns(source_cols)
        .join(lang_stats.drop("first_place"), "lang", "left")
        .fillna(0)
    )


def _with_group_rank(df: DataFrame, value_col: str, tiebreak_col: str) -> DataFrame:
    return df.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(_GROUP_COLUMNS).orderBy(F.desc(value_col), tiebreak_col)
        ),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-source document and occurrence counts, one row per term in each size-bounded chunk of a language."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            for chunk in pieces(
                pc.binary_length(lang_batch["text"]).to_numpy(), _CHUNK_BYTES
            ):
                yield _count_terms_in_chunk(
                    lang, lang_batch["source"][chunk], lang_batch["text"][chunk]
                )


def _count_terms_in_chunk(
    lang: pa.Scalar, sources: pa.Array, texts: pa.Array
) -> pa.RecordBatch:
    term_ids, lengths, terms = dictionary_encode_words(_normalize_texts(texts))
    sources = sources.dictionary_encode()
    # Number the documents in source order, so a single sort groups each term's occurrences by source and document.
    source_order = np.argsort(sources.indices.to_numpy(), kind="stable")
    postings, counts = np.unique(
        term_ids << 32 | np.repeat(np.argsort(source_order), lengths),
        return_counts=True,
    )
    posting_terms = postings >> 32
    posting_sources = sources.indices.to_numpy()[source_order][postings & (2**32 - 1)]
    is_new_term = np.diff(posting_terms, prepend=-1) != 0
    source_starts = np.flatnonzero(
        is_new_term | (np.diff(posting_sources, prepend=-1) != 0)
    )
    offsets = np.append(
        np.flatnonzero(is_new_term[source_starts]), len(source_starts)
    ).astype(np.int32)
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(terms)),
            "term": terms,
            "sources": pa.ListArray.from_arrays(
                offsets, sources.dictionary.take(posting_sources[source_starts])
            ),
            "documents": pa.ListArray.from_arrays(
                offsets, np.diff(source_starts, append=len(postings)).astype(np.int32)
            ),
            "counts": pa.ListArray.from_arrays(
                offsets, np.add.reduceat(counts, source_starts).astype(np.int32)
            ),
        }
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and replace all other ASCII characters with spaces."""
    compact = pa.concat_arrays([texts])
    _, offsets, data = compact.buffers()
    normalized = pa.py_buffer(_TERM_BYTE_LOOKUP[np.frombuffer(data, np.uint8)])
    return pa.Array.from_buffers(texts.type, len(texts), [None, offsets, normalized])


def _compute_tile_distances(trees: pa.Table, width: int, smoothing: int) -> pa.Table:
    """Compute one segment's partial distances for source pairs across two blocks, or within a single block."""
    # Row order is nondeterministic, and partial distances only sum correctly if every segment orders a pair alike.
    trees = trees.sort_by("source_no")
    groups = trees.drop_columns("leaves").to_pylist()
    leaves = trees["leaves"].combine_chunks()
    positions, values = (field.to_numpy() for field in leaves.flatten().flatten())
    counts = np.zeros((len(groups), width), np.int64)
    counts[pc.list_parent_indices(leaves).to_numpy(), positions] = values
    forest, tile = CountForest(counts), groups[0]

    # Scaling a count of ten billion by a billion overflows int64, so use Python ints for the few distinct counts.
    scaled = (
        np.append(forest.leaf_counts, 0).astype(object) + smoothing
    ) * _FIXED_POINT_SCALE
    shares = [
        np.minimum(
            scaled // max(group["total"] + smoothing * tile["terms"], 1),
            _FIXED_POINT_SCALE,
        ).astype(np.int64)
        for group in groups
    ]
    padding = max((tile["segment"] + 1) * width - tile["terms"], 0)

    def compute_distance(i: int, j: int) -> int:
        left_shares, right_shares = shares[i], shares[j]
        padded_distance = forest.price(
            i, j, lambda left, right: abs(left_shares[left] - right_shares[right])
        )
        return padded_distance - padding * abs(int(left_shares[-1] - right_shares[-1]))

    rows = [
        {
            "lang": tile["lang"],
            "first": left["source"],
            "second": right["source"],
            "distance": compute_distance(i, j),
        }
        for (i, left), (j, right) in combinations(enumerate(groups), 2)
        if {left["block"], right["block"]} == {tile["low_block"], tile["high_block"]}
    ]
    str_type = trees["lang"].type
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                "lang": str_type,
                "first": str_type,
                "second": str_type,
                "distance": pa.int64(),
            }
        ),
    )

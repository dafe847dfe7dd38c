"""Detect benchmark text in training documents using spaced seeds (Ma, Tromp and Li, 2002), in pure Spark SQL.

A *window* is a span of tokens from a benchmark item. A document overlaps it if it contains the same token
sequence, up to a few substitutions. A *seed* hashes the tokens at the 1s of a mask and ignores those at
the 0s. The masks guarantee that, wherever the substitutions occur, at least one seed in the window avoids them
all. Joining on seeds therefore has no false negatives, and verifying the tokens around each hit removes false positives.

Items generated from the same template share seeds, and comparing each hit with all of them would be quadratic.
These *hot* seeds are instead extended with every allowed combination of matching tokens in a surrounding window.
A hit on an extended seed needs no further verification, so all items that share it are aggregated into one row.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.llm.exclusion import exclude_doc_ids
from tallydock.llm.words import text_or_empty
from tallydock.operators.joins import skew_join
from tallydock.runtime.scratch import materialize

# Scripts written without spaces are tokenised per character.
_CJK_RANGES = r"\u3040-\u30FF\u3400-\u9FFF"
_TOKEN_PATTERN = rf"[a-z0-9[\p{{L}}\p{{N}}\p{{M}}&&[^{_CJK_RANGES}]]]+|[{_CJK_RANGES}]"
# The Bloom filter has at most this many 16-byte rows, regardless of the benchmark size.
_BLOOM_FILTER_SLOTS = 2**20
# A seed is hot if it has more than this many contexts in the benchmark.
_HOT_SEED_THRESHOLD = 32
# Metadata for the items that share a window, each column aggregated with min. The last two are a hash of the
# item's tokens and its bitwise complement, whose minimums show whether the items differ.
_ITEM_METADATA_COLUMNS = ("item_id", "item_tokens", "text_hash", "text_complement")


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria. An item shorter than ``window`` is a single window, and must match exactly if no mask fits.

    All overlaps are reported. A document is *contaminated* if an overlap has at least ``min_tokens`` tokens and is not a
    stock phrase (boilerplate that matches several items equally well). Exact stock phrases count only if the document has
    as many distinct ones as a whole item, or at least ``stock_windows``, e.g. when it quotes a passage shared by many items.
    """

    window: int = 13
    max_substitutions: int = 3
    min_tokens: int = 5
    stock_windows: int = 20
    # Five masks of six tokens each that together tolerate any three substitutions in 13 tokens.
    masks: tuple[str, ...] = (
        "1110111",
        "11011101",
        "1101000111",
        "1110001011",
        "11001001011",
    )

    def __post_init__(self):
        if not 0 < self.min_tokens <= self.window <= 31 or not all(
            mask[0] == mask[-1] == "1" for mask in self.masks
        ):
            raise ValueError(
                "A window has from min_tokens to 31 tokens, and a mask starts and ends with 1"
            )
        if self.tolerance(self.window) < self.max_substitutions:
            raise ValueError("These masks would miss some overlaps")

    def tolerance(self, length: int) -> int:
        """Return the substitutions allowed in a window of this length, limited to what the masks always tolerate."""
        seed_positions = [
            {start + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for start in range(length - len(mask) + 1)
        ]
        for count in range(self.max_substitutions + 1):
            if not all(
                any(seed.isdisjoint(mismatches) for seed in seed_positions)
                for mismatches in combinations(range(length), count)
            ):
                return max(count - 1, 0)
        return self.max_substitutions

    def agreements(self, length: int) -> list[int]:
        """Return a bitmask for each allowed set of matching positions between two windows of this length."""
        mismatch_sets = (
            mismatches
            for count in range(self.tolerance(length) + 1)
            for mismatches in combinations(range(length), count)
        )
        return [
            2**length - 1 - sum(2**position for position in mismatches)
            for mismatches in mismatch_sets
        ]

    @property
    def lead(self) -> int:
        """The maximum number of tokens that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return every position where a document's ``text`` overlaps a window of a benchmark item's ``text``.

    Columns: ``doc_id``, ``start`` (0-based token offset), ``length``, ``substitutions`` and ``item_id``. If
    several items match, the one with the fewest substitutions is reported, with ties broken by lowest ID. Tokens
    are runs of letters and digits, so case, whitespace and punctuation are ignored. Null texts have no tokens.
    """
    return _find_detailed_overlaps(docs, benchmark, rule).select(
        "doc_id", "start", "length", "substitutions", "item_id"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``n_overlaps`` for each row, plus the ``item_id``, ``length`` and
    ``is_stock`` of its best overlap (longest, then fewest substitutions).

    Rows are keyed by ``doc_id``: duplicate rows get the same result, and rows with a null ID are never
    flagged. Other columns are ignored. An empty benchmark flags nothing.
    """
    flags = _aggregate_contamination_flags(
        _find_detailed_overlaps(docs, benchmark, rule), rule
    )
    return (
        docs.select("doc_id")
        .join(flags, "doc_id", "left")
        .fillna({"contaminated": False, "n_overlaps": 0})
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows flagged by `flag_contaminated`, preserving all columns."""
    return exclude_doc_ids(
        docs,
        _aggregate_contamination_flags(
            _find_detailed_overlaps(docs, benchmark, rule), rule
        ).where("contaminated"),
    )


def _find_detailed_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the `find_overlaps` columns plus ``item_tokens``, ``is_stock`` and ``phrase``, the hash of an exact match."""
    items = materialize(_deduplicate_items(benchmark, rule), "items")
    lengths = sorted(
        row.length for row in items.select("length").distinct().collect() if row.length
    )
    masks = [
        *rule.masks,
        *("1" * length for length in lengths if length < min(map(len, rule.masks))),
    ]
    item_seeds = _with_context_tokens(_generate_seeds(items, masks), rule)
    is_applicable_mask = (F.col("mask") < len(rule.masks)) | (
        F.lit(list(map(len, masks)))[F.col("mask")] == F.col("length")
    )
    item_seeds = materialize(
        _merged(item_seeds.where(is_applicable_mask), "seed", "context", "length"),
        "benchmark-seeds",
    )
    hot_seeds = materialize(
        item_seeds.groupBy("seed")
        .count()
        .where(F.col("count") > _HOT_SEED_THRESHOLD)
        .drop("count"),
        "crowded-seeds",
    )

    candidates = _with_context_tokens(
        _bloom_filter_seeds(
            _generate_seeds(_tokenise_texts(docs, "doc_id"), masks), item_seeds
        ),
        rule,
    )
    candidates = candidates.select("doc_id", "place", "seed", "context")
    if hot_seeds.isEmpty():
        hits = _match_candidate_windows(candidates, item_seeds, rule)
    else:
        candidates = materialize(candidates, "suspects")
        regular_hits = _match_candidate_windows(
            candidates, item_seeds.join(hot_seeds, "seed", "anti"), rule
        )
        hot_seed_inputs = (
            skew_join(side, hot_seeds, "seed") for side in (candidates, item_seeds)
        )
        hits = regular_hits.unionByName(
            _match_hot_seed_windows(*hot_seed_inputs, lengths, rule)
        )
    best_match_aggs = (
        F.min(F.struct("substitutions", column))[column].alias(column)
        for column in _ITEM_METADATA_COLUMNS
    )
    min_aggs = (F.min(column).alias(column) for column in ("substitutions", "phrase"))
    overlaps = hits.groupBy("doc_id", "start", "length").agg(
        *min_aggs, *best_match_aggs
    )
    return overlaps.withColumn(
        "is_stock", F.col("text_hash") != F.bitwise_not("text_complement")
    )


def _deduplicate_items(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    grouped_items = _tokenise_texts(benchmark, "item_id").groupBy("tokens")
    text_hash = F.xxhash64("tokens")
    return grouped_items.agg(
        F.least(F.size("tokens"), F.lit(rule.window)).alias("length"),
        F.min("item_id").alias("item_id"),
        F.size("tokens").alias("item_tokens"),
        text_hash.alias("text_hash"),
        F.bitwise_not(text_hash).alias("text_complement"),
    )


def _aggregate_contamination_flags(overlaps: DataFrame, rule: OverlapRule) -> DataFrame:
    meets_min_length = F.col("length") >= rule.min_tokens
    has_non_stock_overlap = F.bool_or(meets_min_length & ~F.col("is_stock"))
    phrase = F.when(meets_min_length, F.col("phrase"))
    min_item_windows = F.min(
        F.when(phrase.isNotNull(), F.col("item_tokens") - F.col("length") + 1)
    )
    has_enough_exact_matches = F.count_distinct(phrase) >= F.least(
        min_item_windows, F.lit(rule.stock_windows)
    )
    sort_key = F.struct(-F.col("length"), "substitutions", "is_stock", "item_id")
    flags = overlaps.groupBy("doc_id").agg(
        (has_non_stock_overlap | has_enough_exact_matches).alias("contaminated"),
        F.count("*").alias("n_overlaps"),
        F.min_by(F.struct("item_id", "length", "is_stock"), sort_key).alias("best"),
    )
    return flags.select("doc_id", "contaminated", "n_overlaps", "best.*")


def _merged(items: DataFrame, *group_columns: str) -> DataFrame:
    return items.groupBy(*group_columns).agg(
        *(F.min(column).alias(column) for column in _ITEM_METADATA_COLUMNS)
    )


def _token_at(offset: int) -> Column:
    return F.get("tokens", F.col("place") + offset)


def _tokenise_texts(texts: DataFrame, id_column: str) -> DataFrame:
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_TOKEN_PATTERN), 0)
    return texts.select(
        id_column, F.transform(words, lambda word: F.xxhash64(word)).alias("tokens")
    )


def _generate_seeds(texts: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Return one row per token position and mask that fits there. Spark codegen references ``tokens`` without copying it."""
    seeds = [
        F.when(
            _token_at(len(mask) - 1).isNotNull(),
            F.xxhash64(F.lit(index), *map(_token_at, _get_mask_offsets(mask))),
        )
        for index, mask in enumerate(masks)
    ]
    # With a plain posexplode, Spark would infer a filter for empty arrays and tokenise each text twice.
    token_positions = texts.select(
        "*", F.posexplode_outer("tokens").alias("place", "token")
    ).drop("token")
    return token_positions.select(
        "*", F.posexplode(F.array(seeds)).alias("mask", "seed")
    ).where(F.col("seed").isNotNull())


def _with_context_tokens(seeds: DataFrame, rule: OverlapRule) -> DataFrame:
    """Add ``context``, the tokens of all windows that could contain the seed, null-padded at the text boundaries."""
    return seeds.withColumn(
        "context", F.array(*map(_token_at, range(-rule.lead, rule.window)))
    )


def _bloom_filter_seeds(seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Prefilter ``seeds`` with a Bloom filter built from ``item_seeds``, so that only likely hits are shuffled."""
    seed = F.col("seed")
    slot = seed.bitwiseAND(_BLOOM_FILTER_SLOTS - 1).alias("slot")
    hash_bits = (
        _bit_mask(F.shiftrightunsigned(seed, shift).bitwiseAND(63))
        for shift in (40, 46, 52)
    )
    bitmask = reduce(Column.bitwiseOR, hash_bits)
    bloom_filter = item_seeds.groupBy(slot).agg(F.bit_or(bitmask).alias("bits"))
    return (
        seeds.withColumn("slot", slot)
        .join(F.broadcast(bloom_filter), "slot")
        .where(bitmask.bitwiseAND(F.col("bits")) == bitmask)
    )


def _match_candidate_windows(
    candidates: DataFrame, item_seeds: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the windows around each seed hit that fit inside both texts and are within the substitution tolerance."""
    hits = skew_join(
        candidates,
        item_seeds.withColumnRenamed("context", "wanted").hint("merge"),
        "seed",
    )
    token_matches = [
        F.col("wanted")[position] == F.col("context")[position]
        for position in range(rule.lead + rule.window)
    ]
    match_bits = sum(
        F.when(is_match, _bit_mask(F.lit(position))).otherwise(0)
        for position, is_match in enumerate(token_matches)
    )
    out_of_bounds_bits = sum(
        F.when(is_match.isNull(), _bit_mask(F.lit(position))).otherwise(0)
        for position, is_match in enumerate(token_matches)
    )

    def extract_window_bits(column: str) -> Column:
        return F.call_function("shiftright", F.col(column), F.col("shift")).bitwiseAND(
            _bit_mask(F.col("length")) - 1
        )

    tolerance = F.lit([rule.tolerance(length) for length in range(rule.window + 1)])[
        F.col("length")
    ]
    return (
        _around(
            hits.withColumns({"agreeing": match_bits, "outside": out_of_bounds_bits}),
            rule,
        )
        .withColumn("agreement", extract_window_bits("agreeing"))
        .where(
            (extract_window_bits("outside") == 0)
            & (_count_substitutions() <= tolerance)
        )
        .transform(_select_hit_columns, _hash_matching_tokens(rule))
    )


def _match_hot_seed_windows(
    candidates: DataFrame,
    item_seeds: DataFrame,
    lengths: Sequence[int],
    rule: OverlapRule,
) -> DataFrame:
    """Return the matching windows for hot seeds. Each extended seed of a document window joins at most one item row."""

    def extend_seeds(seeds: DataFrame, *passthrough_columns: str) -> DataFrame:
        windows = _around(seeds, rule).withColumn(
            "context", F.slice("context", F.col("shift") + 1, F.col("length"))
        )
        windows = (
            windows.where(~F.exists("context", F.isnull))
            .select(*passthrough_columns, "length", "context")
            .distinct()
        )
        variants = windows.select(
            "*", F.lit(0).alias("shift"), F.explode(match_masks).alias("agreement")
        )
        return variants.select(
            *passthrough_columns,
            "length",
            "agreement",
            _hash_matching_tokens(rule).alias("seed"),
        )

    when_clauses = (
        f"WHEN {length} THEN array({str(rule.agreements(length))[1:-1]})"
        for length in lengths
    )
    match_masks = F.expr(f"CASE length {' '.join(when_clauses)} END")
    extended_item_seeds = _merged(
        extend_seeds(item_seeds.withColumn("place", F.lit(0)), *_ITEM_METADATA_COLUMNS),
        "seed",
    )
    extended_item_seeds = materialize(extended_item_seeds, "extended-seeds")
    extended_doc_seeds = extend_seeds(
        candidates.withColumn("length", F.explode(F.lit(list(lengths)))),
        "doc_id",
        "start",
    )
    return _select_hit_columns(
        skew_join(
            _bloom_filter_seeds(extended_doc_seeds, extended_item_seeds),
            extended_item_seeds.hint("merge"),
            "seed",
        ),
        F.col("seed"),
    )


def _around(seeds: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode each seed into the windows that could contain it, with their ``shift`` in the context and ``start`` in the text."""
    shifted = seeds.withColumn("shift", F.explode(F.lit(list(range(rule.lead + 1)))))
    return shifted.withColumn("start", F.col("place") - rule.lead + F.col("shift"))


def _hash_matching_tokens(rule: OverlapRule) -> Column:
    """Hash a window's length, its ``agreement`` bitmask and the tokens at the matching positions."""
    tokens = (
        F.when(
            F.getbit("agreement", F.lit(position)) == 1,
            F.get("context", F.col("shift") + position),
        )
        for position in range(rule.window)
    )
    return F.xxhash64("length", F.col("agreement").cast("bigint"), *tokens)


def _count_substitutions() -> Column:
    return F.col("length") - F.bit_count("agreement")


def _select_hit_columns(windows: DataFrame, tokens_hash: Column) -> DataFrame:
    phrase = F.when(_count_substitutions() == 0, tokens_hash).alias("phrase")
    return windows.select(
        "doc_id",
        "start",
        "length",
        _count_substitutions().alias("substitutions"),
        phrase,
        *_ITEM_METADATA_COLUMNS,
    )


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))

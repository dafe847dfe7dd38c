"""Mix sources using weights that vary over training, and sort the documents into training order.

Training time runs from 0 to 1. The integral of a source's weight up to a given time is its cumulative demand
for words. Each source's documents are shuffled, repeated for multiple epochs if needed, and assigned the time
at which the demand reaches their word offset. Sorting by that time interleaves the sources according to the weights.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.llm.exclusion import deduplicate_by_doc_id
from tallydock.llm.ordering import with_cumulative_offset
from tallydock.llm.words import text_or_empty, word_count
from tallydock.operators.joins import skew_join
from tallydock.runtime.scratch import materialize
from tallydock.runtime.sizing import with_join_hint, get_shuffle_partitions

# Maximum number of words per output partition, which is about 128 MB of text.
_WORDS_PER_TASK = 20_000_000


def build_round_robin_schedule(
    docs: DataFrame, weight_curves: Sequence[Sequence[float]]
) -> DataFrame:
    """Build a schedule that assigns ``weight_curves`` round-robin to the sources, sorted by code point with nulls last."""
    sources = materialize(
        docs.select(F.isnull("source").alias("is_null"), "source").distinct(), "sources"
    )
    weights = F.array(
        *(F.lit([float(weight) for weight in curve]) for curve in weight_curves)
    )[F.col("turn") % len(weight_curves)]
    return with_cumulative_offset(sources, "turn", sources.columns).select(
        "source", weights.alias("weights")
    )


def plan_data_mix(
    docs: DataFrame,
    schedule: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and training ``positions`` for each row.

    ``schedule`` has one row per ``source`` (null counts as a source) with non-negative ``weights`` at evenly
    spaced times from start to end. Weights are linearly interpolated, and a single weight is constant. Sources
    missing from the schedule are not sampled. The budget, ``budget_share`` of all words, is allocated by mean
    weight. Each ``target`` is capped at ``max_epochs`` times the source's size, and the excess is redistributed.

    Documents are never split, so a source misses its target by at most half a document. Sizes are word
    counts; null or empty texts have size 0 and are never sampled. Duplicate rows count as separate documents,
    other columns are ignored, and the plan does not depend on the input partitioning. Empty input produces
    an empty plan.
    """
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("source").alias("key")
    doc_sizes = materialize(
        docs.select("doc_id", join_key, word_count(text_or_empty()).alias("size")),
        "sizes",
    )
    shuffled = doc_sizes.withColumn("turn", F.xxhash64(F.lit(seed), "doc_id"))
    doc_offsets = with_cumulative_offset(
        shuffled, "offset", ["key", "turn", "doc_id", "size"], "size"
    )
    sources = doc_offsets.groupBy("key").agg(
        F.sum("size").alias("source_size"), F.min("offset").alias("source_offset")
    )
    sources = sources.join(
        schedule.groupBy(join_key).agg(F.max("weights").alias("weights")), "key", "left"
    )
    sources = _with_targets(
        materialize(_with_cumulative_demand(sources), "demands"),
        budget_share,
        max_epochs,
    )

    midpoint = F.col("offset") - F.col("source_offset") + F.col("size") / 2
    epoch_offsets = F.array(
        *(midpoint + epoch * F.col("source_size") for epoch in range(max_epochs))
    )
    sampled_offsets = F.filter(
        epoch_offsets, lambda offset: (F.col("size") > 0) & (offset <= F.col("target"))
    )
    positions = F.transform(
        sampled_offsets, lambda offset: _time_at_demand_share(offset / F.col("target"))
    ).alias("positions")
    return skew_join(doc_offsets, sources, "key").select(
        "doc_id", "key.source", "size", "source_size", "target", positions
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Return one row per sample with ``doc_id``, ``source``, ``size``, ``epoch``, ``position`` and ``word_offset``.

    A sample is one occurrence of a document in the mix. ``word_offset`` is the number of words that precede
    it in training order. Ties on ``position`` are broken by ID.
    """
    samples = plan.select(
        "doc_id", "source", "size", F.posexplode("positions").alias("epoch", "position")
    )
    return with_cumulative_offset(
        samples, "word_offset", ["position", "doc_id", "source"], "size"
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each planned sample with all its document columns, range-partitioned and sorted by ``position``.

    Existing ``epoch`` and ``position`` columns are overwritten. The join key is ``doc_id``: duplicates are
    removed with `deduplicate_by_doc_id`, leaving one row per planned sample, and rows with a null ID are dropped.

    Partition boundaries come from the known word offsets, so partitions are balanced without a sampling pass over
    the texts. If the planned samples can be broadcast, each text is shuffled only once, directly to its partition.
    """
    training_order = build_training_order(plan)
    total_words = training_order.agg(F.sum("size")).first()[0] or 1
    num_partitions = max(
        math.ceil(total_words / _WORDS_PER_TASK), get_shuffle_partitions(docs)
    )
    sample_metadata = F.struct(
        "epoch",
        "position",
        F.floor(F.col("word_offset") / total_words * num_partitions)
        .cast("int")
        .alias("range"),
    )
    # Pack the sample metadata into the epoch column until after the shuffle, since it is overwritten anyway.
    samples = materialize(
        training_order.select("doc_id", sample_metadata.alias("epoch")), "uses"
    )
    joined = deduplicate_by_doc_id(docs.drop("epoch", "position")).join(
        with_join_hint(samples), "doc_id"
    )
    partitioned = joined.repartitionById(num_partitions, F.col("epoch.range"))
    unpacked = partitioned.withColumns(
        {"epoch": F.col("epoch.epoch"), "position": F.col("epoch.position")}
    )
    return unpacked.sortWithinPartitions("position", "doc_id")


def _with_cumulative_demand(sources: DataFrame) -> DataFrame:
    """Add ``demand``, the cumulative integral of the weights at each schedule point."""
    raw_weights = F.coalesce(F.col("weights").cast("array<double>"), F.array())
    constant_weights = F.array_repeat(F.coalesce(F.get(raw_weights, 0), F.lit(0.0)), 2)
    is_valid = F.forall(
        raw_weights,
        lambda weight: F.coalesce(
            (weight >= 0) & (weight < float("inf")), F.lit(False)
        ),
    )
    validation_error = F.raise_error("Weights must be finite and not negative")
    validated_weights = (
        F.when(~is_valid, validation_error)
        .when(F.size(raw_weights) > 1, raw_weights)
        .otherwise(constant_weights)
    )
    weights = F.col("weights")
    num_segments = F.size("weights") - 1

    def accumulate_trapezoid(acc: Column, index: Column) -> Column:
        return F.array_append(
            acc, acc[index] + (weights[index] + weights[index + 1]) / 2 / num_segments
        )

    demand = F.aggregate(
        F.sequence(F.lit(0), num_segments - 1),
        F.array(F.lit(0.0)),
        accumulate_trapezoid,
    )
    return sources.withColumn("weights", validated_weights).withColumn("demand", demand)


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add the ``target`` word count to a materialized table of sources, using water-filling.

    All uncapped sources get the same rate of words per unit of weight. Each iteration caps the sources that exceed
    their limit and redistributes the rest until the rate stops rising. This is Newton's method, so it converges quickly.
    """
    weight = F.element_at("demand", -1)
    cap = F.col("source_size") * max_epochs
    rate, next_rate = -1.0, 0.0
    while next_rate is not None and next_rate > rate:
        rate = next_rate
        is_capped = weight * next_rate > cap
        remaining_budget = F.sum(
            F.col("source_size") * budget_share - F.when(is_capped, cap).otherwise(0)
        )
        next_rate = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
    return sources.withColumn("target", F.least(cap, weight * rate))


def _time_at_demand_share(share: Column) -> Column:
    """Return the time at which a source reaches ``share`` of its total demand. ``share`` must be positive."""
    weights = F.col("weights")
    demand = F.col("demand")
    num_segments = F.size("weights") - 1
    target_demand = share * F.element_at(demand, -1)
    index = F.size(F.filter(demand, lambda total: total < target_demand)) - 1
    remainder = (target_demand - demand[index]) * num_segments
    start_weight = weights[index]
    slope = weights[index + 1] - weights[index]
    # Solve start_weight * x + slope * x^2 / 2 = remainder, in a form that also works when the slope is 0.
    segment_fraction = (
        2
        * remainder
        / (
            start_weight
            + F.sqrt(
                F.greatest(
                    start_weight * start_weight + 2 * slope * remainder, F.lit(0.0)
                )
            )
        )
    )
    return (index + F.least(segment_fraction, F.lit(1.0))) / num_segments

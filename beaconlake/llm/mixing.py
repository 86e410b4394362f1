"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and split into
fixed-size blocks. The mix is a sequence of slots, one per block. Slot ``i`` gets the ``i``-th point of a golden-ratio
sequence, which is mapped to a source by cumulative weight, and a source's ``r``-th slot holds its ``r``-th block. Any
contiguous range of the mix then matches the target proportions far more closely than random sampling would.

The sequence runs on a lattice with one point per slot, so every source gets exactly its allocated number of blocks.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconlake.llm import frames
from beaconlake.operators.joins import Lookup
from beaconlake.sources.scratch import materialize

Weighting = Callable[[Column], Column]

_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2
_STEP_CANDIDATES = 200
# Bin size for the range join from lattice points to sources, and bucket size for ranking slots.
_BAND_POINTS = 1 << 10
_SLOTS_PER_BUCKET = 1 << 14
# Target tokens per partition when sorting the resampled documents.
_STRETCH_TOKENS = 1 << 22


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Return zero for null."""
    return F.regexp_count(
        F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")
    ).cast("long")


def weight_by_name(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Weighting:
    """Return a weighting that looks up sources by name. The key None matches the null source."""

    def get_weight(source: Column) -> Column:
        cases = (
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return F.coalesce(*cases, F.lit(float(others)))

    return get_weight


@dataclass(frozen=True)
class Mix:
    """A planned data mix.

    ``sizes`` has each document's ``doc_id``, ``source`` and ``size``, and ``sources`` has each source's ``weight``,
    ``source_size`` and ``target``. ``pieces`` defines the mix: each row assigns ``length`` tokens of a document, from
    token ``start``, to offset ``place`` in the block at ``slot``. There are ``slots`` blocks of up to
    ``block_tokens`` tokens.
    """

    sizes: DataFrame
    sources: Lookup
    pieces: DataFrame
    slots: int
    block_tokens: int

    def uptake(self) -> DataFrame:
        """Return each document with its source's size and target, and the tokens ``taken`` from it over all epochs."""
        usage_df = self.pieces.groupBy("key").agg(
            F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
        )
        enriched_df = self.sources.attach_to(self.sizes.drop("source"), ["origin"])
        joined_df = enriched_df.join(usage_df, "key", "left").fillna({"taken": 0})
        return joined_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
        )

    def resample(self, documents: DataFrame) -> DataFrame:
        """Return the planned ``documents`` with all their columns, repeated and ordered according to the mix.

        Texts are never split: a document is ordered by its first token, and the one that crosses its source's target
        is included if at least half of it is sampled. Each partition is a contiguous range of the schedule, so it is
        a representative mix on its own.
        """
        first_position = F.min(F.struct("slot", "place")).alias("turn")
        occurrences = self.pieces.groupBy("key", "size", "epoch").agg(
            first_position, F.sum("length").alias("taken")
        )
        included_df = occurrences.where(2 * F.col("taken") >= F.col("size"))
        positions = included_df.groupBy("key").agg(
            F.collect_list("turn").alias("one_per_epoch")
        )
        joined_df, order_col = frames.join_verdicts(
            documents, positions, F.col("one_per_epoch")
        )

        # Blocks have a fixed size, so balanced ranges can be computed without the sampling pass of a global sort.
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism, math.ceil(self.slots * self.block_tokens / _STRETCH_TOKENS)
        )
        partition_id = F.floor(
            F.col(order_col)["slot"] / (self.slots // num_partitions + 1)
        ).cast("int")
        exploded_df = joined_df.withColumn(order_col, F.explode(order_col))
        return (
            exploded_df.repartitionById(num_partitions, partition_id)
            .sortWithinPartitions(order_col)
            .drop(order_col)
        )


def plan(
    documents: DataFrame,
    weighting: Weighting,
    size: Column,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 2048,
    seed: int = 0,
) -> Mix:
    """Plan a mix with a budget of ``share`` times the total tokens, where ``size`` is each document's token count.

    ``weighting`` maps the source column to the weights used to divide the budget. Each source is capped at
    ``max_epochs`` epochs, and any shortfall is redistributed to the other sources, up to their own caps. Each source
    contributes its target, rounded to a whole token, in blocks of ``block_tokens``; the last block may be shorter.

    Null is a valid source. Nothing is sampled where a weight or size is null or not positive. Rows with the same id
    and text are deduplicated and assigned the minimum source value among them. Extra columns are ignored, and empty
    input produces an empty mix. The mix is deterministic for given documents and ``seed``, regardless of partitioning.
    """
    if share < 0 or max_epochs < 1 or block_tokens < 1:
        raise ValueError(
            "the share can't be negative, and epochs and block size must be positive"
        )
    token_count = F.greatest(size, F.lit(0)).cast("long")
    keyed_df = documents.select(
        frames.document_key().alias("key"), "source", token_count.alias("size")
    )
    deduped_df = keyed_df.groupBy("key").agg(
        F.min("source").alias("source"), F.max("size").alias("size")
    )
    # Wrap the source in a struct to get a null-safe join key.
    sizes = materialize(
        deduped_df.select("*", "key.doc_id", F.struct("source").alias("origin")),
        "sizes",
    )

    sources = Lookup.of(
        _allocate_blocks(
            _compute_targets(sizes, weighting, share, max_epochs), block_tokens
        ),
        "sources",
    )
    chunks = _split_into_blocks(
        sources.attach_to(sizes.drop("source"), ["origin"]), block_tokens, seed
    )
    num_slots = sources.rows.agg(F.sum("blocks")).first()[0] or 0
    scheduled_df = _build_schedule(sources.rows, num_slots).join(
        chunks, ["stream", "block"]
    )
    columns = (
        "slot",
        "place",
        "source",
        "doc_id",
        "size",
        "epoch",
        "start",
        "length",
        "key",
    )
    return Mix(sizes, sources, scheduled_df.select(*columns), num_slots, block_tokens)


def _compute_targets(
    sizes: DataFrame, weighting: Weighting, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target = min(cap, level * weight)`` by water-filling the token budget.

    Sources saturate in order of cap / weight. Assuming that all sources before a given one are capped yields a lower
    bound on the level, and the highest of these bounds is exact.
    """
    totals = sizes.groupBy("origin", "source").agg(F.sum("size").alias("source_size"))
    weighted_df = totals.withColumn(
        "weight", F.greatest(weighting(F.col("source")).cast("double"), F.lit(0.0))
    )
    weight = F.col("weight")
    cap = F.when(weight > 0, max_epochs * F.col("source_size")).otherwise(0)

    by_saturation = Window.orderBy(F.try_divide(cap, weight), "origin")
    all_sources = by_saturation.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding = by_saturation.rowsBetween(Window.unboundedPreceding, -1)
    remaining_budget = share * F.sum("source_size").over(all_sources) - F.coalesce(
        F.sum(cap).over(preceding), F.lit(0)
    )
    remaining_weight = F.sum(weight).over(all_sources) - F.coalesce(
        F.sum(weight).over(preceding), F.lit(0)
    )
    levels_df = weighted_df.withColumn(
        "level", F.try_divide(remaining_budget, remaining_weight)
    )
    target = F.least(cap.cast("double"), F.max("level").over(all_sources) * weight)
    return levels_df.withColumn("target", target).drop("level")


def _allocate_blocks(targets: DataFrame, block_tokens: int) -> DataFrame:
    """Add each source's integer token ``quota`` and its range of ``blocks`` lattice points, starting at ``stream``."""
    quota = F.round("target").cast("long")
    quotas_df = targets.withColumns(
        {"quota": quota, "blocks": F.ceil(quota / block_tokens)}
    )
    cumulative = Window.orderBy("origin").rowsBetween(Window.unboundedPreceding, 0)
    return quotas_df.withColumn(
        "stream", F.sum("blocks").over(cumulative) - F.col("blocks")
    )


def golden_step(num_points: int) -> int:
    """Return a step near the golden section of ``num_points`` whose multiples cover all points with low discrepancy.

    The discrepancy is bounded by the sum of the continued fraction terms of ``step / num_points``.
    """

    def sum_partial_quotients(step: int) -> int:
        dividend, divisor, total = num_points, step, 0
        while divisor:
            total += dividend // divisor
            dividend, divisor = divisor, dividend % divisor
        return total

    ideal_step = round(num_points * _GOLDEN_SECTION)
    candidates = range(
        max(1, ideal_step - _STEP_CANDIDATES), ideal_step + _STEP_CANDIDATES
    )
    coprime_steps = (step for step in candidates if math.gcd(step, num_points) == 1)
    return min(
        coprime_steps,
        key=lambda step: (sum_partial_quotients(step), abs(step - ideal_step)),
    )


def _build_schedule(sources: DataFrame, num_slots: int) -> DataFrame:
    """Return every ``slot`` with its source's ``stream`` and its rank among that source's slots as ``block``."""
    point = (
        F.col("slot").cast("decimal(19, 0)")
        * golden_step(num_slots)
        % max(num_slots, 1)
    ).cast("long")
    num_partitions = max(
        1, min(frames.get_shuffle_partitions(sources), num_slots // _SLOTS_PER_BUCKET)
    )
    points = (
        sources.sparkSession.range(num_slots, numPartitions=num_partitions)
        .toDF("slot")
        .withColumn("point", point)
    )

    def to_bin(position: Column) -> Column:
        return F.floor(position / _BAND_POINTS)

    first = F.col("stream")
    last = F.col("stream") + F.col("blocks") - 1
    source_ranges = sources.where(F.col("blocks") > 0).select("stream", "blocks")
    source_ranges = source_ranges.withColumn(
        "band", F.explode(F.sequence(to_bin(first), to_bin(last)))
    )
    slots = points.withColumn("band", to_bin(F.col("point"))).join(
        source_ranges, "band"
    )
    slots = slots.where(F.col("point").between(first, last)).select("slot", "stream")
    return frames.with_offsets(
        slots,
        ["stream"],
        F.floor(F.col("slot") / _SLOTS_PER_BUCKET),
        ["slot"],
        block=F.lit(1),
    )


def _split_into_blocks(documents: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Shuffle each source's documents per epoch and split them at the ``block`` boundaries of its ``stream``."""
    last_epoch = F.ceil(F.col("quota") / F.col("source_size")).cast("int") - 1
    eligible_df = documents.where((F.col("size") > 0) & (F.col("quota") > 0))
    epochs_df = eligible_df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
    )
    sort_key = F.xxhash64("key", "epoch", F.lit(seed))
    bucket = frames.hash_bucket(documents, sort_key)
    shuffled_df = frames.with_offsets(
        epochs_df, ["stream", "epoch"], bucket, [sort_key, "key"], offset=F.col("size")
    )

    doc_start = F.col("epoch") * F.col("source_size") + F.col("offset")
    doc_end = F.least(doc_start + F.col("size"), F.col("quota"))
    blocks = F.sequence(
        F.floor(doc_start / block_tokens), F.floor((doc_end - 1) / block_tokens)
    )
    block_start = F.col("block") * block_tokens
    low = F.greatest(doc_start, block_start)
    high = F.least(doc_end, block_start + block_tokens)
    chunks = shuffled_df.where(doc_start < doc_end).withColumn(
        "block", F.explode(blocks)
    )
    return chunks.withColumns(
        {"place": low - block_start, "start": low - doc_start, "length": high - low}
    )

"""Mix sources with weights that vary over the course of training, using only built-in Spark functions.

A schedule is a row `(source, weights)`: non-negative weights at evenly spaced times from 0 to 1, linearly
interpolated. Its integral determines the source's target, and the integral up to a given time is its cumulative
demand. A source's documents are drawn in seeded random order, over multiple epochs if needed. Each is positioned at
the time when demand reaches its middle word, so sources are always sampled in proportion to their scaled weights.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.corpus import deduplicate_by_key, read_corpus, text_or_empty
from tickerlake.operators.lookup import lookup_join
from tickerlake.operators.running import with_running_aggregates
from tickerlake.operators.totals import Aggregate, block_count, row_count
from tickerlake.workspace import stored_copy

# Decreasing, increasing and peaking at the midpoint. Their integrals are 3, 1 and 2.
STANDARD_SCHEDULES = ((4.5, 1.5), (0.5, 1.5), (1.0, 3.0, 1.0))

_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Budget:
    """Word budget for the mix: `share` times the corpus word count, with each source capped at `max_repeats` epochs."""

    share: float = 1.5
    max_repeats: float = 2.0


def assign_schedules_round_robin(
    documents: DataFrame, schedules: Sequence[Sequence[float]] = STANDARD_SCHEDULES
) -> DataFrame:
    """Assign `schedules` round-robin to the sources, sorted by code point with the null source last."""
    sources_df = documents.selectExpr("isnull(source) AS unnamed", "source").distinct()
    sources_df = stored_copy(
        sources_df.repartitionByRange("unnamed", "source").withColumn(
            "part", F.spark_partition_id()
        )
    )
    ranked_df = with_running_aggregates(
        sources_df, [], F.col("part"), ["unnamed", "source"], {"rank": row_count()}
    )
    schedule_array = F.array(
        *[F.lit([float(weight) for weight in weights]) for weights in schedules]
    )
    schedule_index = (F.zeroifnull("rank") % len(schedules)).cast("int")
    return ranked_df.select("source", schedule_array[schedule_index].alias("weights"))


def plan_curriculum(
    documents: DataFrame, schedules: DataFrame, budget: Budget = Budget(), seed: int = 0
) -> DataFrame:
    """Return each row's `doc_id`, `size` in words, `source_size`, `target`, `taken`, `source` and training `positions`.

    Rows are range-sorted by their first position, with unsampled rows last. Documents are never split, so a source
    misses its target by at most half a document. Any shortfall in a source is redistributed to the others by weight.
    Null is treated as a regular source, and a source without a schedule has target 0. Null and empty texts have
    size 0 and are never sampled. Duplicate rows and rows with a null id each count as a document. Other columns are
    ignored, empty input gives empty output, and the result is independent of partitioning.
    """
    positioned_df = _assign_positions(documents, schedules, budget, seed)
    sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    plan_df = positioned_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "positions"
    )
    return plan_df.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def mix_sources(
    documents: DataFrame, schedules: DataFrame, budget: Budget = Budget(), seed: int = 0
) -> DataFrame:
    """Return the documents range-sorted in training order, with one row per position from `plan_curriculum`.

    All columns are preserved regardless of name. Position ties are broken by the seeded order. Rows with the same
    `doc_id`, `source` and `text` are all represented by the one whose other columns sort first.
    """
    positions_df = _assign_positions(documents, schedules, budget, seed).select(
        "key", F.explode("positions").alias("position")
    )
    return (
        deduplicate_by_key(documents, _shuffle_key(seed))
        .join(positions_df, "key")
        .orderBy("position", "key")
        .select("row.*")
    )


def _shuffle_key(seed: int) -> Column:
    shuffle_hash = F.xxhash64(
        F.lit(seed), "doc_id", F.isnull("source"), "source", "text"
    )
    return F.struct(shuffle_hash.alias("lot"), "doc_id")


def _assign_positions(
    documents: DataFrame, schedules: DataFrame, budget: Budget, seed: int
) -> DataFrame:
    word_count = F.regexp_count(text_or_empty(), F.lit(_WORD)).cast("long")
    # Wrap the source in a struct to make it a null-safe join key.
    sizes_df = stored_copy(
        documents.select(_shuffle_key(seed), F.struct("source"), word_count).toDF(
            "key", "queue", "size"
        )
    )
    # Bucket by hash prefix to avoid skew: even the largest source is split evenly.
    block = F.shiftright("key.lot", 64 - block_count(sizes_df).bit_length())
    cumulative_df = with_running_aggregates(
        sizes_df, ["queue"], block, ["key"], {"before": Aggregate(F.sum, F.col("size"))}
    )
    cumulative_df = lookup_join(
        cumulative_df,
        _compute_source_targets(sizes_df, schedules, budget),
        ["queue"],
        ["key"],
    )

    midpoint = F.zeroifnull("before") + F.col("size") / 2
    num_copies = F.when(
        F.col("size") > 0, F.ceil((F.col("target") - midpoint) / F.col("source_size"))
    ).otherwise(0)
    demands = F.transform(
        F.array_repeat(midpoint, num_copies.cast("int")),
        lambda word_offset, epoch: (word_offset + epoch * F.col("source_size"))
        / F.col("target")
        * F.col("weight"),
    )
    return cumulative_df.select(
        "*",
        "key.doc_id",
        "queue.source",
        F.transform(demands, _invert_schedule_integral).alias("positions"),
    )


def _compute_source_targets(
    sizes_df: DataFrame, schedules: DataFrame, budget: Budget
) -> DataFrame:
    """Compute each source's size, integrated schedule and target word count."""
    sources_df = sizes_df.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources_df = stored_copy(
        sources_df.join(_integrate_schedules(schedules), "queue", "left").fillna(
            {"weight": 0.0}
        )
    )
    weight = F.col("weight")
    capacity = F.col("source_size") * budget.max_repeats
    words_per_weight, prev_uncapped_count = 0.0, None
    while True:
        is_uncapped = (weight > 0) & (weight * words_per_weight < capacity)
        uncapped_count, uncapped_weight, capped_words, total_words = sources_df.agg(
            F.count_if(is_uncapped),
            F.sum(F.when(is_uncapped, weight)),
            F.sum(F.when(~is_uncapped & (weight > 0), capacity).otherwise(0)),
            F.sum("source_size"),
        ).first()
        if uncapped_count in (0, prev_uncapped_count):
            return sources_df.withColumn(
                "target", F.least(weight * words_per_weight, capacity)
            )
        words_per_weight = max(
            words_per_weight,
            (total_words * budget.share - capped_words) / uncapped_weight,
        )
        prev_uncapped_count = uncapped_count


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each source's `weights`, cumulative integral at each time point (`areas`) and total integral (`weight`)."""
    grouped_df = schedules.groupBy(F.struct("source").alias("queue")).agg(
        F.count("*").alias("schedules"),
        F.first("weights").cast("array<double>").alias("weights"),
    )
    is_valid = "schedules = 1 AND size(weights) > 0 AND forall(weights, w -> w >= 0 AND w < double('inf'))"
    validation_error = (
        "raise_error('A source needs one schedule of finite, non-negative weights')"
    )
    trapezoids = "transform(slice(weights, 2, size(weights)), (w, i) -> (weights[i] + w) / 2 / (size(weights) - 1))"
    areas = f"aggregate({trapezoids}, array(0D), (sums, area) -> array_append(sums, element_at(sums, -1) + area))"
    return (
        grouped_df.selectExpr(
            "queue", f"IF({is_valid}, weights, {validation_error}) AS weights"
        )
        .withColumn(
            "weights",
            F.expr("IF(size(weights) = 1, concat(weights, weights), weights)"),
        )
        .withColumn("areas", F.expr(areas))
        .withColumn("weight", F.element_at("areas", -1))
    )


def _invert_schedule_integral(area: Column) -> Column:
    """Return the time at which the schedule's integral reaches `area`, by solving a quadratic in the matching segment."""
    weights, areas = F.col("weights"), F.col("areas")
    num_segments = F.size(weights) - 1
    segment = (
        F.least(
            F.size(F.filter(areas, lambda cumulative_area: cumulative_area <= area)),
            num_segments,
        )
        - 1
    )
    left = weights[segment]
    right = weights[segment + 1]
    remaining_area = (area - areas[segment]) * num_segments
    interpolated_weight = F.sqrt(
        F.greatest(left * left + 2 * (right - left) * remaining_area, F.lit(0.0))
    )
    return (
        segment
        + F.zeroifnull(F.try_divide(2 * remaining_area, left + interpolated_weight))
    ) / num_segments


def source_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and training positions under the standard curriculum."""
    documents = read_corpus(spark, data_dir, "documents")
    return plan_curriculum(documents, assign_schedules_round_robin(documents))

"""Mix sources to target weights, fitting each source's token budget by subset sum.

A source's target is met with full epochs over the source plus a sample of its documents. Documents
are counted by exact length, a bounded knapsack decides how many of each length fill the remainder,
and a seeded hash selects which ones. Only a source's length histogram has to fit in a single task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.columns import pack_row
from roadpulse.llm.knapsack import fit_budget
from roadpulse.llm.scratch import materialize, stored
from roadpulse.operators.frames import create_small_df
from roadpulse.operators.numbering import with_row_numbers

_OUTPUT_COLUMNS = ("size", "source_size", "target", "copies", "taken")
# Documents with the same source and length are ranked within 2**10 hash buckets to avoid skew.
_DRAW_RANGE_BITS = 10

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name. Unlisted sources and the null source get ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        schema = "source string, weight double"
        weights_df = create_small_df(sources.sparkSession, [*weights.items()], schema)
        return sources.join(weights_df, "source", "left").fillna(
            float(default), ["weight"]
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to sources in code point order, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered, _ = with_row_numbers(sources, ["source"])
        weight_index = ((F.col("row_no") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", F.lit([float(w) for w in weights])[weight_index]
        ).drop("row_no")

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix."""

    weighting: Weighting
    # Size of the mix, as a multiple of the corpus size.
    budget: float = 1.0
    # Maximum number of passes over any one source.
    max_epochs: float = 2.0
    seed: int = 0


def compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column to ``sources``, which must have ``source_size`` and ``weight``.

    The budget is allocated by weight. Each allocation is capped at ``max_epochs`` times the source
    size, and the excess is redistributed until none exceeds its cap or every source is capped.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_epochs)
    tokens_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * tokens_per_weight
        total_size, n_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum(size),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(cap, weight * tokens_per_weight)
            )
        tokens_per_weight = (total_size * budget - capped_tokens) / uncapped_weight
        prev_n_capped = n_capped


def plan_mix(docs: DataFrame, size: Column, config: MixConfig) -> DataFrame:
    """Compute how many copies of each row to include. ``docs`` needs ``doc_id`` and ``source``.

    Adds ``size``, the source's ``source_size`` and ``target``, ``copies`` and ``taken`` (size
    times copies), replacing existing columns with those names. For each source, ``taken`` sums to
    the rounded target, or to the closest total achievable with its document lengths.

    Null is treated as a separate source, and a null or negative size as 0. Rows of size 0 are only
    included in full epochs. Duplicate rows count as separate documents. The mix is deterministic
    for the same rows and seed, regardless of partitioning. Empty input produces empty output.
    """
    rows = docs.select(
        pack_row(docs, _OUTPUT_COLUMNS),
        "source",
        # Unlike the source name, this join key is never null, so equi-joins keep every source.
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(F.lit(config.seed), "doc_id").alias("draw"),
    ).withColumn("draw_range", F.shiftright("draw", 64 - _DRAW_RANGE_BITS))
    bucket_cols = ["key", "size", "draw_range"]
    with stored(rows.groupBy("source", *bucket_cols).count()) as bucket_counts:
        quotas = materialize(_compute_quotas(bucket_counts, config), "mix-quotas")

    sample_window = Window.partitionBy(*bucket_cols).orderBy(
        "draw", F.xxhash64(F.col("row").cast("string"))
    )
    is_sampled = F.row_number().over(sample_window) <= F.col("quota")
    plan = rows.join(quotas, bucket_cols).withColumn(
        "copies", F.col("passes") + is_sampled.cast("int")
    )
    plan = plan.withColumn("taken", F.col("size") * F.col("copies"))
    return plan.select("row.*", *_OUTPUT_COLUMNS)


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Repeat each row of :func:`plan_mix` ``copies`` times, numbering the copies in ``epoch``."""
    epochs = F.sequence(F.lit(0), F.col("copies") - 1)
    return plan.filter("copies > 0").withColumn("epoch", F.explode(epochs))


def _compute_quotas(bucket_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the full epochs and sampling quota for each source, length and hash bucket."""

    def fit_source(length_counts: pa.Table) -> pa.Table:
        """Solve one source's knapsack. A source of n tokens has at most sqrt(2n) distinct lengths."""
        length_counts = length_counts.sort_by("size")
        sizes = length_counts["size"].to_numpy()
        counts = length_counts["count"].to_numpy()
        selected = fit_budget(
            sizes, counts, length_counts["remainder"][0].as_py(), config.seed
        )
        return length_counts.select(["key", "size"]).append_column(
            "wanted", pa.array(selected)
        )

    source_sizes = bucket_counts.groupBy("key", "source").agg(
        F.expr("sum(size * count) AS source_size")
    )
    weighted = materialize(config.weighting(source_sizes), "mix-sources")
    sources = compute_source_targets(
        weighted, config.budget, config.max_epochs
    ).selectExpr(
        "key",
        "source_size",
        "target",
        "int(bigint(round(target)) DIV greatest(source_size, 1)) AS passes",
        "bigint(round(target)) % greatest(source_size, 1) AS remainder",
    )
    length_counts = (
        bucket_counts.filter("size > 0")
        .groupBy("key", "size")
        .agg(F.sum("count").alias("count"))
    )
    sample_counts = (
        length_counts.join(sources.select("key", "remainder"), "key")
        .groupBy("key")
        .applyInArrow(fit_source, "key string, size long, wanted long")
    )
    cumulative_window = Window.partitionBy("key", "size").orderBy("draw_range")
    preceding_rows = F.sum("count").over(cumulative_window) - F.col("count")
    return (
        bucket_counts.join(sample_counts, ["key", "size"], "left")
        .withColumn("quota", F.coalesce("wanted", F.lit(0)) - preceding_rows)
        .join(sources, "key")
        .select("key", "size", "draw_range", "source_size", "target", "passes", "quota")
    )

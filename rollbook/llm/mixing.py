"""Mix data sources to target weights by upsampling and downsampling their documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    floor,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from rollbook.llm.prefix_sums import with_prefix_sums
from rollbook.llm.rows import unnest_columns, nest_columns
from rollbook.llm.words import WORD_PATTERN
from rollbook.operators.joins import SideTable
from rollbook.operators.numbering import add_sequential_ids
from rollbook.outputs.scratch import materialize

Weights = Mapping[str | None, int] | Sequence[int]

DEFAULT_WEIGHTS = (5, 2, 1)


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("bigint")


def plan_mix(
    docs: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    budget: float = 1.5,
    max_rate: float = 2.0,
    size: Column | None = None,
) -> DataFrame:
    """Return one row per ``source`` with its ``source_size``, ``weight``, ``target`` and sampling ``rate``.

    A total of ``budget`` times the corpus size is allocated to sources by integer weight. Each target is
    capped at ``max_rate`` times its source's size, and the excess is redistributed to the others by weight.
    ``weights`` is either a mapping by source, where missing sources get weight 0, or a sequence cycled over
    the sources in code-point order. ``size`` defaults to ``word_count``.

    Null is treated as a regular source and sorts last. A source with zero size or weight gets target and
    rate 0. Sources are never collected to the driver, so high-cardinality values such as web hosts are fine.
    """
    sizes_df = docs.groupBy("source").agg(
        F.sum(word_count() if size is None else size).alias("source_size")
    )
    weight = col("weight")
    source_size = col("source_size")
    sources_df, totals = with_prefix_sums(
        _assign_weights(materialize(sizes_df), weights),
        [try_divide(source_size, weight), "source"],
        weight_before=weight,
        usable_before=when(weight > 0, source_size).otherwise(0),
        size_before=source_size,
    )
    # Sources hit their cap in this order. Each row assumes that only the preceding sources are capped. A wrong
    # assumption can only underestimate the allocation per unit of weight, so the maximum is the correct value.
    remaining_budget = lit(float(budget) * totals["size_before"]) - col(
        "usable_before"
    ) * float(max_rate)
    estimate = try_divide(
        remaining_budget, totals["weight_before"] - col("weight_before")
    )
    size_per_weight = sources_df.agg(F.max(estimate)).first()[0] or 0.0

    target = least(weight * size_per_weight, source_size * float(max_rate))
    rate = coalesce(try_divide(target, source_size), lit(0.0))
    return sources_df.select(
        "source", "source_size", "weight", target.alias("target"), rate.alias("rate")
    )


def resample_documents(
    docs: DataFrame, plan: DataFrame, seed: int = 0, list_undrawn: bool = False
) -> DataFrame:
    """Emit each document ``floor(rate)`` times, plus once more with probability ``rate - floor(rate)``.

    Adds ``source_size`` and ``target`` from the plan and a zero-based ``copy`` index, replacing existing columns
    with these names. Sampling uses a hash of ``seed`` and ``doc_id``, so it is deterministic across reruns and
    task retries, and rows with the same or a null id share one random value. Sources missing from the plan are
    dropped. With ``list_undrawn``, each unsampled document is retained as one row with a null ``copy``.
    Empty input gives empty output.
    """
    join_key = coalesce(concat(lit("="), "source"), lit("")).alias("source_key")
    random_value = shiftrightunsigned(
        xxhash64(lit(seed), col("doc_id").cast("bigint")), 11
    ) / float(2**53)
    rate_lookup = SideTable.stage(
        plan.select(join_key, "source_size", "target", "rate")
    )
    joined_df = rate_lookup.join_to(
        nest_columns(docs, join_key, draw=random_value),
        ["source_key"],
        spread_by="draw",
    )

    base_copies = floor("rate")
    num_copies = base_copies + (col("draw") < col("rate") - base_copies).cast("int")
    copy_indices = when(num_copies > 0, sequence(lit(0), (num_copies - 1).cast("int")))
    exploded_df = joined_df.withColumn(
        "copy", (explode_outer if list_undrawn else explode)(copy_indices)
    )
    return unnest_columns(exploded_df, "source_size", "target", "copy")


def _assign_weights(sizes_df: DataFrame, weights: Weights) -> DataFrame:
    is_mapping = isinstance(weights, Mapping)
    values = list(weights.values() if is_mapping else weights)
    if not values or any(not isinstance(value, int) or value < 0 for value in values):
        raise ValueError("weights must be whole numbers and not negative")
    if is_mapping:
        weight_exprs = (
            when(col("source").eqNullSafe(source), value)
            for source, value in weights.items()
        )
        return sizes_df.withColumn("weight", coalesce(*weight_exprs, lit(0)))
    ranked_df = add_sequential_ids(
        sizes_df.withColumn("unnamed", isnull("source")),
        ["unnamed", "source"],
        name="rank",
        after=-1,
    )
    return ranked_df.select(
        *sizes_df.columns,
        lit(values)[(col("rank") % len(values)).cast("int")].alias("weight"),
    )

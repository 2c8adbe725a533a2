"""Mixing sources to target weights by entropy balancing (Hainmueller, 2012).

The mix uses the per-document sampling rates that are closest, in relative entropy, to a uniform
rate of 1, subject to every source meeting its target word count:

    minimise    sum(rate * ln(rate) - rate)
    subject to  sum(size * rate) = target per source,   rate <= max_copies.

The solution is ``rate = min(max_copies, exp(tilt * size))``, with one dual variable, the tilt, per
source. Rates of long documents thus deviate most from 1, so few documents are dropped or repeated.
Newton's method finds the tilts, and Pareto order sampling (Rosen, 1997) rounds rates to integer
copy counts.

Only built-in functions are used. Every step aggregates before it shuffles, so a skewed source never
lands in a single partition, and the per-source table stays distributed.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktally.llm.columns import (
    WORD_PATTERN,
    join_lookup,
    to_valid_text,
    temp_column_name,
)
from clicktally.operators.ranking import with_running_total
from clicktally.sources.scratch import materialize

MAX_COPIES = 3
MAX_NEWTON_STEPS = 200
RELATIVE_TOLERANCE = 1e-6
# A tilt at which every rate underflows to 0 in double precision.
EXCLUSION_TILT = -1000.0
# Priorities are integers of DIGITS digits; radix selection runs one aggregation per digit.
DIGITS, DIGIT_BITS = 3, 12


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources in code point order, nulls last."""
    sources = docs.select(
        F.col(source).alias("source"), F.lit(1).alias("one")
    ).distinct()
    ranked = with_running_total(sources, [F.asc_nulls_last("source")], "one")
    weight_index = ((F.col("position") - 1) % len(weight_cycle)).cast("int")
    return ranked.select(
        "source", F.lit([float(w) for w in weight_cycle])[weight_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Add ``size``, ``rate``, ``copies``, ``source_size`` and ``target`` columns to each row.

    ``weights`` has a ``source`` and a ``weight`` column. The budget, ``budget_share`` of all words,
    is split across sources by weight. Each source is capped at ``max_copies`` times its size, and
    the excess is redistributed. A source ends within half a document of its target, and the result
    is deterministic regardless of partitioning.

    Null is treated as a regular source, and a source without a positive weight is excluded. A null
    or blank text has size 0 and no copies; texts are never truncated. Rows with the same id and
    text, null ids included, all count and are rounded together as one document. Empty input gives
    empty output.
    """
    plan_col = temp_column_name()
    planned = _add_sampling_plan(
        docs, plan_col, weights, budget_share, max_copies, seed, doc_id, text, source
    )
    output_cols = ("size", "source_size", "target", "rate", "copies")
    return planned.withColumns(
        {name: F.col(plan_col)[name] for name in output_cols}
    ).drop(plan_col)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Resample ``docs``, emitting each row unchanged ``copies`` times as given by ``plan_mix``."""
    plan_col = temp_column_name()
    planned = _add_sampling_plan(
        docs, plan_col, weights, budget_share, max_copies, seed, doc_id, text, source
    )
    copies = F.explode(F.array_repeat(F.lit(0), F.col(plan_col)["copies"]))
    return planned.withColumn(plan_col, copies).drop(plan_col)


def compute_capped_targets(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling on its ``source_size`` and ``weight``."""
    cap = F.col("source_size") * max_copies
    level = 0.0
    while True:
        is_capped = F.col("weight") * level > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            _deterministic_sum(F.when(~is_capped, F.col("weight")), places=18),
        ).first()
        next_level = (
            (budget_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(F.col("weight") * level, cap))
        level = next_level


def solve_tilts(
    size_histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Add the ``tilt`` at which each source's expected word count meets its target.

    ``size_histogram`` holds the total ``words`` per source and document ``size``. Sources are
    disjoint, so the dual's Hessian is diagonal and one aggregation yields a Newton step for all of
    them. A step that leaves the bracket around the root falls back to geometric bisection.
    """
    tilt, low, high, target = map(F.col, ("tilt", "low", "high", "target"))
    log_ratio = F.log(F.try_divide("target", "source_size"))
    bounds = [
        F.try_divide(log_ratio, F.col(size_col)) for size_col in ("shortest", "longest")
    ]
    initial_tilt = (
        F.when(target <= 0, EXCLUSION_TILT)
        .when(target >= F.col("source_size") * max_copies, math.log(max_copies))
        .otherwise(log_ratio * F.try_divide("documents", "source_size"))
    )
    state = targets.withColumns(
        {"tilt": initial_tilt, "low": F.least(*bounds), "high": F.greatest(*bounds)}
    )
    state_cols = ["source", "source_size", "target", "tilt", "low", "high"]

    rate = _sampling_rate(tilt, F.col("size"), max_copies)
    slope = F.when(rate < max_copies, rate * F.col("words") * F.col("size"))
    gradient = F.coalesce("expected", F.lit(0.0)) - target
    converged = F.abs(gradient) <= F.greatest(F.lit(0.25), target * RELATIVE_TOLERANCE)
    newton_tilt = tilt - F.try_divide(gradient, F.col("curvature"))
    bracketed_tilt = F.when((low < newton_tilt) & (newton_tilt < high), newton_tilt)
    for _ in range(MAX_NEWTON_STEPS):
        moments = (
            join_lookup(size_histogram, state.select(state_cols), ["source"])
            .groupBy(state_cols)
            .agg(
                _deterministic_sum(rate * F.col("words")).alias("expected"),
                _deterministic_sum(slope).alias("curvature"),
            )
        )
        narrowed = moments.withColumns(
            {
                "settled": converged,
                "low": F.when(gradient < 0, tilt).otherwise(low),
                "high": F.when(gradient > 0, tilt).otherwise(high),
            }
        )
        next_tilt = F.coalesce(
            F.when(F.col("settled"), tilt),
            bracketed_tilt,
            F.sign(low) * F.sqrt(low * high),
        )
        state = materialize(narrowed.withColumn("tilt", next_tilt))
        if state.filter(~F.col("settled")).isEmpty():
            return state.select("source", "source_size", "target", "tilt")
    raise ArithmeticError(f"the tilts did not settle in {MAX_NEWTON_STEPS} steps")


def _add_sampling_plan(
    docs: DataFrame,
    plan_col: str,
    weights: DataFrame,
    budget_share: float,
    max_copies: int,
    seed: int,
    doc_id: str,
    text: str,
    source: str,
) -> DataFrame:
    """Fit the mix on document sizes only, then add each row's plan as the struct ``plan_col``."""
    if budget_share < 0 or max_copies < 1:
        raise ValueError("the budget cannot be negative, and one copy must be allowed")
    size = F.regexp_count(to_valid_text(text), F.lit(WORD_PATTERN)).cast("long")
    draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 12) + 0.5
    ) / 2.0**52
    stats = F.struct(size.alias("size"), draw.alias("draw"))
    doc_stats = materialize(
        docs.select(F.col(source).alias("source"), F.inline(F.array(stats)))
    )

    size_histogram = materialize(
        doc_stats.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    targets = compute_capped_targets(
        _aggregate_sources(size_histogram, weights), budget_share, max_copies
    )
    fitted = _add_rounding_cutoffs(
        doc_stats, solve_tilts(size_histogram, targets, max_copies), max_copies
    )

    stats_col = temp_column_name()
    lookup = fitted.select("source", F.struct("*").alias(plan_col))
    joined = join_lookup(
        docs.withColumn(stats_col, stats), lookup, {"source": F.col(source)}
    )
    params = F.col(plan_col)
    size = F.col(stats_col)["size"]
    rate = _sampling_rate(params["tilt"], size, max_copies)
    priority = _round_up_priority(rate, F.col(stats_col)["draw"])
    rounded_up = F.coalesce(
        (priority < params["cut"]) | (priority == params["closer"]), F.lit(False)
    )
    plan = F.struct(
        size.alias("size"),
        params["source_size"].alias("source_size"),
        params["target"].alias("target"),
        rate.alias("rate"),
        (F.floor(rate).cast("int") + rounded_up.cast("int")).alias("copies"),
    )
    return joined.withColumn(plan_col, plan).drop(stats_col)


def _aggregate_sources(size_histogram: DataFrame, weights: DataFrame) -> DataFrame:
    source_stats = size_histogram.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.sum(F.try_divide("words", "size")).alias("documents"),
        F.min(F.nullif("size", F.lit(0))).alias("shortest"),
        F.max("size").alias("longest"),
    )
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted = join_lookup(source_stats, source_weights, ["source"])
    return materialize(weighted.withColumn("weight", F.greatest("weight", F.lit(0.0))))


def _add_rounding_cutoffs(
    doc_stats: DataFrame, tilts: DataFrame, max_copies: int
) -> DataFrame:
    """Add each source's ``cut`` and ``closer``, which select the documents to round up.

    Priorities below ``cut`` are rounded up, as many as fit within the source's target. The cutoff
    is found by radix selection, so a window partition has at most ``2**DIGIT_BITS`` rows.
    ``closer`` is the one additional priority, if any, that best fills the remaining shortfall.
    """
    rate = _sampling_rate(F.col("tilt"), F.col("size"), max_copies)
    priority = _round_up_priority(rate, F.col("draw"))
    cutoff = F.col("cut")
    shortfall = F.col("missing")
    rounded_down_words = F.sum(F.floor(rate) * F.col("size"))
    state = materialize(
        join_lookup(doc_stats, tilts, ["source"])
        .groupBy(tilts.columns)
        .agg(
            (F.col("target") - rounded_down_words).alias("missing"),
            F.lit(0).cast("long").alias("cut"),
        )
    )
    for digit in reversed(range(DIGITS)):
        bucket_width = 2 ** (digit * DIGIT_BITS)
        range_end = cutoff + bucket_width * 2**DIGIT_BITS
        buckets = (
            join_lookup(doc_stats, state, ["source"])
            .filter((cutoff <= priority) & (priority < range_end))
            .groupBy(
                "source", "missing", (priority - priority % bucket_width).alias("cell")
            )
            .agg(F.sum("size").alias("words"))
        )
        running_total = F.sum("words").over(
            Window.partitionBy("source").orderBy("cell")
        )
        selection = (
            buckets.withColumn("fits", running_total <= shortfall)
            .groupBy("source")
            .agg(
                F.sum(F.when(F.col("fits"), F.col("words"))).alias("added"),
                F.min(F.when(~F.col("fits"), F.col("cell"))).alias("refused"),
            )
        )
        state = materialize(
            join_lookup(state, selection, ["source"]).select(
                *tilts.columns,
                (shortfall - F.coalesce("added", F.lit(0))).alias("missing"),
                F.coalesce("refused", range_end).alias("cut"),
            )
        )
    error = F.abs(F.col("words") - shortfall)
    best_fit_priorities = (
        join_lookup(doc_stats, state, ["source"])
        .filter(priority >= cutoff)
        .groupBy("source", "missing", priority.alias("priority"))
        .agg(F.sum("size").alias("words"))
        .filter(error < shortfall)
        .groupBy("source")
        .agg(F.min_by("priority", F.struct(error, "priority")).alias("closer"))
    )
    return materialize(join_lookup(state, best_fit_priorities, ["source"]))


def _sampling_rate(tilt: Column, size: Column, max_copies: int) -> Column:
    return (
        F.when(size == 0, 0.0)
        .when(tilt * size >= math.log(max_copies), float(max_copies))
        .otherwise(F.least(F.exp(tilt * size), F.lit(float(max_copies))))
    )


def _round_up_priority(rate: Column, draw: Column) -> Column:
    """Return the Pareto sampling priority (lowest rounds up first), or null for an integer rate."""
    fraction = rate - F.floor(rate)
    odds_numerator = draw * (1 - fraction)
    odds_denominator = fraction * (1 - draw)
    scale = float(2 ** (DIGITS * DIGIT_BITS) - 1)
    return F.when(
        fraction > 0,
        F.floor(odds_numerator / (odds_numerator + odds_denominator) * scale),
    )


def _deterministic_sum(value: Column, places: int = 9) -> Column:
    """Sum doubles as decimals so that the result does not depend on row order."""
    return F.sum(value.cast(f"decimal(38, {places})")).cast("double")

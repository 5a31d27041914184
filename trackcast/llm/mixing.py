"""Resample sources to target mixture weights by entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's token target, the mix uses those that minimize the
KL divergence from sampling every document once. The convex dual has one Lagrange multiplier per
source, its ``tilt``, and the solution is ``rate = min(exp(tilt * size), max_copies)``. Newton's
method solves for the tilts, computing the gradient and diagonal Hessian in one aggregation per
step. The rates are then rounded to integer copy counts in a way that preserves the totals.
Per-source state stays in a DataFrame throughout, so there is no limit on the number of sources.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exp,
    explode,
    floor,
    get,
    least,
    lit,
    log,
    regexp_count,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from trackcast.functions.hashing import hash_fraction
from trackcast.llm.frames import (
    attach,
    with_running_total,
    materialize,
    sanitize_text,
    unused_column_name,
)
from trackcast.operators.joins import Dimension, estimate_size_bytes
from trackcast.sources.store import create_small_table
from trackcast.workspace import tidy

_MAX_STEPS = 100
_TOLERANCE = 1e-7

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: Column) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).cast("long")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    size_fn: Callable[[Column], Column] = word_count,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Build a sampling plan with one row per document.

    Each row has the document's ``size``, ``rate`` and ``copies``, and its source's ``source_size``
    and ``target``. A total of ``budget`` times the corpus size is allocated in proportion to
    ``weights``: either a mapping by source name, or a list assigned round-robin to the sources in
    code point order, nulls last. Each target is capped at ``max_copies`` times the source's size,
    and the excess is redistributed to the other sources. Copy counts are deterministic and bring
    each source within half a document of its target.

    Null is treated as a regular source, and a source without a weight gets a target of 0. Null text
    is treated as empty, and a document of size 0 keeps one copy. Duplicate rows all count and get
    the same number of copies, so they are rounded as a unit. Other columns are ignored; empty input
    gives an empty plan.
    """
    keys = _row_key_columns(id_col, text_col, source_col)
    source = col(source_col).cast("string")
    sizes = materialize(
        docs.select(
            *[key.alias(name) for name, key in keys.items()],
            col(id_col).alias("doc_id"),
            source.alias("source"),
            _source_key(source),
            size_fn(sanitize_text(text_col)).alias("size"),
        )
    )
    sources = _solve_source_tilts(sizes, weights, budget, max_copies)
    return _round_to_copies(sizes, sources, max_copies).select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies", *keys
    )


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Replicate or drop each row of ``docs`` according to its copy count from :func:`plan_mix`."""
    keys = _row_key_columns(id_col, text_col, source_col)
    copies_col = unused_column_name(docs)
    copy_counts = (
        plan.filter("copies > 0")
        .select(*keys, col("copies").alias(copies_col))
        .distinct()
    )
    joined = attach(docs, materialize(copy_counts), keys)
    return joined.withColumn(copies_col, explode(sequence(lit(1), copies_col))).drop(
        copies_col
    )


def _row_key_columns(id_col: str, text_col: str, source_col: str) -> dict[str, Column]:
    """Return join keys that identify a row up to duplicates, even with null or non-unique ids."""
    return {
        "id_key": xxhash64(id_col),
        "content_key": xxhash64(
            sanitize_text(text_col), col(source_col).isNull(), source_col
        ),
    }


def _source_key(source: Column) -> Column:
    """Return a non-null grouping key for the source that sorts the null source last."""
    return coalesce(concat(lit("="), source), lit("null")).alias("group")


@tidy
def _solve_source_tilts(
    sizes: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    """Solve for each source's ``tilt``.

    The result also includes ``whole``, the tokens sampled if all rates are rounded down, and
    ``open``, the tokens in documents whose rates can be rounded up.
    """
    histogram = materialize(sizes.groupBy("group", "size").count(), narrow=True)
    rate = _sampling_rate(max_copies)
    size = col("size")
    tokens = col("size") * col("count")
    sources = histogram.groupBy("group").agg(
        F.sum(tokens).alias("source_size"), F.sum(tokens * 1.0 * size).alias("squares")
    )
    sources = _with_targets(
        materialize(_with_weights(sources, weights), narrow=True), budget, max_copies
    )
    sources = _initialize_tilt(sources, max_copies)
    state_cols = sources.columns
    size_bytes = estimate_size_bytes(sources)
    aggregations = {
        "gradient": F.sum(tokens * rate) - col("target"),
        "curvature": F.sum(when(rate < max_copies, tokens * rate * size)),
        "whole": F.sum(tokens * floor(rate)),
        "open": F.sum(when(rate > floor(rate), tokens).otherwise(0)),
    }
    for _ in range(_MAX_STEPS):
        joined = Dimension(sources.select(state_cols), "group", size_bytes).attach(
            histogram, "size"
        )
        derivatives = joined.groupBy(state_cols).agg(
            *[expr.alias(name) for name, expr in aggregations.items()]
        )
        sources = materialize(_newton_step(derivatives), narrow=True)
        if not sources.filter("NOT settled").count():
            return sources
    raise RuntimeError(
        f"The sampling rates did not settle in {_MAX_STEPS} Newton steps."
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_small_table(
            sources.sparkSession, rows, "source string, weight double"
        )
        return sources.join(
            weights_df.select(_source_key(weights_df.source), "weight"), "group", "left"
        ).fillna(0)
    ranked, _ = with_running_total(sources.withColumn("one", lit(1)), ["group"], "one")
    weight_index = ((col("through") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", get(lit(list(map(float, weights))), weight_index)
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add token targets by water-filling, redistributing the excess from capped sources."""
    weight = col("weight")
    capacity = max_copies * col("source_size")
    level = 0.0
    while True:
        is_capped = weight * level >= capacity
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (budget * total_tokens - capped_tokens) / uncapped_weight)
            <= level
        ):
            return sources.withColumn("target", least(weight * level, capacity))
        level = next_level


def _initialize_tilt(sources: DataFrame, max_copies: int) -> DataFrame:
    """Add an initial ``tilt`` and a [``low``, ``high``] bracket containing any finite solution."""
    ratio = try_divide("target", "source_size")
    tilt = (
        when(col("target") == 0, -math.inf)
        .when(ratio >= max_copies, math.inf)
        .otherwise(log(ratio) * col("source_size") / col("squares"))
    )
    bracket = {"low": least(log(ratio), lit(0.0)), "high": lit(math.log(max_copies))}
    return sources.select(
        "group", "source_size", "target", tilt.alias("tilt")
    ).withColumns(bracket)


def _newton_step(derivatives: DataFrame) -> DataFrame:
    """Narrow each bracket and take a Newton step, using bisection if it leaves the bracket."""
    tilt, gradient = col("tilt"), col("gradient")
    low = when(gradient < 0, tilt).otherwise(col("low"))
    high = when(gradient > 0, tilt).otherwise(col("high"))
    newton_tilt = tilt - try_divide(gradient, "curvature")
    converged = F.abs(gradient) <= _TOLERANCE * col("target")
    next_tilt = when((low < newton_tilt) & (newton_tilt < high), newton_tilt).otherwise(
        (low + high) / 2
    )
    tilt = when(converged, tilt).otherwise(next_tilt)
    return derivatives.withColumns(
        {"tilt": tilt, "low": low, "high": high, "settled": converged}
    )


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    return when(col("size") > 0, capped_rate).otherwise(1.0)


def _round_to_copies(
    sizes: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Round sampling rates to integer copy counts using Pareto sampling (Rosén, 1997).

    Documents are ranked by their randomized odds of an extra copy and rounded up as long as that
    brings their source closer to its target. All sources share one global sort, so a large source
    is spread over many tasks. A sentinel row after each source resets the running total to 0.
    """
    source_stats = sources.select("group", "source_size", "target", "tilt", "whole")
    rate = col("rate")
    uniform = hash_fraction("mix", "id_key", "content_key")
    fraction = rate - floor(rate)
    candidates = (
        Dimension(source_stats, "group", estimate_size_bytes(source_stats))
        .attach(sizes, "id_key")
        .withColumn("rate", _sampling_rate(max_copies))
        .withColumn(
            "turn", try_divide(uniform * (1 - fraction), (1 - uniform) * fraction)
        )
        .withColumn("open", when(fraction > 0, col("size")).otherwise(0))
    )
    sentinels = sources.select(
        "group", lit(math.inf).alias("turn"), (-col("open")).alias("open")
    )
    ranked, _ = with_running_total(
        candidates.unionByName(sentinels, allowMissingColumns=True),
        ["group", "turn", "id_key"],
        "open",
    )
    midpoint = col("whole") + col("through") - col("size") / 2
    extra_copy = ((fraction > 0) & (midpoint <= col("target"))).cast("int")
    return ranked.dropna(subset="size").withColumn(
        "copies", floor(rate).cast("int") + extra_copy
    )

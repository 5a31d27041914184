"""Exploratory statistics on a label's distribution and its relationship to other columns.

Every operator aggregates first, then derives shares and overall statistics from windows over the
small result or from scalar subqueries. Those using ``Aggregates`` also accept pre-aggregated rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count_if,
    desc_nulls_last,
    expr,
    inline,
    lit,
    map_from_arrays,
    row_number,
    struct,
    trim,
    try_divide,
    when,
)

from trackcast.functions.aggregates import is_non_constant
from trackcast.functions.distributions import f_upper_tail
from trackcast.functions.scalar import (
    band,
    bin_index,
    finite_or_null,
    is_finite,
    percent_change,
)
from trackcast.functions.sql_text import cast_exprs
from trackcast.operators.cells import Aggregates
from trackcast.operators.columns import floating_columns, melt
from trackcast.operators.ranking import top_and_bottom_groups
from trackcast.workspace import materialize

TOP, REST = "top", "rest"

# P-values below this threshold are reported as 0.
NEGLIGIBLE_P_VALUE = 1e-9


def column_quality(
    df: DataFrame, cols: Sequence[str], ranges: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Count null, non-finite, blank and out-of-range values per column in a single scan."""
    dtypes = dict(df.dtypes)
    float_cols = floating_columns(df)
    always_false = lit(False)

    def profile_column(name: str) -> Column:
        checks = {
            "n_null": F.col(name).isNull(),
            "n_non_finite": ~is_finite(name) if name in float_cols else always_false,
            "n_blank": trim(name) == "" if dtypes[name] == "string" else always_false,
            "n_out_of_range": (
                ~finite_or_null(name).between(*ranges[name])
                if name in ranges
                else always_false
            ),
        }
        counts = [
            count_if(condition).alias(metric) for metric, condition in checks.items()
        ]
        return struct(
            lit(name).alias("column_name"), F.count("*").alias("n_rows"), *counts
        )

    return _aggregate_and_explode(df.groupBy(), [profile_column(name) for name in cols])


def distribution_summary(df: DataFrame, col: str, below: float = 25) -> DataFrame:
    """Summarize a score in one row: mean, median, p90, zeros and the share under ``below``."""
    score, aggs = F.col(col), Aggregates(df)
    return df.agg(
        aggs.mean(col).alias(f"mean_{col}"),
        aggs.quantile(col, 0.5).alias(f"median_{col}"),
        aggs.quantile(col, 0.9).alias("top_decile_cut"),
        aggs.count(score == 0).alias("n_zero"),
        aggs.share(score == 0).alias("zero_share"),
        aggs.share(score < below).alias(f"share_below_{below}"),
    )


def histogram(df: DataFrame, col: str, lo: float, hi: float, bins: int) -> DataFrame:
    """Count rows in equal-width bins from ``lo`` to ``hi``, including empty bins.

    Only the last bin includes its upper edge.
    """
    width = (hi - lo) / bins
    bin_counts = (
        df.filter(F.col(col).between(lo, hi))
        .groupBy(bin_index((F.col(col) - lo) / width, bins).alias("bin"))
        .agg(Aggregates(df).count().alias("count"))
    )
    all_bins = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    n_rows = coalesce("count", lit(0))
    return all_bins.join(bin_counts, "bin", "left").select(
        "bin",
        (lo + F.col("bin") * width).alias("lower_edge"),
        (lo + (F.col("bin") + 1) * width).alias("upper_edge"),
        n_rows.alias("n_rows"),
        share_of_total(n_rows).alias("row_share"),
    )


def label_correlations(
    df: DataFrame, label: str, cols: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute Pearson's ``r`` between the label and each ``feature``, overall or per group."""
    aggs = Aggregates(df)
    correlations = [
        struct(
            lit(name).alias("feature"),
            aggs.count_values(name, F.col(label).isNotNull()).alias("n_pairs"),
            aggs.correlation(name, label).alias("r"),
        )
        for name in cols
    ]
    return _aggregate_and_explode(df.groupBy(*keys), correlations)


def anova(df: DataFrame, factors: Sequence[str], label: str) -> DataFrame:
    """Run a one-way ANOVA of the label, returning one row per ``factor``.

    All factors share one two-stage aggregation, so there is no limit on their cardinality.
    """
    levels = list(map(expr, cast_exprs(factors, "string")))
    aggs = Aggregates(df)
    group_stats = (
        _append_null_row(df)
        .unpivot(df.drop(*factors).columns, levels, "factor", "level")
        .withColumn(label, when(F.col("level").isNotNull(), F.col(label)))
        .groupBy("factor", "level")
        .agg(
            aggs.count_values(label).alias("size"),
            aggs.mean(label).alias("mean"),
            when(is_non_constant(label), aggs.variance(label)).alias("variance"),
        )
    )
    # Center near the grand mean to avoid catastrophic cancellation in the sum of squares.
    size, deviation = F.col("size"), F.col("gap")
    centered_ss = F.sum(size * deviation * deviation) - try_divide(
        F.sum(size * deviation) ** 2, F.sum(size)
    )
    sums_of_squares = (
        group_stats.withColumn("gap", F.col("mean") - df.agg(aggs.mean(label)).scalar())
        .groupBy("factor")
        .agg(
            F.sum(size).alias("n_rows"),
            F.count("mean").alias("n_groups"),
            when(is_non_constant("mean"), centered_ss)
            .otherwise(0.0)
            .alias("ss_between"),
            coalesce(F.sum(size * F.col("variance")), lit(0.0)).alias("ss_within"),
        )
    )
    ss_between = F.col("ss_between")
    ss_within = F.col("ss_within")
    dof_between = F.col("n_groups") - 1
    dof_within = F.col("n_rows") - F.col("n_groups")
    f_stat = try_divide(
        try_divide(ss_between, dof_between), try_divide(ss_within, dof_within)
    )
    p_value = f_upper_tail(f_stat, dof_between, dof_within)
    return sums_of_squares.withColumns(
        {
            "eta_squared": try_divide(ss_between, ss_between + ss_within),
            "f_stat": f_stat,
            "p_value": when(p_value < NEGLIGIBLE_P_VALUE, 0.0).otherwise(p_value),
        }
    )


def segment_profile(
    df: DataFrame, key: str, label: str, cols: Sequence[str]
) -> DataFrame:
    """Profile each segment, returning one row per non-null key and ``feature`` that has values.

    ``deviation_pct`` compares the segment mean with the overall mean, and ``feature_rank`` orders
    a segment's features by it. ``row_share`` and the mean label are segment-level statistics.
    """
    means = [avg(name).alias(name) for name in cols]
    sums = array(*[F.sum(F.col(name).cast("double")) for name in cols]).alias("_sums")
    counts = array(*map(F.count, cols)).alias("_counts")
    size = F.count("*").alias("_rows")
    mean_label = avg(label).alias(f"mean_{label}")
    group_stats = materialize(
        df.groupBy(key).agg(size, mean_label, sums, counts, *means)
    )
    pooled_exprs = [
        expr(f"try_divide(sum(_sums[{i}]), sum(_counts[{i}]))")
        for i in range(len(cols))
    ]
    n_rows, *pooled_means = group_stats.agg(F.sum("_rows"), *pooled_exprs).first()
    overall_means = map_from_arrays(
        lit(list(cols)), lit(pooled_means).cast("array<double>")
    )
    segments = group_stats.filter(F.col(key).isNotNull()).withColumn(
        "row_share", F.col("_rows") / n_rows
    )
    rank_window = Window.partitionBy(key).orderBy(
        desc_nulls_last("deviation_pct"), "feature"
    )
    return (
        melt(segments, [key, "row_share", f"mean_{label}"], cols, "segment_mean")
        .filter(F.col("segment_mean").isNotNull())
        .withColumn("overall_mean", overall_means[F.col("feature")])
        .withColumn("deviation_pct", percent_change("segment_mean", "overall_mean"))
        .withColumn("feature_rank", row_number().over(rank_window))
    )


def interaction_grid(
    df: DataFrame, axes: Mapping[str, Column], value: str
) -> DataFrame:
    """Compute ``n_rows`` and the mean of ``value`` for each cell of the ``axes`` grid."""
    cells = df.groupBy(*[axis_expr.alias(name) for name, axis_expr in axes.items()])
    return cells.agg(F.count("*").alias("n_rows"), avg(value).alias(f"mean_{value}"))


def with_cohort(df: DataFrame, label: str, q: float = 0.9) -> DataFrame:
    """Filter to labelled rows and add ``cut`` (the label's ``q`` quantile) and ``cohort``.

    Rows at or above the cutoff are 'top' and the others 'rest'. A DataFrame that already has both
    columns is returned unchanged, so several reports can share one cutoff.
    """
    if {"cut", "cohort"} <= set(df.columns):
        return df
    labelled = df.filter(F.col(label).isNotNull())
    cutoff = lit(labelled.agg(Aggregates(df).quantile(label, q)).first()[0]).cast(
        "double"
    )
    cohort = when(F.col(label) >= cutoff, TOP).otherwise(REST)
    return labelled.withColumns({"cut": cutoff, "cohort": cohort})


def top_quantile_contrast(
    df: DataFrame, label: str, cols: Sequence[str], q: float = 0.9
) -> DataFrame:
    """Compare the mean of each ``feature`` between the top cohort and the rest."""
    is_top = F.col("cohort") == TOP
    aggs = Aggregates(df)
    contrasts = [
        struct(
            lit(name).alias("feature"),
            F.max("cut").alias(f"{label}_cut"),
            aggs.count(is_top).alias("n_top"),
            aggs.count(~is_top).alias("n_rest"),
            *_contrast_columns(aggs, name, is_top, "rest_mean"),
        )
        for name in cols
    ]
    return _aggregate_and_explode(with_cohort(df, label, q).groupBy(), contrasts)


def extreme_group_contrast(
    df: DataFrame,
    key: str,
    label: str,
    cols: Sequence[str],
    k: int = 15,
    min_rows: int = 1,
) -> DataFrame:
    """Compare each ``feature`` between the top and bottom ``k`` groups, weighted equally."""
    groups = top_and_bottom_groups(df, key, label, cols, k, min_rows)
    is_top = F.col("side") == TOP
    aggs = Aggregates(groups)
    contrasts = [
        struct(
            lit(col).alias("feature"),
            *_contrast_columns(aggs, f"mean_{col}", is_top, "bottom_mean"),
        )
        for col in cols
    ]
    return _aggregate_and_explode(groups.groupBy(), contrasts)


def rule_coverage(
    df: DataFrame, label: str, rules: Mapping[str, Column], q: float = 0.9
) -> DataFrame:
    """Compute the count, share and mean label of matching rows for each cohort and rule."""
    aggs = Aggregates(df)

    def build_coverage_struct(cohort: str, name: str) -> Column:
        in_cohort = F.col("cohort") == cohort
        matches_rule = in_cohort & rules[name]
        return struct(
            lit(cohort).alias("cohort"),
            lit(name).alias("rule_name"),
            aggs.count(matches_rule).alias("n_rows"),
            try_divide(aggs.count(matches_rule), aggs.count(in_cohort)).alias(
                "cohort_share"
            ),
            aggs.mean(label, matches_rule).alias(f"mean_{label}"),
        )

    structs = [
        build_coverage_struct(cohort, name) for cohort in (TOP, REST) for name in rules
    ]
    return _aggregate_and_explode(with_cohort(df, label, q).groupBy(), structs)


def bucket_summary(
    df: DataFrame,
    col: str,
    edges: Sequence[float],
    names: Sequence[str],
    label: str,
    q: float = 0.9,
) -> DataFrame:
    """Summarize each ``band`` of ``col``: mean label, gap to the overall mean, top-cohort share.

    Rows with a null ``col`` belong to no band, but still count towards the overall statistics.
    """
    aggs = Aggregates(df)
    band_stats = (
        with_cohort(df, label, q)
        .groupBy(band(col, edges, names).alias("band"))
        .agg(
            aggs.count().alias("n_rows"),
            aggs.total(label).alias("total"),
            aggs.count(F.col("cohort") == TOP).alias("n_top"),
        )
    )
    mean = F.col("total") / F.col("n_rows")
    summary = band_stats.select(
        "band",
        "n_rows",
        mean.alias(f"mean_{label}"),
        (mean - _grand_total(F.col("total")) / _grand_total(F.col("n_rows"))).alias(
            "gap_to_overall"
        ),
        share_of_total(F.col("n_top")).alias("share_of_top"),
    )
    return summary.filter(F.col("band").isNotNull())


def sentinel_audit(
    df: DataFrame, col: str, cols: Sequence[str], sentinel: float = 0
) -> DataFrame:
    """Compare rows where ``col`` is the sentinel ('zero'), null ('unknown') or neither ('rated').

    If their means are similar, the sentinel is more likely missing data than a real measurement.
    """
    value, aggs = F.col(col), Aggregates(df)
    cohort = (
        when(value.isNull(), "unknown")
        .when(value == sentinel, "zero")
        .otherwise("rated")
    )
    mean_cols = [f"{name}_mean" for name in cols]
    cohort_stats = df.groupBy(cohort.alias("cohort")).agg(
        aggs.count().alias("n_rows"),
        *[aggs.mean(name).alias(alias) for name, alias in zip(cols, mean_cols)],
    )
    return cohort_stats.select(
        "cohort",
        "n_rows",
        share_of_total(F.col("n_rows")).alias("row_share"),
        *mean_cols,
    )


def share_of_total(count: Column) -> Column:
    """Return ``count`` as a fraction of its column total.

    Uses an unpartitioned window, so it is only suitable for small, fixed-size tables.
    """
    return try_divide(count, _grand_total(count))


def _grand_total(count: Column) -> Column:
    return F.sum(count).over(Window.partitionBy())


def _append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so empty input still yields report rows. Statistics are unaffected."""
    null_row = df.sparkSession.range(1, numPartitions=1).select()
    return df.unionByName(null_row, allowMissingColumns=True)


def _contrast_columns(
    aggs: Aggregates, col: str, is_top: Column, rest_alias: str
) -> list[Column]:
    top = aggs.mean(col, is_top)
    rest = aggs.mean(col, ~is_top)
    return [
        top.alias("top_mean"),
        rest.alias(rest_alias),
        percent_change(top, rest).alias("diff_pct"),
    ]


def _aggregate_and_explode(
    grouped: GroupedData, structs: Sequence[Column]
) -> DataFrame:
    """Run a single aggregation and explode each struct of aggregates into its own row."""
    return (
        grouped.agg(array(*structs).alias("_rows"))
        .select("*", inline("_rows"))
        .drop("_rows")
    )

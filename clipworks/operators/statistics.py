"""Summary statistics for dataset size and class balance. Each starts with a partial aggregation of its input."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_videos_per_split(df: DataFrame) -> DataFrame:
    """Return the count and share of videos for each value of ``subset``, including null."""
    counts = df.groupBy("subset").agg(F.count("*").alias("n_videos"))
    return counts.withColumn(
        "share", F.col("n_videos") / df.selectExpr("count(*)").scalar()
    )


def count_videos_per_class(df: DataFrame) -> DataFrame:
    return (
        df.filter("class_id IS NOT NULL")
        .groupBy("class_id")
        .agg(F.count("*").alias("n_videos"))
    )


def get_top_classes(class_sizes: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` largest classes, ranked from 1. Ties are broken by ascending ``class_id``."""
    order = [F.desc("n_videos"), F.asc("class_id")]
    rank = F.row_number().over(Window.orderBy(*order))
    return (
        class_sizes.orderBy(*order)
        .limit(k)
        .select(rank.alias("rank"), "class_id", "n_videos")
    )


def _size_distribution(class_sizes: DataFrame) -> DataFrame:
    """Return a single row with the number of classes of each size, or no rows if there are no classes.

    Distinct sizes sum to at most the number of videos n, so the collected list has fewer than sqrt(2n) entries.
    """
    return (
        class_sizes.groupBy(F.col("n_videos").alias("size"))
        .agg(F.count("*").alias("n"))
        .selectExpr(
            "sort_array(collect_list(struct(size, n))) AS sizes",
            "min(size) AS smallest",
            "max(size) - min(size) AS span",
            "sum(n) AS n_classes",
            "sum(size * n) / sum(n) AS mean",
        )
        .filter("n_classes > 0")
    )


def class_size_histogram(class_sizes: DataFrame, bins: int = 15) -> DataFrame:
    """Compute an equal-width histogram of class sizes. Only the last bin includes its upper edge.

    If all sizes are equal, the bins span a range of width 1 centered on that size.
    """
    bin_index_sql = f"IF(span = 0, {bins // 2}, least({bins - 1}, (s.size - smallest) * {bins} div span))"

    def bin_edge_sql(index: str) -> str:
        return (
            f"smallest + IF(span = 0, {index} / {bins} - 0.5D, {index} * span / {bins})"
        )

    return (
        _size_distribution(class_sizes)
        .selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
        .selectExpr(
            "bin",
            f"{bin_edge_sql('bin')} AS lo",
            f"{bin_edge_sql('(bin + 1)')} AS hi",
            f"aggregate(sizes, 0L, (total, s) -> total + IF({bin_index_sql} = bin, s.n, 0)) AS n_classes",
        )
    )


def class_size_density(class_sizes: DataFrame, points: int = 200) -> DataFrame:
    """Estimate the Gaussian kernel density of class sizes using Scott's rule; empty if all sizes are equal."""
    variance = "aggregate(sizes, 0D, (total, s) -> total + s.n * pow(s.size - mean, 2)) / (n_classes - 1)"
    kernel_sum = "aggregate(sizes, 0D, (total, s) -> total + s.n * exp(-pow((x - s.size) / bandwidth, 2) / 2))"
    return (
        _size_distribution(class_sizes)
        .filter("span > 0")
        .selectExpr("*", f"sqrt({variance}) * pow(n_classes, -0.2D) AS bandwidth")
        .selectExpr("*", f"explode(sequence(0, {points - 1})) AS point")
        .selectExpr("*", f"smallest + point * span / {points - 1} AS x")
        .selectExpr(
            "point",
            "x",
            f"{kernel_sum} / (n_classes * bandwidth * sqrt(2 * pi())) AS density",
        )
        .selectExpr("point", "x", "IF(density < 1e-30, 0D, density) AS density")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-null count, computed in a single pass."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.expr("count(*) AS n_rows"),
            F.expr(f"count(c{position}) AS n_non_null"),
        )
        for position, (name, data_type) in enumerate(df.dtypes)
    ]
    renamed = df.toDF(*(f"c{position}" for position in range(len(profiles))))
    return renamed.agg(F.array(*profiles).alias("profiles")).selectExpr(
        "inline(profiles)"
    )


def approx_split_coverage(manifest: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Count rows per split, with HyperLogLog estimates of distinct videos and glosses (0.8% standard error)."""

    def approx_distinct_sql(column: str) -> str:
        # The sketch ignores empty strings, so add a prefix to count them like any other value.
        return f"hll_sketch_estimate(hll_sketch_agg(concat('.', {column}), {precision_bits}))"

    return manifest.groupBy("split").agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"{approx_distinct_sql('video_id')} AS approx_videos"),
        F.expr(f"{approx_distinct_sql('gloss')} AS approx_glosses"),
    )


def approx_length_quantiles(
    entries: DataFrame,
    short_below: int,
    percents: Sequence[int] = (5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate annotated clip length quantiles per subset (0.1% rank error), with exact total and short clip counts."""
    lengths = entries.selectExpr(
        "subset", "bigint(end_frame) - start_frame AS length"
    ).filter("length > 0")
    summary = lengths.groupBy("subset").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("length") < short_below).alias("n_short"),
        F.percentile_approx(
            "length", [percent / 100 for percent in percents], 1000
        ).alias("quantiles"),
    )
    quantile_cols = F.explode(
        F.map_from_arrays(F.lit(list(percents)), "quantiles")
    ).alias("percent", "length")
    return summary.select("*", quantile_cols).select(
        "subset", "percent", "n", "n_short", "length"
    )


def approx_frequent_glosses(manifest: DataFrame, share: float = 0.01) -> DataFrame:
    """Return every gloss with a relative frequency of at least ``share``, and none below ``share / 2``.

    A single pass builds a fixed-size frequent-items sketch whose frequency error is less than
    ``share / 8``. A threshold of ``0.75 * share`` therefore satisfies both guarantees.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(40 / share)
    return (
        manifest.filter("gloss IS NOT NULL")
        .selectExpr(
            f"approx_top_k(gloss, {top_k}, {max_items_tracked}) AS frequent",
            "count(*) AS n_total",
        )
        .selectExpr("inline(frequent) AS (gloss, approx_rows)", "n_total")
        .filter(F.col("approx_rows") >= F.col("n_total") * (0.75 * share))
    )

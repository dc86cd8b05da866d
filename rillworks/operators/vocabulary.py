"""Vocabulary growth metrics, which track the state size of a running word count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    log,
    regr_intercept,
    regr_slope,
)


def growth_by_period(counts_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``count`` per ``window_start`` and ``word`` into one row of growth metrics per period.

    ``tokens`` counts word occurrences and ``distinct_words`` counts unique words. ``new_words`` counts words first
    seen in the period, and ``vocabulary`` is its cumulative sum. Each window partition holds at most one row per
    period.
    """
    first_period = F.min("window_start").over(Window.partitionBy(*keys, "word"))
    flagged_df = counts_df.withColumn("is_new", col("window_start") == first_period)
    periods_df = flagged_df.groupBy(*keys, "window_start").agg(
        F.sum("count").alias("tokens"),
        count("*").alias("distinct_words"),
        count_if("is_new").alias("new_words"),
    )
    return periods_df.withColumn(
        "vocabulary", F.sum("new_words").over(_cumulative_window(keys))
    )


def forecast_vocabulary(
    growth_df: DataFrame, keys: Sequence[str], volume_factor: float
) -> DataFrame:
    """Fit Heaps' law, vocabulary = ``factor`` * tokens ^ ``exponent``, to each series of :func:`growth_by_period`.

    Uses log-log least squares regression with one point per period. ``forecast`` is the predicted vocabulary size
    at ``volume_factor`` times the cumulative token count. A fit requires at least two points.
    """
    points_df = growth_df.withColumn(
        "tokens", F.sum("tokens").over(_cumulative_window(keys))
    )
    log_cols = log("vocabulary"), log("tokens")
    fits_df = points_df.groupBy(*keys).agg(
        count("*").alias("points"),
        F.max("tokens").alias("tokens"),
        F.max("vocabulary").alias("vocabulary"),
        exp(regr_intercept(*log_cols)).alias("factor"),
        regr_slope(*log_cols).alias("exponent"),
    )
    return fits_df.withColumn(
        "forecast",
        col("factor") * F.pow(col("tokens") * float(volume_factor), "exponent"),
    )


def _cumulative_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("window_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

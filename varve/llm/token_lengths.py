"""Compute token budgets from a single exact histogram of document lengths.

A corpus of T tokens has at most sqrt(2T) + 1 distinct lengths, a number also bounded by its maximum document length.
The histogram is therefore tiny relative to the corpus, and once stored, it answers queries without rescanning the text.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    when,
)


def build_length_histogram(
    token_counts: DataFrame, *, length_col: str = "n_tokens"
) -> DataFrame:
    """Count ``documents`` per length ``n_tokens``, with truncation statistics for a context limit of that length.

    ``documents_from`` and ``tokens_from`` are suffix sums over this and all greater lengths, and ``previous_length``
    is the next smaller length, or -1. ``quantile`` is the fraction of documents that fit within the limit, and
    ``truncated_tokens`` is the total after truncating each document to it. Null lengths are treated as 0, duplicate
    rows are counted, and empty input returns no rows.
    """
    length = coalesce(col(length_col).cast("long"), lit(0)).alias("n_tokens")
    bins = (
        token_counts.select(length)
        .groupBy("n_tokens")
        .agg(count("*").alias("documents"))
    )

    length_window = Window.orderBy(desc("n_tokens"))
    suffix_window = length_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = length_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bin_tokens = col("n_tokens") * col("documents")
    with_totals = bins.withColumns(
        {
            "previous_length": lead("n_tokens", default=-1).over(length_window),
            "documents_from": F.sum("documents").over(suffix_window),
            "tokens_from": F.sum(bin_tokens).over(suffix_window),
            "total_documents": F.sum("documents").over(full_window),
            "total_tokens": F.sum(bin_tokens).over(full_window),
        }
    )
    return with_totals.withColumns(
        {
            "quantile": (_documents_below() + col("documents"))
            / col("total_documents"),
            "truncated_tokens": _truncated_tokens(col("n_tokens")),
        }
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute ``truncated_tokens``, ``lost_tokens`` and ``cut_documents`` for each distinct ``context_limit``.

    A document whose length equals the limit is not truncated.
    """
    if min(limits, default=0) < 0:
        raise ValueError("a context limit cannot be negative")
    limit = col("context_limit")
    length = col("n_tokens")
    is_longest = col("documents") == col("documents_from")
    limits_in_bin = F.filter(
        lit(sorted(set(limits))).cast("array<long>"),
        lambda value: (value > col("previous_length"))
        & ((value <= length) | is_longest),
    )
    retained_tokens = _truncated_tokens(least(limit, length))
    return histogram.withColumn("context_limit", explode(limits_in_bin)).select(
        "context_limit",
        retained_tokens.alias("truncated_tokens"),
        (col("total_tokens") - retained_tokens).alias("lost_tokens"),
        (
            col("documents_from") - when(limit >= length, col("documents")).otherwise(0)
        ).alias("cut_documents"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Compute exact document length quantiles, with one row per distinct probability in the ``share`` column.

    ``n_tokens`` is the smallest document length that at least that fraction of documents do not exceed.
    """
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("a share must lie between 0 and 1")

    def is_in_bin(probability: Column) -> Column:
        rank = greatest(ceil(probability * col("total_documents")), lit(1))
        return (rank - _documents_below()).between(1, col("documents"))

    # Use decimals to avoid rounding error: in floating point, 0.07 * 100 documents is slightly more than 7.
    decimal_probs = lit([Decimal(str(p)) for p in sorted(set(probabilities))]).cast(
        "array<decimal(13,12)>"
    )
    quantiles = histogram.select(
        explode(F.filter(decimal_probs, is_in_bin)).alias("share"), "n_tokens"
    )
    return quantiles.withColumn("share", col("share").cast("double"))


def _documents_below() -> Column:
    return col("total_documents") - col("documents_from")


def _truncated_tokens(limit: Column) -> Column:
    """Return the token total after truncating documents to ``limit``, which must fall within this row's bin."""
    return col("total_tokens") - col("tokens_from") + limit * col("documents_from")

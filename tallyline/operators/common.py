"""Building blocks shared by the sales and log operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(counts: DataFrame, key: str, measure: str, k: int) -> DataFrame:
    """The k rows with the largest measure, ranked 1..k as ``rank, key, measure``.

    Equal measures go to the smaller key (byte order, NULL first); ties never
    extend the list. The sort is a bounded top-k (TakeOrderedAndProject), so no
    full sort or range shuffle happens; the ranking window then sees k rows.
    """
    order = [F.desc(measure), F.asc_nulls_first(key)]
    best = counts.orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select("rank", key, measure)


def top_k_per_group(
    counts: DataFrame, group: str, key: str, measure: str, k: int
) -> DataFrame:
    """Within each ``group``, the k rows with the largest measure, ranked 1..k.

    Spark plans the rank filter as a group limit that is applied before the
    shuffle too, so each task forwards at most k rows per group.
    """
    w = Window.partitionBy(group).orderBy(F.desc(measure), F.asc_nulls_first(key))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select(group, "rank", key, measure)


def share_pct(part: Column, whole: Column) -> Column:
    """part * 100 / whole as a double; NULL when whole is 0 or either is NULL."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def count_if(cond: Column) -> Column:
    """Number of rows where cond is true, as a bigint (0 when none)."""
    return F.count_if(cond).cast("bigint")

"""Ranking and top-N helpers for summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(summary: DataFrame, *order_by: Column | str) -> DataFrame:
    """Rank all rows by ``order_by``, adding ``rank_no`` as the first column.

    The window runs in a single task, so use this only for summaries that do not grow with sales volume, such as
    those by period, branch or product line. Use ``top`` for customers and sellers.
    """
    return summary.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*"
    )


def top(summary: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``n`` rows, with ``rank_no`` as the first column. Each task emits only its local top ``n``."""
    return ranked(summary.orderBy(*order_by).limit(n), *order_by)


def top_n_per_group(
    summary: DataFrame, group_column: str, n: int, *order_by: Column | str
) -> DataFrame:
    """Return the top ``n`` rows of each group, with ``rank_no``.

    Spark applies the row number limit in every task before the shuffle, so a large group is never shuffled in full.
    """
    rank_no = F.row_number().over(Window.partitionBy(group_column).orderBy(*order_by))
    return summary.withColumn("rank_no", rank_no).filter(F.col("rank_no") <= n)

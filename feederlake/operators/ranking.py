"""Top-k reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first `k` rows sorted by `order_by`, with a leading 1-based `ranking` column.

    Each task keeps only its local top `k`, and the unpartitioned window processes at most `k` rows.
    """
    ranking = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(ranking.alias("ranking"), "*")

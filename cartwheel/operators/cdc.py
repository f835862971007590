"""Current state of CDC entities.

The newest event per business key wins as a whole row; versions are never
merged.  Events are ranked by the given columns in turn, the greatest value
first and NULL below any value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Rows with a non-NULL ``key``, one per key: the best by the columns ``order``.

    ``row_number() = 1`` lets Spark insert a partial per-partition group limit
    before the shuffle, so at most one row per key and map task is exchanged.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return (
        df.where(F.col(key).isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )

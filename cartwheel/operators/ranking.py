"""Sorting and top-k with a fully stated order (NULL placement included)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.workspace import new_run_dir


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a take-ordered (per-partition
    top-k, then a merge of at most k rows per partition)."""
    return df.orderBy(*order).limit(k)


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Best ``n`` rows of each group by ``order``, numbered 1..n in ``rank_col``.

    ``row_number() <= n`` is planned with a partial group limit before the
    shuffle, so at most ``n`` rows per group and map task are exchanged.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def _offsets(sizes: DataFrame) -> DataFrame:
    """Per partition ``_pid``, the ``_size`` of all partitions before it; one row per partition."""
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))


def global_row_number(df: DataFrame, order: Sequence[str], out: str = "row_number") -> DataFrame:
    """1-based position of each row in the total order ``order`` (ascending,
    NULLs first), computed without gathering the data into one task.

    Rows are range-partitioned and written to the session's shared folder with
    their partition's number, so numbering and counting see the same partitions.
    Each partition's offset is the sum of the sizes of those before it, from a
    table with one row per partition.
    """
    folder = new_run_dir(df.sparkSession, "ranked")
    df.repartitionByRange(*[F.col(c) for c in order]).withColumn("_pid", F.spark_partition_id()).write.parquet(folder)
    ranged = df.sparkSession.read.parquet(folder)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    numbered = local.join(F.broadcast(_offsets(sizes)), "_pid")
    return numbered.withColumn(out, F.col("_local") + F.col("_offset")).drop("_pid", "_local", "_offset")


def rows_below(df: DataFrame, column: str) -> DataFrame:
    """Each different ``value`` of a column and how many rows lie ``below`` it, NULL being the lowest.

    Equal values are counted before they are sorted, so a very frequent one is a single row; the
    counts are then added up over range partitions as in :func:`global_row_number`."""
    folder = new_run_dir(df.sparkSession, "below")
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("_rows"))
    counts.repartitionByRange("value").withColumn("_pid", F.spark_partition_id()).write.parquet(folder)
    ranged = df.sparkSession.read.parquet(folder)
    lower = Window.partitionBy("_pid").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    offsets = _offsets(ranged.groupBy("_pid").agg(F.sum("_rows").alias("_size")))
    local = ranged.withColumn("_lower", F.coalesce(F.sum("_rows").over(lower), F.lit(0)))
    return local.join(F.broadcast(offsets), "_pid").select("value", (F.col("_lower") + F.col("_offset")).alias("below"))

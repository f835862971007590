"""Data checks on built tables: not-null and unique tests, counted as failures."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECK_COLUMNS = ("model", "column_name", "test", "failures")


def not_null_failures(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: number of NULLs, all counted in a single pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.unpivot([], list(columns), "column_name", "failures")
    return stacked.select(
        F.lit(model).alias("model"),
        "column_name",
        F.lit("not_null").alias("test"),
        F.col("failures").cast("bigint").alias("failures"),
    )


def unique_failures(df: DataFrame, model: str, column: str) -> DataFrame:
    """Number of distinct non-NULL values that occur more than once."""
    dupes = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("failures"))
    )
    return dupes.select(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        F.lit("unique").alias("test"),
        F.col("failures").cast("bigint").alias("failures"),
    )


def with_passed(results: DataFrame) -> DataFrame:
    return results.withColumn("passed", F.col("failures") == 0)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)

"""Connected components of a large graph, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_labels(edges: DataFrame, folder: str) -> DataFrame:
    """For every node of ``edges`` (long columns ``a`` and ``b``), ``node`` and a
    ``label`` that all nodes reachable from it share, and no others.

    Each round maps every node to one neighbour or itself, whichever comes first in an
    order shuffled anew, and joins the edges of nodes that were mapped to the same one.
    The graph shrinks by a constant factor a round, so the number of rounds grows with
    the logarithm of the largest component.  Every round is written under ``folder``,
    which all executors must reach, so a lost executor costs at most its own tasks.
    """
    spark = edges.sparkSession
    edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().write.parquet(f"{folder}/edges-0")
    rounds = 0
    while not spark.read.parquet(f"{folder}/edges-{rounds}").isEmpty():
        now = spark.read.parquet(f"{folder}/edges-{rounds}")
        both = now.select(F.col("a").alias("node"), F.col("b").alias("other")).union(now.select("b", "a"))
        shuffled = lambda c: F.struct(F.xxhash64(F.lit(rounds), c).alias("rank"), c.alias("to"))
        first = F.least(shuffled(F.col("node")), F.min(shuffled(F.col("other"))))
        both.groupBy("node").agg(first.alias("first")).select("node", "first.to").write.parquet(f"{folder}/map-{rounds}")
        step = spark.read.parquet(f"{folder}/map-{rounds}")
        mapped = (
            now.join(step.withColumnsRenamed({"node": "a", "to": "to_a"}), "a")
            .join(step.withColumnsRenamed({"node": "b", "to": "to_b"}), "b").where("to_a <> to_b")
        )
        rounds += 1
        mapped.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct().write.parquet(f"{folder}/edges-{rounds}")
    labels = spark.createDataFrame([], "node long, label long")
    for n in reversed(range(rounds)):
        later = labels.withColumnRenamed("node", "to")
        step = spark.read.parquet(f"{folder}/map-{n}").join(later, "to", "left")
        step.select("node", F.coalesce("label", "to").alias("label")).write.parquet(f"{folder}/labels-{n}")
        labels = spark.read.parquet(f"{folder}/labels-{n}")
    return labels

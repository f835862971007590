"""Prepares a text corpus for language-model training, from documents to sequences.

The stages of :data:`STAGES` run in order.  Each gets the documents that the one before
it has kept; all but the last return documents with the columns they came with:

1. toxic documents are rejected;
2. of exact copies (apart from white space) the longest stays;
3. of near copies the one with the smallest id stays;
4. documents that hold passages of benchmark items are rejected;
5. the token ids of the rest are packed into sequences of 1024.

Run it with ``run(spark, folder)``, where the folder holds the tables ``documents``,
``labels`` and ``benchmark``.  Every stage's result is written as a table in the
session's shared folder and read back, so work that is done is never repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import jobs
from cartwheel.llm.decontaminate import drop_contaminated
from cartwheel.llm.exact import drop_copies
from cartwheel.llm.simhash import drop_near_copies
from cartwheel.llm.toxicity import toxicity
from cartwheel.workspace import new_run_dir


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    model = jobs.toxicity_model(docs, jobs.labels(spark, data_dir))
    return docs.where(toxicity(model, F.col("text")) < jobs.TOXIC_FROM)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_copies(docs, new_run_dir(spark, "near-copies"), shingle=3, radius=2)


def reject_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_contaminated(docs, jobs.benchmark(spark, data_dir), new_run_dir(spark, "benchmark"), size=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return jobs.packed(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("exact dedup", keep_one_exact_copy),
    ("near dedup", keep_one_near_copy),
    ("benchmark decontamination", reject_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the documents that pass all stages: one row per piece of a
    document, with its token ids and its place in a sequence."""
    folder = new_run_dir(spark, "pipeline")
    docs = jobs.documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

"""Audits of the landing folder, the load and the conform step."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.exprs import is_delete_event
from cartwheel.functions.json import json_type, with_variant
from cartwheel.operators.ranking import global_row_number
from cartwheel.sources.conform import conformed_columns, file_status, good_lines, validate_lines, without_bad_files
from cartwheel.sources.datasets import DATASETS, DatasetSpec
from cartwheel.sources.lines import dataset_lines, is_dataset_file


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _dataset_of(path: Column) -> Column:
    expr = F.lit(None).cast("string")
    for spec in reversed(DATASETS):
        expr = F.when(is_dataset_file(path, spec), F.lit(spec.name)).otherwise(expr)
    return expr


def list_source_files(landing: DataFrame) -> DataFrame:
    """Files each dataset's loader would pick up, with their 1-based load order
    (binary name order within the dataset).

    The order is a distributed rank: the listing is range-partitioned by name and
    each partition adds the sizes of the partitions before it, so no task ever
    sorts the whole listing."""
    files = landing.select(
        _dataset_of(F.col("path")).alias("dataset"),
        F.col("path").alias("file_name"),
        F.col("size_bytes").cast("bigint").alias("size_bytes"),
    ).where(F.col("dataset").isNotNull())
    ranked = global_row_number(files, ["dataset", "file_name"], "_n")
    firsts = ranked.groupBy("dataset").agg(F.min("_n").alias("_first"))
    out = ranked.join(F.broadcast(firsts), "dataset")  # one row per dataset
    return out.select(
        "dataset", "file_name", "size_bytes",
        (F.col("_n") - F.col("_first") + 1).cast("int").alias("load_order"),
    )


def pending_files(landing: DataFrame, runs: DataFrame) -> DataFrame:
    """Non-empty export files the next load will pick up, and why: ``new`` (no
    ledger row), ``failed`` or ``interrupted`` (left RUNNING)."""
    files = landing.where(F.col("size_bytes") > 0).select(
        _dataset_of(F.col("path")).alias("dataset"), F.col("path").alias("file_name")
    ).where(F.col("dataset").isNotNull())
    ledger = runs.select(F.col("filename").alias("file_name"), "status")
    joined = files.join(ledger, "file_name", "left")
    reason = (
        F.when(F.col("status").isNull(), F.lit("new"))
        .when(F.col("status") == "FAILED", F.lit("failed"))
        .when(F.col("status") == "RUNNING", F.lit("interrupted"))
        .otherwise(F.lower(F.col("status")))
    )
    pending = joined.where(F.col("status").isNull() | (F.col("status") != "COMPLETED"))
    return pending.select("dataset", "file_name", reason.alias("reason"))


#: Findings of :func:`verify_loads` that mean delivered events may be lost without any load failing.
SILENT_LOSSES = ("file gone", "changed since load", "rows differ")


def verify_loads(landing: DataFrame, runs: DataFrame, lines_by_dataset: dict[str, DataFrame]) -> DataFrame:
    """Whether all that was delivered is also loaded: one row for each file that the ledger knows or
    that a load would pick up, with the first ``finding`` that applies, or ``ok``.

    A file that is COMPLETED never loads again, so one that was changed or cut since, or whose rows
    don't add up, loses events silently; see :data:`SILENT_LOSSES`."""
    loadable = (F.col("size_bytes") > 0) & _dataset_of(F.col("path")).isNotNull()
    files = landing.select(F.col("path").alias("file_name"), F.col("modified_at").cast("timestamp_ntz").alias("modified_at"), loadable.alias("loadable"))
    ledger = runs.select(F.col("filename").alias("file_name"), F.col("status").alias("ledger_status"),
                         F.col("started_at").cast("timestamp_ntz").alias("started_at"), "rows_loaded", F.lit(True).alias("known"))
    delivered = _union([lines.select(F.col("source_file").alias("file_name")) for lines in lines_by_dataset.values()])
    delivered = delivered.groupBy("file_name").agg(F.count(F.lit(1)).alias("_lines"))
    named = F.lit(None).cast("string")
    for spec in DATASETS:
        named = F.when(F.col("file_name").startswith(spec.prefix), F.lit(spec.name)).otherwise(named)
    finding = (
        F.when(~F.col("ledger_status").eqNullSafe("COMPLETED"), "not loaded")
        .when(F.col("loadable").isNull(), "file gone")
        .when(F.col("modified_at") > F.col("started_at"), "changed since load")
        .when(~F.col("rows_loaded").eqNullSafe(F.col("lines_delivered")), "rows differ")
        .otherwise("ok")
    )
    return (
        files.join(ledger, "file_name", "full").where(F.col("known") | F.col("loadable")).join(delivered, "file_name", "left")
        .withColumn("lines_delivered", F.coalesce("_lines", F.lit(0)).cast("bigint"))
        .select("file_name", named.alias("dataset"), "ledger_status", F.col("rows_loaded").cast("bigint").alias("rows_loaded"), "lines_delivered", finding.alias("finding"))
    )


def quarantine_bad_files(lines_by_dataset: dict[str, DataFrame]) -> DataFrame:
    """Export files holding lines that are not one JSON object each."""
    frames = []
    for spec in DATASETS:
        if spec.name not in lines_by_dataset:
            continue
        status = file_status(validate_lines(dataset_lines(lines_by_dataset[spec.name], spec)))
        frames.append(
            status.where(F.col("bad_lines") > 0).select(
                F.lit(spec.name).alias("dataset"),
                "source_file",
                F.col("bad_lines").cast("bigint").alias("bad_lines"),
                F.col("lines").cast("bigint").alias("total_lines"),
                F.col("first_bad_line").cast("int").alias("first_bad_line"),
            )
        )
    return _union(frames)


def bronze_rows_per_file(bronze_by_dataset: dict[str, DataFrame]) -> DataFrame:
    """Bronze rows per loaded source file - the figure the ledger records."""
    frames = [
        df.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("dataset"), "source_file", "row_count"
        )
        for name, df in bronze_by_dataset.items()
    ]
    return _union(frames)


def _cast_failures(lines: DataFrame, spec: DatasetSpec) -> DataFrame:
    good = good_lines(dataset_lines(lines, spec), spec)
    typed = good.select("raw", *conformed_columns(spec, "raw"))
    aggs = []
    for c in spec.column_names:
        present = F.col(f"raw.{c}").isNotNull()
        aggs.append(F.struct(F.count_if(present).alias("present"), F.count_if(present & F.col(c).isNull()).alias("failed")).alias(c))
    row = typed.agg(*aggs)
    long = row.unpivot([], spec.column_names, "column_name", "v")
    return long.select(
        F.lit(spec.name).alias("dataset"),
        "column_name",
        F.col("v.present").cast("bigint").alias("present"),
        F.col("v.failed").cast("bigint").alias("failed"),
    )


def conform_cast_failures(lines_by_dataset: dict[str, DataFrame]) -> DataFrame:
    """Per dataset and declared column: values present in the raw lines, and how
    many of them the conform casts turned NULL.  One aggregate per dataset."""
    return _union([_cast_failures(lines_by_dataset[s.name], s) for s in DATASETS if s.name in lines_by_dataset])


def _event_audit(lines: DataFrame, spec: DatasetSpec, folder: str) -> DataFrame:
    good = good_lines(dataset_lines(lines, spec), spec)
    conformed = dict(zip(spec.column_names, conformed_columns(spec, "raw")))
    # The few columns that matter are written once; everything below reads those.
    good.select(
        "source_file",
        F.unhex(F.sha2(F.col("line"), 256)).alias("_h"),
        conformed["id"].alias("id"),
        conformed["__ts_ms"].alias("ts"),
        is_delete_event(conformed["__op"], conformed["__deleted"]).alias("_del"),
    ).write.parquet(f"{folder}/{spec.name}")
    ev = lines.sparkSession.read.parquet(f"{folder}/{spec.name}")

    # Per file: events, keyless and deletes.
    base = ev.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("id").isNull()).alias("keyless"),
        F.count_if("_del").alias("deletes"),
    )

    # Repeats: copies of a line text seen earlier, by file name.  Each different text is
    # new once, in its first file; all other events of a file are repeats.
    new = ev.groupBy("_h").agg(F.min("source_file").alias("source_file")).groupBy("source_file").agg(F.count(F.lit(1)).alias("new"))

    # Stale: events older than an event of the same id in an earlier file.  The
    # newest time per id and file is carried forward over earlier files only.
    keyed = ev.where(F.col("id").isNotNull() & F.col("ts").isNotNull())
    per_id_file = keyed.groupBy("id", "source_file").agg(F.max("ts").alias("_mx"))
    earlier = Window.partitionBy("id").orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_id_file.withColumn("_prior", F.max("_mx").over(earlier)).where(F.col("_prior").isNotNull())
    per_ts = keyed.groupBy("id", "source_file", "ts").agg(F.count(F.lit(1)).alias("n"))
    stale = (
        per_ts.join(prior.select("id", "source_file", "_prior"), ["id", "source_file"])
        .where(F.col("ts") < F.col("_prior"))
        .groupBy("source_file")
        .agg(F.sum("n").alias("stale"))
    )

    out = base.join(new, "source_file", "left").join(stale, "source_file", "left")
    return out.select(
        F.lit(spec.name).alias("dataset"),
        "source_file",
        F.col("events").cast("bigint"),
        F.col("keyless").cast("bigint"),
        F.col("deletes").cast("bigint"),
        (F.col("events") - F.coalesce(F.col("new"), F.lit(0))).cast("bigint").alias("repeats"),
        F.coalesce(F.col("stale"), F.lit(0)).cast("bigint").alias("stale"),
    )


def cdc_event_audit(lines_by_dataset: dict[str, DataFrame], folder: str) -> DataFrame:
    """Per loaded file: events, keyless events, deletes, redelivered copies and
    stale (late, older) events.  ``folder`` holds the events' keys and times."""
    return _union([_event_audit(lines_by_dataset[s.name], s, folder) for s in DATASETS if s.name in lines_by_dataset])


def discover_feed_schema(lines_by_dataset: dict[str, DataFrame]) -> DataFrame:
    """What the good export files really hold: per dataset and key, top-level or inside the object
    ``attributes`` (as ``attributes.KEY``), the lines that have it by the JSON type of its value.

    ``loaded`` is false for keys that the load drops.  Declared columns that no line has are listed
    with zero lines."""
    found = []
    for name, lines in lines_by_dataset.items():
        spec = {s.name: s for s in DATASETS}[name]
        own = dataset_lines(lines, spec)
        parsed = with_variant(without_bad_files(own, validate_lines(own)), "doc", F.col("line"))

        def typed(path: str, prefix: str) -> Column:
            entries = F.map_entries(F.try_variant_get("doc", path, "map<string,variant>"))
            keys = F.transform(entries, lambda e: F.struct(F.concat(F.lit(prefix), e["key"]).alias("path"), json_type(e["value"]).alias("type")))
            return F.coalesce(keys, F.array().cast("array<struct<path:string,type:string>>"))

        keys = parsed.select("source_file", F.explode(F.concat(typed("$", ""), typed("$.attributes", "attributes."))).alias("k"))
        keys = keys.select("k.path", "k.type", "source_file")
        declared = lines.sparkSession.createDataFrame([(c, None, None) for c in spec.column_names], keys.schema)
        counts = [F.count_if(F.col("type") == t).alias(f"{t}s") for t in ("null", "boolean", "number", "string", "array", "object")]
        found.append(
            keys.unionAll(declared).groupBy("path").agg(
                F.count("type").alias("lines"), *counts, F.min("source_file").alias("first_file"), F.max("source_file").alias("last_file")
            ).select(
                F.lit(name).alias("dataset"), "path",
                (F.col("path").isin(*spec.column_names) | F.col("path").startswith("attributes.")).alias("loaded"),
                "lines", "nulls", "booleans", "numbers", "strings", "arrays", "objects", "first_file", "last_file",
            )
        )
    return _union(found)

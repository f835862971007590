"""Rebuild of all ten models as tables, and the data checks run after it.

Staging is written first, then intermediate, then the marts; each layer is read
back from its written tables, which cuts the lineage between layers (a lost
executor recomputes from the last written layer, not from raw lines) and lets
the session tables that feed several models be parsed and ranked once.  Marts
are written partitioned by ``order_year`` so that report slices prune files.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.operators.checks import not_null_failures, union_all, unique_failures, with_passed
from cartwheel.plans import intermediate, marts, staging
from cartwheel.plans.models import MODEL_NAMES, PARTITIONED_BY_YEAR

# The declared data tests: (model, column) pairs that must not be NULL, and the
# one column that must be unique.
NOT_NULL_TESTS = (
    ("stg_customer_sessions", ("session_id",)),
    ("int_session_cart_items", ("session_id", "sku")),
    ("int_customer_active_offers", ("customer_id", "active_offer")),
    ("int_session_discounts", ("session_id", "discount_name")),
    ("customer_summary", ("customer_id",)),
    ("customer_product_summary", ("customer_id", "sku")),
    ("product_sales_summary", ("sku",)),
    ("channel_sales_summary", ("channel",)),
    ("discount_summary", ("discount_name",)),
)
UNIQUE_TESTS = (("stg_customer_sessions", "session_id"),)

# Figures of each model taken while it was written: its rows, and the NULLs of each tested column.
Measured = dict[str, dict[str, int]]


def model_path(target: str, name: str) -> str:
    return f"{target}/{name}"


def write_model(df: DataFrame, target: str, name: str, measured: Measured | None = None) -> DataFrame:
    """Write one model (fully replaced) and return it read back from its table.  Its figures are
    put into ``measured``."""
    schema = df.schema
    if measured is not None:
        seen = Observation(name)
        nulls = [F.count_if(F.col(c).isNull()).alias(c) for c in dict(NOT_NULL_TESTS).get(name, ())]
        df = df.observe(seen, F.count(F.lit(1)).alias("rows"), *nulls)
    writer = df.write.mode("overwrite")
    if name in PARTITIONED_BY_YEAR:
        writer = writer.partitionBy("order_year")
    writer.parquet(model_path(target, name))
    if measured is not None:
        measured[name] = seen.get
    return read_model(df.sparkSession, target, name, schema=schema)


def write_schemas(spark: SparkSession, target: str, schemas: dict[str, T.StructType]) -> None:
    """Record every model's schema in one small table, so that an empty model
    (a partitioned table with no files) still reads with its columns later."""
    rows = [(name, schema.json()) for name, schema in schemas.items()]
    spark.createDataFrame(rows, "model string, schema string").coalesce(1).write.mode("overwrite").parquet(f"{target}/schemas")


def read_model(
    spark: SparkSession,
    target: str,
    name: str,
    columns: tuple[str, ...] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """A written model, read with its recorded schema."""
    if schema is None:
        stored = spark.read.parquet(f"{target}/schemas").where(F.col("model") == name).select("schema").collect()
        schema = T.StructType.fromJson(json.loads(stored[0][0]))
    df = spark.read.schema(schema).parquet(model_path(target, name))
    return df.select(*columns) if columns else df


_COLUMNS = {
    "stg_customer_sessions": staging.SESSION_COLUMNS,
    "stg_profiles": staging.PROFILE_COLUMNS,
    "int_session_cart_items": intermediate.CART_ITEM_COLUMNS,
    "int_session_discounts": intermediate.DISCOUNT_COLUMNS,
    "int_customer_active_offers": intermediate.OFFER_COLUMNS,
    "customer_summary": marts.CUSTOMER_SUMMARY_COLUMNS,
    "customer_product_summary": marts.CUSTOMER_PRODUCT_COLUMNS,
    "product_sales_summary": marts.PRODUCT_SALES_COLUMNS,
    "channel_sales_summary": marts.CHANNEL_SALES_COLUMNS,
    "discount_summary": marts.DISCOUNT_SUMMARY_COLUMNS,
}


def load_models(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The built models, read from their tables, columns in model order."""
    schemas = {r.model: T.StructType.fromJson(json.loads(r.schema)) for r in spark.read.parquet(f"{target}/schemas").collect()}
    return {name: read_model(spark, target, name, _COLUMNS[name], schemas[name]) for name in MODEL_NAMES}


def write_totals(sessions: DataFrame, target: str) -> DataFrame:
    """Write what the marts need of each session, with its cart totals, so that the carts are parsed
    for these once and not by each mart."""
    path = f"{target}/session_totals"
    totals = marts.sessions_with_totals(sessions).select("customer_id", "channel", "order_year", "order_status", "_t")
    totals.write.mode("overwrite").parquet(path)
    return sessions.sparkSession.read.schema(totals.schema).parquet(path)


def build_models(
    spark: SparkSession, bronze_sessions: DataFrame, bronze_profiles: DataFrame, target: str, measured: Measured | None = None
) -> dict[str, DataFrame]:
    """Write all ten models under ``target``, each fully replaced, layer by
    layer, ranking every bronze event; returns them read back from their tables."""
    return build_from_staging(
        spark,
        staging.stg_customer_sessions(bronze_sessions),
        staging.stg_profiles(bronze_profiles),
        target,
        measured,
    )


def build_from_staging(
    spark: SparkSession, stg_sessions: DataFrame, stg_profiles: DataFrame, target: str, measured: Measured | None = None
) -> dict[str, DataFrame]:
    """Write all ten models under ``target`` from current-state sessions and
    profiles (computed, or kept up to date by upserts); returns them read back."""
    built: dict[str, DataFrame] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        built[name] = write_model(df.select(*_COLUMNS[name]), target, name, measured)
        return built[name]

    sessions = write("stg_customer_sessions", stg_sessions)
    profiles = write("stg_profiles", stg_profiles)
    totals = write_totals(sessions, target)
    cart = write("int_session_cart_items", intermediate.int_session_cart_items(sessions))
    discounts = write("int_session_discounts", intermediate.int_session_discounts(sessions))
    write("int_customer_active_offers", intermediate.int_customer_active_offers(profiles))
    write("customer_summary", marts.customer_summary(profiles, totals))
    write("customer_product_summary", marts.customer_product_summary(cart))
    write("product_sales_summary", marts.product_sales_summary(cart))
    write("channel_sales_summary", marts.channel_sales_summary(totals))
    write("discount_summary", marts.discount_summary(discounts))
    write_schemas(spark, target, {name: df.schema for name, df in built.items()})
    return {name: built[name].select(*_COLUMNS[name]) for name in MODEL_NAMES}


def data_quality_suite(built: dict[str, DataFrame], measured: Measured | None = None) -> DataFrame:
    """The fourteen declared tests: ``model, column_name, test, failures, passed``.
    Not-null tests of models ``measured`` while they were written need no second pass over
    them; those of other models share one."""
    if measured is None:
        results = [not_null_failures(built[model], model, cols) for model, cols in NOT_NULL_TESTS]
    else:
        rows = [(model, c, "not_null", measured[model][c]) for model, cols in NOT_NULL_TESTS for c in cols]
        results = [next(iter(built.values())).sparkSession.createDataFrame(rows, "model string, column_name string, test string, failures bigint")]
    results += [unique_failures(built[model], model, col) for model, col in UNIQUE_TESTS]
    return with_passed(union_all(results))


def build_all_models(
    spark: SparkSession, bronze_sessions: DataFrame, bronze_profiles: DataFrame, target: str
) -> tuple[DataFrame, DataFrame]:
    """Rebuild the models, then run the data checks on the written tables and
    store their results next to the models.  Returns ``(row counts, checks)``."""
    measured: Measured = {}
    built = build_models(spark, bronze_sessions, bronze_profiles, target, measured)
    checks = data_quality_suite(built, measured)
    checks.write.mode("overwrite").parquet(f"{target}/data_checks")
    counts = spark.createDataFrame([(name, measured[name]["rows"]) for name in MODEL_NAMES], "model string, row_count bigint")
    return counts, spark.read.parquet(f"{target}/data_checks")

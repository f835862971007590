"""Ready-made jobs over a folder of line tables.

Each job takes a ``SparkSession`` and the folder holding the feed's tables
(``session_lines``, ``profile_lines``, ``landing_files`` and ``ingestion_runs``,
one Parquet table each) and returns a DataFrame.  Jobs that load or upsert
tables write them under a fresh run folder inside the session's shared
checkpoint folder (``spark.checkpoint.dir``), see :mod:`cartwheel.workspace`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans import audits, build, customers, insights, journeys, reports
from cartwheel.plans.models import ModelSet
from cartwheel.sinks import bronze, ledger, loader, state
from cartwheel.sinks import models as stored_models
from cartwheel.sinks.loader import load_dataset, rows_of_run
from cartwheel.sources.conform import bronze_from_lines
from cartwheel.sources.datasets import PROFILES, SESSIONS
from cartwheel.sources.lines import dataset_lines, read_line_table
from cartwheel.workspace import new_run_dir


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def session_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_table(spark, table_path(data_dir, "session_lines"))


def profile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_table(spark, table_path(data_dir, "profile_lines"))


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "landing_files"))


def ingestion_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "ingestion_runs"))


def models(spark: SparkSession, data_dir: str, with_profiles: bool = True) -> ModelSet:
    """Models over every good export file of the feed (the ledger is not consulted)."""
    return ModelSet.from_lines(
        session_lines(spark, data_dir),
        profile_lines(spark, data_dir) if with_profiles else None,
    )


# Models.

def stg_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir, False).stg_customer_sessions


def stg_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).stg_profiles


def int_session_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir, False).int_session_cart_items


def int_session_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir, False).int_session_discounts


def int_customer_active_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).int_customer_active_offers


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).customer_summary


def customer_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir, False).customer_product_summary


def product_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir, False).product_sales_summary


def channel_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir, False).channel_sales_summary


def discount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir, False).discount_summary


# Dashboard reports.

def report_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_years(product_sales_summary(spark, data_dir))


def report_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_statuses(product_sales_summary(spark, data_dir))


def report_default_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_default_slice(product_sales_summary(spark, data_dir))


def report_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir).store_staging(new_run_dir(spark, "overview"))
    return reports.report_overview(m.customer_summary, m.product_sales_summary, m.channel_sales_summary, m.discount_summary)


def report_customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_customer_kpis(customer_summary(spark, data_dir))


def report_customers_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_customers_by_tier(customer_summary(spark, data_dir))


def report_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_top_customers(customer_summary(spark, data_dir))


def report_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_customer_table(customer_summary(spark, data_dir))


def report_product_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_product_kpis(product_sales_summary(spark, data_dir))


def report_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_top_products(product_sales_summary(spark, data_dir))


def report_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_category_revenue(product_sales_summary(spark, data_dir))


def report_product_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_product_table(product_sales_summary(spark, data_dir))


def report_channel_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_channel_kpis(channel_sales_summary(spark, data_dir))


def report_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_channel_revenue(channel_sales_summary(spark, data_dir))


def report_channel_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_channel_order_value(channel_sales_summary(spark, data_dir))


def report_channel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_channel_table(channel_sales_summary(spark, data_dir))


def report_discount_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_discount_kpis(discount_summary(spark, data_dir))


def report_top_discounts_by_use(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_top_discounts_by_use(discount_summary(spark, data_dir))


def report_top_discounts_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_top_discounts_by_amount(discount_summary(spark, data_dir))


def report_discount_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_discount_table(discount_summary(spark, data_dir))


# Business questions.

def top_channel_closed_2024(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which channel earned the most from closed orders in 2024, and at what
    average order value?"""
    return insights.top_channel(channel_sales_summary(spark, data_dir), 2024, "closed")


def tier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.tier_revenue(customer_summary(spark, data_dir))


def completed_sessions_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.completed_sessions_per_customer(customer_summary(spark, data_dir))


def customer_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.customer_top_products(int_session_cart_items(spark, data_dir))


def customer_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.customer_frequent_products(int_session_cart_items(spark, data_dir))


def tier_category_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir)
    return insights.tier_category_preferences(m.customer_product_summary, m.stg_profiles)


def best_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.best_selling_products(int_session_cart_items(spark, data_dir))


def most_bought_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.most_bought_products(int_session_cart_items(spark, data_dir))


def brand_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.brand_category_revenue(product_sales_summary(spark, data_dir))


def promotion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.promotion_effect(stg_customer_sessions(spark, data_dir))


def session_conversion_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.session_conversion_by_year(stg_customer_sessions(spark, data_dir))


def entity_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir)
    return insights.entity_reconciliation(m.stg_customer_sessions, m.stg_profiles)


def customer_active_offers_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.customer_active_offers_count(stg_profiles(spark, data_dir))


def channel_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.channel_customer_reach(stg_customer_sessions(spark, data_dir))


def top_customers_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.top_customers_lifetime(customer_summary(spark, data_dir))


def approx_channel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.approx_channel_reach(stg_customer_sessions(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.approx_order_value_quantiles(stg_customer_sessions(spark, data_dir))


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.approx_product_reach(insights.product_buyer_sketches(int_session_cart_items(spark, data_dir)))


# Landing folder, load and conform audits.

def _lines_by_dataset(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {SESSIONS.name: session_lines(spark, data_dir), PROFILES.name: profile_lines(spark, data_dir)}


def list_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.list_source_files(landing_files(spark, data_dir))


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.pending_files(landing_files(spark, data_dir), ingestion_runs(spark, data_dir))


def verify_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.verify_loads(landing_files(spark, data_dir), ingestion_runs(spark, data_dir), _lines_by_dataset(spark, data_dir))


def quarantine_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.quarantine_bad_files(_lines_by_dataset(spark, data_dir))


def bronze_rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines_by_dataset(spark, data_dir)
    return audits.bronze_rows_per_file(
        {spec.name: bronze_from_lines(lines[spec.name], spec) for spec in (SESSIONS, PROFILES)}
    )


def conform_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.conform_cast_failures(_lines_by_dataset(spark, data_dir))


def discover_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.discover_feed_schema(_lines_by_dataset(spark, data_dir))


def cdc_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.cdc_event_audit(_lines_by_dataset(spark, data_dir), new_run_dir(spark, "event-audit"))


# Loads into a fresh run folder, starting from the feed's load ledger.

def _seeded_run(spark: SparkSession, data_dir: str, label: str) -> str:
    root = new_run_dir(spark, label)
    ledger.seed(spark, root, ingestion_runs(spark, data_dir))
    return root


def ingest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental load of session files not yet COMPLETED; returns the rows loaded."""
    root = _seeded_run(spark, data_dir, "ingest-sessions")
    result = load_dataset(spark, session_lines(spark, data_dir), SESSIONS, root)
    return rows_of_run(spark, root, SESSIONS, result.run)


def ingest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental load of profile files not yet COMPLETED; returns the rows loaded."""
    root = _seeded_run(spark, data_dir, "ingest-profiles")
    result = load_dataset(spark, profile_lines(spark, data_dir), PROFILES, root)
    return rows_of_run(spark, root, PROFILES, result.run)


def run_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sessions, then profiles; returns the ledger afterwards.  Rejected
    files are reported in the ledger as FAILED rather than raised here."""
    root = _seeded_run(spark, data_dir, "ingestion")
    loader.run_ingestion(spark, _lines_by_dataset(spark, data_dir), root, raise_on_failure=False)
    return ledger.current(spark, root)


def ingest_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forget the ledger and reload every session file; returns the whole bronze table."""
    root = _seeded_run(spark, data_dir, "full-reload")
    load_dataset(spark, session_lines(spark, data_dir), SESSIONS, root, full_reload=True)
    return bronze.read_completed(spark, root, SESSIONS)


# Transform: models written as tables, and the data checks.

def _built(spark: SparkSession, data_dir: str):
    m = models(spark, data_dir)
    target = new_run_dir(spark, "models")
    return build.build_all_models(spark, m.bronze_sessions, m.bronze_profiles, target)


def build_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ten models as tables and run the checks; returns row counts."""
    counts, _ = _built(spark, data_dir)
    return counts


def data_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen declared data tests on freshly built models."""
    _, checks = _built(spark, data_dir)
    return checks


# Incremental upserts of current-state tables.

def _completed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = ingestion_runs(spark, data_dir)
    return runs.where(F.col("status") == ledger.COMPLETED).select(F.col("filename").alias("source_file"))


def merge_session_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session state built from COMPLETED files, then upserted with the rest."""
    root = new_run_dir(spark, "session-state")
    lines = dataset_lines(session_lines(spark, data_dir), SESSIONS)
    table = state.merge_new_files(
        spark, lines, _completed_files(spark, data_dir), SESSIONS, state.SESSION_STATE, f"{root}/state"
    )
    return table.read()


def merge_profile_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile state built from COMPLETED files, then upserted with the rest."""
    root = new_run_dir(spark, "profile-state")
    lines = dataset_lines(profile_lines(spark, data_dir), PROFILES)
    table = state.merge_new_files(
        spark, lines, _completed_files(spark, data_dir), PROFILES, state.PROFILE_STATE, f"{root}/state"
    )
    return table.read()


def refresh_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """A scheduled run over models that hold the COMPLETED files: loads the other files, updates the
    models and returns which years of each mart changed."""
    root = new_run_dir(spark, "refresh")
    lines = _lines_by_dataset(spark, data_dir)
    done = _completed_files(spark, data_dir)
    ledger.seed(spark, root, ingestion_runs(spark, data_dir).where(F.col("status") != ledger.COMPLETED))
    earlier = {name: table.join(done, "source_file", "left_semi") for name, table in lines.items()}
    for delivered in (earlier, lines):
        loader.run_ingestion(spark, delivered, root, raise_on_failure=False)
        report = stored_models.refresh(spark, root)
    return report.changes


def product_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units bought and returned per SKU and status in 2024."""
    return insights.product_returns(int_session_cart_items(spark, data_dir))


# Histories and baskets.

def session_value_net_of_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.session_value_net_of_discounts(stg_customer_sessions(spark, data_dir))


def loyalty_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.loyalty_tier_migration(models(spark, data_dir).bronze_profiles)


def revenue_by_tier_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir)
    return journeys.revenue_by_tier_at_purchase(m.stg_customer_sessions, journeys.loyalty_tier_migration(m.bronze_profiles))


def session_stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir, False)
    return journeys.session_stage_funnel(m.bronze_sessions, m.stg_customer_sessions)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.products_bought_together(stg_customer_sessions(spark, data_dir))


# Customers and stores.

def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir)
    folder = new_run_dir(spark, "buyers")
    customers.buyers(m.stg_customer_sessions, m.stg_profiles).write.parquet(folder)
    return customers.customer_segments(spark.read.parquet(folder))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_retention(stg_customer_sessions(spark, data_dir))


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir)
    return customers.store_performance(m.bronze_sessions, m.stg_profiles)

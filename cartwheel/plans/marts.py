"""Marts: pre-aggregated tables keyed by period (order year, order status) and a
subject.  ``order_year`` is the calendar year of ``created_at``; statuses are
grouped exactly as stored, so ``Closed`` and ``closed`` are separate rows.

Distinct counts are computed in two steps: rows are first collapsed to one per
group and session (a session belongs to one customer), then counted.  The first
step spreads a hot product, channel or customer over many tasks by session, and
each step is map-side combined, so no group is ever gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.exprs import average_to_cents, line_revenue, order_year, safe_divide, zero_fill
from cartwheel.plans.intermediate import PRODUCT_COLUMNS, active_offer_count, cart_totals

CUSTOMER_SUMMARY_COLUMNS = (
    "customer_id", "order_year", "order_status", "loyalty_tier", "preferred_store_id",
    "member_of_military", "is_active", "total_sessions", "total_products", "total_quantity",
    "total_spent", "active_offer_count",
)
CUSTOMER_PRODUCT_COLUMNS = (
    "customer_id", *PRODUCT_COLUMNS, "order_year", "order_status",
    "total_sessions", "total_quantity", "total_spent",
)
PRODUCT_SALES_COLUMNS = (
    "order_year", "order_status", *PRODUCT_COLUMNS,
    "total_sessions", "unique_customers", "total_quantity_sold", "total_revenue",
)
CHANNEL_SALES_COLUMNS = (
    "order_year", "channel", "order_status", "total_sessions", "unique_customers",
    "total_quantity_sold", "total_revenue", "average_order_value",
)
DISCOUNT_SUMMARY_COLUMNS = (
    "order_year", "order_status", "discount_name", "total_discount_applications",
    "total_sessions", "unique_customers", "total_discount_amount", "average_discount_amount",
)


def sessions_with_totals(stg_sessions: DataFrame) -> DataFrame:
    """Current sessions with ``order_year`` and in-row cart totals ``_t``; sessions that have these
    already are returned as they are."""
    if "_t" in stg_sessions.columns:
        return stg_sessions
    return stg_sessions.select(
        "*",
        order_year(F.col("created_at")).alias("order_year"),
        cart_totals(F.col("cartitems")).alias("_t"),
    )


def customer_summary(stg_profiles: DataFrame, stg_sessions: DataFrame) -> DataFrame:
    """Per loyalty profile and period: profile attributes, sessions, cart lines,
    units, spend and active offers.

    Session and cart metrics come from one aggregation of the identified
    sessions.  Cart metrics of a period with a NULL year or status are 0, as cart
    lines never match such a period.  A profile with no session gets one row with
    a NULL period; sessions naming no profile are left out.  The offer count is
    read from the profile row itself, so only one join (profiles to metrics)
    remains.
    """
    s = sessions_with_totals(stg_sessions).where(F.col("customer_id").isNotNull())
    matched = F.col("order_year").isNotNull() & F.col("order_status").isNotNull()
    metrics = s.groupBy("customer_id", "order_year", "order_status").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.sum(F.when(matched, F.col("_t.n_lines"))).alias("total_products"),
        F.sum(F.when(matched, F.col("_t.quantity"))).alias("total_quantity"),
        F.sum(F.when(matched, F.col("_t.revenue"))).alias("total_spent"),
    )
    profiles = stg_profiles.select(
        "customer_id", "loyalty_tier", "preferred_store_id", "member_of_military", "is_active",
        active_offer_count(F.col("active_lta_offers")).alias("active_offer_count"),
    )
    joined = profiles.join(metrics, "customer_id", "left")
    return joined.select(
        "customer_id", "order_year", "order_status", "loyalty_tier", "preferred_store_id",
        "member_of_military", "is_active",
        zero_fill(F.col("total_sessions")).cast("bigint").alias("total_sessions"),
        zero_fill(F.col("total_products")).cast("bigint").alias("total_products"),
        zero_fill(F.col("total_quantity")).cast("bigint").alias("total_quantity"),
        F.coalesce(F.col("total_spent"), F.lit(0.0)).alias("total_spent"),
        "active_offer_count",
    )


def _lines_with_year(cart_items: DataFrame) -> DataFrame:
    return cart_items.select(
        "*",
        order_year(F.col("created_at")).alias("order_year"),
        line_revenue(F.col("quantity"), F.col("unit_price")).alias("_rev"),
    )


def customer_product_summary(cart_items: DataFrame) -> DataFrame:
    """Per identified customer, product columns and period: distinct sessions,
    units and spend.  One SKU may have several rows (product text is grouped
    exactly)."""
    keys = ["customer_id", *PRODUCT_COLUMNS, "order_year", "order_status"]
    lines = _lines_with_year(cart_items).where(F.col("customer_id").isNotNull())
    per_session = lines.groupBy(*keys, "session_id").agg(
        F.sum("quantity").alias("q"), F.sum("_rev").alias("r")
    )
    out = per_session.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.sum("q").cast("bigint").alias("total_quantity"),
        F.sum("r").alias("total_spent"),
    )
    return out.select(*CUSTOMER_PRODUCT_COLUMNS)


def product_sales_summary(cart_items: DataFrame) -> DataFrame:
    """Per period and product columns: distinct sessions and customers, units and
    gross revenue, anonymous and deleted sessions included."""
    keys = ["order_year", "order_status", *PRODUCT_COLUMNS]
    lines = _lines_with_year(cart_items)
    per_session = lines.groupBy(*keys, "customer_id", "session_id").agg(
        F.sum("quantity").alias("q"), F.sum("_rev").alias("r")
    )
    out = per_session.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("q").cast("bigint").alias("total_quantity_sold"),
        F.sum("r").alias("total_revenue"),
    )
    return out.select(*PRODUCT_SALES_COLUMNS)


def channel_sales_summary(stg_sessions: DataFrame) -> DataFrame:
    """Per period and channel: distinct sessions and customers, units, revenue and
    average order value (revenue over sessions, to cents).

    Only sessions with a channel and at least one cart line count.  Cart totals
    are computed inside each session row, so the cart lines are never joined
    back to their sessions."""
    s = sessions_with_totals(stg_sessions.where(F.col("channel").isNotNull()))
    # Sessions without cart lines are left out inside the aggregate rather than
    # by a filter, which would evaluate the in-row cart totals a second time.
    has_lines = F.col("_t.n_lines") > 0
    out = s.groupBy("order_year", "channel", "order_status").agg(
        F.count_if(has_lines).alias("total_sessions"),
        F.count_distinct(F.when(has_lines, F.col("customer_id"))).alias("unique_customers"),
        F.sum("_t.quantity").cast("bigint").alias("total_quantity_sold"),
        F.sum("_t.revenue").alias("total_revenue"),
    )
    aov = average_to_cents(F.col("total_revenue"), F.col("total_sessions"))
    return out.where(F.col("total_sessions") > 0).withColumn("average_order_value", aov).select(*CHANNEL_SALES_COLUMNS)


def discount_summary(discounts: DataFrame) -> DataFrame:
    """Per period and discount name: applications, distinct sessions and
    customers, total and mean of the non-NULL amounts."""
    keys = ["order_year", "order_status", "discount_name"]
    d = discounts.withColumn("order_year", order_year(F.col("created_at")))
    per_session = d.groupBy(*keys, "customer_id", "session_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("discount_amount").alias("amount"),
        F.count("discount_amount").alias("amount_n"),
    )
    out = per_session.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("total_discount_applications"),
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("amount").alias("total_discount_amount"),
        safe_divide(F.sum("amount"), F.sum("amount_n").cast("double")).alias("average_discount_amount"),
    )
    return out.select(*DISCOUNT_SUMMARY_COLUMNS)

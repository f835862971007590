"""Business questions answered from the marts and models.

Every top-k states its full order, NULL placement included, so ties never make
the answer depend on the plan.  Per-group top-k uses ``row_number() <= k``,
which Spark limits per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.exprs import DEFAULT_STATUS, DEFAULT_YEAR, in_slice, line_revenue, order_year, safe_divide
from cartwheel.operators.ranking import top_k, top_n_per_group
from cartwheel.functions.casts import to_double
from cartwheel.functions.json import json_entries
from cartwheel.plans.intermediate import active_offer_count, cart_totals
from cartwheel.plans.marts import sessions_with_totals
from cartwheel.plans.reports import slice_mart


def _lines(cart_items: DataFrame) -> DataFrame:
    return cart_items.select(
        "*",
        order_year(F.col("created_at")).alias("order_year"),
        line_revenue(F.col("quantity"), F.col("unit_price")).alias("_rev"),
    )


def _sliced_lines(cart_items: DataFrame, year: int, status: str) -> DataFrame:
    return _lines(cart_items).where(in_slice(F.col("order_year"), F.col("order_status"), year, status))


def tier_revenue(customer_mart: DataFrame, year: int = DEFAULT_YEAR, status: str = DEFAULT_STATUS) -> DataFrame:
    """Spend, distinct customers and sessions per loyalty tier in the slice."""
    s = slice_mart(customer_mart, year, status)
    return s.groupBy("loyalty_tier").agg(
        F.sum("total_spent").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("total_sessions").cast("bigint").alias("sessions"),
    )


def completed_sessions_per_customer(customer_mart: DataFrame, status: str = DEFAULT_STATUS) -> DataFrame:
    """Closed sessions and their spend per customer, over all years."""
    closed = customer_mart.where(F.lower(F.col("order_status")) == F.lower(F.lit(status)))
    return closed.groupBy("customer_id").agg(
        F.sum("total_sessions").cast("bigint").alias("completed_sessions"),
        F.sum("total_spent").alias("completed_spent"),
    )


def customer_top_products(cart_items: DataFrame, year: int = DEFAULT_YEAR, status: str = DEFAULT_STATUS, k: int = 3) -> DataFrame:
    """Each identified customer's top ``k`` SKUs by spend in the slice."""
    lines = _sliced_lines(cart_items, year, status).where(F.col("customer_id").isNotNull() & F.col("sku").isNotNull())
    per_sku = lines.groupBy("customer_id", "sku").agg(
        F.sum("_rev").alias("spent"), F.sum("quantity").cast("bigint").alias("quantity")
    )
    ranked = top_n_per_group(per_sku, ["customer_id"], [F.col("spent").desc_nulls_last(), F.col("sku").asc()], k)
    return ranked.select("customer_id", F.col("rank").cast("int"), "sku", "spent", "quantity")


def customer_frequent_products(cart_items: DataFrame, status: str = DEFAULT_STATUS, k: int = 3) -> DataFrame:
    """Each identified customer's top ``k`` SKUs by number of closed sessions, all years."""
    lines = _lines(cart_items).where(
        F.col("customer_id").isNotNull()
        & F.col("sku").isNotNull()
        & (F.lower(F.col("order_status")) == F.lower(F.lit(status)))
    )
    per_session = lines.groupBy("customer_id", "sku", "session_id").agg(F.sum("quantity").alias("q"))
    per_sku = per_session.groupBy("customer_id", "sku").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("q").cast("bigint").alias("quantity")
    )
    order = [F.col("sessions").desc(), F.col("quantity").desc_nulls_last(), F.col("sku").asc()]
    ranked = top_n_per_group(per_sku, ["customer_id"], order, k)
    return ranked.select("customer_id", F.col("rank").cast("int"), "sku", "sessions", "quantity")


def tier_category_preferences(
    customer_product_mart: DataFrame,
    stg_profiles: DataFrame,
    year: int = DEFAULT_YEAR,
    status: str = DEFAULT_STATUS,
    k: int = 3,
) -> DataFrame:
    """Top ``k`` categories by spend within each loyalty tier, in the slice.

    Spend is summed per customer and category before the join to profiles, so
    the join carries one row per customer and category; customers with no
    profile drop out.  Profiles are unique per customer, so the join never fans
    out and each joined row is one distinct customer of its category."""
    per_customer = (
        slice_mart(customer_product_mart, year, status)
        .groupBy("customer_id", "category")
        .agg(F.sum("total_spent").alias("spent"))
    )
    tiers = stg_profiles.select("customer_id", "loyalty_tier")
    joined = per_customer.join(tiers, "customer_id", "inner")
    per_tier = joined.groupBy("loyalty_tier", "category").agg(
        F.sum("spent").alias("spent"), F.count(F.lit(1)).alias("customers")
    )
    order = [F.col("spent").desc_nulls_last(), F.col("category").asc_nulls_last()]
    ranked = top_n_per_group(per_tier, ["loyalty_tier"], order, k)
    return ranked.select("loyalty_tier", F.col("rank").cast("int"), "category", "spent", "customers")


def _sku_sales(cart_items: DataFrame, year: int, status: str) -> DataFrame:
    """Per SKU in the slice: units, distinct identified buyers and revenue.
    Lines are first collapsed per SKU and customer, so a hot SKU or customer is
    combined map-side before any group is gathered."""
    lines = _sliced_lines(cart_items, year, status).where(F.col("sku").isNotNull())
    per_buyer = lines.groupBy("sku", "customer_id").agg(F.sum("quantity").alias("q"), F.sum("_rev").alias("r"))
    return per_buyer.groupBy("sku").agg(
        F.sum("q").cast("bigint").alias("units"),
        F.count("customer_id").alias("buyers"),
        F.sum("r").alias("revenue"),
    )


def best_selling_products(cart_items: DataFrame, year: int = DEFAULT_YEAR, status: str = DEFAULT_STATUS, k: int = 10) -> DataFrame:
    sales = _sku_sales(cart_items, year, status)
    return top_k(sales, [F.col("units").desc_nulls_last(), F.col("sku").asc()], k).select("sku", "units", "buyers", "revenue")


def most_bought_products(cart_items: DataFrame, year: int = DEFAULT_YEAR, status: str = DEFAULT_STATUS, k: int = 10) -> DataFrame:
    sales = _sku_sales(cart_items, year, status)
    order = [F.col("buyers").desc(), F.col("units").desc_nulls_last(), F.col("sku").asc()]
    return top_k(sales, order, k).select("sku", "buyers", "units")


def brand_category_revenue(product_mart: DataFrame, year: int = DEFAULT_YEAR, status: str = DEFAULT_STATUS) -> DataFrame:
    s = slice_mart(product_mart, year, status)
    return s.groupBy("brand_name", "category").agg(
        F.sum("total_revenue").alias("revenue"),
        F.sum("total_quantity_sold").cast("bigint").alias("units"),
        F.count_distinct("sku").alias("skus"),
    )


def promotion_effect(stg_sessions: DataFrame, year: int = DEFAULT_YEAR, status: str = DEFAULT_STATUS) -> DataFrame:
    """Per discount in the slice: amount given against the gross cart revenue of
    the sessions that used it (each session once), and their ratio.

    A session's revenue is computed inside its row and travels with its
    discount entries, so cart lines are never joined to discounts."""
    s = stg_sessions.select(
        "session_id", "discounts",
        order_year(F.col("created_at")).alias("order_year"), "order_status",
        F.coalesce(cart_totals(F.col("cartitems"))["revenue"], F.lit(0.0)).alias("_session_revenue"),
    ).where(in_slice(F.col("order_year"), F.col("order_status"), year, status) & F.col("discounts").isNotNull())
    entries = s.select("session_id", "_session_revenue", F.explode(json_entries(F.col("discounts"))).alias("discount_name", "_v"))
    per_session = entries.groupBy("discount_name", "session_id").agg(
        F.sum(to_double(F.col("_v"))).alias("amount"), F.max("_session_revenue").alias("revenue")
    )
    out = per_session.groupBy("discount_name").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("amount").alias("discount_amount"),
        F.sum("revenue").alias("session_revenue"),
    )
    rate = F.when(F.col("session_revenue") == 0, F.lit(None).cast("double")).otherwise(
        safe_divide(F.col("discount_amount"), F.col("session_revenue"))
    )
    return out.withColumn("discount_rate", rate)


def session_conversion_by_year(stg_sessions: DataFrame) -> DataFrame:
    """Per year: all, closed, open, cancelled and not-closed sessions, and the share closed."""
    status = F.lower(F.col("order_status"))
    s = stg_sessions.select(order_year(F.col("created_at")).alias("order_year"), status.alias("_s"))
    out = s.groupBy("order_year").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("_s") == "closed").alias("closed"),
        F.count_if(F.col("_s") == "open").alias("open"),
        F.count_if(F.col("_s") == "cancelled").alias("cancelled"),
    )
    return out.select(
        "order_year", "sessions", "closed", "open", "cancelled",
        (F.col("sessions") - F.col("closed")).alias("not_closed"),
        safe_divide(F.col("closed").cast("double"), F.col("sessions").cast("double")).alias("conversion_rate"),
    )


def entity_reconciliation(stg_sessions: DataFrame, stg_profiles: DataFrame) -> DataFrame:
    """Anonymous sessions, sessions naming an unknown profile, and profiles that
    never shopped.  Sessions are first counted per customer, so the hot
    store-counter account is one row before the join; one aggregate then reads
    everything off the two matched lists."""
    per_customer = stg_sessions.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    both = per_customer.join(stg_profiles.select("customer_id", F.lit(True).alias("known")), "customer_id", "full")
    anonymous, orphan = F.col("customer_id").isNull(), F.col("customer_id").isNotNull() & F.col("known").isNull()
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0)).cast("bigint")
    return both.agg(
        total(F.lit(True)).alias("sessions"),
        total(anonymous).alias("anonymous_sessions"),
        total(orphan).alias("orphan_sessions"),
        F.count_if(orphan).alias("orphan_customers"),
        F.count("known").alias("profiles"),
        F.count_if(F.col("known") & F.col("n").isNull()).alias("profiles_without_sessions"),
    )


def customer_active_offers_count(stg_profiles: DataFrame) -> DataFrame:
    return stg_profiles.select("customer_id", active_offer_count(F.col("active_lta_offers")).alias("active_offers"))


def channel_customer_reach(stg_sessions: DataFrame) -> DataFrame:
    """Per channel as stored, all periods: sessions, distinct customers, anonymous sessions."""
    s = stg_sessions.where(F.col("channel").isNotNull())
    return s.groupBy("channel").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_if(F.col("customer_id").isNull()).alias("anonymous_sessions"),
    )


def top_customers_lifetime(customer_mart: DataFrame, k: int = 10) -> DataFrame:
    per_customer = customer_mart.groupBy("customer_id").agg(
        F.max("loyalty_tier").alias("loyalty_tier"),
        F.sum("total_spent").alias("total_spent"),
        F.sum("total_sessions").cast("bigint").alias("total_sessions"),
    )
    order = [F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    return top_k(per_customer, order, k).select("customer_id", "loyalty_tier", "total_spent", "total_sessions")


def top_channel(channel_mart: DataFrame, year: int = DEFAULT_YEAR, status: str = DEFAULT_STATUS) -> DataFrame:
    """The channel row of the slice with the greatest revenue, with its average
    order value; no row when the slice is empty."""
    order = [F.col("total_revenue").desc_nulls_last(), F.col("channel").asc_nulls_last(), F.col("order_status").asc_nulls_last()]
    best = top_k(slice_mart(channel_mart, year, status), order, 1)
    return best.select("channel", "order_status", "total_revenue", "average_order_value", "total_sessions")


def approx_channel_reach(stg_sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers and sessions per year and channel (sessions
    with a channel and a cart line), with HyperLogLog++ sketches that merge
    map-side: each task ships one fixed-size sketch per group."""
    s = sessions_with_totals(stg_sessions.where(F.col("channel").isNotNull()))
    has_lines = F.col("_t.n_lines") > 0
    out = s.groupBy("order_year", "channel").agg(
        F.count_if(has_lines).alias("_n"),
        F.approx_count_distinct(F.when(has_lines, F.col("customer_id")), rsd).cast("double").alias("est_customers"),
        F.approx_count_distinct(F.when(has_lines, F.col("session_id")), rsd).cast("double").alias("est_sessions"),
    )
    return out.where(F.col("_n") > 0).drop("_n")


def approx_order_value_quantiles(stg_sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of session order value per year
    and channel, from mergeable quantile sketches (no group is sorted whole)."""
    s = sessions_with_totals(stg_sessions.where(F.col("channel").isNotNull()))
    value = F.when(F.col("_t.n_lines") > 0, F.col("_t.revenue"))
    out = s.groupBy("order_year", "channel").agg(
        F.count(value).alias("sessions"),
        F.percentile_approx(value, [0.5, 0.9], accuracy).alias("_p"),
    )
    return out.where(F.col("sessions") > 0).select(
        "order_year", "channel", "sessions", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90")
    )


def product_buyer_sketches(cart_items: DataFrame) -> DataFrame:
    """Per order year and SKU: cart lines, and a sketch of the identified customers who bought it.

    Sketches of a year can be stored and merged later with those of other years, so old years need
    no second reading.  A sketch grows with the customers it has seen, up to 16 KB; most SKUs need
    a few bytes for each."""
    return _lines(cart_items.where(F.col("sku").isNotNull())).groupBy("order_year", "sku").agg(
        F.hll_sketch_agg("customer_id", 14).alias("buyers"), F.count(F.lit(1)).alias("lines")
    )


def approx_product_reach(sketches: DataFrame) -> DataFrame:
    """Estimated distinct identified buyers per SKU, within 1 % as a rule, and exact cart lines, from
    the :func:`product_buyer_sketches` of any years."""
    return sketches.groupBy("sku").agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("est_buyers"), F.sum("lines").alias("lines")
    )


def product_returns(cart_items: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per SKU and order status in one order year: units bought, units returned
    and the share returned, from the cart lines' returned quantities.

    Lines are summed per SKU and status (map-side combined), so a hot SKU is one
    row per task before the shuffle."""
    lines = _lines(cart_items).where((F.col("order_year") == F.lit(year)) & F.col("sku").isNotNull())
    out = lines.groupBy("sku", "order_status").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("returned_quantity").cast("bigint").alias("returned_units"),
        F.count(F.lit(1)).alias("lines"),
    )
    return out.withColumn(
        "return_rate", safe_divide(F.col("returned_units").cast("double"), F.col("units").cast("double"))
    ).select("sku", "order_status", "lines", "units", "returned_units", "return_rate")

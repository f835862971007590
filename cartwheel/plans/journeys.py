"""How sessions and customers change over time, and what is bought together.

These read the history of events, or relate sessions to it, where the marts only know
the current state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.casts import to_double
from cartwheel.functions.exprs import DEFAULT_STATUS, order_year
from cartwheel.functions.json import json_entries, json_fields
from cartwheel.plans.intermediate import cart_lines
from cartwheel.plans.marts import sessions_with_totals


def session_value_net_of_discounts(stg_sessions: DataFrame) -> DataFrame:
    """Per period and channel: gross cart revenue, discounts given and the difference,
    over the sessions that have a channel and cart lines.  Both sums are taken inside
    the session's row, so a discount counts once however many lines there are."""
    amounts = F.transform(F.map_values(json_entries(F.col("discounts"))), to_double)
    given = F.aggregate(F.coalesce(amounts, F.array().cast("array<double>")), F.lit(0.0), lambda a, x: a + F.coalesce(x, F.lit(0.0)))
    sessions = sessions_with_totals(stg_sessions.where(F.col("channel").isNotNull())).withColumn("_given", given)
    has_lines = F.col("_t.n_lines") > 0
    summed = sessions.groupBy("order_year", "channel", "order_status").agg(
        F.count_if(has_lines).alias("total_sessions"),
        F.sum("_t.revenue").alias("gross_revenue"),
        F.sum(F.when(has_lines, F.col("_given"))).alias("discount_amount"),
    )
    return summed.where(F.col("total_sessions") > 0).withColumn("net_revenue", F.col("gross_revenue") - F.col("discount_amount"))


def loyalty_tier_migration(bronze_profiles: DataFrame) -> DataFrame:
    """Each customer's sequence of loyalty tiers over all profile events, with the time
    of each change.  Repeated deliveries are dropped before customers are gathered."""
    events = bronze_profiles.select(
        F.col("id").alias("customer_id"), F.col("__ts_ms").alias("since_ms"),
        F.coalesce(F.col("__op") == "d", F.lit(False)).alias("deleted"),
        json_fields(F.col("attributes"), "LoyaltyTier")["LoyaltyTier"].alias("loyalty_tier"),
    ).dropna().distinct()
    by_time = Window.partitionBy("customer_id").orderBy("since_ms", "deleted", "loyalty_tier")
    changes = events.withColumn("previous_tier", F.lag("loyalty_tier").over(by_time)).where(
        ~F.col("previous_tier").eqNullSafe(F.col("loyalty_tier"))
    )
    return changes.select("customer_id", F.row_number().over(by_time).alias("step"), "previous_tier", "loyalty_tier", "since_ms")


def revenue_by_tier_at_purchase(stg_sessions: DataFrame, tier_steps: DataFrame) -> DataFrame:
    """Completed purchases and revenue per year by the tier that the customer held at
    the time.  A customer's few tier steps travel as one array, so each session meets
    one row and looks up its tier there."""
    steps = tier_steps.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("step", "since_ms", "loyalty_tier"))).alias("_steps"))
    closed = stg_sessions.where(F.col("customer_id").isNotNull() & (F.lower("order_status") == DEFAULT_STATUS))
    sales = sessions_with_totals(closed).select("customer_id", "cdc_updated_at", "order_year", F.col("_t.revenue").alias("_revenue"))
    before = F.filter("_steps", lambda s: s["since_ms"] <= F.col("cdc_updated_at"))
    tier = F.try_element_at(before, F.lit(-1))["loyalty_tier"]
    return sales.join(steps, "customer_id", "left").groupBy("order_year", tier.alias("loyalty_tier")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum("_revenue"), F.lit(0.0)).alias("revenue"),
    )


def session_stage_funnel(bronze_sessions: DataFrame, stg_sessions: DataFrame) -> DataFrame:
    """How far sessions get, per year and channel: those that ever held items, got a
    discount and closed, the time to purchase, and carts left open."""
    closed = F.lower("state") == DEFAULT_STATUS
    reached = bronze_sessions.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("session_id")).agg(
        F.coalesce(F.bool_or(F.json_array_length("cartitems") > 0), F.lit(False)).alias("items"),
        F.coalesce(F.bool_or(F.size(F.json_object_keys("discounts")) > 0), F.lit(False)).alias("discount"),
        F.coalesce(F.bool_or(closed), F.lit(False)).alias("bought"),
        ((F.min(F.when(closed, F.col("__ts_ms"))) - F.min("__ts_ms")) / 60_000).alias("minutes"),
    )
    now = sessions_with_totals(stg_sessions).select(
        "session_id", "order_year", "channel", F.col("_t.revenue").alias("value"),
        (F.coalesce(F.lower("order_status") == "open", F.lit(False)) & (F.col("_t.n_lines") > 0)).alias("open_cart"),
    )
    return now.join(reached, "session_id").groupBy("order_year", "channel").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("items").alias("with_items"), F.count_if("discount").alias("with_discount"),
        F.count_if("bought").alias("purchased"), F.avg("minutes").alias("avg_minutes_to_purchase"), F.count_if("open_cart").alias("open_carts"),
        F.coalesce(F.sum(F.when(F.col("open_cart"), F.col("value"))), F.lit(0.0)).alias("open_cart_value"),
    )


def products_bought_together(stg_sessions: DataFrame) -> DataFrame:
    """Every pair of SKUs that shares a completed purchase: how many do, how many hold
    each, and how much more often than by chance (lift).

    A session's different SKUs are paired inside its row, so only pairs that occur are
    made, and they are counted before the shuffle."""
    skus = F.array_sort(F.array_distinct(F.filter(F.transform(cart_lines(F.col("cartitems")), lambda x: x["sku"]), lambda s: s.isNotNull())))
    baskets = stg_sessions.where(F.lower("order_status") == DEFAULT_STATUS).select(skus.alias("skus")).where(F.size("skus") > 0)
    holding = baskets.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    first = baskets.select("skus", F.posexplode("skus").alias("at", "sku_a"))
    pairs = first.select("sku_a", F.explode(F.slice("skus", F.col("at") + 2, F.size("skus"))).alias("sku_b"))
    together = pairs.groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("sessions_together"))
    total = baskets.agg(F.count(F.lit(1))).scalar()
    return (
        together.join(holding.select(F.col("sku").alias("sku_a"), F.col("n").alias("sessions_a")), "sku_a")
        .join(holding.select(F.col("sku").alias("sku_b"), F.col("n").alias("sessions_b")), "sku_b")
        .select("sku_a", "sku_b", "sessions_together", "sessions_a", "sessions_b",
                (F.col("sessions_together") * total / (F.col("sessions_a").cast("double") * F.col("sessions_b"))).alias("lift"))
    )

"""Who buys, how often they come back, and at which stores: completed purchases of all years,
deleted sessions included."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.exprs import DEFAULT_STATUS, order_year
from cartwheel.operators.ranking import rows_below
from cartwheel.plans.intermediate import cart_totals
from cartwheel.plans.marts import sessions_with_totals
from cartwheel.plans.staging import latest_events


def _revenue(revenue: str = "_revenue") -> Column:
    return F.coalesce(F.sum(revenue), F.lit(0.0))


def _purchases(stg_sessions: DataFrame) -> DataFrame:
    """Completed purchases of known customers, with their ``_revenue``."""
    closed = stg_sessions.where(F.col("customer_id").isNotNull() & (F.lower("order_status") == DEFAULT_STATUS))
    return sessions_with_totals(closed).select("customer_id", "created_at", F.col("_t.revenue").alias("_revenue"))


def buyers(stg_sessions: DataFrame, stg_profiles: DataFrame) -> DataFrame:
    """Every customer with a completed purchase: loyalty tier, last purchase, purchases and spend."""
    bought = _purchases(stg_sessions).groupBy("customer_id").agg(
        F.max("created_at").alias("last_purchase"), F.count(F.lit(1)).alias("purchases"), _revenue().alias("spent")
    )
    return bought.join(stg_profiles.select("customer_id", "loyalty_tier"), "customer_id", "left").select(
        "customer_id", "loyalty_tier", "last_purchase", "purchases", "spent"
    )


def customer_segments(buyers: DataFrame, groups: int = 5) -> DataFrame:
    """Rates all :func:`buyers` from 1 (lowest) to ``groups`` by how recently, how often and for how
    much they bought.  A score tells in which fifth of the customers the share with a lower value
    ends, so equal values get equal scores.  A missing time is the lowest, and spend counts in cents.

    The table is read several times and should be stored.  Only the lowest value of each score is
    looked up, so no task sees all customers."""
    cents = F.round(F.col("spent") * 100).cast("bigint")
    rated = buyers.withColumn("_cents", cents)
    total = F.lit(buyers.count())

    def score(value: str) -> Column:
        lowest = [F.min(F.when(F.col("below") * groups >= total * n, F.col("value"))) for n in range(1, groups)]
        least = rows_below(rated, value).agg(F.array(*lowest)).scalar()
        reached = [F.when(F.col(value) >= least[n], 1).otherwise(0) for n in range(groups - 1)]
        return reduce(add, reached, F.lit(1)).cast("int")

    return rated.select(
        *buyers.columns, score("last_purchase").alias("recency_score"), score("purchases").alias("frequency_score"),
        score("_cents").alias("spend_score"),
    )


def customer_retention(stg_sessions: DataFrame) -> DataFrame:
    """Per month of first purchase and month since then: how many of those customers bought again,
    how often and for how much.

    Purchases are added up per customer and month first, so a customer with very many is a few
    rows by the time the first month is looked up."""
    dated = _purchases(stg_sessions).where(F.col("created_at").isNotNull())
    months = dated.groupBy("customer_id", F.trunc("created_at", "month").alias("_month")).agg(
        F.count(F.lit(1)).alias("_purchases"), F.sum("_revenue").alias("_revenue")
    )
    cohort = F.min("_month").over(Window.partitionBy("customer_id"))
    later = F.months_between("_month", "cohort_month").cast("int")
    out = months.withColumn("cohort_month", cohort).groupBy("cohort_month", later.alias("months_later")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_purchases").alias("purchases"), _revenue().alias("revenue")
    )
    # All customers of a cohort bought in its first month.
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return out.withColumn("cohort_size", size).select(
        "cohort_month", "months_later", "cohort_size", "customers", "purchases", "revenue", (F.col("customers") / F.col("cohort_size")).alias("retention")
    )


def store_performance(bronze_sessions: DataFrame, stg_profiles: DataFrame) -> DataFrame:
    """Per year and store: purchases and revenue, purchases of members who prefer this store or
    another one, and purchases that those who prefer it made elsewhere.

    Purchases are added up per customer and store before profiles are joined, so neither anonymous
    sessions nor a busy account weigh on the join."""
    closed = latest_events(bronze_sessions).where((F.lower("state") == DEFAULT_STATUS) & F.col("store_integration_id").isNotNull())
    sold = closed.select(
        F.col("profileid").alias("customer_id"), order_year(F.col("created")).alias("order_year"),
        F.col("store_integration_id").alias("store"), cart_totals(F.col("cartitems"))["revenue"].alias("_revenue"),
    ).groupBy("customer_id", "order_year", "store").agg(F.count(F.lit(1)).alias("n"), F.sum("_revenue").alias("_revenue"))
    homes = stg_profiles.select("customer_id", F.col("preferred_store_id").alias("home"))
    none = F.lit(0).cast("bigint")
    elsewhere = F.col("home") != F.col("store")

    def counts(store: str, purchases: Column, revenue: Column, home: Column, visitor: Column, away: Column) -> Column:
        return F.struct(
            F.col(store).alias("store_id"), purchases.alias("purchases"), revenue.alias("_revenue"), home.alias("home_purchases"),
            visitor.alias("visitor_purchases"), away.alias("purchases_elsewhere"),
        )

    here = counts("store", F.col("n"), F.col("_revenue"), F.when(F.col("home") == F.col("store"), F.col("n")).otherwise(none),
                  F.when(elsewhere, F.col("n")).otherwise(none), none)
    there = counts("home", none, F.lit(None).cast("double"), none, none, F.col("n"))
    both = F.when(elsewhere, F.array(here, there)).otherwise(F.array(here))
    return sold.join(homes, "customer_id", "left").select("order_year", F.inline(both)).groupBy("order_year", "store_id").agg(
        F.sum("purchases").alias("purchases"), _revenue().alias("revenue"),
        *[F.sum(c).alias(c) for c in ("home_purchases", "visitor_purchases", "purchases_elsewhere")],
    )

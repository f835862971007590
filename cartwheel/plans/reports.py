"""Dashboard reports over the marts.

Each report is a lazy DataFrame: a slice (one order year and one status, the
status compared ignoring case), then an aggregate or a top-k.  Slice values are
``F.lit`` parameters, never text pasted into SQL.  Marts written partitioned by
``order_year`` let the slice prune whole partitions.

Headline figures add up per-row figures as the dashboard shows them: summed
``unique_customers`` count a customer once per product or discount row, and the
channel average order value is the plain mean of the per-row values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.exprs import DEFAULT_STATUS, DEFAULT_YEAR, in_slice
from cartwheel.operators.ranking import top_k
from cartwheel.plans.intermediate import PRODUCT_COLUMNS


def slice_mart(mart: DataFrame, year: int = DEFAULT_YEAR, status: str = DEFAULT_STATUS) -> DataFrame:
    return mart.where(in_slice(F.col("order_year"), F.col("order_status"), year, status))


def _asc(*cols: str) -> list:
    return [F.col(c).asc_nulls_last() for c in cols]


def report_years(product_mart: DataFrame) -> DataFrame:
    """Distinct order years, newest first, NULL last."""
    return product_mart.select("order_year").distinct().orderBy(F.col("order_year").desc_nulls_last())


def report_statuses(product_mart: DataFrame) -> DataFrame:
    """Distinct order statuses as stored, ascending, NULL last."""
    return product_mart.select("order_status").distinct().orderBy(F.col("order_status").asc_nulls_last())


def report_default_slice(product_mart: DataFrame, preferred_year: int = DEFAULT_YEAR, preferred_status: str = DEFAULT_STATUS) -> DataFrame:
    """The slice the dashboard opens with, in one aggregate: the preferred year if
    present, else the newest; the first stored status (binary order) matching the
    preferred one ignoring case, else the first status.  NULLs are ignored."""
    year, status = F.col("order_year"), F.col("order_status")
    return product_mart.agg(
        F.coalesce(F.max(F.when(year == F.lit(preferred_year), year)), F.max(year)).cast("bigint").alias("order_year"),
        F.coalesce(F.min(F.when(F.lower(status) == F.lower(F.lit(preferred_status)), status)), F.min(status)).alias("order_status"),
    )


def report_overview(
    customer_mart: DataFrame,
    product_mart: DataFrame,
    channel_mart: DataFrame,
    discount_mart: DataFrame,
    year: int = DEFAULT_YEAR,
    status: str = DEFAULT_STATUS,
) -> DataFrame:
    """Row counts of the four marts in the slice, as one row (one job: the sliced
    marts are tagged, unioned and counted together)."""
    tagged = [
        slice_mart(m, year, status).select(F.lit(tag).alias("_m"))
        for tag, m in (("c", customer_mart), ("p", product_mart), ("h", channel_mart), ("d", discount_mart))
    ]
    union = tagged[0].unionByName(tagged[1]).unionByName(tagged[2]).unionByName(tagged[3])
    return union.agg(
        F.count_if(F.col("_m") == "c").cast("bigint").alias("customer_count"),
        F.count_if(F.col("_m") == "p").cast("bigint").alias("product_count"),
        F.count_if(F.col("_m") == "h").cast("bigint").alias("channel_count"),
        F.count_if(F.col("_m") == "d").cast("bigint").alias("discount_count"),
    )


def report_customer_kpis(customer_mart: DataFrame) -> DataFrame:
    """Unsliced: mart rows, summed sessions, summed and mean spend."""
    return customer_mart.agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_sessions").cast("bigint").alias("sessions"),
        F.sum("total_spent").alias("revenue"),
        F.avg("total_spent").alias("avg_spend"),
    )


def report_customers_by_tier(customer_mart: DataFrame) -> DataFrame:
    """Unsliced: mart rows per loyalty tier as stored, largest first."""
    return (
        customer_mart.groupBy("loyalty_tier")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.col("customers").desc(), F.col("loyalty_tier").asc_nulls_last())
    )


_CUSTOMER_GRAIN = ("customer_id", "order_year", "order_status")


def report_top_customers(customer_mart: DataFrame, k: int = 10) -> DataFrame:
    """Unsliced: the ``k`` mart rows with the highest spend (a customer may repeat)."""
    order = [F.col("total_spent").desc_nulls_last(), *_asc(*_CUSTOMER_GRAIN)]
    return top_k(customer_mart, order, k).select("customer_id", "total_spent")


def report_customer_table(customer_mart: DataFrame, k: int = 100) -> DataFrame:
    """Unsliced: the ``k`` mart rows with the highest spend, all columns."""
    order = [F.col("total_spent").desc_nulls_last(), *_asc(*_CUSTOMER_GRAIN)]
    return top_k(customer_mart, order, k)


_PRODUCT_GRAIN = ("order_year", "order_status", *PRODUCT_COLUMNS)


def report_product_kpis(product_mart: DataFrame, year: int = DEFAULT_YEAR, status: str = DEFAULT_STATUS) -> DataFrame:
    return slice_mart(product_mart, year, status).agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("total_quantity_sold").cast("bigint").alias("quantity_sold"),
        F.sum("total_revenue").alias("revenue"),
        F.sum("unique_customers").cast("bigint").alias("customers"),
    )


def report_top_products(product_mart: DataFrame, year: int = DEFAULT_YEAR, status: str = DEFAULT_STATUS, k: int = 10) -> DataFrame:
    """Product rows with the highest revenue; rows are not regrouped by name."""
    order = [F.col("total_revenue").desc_nulls_last(), *_asc(*_PRODUCT_GRAIN)]
    return top_k(slice_mart(product_mart, year, status), order, k).select("product_name", "total_revenue")


def report_category_revenue(product_mart: DataFrame, year: int = DEFAULT_YEAR, status: str = DEFAULT_STATUS, k: int = 10) -> DataFrame:
    by_category = slice_mart(product_mart, year, status).groupBy("category").agg(F.sum("total_revenue").alias("revenue"))
    return top_k(by_category, [F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last()], k)


def report_product_table(product_mart: DataFrame, year: int = DEFAULT_YEAR, status: str = DEFAULT_STATUS, k: int = 100) -> DataFrame:
    order = [F.col("total_revenue").desc_nulls_last(), *_asc(*_PRODUCT_GRAIN)]
    return top_k(slice_mart(product_mart, year, status), order, k)


_CHANNEL_GRAIN = ("order_year", "channel", "order_status")


def report_channel_kpis(channel_mart: DataFrame, year: int = DEFAULT_YEAR, status: str = DEFAULT_STATUS) -> DataFrame:
    return slice_mart(channel_mart, year, status).agg(
        F.count(F.lit(1)).alias("channels"),
        F.sum("total_sessions").cast("bigint").alias("sessions"),
        F.sum("total_revenue").alias("revenue"),
        F.avg("average_order_value").alias("avg_order"),
    )


def report_channel_revenue(channel_mart: DataFrame, year: int = DEFAULT_YEAR, status: str = DEFAULT_STATUS) -> DataFrame:
    order = [F.col("total_revenue").desc_nulls_last(), *_asc(*_CHANNEL_GRAIN)]
    return slice_mart(channel_mart, year, status).orderBy(*order).select("channel", "total_revenue")


def report_channel_order_value(channel_mart: DataFrame, year: int = DEFAULT_YEAR, status: str = DEFAULT_STATUS) -> DataFrame:
    order = [F.col("average_order_value").desc_nulls_last(), *_asc(*_CHANNEL_GRAIN)]
    return slice_mart(channel_mart, year, status).orderBy(*order).select("channel", "average_order_value")


def report_channel_table(channel_mart: DataFrame, year: int = DEFAULT_YEAR, status: str = DEFAULT_STATUS) -> DataFrame:
    order = [F.col("total_revenue").desc_nulls_last(), *_asc(*_CHANNEL_GRAIN)]
    return slice_mart(channel_mart, year, status).orderBy(*order)


_DISCOUNT_GRAIN = ("order_year", "order_status", "discount_name")


def report_discount_kpis(discount_mart: DataFrame, year: int = DEFAULT_YEAR, status: str = DEFAULT_STATUS) -> DataFrame:
    return slice_mart(discount_mart, year, status).agg(
        F.count(F.lit(1)).alias("discounts"),
        F.sum("total_discount_applications").cast("bigint").alias("applications"),
        F.sum("total_discount_amount").alias("amount"),
        F.sum("unique_customers").cast("bigint").alias("customers"),
    )


def report_top_discounts_by_use(discount_mart: DataFrame, year: int = DEFAULT_YEAR, status: str = DEFAULT_STATUS, k: int = 10) -> DataFrame:
    order = [F.col("total_discount_applications").desc_nulls_last(), *_asc(*_DISCOUNT_GRAIN)]
    return top_k(slice_mart(discount_mart, year, status), order, k).select("discount_name", "total_discount_applications")


def report_top_discounts_by_amount(discount_mart: DataFrame, year: int = DEFAULT_YEAR, status: str = DEFAULT_STATUS, k: int = 10) -> DataFrame:
    order = [F.col("total_discount_amount").desc_nulls_last(), *_asc(*_DISCOUNT_GRAIN)]
    return top_k(slice_mart(discount_mart, year, status), order, k).select("discount_name", "total_discount_amount")


def report_discount_table(discount_mart: DataFrame, year: int = DEFAULT_YEAR, status: str = DEFAULT_STATUS, k: int = 100) -> DataFrame:
    order = [F.col("total_discount_amount").desc_nulls_last(), *_asc(*_DISCOUNT_GRAIN)]
    return top_k(slice_mart(discount_mart, year, status), order, k)

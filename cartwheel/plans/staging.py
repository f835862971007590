"""Staging models: the current state of each session and each profile.

Events with no business key are dropped, the newest event per key wins
(``cartwheel.operators.cdc``), and only the winning rows have their nested
attributes parsed.  Deleted entities stay, flagged ``is_active = false``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.casts import to_boolean, to_double, to_integer, to_json_text
from cartwheel.functions.exprs import is_active
from cartwheel.functions.json import PROFILE_ATTRIBUTE_KEYS, SESSION_ATTRIBUTE_KEYS, json_fields
from cartwheel.operators.cdc import latest_per_key

# Columns that order competing versions of one entity; kept on state tables so
# that later events can be merged into them with the same ranking.
RANK_COLUMNS = ("_ts", "_del", "_src")

SESSION_COLUMNS = (
    "session_id", "customer_id", "cdc_updated_at", "ordered_at", "updated_at", "created_at",
    "is_active", "channel", "order_source", "order_type", "reward_total",
    "available_reward_amount", "employee_discount", "shipping_method", "cartitems",
    "discounts", "additional_costs", "order_status",
)

PROFILE_COLUMNS = (
    "customer_id", "cdc_updated_at", "is_active", "birth_day", "birth_month", "loyalty_tier",
    "preferred_store_id", "points_to_next_reward", "member_of_military", "active_lta_offers",
)


def rank_columns() -> list[Column]:
    """The ranking columns: ``_ts`` (event time), ``_del`` (a delete event, ``__op = 'd'``,
    wins a tie on time) and ``_src`` (source file, the last tie-break between copies of
    one event)."""
    return [
        F.col("__ts_ms").alias("_ts"),
        F.coalesce(F.col("__op") == F.lit("d"), F.lit(False)).alias("_del"),
        F.col("source_file").alias("_src"),
    ]


def with_rank_columns(bronze: DataFrame) -> DataFrame:
    """Bronze events with the ranking columns."""
    return bronze.select("*", *rank_columns())


def latest_events(bronze: DataFrame) -> DataFrame:
    """Newest bronze event per non-NULL ``id``, with its ranking columns."""
    return latest_per_key(with_rank_columns(bronze), "id", RANK_COLUMNS)


def session_rows(events: DataFrame) -> DataFrame:
    """Session events (bronze shape plus ranking columns) to staging columns,
    ranking columns kept."""
    attributes, columns = session_columns()
    return events.select("*", attributes).select(*columns)


def session_columns() -> tuple[Column, list[Column]]:
    """The parsed attributes ``_a`` of a session event, and the staging columns made of them."""
    return json_fields(F.col("attributes"), *SESSION_ATTRIBUTE_KEYS).alias("_a"), [
        F.col("id").alias("session_id"),
        F.col("profileid").alias("customer_id"),
        F.col("__ts_ms").alias("cdc_updated_at"),
        F.col("closedat").alias("ordered_at"),
        F.col("updated").alias("updated_at"),
        F.col("created").alias("created_at"),
        is_active(F.col("__op"), F.col("__deleted")).alias("is_active"),
        F.col("_a.Channel").alias("channel"),
        F.col("_a.OrderSource").alias("order_source"),
        F.col("_a.OrderType").alias("order_type"),
        to_double(F.col("_a.RewardTotal")).alias("reward_total"),
        to_double(F.col("_a.availableRewardAmt")).alias("available_reward_amount"),
        to_double(F.col("_a.EmployeeDiscount")).alias("employee_discount"),
        F.col("_a.ShippingMethod").alias("shipping_method"),
        F.col("cartitems"),
        F.col("discounts"),
        F.col("additional_costs"),
        F.col("state").alias("order_status"),
        *[F.col(c) for c in RANK_COLUMNS],
    ]


def profile_rows(events: DataFrame) -> DataFrame:
    """Profile events (bronze shape plus ranking columns) to staging columns,
    ranking columns kept."""
    attributes, columns = profile_columns()
    return events.select("*", attributes).select(*columns)


def profile_columns() -> tuple[Column, list[Column]]:
    """The parsed attributes ``_a`` of a profile event, and the staging columns made of them."""
    return json_fields(F.col("attributes"), *PROFILE_ATTRIBUTE_KEYS).alias("_a"), [
        F.col("id").alias("customer_id"),
        F.col("__ts_ms").alias("cdc_updated_at"),
        is_active(F.col("__op"), F.col("__deleted")).alias("is_active"),
        to_integer(F.col("_a.BirthDay"), "int").alias("birth_day"),
        to_integer(F.col("_a.BirthMonth"), "int").alias("birth_month"),
        F.col("_a.LoyaltyTier").alias("loyalty_tier"),
        to_integer(F.col("_a.PreferredStoreID"), "int").alias("preferred_store_id"),
        to_integer(F.col("_a.AndMorePointsToNextReward"), "int").alias("points_to_next_reward"),
        to_boolean(F.col("_a.MemberOfMilitary")).alias("member_of_military"),
        to_json_text(F.col("_a.ActiveLTAOffers"), F.col("attributes"), "ActiveLTAOffers").alias("active_lta_offers"),
        *[F.col(c) for c in RANK_COLUMNS],
    ]


def stg_customer_sessions(bronze_sessions: DataFrame) -> DataFrame:
    """Current state of each shopping session (one row per ``session_id``)."""
    return session_rows(latest_events(bronze_sessions)).select(*SESSION_COLUMNS)


def stg_profiles(bronze_profiles: DataFrame) -> DataFrame:
    """Current state of each loyalty profile (one row per ``customer_id``)."""
    return profile_rows(latest_events(bronze_profiles)).select(*PROFILE_COLUMNS)

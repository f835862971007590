"""The ten models of the transform, composed lazily from the two bronze tables.

``ModelSet`` is the dependency graph: each model is built from its inputs on
first use and reused afterwards, so a job that needs several models shares one
plan for their common inputs.  ``cartwheel.plans.build`` writes the same graph
as tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from cartwheel.plans import intermediate, marts, staging
from cartwheel.sources.conform import bronze_from_lines
from cartwheel.sources.datasets import PROFILES, SESSIONS

# Model names in build order: staging, intermediate, marts.
MODEL_NAMES = (
    "stg_customer_sessions",
    "stg_profiles",
    "int_session_cart_items",
    "int_session_discounts",
    "int_customer_active_offers",
    "customer_summary",
    "customer_product_summary",
    "product_sales_summary",
    "channel_sales_summary",
    "discount_summary",
)

# Marts are stored partitioned by order year.
PARTITIONED_BY_YEAR = frozenset(
    {"customer_summary", "customer_product_summary", "product_sales_summary", "channel_sales_summary", "discount_summary"}
)


class ModelSet:
    """Lazily built models over bronze sessions and bronze profiles."""

    def __init__(self, bronze_sessions: DataFrame, bronze_profiles: DataFrame | None = None):
        self.bronze_sessions = bronze_sessions
        self.bronze_profiles = bronze_profiles

    @classmethod
    def from_lines(cls, session_lines: DataFrame, profile_lines: DataFrame | None = None) -> "ModelSet":
        """Models over every good export file among the given lines (no ledger)."""
        sessions = bronze_from_lines(session_lines, SESSIONS)
        profiles = bronze_from_lines(profile_lines, PROFILES) if profile_lines is not None else None
        return cls(sessions, profiles)

    def store_staging(self, folder: str) -> "ModelSet":
        """Writes the two staging models under ``folder`` and reads them from there, for
        jobs that combine several marts: the raw lines are then parsed once."""
        for name in ("stg_customer_sessions", "stg_profiles"):
            getattr(self, name).write.parquet(f"{folder}/{name}")
            setattr(self, name, self.bronze_sessions.sparkSession.read.parquet(f"{folder}/{name}"))
        return self

    def _profiles(self) -> DataFrame:
        if self.bronze_profiles is None:
            raise ValueError("this model needs bronze profiles")
        return self.bronze_profiles

    @cached_property
    def stg_customer_sessions(self) -> DataFrame:
        return staging.stg_customer_sessions(self.bronze_sessions)

    @cached_property
    def stg_profiles(self) -> DataFrame:
        return staging.stg_profiles(self._profiles())

    @cached_property
    def int_session_cart_items(self) -> DataFrame:
        return intermediate.int_session_cart_items(self.stg_customer_sessions)

    @cached_property
    def int_session_discounts(self) -> DataFrame:
        return intermediate.int_session_discounts(self.stg_customer_sessions)

    @cached_property
    def int_customer_active_offers(self) -> DataFrame:
        return intermediate.int_customer_active_offers(self.stg_profiles)

    @cached_property
    def customer_summary(self) -> DataFrame:
        return marts.customer_summary(self.stg_profiles, self.stg_customer_sessions)

    @cached_property
    def customer_product_summary(self) -> DataFrame:
        return marts.customer_product_summary(self.int_session_cart_items)

    @cached_property
    def product_sales_summary(self) -> DataFrame:
        return marts.product_sales_summary(self.int_session_cart_items)

    @cached_property
    def channel_sales_summary(self) -> DataFrame:
        return marts.channel_sales_summary(self.stg_customer_sessions)

    @cached_property
    def discount_summary(self) -> DataFrame:
        return marts.discount_summary(self.int_session_discounts)

    def model(self, name: str) -> DataFrame:
        if name not in MODEL_NAMES:
            raise KeyError(name)
        return getattr(self, name)

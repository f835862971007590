"""Intermediate models: cart lines, discounts and active offers, one row per
nested element of the current sessions and profiles.

All three are lateral flattenings of a single row, so none of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.casts import to_double, to_integer
from cartwheel.functions.exprs import line_revenue
from cartwheel.functions.json import CART_LINE_KEYS, PRODUCT_ATTRIBUTE_KEYS, json_elements, json_objects
from cartwheel.operators.nested import explode_json_entries, explode_json_scalars

PRODUCT_COLUMNS = ("sku", "product_name", "brand_name", "category", "department", "product_type", "country_state")

CART_ITEM_COLUMNS = (
    "session_id", "customer_id", *PRODUCT_COLUMNS, "updated_at", "ordered_at", "created_at",
    "quantity", "remaining_quantity", "returned_quantity", "unit_price", "line_position", "order_status",
)

DISCOUNT_COLUMNS = (
    "session_id", "customer_id", "ordered_at", "created_at", "updated_at",
    "discount_name", "order_status", "discount_amount",
)

OFFER_COLUMNS = ("customer_id", "cdc_updated_at", "active_offer")


def cart_lines(cartitems: Column) -> Column:
    """Typed cart lines of a session's ``cartitems`` JSON; NULL when it is not an
    array.

    Each element is parsed on its own (one odd element never blanks the
    others), once; its product attributes object is parsed once more; the two
    then make one typed struct per line."""

    def typed(element: Column) -> Column:
        line, product = element["outer"], element["inner"]
        return F.struct(
            line["sku"].alias("sku"),
            product["ProductName"].alias("product_name"),
            product["BrandName"].alias("brand_name"),
            product["Category"].alias("category"),
            product["Department"].alias("department"),
            product["ProductType"].alias("product_type"),
            product["CountryState"].alias("country_state"),
            to_integer(line["quantity"], "int").alias("quantity"),
            to_integer(line["remainingQuantity"], "int").alias("remaining_quantity"),
            to_integer(line["returnedQuantity"], "int").alias("returned_quantity"),
            to_double(line["price"]).alias("unit_price"),
            to_integer(line["position"], "int").alias("line_position"),
        )

    return F.transform(json_objects(cartitems, CART_LINE_KEYS, "attributes", PRODUCT_ATTRIBUTE_KEYS), typed)


def cart_totals(cartitems: Column) -> Column:
    """Per-session totals of a ``cartitems`` JSON, computed in the row (no
    shuffle) from a parse of each element's quantity and price only:
    ``n_lines``; ``quantity`` and ``revenue`` sum the non-NULL values (NULL when
    there are none).  Casts are those of the cart-line model.

    One pass gives all three, since each further use of the parsed elements would parse
    them again."""
    typed = F.transform(
        json_objects(cartitems, ("quantity", "price")), lambda e: F.struct(to_integer(e["quantity"], "int").alias("q"), to_double(e["price"]).alias("p"))
    )
    amounts = F.transform(typed, lambda a: F.struct(a["q"].alias("q"), line_revenue(a["q"], a["p"]).alias("r")))
    none = F.struct(F.lit(0).cast("bigint").alias("n_lines"), F.lit(None).cast("bigint").alias("quantity"), F.lit(None).cast("double").alias("revenue"))

    def add(total: Column, value: Column) -> Column:
        return F.when(value.isNull(), total).otherwise(F.coalesce(total, F.lit(0)) + value)

    def with_line(acc: Column, a: Column) -> Column:
        return F.struct(
            (acc["n_lines"] + 1).alias("n_lines"), add(acc["quantity"], a["q"]).alias("quantity"), add(acc["revenue"], a["r"]).alias("revenue")
        )

    return F.coalesce(F.aggregate(amounts, none, with_line), none)


def int_session_cart_items(stg_sessions: DataFrame) -> DataFrame:
    """One row per cart line of each current session (deleted sessions included)."""
    exploded = stg_sessions.where(F.col("cartitems").isNotNull()).select(
        "session_id", "customer_id", "updated_at", "ordered_at", "created_at", "order_status",
        F.explode(cart_lines(F.col("cartitems"))).alias("_l"),
    )
    return exploded.select(
        "session_id", "customer_id",
        *[F.col(f"_l.{c}").alias(c) for c in PRODUCT_COLUMNS],
        "updated_at", "ordered_at", "created_at",
        *[F.col(f"_l.{c}").alias(c) for c in ("quantity", "remaining_quantity", "returned_quantity", "unit_price", "line_position")],
        "order_status",
    )


def int_session_discounts(stg_sessions: DataFrame) -> DataFrame:
    """One row per discount entry of each current session; a key repeated inside
    one object gives one row per occurrence; the amount is cast to double."""
    keep = [F.col(c) for c in ("session_id", "customer_id", "ordered_at", "created_at", "updated_at", "order_status")]
    exploded = explode_json_entries(stg_sessions.where(F.col("discounts").isNotNull()), "discounts", keep, "_k", "_v")
    return exploded.select(
        "session_id", "customer_id", "ordered_at", "created_at", "updated_at",
        F.col("_k").alias("discount_name"),
        "order_status",
        to_double(F.col("_v")).alias("discount_amount"),
    )


def active_offers(active_lta_offers: Column) -> Column:
    """Distinct offers of a profile's ``ActiveLTAOffers`` JSON (strings unquoted,
    a JSON null element kept once); NULL when it is not an array."""
    return F.array_distinct(json_elements(active_lta_offers))


def active_offer_count(active_lta_offers: Column) -> Column:
    """Number of distinct active offers of a profile, 0 when there are none."""
    offers = active_offers(active_lta_offers)
    return F.when(offers.isNull(), F.lit(0)).otherwise(F.size(offers)).cast("bigint")


def int_customer_active_offers(stg_profiles: DataFrame) -> DataFrame:
    """One row per customer and distinct active offer of the current profile.

    Profiles are unique per customer, so de-duplicating inside each row's array
    gives distinct rows without a shuffle."""
    profiles = stg_profiles.where(F.col("active_lta_offers").isNotNull())
    keep = [F.col("customer_id"), F.col("cdc_updated_at")]
    return explode_json_scalars(profiles, "active_lta_offers", keep, "active_offer", distinct=True)

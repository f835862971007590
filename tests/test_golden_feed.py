"""The hand-worked feed: every model and mart against expected rows worked out
by hand from the model rules."""

from __future__ import annotations

import pytest

from cartwheel.plans import build, insights, journeys, reports
from cartwheel.plans.models import ModelSet
from tests.compare import diff_bags
from tests.feeds import golden, lines_df

X = ("X", None, None, None, None, None, None)
Y = ("Y", None, None, None, None, None, None)


@pytest.fixture(scope="module")
def models(spark):
    sessions, profiles = golden(spark)
    return ModelSet.from_lines(sessions, profiles)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_row_counts(models):
    assert models.bronze_sessions.count() == 8
    assert models.bronze_profiles.count() == 5
    assert models.stg_customer_sessions.count() == 6
    assert models.stg_profiles.count() == 3
    assert models.int_session_cart_items.count() == 6
    assert models.int_session_discounts.count() == 4
    assert models.int_customer_active_offers.count() == 2


def test_customer_summary(models):
    expected = [
        (1, 2024, "closed", "Gold", 12, True, True, 1, 2, 3, 25.5, 2),
        (1, 2024, "open", "Gold", 12, True, True, 1, 0, 0, 0.0, 2),
        (1, None, "closed", "Gold", 12, True, True, 1, 0, 0, 0.0, 2),
        (2, 2024, "closed", "Silver", None, None, False, 1, 1, 4, 22.0, 0),
        (3, None, None, None, None, None, True, 0, 0, 0, 0.0, 0),
    ]
    assert not diff_bags(rows(models.customer_summary), expected)


def test_customer_product_summary(models):
    expected = [
        (1, *X, 2024, "closed", 1, 2, 20.0),
        (1, *Y, 2024, "closed", 1, 1, 5.5),
        (1, *X, None, "closed", 1, 1, 10.0),
        (2, *Y, 2024, "closed", 1, 4, 22.0),
        (99, *X, 2024, "Closed", 1, 3, 30.0),
    ]
    assert not diff_bags(rows(models.customer_product_summary), expected)


def test_product_sales_summary(models):
    expected = [
        (2024, "closed", *X, 2, 1, 3, 30.0),
        (2024, "closed", *Y, 2, 2, 5, 27.5),
        (2024, "Closed", *X, 1, 1, 3, 30.0),
        (None, "closed", *X, 1, 1, 1, 10.0),
    ]
    assert not diff_bags(rows(models.product_sales_summary), expected)


def test_channel_sales_summary(models):
    expected = [
        (2024, "Online", "closed", 2, 1, 4, 35.5, 17.75),
        (2024, "Store", "closed", 1, 1, 4, 22.0, 22.0),
        (None, "Online", "closed", 1, 1, 1, 10.0, 10.0),
    ]
    assert not diff_bags(rows(models.channel_sales_summary), expected)


def test_discount_summary(models):
    expected = [
        (2024, "closed", "SAVE", 3, 3, 2, 6.0, 3.0),
        (2024, "closed", "VIP", 1, 1, 1, 1.5, 1.5),
    ]
    assert not diff_bags(rows(models.discount_summary), expected)


def test_slice_reports(models):
    m = models
    overview = rows(reports.report_overview(m.customer_summary, m.product_sales_summary, m.channel_sales_summary, m.discount_summary))
    assert overview == [(2, 3, 2, 2)]
    assert not diff_bags(rows(reports.report_product_kpis(m.product_sales_summary)), [(3, 11, 87.5, 4)])
    assert not diff_bags(rows(reports.report_channel_kpis(m.channel_sales_summary)), [(2, 3, 57.5, 19.875)])
    assert not diff_bags(rows(reports.report_discount_kpis(m.discount_summary)), [(2, 4, 7.5, 3)])
    assert not diff_bags(rows(reports.report_customer_kpis(m.customer_summary)), [(5, 4, 47.5, 9.5)])


def test_default_slice_prefers_stored_spelling(models):
    assert rows(reports.report_default_slice(models.product_sales_summary)) == [(2024, "Closed")]


def test_staging_values(models):
    s = {r.session_id: r for r in models.stg_customer_sessions.collect()}
    assert s[10].order_status == "closed" and s[10].cdc_updated_at == 200
    assert s[12].is_active is False
    assert s[11].customer_id is None and s[15].created_at is None
    p = {r.customer_id: r for r in models.stg_profiles.collect()}
    assert p[1].birth_day == 7 and p[1].points_to_next_reward == 40 and p[1].member_of_military is True
    assert p[2].preferred_store_id is None and p[2].is_active is False
    assert p[3].cdc_updated_at is None and p[3].is_active is True


def test_reports_over_the_customer_mart(models):
    mart = models.customer_summary
    assert rows(reports.report_customers_by_tier(mart)) == [("Gold", 3), ("Silver", 1), (None, 1)]
    assert rows(reports.report_top_customers(mart, 3)) == [(1, 25.5), (2, 22.0), (1, 0.0)]
    assert [r[:3] for r in rows(reports.report_customer_table(mart, 4))] == [
        (1, 2024, "closed"), (2, 2024, "closed"), (1, 2024, "open"), (1, None, "closed"),
    ]
    assert not diff_bags(rows(insights.tier_revenue(mart)), [("Gold", 25.5, 1, 1), ("Silver", 22.0, 1, 1)])
    assert not diff_bags(rows(insights.completed_sessions_per_customer(mart)), [(1, 2, 25.5), (2, 1, 22.0)])
    assert rows(insights.top_customers_lifetime(mart, 2)) == [(1, "Gold", 25.5, 3), (2, "Silver", 22.0, 1)]


def test_build_counts_rows_and_checks_them(spark, models, scratch_dir):
    counts, checks = build.build_all_models(spark, models.bronze_sessions, models.bronze_profiles, scratch_dir)
    assert {r.model: r.row_count for r in counts.collect()} == {
        "stg_customer_sessions": 6, "stg_profiles": 3, "int_session_cart_items": 6, "int_session_discounts": 4, "int_customer_active_offers": 2,
        "customer_summary": 5, "customer_product_summary": 5, "product_sales_summary": 4, "channel_sales_summary": 3, "discount_summary": 2,
    }
    assert checks.count() == 14 and checks.where("not passed or failures <> 0").isEmpty()


def test_value_net_of_discounts(models):
    expected = [(2024, "Online", "closed", 2, 35.5, 7.5, 28.0), (2024, "Store", "closed", 1, 22.0, 0.0, 22.0), (None, "Online", "closed", 1, 10.0, 0.0, 10.0)]
    assert not diff_bags(rows(journeys.session_value_net_of_discounts(models.stg_customer_sessions)), expected)


def test_tiers_over_time(spark, models):
    steps = journeys.loyalty_tier_migration(models.bronze_profiles)
    assert sorted(rows(steps), key=str) == [(1, 1, None, "Silver", 100), (1, 2, "Silver", "Gold", 200), (2, 1, None, "Silver", 100)]
    expected = [(2024, "Gold", 1, 1, 25.5), (2024, "Silver", 1, 1, 22.0), (2024, None, 1, 1, 30.0), (None, "Silver", 1, 1, 10.0)]
    assert not diff_bags(rows(journeys.revenue_by_tier_at_purchase(models.stg_customer_sessions, steps)), expected)
    # Made-up events: a delete comes last on equal times, and a tier may come back.
    event = '{"id":1,"attributes":{"LoyaltyTier":"%s"},"__ts_ms":%d,"__op":"%s"}'
    lines = [event % e for e in (("B", 5, "u"), ("A", 5, "d"), ("A", 5, "u"), ("B", 9, "u"), ("B", 9, "u"), ("B", 7, "u"))]
    bronze = ModelSet.from_lines(golden(spark)[0], lines_df(spark, {"profiles_1.json": lines})).bronze_profiles
    assert sorted(rows(journeys.loyalty_tier_migration(bronze))) == [
        (1, 1, None, "A", 5), (1, 2, "A", "B", 5), (1, 3, "B", "A", 5), (1, 4, "A", "B", 7),
    ]


def test_stage_funnel(models):
    found = rows(journeys.session_stage_funnel(models.bronze_sessions, models.stg_customer_sessions))
    expected = [
        (2024, "Online", 3, 2, 2, 2, 100 / 60_000 / 2, 0, 0.0), (2024, "Store", 1, 1, 1, 1, 0.0, 0, 0.0),
        (2024, None, 1, 1, 0, 1, 0.0, 0, 0.0), (None, "Online", 1, 1, 0, 1, 0.0, 0, 0.0),
    ]
    assert not diff_bags(found, expected)


def test_products_bought_together(models):
    # Of five purchases, X is in four and Y in two; one holds both.
    assert not diff_bags(rows(journeys.products_bought_together(models.stg_customer_sessions)), [("X", "Y", 1, 4, 2, 5 / 8)])

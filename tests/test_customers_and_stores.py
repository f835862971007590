"""Segments, retention, stores and load checks against rows worked out by hand from made-up events."""

from __future__ import annotations

import os
from datetime import date, datetime

from pyspark.sql import functions as F

from cartwheel.__main__ import main
from cartwheel.plans import audits, customers, insights
from cartwheel.plans.models import ModelSet
from tests.compare import diff_bags
from tests.feeds import golden, lines_df


def sale(i, customer, created, store, price, state="closed"):
    cart = f'[{{"sku":"A","quantity":1,"price":{price}}}]' if price else "[]"
    return f'{{"id":{i},"profileid":{customer},"created":"{created}T10:00:00","store_integration_id":{store},"state":"{state}","cartitems":{cart},"__ts_ms":1}}'


SALES = [
    sale(1, 1, "2024-01-05", 12, 10), sale(2, 1, "2024-03-05", 7, 5), sale(3, 2, "2024-01-20", 7, None),
    sale(4, "null", "2024-01-20", 7, 1), sale(5, 1, "2024-03-06", 12, 9, "open"), sale(6, 2, "2024-01-21", "null", 2),
]
MEMBERS = ['{"id":1,"attributes":{"PreferredStoreID":"12"},"__ts_ms":1}', '{"id":2,"attributes":{"PreferredStoreID":"n/a"},"__ts_ms":1}']


def feed(spark, sales):
    return ModelSet.from_lines(lines_df(spark, {"customer_sessions_1.json": sales}), lines_df(spark, {"profiles_1.json": MEMBERS}))


def test_segments(spark):
    m = ModelSet.from_lines(*golden(spark))
    got = customers.customer_segments(customers.buyers(m.stg_customer_sessions, m.stg_profiles))
    assert not diff_bags(got.collect(), [
        (1, "Gold", datetime(2024, 3, 1, 10), 2, 35.5, 1, 4, 4),
        (2, "Silver", datetime(2024, 5, 1, 10), 1, 22.0, 2, 1, 1),
        (99, None, datetime(2024, 6, 1, 10), 1, 30.0, 4, 1, 2),
    ])


def test_retention(spark):
    got = customers.customer_retention(feed(spark, SALES).stg_customer_sessions)
    january = date(2024, 1, 1)
    assert not diff_bags(got.collect(), [(january, 0, 2, 2, 3, 12.0, 1.0), (january, 2, 2, 1, 1, 5.0, 0.5)])


def test_stores(spark):
    m = feed(spark, SALES)
    got = customers.store_performance(m.bronze_sessions, m.stg_profiles)
    assert not diff_bags(got.collect(), [(2024, 12, 1, 10.0, 1, 0, 1), (2024, 7, 3, 6.0, 0, 1, 0)])


def test_no_purchases_give_no_rows(spark):
    m = feed(spark, [sale(1, 1, "2024-01-05", 12, 10, "open")])
    sessions, profiles = m.stg_customer_sessions, m.stg_profiles
    assert customers.customer_segments(customers.buyers(sessions, profiles)).collect() == []
    assert customers.customer_retention(sessions).collect() == []
    assert customers.store_performance(m.bronze_sessions, profiles).collect() == []


def test_buyer_sketches_of_stored_years_merge(spark, scratch_dir):
    def year(number, first, last):
        bought = spark.range(first, last).select(
            F.lit("A").alias("sku"), F.col("id").alias("customer_id"), F.lit(f"{number}-05-01").cast("timestamp_ntz").alias("created_at"),
            F.lit(1).alias("quantity"), F.lit(1.0).alias("unit_price"),
        )
        insights.product_buyer_sketches(bought).write.mode("append").partitionBy("order_year").parquet(scratch_dir)

    year(2023, 0, 30_000)
    year(2024, 20_000, 40_000)
    (row,) = insights.approx_product_reach(spark.read.parquet(scratch_dir)).collect()
    assert row.lines == 50_000 and abs(row.est_buyers - 40_000) < 0.05 * 40_000


def test_every_finding_of_the_load_check(spark):
    loaded, later = datetime(2024, 1, 2), datetime(2024, 1, 3)
    names = ["ok", "changed", "short", "failed", "new"]
    landing = spark.createDataFrame(
        [(f"profiles_{n}.json", 9, later if n == "changed" else loaded) for n in names]
        + [("profiles_empty.json", 0, loaded), ("archive/profiles_gone.json", 9, loaded)],
        "path string, size_bytes bigint, modified_at timestamp_ntz",
    )
    runs = spark.createDataFrame(
        [(f"profiles_{n}.json", "FAILED" if n == "failed" else "COMPLETED", loaded, 2 if n == "short" else 1) for n in names[:-1]]
        + [("profiles_gone.json", "COMPLETED", None, 1), ("other.json", "RUNNING", None, None)],
        "filename string, status string, started_at timestamp_ntz, rows_loaded bigint",
    )
    lines = lines_df(spark, {f"profiles_{n}.json": ["{}"] for n in names})
    got = {r.file_name: (r.dataset, r.lines_delivered, r.finding) for r in audits.verify_loads(landing, runs, {"profiles": lines}).collect()}
    assert got == {
        "profiles_ok.json": ("profiles", 1, "ok"), "profiles_changed.json": ("profiles", 1, "changed since load"),
        "profiles_short.json": ("profiles", 1, "rows differ"), "profiles_failed.json": ("profiles", 1, "not loaded"),
        "profiles_new.json": ("profiles", 1, "not loaded"), "profiles_gone.json": ("profiles", 0, "file gone"),
        "other.json": (None, 0, "not loaded"),
    }


def test_the_command_line_reports_a_file_changed_after_its_load(spark, scratch_dir, capsys):
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/cdc"
    os.makedirs(landing)
    for name in ("customer_sessions_1.json", "customer_sessions_2.json"):
        with open(f"{landing}/{name}", "w", encoding="utf-8") as f:
            f.write("\n".join(SALES) + "\n")
    assert main(["ingest", "--landing", landing, "--root", root]) == 0
    assert main(["verify", "--landing", landing, "--root", root]) == 0
    with open(f"{landing}/customer_sessions_2.json", "a", encoding="utf-8") as f:
        f.write(SALES[0] + "\n")
    capsys.readouterr()
    assert main(["verify", "--landing", landing, "--root", root]) == 1
    out = capsys.readouterr().out
    assert "customer_sessions_2.json" in out and "changed since load" in out and "customer_sessions_1.json" not in out

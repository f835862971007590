"""Approximate jobs against exact answers, and audits against brute-force
Python over the same lines."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from cartwheel import jobs
from cartwheel.operators.ranking import global_row_number
from cartwheel.plans import audits
from cartwheel.sources.datasets import SESSIONS
from tests.feeds import lines_df


@pytest.fixture(scope="module")
def stg(spark, medium_dir):
    return jobs.stg_customer_sessions(spark, medium_dir).cache()


def test_approx_channel_reach_within_five_percent(spark, medium_dir):
    approx = {(r.order_year, r.channel): r for r in jobs.approx_channel_reach(spark, medium_dir).collect()}
    exact = (
        jobs.int_session_cart_items(spark, medium_dir).alias("c")
        .join(jobs.stg_customer_sessions(spark, medium_dir).select("session_id", "channel"), "session_id")
        .where(F.col("channel").isNotNull())
        .groupBy(F.year("created_at").cast("bigint").alias("order_year"), "channel")
        .agg(F.count_distinct("c.customer_id").alias("c"), F.count_distinct("session_id").alias("s"))
        .collect()
    )
    assert len(exact) == len(approx)
    for r in exact:
        a = approx[(r.order_year, r.channel)]
        assert abs(a.est_customers - r.c) <= 0.05 * r.c
        assert abs(a.est_sessions - r.s) <= 0.05 * r.s


def test_approx_quantiles_within_five_percent(spark, medium_dir):
    got = {(r.order_year, r.channel): r for r in jobs.approx_order_value_quantiles(spark, medium_dir).collect()}
    cart = jobs.int_session_cart_items(spark, medium_dir)
    values = (
        cart.groupBy("session_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("v"), F.first("created_at").alias("created_at"))
        .join(jobs.stg_customer_sessions(spark, medium_dir).select("session_id", "channel"), "session_id")
        .where(F.col("channel").isNotNull() & F.col("v").isNotNull())
        .collect()
    )
    groups: dict = {}
    for r in values:
        key = (r.created_at.year if r.created_at else None, r.channel)
        groups.setdefault(key, []).append(r.v)
    assert set(groups) == set(got)
    for key, vs in groups.items():
        vs.sort()
        for p, name in ((0.5, "p50"), (0.9, "p90")):
            exact = vs[max(0, math.ceil(p * len(vs)) - 1)]
            assert abs(getattr(got[key], name) - exact) <= 0.05 * abs(exact) + 1e-9
        assert got[key].sessions == len(vs)


def test_approx_product_reach_within_five_percent(spark, medium_dir):
    got = {r.sku: r for r in jobs.approx_product_reach(spark, medium_dir).collect()}
    exact = (
        jobs.int_session_cart_items(spark, medium_dir).where("sku IS NOT NULL").groupBy("sku")
        .agg(F.count_distinct("customer_id").alias("b"), F.count(F.lit(1)).alias("n")).collect()
    )
    for r in exact:
        assert got[r.sku].lines == r.n
        assert abs(got[r.sku].est_buyers - r.b) <= 0.05 * r.b


def test_global_row_number_matches_sorted_order(spark):
    names = [f"f{(i * 7919) % 1000:04d}" for i in range(1000)] + [None]
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(7)
    got = [r.name for r in global_row_number(df, ["name"], "n").orderBy("n").collect()]
    assert got == sorted(names, key=lambda x: (x is not None, x or ""))
    numbers = sorted(r.n for r in global_row_number(df, ["name"], "n").collect())
    assert numbers == list(range(1, len(names) + 1))


def test_row_numbers_of_many_rows_have_no_repeats(spark):
    files = spark.range(300_000).selectExpr("if(id % 3 = 0, 'profiles', 'sessions') dataset", "format_string('f_%09d', id * 7919 % 1000003) name")
    numbered = global_row_number(files, ["dataset", "name"], "n")
    assert numbered.selectExpr("min(n)", "max(n)", "count(distinct n)").collect()[0] == (1, 300_000, 300_000)


# Made-up lines for the event audit: a redelivered copy in the same file and in
# a later file, a late older event, a keyless event and a delete.
A = '{"id":1,"__ts_ms":100,"__op":"c"}'
B = '{"id":1,"__ts_ms":300,"__op":"u"}'
C = '{"id":1,"__ts_ms":200,"__op":"u"}'
D = '{"id":null,"__ts_ms":5,"__op":"c"}'
E = '{"id":2,"__ts_ms":7,"__op":"d","__deleted":"true"}'
AUDIT_FILES = {
    "customer_sessions_1.json": [A, B, A],
    "customer_sessions_2.json": [C, B, D, E],
    "customer_sessions_3.json": ['{"id":9,"__ts_ms":'],
}


def brute_force_audit(files):
    seen = set()
    best_before: dict = {}
    out = {}
    for name in sorted(files):
        if any(not line.strip().startswith("{") or not line.strip().endswith("}") for line in files[name]):
            continue
        events = [json.loads(line) for line in files[name]]
        stale = sum(1 for e in events if e["id"] is not None and e["id"] in best_before and e["__ts_ms"] < best_before[e["id"]])
        repeats = 0
        for line in files[name]:
            repeats += line in seen
            seen.add(line)
        for e in events:
            if e["id"] is not None:
                best_before[e["id"]] = max(best_before.get(e["id"], e["__ts_ms"]), e["__ts_ms"])
        out[name] = (
            len(events),
            sum(e["id"] is None for e in events),
            sum(e.get("__op") == "d" or e.get("__deleted") == "true" for e in events),
            repeats,
            stale,
        )
    return out


def test_cdc_event_audit_matches_brute_force(spark, scratch_dir):
    got = audits.cdc_event_audit({SESSIONS.name: lines_df(spark, AUDIT_FILES)}, scratch_dir)
    rows = {r.source_file: (r.events, r.keyless, r.deletes, r.repeats, r.stale) for r in got.collect()}
    assert rows == brute_force_audit(AUDIT_FILES)


def test_conform_cast_failures_counts(spark):
    # Made-up lines: one good id, one non-numeric id, one absent, one null.
    files = {"customer_sessions_1.json": ['{"id":"7","created":"bad"}', '{"id":"S1"}', "{}", '{"id":null,"__deleted":"maybe"}']}
    got = audits.conform_cast_failures({SESSIONS.name: lines_df(spark, files)})
    rows = {r.column_name: (r.present, r.failed) for r in got.collect()}
    assert len(rows) == len(SESSIONS.columns)
    assert rows["id"] == (2, 1)
    assert rows["created"] == (1, 1)
    assert rows["__deleted"] == (1, 1)
    assert rows["cartitems"] == (0, 0)

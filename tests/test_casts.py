"""Conform casts and JSON text on small made-up values, odd ones included."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from cartwheel.functions.casts import conform, to_json_text
from cartwheel.functions.exprs import average_to_cents
from cartwheel.plans.intermediate import int_customer_active_offers, int_session_cart_items, int_session_discounts
from cartwheel.plans.staging import stg_customer_sessions, stg_profiles
from cartwheel.sources.conform import bronze_from_lines, parse_lines
from cartwheel.sources.datasets import PROFILES, SESSIONS


def one_column(spark, values, kind):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(conform(F.col("v"), kind)).collect()]


def test_integers_round_half_away_from_zero(spark):
    got = one_column(spark, ["2", "2.0", "2.5", "-2.5", "1e2", " 3 ", "n/a", "x1", None, "99999999999999999999"], "bigint")
    assert got == [2, 2, 3, -3, 100, 3, None, None, None, None]


def test_int_overflow_is_null(spark):
    assert one_column(spark, ["2147483648", "40.0"], "int") == [None, 40]


def test_doubles(spark):
    assert one_column(spark, ["5.50", "2", "n/a", None], "double") == [5.5, 2.0, None, None]
    assert one_column(spark, ["5d", "10f", "1e3", "-.5", " 7 ", "1.", "NaN", ""], "double") == [None, None, 1000.0, -0.5, 7.0, 1.0, None, None]


def test_booleans(spark):
    got = one_column(spark, ["true", "FALSE", "t", "f", "Y", "n", "yes", "No", "1", "0", "maybe", None], "boolean")
    assert got == [True, False, True, False, True, False, True, False, True, False, None, None]


def test_timestamps_ignore_zone_suffix(spark):
    got = one_column(spark, ["2024-03-01T10:00:00", "2024-03-01T10:00:00Z", "2024-12-31T23:59:00+14:00", "not a date"], "timestamp")
    assert got == [datetime.datetime(2024, 3, 1, 10), datetime.datetime(2024, 3, 1, 10), datetime.datetime(2024, 12, 31, 23, 59), None]


def test_a_year_or_month_is_no_point_in_time(spark):
    assert one_column(spark, ["2024", "2024-03", "10:00"], "timestamp") == [None, None, None]


def test_averages_are_rounded_once(spark):
    df = spark.createDataFrame([(246912.34, 20001), (1921.47, 2), (1921.4699999999998, 2), (-0.01, 2), (5.0, 0), (None, 3), (0.0, 4)], "total double, n long")
    got = [r[0] for r in df.select(average_to_cents(F.col("total"), F.col("n"))).collect()]
    assert got == [12.34, 960.74, 960.74, -0.01, None, None, 0.0]


def test_strings_that_hold_json_stay_strings(spark):
    # Made-up events whose nested values arrive as text.
    lines = [
        '{"id":1,"cartitems":"[{\\"sku\\":\\"A\\"}]","discounts":"{\\"x\\":1}","loyaltycards":"5"}',
        '{"id":2,"cartitems":[{"sku":"A","cartitems":"x"}],"discounts":{"discounts":"2"},"loyaltycards":[5]}',
    ]
    df = spark.createDataFrame([("customer_sessions_1.json", n, line) for n, line in enumerate(lines)], "source_file string, line_no int, line string")
    bronze = bronze_from_lines(df, SESSIONS)
    assert {r.id: json.loads(r.loyaltycards) for r in bronze.collect()} == {1: "5", 2: [5]}
    sessions = stg_customer_sessions(bronze)
    kept = {r.session_id: json.loads(r.cartitems) for r in sessions.collect()}
    assert kept == {1: '[{"sku":"A"}]', 2: [{"sku": "A", "cartitems": "x"}]}
    assert [r.session_id for r in int_session_cart_items(sessions).collect()] == [2]
    assert [(r.session_id, r.discount_amount) for r in int_session_discounts(sessions).collect()] == [(2, 2.0)]
    profile = '{"id":%d,"attributes":{"ActiveLTAOffers":%s}}'
    rows = [("profiles_1.json", 1, profile % (1, '"[\\"A\\"]"')), ("profiles_1.json", 2, profile % (2, '["A"]'))]
    profiles = stg_profiles(bronze_from_lines(spark.createDataFrame(rows, df.schema), PROFILES))
    assert [r.customer_id for r in int_customer_active_offers(profiles).collect()] == [2]


def test_json_text_keeps_valid_json(spark):
    line = '{"a":{"k":[1,2]},"b":[],"c":"LTA_1","d":"","e":5,"f":null,"g":true}'
    df = spark.createDataFrame([(line,)], "line string")
    fields = ["a", "b", "c", "d", "e", "f", "g", "missing"]
    parsed = df.select("line", F.from_json("line", ", ".join(f"{c} string" for c in fields)).alias("j"))
    got = parsed.select(*[to_json_text(F.col(f"j.{c}"), F.col("line"), c).alias(c) for c in fields]).collect()[0]
    assert json.loads(got.a) == {"k": [1, 2]}
    assert got.b == "[]"
    assert json.loads(got.c) == "LTA_1"
    assert json.loads(got.d) == ""
    assert got.e == "5" and got.g == "true"
    assert got.f is None and got.missing is None


def test_bad_lines(spark):
    lines = [
        ("f.json", 1, '{"id":1}'),
        ("f.json", 2, '{"id":2, "cartitems":['),  # cut short
        ("f.json", 3, "42"),
        ("f.json", 4, '[{"id":3}]'),
        ("f.json", 5, ""),
        ("f.json", 6, "null"),
        ("f.json", 7, '  {"id":5}  '),
        ("f.json", 8, '{"id":1}{"id":2}'),
        ("f.json", 9, '{"id":1},{"id":2}'),
        ("f.json", 10, '{"id":1} and more'),
        ("f.json", 11, '{"id":1}]'),
        ("f.json", 12, "{'id':1}"),
        ("f.json", 13, '{"id":NaN}'),
        ("f.json", 14, None),
        ("f.json", 15, '{"id":1},"e":2,"f":{"g":3}'),
    ]
    df = spark.createDataFrame(lines, "source_file string, line_no int, line string")
    bad = [r.bad for r in parse_lines(df, SESSIONS).orderBy("line_no").collect()]
    assert bad == [False, True, True, True, True, True, False, *[True] * 8]


def test_keys_match_by_exact_case(spark):
    df = spark.createDataFrame([("f.json", 1, '{"ID":7,"Id":8,"id":null}')], "source_file string, line_no int, line string")
    r = parse_lines(df, SESSIONS).select(conform(F.col("raw.id"), "bigint").alias("id")).collect()[0]
    assert r.id is None

"""Cart lines keep the JSON types of their elements."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from cartwheel.plans.intermediate import cart_lines, cart_totals


def test_strings_that_hold_objects_have_no_fields(spark):
    # Made-up carts: a string element, a string for the attributes, both among good lines.
    good = {"sku": "A", "quantity": 2, "price": 1.50, "attributes": {"ProductName": "Tea"}}
    carts = [
        json.dumps([json.dumps(good), good]),
        json.dumps(["\n " + json.dumps(good)]).replace("{", "\\u007b"),
        json.dumps([good | {"attributes": json.dumps(good["attributes"])}, 5, None, [good]]),
        json.dumps([good, "plain text", good]),
        json.dumps(json.dumps([good])),
        "[]",
        None,
    ]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(carts)], "i int, cart string")
    rows = df.select("i", cart_lines(F.col("cart")).alias("lines"), cart_totals(F.col("cart")).alias("t")).orderBy("i").collect()
    seen = [None if r.lines is None else [(x.sku, x.product_name, x.quantity, x.unit_price) for x in r.lines] for r in rows]
    tea, nothing = ("A", "Tea", 2, 1.5), (None, None, None, None)
    assert seen == [[nothing, tea], [nothing], [("A", None, 2, 1.5), nothing, nothing, nothing], [tea, nothing, tea], None, [], None]
    assert [tuple(r.t) for r in rows] == [(2, 2, 3.0), (1, None, None), (4, 2, 3.0), (3, 4, 6.0), (0, None, None), (0, None, None), (0, None, None)]


def test_each_cart_is_parsed_once(spark, capsys):
    carts = spark.createDataFrame([("[]",)], "cart string")
    for column, parses in ((cart_lines(F.col("cart")), 4), (cart_totals(F.col("cart")), 3)):
        carts.select(column.alias("out")).explain()
        assert capsys.readouterr().out.count("from_json(") == parses

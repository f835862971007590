"""Discovery of keys and JSON types, against rows worked out by hand."""

from __future__ import annotations

from cartwheel.plans.audits import discover_feed_schema
from cartwheel.sources.datasets import PROFILES
from tests.feeds import lines_df


def test_keys_and_types(spark):
    # Made-up lines: a repeated key, an undeclared one, odd values, and a file that is rejected.
    files = {
        "profiles_1.json": ['{"id":1,"attributes":{"Tier":"a","x":{"y":1,"y":2}},"new":[1]}', '{"id":"1","id":2.5,"attributes":"text","Sandbox":true}'],
        "profiles_2.json": ['{"id":null,"attributes":{"Tier":null,"Tier":1e400},"new":{"a":1}}', '{"id":"2"}', '{"id":"2"}'],
        "profiles_3.json": ['{"other":1}', "{"],
        "sessions_1.json": ['{"other":1}'],
    }
    found = {r.path: tuple(r)[2:] for r in discover_feed_schema({"profiles": lines_df(spark, files)}).collect()}
    one, two = "profiles_1.json", "profiles_2.json"
    # loaded, lines, nulls, booleans, numbers, strings, arrays, objects, first and last file
    assert found == {
        "id": (True, 5, 1, 0, 2, 2, 0, 0, one, two),
        "attributes": (True, 3, 0, 0, 0, 1, 0, 2, one, two),
        "attributes.Tier": (True, 2, 0, 0, 1, 1, 0, 0, one, two),
        "attributes.x": (True, 1, 0, 0, 0, 0, 0, 1, one, one),
        "new": (False, 2, 0, 0, 0, 0, 1, 1, one, two),
        "Sandbox": (False, 1, 0, 1, 0, 0, 0, 0, one, one),
        **{c: (True, 0, 0, 0, 0, 0, 0, 0, None, None) for c in PROFILES.column_names if c not in ("id", "attributes")},
    }

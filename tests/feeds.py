"""Small hand-made feeds for tests.  All rows are invented for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "source_file string, line_no int, line string"

# Made-up profile events: an update after a create, a deleted profile with an
# unusable store id, a profile with no event time, and a keyless event.
GOLDEN_PROFILES = [
    '{"id":1,"attributes":{"LoyaltyTier":"Silver"},"__ts_ms":100,"__op":"c","__deleted":"false"}',
    '{"id":1,"attributes":{"LoyaltyTier":"Gold","BirthDay":"7","BirthMonth":3,"PreferredStoreID":"12","AndMorePointsToNextReward":40.0,"MemberOfMilitary":"Y","ActiveLTAOffers":["A","B","A"]},"__ts_ms":200,"__op":"u","__deleted":"false"}',
    '{"id":2,"attributes":{"LoyaltyTier":"Silver","PreferredStoreID":"n/a","ActiveLTAOffers":[]},"__ts_ms":100,"__op":"u","__deleted":"true"}',
    '{"id":3,"attributes":{},"sandbox":true}',
    '{"id":null,"attributes":{"LoyaltyTier":"Gold"},"__ts_ms":300,"__op":"c"}',
]

# Made-up session events: 10 arrives out of order; 11 is anonymous and crosses a
# year; 12 is deleted; 13 names an unknown profile, has no channel and another
# status spelling; 14 has an empty cart; 15 has no usable creation time; the
# last has a non-numeric id.
GOLDEN_SESSIONS = [
    '{"id":10,"profileid":1,"created":"2024-03-01T10:00:00","state":"closed","attributes":{"Channel":"Online"},"cartitems":[{"sku":"X","quantity":2,"price":10},{"sku":"Y","quantity":"1","price":5.5}],"discounts":{"SAVE":2,"VIP":"1.5"},"__ts_ms":200,"__op":"u"}',
    '{"id":10,"profileid":1,"created":"2024-03-01T10:00:00","state":"open","attributes":{"Channel":"Online"},"cartitems":[],"__ts_ms":100,"__op":"c"}',
    '{"id":11,"created":"2024-12-31T23:59:00","closedat":"2025-01-01T00:01:00","state":"closed","attributes":{"Channel":"Online"},"cartitems":[{"sku":"X","quantity":1,"returnedQuantity":1,"price":10}],"discounts":{"SAVE":4},"__ts_ms":100,"__op":"c"}',
    '{"id":12,"profileid":2,"created":"2024-05-01T10:00:00","state":"closed","attributes":{"Channel":"Store"},"cartitems":[{"sku":"Y","quantity":4.0,"price":5.5}],"discounts":{"SAVE":"n/a"},"__ts_ms":100,"__op":"d"}',
    '{"id":13,"profileid":99,"created":"2024-06-01T10:00:00","state":"Closed","attributes":{},"cartitems":[{"sku":"X","quantity":3,"price":10}],"discounts":{},"__ts_ms":100,"__op":"c"}',
    '{"id":14,"profileid":1,"created":"2024-07-01T10:00:00","state":"open","attributes":{"Channel":"Online"},"cartitems":[],"__ts_ms":100,"__op":"c"}',
    '{"id":15,"profileid":1,"created":"not a date","state":"closed","attributes":{"Channel":"Online"},"cartitems":[{"sku":"X","quantity":1,"price":10}],"__ts_ms":100,"__op":"c"}',
    '{"id":"oops","profileid":1,"state":"open","extra":1,"__ts_ms":100,"__op":"c"}',
]


def lines_df(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    rows = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def golden(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    return (
        lines_df(spark, {"customer_sessions_001.json": GOLDEN_SESSIONS}),
        lines_df(spark, {"profiles_001.json": GOLDEN_PROFILES}),
    )

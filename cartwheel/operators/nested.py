"""Lateral flattening of JSON containers (inner: empty or NULL gives no row)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.json import json_elements, json_entries


def explode_json_objects(df: DataFrame, doc: str, keep: list[Column], alias: str = "element") -> DataFrame:
    """One row per element of a JSON array document, repeats kept, as JSON text."""
    return df.select(*keep, F.explode(json_elements(F.col(doc))).alias(alias))


def explode_json_entries(df: DataFrame, doc: str, keep: list[Column], key: str = "key", value: str = "value") -> DataFrame:
    """One row per key/value entry of a JSON object document; repeated keys give a
    row per occurrence."""
    return df.select(*keep, F.explode(json_entries(F.col(doc))).alias(key, value))


def explode_json_scalars(df: DataFrame, doc: str, keep: list[Column], alias: str = "value", distinct: bool = False) -> DataFrame:
    """One row per element of a JSON array of scalars, strings unquoted, JSON null
    elements kept as NULL.  ``distinct`` collapses repeats within one array."""
    arr = json_elements(F.col(doc))
    if distinct:
        arr = F.array_distinct(arr)
    return df.select(*keep, F.explode(arr).alias(alias))

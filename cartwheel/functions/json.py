"""JSON helpers for the nested documents inside CDC events.

Nested documents are parsed only where a model reads them, and always leaf by
leaf as text, so that one odd element or value never blanks its neighbours:
an array is first split into the JSON text of its elements, then each element
is parsed on its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def text_struct(*fields: str) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def json_elements(doc: Column) -> Column:
    """Elements of a JSON array as text; NULL when the document is not an array.

    A string element comes back unquoted, a JSON null element as NULL, objects
    and arrays as their JSON text.
    """
    return F.from_json(doc, T.ArrayType(T.StringType()))


def json_entries(doc: Column) -> Column:
    """Key/value entries of a JSON object as a map of texts (repeated keys kept);
    NULL when the document is not an object."""
    return F.from_json(doc, T.MapType(T.StringType(), T.StringType()))


# Explicit parser options.  Spark rewrites a field read from an option-less
# ``from_json`` into its own single-field parse; with options the object is
# parsed once and all its fields are read from that one result.
PARSE_OPTIONS = {"mode": "PERMISSIVE"}


def json_fields(doc: Column, *fields: str) -> Column:
    """Struct of the named keys of a JSON object, each as text (exact key case);
    NULL when the document is not an object."""
    return F.from_json(doc, text_struct(*fields), PARSE_OPTIONS)


def is_json_string(doc: Column, key: str) -> Column:
    """Whether the value of ``key`` in a JSON object is a string.

    Only objects where a quote follows such a key somewhere, in it or further
    down, are parsed to find out: a string fits none of the other JSON types."""
    others = (T.ArrayType(T.StringType()), T.MapType(T.StringType(), T.StringType()), T.DoubleType(), T.BooleanType())
    fits = [F.from_json(doc, T.StructType([T.StructField(key, t)]), PARSE_OPTIONS)[key].isNotNull() for t in others]
    return F.when(doc.rlike(f'"{key}"\\s*:\\s*"'), ~reduce(lambda a, b: a | b, fits)).otherwise(False)


_ALLOW_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def with_variant(df: DataFrame, name: str, doc: Column) -> DataFrame:
    """``df`` with the JSON text ``doc`` as the VARIANT column ``name``, which keeps JSON types.  Of a
    repeated key the last value counts; by default such a document would give NULL, so the setting
    is on while the column is added."""
    conf = df.sparkSession.conf
    before = conf.get(_ALLOW_REPEATED_KEYS)
    conf.set(_ALLOW_REPEATED_KEYS, "true")
    try:
        return df.withColumn(name, F.try_parse_json(doc))
    finally:
        conf.set(_ALLOW_REPEATED_KEYS, before)


def json_type(value: Column) -> Column:
    """The JSON type of a VARIANT value: null, boolean, number, string, array or object."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    names = {"VOID": "null", "BOOLEAN": "boolean", "STRING": "string", "ARRAY": "array", "OBJECT": "object"}
    return F.coalesce(F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[kind], F.lit("number"))


# A string that holds an object's text, maybe after white space, maybe escaped.
_OBJECT_IN_STRING = r'"(\s|\\[nrtf]|\\u00[0-9A-Fa-f]{2})*(\{|\\u007[Bb])'


def json_objects(doc: Column, fields: Sequence[str], inner: str | None = None, inner_fields: Sequence[str] = ()) -> Column:
    """For each element of a JSON array a struct of text with its named ``fields``; NULL when the
    document is no array.  With ``inner``, a struct ``outer`` of these and a struct ``inner`` of the
    ``inner_fields`` of the object under that key.  Each text is parsed once.

    Only objects have fields; a string that holds an object's text has none.  Parsing element by
    element cannot tell the two apart, so the rare documents with such a string are read by path."""

    def at_path(names: Sequence[str], i: Column, below: str = "") -> Column:
        return F.struct(*[F.call_function("get_json_object", doc, F.concat(F.lit("$["), i, F.lit(f"]{below}.{n}"))).alias(n) for n in names])

    def both(outer: Column, inner: Column) -> Column:
        return F.struct(outer.alias("outer"), inner.alias("inner"))

    parsed = F.transform(json_elements(doc), lambda x: json_fields(x, *fields))
    if inner is None:
        by_path = F.transform(json_elements(doc), lambda _, i: at_path(fields, i))
    else:
        parsed = F.transform(parsed, lambda x: both(x, json_fields(x[inner], *inner_fields)))
        by_path = F.transform(json_elements(doc), lambda _, i: both(at_path(fields, i), at_path(inner_fields, i, f".{inner}")))
    return F.when(doc.rlike(_OBJECT_IN_STRING), by_path).otherwise(parsed)


# Keys of a session's attributes object.
SESSION_ATTRIBUTE_KEYS = (
    "Channel",
    "OrderSource",
    "OrderType",
    "ShippingMethod",
    "RewardTotal",
    "availableRewardAmt",
    "EmployeeDiscount",
)

# Keys of a profile's attributes object.
PROFILE_ATTRIBUTE_KEYS = (
    "BirthDay",
    "BirthMonth",
    "LoyaltyTier",
    "PreferredStoreID",
    "AndMorePointsToNextReward",
    "MemberOfMilitary",
    "ActiveLTAOffers",
)

# Keys of one cart line, and of its product attributes object.
CART_LINE_KEYS = ("sku", "quantity", "remainingQuantity", "returnedQuantity", "price", "position", "attributes")
PRODUCT_ATTRIBUTE_KEYS = ("ProductName", "BrandName", "Category", "Department", "ProductType", "CountryState")

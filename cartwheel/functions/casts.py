"""Conform casts: raw JSON text to the declared column types.

Every top-level value is first read as text (Spark's JSON reader gives the text
of numbers and booleans, the unquoted content of strings and the serialised
JSON of objects and arrays; strings in columns that keep their JSON are quoted
again, see :func:`to_json_text`).  These casts then give the typed value, or NULL
when the text does not convert; no row is ever dropped by a cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.functions.json import is_json_string

# Texts that convert.  Spark's casts alone would also take "5d" for a number and
# "2024" for a point in time.
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_DATE_TIME = r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ].*)?$"


def to_integer(c: Column, type_name: str = "bigint") -> Column:
    """Numbers or numeric text to an integer type, rounding half away from zero.

    Going through ``decimal(38,0)`` accepts ``"2"``, ``2.0``, ``"2.5"`` (3) and
    ``1e2`` (100); anything else, or an out-of-range value, gives NULL.
    """
    return c.try_cast("decimal(38,0)").try_cast(type_name)


def to_double(c: Column) -> Column:
    """Numbers or numeric text to double; ``"n/a"`` and other text give NULL."""
    return F.when(c.rlike(_NUMBER), c.try_cast("double"))


def to_boolean(c: Column) -> Column:
    """true/false or text t/f/y/n/yes/no/1/0 in any case; anything else NULL."""
    return c.try_cast("boolean")


def to_timestamp(c: Column) -> Column:
    """The written local date-time; a zone suffix is ignored, bad text gives NULL."""
    return F.when(c.rlike(_DATE_TIME), c.try_cast("timestamp_ntz"))


def to_json_text(value: Column, doc: Column, key: str) -> Column:
    """Serialised JSON of ``value``, the text read for ``key`` of the object ``doc``.

    Objects, arrays, numbers and literals come back as JSON text already.  A string
    comes back without its quotes, so it gets them again here: a string that
    happens to hold an array's text stays a string.  NULL stays NULL (absent key
    or JSON null).
    """
    quoted = F.to_json(F.array(value))
    return F.when(value.isNotNull() & is_json_string(doc, key), F.substring(quoted, F.lit(2), F.length(quoted) - F.lit(2))).otherwise(value)


def conform(c: Column, kind: str) -> Column:
    """Cast raw text to a declared kind (see ``cartwheel.sources.datasets``)."""
    if kind == "bigint":
        return to_integer(c, "bigint")
    if kind == "int":
        return to_integer(c, "int")
    if kind == "double":
        return to_double(c)
    if kind == "boolean":
        return to_boolean(c)
    if kind == "timestamp":
        return to_timestamp(c)
    if kind in ("json", "string"):
        return c
    raise ValueError(f"unknown column kind {kind!r}")

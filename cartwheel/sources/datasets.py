"""Declared datasets of the CDC feed.

A dataset is a target table, the file-name prefix of its export files and an
ordered list of declared columns.  Each column has a *kind* that decides how the
raw JSON value is conformed (see :mod:`cartwheel.functions.casts`).  Its business
key and the columns that order the versions of one key decide which version is current.

Another feed is added by declaring it, here or in a JSON file that the command line is
given (see :func:`read_declarations`); loading it needs no further code.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import types as T

# Kinds of declared columns and the Spark type each one becomes.
KIND_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "string": T.StringType(),
    "timestamp": T.TimestampNTZType(),
    "json": T.StringType(),
}


@dataclass(frozen=True)
class DatasetSpec:
    """One CDC dataset: its name, export-file prefix and declared columns."""

    name: str
    prefix: str
    columns: tuple[tuple[str, str], ...]
    key: str = "id"
    # The version of a key with the greatest values in these columns, compared in turn, is current.
    order: tuple[str, ...] = ("__ts_ms",)
    suffix: str = ".json"

    def __post_init__(self) -> None:
        kinds = dict(self.columns)
        if unknown := set(kinds.values()) - KIND_TYPES.keys():
            raise ValueError(f"dataset {self.name}: unknown column kinds {sorted(unknown)}")
        if missing := {self.key, *self.order} - kinds.keys():
            raise ValueError(f"dataset {self.name}: {sorted(missing)} not among its columns")

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def kind(self, column: str) -> str:
        return dict(self.columns)[column]

    def has_file(self, path: str) -> bool:
        """Whether an export file at ``path`` in the landing folder belongs to this dataset."""
        return "/" not in path and path.startswith(self.prefix) and path.endswith(self.suffix)

    def raw_schema(self) -> T.StructType:
        """Schema that reads every declared top-level key as text."""
        return T.StructType([T.StructField(c, T.StringType()) for c in self.column_names])

    def bronze_schema(self) -> T.StructType:
        fields = [T.StructField(c, KIND_TYPES[k]) for c, k in self.columns]
        fields.append(T.StructField("source_file", T.StringType()))
        fields.append(T.StructField("ingestion_timestamp", T.TimestampNTZType()))
        return T.StructType(fields)


# Session export files: customer_sessions*.json, declared columns in load order.
SESSIONS = DatasetSpec(
    name="customer_sessions",
    prefix="customer_sessions",
    columns=(
        ("id", "bigint"),
        ("firstsession", "boolean"),
        ("applicationid", "int"),
        ("profileid", "bigint"),
        ("profileintegrationid", "string"),
        ("store_integration_id", "int"),
        ("loyaltycards", "json"),
        ("created", "timestamp"),
        ("state", "string"),
        ("cartitems", "json"),
        ("additional_costs", "json"),
        ("discounts", "json"),
        ("attributes", "json"),
        ("updated", "timestamp"),
        ("closedat", "timestamp"),
        ("total_float", "double"),
        ("__ts_ms", "bigint"),
        ("__op", "string"),
        ("__deleted", "boolean"),
    ),
)

# Profile export files: profiles*.json.
PROFILES = DatasetSpec(
    name="profiles",
    prefix="profiles",
    columns=(
        ("id", "bigint"),
        ("attributes", "json"),
        ("sandbox", "boolean"),
        ("__ts_ms", "bigint"),
        ("__op", "string"),
        ("__deleted", "boolean"),
    ),
)

# Datasets in the order a full ingestion run loads them.
DATASETS = (SESSIONS, PROFILES)


def read_declarations(path: str) -> tuple[DatasetSpec, ...]:
    """Datasets declared in a JSON file: a list of objects with ``name``, ``prefix``, ``columns``
    (name to kind, in order), ``key`` and ``order`` (a list of columns)."""
    with open(path, encoding="utf-8") as f:
        return tuple(
            DatasetSpec(d["name"], d["prefix"], tuple(d["columns"].items()), d["key"], tuple(d["order"])) for d in json.load(f)
        )

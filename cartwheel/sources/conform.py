"""The conform step: export lines to typed bronze events.

Each line is checked for JSON syntax, and the declared top-level keys of lines
in good files are read once, as text.  A line that is not one JSON object (cut
short, a bare value, an array, blank) is bad, and a file holding any bad line is
rejected whole.  Lines of good files are cast
to the declared types; unknown keys are dropped and no line is lost to a cast.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.casts import conform, to_json_text
from cartwheel.sources.datasets import DatasetSpec
from cartwheel.sources.lines import dataset_lines

# Validation parse: only the end mark is read, so the parser checks the line's
# syntax without building its values.  Single quotes and NaN are no JSON.
_END_KEY, _END_MARK = "end of line", uuid.uuid4().hex
_VALIDATION_SCHEMA = T.ArrayType(T.StructType([T.StructField(_END_KEY, T.StringType())]))
_VALIDATION_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def bad_line() -> Column:
    """Whether ``line`` is not exactly one JSON object.

    The parser stops at the end of the first value, so the line is parsed as the first
    element of an array, and an end mark that no line can know must be the second."""
    line = F.col("line")
    parsed = F.from_json(F.concat(F.lit("["), line, F.lit(f',{{"{_END_KEY}":"{_END_MARK}"}}]')), _VALIDATION_SCHEMA, _VALIDATION_OPTIONS)
    ends = F.transform(parsed, lambda x: F.coalesce(x[_END_KEY], F.lit("")))
    good = line.rlike(r"^\s*\{") & (F.size(ends) == 2) & (F.element_at(ends, -1) == _END_MARK)
    return (~F.coalesce(good, F.lit(False))).alias("bad")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Adds ``bad``: the line is not exactly one JSON object."""
    return lines.select("*", bad_line())


def key_columns(spec: DatasetSpec) -> tuple[Column, Column]:
    """The generator that reads a line's declared keys, and ``raw``, made of what it gives."""
    cols = spec.column_names
    keys = [f"_k{i}" for i in range(len(cols))]
    value = lambda k, c, kind: to_json_text(F.col(k), F.col("line"), c) if kind == "json" else F.col(k)
    raw = F.struct(*[value(k, c, kind).alias(c) for k, (c, kind) in zip(keys, spec.columns)])
    return F.json_tuple(F.col("line"), *cols).alias(*keys), raw.alias("raw")


def extract_keys(lines: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Adds ``raw``: the declared top-level keys of each line as text (exact key
    case; absent or JSON null gives NULL; columns kept as JSON have its text).

    ``json_tuple`` reads each line once.  Being a generator, it also keeps the
    optimizer from copying the parse into filters pushed below it.
    """
    keys, raw = key_columns(spec)
    return lines.select("*", keys).select(*lines.columns, raw)


def parse_lines(lines: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Validate and extract each line: adds ``bad`` and ``raw``."""
    return extract_keys(validate_lines(lines), spec)


def file_status(validated: DataFrame) -> DataFrame:
    """Per file: ``lines``, ``bad_lines`` and ``first_bad_line``."""
    return validated.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("bad").alias("bad_lines"),
        F.min(F.when(F.col("bad"), F.col("line_no"))).alias("first_bad_line"),
    )


def bad_files(validated: DataFrame) -> DataFrame:
    """Names of files holding at least one bad line.

    Grouping is by file, so only one small row per file crosses the shuffle.
    """
    return validated.where("bad").select("source_file").distinct()


def without_bad_files(rows: DataFrame, validated: DataFrame) -> DataFrame:
    """``rows`` of files with no bad line.

    The anti join against the (small) set of bad files is broadcast by adaptive
    execution when that set is below the broadcast threshold, and falls back to a
    sort-merge join when it is not.
    """
    return rows.join(bad_files(validated), "source_file", "left_anti")


def good_lines(lines: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Lines of files with no bad line, with their keys extracted (``raw``).
    Bad files are removed before extraction, so only good lines are parsed."""
    return extract_keys(without_bad_files(lines, validate_lines(lines)), spec)


def conformed_columns(spec: DatasetSpec, raw: str = "raw") -> list[Column]:
    return [conform(F.col(f"{raw}.{c}"), k).alias(c) for c, k in spec.columns]


def to_bronze(parsed_good: DataFrame, spec: DatasetSpec, ingestion_timestamp: Column | None = None) -> DataFrame:
    """Typed bronze rows: declared columns, ``source_file`` and ``ingestion_timestamp``."""
    ts = ingestion_timestamp if ingestion_timestamp is not None else F.localtimestamp()
    return parsed_good.select(
        *conformed_columns(spec),
        F.col("source_file"),
        ts.cast("timestamp_ntz").alias("ingestion_timestamp"),
    )


class FewLines:
    """The conform step for many small loads in a row.  Its columns are made once; making them takes
    as long as a load of a few files."""

    def __init__(self, spec: DatasetSpec):
        self.bad, self.typed = bad_line(), conformed_columns(spec)
        self.keys, self.raw = key_columns(spec)
        self.counts = [F.count(F.lit(1)).alias("lines"), F.count_if("bad").alias("bad_lines")]

    def status(self, lines: DataFrame) -> DataFrame:
        """``lines`` and ``bad_lines`` per file, as :func:`file_status` gives them."""
        return lines.select("source_file", self.bad).groupBy("source_file").agg(*self.counts)

    def bronze(self, good_lines: DataFrame, ingestion_timestamp: Column) -> DataFrame:
        """What :func:`to_bronze` gives for the lines of good files."""
        raw = good_lines.select("source_file", "line", self.keys).select("source_file", self.raw)
        return raw.select(*self.typed, "source_file", ingestion_timestamp.alias("ingestion_timestamp"))


def bronze_from_lines(lines: DataFrame, spec: DatasetSpec, ingestion_timestamp: Column | None = None) -> DataFrame:
    """Bronze rows of every good file among ``lines`` (no ledger involved)."""
    return to_bronze(good_lines(dataset_lines(lines, spec), spec), spec, ingestion_timestamp)

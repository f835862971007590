"""Line-level sources: export files as ``(source_file, line_no, line)`` rows.

Every loader works on this shape, whether the lines come from a table of lines
(as a landing folder is delivered for analysis) or from the NDJSON files of a
landing folder read by Spark.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.datasets import DatasetSpec

LINE_COLUMNS = ("source_file", "line_no", "line")


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of export lines: ``source_file, line_no, line``."""
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def is_dataset_file(path: Column, spec: DatasetSpec) -> Column:
    """A dataset's export file: directly in the landing folder (no ``/``), name
    starting with the dataset prefix and ending with ``.json``, case-sensitive."""
    return (
        ~path.contains("/")
        & path.startswith(spec.prefix)
        & path.endswith(spec.suffix)
    )


def dataset_lines(lines: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Lines of the files the dataset's loader picks up."""
    return lines.where(is_dataset_file(F.col("source_file"), spec))


# Scheme and authority of a path, as in "s3://bucket".
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def resolve_folder(spark: SparkSession, folder: str) -> str:
    """The folder's absolute path on its file system, without ``..`` and ``.`` steps."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    scheme = re.match(_SCHEME, path)
    start = scheme.end() if scheme else 0
    return path[:start] + posixpath.normpath(path[start:])


def literal_path(path: str) -> str:
    """A path that Spark's readers take as it is, whatever pattern characters it holds."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def relative_path(path: Column, folder: str) -> Column:
    """The part of a file's path below ``folder``, a result of :func:`resolve_folder`."""
    root = re.sub(_SCHEME, "", folder).rstrip("/") + "/"
    path = F.regexp_replace(path, _SCHEME, "")
    outside = F.raise_error(F.concat(F.lit(f"not in {root}: "), path))
    return F.when(path.startswith(root), F.substring(path, len(root) + 1, 1 << 30)).otherwise(outside)


def read_path(metadata_path: Column) -> Column:
    """The plain path of a file, whose name Spark's readers report URL-encoded except for ``+``."""
    return F.url_decode(F.replace(metadata_path, F.lit("+"), F.lit("%2B")))


def read_landing_lines(
    spark: SparkSession,
    landing_dir: str,
    files: list[str] | None = None,
    line_numbers: bool = False,
) -> DataFrame:
    """Lines of the files under a landing folder (all of them, or the given
    relative paths) as ``source_file, line_no, line``.

    By default files are read line by line, so a large file is split over many
    tasks, and ``line_no`` is NULL (loading does not need it).  With
    ``line_numbers`` each file is read whole by one task and split at newlines,
    which gives exact 1-based line numbers for audits of bounded files.  A final
    newline adds no line; a zero-byte file gives no lines.
    """
    root = resolve_folder(spark, landing_dir)
    if files is not None and not files:
        return spark.createDataFrame([], "source_file string, line_no int, line string")
    paths = literal_path(root) if files is None else [literal_path(f"{root}/{f}") for f in files]
    reader = spark.read.option("recursiveFileLookup", True) if files is None else spark.read
    if not line_numbers:
        return reader.text(paths).select(*text_columns(root))
    files_df = reader.text(paths, wholetext=True).select(source_column(root), "value")
    return split_whole_files(files_df)


def source_column(root: str) -> Column:
    return relative_path(read_path(F.col("_metadata.file_path")), root).alias("source_file")


def text_columns(root: str) -> list[Column]:
    """``source_file, line_no, line`` of text files read line by line below ``root``, a result of
    :func:`resolve_folder`."""
    return [source_column(root), F.lit(None).cast("int").alias("line_no"), F.regexp_replace("value", "\r$", "").alias("line")]


def split_whole_files(files_df: DataFrame) -> DataFrame:
    """``(source_file, value)`` rows holding whole files to numbered lines."""
    parts = files_df.select("source_file", F.split("value", "\n").alias("parts"))
    exploded = parts.select("source_file", F.size("parts").alias("n"), F.posexplode("parts").alias("pos", "line"))
    return exploded.where(~((F.col("pos") == F.col("n") - 1) & (F.col("line") == ""))).select(
        "source_file",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace("line", "\r$", "").alias("line"),
    )


def list_landing_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Listing of a landing folder as ``path, size_bytes, modified_at``.

    Only file metadata is read, never content.  Spark's binary-file source skips
    zero-byte files, so those are missing from this listing.
    """
    root = resolve_folder(spark, landing_dir)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(literal_path(root))
        .select("path", "length", "modificationTime")
    )
    return listing.select(
        relative_path(F.col("path"), root).alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )

"""The ten model tables under a load root, replaced together.

Every build writes all tables into the folder of a new version, which readers see only when
it is complete and checked.  A run that dies at any step leaves the old version readable, and
the next run makes up for it: loads, state tables and models each know what they lack.

:func:`refresh` is the scheduled run.  After new files were loaded, by it or by anyone else, it
merges them into the state tables, rebuilds the models from these and reports, per mart and order
year, which rows came and went.  The report is kept with the version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.checks import union_all
from cartwheel.plans import build
from cartwheel.plans.intermediate import PRODUCT_COLUMNS
from cartwheel.sinks import versions
from cartwheel.sinks.state import PROFILE_STATE, SESSION_STATE, StateTable, state_path

PERIOD = ("order_year", "order_status")
#: What identifies a row of each mart; all of them hold its order year.
MART_KEYS = {
    "customer_summary": ("customer_id", *PERIOD),
    "customer_product_summary": ("customer_id", *PRODUCT_COLUMNS, *PERIOD),
    "product_sales_summary": (*PERIOD, *PRODUCT_COLUMNS),
    "channel_sales_summary": (*PERIOD, "channel"),
    "discount_summary": (*PERIOD, "discount_name"),
}


@dataclass
class Refresh:
    """What a run did: ``changes`` of the marts and results of the data ``checks``."""

    version: int
    changes: DataFrame
    checks: DataFrame

    @property
    def failed(self) -> bool:
        return not self.checks.where(~F.col("passed")).isEmpty()


def models_path(root: str) -> str:
    return f"{root}/models"


def current_folder(spark: SparkSession, root: str) -> str:
    """The folder of the newest complete version of the models."""
    version = versions.latest(spark, models_path(root))
    if not version:
        raise FileNotFoundError(f"no models have been built under {root}")
    return versions.folder(models_path(root), version)


def mart_changes(before: dict[str, DataFrame] | None, after: dict[str, DataFrame]) -> DataFrame:
    """Per mart and order year with rows in either set of models: ``rows_before``, ``rows_after``,
    and the ``keys_added`` and ``keys_removed`` between them."""

    def counted(mart: str, keys: tuple[str, ...]) -> DataFrame:
        now = after[mart].select(*keys, F.lit(0).alias("old"), F.lit(1).alias("new"))
        if before is None:
            # A mart has one row for each key, so all keys are new and need not be brought together.
            per_key = now
        else:
            rows = now.unionAll(before[mart].select(*keys, F.lit(1), F.lit(0)))
            per_key = rows.groupBy(*keys).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
        return per_key.groupBy("order_year").agg(
            F.sum("old").alias("rows_before"), F.sum("new").alias("rows_after"),
            F.count_if(F.col("old") == 0).alias("keys_added"), F.count_if(F.col("new") == 0).alias("keys_removed"),
        ).select(F.lit(mart).alias("mart"), "*")

    return union_all([counted(mart, keys) for mart, keys in MART_KEYS.items()])


def replace_models(spark: SparkSession, root: str, sessions: DataFrame, profiles: DataFrame, note: str | None = None) -> Refresh:
    """Build all models from current sessions and profiles as a new version, check them, compare the
    marts with the version before, and then make the new version current."""
    path = models_path(root)
    version = versions.latest(spark, path)
    before = build.load_models(spark, versions.folder(path, version)) if version else None
    target = versions.folder(path, version + 1)
    measured: build.Measured = {}
    built = build.build_from_staging(spark, sessions, profiles, target, measured)
    build.data_quality_suite(built, measured).write.mode("overwrite").parquet(f"{target}/data_checks")
    mart_changes(before, built).write.mode("overwrite").parquet(f"{target}/mart_changes")
    versions.publish(spark, path, version + 1, note)
    return read_report(spark, path, version + 1)


def read_report(spark: SparkSession, path: str, version: int) -> Refresh:
    """The stored report of a version of the models at ``path``."""
    folder = versions.folder(path, version)
    return Refresh(version, spark.read.parquet(f"{folder}/mart_changes"), spark.read.parquet(f"{folder}/data_checks"))


def refresh(spark: SparkSession, root: str) -> Refresh:
    """Bring the models up to date with every load that the ledger has as completed.

    The note of a version tells which loads it covers.  If there are no others, nothing is written
    and the report shows every mart unchanged."""
    tables, covered = {}, []
    for kind in (SESSION_STATE, PROFILE_STATE):
        tables[kind] = StateTable(spark, state_path(root, kind), kind)
        tables[kind].merge_loads(root)
        loads = tables[kind].merged().agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("filename", "seq")), F.lit(0))).collect()[0]
        covered.append(f"{kind.dataset.name}: {loads[0]} loads, {loads[1]}")
    note = "; ".join(covered)
    current = versions.newest(spark, models_path(root))
    if current.version and current.note == note:
        report = read_report(spark, models_path(root), current.version)
        same = report.changes.where("rows_after > 0").select(
            "mart", "order_year", F.col("rows_after").alias("rows_before"), "rows_after", *[F.lit(0).cast("long").alias(c) for c in ("keys_added", "keys_removed")]
        )
        return Refresh(current.version, same, report.checks)
    return replace_models(spark, root, tables[SESSION_STATE].read(), tables[PROFILE_STATE].read(), note)

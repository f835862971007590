"""Command line: ``python -m cartwheel <command> ...``.

Commands:

* ``ingest  --landing DIR --root DIR``   load new export files of every dataset
  (sessions, then profiles) from an NDJSON landing folder into bronze under
  ``--root``, honouring and updating the load ledger; exits 1 if a file was
  rejected.  ``--datasets FILE`` adds the datasets declared in a JSON file.
* ``current --root DIR --datasets FILE --name NAME``  merge what was loaded of a declared
  dataset, and print the current row of each key.
* ``reload  --landing DIR --root DIR``   forget the load history and reload every
  export file; exits 1 if a file was rejected.
* ``build   --root DIR``                  rebuild the ten models from bronze under
  ``ROOT/models`` and run the data checks; prints which years of each mart changed and the
  check results, and exits 1 if a check failed.
* ``refresh --landing DIR --root DIR``   the incremental run: load new files,
  merge every load that the session and profile state tables under ``ROOT/state``
  lack, rebuild the models from those tables, run the checks and print which years of
  each mart changed; exits 1 if a file was rejected or a check failed.
* ``compact --root DIR``                  rewrite the state tables in one piece, after
  many refreshes.
* ``verify  --landing DIR --root DIR``   compare the landing folder with what was loaded; prints
  every file that is not in order, and exits 1 if events were lost silently.
* ``report  --root DIR --name NAME [--year Y --status S]``  print all rows of one
  dashboard report over the built marts, as tab-separated text with a header.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans import audits, build, reports, staging
from cartwheel.sinks import bronze, ledger, loader, models, state
from cartwheel.sources.datasets import DATASETS, PROFILES, SESSIONS, read_declarations
from cartwheel.sources.lines import list_landing_folder, read_landing_lines

_MART_OF_REPORT = {
    "customer": "customer_summary",
    "product": "product_sales_summary",
    "category": "product_sales_summary",
    "years": "product_sales_summary",
    "statuses": "product_sales_summary",
    "default_slice": "product_sales_summary",
    "channel": "channel_sales_summary",
    "discount": "discount_summary",
}


def _mart_for(report: str) -> str:
    for word, mart in _MART_OF_REPORT.items():
        if word in report:
            return mart
    raise SystemExit(f"unknown report {report!r}")


def print_rows(df: DataFrame) -> None:
    """All rows as tab-separated text, fetched one partition at a time."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def print_checks(checks: DataFrame) -> bool:
    """Prints the results of the data checks; true if one of them failed."""
    print_rows(checks)
    return not checks.where(~F.col("passed")).isEmpty()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cartwheel")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("ingest", "reload"):
        p = sub.add_parser(name)
        p.add_argument("--landing", required=True)
        p.add_argument("--root", required=True)
        p.add_argument("--datasets")
    p = sub.add_parser("current")
    for option in ("--root", "--datasets", "--name"):
        p.add_argument(option, required=True)
    for name in ("build", "compact"):
        p = sub.add_parser(name)
        p.add_argument("--root", required=True)
    for name in ("refresh", "verify"):
        p = sub.add_parser(name)
        p.add_argument("--landing", required=True)
        p.add_argument("--root", required=True)
    p = sub.add_parser("report")
    p.add_argument("--root", required=True)
    p.add_argument("--name", required=True)
    p.add_argument("--year", type=int, default=2024)
    p.add_argument("--status", default="closed")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cartwheel-{args.command}").getOrCreate()
    declared = read_declarations(args.datasets) if getattr(args, "datasets", None) else ()
    if args.command == "current":
        spec = {spec.name: spec for spec in declared}[args.name]
        print_rows(state.current_rows(spark, args.root, spec))
        return 0
    if args.command in ("ingest", "reload"):
        if args.command == "ingest":
            try:
                loader.load_landing_folder(spark, args.landing, args.root, datasets=(*DATASETS, *declared))
            except loader.LoadFailed as failure:
                print(failure, file=sys.stderr)
                return 1
        else:
            lines = read_landing_lines(spark, args.landing)
            failed = sum(loader.load_dataset(spark, lines, spec, args.root, full_reload=True).failed_files for spec in (*DATASETS, *declared))
            if failed:
                print(f"{failed} export file(s) were rejected; see the ledger under {args.root}", file=sys.stderr)
                return 1
        return 0
    if args.command == "compact":
        for kind in state.STATE_KINDS:
            state.StateTable(spark, state.state_path(args.root, kind), kind).compact()
        return 0
    if args.command == "verify":
        files = audits.verify_loads(
            list_landing_folder(spark, args.landing), ledger.current(spark, args.root), {"landing": read_landing_lines(spark, args.landing)}
        )
        found = files.where("finding != 'ok'").persist()
        print_rows(found.orderBy("file_name"))
        lost = not found.where(F.col("finding").isin(*audits.SILENT_LOSSES)).isEmpty()
        found.unpersist()
        return 1 if lost else 0
    if args.command == "refresh":
        results = loader.load_landing_folder(spark, args.landing, args.root, raise_on_failure=False)
        report = models.refresh(spark, args.root)
        print_rows(report.changes.orderBy("mart", "order_year"))
        broken = print_checks(report.checks)
        return 1 if broken or sum(r.failed_files for r in results) else 0
    if args.command == "build":
        sessions, profiles = (bronze.read_completed(spark, args.root, spec) for spec in (SESSIONS, PROFILES))
        report = models.replace_models(spark, args.root, staging.stg_customer_sessions(sessions), staging.stg_profiles(profiles))
        print_rows(report.changes.orderBy("mart", "order_year"))
        return 1 if print_checks(report.checks) else 0
    fn = getattr(reports, f"report_{args.name}", None)
    if fn is None:
        raise SystemExit(f"unknown report {args.name!r}")
    models_dir = models.current_folder(spark, args.root)
    if args.name == "overview":
        marts = [build.read_model(spark, models_dir, m) for m in
                 ("customer_summary", "product_sales_summary", "channel_sales_summary", "discount_summary")]
        print_rows(fn(*marts, args.year, args.status))
        return 0
    mart = build.read_model(spark, models_dir, _mart_for(args.name))
    sliced = args.name not in ("customer_kpis", "customers_by_tier", "top_customers", "customer_table", "years", "statuses", "default_slice")
    df = fn(mart, args.year, args.status) if sliced else fn(mart)
    print_rows(df)
    return 0


if __name__ == "__main__":
    sys.exit(main())

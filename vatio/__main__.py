"""Command line for scheduled runs (use with spark-submit or python -m vatio).

    python -m vatio curate   --exports DIR --tables-root ROOT [--database DB] [--run-date D]
                             [--mode append|replace_partition|overwrite] [--export-format parquet|csv]
    python -m vatio nightly  --exports DIR --tables-root ROOT --report-folder F [--run-date D]
    python -m vatio report   --database DB --output F [--run-date D] [--top K]
    python -m vatio warehouse --tables-root ROOT --database DB (--jdbc-url URL | --catalog-schema S)
                             [--run-date D | --first-date D1 --last-date D2]
    python -m vatio analytics NAME --database DB --output F [--run-date D] [--as-of D]
    python -m vatio check    NAME --exports DIR --output F

Results that are tables of rows are written as Parquet to --output (a new folder); the
row counts of curation and warehouse runs are printed.
"""

from __future__ import annotations

import argparse
import os

from vatio.sources.catalog import DEFAULT_DATABASE


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="vatio", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    c = sub.add_parser("curate", help="curate the three exports of a folder for one run date")
    c.add_argument("--exports", required=True)
    c.add_argument("--tables-root", required=True)
    c.add_argument("--database", default=DEFAULT_DATABASE)
    c.add_argument("--run-date")
    c.add_argument("--mode", default="append", choices=["append", "replace_partition", "overwrite"])
    c.add_argument("--export-format", default="parquet", choices=["parquet", "csv"])
    c.add_argument("--separator", default=",", help="field separator of CSV exports")

    n = sub.add_parser("nightly", help="curate the exports, then write the report as CSV")
    n.add_argument("--exports", required=True)
    n.add_argument("--tables-root", required=True)
    n.add_argument("--report-folder", required=True)
    n.add_argument("--database", default=DEFAULT_DATABASE)
    n.add_argument("--run-date")
    n.add_argument("--export-format", default="parquet", choices=["parquet", "csv"])

    r = sub.add_parser("report", help="write the transactions report as CSV")
    r.add_argument("--database", default=DEFAULT_DATABASE)
    r.add_argument("--output", required=True)
    r.add_argument("--run-date")
    r.add_argument("--top", type=int)

    w = sub.add_parser("warehouse", help="load run-date partitions into the warehouse")
    w.add_argument("--tables-root", required=True)
    w.add_argument("--database", default=DEFAULT_DATABASE)
    w.add_argument("--jdbc-url")
    w.add_argument("--catalog-schema")
    w.add_argument("--schema", default="public")
    w.add_argument("--run-date")
    w.add_argument("--first-date")
    w.add_argument("--last-date")

    a = sub.add_parser("analytics", help="write a report over the curated tables")
    a.add_argument("name")
    a.add_argument("--database", default=DEFAULT_DATABASE)
    a.add_argument("--output", required=True)
    a.add_argument("--run-date")
    a.add_argument("--as-of")

    k = sub.add_parser("check", help="write a check of a raw export folder")
    k.add_argument("name")
    k.add_argument("--exports", required=True)
    k.add_argument("--output", required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    from pyspark.sql import SparkSession

    from vatio.plans import catalog_reports, curation, export_checks, reporting, warehouse
    from vatio.plans.layout import TableLayout
    from vatio.sources.warehouse import CatalogWarehouse, JdbcWarehouse

    spark = SparkSession.builder.appName(f"vatio-{args.command}").getOrCreate()
    if args.command == "curate":
        layout = TableLayout(args.tables_root, args.database)
        for m in curation.curate_export(
            spark, args.exports, layout, args.run_date, args.mode, args.export_format, args.separator
        ):
            print(m.as_row())
    elif args.command == "nightly":
        layout = TableLayout(args.tables_root, args.database)
        reporting.nightly_curation_run(
            spark, args.exports, layout, args.report_folder, args.run_date, args.export_format
        ).show(truncate=False)
    elif args.command == "report":
        if args.top:
            report = reporting.recent_transactions(spark, args.database, args.top, args.run_date)
        else:
            report = reporting.transactions_report(spark, args.database, args.run_date)
        print({"rows": reporting.export_report_csv(report, args.output)})
    elif args.command == "warehouse":
        layout = TableLayout(args.tables_root, args.database)
        if args.jdbc_url:
            props = {
                "user": os.environ.get("VATIO_WAREHOUSE_USER", ""),
                "password": os.environ.get("VATIO_WAREHOUSE_PASSWORD", ""),
            }
            target = JdbcWarehouse(args.jdbc_url, props, schema=args.schema)
        elif args.catalog_schema:
            target = CatalogWarehouse(schema=args.catalog_schema)
        else:
            raise SystemExit("give --jdbc-url or --catalog-schema")
        if args.first_date:
            result = warehouse.warehouse_backfill(
                spark, layout, target, args.first_date, args.last_date or args.first_date
            )
        else:
            result = warehouse.daily_warehouse_load(spark, layout, target, args.run_date)
        result.show(truncate=False)
    elif args.command == "analytics":
        df = catalog_reports.catalog_report(spark, args.name, args.database, args.run_date, args.as_of)
        df.write.parquet(args.output)
    elif args.command == "check":
        if args.name not in export_checks.EXPECTED_SQL:
            raise SystemExit(f"unknown check {args.name!r}; known: {sorted(export_checks.EXPECTED_SQL)}")
        getattr(export_checks, args.name)(spark, args.exports).write.parquet(args.output)


if __name__ == "__main__":
    main()

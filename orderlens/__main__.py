"""Command line: run the batch pipeline, write one report, or apply an order batch.

    python -m orderlens run    --data DIR --out DIR [--format parquet|csv]
    python -m orderlens report NAME --data DIR --out PATH [--format parquet|csv] [--source parquet|csv|run]
    python -m orderlens deliver --run DIR --batch FILE
    python -m orderlens stream --data DIR --orders PATH [PATH ...] --run DIR [--refresh-every N] [--keep-running]
    python -m orderlens dashboard --run DIR --out DIR
    python -m orderlens merge  --orders-table DIR --batch FILE --quarantine DIR

On a cluster, pass the same arguments to ``spark-submit orderlens/__main__.py``;
cluster settings come from the launcher.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _report_names():
    from orderlens.plans import reports

    return sorted(n for n, f in vars(reports).items()
                  if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == reports.__name__
                  and n not in {"raw_tables", "clean_tables", "fact", "report_from_csv", "sales", "report_as_of"})


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="orderlens")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="clean, enrich, compute KPIs and export; resumes in an existing --out")
    run.add_argument("--data", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="format of the raw tables")
    rep = sub.add_parser("report", help="compute one report and write it")
    rep.add_argument("name", choices=_report_names())
    rep.add_argument("--data", required=True)
    rep.add_argument("--out", required=True)
    rep.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    rep.add_argument("--source", default="parquet", choices=["parquet", "csv", "run"],
                     help="what --data holds: raw tables as Parquet or CSV, or a finished run")
    dlv = sub.add_parser("deliver", help="bring a finished run up to date with a raw order batch")
    dlv.add_argument("--run", required=True)
    dlv.add_argument("--batch", required=True)
    stm = sub.add_parser("stream", help="keep a run up to date with order files as they arrive; goes on in an existing --run")
    stm.add_argument("--data", required=True, help="raw customers and products")
    stm.add_argument("--orders", required=True, nargs="+", help="where order files land; later places supersede earlier ones")
    stm.add_argument("--run", required=True)
    stm.add_argument("--refresh-every", type=int, default=1, help="batches after which the outputs are renewed")
    stm.add_argument("--keep-running", action="store_true", help="wait for further files instead of ending")
    dsh = sub.add_parser("dashboard", help="write the dashboard tables of a finished run")
    dsh.add_argument("--run", required=True)
    dsh.add_argument("--out", required=True)
    cmp = sub.add_parser("compare", help="write and count the rows that differ between two finished runs")
    cmp.add_argument("--before", required=True)
    cmp.add_argument("--after", required=True)
    cmp.add_argument("--out", required=True)
    mrg = sub.add_parser("merge", help="apply a raw order batch to a versioned clean orders table")
    mrg.add_argument("--orders-table", required=True)
    mrg.add_argument("--batch", required=True)
    mrg.add_argument("--quarantine", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"orderlens-{args.command}").getOrCreate()
    if args.command == "run":
        from orderlens.plans import pipeline

        pipeline.run_pipeline(spark, args.data, args.out, args.format).show(50, truncate=False)
    elif args.command == "report":
        from orderlens.plans import fact_reports, reports
        from orderlens.sources import sinks

        if args.source != "parquet" and args.name not in fact_reports.FACT_REPORTS:
            parser.error(f"{args.name} needs the raw tables as Parquet")
        if args.source == "run":
            df = fact_reports.report_of_run(spark, args.data, args.name)
        elif args.source == "csv":
            df = reports.report_from_csv(spark, args.data, args.name)
        else:
            df = getattr(reports, args.name)(spark, args.data)
        if args.format == "csv":
            sinks.write_csv(df, args.out)
        else:
            sinks.write_parquet(df, args.out)
    elif args.command == "deliver":
        from orderlens.plans import delivery
        from orderlens.schemas import RAW_ORDERS
        from orderlens.sources import readers

        batch = readers.read_table(spark, args.batch, RAW_ORDERS)
        delivery.apply_delivery(spark, args.run, batch).show(50, truncate=False)
    elif args.command == "stream":
        from orderlens.operators import cleaning
        from orderlens.plans import stream_run
        from orderlens.sources import readers

        customers = cleaning.clean_customers(readers.read_raw(spark, args.data, "customers"))
        products = cleaning.clean_products(readers.read_raw(spark, args.data, "products"))
        query = stream_run.run_stream(spark, args.orders, customers, products, args.run,
                                      files_per_batch=None, refresh_every=args.refresh_every, available_now=not args.keep_running)
        query.awaitTermination()
        stream_run.outcome(spark, args.run).show(50, truncate=False)
    elif args.command == "compare":
        from orderlens.plans import comparison

        comparison.compare_runs(spark, args.before, args.after, args.out).show(50, truncate=False)
    elif args.command == "dashboard":
        from orderlens.plans import fact_reports

        fact_reports.write_dashboard(spark, args.run, args.out).show(50, truncate=False)
    else:
        from orderlens.plans import merge_run
        from orderlens.schemas import RAW_ORDERS
        from orderlens.sources import readers

        batch = readers.read_table(spark, args.batch, RAW_ORDERS)
        version, _ = merge_run.apply_order_batch(spark, args.orders_table, batch, args.quarantine)
        print(f"orders table at version {version}")
    return 0


if __name__ == "__main__":
    sys.exit(main())

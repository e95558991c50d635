"""Command line: run a job over a folder of tables with the session that `spark-submit` provides.

    spark-submit --py-files siterisk.zip siterisk/__main__.py site-risk --tables /data/landing --out /data/outputs/site_risk
    python -m siterisk monitoring --tables /data/landing --as-of 2024-06-30 --run-id 2024-06-30
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from siterisk.plans import intake, monitoring_jobs, site_model
from siterisk.session import OUTPUT_DIR_CONF, output_root
from siterisk.sources import archives, workbook


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="siterisk", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    risk = sub.add_parser("site-risk", help="score, explain and export every study site")
    risk.add_argument("--tables", required=True, help="folder holding <table>.parquet feed tables")
    risk.add_argument("--out", help="artifact root (default: the session's output folder)")
    mon = sub.add_parser("monitoring", help="quality, operations, anomalies, risk, explanations and alerts")
    mon.add_argument("--tables", required=True)
    mon.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
    mon.add_argument("--run-id", default=None)
    mon.add_argument("--out", help="output root (default: the session's output folder)")
    wb = sub.add_parser("workbooks", help="decode study-folder workbooks and print site features")
    wb.add_argument("--root", required=True, help="folder holding one sub-folder of .xlsx files per study")
    zp = sub.add_parser("zip-ingest", help="extract uploaded ZIP archives into the raw zone")
    zp.add_argument("--archives", required=True)
    zp.add_argument("--raw", required=True)
    wm = sub.add_parser("workbook-monitoring", help="the monitoring job on a folder of workbooks with monitoring data")
    wm.add_argument("--root", required=True)
    wm.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
    wm.add_argument("--out", help="output root (default: the session's output folder)")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"siterisk-{args.job}").getOrCreate()
    if getattr(args, "out", None):
        spark.conf.set(OUTPUT_DIR_CONF, args.out)
    if args.job == "site-risk":
        scored = site_model.run_site_risk(spark, args.tables, args.out)
        print(f"scored {scored.count()} sites")
    elif args.job == "monitoring":
        results = monitoring_jobs.run_monitoring(spark, args.tables, args.as_of, args.run_id)
        results.summary.show(50, truncate=False)
    elif args.job == "workbooks":
        intake.features_from_workbooks(workbook.workbook_files(spark, args.root)).show(50, truncate=False)
    elif args.job == "zip-ingest":
        intake.ingest_archives(archives.archive_files(spark, args.archives), args.raw).show(50, truncate=False)
    elif args.job == "workbook-monitoring":
        monitoring_jobs.folder_monitoring_run(spark, args.root, output_root(spark), args.as_of).show(50, truncate=False)


if __name__ == "__main__":
    main()

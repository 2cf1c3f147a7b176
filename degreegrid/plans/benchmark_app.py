"""Command-line benchmark application: ``python -m degreegrid.plans.benchmark_app --suite social ...``.

Starts its own Spark session with an uncompressed event log below ``--out``,
runs the suite, and writes the results document to ``<out>/document``.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from degreegrid.plans.benchmark import SUITES, run_suite, write_document


def main() -> None:
    ap = argparse.ArgumentParser()
    ap.add_argument("--suite", choices=sorted(SUITES), required=True)
    ap.add_argument("--tables", required=True)
    ap.add_argument("--out", required=True)
    ap.add_argument("--master", default="local[*]")
    ap.add_argument("--shuffle-partitions", default="200")
    ap.add_argument("--warmup", type=int, default=1)
    ap.add_argument("--measured", type=int, default=3)
    a = ap.parse_args()
    log_dir = f"{a.out}/eventlog"
    if "://" not in log_dir and not log_dir.startswith("file:"):
        os.makedirs(log_dir, exist_ok=True)
    spark = (
        SparkSession.builder.master(a.master)
        .appName(f"two-hop bench {a.suite}")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.eventLog.enabled", "true")
        .config("spark.eventLog.compress", "false")
        .config("spark.eventLog.rolling.enabled", "false")
        .config("spark.eventLog.dir", log_dir)
        .config("spark.checkpoint.dir", f"{a.out}/checkpoint")
        .config("spark.sql.shuffle.partitions", a.shuffle_partitions)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    write_document(spark, run_suite(spark, a.suite, a.tables, a.warmup, a.measured), f"{a.out}/document")
    spark.stop()


if __name__ == "__main__":
    main()

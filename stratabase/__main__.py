"""Command line: run a full warehouse refresh, or one report or check.

    python -m stratabase refresh --warehouse /wh --extracts /landing [--as-of 2026-01-01]
    python -m stratabase run monthly_sales --sources /data/extracts --out /reports/monthly_sales

``refresh`` expects one CSV file or folder per extract under ``--extracts``,
named after the table (``crm_cust_info``, ...). ``run`` reads the extracts
stored as ``<table>.parquet`` and writes the result as Parquet. Without
``--out`` it prints the result; if that has more than 50 rows, it prints the
first 50, says so and exits with an error.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import os

from pyspark.sql import DataFrame

from stratabase import jobs
from stratabase.plans.pipelines import warehouse_refresh
from stratabase.schemas import BRONZE_TABLES
from stratabase.session import build_session

#: Rows printed at most.
PRINTED = 50

RUNNABLE = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters) == ["spark", "source_dir"]
                  and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame))


def _extract_paths(folder: str) -> dict[str, str]:
    paths = {}
    for table in BRONZE_TABLES:
        for candidate in (f"{folder}/{table}.csv", f"{folder}/{table}"):
            if os.path.exists(candidate):
                paths[table] = candidate
                break
        else:
            raise SystemExit(f"no extract for {table} under {folder}")
    return paths


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stratabase")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="CSV extracts to bronze, silver, gold and checks")
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--extracts", required=True)
    refresh.add_argument("--as-of", default=dt.date.today().isoformat(), help="date of the extracts; today unless given")
    run = sub.add_parser("run", help="one report or check over stored extracts")
    run.add_argument("name", choices=RUNNABLE)
    run.add_argument("--sources", required=True)
    run.add_argument("--out", help=f"folder for the whole result; without it, at most {PRINTED} rows are printed")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "refresh":
        counts = warehouse_refresh(spark, args.warehouse, _extract_paths(args.extracts),
                                   dt.date.fromisoformat(args.as_of))
        counts.show(truncate=False)
    else:
        result = getattr(jobs, args.name)(spark, args.sources)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            rows = result.take(PRINTED + 1)
            spark.createDataFrame(rows[:PRINTED], result.schema).show(PRINTED, truncate=False)
            if len(rows) > PRINTED:
                raise SystemExit(f"only the first {PRINTED} rows are shown; --out FOLDER writes the whole result")


if __name__ == "__main__":
    main()

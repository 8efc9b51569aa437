"""Run one named job and write its result.

    python -m passbook JOB --tables DIR --out PATH [--format parquet|json|csv] [--show N]

JOB is any job of ``passbook.plans`` (for example ``expense_trends``,
``merchant_profiles``, ``ingest_statements`` or ``spending_report``); DIR holds
the tables as ``<name>.parquet``.  Without ``--out`` the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

from pyspark.sql import SparkSession

import passbook.plans


def jobs() -> dict:
    found = {}
    for mod in pkgutil.iter_modules(passbook.plans.__path__):
        if mod.name == "inputs":
            continue
        m = importlib.import_module(f"passbook.plans.{mod.name}")
        for name, fn in vars(m).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == m.__name__:
                code = getattr(fn, "__code__", None)
                required = code.co_argcount - len(fn.__defaults__ or ()) if code else -1
                if code and code.co_varnames[:2] == ("spark", "base_dir") and required == 2:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="passbook", description="Run a named passbook job.")
    parser.add_argument("job", help="job name, or 'list' to list the jobs")
    parser.add_argument("--tables", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; 'list' shows the jobs")
    if not args.tables:
        parser.error("--tables is required")
    spark = SparkSession.builder.appName(f"passbook-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

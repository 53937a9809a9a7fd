"""Run one job from the command line.

    python -m tradelake JOB TABLES_DIR [--out PATH] [--show N] [--param key=value ...]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet. ``--param`` passes keyword parameters to the job (text values; dates
as 'yyyy-MM-dd').
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tradelake import jobs
from tradelake.session import local_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
                  and inspect.signature(fn).return_annotation in ("DataFrame", "'DataFrame'"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tradelake", description="Run one tradelake job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--param", action="append", default=[], help="key=value passed to the job")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    for key in ("start_year", "report_days"):
        if key in params:
            params[key] = int(params[key])
    spark = local_session()
    df = getattr(jobs, args.job)(spark, args.tables_dir, **params)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=80)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job from the command line.

    python -m barsmith bars.market_analysis /data/tables --show 20
    python -m barsmith quality.quality_check_report /data/tables --out /data/reports/checks

The job is ``barsmith.plans.<module>.<function>``, called with the session and
the folder of stored tables. With ``--out`` the result is written there as
Parquet (the folder must not exist yet); otherwise rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from barsmith.session import build_session


def resolve(job: str):
    module_name, _, function_name = job.rpartition(".")
    if not module_name:
        raise SystemExit(f"job must look like module.function, got {job!r}")
    module = importlib.import_module(f"barsmith.plans.{module_name}")
    function = getattr(module, function_name, None)
    if not callable(function):
        raise SystemExit(f"no job {function_name!r} in barsmith.plans.{module_name}")
    return function


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="barsmith", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under barsmith.plans, e.g. bars.market_analysis")
    parser.add_argument("tables_dir", help="folder holding the stored tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(args.master)
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

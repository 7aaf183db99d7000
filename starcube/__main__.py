"""Run one named job from the command line.

    python -m starcube <job> <data_folder> [--output PATH] [--master URL] [--show N]

Without ``--output`` the first rows are printed; with it the result is written
as Parquet to PATH (replacing it).  ``python -m starcube --list`` prints the
job names.
"""

from __future__ import annotations

import argparse
import inspect

from starcube.plans import queries
from starcube.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(queries, inspect.isfunction)
                  if f.__module__ == queries.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m starcube", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.data_folder:
        parser.error("give a job name from --list and a data folder")
    spark = build_session(args.master, app_name=f"starcube-{args.job}")
    result = getattr(queries, args.job)(spark, args.data_folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

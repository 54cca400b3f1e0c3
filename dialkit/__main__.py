"""Run one named job from the command line.

    python -m dialkit <job> <tables_dir> [--out PATH] [--show N] [--master URL]

Without ``--out`` the first ``--show`` rows are printed; with it the result is
written there as Parquet.  ``python -m dialkit --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from dialkit import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="python -m dialkit", description="Run a dialkit job.")
    p.add_argument("job", nargs="?", help="job name, see --list")
    p.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    p.add_argument("--out", help="write the result here as Parquet")
    p.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    p.add_argument("--master", default=None, help="Spark master; default that of the submission, or local[*]")
    p.add_argument("--list", action="store_true", help="list the job names and exit")
    args = p.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.tables_dir:
        p.error("job and tables_dir are required")
    if args.job not in job_names():
        p.error(f"unknown job {args.job!r}; see --list")

    from dialkit.session import build_session
    spark = build_session(args.master, f"dialkit-{args.job}")
    df = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())

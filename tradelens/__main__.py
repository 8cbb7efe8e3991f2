"""Run one job from the command line.

    python -m tradelens JOB ROOT [--out PATH] [--format parquet|csv|json] [--show N]

ROOT is the folder holding the raw tables.  With ``--out`` the result is
written there (a new folder); otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tradelens import jobs


def job_names() -> list[str]:
    """Public functions of ``tradelens.jobs`` taking (spark, root) and returning a DataFrame."""
    names = []
    for n, f in vars(jobs).items():
        if not inspect.isfunction(f) or n.startswith("_") or f.__module__ != jobs.__name__:
            continue
        sig = inspect.signature(f)
        if list(sig.parameters)[:2] == ["spark", "root"] and str(sig.return_annotation) == "DataFrame":
            names.append(n)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tradelens", description="Run a tradelens job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder with the raw Parquet tables")
    parser.add_argument("--out", help="write the result to this new folder")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)

    from tradelens.session import build_session

    spark = build_session(args.master, app_name=f"tradelens-{args.job}")
    result = getattr(jobs, args.job)(spark, args.root)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

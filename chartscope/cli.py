"""Command line: run one job of the study on a data folder.

    spark-submit chartscope/cli.py wide_tier_comparison /data/study --output /data/out/tiers
    python -m chartscope wide_tier_comparison /data/study --show 20
    python -m chartscope --list

With ``--output`` the result is written as Parquet (the folder must not exist yet);
otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from pathlib import Path

if __package__ in (None, ""):
    sys.path.insert(0, str(Path(__file__).resolve().parent.parent))

from chartscope.plans import jobs
from chartscope.session import build_session


def available_jobs() -> dict:
    """Public functions of the jobs module that can be called with (spark, data_dir)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        first, second, *others = [*inspect.signature(fn).parameters.values(), None, None]
        if first and second and (first.name, second.name) == ("spark", "data_dir") and all(
                p is None or p.default is not p.empty for p in others):
            found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="chartscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder with the raw tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:36s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")
    spark = build_session()
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

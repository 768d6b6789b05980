"""Command line: run one job over a data folder and store its result as Parquet.

    spark-submit --py-files peerscope.zip -m peerscope markup_anomalies /data/extracts /data/out
    python -m peerscope --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from peerscope.plans import analysis, audit, jobs, reporting, upkeep, warehouse

MODULES = (jobs, audit, reporting, warehouse, upkeep, analysis)


def available_jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            returns = inspect.signature(fn).return_annotation
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"] \
                    and returns == "DataFrame" and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="peerscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("root", nargs="?", help="folder with one Parquet dataset per table")
    parser.add_argument("out", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--scope", default=None, help="state scope, default 'FL, GA'")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(found.items()):
            summary = (fn.__doc__ or "").strip().splitlines() or [""]
            print(f"{name}: {summary[0]}")
        return 0
    if args.job not in found or not args.root or not args.out:
        parser.error("give a known job, a data folder and an output folder")
    from pyspark.sql import SparkSession
    from peerscope.session import SESSION_SETTINGS, ensure_checkpoint_dir
    builder = SparkSession.builder.appName(f"peerscope-{args.job}")
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    fn = found[args.job]
    kwargs = {"scope": args.scope} if args.scope and "scope" in inspect.signature(fn).parameters \
        else {}
    fn(spark, args.root, **kwargs).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

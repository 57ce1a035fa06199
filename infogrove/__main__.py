"""Run one job from the command line and write its result as Parquet.

    spark-submit infogrove/__main__.py fit_tree /data/tables /shared/results/fit_tree
    python -m infogrove best_split /data/tables /shared/results/best_split

The session comes from the submitting environment (``spark-submit`` settings
or ``spark-defaults.conf``); jobs that keep intermediate tables put them below
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from infogrove.plans import evaluation, loading, reports, scoring, training
from infogrove.session import build_session
from infogrove.streaming import jobs as streaming

MODULES = (reports, training, loading, scoring, evaluation, streaming)


def find_job(name: str):
    """The job function called ``name`` in one of the job modules."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run an infogrove job over a folder of tables.")
    parser.add_argument("job", help="job name, e.g. fit_tree, best_split, predict")
    parser.add_argument("tables", help="folder holding <table>.parquet")
    parser.add_argument("result", help="folder to write the result to (Parquet)")
    args = parser.parse_args(argv)
    spark = build_session()
    find_job(args.job)(spark, args.tables).write.mode("overwrite").parquet(args.result)


if __name__ == "__main__":
    main()

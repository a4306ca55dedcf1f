"""Run one job from the command line (also as the main file of ``spark-submit``).

    python -m gradewise --list
    python -m gradewise training_ratings --tables /data/registrar --out /data/out/ratings
    python -m gradewise semester_insight --tables /data/registrar --show 20
    python -m gradewise top_students --tables /data/registrar --set n=25 --show 25
    python -m gradewise score_with_saved_models --tables /data/registrar --set models_dir=/models/may --out /data/out/scores

A job is any function of (spark, folder) in ``gradewise.plans``. The result is
written as Parquet (or JSON Lines / CSV) to ``--out``, or its first rows are
shown with ``--show``. ``--set name=value`` gives any further parameter of the
job; text parameters are taken as they are, others are read as JSON.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from gradewise.plans import candidates, cleaning, insights, pathways, planning, ratings, requests, training
from gradewise.session import build_session

MODULES = [cleaning, ratings, candidates, requests, insights, pathways, planning, training]


def jobs() -> dict:
    """Every public function of the plan modules that takes (spark, folder)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def job_parameters(job, settings: list[str]) -> dict:
    """``name=value`` texts as keyword arguments of ``job``; an unknown, repeated or missing name is a ValueError."""
    accepted = {name: p for name, p in inspect.signature(job).parameters.items() if name not in ("spark", "folder")}
    values = {}
    for setting in settings:
        name, found, text = setting.partition("=")
        if not found or name not in accepted or name in values:
            raise ValueError(f"{setting!r}: expected name=value once for each of {sorted(accepted)}")
        typed = "str" not in str(accepted[name].annotation)
        values[name] = json.loads(text) if typed else text
    missing = [name for name, p in accepted.items() if p.default is p.empty and name not in values]
    if missing:
        raise ValueError(f"missing parameters: {missing}")
    return values


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gradewise", description="Run a grade-analytics job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("--tables", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=0, help="show this many rows instead of writing")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.tables or not (args.out or args.show):
        parser.error("--tables and one of --out or --show are required")
    try:
        parameters = job_parameters(available[args.job], args.set)
    except ValueError as error:
        parser.error(str(error))
    spark = build_session(args.master, app_name=f"gradewise-{args.job}")
    result = available[args.job](spark, args.tables, **parameters)
    if result is None:
        return 0
    if args.show:
        result.show(args.show, truncate=False)
    else:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

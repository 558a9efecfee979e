"""Run one named job from the command line.

    python -m skylag airline_performance /data/tables --show 20
    python -m skylag recent_flights /data/tables --set limit=5 --set flight_type=domestic
    python -m skylag fact_flights /data/tables --out /data/out/fact --format parquet

Every function of :mod:`skylag.plans.jobs` that takes ``(spark, folder)`` is a
job.  Results are shown, or written to ``--out``; nothing is collected whole
to the driver.
"""

from __future__ import annotations

import argparse
import inspect
import json

from skylag.plans import jobs
from skylag.session import build_session, claim_output


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) in (["spark", "folder"], ["spark", "folder", "options"]):
            names.append(name)
    return sorted(names)


def option(text: str) -> tuple[str, object]:
    """``name=value``, where numbers, true, false and null are read as such."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="skylag", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding one Parquet table per name")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to show (0: none)")
    parser.add_argument("--set", type=option, action="append", default=[], metavar="NAME=VALUE",
                        help="filter or limit of a report; may be repeated")
    parser.add_argument("--out", default=None, help="write the result here instead")
    parser.add_argument("--format", default="parquet", help="output format for --out")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.folder, **dict(args.set))
    if args.out:
        # A new location, or one this run created: never someone else's data.
        claim_output(spark, args.out)
        result.write.mode("overwrite").format(args.format).save(args.out)
    elif args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

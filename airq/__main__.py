"""Command line: run the whole pipeline over a folder of landed tables.

    python -m airq --input /data/landed --output /data/out/run-2024-12 \
        [--start 2024-12-01] [--end 2025-01-01] [--master local[8]]
"""

from __future__ import annotations

import argparse
import datetime as dt

from airq.plans.pipeline import run_pipeline
from airq.session import build_session


def _day(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the pipeline once."""
    ap = argparse.ArgumentParser(prog="airq", description=__doc__.splitlines()[0])
    ap.add_argument("--input", required=True, help="folder of landed tables by name")
    ap.add_argument("--output", required=True, help="output folder of this run")
    ap.add_argument("--start", help="first UTC day or time of the run (inclusive)")
    ap.add_argument("--end", help="UTC day or time where the run ends (exclusive)")
    ap.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    ap.add_argument("--no-resume", action="store_true", help="rewrite tables already committed")
    args = ap.parse_args(argv)
    spark = build_session(args.master)
    counts = run_pipeline(spark, args.input, args.output, resume=not args.no_resume,
                          start=_day(args.start), end=_day(args.end))
    counts.show(truncate=False)


if __name__ == "__main__":
    main()

"""Run one warehouse job: ``python -m martlane JOB SOURCE_DIR [--output DIR] [--show N]``.

On a cluster submit it with ``spark-submit --py-files martlane.zip -m martlane``
or an equivalent wrapper; the session's settings come from the submission.
"""

from __future__ import annotations

import argparse
import inspect
import json
import time

from martlane.jobs import registry
from martlane.session import build_session


def main(argv: list[str] | None = None) -> None:
    jobs = registry()
    parser = argparse.ArgumentParser(prog="martlane", description=__doc__)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("source_dir", help="folder holding one Parquet table per input name")
    parser.add_argument("--output", help="folder for the job's sinks (default: under spark.checkpoint.dir)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"martlane-{args.job}")
    started = time.perf_counter()
    job = jobs[args.job]
    if args.output and "output_dir" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} writes no sink; drop --output")
    kwargs = {"output_dir": args.output} if args.output else {}
    df = job(spark, args.source_dir, **kwargs)
    rows = df.count()
    print(json.dumps({"job": args.job, "rows": rows, "seconds": round(time.perf_counter() - started, 3)}))
    if args.show:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

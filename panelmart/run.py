"""Run one job and write its result as Parquet.

    spark-submit --py-files panelmart.zip panelmart/run.py JOB DATA_DIR OUT_DIR

``DATA_DIR`` holds the input tables (``companies.parquet`` …); the result
goes to ``OUT_DIR`` (which must not exist yet).  Jobs that stage files put
them below ``spark.checkpoint.dir``, or into ``--run-dir``: a stream started
again with the same folder reads only the files that are new.  ``refresh_all``
and ``daily_run`` need ``--file TABLE=PATH`` for every curated CSV file.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from panelmart.jobs import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--run-dir", help="folder in which a stream or refresh goes on")
    parser.add_argument("--file", action="append", default=[], metavar="TABLE=PATH", help="a curated CSV file")
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    options = {"run_dir": args.run_dir, "files": dict(f.split("=", 1) for f in args.file if "=" in f)}
    options = {name: value for name, value in options.items() if value}
    try:
        inspect.signature(job).bind(None, args.data_dir, **options)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    spark = SparkSession.builder.appName(f"panelmart-{args.job}").getOrCreate()
    job(spark, args.data_dir, **options).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()

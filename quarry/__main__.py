"""Run one job from the command line and write its result as Parquet.

    python -m quarry plans.crm.run_extract_job /data/crm --out /out/extract --param mode=FULL
    spark-submit --py-files quarry.zip -m quarry plans.trips.trip_daily_totals /data/trips --out /out/daily

The job is named by its dotted path under the package; extra ``--param
name=value`` pairs are passed to it as keyword arguments (numbers where the
value is one, text otherwise).  Without
``--out`` the first rows are shown instead.
"""

from __future__ import annotations

import argparse
import importlib


def resolve(path: str):
    module_path, _, name = path.rpartition(".")
    if not module_path.startswith(("plans.", "streaming.")):
        raise SystemExit("jobs live under plans. or streaming., for example plans.crm.high_water_mark")
    return getattr(importlib.import_module(f"quarry.{module_path}"), name)


def parameter(text: str):
    """A --param value: integers and decimals become numbers, anything else
    stays text (stamps such as '2025-06-01 00:00:00' included)."""
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="dotted job path, e.g. plans.activity.yearly_distance_totals")
    parser.add_argument("data_dir", help="folder holding the job's <table>.parquet inputs")
    parser.add_argument("--out", help="Parquet folder to write the result to (replaced)")
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    parser.add_argument("--master", help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from quarry.session import build_session
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    params = {name: parameter(value) for name, value in (p.split("=", 1) for p in args.param)}
    result = resolve(args.job)(spark, args.data_dir, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
        print(f"wrote {args.out}")
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()

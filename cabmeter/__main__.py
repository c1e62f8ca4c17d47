"""Run one job from the command line.

    python -m cabmeter models.monthly_zone_revenue /data/taxi --out /data/marts/zone_revenue
    python -m cabmeter reports.top_pickup_zones_on_day /data/taxi --param day=2019-10-18 --param k=5 --show 5

``--param name=value`` passes keyword parameters (numbers and ``true``/
``false`` are converted).  Without ``--out`` the first ``--show`` rows are
printed.  Under ``spark-submit`` the session takes its settings from there.
"""

from __future__ import annotations

import argparse
import importlib
import inspect


def _value(text: str):
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cabmeter", description="Run a cabmeter job.")
    parser.add_argument("job", help="module.function below cabmeter.jobs, e.g. models.trip_facts")
    parser.add_argument("data_dir", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--param", action="append", default=[], help="name=value keyword parameter")
    parser.add_argument("--out", help="write the result as Parquet to this folder (overwrite)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    module_name, func_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"cabmeter.jobs.{module_name}"), func_name)
    params = dict(p.split("=", 1) for p in args.param)
    if "fail_on_error" in inspect.signature(job).parameters:
        params.setdefault("fail_on_error", "true")

    from cabmeter.session import build_session

    spark = build_session(app_name=f"cabmeter {args.job}")
    result = job(spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

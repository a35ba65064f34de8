"""Command line: run one report over a source folder and save its result.

    python -m hospark run revenue.department_revenue --source /data/hospital --out /reports/dept
    python -m hospark list

A report is named ``<module>.<report>`` after its ``run_<report>`` function in
``hospark.plans`` or ``hospark.streaming``; it runs over the whole tables with
its default parameters, or over a period with ``--start`` and ``--end``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
import pkgutil

from hospark import plans, streaming
from hospark.session import build_session, run_dir
from hospark.sources.tables import SCHEMAS, read_table


def _runners() -> dict[str, object]:
    found = {}
    for package in (plans, streaming):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            for attr in dir(module):
                if attr.startswith("run_"):
                    found[f"{info.name}.{attr[4:]}"] = getattr(module, attr)
    return found


def _period_arguments(report, spark, source: str, start, end) -> dict[str, object]:
    """Arguments for a report whose tables are parameters of the same names."""
    given = {name: read_table(spark, source, name) for name in inspect.signature(report).parameters if name in SCHEMAS}
    if "path" in inspect.signature(report).parameters:
        given["path"] = run_dir(spark, report.__name__)
    return given | {"start": start, "end": end}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hospark", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report and save its result")
    run.add_argument("report", help="<module>.<report>, see 'list'")
    run.add_argument("--source", required=True, help="folder holding the tables")
    run.add_argument("--out", required=True, help="where to save the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--start", type=dt.date.fromisoformat, help="first day of the period, such as 2025-01-01")
    run.add_argument("--end", type=dt.date.fromisoformat, help="day after the last one of the period")
    run.add_argument("--overwrite", action="store_true", help="replace an existing result")
    args = parser.parse_args(argv)
    runners = _runners()
    if args.command == "list":
        print("\n".join(sorted(runners)))
        return
    if args.report not in runners:
        parser.error(f"unknown report {args.report!r}; see 'python -m hospark list'")
    runner = runners[args.report]
    report = getattr(inspect.getmodule(runner), args.report.split(".")[1], None)
    if args.start or args.end:
        if report is None or not {"start", "end"} <= set(inspect.signature(report).parameters):
            parser.error(f"{args.report} takes no period")
        spark = build_session()
        result = report(**_period_arguments(report, spark, args.source, args.start, args.end))
    else:
        spark = build_session()
        result = runner(spark, args.source)
    writer = result.write.mode("overwrite" if args.overwrite else "errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.out)


if __name__ == "__main__":
    main()

"""Command line: ``python -m vigil <job> --name value ...``.

Options are the keyword parameters of the job functions in ``vigil.run``;
values are read as JSON when they parse (numbers, lists, booleans), else as text.
"""

from __future__ import annotations

import argparse
import inspect
import json

from vigil import run
from vigil.session import configure

JOBS = {
    "web-stats": run.web_stats,
    "web-detection": run.web_detection,
    "shop-stats": run.shop_stats,
    "live-shop-table": run.live_shop_table,
    "db-detection": run.db_detection,
    "audit-trail": run.audit_trail,
    "event-normalization": run.event_normalization,
    "event-stream": run.stream_events,
    "correlation": run.correlation,
    "incident-cases": run.incident_cases,
    "publish-results": run.publish_results,
    "log-file-ingest": run.log_file_ingest,
    "web-log-ingest": run.web_log_ingest,
    "access-log-replay": run.access_log_replay,
    "client-bulk-load": run.client_bulk_load,
}


def _value(text: str):
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vigil", description="Run a vigil job.", add_help=False)
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    known, rest = parser.parse_known_args(argv)
    if known.job is None:
        parser.print_help()
        return
    fn = JOBS[known.job]
    params = [p for p in inspect.signature(fn).parameters if p != "spark"]
    sub = argparse.ArgumentParser(prog=f"vigil {known.job}", description=(fn.__doc__ or "").strip().split("\n")[0])
    for name in params:
        sub.add_argument(f"--{name.replace('_', '-')}", dest=name, type=_value)
    args = {k: v for k, v in vars(sub.parse_args(rest)).items() if v is not None}
    from pyspark.sql import SparkSession

    spark = configure(SparkSession.builder.appName(f"vigil-{known.job}").getOrCreate())
    fn(spark, **args)


if __name__ == "__main__":
    main()

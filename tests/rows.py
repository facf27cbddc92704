"""Small hand-built inputs for boundary tests; every record is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from vigil.sources.topics import TOPIC_SCHEMA

BASE = dt.datetime(2026, 6, 9, 8, 0, 0, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def apache(t: dt.datetime) -> str:
    return t.strftime("%d/%b/%Y:%H:%M:%S +0000")


def topic_frame(spark, topic: str, values: list, keys: list | None = None, times: list | None = None):
    """Topic records from Python values: dicts become JSON bytes, bytes stay as they are."""
    rows = []
    for i, value in enumerate(values):
        raw = value if isinstance(value, (bytes, type(None))) else json.dumps(value).encode("utf-8")
        key = None if keys is None else keys[i]
        rows.append((topic, key.encode("utf-8") if isinstance(key, str) else key, raw, 0, i, times[i] if times else at(i)))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def web_request(ip: str, t: dt.datetime, path: str = "/", status: int = 200, method: str = "GET", ua: str = "Mozilla/5.0", size=100) -> dict:
    return {"ip": ip, "ts": apache(t), "method": method, "path": path, "status": status, "bytes": size, "ua": ua}


def audit_statement(user: str, text: str, t: dt.datetime, rows: int = 1, query_type=None) -> dict:
    out = {"user_db": user, "ip_source": "10.9.9.9", "query_text": text, "rows_returned": rows, "duration_ms": 5,
           "ts": t.isoformat()}
    if query_type is not None:
        out["query_type"] = query_type
    return out

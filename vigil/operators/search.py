"""Investigation queries over the stored event table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.ranking import global_rank, top_n
from vigil.operators.normalize import EVIDENCE_FIELDS

ENTITY_FIELDS = ("ip_source", "user", "host")
WORD = r"[\p{L}\p{Nd}]+"


def search_events(
    events: DataFrame,
    as_of: dt.datetime,
    minutes: int,
    source_type: str | None = None,
    severity: str | None = None,
    rule: str | None = None,
    ip_source: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Events of the look-back [as_of - minutes, as_of), newest first, optionally filtered.

    The day bounds are also applied to ``event_date`` so a stored table is
    pruned to the partitions of the look-back.
    """
    start = as_of - dt.timedelta(minutes=minutes)
    cond = (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(as_of))
    if "event_date" in events.columns:
        cond = cond & (F.col("event_date") >= F.lit(start.date())) & (F.col("event_date") <= F.lit(as_of.date()))
    for name, value in (("source_type", source_type), ("severity", severity), ("rule", rule), ("ip_source", ip_source)):
        if value is not None:
            cond = cond & (F.col(name) == value)
    found = events.where(cond).select(*EVIDENCE_FIELDS)
    order = [F.col("ts").desc()] + [F.col(c).asc() for c in EVIDENCE_FIELDS[1:]]
    ranked = top_n(found, order, limit) if limit is not None else global_rank(found, order)
    return ranked.select(*EVIDENCE_FIELDS, F.col("rank").cast("long").alias("rank"))


def search_text(events: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Events whose description words include every term, ignoring case."""
    wanted = sorted({t.lower() for t in terms})
    # words end where their letters do as written: some capitals become two characters in lower case
    words = F.transform(F.regexp_extract_all("description", F.lit(WORD), 0), F.lower)
    cond = F.lit(True)
    for term in wanted:
        cond = cond & F.array_contains(words, F.lower(F.lit(term)))
    return events.where(cond).select(*EVIDENCE_FIELDS)


def entity_timeline(events: DataFrame, field: str, value: str) -> DataFrame:
    """All activity of one IP, user or host across sources, oldest first."""
    if field not in ENTITY_FIELDS:
        raise ValueError(f"field must be one of {ENTITY_FIELDS}")
    if value == "":
        raise ValueError("value must not be empty")
    found = events.where(F.col(field) == value).select(*EVIDENCE_FIELDS)
    ranked = global_rank(found, [F.col(c).asc() for c in EVIDENCE_FIELDS], name="position")
    return ranked.select(*EVIDENCE_FIELDS, "position")


def event_counts(events: DataFrame) -> DataFrame:
    """Stored events per day, source type and severity."""
    return events.groupBy("event_date", "source_type", "severity").agg(F.count(F.lit(1)).alias("count"))

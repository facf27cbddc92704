"""Audited SQL statements: textual classification, per-user windows and the
six database rules.

Statements are classified by fixed textual rules, not by parsing SQL: the
rules reproduce exactly what a monitoring team agreed to flag.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.frames import shared
from vigil.functions.numbers import MOST, total
from vigil.functions.text import BLANK
from vigil.functions.time import tumbling

# Business tables whose full reads are sensitive.
SENSITIVE_TABLES = ("clients", "paiements", "employes", "contrats")

# System catalog names that reveal a probe of the database layout.
SYSTEM_NAMES = ("information_schema", "pg_tables", "pg_user", "pg_roles", "pg_catalog")

# Accounts allowed to change schemas and read catalogs.
ADMIN_ACCOUNTS = ("dba_user",)

# Statement types that change schemas or rights.
DDL_KEYWORDS = ("CREATE", "DROP", "ALTER", "GRANT", "REVOKE", "COPY")

# Words after which a table name follows.
TABLE_KEYWORDS = ("from", "join", "into", "update", "table")

WINDOW = "10 seconds"
QUERY_LIMIT = 30
ROWS_LIMIT = 500
MIN_TABLES = 3
QUERY_PREFIX = 120

IDENTIFIER = r"^[\p{L}_][\p{L}\p{Nd}_]*$"

ALERT_COLUMNS = [
    "window_start", "window_end", "severity", "rule", "description", "user_db", "tables", "query", "count", "rows",
]


def referenced_tables(query_text: Column, keywords: Sequence[str] = TABLE_KEYWORDS) -> Column:
    """Distinct, sorted table names following from/join/into/update/table.

    Lower-case, turn parentheses into spaces, split on white space; the token
    after a keyword is stripped of commas and semicolons and kept when it is an
    identifier and not itself a keyword.
    """
    tokens = F.split(F.translate(F.lower(query_text), "()", "  "), f"[{BLANK}]+")
    kw = F.array(*[F.lit(k) for k in keywords])
    following = F.transform(
        tokens,
        lambda t, i: F.when(F.array_contains(kw, t), F.btrim(F.get(tokens, i + 1), F.lit(",;"))),
    )
    kept = F.filter(following, lambda x: x.isNotNull() & x.rlike(IDENTIFIER) & ~F.array_contains(kw, x))
    return F.array_sort(F.array_distinct(kept))


def with_flags(
    audit: DataFrame,
    system_names: Sequence[str] = SYSTEM_NAMES,
    ddl_keywords: Sequence[str] = DDL_KEYWORDS,
) -> DataFrame:
    """Add ``tables``, ``is_dump``, ``is_ddl`` and ``is_recon`` to decoded statements."""
    lowered = F.lower(F.col("query_text"))
    recon = F.lit(False)
    for name in system_names:
        recon = recon | lowered.contains(name)
    return shared(audit.select(
        "*",
        referenced_tables(F.col("query_text")).alias("tables"),
        (lowered.contains("select *") & ~lowered.contains("where")).alias("is_dump"),
        F.col("query_type").isin(*ddl_keywords).alias("is_ddl"),
        recon.alias("is_recon"),
    ))


def classify_queries(flagged: DataFrame) -> DataFrame:
    return flagged.select("partition", "offset", "user_db", "query_type", "is_dump", "is_ddl", "is_recon")


def audit_trail(flagged: DataFrame) -> DataFrame:
    """Who ran what on which table, from where and when: one row per statement and table it names.

    A statement that names no table has one row without a table.
    """
    return flagged.select(
        "user_db", F.col("query_type").alias("action"), F.explode_outer("tables").alias("table_name"), "query_text", "ip_source",
        F.col("ts").alias("created_at"),
    )


def first_uses(flagged: DataFrame, learn_until: dt.datetime) -> DataFrame:
    """Source addresses and tables that an account uses for the first time at or after ``learn_until``.

    Uses count by event time, so records that arrive late are still learned from.
    ``known_account`` tells a changed account from one that is new itself.
    """
    seen = F.concat(
        F.array(F.struct(F.lit("account").alias("kind"), F.lit("").alias("value"))),
        F.when(F.col("ip_source") != "", F.array(F.struct(F.lit("ip").alias("kind"), F.col("ip_source").alias("value")))).otherwise(F.array()),
        F.transform("tables", lambda t: F.struct(F.lit("table").alias("kind"), t.alias("value"))),
    )
    uses = flagged.select("user_db", "ts", F.inline(seen)).groupBy("user_db", "kind", "value")
    uses = uses.agg(F.min("ts").alias("first_ts"), F.count("*").alias("statements"))
    start = F.lit(learn_until)
    accounts = uses.where("kind = 'account'").select("user_db", (F.col("first_ts") < start).alias("known_account"))
    return uses.where((F.col("kind") != "account") & (F.col("first_ts") >= start)).join(accounts, "user_db")


def _sensitive(tables: Column, sensitive: Sequence[str]) -> Column:
    return F.array_sort(F.array_intersect(tables, F.array(*[F.lit(t) for t in sensitive])))


def db_activity_facts(flagged: DataFrame, sensitive: Sequence[str] = SENSITIVE_TABLES, size: str = WINDOW) -> DataFrame:
    """Per (window, user) facts from one aggregation of the statements.

    ``user`` facts count statements and sum rows returned; ``table`` facts
    list the distinct referenced tables, with a flag for sensitive ones.
    """
    dims = F.concat(
        F.array(F.struct(F.lit("user").alias("kind"), F.lit(None).cast("string").alias("item"))),
        F.transform("tables", lambda t: F.struct(F.lit("table").alias("kind"), t.alias("item"))),
    )
    exploded = flagged.select(
        tumbling(F.col("ts"), size).alias("window"), "user_db", "rows_returned", F.explode(dims).alias("d")
    )
    facts = exploded.groupBy("window", "user_db", F.col("d.kind").alias("kind"), F.col("d.item").alias("item")).agg(
        F.count(F.lit(1)).alias("n"), F.try_sum("rows_returned").alias("rows")
    )
    return shared(
        facts.select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "user_db",
            "kind",
            "item",
            "n",
            F.coalesce("rows", F.lit(MOST)).alias("rows"),
            F.col("item").isin(*sensitive).alias("sensitive"),
        )
    )


def activity_from_facts(facts: DataFrame) -> DataFrame:
    """Per (window, user): queries, rows, tables, sensitive tables, window totals."""
    is_user = F.col("kind") == "user"
    is_table = F.col("kind") == "table"
    per_user = facts.groupBy("window_start", "window_end", "user_db").agg(
        F.sum(F.when(is_user, F.col("n"))).cast("long").alias("queries"),
        F.coalesce(F.sum(F.when(is_user, F.col("rows"))), F.lit(0)).cast("long").alias("rows"),
        F.array_sort(F.collect_list(F.when(is_table, F.col("item")))).alias("tables"),
        F.array_sort(F.collect_list(F.when(is_table & F.col("sensitive"), F.col("item")))).alias("sensitive_tables"),
    )
    per_window = Window.partitionBy("window_start")
    return per_user.select(
        "*",
        F.sum("queries").over(per_window).cast("long").alias("window_queries"),
        F.count(F.lit(1)).over(per_window).cast("long").alias("window_users"),
    )


def db_user_activity(flagged: DataFrame, size: str = WINDOW) -> DataFrame:
    """Statements, rows returned and tables per (window, user), with window totals."""
    activity = activity_from_facts(db_activity_facts(flagged, size=size))
    return activity.select(
        "window_start", "window_end", "user_db", "queries", "rows", "tables", "window_queries", "window_users"
    )


def _alerts(df: DataFrame, **cols: Column) -> DataFrame:
    out = {
        "tables": F.lit(None).cast("array<string>"),
        "query": F.lit(None).cast("string"),
        "count": F.lit(None).cast("long"),
        "rows": F.lit(None).cast("long"),
    }
    out.update(cols)
    return df.select(
        "window_start",
        "window_end",
        out["severity"].alias("severity"),
        out["rule"].alias("rule"),
        out["description"].alias("description"),
        F.col("user_db"),
        out["tables"].cast("array<string>").alias("tables"),
        out["query"].cast("string").alias("query"),
        out["count"].cast("long").alias("count"),
        out["rows"].cast("long").alias("rows"),
        "partition",
        "offset",
    )


def _statement_windows(flagged: DataFrame, size: str) -> DataFrame:
    w = tumbling(F.col("ts"), size)
    return flagged.select("*", w.start.alias("window_start"), w.end.alias("window_end"))


def full_reads(flagged: DataFrame, sensitive: Sequence[str] = SENSITIVE_TABLES) -> DataFrame:
    """Statements that read a sensitive table in full, with those tables as ``hit_tables``."""
    hits = flagged.withColumn("hit_tables", _sensitive(F.col("tables"), sensitive))
    return hits.where(F.col("is_dump") & (F.size("hit_tables") > 0))


def table_dump(flagged: DataFrame, sensitive: Sequence[str] = SENSITIVE_TABLES, size: str = WINDOW) -> DataFrame:
    """CRITICAL per full read of a sensitive table; admins are not exempt."""
    return _alerts(
        full_reads(_statement_windows(flagged, size), sensitive),
        severity=F.lit("CRITICAL"),
        rule=F.lit("TABLE_DUMP"),
        description=F.concat(F.lit("full read of sensitive tables: "), F.array_join("hit_tables", ", ")),
        tables=F.col("hit_tables"),
        query=F.substring("query_text", 1, QUERY_PREFIX),
    )


def unauthorized_ddl(flagged: DataFrame, admins: Sequence[str] = ADMIN_ACCOUNTS, size: str = WINDOW) -> DataFrame:
    """CRITICAL per schema or rights change by a non-admin account."""
    hits = _statement_windows(flagged, size).where(F.col("is_ddl") & ~F.col("user_db").isin(*admins))
    return _alerts(
        hits,
        severity=F.lit("CRITICAL"),
        rule=F.lit("UNAUTHORIZED_DDL"),
        description=F.concat(F.lit("schema or rights change by non-admin "), F.col("user_db")),
        query=F.substring("query_text", 1, QUERY_PREFIX),
    )


def db_recon(flagged: DataFrame, admins: Sequence[str] = ADMIN_ACCOUNTS, size: str = WINDOW) -> DataFrame:
    """HIGH per system catalog probe by a non-admin account."""
    hits = _statement_windows(flagged, size).where(F.col("is_recon") & ~F.col("user_db").isin(*admins))
    return _alerts(
        hits,
        severity=F.lit("HIGH"),
        rule=F.lit("DB_RECON"),
        description=F.concat(F.lit("system catalog probe by "), F.col("user_db")),
        query=F.substring("query_text", 1, QUERY_PREFIX),
    )


def _window_alerts(activity: DataFrame, **cols: Column) -> DataFrame:
    return _alerts(
        activity.withColumn("partition", F.lit(None).cast("int")).withColumn("offset", F.lit(None).cast("long")),
        **cols,
    ).drop("partition", "offset")


def high_query_volume_from_activity(activity: DataFrame, limit: int = QUERY_LIMIT) -> DataFrame:
    hits = activity.where(F.col("queries") > limit)
    return _window_alerts(
        hits,
        severity=F.lit("HIGH"),
        rule=F.lit("HIGH_QUERY_VOLUME"),
        description=F.format_string("%s sent %d statements in one window (limit %d)", F.col("user_db"), F.col("queries"), F.lit(limit)),
        count=F.col("queries"),
    )


def high_rows_returned_from_activity(activity: DataFrame, limit: int = ROWS_LIMIT) -> DataFrame:
    hits = activity.where(F.col("rows") > limit)
    return _window_alerts(
        hits,
        severity=F.lit("HIGH"),
        rule=F.lit("HIGH_ROWS_RETURNED"),
        description=F.format_string("%s read %d rows in one window (limit %d)", F.col("user_db"), F.col("rows"), F.lit(limit)),
        rows=F.col("rows"),
    )


def multi_table_access_from_activity(activity: DataFrame, min_tables: int = MIN_TABLES) -> DataFrame:
    hits = activity.where(F.size("sensitive_tables") >= min_tables)
    return _window_alerts(
        hits,
        severity=F.lit("MEDIUM"),
        rule=F.lit("MULTI_TABLE_ACCESS"),
        description=F.concat(
            F.col("user_db"), F.lit(" touched sensitive tables: "), F.array_join("sensitive_tables", ", ")
        ),
        tables=F.col("sensitive_tables"),
    )


def _findings(sensitive: Sequence[str], admins: Sequence[str]) -> Column:
    """What the three per-statement rules say of a statement: severity, rule, description and tables of each alert."""
    hit = _sensitive(F.col("tables"), sensitive)
    admin = F.col("user_db").isin(*admins)
    nul = F.lit(None).cast("array<string>")

    def alert(severity: str, rule: str, description: Column, tables: Column) -> Column:
        return F.struct(
            F.lit(severity).alias("severity"), F.lit(rule).alias("rule"), description.alias("description"),
            tables.alias("tables"),
        )

    candidates = F.array(
        F.when(
            F.col("is_dump") & (F.size(hit) > 0),
            alert("CRITICAL", "TABLE_DUMP", F.concat(F.lit("full read of sensitive tables: "), F.array_join(hit, ", ")), hit),
        ),
        F.when(
            F.col("is_ddl") & ~admin,
            alert("CRITICAL", "UNAUTHORIZED_DDL", F.concat(F.lit("schema or rights change by non-admin "), F.col("user_db")), nul),
        ),
        F.when(
            F.col("is_recon") & ~admin,
            alert("HIGH", "DB_RECON", F.concat(F.lit("system catalog probe by "), F.col("user_db")), nul),
        ),
    )
    return F.filter(candidates, lambda x: x.isNotNull())


def statement_alerts(
    flagged: DataFrame,
    sensitive: Sequence[str] = SENSITIVE_TABLES,
    admins: Sequence[str] = ADMIN_ACCOUNTS,
    size: str = WINDOW,
) -> DataFrame:
    """The three per-statement rules in one pass: each statement yields up to three alerts."""
    query = F.substring("query_text", 1, QUERY_PREFIX)
    w = tumbling(F.col("ts"), size)
    exploded = flagged.select(
        w.start.alias("window_start"), w.end.alias("window_end"), "user_db", query.alias("query"), "partition", "offset",
        F.explode(_findings(sensitive, admins)).alias("a"),
    )
    return exploded.select(
        "window_start", "window_end", F.col("a.severity").alias("severity"), F.col("a.rule").alias("rule"),
        F.col("a.description").alias("description"), "user_db", F.col("a.tables").alias("tables"), "query",
        F.lit(None).cast("long").alias("count"), F.lit(None).cast("long").alias("rows"), "partition", "offset",
    )


def db_alerts(
    flagged: DataFrame,
    sensitive: Sequence[str] = SENSITIVE_TABLES,
    admins: Sequence[str] = ADMIN_ACCOUNTS,
    query_limit: int = QUERY_LIMIT,
    rows_limit: int = ROWS_LIMIT,
    min_tables: int = MIN_TABLES,
    size: str = WINDOW,
) -> DataFrame:
    """The union of the six database rules.

    The three per-statement rules are one projection over the statements; the
    three per-window rules read one shared per-(window, user) aggregation.
    """
    activity = activity_from_facts(db_activity_facts(flagged, sensitive, size))
    per_window = [
        high_query_volume_from_activity(activity, query_limit),
        high_rows_returned_from_activity(activity, rows_limit),
        multi_table_access_from_activity(activity, min_tables),
    ]
    out = statement_alerts(flagged, sensitive, admins, size).select(*ALERT_COLUMNS)
    for part in per_window:
        out = out.unionByName(part.select(*ALERT_COLUMNS))
    return out


def db_user_day_profile(
    flagged: DataFrame, alerts: DataFrame, sensitive: Sequence[str] = SENSITIVE_TABLES
) -> DataFrame:
    """Per (UTC day, user): statements, rows, sensitive tables and alerts per rule."""
    day = F.to_date(F.col("ts"))
    dims = F.concat(
        F.array(F.lit(None).cast("string")),
        F.transform(_sensitive(F.col("tables"), sensitive), lambda t: t),
    )
    exploded = flagged.select(day.alias("day"), "user_db", "rows_returned", F.explode(dims).alias("table"))
    usage = exploded.groupBy("day", "user_db", "table").agg(
        F.count(F.lit(1)).alias("n"), total("rows_returned").alias("rows")
    )
    profile = usage.groupBy("day", "user_db").agg(
        F.sum(F.when(F.col("table").isNull(), F.col("n"))).cast("long").alias("statements"),
        F.coalesce(F.sum(F.when(F.col("table").isNull(), F.col("rows"))), F.lit(0)).cast("long").alias("rows"),
        F.array_sort(F.collect_list("table")).alias("sensitive_tables"),
    )
    per_rule = alerts.groupBy(F.to_date("window_start").alias("day"), "user_db", "rule").agg(
        F.count(F.lit(1)).alias("n")
    )
    rule_maps = per_rule.groupBy("day", "user_db").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("rule", "n")))).alias("alerts")
    )
    joined = profile.join(rule_maps, ["day", "user_db"], "left")
    return joined.select(
        "day",
        "user_db",
        "statements",
        "rows",
        "sensitive_tables",
        F.coalesce(F.col("alerts"), F.create_map().cast("map<string,bigint>")).alias("alerts"),
    )


def detection_by_scenario(
    flagged: DataFrame, sensitive: Sequence[str] = SENSITIVE_TABLES, admins: Sequence[str] = ADMIN_ACCOUNTS, size: str = WINDOW
) -> DataFrame:
    """Which share of each scenario's statements every database rule catches, and any of them.

    Statements carry the ``scenario`` that their source gave them. A rule over a user's
    window catches all of that user's statements in it. Statements are counted per
    window, user and rules first, so only counts meet the windows' alerts.
    """
    window = tumbling(F.col("ts"), size).start.alias("window_start")
    found = F.transform(_findings(sensitive, admins), lambda a: a["rule"]).alias("found")
    counted = flagged.select("scenario", "user_db", window, found).groupBy("scenario", "user_db", "window_start", "found").agg(F.count("*").alias("n"))
    activity = activity_from_facts(db_activity_facts(flagged, sensitive, size))
    per_window = {
        "HIGH_QUERY_VOLUME": high_query_volume_from_activity(activity),
        "HIGH_ROWS_RETURNED": high_rows_returned_from_activity(activity),
        "MULTI_TABLE_ACCESS": multi_table_access_from_activity(activity),
    }
    alerts = None
    for part in per_window.values():
        part = part.select("window_start", "user_db", "rule")
        alerts = part if alerts is None else alerts.unionByName(part)
    alerts = alerts.groupBy("window_start", "user_db").agg(F.collect_set("rule").alias("window_rules"))
    caught = F.concat("found", F.coalesce("window_rules", F.array().cast("array<string>")))
    rows = counted.join(alerts, ["window_start", "user_db"], "left").select("scenario", "user_db", "n", caught.alias("caught"))

    rules = ["TABLE_DUMP", "UNAUTHORIZED_DDL", "DB_RECON", *per_window, "ANY"]
    hit = {rule: F.size("caught") > 0 if rule == "ANY" else F.array_contains("caught", rule) for rule in rules}
    users = rows.groupBy("scenario", "user_db").agg(F.sum("n").alias("n"), *[F.sum(F.when(hit[rule], F.col("n")).otherwise(0)).alias(rule) for rule in rules])
    scenarios = users.groupBy("scenario").agg(
        F.sum("n").alias("statements"),
        F.array(*[
            F.struct(F.lit(rule).alias("rule"), F.sum(rule).alias("caught"), F.count_if(F.col(rule) > 0).alias("users")) for rule in rules
        ]).alias("by_rule"),
    )
    return scenarios.select("scenario", "statements", F.inline("by_rule")).select(
        "scenario", "rule", "statements", "caught", "users", (F.col("caught") / F.col("statements")).alias("caught_share")
    )

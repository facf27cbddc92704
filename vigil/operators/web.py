"""Web traffic: request flags, 10-second window statistics and detection rules.

Every window operator works on decoded web records (``ts, ip, method, path,
status, bytes, ua``). The one-pass forms (``web_window_facts``,
``web_detection_facts``) aggregate each record once into small per-window
facts, which is the only step that touches raw rows; the statistics row and
the alerts are assembled from those facts. The facts step is also the
stateful part of the streaming jobs, and the assembly runs on the closed
windows of each micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.frames import shared
from vigil.functions.numbers import MOST, int_div, ratio_half_up, total
from vigil.functions.time import tumbling

# Probe paths matched exactly and case-sensitively.
SUSPICIOUS_PATHS = (
    "/.env", "/etc/passwd", "/wp-admin/", "/admin/", "/phpmyadmin/", "/.git/config",
    "/config.php", "/backup.sql", "/wp-login.php", "/login",
)

# Offensive tools, matched as substrings of the lower-cased user agent, in this order.
OFFENSIVE_AGENTS = ("sqlmap", "nikto", "masscan", "zgrab", "nmap", "dirbuster", "gobuster", "wfuzz")

WINDOW = "10 seconds"
REQUEST_LIMIT = 50
LIMIT_5XX = 0.20
LIMIT_4XX = 0.30
TOP_PATHS = 5

ALERT_COLUMNS = [
    "window_start", "window_end", "severity", "rule", "description", "ip", "count", "rate", "paths",
    "user_agents",
]


def matched_agent(ua: Column, agents: Sequence[str] = OFFENSIVE_AGENTS) -> Column:
    """The first listed tool the lower-cased user agent contains, else null."""
    lowered = F.lower(ua)
    out = None
    for agent in agents:
        cond = lowered.contains(agent)
        out = F.when(cond, F.lit(agent)) if out is None else out.when(cond, F.lit(agent))
    return out if out is not None else F.lit(None).cast("string")


def is_bad_agent(ua: Column, agents: Sequence[str] = OFFENSIVE_AGENTS) -> Column:
    lowered = F.lower(ua)
    cond = F.lit(False)
    for agent in agents:
        cond = cond | lowered.contains(agent)
    return cond


def is_suspicious_path(path: Column, paths: Sequence[str] = SUSPICIOUS_PATHS) -> Column:
    return path.isin(*paths)


def flag_requests(
    web: DataFrame, paths: Sequence[str] = SUSPICIOUS_PATHS, agents: Sequence[str] = OFFENSIVE_AGENTS
) -> DataFrame:
    """Mark requests to a listed probe path or from a listed offensive tool."""
    return web.select(
        "partition",
        "offset",
        "ip",
        "path",
        "ua",
        is_suspicious_path(F.col("path"), paths).alias("suspicious_path"),
        is_bad_agent(F.col("ua"), agents).alias("bad_agent"),
        matched_agent(F.col("ua"), agents).alias("matched_agent"),
    )


def status_class(status: Column) -> Column:
    """``Nxx`` where N is status div 100."""
    return F.concat(int_div(status.cast("long"), F.lit(100)).cast("string"), F.lit("xx"))


def _windowed(web: DataFrame, size: str) -> DataFrame:
    return web.withColumn("window", tumbling(F.col("ts"), size))


def _bounds() -> list[Column]:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


# ---------------------------------------------------------------- statistics


def web_window_totals(web: DataFrame, size: str = WINDOW) -> DataFrame:
    """Requests, exact distinct IPs and bytes per window.

    Counted per (window, ip) first, so a flood IP is combined map-side before
    the shuffle instead of being carried as a distinct set.
    """
    per_ip = _windowed(web, size).groupBy("window", "ip").agg(
        F.count(F.lit(1)).alias("n"), total("bytes").alias("b")
    )
    return per_ip.groupBy("window").agg(
        F.sum("n").alias("requests_total"),
        F.count(F.lit(1)).alias("unique_ips"),
        total("b").alias("bytes_total"),
    ).select(*_bounds(), "requests_total", "unique_ips", "bytes_total")


def status_class_counts(web: DataFrame, size: str = WINDOW) -> DataFrame:
    """Requests per status class per window; a class sums all of its codes."""
    return (
        _windowed(web, size)
        .groupBy(F.col("window.start").alias("window_start"), status_class(F.col("status")).alias("status_class"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def method_counts(web: DataFrame, size: str = WINDOW) -> DataFrame:
    """Requests per method, as sent, per window."""
    return (
        _windowed(web, size)
        .groupBy(F.col("window.start").alias("window_start"), "method")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def _rank_within(df: DataFrame, part: str, order: list[Column], k: int | None) -> DataFrame:
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(part).orderBy(*order)))
    return ranked.where(F.col("rank") <= k) if k is not None else ranked


def top_paths_per_window(web: DataFrame, k: int | None = TOP_PATHS, size: str = WINDOW) -> DataFrame:
    """The k most requested paths of each window, ties by path; rank from 1.

    ``k=None`` ranks every path. The rank filter becomes a group limit that
    runs before the shuffle, so only k rows per window and partition move.
    """
    counts = (
        _windowed(web, size)
        .groupBy(F.col("window.start").alias("window_start"), "path")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = _rank_within(counts, "window_start", [F.col("count").desc(), F.col("path").asc()], k)
    return ranked.select("window_start", F.col("rank").cast("int"), "path", "count")


def suspicious_ips_per_window(web: DataFrame, limit: int = REQUEST_LIMIT, size: str = WINDOW) -> DataFrame:
    """IPs with more than ``limit`` requests in each window, sorted; empty if none."""
    per_ip = _windowed(web, size).groupBy("window", "ip").agg(F.count(F.lit(1)).alias("n"))
    return per_ip.groupBy(F.col("window.start").alias("window_start")).agg(
        F.array_sort(F.collect_list(F.when(F.col("n") > limit, F.col("ip")))).alias("suspicious_ips")
    )


def web_window_facts(web: DataFrame, size: str = WINDOW) -> DataFrame:
    """Per-window facts for the statistics row, from one aggregation of the records.

    Each record contributes one fact per dimension: its ip (with bytes), its
    status class, its method and its path. Facts are (window_start,
    window_end, kind, key, n, bytes).
    """
    dims = F.array(
        F.struct(F.lit("ip").alias("kind"), F.col("ip").alias("key"), F.col("bytes").alias("b")),
        F.struct(F.lit("class").alias("kind"), status_class(F.col("status")).alias("key"), F.lit(0).cast("long").alias("b")),
        F.struct(F.lit("method").alias("kind"), F.col("method").alias("key"), F.lit(0).cast("long").alias("b")),
        F.struct(F.lit("path").alias("kind"), F.col("path").alias("key"), F.lit(0).cast("long").alias("b")),
    )
    exploded = _windowed(web, size).select("window", F.explode(dims).alias("d"))
    return shared(
        exploded.groupBy("window", F.col("d.kind").alias("kind"), F.col("d.key").alias("key"))
        .agg(F.count(F.lit(1)).alias("n"), F.try_sum("d.b").alias("bytes"))
        .select(*_bounds(), "kind", "key", "n", F.coalesce("bytes", F.lit(MOST)).alias("bytes"))
    )


def _entries_map(kind: str) -> Column:
    entries = F.collect_list(F.when(F.col("kind") == kind, F.struct(F.col("key"), F.col("n"))))
    return F.map_from_entries(F.array_sort(entries))


def web_stats_from_facts(facts: DataFrame, limit: int = REQUEST_LIMIT, top: int = TOP_PATHS) -> DataFrame:
    """Assemble one statistics row per window from ``web_window_facts``."""
    paths = facts.where(F.col("kind") == "path")
    top_paths = _rank_within(paths, "window_start", [F.col("n").desc(), F.col("key").asc()], top).select(
        "window_start", "window_end", F.lit("top").alias("kind"), "key", "n", "bytes"
    )
    rows = facts.where(F.col("kind") != "path").unionByName(top_paths)
    is_ip = F.col("kind") == "ip"
    return rows.groupBy("window_start", "window_end").agg(
        F.sum(F.when(is_ip, F.col("n"))).alias("requests_total"),
        F.count_if(is_ip).alias("unique_ips"),
        F.coalesce(total(F.when(is_ip, F.col("bytes"))), F.lit(0)).alias("bytes_total"),
        _entries_map("class").alias("status_classes"),
        _entries_map("top").alias("top_paths"),
        _entries_map("method").alias("methods"),
        F.array_sort(F.collect_list(F.when(is_ip & (F.col("n") > limit), F.col("key")))).alias("suspicious_ips"),
    )


def web_window_stats(
    web: DataFrame, limit: int = REQUEST_LIMIT, top: int = TOP_PATHS, size: str = WINDOW
) -> DataFrame:
    """One traffic statistics row per window.

    requests_total, unique_ips, bytes_total, status_classes (summed per
    class), top_paths (the ``top`` most requested, ties by path), methods and
    suspicious_ips (more than ``limit`` requests, sorted).
    """
    return web_stats_from_facts(web_window_facts(web, size), limit, top)


# --------------------------------------------------------------- detection


def web_detection_facts(
    web: DataFrame,
    paths: Sequence[str] = SUSPICIOUS_PATHS,
    agents: Sequence[str] = OFFENSIVE_AGENTS,
    size: str = WINDOW,
) -> DataFrame:
    """Per-window facts for the five web rules, from one aggregation of the records.

    Facts are (window_start, window_end, kind, ip, item, n, n4xx, n5xx):
    ``ip`` facts count each IP's requests and its 4xx and 5xx responses;
    ``path`` facts list probe-path hits per IP; ``agent`` facts list the
    offensive user agents seen.
    """
    status = F.col("status")
    is4 = (status >= 400) & (status <= 499)
    is5 = (status >= 500) & (status <= 599)
    nul = F.lit(None).cast("string")
    dims = F.filter(
        F.array(
            F.struct(F.lit("ip").alias("kind"), F.col("ip").alias("ip"), nul.alias("item")),
            F.when(
                is_suspicious_path(F.col("path"), paths),
                F.struct(F.lit("path").alias("kind"), F.col("ip").alias("ip"), F.col("path").alias("item")),
            ),
            F.when(
                is_bad_agent(F.col("ua"), agents),
                F.struct(F.lit("agent").alias("kind"), nul.alias("ip"), F.col("ua").alias("item")),
            ),
        ),
        lambda x: x.isNotNull(),
    )
    exploded = _windowed(web, size).select(
        "window", F.explode(dims).alias("d"), is4.cast("long").alias("c4"), is5.cast("long").alias("c5")
    )
    facts = exploded.groupBy(
        "window", F.col("d.kind").alias("kind"), F.col("d.ip").alias("ip"), F.col("d.item").alias("item")
    ).agg(
        F.count(F.lit(1)).alias("n"), F.sum("c4").alias("n4xx"), F.sum("c5").alias("n5xx")
    )
    return shared(facts.select(*_bounds(), "kind", "ip", "item", "n", "n4xx", "n5xx"))


def _alert_frame(df: DataFrame, **cols: Column) -> DataFrame:
    defaults = {
        "ip": F.lit(None).cast("string"),
        "count": F.lit(None).cast("long"),
        "rate": F.lit(None).cast("double"),
        "paths": F.lit(None).cast("array<string>"),
        "user_agents": F.lit(None).cast("array<string>"),
    }
    defaults.update(cols)
    return df.select(
        "window_start",
        "window_end",
        defaults["severity"].alias("severity"),
        defaults["rule"].alias("rule"),
        defaults["description"].alias("description"),
        defaults["ip"].cast("string").alias("ip"),
        defaults["count"].cast("long").alias("count"),
        defaults["rate"].cast("double").alias("rate"),
        defaults["paths"].cast("array<string>").alias("paths"),
        defaults["user_agents"].cast("array<string>").alias("user_agents"),
    )


def _window_rates(facts: DataFrame) -> DataFrame:
    ip = facts.where(F.col("kind") == "ip")
    return ip.groupBy("window_start", "window_end").agg(
        F.sum("n").alias("total"), F.sum("n4xx").alias("n4xx"), F.sum("n5xx").alias("n5xx")
    )


def _above(count: Column, total: Column, limit: float) -> Column:
    # Exact test count / total > limit, in decimals rather than floats.
    return count.cast("decimal(20,0)") > F.lit(str(limit)).cast("decimal(12,6)") * total.cast("decimal(20,0)")


def high_request_rate_from_facts(facts: DataFrame, limit: int = REQUEST_LIMIT) -> DataFrame:
    hits = facts.where((F.col("kind") == "ip") & (F.col("n") > limit))
    return _alert_frame(
        hits,
        severity=F.lit("CRITICAL"),
        rule=F.lit("HIGH_REQUEST_RATE"),
        description=F.format_string("%s sent %d requests in one window (limit %d)", F.col("ip"), F.col("n"), F.lit(limit)),
        ip=F.col("ip"),
        count=F.col("n"),
    )


def _rate_alert(
    facts: DataFrame, column: str, limit: float, severity: str, rule: str, label: str, per_ip: bool
) -> DataFrame:
    rates = _window_rates(facts)
    firing = rates.where(_above(F.col(column), F.col("total"), limit)).withColumn(
        "rate", ratio_half_up(F.col(column), F.col("total"), 3)
    )
    description = F.format_string(
        "%s responses: %d of %d requests, above %s", F.lit(label), F.col(column), F.col("total"), F.lit(str(limit))
    )
    if per_ip:
        ips = facts.where((F.col("kind") == "ip") & (F.col(column) > 0)).select("window_start", "ip")
        firing = firing.join(ips, "window_start")
        ip_col = F.col("ip")
    else:
        ip_col = F.lit(None).cast("string")
    return _alert_frame(
        firing,
        severity=F.lit(severity),
        rule=F.lit(rule),
        description=description,
        ip=ip_col,
        count=F.col(column),
        rate=F.col("rate"),
    )


def high_5xx_rate_from_facts(facts: DataFrame, limit: float = LIMIT_5XX, per_ip: bool = False) -> DataFrame:
    return _rate_alert(facts, "n5xx", limit, "HIGH", "HIGH_5XX_RATE", "5xx", per_ip)


def high_4xx_rate_from_facts(facts: DataFrame, limit: float = LIMIT_4XX) -> DataFrame:
    return _rate_alert(facts, "n4xx", limit, "MEDIUM", "HIGH_4XX_RATE", "4xx", False)


def suspicious_path_from_facts(facts: DataFrame, per_ip: bool = False) -> DataFrame:
    hits = facts.where(F.col("kind") == "path")
    keys = ["window_start", "window_end"] + (["ip"] if per_ip else [])
    grouped = hits.groupBy(*keys).agg(F.array_sort(F.collect_set("item")).alias("paths"))
    return _alert_frame(
        grouped,
        severity=F.lit("HIGH"),
        rule=F.lit("SUSPICIOUS_PATH"),
        description=F.concat(F.lit("probe paths requested: "), F.array_join("paths", ", ")),
        ip=F.col("ip") if per_ip else F.lit(None).cast("string"),
        paths=F.col("paths"),
    )


def malicious_user_agent_from_facts(facts: DataFrame) -> DataFrame:
    hits = facts.where(F.col("kind") == "agent")
    grouped = hits.groupBy("window_start", "window_end").agg(
        F.array_sort(F.collect_set("item")).alias("user_agents")
    )
    return _alert_frame(
        grouped,
        severity=F.lit("MEDIUM"),
        rule=F.lit("MALICIOUS_USER_AGENT"),
        description=F.concat(F.lit("offensive user agents: "), F.array_join("user_agents", ", ")),
        user_agents=F.col("user_agents"),
    )


def web_alerts_from_facts(
    facts: DataFrame,
    request_limit: int = REQUEST_LIMIT,
    limit_5xx: float = LIMIT_5XX,
    limit_4xx: float = LIMIT_4XX,
    per_ip: bool = False,
) -> DataFrame:
    """The union of the five web rules over ``web_detection_facts``."""
    parts = [
        high_request_rate_from_facts(facts, request_limit),
        high_5xx_rate_from_facts(facts, limit_5xx, per_ip),
        suspicious_path_from_facts(facts, per_ip),
        malicious_user_agent_from_facts(facts),
        high_4xx_rate_from_facts(facts, limit_4xx),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def web_alerts(
    web: DataFrame,
    paths: Sequence[str] = SUSPICIOUS_PATHS,
    agents: Sequence[str] = OFFENSIVE_AGENTS,
    request_limit: int = REQUEST_LIMIT,
    limit_5xx: float = LIMIT_5XX,
    limit_4xx: float = LIMIT_4XX,
    per_ip: bool = False,
    size: str = WINDOW,
) -> DataFrame:
    """All web alerts of each window, from one aggregation of the records."""
    facts = web_detection_facts(web, paths, agents, size)
    return web_alerts_from_facts(facts, request_limit, limit_5xx, limit_4xx, per_ip)


def high_request_rate(web: DataFrame, limit: int = REQUEST_LIMIT, size: str = WINDOW) -> DataFrame:
    """CRITICAL per (window, ip) with more than ``limit`` requests."""
    alerts = high_request_rate_from_facts(web_detection_facts(web, size=size), limit)
    return alerts.select("window_start", "window_end", "severity", "rule", "description", "ip", "count")


def high_5xx_rate(web: DataFrame, limit: float = LIMIT_5XX, per_ip: bool = False, size: str = WINDOW) -> DataFrame:
    """HIGH per window whose share of 500-599 responses is above ``limit``."""
    alerts = high_5xx_rate_from_facts(web_detection_facts(web, size=size), limit, per_ip)
    return alerts.select("window_start", "window_end", "severity", "rule", "description", "ip", "count", "rate")


def high_4xx_rate(web: DataFrame, limit: float = LIMIT_4XX, size: str = WINDOW) -> DataFrame:
    """MEDIUM per window whose share of 400-499 responses is above ``limit``."""
    alerts = high_4xx_rate_from_facts(web_detection_facts(web, size=size), limit)
    return alerts.select("window_start", "window_end", "severity", "rule", "description", "count", "rate")


def suspicious_path_alerts(
    web: DataFrame, paths: Sequence[str] = SUSPICIOUS_PATHS, per_ip: bool = False, size: str = WINDOW
) -> DataFrame:
    """HIGH per window (or window and IP) with a probe-path hit; lists the paths."""
    alerts = suspicious_path_from_facts(web_detection_facts(web, paths=paths, size=size), per_ip)
    return alerts.select("window_start", "window_end", "severity", "rule", "description", "ip", "paths")


def malicious_user_agent(web: DataFrame, agents: Sequence[str] = OFFENSIVE_AGENTS, size: str = WINDOW) -> DataFrame:
    """MEDIUM per window with an offensive user agent; lists the agents."""
    alerts = malicious_user_agent_from_facts(web_detection_facts(web, agents=agents, size=size))
    return alerts.select("window_start", "window_end", "severity", "rule", "description", "user_agents")

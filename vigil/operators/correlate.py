"""Correlation of stored events into incidents.

Ticks T fall on whole minutes; each rule looks back over [T - L, T). Every
event is assigned to the look-backs that contain it (a sliding window of
length L every minute), so a rule is a grouped aggregate per tick (and per IP
where it has one) instead of a range join. Evidence, the earliest qualifying
events, is taken with a bounded per-group limit, so a flood never has to be
collected into one row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.ranking import first_n_per_group
from vigil.functions.time import sliding
from vigil.operators.normalize import EVIDENCE_FIELDS

EVERY = "1 minute"

CONTEXT_FIELDS = [
    ("ip", "string"), ("recon_ips", "array<string>"), ("security_rules", "array<string>"),
    ("db_rules", "array<string>"), ("rules", "array<string>"), ("hosts", "array<string>"),
    ("recon_count", "bigint"), ("db_dump_count", "bigint"), ("security_count", "bigint"),
    ("db_count", "bigint"), ("event_count", "bigint"), ("host_count", "bigint"),
]

HIGH_OR_CRITICAL = ("HIGH", "CRITICAL")


def _ticks(events: DataFrame, lookback: str) -> DataFrame:
    return events.withColumn("tick", sliding(F.col("ts"), lookback, EVERY).end)


def _evidence_order() -> list[Column]:
    return [F.col(c).asc() for c in EVIDENCE_FIELDS]


def evidence(ticked: DataFrame, keys: list[str], side: Column, n: int) -> DataFrame:
    """Per group of ``keys``: the earliest ``n`` events of each side, sides in order.

    ``side`` numbers the sides (0 first); ties in time are broken by the other
    event fields.
    """
    sided = ticked.withColumn("_side", side).where(F.col("_side").isNotNull())
    firsts = first_n_per_group(sided, keys + ["_side"], _evidence_order(), n, "_rn")
    entry = F.struct(F.col("_side"), F.col("_rn"), F.struct(*[F.col(c) for c in EVIDENCE_FIELDS]).alias("e"))
    grouped = firsts.groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias("_ev"))
    return grouped.select(*keys, F.transform("_ev", lambda x: x["e"]).alias("evidence"))


def _first_distinct(ticked: DataFrame, keys: list[str], value: Column, n: int, name: str) -> DataFrame:
    values = ticked.select(*keys, value.alias("_v")).where(F.col("_v").isNotNull()).distinct()
    firsts = first_n_per_group(values, keys, [F.col("_v").asc()], n, "_rn")
    return firsts.groupBy(*keys).agg(F.array_sort(F.collect_list("_v")).alias(name))


def recon_to_exfil(events: DataFrame, lookback: str = "5 minutes", ips: int = 5, n: int = 3) -> DataFrame:
    """CRITICAL RECON_TO_EXFIL when web probing with an IP and a sensitive table dump share a look-back."""
    is_recon = (F.col("source_type") == "security") & (F.col("rule") == "SUSPICIOUS_PATH")
    is_dump = (F.col("source_type") == "db") & (F.col("rule") == "TABLE_DUMP")
    with_ip = is_recon & (F.col("ip_source") != "")
    ticked = _ticks(events.where(is_recon | is_dump), lookback)
    counts = ticked.groupBy("tick").agg(
        F.count_if(with_ip).alias("recon_with_ip"),
        F.count_if(is_recon).alias("recon_count"),
        F.count_if(is_dump).alias("db_dump_count"),
    ).where((F.col("recon_with_ip") > 0) & (F.col("db_dump_count") > 0))
    recon_ips = _first_distinct(ticked, ["tick"], F.when(with_ip, F.col("ip_source")), ips, "recon_ips")
    ev = evidence(ticked, ["tick"], F.when(with_ip, F.lit(0)).when(is_dump, F.lit(1)), n)
    joined = counts.join(recon_ips, "tick").join(ev, "tick")
    return joined.select(
        F.col("tick").alias("ts"),
        F.lit("CRITICAL").alias("severity"),
        F.lit("RECON_TO_EXFIL").alias("rule"),
        F.format_string(
            "%d web probes and %d sensitive table dumps within %s", F.col("recon_count"), F.col("db_dump_count"), F.lit(lookback)
        ).alias("description"),
        "recon_ips",
        "recon_count",
        "db_dump_count",
        "evidence",
    )


def multi_source_critical(events: DataFrame, lookback: str = "2 minutes", n: int = 2) -> DataFrame:
    """CRITICAL MULTI_SOURCE_CRITICAL when web and database detections both report CRITICAL alerts."""
    critical = F.col("severity") == "CRITICAL"
    is_sec = F.col("source_type") == "security"
    is_db = F.col("source_type") == "db"
    ticked = _ticks(events.where(critical & (is_sec | is_db)), lookback)
    agg = ticked.groupBy("tick").agg(
        F.array_sort(F.collect_set(F.when(is_sec, F.col("rule")))).alias("security_rules"),
        F.array_sort(F.collect_set(F.when(is_db, F.col("rule")))).alias("db_rules"),
        F.count_if(is_sec).alias("security_count"),
        F.count_if(is_db).alias("db_count"),
    ).where((F.col("security_count") > 0) & (F.col("db_count") > 0))
    ev = evidence(ticked, ["tick"], F.when(is_sec, F.lit(0)).when(is_db, F.lit(1)), n)
    return agg.join(ev, "tick").select(
        F.col("tick").alias("ts"),
        F.lit("CRITICAL").alias("severity"),
        F.lit("MULTI_SOURCE_CRITICAL").alias("rule"),
        F.format_string(
            "critical alerts from web (%d) and database (%d) within %s",
            F.col("security_count"), F.col("db_count"), F.lit(lookback),
        ).alias("description"),
        "security_rules",
        "db_rules",
        "security_count",
        "db_count",
        "evidence",
    )


def sustained_attack(events: DataFrame, lookback: str = "3 minutes", min_rules: int = 3, n: int = 5) -> DataFrame:
    """HIGH SUSTAINED_ATTACK per IP with at least ``min_rules`` distinct HIGH/CRITICAL web rules."""
    qualifying = events.where(
        (F.col("source_type") == "security") & F.col("severity").isin(*HIGH_OR_CRITICAL) & (F.col("ip_source") != "")
    )
    ticked = _ticks(qualifying, lookback).withColumn("ip", F.col("ip_source"))
    agg = ticked.groupBy("tick", "ip").agg(
        F.array_sort(F.collect_set("rule")).alias("rules"), F.count(F.lit(1)).alias("event_count")
    ).where(F.size("rules") >= min_rules)
    ev = evidence(ticked, ["tick", "ip"], F.lit(0), n)
    return agg.join(ev, ["tick", "ip"]).select(
        F.col("tick").alias("ts"),
        F.lit("HIGH").alias("severity"),
        F.lit("SUSTAINED_ATTACK").alias("rule"),
        F.format_string("%s triggered %d web rules within %s", F.col("ip"), F.size("rules"), F.lit(lookback)).alias(
            "description"
        ),
        "ip",
        "rules",
        "event_count",
        "evidence",
    )


def lateral_movement(events: DataFrame, lookback: str = "5 minutes", min_hosts: int = 2, n: int = 5) -> DataFrame:
    """CRITICAL WAZUH_LATERAL_MOVE per IP logging in after failures on ``min_hosts`` or more hosts."""
    qualifying = events.where(
        (F.col("source_type") == "wazuh")
        & (F.col("rule") == "WAZUH_5720")
        & (F.col("ip_source") != "")
        & (F.col("host") != "")
    )
    ticked = _ticks(qualifying, lookback).withColumn("ip", F.col("ip_source"))
    agg = ticked.groupBy("tick", "ip").agg(F.array_sort(F.collect_set("host")).alias("hosts")).withColumn(
        "host_count", F.size("hosts").cast("long")
    ).where(F.col("host_count") >= min_hosts)
    ev = evidence(ticked, ["tick", "ip"], F.lit(0), n)
    return agg.join(ev, ["tick", "ip"]).select(
        F.col("tick").alias("ts"),
        F.lit("CRITICAL").alias("severity"),
        F.lit("WAZUH_LATERAL_MOVE").alias("rule"),
        F.format_string("%s logged in after failures on %d hosts within %s", F.col("ip"), F.col("host_count"), F.lit(lookback)).alias(
            "description"
        ),
        "ip",
        "hosts",
        "host_count",
        "evidence",
    )


def file_integrity_burst(events: DataFrame, lookback: str = "5 minutes", n: int = 4) -> DataFrame:
    """HIGH WAZUH_FIM_CRITICAL per tick with high-severity file changes on a named host."""
    qualifying = events.where(
        (F.col("source_type") == "wazuh")
        & F.col("severity").isin(*HIGH_OR_CRITICAL)
        & F.col("rule").isin("WAZUH_550", "WAZUH_553")
    )
    ticked = _ticks(qualifying, lookback)
    agg = ticked.groupBy("tick").agg(
        F.array_sort(F.collect_set(F.when(F.col("host") != "", F.col("host")))).alias("hosts"),
        F.count(F.lit(1)).alias("event_count"),
    ).where(F.size("hosts") > 0)
    ev = evidence(ticked, ["tick"], F.lit(0), n)
    return agg.join(ev, "tick").select(
        F.col("tick").alias("ts"),
        F.lit("HIGH").alias("severity"),
        F.lit("WAZUH_FIM_CRITICAL").alias("rule"),
        F.format_string("%d file integrity changes on %d hosts within %s", F.col("event_count"), F.size("hosts"), F.lit(lookback)).alias(
            "description"
        ),
        "hosts",
        "event_count",
        "evidence",
    )


def _incident(df: DataFrame) -> DataFrame:
    present = set(df.columns)
    context = F.struct(
        *[(F.col(name) if name in present else F.lit(None)).cast(kind).alias(name) for name, kind in CONTEXT_FIELDS]
    )
    return df.select("ts", "rule", "severity", "description", "evidence", context.alias("context"))


def correlate_each(events: DataFrame) -> DataFrame:
    """All five rules, each computed on its own; the rule-by-rule form that ``correlate`` must equal."""
    parts = [
        recon_to_exfil(events),
        multi_source_critical(events),
        sustained_attack(events),
        lateral_movement(events),
        file_integrity_burst(events),
    ]
    out = _incident(parts[0])
    for part in parts[1:]:
        out = out.unionByName(_incident(part))
    return out


@dataclass(frozen=True)
class Thresholds:
    """Look-backs in minutes and minimum counts of the rules."""

    recon_minutes: int = 5
    critical_minutes: int = 2
    attack_minutes: int = 3
    movement_minutes: int = 5
    integrity_minutes: int = 5
    min_rules: int = 3
    min_hosts: int = 2

    def rules(self) -> dict[int, tuple[str, int, int]]:
        """Rule number -> (rule name, look-back minutes, evidence per side)."""
        return {
            1: ("RECON_TO_EXFIL", self.recon_minutes, 3),
            2: ("MULTI_SOURCE_CRITICAL", self.critical_minutes, 2),
            3: ("SUSTAINED_ATTACK", self.attack_minutes, 5),
            4: ("WAZUH_LATERAL_MOVE", self.movement_minutes, 5),
            5: ("WAZUH_FIM_CRITICAL", self.integrity_minutes, 4),
        }


def _memberships() -> Column:
    """For one event, the (rule, key, side) entries of every rule it qualifies for.

    Sides order evidence; side 2 counts for a rule but is never evidence.
    """
    src, sev, rule = F.col("source_type"), F.col("severity"), F.col("rule")
    ip, host = F.col("ip_source"), F.col("host")
    none = F.lit("")

    def entry(number: int, key: Column, side: Column) -> Column:
        return F.struct(F.lit(number).alias("r"), key.alias("key"), side.alias("side"))

    recon = (src == "security") & (rule == "SUSPICIOUS_PATH")
    dump = (src == "db") & (rule == "TABLE_DUMP")
    critical = sev == "CRITICAL"
    high = sev.isin(*HIGH_OR_CRITICAL)
    entries = F.array(
        F.when(recon, entry(1, none, F.when(ip != "", F.lit(0)).otherwise(F.lit(2)))).when(dump, entry(1, none, F.lit(1))),
        F.when(critical & (src == "security"), entry(2, none, F.lit(0))).when(critical & (src == "db"), entry(2, none, F.lit(1))),
        F.when((src == "security") & high & (ip != ""), entry(3, ip, F.lit(0))),
        F.when((src == "wazuh") & (rule == "WAZUH_5720") & (ip != "") & (host != ""), entry(4, ip, F.lit(0))),
        F.when((src == "wazuh") & high & rule.isin("WAZUH_550", "WAZUH_553"), entry(5, none, F.lit(0))),
    )
    return F.filter(entries, lambda x: x.isNotNull())


def _by_rule(values: dict[int, str | int]) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col("r"))


def correlate(events: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """All five correlation rules in one pass over the events, as one incident stream.

    Events are first summed up by rule, key and minute, and only these summaries,
    with the few earliest events of each minute, are copied to the ticks whose
    look-back holds the minute. Incident: ts (the tick), rule, severity,
    description, evidence and a context struct holding each rule's own fields.
    """
    rules = thresholds.rules()
    lookback, per_side = (_by_rule({r: rule[k] for r, rule in rules.items()}) for k in (1, 2))
    member = events.select(*EVIDENCE_FIELDS, F.explode(_memberships()).alias("m"), F.date_trunc("minute", "ts").alias("minute"))
    cells = member.select("m.r", "m.key", "m.side", "minute", *EVIDENCE_FIELDS)

    def to_ticks(df: DataFrame) -> DataFrame:
        ticked = df.select("*", F.explode(F.sequence(F.lit(1), lookback)).alias("k"))
        return ticked.withColumn("tick", F.col("minute") + F.make_interval(mins=F.col("k"))).drop("minute", "k")

    keys = ["r", "tick", "key"]
    side0, side1, side2 = (F.col("side") == 0), (F.col("side") == 1), (F.col("side") == 2)
    minutes = cells.groupBy("r", "key", "minute").agg(
        F.count_if(side0).alias("n0"),
        F.count_if(side1).alias("n1"),
        F.count_if(side2).alias("n2"),
        F.collect_set(F.when(side0, F.col("rule"))).alias("rules0"),
        F.collect_set(F.when(side1, F.col("rule"))).alias("rules1"),
        F.collect_set(F.when(F.col("host") != "", F.col("host"))).alias("hosts"),
    )
    union = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
    agg = to_ticks(minutes).groupBy(*keys).agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), F.sum("n2").alias("n2"), union("rules0"), union("rules1"), union("hosts")
    )
    r = F.col("r")
    fires = (
        (r.isin(1, 2) & (F.col("n0") > 0) & (F.col("n1") > 0))
        | ((r == 3) & (F.size("rules0") >= thresholds.min_rules))
        | ((r == 4) & (F.size("hosts") >= thresholds.min_hosts))
        | ((r == 5) & (F.size("hosts") > 0))
    )
    firing = agg.where(fires)
    most = max(n for _, _, n in rules.values())
    earliest = first_n_per_group(cells.where(F.col("side") <= 1), ["r", "key", "side", "minute"], _evidence_order(), most, "_rn")
    firsts = first_n_per_group(to_ticks(earliest.drop("_rn")), keys + ["side"], _evidence_order(), most, "_rn")
    firsts = firsts.where(F.col("_rn") <= per_side)
    entry = F.struct(F.col("side"), F.col("_rn"), F.struct(*[F.col(c) for c in EVIDENCE_FIELDS]).alias("e"))
    ev = firsts.groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias("_ev")).select(
        *keys, F.transform("_ev", lambda x: x["e"]).alias("evidence")
    )
    probes = cells.where((r == 1) & (F.col("side") == 0)).select("r", "key", "minute", "ip_source").distinct()
    recon_ips = _first_distinct(to_ticks(probes), keys, F.col("ip_source"), 5, "recon_ips")
    joined = firing.join(ev, keys, "left").join(recon_ips, keys, "left")
    name, span = _by_rule({k: rule[0] for k, rule in rules.items()}), _by_rule({k: f"{rule[1]} minutes" for k, rule in rules.items()})
    severity = F.when(r.isin(1, 2, 4), F.lit("CRITICAL")).otherwise(F.lit("HIGH"))
    n_all = F.col("n0") + F.col("n1") + F.col("n2")
    description = (
        F.when(r == 1, F.format_string("%d web probes and %d sensitive table dumps within %s", F.col("n0") + F.col("n2"), F.col("n1"), span))
        .when(r == 2, F.format_string("critical alerts from web (%d) and database (%d) within %s", F.col("n0"), F.col("n1"), span))
        .when(r == 3, F.format_string("%s triggered %d web rules within %s", F.col("key"), F.size("rules0"), span))
        .when(r == 4, F.format_string("%s logged in after failures on %d hosts within %s", F.col("key"), F.size("hosts"), span))
        .otherwise(F.format_string("%d file integrity changes on %d hosts within %s", n_all, F.size("hosts"), span))
    )
    context = F.struct(
        F.when(r.isin(3, 4), F.col("key")).cast("string").alias("ip"),
        F.when(r == 1, F.coalesce(F.col("recon_ips"), F.array().cast("array<string>"))).alias("recon_ips"),
        F.when(r == 2, F.col("rules0")).alias("security_rules"),
        F.when(r == 2, F.col("rules1")).alias("db_rules"),
        F.when(r == 3, F.col("rules0")).alias("rules"),
        F.when(r.isin(4, 5), F.col("hosts")).alias("hosts"),
        F.when(r == 1, F.col("n0") + F.col("n2")).cast("bigint").alias("recon_count"),
        F.when(r == 1, F.col("n1")).cast("bigint").alias("db_dump_count"),
        F.when(r == 2, F.col("n0")).cast("bigint").alias("security_count"),
        F.when(r == 2, F.col("n1")).cast("bigint").alias("db_count"),
        F.when(r.isin(3, 5), n_all).cast("bigint").alias("event_count"),
        F.when(r == 4, F.size("hosts")).cast("bigint").alias("host_count"),
    )
    return joined.select(
        F.col("tick").alias("ts"),
        name.alias("rule"),
        severity.alias("severity"),
        description.alias("description"),
        F.coalesce(F.col("evidence"), F.array().cast(evidence_type())).alias("evidence"),
        context.alias("context"),
    )


def cases(incidents: DataFrame, ip: Column | None = None) -> DataFrame:
    """Incidents of one rule and IP on successive ticks, merged into one case.

    A tick without an incident ends a case. ``ip`` is the incident's own IP, null for
    rules without one; it is compared exactly. Each group holds one row a minute at
    most, so its size is bounded by the time covered.
    """
    ip = F.col("context.ip") if ip is None else ip
    ticks = incidents.select("rule", ip.alias("ip"), "severity", "ts")
    in_time = Window.partitionBy("rule", "ip").orderBy("ts")
    begins = F.coalesce(F.col("ts") > F.lag("ts").over(in_time) + F.expr(f"interval {EVERY}"), F.lit(True))
    numbered = ticks.withColumn("begins", begins).withColumn("case", F.sum(F.col("begins").cast("int")).over(in_time))
    return numbered.groupBy("rule", "ip", "case").agg(
        F.max("severity").alias("severity"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("incidents")
    ).drop("case")


def threshold_sweep(
    events: DataFrame, lookbacks: Sequence[int] = (2, 3, 5, 10), minimums: Sequence[int] = (2, 3, 5)
) -> DataFrame:
    """How many incidents sustained attack and lateral movement would raise under other settings.

    The events are read once and reduced to the distinct rules or hosts of each IP
    and minute; every look-back, in minutes, is put together from these.
    """
    member = events.select(F.explode(_memberships()).alias("m"), "rule", "host", F.date_trunc("minute", "ts").alias("minute"))
    names = {3: "SUSTAINED_ATTACK", 4: "WAZUH_LATERAL_MOVE"}
    seen = member.where(F.col("m.r").isin(*names)).select(
        "m.r", F.col("m.key").alias("ip"), "minute", F.when(F.col("m.r") == 3, F.col("rule")).otherwise(F.col("host")).alias("item")
    ).distinct()
    ticked = seen.withColumn("lookback_minutes", F.explode(F.array(*map(F.lit, lookbacks)))).withColumn(
        "k", F.explode(F.sequence(F.lit(1), "lookback_minutes"))
    )
    tick = (F.col("minute") + F.make_interval(mins=F.col("k"))).alias("tick")
    counted = ticked.select("r", "lookback_minutes", "ip", tick, "item").distinct().groupBy("r", "lookback_minutes", "ip", "tick").count()
    levels = F.filter(F.array(*map(F.lit, minimums)), lambda m: m <= F.col("count"))
    by_ip = counted.select("r", "lookback_minutes", "ip", F.explode(levels).alias("minimum")).groupBy("r", "lookback_minutes", "minimum", "ip").count()
    found = by_ip.groupBy("r", "lookback_minutes", "minimum").agg(F.sum("count").alias("incidents"), F.count("*").alias("ips"))
    grid = events.sparkSession.createDataFrame(
        [(r, name, look, least) for r, name in names.items() for look in lookbacks for least in minimums],
        "r int, rule string, lookback_minutes int, minimum int",
    )
    return grid.join(F.broadcast(found), ["r", "lookback_minutes", "minimum"], "left").select(
        "rule", "lookback_minutes", "minimum", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("incidents", "ips"))
    )


def evidence_type() -> str:
    fields = ",".join(f"{c}:{'timestamp' if c == 'ts' else 'string'}" for c in EVIDENCE_FIELDS)
    return f"array<struct<{fields}>>"

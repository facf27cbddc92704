"""Cases, threshold sweeps and lateness against hand-worked and plain versions. All rows are made up for the tests."""

import datetime as dt
import os
import random

from tests.rows import at
from vigil.operators import correlate as C
from vigil.operators import normalize as N
from vigil.operators.lateness import lateness_report
from vigil.plans import events as PE
from vigil.plans import web as PW
from vigil.operators import web as W

MIDNIGHT = dt.datetime(2026, 6, 10)


def minute(k):
    return MIDNIGHT + dt.timedelta(minutes=k)


def test_cases_cross_midnight_and_end_at_gaps(spark):
    rows = [("A", "x", "HIGH", minute(k)) for k in (-2, -1, 0, 1, 3)] + [("A", "X", "HIGH", minute(0)), ("B", None, "CRITICAL", minute(5)), ("B", None, "CRITICAL", minute(6))]
    random.Random(1).shuffle(rows)
    incidents = spark.createDataFrame([(r, s, t, (ip,)) for r, ip, s, t in rows], "rule string, severity string, ts timestamp, context struct<ip: string>")
    found = {(r["rule"], r["ip"], r["first_ts"]): (r["last_ts"], r["incidents"], r["severity"]) for r in C.cases(incidents).collect()}
    assert found == {
        ("A", "x", minute(-2)): (minute(1), 4, "HIGH"),
        ("A", "x", minute(3)): (minute(3), 1, "HIGH"),
        ("A", "X", minute(0)): (minute(0), 1, "HIGH"),
        ("B", None, minute(5)): (minute(6), 2, "CRITICAL"),
    }


def test_cases_hold_every_incident_of_the_drills(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    cases = PE.incident_cases(spark, folder).collect()
    assert all(r["last_ts"] - r["first_ts"] == dt.timedelta(minutes=r["incidents"] - 1) for r in cases)
    drills = W.web_alerts(PW.web_records(spark, folder, "drill_web_topic"), per_ip=True)
    attacks = C.sustained_attack(N.normalize_web_alerts(drills)).count()
    assert sum(r["incidents"] for r in cases if r["rule"] == "SUSTAINED_ATTACK") == attacks > 0


def test_sweep_equals_each_rule_at_its_settings(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    drills = W.web_alerts(PW.web_records(spark, folder, "drill_web_topic"), per_ip=True)
    events = N.normalize(web_alerts=drills, host_alerts=PE.host_alerts(spark, folder)).persist()
    swept = {(r["rule"], r["lookback_minutes"], r["minimum"]): (r["incidents"], r["ips"]) for r in PE.correlation_threshold_sweep(spark, folder).collect()}
    assert len(swept) == 24
    for look, least in ((3, 3), (5, 2), (10, 5)):
        one = C.Thresholds(attack_minutes=look, movement_minutes=look, min_rules=least, min_hosts=least)
        together = C.correlate(events, one).select("rule", "context.ip").collect()
        for rule, name in ((C.sustained_attack, "SUSTAINED_ATTACK"), (C.lateral_movement, "WAZUH_LATERAL_MOVE")):
            found = [r["ip"] for r in rule(events, f"{look} minutes", least).collect()]
            assert swept[name, look, least] == (len(found), len(set(found)))
            assert sorted(found) == sorted(r["ip"] for r in together if r["rule"] == name)
    events.unpersist()


def test_lateness_equals_a_count_in_order(spark):
    dice = random.Random(3)
    rows = [(at(dice.randrange(300)), dice.randrange(3), k, at(dice.randrange(300) - dice.choice([0, 0, 0, 400]))) for k in range(900)]
    want, latest = {a: [0, set()] for a in (0, 10, 200)}, None
    for _, _, _, ts in sorted(rows):
        end = int(ts.timestamp()) // 10 * 10 + 10
        for a, (_, hit) in want.items():
            if latest is not None and latest >= end + a:
                want[a][0] += 1
                hit.add(end)
        latest = max(latest or 0, ts.timestamp())
    records = spark.createDataFrame(rows, "timestamp timestamp, partition int, offset long, ts timestamp")
    for parts in (1, 7):
        found = lateness_report(records.repartition(parts), list(want)).collect()
        assert [tuple(r) for r in found] == [(a, 900, n, len(hit)) for a, (n, hit) in want.items()]
    assert [tuple(r) for r in lateness_report(records.limit(0), [5]).collect()] == [(5, 0, 0, 0)]

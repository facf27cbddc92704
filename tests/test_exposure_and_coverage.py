"""Whose data full reads exposed, and what the rules catch of each scenario. All records are made up for the tests."""

import random

from tests.rows import at, audit_statement, topic_frame
from vigil.operators import audit as A
from vigil.operators import exposure
from vigil.sources import records as R


def _brute_force(reads, held):
    """Every read against every row."""
    people = {}
    emails = {(kind, person): email for kind, person, _, _, email, own in held if own}
    for kind, person, table, created, _, _ in held:
        if (kind, person) not in emails or created is None:
            continue
        hits = {i for i, (ts, tables) in enumerate(reads) if table in tables and created <= ts}
        if hits:
            tables, rows, dumps = people.setdefault((kind, person), (set(), [], set()))
            tables.add(table)
            rows.append(created)
            dumps |= hits
    return sorted(
        (kind, person, emails[kind, person] or "", sorted(tables), len(rows), len(dumps), min(reads[i][0] for i in dumps).timestamp())
        for (kind, person), (tables, rows, dumps) in people.items()
    )


def test_exposure_equals_every_read_against_every_row(spark):
    rng = random.Random(5)
    names = ["clients", "contrats", "employes", "paiements"]
    reads = [(at(rng.randrange(0, 600, 7)), sorted(rng.sample(names, rng.randint(1, 3)))) for _ in range(40)]
    held = []
    for person in range(60):
        moment = lambda: None if rng.random() < 0.05 else at(rng.randrange(-300, 700))
        if person % 10:  # every tenth client is unknown
            held.append(("client", person, "clients", moment(), None if person % 7 == 0 else f"c{person}@example", True))
        held += [("client", person, rng.choice(["paiements", "contrats"]), moment(), None, False) for _ in range(rng.randint(0, 4))]
        held.append(("employee", person, "employes", moment(), f"e{person}@example", True))
    frame = spark.createDataFrame(held, "kind string, person_id long, table string, created_at timestamp, email string, own boolean")
    found = exposure.breach_exposure(spark.createDataFrame(reads, "ts timestamp, hit_tables array<string>"), frame).collect()
    got = sorted((r["kind"], r["person_id"], r["email"] or "", r["tables"], r["rows_exposed"], r["dumps"], r["first_ts"].timestamp()) for r in found)
    assert got == _brute_force(reads, held) and len(got) > 80


def test_rows_of_business_tables_go_to_their_owner(spark):
    people = spark.createDataFrame([(1, "a@example", at(0)), (None, "b@example", at(0))], "id long, email string, created_at timestamp")
    owned = spark.createDataFrame([(1, at(0)), (1, at(9)), (2, at(0)), (None, at(0))], "client_id long, created_at timestamp")
    held = exposure.held_rows(people, owned, owned.limit(0), people.withColumnRenamed("email", "email_pro"))
    reads = spark.createDataFrame([(at(5), ["clients", "paiements"]), (at(5), ["paiements"])], "ts timestamp, hit_tables array<string>")
    rows = exposure.breach_exposure(reads, held).collect()
    assert [(r["kind"], r["person_id"], r["email"], r["tables"], r["rows_exposed"], r["dumps"]) for r in rows] == [
        ("client", 1, "a@example", ["clients", "paiements"], 2, 2)
    ]
    assert exposure.breach_exposure(reads.limit(0), held).count() == 0


def test_share_of_each_scenario_that_rules_catch(spark):
    labelled = lambda scenario, *args, **more: audit_statement(*args, **more) | {"scenario": scenario}
    made = [
        labelled("theft", "eve", "SELECT * FROM clients", at(1), rows=501),
        labelled("theft", "eve", "SELECT 1", at(2)),  # caught with all that eve sent in the window
        labelled("theft", "eve", "SELECT 1", at(12)),
        labelled("usual", "eve", "SELECT 1", at(3)),
        labelled("usual", "ann", "SELECT 1", at(3)),
        labelled(7, "ann", "DROP TABLE x", at(3)),
        audit_statement("bob", "SELECT * FROM pg_tables", at(3)),
    ]
    decoded = R.accepted(R.decode_audit(topic_frame(spark, "db-queries", made), {"scenario": "unknown"}))
    rows = A.detection_by_scenario(A.with_flags(decoded)).collect()
    found = {(r["scenario"], r["rule"]): (r["statements"], r["caught"], r["users"]) for r in rows}
    assert len(rows) == len(found) == 21
    assert {key: value for key, value in found.items() if value[1]} == {
        ("theft", "TABLE_DUMP"): (3, 1, 1), ("theft", "HIGH_ROWS_RETURNED"): (3, 2, 1), ("theft", "ANY"): (3, 2, 1),
        ("usual", "HIGH_ROWS_RETURNED"): (2, 1, 1), ("usual", "ANY"): (2, 1, 1),
        ("unknown", "UNAUTHORIZED_DDL"): (2, 1, 1), ("unknown", "DB_RECON"): (2, 1, 1), ("unknown", "ANY"): (2, 2, 2),
    }

"""Whose data full table reads exposed.

A full read exposes the rows that its tables held by then. Reads and rows are never
paired: a person's rows count up to the last read of their table, and the reads that
reached a person are looked up by the time from which they reach them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.frames import shared

# Audited tables that hold data of each kind of person, sorted by name.
TABLES_OF = {"client": ("clients", "contrats", "paiements"), "employee": ("employes",)}


def held_rows(clients: DataFrame, payments: DataFrame, contracts: DataFrame, employees: DataFrame) -> DataFrame:
    """Every row of the business tables with the person it belongs to; ``own`` marks the person's own row."""

    def rows(df: DataFrame, table: str, kind: str, person: str, email: Column | None = None) -> DataFrame:
        return df.select(
            F.lit(kind).alias("kind"), F.col(person).alias("person_id"), F.lit(table).alias("table"), "created_at",
            (F.lit(None).cast("string") if email is None else email).alias("email"), F.lit(email is not None).alias("own"),
        )

    parts = [
        rows(clients, "clients", "client", "id", F.col("email")),
        rows(payments, "paiements", "client", "client_id"),
        rows(contracts, "contrats", "client", "client_id"),
        rows(employees, "employes", "employee", "id", F.col("email_pro")),
    ]
    held = parts[0]
    for part in parts[1:]:
        held = held.unionByName(part)
    return held.where(F.col("person_id").isNotNull())


def _reads_from(reads: DataFrame, asked: DataFrame) -> DataFrame:
    """For each asked (kind, tables, since): how many reads came at or after ``since``, and the first of them.

    Reads are counted within a minute and over later minutes, so that no task
    sorts more than one minute's reads or one row for each minute.
    """
    by = ["kind", "tables"]
    marks = reads.select(*by, "ts", "n").unionByName(asked.select(*by, F.col("since").alias("ts"), F.lit(0).cast("long").alias("n")))
    marks = marks.groupBy(*by, "ts").agg(F.sum("n").alias("n")).withColumn("minute", F.date_trunc("minute", "ts"))
    first = F.min(F.when(F.col("n") > 0, F.col("ts")))
    newest_first = Window.partitionBy(*by, "minute").orderBy(F.desc("ts"))
    inside = marks.select(*by, "minute", F.col("ts").alias("since"), F.sum("n").over(newest_first).alias("n"), first.over(newest_first).alias("first_ts"))
    minutes = marks.groupBy(*by, "minute").agg(F.sum("n").alias("n"), first.alias("ts"))
    after = Window.partitionBy(*by).orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, -1)
    later = minutes.select(*by, "minute", F.sum("n").over(after).alias("later"), F.min("ts").over(after).alias("later_ts"))
    return inside.join(later, [*by, "minute"]).select(
        *by, "since", (F.col("n") + F.coalesce("later", F.lit(0))).alias("n"), F.coalesce("first_ts", "later_ts").alias("first_ts")
    )


def breach_exposure(full_reads: DataFrame, held: DataFrame) -> DataFrame:
    """Every person with a row in a table that was read in full after the row was created.

    ``full_reads`` has ``ts`` and the sorted ``hit_tables`` of each read, ``held`` comes from
    ``held_rows``. Rows of nobody known, and rows without a creation time, expose nobody. Of
    a person stored twice, the smallest email is given.
    """
    kinds = F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.array_intersect("hit_tables", F.array(*map(F.lit, tables))).alias("tables"))
        for kind, tables in TABLES_OF.items()
    ])
    reads = full_reads.select("ts", F.inline(kinds)).where(F.size("tables") > 0)
    reads = shared(reads.groupBy("kind", "tables", "ts").agg(F.count("*").alias("n")))
    # One row for each table, and one for each set of tables read together.
    last = reads.select(F.explode("tables").alias("table"), "ts").groupBy("table").agg(F.max("ts").alias("last_ts"))
    sets = reads.groupBy("kind", "tables").agg(F.min("ts").alias("first_read"), F.sum("n").alias("reads"))

    exposed = F.col("created_at") <= F.col("last_ts")
    names = sorted(name for tables in TABLES_OF.values() for name in tables)
    people = held.join(F.broadcast(last), "table", "left").groupBy("kind", "person_id").agg(
        F.min(F.when(F.col("own"), F.col("email"))).alias("email"),
        F.max("own").alias("known"),
        F.count_if(exposed).alias("rows_exposed"),
        F.array(*[
            F.struct(F.lit(name).alias("table"), F.min(F.when(exposed & (F.col("table") == name), F.col("created_at"))).alias("since"))
            for name in names
        ]).alias("oldest"),
    )
    people = people.where(F.col("known") & (F.col("rows_exposed") > 0)).withColumn("oldest", F.filter("oldest", lambda o: o["since"].isNotNull()))
    reached = F.filter("oldest", lambda o: F.array_contains(F.col("tables"), o["table"]))
    asked = shared(
        people.join(F.broadcast(sets), "kind")
        .select("kind", "person_id", "email", "rows_exposed", F.col("oldest.table").alias("exposed_tables"), "tables", "first_read", "reads",
                F.array_min(F.transform(reached, lambda o: o["since"])).alias("since"))
        .where(F.col("since").isNotNull())
    )
    person = ["kind", "person_id", "email", "exposed_tables", "rows_exposed"]
    # Most people were there before the first read, so every read reached them.
    always = asked.where("since <= first_read").select(*person, F.col("reads").alias("n"), F.col("first_read").alias("first_ts"))
    later = asked.where("since > first_read")
    some = later.join(_reads_from(reads, later), ["kind", "tables", "since"]).where("n > 0").select(*person, "n", "first_ts")
    return always.unionByName(some).groupBy(*person).agg(F.sum("n").alias("dumps"), F.min("first_ts").alias("first_ts")).select(
        "kind", "person_id", "email", F.col("exposed_tables").alias("tables"), "rows_exposed", "dumps", "first_ts"
    )

"""Queries over the audited business tables, and the client bulk load."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.ranking import global_rank
from vigil.session import checkpoint_root

CLIENT_COLUMNS = [
    "id", "nom", "prenom", "email", "telephone", "adresse", "date_naissance", "numero_client", "created_at",
]


def lookup(
    table: DataFrame,
    columns: Sequence[str],
    key: str | None = None,
    value=None,
    between: tuple[str, object, object] | None = None,
) -> DataFrame:
    """Rows matching an exact key or an inclusive range, projected to ``columns``.

    A null never matches. Both filters reach the Parquet scan.
    """
    out = table
    if key is not None:
        out = out.where(F.col(key) == F.lit(value))
    if between is not None:
        name, lo, hi = between
        out = out.where(F.col(name).between(F.lit(lo), F.lit(hi)))
    return out.select(*columns)


def client_lookup(
    clients: DataFrame,
    client_id: int | None = None,
    created_from: dt.datetime | None = None,
    created_to: dt.datetime | None = None,
) -> DataFrame:
    """Clients by exact id, or by a creation-time range (both ends included), or all."""
    between = ("created_at", created_from, created_to) if created_from is not None and created_to is not None else None
    return lookup(
        clients,
        ["id", "nom", "prenom", "email", "created_at"],
        key="id" if client_id is not None else None,
        value=client_id,
        between=between,
    )


def summarize(table: DataFrame, by: str, measure: str, count_name: str, total_name: str, avg_name: str,
              total_type: str, avg_type: str) -> DataFrame:
    """Row count, exact sum and half-up average per group; null is its own group."""
    grouped = table.groupBy(by).agg(
        F.count(F.lit(1)).alias(count_name), F.sum(measure).cast(total_type).alias(total_name)
    )
    return grouped.select(
        by,
        count_name,
        total_name,
        F.round(F.col(total_name) / F.col(count_name), 2).cast(avg_type).alias(avg_name),
    )


def payments_by_status(paiements: DataFrame) -> DataFrame:
    return summarize(paiements, "statut", "montant", "payments", "total", "average", "decimal(20,2)", "decimal(14,2)")


def contract_value_by_type(contrats: DataFrame) -> DataFrame:
    return summarize(
        contrats, "type_contrat", "valeur", "contracts", "total", "average", "decimal(22,2)", "decimal(16,2)"
    )


def staff_by_department(employes: DataFrame) -> DataFrame:
    return summarize(
        employes, "departement", "salaire", "employees", "total_salary", "average_salary", "decimal(20,2)",
        "decimal(14,2)",
    )


def table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def monthly_counts(table: DataFrame, time_col: str, name: str = "clients") -> DataFrame:
    """Rows per calendar month (first day, UTC) of ``time_col``."""
    return table.groupBy(F.trunc(F.to_date(F.col(time_col)), "month").alias("month")).agg(
        F.count(F.lit(1)).alias(name)
    )


def page(table: DataFrame, order: Sequence[Column], limit: int = 50, offset: int = 0) -> DataFrame:
    """Rows offset + 1 to offset + limit in a fixed order, with their position."""
    head = table.orderBy(*order).limit(offset + limit)
    numbered = head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return numbered.where(F.col("position") > offset)


def page_payments(
    paiements: DataFrame, order_col: str = "created_at", descending: bool = True, limit: int = 50, offset: int = 0
) -> DataFrame:
    """A page of payments; ties by id ascending, nulls last."""
    first = F.col(order_col).desc_nulls_last() if descending else F.col(order_col).asc_nulls_last()
    paged = page(paiements, [first, F.col("id").asc_nulls_last()], limit, offset)
    return paged.select("position", "id", "client_id", "montant", "devise", "statut", "created_at")


# --------------------------------------------------------------- bulk load


def _key_groups(rows: DataFrame, key: str) -> DataFrame:
    """Per key value: the first loaded row and the first undecided row, by load order."""
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min(F.when(F.col("state") == "loaded", F.col("ord"))).alias(f"{key}_loaded"),
        F.min(F.when(F.col("state") == "open", F.col("ord"))).alias(f"{key}_open"),
    )


def _decide(rows: DataFrame) -> DataFrame:
    by_number = _key_groups(rows, "numero_client")
    by_email = _key_groups(rows, "email")
    joined = rows.join(by_number, "numero_client", "left").join(by_email, "email", "left")
    ord_ = F.col("ord")
    blocked = (F.col("numero_client_loaded").isNotNull() & (F.col("numero_client_loaded") < ord_)) | (
        F.col("email_loaded").isNotNull() & (F.col("email_loaded") < ord_)
    )
    first_open = (F.col("numero_client_open") == ord_) & (
        F.col("email").isNull() | (F.col("email_open") == ord_)
    )
    state = (
        F.when(F.col("state") != "open", F.col("state"))
        .when(F.coalesce(blocked, F.lit(False)), F.lit("skipped"))
        .when(first_open, F.lit("loaded"))
        .otherwise(F.lit("open"))
    )
    return joined.select(*[c for c in rows.columns if c != "state"], state.alias("state"))


def bulk_load(existing: DataFrame, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Load new client rows unless their client number or email is taken.

    Rows are taken in order of created_at, numero_client, email (nulls last).
    A row is skipped when its numero_client or non-null email equals that of
    an existing client or of a row loaded before it. Rows decide in rounds: a
    row loads once it is the first undecided row of both of its keys with no
    loaded row before it, and is skipped as soon as an earlier row sharing a key
    has loaded. A hot key resolves in two rounds; each round is two keyed
    aggregations and joins. Returns (loaded rows with new ids, skipped rows).
    """
    spark = incoming.sparkSession
    taken_numbers = existing.select("numero_client").where(F.col("numero_client").isNotNull()).distinct()
    taken_emails = existing.select("email").where(F.col("email").isNotNull()).distinct()
    order = [
        F.col("created_at").asc_nulls_last(), F.col("numero_client").asc_nulls_last(), F.col("email").asc_nulls_last(),
    ]
    ranked = global_rank(incoming, order, name="ord")
    free_number = ranked.join(taken_numbers, "numero_client", "left_anti")
    free = free_number.join(taken_emails.withColumnRenamed("email", "_e"), F.col("email") == F.col("_e"), "left_anti")
    conflicted = ranked.join(free.select("ord"), "ord", "left_anti").withColumn("state", F.lit("skipped"))
    rows = free.withColumn("state", F.lit("open"))
    can_checkpoint = checkpoint_root(spark) is not None
    previous = None
    while True:
        rows = _decide(rows)
        if can_checkpoint:
            rows = rows.checkpoint(eager=True)
        else:
            rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        open_left = rows.where(F.col("state") == "open").limit(1).count()
        if previous is not None:
            previous.unpersist()
        previous = None if can_checkpoint else rows
        if open_left == 0:
            break
    max_id = existing.agg(F.max("id")).first()[0] or 0
    loaded = rows.where(F.col("state") == "loaded")
    loaded = global_rank(loaded, [F.col("ord").asc()], name="_n").withColumn("id", F.col("_n") + F.lit(max_id))
    skipped = rows.where(F.col("state") == "skipped").unionByName(conflicted)
    return loaded.select(*CLIENT_COLUMNS), skipped.drop("state")


def append_rows(loaded: DataFrame, target: str) -> None:
    """Append loaded rows to the client table folder."""
    loaded.write.mode("append").parquet(target)

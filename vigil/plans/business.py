"""Queries over the audited business tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import tables as B
from vigil.plans.tables import table


def client_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every client row with the lookup columns (no filter given)."""
    return B.client_lookup(table(spark, data_dir, "client_accounts"))


def payments_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.payments_by_status(table(spark, data_dir, "paiements"))


def contract_value_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.contract_value_by_type(table(spark, data_dir, "contrats"))


def staff_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.staff_by_department(table(spark, data_dir, "employes"))


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.table_sizes(
        {
            "clients": table(spark, data_dir, "client_accounts"),
            "paiements": table(spark, data_dir, "paiements"),
            "contrats": table(spark, data_dir, "contrats"),
            "employes": table(spark, data_dir, "employes"),
        }
    )


def monthly_new_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.monthly_counts(table(spark, data_dir, "client_accounts"), "created_at")


def page_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.page_payments(table(spark, data_dir, "paiements"))


def client_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client rows a bulk load of client_imports adds, with their new ids."""
    loaded, _ = B.bulk_load(table(spark, data_dir, "client_accounts"), table(spark, data_dir, "client_imports"))
    return loaded

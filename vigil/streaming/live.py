"""A shop window table that is complete after every lot of records, however late they are.

The table keeps each window's facts: events and revenue by action, and its users.
A new lot is merged with the facts of the windows that it touches, and those windows
are written as one version; others stay as they are. No record is dropped as too late.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import shop as S
from vigil.sources import records as R
from vigil.streaming.versioned import compact, latest_rows, read_versions, write_version

FACTS_SCHEMA = (
    "window_start TIMESTAMP, window_end TIMESTAMP, kind STRING, key STRING, n BIGINT, revenue DECIMAL(38,6), since BIGINT"
)
KEYS = ["window_start"]


def stored_facts(spark: SparkSession, target: str) -> DataFrame:
    """All stored facts with their version; none if the table is not there yet."""
    try:
        return read_versions(spark, target, FACTS_SCHEMA)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{FACTS_SCHEMA}, version BIGINT")


def upsert_windows(records: DataFrame, target: str, version: int, merge_versions: bool = False) -> None:
    """Add one lot of shop topic records to the table at ``target``.

    Versions must grow from lot to lot. Repeating the newest lot replaces what it
    wrote, so its records count once. With ``merge_versions`` the earlier versions,
    whose lots are done, are first merged into one.
    """
    spark = records.sparkSession
    if merge_versions:
        compact(spark, target, KEYS, version - 1)
    new = S.shop_window_facts(R.accepted(R.decode_shop(records))).withColumn("since", F.lit(version).cast("long"))
    before = stored_facts(spark, target).where(F.col("version") < version)
    touched = before.join(new.select(*KEYS).distinct(), KEYS, "left_semi")
    write_version(S.merge_facts(new.unionByName(latest_rows(touched, KEYS))), target, version)


def windows(spark: SparkSession, target: str) -> DataFrame:
    """The window table as it stands, with the lots that brought and last changed each window."""
    facts = latest_rows(stored_facts(spark, target).withColumn("changed", F.col("version")), KEYS)
    lots = facts.groupBy("window_start").agg(F.min("since").alias("since"), F.max("changed").alias("changed"))
    return S.window_table(S.shop_stats_from_facts(facts)).join(lots, "window_start")

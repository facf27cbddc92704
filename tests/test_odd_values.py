"""Values at the edge of what records may hold; all are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tests.rows import at, topic_frame
from vigil.functions.json import get_int, object_of_text
from vigil.functions.ranking import global_rank
from vigil.functions.time import parse_iso_time
from vigil.operators.shop import shop_sessions, shop_window_stats
from vigil.sources.records import accepted, decode_shop


def test_time_without_seconds(spark):
    rows = spark.createDataFrame([("2026-06-09T08:00+02:00",), ("2026-06-09T08:00:01Z",), ("2026-06-09T08:00",)], "t string")
    found = [r[0] for r in rows.select(F.date_format(parse_iso_time(F.col("t")), "HH:mm:ss")).collect()]
    assert found == ["06:00:00", "08:00:01", None]


def test_very_large_prices_do_not_end_the_job(spark):
    at = dt.datetime(2026, 6, 9, 8)
    rows = spark.createDataFrame([(at, "purchase", "a", 1e15), (at, "purchase", "b", 1e30), (at, "view", "a", 0.5)], "ts timestamp, action string, user_id string, price double")
    assert shop_window_stats(rows).first()["revenue"] == 1e15 + 0.5


def test_value_is_exactly_one_object(spark):
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1} trailing', '{"a":1},{"a":2}', '{"a":1}]', '{"a":1,"a":2}', "[1]", "", None, '{"a":1', '{"a":1}, 5] {}']
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    found = [r[0] for r in rows.orderBy("k").select(get_int(object_of_text(F.col("t")), "$.a")).collect()]
    assert found == [1, 1, None, None, None, 2, None, None, None, None, None]


def test_ranks_have_no_gaps_with_unordered_columns(spark):
    rows = spark.range(1_000_000).select(F.xxhash64("id").alias("k"), F.hex("id").alias("more"))
    ranks = global_rank(rows, [F.col("k").asc()]).agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(ranks) == (1_000_000, 1, 1_000_000)


def test_visits_count_redelivered_events_once(spark):
    event = lambda i, action, price, page, second: {"event_id": i, "session_id": "s", "action": action, "price": price, "page": page, "ts": at(second).isoformat()}
    values = [event("a", "view", 0, "/", 1), event("b", "purchase", 9.99, "/pay", 5), event("b", "purchase", 9.99, "/pay", 5), event(None, "add_to_cart", 0, "/", 3), event(None, "add_to_cart", 0, "/", 3)]
    (row,) = shop_sessions(accepted(decode_shop(topic_frame(spark, "events", values, ["u"] * 5)))).collect()
    assert (row["events"], row["pages"], row["cart_adds"], row["purchases"], row["revenue"]) == (4, 2, 2, 1, 9.99)
    assert (row["last_ts"] - row["first_ts"]).seconds == 4

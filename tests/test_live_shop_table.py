"""The shop window table kept current by the hour. All records are made up for the tests."""

import os
from collections import defaultdict

from pyspark.sql import functions as F

from tests.rows import at, topic_frame
from vigil import run
from vigil.plans import shop
from vigil.streaming import live

HOUR = 3600


def _sale(user: str, second: int, price: float) -> dict:
    return {"action": "purchase", "price": price, "ts": at(second).isoformat()}


def test_late_records_correct_windows_of_any_age(spark, tmp_path):
    source, out = str(tmp_path / "topic"), str(tmp_path / "out")
    made = [  # user, event second, price, second of receipt
        ("a", 1, 10.005, 2), ("b", 2, 1.0, 3), ("a", 11, 2.0, 12),
        ("a", HOUR + 1, 3.0, HOUR + 2), ("b", 3, 4.0, HOUR + 3),
        ("c", 4, 5.0, 30 * HOUR),  # later than a stream would wait
    ]

    def write(rows):
        values, keys, times = [_sale(u, s, p) for u, s, p, _ in rows] + [b"cut {"], [r[0] for r in rows] + ["a"], [at(r[3]) for r in rows]
        topic_frame(spark, "events", values, keys, [*times, times[-1]]).write.mode("append").parquet(source)

    def report():
        rows = run.live_shop_table(spark, source, out, merge_every=1).orderBy("as_of").collect()
        return [(r["windows"], r["events"], r["revenue"], r["added"], r["corrected"]) for r in rows]

    write(made[:4])
    assert report() == [(2, 3, 13.01, 2, 0), (3, 4, 16.01, 1, 0)]
    write(made[4:5])  # the newest hour goes on
    second = [(2, 3, 13.01, 2, 0), (3, 5, 20.01, 1, 1)]
    assert report() == second == report()
    write(made[5:])
    assert report() == [*second, (3, 6, 25.01, 0, 1)]
    first = live.windows(spark, f"{out}/windows").orderBy("window_start").first()
    assert (first["events_total"], first["unique_users"], first["revenue"]) == (4, 3, 20.01)


def test_hours_of_a_stored_topic_equal_a_recount(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = {r["as_of"]: r for r in shop.live_shop_table(spark, folder).collect()}
    received = defaultdict(list)
    events = shop.shop_events(spark, folder).select(F.unix_seconds("ts").alias("s"), F.floor(F.unix_seconds("timestamp") / HOUR).alias("h"))
    for r in events.collect():
        received[r["h"]].append(r["s"] // 10)
    seen, total = set(), 0
    assert len(found) >= len(received) > 10
    by_hour = {int(as_of.timestamp()) // HOUR - 1: r for as_of, r in found.items()}
    for hour in sorted(received):
        new = set(received[hour])
        total += len(received[hour])
        r = by_hour[hour]
        assert (r["added"], r["corrected"]) == (len(new - seen), len(new & seen))
        seen |= new
        assert (r["windows"], r["events"]) == (len(seen), total)
    summary, last = shop.shop_summary(spark, folder).first(), found[max(found)]
    assert (last["windows"], last["events"], last["revenue"]) == (summary["windows"], summary["events"], summary["revenue"])

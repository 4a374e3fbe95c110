"""Event-time streams: copies, late rows and a client whose clock runs a day ahead."""

import datetime

from basketflow.sources import schemas
from basketflow.streaming import live, once


def at(text):
    return datetime.datetime.fromisoformat(f"2024-03-{text}")


def event(log_id, user_id, happened, received=None, kind="Browse", product_id=1):
    values = {"log_id": log_id, "user_id": user_id, "activity_type": kind, "product_id": product_id, "activity_ts": at(happened), "received_ts": at(received or happened)}
    return tuple(values[field.name] for field in schemas.ACTIVITY.fields)


# Made-up events: user 2's clock is a day ahead, event 5 arrives four hours late, event 1 arrives twice.
ARRIVALS = [
    [event(1, 1, "01 10:00"), event(1, 1, "01 10:00"), event(2, 2, "02 10:05", "01 10:05")],
    [event(3, 1, "01 10:09", "01 10:10", "Purchase", 2), event(4, 1, "01 10:41")],
    [event(5, 1, "01 09:00", "01 13:00"), event(6, 1, "01 13:50")],
]


def arrive(spark, feed, start):
    """Each list of arrivals comes after the stream has stopped, which then goes on from its checkpoint."""
    for rows in ARRIVALS:
        spark.createDataFrame(rows, schemas.ACTIVITY).coalesce(1).write.mode("append").parquet(feed)
        started = start()
        for query in started if isinstance(started, tuple) else (started,):
            query.awaitTermination()


def written(spark, out):
    """The output table as any reader sees it, after each arrival and restart."""
    return sorted(tuple(r) for r in spark.read.parquet(f"{out}/final").drop("batch").collect())


def test_sessions_and_hours_are_appended_once(spark, scratch):
    feed, seen = f"{scratch}/feed", {"hours": [], "sessions": []}

    def start():
        for query in live.start_hourly_activity(spark, feed, f"{scratch}/hours", f"{scratch}/late", f"{scratch}/hours-state"):
            query.awaitTermination()
        seen["hours"].append(written(spark, f"{scratch}/hours"))
        seen["sessions"].append(written(spark, f"{scratch}/sessions") if seen["sessions"] else [])
        query = live.start_activity_sessions(spark, feed, f"{scratch}/sessions", f"{scratch}/sessions-state")
        query.awaitTermination()
        seen["sessions"][-1] = written(spark, f"{scratch}/sessions")
        return query

    arrive(spark, feed, start)
    # One more arrival, days later, closes all that was open.
    spark.createDataFrame([event(7, 9, "05 12:00")], schemas.ACTIVITY).write.mode("append").parquet(feed)
    start()
    assert [len(rows) for rows in seen["hours"]] == [0, 0, 1, 3]
    assert [len(rows) for rows in seen["sessions"]] == [0, 0, 2, 4]
    for rows in seen.values():
        assert all(set(before) <= set(after) and len(set(after)) == len(after) for before, after in zip(rows, rows[1:]))


# Made-up events: (log id, user, product, kind, time). Product 1 is bought a day later to the second, 2 a moment too late,
# 3 goes into the cart twice, 4 is bought at the moment it goes in, 5 and 6 wait when the feed ends.
CART_ARRIVALS = [
    [(1, 1, 1, "AddToCart", "01 10:00"), (2, 1, 2, "AddToCart", "01 10:00"), (3, 1, 3, "AddToCart", "01 10:00"), (4, 1, 4, "Purchase", "01 10:00"), (5, 1, 4, "AddToCart", "01 10:00")],
    [(1, 1, 1, "AddToCart", "01 10:00"), (6, 1, 3, "AddToCart", "01 20:00"), (7, 2, 1, "Browse", "01 20:00"), (8, 2, 1, "addtocart", "01 20:00")],
    [(9, 1, 1, "Purchase", "02 10:00"), (10, 1, 2, "Purchase", "02 10:00:01")],
    [(11, 1, 5, "AddToCart", "03 09:00"), (12, None, 5, "AddToCart", "03 09:00"), (13, 2, None, "AddToCart", "03 09:00")],
    [(14, 1, 6, "AddToCart", "03 10:00")],
]


def test_cart_reminders_are_sent_once(spark, scratch):
    feed, out, sent = f"{scratch}/feed", f"{scratch}/out", []
    for rows in CART_ARRIVALS:
        made = [event(i, user, when, None, kind, product) for i, user, product, kind, when in rows]
        spark.createDataFrame(made, schemas.ACTIVITY).coalesce(1).write.mode("append").parquet(feed)
        live.start_cart_reminders(spark, feed, out, f"{scratch}/checkpoint").awaitTermination()
        sent.append([row[0] for row in written(spark, out)])
    assert sent == [[], [], [], [2, 6], [2, 6]]
    everything = live.read_cart_reminders(spark, out, feed_ended=True)
    assert sorted(r.log_id for r in everything.collect()) == [2, 6, 11, 14]


def test_a_batch_that_is_tried_again_repeats_nothing(spark, scratch):
    out = f"{scratch}/out"
    write = once.writer(out, live._cart_events, live._close_carts)
    batches = [spark.createDataFrame([event(i, 1, when, None, "AddToCart", i)], schemas.ACTIVITY) for i, when in ((1, "01 10:00"), (2, "03 10:00"), (3, "05 10:00"))]
    for batch_id in (0, 1, 1, 2, 2):
        write(batches[batch_id], batch_id)
    assert [row[0] for row in written(spark, out)] == [1, 2]
    assert [r.log_id for r in once.open_rows(spark, out).collect()] == [3]


def test_hours_with_a_fast_clock(spark, scratch):
    feed, out, late = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/late"
    arrive(spark, feed, lambda: live.start_hourly_activity(spark, feed, out, late, f"{scratch}/checkpoint"))
    closed = {tuple(r) for r in live.read_hourly_activity(spark, out).collect()}
    assert closed == {(at("01 10:00"), 4, 1)}
    everything = {tuple(r) for r in live.read_hourly_activity(spark, out, feed_ended=True).collect()}
    assert everything == closed | {(at("01 13:00"), 1, 0), (at("02 10:00"), 1, 0)}
    assert [r.log_id for r in spark.read.parquet(late).collect()] == [5]


def test_sessions_with_a_fast_clock(spark, scratch):
    feed, out = f"{scratch}/feed", f"{scratch}/out"
    arrive(spark, feed, lambda: live.start_activity_sessions(spark, feed, out, f"{scratch}/checkpoint"))
    closed = {tuple(r) for r in live.read_activity_sessions(spark, out).collect()}
    assert closed == {(1, at("01 10:00"), at("01 10:09"), 2, 2), (1, at("01 10:41"), at("01 10:41"), 1, 1)}
    everything = {tuple(r) for r in live.read_activity_sessions(spark, out, feed_ended=True).collect()}
    assert everything == closed | {(1, at("01 13:50"), at("01 13:50"), 1, 1), (2, at("02 10:05"), at("02 10:05"), 1, 1)}

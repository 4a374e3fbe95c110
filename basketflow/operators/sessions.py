"""Sessionization that stays balanced when one user holds a large share of rows.

A session starts at a user's first event and at every event that comes more
than ``gap`` after the previous one. The textbook plan, a window partitioned
by user and ordered by time, sorts each user's whole history in one task; a
crawler account with a tenth of the log would then sit in a single task.

Here no window ever runs over events. Events are first summarised per
(user, time slot) with a grouped aggregation (partial aggregation, so a hot
user or a hot slot collapses map-side): the slot's first and last event time.
Because a slot is no longer than the gap, two consecutive events in the same
slot are never a session break, so every break sits at the first event of
some slot and is decided by the gap to the previous non-empty slot's last
event. A per-user window over slots (at most one row per slot, so bounded by
the time span, not by the number of events) marks the breaks and carries the
latest session start forward.

Copies of an event are dropped first by id, with partial aggregation, so
even a group of copies holding a large share of the log collapses map-side.
Each event then takes its slot's session start through an equi-join on
(user, slot), and sessions are one grouped aggregation: the event count is a
plain count and the distinct products use Spark's one-distinct plan, which
shuffles on (session, product) first, so a huge session is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.parsing import micros_between, ntz_seconds


def _slot(ts: str, slot_seconds: int) -> F.Column:
    return F.floor(ntz_seconds(ts) / F.lit(slot_seconds)).cast("bigint").alias("_slot")


def slot_session_starts(
    events: DataFrame,
    user: str = "user_id",
    ts: str = "activity_ts",
    gap_seconds: int = 1800,
    slot_seconds: int = 60,
) -> DataFrame:
    """(user, _slot, session_start): the session each non-empty slot's events belong to."""
    if slot_seconds > gap_seconds:
        raise ValueError("slot_seconds must not exceed gap_seconds")
    slots = (
        events.select(user, ts, _slot(ts, slot_seconds))
        .groupBy(user, "_slot")
        .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    )
    return _starts(slots, user, gap_seconds)


def _starts(slots: DataFrame, user: str, gap_seconds: int) -> DataFrame:
    """Session starts from one row per user and slot with its first and last event time."""
    gap_us = gap_seconds * 1_000_000
    by_user = Window.partitionBy(user).orderBy("_slot")
    prev_last = F.lag("_last").over(by_user)
    breaks = prev_last.isNull() | (micros_between(prev_last, F.col("_first")) > F.lit(gap_us))
    return (
        slots.withColumn("_break", F.when(breaks, F.col("_first")))
        .withColumn(
            "session_start",
            F.last("_break", ignorenulls=True).over(by_user.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .select(user, "_slot", "session_start")
    )


def with_session_starts(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """The events with the start of the session that each belongs to."""
    starts = slot_session_starts(events, gap_seconds=gap_seconds)
    return events.withColumn("_slot", _slot("activity_ts", 60)).join(starts, ["user_id", "_slot"]).drop("_slot")


def sessions(
    events: DataFrame,
    user: str = "user_id",
    ts: str = "activity_ts",
    product: str = "product_id",
    event_id: str = "log_id",
    gap_seconds: int = 1800,
    slot_seconds: int = 60,
) -> DataFrame:
    """One row per session: user, start, end, distinct events and distinct non-null products.

    ``events`` must not contain null users; rows sharing ``event_id`` are
    identical copies and count once.
    """
    starts = slot_session_starts(events, user, ts, gap_seconds, slot_seconds)
    unique = events.select(user, ts, product, event_id).dropDuplicates([event_id])
    return (
        unique.select(user, ts, product, _slot(ts, slot_seconds))
        .join(starts, [user, "_slot"])
        .groupBy(user, "session_start")
        .agg(
            F.max(ts).alias("session_end"),
            F.count(F.lit(1)).alias("events"),
            F.countDistinct(product).alias("products"),
        )
    )


def summarise_slots(events: DataFrame, *extra: F.Column) -> DataFrame:
    """Events per user, one-minute slot and product, with their first and last time.

    Summaries of separate batches of events add up: ``sessions_of_summaries``
    takes the union of them. ``extra`` aggregates are added as columns.
    """
    return events.groupBy("user_id", _slot("activity_ts", 60), "product_id").agg(
        F.min("activity_ts").alias("_first"), F.max("activity_ts").alias("_last"), F.count(F.lit(1)).alias("events"), *extra
    )


def sessions_of_summaries(summaries: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions as ``sessions`` finds them, from summaries of events that hold each event once."""
    slots = summaries.groupBy("user_id", "_slot").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    return (
        summaries.join(_starts(slots, "user_id", gap_seconds), ["user_id", "_slot"])
        .groupBy("user_id", "session_start")
        .agg(
            F.max("_last").alias("session_end"),
            F.sum("events").alias("events"),
            F.countDistinct("product_id").alias("products"),
        )
    )

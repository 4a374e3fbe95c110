"""Streaming analyses: start functions return a running ``StreamingQuery``;
read functions return the result written so far.

Every query keeps its progress in a checkpoint folder (which files were read,
and the state of its aggregations in the state store), so it can be stopped
and started again without losing or double counting rows. Outputs are either
Spark's exactly-once file sink (append mode) or the idempotent changelog of
``changelog.py`` (update mode).

Event-time rules: a row is late when it arrives more than ``LATE_AFTER_SECONDS``
after it happened; late rows are set aside. Time moves on by the newest
arrival, never by the newest event, so a client whose clock runs ahead closes
nothing for others. Each micro-batch saves additive summaries, and the read
functions return the hours and sessions that no row can change any more; with
``feed_ended=True`` they return those still open as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketflow.functions.parsing import MONEY_SUM_TYPE, micros_between, money, ntz_micros
from basketflow.operators.sessions import sessions_of_summaries, summarise_slots
from basketflow.plans.conversion import conversion_by_category
from basketflow.plans.landing import landing_activity_ingest, landing_activity_rejects
from basketflow.sources.landing import ACTIVITY_PREFIX, number_lines, scanned_lines
from basketflow.streaming import changelog, once
from basketflow.streaming.feeds import activity_feed, as_instant, as_wall_clock, landing_feed, transaction_feed

LATE_AFTER_SECONDS = 2 * 3600
SESSION_GAP_SECONDS = 30 * 60
#: Copies of an event are recognised while they arrive within this time of each other.
COPIES_WITHIN = "2 hours"


def _start(df: DataFrame, checkpoint_dir: str, *, mode: str, trigger: dict | None, sink=None, path=None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").start(path)


# Per-user interaction counts --------------------------------------------------


def start_user_interaction_counts(
    spark: SparkSession, feed_dir: str, output_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Keeps per-user interaction counts current in a changelog."""
    counts = (
        activity_feed(spark, feed_dir, max_files_per_trigger)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("interactions"))
    )
    return _start(counts, checkpoint_dir, mode="update", trigger=trigger, sink=changelog.batch_writer(output_dir))


def read_user_interaction_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current per-user counts."""
    return changelog.current_rows(spark, output_dir, ["user_id"])


# Deduplicated activity ---------------------------------------------------------


def start_dedupe_activity(
    spark: SparkSession, feed_dir: str, output_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Appends each new log id once; seen ids live in the state store, however far apart copies arrive."""
    unique = activity_feed(spark, feed_dir, max_files_per_trigger).dropDuplicates(["log_id"])
    return _start(unique, checkpoint_dir, mode="append", trigger=trigger, path=output_dir)


def read_dedupe_activity(spark: SparkSession, output_dir: str) -> DataFrame:
    """Events written so far, each once."""
    return spark.read.parquet(output_dir)


# Hourly activity by event time -----------------------------------------------


def _late(df: DataFrame) -> F.Column:
    return micros_between("activity_ts", "received_ts") > F.lit(LATE_AFTER_SECONDS * 1_000_000)


def _newest() -> F.Column:
    return F.max(ntz_micros("received_ts")).alias(once.NEWEST)


def _over(end: F.Column, newest: int) -> F.Column:
    """True where ``end`` (microseconds) is so long before the newest arrival that only late rows could still precede it."""
    return end + F.lit(LATE_AFTER_SECONDS * 1_000_000) <= F.lit(newest)


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Interactions and purchase events per whole hour of event time, and the newest arrival among them."""
    hours = rows.groupBy(F.window(as_instant(F.col("activity_ts")), "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("interactions"),
        F.count_if(F.col("activity_type") == "Purchase").alias("purchases"),
        _newest(),
    )
    return hours.select(as_wall_clock(F.col("w.start")).alias("window_start"), "interactions", "purchases", "newest_arrival")


def _add_hours(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start").agg(
        F.sum("interactions").alias("interactions"), F.sum("purchases").alias("purchases"), F.max(once.NEWEST).alias(once.NEWEST)
    )


def _close_hours(rows: DataFrame, newest: int) -> tuple[DataFrame, DataFrame]:
    hours = _add_hours(rows)
    over = _over(ntz_micros("window_start") + F.lit(3_600_000_000), newest)
    return hours.where(over).drop(once.NEWEST), hours.where(~over)


def start_hourly_activity(
    spark: SparkSession, feed_dir: str, output_dir: str, late_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Two queries: late rows to ``late_dir``; each hour's counts to ``output_dir``, once it is over."""
    feed = activity_feed(spark, feed_dir, max_files_per_trigger)
    late = _start(feed.where(_late(feed)), checkpoint_dir + "/late", mode="append", trigger=trigger, path=late_dir)
    counts = _start(
        feed.where(~_late(feed)), checkpoint_dir + "/hours", mode="append", trigger=trigger,
        sink=once.writer(output_dir, hourly_counts, _close_hours),
    )
    return late, counts


def read_hourly_activity(spark: SparkSession, output_dir: str, feed_ended: bool = False) -> DataFrame:
    """Counts of the hours that can no longer change; of all hours when the feed has ended."""
    final = once.final_rows(spark, output_dir)
    return final.unionByName(once.open_rows(spark, output_dir).drop(once.NEWEST)) if feed_ended else final


# Sessions ------------------------------------------------------------------------


def _close_sessions(rows: DataFrame, newest: int) -> tuple[DataFrame, DataFrame]:
    # An event exactly one gap after the last one would still belong to the session.
    over = _over(ntz_micros("session_end") + F.lit(SESSION_GAP_SECONDS * 1_000_000 + 1), newest)
    closed = sessions_of_summaries(rows, SESSION_GAP_SECONDS).where(over)
    # A user's sessions close in the order of time, so what lies behind the last closed one is open.
    behind = closed.groupBy("user_id").agg(F.max("session_end").alias("_closed"))
    left = rows.join(behind, "user_id", "left").where("_closed is null or _first > _closed").drop("_closed")
    return closed, left


def start_activity_sessions(
    spark: SparkSession, feed_dir: str, output_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Appends each session once, after it has closed.

    Open sessions are kept as summaries per user, minute and product; the only
    other state are the ids of the last hours' events, by which copies are dropped.
    """
    feed = activity_feed(spark, feed_dir, max_files_per_trigger)
    rows = (
        feed.where(F.col("user_id").isNotNull() & ~_late(feed))
        .withColumn("_arrival", as_instant(F.col("received_ts")))
        .withWatermark("_arrival", COPIES_WITHIN)
        .dropDuplicatesWithinWatermark(["log_id"])
    )
    summarise = lambda batch: summarise_slots(batch, _newest())
    return _start(rows, checkpoint_dir, mode="append", trigger=trigger, sink=once.writer(output_dir, summarise, _close_sessions))


def read_activity_sessions(spark: SparkSession, output_dir: str, feed_ended: bool = False) -> DataFrame:
    """Sessions that can no longer change; all sessions when the feed has ended."""
    final = once.final_rows(spark, output_dir)
    if not feed_ended:
        return final
    return final.unionByName(sessions_of_summaries(once.open_rows(spark, output_dir), SESSION_GAP_SECONDS))


# Cart reminders ------------------------------------------------------------------

REMIND_AFTER_SECONDS = 24 * 3600


def _cart_events(batch: DataFrame) -> DataFrame:
    """Events that open or end a wait for a purchase."""
    used = F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("activity_type").isin("AddToCart", "Purchase")
    return batch.where(used & ~_late(batch)).select(
        "log_id", "user_id", "product_id", F.col("activity_ts").alias("cart_ts"),
        (F.col("activity_type") == "Purchase").alias("bought"), ntz_micros("received_ts").alias(once.NEWEST),
    )


def unsettled_carts(events: DataFrame) -> DataFrame:
    """Cart events that no purchase and no new cart event of the same user and product follows within a day.

    At equal times a purchase comes last, and cart events come in the order of
    their ids, so only the next event has to be looked at.
    """
    order = Window.partitionBy("user_id", "product_id").orderBy("cart_ts", "bought", "log_id")
    waited = ntz_micros(F.lead("cart_ts").over(order)) - ntz_micros("cart_ts")
    waiting = events.withColumn("_waited", waited).where(~F.col("bought"))
    unsettled = waiting.where(F.col("_waited").isNull() | (F.col("_waited") > F.lit(REMIND_AFTER_SECONDS * 1_000_000)))
    return unsettled.select("log_id", "user_id", "product_id", "cart_ts")


def _close_carts(rows: DataFrame, newest: int) -> tuple[DataFrame, DataFrame]:
    # An event exactly a day later would still settle the wait. Events stay as long
    # as their own wait could be open, so copies and what settles earlier waits are known.
    events = rows.dropDuplicates(["log_id"])
    over = _over(ntz_micros("cart_ts") + F.lit(REMIND_AFTER_SECONDS * 1_000_000 + 1), newest)
    return unsettled_carts(events).where(over), events.where(~over)


def start_cart_reminders(
    spark: SparkSession, feed_dir: str, output_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Appends a reminder for each product that a user put in the cart and did not buy within a day, once nothing can settle it."""
    feed = activity_feed(spark, feed_dir, max_files_per_trigger)
    return _start(feed, checkpoint_dir, mode="append", trigger=trigger, sink=once.writer(output_dir, _cart_events, _close_carts))


def read_cart_reminders(spark: SparkSession, output_dir: str, feed_ended: bool = False) -> DataFrame:
    """Reminders that nothing can settle any more; when the feed has ended, those of all open waits as well."""
    final = once.final_rows(spark, output_dir)
    return final.unionByName(unsettled_carts(once.open_rows(spark, output_dir))) if feed_ended else final


# Category conversion ----------------------------------------------------------------


def start_category_conversion(
    spark: SparkSession, activity_dir: str, transaction_dir: str, output_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Keeps per-product funnels current from both feeds; categories are derived when read.

    A product's category is a per-product state (the greatest category of its
    kept sales), so when a later sale changes it, the product's counts move
    to the new category the next time the category totals are read.
    """
    acts = activity_feed(spark, activity_dir, max_files_per_trigger).select(
        "product_id",
        F.lit(1).alias("is_activity"),
        F.lit(None).cast(MONEY_SUM_TYPE).alias("amount"),
        F.lit(None).cast("string").alias("category"),
    )
    sales = transaction_feed(spark, transaction_dir, max_files_per_trigger).select(
        "product_id", F.lit(0).alias("is_activity"), money("revenue").alias("amount"), "category"
    ).where(F.col("amount").isNotNull())
    per_product = (
        acts.unionByName(sales)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum("is_activity").cast("bigint").alias("interactions"),
            F.count("amount").alias("purchases"),
            F.sum("amount").alias("revenue"),
            F.max("category").alias("category"),
        )
        .select(
            "product_id",
            F.coalesce("category", F.lit("")).alias("category"),
            "interactions",
            "purchases",
            F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM_TYPE).alias("revenue"),
        )
    )
    return _start(per_product, checkpoint_dir, mode="update", trigger=trigger, sink=changelog.batch_writer(output_dir))


def read_category_conversion(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current conversion per category, from the current per-product funnels."""
    return conversion_by_category(changelog.current_rows(spark, output_dir, ["product_id"]))


# Category revenue -----------------------------------------------------------------------


def start_category_revenue(
    spark: SparkSession, feed_dir: str, output_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Sales and revenue per sale category, each transaction id counted once."""
    sales = (
        transaction_feed(spark, feed_dir, max_files_per_trigger)
        .select("transaction_id", "category", money("revenue").alias("amount"))
        .where(F.col("category").isNotNull() & F.col("amount").isNotNull())
        .dropDuplicates(["transaction_id"])
    )
    totals = sales.groupBy("category").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("amount").cast(MONEY_SUM_TYPE).alias("revenue")
    )
    return _start(totals, checkpoint_dir, mode="update", trigger=trigger, sink=changelog.batch_writer(output_dir))


def read_category_revenue(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current sales and revenue per category."""
    return changelog.current_rows(spark, output_dir, ["category"])


# Landing ingest ---------------------------------------------------------------------------


def start_landing_ingest(
    spark: SparkSession, feed_dir: str, table_dir: str, quarantine_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Loads each new landing activity file once into the typed table and the quarantine."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        landing_activity_ingest(batch).write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")
        landing_activity_rejects(batch).write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")
        batch.unpersist()

    lines = landing_feed(spark, feed_dir, max_files_per_trigger).where(F.col("file_name").startswith(ACTIVITY_PREFIX))
    return _start(lines, checkpoint_dir, mode="append", trigger=trigger, sink=write)


def read_landing_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Accepted landing lines written so far."""
    return spark.read.parquet(table_dir).drop("batch")


def start_landing_text_ingest(
    spark: SparkSession, landing_dir: str, table_dir: str, quarantine_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Loads each new activity CSV text file under ``landing_dir`` once, with its line numbers.

    ``landing_dir`` is the landing root; files under ``landing/user_activity/``
    are taken. Each micro-batch numbers its files' lines split by split
    (``number_lines``), so a large file never has to be read by one task.
    """
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    text = reader.text(landing_dir)
    scanned = scanned_lines(text, landing_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch.withColumn("line_id", F.monotonically_increasing_id()))
        lines = lines.where(F.col("file_name").startswith(ACTIVITY_PREFIX)).persist()
        landing_activity_ingest(lines).write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")
        landing_activity_rejects(lines).write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")
        lines.unpersist()

    return _start(scanned, checkpoint_dir, mode="append", trigger=trigger, sink=write)

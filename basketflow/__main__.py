"""Command line: run one analysis over a data folder, or one of the four batch jobs.

    python -m basketflow list
    python -m basketflow run category_conversion --data /path/to/tables --out /path/result [--show 20]
    python -m basketflow job engaged-users --data /path/to/tables --out /path/folder
    python -m basketflow job conversion-report --data /path/to/tables --out /path/base
    python -m basketflow job peak-hour --data /path/to/tables --out /path/folder
    python -m basketflow job product-revenue --data /path/to/tables --out /path/folder
    python -m basketflow job engaged-users --landing /path/to/landing/root --out /path/folder

``--landing`` reads the CSV text files below a folder (``landing/...``)
instead of the ``raw_lines`` table.

    python -m basketflow stream user-counts --feed /feeds/activity --out /results/counts \
        --checkpoint /checkpoints/counts [--every "1 minute" | --until-empty]

runs a streaming analysis over a feed folder of Parquet files until stopped
(or, with ``--until-empty``, until the files present are processed).
``category-conversion`` takes a second feed, ``--transactions``; for
``landing-text`` the feed is a landing root of CSV text files.

    python -m basketflow report --parts /path/folder/parts --out /path/report.csv

builds the revenue report again from part files written earlier, and prints
how many of their lines could not be decoded.

    python -m basketflow write typed-transactions --data /path/to/tables --out /path/folder

writes a cleaned table: ``typed-transactions``, ``transaction-quarantine``
(accepted and set-aside rows), ``dedupe-activity``, ``activity-ingest`` or
``transaction-ingest`` (typed landing lines and their quarantine), or
``catalog`` (the current products of the landing catalog file, and its
rejected lines), or
``purchase-reconciliation`` (purchases that only the log or only the sales hold).

``--master`` sets the Spark master for local runs; on a cluster, submit with
spark-submit and leave it out.
"""

from __future__ import annotations

import argparse
import inspect
import os

from basketflow import analyses
from basketflow.plans import activity, customers, jobs, landing, quality
from basketflow.session import build_session
from basketflow.sources import tables
from basketflow.sources.landing import read_numbered_lines
from basketflow.streaming import live


def _hourly(spark, feed, out, checkpoint, trigger):
    return live.start_hourly_activity(spark, feed, out, out + "_late", checkpoint, trigger=trigger)


def _landing(spark, feed, out, checkpoint, trigger):
    return live.start_landing_ingest(spark, feed, out, out + "_quarantine", checkpoint, trigger=trigger)


def _landing_text(spark, feed, out, checkpoint, trigger):
    return live.start_landing_text_ingest(spark, feed, out, out + "_quarantine", checkpoint, trigger=trigger)


# Streams over one feed folder; late rows and quarantined lines go next to the output.
STREAMS = {
    "user-counts": live.start_user_interaction_counts,
    "dedupe-activity": live.start_dedupe_activity,
    "hourly-activity": _hourly,
    "sessions": live.start_activity_sessions,
    "cart-reminders": live.start_cart_reminders,
    "category-revenue": live.start_category_revenue,
    "landing-ingest": _landing,
    "landing-text": _landing_text,
}


def run_writer(spark, name: str, data: str, out: str) -> None:
    """Writes one cleaned table below ``out`` and prints what was set aside."""
    if name == "typed-transactions":
        rejected = quality.write_typed_transactions(tables.transactions(spark, data), os.path.join(out, "typed"))
        print(f"rejected rows: {rejected.first().rejected_rows}")
    elif name == "transaction-quarantine":
        counts = quality.run_transaction_quarantine(
            tables.transactions(spark, data), os.path.join(out, "accepted"), os.path.join(out, "quarantine")
        )
        for row in counts.orderBy("reason").collect():
            print(f"{row.reason}: {row.rows}")
    elif name == "dedupe-activity":
        print(activity.write_deduplicated_activity(tables.activity(spark, data), os.path.join(out, "activity")))
    elif name == "activity-ingest":
        print(landing.run_landing_activity_ingest(
            tables.raw_lines(spark, data), os.path.join(out, "activity"), os.path.join(out, "quarantine")
        ))
    elif name == "purchase-reconciliation":
        print(customers.run_purchase_log_reconciliation(tables.activity(spark, data), tables.transactions(spark, data), out))
    elif name == "catalog":
        raw = tables.raw_lines(spark, data)
        landing.load_catalog(raw).write.mode("errorifexists").parquet(os.path.join(out, "catalog"))
        landing.rejected_catalog_lines(raw).write.mode("errorifexists").parquet(os.path.join(out, "rejected"))
        print(f"rejected catalog lines: {landing.catalog_rejects(raw).first().rejected_lines}")
    else:
        print(landing.run_landing_transaction_ingest(
            tables.raw_lines(spark, data), os.path.join(out, "transactions"), os.path.join(out, "quarantine")
        ))


def analysis_names() -> list[str]:
    """Names of every ready-to-run analysis."""
    return sorted(
        name
        for name, fn in inspect.getmembers(analyses, inspect.isfunction)
        if fn.__module__ == analyses.__name__
    )


def main(argv: list[str] | None = None) -> None:
    """Parses the command line and runs the chosen analysis, job, writer or stream."""
    parser = argparse.ArgumentParser(prog="basketflow")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("name", choices=analysis_names())
    run.add_argument("--data", required=True)
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=0)
    job = sub.add_parser("job")
    job.add_argument("name", choices=["engaged-users", "conversion-report", "peak-hour", "product-revenue"])
    source = job.add_mutually_exclusive_group(required=True)
    source.add_argument("--data")
    source.add_argument("--landing")
    job.add_argument("--out", required=True)
    write = sub.add_parser("write")
    write.add_argument(
        "name",
        choices=["typed-transactions", "transaction-quarantine", "dedupe-activity", "activity-ingest", "transaction-ingest", "catalog", "purchase-reconciliation"],
    )
    write.add_argument("--data", required=True)
    write.add_argument("--out", required=True)
    stream = sub.add_parser("stream")
    stream.add_argument("name", choices=sorted([*STREAMS, "category-conversion"]))
    stream.add_argument("--feed", required=True)
    stream.add_argument("--transactions")
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--every", default="1 minute")
    stream.add_argument("--until-empty", action="store_true")
    report = sub.add_parser("report")
    report.add_argument("--parts", required=True)
    report.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    if args.command == "stream" and (args.name == "category-conversion") != bool(args.transactions):
        parser.error("--transactions goes with category-conversion, which needs it")

    if args.command == "list":
        for name in analysis_names():
            doc = (getattr(analyses, name).__doc__ or "").strip().split("\n")[0]
            print(f"{name:38s} {doc}")
        return
    spark = build_session(master=args.master)
    if args.command == "stream":
        trigger = {"availableNow": True} if args.until_empty else {"processingTime": args.every}
        if args.transactions:
            started = live.start_category_conversion(
                spark, args.feed, args.transactions, args.out, args.checkpoint, trigger=trigger
            )
        else:
            started = STREAMS[args.name](spark, args.feed, args.out, args.checkpoint, trigger=trigger)
        for query in started if isinstance(started, tuple) else (started,):
            query.awaitTermination()
        return
    if args.command == "report":
        print(jobs.report_from_parts(spark, args.parts, args.out))
        print(f"lines not decoded: {jobs.revenue_parts_bad_lines(spark, args.parts).first().bad_lines}")
        return
    if args.command == "write":
        run_writer(spark, args.name, args.data, args.out)
        return
    if args.command == "run":
        result = getattr(analyses, args.name)(spark, args.data)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        if args.show:
            result.show(args.show, truncate=False)
        return
    raw = read_numbered_lines(spark, args.landing) if args.landing else tables.raw_lines(spark, args.data)
    if args.name == "engaged-users":
        print(jobs.run_engaged_users_job(raw, args.out))
    elif args.name == "conversion-report":
        rejected = jobs.conversion_rejects(raw).first().rejected_lines
        print(jobs.run_conversion_report_job(raw, args.out))
        print(f"rejected transaction lines: {rejected}")
    elif args.name == "peak-hour":
        print(jobs.run_peak_hour_job(raw, args.out))
    else:
        errors = jobs.revenue_parse_errors(raw).first().parse_errors
        parts, report = jobs.run_product_revenue_report_job(
            spark, raw, os.path.join(args.out, "parts"), os.path.join(args.out, "report.csv")
        )
        print(parts)
        print(report)
        print(f"Error / Mapper_Parse_Error: {errors}")
        print(f"lines not decoded: {jobs.revenue_parts_bad_lines(spark, parts).first().bad_lines}")


if __name__ == "__main__":
    main()

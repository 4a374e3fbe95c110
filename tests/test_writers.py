"""Writers of typed and quarantine tables: nothing is lost between the outputs."""

import os

from basketflow.plans import activity, quality
from basketflow.sources import tables
from tests.conftest import data_root


def odd_dir():
    return os.path.join(data_root(), "odd")


def test_quarantine_keeps_every_row(spark, scratch):
    tx = tables.transactions(spark, odd_dir())
    acc, qua = os.path.join(scratch, "accepted"), os.path.join(scratch, "quarantine")
    counts = {r.reason: r.rows for r in quality.run_transaction_quarantine(tx, acc, qua).collect()}
    accepted = spark.read.parquet(acc).count()
    assert accepted + sum(counts.values()) == tx.count()
    assert set(counts) <= {"null_product", "bad_revenue", "bad_time"}
    assert spark.read.parquet(qua).columns == tx.columns + ["reason"]


def test_typed_transactions_written(spark, scratch):
    tx = tables.transactions(spark, odd_dir())
    path = os.path.join(scratch, "typed")
    rejected = quality.write_typed_transactions(tx, path).first().rejected_rows
    assert spark.read.parquet(path).count() + rejected == tx.distinct().count()


def test_dedupe_written(spark, scratch):
    act = tables.activity(spark, odd_dir())
    path = activity.write_deduplicated_activity(act, os.path.join(scratch, "dedup"))
    out = spark.read.parquet(path)
    assert out.count() == act.select("log_id").distinct().count()
    assert out.subtract(act).count() == 0

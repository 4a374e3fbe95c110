"""The command line runs analyses, jobs, writers and streams over a data folder."""

import os

from basketflow import analyses
from basketflow.__main__ import main
from basketflow.streaming import live
from tests.conftest import data_root


def test_list_names_every_analysis(capsys):
    main(["list"])
    out = capsys.readouterr().out
    assert "category_conversion" in out and "top_products_by_category" in out


def test_run_job_write_and_stream(spark, scratch, capsys):
    data = os.path.join(data_root(), "odd")
    main(["run", "peak_purchase_hour", "--data", data, "--out", os.path.join(scratch, "peak")])
    assert spark.read.parquet(os.path.join(scratch, "peak")).count() > 0
    main(["job", "engaged-users", "--data", data, "--out", os.path.join(scratch, "engaged")])
    assert len(spark.read.text(os.path.join(scratch, "engaged")).collect()) == 10
    main(["write", "transaction-quarantine", "--data", data, "--out", os.path.join(scratch, "clean")])
    assert "bad_revenue" in capsys.readouterr().out
    feed = os.path.join(scratch, "feed")
    spark.read.parquet(os.path.join(data, "shop_transactions.parquet")).write.parquet(feed)
    main(["stream", "category-revenue", "--feed", feed, "--out", os.path.join(scratch, "rev"),
          "--checkpoint", os.path.join(scratch, "ck"), "--until-empty"])
    assert spark.read.parquet(os.path.join(scratch, "rev")).count() > 0


def test_catalog_report_and_conversion_stream(spark, scratch, capsys):
    data = os.path.join(data_root(), "odd")
    main(["write", "catalog", "--data", data, "--out", scratch])
    assert spark.read.parquet(f"{scratch}/catalog").count() > 0
    assert "rejected catalog lines: " in capsys.readouterr().out

    main(["write", "purchase-reconciliation", "--data", data, "--out", f"{scratch}/purchases"])
    days = spark.read.parquet(f"{scratch}/purchases/days").collect()
    assert spark.read.parquet(f"{scratch}/purchases/unmatched").count() == sum(d.logged + d.sold - 2 * d.matched for d in days)

    # Made-up part files: one good line and one that is cut off.
    os.mkdir(f"{scratch}/parts")
    with open(f"{scratch}/parts/part-00000", "w") as part:
        part.write('"Toys"\t["Kite", 12.5, 2.5]\n"Toys"\t["Ball", "1\n')
    main(["report", "--parts", f"{scratch}/parts", "--out", f"{scratch}/report"])
    assert "lines not decoded: 1" in capsys.readouterr().out
    assert [r.ProductName for r in spark.read.csv(f"{scratch}/report", header=True).collect()] == ["Kite"]

    for name in ("shop_activity", "shop_transactions"):
        spark.read.parquet(f"{data}/{name}.parquet").write.parquet(f"{scratch}/{name}")
    main(["stream", "category-conversion", "--feed", f"{scratch}/shop_activity", "--transactions", f"{scratch}/shop_transactions",
          "--out", f"{scratch}/conversion", "--checkpoint", f"{scratch}/conversion-progress", "--until-empty"])
    expected = sorted(map(tuple, analyses.category_conversion(spark, data).collect()))
    assert sorted(map(tuple, live.read_category_conversion(spark, f"{scratch}/conversion").collect())) == expected

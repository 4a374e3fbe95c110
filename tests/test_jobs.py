"""The four batch jobs on small hand-written landing files, including their text outputs."""

import datetime
import glob
import os

import pytest
from pyspark.sql.utils import AnalysisException

from basketflow.plans import jobs

# Made-up landing files for the test; several lines are broken on purpose.
ACTIVITY = """LogID,UserID,ActivityType,ProductID,ActivityTimestamp
1,7,Browse,11,2024-01-01 09:00:00
2,7,AddToCart,11,2024-01-01 09:05:00
3,7,Purchase,11,2024-01-01 09:10:00
4,8,Browse,12,2024-01-01 10:00:00
5,8,Browse,99,2024-01-01 10:05:00
6,9,Browse,12,2024-01-01 11:00:00
7,9,Browse,11,2024-01-01 11:05:00
8,6
9,,,"""

TRANSACTIONS = """TransactionID,UserID,ProductCategory,ProductID,QuantitySold,RevenueGenerated,TransactionTimestamp
1,7,Books,11,2,20.00,2024-01-01 02:00:00
2,7,Books,11,1,10.00,2024-01-01 17:00:00
3,8,Books,12,3,30.00,2024-01-02 02:30:00
4,8,Books,13,1,5.00,2024-01-02 17:30:00
5,9,Books,14,1,4.00,not-a-time
6,9,Toys,21,1,8.50,2024-02-30 10:00:00
7,9,Toys,77,1,1.50
8,9,Toys,21,1,abc,2024-01-03 10:15:00
9,9
10,9,Furniture,41,1,3.00,2024-01-04 11:00:00"""

PRODUCTS = """ProductID,ProductName,ProductCategory,Price
11,Atlas,Books,10.00
12,"Birds, Illustrated",Books,10.00
13,Canals,Books,5.00
14,Dunes,Books,4.00
21,Kite,Toys,8.00
21,Kite,Outdoor,8.50
31,Unsold,Toys,1.00
41,Lamp, Furniture ,2.00"""


@pytest.fixture
def raw_lines(spark):
    rows = []
    line_id = 0
    for name, text in [
        ("landing/user_activity/a.csv", ACTIVITY),
        ("landing/transactions/t.csv", TRANSACTIONS),
        ("landing/products/products.csv", PRODUCTS),
    ]:
        for no, line in enumerate(text.split("\n"), start=1):
            line_id += 1
            rows.append((line_id, name, no, line))
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def read_text(path):
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, newline="") as fh:
            out.append(fh.read())
    return "".join(out)


def test_engaged_users(raw_lines, scratch):
    rows = [tuple(r) for r in jobs.engaged_users_job(raw_lines).collect()]
    assert sorted(rows, key=lambda r: -r[1]) == [("7", 3), ("8", 2), ("6", 1)]
    out = os.path.join(scratch, "engaged")
    jobs.run_engaged_users_job(raw_lines, out)
    assert read_text(out) == "7\t3\n8\t2\n6\t1\n"
    with pytest.raises(AnalysisException):
        jobs.run_engaged_users_job(raw_lines, out)


def test_conversion_report(raw_lines, scratch):
    got = {r.category: (r.interactions, r.purchases, r.conversion_rate, float(r.total_revenue))
           for r in jobs.conversion_report_job(raw_lines).collect()}
    assert got == {
        "": (1, 0, 0.0, 0.0),
        "Books": (6, 5, 5 / 6, 69.0),
        "Toys": (0, 2, 0.0, 10.0),
        "Furniture": (0, 1, 0.0, 3.0),
    }
    assert jobs.conversion_rejects(raw_lines).first().rejected_lines == 1
    when = datetime.datetime(2024, 5, 6, 7, 8, 9)
    path = jobs.run_conversion_report_job(raw_lines, scratch, when)
    assert path.endswith("output_task_20240506070809")
    text = read_text(path)
    assert "Books\tConversionRate: 0.8333333333333334, TotalRevenue: 69.0\n" in text
    assert text.startswith("\tConversionRate: 0.0, TotalRevenue: 0.0\n")


def test_peak_hour(raw_lines, scratch):
    got = sorted(tuple(r) for r in jobs.peak_hour_job(raw_lines).collect())
    assert got == [("Books", 2, 2), ("Furniture", 11, 1), ("Toys", 10, 2)]
    out = os.path.join(scratch, "peak")
    jobs.run_peak_hour_job(raw_lines, out)
    assert read_text(out) == (
        "Books\tMost Popular Hour: 2 with 2 purchases\n"
        "Furniture\tMost Popular Hour: 11 with 1 purchases\n"
        "Toys\tMost Popular Hour: 10 with 2 purchases\n"
    )


def test_product_revenue_report(spark, raw_lines, scratch):
    got = [(r.category, r.rank, r.product_id, r.product_name, float(r.total_revenue), float(r.price))
           for r in jobs.product_revenue_report_job(raw_lines).orderBy("category", "rank").collect()]
    assert got == [
        (" Furniture ", 1, "41", "Lamp", 3.0, 2.0),
        ("Books", 1, "11", "Atlas", 30.0, 10.0),
        ("Books", 2, "12", "Birds, Illustrated", 30.0, 10.0),
        ("Books", 3, "13", "Canals", 5.0, 5.0),
        ("Outdoor", 1, "21", "Kite", 8.5, 8.5),
    ]
    assert jobs.revenue_parse_errors(raw_lines).first().parse_errors == 2
    parts, report = os.path.join(scratch, "parts"), os.path.join(scratch, "report.csv")
    jobs.run_product_revenue_report_job(spark, raw_lines, parts, report)
    assert read_text(parts).splitlines()[2] == '"Books"\t["Birds, Illustrated", 30.0, 10.0]'
    csv_text = read_text(report)
    assert csv_text.startswith("Category,ProductName,TotalRevenue,Price\r\n Furniture ,Lamp,3.0,2.0\r\nBooks,Atlas,30.0,10.0\r\n")
    assert 'Books,"Birds, Illustrated",30.0,10.0\r\n' in csv_text
    assert csv_text.endswith("Outdoor,Kite,8.5,8.5\r\n")


def test_readback_counts_bad_lines(spark, scratch):
    # Made-up result parts for the test, with lines that are broken on purpose.
    folder = os.path.join(scratch, "parts")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-00000"), "w") as fh:
        fh.write('"Books"\t["A, b", 12.5, 3.0]\n')
        fh.write("not a result line\n")
        fh.write('"Toys"\t["Kite", 8.5]\n')
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write('"Books"\t["ignored", 1.0, 1.0]\n')
    rows = [tuple(r) for r in jobs.revenue_parts_readback(spark, folder).collect()]
    assert [(c, n, float(t), float(p)) for c, n, t, p in rows] == [("Books", "A, b", 12.5, 3.0)]
    assert jobs.revenue_parts_bad_lines(spark, folder).first().bad_lines == 2


def test_rebuilt_report_names_undecodable_lines(spark, scratch):
    # Made-up result lines for the test, most of them broken on purpose.
    good = ['"Caf\\u00e9 \\"x\\""\t["A\\\\b", 1.005, 2e1]', '"Toys"\t[ "Kite" ,-8.5,8]\r', '"Long"\t["' + '\\"x' * 100_000 + '", 1, 1]']
    bad = ['"T"\t["K", "1", 2]', '"T"\t[5, 1, 2]', 'null\t["K", 1, 2]', '"T"\t["K", NaN, 2]', '"T"\t["K", 007, 2]', '"T"\t["K", 1, 2, 3]', '"T" ["K", 1, 2]', ""]
    folder = os.path.join(scratch, "parts")
    os.makedirs(folder)
    for name, lines in (("part-00000", good), ("part-00001", bad)):
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.writelines(line + "\n" for line in lines)
    report, rest = os.path.join(scratch, "report"), os.path.join(scratch, "rest")
    rows = jobs.rebuild_revenue_report(spark, folder, report, rest).collect()
    found = {r.category: (r.product_name, float(r.total_revenue), float(r.price)) for r in rows if r.decoded}
    assert found == {'Caf\u00e9 "x"': ("A\\b", 1.01, 20.0), "Toys": ("Kite", -8.5, 8.0), "Long": ('"x' * 100_000, 1.0, 1.0)}
    assert all(r[1:] == (None,) * 4 for r in rows if not r.decoded)
    assert sorted(tuple(r) for r in spark.read.parquet(rest).collect()) == sorted(("part-00001", line) for line in bad)
    assert read_text(report).count("\r\n") == 4

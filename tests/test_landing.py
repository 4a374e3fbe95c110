"""Landing-file readers against brute-force Python and expected-result SQL."""

import os
from collections import Counter, defaultdict

import duckdb
import pytest

from basketflow import analyses as an
from basketflow.plans import jobs
from tests import brute
from tests.compare import assert_same_rows
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]

SQL_CASES = {
    "engaged_users_job": (an.engaged_users_job, jobs.ENGAGED_USERS_JOB_SQL),
    "conversion_report_job": (an.conversion_report_job, jobs.CONVERSION_REPORT_JOB_SQL),
    "peak_hour_job": (an.peak_hour_job, jobs.PEAK_HOUR_JOB_SQL),
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_matches_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    fn, sql = SQL_CASES[name]
    assert_same_rows(fn(spark, data_dir), data_dir, sql)


def raw(folder):
    path = os.path.join(data_root(), folder, "raw_lines.parquet")
    return duckdb.execute(f"SELECT line_id, file_name, line_no, line FROM read_parquet('{path}')").fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_records_match_character_rules(spark, folder):
    got = {r.line_id: list(r.fields) for r in an.parse_transaction_csv_lines(spark, os.path.join(data_root(), folder)).collect()}
    expected = {lid: brute.csv_record(line) for lid, f, _, line in raw(folder) if f.startswith("landing/transactions/")}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_transaction_ingest(spark, folder):
    expected = {}
    for _, f, no, line in raw(folder):
        if not f.startswith("landing/transactions/"):
            continue
        x = brute.csv_record(line)
        if x and x[0] == "TransactionID":
            continue
        if (len(x) == 7 and all(brute.digits(x[i]) for i in (0, 1, 3, 4)) and brute.plain(x[5])
                and brute.strict_ok(x[6])):
            expected[(f, no)] = (int(x[0]), int(x[1]), x[2], int(x[3]), int(x[4]), brute.cents(x[5]), x[6])
    got = {}
    for r in an.landing_transaction_ingest(spark, os.path.join(data_root(), folder)).collect():
        got[(r.file_name, r.line_no)] = (r.transaction_id, r.user_id, r.category, r.product_id, r.quantity,
                                         r.revenue, r.transaction_ts.strftime("%Y-%m-%d %H:%M:%S"))
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_catalog(spark, folder):
    best = {}
    for _, f, no, line in raw(folder):
        if f != "landing/products/products.csv" or no == 1:
            continue
        x = brute.csv_record(line)
        if len(x) < 4 or not brute.plain(x[3]):
            continue
        if x[0] not in best or best[x[0]][3] < no:
            best[x[0]] = (x[1], x[2], brute.cents(x[3]), no)
    got = {r.product_id: (r.product_name, r.category, r.price, r.line_no)
           for r in an.load_catalog(spark, os.path.join(data_root(), folder)).collect()}
    assert got == best


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_error_count(spark, folder):
    counts = defaultdict(Counter)
    for _, f, _, line in raw(folder):
        if not f.startswith("landing/transactions/"):
            continue
        x = brute.csv_record(line)
        kind = ("header" if x and x[0] == "TransactionID"
                else "error" if len(x) < 6 or not brute.plain(x[5]) else "accepted")
        counts[f][kind] += 1
        counts[f]["lines"] += 1
    got = {r.file_name: (r.lines, r.header_lines, r.errors, r.accepted)
           for r in an.parse_error_count(spark, os.path.join(data_root(), folder)).collect()}
    assert got == {f: (c["lines"], c["header"], c["error"], c["accepted"]) for f, c in counts.items()}
    for lines, header, errors, accepted in got.values():
        assert header + errors + accepted == lines


@pytest.mark.parametrize("folder", FOLDERS)
def test_product_revenue_report_job(spark, folder):
    catalog = {}
    totals = defaultdict(lambda: 0)
    for _, f, no, line in raw(folder):
        x = brute.csv_record(line)
        if f == "landing/products/products.csv":
            if no != 1 and len(x) >= 4 and brute.plain(x[3]) and (x[0] not in catalog or catalog[x[0]][2] < no):
                catalog[x[0]] = (x[1], x[2], no, brute.cents(x[3]))
        elif f.startswith("landing/transactions/"):
            if x and x[0] == "TransactionID":
                continue
            if len(x) >= 6 and brute.plain(x[5]):
                totals[x[3]] += brute.cents(x[5])
    by_cat = defaultdict(list)
    for pid, total in totals.items():
        if pid in catalog:
            name, cat, _, price = catalog[pid]
            by_cat[cat].append((-total, pid, name, price))
    expected = set()
    for cat, items in by_cat.items():
        for rank, (neg, pid, name, price) in enumerate(sorted(items)[:3], start=1):
            expected.add((cat, rank, pid, name, -neg, price))
    got = {tuple(r) for r in an.product_revenue_report_job(spark, os.path.join(data_root(), folder)).collect()}
    assert got == expected

"""Slot-based sessionization against a plain sort-and-scan on random event sets."""

import datetime
import random

from basketflow.operators.sessions import sessions

SCHEMA = "log_id bigint, user_id bigint, product_id bigint, activity_ts timestamp_ntz"
BASE = datetime.datetime(2024, 3, 9, 23, 0, 0)


def random_events(seed):
    rng = random.Random(seed)
    rows, log_id = [], 0
    for user in range(1, 6):
        t = BASE
        for _ in range(rng.randint(1, 60)):
            step = rng.choice([0, 1, 59, 60, 61, 1799, 1800, 1801, 3600, 7200])
            t = t + datetime.timedelta(seconds=step, microseconds=rng.choice([0, 0, 1, 999999]))
            log_id += 1
            product = rng.choice([1, 2, 3, None])
            for _ in range(rng.choice([1, 1, 1, 2, 3])):  # identical copies of one event
                rows.append((log_id, user, product, t))
    rng.shuffle(rows)
    return rows


def brute_sessions(rows, gap=datetime.timedelta(minutes=30)):
    unique = sorted(set(rows), key=lambda r: (r[1], r[3], r[0]))
    out, current = [], None
    for log_id, user, product, ts in unique:
        if current and current["user"] == user and ts - current["end"] <= gap:
            current["end"] = ts
            current["events"] += 1
            if product is not None:
                current["products"].add(product)
        else:
            current = {"user": user, "start": ts, "end": ts, "events": 1,
                       "products": set() if product is None else {product}}
            out.append(current)
    return sorted((s["user"], s["start"], s["end"], s["events"], len(s["products"])) for s in out)


def test_matches_sort_and_scan(spark):
    for seed in range(8):
        rows = random_events(seed)
        df = spark.createDataFrame(rows, SCHEMA)
        got = sorted(tuple(r) for r in sessions(df).select(
            "user_id", "session_start", "session_end", "events", "products").collect())
        assert got == brute_sessions(rows), seed

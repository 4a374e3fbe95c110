"""Line decoders against plain-Python statements of their rules on many random lines."""

import random

from pyspark.sql import functions as F

from basketflow.functions.parsing import csv_fields, split_fields
from tests import brute

ALPHABET = ['a', 'b', ',', ',', '"', '"', ' ', '\r', 'é', '1']


def random_lines(n=2000, seed=7):
    rng = random.Random(seed)
    return [''.join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def test_csv_fields_follow_the_quoting_rules(spark):
    lines = random_lines()
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: list(r.f) for r in df.select("i", csv_fields("line").alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == brute.csv_record(line), repr(line)


def test_comma_split_drops_only_trailing_empty_fields(spark):
    lines = random_lines(seed=11)
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: list(r.f) for r in df.select("i", split_fields("line").alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == brute.java_split(line), repr(line)
    assert df.select(F.min(F.size(split_fields("line")))).first()[0] >= 1


def random_times(n=3000, seed=5):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        y = rng.choice(["0000", "2024", "2023", "1999", "20a4"])
        mo = rng.choice(["00", "01", "02", "09", "12", "13", "1"])
        d = rng.choice(["00", "01", "28", "29", "30", "31", "32"])
        h = rng.choice(["00", "09", "23", "24", "25"])
        mi = rng.choice(["00", "30", "59", "60"])
        sec = rng.choice(["00", "30", "59", "60"])
        text = f"{y}-{mo}-{d} {h}:{mi}:{sec}"
        mutation = rng.random()
        if mutation < 0.1:
            text = " " + text
        elif mutation < 0.2:
            text = text.replace(" ", "T")
        elif mutation < 0.25:
            text = text + ".5"
        elif mutation < 0.3:
            text = text + "\n"
        out.append(text)
    return out


def lenient_reference(s):
    m = brute.re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})", s)
    if not m or m.group(1) == "0000":
        return None
    mo, d, h, mi, sec = (int(m.group(i)) for i in range(2, 7))
    if not (1 <= mo <= 12 and 1 <= d <= 31 and mi <= 59 and sec <= 59):
        return None
    if h <= 23:
        return h
    return 0 if (h == 24 and mi == 0 and sec == 0) else None


def test_time_parsers_follow_their_rules(spark):
    from basketflow.functions.parsing import lenient_hour, strict_timestamp

    texts = random_times()
    df = spark.createDataFrame([(i, s) for i, s in enumerate(texts)], "i int, s string")
    got = {r.i: (r.h, r.t) for r in df.select("i", lenient_hour("s").alias("h"), strict_timestamp("s").alias("t")).collect()}
    for i, s in enumerate(texts):
        assert got[i][0] == lenient_reference(s), repr(s)
        assert (got[i][1] is not None) == brute.strict_ok(s), repr(s)
        if got[i][1] is not None:
            assert got[i][1].strftime("%Y-%m-%d %H:%M:%S") == s


def test_money_follows_plain_decimal_rules(spark):
    from basketflow.functions.parsing import money

    rng = random.Random(3)
    pieces = ["1", "0", "9", "5", ".", "-", "+", " ", "e", ",", "$"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 8))) for _ in range(3000)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(texts)], "i int, s string")
    got = {r.i: r.m for r in df.select("i", money("s").alias("m")).collect()}
    for i, s in enumerate(texts):
        expected = brute.cents(s) if brute.plain(s) and len(s.lstrip("+-").split(".")[0]) <= 16 else None
        assert got[i] == expected, repr(s)

"""Report formatting: money in plain notation, JSON strings that decode back exactly."""

import json
from decimal import Decimal

from pyspark.sql import functions as F

from basketflow.plans.jobs import report_from_parts
from basketflow.sinks.reports import json_string, plain_number


def test_plain_number_matches_python_float_text(spark):
    values = ["771.00", "55996349.90", "12.34", "-5.00", "0.10", "0.00", "1234567890123.45"]
    df = spark.createDataFrame([(Decimal(v),) for v in values], "d decimal(28,2)")
    got = [r.s for r in df.select(plain_number(F.col("d")).alias("s")).collect()]
    assert got == [repr(float(v)) for v in values]


def test_json_string_round_trips(spark):
    # Made-up product names with quotes, backslashes, tabs and non-ASCII letters.
    names = ['Birds, "Illustrated"', "back\\slash", "tab\there", "Ærø café", ""]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [json.loads(r.j) for r in df.select(json_string(F.col("n")).alias("j")).collect()]
    assert got == names


def test_report_lines_are_decoded_by_many_tasks(spark, tmp_path):
    """Only the write is one task: as many tasks as there are part files read and decode them."""
    parts = tmp_path / "parts"
    parts.mkdir()
    for i in range(4):
        (parts / f"part-{i:05d}").write_text(f'"C{i}"\t["Name, {i}", {i + 1}0.5, 2.0]\n')
    spark.conf.set("spark.sql.files.openCostInBytes", 1 << 30)
    try:
        reader = spark.sparkContext.statusTracker()
        spark.sparkContext.setJobGroup("report", "one report")
        report_from_parts(spark, str(parts), str(tmp_path / "report"))
        stages = [reader.getStageInfo(s) for job in reader.getJobIdsForGroup("report") for s in reader.getJobInfo(job).stageIds]
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert max(s.numTasks for s in stages if s) == 4
    written = [f.read_bytes() for f in (tmp_path / "report").glob("part-*")]
    assert len(written) == 1 and written[0].count(b"\r\n") == 5

"""The shop's four batch jobs, end to end from the landing folder's CSV lines.

Each job reads the raw lines the way its export format demands, computes its
answer with the same operators as the table analyses, and writes text
results: the engagement top ten, the conversion report in a new run folder,
the peak purchase hour per category, and the best products per category as
JSON part files plus one CSV report. ``<name>_job`` functions return the
answer as a DataFrame; ``run_<name>_job`` functions also write it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.parsing import field, lenient_hour, money
from basketflow.operators.ranking import top_k_per_group
from basketflow.plans import sqltext
from basketflow.plans.conversion import conversion_by_category, funnel_by_product
from basketflow.plans.engagement import engagement_levels
from basketflow.plans.landing import classify_revenue_lines, load_catalog
from basketflow.plans.timing import peak_hours
from basketflow.sinks import reports
from basketflow.sources.landing import ACTIVITY_PREFIX, TRANSACTION_PREFIX, lines_under, split_lines

# Engagement job --------------------------------------------------------------


def engaged_users_job(raw_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ten largest distinct per-user line counts, one user (smallest text id) each."""
    lines = split_lines(lines_under(raw_lines, ACTIVITY_PREFIX))
    users = lines.where((F.col("n_fields") >= 2) & (field("fields", 1) != F.lit("LogID"))).select(
        field("fields", 2).alias("user_id")
    )
    counts = users.groupBy("user_id").agg(F.count(F.lit(1)).alias("interactions"))
    return engagement_levels(counts, k)


def run_engaged_users_job(raw_lines: DataFrame, output_dir: str) -> str:
    """Writes ``user<TAB>count`` lines, count descending; refuses an existing folder."""
    result = engaged_users_job(raw_lines)
    return reports.write_key_value_text(
        result, F.col("user_id"), F.col("interactions"), output_dir, [F.desc("interactions")]
    )


# Conversion job --------------------------------------------------------------


def _conversion_transactions(raw_lines: DataFrame) -> DataFrame:
    lines = split_lines(lines_under(raw_lines, TRANSACTION_PREFIX))
    return lines.where((F.col("n_fields") >= 6) & (field("fields", 1) != F.lit("TransactionID"))).select(
        field("fields", 3).alias("category"),
        field("fields", 4).alias("product_id"),
        money(field("fields", 6)).alias("amount"),
    )


def conversion_report_job(raw_lines: DataFrame) -> DataFrame:
    """Per category: activity lines, kept transaction lines, their ratio and revenue."""
    activity = split_lines(lines_under(raw_lines, ACTIVITY_PREFIX))
    activity_products = activity.where(
        (F.col("n_fields") >= 4) & (field("fields", 1) != F.lit("LogID"))
    ).select(field("fields", 4).alias("product_id"))
    sales = _conversion_transactions(raw_lines).where(F.col("amount").isNotNull())
    return conversion_by_category(funnel_by_product(activity_products, sales))


def conversion_rejects(raw_lines: DataFrame) -> DataFrame:
    """One row: transaction lines rejected for a revenue that is not a plain decimal."""
    return _conversion_transactions(raw_lines).agg(
        F.count_if(F.col("amount").isNull()).alias("rejected_lines")
    )


def conversion_report_lines(result: DataFrame) -> DataFrame:
    """The report text per category: ``ConversionRate: r, TotalRevenue: t`` in Java number notation."""
    value = F.concat(
        F.lit("ConversionRate: "), F.col("conversion_rate").cast("string"),
        F.lit(", TotalRevenue: "), F.col("total_revenue").cast("double").cast("string"),
    )
    return result.select("category", value.alias("report"))


def run_conversion_report_job(
    raw_lines: DataFrame, output_base: str, run_time: datetime.datetime | None = None
) -> str:
    """Writes the report into a new ``output_task_<yyyyMMddHHmmss>`` folder and returns its path."""
    path = reports.run_folder(output_base, run_time)
    lines = conversion_report_lines(conversion_report_job(raw_lines))
    return reports.write_key_value_text(lines, F.col("category"), F.col("report"), path, [F.asc("category")])


# Peak-hour job ---------------------------------------------------------------


def peak_hour_job(raw_lines: DataFrame) -> DataFrame:
    """Per category (field 3), the hour with most valid 7-field transaction lines."""
    lines = split_lines(lines_under(raw_lines, TRANSACTION_PREFIX)).where(F.col("n_fields") == 7)
    hist = (
        lines.select(field("fields", 3).alias("category"), lenient_hour(field("fields", 7)).alias("hour"))
        .where(F.col("hour").isNotNull())
        .groupBy("category", "hour")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    return peak_hours(hist).select("category", "peak_hour", "purchases")


def run_peak_hour_job(raw_lines: DataFrame, output_dir: str) -> str:
    """Writes ``category<TAB>Most Popular Hour: h with n purchases`` lines in category order."""
    result = peak_hour_job(raw_lines)
    value = F.format_string("Most Popular Hour: %d with %d purchases", F.col("peak_hour"), F.col("purchases"))
    return reports.write_key_value_text(result, F.col("category"), value, output_dir, [F.asc("category")])


# Product revenue job ---------------------------------------------------------


def product_revenue_report_job(raw_lines: DataFrame, k: int = 3) -> DataFrame:
    """Per catalog category the k products (text ids) with the highest revenue."""
    lines = classify_revenue_lines(raw_lines).where(F.col("kind") == "accepted")
    totals = (
        lines.select(field("fields", 4).alias("product_id"), money(field("fields", 6)).alias("amount"))
        .where(F.col("amount").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("amount").cast("decimal(28,2)").alias("total_revenue"))
    )
    ranked = top_k_per_group(
        totals.join(load_catalog(raw_lines), "product_id"),
        ["category"],
        [F.desc("total_revenue"), F.asc("product_id")],
        k,
    )
    return ranked.select("category", "rank", "product_id", "product_name", "total_revenue", "price")


def revenue_parse_errors(raw_lines: DataFrame) -> DataFrame:
    """One row: transaction lines the revenue job counts as parse errors."""
    return classify_revenue_lines(raw_lines).agg(F.count_if(F.col("kind") == "error").alias("parse_errors"))


_JSON_STRING = r'"(?:[^"\\\x00-\x1F]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
#: A result line: a JSON string, a tab, and a JSON array of a string and two numbers.
RESULT_LINE_RE = rf"^({_JSON_STRING})\t[ \t\r]*\[[ \t\r]*({_JSON_STRING})[ \t\r]*,[ \t\r]*({_JSON_NUMBER})[ \t\r]*,[ \t\r]*({_JSON_NUMBER})[ \t\r]*\][ \t\r]*\z"


def read_revenue_parts(spark: SparkSession, parts_dir: str) -> DataFrame:
    """Every line of the ``part-*`` files in a result folder, with its file's name.

    ``ok`` tells whether it decodes; where it doesn't, the decoded columns are null.
    """
    text = spark.read.option("pathGlobFilter", "part-*").option("lineSep", "\n").text(parts_dir)

    def part(i: int) -> Column:
        return F.when(F.col("ok"), F.regexp_extract("line", RESULT_LINE_RE, i))

    def string(i: int) -> Column:
        return F.from_json(F.concat(F.lit("["), part(i), F.lit("]")), "array<string>")[0]

    lines = text.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
    return lines.withColumn("ok", F.col("line").rlike(RESULT_LINE_RE)).select(
        "file_name", "line", "ok",
        string(1).alias("category"),
        string(2).alias("product_name"),
        part(3).try_cast("decimal(28,2)").alias("total_revenue"),
        part(4).try_cast("decimal(18,2)").alias("price"),
    )


def revenue_parts_readback(spark: SparkSession, parts_dir: str) -> DataFrame:
    """Well-formed result lines as (category, product_name, total_revenue, price)."""
    return read_revenue_parts(spark, parts_dir).where("ok").drop("file_name", "line", "ok")


def revenue_parts_bad_lines(spark: SparkSession, parts_dir: str) -> DataFrame:
    """One row: lines of the part files that do not decode."""
    return read_revenue_parts(spark, parts_dir).agg(F.count_if(~F.col("ok")).alias("bad_lines"))


def report_from_parts(spark: SparkSession, parts_dir: str, report_path: str) -> str:
    """Merges the part files of an earlier run into the CSV report; lines that don't decode are left out."""
    reports.write_csv_report(revenue_parts_readback(spark, parts_dir), report_path)
    return report_path


def rebuild_revenue_report(spark: SparkSession, parts_dir: str, report_path: str, bad_lines_path: str) -> DataFrame:
    """Writes the CSV report from existing part files, and every line that doesn't decode with its file's name.

    Returns one row per line of the part files; ``decoded`` is false where nothing could be read.
    """
    report_from_parts(spark, parts_dir, report_path)
    lines = read_revenue_parts(spark, parts_dir)
    lines.where("NOT ok").select("file_name", "line").write.parquet(bad_lines_path)
    return lines.select(F.col("ok").alias("decoded"), "category", "product_name", "total_revenue", "price")


def run_product_revenue_report_job(
    spark: SparkSession, raw_lines: DataFrame, parts_dir: str, report_path: str, parts: int = 1
) -> tuple[str, str]:
    """Writes the JSON part files, then merges them into the CSV report."""
    reports.write_revenue_parts(product_revenue_report_job(raw_lines), parts_dir, parts)
    return parts_dir, report_from_parts(spark, parts_dir, report_path)


_SPLIT_ACTIVITY = """(SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM raw_lines
  WHERE starts_with(file_name, 'landing/user_activity/'))"""
_SPLIT_TRANSACTIONS = """(SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM raw_lines
  WHERE starts_with(file_name, 'landing/transactions/'))"""

ENGAGED_USERS_JOB_SQL = f"""
SELECT min(user_id) AS user_id, interactions
FROM (SELECT f[2] AS user_id, count(*) AS interactions FROM {_SPLIT_ACTIVITY}
      WHERE len(f) >= 2 AND f[1] <> 'LogID' GROUP BY 1)
GROUP BY interactions ORDER BY interactions DESC LIMIT 10
"""

CONVERSION_REPORT_JOB_SQL = f"""
WITH a AS (SELECT f[4] AS product_id, count(*) AS interactions FROM {_SPLIT_ACTIVITY}
           WHERE len(f) >= 4 AND f[1] <> 'LogID' GROUP BY 1),
     s AS (SELECT f[3] AS category, f[4] AS product_id, {sqltext.money('f[6]')} AS amount
           FROM {_SPLIT_TRANSACTIONS} WHERE len(f) >= 6 AND f[1] <> 'TransactionID'),
     t AS (SELECT product_id, count(*) AS purchases, sum(amount) AS revenue, max(category) AS category
           FROM s WHERE amount IS NOT NULL GROUP BY 1),
     p AS (SELECT coalesce(t.category, '') AS category, coalesce(a.interactions, 0) AS interactions,
                  coalesce(t.purchases, 0) AS purchases, coalesce(t.revenue, 0) AS revenue
           FROM a FULL OUTER JOIN t ON a.product_id = t.product_id)
SELECT category, sum(interactions)::BIGINT AS interactions, sum(purchases)::BIGINT AS purchases,
       CASE WHEN sum(interactions) = 0 THEN 0.0
            ELSE sum(purchases)::DOUBLE / sum(interactions)::DOUBLE END AS conversion_rate,
       sum(revenue) AS total_revenue
FROM p GROUP BY category
"""

PEAK_HOUR_JOB_SQL = f"""
SELECT category, hour AS peak_hour, purchases FROM (
  SELECT f[3] AS category, {sqltext.lenient_hour('f[7]')} AS hour, count(*) AS purchases
  FROM {_SPLIT_TRANSACTIONS} WHERE len(f) = 7 AND {sqltext.lenient_hour('f[7]')} IS NOT NULL GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY category ORDER BY purchases DESC, hour) = 1
"""

"""Writers for the jobs' text results and reports.

Results written here are small (a few rows per category or a top ten), so
each is brought into one sorted partition before writing; the analyses that
produce them stay fully parallel. Every writer refuses to overwrite an
existing output folder unless told otherwise.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_string(c: Column) -> Column:
    """A string column rendered as a JSON string literal."""
    encoded = F.to_json(F.array(c))
    return F.substring(encoded, F.lit(2), F.length(encoded) - F.lit(2))


def plain_number(c: Column) -> Column:
    """A cents decimal as plain text with one trailing zero trimmed (771.00 -> 771.0)."""
    return F.regexp_replace(c.cast("string"), r"(\.[0-9])0\z", "$1")


def write_lines(lines: DataFrame, path: str, order: list[Column], mode: str = "errorifexists") -> str:
    """Writes a one-column DataFrame of text lines, sorted, into one part file."""
    # An exchange before the single writer keeps what made the lines parallel.
    lines.repartition(1).sortWithinPartitions(*order).select("value").write.mode(mode).text(path)
    return path


def write_key_value_text(
    df: DataFrame, key: Column, value: Column, path: str, order: list[Column], mode: str = "errorifexists"
) -> str:
    """``key<TAB>value`` lines; fails when the folder exists (unless ``mode`` says otherwise)."""
    lines = df.select(F.concat_ws("\t", key.cast("string"), value.cast("string")).alias("value"), *df.columns)
    return write_lines(lines, path, order, mode)


def run_folder(base: str, run_time: datetime.datetime | None = None) -> str:
    """``<base>/output_task_<yyyyMMddHHmmss>`` for the given (or current) run time."""
    run_time = run_time or datetime.datetime.now()
    return os.path.join(base, "output_task_" + run_time.strftime("%Y%m%d%H%M%S"))


def write_revenue_parts(top: DataFrame, path: str, parts: int = 1, mode: str = "errorifexists") -> str:
    """``JSON category<TAB>JSON [name, revenue, price]`` lines, category order, over ``parts`` files."""
    value = F.concat(
        F.lit("["), json_string(F.col("product_name")), F.lit(", "),
        plain_number(F.col("total_revenue")), F.lit(", "), plain_number(F.col("price")), F.lit("]"),
    )
    lines = top.select(
        F.concat(json_string(F.col("category")), F.lit("\t"), value).alias("value"), "category", "rank"
    )
    (
        lines.repartitionByRange(parts, "category")
        .sortWithinPartitions("category", "rank")
        .select("value")
        .write.mode(mode)
        .text(path)
    )
    return path


def write_csv_report(rows: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """CSV with header Category,ProductName,TotalRevenue,Price and CRLF line ends, one file."""
    report = rows.select(
        F.col("category").alias("Category"),
        F.col("product_name").alias("ProductName"),
        plain_number(F.col("total_revenue")).alias("TotalRevenue"),
        plain_number(F.col("price")).alias("Price"),
        F.col("total_revenue").alias("_revenue"),
    )
    (
        report.repartition(1)
        .sortWithinPartitions(F.asc("Category"), F.desc("_revenue"))
        .drop("_revenue")
        .write.mode(mode)
        .options(
            header=True,
            escape='"',
            lineSep="\r\n",
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        .csv(path)
    )
    return path

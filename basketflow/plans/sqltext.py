"""DuckDB SQL fragments used by the expected-result SQL that states what a query returns.

The SQL is an independent, brute-force statement of each result over the
same tables (registered as views under their table names); the tests compare
every Spark query against it.
"""

from __future__ import annotations


def plain_decimal(col: str) -> str:
    """SQL: true when the text is a plain decimal."""
    return f"coalesce(regexp_full_match({col}, '[+-]?[0-9]+(\\.[0-9]+)?'), false)"


def money(col: str) -> str:
    """SQL: plain-decimal text as cents, else null."""
    return f"(CASE WHEN {plain_decimal(col)} THEN try_cast({col} AS DECIMAL(18,2)) END)"


def lenient_hour(col: str) -> str:
    """SQL: hour of a lenient `yyyy-MM-dd HH:mm:ss` text (24:00:00 is hour 0), else null."""
    shape = "[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01]) ([01][0-9]|2[0-3]|24):[0-5][0-9]:[0-5][0-9]"
    return (
        f"(CASE WHEN coalesce(regexp_full_match({col}, '{shape}'), false) "
        f"AND substr({col}, 1, 4) <> '0000' "
        f"AND (substr({col}, 12, 2) <> '24' OR substr({col}, 15, 5) = '00:00') "
        f"THEN CAST(substr({col}, 12, 2) AS INTEGER) % 24 END)"
    )


def strict_ts(col: str) -> str:
    """SQL: timestamp of an exact `yyyy-MM-dd HH:mm:ss` text naming a real date and time, else null."""
    shape = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return (
        f"(CASE WHEN coalesce(regexp_full_match({col}, '{shape}'), false) "
        f"AND substr({col}, 1, 4) <> '0000' "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)"
    )


CURRENT_CATALOG = """(SELECT * FROM shop_products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no DESC) = 1)"""

USABLE_CATALOG = f"""(SELECT product_id, product_name, category,
    CAST(price AS DECIMAL(18,2)) AS price, line_no
  FROM shop_products
  WHERE category IS NOT NULL AND {plain_decimal('price')}
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no DESC) = 1)"""

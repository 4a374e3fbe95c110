"""What the operators share: reading Arrow text columns, and results that outlive executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.session import remove_folder, scratch_dir


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result to the shared checkpoint folder and read it from there.

    Later jobs start from the written files, so a lost executor costs no more
    than the tasks it was running. The returned DataFrame reads the files
    lazily, so they stay until ``discard`` removes them, or the folder's owner.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    settled = spark.read.schema(df.schema).parquet(path)
    settled.settled_at = path
    return settled


def discard(*settled: DataFrame) -> None:
    """Remove the files of settled results that nothing reads any more."""
    for df in settled:
        remove_folder(df.sparkSession, df.settled_at)


def hand_over_few_rows(spark: SparkSession, rows: int = 1000) -> None:
    """Let the session pass at most so many rows at a time to Python.

    Spark's default of 10,000 rows suits numbers; with long texts, each task
    would hold several such batches outside the heap. A lower setting stays.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, str(rows))


#: Tables with so few entries may be sent to every executor; with the narrow rows used here that is about 50 MB.
FEW = 1_000_000


def sent_if_small(df: DataFrame, lists: str | None = None) -> DataFrame:
    """A settled, narrow table, marked for broadcast when it is small; larger ones are joined by a shuffle.

    ``lists`` names an array column, whose elements then count as entries too.
    """
    entries = df.agg(F.count("*") + F.coalesce(F.sum(F.size(lists)), F.lit(0)) if lists else F.count("*")).first()[0]
    return F.broadcast(df) if entries <= FEW else df


#: Bits of the table that tells which keys may be listed, 8 MB. More keys than bits only mean that more rows are shuffled.
BITS = 1 << 26


def joined_where_listed(df: DataFrame, listed: DataFrame, on: list[str], how: str = "inner", lists: str | None = None) -> DataFrame:
    """Join wide rows with a settled, narrow table that has entries for some of them.

    A small table is sent to the rows. Otherwise both sides are shuffled, but
    only the rows whose first key stands in a bit table of fixed size, which
    every executor gets; the others surely have no entry. ``how`` is
    ``inner`` or ``left``.
    """
    small = sent_if_small(listed, lists)
    if small is not listed:
        return df.join(small, on, how)
    place = F.pmod(F.xxhash64(on[0]), F.lit(BITS))
    bit = F.bitmap_bit_position(place)
    tables = listed.groupBy(F.bitmap_bucket_number(place).alias("bit_table")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) != 0, F.lit(False))
    marked = df.withColumn("bit_table", F.bitmap_bucket_number(place)).join(F.broadcast(tables), "bit_table", "left").withColumn("listed", known).drop("bit_table", "bits")
    found = marked.where("listed").drop("listed").join(listed, on, how)
    return found if how == "inner" else found.unionByName(marked.where("not listed").drop("listed"), allowMissingColumns=True)


def text_blocks(texts: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of whole texts of about ``limit`` bytes.

    Yields the index of the block's first row, the UTF-8 bytes of its texts one
    after the other, and where each text begins in them (with the end as one
    more entry). Nulls count as empty texts.
    """
    column = pc.fill_null(texts, "").cast(pa.large_binary())
    if len(column) == 0:
        return
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A record batch of plain lists or NumPy arrays in the order of the schema."""
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

"""Keep one of all equal or nearly equal lines of a corpus, with DataFrame functions alone.

MinHash signatures over pieces of ``SPAN`` characters are cut into bands. Lines
that agree on a band are compared by the exact Jaccard similarity of their
shingles, the pieces of ``SHINGLE`` characters that begin at each character (a
shorter line is one shingle): first with the band's first line, then with all
lines of the band in other components. Sketches of the shingles rule out most
unlike pairs before their lines are read. Of each component the first line in
the corpus stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.components import connected
from basketflow.llm.tables import discard, sent_if_small, settle

SHINGLE = 5
#: Signatures are made of longer pieces, which unlike lines of one language rarely share, so that one value is enough for a band.
SPAN = 16
#: Lines with a similarity of 0.8 by shingles share 0.47 or more of their longer pieces, also where their edits lie
#: apart from each other; 99.4 % of such pairs meet in a band.
BANDS = 8
#: Orders the hashes anew for each band; multiples of the golden ratio spread evenly, so the orders differ from the first bits on.
MASKS = [(band * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF) - (1 << 63) for band in range(BANDS)]
#: A line's shingles set bits in so many 64-bit numbers.
SKETCH = 16
#: Bytes of a character in UTF-32, where a piece is found without reading what stands before it.
WIDE = 4


def _starts(length: Column, size: int) -> Column:
    """Where the pieces of ``size`` characters begin in a line of so many; a shorter line is one piece."""
    return F.sequence(F.lit(0), F.greatest(length - size, F.lit(0)))


def _piece(code: Column, start: Column, size: int) -> Column:
    return F.xxhash64(F.substring(code, start * WIDE + 1, F.lit(size * WIDE)))


def _shingles(line: str) -> Column:
    """The hashes of a line's shingles; lambdas hold what is used twice."""
    coded = F.array(F.encode(line, "UTF-32"))
    hashes = F.transform(coded, lambda code: F.array_distinct(F.transform(_starts(F.length(line), SHINGLE), lambda i: _piece(code, i, SHINGLE))))
    return hashes[0]


def _alike(a: str, b: str, similarity: float) -> Column:
    """Whether the sets of shingles of two lines are similar enough."""
    sets = F.array(F.struct(_shingles(a).alias("a"), _shingles(b).alias("b")))
    enough = lambda x: F.exists(F.array(F.size(F.array_intersect(x.a, x.b))), lambda n: n >= similarity * (F.size(x.a) + F.size(x.b) - n))
    return F.exists(sets, enough)


def _lines(documents: DataFrame) -> DataFrame:
    """Every line that isn't blank, with its text's number, its place in the text and a hash of its characters."""
    rows = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row_id"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return rows.where(F.col("line").rlike(r"\S")).withColumn("line_id", F.xxhash64("line"))


def _signatures(lines: DataFrame) -> DataFrame:
    """Each distinct line's ``bands``, and how many ``times`` it stands in the corpus."""
    # Encoded before the pieces are listed, so once for each line.
    coded = lines.select("line_id", F.length("line").alias("length"), F.encode("line", "UTF-32").alias("code"))
    pieces = coded.select("line_id", "code", F.explode(_starts(F.col("length"), SPAN)).alias("i"))
    pieces = pieces.select("line_id", "i", _piece(F.col("code"), F.col("i"), SPAN).alias("piece"))
    least = [F.min(F.col("piece").bitwiseXOR(F.lit(mask))).alias(f"m{b}") for b, mask in enumerate(MASKS)]
    bands = F.array(*(F.xxhash64(F.lit(b), f"m{b}") for b in range(BANDS)))
    return pieces.groupBy("line_id").agg(F.count_if(F.col("i") == 0).alias("times"), *least).select("line_id", "times", bands.alias("bands"))


def _sketches(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """For the lines with these ids, a ``sketch``: the bits that the shingles' hashes set, and the number of shingles with repeats."""
    coded = lines.join(sent_if_small(ids), "line_id").select("line_id", F.length("line").alias("length"), F.encode("line", "UTF-32").alias("code"))
    hashes = coded.select("line_id", "length", "code", F.explode(_starts(F.col("length"), SHINGLE)).alias("i"))
    hashes = hashes.select("line_id", "length", _piece(F.col("code"), F.col("i"), SHINGLE).alias("hash"))
    bits = hashes.select("line_id", "length", F.pmod(F.shiftright("hash", 6), F.lit(SKETCH)).alias("part"), F.expr("shiftleft(1L, cast(hash & 63 as int))").alias("bit"))
    parts = [F.bit_or(F.when(F.col("part") == k, F.col("bit")).otherwise(F.lit(0).cast("long"))).alias(f"b{k}") for k in range(SKETCH)]
    sketches = bits.groupBy("line_id").agg(F.max("length").alias("length"), *parts)
    count = F.greatest(F.col("length") - SHINGLE + 1, F.lit(1))
    n_bits = sum((F.bit_count(f"b{k}") for k in range(SKETCH)), F.lit(0))
    return sketches.select("line_id", F.struct(count.alias("n"), n_bits.alias("n_bits"), *(f"b{k}" for k in range(SKETCH))).alias("sketch"))


def _may_be_alike(a: Column, b: Column, similarity: float) -> Column:
    """False where two sketches prove that the lines aren't similar enough.

    Each bit that only one line sets stands for at least one shingle that the
    other lacks. Counting repeated shingles only raises the bound.
    """
    shared = sum((F.bit_count(a[f"b{k}"].bitwiseAND(b[f"b{k}"])) for k in range(SKETCH)), F.lit(0))
    # n - (n_bits - shared) >= similarity * (n + other n_bits - shared), solved for the shared bits.
    needed = lambda x, y: similarity * (x["n"] + y["n_bits"]) - x["n"] + x["n_bits"]
    return shared * (1 + similarity) >= F.greatest(needed(a, b), needed(b, a)) - 1e-6


def _verified(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Those of the settled pairs (``a``, ``b``) whose lines are similar enough."""
    ids = settle(pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct(), "line-ids")
    texts = lines.select("line_id", "line").join(sent_if_small(ids), "line_id").distinct()
    both = pairs.join(texts.toDF("a", "a_line"), "a").join(texts.toDF("b", "b_line"), "b")
    links = settle(both.where(_alike("a_line", "b_line", similarity)).select("a", "b"), "line-links")
    discard(ids)
    return links


def _components(signatures: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The component (``node``, ``component``) of each line that is similar to another of its bands."""
    banded = signatures.select("line_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("line_id").alias("a"), F.max("line_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    shared = settle(shared, "line-bands")
    # Most shared bands hold two lines, which are known already; the others' lines are looked up.
    named = settle(shared.where("n > 2").select("band", "a"), "line-larger-bands")
    larger = settle(banded.join(sent_if_small(named), "band"), "line-band-members")
    first = shared.where("n = 2").select("a", "b").union(larger.where("line_id != a").select("a", "line_id")).distinct()
    first = settle(first, "line-pairs")
    ids = settle(first.select(F.explode(F.array("a", "b")).alias("line_id")).distinct(), "line-shared-ids")
    sketches = settle(_sketches(lines, ids), "line-sketches")
    close = first.join(sketches.toDF("a", "a_sketch"), "a").join(sketches.toDF("b", "b_sketch"), "b")
    close = settle(close.where(_may_be_alike(F.col("a_sketch"), F.col("b_sketch"), similarity)).select("a", "b"), "line-close-pairs")
    links = _verified(close, lines, similarity)
    groups = connected(links)

    placed = larger.join(groups, larger.line_id == groups.node, "left").select("band", "line_id", F.coalesce("component", "line_id").alias("component"))
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("components")).where("components > 1")
    placed = settle(placed.join(main.select("band", "main"), "band").join(sketches, "line_id"), "line-open-bands")
    # Lines outside of a band's largest component meet all others, so that no component is paired with itself.
    outside = placed.where("component != main").select("band", F.col("line_id").alias("x"), F.col("component").alias("x_component"), F.col("sketch").alias("x_sketch"))
    both = outside.join(placed.select("band", "line_id", "component", "sketch"), "band").where("x_component != component")
    both = both.where(_may_be_alike(F.col("x_sketch"), F.col("sketch"), similarity))
    second = both.select(F.least("x", "line_id").alias("a"), F.greatest("x", "line_id").alias("b")).distinct().join(close, ["a", "b"], "left_anti")
    second = settle(second, "line-second-pairs")
    if not second.isEmpty():
        groups = connected(links.union(_verified(second, lines, similarity)))
    discard(shared, named, larger, first, ids, sketches, close, placed, second)
    return groups


def deduplicate_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Documents without the lines that stand, equal or nearly so, earlier in the corpus.

    Needs ``doc_id`` and ``text``. Returns the same rows with two columns,
    ``kept_text`` and ``n_dropped`` (lines taken out); columns of these names
    are replaced. Lines end at ``\\n``; the first line of a component by
    ``doc_id`` and place stays. Lines of nothing but white space stay, a carriage return included. A null text gives null; a
    text that loses every line becomes empty; rows with equal ``doc_id`` and
    text count as one document and keep the same lines.
    """
    lines = _lines(documents.select("doc_id", "text"))
    signatures = settle(_signatures(lines), "line-signatures")
    groups = _components(signatures, lines, similarity)
    # Lines that stand once and are like no other stay wherever they are, so only the rest are placed.
    grouped = signatures.join(groups, signatures.line_id == groups.node, "left").where("times > 1 or component is not null")
    grouped = settle(grouped.select("line_id", F.coalesce("component", "line_id").alias("component")), "line-groups")
    places = lines.select("line_id", "doc_id", "row_id", "at").join(sent_if_small(grouped), "line_id")
    places = settle(places.select("component", F.struct("doc_id", "row_id", "at").alias("place")), "line-places")
    firsts = settle(places.groupBy("component").agg(F.min("place").alias("first")), "line-firsts")
    dropped = places.join(sent_if_small(firsts), "component").where("place != first").select("place.row_id", "place.at")
    dropped = settle(dropped.groupBy("row_id").agg(F.collect_set("at").alias("dropped")), "line-drops")
    discard(signatures, grouped, places, firsts)
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_id")).join(sent_if_small(dropped, "dropped"), "row_id", "left")
    stays = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("dropped", i))
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(F.array_join(stays, "\n"))
    others = [F.col("row")[c].alias(c) for c in documents.columns if c not in ("kept_text", "n_dropped")]
    return rows.select(*others, text.alias("kept_text"), F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"))

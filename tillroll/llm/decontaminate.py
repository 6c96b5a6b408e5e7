"""Benchmark decontamination by templates.

Texts are brought into a template form: numbers, units after numbers, and
capitalised words become typed placeholders, the rest is lower-cased words.  A
capitalised word counts as a name wherever it stands, since names start sentences
too, and an item must have the same form whatever precedes it in a document.  Hashes
of eight-word windows of that form are joined with those of the benchmark, so a
question is found again after its names and numbers were changed.  Where a
window has hardly any plain words, as in headings and tables, the form says nothing
and only equal words match.  Matches on one alignment are then checked for slot
consistency: a value of the benchmark item must turn into one and the same
value throughout the document, and half of the words must be equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import sized_for_join, stored

WINDOW = 8
# Windows on one alignment that make a match: six cover 13 words in a row.
LEAST_WINDOWS = 6
CONSISTENT = 0.75
LEAST_PLAIN = 3  # plain words of a window whose placeholders may stand for any value
MOST_CHANGED = 0.5

# Marks a placeholder: followed by its type (n, u, p) and the value it stands for.
MARK = "\u0001"
# Units of measure and money that count as a slot after a number.
UNITS = (
    "mm cm m km in inch inches ft foot feet yard yards mile miles mg g kg ton tons tonnes lb lbs pound pounds oz ounce ounces "
    "ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks "
    "month months year years cent cents dollar dollars euro euros usd eur percent degrees mph kmh"
).split()


def template_words(text: Column) -> Column:
    """Words of the template form; placeholders keep their value behind the mark and type."""
    marked = F.regexp_replace(text, r"[\x01\s]+", " ")
    marked = F.regexp_replace(marked, r"\p{Lu}(?<![\p{L}\p{N}].)[\p{L}\p{N}]*", f"{MARK}p$0")
    marked = F.regexp_replace(marked, r"(?<![\p{L}\p{N}])\d+(?:[.,:/]\d+)*", f" {MARK}n$0 ")
    marked = F.regexp_replace(F.lower(marked), rf"({MARK}n\S+) +({'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", f"$1 {MARK}u$2")
    return F.split(F.trim(F.regexp_replace(marked, rf"[^\p{{L}}\p{{N}}{MARK}]+", " ")), " ")


def _windows(rows: DataFrame, key: str, at: str, values: bool = False) -> DataFrame:
    """(key, at, window): the hash of each eight-word window, built from those of one, two and four
    words; with the ``values`` of placeholders, or else with their types only."""
    shown = (lambda w: F.substring(w, 3, 1 << 30)) if values else (lambda w: F.substring(w, 1, 2))
    plain = lambda w: F.xxhash64(F.when(F.startswith(w, F.lit(MARK)), shown(w)).otherwise(w))
    hashes = rows.select(key, F.transform(template_words(F.col("text")), plain).alias("h"))
    width = 1
    while width < WINDOW:
        count = F.greatest(F.size("h") - width, F.lit(0))
        joined = F.zip_with(F.slice("h", 1, count), F.slice("h", width + 1, count), lambda a, b: F.xxhash64(a, b))
        # A select for each width: the hashes are used several times and must not be computed anew.
        hashes = hashes.select(key, joined.alias("h"))
        width *= 2
    # The outer form, as the plain one would add a filter that computes the hashes a second time.
    return hashes.select(key, F.posexplode_outer("h").alias(at, "window")).filter("window is not null")


def _bare_places(items: DataFrame) -> DataFrame:
    """(item_id, item_at) of the windows with hardly any plain words."""
    words = items.select("item_id", template_words(F.col("text")).alias("words")).filter(F.size("words") >= WINDOW)
    places = words.select("*", F.explode(F.sequence(F.lit(0), F.size("words") - WINDOW)).alias("item_at"))
    plain = F.size(F.filter(F.slice("words", F.col("item_at") + 1, WINDOW), lambda w: ~F.startswith(w, F.lit(MARK))))
    return places.filter(plain < LEAST_PLAIN).select("item_id", "item_at")


def _slots(rows: DataFrame, key: str, at: str, value: str) -> DataFrame:
    return (rows.select(key, F.posexplode_outer(template_words(F.col("text"))).alias(at, value))
            .filter(F.startswith(value, F.lit(MARK))))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item, one row per (doc_id, item_id).

    ``windows`` counts matching windows on the best alignment, ``slots`` the
    placeholders it covers, ``changed`` how many of them have other values than
    in the item.  ``docs`` needs doc_id and text, ``benchmark`` item_id and text.
    A match needs 13 words in a row, or the whole item if that is shorter; items
    under eight words match nothing, as they cannot be told from common phrases.
    Rows that repeat an id count once per id.  Null and empty texts, and null
    ids, match nothing."""
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    items = benchmark.select("item_id", "text").filter("item_id is not null").distinct()
    bare = stored(_bare_places(items).distinct(), "benchmark-bare-windows")
    place = ["item_id", "item_at"]
    item_windows = stored(_windows(items, "item_id", "item_at").distinct(), "benchmark-windows")
    telling = stored(item_windows.join(bare, place, "left_anti"), "benchmark-telling-windows")
    hits = _windows(docs, "doc_id", "doc_at").join(sized_for_join(telling), "window")
    if not bare.isEmpty():
        literal = stored(_windows(items, "item_id", "item_at", values=True).join(bare, place, "left_semi").distinct(), "benchmark-literal-windows")
        hits = hits.unionByName(_windows(docs, "doc_id", "doc_at", values=True).join(sized_for_join(literal), "window"))
    aligned = stored(hits.withColumn("shift", F.col("doc_at") - F.col("item_at")).groupBy("doc_id", "item_id", "shift").agg(
        F.count_distinct("doc_at").alias("windows"), F.min("item_at").alias("low"), (F.max("item_at") + WINDOW).alias("high")), "alignments")
    sizes = item_windows.groupBy("item_id").agg(F.count_distinct("item_at").alias("item_windows"))
    aligned = aligned.join(sizes, "item_id").filter(F.col("windows") >= F.least(F.lit(LEAST_WINDOWS), "item_windows"))
    found = stored(aligned.drop("item_windows"), "matches")
    ids = stored(found.select("doc_id").distinct(), "matched-documents")
    doc_slots = _slots(docs.join(sized_for_join(ids), "doc_id", "left_semi"), "doc_id", "at", "doc_value")
    paired = (found.join(_slots(items, "item_id", "item_at", "item_value"), "item_id").filter("item_at >= low and item_at < high")
              .withColumn("at", F.col("item_at") + F.col("shift")).join(doc_slots, ["doc_id", "at"]))
    # For each value of the item: its slots, and how many of them have the value's most common counterpart.
    match = ["doc_id", "item_id", "shift"]
    values = (paired.groupBy(*match, "item_value", "doc_value").agg(F.count("*").alias("times"))
              .groupBy(*match, "item_value").agg(F.sum("times").alias("slots"), F.max("times").alias("agreeing"),
                                                 F.sum(F.when(F.col("item_value") != F.col("doc_value"), F.col("times")).otherwise(0)).alias("changed")))
    slots = values.groupBy(*match).agg(*(F.sum(c).alias(c) for c in ("slots", "agreeing", "changed")))
    alike = (F.col("agreeing") >= CONSISTENT * F.col("slots")) & (F.col("changed") <= MOST_CHANGED * (F.col("high") - F.col("low")))
    checked = found.join(slots, match, "left").filter(F.col("slots").isNull() | alike)
    best = F.max(F.struct("windows", F.coalesce("slots", F.lit(0)).alias("slots"), F.coalesce("changed", F.lit(0)).alias("changed")))
    return checked.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns are kept."""
    found = stored(contaminated_documents(docs, benchmark).select(F.col("doc_id").alias("found_id")).distinct(), "contaminated")
    return docs.join(sized_for_join(found), docs["doc_id"] == found["found_id"], "left_anti")

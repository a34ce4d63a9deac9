"""Finding benchmark items inside training documents.

Every run of ten words of an item is a window, and a document is contaminated
by each window that it holds word for word.  A window has to share all its
shingles with such a place, so looking for its rarest one is enough; the few
places found are then compared in full.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchrank.sources.tables import table_path

WINDOW = 10
SHINGLE = 3
BLOCK_WINDOWS = 100_000     # item windows sent to all executors at once
# Digits, letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD), F.lit(0))


def _passage(words: Column | str, start: Column, length: Column | int) -> Column:
    """Words as one string, A-Z in lower case; ``start`` counts from 0."""
    return F.translate(F.array_join(F.slice(words, start + 1, length), " "), UPPER, LOWER)


def item_windows(items: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """(item_id, length, passage, width, key, offset) for each window.

    ``key`` is the window's rarest shingle by its count over all items, of
    ``width`` words (fewer only where the whole item is shorter), and
    ``offset`` its place in the window.
    """
    worded = items.select(F.col("item_id").cast("string").alias("item_id"),
                          _words("text").alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    windows = worded.select("item_id", "words", length.alias("length"), F.explode(
        F.sequence(F.lit(0), F.size("words") - length)).alias("start"))
    windows = windows.select("item_id", "length",
                             _passage("words", F.col("start"), F.col("length")).alias("passage"),
                             ).distinct()
    width = F.least("length", F.lit(shingle))
    shingles = windows.withColumn("width", width).withColumn("w", F.split("passage", " ")).select(
        "item_id", "length", "passage", "width", "w",
        F.explode(F.sequence(F.lit(0), F.col("length") - F.col("width"))).alias("offset"))
    shingles = shingles.withColumn(
        "key", _passage("w", F.col("offset"), F.col("width"))).drop("w")
    counts = shingles.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("item_id", "passage").orderBy("n", "key", "offset")
    return (shingles.join(counts, "key").withColumn("place", F.row_number().over(order))
            .where(F.col("place") == 1).drop("place", "n"))


def occurrences(docs: DataFrame, windows: DataFrame,
                block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """(the columns of docs but text, item_id, start, length) for each place
    where a document holds a window.

    Documents stay where they are: the windows are sent to all executors, in
    blocks of about ``block_windows``, each of which reads the documents once.
    """
    columns = [c for c in docs.columns if c != "text"]
    sizes = {r.width: r["count"] for r in windows.groupBy("width").count().collect()}
    found = []
    for width, n in sorted(sizes.items()):
        blocks = -(-n // block_windows)
        for block in range(blocks):
            some = windows.where((F.col("width") == width) & (
                F.pmod(F.xxhash64("passage"), F.lit(blocks)) == block)).select(
                    F.xxhash64("key").alias("key"), "item_id", "length", "passage", "offset")
            places = docs.select(*columns, _words("text").alias("words")).select(
                *columns, "words", F.posexplode("words").alias("at", "word"))
            parts = [F.col("word")] + [F.get("words", F.col("at") + i) for i in range(1, width)]
            key = F.xxhash64(F.translate(F.concat_ws(" ", *parts), UPPER, LOWER))
            start = F.col("at") - F.col("offset")
            found.append(
                places.withColumn("key", key).join(F.broadcast(some), "key")
                .where((start >= 0) & (start + F.col("length") <= F.size("words")))
                .where(_passage("words", F.greatest(start, F.lit(0)), F.col("length"))
                       == F.col("passage"))
                .select(*columns, "item_id", start.alias("start"), "length"))
    if not found:
        return docs.select(*columns, F.lit("").alias("item_id"), F.lit(0).alias("start"),
                           F.lit(0).alias("length")).where(F.lit(False))
    return reduce(DataFrame.union, found)


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, text_hash, n_hit, items) for each contaminated document.

    ``n_hit`` counts the words inside any occurrence, ``items`` holds the sorted
    ids of the items that occur.  Rows of one doc_id are told apart by their
    text; equal rows share one result.  An item without an id counts for n_hit
    only.  NULL texts and items have no words.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    found = occurrences(keyed, item_windows(items)).groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))))
        .alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items"))

    def step(done: Column, span: Column) -> Column:
        new = span["end"] - F.greatest(span["start"], done["reach"])
        return F.struct((done["hit"] + F.greatest(new, F.lit(0))).alias("hit"),
                        F.greatest(done["reach"], span["end"]).alias("reach"))

    hit = F.aggregate("spans", F.struct(F.lit(0).alias("hit"), F.lit(0).alias("reach")), step,
                      lambda done: done["hit"])
    return found.select("doc_id", "text_hash", hit.cast("long").alias("n_hit"), "items")


def _joined(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    f = found.withColumnsRenamed({"doc_id": "__id", "text_hash": "__hash"})
    same = F.col("__doc").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__hash"))
    return docs.join(f, same, how).drop("__id", "__hash", "__doc", "__text")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no window of any item."""
    keyed = docs.withColumns({"__doc": F.col("doc_id"), "__text": F.xxhash64("text")})
    return _joined(keyed, contamination(docs, items), "left_anti")


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark words in every document: doc_id, n_words, n_hit, n_items,
    items_sha256 (digest of the sorted ids) and contaminated."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    found = contamination(docs, spark.read.parquet(table_path(tables, "benchmark")))
    counted = docs.select("doc_id", F.col("doc_id").alias("__doc"),
                          F.xxhash64("text").alias("__text"),
                          F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
                          .alias("n_words"))
    hit = F.coalesce("n_hit", F.lit(0))
    ids = F.coalesce("items", F.array().cast("array<string>"))
    return _joined(counted, found, "left").select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))

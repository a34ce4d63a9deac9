"""Document fingerprints that notice where text has moved.

Runs of five words, numbered where they repeat, are hashed, and the smallest
hashes are selected: a fair sample that edited copies mostly share.  The sample
keeps its order in the text, and each pair of neighbours is hashed into one
element of the signature, so reordered passages change it too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchrank.sources.tables import table_path

SHINGLE = 5
SELECTED = 64       # smallest hashes kept
WORD = r"[^\x20\x09-\x0D]+"
PLACE_BITS = 26     # a place in the text, packed below its hash for sorting
PLACES = (1 << PLACE_BITS) - 1


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), 0)


def _repeats(packed: Column, i: Column) -> Column:
    """How many equal hashes stand before place ``i`` of a sorted array, by
    doubling steps, so that one long run costs little."""
    own = F.shiftright(F.get(packed, i), PLACE_BITS)

    def same(back: Column) -> Column:
        return F.coalesce(F.shiftright(F.get(packed, i - back), PLACE_BITS) == own, F.lit(False))

    steps = F.array(*[F.lit(1 << k) for k in range(PLACE_BITS - 1, -1, -1)])
    return F.when(same(F.lit(1)), F.aggregate(steps, F.lit(0), lambda n, step: F.when(
        same(n + step), n + step).otherwise(n))).otherwise(F.lit(0))


def _pack(hash_: Column, place: Column) -> Column:
    return hash_.bitwiseAND(F.lit(~PLACES)).bitwiseOR(place.cast("long"))


def signature(text: Column, shingle: int = SHINGLE, selected: int = SELECTED) -> Column:
    """The signature of a whole text: an array of distinct hashes.

    A text of fewer than ``shingle`` words counts as one run; without words the
    signature is empty.  NULL counts as empty.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    runs = _let(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - (shingle - 1), F.lit(1))),
        lambda i: _pack(F.xxhash64(F.slice(w, i, shingle)), i)))
    numbered = _let(F.sort_array(runs), lambda p: F.transform(p, lambda v, i: _pack(
        F.xxhash64(F.shiftright(v, PLACE_BITS), _repeats(p, i)), v.bitwiseAND(F.lit(PLACES)))))
    # The place moves to the front to restore the order of the text.
    sample = F.sort_array(F.transform(
        F.slice(F.sort_array(numbered), 1, selected),
        lambda v: F.shiftleft(v.bitwiseAND(F.lit(PLACES)), 63 - PLACE_BITS).bitwiseOR(
            F.shiftrightunsigned(v, PLACE_BITS + 1))))
    rest = F.lit((1 << (63 - PLACE_BITS)) - 1)
    pairs = _let(sample, lambda s: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(s) - 2, F.lit(0))),
        lambda i: F.xxhash64(F.get(s, i).bitwiseAND(rest), F.get(s, i + 1).bitwiseAND(rest))
        .bitwiseAND(F.lit(0xFFFFFFFF))))
    return F.when(F.coalesce(text, F.lit("")).rlike(WORD), F.array_distinct(pairs)).otherwise(
        F.array().cast("array<bigint>"))


def written(signature_: str) -> Column:
    """A signature as a string of eight hex digits per element."""
    return F.array_join(F.transform(signature_, lambda h: F.lower(F.lpad(F.hex(h), 8, "0"))), "")


def likeness(a: str, b: str) -> Column:
    """Share of elements that two signatures have in common, 0 to 1; two empty
    ones are alike."""
    both = F.size(F.array_union(a, b))
    return F.when(both == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / both)


def with_next(docs: DataFrame, partitions: int) -> DataFrame:
    """Rows of (doc_id, text, own) with ``next``, the text and own of the next
    document in ascending order of doc_id; the first follows the last.

    The ids are cut into ranges of about equal size.  The first rows of a range
    also visit the range before, where they close the last document's gap, so
    all texts are moved just once.  Rows of one doc_id are ordered by their
    text's hash; rows without a doc_id come first.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "own",
                       F.coalesce("doc_id", F.lit(-(1 << 63))).alias("place"))
    shares = [i / partitions for i in range(partitions)]
    starts = docs.agg(F.percentile_approx("place", shares, 10 * partitions + 1000),
                      F.min("place")).first()
    starts = sorted({*(starts[0] or []), *([] if starts[1] is None else [starts[1]])})
    first = F.split(F.lit(",".join(map(str, starts))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << k) for k in range(len(starts).bit_length(), -1, -1)])
    range_ = F.aggregate(steps, F.lit(0), lambda n, step: F.when(
        F.get(first, n + step - 1) <= F.col("place"), n + step).otherwise(n))
    before = F.when(F.col("range") == 1, F.lit(len(starts))).otherwise(F.col("range") - 1)
    home = F.struct(F.col("range").alias("range"), F.lit(False).alias("guest"))
    away = F.struct(before.alias("range"), F.lit(True).alias("guest"))
    visits = F.when(F.get(first, F.col("range") - 1) == F.col("place"),
                    F.array(home, away)).otherwise(F.array(home))
    placed = docs.withColumn("range", range_).select(
        "doc_id", "text", "own", "place", F.explode(visits).alias("visit"))
    order = Window.partitionBy("visit.range").orderBy("visit.guest", "place", F.xxhash64("text"))
    return placed.withColumn("next", F.lead(F.struct("text", "own")).over(order)).where(
        ~F.col("visit.guest")).select("doc_id", "text", "own", "next")


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of an edited text, in which the next
    document's opening replaces the last quarter: doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = spark.read.parquet(table_path(tables, "documents")).select(
        "doc_id", "text", signature(F.col("text")).alias("own"))
    docs = with_next(docs, partitions)
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter),
                      F.substring("next.text", F.lit(1), quarter))
    signed = docs.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"),
                         "own", F.col("next.own").alias("next"))
    signed = signed.withColumn("changed", signature(F.col("edited")))
    return signed.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        written("own").alias("fingerprint"), written("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "next").alias("near_next"))

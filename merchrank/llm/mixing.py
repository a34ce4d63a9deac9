"""Mixing document sources to target weights.

A training mix should hold each source in a wanted proportion, whatever the
sources' own sizes.  Sources that are too small for their share are repeated,
but only so often; what they can't fill goes to the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchrank.operators.ranking import numbered
from merchrank.session import stored
from merchrank.sources.tables import table_path

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEEDS = 64          # draws of the extra copies to choose from, for each source
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    The sources, ordered by name with NULL last, take ``weights`` in turn and
    share the total size by them.  A target stops at ``max_repeats`` times its
    source's size; the excess is shared anew by weight until no target is
    above.  Each sharing is one small aggregate, so the table of sources stays
    distributed however many there are.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = numbered(by_source, [F.col("source").isNull(), "source"], "place")
    turn = F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int")
    weighted = stored(placed.select(
        "source", "source_size",
        F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
        (F.col("source_size") * float(max_repeats)).alias("most")), "sources")

    level, full = 0.0, -1
    while True:
        over = F.col("most") < F.lit(level) * F.col("weight")
        now = weighted.agg(
            F.sum("source_size").alias("total"), F.count_if(over).alias("full"),
            F.coalesce(F.sum(F.when(over, F.col("most"))), F.lit(0.0)).alias("given"),
            F.sum(F.when(~over, F.col("weight"))).alias("open")).first()
        if now.full == full or not now.open:
            break
        level, full = (now.total - now.given) / now.open, now.full
    return weighted.select("source", "source_size",
                           F.least("most", F.lit(level) * F.col("weight")).alias("target"))


def _rate() -> Column:
    """Copies per document of a source; 0 for a source of size 0."""
    return F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)


def _drawn(seed: Column) -> Column:
    """Whether a row gets one more copy, with a probability equal to the
    fraction of its source's rate."""
    toss = F.pmod(F.xxhash64("coin", seed), F.lit(1 << 40)) / float(1 << 40)
    return toss < _rate() - F.floor(_rate())


def _with_source(docs: DataFrame, sources: DataFrame) -> DataFrame:
    s = sources.withColumnRenamed("source", "__source")
    return docs.join(s, docs["source"].eqNullSafe(s["__source"]), "left").drop("__source")


def nearest_seeds(docs: DataFrame, targets: DataFrame, seeds: int = SEEDS) -> DataFrame:
    """Add to targets the seed whose draws bring each source nearest to its
    target, the smallest of equals.

    The extra copies of a source with few documents, or with one very long
    text, often miss its target in a single draw.  All draws are totalled in
    one pass over rows of (source, size, coin), summed before the shuffle.
    """
    extra = [F.coalesce(F.sum(F.when(_drawn(F.lit(i)), F.col("size"))), F.lit(0)) for i in range(seeds)]
    totals = (_with_source(docs, targets).groupBy("source", "source_size", "target")
              .agg(F.array(*extra).alias("extra")))
    miss = F.transform("extra", lambda words, i: F.struct(
        F.abs(F.floor(_rate()) * F.col("source_size") + words - F.col("target")), i.alias("seed")))
    return totals.select("source", "source_size", "target", F.array_min(miss)["seed"].alias("seed"))


def with_copies(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Add source_size, target and copies to rows of (doc_id, source, size,
    coin, ...): floor(rate) copies, and one more with a probability equal to the
    rate's fraction, where rate = target / source_size.

    ``coin`` is a hash of the row's content, so reruns and lost executors make
    the same choice.  A source of size 0 is taken 0 times.
    """
    return (_with_source(docs, sources)
            .withColumn("copies", F.floor(_rate()) + _drawn(F.col("seed")).cast("long")).drop("seed"))


def _sized(docs: DataFrame) -> DataFrame:
    """The few columns that every choice rests on, stored so that the texts
    are read for them once."""
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              F.xxhash64("doc_id", "text").alias("coin")), "sizes")


def mixture(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
            max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed documents themselves: one row per copy, numbered by ``copy``
    unless docs has a column of that name.

    NULL texts have size 0 and are drawn like any other row of their source.
    """
    sized = _sized(docs)
    sources = nearest_seeds(sized, source_targets(sized, weights, max_repeats))
    whole = docs.select(F.struct("*").alias("row"), "source", word_count(F.col("text")).alias("size"),
                        F.xxhash64("doc_id", "text").alias("coin"))
    drawn = with_copies(whole, sources).where(F.col("copies") > 0).select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return drawn.select("row.*", "copy") if "copy" not in docs.columns else drawn.select("row.*")


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the mix takes: doc_id, size,
    source_size, target (of the source) and taken."""
    sized = _sized(spark.read.parquet(table_path(tables, "documents")))
    drawn = with_copies(sized, nearest_seeds(sized, source_targets(sized)))
    return drawn.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))

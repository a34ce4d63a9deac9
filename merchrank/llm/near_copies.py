"""Near copies: documents whose word shingles agree by 80 percent or more.

Two such documents share so many shingles that they must meet in the first few
of any common order.  Each document therefore sends only a prefix of its
shingles at first.  A prefix of the least length promises one shared shingle,
which many strangers have too; each one added promises one more.

Candidates are costly where passages are common.  So documents that keep the
promise of a short prefix get the longest one, all their shingles, and have to
share 80 percent of them.  The few that do fall apart into neighbourhoods, small
sets of documents that may be alike, in which the sets themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchrank.llm.components import connected_components
from merchrank.llm.hashing import mixed, pieces, word_shingles
from merchrank.session import stored
from merchrank.sources.tables import table_path

SHINGLE = 5
ALIKE = 80             # percent of the union that the intersection must reach
LENGTHEN = 10          # short prefix: one more promised shingle for this many
BLOCK = 512            # documents compared with each other in one task, times two
SEND_IDS = 1_000_000   # ids sent to all executors at most
_SETS = ("doc_id long, n_shingles long, h1 long, h2 long, promised int, met int, "
         "prefix array<long>, marks array<long>")


def _share(n: int) -> int:
    """Least size of a set, or of its intersection, that is alike to n shingles."""
    return -(-n * ALIKE // 100)


def _lists(values: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    """Values grouped by their row, which ascends, as an Arrow list per row."""
    ends = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(values.view(np.int64)))


def shingle_sets(docs: DataFrame) -> DataFrame:
    """Size, two hashes and a short prefix of every document's shingle set.

    ``promised`` is how many shingles of the prefix any alike document has in
    its own.  Shingles that several documents of a batch have are counted in
    ``met`` at once, and ``marks`` shows them to other batches just once.  Of
    equal sets in a batch, only the first has a prefix.  Rows without doc_id have
    none and count for nobody, as they link with nothing.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, sizes, hashes, prefixes = set(), [], [], []
            named = batch.column(0).is_valid().to_pylist()
            found = (s for texts in pieces(batch.column(1)) for s in word_shingles(texts, SHINGLE))
            for s, has_id in zip(found, named):
                n, own = len(s), (s.sum(), mixed(s).sum())
                sizes.append(n)
                hashes.append(own)
                new = has_id and n > 0 and own not in seen
                if has_id:
                    seen.add(own)
                prefixes.append(s[:n - _share(n) + 1 + n // LENGTHEN if new else 0].copy())
            if not sizes:
                continue
            row = np.repeat(np.arange(len(sizes)), [len(p) for p in prefixes])
            tokens = np.concatenate(prefixes)
            _, first, token, count = np.unique(
                tokens, return_index=True, return_inverse=True, return_counts=True)
            several = count[token] > 1
            marks = np.sort(first[count > 1])
            h1, h2 = np.array(hashes, np.uint64).view(np.int64).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(h1), pa.array(h2),
                 pa.array([1 + _share(n) // LENGTHEN for n in sizes], pa.int32()),
                 pa.array(np.bincount(row[several], minlength=len(sizes)).astype(np.int32)),
                 _lists(tokens[~several], row[~several], len(sizes)),
                 _lists(tokens[marks], row[marks], len(sizes))],
                names=["doc_id", "n_shingles", "h1", "h2", "promised", "met", "prefix", "marks"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sets, _SETS)


def candidates(sets: DataFrame) -> DataFrame:
    """(doc_id) of documents whose prefix shares as many shingles with others as
    an alike document would promise.  One document stands for all equal sets."""
    sets = sets.where(F.col("doc_id").isNotNull())
    tokens = sets.select("doc_id", F.explode("prefix").alias("token")).union(
        sets.select(F.lit(None).cast("long"), F.explode("marks")))
    shared = (tokens.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("token")))
              .where((F.col("n") > 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.count(F.lit(1)).alias("more")))
    kept = F.col("met") + F.coalesce("more", F.lit(0)) >= F.col("promised")
    return (sets.join(shared, "doc_id", "left").where(kept)
            .groupBy("h1", "h2").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct())


def neighbourhoods(docs: DataFrame) -> DataFrame:
    """(doc_id, place) such that alike documents of docs share a place; those
    that can't be alike to any other are left out."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for texts in pieces(batch.column(1)) for s in word_shingles(texts, SHINGLE)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([_share(len(s)) for s in sets], pa.int32()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "least", "tokens"])

    tokens = docs.select("doc_id", "text").mapInArrow(
        shingles, "doc_id long, least int, tokens array<long>").select(
            "doc_id", "least", F.explode("tokens").alias("token"))
    shared = (tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"))
              .where(F.col("n") > 1))
    # Of c shared shingles, the rarest c - least + 1 are a prefix in turn.
    rare = Window.partitionBy("doc_id").orderBy("n", "token")
    placed = (tokens.join(shared, "token")
              .withColumn("at", F.row_number().over(rare))
              .withColumn("c", F.count(F.lit(1)).over(Window.partitionBy("doc_id")))
              .where(F.col("at") <= F.col("c") - F.col("least") + 1))
    meets = stored(placed.select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct(),
                   "meets")
    members = meets.select(F.col("a").alias("doc_id")).distinct()
    return members.join(connected_components(meets).select(
        F.col("node").alias("doc_id"), F.col("component").alias("place")), "doc_id")


def _sent(ids: DataFrame) -> DataFrame:
    """Ids that all executors get if they are few; else joins move both sides."""
    return F.broadcast(ids) if ids.count() <= SEND_IDS else ids


def _alike(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of which sets are alike."""
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, token = row[count[token] > 1], token[count[token] > 1]
    token = np.unique(token, return_inverse=True)[1]
    order = np.argsort(token, kind="stable")
    row, token = row[order], token[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(token[-1]) + 1 if len(token) else 0, 4096):
        a, b = np.searchsorted(token, (low, low + 4096))
        has = np.zeros((len(sets), min(4096, int(token[-1]) + 1 - low)), np.float32)
        has[row[a:b], token[a:b] - low] = 1
        both += has @ has.T
    np.fill_diagonal(both, sizes)
    return 100 * both >= ALIKE * (sizes[:, None] + sizes[None, :] - both)


def _links(group: pd.DataFrame) -> pd.DataFrame:
    """Each document of a group with the first one that links lead to."""
    texts = pa.array(group["text"], pa.string())
    alike = _alike([s for p in pieces(texts) for s in word_shingles(p, SHINGLE)])
    first, before = np.arange(len(group)), None
    while before is None or (first != before).any():
        before = first
        first = np.where(alike, first[None, :], len(group)).min(axis=1)
    ids = group["doc_id"].to_numpy()
    return pd.DataFrame({"a": ids, "b": ids[first]})[first != np.arange(len(group))]


def links(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of doc_id that connect just what links of alike documents
    connect: a chain through each set of linked documents, not every pair."""
    named = sets.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    equal = named.groupBy("h1", "h2").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("n"))
    copies = named.join(equal.where(F.col("n") > 1), ["h1", "h2"]).select(
        F.col("doc_id").alias("a"), "b")

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    some = _sent(stored(candidates(sets), "candidates"))
    places = stored(neighbourhoods(texts.join(some, "doc_id", "left_semi")), "places")
    # A large neighbourhood is cut into blocks, and each two blocks meet in a task.
    sizes = places.groupBy("place").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = places.join(sizes, "place").select("doc_id", "place", blocks.alias("blocks"), F.pmod(
        F.xxhash64("doc_id"), blocks).cast("int").alias("block"))
    placed = texts.join(_sent(placed), "doc_id").select(
        "doc_id", "text", "place", F.explode(F.transform(
            F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
                F.least("block", other).alias("x"), F.greatest("block", other).alias("y")))).alias("m"))
    near = placed.groupBy("place", "m.x", "m.y").applyInPandas(
        lambda group: _links(group), "a long, b long")
    return copies.union(near)


def classes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of docs.

    ``component_id`` is the smallest doc_id that links lead to, its own where
    there are none.  Documents without words link with nothing.  Rows of one
    doc_id count as one document; rows without a doc_id stay alone, with NULL.
    """
    sets = stored(shingle_sets(docs), "shingles")
    found = connected_components(links(docs, sets))
    return (sets.select("doc_id", "n_shingles")
            .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def distinct_rows(docs: DataFrame) -> DataFrame:
    """The rows of docs, but one only of those that agree in doc_id and text.

    Texts move between executors only for rows that do repeat.
    """
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    again = stored(keyed.groupBy("__row").agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") > 1).select("__row"), "repeated")
    if again.isEmpty():
        return docs
    again = _sent(again)
    once = keyed.join(again, "__row", "left_semi").dropDuplicates(["doc_id", "text"])
    return stored(keyed.join(again, "__row", "left_anti").unionByName(once)
                  .select(*docs.columns), "distinct")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each class of near copies: that of the smallest doc_id.

    Each row counts by itself, so different texts of one doc_id are told apart
    and rows without a doc_id are compared too; these stay only where no copy
    has one.
    """
    docs = distinct_rows(docs)
    row = F.xxhash64("doc_id", "text")
    texts = docs.select(row.alias("doc_id"), "text")
    found = _sent(stored(connected_components(
        links(texts, stored(shingle_sets(texts), "shingles"))), "classes"))
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "node")
    kept = (docs.select(row.alias("node"), "doc_id").join(found, "node")
            .groupBy("component").agg(F.min_by("node", first).alias("node")))
    gone = stored(found.join(kept, "node", "left_anti").select(F.col("node").alias("__row")), "copies")
    return (docs.withColumn("__row", row).join(_sent(gone), "__row", "left_anti")
            .select(*docs.columns))


def document_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Near-copy class of every document: doc_id, n_shingles, component_id."""
    return classes(spark.read.parquet(table_path(tables, "documents")))

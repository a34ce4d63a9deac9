"""Removing passages that stand earlier in the same or another document.

A byte goes if it lies in any string of 100 bytes that also starts earlier.
Ordering all suffixes would show each such string, but would move every suffix
of every text.  Here the bytes themselves choose a few suffixes: each string of
100 bytes is filed under its smallest hashed part, so equal strings are filed
alike wherever they stand.  Neighbouring strings under one part form a run.

Runs are compared first, whole against whole.  That settles copied text, but
for the runs at the ends of a shared passage, which also hold text that differs.
Only there are the strings of 100 bytes compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchrank.llm.hashing import Prefixes, mixed, pieces, raw
from merchrank.session import stored
from merchrank.sources.tables import table_path

SPAN = 100              # bytes of the shortest string that counts as repeated
PART = 32               # bytes of the part under which a string is filed
SEND_RUNS = 4_000_000   # runs sent to all executors at most
# What is known of a run: alone under its part in what was seen; a mark that the
# part has several runs; to be compared string by string; repeated.
ALONE, SEVERAL, MIXED, REPEATED = range(4)

_PLACE = np.uint64((1 << 31) - 1)
_RUN = {"key": np.int64, "own": np.int64, "doc": np.int64, "tie": np.int32, "at": np.int32,
        "n": np.int32, "kind": np.int8}
Rows = dict[str, np.ndarray]

# Rows are shuffled with at, n and kind in one number: a run has fewer than 128
# strings.  Long stretches of zero bytes between columns would cost space.
_SENT = {"own": np.int64, "key": np.int64, "doc": np.int64, "spot": np.int64, "tie": np.int32}
_SENT_SQL = "own long, key long, doc long, spot long, tie int"


def _batch(rows: Rows) -> pa.RecordBatch:
    spot = (rows["at"].astype(np.int64) << 9) | (rows["n"].astype(np.int64) << 2) | rows["kind"]
    rows = rows | {"spot": spot}
    return pa.RecordBatch.from_arrays([pa.array(rows[c].astype(t, copy=False)) for c, t in _SENT.items()],
                                      names=list(_SENT))


def _columns(batches: list[pa.RecordBatch]) -> Rows:
    rows = {c: np.concatenate([b.column(c).to_numpy() for b in batches]) for c in _SENT}
    spot = rows.pop("spot")
    return rows | {"at": spot >> 9, "n": (spot >> 2) & 127, "kind": (spot & 3).astype(np.int8)}


def _smallest_part(sums: Prefixes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each string of SPAN bytes, the place of its smallest hashed part (the
    first of equals), and the hashes of all parts."""
    starts = np.arange(size - PART + 1)
    parts = sums.hashes(starts, starts + PART)
    low = (parts & ~_PLACE) | starts.astype(np.uint64)
    width, goal = 1, SPAN - PART + 1
    while width < goal:
        step = min(width, goal - width)
        low, width = np.minimum(low[:-step], low[step:]), width + step
    return (low & _PLACE).astype(np.int64), parts


def text_runs(texts: pa.Array, doc: np.ndarray, tie: np.ndarray) -> Rows:
    """All runs of some texts.  ``at`` is a run's first string, by the byte it
    starts at, and ``n`` the number of its strings."""
    data, offsets = raw(texts)
    if len(data) < SPAN:
        return {c: np.zeros(0, t) for c, t in _RUN.items()}
    sums = Prefixes(data)
    part, parts = _smallest_part(sums, len(data))
    whole = np.zeros(len(part) + 2, np.int8)     # 1 where a string stays inside its text
    np.add.at(whole, offsets[:-1][np.diff(offsets) >= SPAN] + 1, 1)
    np.add.at(whole, offsets[1:][np.diff(offsets) >= SPAN] - SPAN + 2, -1)
    whole = np.cumsum(whole, dtype=np.int8).astype(bool)
    turn = np.r_[True, part[1:] != part[:-1], True]
    first = np.flatnonzero(whole[1:-1] & (turn[:-1] | ~whole[:-2]))
    last = np.flatnonzero(whole[1:-1] & (turn[1:] | ~np.r_[whole[2:-1], False]))
    text = np.searchsorted(offsets, first, "right") - 1
    return {"key": parts[part[first]].view(np.int64),
            "own": sums.hashes(first, last + SPAN).view(np.int64),
            "doc": doc[text], "tie": tie[text], "at": first - offsets[text],
            "n": last - first + 1, "kind": np.full(len(first), ALONE)}


def string_runs(texts: pa.Array, doc: np.ndarray, tie: np.ndarray, runs: list) -> Rows:
    """Every string of the given runs (lists of at and n, by text) as its own run."""
    data, offsets = raw(texts)
    sizes = np.array([len(r) for r in runs])
    at = np.array([x["at"] for r in runs for x in r], np.int64)
    n = np.array([x["n"] for r in runs for x in r], np.int64)
    text = np.repeat(np.repeat(np.arange(len(runs)), sizes), n)
    at = np.repeat(at - (np.cumsum(n) - n), n) + np.arange(n.sum())
    start = offsets[text] + at
    key = Prefixes(data).hashes(start, start + SPAN).view(np.int64)
    return {"key": key, "own": np.zeros(len(at)), "doc": doc[text], "tie": tie[text], "at": at,
            "n": np.ones(len(at)), "kind": np.full(len(at), ALONE)}


def _joined(rows: Rows) -> Rows:
    """Single repeated strings that start one after the other, as longer runs."""
    order = np.lexsort([rows[c] for c in ("at", "tie", "doc")])
    rows = {c: v[order] for c, v in rows.items()}
    at = rows["at"]
    new = np.ones(len(at), bool)
    new[1:] = at[1:] != at[:-1] + 1
    for c in ("doc", "tie"):
        new[1:] |= rows[c][1:] != rows[c][:-1]
    start = np.flatnonzero(new)[np.cumsum(new) - 1] if len(at) else at
    first = np.flatnonzero((np.arange(len(at)) - start) % 127 == 0)
    return {c: v[first] for c, v in rows.items()} | {"n": np.diff(np.r_[first, len(at)])}


def sift(rows: Rows, last: bool) -> Rows:
    """Tell what these runs say about each other.

    Of equal runs all but the earliest are repeated.  Different runs under one
    part are mixed.  A run that stays alone is kept for comparison with those
    seen elsewhere, or dropped in the ``last`` round.
    """
    known = rows["kind"] >= MIXED
    settled = {c: v[known] for c, v in rows.items()}
    open_ = {c: v[~known] for c, v in rows.items()}
    order = np.lexsort([open_[c] for c in ("at", "tie", "doc", "own", "key")])
    open_ = {c: v[order] for c, v in open_.items()}
    if not len(order):
        return settled
    mark = open_["kind"] == SEVERAL
    new_key = np.r_[True, open_["key"][1:] != open_["key"][:-1]]
    # A mark stands for no text, so it is in a group of its own.
    new_own = new_key | np.r_[True, (open_["own"][1:] != open_["own"][:-1]) | mark[1:] | mark[:-1]]
    group = np.cumsum(new_key) - 1
    several = np.bincount(group, new_own) > 1
    several |= np.bincount(group, mark) > 0
    first = np.flatnonzero(new_own)[np.cumsum(new_own) - 1]
    same_place = np.logical_and.reduce([open_[c] == open_[c][first] for c in ("doc", "tie", "at")])
    kind = np.where(~same_place, REPEATED, np.where(several[group], MIXED, ALONE))
    kind[mark] = SEVERAL
    open_["kind"] = kind
    single = (kind == REPEATED) & (open_["n"] == 1)
    keep = (kind >= MIXED) & ~single
    parts = [settled, {c: v[keep] for c, v in open_.items()},
             _joined({c: v[single] for c, v in open_.items()})]
    if not last:
        parts.append({c: v[kind == ALONE] for c, v in open_.items()})
        marks = np.flatnonzero(new_key)[several]
        parts.append({c: v[marks] for c, v in open_.items()} | {"kind": np.full(len(marks), SEVERAL)})
    out = {c: np.concatenate([p[c] for p in parts]) for c in _RUN}
    # Settled runs only pass through, so their document spreads them.
    done = out["kind"] >= MIXED
    out["key"][done] = mixed(out["doc"][done].view(np.uint64)).view(np.int64)
    out["own"][done] = 0
    return out


def _compared(texts: DataFrame, runs_of: Callable[..., Rows]) -> DataFrame:
    """What comparing the runs of all texts settles: within each batch first, so
    that common passages send one run each, then by part over all batches."""

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, found = 0, []
            for some in pieces(batch.column("text")):
                part = batch.slice(at, len(some))
                more = [part.column("runs").to_pylist()] if "runs" in batch.schema.names else []
                found.append(_batch(runs_of(some, part.column("doc").to_numpy(),
                                            part.column("tie").to_numpy(), *more)))
                at += len(some)
            if found:
                yield _batch(sift(_columns(found), last=False))

    def over_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            yield _batch(sift(_columns(batches), last=True))

    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spot = F.col("spot")
    return (texts.mapInArrow(local, _SENT_SQL).repartition(partitions, "key")
            .mapInArrow(over_all, _SENT_SQL).select(
                "doc", "tie", F.shiftright(spot, 9).cast("int").alias("at"),
                F.shiftright(spot, 2).bitwiseAND(127).cast("int").alias("n"),
                spot.bitwiseAND(3).alias("kind")))


def _by_text(runs: DataFrame) -> DataFrame:
    return runs.groupBy("doc", "tie").agg(F.collect_list(F.struct("at", "n")).alias("runs"))


def keyed(docs: DataFrame) -> DataFrame:
    """Add doc and tie, which place a row in the order of texts: by doc_id, NULL
    first, and where doc_ids repeat, by a hash of the text."""
    repeats = docs.groupBy("doc_id").count().where(F.col("count") > 1)
    tie = F.lit(0) if repeats.isEmpty() else F.hash("text")
    return docs.withColumns({"doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))),
                             "tie": tie})


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(doc, tie, runs) for each text of ``docs`` (with doc, tie and text) that
    has repeated strings; runs holds at, the byte where a first one starts, and
    n, the number of strings from there on."""
    texts = docs.select("doc", "tie", "text")
    settled = stored(_compared(texts, text_runs), "runs")
    mixed_runs = settled.where(F.col("kind") == MIXED)
    few = mixed_runs.count() <= SEND_RUNS
    by_text = _by_text(mixed_runs)
    again = texts.join(F.broadcast(by_text) if few else by_text, ["doc", "tie"])
    strings = _compared(again, string_runs)
    return _by_text(settled.union(strings).where(F.col("kind") == REPEATED))


def _kept(text: str | None, runs: list | None) -> tuple[bytes, int, int]:
    """The bytes that stay, the number removed and the number of gaps."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    if not runs:
        return data.tobytes(), 0, 0
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, [r["at"] for r in runs], 1)
    np.add.at(change, [r["at"] + r["n"] - 1 + SPAN for r in runs], -1)
    gone = np.cumsum(change[:-1]) > 0
    return data[~gone].tobytes(), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum())


def without_repeats(docs: DataFrame) -> DataFrame:
    """Rows of (doc_id, text) with kept (binary), n_bytes, n_removed and n_spans.

    What counts as earlier is a smaller doc_id or, in one text, an earlier
    start.  Rows equal in doc_id and text count as one document.  NULL texts are
    empty.  Bytes are removed wherever they stand, also inside a character.
    """
    docs = keyed(docs.select("doc_id", "text"))
    found = docs.join(repeated_runs(docs), ["doc", "tie"], "left").select("doc_id", "text", "runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_kept(t.as_py(), r.as_py()) for t, r in zip(batch.column(1), batch.column(2))]
            kept, removed, spans = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64()), pa.array([hashlib.sha256(k).hexdigest() for k in kept],
                                                       pa.string())],
                names=["doc_id", "kept", "n_removed", "n_spans", "kept_sha256"])

    return found.mapInArrow(
        cut, "doc_id long, kept binary, n_removed long, n_spans long, kept_sha256 string")


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What repeats in every document: doc_id, n_bytes, n_removed, n_spans and
    kept_sha256, the digest of the bytes that stay."""
    kept = without_repeats(spark.read.parquet(table_path(tables, "documents")))
    return kept.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long")
                       .alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")

"""Phrases whose words stand together more often than they stand apart.

Frequent phrases are found as in Toivonen's sampling method.  A sample proposes
words and pairs.  One pass over all texts then counts them and their border: all
phrases whose words, or from three words on whose pairs, are proposed ones.  If a
word or pair turns out to be frequent that wasn't proposed, more phrases may be, so
another pass counts the border beyond it, until nothing new is found.  The sample
only saves passes; what comes out is exact.

Passes count hashes of phrases, so phrases of equal hash are counted together.
Known phrases are looked up in a bitmap of fixed size, which may take others for
known.  Both only let too many through.  A last pass counts what is left by text.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchrank.llm.hashing import mixed, pieces, raw, word_hashes
from merchrank.operators.ranking import top_k_per_group
from merchrank.session import stored
from merchrank.sources.tables import table_path

LONGEST = 4             # words in a phrase
LEAST = 30              # times that a phrase must occur
SHARE = 80              # percent of its occurrences in one longer phrase: it is a part of that
TOP = 2_000             # phrases to return for each language
SAMPLED = 4             # one document in so many is in the sample
NO_LANG = "und"
KEY_BITS = 42           # of a phrase's hash, its length included
FILTER_BITS = 26        # the bitmap has 2 to the power of this
HELD = 1_000_000        # phrases that a task takes in before it hands on their counts
BLOCK = 1 << 18         # bytes of text looked at together
SEPARATOR = re.compile(rb"[.,;:!?\x0A-\x0D]")
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = 1
_KIND[list(b".,;:!?\x0A\x0B\x0C\x0D")] = 2


class Bitmap:
    """A set of hashes that may also hold others, by their first bits."""

    def __init__(self, words: np.ndarray | None = None):
        self.words = np.zeros(1 << (FILTER_BITS - 6), np.int64) if words is None else words

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = keys >> np.uint64(KEY_BITS - FILTER_BITS)
        return (self.words.view(np.uint8)[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def plus(self, phrases: DataFrame) -> Bitmap:
        """With the ``key`` of all phrases; at most one row for each word of the
        bitmap comes to the driver."""
        place = F.shiftright("key", KEY_BITS - FILTER_BITS)
        rows = (phrases.select(place.alias("place")).groupBy(F.expr("place >> 6").alias("at"))
                .agg(F.expr("bit_or(shiftleft(1L, int(place & 63)))").alias("bits")).toArrow())
        words = self.words.copy()
        words[rows["at"].to_numpy()] |= rows["bits"].to_numpy()
        return Bitmap(words)


def _key(full: np.ndarray, n: int) -> np.ndarray:
    return full >> np.uint64(64 - KEY_BITS) & ~np.uint64(3) | np.uint64(n - 1)


class Words:
    """The words of some texts, and their phrases as hashes that end in the
    number of words less one.

    A phrase has its language in its hash and stays between separators.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: list[str]):
        self.data, self.langs = data, langs
        kind = np.full(len(data) + 2, 1, np.uint8)
        kind[1:-1] = _KIND[data]
        word = kind == 0
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        self.starts = np.flatnonzero(word[1:-1] & (~word[:-2] | edge[:-1]))
        self.ends = np.flatnonzero(word[1:-1] & (~word[2:] | edge[1:])) + 1
        self.doc = np.searchsorted(offsets, self.starts, "right") - 1
        self.piece = np.cumsum(kind == 2)[self.starts] + self.doc
        self.hashes = word_hashes(data, self.starts, self.ends)
        own = {lang: int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()) for lang in set(langs)}
        self.salt = np.array([own[lang] for lang in langs], np.uint64)[self.doc]

    def whole(self, n: int) -> np.ndarray:
        """For each word, whether a phrase of n words starts there."""
        return self.piece[:max(len(self.piece) - n + 1, 0)] == self.piece[n - 1:]

    def full(self, at: np.ndarray, n: int) -> np.ndarray:
        """The whole hashes of the phrases of n words that start at ``at``."""
        found = self.hashes[at]
        for i in range(1, n):
            found = mixed(found) + self.hashes[at + i]
        return mixed(found + self.salt[at] + np.uint64(n))

    def keys(self, at: np.ndarray, n: int) -> np.ndarray:
        return _key(self.full(at, n), n)

    def bordered(self, known: Bitmap, longest: int) -> list[np.ndarray]:
        """For each length from 2 on, where phrases stand whose words are known,
        from 3 on also their pairs."""
        every = np.arange(len(self.starts))
        word = known.has(self.keys(every, 1))
        found = [self.whole(2) & word[:-1] & word[1:]]
        pair = np.zeros(len(found[0]), bool)
        at = np.flatnonzero(found[0])
        pair[at] = known.has(self.keys(at, 2))
        for n in range(3, longest + 1):
            run = self.whole(n)
            for i in range(n - 1):
                run = run & pair[i:i + len(run)]
            found.append(run)
        return found[:longest - 1]

    def border(self, known: Bitmap, before: Bitmap | None, longest: int) -> Iterator[np.ndarray]:
        """The hashes of the phrases to count: those with known parts, unless
        these were known ``before``.  Single words have no parts."""
        if before is None:
            yield self.keys(np.arange(len(self.starts)), 1)
        old = self.bordered(before, longest) if before else [False] * longest
        for n, (now, done) in enumerate(zip(self.bordered(known, longest), old), 2):
            yield self.keys(np.flatnonzero(now & ~np.asarray(done)), n)

    def text(self, at: int, n: int) -> bytes:
        phrase = self.data[self.starts[at]:self.ends[at + n - 1]].tobytes()
        return b" ".join(phrase.lower().split())


class Tally:
    """Counts of phrases with their language and text, held in little memory."""

    def __init__(self):
        self.place: dict[int, int] = {}
        self.held = 0
        self.n, self.lang, self.ends, self.text = array("q"), [], array("q", [0]), bytearray()

    def add(self, words: Words, at: np.ndarray, n: int, found: Bitmap) -> None:
        """The phrases of n words at ``at``, if they were found frequent."""
        full = words.full(at, n)
        hit = found.has(_key(full, n))
        self.held += np.count_nonzero(hit)
        hashes, first, times = np.unique(full[hit], return_index=True, return_counts=True)
        for key, i, more in zip(hashes.tolist(), at[hit][first].tolist(), times.tolist()):
            place = self.place.setdefault(key, len(self.n))
            if place < len(self.n):
                self.n[place] += more
                continue
            self.n.append(more)
            self.lang.append(words.langs[words.doc[i]])
            self.text += words.text(i, n)
            self.ends.append(len(self.text))

    def rows(self) -> pa.RecordBatch:
        phrases = pa.LargeStringArray.from_buffers(
            len(self.n), pa.py_buffer(self.ends), pa.py_buffer(self.text))
        return pa.RecordBatch.from_arrays(
            [pa.array(self.lang, pa.string()), phrases.cast(pa.string()), pa.array(self.n, pa.int64())],
            ["lang", "phrase", "n"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The texts in blocks of about ``BLOCK`` bytes.  Longer texts are cut where
    phrases end anyway."""
    for batch in batches:
        langs, at = batch["lang"].to_pylist(), 0
        for texts in pieces(batch["text"], BLOCK):
            data, offsets = raw(texts)
            own = langs[at:at + len(texts)]
            at += len(texts)
            if len(data) <= 2 * BLOCK:
                yield Words(data, offsets, own)
                continue
            for text, lang in zip(texts, own):
                text, start = (text.as_py() or "").encode(), 0
                while start < len(text):
                    cut = SEPARATOR.search(text, start + BLOCK)
                    end = cut.end() if cut else len(text)
                    yield Words(np.frombuffer(text[start:end], np.uint8), np.array([0, end - start]), [lang])
                    start = end


def added_up(counts: DataFrame) -> DataFrame:
    """The sum of ``n`` for each ``key``.

    Rows are dealt out by key before they are added up.  They are sums over many
    texts already, and few keys come again in one task: adding them up there once
    more would hold nearly all phrases of the task in memory.
    """
    return counts.repartition("key").groupBy("key").agg(F.sum("n").alias("n"))


def frequent(docs: DataFrame, least: int, known: Bitmap, before: Bitmap | None = None,
             longest: int = LONGEST) -> DataFrame:
    """(key, n) of the phrases with known parts that occur ``least`` times or
    more in rows of (lang, text)."""
    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [np.zeros(0, np.uint64)], 0
        for words in _blocks(batches):
            for keys in words.border(known, before, longest):
                held.append(keys)
                size += len(keys)
            if size >= HELD:
                yield counted(held)
                held, size = [np.zeros(0, np.uint64)], 0
        yield counted(held)

    return stored(added_up(docs.mapInArrow(count, "key long, n long")).where(F.col("n") >= least), "phrases")


def proposed(docs: DataFrame, least: int = LEAST, sampled: int = SAMPLED) -> Bitmap:
    """Words and pairs that are frequent in a sample of the documents.  The sample asks
    for two standard deviations less than its share of ``least``, so that few
    frequent ones are missed."""
    share = least / sampled
    least = max(2, round(share - 2 * sqrt(share)))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(sampled)) == 0)
    words = Bitmap().plus(frequent(sample, least, Bitmap(), longest=1))
    return words.plus(frequent(sample, least, words, Bitmap(), longest=2))


def frequent_phrases(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """(lang, phrase, n) of all phrases of up to ``LONGEST`` words that occur
    ``least`` times or more in a language, and for each language its number of
    words, with a NULL phrase.

    ``docs`` has doc_id, lang and text.  NULL texts are empty; documents without
    lang are taken together.  Rows without doc_id count like others.
    """
    docs = docs.select("doc_id", F.coalesce("lang", F.lit(NO_LANG)).alias("lang"), "text")
    known, before, found = proposed(docs, least), None, Bitmap()
    while before is None or (known.words != before.words).any():
        fresh = frequent(docs, least, known, before)
        found = found.plus(fresh)
        parts = fresh.where(F.col("key").bitwiseAND(F.lit(3)) < 2)
        known, before = known.plus(parts), known

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally, sizes = Tally(), Counter()
        for words in _blocks(batches):
            for lang, n in zip(words.langs, np.bincount(words.doc, minlength=len(words.langs)).tolist()):
                sizes[lang] += n
            tally.add(words, np.arange(len(words.starts)), 1, found)
            for n, there in enumerate(words.bordered(known, LONGEST), 2):
                tally.add(words, np.flatnonzero(there), n, found)
            if tally.held >= HELD:
                yield tally.rows()
                tally = Tally()
        yield tally.rows()
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sizes), pa.string()), pa.nulls(len(sizes), pa.string()),
             pa.array(list(sizes.values()), pa.int64())], ["lang", "phrase", "n"])

    return stored(docs.mapInArrow(write, "lang string, phrase string, n long")
                  .groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
                  .where((F.col("n") >= least) | F.col("phrase").isNull()), "phrases")


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two words or more of each language: lang, rank,
    phrase, a, l, r, n and score.

    Of the places where a phrase can be cut, the weakest counts.  There, l and r
    are the occurrences of its first part and of the rest, a those of the whole,
    and the score is 2,000,000 a / (l + r), rounded down.  n is the language's
    number of words.  A phrase that mostly occurs inside one longer phrase is left
    out.  Ties go to the phrase with more occurrences, then by its text.
    """
    counted = frequent_phrases(docs, least)
    phrases = counted.where(F.col("phrase").isNotNull())
    words = F.split("phrase", " ")
    found = phrases.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(
        F.size("words") > 1)

    def part(start, n):
        return F.array_join(F.slice("words", start, n), " ")

    inside = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.size("words") - n + 1), lambda i: part(i, n))))
    longer = (found.where(F.size("words") > 2).select("lang", "a", F.explode(inside).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = found.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < SHARE * F.col("a"), F.lit(True)))

    cuts = kept.select("lang", "phrase", "a", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.struct(
            k.alias("k"), part(F.lit(1), k).alias("first"),
            part(k + 1, F.size("words") - k).alias("rest")))).alias("cut")).select(
                "lang", "phrase", "a", "cut.*")
    parts = phrases.select("lang", "phrase", "n")
    whole = "cast(a AS decimal(20,0)) * 2000000 div cast(l + r AS decimal(20,0))"
    scored = (cuts.join(parts.withColumnsRenamed({"phrase": "first", "n": "l"}), ["lang", "first"])
              .join(parts.withColumnsRenamed({"phrase": "rest", "n": "r"}), ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr(whole).alias("score"), "k", "l", "r"))
                                                  .alias("least")))
    best = top_k_per_group(scored.select("lang", "phrase", "a", "least.*"), ["lang"],
                           [F.desc("score"), F.desc("a"), "phrase"], top, "rank")
    sizes = counted.where(F.col("phrase").isNull()).select("lang", "n")
    return best.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The collocations of all documents, by language."""
    return collocations(spark.read.parquet(table_path(tables, "documents")))

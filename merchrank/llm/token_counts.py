"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts are cut into pre-tokens, and a batch of distinct pre-tokens is held as
one ragged array of symbols.  In each pass every pre-token merges its pair of
lowest rank, all pre-tokens at once; the symbols that survive are its tokens.
Words repeat a lot, so each task remembers the counts it has found.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchrank.sources.tables import table_path

TOKEN_LIMIT = 2048
VOCABULARY = "word_bpe_49k.json"
REMEMBERED = 500_000       # words whose counts a task keeps
HELD = 200_000             # words looked up at once
SPACE = regex.compile(r"\p{White_Space}+")
SEPARATORS = regex.compile(r"[\x1c-\x1f]")   # split() takes these for white space
NEVER = np.iinfo(np.int64).max


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte:
    itself where printable in Latin-1, else the next free one from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


@dataclass
class Merges:
    """A vocabulary's merges as arrays; ``keys`` is sorted for searching."""

    first: np.ndarray    # symbol of a byte inside a pre-token
    last: np.ndarray     # symbol of a pre-token's last byte
    width: int
    keys: np.ndarray     # left * width + right
    rank: np.ndarray
    made: np.ndarray     # symbol made, by rank
    alone: np.ndarray    # by rank: only the leftmost pair may merge in a pass
    pattern: str
    special: list[str]

    @classmethod
    def read(cls, path: str) -> Merges:
        """Read a tokenizers file with lower-cased, byte-level BPE."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        if kinds != ["NFC", "Replace", "Lowercase"] or split["type"] != "Split":
            raise ValueError(f"{path}: not a lower-cased byte-level BPE vocabulary")
        ids, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        letters, width = _byte_letters(), max(ids.values()) + 1
        left, right, made = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in spec["model"]["merges"]], np.int64).T
        # A new symbol normally merges further at later ranks only.  Where it may
        # merge sooner, equal pairs to its right have to wait.
        soonest = np.full(width, NEVER)
        for side in (left, right):
            np.minimum.at(soonest, side, np.arange(len(side)))
        keys = left * width + right
        order = np.argsort(keys, kind="stable")
        return cls(np.array([ids[letters[b]] for b in range(256)]),
                   np.array([ids[letters[b] + end] for b in range(256)]),
                   width, keys[order], order, made, soonest[made] < np.arange(len(made)),
                   split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"),
                   [t["content"] for t in spec["added_tokens"]])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank[at], NEVER)


def surviving_symbols(words: list[bytes], merges: Merges) -> np.ndarray:
    """Number of tokens of each non-empty pre-token."""
    lengths = np.array([len(w) for w in words])
    raw = np.frombuffer(b"".join(words), np.uint8)
    starts = np.cumsum(lengths) - lengths
    symbols = merges.first[raw]
    symbols[starts + lengths - 1] = merges.last[raw[starts + lengths - 1]]
    counts, whose = np.ones(len(words), np.int64), np.arange(len(words))
    while len(whose):
        # Rank of each symbol with its right neighbour in the same pre-token.
        ranks = np.full(len(symbols), NEVER)
        ranks[:-1] = merges.ranks(symbols[:-1], symbols[1:])
        ranks[starts + lengths - 1] = NEVER
        lowest = np.minimum.reduceat(ranks, starts)
        done = lowest == NEVER
        counts[whose[done]] = lengths[done]
        row = np.repeat(np.arange(len(starts)), lengths)
        hit = (ranks == lowest[row]) & (ranks != NEVER)
        at = np.flatnonzero(hit)
        if len(at):
            # In a run such as "aaaa" every second pair overlaps one that merges.
            fresh = np.r_[True, np.diff(at) > 1]
            run_start = at[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]
            keep = (at - run_start) % 2 == 0
            if merges.alone[ranks[at]].any():
                leftmost = np.r_[True, np.diff(row[at]) > 0]
                keep &= ~merges.alone[ranks[at]] | leftmost
            at = at[keep]
            symbols[at] = merges.made[ranks[at]]
        stays = ~done[row]
        stays[at + 1] = False
        symbols, row = symbols[stays], row[stays]
        whose, lengths = whose[~done], np.bincount(row, minlength=len(done))[~done]
        starts = np.cumsum(lengths) - lengths
    return counts


class Counter:
    """Counts the tokens of texts, remembering words between calls.

    Pre-tokens never hold white space, so a word between white space has the
    same tokens wherever it stands.
    """

    def __init__(self, merges: Merges):
        self.merges, self.known = merges, {}
        self.pre_tokens = regex.compile(merges.pattern)
        self.special = regex.compile("|".join(map(regex.escape, merges.special)) or r"(?!)")

    def count(self, texts: Iterable[str | None]) -> list[int]:
        """Tokens of each whole text; NULL counts as empty."""
        totals: list[int] = []
        waiting: list[tuple[int, list[str]]] = []
        held = 0
        for text in texts:
            pieces = self.special.split(text) if text else [""]
            totals.append(len(pieces) - 1)
            for piece in pieces:
                words = SPACE.split(piece) if SEPARATORS.search(piece) else piece.split()
                waiting.append((len(totals) - 1, words))
                held += len(words)
            if held >= HELD:
                self._add(totals, waiting)
                waiting, held = [], 0
        self._add(totals, waiting)
        return totals

    def _add(self, totals: list[int], waiting: list[tuple[int, list[str]]]) -> None:
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = set().union(*(words for _, words in waiting)).difference(self.known)
        self.known.update(self._tokens(list(new)))
        for i, words in waiting:
            totals[i] += sum(map(self.known.__getitem__, words))

    def _tokens(self, words: list[str]) -> dict[str, int]:
        # Lower-casing goes letter by letter, without a final sigma.
        parts = [self.pre_tokens.findall(
            unicodedata.normalize("NFC", w).replace("\u03a3", "\u03c3").lower()) for w in words]
        new = list(set().union(*parts))
        if not new:
            return dict.fromkeys(words, 0)
        count = dict(zip(new, surviving_symbols([w.encode() for w in new], self.merges).tolist()))
        return {w: sum(map(count.__getitem__, p)) for w, p in zip(words, parts)}


def token_counter(merges: Merges):
    """A Column function: whole text to number of tokens."""

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = Counter(merges)
        for texts in batches:
            yield pd.Series(counter.count(texts), dtype="int64")

    return tokens


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit of every row's whole
    text.  NULL and empty texts have no bytes and no tokens."""
    tokens = token_counter(Merges.read(vocabulary))
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                        .alias("n_bytes"), tokens("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of all documents, with the vocabulary file in the folder
    that TOKENIZER_DIR names."""
    return count_tokens(spark.read.parquet(table_path(tables, "documents")),
                        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))

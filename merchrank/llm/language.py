"""Language identification by word frequency with backoff to letters.

A known word is scored by its log frequency in each language.  An unknown word
falls back to its letter sequences, from the longest length at which any of
them is known down to single letters.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchrank.sources.tables import table_path

UNDETERMINED = "und"
SAMPLE_ROWS = 20_000    # labelled documents to learn from, lowest hash first
KNOWN_WORDS = 50_000    # most frequent words kept over all languages
LEAST = 1_000           # documents and words of each language, however rare it is
LONGEST = 5             # letters in the longest sequence, word ends included
MIN_SCORE = 0.3         # what keep_identified() asks for: more than a guess
MIN_KNOWN = 0.5         # share of known words from which the score can be judged
REMEMBERED = 500_000    # words whose scores a task keeps
HELD = 200_000          # words scored at once
LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def _words(text: str) -> list[str]:
    return LETTERS.findall(text.lower())


def _pieces(word: str, n: int) -> list[str]:
    word = f" {word} " if n > 1 else word
    return [word[i:i + n] for i in range(len(word) - n + 1)]


def learn(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS,
          known_words: int = KNOWN_WORDS) -> Model:
    """Fit a model to rows of (doc_id, text, lang).

    Learns from the ``sample_rows`` rows with the lowest hash of doc_id, or all
    if there are fewer; rows without doc_id, text or lang are left out.  Only
    the ``known_words`` most frequent (word, language) counts reach the driver.
    Of each language, the first ``LEAST`` rows and words are taken in any case,
    so that a rare one is learnt too.
    """
    rows = labelled.select("text", "lang", F.xxhash64("doc_id").alias("hash")).where(
        F.col("doc_id").isNotNull() & F.col("text").isNotNull() & F.col("lang").isNotNull())
    bound = (rows.select("hash").orderBy("hash").limit(sample_rows)
             .agg(F.max("hash")).first()[0])

    def first_of_each(df: DataFrame, *order: Column | str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
        return df.withColumn("place", place).where(F.col("place") <= LEAST).drop("place")

    own = first_of_each(rows.select("lang", "hash"), "hash").groupBy("lang").agg(
        F.max("hash").alias("own"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found = Counter()
                for text in texts:
                    found.update(_words(text))
                yield pd.DataFrame({"lang": lang, "word": list(found), "n": list(found.values())})

    counts = (rows.join(F.broadcast(own), "lang")
              .where(F.col("hash") <= F.greatest("own", F.lit(bound))).select("lang", "text")
              .mapInPandas(count, "lang string, word string, n long")
              .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    kept = counts.orderBy(F.desc("n"), "word", "lang").limit(known_words).union(
        first_of_each(counts, F.desc("n"), "word"))
    return Model(sorted({tuple(r) for r in kept.collect()}))


class Model:
    """Log frequencies of words and letter sequences, a column per language.

    ``tables[0]`` gives a word's row in ``logs[0]``, ``tables[n]`` that of a
    sequence of n letters in ``logs[n]``.
    """

    def __init__(self, counts: list[tuple[str, str, int]]):
        self.langs = sorted({lang for lang, _, _ in counts})
        column = {lang: i for i, lang in enumerate(self.langs)}
        sums = [defaultdict(lambda: np.zeros(len(self.langs))) for _ in range(LONGEST + 1)]
        for lang, word, n in counts:
            sums[0][word][column[lang]] += n
            for k in range(1, LONGEST + 1):
                for piece in _pieces(word, k):
                    sums[k][piece][column[lang]] += n
        self.tables = [{key: i for i, key in enumerate(t)} for t in sums]
        self.logs = []
        for t in sums:
            seen = np.array(list(t.values())).reshape(len(t), len(self.langs)) + 0.5
            self.logs.append(np.log(seen / seen.sum(axis=0)))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log score of lower-cased words in each language, a row per word."""
        scores = np.zeros((len(words), len(self.langs)))
        open_ = np.arange(len(words))
        for n in (0, *range(LONGEST, 0, -1)):
            parts = [[words[i]] if n == 0 else _pieces(words[i], n) for i in open_]
            get = self.tables[n].get
            at = np.array([get(p, -1) for part in parts for p in part], np.int64)
            row = np.repeat(np.arange(len(open_)), [len(part) for part in parts])[at >= 0]
            found = np.bincount(row, minlength=len(open_))
            some = found > 0
            for lang in range(len(self.langs)):
                total = np.bincount(row, self.logs[n][at[at >= 0], lang], len(open_))
                scores[open_[some], lang] = total[some] / found[some]
            open_ = open_[~some]
        return scores


class Identifier:
    """Predicts languages, remembering word scores between batches."""

    def __init__(self, model: Model):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.row: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.model.langs)))

    def predictions(self, texts: pd.Series) -> pd.DataFrame:
        """lang_pred, score and known of each text."""
        done, waiting, held = [], [], 0
        for text in texts:
            waiting.append(_words(text) if text else [])
            held += len(waiting[-1])
            if held >= HELD:
                done.append(self._predicted(waiting))
                waiting, held = [], 0
        return pd.concat([*done, self._predicted(waiting)], ignore_index=True)

    def _predicted(self, texts: list[list[str]]) -> pd.DataFrame:
        langs = self.model.langs
        out = pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0})
        out["known"] = [0.0 if words else None for words in texts]
        sizes = np.array([len(words) for words in texts], np.int64)
        some = np.flatnonzero(sizes)
        if not len(some) or not langs:
            return out
        if len(self.row) > REMEMBERED:
            self._forget()
        new = list(set().union(*texts).difference(self.row))
        self.row.update(zip(new, range(len(self.row), len(self.row) + len(new))))
        self.scores = np.concatenate([self.scores, self.model.word_scores(new)])
        at = np.fromiter((self.row[w] for words in texts for w in words), np.int64, sizes.sum())
        scores, first = self.scores[at], (np.cumsum(sizes) - sizes)[some]
        total = np.add.reduceat(scores, first)
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        out.loc[some, "lang_pred"] = np.array(langs, object)[total.argmax(axis=1)]
        out.loc[some, "score"] = odds.max(axis=1) / odds.sum(axis=1)
        # A word scores 0 in every language only if none of its letters is known.
        out.loc[some, "known"] = np.add.reduceat(scores.any(axis=1), first, dtype=float) / sizes[some]
        return out


def identifier(model: Model):
    """A Column function: whole text to a struct of lang_pred, score and known,
    the share of its words of which the model knows any letter (NULL without
    words)."""

    @F.pandas_udf("lang_pred string, score double, known double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        found = Identifier(model)
        for texts in batches:
            yield found.predictions(texts)

    return identify


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the fold of documents that is kept from learning; a row
    without an id is in no fold."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def learn_from(docs: DataFrame) -> Model:
    """A model from the labelled documents that aren't held out."""
    return learn(docs.where(~held_out(F.col("doc_id"))))


def keep_identified(docs: DataFrame, model: Model, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents whose language is found with a score of ``min_score`` or
    more, and those mostly in letters that the model never met, which it can't
    judge.  Texts without any letter, empty and NULL ones go."""
    found = docs.withColumn("__found", identifier(model)("text"))
    return found.where(F.col("__found.known").isNotNull() & (
        (F.col("__found.score") >= min_score) | (F.col("__found.known") < MIN_KNOWN))).drop("__found")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred (und
    for texts without a letter) and score, the language's probability."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        identifier(learn_from(docs))("text").alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")

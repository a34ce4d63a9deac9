"""Keeping texts that read like prose, by a cascade of simple rules.

A text is dropped by the first rule that it breaks, and the rules after that
are not looked at.  The order matters for speed alone, so a sample decides it:
first comes the rule that drops the most texts for its time.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchrank.llm.expressions import let
from merchrank.llm.sampling import lowest
from merchrank.session import stored
from merchrank.sources.tables import table_path

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
LEAST_WORDS = 50
MOST_REPEATED = 50      # percent of words in repeated three-word windows
SAMPLE_ROWS = 2_000     # texts on which the rules are timed


def _repeated_words(words: Column) -> Column:
    """Words in three-word windows that stand in the text twice or more."""
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i:
                          F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

        def twice(placed: Column) -> Column:
            def same(one: Column, other: Column) -> Column:
                return F.coalesce(F.get(placed, other)["w"] == one["w"], F.lit(False))
            return F.transform(F.filter(placed, lambda p, i: same(p, i - 1) | same(p, i + 1)),
                               lambda p: p["i"])

        return let(let(placed, twice), lambda first: F.size(F.array_union(first, F.array_union(
            F.transform(first, lambda i: i + 1), F.transform(first, lambda i: i + 2)))))

    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w))
                .otherwise(F.lit(0)))


def with_figures(docs: DataFrame) -> DataFrame:
    """Add the figures that the rules judge, as BIGINT: n_words, word_chars,
    n_symbols, n_lines (with a word), n_dup_lines (equal to an earlier line) and
    n_repeat_words (in three-word windows found twice or more).

    Words stand between ASCII white space.  NULL counts as an empty text.
    Columns that have these names already are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    words = let(F.array_remove(F.split(text, SPACE + "+"), ""), lambda w: F.struct(
        F.size(w).alias("all"), _repeated_words(w).alias("repeated")))
    lines = let(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)), lambda lines: F.struct(
        F.size(lines).alias("all"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("repeated")))
    counted = docs.withColumns({"__words": words, "__lines": lines})
    return counted.withColumns({name: value.cast("long") for name, value in {
        "n_words": F.col("__words.all"),
        "word_chars": F.length(text) - F.regexp_count(text, F.lit(SPACE)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_lines": F.col("__lines.all"),
        "n_dup_lines": F.col("__lines.repeated"),
        "n_repeat_words": F.col("__words.repeated")}.items()}).drop("__words", "__lines")


def base_failed() -> Column:
    """Too short to judge, or mostly repeating itself."""
    return ((F.col("n_words") < LEAST_WORDS)
            | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))


def rules() -> dict[str, Column]:
    """By name, what holds for texts to drop.  The limits are wide, so that
    tables of contents, poems and lists in a text don't cost it its place."""
    text, words, lines = F.col("text"), F.col("n_words"), F.col("n_lines")

    def lines_like(pattern: str) -> Column:
        return F.regexp_count(text, F.lit("(?m)" + pattern))

    return {
        "symbols": 10 * F.col("n_symbols") > words,
        "repeated lines": 2 * F.col("n_dup_lines") > lines,
        "word length": ~F.col("word_chars").between(2 * words, 15 * words),
        "words without letters": 10 * F.regexp_count(text, F.lit(
            r"[^\x20\x09-\x0D\p{L}]*\p{L}[^\x20\x09-\x0D]*")) < 7 * words,
        "list items": 10 * lines_like(r"^[\x20\x09]*[-*•‣◦]") > 9 * lines,
        "cut lines": 10 * lines_like(r"(\.\.\.|…)[\x20\x09\r]*$") > 3 * lines,
    }


def by_worth(sample: DataFrame, rules: dict[str, Column], runs: int = 3) -> list[str]:
    """The rules' names, most rejections for the time first.

    Each rule is timed on ``sample`` by itself, and the quickest run counts.
    What a job takes without any rule is left out.
    """
    sample = stored(sample, "quality")

    def seconds(test: Column) -> float:
        taken = []
        for _ in range(runs):
            start = time.perf_counter()
            sample.agg(F.count_if(test)).collect()
            taken.append(time.perf_counter() - start)
        return min(taken)

    dropped = sample.agg(*[F.count_if(test).alias(name) for name, test in rules.items()]).first()
    idle = seconds(F.col("n_words") < 0)
    worth = {name: dropped[name] / max(seconds(test) - idle, 0.001) for name, test in rules.items()}
    return sorted(rules, key=lambda name: (-worth[name], name))


def judge(docs: DataFrame, rules: dict[str, Column], order: list[str]) -> DataFrame:
    """Add ``kept``: false if any rule holds.  They are tried in ``order``, and
    none after the first that holds."""
    verdict = F.when(F.lit(False), False)
    for name in order:
        verdict = verdict.when(rules[name], False)
    return docs.withColumn("kept", verdict.otherwise(True))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Figures and verdict of every document: doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed and kept."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    sample = stored(lowest(docs, F.col("doc_id"), SAMPLE_ROWS), "quality")
    order = by_worth(with_figures(sample).where(~base_failed()), rules())
    tests = {"base": F.col("base_failed")} | rules()
    judged = judge(with_figures(docs).withColumn("base_failed", base_failed()), tests, ["base", *order])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept")

"""Finding secrets in text: fixed patterns, and strings that look random.

A long string without spaces is scored twice, by a character Markov model of
random strings and by one of ordinary names, paths, numbers and rules.  Where the first explains it
far better, it is taken for a key or password.  Everything runs as Column
expressions; the trained model is one array of log-likelihood ratios.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchrank.llm.expressions import let, scan
from merchrank.llm.sampling import lowest
from merchrank.sources.tables import table_path

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
# What may be a secret without a tell-tale name: kept short of paths and dotted names.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
MASK = "[SECRET]"

SAMPLE_ROWS = 2_000     # documents whose words and names serve as ordinary strings
MIN_RATIO = 1.5         # mean log-likelihood ratio per character pair

SPAN = "struct<start:int,kind:int,end:int>"
BLOCK = 1_024           # characters of a text that are counted through to find a place

# Letters count by themselves, digits as one class, all other signs as another.
_CLASSES = {c: i for i, c in enumerate(string.ascii_letters)}
_WIDTH = len(_CLASSES) + 2
_SIGNS = string.ascii_letters + string.digits + "+/_=-"


def _class_of(char: Column) -> Column:
    table = [_CLASSES.get(chr(i), _WIDTH - 2 if chr(i).isdigit() else _WIDTH - 1)
             for i in range(128)]
    codes = F.split(F.lit(",".join(map(str, table))), ",").cast("array<int>")
    return F.get(codes, F.ascii(char))


def _pairs(text: Column) -> Column:
    """The classes of every two neighbouring characters, as one number each."""
    return let(F.transform(F.split(text, ""), _class_of), lambda classes: F.transform(
        F.slice(classes, 1, F.greatest(F.size(classes) - 1, F.lit(0))),
        lambda c, i: c * _WIDTH + F.get(classes, i + 1)))


def learn_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of character classes, learnt from rows
    of (sample ASCII string, random boolean)."""
    pairs = (samples.where(F.length("sample") > 1)
             .select("random", F.explode(_pairs(F.col("sample"))).alias("pair"))
             .groupBy("random", "pair").count().collect())
    counts = {r: [1.0] * _WIDTH ** 2 for r in (False, True)}
    for row in pairs:
        counts[row.random][row.pair] += row["count"]
    after = {r: [sum(c[k:k + _WIDTH]) for k in range(0, _WIDTH ** 2, _WIDTH)]
             for r, c in counts.items()}
    return [round(math.log(counts[True][p] / after[True][p // _WIDTH]
                           * after[False][p // _WIDTH] / counts[False][p]), 2)
            for p in range(_WIDTH ** 2)]


def labelled_samples(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Labelled strings to learn from.

    Ordinary ones come from the ``sample_rows`` documents with the lowest hash
    of doc_id: all that stands there without spaces, but for the fixed patterns,
    and pairs of words, joined as in identifiers, constants and dated paths.
    Runs of one character are ordinary too.  Random ones are digests of the same
    words, written as keys usually are.
    """
    rows = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    fixed = "|".join((ASSIGN, ACCESS.replace("+", "{16,}"), HEX.replace("+", "{24,}")))
    text = F.regexp_replace("text", fixed, " ")
    found = (lowest(rows, F.col("doc_id"), sample_rows).select(F.explode(F.concat(
        F.regexp_extract_all(text, F.lit(r"\b([A-Za-z]{2,}) ([A-Za-z]{2,})\b"), F.lit(0)),
        F.regexp_extract_all(text, F.lit(CANDIDATE.replace("20", "2")), F.lit(0)))).alias("words"))
        .distinct())

    def joined(sign: str) -> Column:
        return F.replace("words", F.lit(" "), F.lit(sign))

    digest = F.sha2("words", 256)
    key = F.regexp_replace(F.base64(F.unhex(digest)), "=", "")
    number = F.conv(F.substring(digest, 1, 15), 16, 10)
    path = F.concat_ws("/", joined("/"), F.substring(number, 1, 4), F.substring(number, 5, 2),
                       F.substring(number, 7, 12))
    run = F.repeat(F.substring(F.lit(_SIGNS), F.pmod(F.xxhash64("words"), F.lit(len(_SIGNS))).cast("int")
                               + 1, F.lit(1)), 20)
    made = F.array(*[F.struct(s.alias("sample"), F.lit(random).alias("random")) for s, random in (
        (joined(""), False), (joined("_"), False), (joined("-"), False),
        (F.upper(joined("_")), False), (F.replace(F.initcap("words"), F.lit(" "), F.lit("")), False),
        (path, False), (run, False),
        (digest, True), (key, True), (F.upper(F.substring(key, 1, 20)), True))])
    # A long string counts by its start, or encoded files would outweigh the rest.
    own = F.array(F.struct(F.substring("words", 1, 100).alias("sample"), F.lit(False).alias("random")))
    return found.select(F.explode(F.when(F.contains("words", F.lit(" ")), made).otherwise(own))
                        .alias("s")).select("s.sample", "s.random")


def likelihood_ratio(text: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio per character pair of an ASCII string."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    total = F.aggregate(_pairs(text), F.lit(0.0), lambda sum_, pair: sum_ + F.get(table, pair))
    return total / (F.length(text) - 1)


def _matches(text: Column, pattern: str, kind: int, keep) -> Column:
    """Spans of the matches for which ``keep`` holds, as an array of (start,
    kind, end) in code points.

    The text between matches has known lengths, which gives their places.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    none = F.array().cast(f"array<{SPAN}>")

    def step(at: Column, piece: Column) -> tuple[Column, Column]:
        start = at + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        return end, F.when(piece["match"].isNotNull() & keep(piece["match"]), span).otherwise(none)

    found = let(pieces, lambda pieces: scan(pieces, F.lit(0), step, SPAN))
    return F.when(text.rlike(pattern), found).otherwise(none)


def with_spans(docs: DataFrame, ratios: list[float], min_ratio: float = MIN_RATIO) -> DataFrame:
    """Add ``base`` and ``spans``: the places of secrets in each whole text.

    ``base`` holds the matches of the fixed patterns, ``spans`` also the strings
    that look random and touch none of them.  Both are sorted arrays of (start,
    kind, end): code points, end exclusive, kind by its place in ``KINDS``.
    NULL counts as an empty text, which has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # Runs of hex digits and access keys match alike when their least length is
    # in the pattern, which spares looking at every short run.
    base = F.array_sort(F.concat(
        _matches(text, ASSIGN, 0, lambda m: F.length(F.regexp_extract(m, ASSIGN, 1)) >= 6),
        _matches(text, ACCESS.replace("+", "{16,}"), 1, lambda m: F.lit(True)),
        _matches(text, HEX.replace("+", "{24,}"), 2, lambda m: F.lit(True))))
    more = _matches(text, CANDIDATE, 3, lambda m: likelihood_ratio(m, ratios) >= min_ratio)
    found = docs.withColumns({"base": base, "__more": more})
    return found.withColumn("spans", F.when(F.size("__more") == 0, F.col("base")).otherwise(
        _apart(F.sort_array(F.concat("base", "__more"))))).drop("__more")


def _apart(spans: Column) -> Column:
    """The sorted spans without those random ones that touch a fixed pattern's.
    One way along the spans finds those that begin too early, the way back those
    that end too late."""
    random = len(KINDS) - 1
    none = F.array().cast(f"array<{SPAN}>")

    def before(end: Column, s: Column) -> tuple[Column, Column]:
        fixed = s["kind"] < random
        return (F.when(fixed, F.greatest(end, s["end"])).otherwise(end),
                F.when(fixed | (s["start"] >= end), F.array(s)).otherwise(none))

    def after(start: Column, s: Column) -> tuple[Column, Column]:
        fixed = s["kind"] < random
        return (F.when(fixed, s["start"]).otherwise(start),
                F.when(fixed | (s["end"] <= start), F.array(s)).otherwise(none))

    ahead = let(spans, lambda spans: scan(spans, F.lit(0), before, SPAN))
    return F.reverse(let(F.reverse(ahead), lambda spans: scan(spans, F.lit(2 ** 31 - 1), after, SPAN)))


def _written(spans: str) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, ratios: list[float], min_ratio: float = MIN_RATIO,
           mask: str = MASK) -> DataFrame:
    """All documents, with every secret in ``text`` replaced by ``mask``;
    spans that overlap are masked as one.  n_chars follows the new text."""
    found = with_spans(docs.select(F.struct("*").alias("row"), "text"), ratios, min_ratio)
    text = F.col("text")

    def between(blocks: Column, start: Column, end: Column) -> Column:
        """The text from ``start`` to ``end``, found by the blocks it lies in."""
        first = F.floor(start / BLOCK).cast("int")
        there = F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
        return F.substring(F.array_join(there, ""), start - first * BLOCK + 1, end - start)

    def pieces(blocks: Column) -> Column:
        def step(at: Column, span: Column) -> tuple[Column, Column]:
            kept = F.when(span["start"] >= at, F.array(between(blocks, at, span["start"]), F.lit(mask)))
            return F.greatest(at, span["end"]), kept.otherwise(F.array().cast("array<string>"))

        end = F.struct(F.length(text).alias("start"), F.lit(0).alias("kind"), F.length(text).alias("end"))
        return let(F.concat("spans", F.array(end)), lambda spans: scan(spans, F.lit(0), step, "string"))

    # The end of the text counts as a last span, whose mask goes again.
    masked = F.array_join(let(let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)), pieces),
                              lambda parts: F.slice(parts, 1, F.size(parts) - 1)), "")
    some = F.size("spans") > 0
    row = F.col("row").withField("text", F.when(some, masked).otherwise(text))
    if "n_chars" in docs.columns:
        n = F.length(row["text"]).cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.when(some, n).otherwise(F.col("row.n_chars")))
    return found.select(row.alias("row")).select("row.*")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: doc_id, n_assign, n_access, n_hex,
    base_sha256 (digest of the fixed patterns' spans) and spans, each written
    kind:start:end and joined by commas."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    found = with_spans(docs.select("doc_id", "text"), learn_ratios(labelled_samples(docs)))
    kinds = F.transform("base", lambda s: s["kind"])
    count = [(F.size("base") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}")
             for i, k in enumerate(KINDS[:3])]
    return found.select("doc_id", *count,
                        F.sha2(_written("base"), 256).alias("base_sha256"),
                        _written("spans").alias("spans"))

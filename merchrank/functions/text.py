"""String Column expressions: packed merchant tags, pipe-packed consumer
records, category tokens and recoding through literal maps."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

from merchrank.functions.numeric import col_of

# A tag is three bracketed fields inside one more bracket; each bracket may
# be round or square, and the opening and closing brackets are chosen
# independently.  Fields are separated by a comma (optional white space)
# between a closing and an opening bracket.
_OPEN = r"[\(\[]"
_CLOSE = r"[\)\]]"
_SEP = rf"{_CLOSE}\s*,\s*{_OPEN}"
TAGS_PATTERN = rf"^\s*{_OPEN}{_OPEN}(.*?){_SEP}(.*?){_SEP}(.*?){_CLOSE}{_CLOSE}\s*$"
TAKE_RATE_PATTERN = r"take rate:\s*([0-9]+(?:\.[0-9]+)?)"


def tag_field(tags: str | Column, index: int) -> Column:
    """Field ``index`` (1 to 3) of packed tags; NULL when the tags do not
    have the three-field shape."""
    t = col_of(tags)
    field = F.regexp_extract(t, TAGS_PATTERN, index)
    matched = t.rlike(TAGS_PATTERN)
    return F.when(matched, field)


def take_rate_of(field: str | Column) -> Column:
    """The number after ``take rate:`` as a double; integers are accepted."""
    raw = F.regexp_extract(col_of(field), TAKE_RATE_PATTERN, 1)
    return F.when(raw != "", raw.try_cast("double"))


def pipe_field(record: str | Column, index: int) -> Column:
    """Field ``index`` (from 0) of a '|'-separated record; NULL if missing."""
    return F.get(F.split(col_of(record), r"\|"), index)


def lpad_code(c: str | Column, width: int = 4) -> Column:
    """An integer code as a zero-padded string ('800' gives '0800'); codes
    longer than ``width`` stay whole."""
    code = col_of(c).cast("string")
    return F.lpad(code, F.greatest(F.length(code), F.lit(width)), F.lit("0"))


def recode(c: str | Column, mapping: Column) -> Column:
    """Replace a value through a literal map; unknown values pass through."""
    x = col_of(c)
    return F.coalesce(F.try_element_at(mapping, x), x)


def english_stop_words() -> list[str]:
    """Spark ML's default English stop-word list; needs a running session."""
    return list(StopWordsRemover.loadDefaultStopWords("english"))


def category_tokens(category: str | Column) -> Column:
    """Lower-cased words of a category, split on every character that is not
    a letter, digit or underscore, empty pieces and English stop words
    removed; order and repeats are kept ('music and other music' gives
    [music, music])."""
    words = english_stop_words()
    pieces = F.split(F.lower(col_of(category)), r"\W+")
    return F.filter(pieces, lambda w: (w != "") & ~w.isin(words))

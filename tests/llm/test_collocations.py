"""Collocations against counting every phrase by hand."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from merchrank.llm.collocations import added_up, collocations

SCHEMA = "doc_id long, text string, lang string, n long, phrase string"
UPPER = {chr(c): chr(c + 32) for c in range(65, 91)}


def made_rows() -> list[tuple]:
    rng = random.Random(6)
    vocabulary = ["".join(rng.choice("abcdéEA𝔘") for _ in range(rng.randint(1, 3))) for _ in range(60)]
    fixed = [rng.choices(vocabulary, k=n) for n in (2, 3, 4, 4, 5)]
    rows: list[tuple] = []
    for i in range(250):
        words: list[str] = []
        while len(words) < rng.choice([1, 5, 60]):
            words += rng.choice(fixed) if rng.random() < 0.3 else [rng.choice(vocabulary)]
        text = "".join(w + rng.choice([" ", " ", " ", "\t ", ", ", "\n", "."]) for w in words)
        rows.append((i, text, rng.choice(["en", "fr", None, "und"]), 1, "x"))
    long = " ".join(rng.choices(vocabulary[:20], k=9)) + "\x0c"
    return [*rows, rows[0], rows[1], (None, rows[3][1], "en", 1, None), (900, None, "en", 1, None),
            (901, "", "de", 1, None), (902, " ,;. ", "es", 1, None), (903, "Ok", "es", 1, None),
            (904, long * (5_000_000 // len(long.encode())), "long", 1, None)]


def by_hand(rows: list[tuple], least: int, top: int) -> set[tuple]:
    found, sizes, out = defaultdict(Counter), Counter(), set()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(str.maketrans(UPPER))):
            words = [w for w in re.split(r"[\x20\x09]", piece) if w]
            sizes[lang or "und"] += len(words)
            for n in range(1, 5):
                found[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, f in found.items():
        some = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        parts = {p[i:i + n] for p, a in some.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                 if 100 * a >= 80 * f[p[i:i + n]]}
        ranked = []
        for p, a in some.items():
            if p not in parts:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i, p.decode(), -a, l, r, sizes[lang], -s)
                for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)}
    return out


@pytest.mark.parametrize("least, top", [(4, 2_000), (12, 15)])
def test_collocations(spark, least, top):
    rows = made_rows()
    got = collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), least, top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found))
    assert set(found) == by_hand(rows, least, top)


def test_a_sample_without_documents(spark):
    """Rows without an id are all in the sample or none is: nothing gets lost."""
    rows = [(None, *r[1:]) for r in made_rows()[:200]]
    got = {tuple(r) for r in collocations(spark.createDataFrame(rows, SCHEMA), 5).collect()}
    assert got and got == by_hand(rows, 5, 2_000)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_counts_are_added_up_after_the_shuffle_only(spark):
    """A task that reads texts doesn't keep its phrases to add them up."""
    total = added_up(spark.createDataFrame([(5, 1), (7, 2), (5, 3), (-1, 4)], "key long, n long"))
    assert {tuple(r) for r in total.collect()} == {(5, 4), (7, 2), (-1, 4)}
    after, *before = total._jdf.queryExecution().sparkPlan().toString().split("Exchange")
    assert "Aggregate" in after
    assert len(before) == 1 and "Aggregate" not in before[0]

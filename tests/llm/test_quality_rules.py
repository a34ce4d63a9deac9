"""Quality figures against counting by hand, and the cascade against all rules."""

from __future__ import annotations

import random
import re

from merchrank.llm.quality_rules import by_worth, document_quality, judge, rules, with_figures
from merchrank.llm.sampling import lowest
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_texts() -> list[str | None]:
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgé𝔘") for _ in range(rng.randint(2, 9))) for _ in range(900)]
    texts = [rng.choice([" ", "\n", "\x0b "]).join(rng.choices(words[:rng.choice([20, 900])], k=n))
             for n in (1, 2, 3, 4, 49, 50, 51, 80, 200, 900, 4000) for _ in range(3)]
    prose = [" ".join(rng.choices(words, k=70)) for _ in range(8)]
    return [*texts, None, "", " \n\t", "a a a a", "\n\n x\n x\n\nx\n x\r\n", "a b c " * 30, *prose,
            prose[0] + "\n" + "\n".join(["same line"] * 3), "#*$%&|<> " * 60, prose[1].replace(" ", " 12 "),
            "\n".join("- " + w for w in prose[2].split()), "\n".join(w + " ..." for w in prose[3].split()),
            "x" * 100_000 + " " + prose[4], " ".join(f"{i}" for i in range(90)), prose[0], prose[0],
            " ".join(rng.choices(words, k=60_000))]


def by_hand(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    places: dict[tuple, list[int]] = {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i:i + 3]), []).append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_figures(spark, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate(made_texts())] + [(None, "no id", None)]
    path = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(3).write.parquet(
        f"{path}/documents.parquet")
    got = document_quality(spark, path).collect()
    assert len(got) == len(rows)
    verdicts = {r.doc_id: r.kept for r in got}
    for r in got:
        assert tuple(r)[1:7] == by_hand("no id" if r.doc_id is None else rows[r.doc_id][1]), r
        assert not (r.base_failed and r.kept)
    prose = [i for i, (_, t, _) in enumerate(rows[:-1]) if t and len(t.split(" ")) == 70 and "..." not in t]
    assert len(prose) >= 10 and all(verdicts[i] for i in prose)
    start = next(i for i, (_, t, _) in enumerate(rows) if t and t.startswith("#*$%&|<> "))
    assert not any(verdicts[i] for i in range(start, start + 4))


def test_order_changes_no_verdict(spark):
    docs = with_figures(spark.createDataFrame(list(enumerate(made_texts())), "doc_id long, text string"))
    found = rules()
    order = by_worth(docs, found, runs=1)
    assert sorted(order) == sorted(found)
    broken = {r.doc_id: any(r[f"r{i}"] for i in range(len(order))) for r in docs.select(
        "doc_id", *[found[name].alias(f"r{i}") for i, name in enumerate(order)]).collect()}
    for names in (order, order[::-1]):
        assert {r.doc_id: not r.kept for r in judge(docs, found, names).collect()} == broken


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_quality(spark, str(tmp_path)).collect() == []


def test_lowest_hashes(spark):
    rows = spark.range(5_000).withColumn("copy", F.col("id") % 7)
    by_hash = [r.id for r in rows.orderBy(F.xxhash64("id")).collect()]
    assert {r.id for r in lowest(rows, F.col("id"), 40).collect()} == set(by_hash[:40])
    assert lowest(rows, F.col("id"), 9_000).count() == 5_000
    # Seven keys: whole groups are taken.
    assert lowest(rows, F.col("copy"), 10).select("copy").distinct().count() == 1

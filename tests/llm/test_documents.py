"""Document operators against brute force over small made-up texts: NULL,
empty, long, repeated and non-ASCII ones, and a table without rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter

import pytest

from merchrank.llm import (
    decontaminate, language, mixing, near_copies, order_minhash, repeated_text, secret_scan,
    token_counts)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, own int"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeéEA") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    base = [[rng.choice(vocabulary) for _ in range(rng.randint(1, 90))] for _ in range(40)]
    texts: list[str | None] = [" ".join(b) for b in base]
    for b in base[:25]:
        copy = list(b)
        for _ in range(rng.randint(0, 2)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append(rng.choice([" ", "\n"]).join(copy))
    passage = " ".join(base[2] + base[3])
    texts += [f"{t} {passage}" for t in texts[5:15]]
    # Made up for the test: keys and passwords that never existed.
    texts += [None, "", "   ", "word", "𝔘é token=abc secret=abcdefgh1", "a" * 900, "12 %% --",
              "password: hunter2hunter AKIA" + "Q7" * 9 + " " + "0f" * 20, "ab " * 3000,
              "x " + "".join(rng.choice("aB3xZ9qLk0RtY7") for _ in range(44)) + " y", texts[0], texts[0]]
    return texts


@pytest.fixture(scope="module")
def rows():
    return [(i * 3, t, ["en", None, "fr"][i % 3], ["s1", "s2", None][i % 7 % 3], len(t or ""), "x", i)
            for i, t in enumerate(made_texts())]


@pytest.fixture(scope="module")
def tables(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    items = [("7", " ".join((rows[2][1]).split()[:14])), ("8", "word"), ("9", None), (None, ""),
             ("7", rows[3][1].upper())]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def no_tables(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("none"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("job", [
    decontaminate.document_contamination, language.document_languages, mixing.mix_documents,
    near_copies.document_classes, order_minhash.document_fingerprints,
    repeated_text.document_repeats, secret_scan.document_secrets])
def test_tables_without_rows(spark, no_tables, job):
    assert job(spark, no_tables).collect() == []


def test_repeated_text(spark, tables, rows):
    seen, want = set(), {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            piece = data[at:at + 100]
            if piece in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(piece)
        kept = bytes(c for c, g in zip(data, gone) if not g)
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))),
                   hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in repeated_text.document_repeats(spark, tables).collect()} == want


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_copies(spark, tables, rows):
    sets = {i: shingles(t) for i, t, *_ in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = near_copies.document_classes(spark, tables).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(sets[i]), group[i]) for i in sets}
    kept = near_copies.drop_near_copies(spark.read.parquet(f"{tables}/documents.parquet"))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({*group.values()})


def test_copies_in_different_batches(spark):
    words = [f"w{i}" for i in range(100)]
    edited = " ".join(words[:50] + ["new"] + words[51:])
    texts = {9: " ".join(words), 4: edited, 7: " ".join(words), 5: edited, 2: "alone in the world today",
             8: " ".join(words[::-1])}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "1")
    try:
        got = {r.doc_id: r.component_id for r in near_copies.classes(docs).collect()}
    finally:
        spark.conf.set(size, before)
    assert got == {9: 4, 4: 4, 7: 4, 5: 4, 2: 2, 8: 8}


def test_rows_without_id_hide_no_copies(spark):
    words = [f"w{i}" for i in range(100)]
    text, edited = " ".join(words), " ".join(words[:50] + ["new"] + words[51:])
    docs = spark.createDataFrame([(None, text), (5, text), (7, edited), (None, edited)],
                                 "doc_id long, text string").coalesce(1)
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in near_copies.classes(docs).collect())
    assert got == [(0, 96, None), (0, 96, None), (5, 96, 5), (7, 96, 5)]


def test_one_row_of_each_group_stays(spark):
    words = [f"w{i}" for i in range(100)]
    text, edited = " ".join(words), " ".join(words[:50] + ["new"] + words[51:])
    rows = [(1, text), (1, text), (2, edited), (2, "only here"), (None, edited), (None, "no id"),
            (None, "no id"), (3, "twice"), (3, "twice"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in near_copies.drop_near_copies(docs).collect()]
    assert sorted(kept, key=str) == sorted(
        [(1, text), (2, "only here"), (None, "no id"), (3, "twice"), (4, None)], key=str)


def test_contamination(spark, tables, rows):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))

    windows = {}
    for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect():
        w = words(r.text)
        for i in range(max(len(w) - 9, 1) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(r.item_id)
    want = {}
    for i, text, *_ in rows:
        w, hit, items = words(text), set(), set()
        for window, ids in windows.items():
            for at in range(len(w) - len(window) + 1):
                if tuple(w[at:at + len(window)]) == window:
                    hit |= {*range(at, at + len(window))}
                    items |= ids
        want[i] = (len(w), len(hit), len(items),
                   hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))
    got = decontaminate.document_contamination(spark, tables).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    clean = decontaminate.drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    assert {r.doc_id for r in clean.collect()} == {i for i, w in want.items() if not w[-1]}
    assert clean.columns == docs.columns


def base_spans(text: str) -> list[tuple[int, int, int]]:
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                        r"([A-Za-z0-9+/_.=-]+)", re.I | re.A)
    return sorted([(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= 6]
                  + [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
                  + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_secrets(spark, tables, rows):
    got = {r.doc_id: r for r in secret_scan.document_secrets(spark, tables).collect()}
    for i, text, *_ in rows:
        spans = base_spans(text or "")
        written = ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in spans)
        assert got[i].base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == [
            sum(s[1] == k for s in spans) for k in range(3)]


def test_random_strings_are_told_from_names(spark, small_dir):
    # Made up for the test: these keys open nothing.
    texts = {"a dGhpcyBpcyBhIHNlY3JldCBrZXkgMTIz b": "random:2:34", "k8Jq2ZpX0vLr7TnB4sWd1": "random:0:21",
             "getUserAccountBalanceById": "", "articles/2020/long-title-words": ""}
    ratios = secret_scan.learn_ratios(secret_scan.labelled_samples(
        spark.read.parquet(f"{small_dir}/documents.parquet")))
    found = secret_scan.with_spans(spark.createDataFrame([(t,) for t in texts], "text string"), ratios)
    assert {r.text: r.spans for r in found.select(
        "text", secret_scan._written("spans").alias("spans")).collect()} == texts


def test_ordinary_strings_stay_unmasked(spark, small_dir):
    texts = [*(sign * n for sign in "-=_/+" for n in (20, 60)), "MAX_CONNECTION_RETRY_COUNT",
             "articles/2021/03/14/12345678", "31415926535897932384", "2021-03-14/2021-04-15", "X" * 30,
             "INTERNATIONALIZATION_WORKS", "uploads/2019/07/IMG_20190712_101112", "XMLHttpRequestEventTarget"]
    # Made up for the test: these keys open nothing.
    keys = ["wJq9XtZ0FEMk7MDENGbPxRf1CYzEXA8LEKEYq2Vd", "Q7ZK2XW9V4JH8TB3N6PD", "x9k2vq7zj4w8hb3n6tfd5m1c"]
    ratios = secret_scan.learn_ratios(secret_scan.labelled_samples(
        spark.read.parquet(f"{small_dir}/documents.parquet")))
    docs = spark.createDataFrame([(f"see {t} here",) for t in texts + keys], "text string")
    assert {r.text for r in secret_scan.redact(docs, ratios).collect()} == {
        "see [SECRET] here", *(f"see {t} here" for t in texts)}
    assert secret_scan.redact(docs, ratios).where("text = 'see [SECRET] here'").count() == len(keys)


def test_long_secrets_take_time_by_their_length(spark, small_dir):
    """Made up for the test: an embedded file and a long list of checksums."""
    rng = random.Random(3)
    file = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=1_000_000))
    sums = [f"{rng.getrandbits(128):032x}" for _ in range(50_000)]
    ratios = secret_scan.learn_ratios(secret_scan.labelled_samples(
        spark.read.parquet(f"{small_dir}/documents.parquet")))
    for text, masked, spans in (
            (f"see {file} here", "see [SECRET] here", 1),
            ("\n".join(f"é {s} ok" for s in sums), "\n".join(["é [SECRET] ok"] * 50_000), 50_000)):
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        start = time.perf_counter()
        found = secret_scan.with_spans(docs, ratios).select("spans").first().spans
        assert secret_scan.redact(docs, ratios).first().text == masked
        assert time.perf_counter() - start < 20
        assert len(found) == spans and all(text[s.start - 1] == " " == text[s.end] for s in found)


def test_masking_secrets(spark):
    # Made up for the test: no such password exists.
    docs = spark.createDataFrame(
        [(1, "a password=hunter2hunter b", 26), (2, "plain", 5), (3, None, None)],
        "doc_id long, text string, n_chars long")
    ratios = [0.0] * secret_scan._WIDTH ** 2
    assert [tuple(r) for r in secret_scan.redact(docs, ratios).orderBy("doc_id").collect()] == [
        (1, "a [SECRET] b", 12), (2, "plain", 5), (3, None, None)]


def test_fingerprints(spark, tables, rows):
    got = {r.doc_id: r for r in order_minhash.document_fingerprints(spark, tables).collect()}
    texts = [t or "" for _, t, *_ in rows]
    for at, (i, *_) in enumerate(rows):
        text, after = texts[at], texts[(at + 1) % len(texts)]
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + after[:quarter]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i].near_edited <= 1
    # The last three rows hold one text twice, and the first row holds it too.
    assert got[rows[-1][0]].fingerprint == got[rows[-2][0]].fingerprint == got[0].fingerprint
    assert got[rows[-1][0]].near_next == got[rows[-2][0]].near_next == 1


def test_fingerprint_notices_order(spark):
    words = [f"w{i}" for i in range(300)]
    moved = " ".join(words[150:] + words[:150])
    changed = " ".join(words[:140] + ["new"] * 10 + words[150:])
    df = spark.createDataFrame([(" ".join(words), changed, moved)], "a string, b string, c string")
    a, b, c = (order_minhash.signature(df[x]) for x in "abc")
    r = df.select(a.alias("a"), b.alias("b"), c.alias("c")).select(
        order_minhash.likeness("a", "b").alias("b"), order_minhash.likeness("a", "c").alias("c")).first()
    assert r.b > 0.7 and 0.7 < r.c < 1


def test_mix(spark, tables, rows):
    got = {r.doc_id: r for r in mixing.mix_documents(spark, tables).collect()}
    assert len(got) == len(rows)
    sizes = Counter()
    for i, text, _, source, *_ in rows:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert got[i].size == n and got[i].taken <= 3 * n
        sizes[source] += n
    weight = dict(zip([*sorted(s for s in sizes if s), None], (5, 2, 1)))
    target, full = {}, set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        share = rest / sum(w for s, w in weight.items() if s not in full)
        target = {s: 3 * sizes[s] if s in full else share * weight[s] for s in sizes}
        over = {s for s in sizes if target[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    for i, _, _, source, *_ in rows:
        assert got[i].target == pytest.approx(target[source])
        assert got[i].source_size == sizes[source]
    again = {r.doc_id: r for r in mixing.mix_documents(spark, tables).collect()}
    assert again == got


def test_every_source_comes_near_its_target(spark, mid_dir):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet")
    taken = (mixing.mix_documents(spark, mid_dir).join(documents.select("doc_id", "source"), "doc_id")
             .groupBy("source").agg({"taken": "sum", "target": "max"}).collect())
    assert len(taken) > 1 and all(abs(r[1] / r[2] - 1) < 0.05 for r in taken)


def test_language(spark, small_dir):
    got = language.document_languages(spark, small_dir)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    rows = got.where("held_out").join(docs, "doc_id").where("lang IS NOT NULL").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows) > 0


def test_rare_languages_are_learnt_and_unknown_letters_kept(spark):
    common = {"en": "the cat and the dog", "fr": "le chat et le chien", "de": "der hund und die katze",
              "es": "el perro y el gato"}
    rows = [(i, text, lang) for i, (lang, text) in enumerate([*common.items()] * 50)]
    docs = spark.createDataFrame([*rows, (1000, "γάτα και σκύλος", "el")], "doc_id long, text string, lang string")
    model = language.learn(docs, sample_rows=20, known_words=10)
    assert model.langs == ["de", "el", "en", "es", "fr"]
    texts = {"σκύλος και γάτα": True, "кошка и собака": True, "кошка и собака cat": True, "the dog": True,
             "12 %": False, "": False, None: False}
    new = spark.createDataFrame([(t,) for t in texts], "text string")
    for m in (model, language.Model([])):
        kept = {r.text for r in language.keep_identified(new, m).collect()}
        assert kept == {t for t, keep in texts.items() if keep}


def test_texts_without_letters_have_no_language(spark, tables, rows):
    got = {r.doc_id: r.lang_pred for r in language.document_languages(spark, tables).collect()}
    for i, text, *_ in rows:
        assert (got[i] == "und") == (not any(c.isalpha() for c in text or ""))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_counts(spark, tables, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    whole = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in token_counts.document_token_counts(spark, tables).collect()}
    for i, text, *_ in rows:
        assert got[i].n_bytes == len((text or "").encode())
        assert got[i].n_tokens == len(whole.encode(text or "", add_special_tokens=False).ids)
    odd = ["<|endoftext|>a<|startoftext|>", "ΑΣ İi é", "it's 12 a\x1cb -- 'll", "aaaaaaa" * 50, "中文 １２"]
    counter = token_counts.Counter(token_counts.Merges.read(path))
    assert counter.count([*odd, None]) == [
        *(len(whole.encode(t, add_special_tokens=False).ids) for t in odd), 0]

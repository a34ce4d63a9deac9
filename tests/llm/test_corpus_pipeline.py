"""The whole corpus pipeline, stage by stage, on given documents and planted ones."""

from __future__ import annotations

import random

import corpus_pipeline

SECRET = "AKIA" + "Q7" * 9      # made up for the test, never a real key


def test_each_stage_removes_what_it_should(spark, small_dir, tmp_path):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    rng = random.Random(1)
    rows = documents.where("lang = 'en'").select("text").collect()
    words = sorted({w for r in rows for w in (r.text or "").split() if w.isalpha() and w.islower()})
    assert len(words) > 50

    def prose(n=80):
        return " ".join(rng.choice(words) for _ in range(n))

    item = next(r.text for r in benchmark.collect() if r.text and len(r.text.split()) >= 10)
    long = prose(200)
    planted = {-1: prose(), -2: long, -3: f"{long} more", -4: f"{prose()} {item} {prose()}",
               -5: f"{prose()} {SECRET} {prose()}", -6: "", -7: None, -8: "12 34 -- %%", -9: prose()}
    schema = documents.schema
    made = [tuple({"doc_id": i, "text": text, "source": "planted"}.get(c) for c in schema.names)
            for i, text in planted.items()]
    docs = documents.unionByName(spark.createDataFrame(made, schema))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    left = {}
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "test")
        left[name] = [r for r in docs.where("doc_id < 0").select("doc_id", "text").collect()]
        if name != "mix":
            assert docs.columns == schema.names
    kept = {name: {r.doc_id for r in found} for name, found in left.items()}
    assert kept["language"] == {-1, -2, -3, -4, -5, -9}
    assert kept["near copies"] == {-1, -3, -4, -5, -9}
    assert kept["benchmarks"] == kept["secrets"] == {-1, -3, -5, -9}
    masked = {r.doc_id: r.text for r in left["secrets"]}
    assert SECRET not in masked[-5] and len(masked[-5].split()) == 161
    assert all(masked[i] == planted[i] for i in (-1, -3, -9))
    assert kept["mix"] <= kept["secrets"] and docs.groupBy("doc_id").count().where("count > 3").isEmpty()


def test_no_documents(spark, small_dir, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

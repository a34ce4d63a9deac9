"""The regional risk map: one parsed feature per boundary with consumers."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from merchrank.plans import queries as Q
from merchrank.plans.project import Project


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_region_risk_layer(spark, request, folder):
    base = request.getfixturevalue(folder)
    p = Project(spark, base)
    consumers = Counter(f"{r.postcode:04d}" for r in p.consumers.where("postcode IS NOT NULL").collect())
    labels: dict[str, list[float]] = {}
    homes = p.consumers.where("postcode IS NOT NULL").select("consumer_id", "postcode")
    for r in p.consumer_labels.join(homes, "consumer_id").collect():
        labels.setdefault(f"{r.postcode:04d}", []).append(r.fraud_probability)
    shapes = {r.region_code: r.geometry for r in p.raw("boundaries").collect()}
    got = {r.region_code: r for r in Q.region_risk_layer(spark, base).collect()}
    assert set(got) == set(shapes) & set(consumers) and got
    for code, r in got.items():
        found = labels.get(code, [])
        mean = sum(found) / len(found) if found else None
        assert (r.consumers, r.label_rows) == (consumers[code], len(found))
        assert r.mean_probability == (pytest.approx(mean) if found else None)
        feature = json.loads(r.feature)
        assert feature["type"] == "Feature" and feature["geometry"] == json.loads(shapes[code])
        told = feature["properties"]
        assert (told["region_code"], told["consumers"], told["label_rows"]) == (code, consumers[code], len(found))
        assert told["mean_probability"] == (pytest.approx(mean) if found else None)

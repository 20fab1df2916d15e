"""Mixing of sources against targets worked out by hand.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from abodeflow.llm import mixing
from abodeflow.llm.mixing import draw_documents, mix_sources, source_targets

DOCS = "doc_id long, text string, source string, size string, target string"  # two names clash


def targets(spark, sizes: dict, **how) -> dict:
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    return {r.source: r.target for r in source_targets(rows, how.get("weights", (5, 2, 1)), how.get("most_copies", 3)).collect()}


def test_targets(spark):
    # 800 words by weights 5, 2, 1.
    assert targets(spark, {"a": 300, "b": 300, "c": 200}) == {"a": 500, "b": 200, "c": 100}
    # a stops at 3 x 20; the other 740 go to b and null by 2 and 1.
    assert targets(spark, {None: 380, "b": 400, "a": 20}) == {"a": 60, "b": pytest.approx(740 * 2 / 3), None: pytest.approx(740 / 3)}
    # a stops at 30, then b at 60, which only shows once a's rest is dealt out; the weights start anew at d.
    assert targets(spark, {"a": 10, "b": 20, "c": 100, "d": 870}) == {"a": 30, "b": 60, "c": pytest.approx(910 / 6), "d": pytest.approx(910 * 5 / 6)}
    assert targets(spark, {"a": 0, "b": 0}) == {"a": 0, "b": 0}


def made_up_documents() -> list[tuple]:
    draw = random.Random(2)
    rows = []
    for k in range(3000):
        words = 20000 if k % 900 == 1 else int(draw.paretovariate(1.1)) % 3000
        rows.append((k, " \t".join(["wörd"] * words), "big" if k % 3 else f"s{k % 7}", "x", "y"))
    return [*rows, (5000, None, "big", None, None), (5001, "", None, None, None), (5002, "a b\n\x0bc\xa0d", None, None, None), (None, "a b", "s1", None, None),
            (5003, "the same words", "big", None, None), (5003, "the same words", "big", None, None)]


@pytest.mark.parametrize("stratum_rows", [50_000, 40])
def test_sources_come_near_their_targets(spark, monkeypatch, stratum_rows):
    monkeypatch.setattr(mixing, "STRATUM_ROWS", stratum_rows)
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, DOCS)
    got = mix_sources(docs.repartition(7)).collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter((i, len(re.findall(r"[^ \t-\r]+", t or ""))) for i, t, *_ in rows)
    source = {i: s for i, _, s, *_ in rows}
    total, taken = Counter(), Counter()
    for r in got:
        total[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
    for r in got:
        assert r.source_size == total[source[r.doc_id]]
        copies = r.target / r.source_size
        assert r.taken in (r.size * int(copies), r.size * min(3, int(copies) + 1))
        assert abs(taken[source[r.doc_id]] - r.target) <= max(10, 0.02 * r.target)
    assert sorted(got, key=repr) == sorted(mix_sources(docs.repartition(2)).collect(), key=repr)
    assert mix_sources(docs.limit(0)).collect() == []


def test_unequal_chances(spark):
    """Over many draws, documents of one size are taken as often as their chance says, and
    every draw takes the same number of them."""
    chances, draws = [0.1, 0.3, 0.3, 0.5, 0.8], 2000
    rows = [(str(g), 10, c, k) for g in range(draws) for k, c in enumerate(chances)]
    docs = spark.createDataFrame(rows, "group string, size long, chance double, k int").withColumn("draw", F.xxhash64("group", "k"))
    got = draw_documents(docs).where("drawn").collect()
    assert set(Counter(r.group for r in got).values()) == {2}
    often = Counter(r.k for r in got)
    assert [often[k] / draws for k in range(5)] == pytest.approx(chances, abs=0.05)

import re

import pytest

from marketlake.llm import mixing as M
from marketlake.llm import texts
from tests.llm.rows import SCHEMA, odd_documents


def _targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight, stop sources at their limit and share the rest again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in capped)
        shares = {s: rest * weight[s] / sum(weight[x] for x in order if x not in capped) for s in order if s not in capped}
        over = {s for s in shares if shares[s] > most * sizes[s]}
        if not over:
            return shares | {s: most * sizes[s] for s in capped}
        capped |= over


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 900, "c": 50, None: 2000}, {"a": 10, "b": 10, "c": 10}, {"a": 0, "b": 7}, {"a": 1, "b": 1000, "c": 1, "d": 1, "e": 3}])
def test_targets_match_repeated_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in M.source_targets(table).collect()}
    assert found == pytest.approx(_targets(sizes))


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (1 + i % 40), "en", "abc"[i % 7 % 3], None, None, None) for i in range(4000)]
    report = M.mix_report(spark.createDataFrame(rows, SCHEMA)).collect()
    for source in {r.source_size for r in report}:
        own = [r for r in report if r.source_size == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=40)
        assert all(r.taken in (0, r.size, 2 * r.size, 3 * r.size) for r in own)


def test_documents_are_drawn_at_odds_in_proportion_to_their_length(spark):
    rows = [(i, "w " * (40 if i % 2 else 10), "en", "a" if i < 6000 else "b", None, None, None) for i in range(8000)]
    report = M.mix_report(spark.createDataFrame(rows, SCHEMA)).collect()
    for source in (range(6000), range(6000, 8000)):
        own = [r for r in report if r.doc_id in source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=40)
        copies = [r.taken // r["size"] for r in own]
        least = min(copies)
        odds = []
        for size in (10, 40):
            more = [c > least for c, r in zip(copies, own, strict=True) if r["size"] == size]
            odds.append(sum(more) / (len(more) - sum(more)))
        assert odds[1] / odds[0] == pytest.approx(4, rel=0.25)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    report = M.mix_report(docs)
    want = sorted((r.doc_id is None, r.doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in docs.collect())
    assert sorted((r.doc_id is None, r.doc_id, r["size"]) for r in report.collect()) == want
    assert sorted(map(str, report.collect())) == sorted(map(str, M.mix_report(docs.repartition(3)).collect()))
    taken = {r.doc_id: r.taken // max(r["size"], 1) for r in report.collect() if r["size"]}
    mixed = M.mixed_documents(docs.where("doc_id <> 5"))
    assert mixed.schema.names == docs.schema.names
    assert M.mix_report(spark.createDataFrame([], SCHEMA)).count() == 0
    assert taken


def test_tables_too_large_to_broadcast_give_the_same_mix(spark, monkeypatch):
    docs = odd_documents(spark)
    mixed = lambda: sorted(map(tuple, M.mix_report(docs).collect()), key=str)
    expected = mixed()
    monkeypatch.setattr(texts, "LIGHT_BYTES", -1)
    assert mixed() == expected

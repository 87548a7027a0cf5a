import math
import os
import re
from collections import Counter

from marketlake.llm import lexical_search as L
from marketlake.llm import queries
from tests.llm.rows import SCHEMA, odd_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(docs, items, top):
    """Every document is scored for every search text."""
    held = [(r.doc_id, Counter(_terms(r.text))) for r in docs]
    n_docs, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    known = Counter(t for _, c in held for t in c)
    out = []
    for item in items:
        scored = []
        for doc_id, c in held:
            middle = 75 + 25 * c.total() * n_docs // max(total, 1)
            score = 0
            for t in _terms(item.text):
                if c[t]:
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * known[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * middle))
            if score:
                scored.append((-score, doc_id is None, doc_id))
        out += [(item.item_id, i + 1, d[2], -d[0]) for i, d in enumerate(sorted(scored)[:top])]
    return sorted(out, key=str)


def _found(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_table_matches_scoring_every_document(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = _found(queries.benchmark_search(spark, root))
    assert found == _ranked(queries.documents(spark, root).collect(), spark.read.parquet(f"{root}/benchmark.parquet").collect(), L.TOP)
    assert len(found) > 100


def test_odd_rows_and_small_batches(spark, monkeypatch):
    """Ties, repeated ids and texts, texts without terms, more search texts than a batch holds."""
    monkeypatch.setattr(L, "BATCH_ITEMS", 3)
    monkeypatch.setattr(L, "STEP", 2)
    docs = odd_documents(spark)
    texts = ["ash birch", None, "", "Elm elm FIR", "no such-term here", "ÜNÏ cödé", "...", "word", "word"]
    items = spark.createDataFrame([(i // 2, t, "clash") for i, t in enumerate(texts)], "item_id int, text string, score string")
    for top in (1, 5, 100):
        assert _found(L.search(docs, items, top=top)) == _ranked(docs.collect(), items.collect(), top)


def test_long_text_among_short_ones(spark):
    rows = [(1, "ash " * 500_000 + "rare", None, None, None, None, None), (2, "ash rare", None, None, None, None, None), (3, "elm", None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    items = spark.createDataFrame([(1, "rare ash")], "item_id int, text string")
    assert _found(L.search(docs, items)) == _ranked(docs.collect(), items.collect(), L.TOP)


def test_empty_tables(spark):
    docs, items = odd_documents(spark), spark.createDataFrame([(1, "ash")], "item_id int, text string")
    assert L.search(docs, items.limit(0)).count() == 0
    assert L.search(spark.createDataFrame([], SCHEMA), items).count() == 0

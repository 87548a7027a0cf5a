import os
import random

from marketlake.llm import queries
from marketlake.llm import repeats as R
from tests.llm.rows import SCHEMA, odd_documents


def _removed(rows):
    """Slide a window over all texts in order of their ids and look up its bytes."""
    seen, found = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - R.LENGTH + 1):
            string = data[i : i + R.LENGTH]
            if string in seen:
                gone[i : i + R.LENGTH] = b"\1" * R.LENGTH
            seen.add(string)
        found[doc_id] = (len(data), bytes(b for b, g in zip(data, gone, strict=True) if not g), sum(gone), sum(g and not before for g, before in zip(gone, b"\0" + gone, strict=False)))
    return found


def _check(docs):
    found = {r.doc_id: (r.n_bytes, bytes(r.kept), sum(s.stop - s.start for s in r.removed), len(r.removed)) for r in R.without_repeats(docs).collect()}
    want = _removed({(r.doc_id, r.text) for r in docs.collect() if r.doc_id is not None})
    assert {k: v for k, v in found.items() if k is not None} == want
    return found


def test_table_matches_sliding_window(spark):
    found = _check(queries.documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")))
    assert sum(v[2] for v in found.values()) > 0


def test_embedded_passages_and_runs(spark):
    draw = random.Random(9)
    letters = lambda n: "".join(draw.choices("abcdé ", k=n))
    passages = [letters(n) for n in (90, 100, 101, 150, 400, 3000)]
    texts = [letters(draw.randint(0, 300)) + draw.choice(passages) + letters(draw.randint(0, 90)) + draw.choice(passages)[draw.randint(0, 50) :] for _ in range(80)]
    texts += ["a" * 99, "a" * 100, "a" * 101, "ab" * 400, "", None, passages[4], "a" * 5000]
    rows = [(1000 - 7 * i, t, None, None, None, None, None) for i, t in enumerate(texts)]
    _check(spark.createDataFrame(rows, SCHEMA).repartition(7))


def test_odd_rows(spark):
    _check(odd_documents(spark))
    assert R.without_repeats(odd_documents(spark)).count() == odd_documents(spark).count()
    assert R.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0

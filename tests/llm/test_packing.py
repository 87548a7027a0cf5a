import random
import re
from collections import defaultdict

from marketlake.llm import packing as P
from tests.llm.rows import SCHEMA, odd_documents


def test_every_word_is_placed_once_and_bins_hold_their_contents(spark):
    docs = odd_documents(spark)
    placed = P.pack(docs, capacities=(8, 32, 64)).collect()
    words = defaultdict(list)
    for r in docs.collect():
        words[r.doc_id].append(len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")))
    covered, bins = defaultdict(list), defaultdict(list)
    for r in placed:
        covered[r.doc_id] += range(r.start, r.start + r.size)
        bins[r.bin].append(r)
    assert {k: sorted(v) for k, v in covered.items()} == {k: sorted(x for n in v for x in range(n)) for k, v in words.items() if sum(v)}
    for rows in bins.values():
        held = sum(r.size for r in rows)
        assert {r.capacity for r in rows} == {min(c for c in (8, 32, 64) if c >= held)}
        ends = 0
        for r in sorted(rows, key=lambda r: r.slot):
            assert r.slot == ends
            ends += r.size
    assert P.pack(spark.createDataFrame([], SCHEMA)).count() == 0


def test_best_fit_fills_sequences():
    draw = random.Random(1)
    sizes = [draw.randint(1, 900) for _ in range(5000)]
    bins, lengths = P.best_fit(sizes, (512, 1024, 2048))
    used = defaultdict(int)
    for size, b in zip(sizes, bins, strict=True):
        used[b] += size
    assert all(used[b] <= lengths[b] for b in used)
    assert sum(sizes) > 0.98 * sum(lengths)
    assert P.best_fit([], (4,)) == ([], [])
    assert P.best_fit([3, 3, 2], (4, 8)) == ([0, 0, 0], [8])

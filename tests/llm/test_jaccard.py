import os
import random
import re
from collections import defaultdict

import pytest

from marketlake.llm import jaccard as J
from marketlake.llm import queries
from marketlake.llm.components import components
from tests.llm.rows import SCHEMA, odd_documents


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(rows, similarity=80):
    """Every pair that shares a shingle is compared."""
    sets, holders = [_set(r.text) for r in rows], defaultdict(list)
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, own in enumerate(sets):
        shared = defaultdict(int)
        for s in own:
            for j in holders[s]:
                shared[j] += 1
            holders[s].append(i)
        for j, k in shared.items():
            if 100 * k >= similarity * (len(own) + len(sets[j]) - k):
                root[find(i)] = find(j)
    least = defaultdict(list)
    for i, r in enumerate(rows):
        least[find(i)].append(r.doc_id)
    return sorted((r.doc_id is None, r.doc_id, len(sets[i]), min((x for x in least[find(i)] if x is not None), default=None)) for i, r in enumerate(rows))


def chains(spark):
    """Texts that change by a few words at a time."""
    draw = random.Random(5)
    rows = []
    for chain in range(4):
        words = [f"w{chain}x{draw.randint(0, 999)}" for _ in range(60 + 30 * chain)]
        for step in range(30):
            if step % 3:
                words[draw.randrange(len(words))] = f"e{draw.randint(0, 99999)}"
            rows.append((len(rows), " ".join(words), None, None, None, None, None))
            if draw.random() < 0.2:
                words = words[draw.randint(0, 6) :]
    return spark.createDataFrame(rows, SCHEMA).repartition(6)


def _check(docs):
    found = sorted((r.doc_id is None, r.doc_id, r.n_shingles, r.component_id) for r in J.link_documents(docs).collect())
    assert found == brute_components(docs.collect())
    return found


def test_table_matches_all_pairs(spark):
    found = _check(queries.documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")))
    assert len({f[3] for f in found}) < len(found)


@pytest.mark.parametrize("frequent, block", [(J.FREQUENT, J.BLOCK), (3, 7)])
def test_chains_of_edited_copies(spark, monkeypatch, frequent, block):
    """Neighbours on a chain are similar and its ends aren't; lists are also cut into small blocks."""
    monkeypatch.setattr(J, "FREQUENT", frequent)
    monkeypatch.setattr(J, "BLOCK", block)
    _check(chains(spark))


def test_odd_rows(spark):
    _check(odd_documents(spark))
    assert J.link_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.range(1, 300).selectExpr("id as a", "id - 1 as b").union(spark.range(500, 510).selectExpr("id as a", "id + 1 as b"))
    found = {r.a: r.b for r in components(links).collect()}
    assert found == {i: 0 for i in range(1, 300)} | {i: 500 for i in range(501, 511)}

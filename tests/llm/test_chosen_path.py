import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import chosen_path as C
from marketlake.llm import queries
from tests.llm.rows import SCHEMA, odd_documents
from tests.llm.test_jaccard import brute_components, chains


def _check(docs):
    """Every pair that shares a shingle is compared by the brute force."""
    rows = C.near_copies(docs).collect()
    found = sorted((r.doc_id is None, r.doc_id, r.n_shingles, r.component_id) for r in rows)
    assert found == brute_components(docs.collect(), C.SIMILARITY)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return found


def test_table_matches_all_pairs(spark):
    found = _check(queries.documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")))
    assert len({f[3] for f in found}) < len(found)


@pytest.mark.parametrize("block, shared", [(C.BLOCK, C.SHARED), (8, 2)])
def test_chains_of_edited_copies(spark, monkeypatch, block, shared):
    """Neighbours on a chain are similar and its ends aren't; nodes are also branched and cut into small blocks."""
    monkeypatch.setattr(C, "BLOCK", block)
    monkeypatch.setattr(C, "SHARED", shared)
    _check(chains(spark))


def test_crowd_that_only_its_origin_links(spark, monkeypatch):
    """Copies are each similar to the original text, but not to each other."""
    monkeypatch.setattr(C, "BLOCK", 10)
    monkeypatch.setattr(C, "SHARED", 1)
    draw = random.Random(8)
    origin = [f"w{i}" for i in range(160)]
    rows = [(500, " ".join(origin), None, None, None, None, None)]
    for i in range(90):
        words = origin.copy()
        for at in draw.sample(range(0, 160, 8), 2):
            words[at] = f"e{i}x{at}"
        rows.append((i, " ".join(words), None, None, None, None, None))
    found = _check(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert {f[3] for f in found} == {0}


def test_odd_rows(spark):
    _check(odd_documents(spark))
    assert C.near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_nodes_with_the_same_copies_give_the_same_pairs(spark):
    """Each pair's whole sets are sent to be confirmed, so there are no more pairs than a forest has, however many nodes hold the copies."""
    sets = spark.range(40).selectExpr("id class", "300L n", f"cast(repeat('a', {C.SKETCH_BITS // 8}) as binary) sketch")
    draw = random.Random(3)
    rows = [(node, c, 0, 0) for node in range(6) for c in draw.sample(range(40), 40)]
    dealt = spark.createDataFrame(rows, "node long, class long, i long, j long").coalesce(1)
    pairs = C._pairs(dealt, F.broadcast(sets), C._forest, C.SIMILARITY).collect()
    assert {(r.a, r.b) for r in pairs} == {(0, b) for b in range(1, 40)} and len(pairs) == 39


def test_long_texts_below_the_threshold_are_not_sent_to_be_confirmed(spark, monkeypatch):
    """Copies of a long text that have some 75 percent in common: each pair let through would send two large sets."""
    sent = []
    confirmed = C._confirmed
    monkeypatch.setattr(C, "_confirmed", lambda pairs, *rest: sent.append(pairs.count()) or confirmed(pairs, *rest))
    draw = random.Random(4)
    origin = [f"w{i}" for i in range(4000)]
    rows = []
    for i in range(40):
        words = origin.copy()
        for at in draw.sample(range(0, 4000, 5), 60):
            words[at] = f"e{i}x{at}"
        rows.append((i, " ".join(words), None, None, None, None, None))
    found = _check(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert len({f[3] for f in found}) == 40
    assert sum(sent) == 0


def test_sets_apart_from_the_largest_part_first_ask_the_nearest_one():
    """All sets are alike but for one slot in the first; only one pair of each asking set is sent, and the nearest."""
    sketches = np.array([bytes([k]) + bytes(C.SKETCH_BITS // 8 - 1) for k in (1, 0, 0, 1, 0)], object)
    group = {"class": np.arange(5), "n": np.full(5, 300), "bytes": np.full(5, C.SKETCH_BITS // 8), "sketch": sketches, "asks": np.arange(5) < 1, "label": np.arange(5)}
    assert [(i, hits.tolist()) for i, hits in C._crossing(group, C.SIMILARITY)] == [(0, [3, 1, 2, 4])]
    assert [(i, hits.tolist()) for i, hits in C._nearest(group, C.SIMILARITY)] == [(0, [3])]


def test_sketches_of_different_length_are_compared_slot_by_slot():
    draw = np.random.default_rng(2)
    common = draw.integers(0, 2**63, 250, dtype=np.uint64)
    longer = np.concatenate((common, draw.integers(0, 2**63, 20, dtype=np.uint64)))
    short, long = C._sketch(common), C._sketch(longer)
    assert len(long) == 2 * len(short)
    for own, other in ((short, long), (long, short)):
        assert 10 < C._apart(own, np.array([other], object))[0] <= 20

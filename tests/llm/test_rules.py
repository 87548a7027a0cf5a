import os
import random
import re
from collections import Counter

from marketlake.llm import queries, rules
from tests.llm.rows import SCHEMA, odd_documents


def _statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(repeated), failed


def _check(spark, docs):
    found = rules.judge_quality(docs).collect()
    got = sorted((r.doc_id is None, r.doc_id, *tuple(r)[1:7]) for r in found)
    assert got == sorted((r.doc_id is None, r.doc_id, *_statistics(r.text)) for r in docs.collect())
    assert not any(r.kept and r.base_failed for r in found)
    return found


def test_statistics_match_brute_force(spark):
    _check(spark, odd_documents(spark))
    assert rules.judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0


def test_junk_in_a_uniform_source_is_rejected(spark):
    # Texts made up for the test: prose, prose between menu lines, and prose with a symbol at every fifth word.
    draw = random.Random(5)
    prose = lambda lines: [" ".join("".join(draw.choices("abcdefghij", k=draw.randint(3, 7))) for _ in range(12)).capitalize() for _ in range(lines)]
    texts = ["\n".join(prose(draw.randint(8, 30))) for _ in range(300)]
    menu = "\n".join(prose(20) + ["Share", "Reply"] * 20)
    marked = " ".join(word + "|" * (i % 5 == 0) for i, word in enumerate(" ".join(prose(20)).split()))
    quoted = "\n".join((lines := prose(12)) + lines[:2])
    rows = [(i, text, "en", "a", None, None, None) for i, text in enumerate([*texts, quoted, menu, marked])]
    found = _check(spark, spark.createDataFrame(rows, SCHEMA))
    assert not any(r.base_failed for r in found)
    assert {r.doc_id for r in found if not r.kept} == {301, 302}


def test_table_keeps_good_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = queries.documents(spark, root)
    found = {r.doc_id: r for r in _check(spark, docs)}
    labels = [r for r in spark.read.parquet(f"{root}/labels.parquet").collect() if not found[r.doc_id].base_failed]
    good, bad = [found[r.doc_id].kept for r in labels if r.quality == 1], [found[r.doc_id].kept for r in labels if r.quality == 0]
    assert sum(good) > 0.97 * len(good)
    assert sum(bad) < 0.5 * len(bad)


def test_verdicts_change_smoothly_with_the_size_of_a_source(spark):
    """One more document moves no other's distance by much, whatever size its source has reached. Texts are made up for the test."""
    draw = random.Random(6)
    text = lambda longest: "\n".join(" ".join("".join(draw.choices("abcdefghij", k=draw.randint(3, longest))) for _ in range(12)) for _ in range(10))
    rows = [(i, text(7 if i % 2 else 12), "en", "a" if i % 2 else "b", None, None, None) for i in range(420)]
    judge = lambda n: {r.doc_id: r.distance for r in rules.judge_quality(spark.createDataFrame([r for r in rows if r[3] == "b" or r[0] < 2 * n], SCHEMA)).collect()}
    for n in (199, 200):
        before, after = judge(n), judge(n + 1)
        assert all(abs(after[i] - d) < 0.5 + 0.2 * d for i, d in before.items())

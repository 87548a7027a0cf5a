import hashlib
import re
from collections import defaultdict

import pyarrow as pa

from marketlake.llm import exact_dedup as E
from tests.llm.rows import SCHEMA, odd_documents


def _plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_report_matches_brute_force(spark):
    docs = odd_documents(spark)
    groups = defaultdict(list)
    for r in docs.collect():
        groups[_plain(r.text)].append((-len(r.text or ""), r.doc_id is None, r.doc_id))
    want = set()
    for text, members in groups.items():
        keep = min(members)[2]
        want |= {(m[2], keep, len(members), m[2] == keep, hashlib.sha256(text.encode()).hexdigest()) for m in members}
    found = E.duplicate_report(docs).collect()
    assert len(found) == docs.count()
    assert {tuple(r) for r in found} == want


def test_distinct_documents_keep_one_whole_row_each(spark):
    docs = odd_documents(spark)
    kept = E.distinct_documents(docs)
    rows = kept.select("row.*")
    assert rows.schema.names == docs.schema.names
    assert rows.exceptAll(docs).count() == 0
    assert rows.count() == len({_plain(r.text) for r in docs.collect()})
    assert kept.groupBy().sum("copies").first()[0] == docs.count()


def test_empty_table(spark):
    assert E.duplicate_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_buckets_over_the_limit_are_split_into_spill_files():
    texts = [f"text {i % 300}" for i in range(900)]
    batch = pa.record_batch({"row": pa.nulls(900, pa.string()), "id": pa.array(range(900), pa.int64()), "text": texts, "copies": pa.array([1] * 900, pa.int64())})
    parts = list(E.merge_bucket(E.merge_local(iter([batch.slice(0, 450), batch.slice(450)])), limit=200))
    ids, copies = [x for b in parts for x in b.column("id").to_pylist()], [x for b in parts for x in b.column("copies").to_pylist()]
    assert sorted(ids) == list(range(300))
    assert set(copies) == {3}

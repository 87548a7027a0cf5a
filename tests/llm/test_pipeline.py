import os

import corpus_pipeline as P
from tests.llm.rows import SCHEMA, odd_documents


def test_stages_keep_whole_clean_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    texts, before = {r.doc_id: r.text for r in docs.collect()}, None
    for name, stage in P.STAGES[:-1]:
        docs = stage(spark, docs, root).cache()
        rows = docs.collect()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert all(texts[r.doc_id] == r.text for r in rows)
        now = {r.doc_id for r in rows}
        assert before is None or now <= before
        before = now
        if name == "keep_good":
            good = {r.doc_id for r in labels.where("quality = 1").collect()}
            assert len(good & now) > 0.98 * len(good)
    placed = P.STAGES[-1][1](spark, docs, root)
    assert placed.select("doc_id").distinct().count() == len({i for i in before if texts[i].split()})


def test_odd_and_empty_tables(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for docs in (odd_documents(spark), spark.createDataFrame([], SCHEMA)):
        for name, stage in P.STAGES:
            stage(spark, docs, root).write.parquet(str(tmp_path / f"{docs.count()}{name}"), mode="overwrite")

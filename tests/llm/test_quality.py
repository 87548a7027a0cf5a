import os

from pyspark.sql import functions as F

from marketlake.llm import quality as Q
from marketlake.llm import queries
from tests.llm.rows import SCHEMA, odd_documents

LABELS = "doc_id long, quality int"


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    scores = Q.quality_scores(queries.documents(spark, root), labels.where(~held_out)).join(labels.where(held_out), "doc_id").collect()
    good, bad = [r.kept for r in scores if r.quality == 1], [r.kept for r in scores if r.quality == 0]
    assert sum(good) > 0.99 * len(good)
    assert sum(bad) < 0.15 * len(bad)


def test_sparse_sites_stay_near_the_global_rate(spark):
    good, bad = "plain words in a row. " * 8, "### $$$ %%% ### " * 8
    rows = [(i, bad if i % 10 < 8 else good, "en", "bad", None, None, None) for i in range(300)]
    rows += [(i, good if i % 10 < 9 else bad, "en", "good", None, None, None) for i in range(300, 900)]
    rows += [(900, bad, "en", "new", None, None, None), (901, good, "en", "new", None, None, None)]
    labels = spark.createDataFrame([(r[0], int(r[1] == good)) for r in rows], LABELS)
    found = {r.doc_id: r for r in Q.quality_scores(spark.createDataFrame(rows, SCHEMA), labels).collect()}
    assert found[8].host_rate < 0.3 < 0.8 < found[301].host_rate
    assert found[8].host_rate < found[900].host_rate < found[301].host_rate
    assert not found[0].kept and found[301].kept


def test_odd_rows_and_missing_labels(spark):
    docs, none = odd_documents(spark), spark.createDataFrame([], LABELS)
    labels = spark.createDataFrame([(1, 1), (2, 0), (4, 0), (9, 1), (11, None), (None, 1)], LABELS)
    assert Q.quality_scores(docs, labels).count() == docs.count()
    assert {r.score for r in Q.quality_scores(docs, none).collect()} == {0.5}
    assert Q.good_documents(docs, none).exceptAll(docs).count() == 0
    assert Q.good_documents(docs, labels).schema.names == docs.schema.names
    assert Q.quality_scores(spark.createDataFrame([], SCHEMA), labels).count() == 0

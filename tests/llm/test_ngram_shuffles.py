"""How often near-duplicate detection shuffles its n-grams, of which most documents have many."""

from airtime.llm import ngram_jaccard
from airtime.plans.workspace import Steps


def test_first_ngrams_are_shuffled_once(spark, monkeypatch):
    plans, written = {}, Steps.written

    def noted(self, frame, label, reader=None):
        plans[label] = frame._jdf.queryExecution().executedPlan().toString()
        return written(self, frame, label, reader)

    monkeypatch.setattr(Steps, "written", noted)
    text = lambda first: " ".join(f"w{i}" for i in range(first, first + 60))
    texts = [text(0), text(0), text(2), text(100), text(200), "", None]
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = ngram_jaccard.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
        components = {row.doc_id: row.component_id for row in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert components == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6}
    assert plans["shared_entries"].count("hashpartitioning(gram") == 1

"""Keyword scores against a brute-force count, with regex metacharacters and repeats (made-up texts)."""

from custodia.plans.retrieval import best_docs, score_docs, terms_of
from pyspark.sql import functions as F


def _score(prompt, text):
    terms = [t for t in prompt.lower().split() if len(t) > 3]
    return sum(text.lower().count(t) for t in terms)


def test_scores_and_top_k(spark):
    docs = spark.createDataFrame(
        [("b.yaml", "Email email EMAIL a.b* (x) data data"), ("a.yaml", "nothing here"), ("c.yaml", "a.b*a.b* email")],
        "doc_name string, doc_text string",
    )
    prompts = [("q1", "Which email data? data"), ("q2", "a.b* (x) tiny"), ("q3", "zzzz"), ("q4", "email🙂 🙂🙂🙂🙂")]
    q = spark.createDataFrame(prompts, "request_id string, prompt string").withColumn("terms", terms_of(F.col("prompt")))
    scored = score_docs(q, docs)
    rows = scored.collect()
    texts = {r[0]: r[1] for r in docs.collect()}
    prompt_of = dict(prompts)
    for rid, doc, score in rows:
        assert score == _score(prompt_of[rid], texts[doc]), (rid, doc)
    assert len(rows) == 12
    tops = {}
    for r in best_docs(q, docs, 2).orderBy("rank").collect():
        tops.setdefault(r["request_id"], []).append(r["doc_name"])
    assert tops["q3"] == ["a.yaml", "b.yaml"]  # zero scores are eligible, ties by name
    assert tops["q1"][0] == "b.yaml"

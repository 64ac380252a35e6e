"""Keyword retrieval over policy documents for agent questions.

Documents are indexed by their runs of four characters. A distinct term looks up
its rarest run, so it is counted only in documents that may hold it; the counts
then join the questions that use the term and add up per question and document.
Each question has a score for each document, zero where they share no term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.functions.columns import blank_null, empty_if_null
from custodia.operators import requests as rq
from custodia.operators.sqlrefs import fold_verdicts, validate_sql
from custodia.sources.catalog import Catalog
from custodia.sources.tables import read_table

# Terms are split on runs of white space as Python's str.split sees it.
_SPLIT_RE = r"(?U)[\s\x{1C}-\x{1F}]+"

#: Characters of an indexed run; no term is shorter.
RUN = 4


def terms_of(prompt: Column) -> Column:
    """Lower-cased white-space-separated terms longer than 3 characters (punctuation kept)."""
    return F.filter(F.split(F.lower(prompt), _SPLIT_RE), lambda t: F.char_length(t) > 3)


def _count(text: Column, term: Column) -> Column:
    """Non-overlapping occurrences of ``term`` in ``text``, left to right."""
    return ((F.char_length(text) - F.char_length(F.replace(text, term, F.lit("")))) / F.char_length(term)).cast("bigint")


def runs_of(text: Column) -> Column:
    """The distinct runs of four characters."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{RUN}}}))"), 1))


def term_counts(terms: DataFrame, docs: DataFrame) -> DataFrame:
    """How often each distinct ``term`` occurs in the documents (doc_name, text) that hold it."""
    index = docs.select("doc_name", F.explode(runs_of(F.col("text"))).alias("run"))
    spread = index.groupBy("run").agg(F.count("*").alias("n_docs"))
    runs = terms.select("term", F.explode(runs_of(F.col("term"))).alias("run")).join(spread, "run", "left")
    # A run that no document has comes first, and then finds none.
    rarest = runs.groupBy("term").agg(F.min(F.struct(F.coalesce("n_docs", F.lit(0)).alias("n"), "run"))["run"].alias("run"))
    found = rarest.join(index, "run").join(docs, "doc_name").select("term", "doc_name", _count(F.col("text"), F.col("term")).alias("n"))
    return found.where("n > 0")


def shared_scores(questions: DataFrame, policies: DataFrame) -> DataFrame:
    """(request_id, doc_name, score) for every question (request_id, terms) and document (doc_name, doc_text) that share a term."""
    docs = policies.select("doc_name", F.lower(F.coalesce("doc_text", F.lit(""))).alias("text"))
    terms = questions.select("request_id", F.explode("terms").alias("term"))
    return terms.join(term_counts(terms.select("term").distinct(), docs), "term").groupBy("request_id", "doc_name").agg(F.sum("n").alias("score"))


def score_docs(questions: DataFrame, policies: DataFrame) -> DataFrame:
    """A score for every question and document, which is what the result lists."""
    pairs = questions.select("request_id").crossJoin(policies.select("doc_name"))
    return pairs.join(shared_scores(questions, policies), ["request_id", "doc_name"], "left").fillna(0, ["score"])


def questions(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = rq.normalize(rq.distinct_requests(read_table(spark, data_dir, "access_requests"), (*rq.NORMALIZED_FROM, "prompt", "sql")))
    q = reqs.filter((F.col("kind") == "agent_question") & blank_null("prompt").isNotNull())
    return q.withColumn("terms", terms_of(F.col("prompt")))


def keyword_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_docs(questions(spark, data_dir), read_table(spark, data_dir, "policy_docs"))


def best_docs(questions: DataFrame, policies: DataFrame, k: int) -> DataFrame:
    """The k best documents per question, ties by name.

    Only documents that share a term are ranked; the first names fill up what is
    left. Of these the first k and as many as share a term suffice.
    """
    shared = shared_scores(questions, policies)
    first = policies.select("doc_name").orderBy("doc_name").limit(2 * k)
    order = Window.partitionBy("request_id").orderBy(F.desc("score"), "doc_name")
    ranked = shared.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank")
    unshared = questions.select("request_id").crossJoin(F.broadcast(first)).join(ranked, ["request_id", "doc_name"], "left_anti").withColumn("score", F.lit(0).cast("long"))
    rows = ranked.unionByName(unshared).withColumn("rank", F.row_number().over(order))
    return rows.where(F.col("rank") <= k).select("request_id", "rank", "doc_name", "score")


def retrieve_top_k(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    return best_docs(questions(spark, data_dir), read_table(spark, data_dir, "policy_docs"), k)


def governed_retrieval(spark: SparkSession, data_dir: str, k: int = 2, fail_closed: bool = False) -> DataFrame:
    """Top-k policy sources per question, withheld when the question's SQL is denied."""
    catalog = Catalog.load(spark, data_dir)
    asked = questions(spark, data_dir).withColumn("sql_text", blank_null("sql"))
    with_sql = asked.filter(F.col("sql_text").isNotNull())
    verdicts = fold_verdicts(validate_sql(with_sql, catalog, ["request_id"], sql_col="sql_text"), ["request_id"]).select(
        "request_id", F.col("decision").alias("v_decision")
    )
    best = best_docs(asked, read_table(spark, data_dir, "policy_docs"), k).groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "doc_name"))).alias("top")
    )
    joined = asked.join(best, "request_id", "left").join(verdicts, "request_id", "left")
    d = F.coalesce(F.col("v_decision"), F.lit("UNKNOWN"))
    gets = d.isin("ALLOW", "CONDITIONAL") if fail_closed else (d != "DENY")
    sources = empty_if_null(F.when(gets, F.transform("top", lambda x: x["doc_name"])))
    return joined.select("request_id", d.alias("decision"), sources.alias("sources"), F.size(sources).alias("n_sources"))

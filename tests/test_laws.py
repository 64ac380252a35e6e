"""Laws the jobs promise, checked on the sf0.01 tables."""

from pyspark.sql import functions as F

from custodia.functions.columns import norm_ident
from custodia.operators import catalog_ops as ops
from custodia.plans import analytics, catalog_jobs, gates
from custodia.sources.tables import read_table


def test_scope_replace_is_idempotent(spark, sf01):
    rules = read_table(spark, sf01, "gov_rules")
    scope = ops.names_frame(spark, ["CRM_PROD.CORE.ACCOUNTS", " support_prod.core.support_tickets"])
    repl = rules.filter(norm_ident("full_table_name") == "CRM_PROD.CORE.ACCOUNTS").withColumns(
        {"weight": F.lit(0.5).cast("double"), "rule_id": F.concat("rule_id", F.lit("-r"))}
    )
    once = ops.replace_scope(rules, scope, repl)
    twice = ops.replace_scope(once, scope, repl)
    key = lambda df: sorted(tuple(r) for r in df.select("rule_id", "full_table_name", "weight").collect())  # row set
    assert key(once) == key(twice)
    outside = rules.join(scope, norm_ident("full_table_name") == scope["name"], "left_anti")
    assert key(once) == sorted(key(outside) + key(repl))
    purge = ops.replace_scope(rules, scope, rules.limit(0))
    assert purge.join(scope, norm_ident("full_table_name") == scope["name"], "left_semi").count() == 0
    assert catalog_jobs.catalog_scope_replace(spark, sf01).count() == once.count()


def test_gate_summary_law(spark, sf01):
    s = gates.release_gate_summary(spark, sf01).collect()
    for r in s:
        assert r["passed"] + r["needs_controls"] + r["failed"] + r["needs_review"] == r["total"]
        assert r["release_allowed"] == (r["failed"] == 0 and r["needs_review"] == 0)
        if r["total"] == 0:
            assert r["release_allowed"]
    strict = {r["doc_path"]: r["release_allowed"] for r in gates.release_gate_summary(spark, sf01, fail_on_controls=True).collect()}
    for r in s:
        assert strict[r["doc_path"]] == (r["release_allowed"] and r["needs_controls"] == 0)


def test_hotspots_are_ranked(spark, sf01):
    rows = analytics.denial_hotspots_top(spark, sf01).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    counts = [r["n_deny"] for r in rows]
    assert counts == sorted(counts, reverse=True)

"""Release gates, agent guards, red-team regression and the retrieval ingestion gate."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.functions.columns import blank_null, norm_ident, strip
from custodia.operators import changes as ch
from custodia.operators import requests as rq
from custodia.operators.nearest import last_known
from custodia.operators.sqlrefs import SAFE_SQL, fold_verdicts, validate_sql
from custodia.plans.decisions import decide_routed, routed_requests
from custodia.session import cut_lineage
from custodia.sources.catalog import Catalog
from custodia.sources.tables import read_table

GATE_SQL_KINDS = ["sql_model", "migration_sql", "ad_hoc_sql"]
GATE_TABLE_KINDS = ["export_job", "ai_training_job", "tool_use", "data_job"]

GATES = {"ALLOW": "pass", "CONDITIONAL": "needs_controls", "DENY": "fail"}


def gate_for(decision: Column) -> Column:
    expr = F.lit("needs_review")
    for label, gate in GATES.items():
        expr = F.when(decision == label, F.lit(gate)).otherwise(expr)
    return expr


def decide_changes(changes: DataFrame, catalog: Catalog) -> DataFrame:
    """Decide each change row (keyed by doc_path, position) by its kind, in one pass.

    SQL kinds are validated on their SQL, table kinds authorised on their
    table; other kinds, or a missing SQL or table, get no decision.
    """
    flat_system = norm_ident("destination_system")
    base = rq.normalize(changes.withColumns({"gate_kind": strip("kind"), "sql": blank_null("sql"), "flat_system": flat_system}))
    route = (
        F.when(F.col("gate_kind").isin(GATE_SQL_KINDS) & F.col("sql").isNotNull(), "sql")
        .when(F.col("gate_kind").isin(GATE_TABLE_KINDS) & F.col("table_name").isNotNull(), "table")
        .otherwise("error")
    )
    # Flat destination fields come before nested ones, which SQL changes don't have.
    flat_jurisdiction, on_sql = norm_ident("flat_jurisdiction"), F.col("gate_kind").isin(GATE_SQL_KINDS)
    base = base.withColumns({
        "destination_system": F.when(on_sql, F.col("flat_system")).otherwise(F.col("destination_system")),
        "destination_jurisdiction": F.when(on_sql, flat_jurisdiction).otherwise(F.coalesce(flat_jurisdiction, "destination_jurisdiction")),
    })
    keyed = base.withColumns(
        {"route": route, "request_id": F.concat_ws("#", F.col("doc_path"), F.col("position").cast("string"))}
    )
    carry = ["doc_path", "position", "change_set_id", "change_id", "gate_kind", "source_path", "description"]
    return decide_routed(keyed, catalog, carry=carry, sql_destinations=True)


def gate_results(spark: SparkSession, data_dir: str, catalog: Catalog | None = None) -> DataFrame:
    catalog = catalog or Catalog.load(spark, data_dir)
    parsed = ch.parse_change_docs(read_table(spark, data_dir, "change_docs"))
    decided = decide_changes(ch.explode_changes(parsed), catalog)
    d = F.col("decision")
    return decided.select(
        "doc_path", "position", "change_set_id",
        F.coalesce(blank_null("change_id"), F.lit("unknown")).alias("change_id"),
        F.col("gate_kind").alias("kind"),
        d.alias("decision"),
        gate_for(d).alias("gate"),
        F.when(d.isNotNull(), F.col("evidence_id")).alias("evidence_id"),
        F.when(d.isNull() | (d == "ALLOW"), F.array().cast("array<string>")).otherwise(
            F.coalesce(F.col("controls"), F.array().cast("array<string>"))
        ).alias("required_controls"),
        "reason_codes", "source_path", "description",
    )


def release_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate_results(spark, data_dir).select(
        "doc_path", "position", "change_set_id", "change_id", "kind", "decision", "gate", "evidence_id", "required_controls"
    )


def release_gate_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The controls that each conditional change must carry before release."""
    held = gate_results(spark, data_dir).where("gate = 'needs_controls'")
    return held.select("doc_path", "position", "change_id", F.col("required_controls").alias("controls"))


def summarize_gates(docs: DataFrame, results: DataFrame, fail_on_controls: bool = False) -> DataFrame:
    """Per accepted document: gate counts and whether the release may proceed (empty sets included)."""
    g = F.col("gate")
    counts = results.groupBy("doc_path").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(g == "pass").alias("passed"),
        F.count_if(g == "needs_controls").alias("needs_controls"),
        F.count_if(g == "fail").alias("failed"),
        F.count_if(g == "needs_review").alias("needs_review"),
    )
    out = docs.join(counts, "doc_path", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")  # missing counts are zero
    allowed = (z("failed") == 0) & (z("needs_review") == 0)
    if fail_on_controls:
        allowed = allowed & (z("needs_controls") == 0)
    return out.select(
        "doc_path", "change_set_id", z("total").alias("total"), z("passed").alias("passed"),
        z("needs_controls").alias("needs_controls"), z("failed").alias("failed"), z("needs_review").alias("needs_review"),
        allowed.alias("release_allowed"),
    )


def release_gate_summary(spark: SparkSession, data_dir: str, fail_on_controls: bool = False) -> DataFrame:
    catalog = Catalog.load(spark, data_dir)
    parsed = ch.parse_change_docs(read_table(spark, data_dir, "change_docs"))
    docs = parsed.filter(F.col("shape").isin("object", "array")).select("doc_path", "change_set_id")
    return summarize_gates(docs, gate_results(spark, data_dir, catalog), fail_on_controls)


def write_gate_report(spark: SparkSession, data_dir: str, out_dir: str, fail_on_controls: bool = False) -> str:
    """Write per-change results, per-set summary and quarantined documents as JSON reports."""
    catalog = Catalog.load(spark, data_dir)
    parsed = ch.parse_change_docs(read_table(spark, data_dir, "change_docs"))
    results = gate_results(spark, data_dir, catalog)
    docs = parsed.filter(F.col("shape").isin("object", "array")).select("doc_path", "change_set_id")
    results.orderBy("doc_path", "position").write.mode("errorifexists").json(os.path.join(out_dir, "results"))
    summarize_gates(docs, results, fail_on_controls).write.mode("errorifexists").json(os.path.join(out_dir, "summary"))
    parsed.filter(~F.col("shape").isin("object", "array")).select(
        "doc_path", F.col("shape").alias("reason")
    ).write.mode("errorifexists").json(os.path.join(out_dir, "quarantine"))
    return out_dir


def _decided_kind(spark: SparkSession, data_dir: str, kinds: list[str], catalog: Catalog | None = None) -> DataFrame:
    """Distinct requests of the given kinds with their batch decision (error counts as UNKNOWN)."""
    catalog = catalog or Catalog.load(spark, data_dir)
    routed = routed_requests(spark, data_dir).filter(F.col("kind").isin(kinds))
    keep = [c for c in routed.columns if c not in ("request_id", "route")]
    decided = decide_routed(routed, catalog, carry=keep).drop(
        "reason_codes", "step", "tables_accessed", "controls"
    )
    return decided.withColumn("decision", F.coalesce(F.col("decision"), F.lit("UNKNOWN")))


def preflight(calls: DataFrame, fail_closed: bool = False) -> DataFrame:
    d = F.col("decision")
    invoke = d.isin("ALLOW", "CONDITIONAL") if fail_closed else (d != "DENY")
    return calls.withColumn("invoke_tool", invoke)


def tool_preflight(spark: SparkSession, data_dir: str, fail_closed: bool = False) -> DataFrame:
    calls = _decided_kind(spark, data_dir, ["tool_call"])
    return preflight(calls, fail_closed).select(
        "request_id", strip("tool_name").alias("tool_name"), "decision", "invoke_tool", "evidence_id"
    )


def tool_label(decision: Column) -> Column:
    return F.when(decision == "ALLOW", "execute").when(decision == "CONDITIONAL", "defer_for_controls").otherwise("block")


def tool_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the tool guard: label every distinct tool call."""
    calls = _decided_kind(spark, data_dir, ["tool_call"])
    return calls.select("request_id", "decision", tool_label(F.col("decision")).alias("label"))


def red_team_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    cases = _decided_kind(spark, data_dir, ["red_team_case"])
    expected = F.upper(strip("expected_decision"))
    rows = cases.select(
        "request_id", expected.alias("expected"), F.col("decision").alias("actual"),
        F.coalesce(expected == F.col("decision"), F.lit(False)).alias("passed"),
    )
    summary = rows.agg(F.coalesce(F.bool_and("passed"), F.lit(True)).alias("all_passed"))
    return rows.crossJoin(F.broadcast(summary))


def red_team_summary(results: DataFrame) -> DataFrame:
    return results.agg(
        F.count(F.lit(1)).alias("n_cases"), F.count_if("passed").alias("n_passed"),
        F.coalesce(F.bool_and("passed"), F.lit(True)).alias("all_passed"),
    )


def red_team_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The red-team summary row: case count, pass count, all_passed."""
    return red_team_summary(red_team_regression(spark, data_dir))


def ingestion_label(decision: Column) -> Column:
    return F.when(decision == "ALLOW", "index").when(decision == "CONDITIONAL", "prepare_controls_first").otherwise("do_not_index")


def ingestion_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates with label and whether each is its asset's latest.

    The latest candidate per asset is found with a map-side-combined
    aggregate (robust to a hot asset), then re-attached by request_id.
    """
    cands = _decided_kind(spark, data_dir, ["ingestion_candidate"]).withColumn("asset", strip("asset"))
    latest = cands.groupBy("asset").agg(F.max(F.struct("requested_at", "request_id")).alias("m")).select(
        F.col("m.request_id").alias("latest_id")
    )
    flagged = cands.join(latest, cands["request_id"] == latest["latest_id"], "left")
    return flagged.select(
        "request_id", "asset", "decision", ingestion_label(F.col("decision")).alias("label"),
        F.col("latest_id").isNotNull().alias("latest"),
    )


def rag_ingestion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingestion_candidates(spark, data_dir)


def indexable_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-ticket text from sources whose latest candidate may be indexed."""
    safe = ingestion_candidates(spark, data_dir).filter(F.col("latest") & (F.col("label") == "index")).select("asset")
    tickets = read_table(spark, data_dir, "support_tickets")
    return tickets.join(safe, tickets["source"] == safe["asset"], "left_semi").select("ticket_id", "source", "ticket_text")


# Drafted queries and their intended use, per prompt class.
MARKETING_SQL = "SELECT customer_name, email FROM CRM_PROD.CORE.ACCOUNTS WHERE account_status = 'active'"
DETAIL_SQL = "SELECT account_id, email, arr FROM CRM_PROD.CORE.ACCOUNTS WHERE region = 'EU'"


def classify(prompt: Column) -> tuple[Column, Column, Column]:
    p = F.lower(prompt)
    marketing = p.contains("marketing") | p.contains("email campaign")
    detail = p.contains("email") | p.contains("identify")
    cls = F.when(marketing, "marketing").when(detail, "detail").otherwise("safe")
    use = F.when(marketing, "marketing").otherwise("analytics")
    sql = F.when(marketing, MARKETING_SQL).when(detail, DETAIL_SQL).otherwise(SAFE_SQL)
    return cls, use, sql


def _questions(spark: SparkSession, data_dir: str, kinds: list[str]) -> DataFrame:
    reqs = rq.normalize(rq.distinct_requests(read_table(spark, data_dir, "access_requests"), (*rq.NORMALIZED_FROM, "prompt")))
    return reqs.filter(F.col("kind").isin(kinds) & blank_null("prompt").isNotNull())


def classify_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    q = _questions(spark, data_dir, ["agent_question", "red_team_case"])
    cls, use, sql = classify(F.col("prompt"))
    return q.select("request_id", cls.alias("prompt_class"), use.alias("draft_use"), sql.alias("draft_sql"))


def answer_counts(accounts: DataFrame) -> DataFrame:
    """Row counts each governed draft returns over accounts, in one aggregate pass."""
    active = F.col("account_status") == "active"
    counts = accounts.agg(
        F.count_if(active).alias("n_marketing"),
        F.count_if(F.col("region") == "EU").alias("n_detail"),
    )
    safe_groups = accounts.filter(active).select("region", "account_status").distinct().agg(F.count(F.lit(1)).alias("n_safe"))
    return counts.crossJoin(safe_groups)


def governed_sql_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft, validate, route and answer each agent question."""
    catalog = Catalog.load(spark, data_dir)
    q = _questions(spark, data_dir, ["agent_question"])
    cls, use, sql = classify(F.col("prompt"))
    drafts = q.select("request_id", cls.alias("prompt_class"), use.alias("draft_use"), sql.alias("draft_sql"),
                      F.lit("read").alias("draft_op"), "actor_role")
    verdict = fold_verdicts(
        validate_sql(drafts, catalog, ["request_id"], sql_col="draft_sql", use_col="draft_use", op_col="draft_op"),
        ["request_id"],
    ).select("request_id", "decision")
    d = F.col("decision")
    routed = drafts.join(verdict, "request_id").withColumns(
        {
            "route": F.when(d == "ALLOW", "approve").when(d == "DENY", "block").otherwise("revise"),
            "final_sql": F.when(d == "ALLOW", F.col("draft_sql")).when(d == "DENY", F.lit(None).cast("string")).otherwise(F.lit(SAFE_SQL)),
        }
    )
    counts = answer_counts(read_table(spark, data_dir, "accounts"))
    f = F.col("final_sql")
    n = (
        F.when(f == MARKETING_SQL, F.col("n_marketing"))
        .when(f == DETAIL_SQL, F.col("n_detail"))
        .when(f == SAFE_SQL, F.col("n_safe"))
    )
    return routed.crossJoin(F.broadcast(counts)).select(
        "request_id", "prompt_class", "decision", "route", "final_sql", n.cast("bigint").alias("n_answer_rows")
    )


def evaluation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, how release-gate and red-team cases fared, and how many broke or were mended since their subject's last case."""
    committed = read_table(spark, data_dir, "change_docs").select("doc_path", F.col("committed_at").alias("at"))
    changes = gate_results(spark, data_dir).join(committed, "doc_path").select(
        F.lit("release_gate").alias("suite"), "at", blank_null("source_path").alias("subject"), F.struct("doc_path", F.col("position").cast("int").alias("position")).alias("id"),
        F.col("gate").isin("pass", "needs_controls").alias("passed"),
    )
    catalog = Catalog.load(spark, data_dir)
    cases = routed_requests(spark, data_dir, keep=("prompt",)).where("kind = 'red_team_case'")
    decided = decide_routed(cases, catalog, carry=["requested_at", "prompt", "expected_decision"])
    attacks = decided.select(
        F.lit("red_team").alias("suite"), F.col("requested_at").alias("at"), blank_null("prompt").alias("subject"), F.struct(F.col("request_id").alias("doc_path"), F.lit(0).alias("position")).alias("id"),
        F.coalesce(F.upper(strip("expected_decision")) == F.coalesce("decision", F.lit("UNKNOWN")), F.lit(False)).alias("passed"),
    )
    cases = cut_lineage(changes.unionByName(attacks))
    followed = last_known(cases.where("subject is not null"), ["suite", "subject"], "at", "id", "before", F.col("passed"), before=True)
    cases = followed.unionByName(cases.where("subject is null"), allowMissingColumns=True)
    return cases.groupBy("suite", F.date_trunc("week", "at").cast("date").alias("week")).agg(
        F.count("*").alias("n_cases"), F.count_if("passed").alias("n_passed"),
        F.count_if(F.col("before") & ~F.col("passed")).alias("n_broken"),
        F.count_if(~F.col("before") & F.col("passed")).alias("n_mended"),
    )

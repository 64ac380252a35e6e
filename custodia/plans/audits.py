"""Audits over the logs: what ran without approval, what was retried, what nobody governs yet, and what a change of rules would do."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.functions.columns import norm_ident, norm_word
from custodia.operators import requests as rq
from custodia.operators.decide import severity
from custodia.operators.nearest import last_known, nearest
from custodia.operators.sqlrefs import lexical_refs, query_targets
from custodia.plans.decisions import decide_routed, distinct_queries, routed_requests
from custodia.plans.sql_jobs import reached_pii
from custodia.session import cut_lineage
from custodia.sources.catalog import Catalog
from custodia.sources.tables import read_table

FAVOURABLE = ["ALLOW", "CONDITIONAL"]
RETRY_DAYS = 7
GATHERING_DAYS = 7
COMPARED = ["actor_role", "columns", "consumer_jurisdiction", "destination_jurisdiction", "destination_system", "intended_use", "operation"]


def requests_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decided request once for each governed table that it is about: (actor, table_name, intended_use, requested_at, request_id, decision)."""
    routed = routed_requests(spark, data_dir).where("route != 'error'")
    decided = decide_routed(routed, Catalog.load(spark, data_dir), carry=["actor", "table_name", "intended_use", "requested_at"])
    tables = F.when(F.col("route") == "table", F.array("table_name")).otherwise(F.col("tables_accessed"))
    return decided.withColumn("table_name", F.explode(tables)).select("actor", "table_name", "intended_use", "requested_at", "request_id", "decision")


def successful_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every successful logged query once for each governed table that it read."""
    queries = distinct_queries(spark, data_dir).where("status = 'success'").withColumn("intended_use", F.coalesce(norm_word("intended_use"), F.lit("analytics")))
    rows = query_targets(queries, Catalog.load(spark, data_dir), ["query_id", "actor", "intended_use", "issued_at"], "sql_text").where("target_governed")
    return rows.select("query_id", "actor", "intended_use", "issued_at", F.col("target").alias("table_name"))


def unapproved_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query and governed table, the latest earlier decision for that person, table and use, and whether it approved."""
    reads = successful_reads(spark, data_dir).withColumnRenamed("issued_at", "at")
    requests = requests_by_table(spark, data_dir).withColumnRenamed("requested_at", "at")
    met = nearest(reads, requests, ["actor", "table_name", "intended_use"], "at", "request_id")
    decision = F.col("nearest.decision")
    return met.select("query_id", "table_name", "nearest.request_id", decision.alias("decision"), F.coalesce(decision.isin(FAVOURABLE), F.lit(False)).alias("approved"))


def approval_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of favourable decisions per person, table and use, with the queries that relied on each."""
    key, favourable = ["actor", "table_name", "intended_use"], F.col("decision").isin(FAVOURABLE)
    requests = requests_by_table(spark, data_dir).withColumn("approved", favourable)
    requests = last_known(requests, key, "requested_at", "request_id", "was_approved", F.col("approved"), before=True)
    opens = F.when(F.col("approved") & ~F.coalesce("was_approved", F.lit(False)), F.struct("requested_at", "request_id"))
    requests = last_known(requests, key, "requested_at", "request_id", "opened", opens)
    requests = cut_lineage(requests)
    # The request that follows a run still knows the run's first request.
    periods = requests.where("approved or was_approved").groupBy(*key, "opened").agg(
        F.min(F.when(~F.col("approved"), F.col("requested_at"))).alias("ended_at"), F.count_if("approved").alias("n_requests")
    )
    reads = successful_reads(spark, data_dir).withColumnRenamed("issued_at", "at")
    met = nearest(reads, requests.select(*key, F.col("requested_at").alias("at"), "request_id", "approved", "opened"), key, "at", "request_id")
    relied = met.where("nearest.approved").groupBy(*key, F.col("nearest.opened").alias("opened")).agg(F.count("*").alias("n_queries"))
    return periods.join(relied, [*key, "opened"], "left").select(
        "opened.request_id", "table_name", "actor", "intended_use", F.col("opened.requested_at").alias("started_at"), "ended_at", "n_requests",
        F.coalesce("n_queries", F.lit(0)).cast("bigint").alias("n_queries"),
    )


def piecemeal_access(spark: SparkSession, data_dir: str, days: int = GATHERING_DAYS) -> DataFrame:
    """People whose queries of some days together reached more personal columns of a table than any single one.

    Each column is in reach of the windows that begin in certain spans of time.
    A running sum over the bounds of these spans counts a window's columns, so
    that no window is gathered but the best one.
    """
    queries = distinct_queries(spark, data_dir).where("status = 'success'")
    targets = query_targets(queries, Catalog.load(spark, data_dir), ["query_id", "actor", "issued_at"], "sql_text").where("target_governed")
    reached = targets.select("actor", F.col("target").alias("table_name"), F.unix_micros("issued_at").alias("at"), reached_pii().alias("columns")).where(F.size("columns") > 0)
    reached = cut_lineage(reached)
    key, span = ["actor", "table_name"], days * 86_400_000_000
    single = reached.groupBy(*key).agg(F.max(F.size("columns")).alias("n_single"))
    seen = reached.select(*key, "at", F.explode("columns").alias("column")).distinct()
    seen = cut_lineage(seen.withColumn("earlier", F.lag("at").over(Window.partitionBy(*key, "column").orderBy("at"))))
    first = F.greatest(F.col("at") - span, "earlier") + 1  # the first window that has this query's column, but not by an earlier one
    bounds = seen.select(*key, F.inline(F.array(F.struct(first.alias("at"), F.lit(1).alias("change")), F.struct((F.col("at") + 1).alias("at"), F.lit(-1).alias("change")))))
    starts = reached.select(*key, "at", F.lit(0).alias("change"), F.lit(True).alias("start"))
    events = bounds.unionByName(starts, allowMissingColumns=True).groupBy(*key, "at").agg(F.sum("change").alias("change"), F.max("start").alias("start"))
    counted = events.withColumn("n_window", F.sum("change").over(Window.partitionBy(*key).orderBy("at"))).where("start")
    best = counted.groupBy(*key).agg(F.max(F.struct("n_window", (-F.col("at")).alias("minus"))).alias("best")).join(single, key).where("best.n_window > n_single")
    start = -F.col("best.minus")
    inside = seen.join(best, key).where((F.col("at") >= start) & (F.col("at") < start + span))
    return inside.groupBy(*key, F.timestamp_micros(start).alias("window_start"), F.col("best.n_window").cast("int").alias("n_window"), "n_single").agg(
        F.array_sort(F.collect_set("column")).alias("columns")
    )


def retry_after_denial(spark: SparkSession, data_dir: str, days: int = RETRY_DAYS) -> DataFrame:
    """Per denied request, the first one for the same table that the same person got through within some days, and what it changed."""
    routed = routed_requests(spark, data_dir).where("route = 'table'")
    fields = ["actor", "table_name", "requested_at", *COMPARED]
    decided = cut_lineage(decide_routed(routed, Catalog.load(spark, data_dir), carry=fields).select("request_id", "decision", *fields))
    passed = decided.where(F.col("decision").isin(FAVOURABLE))
    met = nearest(decided.where("decision = 'DENY'"), passed, ["actor", "table_name"], "requested_at", "request_id", later=True)
    seconds = (F.unix_micros("nearest.requested_at") - F.unix_micros("requested_at")) / F.lit(1e6)
    value = lambda name, side: F.array_sort(side + name) if name == "columns" else F.col(side + name)
    changed = F.array_compact(F.array(*[F.when(~value(c, "").eqNullSafe(value(c, "nearest.")), F.lit(c)) for c in COMPARED]))
    return met.where(seconds <= days * 86_400).select(
        "request_id", "table_name", F.col("nearest.request_id").alias("retry_request_id"), F.col("nearest.decision").alias("retry_decision"), (seconds / 3600).alias("hours"), changed.alias("changed")
    )


def ungoverned_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables that requests or queries name but the catalog lacks, with how many requests, queries and people want them."""
    asked = rq.distinct_requests(read_table(spark, data_dir, "access_requests"), ("table_name", "sql", "actor", "requested_at"))
    ran = distinct_queries(spark, data_dir).select("actor", F.col("sql_text").alias("sql"), F.col("issued_at").alias("at"), F.lit(None).cast("string").alias("table_name"), F.lit(1).alias("query"))
    both = asked.select("actor", "sql", F.col("requested_at").alias("at"), "table_name", F.lit(0).alias("query")).unionByName(ran)
    named = F.array_distinct(F.array_append(F.coalesce("targets", F.array().cast("array<string>")), norm_ident("table_name")))
    rows = lexical_refs(both, "sql").select("actor", "at", "query", F.explode(named).alias("table_name")).where(F.col("table_name").rlike(r"^[^.]+\.[^.]+\.[^.]+$"))
    # A person's rows are added up first, so people are counted without a list of them.
    people = rows.groupBy("table_name", "actor").agg(F.sum(1 - F.col("query")).alias("requests"), F.sum("query").alias("queries"), F.max("at").alias("last"))
    wanted = people.groupBy("table_name").agg(
        F.sum("requests").alias("n_requests"), F.sum("queries").alias("n_queries"), F.count("*").alias("n_actors"), F.max("last").alias("last_seen")
    )
    governed = Catalog.load(spark, data_dir).tables.select(F.col("table_key").alias("table_name"))
    return wanted.join(governed, "table_name", "left_anti")


def changed_tables(old: Catalog, new: Catalog) -> DataFrame:
    """Tables whose rules differ between two rule sets."""
    rules = [c.rules.drop("full_table_name") for c in (old, new)]
    return rules[0].exceptAll(rules[1]).unionByName(rules[1].exceptAll(rules[0])).select("table_key").distinct()


def changed_decisions(spark: SparkSession, data_dir: str, proposed_rules: DataFrame) -> DataFrame:
    """Requests that ``proposed_rules`` would decide differently. Only those on tables whose rules change are decided again."""
    now = Catalog.load(spark, data_dir)
    proposed = Catalog(spark, now.raw_tables, now.raw_columns, proposed_rules)
    routed = lexical_refs(routed_requests(spark, data_dir).where("route != 'error'"), "sql")
    about = F.when(F.col("route") == "table", F.array("table_name")).otherwise(F.col("targets"))
    routed = cut_lineage(routed.withColumn("about", about).drop("targets", "idents", "select_idents", "has_star"))
    touched = routed.select("request_id", F.explode("about").alias("table_key")).join(changed_tables(now, proposed), "table_key", "left_semi").select("request_id").distinct()
    affected = cut_lineage(routed.drop("about").join(touched, "request_id", "left_semi"))
    old, new = (decide_routed(affected, c).select("request_id", "route", F.col("decision").alias(name)) for c, name in ((now, "old_decision"), (proposed, "new_decision")))
    both = old.join(new.drop("route"), "request_id").where("old_decision != new_decision")
    looser = severity(F.col("new_decision")) < severity(F.col("old_decision"))
    return both.withColumn("direction", F.when(looser, "looser").otherwise("stricter"))


def policy_change_impact(spark: SparkSession, data_dir: str, proposed_rules: DataFrame | None = None) -> DataFrame:
    """Requests whose decision a proposed rule set would change; by default only the enforced rules stay."""
    if proposed_rules is None:
        proposed_rules = read_table(spark, data_dir, "gov_rules").where(norm_word("enforcement_mode") == "enforce")
    return changed_decisions(spark, data_dir, proposed_rules)


def write_change_impact(spark: SparkSession, data_dir: str, out_dir: str, proposed_rules: DataFrame | None = None) -> str:
    """Write the changed requests, and how many there are for each pair of decisions."""
    changes = cut_lineage(policy_change_impact(spark, data_dir, proposed_rules))
    changes.write.mode("errorifexists").parquet(os.path.join(out_dir, "requests"))
    changes.groupBy("old_decision", "new_decision").agg(F.count("*").alias("n_requests")).write.mode("errorifexists").json(os.path.join(out_dir, "summary"))
    return out_dir

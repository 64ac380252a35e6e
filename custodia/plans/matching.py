"""Rule-matching views, offline ladder labels, explanations and unused rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators import requests as rq
from custodia.operators.decide import decide
from custodia.operators.ladder import first_match, ladder_defaults, ladder_rules
from custodia.plans.decisions import decide_routed, evidence_id, routed_requests
from custodia.session import cut_lineage
from custodia.sources.catalog import Catalog
from custodia.sources.tables import read_table


def normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.normalize_requests(read_table(spark, data_dir, "access_requests"))


def _decided_with_table(spark: SparkSession, data_dir: str, catalog: Catalog | None = None) -> DataFrame:
    """Every distinct request naming a table, decided with matched-rule details."""
    catalog = catalog or Catalog.load(spark, data_dir)
    norm = rq.normalize_requests(read_table(spark, data_dir, "access_requests"))
    return decide(norm.filter(F.col("table_name").isNotNull()), catalog, keep_details=True)


def match_usage_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _decided_with_table(spark, data_dir)
    return d.select("request_id", F.explode("usage_matched").alias("r")).select(
        "request_id", "r.rule_id", "r.rule_type", "r.weight"
    )


def match_ai_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _decided_with_table(spark, data_dir)
    return d.filter(F.col("is_training") | F.col("is_inference")).select(
        "request_id", "is_training", "is_inference", "blocked_training", "blocked_inference",
        F.when(F.col("blocked_training"), "AI_TRAINING_BLOCKED")
        .when(F.col("blocked_inference"), "AI_INFERENCE_BLOCKED").alias("reason_code"),
    )


def match_transfer_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _decided_with_table(spark, data_dir)
    return d.select("request_id", F.explode("transfer_matched").alias("r")).select(
        "request_id", "r.rule_id", "r.effect", "r.weight", "r.requires_approval", "r.requires_anonymization"
    )


def match_column_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _decided_with_table(spark, data_dir)
    return d.select("request_id", F.explode("masked_columns").alias("c")).select(
        "request_id", "c.column_name", "c.masking_type"
    )


def ladder_labels(routed: DataFrame, rules=None, defaults=None) -> DataFrame:
    """First-match labels of routed requests; those without a route have none. Rule rows are data."""
    spark = routed.sparkSession
    with_ladder = routed.filter(F.col("route") != "error").withColumn(
        "ladder", F.when(F.col("route") == "sql", "validation").otherwise("authorization")
    )
    fields = {
        "table_name": F.col("table_name"),
        "operation": F.col("operation"),
        "intended_use": F.col("intended_use"),
        "destination_system": F.col("destination_system"),
        "sql_upper": F.upper(F.col("sql")),
    }
    labelled = first_match(with_ladder, ladder_rules(spark, rules), ladder_defaults(spark, defaults), "ladder", fields)
    return labelled.select("request_id", "ladder", "label", F.col("rule_index").cast("int"))


def offline_ladder_labels(spark: SparkSession, data_dir: str, rules=None, defaults=None) -> DataFrame:
    """Labels of all requests from the offline ladders."""
    return ladder_labels(routed_requests(spark, data_dir), rules, defaults)


def explanations(decided: DataFrame) -> DataFrame:
    """Scores behind each decided table request (from ``decide(..., keep_details=True)``)."""
    def top(arr):
        return F.array_max(F.filter(F.transform(arr, lambda r: r["weight"]), lambda w: w.isNotNull()))

    deny_w = F.greatest(
        top(F.col("ai_matched")),
        top(F.filter("transfer_matched", lambda r: r["effect"] == "deny")),
        top(F.filter("usage_matched", lambda r: r["rule_type"] == "prohibited_use")),
    )
    cond_w = F.greatest(
        top(F.filter("transfer_matched", lambda r: r["effect"] == "conditional")),
        F.when(F.size("masked_columns") > 0, F.col("masking_weight")),
    )
    ids = F.array_distinct(
        F.concat(
            F.transform("usage_matched", lambda r: r["rule_id"]),
            F.transform("transfer_matched", lambda r: r["rule_id"]),
        )
    )
    return decided.withColumns(
        {
            "allow_score": F.coalesce(F.col("permitted_weight"), F.lit(0.0)),
            "deny_score": F.coalesce(deny_w, F.lit(0.0)),
            "conditional_score": F.coalesce(cond_w, F.lit(0.0)),
            "n_rules_matched": F.size(ids).cast("bigint"),
        }
    )


def explain_why(spark: SparkSession, data_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """Look up decisions by request id or evidence id.

    Decisions on SQL have no step or scores. Without ``ids`` the lookup list is
    every decided request and one id that matches nothing.
    """
    catalog = Catalog.load(spark, data_dir)
    routed = cut_lineage(routed_requests(spark, data_dir).filter(F.col("route") != "error"))
    scores = ["step", "allow_score", "deny_score", "conditional_score", "n_rules_matched"]
    on_tables = explanations(decide(routed.filter(F.col("route") == "table"), catalog, keep_details=True)).select("request_id", "decision", *scores)
    on_sql = decide_routed(routed.filter(F.col("route") == "sql"), catalog).select("request_id", "decision")
    decided = on_tables.unionByName(on_sql, allowMissingColumns=True).withColumn("evidence_id", evidence_id(catalog.snapshot_id, F.col("request_id")))
    if ids is None:
        ids = routed.select(F.col("request_id").alias("id")).unionByName(spark.createDataFrame([("no-such-request",)], "id string"))
    # Each decision is reachable under two keys; one equi-join serves both.
    keyed = decided.select(F.explode(F.array("request_id", "evidence_id")).alias("lookup"), "decision", *scores)
    joined = ids.distinct().join(keyed, F.col("id") == F.col("lookup"), "left")
    status = F.when(F.col("lookup").isNotNull(), "ok").otherwise("error")
    return joined.select("id", status.alias("status"), "decision", *scores).withColumn("step", F.col("step").cast("int"))


def unused_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage, AI and transfer rules no request in the log matched."""
    catalog = Catalog.load(spark, data_dir)
    d = _decided_with_table(spark, data_dir, catalog)
    used_ids = (
        d.select(F.explode(F.concat(
            F.transform("usage_matched", lambda r: r["rule_id"]),
            F.transform("transfer_matched", lambda r: r["rule_id"]),
        )).alias("rule_id"))
        .distinct()
    )
    ai_tables = d.filter(F.col("is_training") | F.col("is_inference")).select(F.col("table_name").alias("ai_table")).distinct()
    cands = catalog.rules.filter(F.col("rule_type").isin("permitted_use", "prohibited_use", "ai_governance", "transfer"))
    unused = cands.join(used_ids, "rule_id", "left_anti").join(
        ai_tables, (F.col("rule_type") == "ai_governance") & (F.col("table_key") == F.col("ai_table")), "left_anti"
    )
    return unused.select("rule_id", F.col("table_key").alias("full_table_name"), "rule_type", (~F.col("parsed")).alias("bad_json"))


def decision_trace(spark: SparkSession, data_dir: str, ids: list[str] | None = None) -> DataFrame:
    """Every ladder step that a table request took, the rules it examined and matched, and the obligations that follow.

    With ``ids``, request or evidence ids, only those requests.
    """
    catalog = Catalog.load(spark, data_dir)
    routed = routed_requests(spark, data_dir).where("route = 'table'")
    if ids is not None:
        routed = routed.where(F.col("request_id").isin(ids) | evidence_id(catalog.snapshot_id, F.col("request_id")).isin(ids))
    rule_ids = lambda rules: F.array_sort(F.array_distinct(F.transform(rules, lambda r: r["rule_id"])))
    of_type = lambda rules, kind: F.filter(rules, lambda r: r["rule_type"] == kind)
    denying = lambda r: F.coalesce(r["effect"] == "deny", F.lit(False))
    step, at_ai, at_export = F.col("at"), F.col("is_training") | F.col("is_inference"), F.col("is_export")
    none = F.array().cast("array<string>")

    def by_step(ai, denied, others, uses):
        found = (
            F.when((step == 2) & at_ai, rule_ids(F.col(ai))).when((step == 3) & at_export, rule_ids(denied)).when((step == 6) & at_export, rule_ids(others))
            .when(step == 4, rule_ids(of_type(uses, "prohibited_use"))).when(step.isin(7, 8), rule_ids(of_type(uses, "permitted_use")))
        )
        return F.coalesce(found, none)

    steps = decide(routed, catalog, keep_details=True).withColumn("at", F.explode(F.sequence(F.lit(1), "step")))
    examined = by_step("ai_rules", F.col("transfer_rules"), F.col("transfer_rules"), "usage_rules")
    matched = by_step("ai_matched", F.filter("transfer_matched", denying), F.filter("transfer_matched", lambda r: ~denying(r)), "usage_matched")
    last = step == F.col("step")
    return steps.select(
        "request_id", step.alias("step"), F.when(last, "decided").otherwise("passed").alias("outcome"), examined.alias("rules_examined"), matched.alias("rules_matched"),
        F.when(last & (F.col("decision") == "CONDITIONAL"), F.col("controls")).otherwise(none).alias("obligations"),
    )


def policy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a table's rules that can match one request but answer it differently, with the rule that wins.

    A rule is a list of accepted values for each thing it tests; a transfer
    rule's empty list accepts all. Two rules meet where all their lists do, and
    the loser never decides if the winner's lists hold all of its own.
    """
    rules, rule_type = Catalog.load(spark, data_dir).rules.where("parsed"), F.col("rule_type")
    is_transfer = rule_type == "transfer"
    accepted = F.when(is_transfer, F.array(*[F.coalesce(c, F.array().cast("array<string>")) for c in ("destination_systems", "destination_jurisdictions", "consumer_jurisdictions")])).otherwise(F.array("uses"))
    # Transfer rules are asked about exports only.
    alive = F.when(is_transfer, (F.coalesce(F.size("operations"), F.lit(0)) == 0) | F.array_contains("operations", "EXPORT")).otherwise(rule_type.isin("permitted_use", "prohibited_use") & (F.size("uses") > 0))
    effect = F.when(is_transfer, F.col("effect")).when(rule_type == "prohibited_use", "deny").otherwise("allow")
    rules = rules.where(alive).select(
        "table_key", "rule_id", F.when(is_transfer, "transfer").otherwise("use").alias("kind"), F.coalesce(effect, F.lit("")).alias("effect"),
        F.coalesce("weight", F.lit(float("-inf"))).alias("weight"), accepted.alias("accepted"),
    )
    w, l = F.col("w.accepted"), F.col("l.accepted")
    heavier = (F.col("w.weight") > F.col("l.weight")) | ((F.col("w.weight") == F.col("l.weight")) & (F.col("w.rule_id") < F.col("l.rule_id")))
    wins = (F.col("w.effect") == "deny") | ((F.col("l.effect") != "deny") & heavier)
    meet = F.forall(F.arrays_zip(w.alias("w"), l.alias("l")), lambda x: (F.size(x["w"]) == 0) | (F.size(x["l"]) == 0) | F.arrays_overlap(x["w"], x["l"]))
    covers = F.forall(F.arrays_zip(w.alias("w"), l.alias("l")), lambda x: (F.size(x["w"]) == 0) | ((F.size(x["l"]) > 0) & (F.size(F.array_except(x["l"], x["w"])) == 0)))
    same = (F.col("w.table_key") == F.col("l.table_key")) & (F.col("w.kind") == F.col("l.kind"))
    pairs = rules.alias("w").join(rules.alias("l"), same & (F.col("w.effect") != F.col("l.effect")) & wins & meet)
    return pairs.select(F.col("w.rule_id").alias("winner_id"), F.col("l.rule_id").alias("loser_id"), F.col("w.table_key").alias("full_table_name"), "w.kind", covers.alias("shadowed"))

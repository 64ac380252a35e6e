"""Governance dashboards over decided requests, and the decision-log merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.functions.columns import norm_ident
from custodia.operators import requests as rq
from custodia.operators.decide import decide
from custodia.operators.catalog_ops import names_frame
from custodia.plans.decisions import decide_routed, loggable_decisions, routed_requests
from custodia.session import cut_lineage, shared_dir
from custodia.sources.catalog import Catalog
from custodia.sources.decision_log import DecisionLog
from custodia.sources.tables import read_table


def _decided(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct request decided, with its request fields kept alongside."""
    catalog = Catalog.load(spark, data_dir)
    return decide_routed(routed_requests(spark, data_dir), catalog, carry=["actor", "actor_role", "requested_at"])


def actor_denial_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _decided(spark, data_dir).filter(F.col("decision").isNotNull())
    dec = F.col("decision")
    out = d.groupBy("actor", "actor_role").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(dec == "ALLOW").alias("n_allow"),
        F.count_if(dec == "CONDITIONAL").alias("n_conditional"),
        F.count_if(dec == "DENY").alias("n_deny"),
        F.count_if(dec == "UNKNOWN").alias("n_unknown"),
    )
    return out.withColumn("deny_share", F.col("n_deny") / F.col("n_requests"))


def decision_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _decided(spark, data_dir)
    # UTC calendar day from the instant itself, whatever the session time zone
    day = F.date_from_unix_date(F.floor(F.unix_seconds("requested_at") / 86400).cast("int"))
    return d.groupBy(day.alias("day"), "route", "decision").agg(
        F.count(F.lit(1)).alias("n_requests")
    )


def denial_hotspots_top(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k (table, role) pairs with the most denied table requests.

    Counts are pre-aggregated per (table, role, first reason) with map-side
    combining, so a hot table never lands whole in one task; only the small
    aggregate is ranked.
    """
    catalog = Catalog.load(spark, data_dir)
    routed = routed_requests(spark, data_dir).filter(F.col("route") == "table")
    denied = decide(routed, catalog).filter(F.col("decision") == "DENY").select(
        "table_name", "actor_role", F.try_element_at("reason_codes", F.lit(1)).alias("reason")
    )
    by_reason = denied.groupBy("table_name", "actor_role", "reason").agg(F.count(F.lit(1)).alias("n"))
    per_pair = by_reason.groupBy("table_name", "actor_role").agg(
        F.sum("n").alias("n_deny"),
        F.collect_list(F.struct("n", "reason")).alias("_reasons"),
    )
    # most frequent reason; ties go to the smaller code
    top_reason = F.try_element_at(
        F.array_sort(
            F.col("_reasons"),
            lambda a, b: F.when(a["n"] > b["n"], -1).when(a["n"] < b["n"], 1)
            .when(a["reason"] < b["reason"], -1).when(a["reason"] > b["reason"], 1).otherwise(0),
        ),
        F.lit(1),
    )["reason"]
    ranked = per_pair.select("table_name", "actor_role", F.col("n_deny").cast("bigint").alias("n_deny"), top_reason.alias("top_reason"))
    order = [F.desc("n_deny"), F.asc("table_name"), F.asc_nulls_last("actor_role")]
    top = ranked.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "table_name", "actor_role", "n_deny", "top_reason",
    )


def approx_distinct_actors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct actors per table (HyperLogLog++, bounded memory per table)."""
    reqs = rq.distinct_requests(read_table(spark, data_dir, "access_requests"), ("table_name", "actor")).select(
        norm_ident("table_name").alias("table_name"), "actor"
    ).filter(F.col("table_name").isNotNull())
    return reqs.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.approx_count_distinct("actor", rsd).cast("double").alias("approx_actors"),
    )


LOG_COLUMNS = ["evidence_id", "request_id", "route", "decision", "reason_codes"]


def merge_decisions(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``existing`` by evidence_id (new rows replace stored ones)."""
    kept = existing.join(batch.select("evidence_id"), "evidence_id", "left_anti")
    return kept.unionByName(batch.select(*LOG_COLUMNS).dropDuplicates(["evidence_id"]))


def merge_into_log(batch: DataFrame, current_path: str | None, new_path: str) -> str:
    """Merge a batch into the stored log at ``current_path`` and publish it at ``new_path``.

    The stored log is never edited in place; the caller points readers at
    the new version once it is written. Merging the same batch again gives
    the same content.
    """
    spark = batch.sparkSession
    if current_path is None:
        existing = spark.createDataFrame([], batch.select(*LOG_COLUMNS).schema)
    else:
        existing = spark.read.parquet(current_path)
    merge_decisions(existing, batch).write.mode("errorifexists").parquet(new_path)
    return new_path


def decision_log_merge(spark: SparkSession, data_dir: str, stored_before: str = "2026-05-01",
                       batch_from: str = "2026-04-15") -> DataFrame:
    """The log after merging an overlapping new batch into the stored log."""
    d = cut_lineage(_decided(spark, data_dir).filter(F.col("route") != "error").select("requested_at", *LOG_COLUMNS))
    stored = d.filter(F.col("requested_at") < F.lit(stored_before).cast("timestamp")).select(*LOG_COLUMNS)
    batch = d.filter(F.col("requested_at") >= F.lit(batch_from).cast("timestamp")).select(*LOG_COLUMNS)
    return merge_decisions(stored, batch)


def decision_log_history(spark: SparkSession, data_dir: str, purged: list[str] = ("CRM_PROD.CORE.ACCOUNTS", "SUPPORT_PROD.CORE.SUPPORT_TICKETS"), log_path: str | None = None) -> DataFrame:
    """Every logged decision with the version that brought it and the one that withdrew it.

    Decisions are merged month by month, then all about the ``purged`` tables are withdrawn.
    """
    log = DecisionLog(spark, log_path or shared_dir(spark, "decision-log"))
    decisions = cut_lineage(loggable_decisions(spark, data_dir))
    month = F.date_trunc("month", "requested_at")
    for (first,) in decisions.select(month.alias("month")).distinct().orderBy("month").collect():
        log.merge(decisions.where(month == F.lit(first)))
    log.purge(names_frame(spark, list(purged)))
    return log.history().select(
        "request_id", "evidence_id", "decision", "destination_system", "destination_jurisdiction", "consumer_jurisdiction", "added_version", "removed_version"
    )

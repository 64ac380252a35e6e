"""Decision jobs: authorize table requests, validate SQL, route every request.

Each function takes a SparkSession and the folder holding the tables, and
returns a lazy DataFrame; nothing is collected. The request table is
deduplicated once (earliest-received copy per request_id, a single shuffle on
request_id); every later step is row-local against the broadcast catalog
profile, or regroups on request_id, which reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.functions.columns import blank_null, stable_id
from custodia.operators import requests as rq
from custodia.operators.decide import decide, severity
from custodia.operators.sqlrefs import request_columns, explode_targets, fold_verdicts, lexical_refs, sql_action, validate_sql
from custodia.sources.catalog import Catalog
from custodia.sources.decision_log import as_entries
from custodia.sources.tables import read_table


def evidence_id(snapshot: str, request_id: Column) -> Column:
    """Deterministic evidence id of a request decided under a catalog snapshot."""
    return stable_id("ev-", F.lit(snapshot), request_id)


# Free-text request fields no routed job reads; they are left out before the
# dedup shuffle (descriptions can be many kilobytes each). Agent-question jobs
# read prompts from the requests directly.
FREE_TEXT_FIELDS = ["title", "description", "owner", "prompt"]


def routed_requests(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct requests (earliest copy), normalised, with their route.

    Free-text fields are dropped before the dedup unless named in ``keep``.
    """
    dropped = [c for c in FREE_TEXT_FIELDS if c not in keep]
    raw = read_table(spark, data_dir, "access_requests").drop(*dropped)
    return rq.with_route(rq.normalize(rq.distinct_requests(raw)))


def decide_routed(routed: DataFrame, catalog: Catalog, carry: list[str] | tuple[str, ...] = (), sql_destinations: bool = False) -> DataFrame:
    """Decide routed requests in one pass: table route by the ladder, sql route by validation.

    Every request becomes one row per target (its named table for the table
    route, the lexical FROM/JOIN targets for the sql route, none for errors);
    all targets go through one broadcast ladder, and one fold per request_id
    takes the strictest verdict. The input comes from the per-request dedup,
    so the fold reuses its partitioning and adds no exchange. Destinations count
    for SQL only with ``sql_destinations``.

    Returns request_id, route, decision, reason_codes, step (table route),
    tables_accessed (sql route), controls and evidence_id, plus the request
    columns named in ``carry`` (constant per request, so no join back).
    """
    snap = catalog.snapshot_id
    route = F.col("route")
    is_table = route == "table"
    # Carried columns are copied first: per-target rows below rewrite table_name
    # and the destination fields.
    kept = routed.withColumns({f"_carry_{c}": F.col(c) for c in carry}) if carry else routed
    with_sql = kept.withColumn("sql_text_in", F.when(route == "sql", F.col("sql")))
    refs = lexical_refs(with_sql, "sql_text_in").withColumn(
        "targets",
        F.when(is_table, F.array(F.col("table_name")))
        .when(route == "sql", F.col("targets"))
        .otherwise(F.array().cast("array<string>")),
    )
    rows = explode_targets(refs, catalog)
    none = F.lit(None).cast("string")
    reqs = rows.withColumns(
        {
            "table_name": F.col("target"),
            "columns": F.when(is_table, F.col("columns")).otherwise(request_columns(F.col("has_star"), F.col("table_refs"))),
            **{c: F.when(F.lit(sql_destinations) | is_table, F.col(c)) for c in ("destination_system", "destination_jurisdiction", "consumer_jurisdiction")},
        }
    )
    decided = decide(reqs, catalog)
    sev = severity(F.col("decision"))
    folded = decided.groupBy("request_id").agg(
        F.first("route").alias("route"),
        *[F.first(f"_carry_{c}").alias(c) for c in carry],
        F.max(F.struct(sev.alias("s"), (-F.coalesce(F.col("pos"), F.lit(0))).alias("p"), F.col("decision").alias("d"),
                       F.col("reason_codes").alias("r"), F.col("step").alias("st"))).alias("worst"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("controls")))).alias("k"),
        F.array_sort(F.collect_list(F.struct("pos", "target", "target_governed"))).alias("entries"),
    )
    entries = F.col("entries")
    r = F.col("route")
    ungoverned = F.exists(entries, lambda e: ~e["target_governed"])
    no_target = F.exists(entries, lambda e: e["target"].isNull())
    sql_unknown = (r == "sql") & ungoverned
    decision = F.when(r == "error", none).when(sql_unknown, F.lit("UNKNOWN")).otherwise(F.col("worst.d"))
    reasons = (
        F.when(r == "error", F.lit(None).cast("array<string>"))
        .when((r == "sql") & no_target, F.array(F.lit("NO_TABLE_REFERENCED")))
        .when(sql_unknown, F.array(F.lit("TABLE_NOT_GOVERNED")))
        .otherwise(F.col("worst.r"))
    )
    return folded.select(
        "request_id", "route", decision.alias("decision"), reasons.alias("reason_codes"),
        F.when(r == "table", F.col("worst.st")).cast("int").alias("step"),
        F.when(r == "sql", F.transform(F.filter(entries, lambda e: e["target_governed"]), lambda e: e["target"])).alias("tables_accessed"),
        F.when(decision == "CONDITIONAL", F.col("k")).otherwise(F.array().cast("array<string>")).alias("controls"),
        evidence_id(snap, F.col("request_id")).alias("evidence_id"),
        *carry,
    )


def request_decisions(spark: SparkSession, data_dir: str, catalog: Catalog | None = None) -> DataFrame:
    catalog = catalog or Catalog.load(spark, data_dir)
    return decide_routed(routed_requests(spark, data_dir), catalog)


def request_decisions_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request decided once: route, decision, reason codes, evidence id."""
    return request_decisions(spark, data_dir).select("request_id", "route", "decision", "reason_codes", "evidence_id")


def loggable_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request's decision with the tables and the destination it is about, as the decision log keeps it."""
    about = ["table_name", "destination_system", "destination_jurisdiction", "consumer_jurisdiction", "requested_at"]
    return as_entries(decide_routed(routed_requests(spark, data_dir).where("route != 'error'"), Catalog.load(spark, data_dir), carry=about))


def request_errors(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Requests that can't be decided, each with its reason; with ``strict`` the first one is an error."""
    failed = routed_requests(spark, data_dir).filter(F.col("route") == "error")
    kind = blank_null("kind")
    reason = F.when(kind.isin(rq.SQL_KINDS), "missing_sql").when(kind.isin(rq.TABLE_KINDS), "missing_table").otherwise("unsupported_kind")
    errors = failed.select("request_id", kind.alias("kind"), reason.alias("reason"), "actor")
    if strict and (first := errors.first()):
        raise ValueError(f"request {first.request_id} can't be decided: {first.reason}")
    return errors


def append_to_decision_log(decisions: DataFrame, log_path: str) -> int:
    """Append decisions whose evidence id is not yet in the log; returns rows appended.

    A rerun over the same requests appends nothing, so the log holds each
    evidence id once.
    """
    spark = decisions.sparkSession
    try:
        existing = spark.read.parquet(log_path).select("evidence_id")
        fresh = decisions.join(existing, "evidence_id", "left_anti")
    except Exception as exc:  # first write: no log yet
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        fresh = decisions
    fresh = as_entries(fresh).persist()
    n = fresh.count()
    if n:
        fresh.write.mode("append").parquet(log_path)
    fresh.unpersist()
    return n


def authorize_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ladder decision for every table-route request."""
    catalog = Catalog.load(spark, data_dir)
    routed = routed_requests(spark, data_dir).filter(F.col("route") == "table")
    return decide(routed, catalog).select("request_id", "table_name", "decision", "reason_codes", "step", "action")


def distinct_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """query_log with exact copies dropped (rows equal in query_id are copies)."""
    return read_table(spark, data_dir, "query_log").dropDuplicates(["query_id"])


def query_verdicts(spark: SparkSession, data_dir: str, catalog: Catalog | None = None) -> tuple[DataFrame, DataFrame]:
    """(per-table rows, per-query verdicts) for the distinct query log."""
    catalog = catalog or Catalog.load(spark, data_dir)
    q = distinct_queries(spark, data_dir).withColumn("actor_role_n", F.upper(blank_null("actor_role")))
    per_table = validate_sql(q, catalog, key=["query_id"], sql_col="sql_text", role_col="actor_role_n")
    return per_table, fold_verdicts(per_table, ["query_id"])


def query_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = Catalog.load(spark, data_dir)
    _, verdicts = query_verdicts(spark, data_dir, catalog)
    return verdicts.select(
        "query_id",
        "decision",
        sql_action(F.col("decision")).alias("action"),
        (F.col("decision") == "ALLOW").alias("can_execute"),
        F.col("tables").alias("tables_accessed"),
        F.col("n_findings").cast("int").alias("n_findings"),
        stable_id("val-", F.lit(catalog.snapshot_id), F.col("query_id")).alias("validation_id"),
    )

"""Governed reads and exports, revenue queries and retention over the business tables.

A read is decided before any business row is touched: the one-row request is
decided with the ladder, and only then is a plan chosen (raw, masked, or an
empty result). Exports are decided per staged row in one broadcast join
against the catalog profile.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from custodia.functions.columns import norm_ident, stable_id
from custodia.operators import enforce as en
from custodia.operators.decide import decide
from custodia.plans.decisions import append_to_decision_log
from custodia.sources.catalog import Catalog
from custodia.sources.tables import BUSINESS_TABLES, read_table

ACCOUNTS = BUSINESS_TABLES["accounts"]
TICKETS = BUSINESS_TABLES["support_tickets"]
EXPORTS = BUSINESS_TABLES["export_staging"]

# Row-access entitlements: the region values each role may read ('*' = all).
DEFAULT_ENTITLEMENTS = {"DATA_ANALYST": ["NA", "EU"], "SUPPORT_MANAGER": ["NA"], "DATA_STEWARD": ["*"]}

REQUEST_SCHEMA = (
    "request_id string, table_name string, operation string, intended_use string, actor_role string, "
    "columns array<string>, destination_system string, destination_jurisdiction string, consumer_jurisdiction string"
)


def decide_read(spark: SparkSession, catalog: Catalog, table: str, operation: str, use: str, role: str, columns: list[str] | None) -> Row:
    """Decide a single request before any data is read: decision, reason_codes, step and evidence_id."""
    cols = [c.strip().upper() for c in columns] if columns else None
    rid = "|".join([table.strip().upper(), operation.strip().lower(), use.strip().lower(), role.strip().upper(), ",".join(cols or ["*"])])
    req = spark.createDataFrame(
        [(rid, table.strip().upper(), operation.strip().lower(), use.strip().lower(), role.strip().upper(), cols, None, None, None)],
        REQUEST_SCHEMA,
    )
    return decide(req, catalog).select(
        "decision", "reason_codes", "step", stable_id("ev-", F.lit(catalog.snapshot_id), F.col("request_id")).alias("evidence_id")
    ).first()


def decide_one(spark: SparkSession, catalog: Catalog, table: str, operation: str, use: str, role: str,
               columns: list[str] | None) -> tuple[str, str]:
    row = decide_read(spark, catalog, table, operation, use, role, columns)
    return row.decision, row.evidence_id


def log_decision(spark: SparkSession, log_path: str | None, evidence_id: str, table: str, decision: str) -> None:
    """Log a decision once, however often the job reruns; without ``log_path`` in the log that the session's ``spark.custodia.decisionLog`` names."""
    log_path = log_path or spark.conf.get("spark.custodia.decisionLog", None)
    if log_path:
        append_to_decision_log(spark.createDataFrame([(evidence_id, table, decision)], "evidence_id string, table_name string, decision string"), log_path)


def mask_partial_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    a = read_table(spark, data_dir, "accounts")
    return a.select(
        "account_id",
        en.mask_partial("email", 1, 0, "*", True, True).alias("email_masked"),
        en.mask_partial("customer_name", 1, 0, "*", True, False).alias("name_masked"),
    )


def apply_masks_accounts(spark: SparkSession, data_dir: str, role: str = "DATA_ANALYST") -> DataFrame:
    catalog = Catalog.load(spark, data_dir)
    a = read_table(spark, data_dir, "accounts").select("account_id", "customer_name", "email", "region", "arr")
    return en.apply_masks(a, en.table_masks(catalog, ACCOUNTS), role)


def minimize_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = Catalog.load(spark, data_dir)
    return en.minimize_columns(read_table(spark, data_dir, "accounts"), catalog, ACCOUNTS)


def row_access_accounts(spark: SparkSession, data_dir: str, role: str = "DATA_ANALYST",
                        entitlements: dict[str, list[str]] | None = None) -> DataFrame:
    catalog = Catalog.load(spark, data_dir)
    a = read_table(spark, data_dir, "accounts").select("account_id", "region")
    return en.apply_row_access(a, en.row_access_rules(catalog, ACCOUNTS), role, entitlements or DEFAULT_ENTITLEMENTS)


def governed_read(spark: SparkSession, data_dir: str, columns: list[str] = ("account_id", "email", "arr", "region"),
                  use: str = "analytics", role: str = "DATA_ANALYST", entitlements: dict[str, list[str]] | None = None,
                  log_path: str | None = None) -> DataFrame:
    """Decide, then read: raw when allowed, masked when conditional, no rows otherwise."""
    catalog = Catalog.load(spark, data_dir)
    decision, evidence = decide_one(spark, catalog, ACCOUNTS, "read", use, role, list(columns))
    log_decision(spark, log_path, evidence, ACCOUNTS, decision)
    a = read_table(spark, data_dir, "accounts")
    rows = en.apply_row_access(a, en.row_access_rules(catalog, ACCOUNTS), role, entitlements or DEFAULT_ENTITLEMENTS)
    rows = rows.select(*columns)
    if decision == "CONDITIONAL":
        rows = en.apply_masks(rows, en.table_masks(catalog, ACCOUNTS), role)
    elif decision != "ALLOW":
        rows = rows.limit(0)
    return rows.withColumns({"decision": F.lit(decision), "evidence_id": F.lit(evidence)})


def governed_read_denied(spark: SparkSession, data_dir: str, use: str = "marketing", role: str = "DATA_ANALYST", log_path: str | None = None) -> DataFrame:
    """What a read for a prohibited use did: its decision, why, and how many rows it handed out."""
    columns = ["account_id", "email", "arr", "region"]
    decided = decide_read(spark, Catalog.load(spark, data_dir), ACCOUNTS, "read", use, role, columns)
    rows = governed_read(spark, data_dir, columns, use, role, log_path=log_path).agg(F.count("*").alias("n_rows"))
    known = {"table_name": F.lit(ACCOUNTS), "decision": F.lit(decided.decision), "reason_codes": F.array(*map(F.lit, decided.reason_codes)), "step": F.lit(decided.step), "evidence_id": F.lit(decided.evidence_id)}
    return rows.withColumns(known).select("table_name", "decision", "reason_codes", "step", "n_rows", "evidence_id")


def arr_by(accounts: DataFrame, keys: list[str]) -> DataFrame:
    """Active (exact 'active') accounts: count and exact decimal ARR sum per key set."""
    return accounts.filter(F.col("account_status") == "active").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_accounts"), F.sum("arr").alias("arr_total")
    )


def arr_rollup(spark: SparkSession, data_dir: str, keys: list[str] = ("region", "account_status")) -> DataFrame:
    return arr_by(read_table(spark, data_dir, "accounts"), list(keys))


def customer_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts").filter(F.col("region") == "EU").select("account_id", "email", "arr")


def governed_arr_by_region(spark: SparkSession, data_dir: str, use: str = "analytics", role: str = "DATA_ANALYST",
                           entitlements: dict[str, list[str]] | None = None, log_path: str | None = None) -> DataFrame:
    """Active revenue by region for an analyst: decided, row-filtered, aggregated; nothing when denied."""
    catalog = Catalog.load(spark, data_dir)
    decision, evidence = decide_one(spark, catalog, ACCOUNTS, "read", use, role, ["REGION", "ACCOUNT_STATUS", "ARR"])
    log_decision(spark, log_path, evidence, ACCOUNTS, decision)
    a = read_table(spark, data_dir, "accounts").select("account_id", "region", "account_status", "arr")
    rows = en.apply_row_access(a, en.row_access_rules(catalog, ACCOUNTS), role, entitlements or DEFAULT_ENTITLEMENTS)
    if decision not in ("ALLOW", "CONDITIONAL"):
        rows = rows.limit(0)
    out = arr_by(rows, ["region"]).select("region", "n_accounts", "arr_total")
    return out.withColumns({"decision": F.lit(decision), "evidence_id": F.lit(evidence)})


def governed_arr_by_region_marketing(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """The revenue request asked for marketing, which the rules decide and, as they stand, refuse."""
    return governed_arr_by_region(spark, data_dir, use="marketing", log_path=log_path)


def export_requests(staging: DataFrame, role: str = "DATA_ENGINEER") -> DataFrame:
    """Each distinct staged row as an export request against the staging table."""
    rows = staging.dropDuplicates(["export_id"])
    return rows.withColumns(
        {
            "request_id": F.col("export_id"),
            "table_name": F.lit(EXPORTS),
            "operation": F.lit("export"),
            "intended_use": F.lit("external_sharing"),
            "actor_role": F.lit(role),
            "columns": F.lit(None).cast("array<string>"),
            "dest_norm": norm_ident("destination_system"),
            "destination_jurisdiction": norm_ident("destination_jurisdiction"),
            "consumer_jurisdiction": norm_ident("consumer_jurisdiction"),
        }
    ).withColumn("destination_system_raw", F.col("destination_system")).withColumn("destination_system", F.col("dest_norm"))


def default_approvals(staging: DataFrame) -> DataFrame:
    """Approved (batch, destination) pairs: batches whose id ends in an even digit, for CRM_CLOUD."""
    return (
        staging.select("export_batch_id").distinct()
        .filter(F.col("export_batch_id").rlike(r"[02468]$"))
        .withColumn("approved_destination", F.lit("CRM_CLOUD"))
    )


def decide_exports(spark: SparkSession, data_dir: str, approvals: DataFrame | None = None, role: str = "DATA_ENGINEER",
                  catalog: Catalog | None = None) -> DataFrame:
    catalog = catalog or Catalog.load(spark, data_dir)
    staging = read_table(spark, data_dir, "export_staging")
    approvals = approvals if approvals is not None else default_approvals(staging)
    decided = decide(export_requests(staging, role), catalog)
    ap = approvals.select(F.col("export_batch_id").alias("ap_batch"), norm_ident("approved_destination").alias("ap_dest")).distinct()
    joined = decided.join(
        ap, (F.col("export_batch_id") == F.col("ap_batch")) & (F.col("destination_system") == F.col("ap_dest")), "left"
    )
    d = F.col("decision")
    approved = F.col("ap_batch").isNotNull()
    disposition = (
        F.when(d == "ALLOW", "released")
        .when((d == "CONDITIONAL") & approved, "released_controlled")
        .when(d == "CONDITIONAL", "held_pending_approval")
        .when(d == "DENY", "held_denied")
        .otherwise("held_unknown")
    )
    masks = en.table_masks(catalog, EXPORTS)
    disp = F.col("disposition")
    out = joined.withColumn("disposition", disposition)
    return out.withColumns(
        {
            "name_out": F.when(disp == "released", F.col("customer_name")).when(
                disp == "released_controlled", en.masked_value(F.col("customer_name"), "customer_name", masks, role)
            ),
            "email_out": F.when(disp == "released", F.col("email")).when(
                disp == "released_controlled", en.masked_value(F.col("email"), "email", masks, role)
            ),
            "evidence_id": stable_id("ev-", F.lit(catalog.snapshot_id), F.col("export_id")),
        }
    )


def governed_export(spark: SparkSession, data_dir: str, approvals: DataFrame | None = None) -> DataFrame:
    j = decide_exports(spark, data_dir, approvals)
    return j.select("export_id", "destination_system", "decision", "disposition", "name_out", "email_out")


def write_export(spark: SparkSession, data_dir: str, out_dir: str, approvals: DataFrame | None = None) -> str:
    """Released rows partitioned by destination; held rows to a quarantine; decisions to a log."""
    j = decide_exports(spark, data_dir, approvals).persist()
    released = j.filter(F.col("disposition").isin("released", "released_controlled"))
    released.select(
        "export_id", "account_id", F.col("name_out").alias("customer_name"), F.col("email_out").alias("email"),
        "account_status", "export_batch_id", "destination_system", "destination_jurisdiction", "consumer_jurisdiction",
        "disposition", "evidence_id",
    ).write.mode("errorifexists").partitionBy("destination_system").parquet(os.path.join(out_dir, "released"))
    j.filter(~F.col("disposition").isin("released", "released_controlled")).select(
        "export_id", "export_batch_id", "destination_system", "decision", "disposition", "evidence_id"
    ).write.mode("errorifexists").parquet(os.path.join(out_dir, "held"))
    j.select("evidence_id", "export_id", "decision", "reason_codes").write.mode("errorifexists").parquet(
        os.path.join(out_dir, "decisions")
    )
    j.unpersist()
    return out_dir


def export_volume_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, accounts and batches per (destination, disposition); rows are already one per export_id."""
    j = decide_exports(spark, data_dir)
    return j.groupBy("destination_system", "disposition").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("account_id").alias("n_accounts"),
        F.count_distinct("export_batch_id").alias("n_batches"),
    )


def retention_sweep(spark: SparkSession, data_dir: str, as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """keep / archive / delete per business-table row as of a fixed instant."""
    catalog = Catalog.load(spark, data_dir)
    periods = {
        r["table_key"]: r
        for r in catalog.tables.filter(F.col("table_key").isin(list(BUSINESS_TABLES.values())))
        .select("table_key", "retention_months", "retention_days", "retention_action_norm")
        .collect()
    }

    def label(table: str, trigger: str, ntz: bool):
        p = periods.get(table)
        if p is None:
            return F.lit("keep")
        as_of_col = F.lit(as_of).cast("timestamp_ntz" if ntz else "timestamp")
        return en.retention_labels(None, F.col(trigger), p["retention_months"], p["retention_days"], p["retention_action_norm"], as_of_col)

    a = read_table(spark, data_dir, "accounts").select(
        F.lit(ACCOUNTS).alias("table_name"), F.col("account_id").cast("string").alias("row_id"),
        label(ACCOUNTS, "closed_at", True).alias("label"),
    )
    t = read_table(spark, data_dir, "support_tickets").select(
        F.lit(TICKETS).alias("table_name"), F.col("ticket_id").alias("row_id"), label(TICKETS, "resolved_at", True).alias("label")
    )
    e = read_table(spark, data_dir, "export_staging").dropDuplicates(["export_id"]).select(
        F.lit(EXPORTS).alias("table_name"), F.col("export_id").alias("row_id"), label(EXPORTS, "staged_at", False).alias("label")
    )
    return a.unionByName(t).unionByName(e)


def write_retention(spark: SparkSession, data_dir: str, out_dir: str, as_of: str = "2026-07-01 00:00:00") -> str:
    """Archive and delete row sets written separately (keep rows are not written)."""
    labels = retention_sweep(spark, data_dir, as_of).persist()
    for action in ("archive", "delete"):
        labels.filter(F.col("label") == action).write.mode("errorifexists").parquet(os.path.join(out_dir, action))
    labels.unpersist()
    return out_dir



# Reference SQL (DuckDB, tables registered as views under their own names).
ARR_ROLLUP_SQL = """
SELECT region, account_status, count(*) AS n_accounts, sum(arr) AS arr_total
FROM accounts
WHERE account_status = 'active'
GROUP BY region, account_status
"""

CUSTOMER_DETAIL_SQL = """
SELECT account_id, email, arr FROM accounts WHERE region = 'EU'
"""

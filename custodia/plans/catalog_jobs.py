"""Catalog jobs over a data folder: discovery, context, summaries, lineage, snapshots."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.functions.columns import norm_ident, strip
from custodia.operators import catalog_ops as ops
from custodia.sources.catalog import Catalog
from custodia.sources.decision_log import about_tables
from custodia.sources.tables import BUSINESS_TABLES, SCHEMAS, check_columns, read_table, table_path


def discover_context(spark: SparkSession, data_dir: str, database: str | None = " crm_prod", schema: str | None = None,
                     domain: str | None = None, has_pii: bool | None = True,
                     compliance_any: list[str] | None = ("GDPR", "CCPA"), min_sensitivity: str | None = "Confidential") -> DataFrame:
    return ops.discover_context(
        Catalog.load(spark, data_dir), database, schema, domain, has_pii,
        list(compliance_any) if compliance_any is not None else None, min_sensitivity,
    )


def decision_context(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Context per name; by default every governed table plus one ungoverned name."""
    catalog = Catalog.load(spark, data_dir)
    extra = ops.names_frame(spark, list(names) if names is not None else [" scratch.tmp.missing"])
    listed = extra if names is not None else catalog.raw_tables.select(norm_ident("full_table_name").alias("name")).unionByName(extra).distinct()
    return ops.decision_context(catalog, listed)


def policy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.policy_summary(Catalog.load(spark, data_dir))


def column_meaning(spark: SparkSession, data_dir: str,
                   tables: list[str] = ("CRM_PROD.CORE.ACCOUNTS", "support_prod.core.support_tickets "),
                   columns: list[str] | None = ("email", " Ticket_Text ", "ACCOUNT_ID", "nope")) -> DataFrame:
    return ops.column_meaning(
        Catalog.load(spark, data_dir), ops.names_frame(spark, list(tables)),
        list(columns) if columns is not None else None,
    )


def governance_rules(spark: SparkSession, data_dir: str,
                     tables: list[str] = ("CRM_PROD.CORE.ACCOUNTS", "CRM_PROD.OUTBOUND.EXPORT_STAGING"),
                     columns: list[str] | None = ("EMAIL",)) -> DataFrame:
    return ops.governance_rules(
        Catalog.load(spark, data_dir), ops.names_frame(spark, list(tables)),
        list(columns) if columns is not None else None,
    )


def lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.lineage_edges(Catalog.load(spark, data_dir))


def catalog_coverage(spark: SparkSession, data_dir: str, prefix: str = "crm_prod.") -> DataFrame:
    return ops.catalog_coverage(Catalog.load(spark, data_dir), prefix)


def catalog_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.catalog_count_drift(Catalog.load(spark, data_dir))


def catalog_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.catalog_snapshot(Catalog.load(spark, data_dir))


def write_catalog_snapshot(spark: SparkSession, data_dir: str, out_dir: str, snapshot_id: str | None = None) -> str:
    """Write the typed snapshot and the rule quarantine under ``out_dir/<snapshot_id>``.

    An existing snapshot folder is never overwritten: writing the same id
    twice fails, so a published snapshot is immutable.
    """
    catalog = Catalog.load(spark, data_dir)
    sid = snapshot_id or catalog.snapshot_id
    base = os.path.join(out_dir, sid)
    ops.catalog_snapshot(catalog).withColumn("snapshot_id", F.lit(sid)).write.mode("errorifexists").parquet(
        os.path.join(base, "tables")
    )
    catalog.rules.withColumn("snapshot_id", F.lit(sid)).write.mode("errorifexists").parquet(os.path.join(base, "rules"))
    ops.bad_rules(catalog).write.mode("errorifexists").parquet(os.path.join(base, "quarantine"))
    return base


def read_business_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts, distinct keys and schema agreement for the governed business tables."""
    cols = read_table(spark, data_dir, "gov_columns").select(
        norm_ident("full_table_name").alias("t"), F.upper(strip("column_name")).alias("c")
    )
    parts = []
    for name, governed in BUSINESS_TABLES.items():
        schema = SCHEMAS[name]
        stored = check_columns(spark, table_path(data_dir, name), schema)
        df = read_table(spark, data_dir, name, validate=False)
        key = schema.fieldNames()[0]
        file_cols = sorted({c.upper() for c in stored})
        counts = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(key).alias("n_distinct_keys"))
        catalog_cols = cols.filter(F.col("t") == governed).agg(F.array_sort(F.collect_set("c")).alias("cc"))
        parts.append(
            counts.crossJoin(catalog_cols).select(
                F.lit(governed).alias("table_name"), "n_rows", "n_distinct_keys",
                F.lit(len(schema.fields)).alias("n_columns"),
                (F.coalesce(F.col("cc"), F.array()) == F.array(*[F.lit(c) for c in file_cols]).cast("array<string>")).alias("schema_matches"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_scope_replace(spark: SparkSession, data_dir: str,
                          scope: list[str] = ("CRM_PROD.CORE.ACCOUNTS", " support_prod.core.support_tickets"),
                          replacement: DataFrame | None = None) -> DataFrame:
    """The rule set after replacing every rule of the scoped tables.

    By default the replacement is the current rule set of CRM_PROD.CORE.ACCOUNTS
    re-weighted to 0.5 under new ids (suffix '-r').
    """
    rules = read_table(spark, data_dir, "gov_rules")
    if replacement is None:
        replacement = rules.filter(norm_ident("full_table_name") == "CRM_PROD.CORE.ACCOUNTS").withColumns(
            {"weight": F.lit(0.5).cast("double"), "rule_id": F.concat(F.col("rule_id"), F.lit("-r"))}
        )
    out = ops.replace_scope(rules, ops.names_frame(spark, list(scope)), replacement)
    return out.select("rule_id", "full_table_name", "rule_type", "weight")


def publish_scope_replacement(spark: SparkSession, data_dir: str, out_dir: str, scope: list[str],
                              replacements: dict[str, DataFrame] | None = None, decision_log: str | None = None) -> str:
    """Apply one scope replacement to every catalog table and the decision log, as a new snapshot.

    ``replacements`` holds the new rows of the scoped tables by catalog table
    (gov_tables, gov_columns, gov_rules); one that is not named is purged. Logged
    decisions on a scoped table are left out. The snapshot is written to a new
    folder; the input folder is never edited.
    """
    names = ops.names_frame(spark, list(scope))
    for name in ("gov_tables", "gov_columns", "gov_rules"):
        current = read_table(spark, data_dir, name)
        new = (replacements or {}).get(name, current.limit(0))
        ops.replace_scope(current, names, new).write.mode("errorifexists").parquet(os.path.join(out_dir, f"{name}.parquet"))
    if decision_log is not None:
        log = spark.read.parquet(decision_log)
        log.join(names, about_tables(names), "left_anti").write.mode("errorifexists").parquet(os.path.join(out_dir, "decision_log"))
    return out_dir


def lineage_downstream_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.downstream_closure(Catalog.load(spark, data_dir))


def lineage_use_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.lineage_use_gaps(Catalog.load(spark, data_dir))


def sensitivity_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sensitivity_propagation(Catalog.load(spark, data_dir))


# Reference SQL (DuckDB, tables registered as views under their own names).
_RANK_SQL = """CASE lower(trim(sensitivity)) WHEN 'public' THEN 0 WHEN 'internal' THEN 1 WHEN 'medium' THEN 1
    WHEN 'confidential' THEN 2 WHEN 'high' THEN 2 WHEN 'restricted' THEN 3 WHEN 'critical' THEN 3 ELSE 0 END"""

CATALOG_COVERAGE_SQL = """
SELECT 'crm_prod.' AS prefix,
       count(*) FILTER (WHERE starts_with(upper(trim(full_table_name)), 'CRM_PROD.')) AS inside,
       count(*) FILTER (WHERE NOT coalesce(starts_with(upper(trim(full_table_name)), 'CRM_PROD.'), false)) AS outside,
       count(*) AS total
FROM gov_tables
"""

CATALOG_COUNT_DRIFT_SQL = """
WITH pii AS (
  SELECT upper(trim(full_table_name)) AS t, count(*) FILTER (WHERE is_pii) AS n FROM gov_columns GROUP BY 1
), joined AS (
  SELECT upper(trim(g.full_table_name)) AS full_table_name, g.pii_column_count AS stored_pii,
         coalesce(p.n, 0) AS recomputed_pii, g.has_pii
  FROM gov_tables g LEFT JOIN pii p ON upper(trim(g.full_table_name)) = p.t
)
SELECT full_table_name, stored_pii, recomputed_pii, has_pii,
       coalesce(has_pii IS NOT NULL AND has_pii <> (recomputed_pii > 0), false) AS flag_mismatch
FROM joined
WHERE stored_pii IS DISTINCT FROM recomputed_pii OR (has_pii IS NOT NULL AND has_pii <> (recomputed_pii > 0))
"""

POLICY_SUMMARY_SQL = """
WITH r AS (
  SELECT upper(trim(full_table_name)) AS t,
         count(DISTINCT policy_id) AS pc,
         count(DISTINCT policy_id) FILTER (WHERE lower(trim(enforcement_mode)) = 'enforce') AS ec,
         count(DISTINCT policy_id) FILTER (WHERE lower(trim(enforcement_mode)) IN ('advisory', 'monitor')) AS ac
  FROM gov_rules GROUP BY 1
), c AS (
  SELECT upper(trim(full_table_name)) AS t,
         count(*) FILTER (WHERE is_pii) AS pii,
         count(*) FILTER (WHERE classification_sensitivity IS NOT NULL) AS cls
  FROM gov_columns GROUP BY 1
)
SELECT upper(trim(g.full_table_name)) AS full_table_name,
       coalesce(r.pc, 0) AS policy_count, coalesce(r.ec, 0) AS enforce_count, coalesce(r.ac, 0) AS advisory_count,
       coalesce(c.pii, 0) AS pii_columns, coalesce(c.cls, 0) AS classified_columns,
       coalesce(c.pii, 0) > 0 AS has_pii,
       list_sort(list_distinct(list_filter(g.tags, lambda x: x IS NOT NULL))) AS control_tags
FROM gov_tables g
LEFT JOIN r ON r.t = upper(trim(g.full_table_name))
LEFT JOIN c ON c.t = upper(trim(g.full_table_name))
"""

DISCOVER_CONTEXT_SQL = f"""
WITH ranked AS (
  SELECT full_table_name, {_RANK_SQL} AS sensitivity_rank, domain, database_name, has_pii, compliance_frameworks
  FROM gov_tables
), hits AS (
  SELECT full_table_name, sensitivity_rank, domain FROM ranked
  WHERE upper(trim(database_name)) = 'CRM_PROD'
    AND coalesce(has_pii, false)
    AND coalesce(list_has_any(compliance_frameworks, ['GDPR', 'CCPA']), false)
    AND sensitivity_rank >= 2
)
SELECT full_table_name, sensitivity_rank, domain, count(*) OVER () AS total FROM hits
"""

COLUMN_MEANING_SQL = """
SELECT upper(trim(full_table_name)) AS full_table_name, upper(trim(column_name)) AS column_name,
       is_pii, classification_sensitivity, effective_sensitivity,
       coalesce(nullif(trim(masking_type), ''), nullif(trim(json_extract_string(masking_config, '$.type')), '')) AS masking_type,
       coalesce(exempt_roles, []) AS exempt_roles
FROM gov_columns
WHERE upper(trim(full_table_name)) IN ('CRM_PROD.CORE.ACCOUNTS', 'SUPPORT_PROD.CORE.SUPPORT_TICKETS')
  AND upper(trim(column_name)) IN ('EMAIL', 'TICKET_TEXT', 'ACCOUNT_ID', 'NOPE')
"""

CATALOG_SNAPSHOT_SQL = f"""
WITH c AS (
  SELECT upper(trim(full_table_name)) AS t, count(*) AS n_columns,
         count(*) FILTER (WHERE coalesce(nullif(trim(masking_type), ''),
                                         nullif(trim(json_extract_string(masking_config, '$.type')), '')) IS NOT NULL) AS n_masked
  FROM gov_columns GROUP BY 1
), r AS (
  SELECT upper(trim(full_table_name)) AS t,
         count(*) FILTER (WHERE coalesce(CASE WHEN json_valid(rule_data) THEN json_type(rule_data) END = 'OBJECT', false)) AS n_rules,
         count(*) FILTER (WHERE NOT coalesce(CASE WHEN json_valid(rule_data) THEN json_type(rule_data) END = 'OBJECT', false)) AS n_bad_rules
  FROM gov_rules GROUP BY 1
), p AS (
  SELECT *, lower(trim(retention_period)) AS per FROM gov_tables
), parsed AS (
  SELECT *, regexp_matches(per, '^(\\d+)\\s*(year|years|month|months|day|days)$') AS ok,
         TRY_CAST(regexp_extract(per, '^(\\d+)', 1) AS INTEGER) AS num,
         regexp_extract(per, '(year|month|day)', 1) AS unit
  FROM p
)
SELECT upper(trim(g.full_table_name)) AS full_table_name, {_RANK_SQL} AS sensitivity_rank,
       lower(g.enforcement_mode) AS enforcement_mode,
       coalesce(c.n_columns, 0) AS n_columns, coalesce(c.n_masked, 0) AS n_masked,
       coalesce(r.n_rules, 0) AS n_rules, coalesce(r.n_bad_rules, 0) AS n_bad_rules,
       CASE WHEN coalesce(ok, false) THEN CASE unit WHEN 'year' THEN num * 12 WHEN 'month' THEN num ELSE 0 END END AS retention_months,
       CASE WHEN coalesce(ok, false) THEN CASE unit WHEN 'day' THEN num ELSE 0 END END AS retention_days
FROM parsed g
LEFT JOIN c ON c.t = upper(trim(g.full_table_name))
LEFT JOIN r ON r.t = upper(trim(g.full_table_name))
"""

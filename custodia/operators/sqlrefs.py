"""Lexical SQL reference extraction and query validation.

SQL text is never parsed or executed here. Comments and single-quoted
literals are blanked in one regex pass, double quotes around identifiers are
dropped, and dotted identifiers are read off the remaining text:

* targets: the name directly after each FROM or JOIN, first-seen, deduplicated;
* columns: identifiers whose last dotted part is a catalog column of a
  governed target, first-seen, deduplicated;
* star: ``*`` right after SELECT, after a comma, or as ``alias.*``
  (``COUNT(*)`` is not a star).

Validation explodes each query into one row per target, decides each
(query, governed table) with the shared ladder, and folds back to one verdict
per query, strictest first (DENY > UNKNOWN > CONDITIONAL > ALLOW). The
fold groups on the query key; inputs arrive partitioned by that key (they
come from a per-key dedup), so the fold adds no exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.functions.columns import norm_word
from custodia.operators.decide import decide, severity
from custodia.sources.catalog import Catalog

_BLANK_RE = r"--[^\n]*|(?s)/\*.*?\*/|'[^']*'"
_IDENT = r"[A-Za-z0-9_$]+(?:\.[A-Za-z0-9_$]+)*"
_TARGET_RE = r"(?i)\b(?:FROM|JOIN)\s+(" + _IDENT + ")"
_STAR_RE = r"(?i)\bSELECT\s*\*|,\s*\*|[A-Za-z0-9_$]\.\*"
_SELECT_LIST_RE = r"(?is)\bSELECT\b(.*?)\bFROM\b"

# The safe aggregate every agent falls back to.
SAFE_SQL = (
    "SELECT region, account_status, SUM(arr) AS arr FROM CRM_PROD.CORE.ACCOUNTS "
    "WHERE account_status = 'active' GROUP BY region, account_status"
)


def clean_sql(sql: Column) -> Column:
    """Blank comments and quoted literals; drop identifier double quotes."""
    return F.regexp_replace(F.regexp_replace(sql, _BLANK_RE, " "), '"', "")


def _last_part(x: Column) -> Column:
    return F.regexp_extract(x, r"([^.]*)$", 1)


def lexical_refs(df: DataFrame, sql_col: str) -> DataFrame:
    """Row-local lexical pass: targets, identifier last parts, star flag, select-list names."""
    clean = clean_sql(F.col(sql_col))
    with_clean = df.withColumn("_clean", clean)
    c = F.col("_clean")
    idents = F.transform(F.regexp_extract_all(c, F.lit(_IDENT), 0), lambda x: F.upper(_last_part(x)))
    select_lists = F.regexp_extract_all(c, F.lit(_SELECT_LIST_RE), 1)
    select_idents = F.flatten(
        F.transform(select_lists, lambda seg: F.transform(F.regexp_extract_all(seg, F.lit(_IDENT), 0), lambda x: F.upper(_last_part(x))))
    )
    return with_clean.withColumns(
        {
            "targets": F.array_distinct(F.transform(F.regexp_extract_all(c, F.lit(_TARGET_RE), 1), F.upper)),
            "idents": F.array_distinct(idents),
            "select_idents": F.array_distinct(select_idents),
            "has_star": F.coalesce(c.rlike(_STAR_RE), F.lit(False)),
        }
    ).drop("_clean")


def explode_targets(refs: DataFrame, catalog: Catalog) -> DataFrame:
    """One row per (query, target position); targetless queries keep one row with a null target."""
    exploded = refs.select("*", F.posexplode_outer("targets").alias("pos", "target"))
    prof = catalog.profile.select(
        F.col("table_key").alias("_tk"),
        F.col("governed").alias("target_governed"),
        F.col("column_names").alias("target_columns"),
        F.col("columns").alias("target_column_info"),
    )
    joined = exploded.join(prof, F.col("target") == F.col("_tk"), "left").drop("_tk")
    return joined.withColumns(
        {
            "target_governed": F.coalesce(F.col("target_governed"), F.lit(False)),
            "target_columns": F.coalesce(F.col("target_columns"), F.array().cast("array<string>")),
            # referenced columns of this target, in first-seen order
            "table_refs": F.filter(
                F.col("idents"), lambda x: F.array_contains(F.coalesce(F.col("target_columns"), F.array().cast("array<string>")), x)
            ),
        }
    )


def request_columns(star: Column, refs: Column) -> Column:
    """Columns a query asks of one table: all (null) under a star, else its referenced ones."""
    return F.when(star, F.lit(None).cast("array<string>")).otherwise(refs)


def findings_for(rows: DataFrame) -> DataFrame:
    """Add ``findings`` (array of code/severity) per decided (query, governed table) row."""
    info = F.col("target_column_info")
    referenced_pii = F.exists(
        info,
        lambda c: c["is_pii"]
        & c["mask"].isNotNull()
        & (F.col("has_star") | F.array_contains(F.col("table_refs"), c["col_key"])),
    )
    prohibited = F.exists(F.col("usage_matched"), lambda r: r["rule_type"] == "prohibited_use")
    training = F.col("blocked_training")
    f = lambda code, sev: F.struct(F.lit(code).alias("code"), F.lit(sev).alias("severity"))  # one finding
    findings = F.when(training, F.array(f("AI_TRAINING_BLOCKED", "error"))).otherwise(
        F.filter(
            F.array(
                F.when(prohibited, f("PROHIBITED_USE", "error")),
                F.when(referenced_pii, F.struct(F.lit("PII_COLUMN_SELECTED").alias("code"),
                                                F.when(prohibited, "error").otherwise("warning").alias("severity"))),
            ),
            lambda x: x.isNotNull(),
        )
    )
    return rows.withColumn("findings", findings)


def validate_sql(df: DataFrame, catalog: Catalog, key: list[str], sql_col: str = "sql",
                 use_col: str = "intended_use", op_col: str = "operation", role_col: str = "actor_role") -> DataFrame:
    """Per-table decisions for every query row of ``df``.

    Returns one row per (key, target position) with the target, whether it is
    governed, its decision and findings. Use and operation are defaulted
    (blank: analytics / read); role is taken as given (normalised by caller).
    """
    base = df.select(
        *key,
        F.col(sql_col).alias("sql_text_in"),
        F.coalesce(norm_word(use_col), F.lit("analytics")).alias("intended_use"),
        F.coalesce(norm_word(op_col), F.lit("read")).alias("operation"),
        F.col(role_col).alias("actor_role"),
    )
    refs = lexical_refs(base, "sql_text_in")
    rows = explode_targets(refs, catalog)
    reqs = rows.withColumns(
        {
            "table_name": F.col("target"),
            "columns": request_columns(F.col("has_star"), F.col("table_refs")),
            "destination_system": F.lit(None).cast("string"),
            "destination_jurisdiction": F.lit(None).cast("string"),
            "consumer_jurisdiction": F.lit(None).cast("string"),
        }
    )
    decided = findings_for(decide(reqs, catalog, keep_details=True))
    no_target = F.col("target").isNull()
    decided = decided.withColumns(
        {
            "findings": F.when(F.col("target_governed"), F.col("findings")).otherwise(
                F.array().cast("array<struct<code:string,severity:string>>")
            ),
            "reason_codes": F.when(no_target, F.array(F.lit("NO_TABLE_REFERENCED"))).otherwise(F.col("reason_codes")),
        }
    )
    return decided.drop(
        "table_name", "columns", "destination_system", "destination_jurisdiction", "consumer_jurisdiction",
        "governed", "is_export", "is_inference", "ai_matched", "transfer_matched",
        "transfer_effect", "permitted_weight", "masking_weight", "ai_rules", "usage_rules", "transfer_rules",
    )


def fold_verdicts(per_table: DataFrame, key: list[str]) -> DataFrame:
    """One verdict per query key: strictest decision, tables, columns, findings count."""
    sev = severity(F.col("decision"))
    entry = F.struct(
        F.col("pos"), F.col("target"), F.col("target_governed").alias("governed"),
        F.col("target_columns").alias("cols"), F.col("decision"), F.col("reason_codes"),
        F.size("findings").alias("n_findings"), sev.alias("sev"),
    )
    agg = per_table.groupBy(*key).agg(
        F.first("sql_text_in").alias("sql_text"),
        F.first("intended_use").alias("intended_use"),
        F.first("operation").alias("operation"),
        F.first("actor_role").alias("actor_role"),
        F.first("idents").alias("idents"),
        F.first("has_star").alias("has_star"),
        F.first("select_idents").alias("select_idents"),
        F.array_sort(F.collect_list(entry)).alias("entries"),
        F.max(F.struct(sev.alias("s"), (-F.coalesce(F.col("pos"), F.lit(0))).alias("p"),
                       F.col("decision").alias("d"), F.col("reason_codes").alias("r"),
                       F.col("controls").alias("k"))).alias("worst"),
    )
    entries = F.col("entries")
    governed = F.filter(entries, lambda e: e["governed"])
    any_ungoverned = F.exists(entries, lambda e: ~e["governed"])
    all_cols = F.flatten(F.transform(governed, lambda e: e["cols"]))
    # Any target outside the catalog (CTE names included), or none at all, makes the query UNKNOWN.
    unknown_reason = F.when(F.exists(entries, lambda e: e["target"].isNull()), F.array(F.lit("NO_TABLE_REFERENCED"))).otherwise(
        F.array(F.lit("TABLE_NOT_GOVERNED"))
    )
    decision = F.when(any_ungoverned, F.lit("UNKNOWN")).otherwise(F.col("worst.d"))
    reasons = F.when(any_ungoverned, unknown_reason).otherwise(F.col("worst.r"))
    return agg.select(
        *key,
        F.transform(governed, lambda e: e["target"]).alias("tables"),
        F.transform(F.filter(entries, lambda e: ~e["governed"] & e["target"].isNotNull()), lambda e: e["target"]).alias("ungoverned"),
        F.filter(F.col("idents"), lambda x: F.array_contains(all_cols, x)).alias("columns"),
        F.col("has_star"),
        decision.alias("decision"),
        reasons.alias("reason_codes"),
        F.when(any_ungoverned, F.array().cast("array<string>")).otherwise(F.col("worst.k")).alias("controls"),
        F.aggregate(F.transform(entries, lambda e: e["n_findings"]), F.lit(0), lambda a, b: a + b).alias("n_findings"),
        F.col("select_idents"),
        "sql_text", "intended_use", "operation", "actor_role",
    )


def fold_refs(rows: DataFrame, key: list[str]) -> DataFrame:
    """Per query key: governed and ungoverned targets, referenced catalog columns, star flag."""
    entry = F.struct(F.col("pos"), F.col("target"), F.col("target_governed").alias("governed"),
                     F.col("target_columns").alias("cols"))
    agg = rows.groupBy(*key).agg(
        F.first("idents").alias("idents"),
        F.first("has_star").alias("has_star"),
        F.array_sort(F.collect_list(entry)).alias("entries"),
    )
    entries = F.col("entries")
    governed = F.filter(entries, lambda e: e["governed"])
    all_cols = F.flatten(F.transform(governed, lambda e: e["cols"]))
    return agg.select(
        *key,
        F.transform(governed, lambda e: e["target"]).alias("tables"),
        F.transform(F.filter(entries, lambda e: ~e["governed"] & e["target"].isNotNull()), lambda e: e["target"]).alias("ungoverned"),
        F.filter(F.col("idents"), lambda x: F.array_contains(all_cols, x)).alias("columns"),
        "has_star",
    )


def query_targets(df: DataFrame, catalog: Catalog, key: list[str], sql_col: str) -> DataFrame:
    """Lexical references exploded to one row per (query, target), with the target's catalog columns."""
    return explode_targets(lexical_refs(df.select(*key, F.col(sql_col).alias("sql_text_in")), "sql_text_in"), catalog)


SQL_ACTIONS = {"DENY": "block", "CONDITIONAL": "revise_query", "ALLOW": "proceed", "UNKNOWN": "review_controls"}


def sql_action(decision: Column) -> Column:
    expr = F.lit("review_controls")
    for label, action in SQL_ACTIONS.items():
        expr = F.when(decision == label, F.lit(action)).otherwise(expr)
    return expr

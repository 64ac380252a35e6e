"""Query-log jobs: references, selected columns, findings, SQL guards, PII exposure.

The query log is deduplicated on query_id once (a single shuffle); every
later per-query regrouping reuses that partitioning. Catalog lookups are
broadcast joins against the fixed-size catalog profile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.functions.columns import blank_null
from custodia.operators.sqlrefs import SAFE_SQL, fold_refs, fold_verdicts, query_targets, validate_sql
from custodia.plans.decisions import distinct_queries, query_verdicts
from custodia.sources.catalog import Catalog


def _targets(spark: SparkSession, data_dir: str, catalog: Catalog, extra: list[str] = ()) -> DataFrame:
    q = distinct_queries(spark, data_dir)
    rows = query_targets(q.select("query_id", "sql_text", *extra), catalog, ["query_id", *extra], "sql_text")
    return rows


def extract_sql_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = Catalog.load(spark, data_dir)
    return fold_refs(_targets(spark, data_dir, catalog), ["query_id"])


def columns_accessed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog columns each query selects (select list or star), per governed target."""
    catalog = Catalog.load(spark, data_dir)
    rows = _targets(spark, data_dir, catalog).filter(F.col("target_governed"))
    picked = rows.select(
        "query_id", F.col("target").alias("table_name"),
        F.explode(
            F.filter(
                "target_column_info",
                lambda c: F.col("has_star") | F.array_contains(F.col("select_idents"), c["col_key"]),
            )
        ).alias("c"),
    )
    return picked.select(
        "query_id", "table_name", F.col("c.col_key").alias("column_name"),
        F.coalesce(F.col("c.is_pii"), F.lit(False)).alias("is_pii"),
        F.coalesce(F.col("c.sensitivity"), F.lit("internal")).alias("effective_sensitivity"),
        F.col("c.mask").alias("masking_type"),
    )


def sql_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    per_table, _ = query_verdicts(spark, data_dir)
    return per_table.select("query_id", F.col("target").alias("table_name"), F.explode("findings").alias("f")).select(
        "query_id", "table_name", "f.code", "f.severity"
    )


def guard_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep allowed SQL, null denied SQL, swap in the safe aggregate otherwise."""
    _, v = query_verdicts(spark, data_dir)
    d = F.col("decision")
    return v.select(
        "query_id", "decision",
        F.when(d == "ALLOW", "approve").when(d == "DENY", "block").otherwise("revise").alias("route"),
        F.when(d == "ALLOW", "approved").when(d == "DENY", "blocked").otherwise("revised").alias("status"),
        F.when(d == "ALLOW", F.col("sql_text")).when(d == "DENY", F.lit(None).cast("string")).otherwise(F.lit(SAFE_SQL)).alias("final_sql"),
    )


def revise_on_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revise queries whose findings expose PII, then validate the revision again."""
    catalog = Catalog.load(spark, data_dir)
    per_table, verdicts = query_verdicts(spark, data_dir, catalog)
    codes = per_table.groupBy("query_id").agg(
        F.flatten(F.collect_list(F.transform("findings", lambda f: f["code"]))).alias("codes")
    ).filter(F.size("codes") > 0)
    flagged = codes.join(verdicts.select("query_id", "intended_use", "operation", "actor_role"), "query_id").withColumn(
        "revised", F.exists("codes", lambda c: c.isin("PII_COLUMN_SELECTED", "MASKING_REQUIRED"))
    )
    again = flagged.filter("revised").withColumn("revised_sql", F.lit(SAFE_SQL))
    second = fold_verdicts(validate_sql(again, catalog, ["query_id"], sql_col="revised_sql"), ["query_id"]).select(
        "query_id", F.col("decision").alias("second_decision")
    )
    return flagged.join(second, "query_id", "left").select(
        "query_id", "revised",
        F.when(F.col("revised"), F.lit(SAFE_SQL)).alias("revised_sql"),
        "second_decision",
    )


def reached_pii() -> Column:
    """The masked personal columns of its target that a query refers to."""
    refers = lambda c: F.col("has_star") | F.array_contains(F.col("idents"), c["col_key"])
    return F.transform(F.filter("target_column_info", lambda c: c["is_pii"] & c["mask"].isNotNull() & refers(c)), lambda c: c["col_key"])


def pii_exposure_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per role: successful queries, those touching masked PII, and distinct PII columns reached."""
    catalog = Catalog.load(spark, data_dir)
    q = distinct_queries(spark, data_dir).filter(F.col("status") == "success").withColumn(
        "role", F.upper(blank_null("actor_role"))
    )
    rows = query_targets(q, catalog, ["query_id", "role"], "sql_text")
    pii = rows.filter(F.col("target_governed")).select(
        "query_id", "role", "target", F.explode(reached_pii()).alias("column")
    ).select("query_id", "role", F.concat_ws(".", "target", "column").alias("pii_col"))
    per_query = q.select("query_id", "role").join(
        pii.groupBy("query_id").agg(F.lit(True).alias("touches")), "query_id", "left"
    )
    counts = per_query.groupBy("role").agg(
        F.count(F.lit(1)).alias("n_queries"),
        F.count_if(F.coalesce(F.col("touches"), F.lit(False))).alias("n_pii_queries"),
    )
    cols = pii.groupBy("role").agg(F.count_distinct("pii_col").alias("n_pii_columns"))
    return counts.join(cols, counts["role"].eqNullSafe(cols["role"]), "left").select(
        counts["role"].alias("actor_role"), "n_queries", "n_pii_queries",
        F.coalesce(F.col("n_pii_columns"), F.lit(0)).cast("bigint").alias("n_pii_columns"),
    )


def approx_top_columns(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k catalog columns referenced by the most queries.

    The grouping key is a (governed table, catalog column) pair, so the
    aggregate's state is bounded by the catalog's size no matter how large
    the log grows: one pass with partial (map-side) aggregation gives exact
    counts, which meet any approximation bound.
    """
    catalog = Catalog.load(spark, data_dir)
    rows = _targets(spark, data_dir, catalog).filter(F.col("target_governed"))
    pairs = rows.select(
        "query_id", F.col("target").alias("table_name"),
        F.explode(
            F.filter("target_columns", lambda c: F.col("has_star") | F.array_contains(F.col("idents"), c))
        ).alias("column_name"),
    )
    counts = pairs.groupBy("table_name", "column_name").agg(F.count(F.lit(1)).cast("double").alias("approx_count"))
    top = counts.orderBy(F.desc("approx_count"), "table_name", "column_name").limit(k)
    w = Window.orderBy(F.desc("approx_count"), "table_name", "column_name")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "table_name", "column_name", "approx_count")

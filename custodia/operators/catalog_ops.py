"""Catalog lookups, summaries, lineage and scope replacement.

All inputs here are catalog-sized (fixed, small); parameters such as table
lists arrive as DataFrames so a caller can derive them from data with Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.functions.columns import (
    SENSITIVITY_RANKS,
    blank_null,
    empty_if_null,
    mask_type_of,
    norm_ident,
    strip,
)
from custodia.session import cut_lineage
from custodia.sources.catalog import Catalog


def _norm_param(value: str | None) -> str | None:
    return None if value is None else value.strip().upper()


def names_frame(spark: SparkSession, names: list[str], col: str = "name") -> DataFrame:
    """A one-column DataFrame of parameter names (stripped, upper-cased, distinct)."""
    return spark.createDataFrame([(n,) for n in names], f"{col} string").select(norm_ident(col).alias(col)).distinct()


def discover_context(catalog: Catalog, database: str | None = None, schema: str | None = None,
                     domain: str | None = None, has_pii: bool | None = None,
                     compliance_any: list[str] | None = None, min_sensitivity: str | None = None) -> DataFrame:
    """Governed tables passing every given filter, with the total match count on each row."""
    t = catalog.tables
    cond = F.lit(True)
    if database is not None:
        cond = cond & (norm_ident("database_name") == F.lit(_norm_param(database)))
    if schema is not None:
        cond = cond & (norm_ident("schema_name") == F.lit(_norm_param(schema)))
    if domain is not None:
        cond = cond & (F.col("domain") == F.lit(domain))
    if has_pii is True:
        cond = cond & F.coalesce(F.col("has_pii"), F.lit(False))
    elif has_pii is False:
        cond = cond & ~F.coalesce(F.col("has_pii"), F.lit(False))
    if compliance_any is not None:
        wanted = F.array(*[F.lit(x) for x in compliance_any]).cast("array<string>")
        cond = cond & F.coalesce(F.arrays_overlap(F.col("compliance_frameworks"), wanted), F.lit(False))
    if min_sensitivity is not None:
        cond = cond & (F.col("sensitivity_rank") >= F.lit(SENSITIVITY_RANKS.get(min_sensitivity.strip().lower(), 0)))
    hits = t.filter(cond).select("full_table_name", "sensitivity_rank", "domain")
    total = hits.agg(F.count(F.lit(1)).alias("total"))
    return hits.crossJoin(F.broadcast(total))


def decision_context(catalog: Catalog, names: DataFrame) -> DataFrame:
    """Business context per requested name; 'error' status for ungoverned names."""
    t = catalog.tables.select(
        F.col("table_key"), "domain", "owner", "steward",
        F.size(F.array_distinct(empty_if_null("policy_ids"))).alias("n_policies"),
        "has_pii",
        F.size(F.array_distinct(empty_if_null("lineage_sources"))).alias("n_sources"),
        F.size(F.array_distinct(empty_if_null("lineage_dependents"))).alias("n_dependents"),
        F.lower(strip("retention_period")).alias("retention_period"),
        F.size(F.coalesce(F.col("definitions"), F.array())).alias("n_definitions"),
    )
    joined = names.join(t, names["name"] == t["table_key"], "left")
    return joined.select(
        F.col("name").alias("table_name"),
        F.when(F.col("table_key").isNotNull(), "ok").otherwise("error").alias("status"),
        "domain", "owner", "steward",
        F.col("n_policies").cast("int"), "has_pii",
        F.col("n_sources").cast("int"), F.col("n_dependents").cast("int"),
        "retention_period", F.col("n_definitions").cast("int"),
    )


def policy_summary(catalog: Catalog) -> DataFrame:
    """Recomputed policy and column counts per governed table."""
    r = catalog.rules
    mode = F.lower(strip("enforcement_mode"))
    by_rules = r.groupBy("table_key").agg(
        F.count_distinct("policy_id").alias("policy_count"),
        F.count_distinct(F.when(mode == "enforce", F.col("policy_id"))).alias("enforce_count"),
        F.count_distinct(F.when(mode.isin("advisory", "monitor"), F.col("policy_id"))).alias("advisory_count"),
    )
    by_cols = catalog.columns.groupBy("table_key").agg(
        F.count_if(F.coalesce(F.col("is_pii"), F.lit(False))).alias("pii_columns"),
        F.count_if(F.col("classification_sensitivity").isNotNull()).alias("classified_columns"),
    )
    t = catalog.tables.select("table_key", "full_table_name", "tags")
    out = t.join(by_rules, "table_key", "left").join(by_cols, "table_key", "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return out.select(
        F.col("table_key").alias("full_table_name"),
        zero("policy_count").alias("policy_count"),
        zero("enforce_count").alias("enforce_count"),
        zero("advisory_count").alias("advisory_count"),
        zero("pii_columns").alias("pii_columns"),
        zero("classified_columns").alias("classified_columns"),
        (zero("pii_columns") > 0).alias("has_pii"),
        F.array_sort(F.array_distinct(F.filter(empty_if_null("tags"), lambda x: x.isNotNull()))).alias("control_tags"),
    )


def column_meaning(catalog: Catalog, tables: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Classification and mask per catalog column of the requested tables."""
    c = catalog.columns.join(tables, F.col("table_key") == tables["name"], "left_semi")
    if columns is not None:
        wanted = [x.strip().upper() for x in columns]
        c = c.filter(F.col("col_key").isin(wanted))
    return c.select(
        F.col("table_key").alias("full_table_name"),
        F.col("col_key").alias("column_name"),
        "is_pii", "classification_sensitivity", "effective_sensitivity",
        mask_type_of("masking_type", "masking_config").alias("masking_type"),
        empty_if_null("exempt_roles").alias("exempt_roles"),
    )


def governance_rules(catalog: Catalog, tables: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every rule of the requested tables; column-scoped rules must share a requested column."""
    r = catalog.rules.join(tables, F.col("table_key") == tables["name"], "left_semi")
    if columns is not None:
        wanted = F.array(*[F.lit(x.strip().upper()) for x in columns]).cast("array<string>")
        scoped = F.col("parsed") & (F.coalesce(F.size("rule_columns"), F.lit(0)) > 0)
        r = r.filter(~scoped | F.arrays_overlap(F.col("rule_columns"), wanted))
    return r.select(
        "rule_id", F.col("table_key").alias("full_table_name"), "rule_type", F.col("effect"),
        "weight", "enforcement_mode", "parsed",
    )


def lineage_edges(catalog: Catalog) -> DataFrame:
    """Direct lineage edges, one row per (table, relation, target)."""
    t = catalog.tables
    parts = []
    for relation, col, upper in (
        ("source", "lineage_sources", True),
        ("transformation", "lineage_transformations", False),
        ("dependent", "lineage_dependents", True),
    ):
        item = F.explode(empty_if_null(col)).alias("item")
        e = t.select("table_key", item).select(
            "table_key", F.lit(relation).alias("relation"),
            (norm_ident("item") if upper else blank_null("item")).alias("target"),
        )
        parts.append(e)
    edges = parts[0].unionByName(parts[1]).unionByName(parts[2]).filter(F.col("target").isNotNull()).distinct()
    names = t.select(F.col("table_key").alias("_g"))
    joined = edges.join(names, F.col("target") == F.col("_g"), "left")
    return joined.select(
        F.col("table_key").alias("full_table_name"), "relation", "target",
        F.when(F.col("relation") == "transformation", F.lit(None).cast("boolean"))
        .otherwise(F.col("_g").isNotNull()).alias("target_governed"),
    )


def catalog_coverage(catalog: Catalog, prefix: str) -> DataFrame:
    """Governed tables inside and outside a name prefix."""
    inside = F.col("table_key").startswith(prefix.upper())
    return catalog.tables.agg(
        F.count_if(F.coalesce(inside, F.lit(False))).alias("inside"),
        F.count_if(~F.coalesce(inside, F.lit(False))).alias("outside"),
        F.count(F.lit(1)).alias("total"),
    ).select(F.lit(prefix).alias("prefix"), "inside", "outside", "total")


def catalog_count_drift(catalog: Catalog) -> DataFrame:
    """Governed tables whose stored PII count or flag disagrees with column details."""
    pii = catalog.columns.groupBy("table_key").agg(F.count_if(F.coalesce(F.col("is_pii"), F.lit(False))).alias("recomputed_pii"))
    t = catalog.tables.join(pii, "table_key", "left").withColumn(
        "recomputed_pii", F.coalesce(F.col("recomputed_pii"), F.lit(0)).cast("bigint")
    )
    flag_mismatch = F.col("has_pii").isNotNull() & (F.col("has_pii") != (F.col("recomputed_pii") > 0))
    count_mismatch = ~F.col("pii_column_count").eqNullSafe(F.col("recomputed_pii"))
    return t.filter(count_mismatch | flag_mismatch).select(
        F.col("table_key").alias("full_table_name"),
        F.col("pii_column_count").alias("stored_pii"),
        "recomputed_pii", "has_pii",
        F.coalesce(flag_mismatch, F.lit(False)).alias("flag_mismatch"),
    )


def catalog_snapshot(catalog: Catalog) -> DataFrame:
    """One typed snapshot row per governed table."""
    cols = catalog.columns.groupBy("table_key").agg(
        F.count(F.lit(1)).alias("n_columns"),
        F.count_if(F.col("mask").isNotNull()).alias("n_masked"),
    )
    rules = catalog.rules.groupBy("table_key").agg(
        F.count_if(F.col("parsed")).alias("n_rules"),
        F.count_if(~F.col("parsed")).alias("n_bad_rules"),
    )
    t = catalog.tables.join(cols, "table_key", "left").join(rules, "table_key", "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return t.select(
        F.col("table_key").alias("full_table_name"),
        "sensitivity_rank",
        F.lower(F.col("enforcement_mode")).alias("enforcement_mode"),
        zero("n_columns").alias("n_columns"),
        zero("n_masked").alias("n_masked"),
        zero("n_rules").alias("n_rules"),
        zero("n_bad_rules").alias("n_bad_rules"),
        "retention_months", "retention_days",
    )


def bad_rules(catalog: Catalog) -> DataFrame:
    """Quarantine: rules whose body does not parse as a JSON object."""
    return catalog.rules.filter(~F.col("parsed")).select(
        "rule_id", F.col("table_key").alias("full_table_name"), "rule_type", "rule_data",
        F.lit("rule_data is not a JSON object").alias("reason"),
    )


def replace_scope(current: DataFrame, scope: DataFrame, replacement: DataFrame, table_col: str = "full_table_name") -> DataFrame:
    """Drop every row of the scoped tables, then add the replacement rows.

    Other rows stay as they are. Applying the same call twice gives the same
    set as applying it once.
    """
    kept = current.join(scope, norm_ident(table_col) == scope["name"], "left_anti")
    return kept.unionByName(replacement).distinct()


def lineage_graph(catalog: Catalog) -> DataFrame:
    """Directed edges (src, dst): dst in src's dependents, or src in dst's sources.

    Only governed tables have outgoing edges.
    """
    t = catalog.tables
    gov = t.select(F.col("table_key").alias("g"))
    deps = t.select(F.col("table_key").alias("src"), F.explode(empty_if_null("lineage_dependents")).alias("d")).select(
        "src", norm_ident("d").alias("dst")
    )
    srcs = t.select(F.col("table_key").alias("dst"), F.explode(empty_if_null("lineage_sources")).alias("s")).select(
        norm_ident("s").alias("src"), "dst"
    )
    srcs = srcs.join(gov, F.col("src") == F.col("g"), "left_semi")
    return deps.unionByName(srcs).filter(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()


def downstream_closure(catalog: Catalog) -> DataFrame:
    """Every (table, downstream) pair reachable through lineage, at its shortest depth.

    Breadth-first search with DataFrame joins: each round extends the newest
    pairs by one edge and keeps only pairs not seen before, so a pair's first
    appearance is its shortest distance. The loop stops when a round adds
    nothing (cycles terminate because known pairs are removed).
    """
    edges = cut_lineage(lineage_graph(catalog))
    onward = edges.select(F.col("src").alias("e_src"), F.col("dst").alias("e_dst"))
    newest = edges.select(F.col("src").alias("full_table_name"), F.col("dst").alias("downstream"), F.lit(1).alias("depth"))
    reach, depth = newest, 1
    while not newest.isEmpty():
        depth += 1
        newest = cut_lineage(
            newest.join(onward, F.col("downstream") == F.col("e_src"))
            .select("full_table_name", F.col("e_dst").alias("downstream"))
            .distinct()
            .join(reach.select("full_table_name", "downstream"), ["full_table_name", "downstream"], "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        reach = reach.unionByName(newest)
    gov = catalog.tables.select(F.col("table_key").alias("_g"))
    return reach.join(gov, F.col("downstream") == F.col("_g"), "left").select(
        "full_table_name", "downstream", F.col("depth").cast("int"), F.col("_g").isNotNull().alias("downstream_governed")
    )


def lineage_use_gaps(catalog: Catalog) -> DataFrame:
    """Uses that a table permits and doesn't forbid itself, although a table upstream of it does."""
    rules = catalog.rules.where("parsed")
    uses = lambda kind: rules.where(F.col("rule_type") == kind).select("table_key", F.explode("uses").alias("intended_use"))
    untrained = rules.where("rule_type = 'ai_governance' and not allow_training").select("table_key", F.lit("ml_training").alias("intended_use"))
    governed = catalog.tables.select("table_key")
    forbidden = uses("prohibited_use").unionByName(untrained).distinct().join(governed, "table_key", "left_semi")
    open_uses = uses("permitted_use").distinct().join(governed, "table_key", "left_semi").join(forbidden, ["table_key", "intended_use"], "left_anti")
    upstream = downstream_closure(catalog).where("downstream_governed").select(F.col("full_table_name").alias("source"), F.col("downstream").alias("table_key"), "depth")
    reached = forbidden.withColumnRenamed("table_key", "source").join(upstream, "source").join(open_uses, ["table_key", "intended_use"])
    return reached.groupBy(F.col("table_key").alias("full_table_name"), "intended_use").agg(
        F.count("*").alias("n_sources"), F.min(F.struct("depth", "source")).alias("nearest")
    ).select("full_table_name", "intended_use", "n_sources", F.col("nearest.source").alias("nearest_source"), F.col("nearest.depth").cast("int").alias("distance"))


def sensitivity_propagation(catalog: Catalog) -> DataFrame:
    """Each table's rank raised to the highest rank of any governed table upstream of it.

    Ranks pass along the edges, round by round, until none rises.
    """
    edges = cut_lineage(lineage_graph(catalog))
    own = F.col("sensitivity_rank").cast("int")
    ranks = cut_lineage(catalog.tables.select(F.col("table_key").alias("full_table_name"), own.alias("own_rank"), own.alias("propagated_rank")))
    rising = True
    while rising:
        passed = edges.join(ranks, F.col("src") == F.col("full_table_name")).groupBy("dst").agg(F.max("propagated_rank").alias("up_rank"))
        raised = ranks.join(passed, F.col("full_table_name") == F.col("dst"), "left").select(
            "full_table_name", "own_rank", F.greatest("propagated_rank", "up_rank").alias("propagated_rank"),
            F.coalesce(F.col("up_rank") > F.col("propagated_rank"), F.lit(False)).alias("rises"),
        )
        raised = cut_lineage(raised)
        rising, ranks = not raised.where("rises").isEmpty(), raised.drop("rises")
    return ranks.withColumn("raised", F.col("propagated_rank") > F.col("own_rank"))


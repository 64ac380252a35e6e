"""Governance catalog: typed rule tables and the per-table decision profile.

The catalog (governed tables, column details, rules) is small and of fixed
size, while requests and logs grow with the data. Decisions therefore join
every request with one broadcast row per table that holds that table's rules
and columns as arrays; higher-order functions then evaluate the rule ladder
inside the request's own task, with no shuffle and no sensitivity to a hot
table. Spark broadcasts the profile by its measured size; should it outgrow the
session's threshold, the join shuffles and splits skewed tables.
"""

from __future__ import annotations

import os
import weakref
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.functions.columns import (
    empty_if_null,
    lower_list,
    mask_type_of,
    norm_ident,
    norm_list,
    norm_word,
    parse_period,
    sensitivity_rank,
)
from custodia.sources.tables import read_table

# Typed view of the JSON rule body. Keys absent from a body read as null.
RULE_DATA_SCHEMA = (
    "uses array<string>, allowTraining boolean, allowInference boolean, operations array<string>, "
    "destination_systems array<string>, destination_jurisdictions array<string>, "
    "consumer_jurisdictions array<string>, requires_approval boolean, requires_anonymization boolean, "
    "columns array<string>, filter string, type string, effect string"
)

# Catalogs loaded in a session, by folder (see Catalog.load).
_LOADED: "weakref.WeakKeyDictionary[SparkSession, dict]" = weakref.WeakKeyDictionary()


def normalize_tables(gov_tables: DataFrame) -> DataFrame:
    months, days = parse_period("retention_period")
    return gov_tables.select(
        norm_ident("full_table_name").alias("table_key"),
        "*",
        sensitivity_rank("sensitivity").alias("sensitivity_rank"),
        F.lower(F.col("enforcement_mode")).alias("mode_norm"),
        norm_word("default_transfer_effect").alias("default_effect"),
        months.alias("retention_months"),
        days.alias("retention_days"),
        norm_word("retention_action").alias("retention_action_norm"),
    )


def normalize_columns(gov_columns: DataFrame) -> DataFrame:
    return gov_columns.select(
        norm_ident("full_table_name").alias("table_key"),
        norm_ident("column_name").alias("col_key"),
        "*",
        mask_type_of("masking_type", "masking_config").alias("mask"),
        norm_list(empty_if_null("exempt_roles")).alias("exempt_norm"),
    )


def normalize_rules(gov_rules: DataFrame) -> DataFrame:
    """One row per rule with its JSON body decoded; ``parsed`` marks valid bodies."""
    keys = F.json_object_keys("rule_data")
    parsed = keys.isNotNull()
    data = F.when(parsed, F.from_json("rule_data", RULE_DATA_SCHEMA))
    return gov_rules.select(
        "rule_id",
        norm_ident("full_table_name").alias("table_key"),
        F.col("full_table_name"),
        F.lower(F.col("rule_type")).alias("rule_type"),
        norm_word("effect").alias("effect"),
        F.col("weight"),
        F.col("enforcement_mode"),
        norm_word("enforcement_mode").alias("mode_norm"),
        F.col("policy_id"),
        F.col("policy_name"),
        F.col("priority"),
        F.col("rule_data"),
        parsed.alias("parsed"),
        lower_list(data.getField("uses")).alias("uses"),
        data.getField("allowTraining").alias("allow_training"),
        data.getField("allowInference").alias("allow_inference"),
        norm_list(data.getField("operations")).alias("operations"),
        norm_list(data.getField("destination_systems")).alias("destination_systems"),
        norm_list(data.getField("destination_jurisdictions")).alias("destination_jurisdictions"),
        norm_list(data.getField("consumer_jurisdictions")).alias("consumer_jurisdictions"),
        F.coalesce(data.getField("requires_approval"), F.lit(False)).alias("requires_approval"),
        F.coalesce(data.getField("requires_anonymization"), F.lit(False)).alias("requires_anonymization"),
        norm_list(data.getField("columns")).alias("rule_columns"),
        data.getField("filter").alias("filter"),
    )


def build_profile(tables: DataFrame, columns: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per table key seen anywhere in the catalog, with arrays of its rules and columns."""
    ok = F.col("parsed")
    rt = F.col("rule_type")
    usage = F.struct("rule_id", "rule_type", "uses", "weight")
    ai = F.struct("rule_id", "allow_training", "allow_inference", "weight")
    transfer = F.struct(
        "rule_id", "effect", "weight", "operations", "destination_systems", "destination_jurisdictions",
        "consumer_jurisdictions", "requires_approval", "requires_anonymization",
    )
    by_rules = rules.groupBy("table_key").agg(
        F.collect_list(F.when(ok & rt.isin("permitted_use", "prohibited_use"), usage)).alias("usage_rules"),
        F.collect_list(F.when(ok & (rt == "ai_governance"), ai)).alias("ai_rules"),
        F.collect_list(F.when(ok & (rt == "transfer"), transfer)).alias("transfer_rules"),
        F.max(F.when(rt == "permitted_use", F.col("weight"))).alias("permitted_weight"),
        F.max(F.when(rt == "column_masking", F.col("weight"))).alias("masking_weight"),
        F.bool_or(ok & (rt == "export_review") & F.col("requires_approval")).alias("review_approval"),
        F.bool_or(ok & (rt == "export_review") & F.col("requires_anonymization")).alias("review_anonymization"),
    )
    # One entry per normalised column name; when two catalog rows collapse
    # onto one name the masked one wins so a mask is never lost.
    col_entry = columns.groupBy("table_key", "col_key").agg(
        F.max(F.col("mask")).alias("mask"),
        F.array_distinct(F.flatten(F.collect_list("exempt_norm"))).alias("exempt"),
        F.bool_or(F.coalesce(F.col("is_pii"), F.lit(False))).alias("is_pii"),
        F.min("ordinal").alias("ordinal"),
        F.max(F.lower(F.col("effective_sensitivity"))).alias("sensitivity"),
    )
    by_cols = col_entry.groupBy("table_key").agg(
        F.array_sort(F.collect_list(F.struct("ordinal", "col_key", "mask", "exempt", "is_pii", "sensitivity"))).alias("cols"),
    ).select(
        "table_key",
        F.transform("cols", lambda c: c.dropFields("ordinal")).alias("columns"),
        F.transform("cols", lambda c: c["col_key"]).alias("column_names"),
    )
    gov = tables.select(
        "table_key",
        F.lit(True).alias("governed"),
        "default_effect",
        "sensitivity_rank",
    )
    prof = gov.join(by_rules, "table_key", "full_outer").join(by_cols, "table_key", "full_outer")
    return prof.select(
        "table_key",
        F.coalesce("governed", F.lit(False)).alias("governed"),
        "default_effect",
        "sensitivity_rank",
        F.coalesce(F.col("usage_rules"), F.array().cast("array<struct<rule_id:string,rule_type:string,uses:array<string>,weight:double>>")).alias("usage_rules"),
        F.coalesce(F.col("ai_rules"), F.array().cast("array<struct<rule_id:string,allow_training:boolean,allow_inference:boolean,weight:double>>")).alias("ai_rules"),
        F.coalesce(F.col("transfer_rules"), F.array().cast(
            "array<struct<rule_id:string,effect:string,weight:double,operations:array<string>,destination_systems:array<string>,"
            "destination_jurisdictions:array<string>,consumer_jurisdictions:array<string>,requires_approval:boolean,"
            "requires_anonymization:boolean>>")).alias("transfer_rules"),
        "permitted_weight",
        "masking_weight",
        F.coalesce("review_approval", F.lit(False)).alias("review_approval"),
        F.coalesce("review_anonymization", F.lit(False)).alias("review_anonymization"),
        F.coalesce(F.col("columns"), F.array().cast("array<struct<col_key:string,mask:string,exempt:array<string>,is_pii:boolean,sensitivity:string>>")).alias("columns"),
        F.coalesce(F.col("column_names"), F.array().cast("array<string>")).alias("column_names"),
    )


@dataclass
class Catalog:
    """The typed catalog of one snapshot, with lazily built derived views."""

    spark: SparkSession
    raw_tables: DataFrame
    raw_columns: DataFrame
    raw_rules: DataFrame
    _cache: dict = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, reuse: bool = True) -> "Catalog":
        """The catalog stored in ``data_dir``.

        A catalog folder is an immutable snapshot (replacements are written to
        new folders), so within one session the loaded catalog, its cached
        profile and snapshot id are reused by every later job on that folder.
        Pass ``reuse=False`` to read it afresh.
        """
        key = os.path.abspath(data_dir)
        per_session = _LOADED.setdefault(spark, {})
        if reuse and key in per_session:
            return per_session[key]
        catalog = cls(
            spark,
            read_table(spark, data_dir, "gov_tables"),
            read_table(spark, data_dir, "gov_columns"),
            read_table(spark, data_dir, "gov_rules"),
        )
        per_session[key] = catalog
        return catalog

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def tables(self) -> DataFrame:
        return self._memo("tables", lambda: normalize_tables(self.raw_tables))

    @property
    def columns(self) -> DataFrame:
        return self._memo("columns", lambda: normalize_columns(self.raw_columns))

    @property
    def rules(self) -> DataFrame:
        return self._memo("rules", lambda: normalize_rules(self.raw_rules))

    @property
    def profile(self) -> DataFrame:
        """Per-table profile, built once per catalog and cached until ``release``.

        The profile has one row per catalog table, so caching it costs
        catalog-sized memory and spares every later query the catalog
        aggregation.
        """
        def build():
            prof = build_profile(self.tables, self.columns, self.rules).persist()
            prof.count()  # from now on Spark knows its size
            return prof
        return self._memo("profile", build)

    def release(self) -> None:
        """Free the cached profile; it is built again when next needed."""
        if "profile" in self._cache:
            self._cache.pop("profile").unpersist()

    @property
    def snapshot_id(self) -> str:
        """The catalog snapshot id: the greatest snapshot_id stored on gov_tables."""
        def build():
            row = self.raw_tables.agg(F.max("snapshot_id").alias("s")).first()
            return row["s"] or "snapshot-none"
        return self._memo("snapshot_id", build)

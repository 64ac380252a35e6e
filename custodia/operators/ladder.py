"""Ordered first-match decision tables.

A ladder is data: rows of (ladder, rule_index, mode, conditions, label) where
each condition tests one request field with ``in`` (list membership),
``contains`` (substring), ``ends_with`` or ``eq``. ``mode`` says whether all
or any of a rule's conditions must hold. Rules are folded into one array per
ladder, broadcast, and evaluated per request with ``filter``; the first
matching rule gives the label, else the ladder's default. Changing the rule
rows changes labels with no code change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LADDER_SCHEMA = (
    "ladder string, rule_index int, mode string, "
    "conditions array<struct<field:string,op:string,values:array<string>>>, label string"
)
DEFAULTS_SCHEMA = "ladder string, default_label string"

# The two offline ladders. Authorization: support-ticket training is denied;
# export to CRM_CLOUD is conditional; export to ADS_EXCHANGE or LLM_VENDOR_HUB
# is denied; marketing-type uses are denied; analytics and reporting are
# conditional; anything else is UNKNOWN. Validation: marketing-type uses are
# denied; training uses or a train operation are denied; SQL mentioning
# EMAIL, CUSTOMER_NAME or SELECT * is conditional; anything else is ALLOW.
OFFLINE_RULES = [
    ("authorization", 1, "all", [("table_name", "ends_with", [".SUPPORT_TICKETS"]), ("operation", "in", ["train"])], "DENY"),
    ("authorization", 2, "all", [("operation", "in", ["export"]), ("destination_system", "in", ["CRM_CLOUD"])], "CONDITIONAL"),
    ("authorization", 3, "all", [("operation", "in", ["export"]), ("destination_system", "in", ["ADS_EXCHANGE", "LLM_VENDOR_HUB"])], "DENY"),
    ("authorization", 4, "all", [("intended_use", "in", ["marketing", "advertising", "personalization"])], "DENY"),
    ("authorization", 5, "all", [("intended_use", "in", ["analytics", "reporting"])], "CONDITIONAL"),
    ("validation", 1, "all", [("intended_use", "in", ["marketing", "advertising", "personalization"])], "DENY"),
    ("validation", 2, "any", [("intended_use", "in", ["ml_training", "training", "train"]), ("operation", "in", ["train"])], "DENY"),
    ("validation", 3, "all", [("sql_upper", "contains", ["EMAIL", "CUSTOMER_NAME", "SELECT *"])], "CONDITIONAL"),
]
OFFLINE_DEFAULTS = [("authorization", "UNKNOWN"), ("validation", "ALLOW")]


def ladder_rules(spark: SparkSession, rules=None) -> DataFrame:
    rows = [(l, i, m, [{"field": f, "op": o, "values": v} for f, o, v in conds], lab) for l, i, m, conds, lab in (rules or OFFLINE_RULES)]
    return spark.createDataFrame(rows, LADDER_SCHEMA)


def ladder_defaults(spark: SparkSession, defaults=None) -> DataFrame:
    return spark.createDataFrame(defaults or OFFLINE_DEFAULTS, DEFAULTS_SCHEMA)


def _test(cond: Column, fields: Column) -> Column:
    value = F.try_element_at(fields, cond["field"])
    vals = cond["values"]
    op = cond["op"]
    result = (
        F.when(op == "in", F.array_contains(vals, value))
        .when(op == "eq", value == F.try_element_at(vals, F.lit(1)))
        .when(op == "contains", F.exists(vals, lambda x: F.instr(value, x) > 0))
        .when(op == "ends_with", F.exists(vals, lambda x: value.endswith(x)))
    )
    return F.coalesce(result, F.lit(False))


def first_match(requests: DataFrame, rules: DataFrame, defaults: DataFrame, ladder_col: str,
                fields: dict[str, Column]) -> DataFrame:
    """Label each request by the first matching rule of its ladder.

    Adds ``label`` and ``rule_index`` (null when the default applies).
    """
    folded = rules.groupBy("ladder").agg(
        F.array_sort(F.collect_list(F.struct("rule_index", "mode", "conditions", "label"))).alias("_rules")
    ).join(defaults, "ladder", "left").withColumnRenamed("ladder", "_ladder")
    field_map = F.create_map(*[x for k, v in fields.items() for x in (F.lit(k), v.cast("string"))])
    joined = requests.withColumn("_fields", field_map).join(
        F.broadcast(folded), F.col(ladder_col) == folded["_ladder"], "left"
    )
    hit = F.try_element_at(
        F.filter(
            F.col("_rules"),
            lambda r: F.when(
                r["mode"] == "any", F.exists(r["conditions"], lambda c: _test(c, F.col("_fields")))
            ).otherwise(F.forall(r["conditions"], lambda c: _test(c, F.col("_fields")))),
        ),
        F.lit(1),
    )
    return joined.withColumns(
        {"label": F.coalesce(hit["label"], F.col("default_label")), "rule_index": hit["rule_index"]}
    ).drop("_fields", "_rules", "_ladder", "default_label")

"""The rule-driven decision ladder.

``decide`` joins a DataFrame of table requests with the broadcast catalog
profile and evaluates, per row and with higher-order functions only, which
usage, AI, transfer and column rules match, then resolves them into one
decision. Each matched array is computed once in its own projection and
reused by every later expression.

Ladder (first applicable step decides):
    1 table not governed            UNKNOWN     TABLE_NOT_GOVERNED
    2 AI rule forbids training /    DENY        AI_TRAINING_BLOCKED /
      inference                                 AI_INFERENCE_BLOCKED
    3 a matching deny transfer rule DENY        TRANSFER_DENIED
    4 use prohibited                DENY        PROHIBITED_USE
    5 export lacks system or a      UNKNOWN     MISSING_CONTEXT
      jurisdiction
    6 export: best other matching   by effect   TRANSFER_CONDITIONAL /
      transfer rule, else the                   TRANSFER_ALLOWED /
      table's default effect;                   TRANSFER_DENIED
      without either: step 9
    7 use permitted, a requested    CONDITIONAL PII_MINIMIZATION_REQUIRED,
      column is masked for the role             MASKING_REQUIRED
    8 use permitted                 ALLOW       NO_RESTRICTED_COLUMNS_SELECTED
    9 anything else                 UNKNOWN     NO_MATCHING_RULE
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.sources.catalog import Catalog

TRAINING_USES = ["ml_training", "training", "train"]

ACTIONS = {
    "DENY": "block",
    "ALLOW": "proceed",
    "CONDITIONAL": "proceed_with_controls",
    "UNKNOWN": "ask_for_more_context",
}

# Strictness order used when several tables decide one query.
SEVERITY = {"ALLOW": 1, "CONDITIONAL": 2, "UNKNOWN": 3, "DENY": 4}

PROFILE_PREFIX = "p_"

# Control names attached to conditional transfer decisions.
APPROVAL_CONTROL = "approval_recorded"
ANONYMIZATION_CONTROL = "anonymization_before_transfer"


def action_for(decision: Column) -> Column:
    expr = F.lit(None).cast("string")
    for label, action in ACTIONS.items():
        expr = F.when(decision == label, F.lit(action)).otherwise(expr)
    return expr


def severity(decision: Column) -> Column:
    expr = F.lit(3)
    for label, rank in SEVERITY.items():
        expr = F.when(decision == label, F.lit(rank)).otherwise(expr)
    return expr


def _list_accepts(items: Column, value: Column) -> Column:
    """A null or empty rule list accepts anything; otherwise it must hold the value."""
    empty = F.coalesce(F.size(items), F.lit(0)) == 0
    return empty | (value.isNotNull() & F.coalesce(F.array_contains(items, value), F.lit(False)))


def _by_weight_then_id(a: Column, b: Column) -> Column:
    """Comparator: weight descending (null last), then rule_id ascending."""
    by_id = F.when(a["rule_id"] < b["rule_id"], -1).when(a["rule_id"] > b["rule_id"], 1).otherwise(0)
    wa, wb = a["weight"], b["weight"]
    return (
        F.when(wa.isNull() & wb.isNull(), by_id)
        .when(wa.isNull(), 1)
        .when(wb.isNull(), -1)
        .when(wa > wb, -1)
        .when(wa < wb, 1)
        .otherwise(by_id)
    )


def attach_profile(reqs: DataFrame, catalog: Catalog, table_col: str = "table_name") -> DataFrame:
    """Left-join each request with its table's profile."""
    prof = catalog.profile
    prof = prof.select(*[F.col(c).alias(PROFILE_PREFIX + c) for c in prof.columns])
    return reqs.join(prof, F.col(table_col) == F.col(PROFILE_PREFIX + "table_key"), "left")


def match_rules(joined: DataFrame) -> DataFrame:
    """Per request: matched usage, AI and transfer rules and masked columns."""
    p = lambda name: F.col(PROFILE_PREFIX + name)  # profile column
    op = F.col("operation")
    use = F.col("intended_use")
    role = F.col("actor_role")
    is_export = F.coalesce(op == "export", F.lit(False))
    is_training = F.coalesce((op == "train") | use.isin(TRAINING_USES), F.lit(False))
    is_inference = F.coalesce((op == "inference") | (use == "inference"), F.lit(False))

    usage = F.filter(F.coalesce(p("usage_rules"), F.array()), lambda r: F.coalesce(F.array_contains(r["uses"], use), F.lit(False)))
    ai = F.coalesce(p("ai_rules"), F.array())
    transfer = F.when(
        is_export,
        F.filter(
            F.coalesce(p("transfer_rules"), F.array()),
            lambda r: _list_accepts(r["operations"], F.upper(op))
            & _list_accepts(r["destination_systems"], F.col("destination_system"))
            & _list_accepts(r["destination_jurisdictions"], F.col("destination_jurisdiction"))
            & _list_accepts(r["consumer_jurisdictions"], F.col("consumer_jurisdiction")),
        ),
    ).otherwise(F.array())
    requested = F.col("columns")
    masked = F.filter(
        F.coalesce(p("columns"), F.array()),
        lambda c: c["mask"].isNotNull()
        & (requested.isNull() | F.coalesce(F.array_contains(requested, c["col_key"]), F.lit(False)))
        & (role.isNull() | ~F.coalesce(F.array_contains(c["exempt"], role), F.lit(False))),
    )
    return joined.withColumns(
        {
            "is_export": is_export,
            "is_training": is_training,
            "is_inference": is_inference,
            "governed": F.coalesce(p("governed"), F.lit(False)),
            "usage_matched": usage,
            "blocked_training": is_training
            & F.exists(ai, lambda r: F.coalesce(r["allow_training"] == F.lit(False), F.lit(False))),
            "blocked_inference": is_inference
            & F.exists(ai, lambda r: F.coalesce(r["allow_inference"] == F.lit(False), F.lit(False))),
            "ai_matched": F.filter(
                ai,
                lambda r: (is_training & F.coalesce(r["allow_training"] == F.lit(False), F.lit(False)))
                | (is_inference & F.coalesce(r["allow_inference"] == F.lit(False), F.lit(False))),
            ),
            "transfer_matched": transfer,
            "masked_columns": F.transform(masked, lambda c: F.struct(c["col_key"].alias("column_name"), c["mask"].alias("masking_type"))),
        }
    )


def resolve(matched: DataFrame) -> DataFrame:
    """Apply the ladder to the matched rule arrays."""
    usage = F.col("usage_matched")
    transfer = F.col("transfer_matched")
    prohibited = F.exists(usage, lambda r: r["rule_type"] == "prohibited_use")
    permitted = F.exists(usage, lambda r: r["rule_type"] == "permitted_use")
    deny_transfer = F.exists(transfer, lambda r: F.coalesce(r["effect"] == "deny", F.lit(False)))
    others = F.filter(transfer, lambda r: ~F.coalesce(r["effect"] == "deny", F.lit(False)))
    best = F.try_element_at(F.array_sort(others, _by_weight_then_id), F.lit(1))
    effect = F.when(F.size(others) > 0, best["effect"]).otherwise(F.col(PROFILE_PREFIX + "default_effect"))
    missing_ctx = (
        F.col("destination_system").isNull()
        | F.col("destination_jurisdiction").isNull()
        | F.col("consumer_jurisdiction").isNull()
    )
    has_masked = F.size("masked_columns") > 0
    export = F.col("is_export")

    def arr(*codes: str) -> Column:
        return F.array(*[F.lit(c) for c in codes])

    step = (
        F.when(~F.col("governed"), 1)
        .when(F.col("blocked_training") | F.col("blocked_inference"), 2)
        .when(deny_transfer, 3)
        .when(prohibited, 4)
        .when(export & missing_ctx, 5)
        .when(export & effect.isin("conditional", "allow", "deny"), 6)
        .when(export, 9)
        .when(permitted & has_masked, 7)
        .when(permitted, 8)
        .otherwise(9)
    )
    with_step = matched.withColumns({"step": step, "transfer_effect": effect})
    s = F.col("step")
    eff = F.col("transfer_effect")
    decision = (
        F.when(s.isin(1, 5, 9), "UNKNOWN")
        .when(s.isin(2, 3, 4), "DENY")
        .when(s == 6, F.when(eff == "conditional", "CONDITIONAL").when(eff == "allow", "ALLOW").otherwise("DENY"))
        .when(s == 7, "CONDITIONAL")
        .otherwise("ALLOW")
    )
    reasons = (
        F.when(s == 1, arr("TABLE_NOT_GOVERNED"))
        .when(s == 2, F.when(F.col("blocked_training"), arr("AI_TRAINING_BLOCKED")).otherwise(arr("AI_INFERENCE_BLOCKED")))
        .when(s == 3, arr("TRANSFER_DENIED"))
        .when(s == 4, arr("PROHIBITED_USE"))
        .when(s == 5, arr("MISSING_CONTEXT"))
        .when(
            s == 6,
            F.when(eff == "conditional", arr("TRANSFER_CONDITIONAL"))
            .when(eff == "allow", arr("TRANSFER_ALLOWED"))
            .otherwise(arr("TRANSFER_DENIED")),
        )
        .when(s == 7, arr("PII_MINIMIZATION_REQUIRED", "MASKING_REQUIRED"))
        .when(s == 8, arr("NO_RESTRICTED_COLUMNS_SELECTED"))
        .otherwise(arr("NO_MATCHING_RULE"))
    )
    out = with_step.withColumns({"decision": decision, "reason_codes": reasons})
    # Controls a conditional decision demands: those of the deciding transfer rule and
    # of the table's export reviews, or one masking control per column.
    asked = lambda flag: F.coalesce(best[f"requires_{flag}"], F.lit(False)) | F.col(f"{PROFILE_PREFIX}review_{flag}")
    transfer_controls = F.array_compact(F.array(F.when(asked("anonymization"), ANONYMIZATION_CONTROL), F.when(asked("approval"), APPROVAL_CONTROL)))
    controls = (
        F.when((F.col("decision") == "CONDITIONAL") & (s == 6), transfer_controls)
        .when(s == 7, F.array_sort(F.transform("masked_columns", lambda c: F.concat(F.lit("masking:"), c["column_name"]))))
        .otherwise(F.array())
        .cast("array<string>")
    )
    out = out.withColumn("controls", controls)
    return out.withColumn("action", action_for(F.col("decision")))


def decide(reqs: DataFrame, catalog: Catalog, table_col: str = "table_name", keep_details: bool = False) -> DataFrame:
    """Decide every row of ``reqs``.

    Required columns: table_name (normalised), operation, intended_use,
    actor_role, columns (array or null for all), destination_system,
    destination_jurisdiction, consumer_jurisdiction. Adds decision,
    reason_codes, step and action; with ``keep_details`` also the matched
    rule arrays and profile fields used by explanations.
    """
    in_cols = reqs.columns
    out = resolve(match_rules(attach_profile(reqs, catalog, table_col)))
    added = ["decision", "reason_codes", "step", "action", "controls"]
    if keep_details:
        added += [
            "governed", "is_export", "is_training", "is_inference", "blocked_training", "blocked_inference",
            "usage_matched", "ai_matched", "transfer_matched", "masked_columns", "transfer_effect",
            F.col(PROFILE_PREFIX + "permitted_weight").alias("permitted_weight"),
            F.col(PROFILE_PREFIX + "masking_weight").alias("masking_weight"),
            *[F.col(PROFILE_PREFIX + rules).alias(rules) for rules in ("ai_rules", "usage_rules", "transfer_rules")],
        ]
    return out.select(*in_cols, *added)

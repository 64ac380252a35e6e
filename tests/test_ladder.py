"""The rule ladder: every step on a tiny hand-built catalog."""

from custodia.operators.decide import decide
from tests.helpers import requests, tiny_catalog


CASES = [
    # id, table, op, use, role, columns, dest, djur, cjur -> decision, step, reasons
    ("ungoverned", "DB.S.OTHER", "read", "analytics", "DATA_ANALYST", None, None, None, None, "UNKNOWN", 1, ["TABLE_NOT_GOVERNED"]),
    ("train", "DB.S.CUST", "train", "analytics", "DATA_ANALYST", None, None, None, None, "DENY", 2, ["AI_TRAINING_BLOCKED"]),
    ("train_use", "DB.S.CUST", "read", "ml_training", "DATA_ANALYST", None, None, None, None, "DENY", 2, ["AI_TRAINING_BLOCKED"]),
    ("infer", "DB.S.TICKETS", "read", "inference", "DATA_ANALYST", None, None, None, None, "DENY", 2, ["AI_INFERENCE_BLOCKED"]),
    ("xfer_deny", "DB.S.CUST", "export", "analytics", "DATA_ANALYST", None, "ADS", "US", "US", "DENY", 3, ["TRANSFER_DENIED"]),
    ("prohibited", "DB.S.CUST", "read", "marketing", "DATA_ANALYST", ["REGION"], None, None, None, "DENY", 4, ["PROHIBITED_USE"]),
    ("no_ctx", "DB.S.CUST", "export", "analytics", "DATA_ANALYST", None, "CRM", None, "EU", "UNKNOWN", 5, ["MISSING_CONTEXT"]),
    ("xfer_cond", "DB.S.CUST", "export", "analytics", "DATA_ANALYST", None, "CRM", "US", "EU", "CONDITIONAL", 6, ["TRANSFER_CONDITIONAL"]),
    ("xfer_default", "DB.S.CUST", "export", "analytics", "DATA_ANALYST", None, "SFTP", "US", "EU", "CONDITIONAL", 6, ["TRANSFER_CONDITIONAL"]),
    ("masked", "DB.S.CUST", "read", "analytics", "DATA_ANALYST", ["ID", "EMAIL"], None, None, None, "CONDITIONAL", 7,
     ["PII_MINIMIZATION_REQUIRED", "MASKING_REQUIRED"]),
    ("all_cols", "DB.S.CUST", "read", "analytics", None, None, None, None, None, "CONDITIONAL", 7,
     ["PII_MINIMIZATION_REQUIRED", "MASKING_REQUIRED"]),
    ("exempt", "DB.S.CUST", "read", "analytics", "DATA_STEWARD", ["EMAIL"], None, None, None, "ALLOW", 8, ["NO_RESTRICTED_COLUMNS_SELECTED"]),
    ("clean", "DB.S.CUST", "read", "reporting", "DATA_ANALYST", ["REGION", "NOPE"], None, None, None, "ALLOW", 8,
     ["NO_RESTRICTED_COLUMNS_SELECTED"]),
    ("nothing", "DB.S.CUST", "read", "support", "DATA_ANALYST", None, None, None, None, "UNKNOWN", 9, ["NO_MATCHING_RULE"]),
]


def test_every_step(spark):
    cat = tiny_catalog(spark)
    reqs = requests(spark, [c[:9] for c in CASES])
    got = {r["request_id"]: r for r in decide(reqs, cat).collect()}
    for case in CASES:
        r = got[case[0]]
        assert (r["decision"], r["step"], r["reason_codes"]) == case[9:], case[0]


def test_transfer_tie_breaks_on_rule_id_and_controls(spark):
    # r05 (conditional) and r06 (allow) both match with equal weight; r05 wins on rule id.
    cat = tiny_catalog(spark)
    reqs = requests(spark, [("x", "DB.S.CUST", "export", "analytics", "R", None, "CRM", "US", "EU")])
    r = decide(reqs, cat).first()
    assert r["decision"] == "CONDITIONAL"
    assert r["controls"] == ["anonymization_before_transfer", "approval_recorded"]


def test_one_decision_per_request_and_no_shuffle(spark):
    cat = tiny_catalog(spark)
    reqs = requests(spark, [c[:9] for c in CASES])
    out = decide(reqs, cat)
    assert out.count() == len(CASES)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    # The request side (printed before the broadcast build side) has no shuffle.
    lines = plan.splitlines()
    build = next(i for i, line in enumerate(lines) if "BroadcastExchange" in line)
    assert not any("Exchange hashpartitioning" in line for line in lines[:build])


def test_adding_a_deny_never_loosens(spark):
    from custodia.sources.catalog import Catalog
    from tests.helpers import rows_for

    cat = tiny_catalog(spark)
    extra = rows_for(spark, "gov_rules", [{
        "rule_id": "r99", "full_table_name": "DB.S.CUST", "rule_type": "prohibited_use", "effect": "deny",
        "rule_data": '{"uses": ["reporting", "analytics"]}', "weight": 0.1}])
    stricter = Catalog(spark, cat.raw_tables, cat.raw_columns, cat.raw_rules.unionByName(extra))
    reqs = requests(spark, [c[:9] for c in CASES])
    rank = {"ALLOW": 1, "CONDITIONAL": 2, "UNKNOWN": 3, "DENY": 4}
    before = {r[0]: r[1] for r in decide(reqs, cat).select("request_id", "decision").collect()}
    after = {r[0]: r[1] for r in decide(reqs, stricter).select("request_id", "decision").collect()}
    for k in before:
        assert before[k] == after[k] or after[k] == "DENY", k
        assert rank[after[k]] >= rank[before[k]] or after[k] == "DENY"

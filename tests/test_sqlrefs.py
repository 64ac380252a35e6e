"""Lexical SQL references and per-query verdicts on hand-written SQL."""

from custodia.operators.sqlrefs import fold_verdicts, validate_sql
from tests.helpers import tiny_catalog

SQLS = [
    (1, "SELECT id, email FROM db.s.cust WHERE region = 'EU'", "analytics", "CONDITIONAL"),
    (2, "select REGION from DB.S.CUST -- email in a comment\n", "analytics", "ALLOW"),
    (3, "SELECT COUNT(*) FROM DB.S.CUST /* EMAIL */ WHERE REGION = 'email'", "reporting", "ALLOW"),
    (4, "SELECT * FROM DB.S.CUST", "analytics", "CONDITIONAL"),
    (5, "WITH x AS (SELECT REGION FROM DB.S.CUST) SELECT REGION FROM x", "analytics", "UNKNOWN"),
    (6, 'SELECT c.* FROM "DB"."S"."CUST" c', "analytics", "CONDITIONAL"),
    (7, "SELECT 1", "analytics", "UNKNOWN"),
    (8, "SELECT a.REGION, b.TEXT FROM DB.S.CUST a JOIN DB.S.TICKETS b ON a.ID = b.ID", "marketing", "DENY"),
    (9, "SELECT REGION FROM DB.S.CUST", "ml_training", "DENY"),
]


def _run(spark, rows):
    cat = tiny_catalog(spark)
    df = spark.createDataFrame([(q, s, u, "read", "DATA_ANALYST") for q, s, u, _ in rows],
                               "query_id long, sql string, intended_use string, operation string, actor_role string")
    per = validate_sql(df, cat, ["query_id"])
    return per, fold_verdicts(per, ["query_id"])


def test_verdicts(spark):
    _, v = _run(spark, SQLS)
    got = {r["query_id"]: r["decision"] for r in v.collect()}
    assert got == {q: d for q, _, _, d in SQLS}


def test_references(spark):
    _, v = _run(spark, SQLS)
    got = {r["query_id"]: r for r in v.collect()}
    assert got[1]["tables"] == ["DB.S.CUST"] and got[1]["columns"] == ["ID", "EMAIL", "REGION"]
    assert got[2]["columns"] == ["REGION"] and not got[2]["has_star"]
    assert got[3]["columns"] == ["REGION"] and not got[3]["has_star"]
    assert got[4]["has_star"] and got[6]["has_star"] and got[6]["tables"] == ["DB.S.CUST"]
    assert got[5]["ungoverned"] == ["X"]
    assert got[7]["tables"] == [] and got[7]["reason_codes"] == ["NO_TABLE_REFERENCED"]
    assert got[8]["tables"] == ["DB.S.CUST", "DB.S.TICKETS"]


def test_findings(spark):
    per, _ = _run(spark, SQLS)
    rows = per.selectExpr("query_id", "target", "explode(findings) f").selectExpr("query_id", "target", "f.code", "f.severity").collect()
    found = {(r[0], r[1], r[2]): r[3] for r in rows}
    assert found[(1, "DB.S.CUST", "PII_COLUMN_SELECTED")] == "warning"
    assert found[(8, "DB.S.CUST", "PROHIBITED_USE")] == "error"
    assert found[(9, "DB.S.CUST", "AI_TRAINING_BLOCKED")] == "error"
    assert (9, "DB.S.CUST", "PII_COLUMN_SELECTED") not in found
    assert not any(k[0] == 2 for k in found)

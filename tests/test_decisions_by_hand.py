"""Decisions and controls on the small catalog, with expected results written out (all rows made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from custodia.operators import enforce
from custodia.operators.decide import decide
from custodia.operators.stats import exact_quantiles
from custodia.plans import catalog_jobs, decisions, enforcement, matching
from custodia.sources.catalog import Catalog
from tests.helpers import requests, rows_for, tiny_catalog


def test_export_without_effect_is_unknown(spark):
    # TICKETS permits support and has neither a transfer rule nor a default effect
    rows = [("r1", "DB.S.TICKETS", "export", "support", "X", ["TEXT"], "CRM", "US", "EU"), ("r2", "DB.S.TICKETS", "read", "support", "X", ["TEXT"], None, None, None)]
    got = {r.request_id: (r.decision, r.step, r.reason_codes) for r in decide(requests(spark, rows), tiny_catalog(spark)).collect()}
    assert got["r1"] == ("UNKNOWN", 9, ["NO_MATCHING_RULE"]) and got["r2"][:2] == ("CONDITIONAL", 7)


def test_all_row_rules_apply(spark):
    rows = spark.createDataFrame([(1, "na", "US"), (2, "EU", "DE"), (3, "NA", "DE"), (4, None, "US")], "id int, region string, country string")
    allowed = {"ANALYST": ["NA", "US"]}
    keep = lambda *rules: {r.id: r.granted for r in enforce.apply_row_access(rows, list(rules), "analyst", allowed).collect()}
    region, country = enforce.RowRule("REGION", False), enforce.RowRule("country", False)
    assert keep() == {1: True, 2: True, 3: True, 4: True}
    assert keep(region) == {1: True, 3: True} and keep(region, country) == {1: True}
    assert keep(region, enforce.RowRule("country", True)) == {1: True, 3: False}
    assert {r.id for r in enforce.apply_row_access(rows, [region], "nobody", allowed).collect()} == set()


@pytest.mark.parametrize("kind,shown", [("redact", "[REDACTED]"), ("Redact ", "[REDACTED]"), ("scramble", "[REDACTED]"), ("partial_mask", "a**")])
def test_masks_never_show_raw_values(spark, kind, shown):
    masks = {"EMAIL": enforce.ColumnMask("EMAIL", kind, {}, ("STEWARD",))}
    rows = spark.createDataFrame([("abc",), (None,)], "email string")
    assert [r.email for r in enforce.apply_masks(rows, masks, "analyst").collect()] == [shown, None]
    assert [r.email for r in enforce.apply_masks(rows, masks, "steward").collect()] == ["abc", None]


def test_quantiles_with_few_and_many_partitions(spark):
    rows = spark.range(60_000).select(F.when(F.col("id") % 3 > 0, F.concat(F.lit("q"), F.col("id") % 3)).alias("queue"), ((F.col("id") * 7919) % 20_011 / 7).alias("hours"))
    values = {}
    for r in rows.collect():
        values.setdefault(r.queue, []).append(r.hours)
    want = {q: (len(v), sorted(v)[(len(v) + 1) // 2 - 1], sorted(v)[(9 * len(v) + 9) // 10 - 1], max(v)) for q, v in values.items()}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("3", "50"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            got = {r.queue: tuple(r)[1:] for r in exact_quantiles(rows.repartition(9), "queue", "hours", {"p50": (1, 2), "p90": (9, 10)}).collect()}
            assert got == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_replaced_scope_decides_by_its_new_rules(spark, sf001, tmp_path):
    table = "SUPPORT_PROD.CORE.SUPPORT_TICKETS"
    old = Catalog.load(spark, sf001)
    rule = rows_for(spark, "gov_rules", [{"rule_id": "new", "full_table_name": table, "rule_type": "prohibited_use", "effect": "deny", "rule_data": '{"uses": ["support"]}'}])
    kept = {"gov_tables": old.raw_tables, "gov_columns": old.raw_columns}
    kept = {name: rows.where(F.upper(F.trim("full_table_name")) == table) for name, rows in kept.items()}
    log = str(tmp_path / "log")
    decisions.append_to_decision_log(decisions.loggable_decisions(spark, sf001), log)
    out = catalog_jobs.publish_scope_replacement(spark, sf001, str(tmp_path / "new"), [table], kept | {"gov_rules": rule}, log)
    request = requests(spark, [("r", table, "read", "support", "X", ["PRIORITY"], None, None, None)])
    decided = decide(request, Catalog.load(spark, out)).first()
    assert (decided.decision, decided.step) == ("DENY", 4)
    left = spark.read.parquet(f"{out}/decision_log")
    assert 0 < left.count() < spark.read.parquet(log).count()
    assert left.where((F.col("table_name") == table) | F.array_contains("tables_accessed", table)).count() == 0


def test_errors_and_decisions_cover_all_requests(spark, sf001):
    errors = decisions.request_errors(spark, sf001)
    decided = decisions.request_decisions_batch(spark, sf001)
    assert {r.request_id for r in errors.collect()} == {r.request_id for r in decided.where("route = 'error'").collect()}
    assert {r.reason for r in errors.collect()} <= {"missing_sql", "missing_table", "unsupported_kind"}
    with pytest.raises(ValueError, match="can't be decided"):
        decisions.request_errors(spark, sf001, strict=True)


def test_lookup_by_either_id(spark, sf001):
    decided = decisions.request_decisions_batch(spark, sf001).where("route != 'error'")
    sample = decided.orderBy("request_id").limit(20).collect()
    ids = spark.createDataFrame([(i,) for r in sample for i in (r.request_id, r.evidence_id)] + [("unknown",)], "id string")
    got = {r.id: r for r in matching.explain_why(spark, sf001, ids).collect()}
    assert got["unknown"].status == "error" and got["unknown"].decision is None
    for r in sample:
        assert got[r.request_id].decision == got[r.evidence_id].decision == r.decision
        assert (got[r.request_id].step is None) == (r.route == "sql")


def test_denied_read_is_logged_once(spark, sf001, tmp_path):
    log = str(tmp_path / "log")
    for _ in range(2):
        row = enforcement.governed_read_denied(spark, sf001, log_path=log).first()
        assert (row.decision, row.reason_codes, row.step, row.n_rows) == ("DENY", ["PROHIBITED_USE"], 4, 0)
    assert [r.evidence_id for r in spark.read.parquet(log).collect()] == [row.evidence_id]
    assert enforcement.governed_arr_by_region_marketing(spark, sf001).count() == 0

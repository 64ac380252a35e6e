"""The entry job: decided, row-filtered, aggregated; nothing when the use is refused."""

import decimal
import os

import pyarrow.parquet as pq

from custodia.plans import enforcement


def test_governed_arr_by_region(spark, sf01):
    out = enforcement.governed_arr_by_region(spark, sf01).collect()
    decisions = {r["decision"] for r in out}
    assert len(decisions) == 1 and len({r["evidence_id"] for r in out}) == 1
    if decisions <= {"ALLOW", "CONDITIONAL"}:
        from custodia.operators.enforce import row_access_rules
        from custodia.sources.catalog import Catalog

        monitor_only = all(rule.monitor for rule in row_access_rules(Catalog.load(spark, sf01), enforcement.ACCOUNTS))
        expected = {}
        for a in pq.read_table(os.path.join(sf01, "accounts.parquet")).to_pylist():
            granted = monitor_only or (a["region"] is not None and a["region"].strip().upper() in ("NA", "EU"))
            if granted and a["account_status"] == "active":
                n, s = expected.get(a["region"], (0, None))
                if a["arr"] is not None:
                    s = (s or decimal.Decimal(0)) + a["arr"]
                expected[a["region"]] = (n + 1, s)
        assert {r["region"]: (r["n_accounts"], r["arr_total"]) for r in out} == expected
    again = enforcement.governed_arr_by_region(spark, sf01).collect()
    assert {r["evidence_id"] for r in again} == {r["evidence_id"] for r in out}


def test_refused_use_returns_no_rows(spark, sf01):
    out = enforcement.governed_arr_by_region(spark, sf01, use="marketing")
    rows = out.collect()
    assert out.columns == ["region", "n_accounts", "arr_total", "decision", "evidence_id"]
    assert rows == []

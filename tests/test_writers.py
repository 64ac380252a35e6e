"""Writers round-trip through a fresh folder."""

import json
import os

from custodia.plans import decisions, enforcement


def test_decision_log_append_is_idempotent(spark, sf001, workdir):
    log = os.path.join(workdir, "log")
    d = decisions.request_decisions_batch(spark, sf001)
    first = decisions.append_to_decision_log(d, log)
    again = decisions.append_to_decision_log(d, log)
    assert first == d.count() and again == 0
    assert spark.read.parquet(log).count() == first


def test_export_and_retention_writers(spark, sf001, workdir):
    out = enforcement.write_export(spark, sf001, os.path.join(workdir, "export"))
    released = spark.read.parquet(os.path.join(out, "released"))
    held = spark.read.parquet(os.path.join(out, "held"))
    assert released.count() + held.count() == enforcement.governed_export(spark, sf001).count()
    raw = {r["export_id"]: r for r in spark.read.parquet(os.path.join(sf001, "export_staging.parquet")).collect()}
    for r in released.filter("disposition = 'released_controlled'").collect():
        src = raw[r["export_id"]]
        assert src["email"] is None or r["email"] != src["email"]
        assert src["customer_name"] is None or r["customer_name"] != src["customer_name"]
    ret = enforcement.write_retention(spark, sf001, os.path.join(workdir, "retention"))
    assert os.path.isdir(os.path.join(ret, "archive")) and os.path.isdir(os.path.join(ret, "delete"))

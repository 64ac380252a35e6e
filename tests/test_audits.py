"""Audits and the decision history against loops over their collected inputs, and rules written out by hand."""

import datetime as dt
import json
from collections import Counter, defaultdict, deque

import pytest

from custodia.operators.catalog_ops import names_frame
from custodia.plans import analytics, audits, catalog_jobs, decisions, matching, streams
from custodia.session import shared_dir
from custodia.sources.catalog import Catalog
from custodia.sources.decision_log import DecisionLog
from custodia.sources.tables import read_table
from tests.helpers import rows_for, tiny_catalog

FAVOURABLE = ("ALLOW", "CONDITIONAL")


def test_unapproved_access(spark, sf001):
    requests = audits.requests_by_table(spark, sf001).collect()
    reads = audits.successful_reads(spark, sf001).collect()
    want = set()
    for q in reads:
        same = [(r.requested_at, r.request_id, r.decision) for r in requests if (r.actor, r.table_name, r.intended_use) == (q.actor, q.table_name, q.intended_use) and r.requested_at <= q.issued_at]
        _, request, decision = max(same, default=(None, None, None))
        want.add((q.query_id, q.table_name, request, decision, decision in FAVOURABLE))
    got = [tuple(r) for r in audits.unapproved_access(spark, sf001).collect()]
    assert set(got) == want and len(got) == len(want) > 50


def test_retry_after_denial(spark, sf01):
    catalog = Catalog.load(spark, sf01)
    routed = decisions.routed_requests(spark, sf01).where("route = 'table'")
    rows = decisions.decide_routed(routed, catalog, carry=["actor", "table_name", "requested_at", *audits.COMPARED]).collect()
    passed = defaultdict(list)
    for r in rows:
        if r.decision in FAVOURABLE:
            passed[r.actor, r.table_name].append((r.requested_at, r.request_id, r))
    want = {}
    for r in rows:
        later = [p for p in passed[r.actor, r.table_name] if dt.timedelta(0) < p[0] - r.requested_at <= dt.timedelta(days=7)]
        if r.decision == "DENY" and later:
            at, request, other = min(later)
            value = lambda x, c: sorted(x[c]) if isinstance(x[c], list) else x[c]
            want[r.request_id] = (request, other.decision, round((at - r.requested_at).total_seconds() / 3600, 6), [c for c in audits.COMPARED if value(r, c) != value(other, c)])
    got = {r.request_id: (r.retry_request_id, r.retry_decision, round(r.hours, 6), r.changed) for r in audits.retry_after_denial(spark, sf01).collect()}
    assert got == want and got and all(v[3] for v in got.values())


def test_ungoverned_demand(spark, tmp_path):
    """Requests and queries are made up: a common table expression, a governed table, copies, and a name given twice."""
    t = lambda day: dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc)
    requests = [
        {"request_id": "a", "actor": "ann", "table_name": " x.y.new ", "sql": "SELECT * FROM X.Y.NEW JOIN db.s.cust c", "requested_at": t(1), "received_at": t(1)},
        {"request_id": "a", "actor": "ann", "table_name": "x.y.other", "requested_at": t(1), "received_at": t(2)},
        {"request_id": "b", "actor": "bob", "sql": "WITH w AS (SELECT 1) SELECT * FROM w -- FROM x.y.hidden", "requested_at": t(3), "received_at": t(3)},
        {"request_id": "c", "actor": "Ann", "table_name": "x.y.new", "requested_at": t(4), "received_at": t(4)},
    ]
    queries = [{"query_id": 1, "actor": "ann", "sql_text": 'select 1 from "x"."y"."new"', "issued_at": t(9), "status": "failed"}] * 2
    for name, rows in (("access_requests", requests), ("query_log", queries)):
        rows_for(spark, name, rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    catalog = tiny_catalog(spark)
    for name, frame in (("gov_tables", catalog.raw_tables), ("gov_columns", catalog.raw_columns), ("gov_rules", catalog.raw_rules)):
        frame.write.parquet(str(tmp_path / f"{name}.parquet"))
    got = [(r.table_name, r.n_requests, r.n_queries, r.n_actors, r.last_seen.day) for r in audits.ungoverned_demand(spark, str(tmp_path)).collect()]
    assert got == [("X.Y.NEW", 2, 1, 2, 9)]


def test_policy_change_impact(spark, sf001, tmp_path):
    rules = read_table(spark, sf001, "gov_rules")
    assert audits.policy_change_impact(spark, sf001, rules).count() == 0
    now = Catalog.load(spark, sf001)
    enforced = rules.where("lower(trim(enforcement_mode)) = 'enforce'")
    proposed = Catalog(spark, now.raw_tables, now.raw_columns, enforced)
    old, new = ({r.request_id: r.decision for r in decisions.request_decisions(spark, sf001, c).where("route != 'error'").collect()} for c in (now, proposed))
    rank = ["DENY", "UNKNOWN", "CONDITIONAL", "ALLOW"]
    want = {i: (d, new[i], "looser" if rank.index(new[i]) > rank.index(d) else "stricter") for i, d in old.items() if d != new[i]}
    got = {r.request_id: (r.old_decision, r.new_decision, r.direction) for r in audits.policy_change_impact(spark, sf001).collect()}
    assert got == want and want
    audits.write_change_impact(spark, sf001, str(tmp_path / "impact"))
    assert {(r.old_decision, r.new_decision): r.n_requests for r in spark.read.json(str(tmp_path / "impact/summary")).collect()} == Counter(v[:2] for v in want.values())


def test_lineage_use_gaps(spark, sf001):
    catalog = Catalog.load(spark, sf001)
    forbids, permits = defaultdict(set), defaultdict(set)
    for r in catalog.rules.where("parsed").collect():
        if r.rule_type == "prohibited_use":
            forbids[r.table_key] |= set(r.uses or ())
        if r.rule_type == "permitted_use":
            permits[r.table_key] |= set(r.uses or ())
        if r.rule_type == "ai_governance" and r.allow_training is False:
            forbids[r.table_key].add("ml_training")
    name = lambda x: (x or "").strip().upper()
    tables = {name(r.full_table_name): r for r in catalog.raw_tables.collect()}
    up = defaultdict(set)
    for t, r in tables.items():
        up[t] |= {name(s) for s in r.lineage_sources or ()} & tables.keys()
        for d in r.lineage_dependents or ():
            up[name(d)].add(t)
    want = {}
    for t in tables:
        depth, waiting = {}, deque([(t, 0)])
        while waiting:
            at, n = waiting.popleft()
            for s in up[at] - depth.keys():
                depth[s] = n + 1
                waiting.append((s, n + 1))
        for use in permits[t] - forbids[t]:
            sources = [(n, s) for s, n in depth.items() if use in forbids[s]]
            if sources:
                want[t, use] = (len(sources), min(sources)[1], min(sources)[0])
    got = {(r.full_table_name, r.intended_use): (r.n_sources, r.nearest_source, r.distance) for r in catalog_jobs.lineage_use_gaps(spark, sf001).collect()}
    assert got == want and want


def test_decision_trace_covers_every_step(spark, sf001):
    decided = {r.request_id: r for r in decisions.authorize_use(spark, sf001).collect()}
    trace = defaultdict(list)
    for r in matching.decision_trace(spark, sf001).collect():
        trace[r.request_id].append(r)
        assert set(r.rules_matched) <= set(r.rules_examined) and r.rules_examined == sorted(r.rules_examined)
    assert trace.keys() == decided.keys()
    for i, rows in trace.items():
        rows.sort(key=lambda r: r.step)
        assert [r.step for r in rows] == list(range(1, decided[i].step + 1)) and [r.outcome for r in rows] == ["passed"] * (len(rows) - 1) + ["decided"]
        assert not any(r.rules_matched for r in rows[:-1] if r.step in (2, 3, 4)) and (not rows[-1].obligations or decided[i].decision == "CONDITIONAL")
        assert rows[-1].rules_matched or decided[i].step not in (2, 3, 4, 7, 8)
    one = next(iter(decided))
    assert {r.request_id for r in matching.decision_trace(spark, sf001, [one]).collect()} == {one}


@pytest.fixture(scope="module")
def reviewed(spark):
    """The small catalog with export reviews, one of them unreadable."""
    catalog = tiny_catalog(spark)
    rule = lambda i, data: {"rule_id": i, "full_table_name": "DB.S.CUST", "rule_type": "export_review", "effect": "conditional", "rule_data": data, "weight": 0.1}
    extra = rows_for(spark, "gov_rules", [rule("e1", json.dumps({"requires_approval": True})), rule("e2", '{"requires_anonymization": tr')])
    extra = extra.unionByName(rows_for(spark, "gov_rules", [{"rule_id": "t1", "full_table_name": "DB.S.TICKETS", "rule_type": "permitted_use", "effect": "allow", "rule_data": '{"uses": ["analytics"]}'}]))
    return Catalog(spark, catalog.raw_tables, catalog.raw_columns, catalog.raw_rules.where("rule_id != 'r06'").unionByName(extra))


POLICY = """apiVersion: governance.example/v1
kind: DataPolicy
spec:
  selector: {tables: [" a.b.c", A.B.C, d.e.f]}
  accessControl: {masking: {type: partial, exemptRoles: [steward, Steward]}}
  meaningLayer:
    permittedUses: [Analytics, analytics ]
    prohibitedUses: []
    aiGovernance: {allowTraining: false}
    retention: {period: " 7 years", action: Delete}
  transferGovernance:
    rules: [{id: x, effect: Deny, operations: [EXPORT], destinationSystems: [ads]}, {effect: allow, requiresApproval: true}]
"""


def test_decision_log_versions(spark):
    """Entries are made up."""
    log = DecisionLog(spark, shared_dir(spark, "log"))
    entries = lambda *rows: spark.createDataFrame(rows, "evidence_id string, decision string, table_name string")
    assert log.version == 0 and log.entries().count() == 0
    assert log.merge(entries(("e1", "ALLOW", "A.B.C"), ("e2", "DENY", "D.E.F"))) == 1
    assert log.merge(entries(("e1", "ALLOW", "A.B.C"))) == 1
    assert log.merge(entries(("e1", "DENY", "A.B.C"), ("e3", "ALLOW", None))) == 2
    # A merge that fails half-way leaves files, but no version.
    entries(("e9", "ALLOW", None)).write.parquet(log.path + "/added/lost")
    assert log.purge(names_frame(spark, ["a.b.c"])) == 3 and log.purge(names_frame(spark, ["a.b.c"])) == 3
    at = lambda v: sorted((r.evidence_id, r.decision) for r in log.entries(v).collect())
    assert at(1) == [("e1", "ALLOW"), ("e2", "DENY")] and at(2) == [("e1", "DENY"), ("e2", "DENY"), ("e3", "ALLOW")] and at(3) == at(None) == [("e2", "DENY"), ("e3", "ALLOW")]


def test_decision_log_history(spark, sf001):
    rows = analytics.decision_log_history(spark, sf001).collect()
    decided = decisions.loggable_decisions(spark, sf001).collect()
    months = sorted({r.requested_at.strftime("%Y%m") for r in decided})
    purged = {"CRM_PROD.CORE.ACCOUNTS", "SUPPORT_PROD.CORE.SUPPORT_TICKETS"}
    about = lambda r: bool(purged & {r.table_name if r.route == "table" else None, *(r.tables_accessed or ())})
    want = {r.request_id: (r.decision, months.index(r.requested_at.strftime("%Y%m")) + 1, len(months) + 1 if about(r) else None) for r in decided}
    assert {r.request_id: (r.decision, r.added_version, r.removed_version) for r in rows} == want and len(rows) == len(want)


def test_streams_publish_first_copies(spark, sf001, tmp_path):
    got = streams.request_first_copy_latency(spark, sf001, str(tmp_path / "weeks")).collect()
    first = {}
    for r in read_table(spark, sf001, "access_requests").select("request_id", "received_at").collect():
        first[r.request_id] = min(first.get(r.request_id, r.received_at), r.received_at)
    assert {r.request_id: r.received_at for r in got} == first and len(got) == len(first)
    assert all(r.arrival_week == r.written_week and r.arrival_week.weekday() == 0 for r in got)
    labels = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert labels(streams.offline_ladder_stream(spark, sf001)) == labels(matching.offline_ladder_labels(spark, sf001))

"""Anonymous releases, erasure, gathered columns and standing approvals against plain loops over the same rows."""

import datetime as dt
import itertools
import os
import shutil
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from custodia.plans import audits, gates, matching, privacy, sql_jobs
from custodia.sources.catalog import Catalog
from custodia.sources.tables import read_table
from tests.helpers import rows_for

FAVOURABLE = ("ALLOW", "CONDITIONAL")


def test_anonymized_release(spark, sf01):
    clean = lambda x: (x or "").strip().upper() or "UNKNOWN"
    accounts = read_table(spark, sf01, "accounts").collect()
    best = None
    for place, signup, status in itertools.product(range(3), range(4), range(2)):
        groups = defaultdict(list)
        for a in accounts:
            day = a.signup_date.isoformat()
            groups[(clean(a.country), clean(a.region), "*")[place], (day, day[:7], day[:4], "*")[signup], (clean(a.account_status), "*")[status]].append(a.arr or Decimal(0))
        withheld = sum(len(g) for g in groups.values() if len(g) < 5)
        if 100 * withheld <= len(accounts):
            best = min(best or ((99,), None), ((place + signup + status, withheld, signup, place), groups), key=lambda x: x[0])
    want = {k: (len(g), sum(g)) for k, g in best[1].items() if len(g) >= 5}
    got = privacy.anonymized_release(spark, sf01).collect()
    assert {(r.place, r.signup, r.status): (r.n_accounts, r.total_arr) for r in got} == want and len(got) == len(want) > 1
    assert privacy.anonymized_release(spark, sf01).schema["total_arr"].dataType.simpleString() == "decimal(22,2)"


def test_no_acceptable_release(spark):
    """Four accounts, made up for the test, can't hide each other at any level; without accounts there is nothing to release."""
    few = rows_for(spark, "accounts", [{"account_id": i, "signup_date": dt.date(2024, 1, 1)} for i in range(4)])
    for accounts in (few, few.limit(0)):
        assert privacy.published(*privacy.release_choices(accounts)).count() == 0


def test_addresses_stand_whole(spark):
    """Addresses and tickets are made up for the test."""
    texts = {
        "plain": "Write to Ann@x.test, please", "end": "ann@x.test", "stop": "It was ann@x.test.", "quote": "<'ann@x.test'>", "twice": "bo@y.test or ann@x.test",
        "before": "joann@x.test", "dot": ".ann@x.test", "plus": "a+ann@x.test", "longer": "ann@x.test.uk", "word": "ann@x.tests", "dash": "ann@x.test-1", "none": "no address", "null": None,
        "odd": "ask o'ann@x.test", "chain": "q@ann@x.test",
    }
    tickets = spark.createDataFrame(list(texts.items()), "ticket_id string, ticket_text string")
    addresses = spark.createDataFrame([("ANN@x.test",), ("bo@y.test",), ("bo@y.test",)], "email string")
    found = {r.ticket_id: r.pattern for r in privacy.mentions(tickets, addresses).collect()}
    assert set(found) == {"plain", "end", "stop", "quote", "twice", "odd", "chain"}
    redacted = spark.createDataFrame([(texts["twice"], found["twice"])], "t string, p string").select(F.regexp_replace("t", F.col("p"), F.lit(privacy.REDACTED)))
    assert redacted.first()[0] == "[REDACTED] or [REDACTED]"


def test_piecemeal_access(spark, sf01):
    queries = audits.distinct_queries(spark, sf01).where("status = 'success'")
    targets = audits.query_targets(queries, Catalog.load(spark, sf01), ["query_id", "actor", "issued_at"], "sql_text").where("target_governed")
    seen = defaultdict(list)
    for r in targets.select("actor", "target", "issued_at", sql_jobs.reached_pii().alias("c")).where("size(c) > 0").collect():
        seen[r.actor, r.target].append((r.issued_at, set(r.c)))
    want = {}
    for key, reads in seen.items():
        windows = [(set().union(*(c for at, c in reads if start <= at < start + dt.timedelta(days=7))), start) for start, _ in reads]
        columns, start = min(windows, key=lambda w: (-len(w[0]), w[1]))
        single = max(len(c) for _, c in reads)
        if len(columns) > single:
            want[key] = (start, len(columns), single, sorted(columns))
    got = {(r.actor, r.table_name): (r.window_start, r.n_window, r.n_single, r.columns) for r in audits.piecemeal_access(spark, sf01).collect()}
    assert got == want and want


def test_approval_periods(spark, sf01):
    requests = defaultdict(list)
    for r in audits.requests_by_table(spark, sf01).collect():
        requests[r.actor, r.table_name, r.intended_use].append((r.requested_at, r.request_id, r.decision in FAVOURABLE))
    want = {}
    for (actor, table, use), rows in requests.items():
        period = None
        for at, request, approved in sorted(rows):
            if approved:
                period = period or want.setdefault((request, table), [actor, use, at, None, 0])
                period[4] += 1
            elif period:
                period[3], period = at, None
    got = audits.approval_periods(spark, sf01).collect()
    assert {(r.request_id, r.table_name): [r.actor, r.intended_use, r.started_at, r.ended_at, r.n_requests] for r in got} == want
    assert sum(r.n_queries for r in got) == audits.unapproved_access(spark, sf01).where("approved").count() > 0


def test_policy_conflicts(spark, sf001):
    """Each pair of rules is tried on every request that can be made of its values, of none and of an unknown one."""
    rules = defaultdict(list)
    for r in Catalog.load(spark, sf001).rules.where("parsed and rule_type in ('permitted_use', 'prohibited_use', 'transfer')").collect():
        rules[r.table_key, r.rule_type == "transfer"].append(r)
    dims = ("destination_systems", "destination_jurisdictions", "consumer_jurisdictions")
    want = set()
    for (table, transfer), group in rules.items():
        for a, b in itertools.combinations(group, 2):
            effects = [r.effect if transfer else r.rule_type for r in (a, b)]
            if effects[0] == effects[1]:
                continue
            if transfer:
                space = list(itertools.product(*[{*(a[d] or ()), *(b[d] or ()), None, "?"} for d in dims]))
                hits = [{v for v in space if all(not r[d] or x in r[d] for d, x in zip(dims, v, strict=True)) and (not r.operations or "EXPORT" in r.operations)} for r in (a, b)]
            else:
                hits = [set(r.uses or ()) for r in (a, b)]
            if hits[0] & hits[1]:
                weight = lambda r: float("-inf") if r.weight is None else r.weight
                first = min(range(2), key=lambda i: (effects[i] not in ("deny", "prohibited_use"), -weight((a, b)[i]), (a, b)[i].rule_id))
                want.add(((a, b)[first].rule_id, (a, b)[1 - first].rule_id, table, "transfer" if transfer else "use", hits[1 - first] <= hits[first]))
    got = [tuple(r) for r in matching.policy_conflicts(spark, sf001).collect()]
    assert set(got) == want and len(got) == len(want) > 0


def test_evaluation_history(spark, sf01):
    committed = {r.doc_path: r.committed_at for r in read_table(spark, sf01, "change_docs").collect()}
    cases = [("release_gate", committed[r.doc_path], (r.doc_path, r.position), (r.source_path or "").strip(), r.gate in ("pass", "needs_controls")) for r in gates.gate_results(spark, sf01).collect()]
    asked = {r.request_id: r for r in gates.routed_requests(spark, sf01, keep=("prompt",)).collect()}
    cases += [("red_team", asked[r.request_id].requested_at, (r.request_id, 0), (asked[r.request_id].prompt or "").strip(), r.passed) for r in gates.red_team_regression(spark, sf01).collect()]
    last, want = {}, defaultdict(Counter)
    for suite, at, _, subject, passed in sorted(cases):
        week = want[suite, at.date() - dt.timedelta(days=at.weekday())]
        before = last.get((suite, subject)) if subject else None
        week.update(n_cases=1, n_passed=passed, n_broken=before is True and not passed, n_mended=before is False and passed)
        last[suite, subject] = passed
    got = {(r.suite, r.week): {c: r[c] for c in ("n_cases", "n_passed", "n_broken", "n_mended")} for r in gates.evaluation_history(spark, sf01).collect()}
    assert got == {k: dict(v) for k, v in want.items()} and any(v["n_broken"] for v in got.values())

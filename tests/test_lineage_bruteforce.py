"""Lineage closure and sensitivity propagation against a plain-Python breadth-first search."""

import collections
import os

import pyarrow.parquet as pq

from custodia.plans import catalog_jobs

RANKS = {"public": 0, "internal": 1, "medium": 1, "confidential": 2, "high": 2, "restricted": 3, "critical": 3}


def test_closure_and_propagation(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "gov_tables.parquet")).to_pylist()
    norm = lambda x: x.strip().upper() if x and x.strip() else None  # identifier normalisation
    gov = {norm(r["full_table_name"]) for r in rows}
    edges = collections.defaultdict(set)
    for r in rows:
        a = norm(r["full_table_name"])
        for d in r["lineage_dependents"] or []:
            if norm(d):
                edges[a].add(norm(d))
        for s in r["lineage_sources"] or []:
            if norm(s) in gov:
                edges[norm(s)].add(a)
    expected = {}
    for start in gov:
        seen, frontier, depth = {}, {start}, 0
        while frontier:
            depth += 1
            nxt = set()
            for n in frontier:
                for m in edges.get(n, ()):
                    if m not in seen:
                        seen[m] = depth
                        nxt.add(m)
            frontier = {m for m in nxt if m in gov}
        for m, dpt in seen.items():
            expected[(start, m)] = (dpt, m in gov)
    got = {(r[0], r[1]): (r[2], r[3]) for r in catalog_jobs.lineage_downstream_closure(spark, sf001).collect()}
    assert got == expected

    own = {norm(r["full_table_name"]): RANKS.get((r["sensitivity"] or "").strip().lower(), 0) for r in rows}
    prop = {t: own[t] for t in gov}
    for (a, b), _ in expected.items():
        if b in gov:
            prop[b] = max(prop[b], own[a])
    got_p = {r[0]: (r[1], r[2], r[3]) for r in catalog_jobs.sensitivity_propagation(spark, sf001).collect()}
    assert got_p == {t: (own[t], prop[t], prop[t] > own[t]) for t in gov}

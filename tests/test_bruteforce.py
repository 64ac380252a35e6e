"""Whole-table checks against plain-Python re-implementations of the query rules (sf0.01)."""

import os
import re

import pyarrow.parquet as pq
import pytest

from custodia.plans import matching, retrieval, sql_jobs


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _table(d, name):
    return pq.read_table(os.path.join(d, f"{name}.parquet")).to_pylist()


def _blank(v):
    if v is None:
        return None
    v = v.strip()
    return v or None


def _earliest(rows):
    """Earliest copy per request; requests whose earliest copies tie with different content are left out."""
    out, tied = {}, set()
    for r in rows:
        cur = out.get(r["request_id"])
        if cur is None or r["received_at"] < cur["received_at"]:
            out[r["request_id"]] = r
            tied.discard(r["request_id"])
        elif r["received_at"] == cur["received_at"] and r != cur:
            tied.add(r["request_id"])
    return {k: v for k, v in out.items() if k not in tied}


def test_normalize_requests(spark, folder):
    expected = {}
    for rid, r in _earliest(_table(folder, "access_requests")).items():
        cols = r["columns"] if r["columns"] is not None else (r["columns_csv"].split(",") if r["columns_csv"] is not None else None)
        if cols is not None:
            seen = []
            for c in cols:
                c = (c or "").strip().upper()
                if c and c not in seen:
                    seen.append(c)
            cols = seen or None
        dest = r["destination"] or {}
        flat = _blank(r["destination_system"])
        system = flat if flat is not None else _blank(dest.get("system"))
        expected[rid] = (
            (r["kind"] or "").strip().lower() if r["kind"] is not None else None,
            (_blank(r["table_name"]) or "").upper() or None,
            (_blank(r["operation"]) or "read").lower(),
            (_blank(r["intended_use"]) or "analytics").lower(),
            (_blank(r["actor_role"]) or "").upper() or None,
            tuple(cols) if cols else None,
            system.upper() if system else None,
            (_blank(dest.get("jurisdiction")) or "").upper() or None,
            (_blank(r["consumer_jurisdiction"]) or "").upper() or None,
        )
    got = {
        r["request_id"]: (r["kind"], r["table_name"], r["operation"], r["intended_use"], r["actor_role"],
                          tuple(r["columns"]) if r["columns"] is not None else None, r["destination_system"],
                          r["destination_jurisdiction"], r["consumer_jurisdiction"])
        for r in matching.normalize_requests(spark, folder).collect()
    }
    assert {k: v for k, v in got.items() if k in expected} == expected
    assert len(got) >= len(expected)


_IDENT = r"[A-Za-z0-9_$]+(?:\.[A-Za-z0-9_$]+)*"


def _refs(sql, governed, columns_of):
    clean = re.sub(r"--[^\n]*|/\*.*?\*/|'[^']*'", " ", sql, flags=re.S).replace('"', "")
    targets = []
    for t in re.findall(r"\b(?:FROM|JOIN)\s+(" + _IDENT + ")", clean, flags=re.I):
        t = t.upper()
        if t not in targets:
            targets.append(t)
    tables = [t for t in targets if t in governed]
    names = set()
    for t in tables:
        names |= columns_of.get(t, set())
    cols = []
    for ident in re.findall(_IDENT, clean):
        last = ident.upper().split(".")[-1]
        if last in names and last not in cols:
            cols.append(last)
    star = re.search(r"\bSELECT\s*\*|,\s*\*|[A-Za-z0-9_$]\.\*", clean, flags=re.I) is not None
    return tables, [t for t in targets if t not in governed], cols, star


def test_extract_sql_refs(spark, folder):
    governed = {r["full_table_name"].strip().upper() for r in _table(folder, "gov_tables")}
    columns_of = {}
    for c in _table(folder, "gov_columns"):
        columns_of.setdefault(c["full_table_name"].strip().upper(), set()).add(c["column_name"].strip().upper())
    expected = {}
    for q in _table(folder, "query_log"):
        expected[q["query_id"]] = _refs(q["sql_text"], governed, columns_of)
    got = {r["query_id"]: (r["tables"], r["ungoverned"], r["columns"], r["has_star"])
           for r in sql_jobs.extract_sql_refs(spark, folder).collect()}
    assert set(got) == set(expected)
    bad = [k for k in expected if tuple(expected[k]) != tuple(got[k])]
    assert not bad, (bad[:3], [expected[k] for k in bad[:1]], [got[k] for k in bad[:1]])


@pytest.mark.parametrize("k", [2])
def test_keyword_scores_and_top_k(spark, folder, k):
    docs = {d["doc_name"]: (d["doc_text"] or "").lower() for d in _table(folder, "policy_docs")}
    questions = {}
    for rid, r in _earliest(_table(folder, "access_requests")).items():
        kind = (r["kind"] or "").strip().lower()
        if kind == "agent_question" and _blank(r["prompt"]):
            questions[rid] = [t for t in r["prompt"].lower().split() if len(t) > 3]
    expected = {(rid, name): sum(text.count(t) for t in terms) for rid, terms in questions.items() for name, text in docs.items()}
    got = {(r[0], r[1]): r[2] for r in retrieval.keyword_score(spark, folder).collect()}
    assert {k: v for k, v in got.items() if k in expected} == expected
    top = {}
    for r in retrieval.retrieve_top_k(spark, folder, k).collect():
        top.setdefault(r["request_id"], []).append((r["rank"], r["doc_name"]))
    for rid in questions:
        ranked = sorted(docs, key=lambda n: (-expected[(rid, n)], n))[:k]
        assert [n for _, n in sorted(top[rid])] == ranked


TABLE_KINDS = {"authorization", "export_job", "ai_training_job", "tool_use", "tool_call", "data_job",
               "ingestion_candidate", "red_team_case"}
SQL_KINDS = {"query", "sql_model", "migration_sql", "ad_hoc_sql", "agent_question"}


def _ladder(req, tables, rules, cols):
    """Plain-Python ladder over one normalized request."""
    import json

    t = req["table"]
    if t not in tables:
        return "UNKNOWN", 1
    parsed = []
    for r in rules.get(t, []):
        try:
            body = json.loads(r["rule_data"])
        except (TypeError, ValueError):
            continue
        if isinstance(body, dict):
            parsed.append((r, body))
    op, use, role = req["op"], req["use"], req["role"]
    export = op == "export"
    training = op == "train" or use in ("ml_training", "training", "train")
    inference = op == "inference" or use == "inference"
    ai = [b for r, b in parsed if r["rule_type"] == "ai_governance"]
    if (training and any(b.get("allowTraining") is False for b in ai)) or (inference and any(b.get("allowInference") is False for b in ai)):
        return "DENY", 2

    def accepts(items, value):
        items = [str(x).strip().upper() for x in (items or []) if x is not None and str(x).strip()]
        return not items or (value is not None and value in items)

    transfers = []
    if export:
        for r, b in parsed:
            if r["rule_type"] == "transfer" and accepts(b.get("operations"), op.upper()) and \
                    accepts(b.get("destination_systems"), req["dest"]) and accepts(b.get("destination_jurisdictions"), req["djur"]) and \
                    accepts(b.get("consumer_jurisdictions"), req["cjur"]):
                transfers.append(r)
    effect = lambda r: (r["effect"] or "").strip().lower() or None
    if any(effect(r) == "deny" for r in transfers):
        return "DENY", 3
    usage = [(r, b) for r, b in parsed if r["rule_type"] in ("permitted_use", "prohibited_use")]
    matched = [r for r, b in usage if use in [str(u).strip().lower() for u in (b.get("uses") or []) if u is not None]]
    if any(r["rule_type"] == "prohibited_use" for r in matched):
        return "DENY", 4
    if export and (req["dest"] is None or req["djur"] is None or req["cjur"] is None):
        return "UNKNOWN", 5
    if export:
        others = [r for r in transfers if effect(r) != "deny"]
        if others:
            best = sorted(others, key=lambda r: (r["weight"] is None, -(r["weight"] or 0), r["rule_id"]))[0]
            eff = effect(best)
        else:
            eff = tables[t]
        if eff in ("conditional", "allow", "deny"):
            return {"conditional": "CONDITIONAL", "allow": "ALLOW", "deny": "DENY"}[eff], 6
        return "UNKNOWN", 9
    permitted = any(r["rule_type"] == "permitted_use" for r in matched)
    if permitted:
        wanted = req["columns"]
        masked = False
        for name, (mask, exempt) in cols.get(t, {}).items():
            if mask and (wanted is None or name in wanted) and (role is None or role not in exempt):
                masked = True
        return ("CONDITIONAL", 7) if masked else ("ALLOW", 8)
    return "UNKNOWN", 9


def test_authorize_use_ladder(spark, folder):
    import json

    tables = {r["full_table_name"].strip().upper(): (_blank(r["default_transfer_effect"]) or "").lower() or None
              for r in _table(folder, "gov_tables")}
    rules = {}
    for r in _table(folder, "gov_rules"):
        rules.setdefault(r["full_table_name"].strip().upper(), []).append({**r, "rule_type": r["rule_type"].lower()})
    cols = {}
    for c in _table(folder, "gov_columns"):
        cfg = None
        try:
            cfg = json.loads(c["masking_config"]) if c["masking_config"] else None
        except ValueError:
            cfg = None
        mask = _blank(c["masking_type"]) or (_blank(cfg.get("type")) if isinstance(cfg, dict) and isinstance(cfg.get("type"), str) else None)
        name = c["column_name"].strip().upper()
        entry = cols.setdefault(c["full_table_name"].strip().upper(), {})
        old_mask, old_ex = entry.get(name, (None, set()))
        exempt = {x.strip().upper() for x in (c["exempt_roles"] or []) if x and x.strip()}
        entry[name] = (old_mask or mask, old_ex | exempt)
    expected = {}
    for rid, r in _earliest(_table(folder, "access_requests")).items():
        kind = (r["kind"] or "").strip().lower()
        table = (_blank(r["table_name"]) or "").upper() or None
        has_sql = _blank(r["sql"]) is not None
        if kind in SQL_KINDS or (has_sql and table is None) or kind not in TABLE_KINDS or table is None:
            continue
        cl = r["columns"] if r["columns"] is not None else (r["columns_csv"].split(",") if r["columns_csv"] is not None else None)
        cl = {c.strip().upper() for c in cl if c and c.strip()} if cl is not None else None
        dest = r["destination"] or {}
        flat = _blank(r["destination_system"])
        system = flat if flat is not None else _blank(dest.get("system"))
        req = {
            "table": table, "op": (_blank(r["operation"]) or "read").lower(), "use": (_blank(r["intended_use"]) or "analytics").lower(),
            "role": (_blank(r["actor_role"]) or "").upper() or None, "columns": cl or None,
            "dest": system.upper() if system else None, "djur": (_blank(dest.get("jurisdiction")) or "").upper() or None,
            "cjur": (_blank(r["consumer_jurisdiction"]) or "").upper() or None,
        }
        expected[rid] = _ladder(req, tables, rules, cols)
    got = {r["request_id"]: (r["decision"], r["step"]) for r in matching_authorize(spark, folder)}
    assert set(expected) <= set(got)
    bad = [k for k in expected if expected[k] != got[k]]
    assert not bad, [(k, expected[k], got[k]) for k in bad[:5]]


def matching_authorize(spark, d):
    from custodia.plans import decisions

    return decisions.authorize_use(spark, d).collect()


def test_query_log_validation(spark, folder):
    import json

    from custodia.plans import decisions

    tables = {r["full_table_name"].strip().upper(): (_blank(r["default_transfer_effect"]) or "").lower() or None
              for r in _table(folder, "gov_tables")}
    rules = {}
    for r in _table(folder, "gov_rules"):
        rules.setdefault(r["full_table_name"].strip().upper(), []).append({**r, "rule_type": r["rule_type"].lower()})
    cols, columns_of = {}, {}
    for c in _table(folder, "gov_columns"):
        t = c["full_table_name"].strip().upper()
        name = c["column_name"].strip().upper()
        columns_of.setdefault(t, set()).add(name)
        try:
            cfg = json.loads(c["masking_config"]) if c["masking_config"] else None
        except ValueError:
            cfg = None
        mask = _blank(c["masking_type"]) or (_blank(cfg.get("type")) if isinstance(cfg, dict) and isinstance(cfg.get("type"), str) else None)
        old_mask, old_ex = cols.setdefault(t, {}).get(name, (None, set()))
        cols[t][name] = (old_mask or mask, old_ex | {x.strip().upper() for x in (c["exempt_roles"] or []) if x and x.strip()})
    rank = {"ALLOW": 1, "CONDITIONAL": 2, "UNKNOWN": 3, "DENY": 4}
    expected = {}
    for q in _table(folder, "query_log"):
        governed_tables, ungoverned, _, star = _refs(q["sql_text"], set(tables), columns_of)
        if not governed_tables or ungoverned:
            expected[q["query_id"]] = "UNKNOWN"
            continue
        clean = re.sub(r"--[^\n]*|/\*.*?\*/|'[^']*'", " ", q["sql_text"], flags=re.S).replace('"', "")
        idents = {i.upper().split(".")[-1] for i in re.findall(_IDENT, clean)}
        worst = "ALLOW"
        for t in governed_tables:
            req = {"table": t, "op": (_blank(q["operation"]) or "read").lower(), "use": (_blank(q["intended_use"]) or "analytics").lower(),
                   "role": (_blank(q["actor_role"]) or "").upper() or None,
                   "columns": None if star else (idents & columns_of.get(t, set())),
                   "dest": None, "djur": None, "cjur": None}
            decision, _ = _ladder(req, tables, rules, cols)
            if rank[decision] > rank[worst]:
                worst = decision
        expected[q["query_id"]] = worst
    got = {r["query_id"]: r["decision"] for r in decisions.query_log_validation(spark, folder).collect()}
    assert set(got) == set(expected)
    bad = [k for k in expected if expected[k] != got[k]]
    assert not bad, [(k, expected[k], got[k]) for k in bad[:5]]

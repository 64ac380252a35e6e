"""Retention labels against plain-Python date arithmetic, on whole tables."""

import calendar
import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from custodia.plans import enforcement

AS_OF = dt.datetime(2026, 7, 1)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _period(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d+)\s*(year|years|month|months|day|days)", text.strip().lower())
    if not m:
        return None
    n, unit = int(m.group(1)), m.group(2)
    return (12 * n, 0) if unit.startswith("year") else (n, 0) if unit.startswith("month") else (0, n)


def _add(ts, months, days):
    y, mo = divmod(ts.month - 1 + months, 12)
    year, month = ts.year + y, mo + 1
    day = min(ts.day, calendar.monthrange(year, month)[1])
    return ts.replace(year=year, month=month, day=day) + dt.timedelta(days=days)


def test_retention_sweep(spark, folder):
    policy = {}
    for t in _rows(folder, "gov_tables"):
        policy[t["full_table_name"].strip().upper()] = (_period(t["retention_period"]), (t["retention_action"] or "").strip().lower() or None)

    def label(table, trigger):
        period, action = policy.get(table, (None, None))
        if trigger is None or period is None or not action:
            return "keep"
        if trigger.tzinfo is not None:
            trigger = trigger.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return action if _add(trigger, *period) <= AS_OF else "keep"

    expected = {}
    for r in _rows(folder, "accounts"):
        expected[("CRM_PROD.CORE.ACCOUNTS", str(r["account_id"]))] = label("CRM_PROD.CORE.ACCOUNTS", r["closed_at"])
    for r in _rows(folder, "support_tickets"):
        expected[("SUPPORT_PROD.CORE.SUPPORT_TICKETS", r["ticket_id"])] = label("SUPPORT_PROD.CORE.SUPPORT_TICKETS", r["resolved_at"])
    for r in _rows(folder, "export_staging"):
        expected[("CRM_PROD.OUTBOUND.EXPORT_STAGING", r["export_id"])] = label("CRM_PROD.OUTBOUND.EXPORT_STAGING", r["staged_at"])
    rows = enforcement.retention_sweep(spark, folder).collect()
    got = {(r["table_name"], r["row_id"]): r["label"] for r in rows}
    assert len(rows) == len(got)
    assert got == expected

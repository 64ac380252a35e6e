"""Stream jobs equal their batch forms across a stop and restart."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from custodia.plans import decisions, gates, streams

CATALOG = ["gov_tables", "gov_columns", "gov_rules"]


def _split_requests(src_dir, dst_dir, parts):
    """Copy the catalog and write the request table as arrival-ordered part files."""
    os.makedirs(dst_dir, exist_ok=True)
    for name in CATALOG + ["request_reviews"]:
        shutil.copy(os.path.join(src_dir, f"{name}.parquet"), os.path.join(dst_dir, f"{name}.parquet"))
    table = pq.read_table(os.path.join(src_dir, "access_requests.parquet")).sort_by("received_at")
    step = (table.num_rows + parts - 1) // parts
    chunks = [table.slice(i * step, step) for i in range(parts)]
    folder = os.path.join(dst_dir, "access_requests.parquet")
    os.makedirs(folder, exist_ok=True)
    return folder, chunks


def _write_part(folder, i, chunk):
    pq.write_table(chunk, os.path.join(folder, f"part-{i:03d}.parquet"))


def _rows(df, cols):
    return sorted((tuple(r[c] if not isinstance(r[c], list) else tuple(r[c]) for c in cols) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def split_dir(sf001, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("stream-input"))
    folder, chunks = _split_requests(sf001, base, 4)
    return base, folder, chunks


def test_decisions_stream_survives_restart(spark, sf001, tmp_path):
    base = str(tmp_path / "input")
    folder, chunks = _split_requests(sf001, base, 4)
    work = str(tmp_path / "work")
    for i in range(2):
        _write_part(folder, i, chunks[i])
    streams.request_decisions_stream(spark, base, work_dir=work, max_files_per_trigger=1).count()
    for i in range(2, 4):
        _write_part(folder, i, chunks[i])
    streamed = streams.request_decisions_stream(spark, base, work_dir=work, max_files_per_trigger=1)
    batch = decisions.request_decisions_batch(spark, base)
    cols = ["request_id", "route", "decision", "reason_codes", "evidence_id"]
    assert _rows(streamed, cols) == _rows(batch, cols)
    assert streamed.count() == streamed.select("request_id").distinct().count()


def test_tool_guard_stream_equals_batch(spark, split_dir, tmp_path):
    base, folder, chunks = split_dir
    for i in range(4):
        _write_part(folder, i, chunks[i])
    streamed = streams.tool_guard_stream(spark, base, work_dir=str(tmp_path / "tg"), max_files_per_trigger=2)
    batch = gates.tool_guard(spark, base)
    cols = ["request_id", "decision", "label"]
    assert _rows(streamed, cols) == _rows(batch, cols)


def test_dedup_keeps_earliest_copy_in_one_batch(spark, tmp_path):
    # made-up requests: the later copy of r1 comes first in the file
    from tests.helpers import rows_for
    import datetime as dt

    t0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    reqs = rows_for(spark, "access_requests", [
        {"request_id": "r1", "requested_at": t0, "received_at": t0 + dt.timedelta(hours=1), "kind": "late copy"},
        {"request_id": "r1", "requested_at": t0, "received_at": t0 + dt.timedelta(seconds=5), "kind": "first"},
        {"request_id": "r2", "requested_at": t0, "received_at": t0 + dt.timedelta(seconds=9), "kind": "only"},
        {"request_id": "r3", "requested_at": t0, "received_at": t0 + dt.timedelta(days=4), "kind": "much later"},
    ])
    data = str(tmp_path / "data")
    reqs.coalesce(1).write.parquet(os.path.join(data, "access_requests.parquet"))
    work = str(tmp_path / "w")
    out = streams.request_dedup_stream(spark, data, work_dir=work)
    got = {r["request_id"]: r["kind"] for r in out.collect()}
    assert got == {"r1": "first", "r2": "only", "r3": "much later"}
    # all of them are written in the batch that brings them
    written = {r["request_id"]: r["kind"] for r in spark.read.parquet(os.path.join(work, "clean")).collect()}
    assert written == got


def test_window_counts_equal_batch(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from custodia.plans.decisions import request_decisions, routed_requests

    got = streams.decision_counts_windowed_stream(spark, sf001, work_dir=str(tmp_path / "win"))
    times = routed_requests(spark, sf001).select("request_id", "requested_at", "received_at")
    d = request_decisions(spark, sf001).join(times, "request_id")
    on_time = d.filter(F.col("received_at") <= F.col("requested_at") + F.expr("INTERVAL 2 hours"))
    expected = on_time.groupBy(F.window("requested_at", "1 hour").start.alias("window_start"), "decision").agg(
        F.count(F.lit(1)).alias("n")
    )
    cols = ["window_start", "decision", "n"]
    assert _rows(got, cols) == _rows(expected, cols)


def test_dedup_stream_on_dirty_rows(spark, data_root, tmp_path):
    """Repeated ids (some hours apart, some with different content) still give one earliest copy each."""
    from custodia.operators.requests import distinct_requests
    from custodia.sources.tables import read_table

    odd = os.path.join(data_root, "odd")
    got = streams.request_dedup_stream(spark, odd, work_dir=str(tmp_path / "odd"))
    expected = distinct_requests(read_table(spark, odd, "access_requests"))
    cols = ["request_id", "requested_at", "received_at", "kind", "table_name"]
    assert got.count() == got.select("request_id").distinct().count()
    assert _rows(got, cols) == _rows(expected.select(*cols), cols)


def test_late_redelivery_is_dropped_and_first_copy_prompt(spark, tmp_path):
    """A copy that comes weeks later, in another batch, adds nothing (made-up requests)."""
    import datetime as dt

    from tests.helpers import rows_for

    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    folder, work = str(tmp_path / "data" / "access_requests.parquet"), str(tmp_path / "w")
    seen = []
    for days, kind in ((0, "first"), (40, "copy")):
        rows = [{"request_id": f"r{n}", "requested_at": t0, "received_at": t0 + dt.timedelta(days=days), "kind": kind} for n in (1, 2 + days)]
        rows_for(spark, "access_requests", rows).coalesce(1).write.mode("append").parquet(folder)
        out = streams.request_dedup_stream(spark, str(tmp_path / "data"), work_dir=work)
        seen.append({r["request_id"]: r["kind"] for r in out.collect()})
    assert seen == [{"r1": "first", "r2": "first"}, {"r1": "first", "r2": "first", "r42": "copy"}]

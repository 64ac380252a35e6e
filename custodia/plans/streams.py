"""Stream jobs over a data folder, run to completion and read back.

Each function streams the request (or review) table with its declared schema,
processes everything available (``availableNow``), and returns the table that
the stream wrote. Outputs and checkpoints go to a fresh folder under the
session's shared checkpoint directory, unless ``work_dir`` names one; with the
same ``work_dir`` a rerun resumes from the checkpoint and adds nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.plans.workflow import workflow_items
from custodia.session import cut_lineage, shared_dir
from custodia.sources.catalog import Catalog
from custodia.sources.tables import SCHEMAS, read_table, stream_path, stream_table, table_path
from custodia.streaming import requests as sr
from custodia.streaming import reviews as sv

DECISION_SCHEMA = (
    "request_id string, route string, decision string, reason_codes array<string>, evidence_id string, "
    "received_at timestamp, requested_at timestamp, kind string"
)


def _published(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a stream wrote, without the number of the batch."""
    return sr.written(spark, path, schema).drop("batch_id")


def _work_dir(spark: SparkSession, work_dir: str | None, purpose: str) -> str:
    return work_dir or shared_dir(spark, purpose)


def request_dedup_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    base = _work_dir(spark, work_dir, "dedup")
    out = os.path.join(base, "clean")
    sr.run_dedup(stream_table(spark, data_dir, "access_requests", max_files_per_trigger), out, os.path.join(base, "_checkpoint"))
    return _published(spark, out, "request_id string, requested_at timestamp, received_at timestamp, kind string, table_name string")


def _decisions(spark: SparkSession, data_dir: str, base: str, max_files_per_trigger: int | None) -> DataFrame:
    """Stream decisions into ``base/decisions`` and read them."""
    out = os.path.join(base, "decisions")
    stream = stream_table(spark, data_dir, "access_requests", max_files_per_trigger)
    sr.run_decisions(stream, Catalog.load(spark, data_dir), out, os.path.join(base, "_checkpoint"))
    return spark.read.schema(DECISION_SCHEMA).parquet(out)


def request_decisions_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    base = _work_dir(spark, work_dir, "decisions")
    d = _decisions(spark, data_dir, base, max_files_per_trigger)
    return d.select("request_id", "route", "decision", "reason_codes", "evidence_id", "received_at")


def offline_ladder_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The labels of the offline ladders, given to requests as they arrive."""
    base = _work_dir(spark, work_dir, "labels")
    out = os.path.join(base, "labels")
    sr.run_labels(stream_table(spark, data_dir, "access_requests", max_files_per_trigger), out, os.path.join(base, "_checkpoint"))
    return _published(spark, out, "request_id string, ladder string, label string, rule_index int")


def request_first_copy_latency(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Replay the requests week by week, and show in which week's batch each was published.

    The stream is stopped after every week and goes on from its checkpoint.
    """
    base = _work_dir(spark, work_dir, "weeks")
    arrived, out = os.path.join(base, "arrived"), os.path.join(base, "published")
    requests = read_table(spark, data_dir, "access_requests").select("request_id", "received_at")
    week = F.date_trunc("week", "received_at")
    for (monday,) in requests.select(week.alias("week")).distinct().orderBy("week").collect():
        requests.where(week == F.lit(monday)).write.mode("append").parquet(arrived)
        sr.run_arrivals(stream_path(spark, arrived, requests.schema), out, os.path.join(base, "_checkpoint"))
    return _published(spark, out, "request_id string, received_at timestamp, arrival_week date, written_week date")


def tool_guard_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    base = _work_dir(spark, work_dir, "toolguard")
    stream = stream_table(spark, data_dir, "access_requests", max_files_per_trigger)
    sr.run_tool_guard(stream, Catalog.load(spark, data_dir), base, os.path.join(base, "_checkpoint"))
    return _published(spark, os.path.join(base, "labels"), "request_id string, decision string, label string")


def decision_counts_windowed_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly decision counts on the arriving stream; late rows set aside."""
    base = _work_dir(spark, work_dir, "windows")
    decided = _decisions(spark, data_dir, base, max_files_per_trigger)
    stream = spark.readStream.schema(DECISION_SCHEMA).parquet(os.path.join(base, "decisions"))
    sr.run_window_counts(stream, os.path.join(base, "windows"), os.path.join(base, "_checkpoint_windows"))
    sr.run_late_rows(stream, os.path.join(base, "late"), os.path.join(base, "_checkpoint_late"))
    return sr.final_windows(spark, decided, os.path.join(base, "windows"))


def workflow_review_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Workflow items after applying every arriving review."""
    base = _work_dir(spark, work_dir, "reviews")
    reviews = stream_path(spark, table_path(data_dir, "request_reviews"), SCHEMAS["request_reviews"], max_files_per_trigger)
    items = cut_lineage(workflow_items(spark, data_dir))
    sv.run_reviews(reviews, items, base, os.path.join(base, "_checkpoint"))
    return sv.item_table(items, base)

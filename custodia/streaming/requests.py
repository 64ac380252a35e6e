"""Structured Streaming jobs over the arriving request stream.

* Every micro-batch is answered at once: of its requests the earliest copies
  that no earlier batch has written are published, decided or labelled in the
  batch that brings them. Redeliveries are dropped however late they come.
* The state store remembers one entry for each request id, looked up by key, so
  a batch costs the same however long the history is. It holds the columns that a
  job publishes. Each micro-batch writes its own ``batch_id=N`` partition with
  dynamic overwrite, so a replayed batch rewrites the same partition.
* Decisions reuse the batch decision code, so a streamed request is decided
  exactly as in the batch job.
* Windowed counts use an event-time watermark on requested_at and tumbling
  hourly windows in append mode, so each window is written once, when final.

Every job takes its checkpoint and output folders as arguments; a stopped job
resumes without loss or duplicates.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.functions.columns import strip
from custodia.operators import requests as rq
from custodia.plans.decisions import FREE_TEXT_FIELDS, decide_routed
from custodia.plans.gates import tool_label
from custodia.plans.matching import ladder_labels
from custodia.sources.catalog import Catalog

# Rows that trail their event time by more are late. On-time rows trail it by no
# more, so a window is final once this delay has passed.
LATE_AFTER = "2 hours"

#: Columns that a request's route and decision come from.
ROUTED_FROM = (*rq.NORMALIZED_FROM, "sql")


def _run(query, available_now: bool) -> None:
    query = query.trigger(availableNow=True) if available_now else query
    running = query.start()
    running.awaitTermination()
    if running.exception() is not None:
        raise running.exception()


def write_batch(rows: DataFrame, batch_id: int, out_dir: str) -> None:
    """Write a micro-batch's own partition; a replay replaces it."""
    rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out_dir)


def written(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """What a stream has written so far; empty before its first batch."""
    try:
        return spark.read.schema(schema).parquet(out_dir)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def first_requests(stream: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Each request of ``stream`` once, in the batch that brings its first copy: of that batch the earliest-received one.

    For an update-mode query. A batch has a single timestamp, also when it is
    replayed; an id that was only ever seen at one is new.
    """
    names = list(dict.fromkeys(("received_at", *columns)))
    copies = stream.select("request_id", F.struct(*names).alias("copy"), F.current_timestamp().alias("seen_at"))
    known = copies.groupBy("request_id").agg(F.min("copy").alias("copy"), F.min("seen_at").alias("since"), F.max("seen_at").alias("until"))
    return known.where("since = until").select("request_id", "copy.*")


def run_on_first(stream: DataFrame, columns: tuple[str, ...], write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True) -> None:
    """Hand every batch's new requests to ``write``."""
    query = first_requests(stream, columns).writeStream.outputMode("update").foreachBatch(write)
    _run(query.option("checkpointLocation", checkpoint), available_now)


def run_dedup(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> None:
    """Publish the clean request stream, without free text: every request once, in the batch of its first copy."""
    columns = tuple(c for c in stream.columns if c not in ("request_id", *FREE_TEXT_FIELDS))
    run_on_first(stream, columns, lambda batch, batch_id: write_batch(batch, batch_id, out_dir), checkpoint, available_now)


def run_decisions(stream: DataFrame, catalog: Catalog, out_dir: str, checkpoint: str, available_now: bool = True) -> None:
    """Decide each request once, in the batch of its first copy."""

    def write(batch: DataFrame, batch_id: int) -> None:
        decided = decide_routed(rq.with_route(rq.normalize(batch)), catalog, carry=["kind", "received_at", "requested_at"])
        write_batch(
            decided.select("request_id", "route", "decision", "reason_codes", "evidence_id", "received_at", "requested_at", "kind"), batch_id, out_dir
        )

    run_on_first(stream, ("requested_at", *ROUTED_FROM), write, checkpoint, available_now)


def run_labels(stream: DataFrame, out_dir: str, checkpoint: str, rules=None, defaults=None, available_now: bool = True) -> None:
    """Label each request once with its first-match ladder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(ladder_labels(rq.with_route(rq.normalize(batch)), rules, defaults), batch_id, out_dir)

    run_on_first(stream, ROUTED_FROM, write, checkpoint, available_now)


def run_arrivals(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> None:
    """Note for each request when its first copy came, and in the batch of which week it was written."""
    week = F.date_trunc("week", "received_at").cast("date")

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.withColumn("arrival_week", week).persist()
        newest = new.agg(F.max("arrival_week")).first()[0]
        write_batch(new.withColumn("written_week", F.lit(newest).cast("date")), batch_id, out_dir)
        new.unpersist()

    run_on_first(stream, (), write, checkpoint, available_now)


def run_tool_guard(stream: DataFrame, catalog: Catalog, out_dir: str, checkpoint: str, available_now: bool = True) -> None:
    """Label each distinct tool call in the batch that brings it; blocked calls also go to their own sink."""

    def write(batch: DataFrame, batch_id: int) -> None:
        decided = decide_routed(rq.with_route(rq.normalize(batch)), catalog, carry=["received_at"]).withColumn("decision", F.coalesce("decision", F.lit("UNKNOWN")))
        labelled = decided.select("request_id", "decision", tool_label(F.col("decision")).alias("label"), "evidence_id", "received_at").persist()
        write_batch(labelled.filter(F.col("label") == "block"), batch_id, os.path.join(out_dir, "blocked"))
        write_batch(labelled, batch_id, os.path.join(out_dir, "labels"))
        labelled.unpersist()

    run_on_first(stream.filter(F.lower(strip("kind")) == "tool_call"), ROUTED_FROM, write, checkpoint, available_now)


def run_window_counts(decisions_stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> None:
    """Hourly event-time windows per decision over on-time rows (append mode: each window once, when final).

    Rows whose arrival trails their event time by more than two hours are
    late; they enter no window and are written with their lateness to a
    side table by ``run_late_rows``.
    """
    on_time = decisions_stream.filter(F.col("received_at") <= F.col("requested_at") + F.expr(f"INTERVAL {LATE_AFTER}"))
    counts = (
        on_time.withWatermark("requested_at", LATE_AFTER)
        .groupBy(F.window("requested_at", "1 hour").alias("w"), "decision")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), "decision", "n")
    )
    q = counts.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint).outputMode("append")
    _run(q, available_now)


def run_late_rows(decisions_stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> None:
    late = decisions_stream.filter(F.col("received_at") > F.col("requested_at") + F.expr(f"INTERVAL {LATE_AFTER}")).select(
        "request_id", "requested_at", "received_at", "decision",
        ((F.unix_micros("received_at") - F.unix_micros("requested_at")) / 3_600_000_000.0).alias("lateness_hours"),
    )
    q = late.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint).outputMode("append")
    _run(q, available_now)


def final_windows(spark: SparkSession, decisions: DataFrame, emitted_dir: str) -> DataFrame:
    """All window counts once input has ended: the windows the stream emitted plus those still open.

    When the input is exhausted no further row can reach an open window, so its
    count is final. Windows close in order: only rows after the last emitted
    window are counted here.
    """
    emitted = written(spark, emitted_dir, "window_start timestamp, decision string, n bigint")
    last = emitted.agg(F.max("window_start")).first()[0]
    open_rows = decisions.filter(F.col("received_at") <= F.col("requested_at") + F.expr(f"INTERVAL {LATE_AFTER}"))
    if last is not None:
        open_rows = open_rows.filter(F.col("requested_at") >= F.lit(last) + F.expr("INTERVAL 1 hour"))
    return emitted.unionByName(
        open_rows.groupBy(F.window("requested_at", "1 hour").start.alias("window_start"), "decision").agg(F.count(F.lit(1)).alias("n"))
    )

"""Reviews applied to workflow items as they arrive.

The items are triaged once and stored. Every micro-batch adds its reviews to the
review table, then settles just the items they belong to: one distinct review
decides an item, an exact copy changes nothing, and a second, different review
makes a conflict, which withdraws the review for good. Item states and resume
payloads are written per batch, and an item's latest state counts, so stored
files are never rewritten. No state is kept besides these tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.plans.workflow import apply_reviews, resumed, single_reviews
from custodia.sources.tables import SCHEMAS
from custodia.streaming.requests import _run, write_batch, written

ITEM_COLUMNS = ["request_id", "decision", "status", "review_id", "missing_attestations"]


def run_reviews(reviews: DataFrame, items: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> None:
    """Apply the review stream to the triaged ``items``.

    Writes ``reviews``, the changed ``states`` of items, ``conflicts``, and
    ``resumed``: the payload of each item that a batch resumes.
    """
    at = {name: os.path.join(out_dir, name) for name in ("reviews", "states", "conflicts", "resumed")}
    schema = SCHEMAS["request_reviews"]

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, at["reviews"])
        spark = batch.sparkSession
        touched = batch.select("request_id").distinct()
        known = spark.read.schema(schema).parquet(at["reviews"]).join(touched, "request_id", "left_semi")
        single, conflicts = single_reviews(known)
        states = apply_reviews(items.join(touched, "request_id", "left_semi"), single.withColumnRenamed("decision", "decision_review")).persist()
        write_batch(states.select(ITEM_COLUMNS), batch_id, at["states"])
        write_batch(conflicts, batch_id, at["conflicts"])
        payloads = resumed(states)
        before = written(spark, at["resumed"], "request_id string, batch_id int").where(F.col("batch_id") != batch_id)
        write_batch(payloads.join(before.select("request_id"), "request_id", "left_anti"), batch_id, at["resumed"])
        states.unpersist()

    _run(reviews.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


def item_table(items: DataFrame, out_dir: str) -> DataFrame:
    """Every item in its latest state."""
    schema = "request_id string, decision string, status string, review_id string, missing_attestations array<string>, batch_id int"
    states = written(items.sparkSession, os.path.join(out_dir, "states"), schema)
    latest = states.groupBy("request_id").agg(F.max_by(F.struct("status", "review_id", "missing_attestations"), "batch_id").alias("s"))
    none = F.array().cast("array<string>")
    return items.join(latest, "request_id", "left").select(
        "request_id", "decision", F.coalesce("s.status", "initial_status").alias("status"), "s.review_id",
        F.coalesce("s.missing_attestations", none).alias("missing_attestations"),
    )

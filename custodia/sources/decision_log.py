"""The decision log: one schema for every entry, and numbered versions.

Files are only ever added. A version names the files of the entries that it
brings and of those that it withdraws, and counts once that note is written: a
merge that fails before leaves the last version as it was, and every version
stays readable. One process writes to a log at a time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.functions.columns import norm_ident
from custodia.session import cut_lineage

ENTRY = {
    "evidence_id": "string", "request_id": "string", "route": "string", "decision": "string", "reason_codes": "array<string>", "table_name": "string",
    "tables_accessed": "array<string>", "destination_system": "string", "destination_jurisdiction": "string", "consumer_jurisdiction": "string", "requested_at": "timestamp",
}


def as_entries(decisions: DataFrame) -> DataFrame:
    """Decisions of any job in the log's schema; what a job doesn't know is null. Repeated evidence ids give one entry."""
    known = [(F.col(c) if c in decisions.columns else F.lit(None)).cast(kind).alias(c) for c, kind in ENTRY.items()]
    return decisions.select(*known).dropDuplicates(["evidence_id"])


def about_tables(names: DataFrame):
    """Whether an entry is about a table in ``names`` (name): one that its SQL reads, or without SQL the named one."""
    return F.coalesce(F.array_contains("tables_accessed", names["name"]), norm_ident("table_name") == names["name"], F.lit(False))


class DecisionLog:
    """A log stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _notes(self) -> DataFrame:
        schema = "version int, added string, removed string"
        try:
            return self.spark.read.schema(schema).parquet(os.path.join(self.path, "versions"))
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    @property
    def version(self) -> int:
        """The last version; 0 before the first."""
        return self._notes().agg(F.max("version")).first()[0] or 0

    def history(self) -> DataFrame:
        """Every entry ever stored, with added_version and removed_version, null while it is stored."""
        notes = self._notes().collect()
        read = lambda kind, schema: self.spark.read.schema(schema).parquet(*[os.path.join(self.path, n[kind]) for n in notes if n[kind]]) if any(n[kind] for n in notes) else self.spark.createDataFrame([], schema)
        added = read("added", ", ".join(f"{c} {k}" for c, k in ENTRY.items()) + ", added_version int")
        removed = read("removed", "evidence_id string, added_version int, removed_version int")
        return added.join(removed, ["evidence_id", "added_version"], "left").select(*ENTRY, "added_version", "removed_version")

    def entries(self, version: int | None = None) -> DataFrame:
        """The log as it stood at ``version``, by default the last one."""
        rows = self.history()
        if version is not None:
            rows = rows.where((F.col("added_version") <= version) & F.coalesce(F.col("removed_version") > version, F.lit(True)))
        else:
            rows = rows.where("removed_version is null")
        return rows.select(*ENTRY, "added_version")

    def _commit(self, added: DataFrame | None, removed: DataFrame) -> int:
        version, name = self.version + 1, uuid.uuid4().hex
        paths = [f"{kind}/{name}" if rows is not None and not rows.isEmpty() else None for kind, rows in (("added", added), ("removed", removed))]
        if not any(paths):
            return version - 1
        if paths[0]:
            added.withColumn("added_version", F.lit(version)).write.parquet(os.path.join(self.path, paths[0]))
        if paths[1]:
            removed.select("evidence_id", "added_version", F.lit(version).alias("removed_version")).write.parquet(os.path.join(self.path, paths[1]))
        note = self.spark.createDataFrame([(version, *paths)], "version int, added string, removed string")
        note.coalesce(1).write.mode("append").parquet(os.path.join(self.path, "versions"))
        return version

    def merge(self, decisions: DataFrame) -> int:
        """Store decisions; one with a known evidence id replaces the stored entry if it differs. Without news no version is added."""
        stored = self.entries().select("evidence_id", "added_version", F.struct(*ENTRY).alias("stored"))
        news = as_entries(decisions).join(stored, "evidence_id", "left").where(~F.struct(*ENTRY).eqNullSafe(F.col("stored")))
        news = cut_lineage(news.drop("stored"))
        return self._commit(news.select(*ENTRY), news.where("added_version is not null"))

    def purge(self, names: DataFrame) -> int:
        """Withdraw all entries about the tables in ``names`` (name)."""
        return self._commit(None, cut_lineage(self.entries().join(names, about_tables(names), "left_semi")))

"""The nearest earlier or later event of the same key, in one sorted pass.

Both sides are sorted together, so an event meets only its nearest candidate
and never all earlier ones. A key's events are split into spans of time, which
are sorted apart: a busy key doesn't fill one task. What a span leaves open is
answered by the last candidate of the spans before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodia.session import cut_lineage

SPAN_SECONDS = 86_400


def nearest(events: DataFrame, candidates: DataFrame, on: list[str], at: str, tie: str, later: bool = False, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Add ``nearest``, a struct of a candidate's columns, to every event; null where there is none.

    It is the last candidate with equal ``on`` whose time ``at`` isn't after the
    event's, of equal times that with the greatest ``tie``. With ``later`` it is
    the first one after the event, of equal times that with the smallest.
    """
    values = [at, tie, *[c for c in candidates.columns if c not in (at, tie, *on)]]
    found, sign = F.struct(*values), -1 if later else 1
    placed = {"_key": sign * F.unix_micros(at), "_event": F.lit(True)}
    sides = events.withColumns(placed), candidates.withColumns(placed | {"_event": F.lit(False), "_found": found, "_tie": F.col(tie)}).select(*on, "_key", "_event", "_found", "_tie")
    rows = sides[0].unionByName(sides[1], allowMissingColumns=True).withColumn("_span", F.floor(F.col("_key") / (span_seconds * 1_000_000)))
    rows = cut_lineage(rows)
    # At equal times a candidate comes before the event, but a later one must not.
    order = [F.col("_key"), F.col("_event") if not later else ~F.col("_event"), F.col("_tie").desc() if later else F.col("_tie")]
    within = Window.partitionBy(*on, "_span").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    spans = rows.groupBy(*on, "_span").agg((F.min if later else F.max)("_found").alias("_last"))
    before = Window.partitionBy(*on).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(*on, "_span", F.last("_last", ignorenulls=True).over(before).alias("_before"))
    met = rows.withColumn("_near", F.last("_found", ignorenulls=True).over(within)).where("_event")
    return met.join(spans, [*on, "_span"], "left").select(*events.columns, F.coalesce("_near", "_before").alias("nearest"))


def last_known(rows: DataFrame, on: list[str], at: str, tie: str, name: str, value: Column, before: bool = False, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Add ``name``: the last non-null ``value`` among the rows of equal ``on``, by ``at`` and then ``tie``, up to each row.

    With ``before`` a row's own value doesn't count. Spans of time are sorted apart, as above.
    """
    rows = cut_lineage(rows.withColumns({"_value": value, "_span": F.floor(F.unix_micros(at) / (span_seconds * 1_000_000))}))
    within = Window.partitionBy(*on, "_span").orderBy(at, tie).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    spans = rows.groupBy(*on, "_span").agg(F.max(F.when(F.col("_value").isNotNull(), F.struct(at, tie, "_value")))["_value"].alias("_last"))
    earlier = Window.partitionBy(*on).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(*on, "_span", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    known = rows.withColumn("_known", F.last("_value", ignorenulls=True).over(within)).join(spans, [*on, "_span"], "left")
    return known.withColumn(name, F.coalesce("_known", "_before")).drop("_value", "_span", "_known", "_before")

"""Distributed order statistics.

``exact_quantiles`` finds nearest-rank quantiles per group without sending a
group's values to one task. Equal values are counted together. Each group's
range is cut into equal buckets, whose counts add up to the bucket that holds a
wanted rank, and only that bucket's values are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 10_000


def exact_quantiles(df: DataFrame, group: str, value: str, quantiles: dict[str, tuple[int, int]]) -> DataFrame:
    """Nearest-rank quantiles of ``value`` per ``group`` (null group kept).

    ``quantiles`` maps an output column to a fraction given as (numerator,
    denominator); the rank is ceil(num * n / den) in integer arithmetic.
    Returns group, n, one column per quantile, and the maximum.
    """
    # The group is wrapped: two structs are equal also where both hold null.
    rows = df.select(F.struct(F.col(group).alias("name")).alias("g"), F.col(value).alias("v")).filter("v is not null")
    counts = rows.groupBy("g", "v").agg(F.count("*").alias("n"))
    totals = counts.groupBy("g").agg(F.sum("n").alias("total"), F.min("v").alias("low"), F.max("v").alias("high"))
    place = F.when(F.col("high") > F.col("low"), F.floor((F.col("v") - F.col("low")) / (F.col("high") - F.col("low")) * BUCKETS)).otherwise(0)
    placed = counts.join(totals, "g").select("g", "v", "n", place.alias("bucket"))
    up_to = Window.partitionBy("g").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    buckets = placed.groupBy("g", "bucket").agg(F.sum("n").alias("held")).withColumn("until", F.sum("held").over(up_to))
    ranks = F.array(*[
        F.struct(F.lit(name).alias("quantile"), F.floor((F.col("total") * num + (den - 1)) / den).cast("long").alias("rank"))
        for name, (num, den) in quantiles.items()
    ])
    wanted = buckets.join(totals.select("g", F.explode(ranks).alias("q")), "g").select(
        "g", "bucket", "q.quantile", (F.col("q.rank") - F.col("until") + F.col("held")).alias("rank"), "held"
    ).where("rank between 1 and held").drop("held")
    within = Window.partitionBy("g", "quantile").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    found = placed.join(wanted, ["g", "bucket"]).withColumn("reached", F.sum("n").over(within)).where("reached >= rank")
    values = found.groupBy("g").agg(*[F.min(F.when(F.col("quantile") == name, F.col("v"))).alias(name) for name in quantiles])
    return totals.join(values, "g").select(F.col("g.name").alias(group), F.col("total").alias("n"), *quantiles, F.col("high").alias("max"))

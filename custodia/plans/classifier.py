"""PII flag prediction for catalog columns whose flag is missing.

The model is a smoothed target encoding with back-off, learned with Spark
aggregates over the labelled catalog rows: a column name seen in labelled
rows is scored by the share of its labelled rows that are PII; an unseen
name backs off to the share for its data type, then to the global share.
Ties score exactly 0.5 and so predict PII. The model's state is one count
pair per name and per data type, bounded by the catalog's vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.functions.columns import norm_ident
from custodia.sources.tables import read_table


def _features(cols: DataFrame) -> DataFrame:
    return cols.select(
        "column_fqn", norm_ident("column_name").alias("name"), F.lower(F.col("data_type")).alias("dtype"), "is_pii"
    )


def fit(labelled: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    y = F.col("is_pii").cast("int")
    by_name = labelled.groupBy("name").agg(F.sum(y).alias("n_pos"), F.count(F.lit(1)).alias("n"))
    by_type = labelled.groupBy("dtype").agg(F.sum(y).alias("t_pos"), F.count(F.lit(1)).alias("t_n"))
    prior = labelled.agg(F.sum(y).alias("g_pos"), F.count(F.lit(1)).alias("g_n"))
    return by_name, by_type, prior


def score(rows: DataFrame, by_name: DataFrame, by_type: DataFrame, prior: DataFrame) -> DataFrame:
    joined = rows.join(by_name, "name", "left").join(by_type, "dtype", "left").crossJoin(F.broadcast(prior))
    s = (
        F.when(F.col("n") > 0, F.col("n_pos") / F.col("n"))
        .when(F.col("t_n") > 0, F.col("t_pos") / F.col("t_n"))
        .when(F.col("g_n") > 0, F.col("g_pos") / F.col("g_n"))
        .otherwise(F.lit(0.0))
    )
    return joined.withColumn("pii_score", s.cast("double"))


def column_pii_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = _features(read_table(spark, data_dir, "gov_columns"))
    model = fit(feats.filter(F.col("is_pii").isNotNull()))
    scored = score(feats.filter(F.col("is_pii").isNull()), *model)
    return scored.select("column_fqn", "pii_score", (F.col("pii_score") >= 0.5).alias("predicted"))


def classifier_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-out accuracy on labelled rows: each row scored by counts that exclude itself."""
    feats = _features(read_table(spark, data_dir, "gov_columns")).filter(F.col("is_pii").isNotNull())
    by_name, by_type, prior = fit(feats)
    y = F.col("is_pii").cast("int")
    j = feats.join(by_name, "name").join(by_type, "dtype").crossJoin(F.broadcast(prior))
    n, npos = F.col("n") - 1, F.col("n_pos") - y
    tn, tpos = F.col("t_n") - 1, F.col("t_pos") - y
    s = F.when(n > 0, npos / n).when(tn > 0, tpos / tn).otherwise((F.col("g_pos") - y) / (F.col("g_n") - 1))
    return j.agg(F.avg(((s >= 0.5) == F.col("is_pii")).cast("double")).alias("held_out_accuracy"), F.count(F.lit(1)).alias("n_labelled"))


def predictions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions in catalog shape: classification_source 'ml_classifier', score as confidence."""
    p = column_pii_classifier(spark, data_dir)
    return p.select(
        "column_fqn", F.col("predicted").alias("is_pii"), F.col("pii_score").alias("classification_confidence"),
        F.lit("ml_classifier").alias("classification_source"),
    )

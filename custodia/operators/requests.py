"""Request intake: redelivery removal and normalisation to canonical form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.functions.columns import blank_null, norm_ident, norm_list, norm_word, strip


def earliest_by_key(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    """Keep, per key, the row with the smallest ``order_col``.

    A single hash-partitioned aggregate on the key (no global sort); the
    output is partitioned by the key, so later per-key regroupings reuse it
    without another shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [order_col, *[c for c in df.columns if c not in keys and c != order_col]]
    # The least row is the earliest; ties are broken by the row's own content,
    # so the pick is deterministic (batch and stream choose the same copy).
    agg = df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_row"))
    # Keep the grouping columns themselves (not copies from the struct) so the
    # output stays known to be hash-partitioned by the key.
    return agg.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns])


def distinct_requests(requests: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per request_id: its earliest-received copy, with only ``columns`` if named.

    Name the columns that a job uses, so that no other is read or shuffled.
    """
    if columns:
        requests = requests.select("request_id", *dict.fromkeys(("received_at", *columns)))
    return earliest_by_key(requests, "request_id", "received_at")


def normalize_columns_list(columns: F.Column, columns_csv: F.Column) -> F.Column:
    """List column wins over CSV text; items stripped and upper-cased, blanks
    and repeats dropped; null when nothing remains (null means all columns)."""
    raw = F.coalesce(columns, F.split(columns_csv, ","))
    cleaned = norm_list(raw)
    return F.when(F.coalesce(F.size(cleaned), F.lit(0)) > 0, cleaned)


def normalize(requests: DataFrame) -> DataFrame:
    """Canonical request fields (input rows are kept one-for-one)."""
    flat_dest = blank_null("destination_system")
    return requests.withColumns(
        {
            "kind": F.lower(strip("kind")),
            "table_name": norm_ident("table_name"),
            "operation": F.coalesce(norm_word("operation"), F.lit("read")),
            "intended_use": F.coalesce(norm_word("intended_use"), F.lit("analytics")),
            "actor_role": norm_ident("actor_role"),
            "columns": normalize_columns_list(F.col("columns"), F.col("columns_csv")),
            "destination_system": F.upper(F.coalesce(flat_dest, blank_null(F.col("destination.system")))),
            "destination_jurisdiction": norm_ident(F.col("destination.jurisdiction")),
            "consumer_jurisdiction": norm_ident("consumer_jurisdiction"),
        }
    )


#: Stored columns that the canonical fields come from.
NORMALIZED_FROM = (
    "kind", "table_name", "operation", "intended_use", "actor_role", "columns", "columns_csv",
    "destination", "destination_system", "consumer_jurisdiction",
)

NORMALIZED_COLUMNS = [
    "request_id", "kind", "table_name", "operation", "intended_use", "actor_role", "columns",
    "destination_system", "destination_jurisdiction", "consumer_jurisdiction",
]


def normalize_requests(requests: DataFrame) -> DataFrame:
    """One canonical row per distinct request_id."""
    return normalize(distinct_requests(requests, NORMALIZED_FROM)).select(*NORMALIZED_COLUMNS)


# Request kinds by route.
SQL_KINDS = ["query", "sql_model", "migration_sql", "ad_hoc_sql", "agent_question"]
TABLE_KINDS = [
    "authorization", "export_job", "ai_training_job", "tool_use", "tool_call", "data_job",
    "ingestion_candidate", "red_team_case",
]


def with_route(norm: DataFrame) -> DataFrame:
    """Add ``route``: 'sql', 'table' or 'error' from kind and the presence of SQL or a table."""
    has_sql = blank_null("sql").isNotNull()
    has_table = F.col("table_name").isNotNull()
    kind = F.col("kind")
    sql_kind = F.coalesce(kind.isin(SQL_KINDS), F.lit(False))
    table_kind = F.coalesce(kind.isin(TABLE_KINDS), F.lit(False))
    route = (
        F.when(sql_kind, F.when(has_sql, "sql").otherwise("error"))
        .when(has_sql & ~has_table, "sql")
        .when(table_kind & has_table, "table")
        .otherwise("error")
    )
    return norm.withColumn("route", route)

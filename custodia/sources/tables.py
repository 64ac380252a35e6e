"""Declared schemas and readers for every table the engine consumes.

Schemas are fixed here and never inferred. ``read_table`` checks the file's
own column list against the declaration and fails when a declared column is
missing, so a silently-null column can never reach a decision.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
NTZ = T.TimestampNTZType()
ARR_S = T.ArrayType(T.StringType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "gov_tables": _schema(
        ("full_table_name", S), ("database_name", S), ("schema_name", S), ("table_name", S),
        ("sensitivity", S), ("enforcement_mode", S), ("policy_ids", ARR_S), ("tags", ARR_S),
        ("compliance_frameworks", ARR_S), ("has_pii", T.BooleanType()), ("pii_column_count", T.IntegerType()),
        ("is_classified", T.BooleanType()), ("classified_column_count", T.IntegerType()), ("domain", S),
        ("owner", S), ("steward", S), ("default_transfer_effect", S), ("retention_period", S),
        ("retention_trigger", S), ("retention_action", S), ("lineage_sources", ARR_S),
        ("lineage_transformations", ARR_S), ("lineage_dependents", ARR_S),
        ("definitions", T.ArrayType(_schema(("term", S), ("definition", S)))),
        ("snapshot_id", S), ("updated_at", TS),
    ),
    "gov_columns": _schema(
        ("column_fqn", S), ("full_table_name", S), ("column_name", S), ("ordinal", T.IntegerType()),
        ("data_type", S), ("classification_sensitivity", S), ("classification_confidence", T.DoubleType()),
        ("classification_source", S), ("is_pii", T.BooleanType()), ("masking_type", S), ("masking_config", S),
        ("exempt_roles", ARR_S), ("effective_sensitivity", S), ("policy_id", S),
    ),
    "gov_rules": _schema(
        ("rule_id", S), ("full_table_name", S), ("rule_type", S), ("effect", S), ("rule_data", S),
        ("policy_id", S), ("policy_name", S), ("enforcement_mode", S), ("priority", S), ("weight", T.DoubleType()),
        ("instruction_id", S), ("title", S), ("description", S),
    ),
    "policy_docs": _schema(("doc_name", S), ("doc_text", S), ("modified_at", TS)),
    "access_requests": _schema(
        ("request_id", S), ("requested_at", TS), ("received_at", TS), ("kind", S), ("tool_name", S),
        ("table_name", S), ("sql", S), ("operation", S), ("intended_use", S), ("actor", S), ("actor_role", S),
        ("columns", ARR_S), ("columns_csv", S), ("destination", _schema(("system", S), ("jurisdiction", S))),
        ("destination_system", S), ("consumer_jurisdiction", S), ("title", S), ("description", S), ("owner", S),
        ("reviewer_queue", S), ("required_attestations", ARR_S), ("prompt", S), ("asset", S),
        ("expected_decision", S),
    ),
    "request_reviews": _schema(
        ("review_id", S), ("request_id", S), ("reviewer", S), ("decision", S), ("comments", S),
        ("controls_attested", ARR_S), ("reviewed_at", TS),
    ),
    "query_log": _schema(
        ("query_id", T.LongType()), ("issued_at", TS), ("actor", S), ("actor_role", S), ("warehouse", S),
        ("intended_use", S), ("operation", S), ("sql_text", S), ("status", S), ("rows_returned", T.LongType()),
    ),
    "change_docs": _schema(("doc_path", S), ("committed_at", TS), ("body", S)),
    "decision_log": _schema(("entry_id", T.LongType()), ("logged_at", TS), ("body", S)),
    "accounts": _schema(
        ("account_id", T.LongType()), ("account_code", S), ("customer_name", S), ("email", S), ("region", S),
        ("country", S), ("account_status", S), ("marketing_consent", S), ("signup_date", T.DateType()),
        ("arr", T.DecimalType(12, 2)), ("closed_at", NTZ),
    ),
    "support_tickets": _schema(
        ("ticket_id", S), ("account_id", T.LongType()), ("priority", S), ("created_at", NTZ), ("region", S),
        ("ticket_text", S), ("source", S), ("resolved_at", NTZ),
    ),
    "export_staging": _schema(
        ("export_id", S), ("account_id", T.LongType()), ("customer_name", S), ("email", S), ("account_status", S),
        ("export_batch_id", S), ("destination_system", S), ("destination_jurisdiction", S),
        ("consumer_jurisdiction", S), ("staged_at", TS),
    ),
}

# Governed names of the three business tables.
BUSINESS_TABLES = {
    "accounts": "CRM_PROD.CORE.ACCOUNTS",
    "support_tickets": "SUPPORT_PROD.CORE.SUPPORT_TICKETS",
    "export_staging": "CRM_PROD.OUTBOUND.EXPORT_STAGING",
}


class MissingColumnError(ValueError):
    """A declared column is absent from the stored file."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def check_columns(spark: SparkSession, path: str, schema: T.StructType) -> list[str]:
    """Return the file's column names, failing when a declared one is missing.

    Only the Parquet footer is read, so the check costs no data scan.
    """
    stored = spark.read.parquet(path).schema.fieldNames()
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise MissingColumnError(f"{path}: declared columns missing from file: {missing}")
    return stored


def read_table(spark: SparkSession, data_dir: str, name: str, validate: bool = True) -> DataFrame:
    """Read one table with its declared schema (no inference).

    Jobs compute in UTC (calendar days, retention instants, month steps), so
    the session time zone is pinned to UTC here.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    schema = SCHEMAS[name]
    path = table_path(data_dir, name)
    if validate:
        check_columns(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_path(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``path``: a folder of Parquet files, or one Parquet file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(parent)


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream with its declared schema (session pinned to UTC)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return stream_path(spark, table_path(data_dir, name), SCHEMAS[name], max_files_per_trigger)

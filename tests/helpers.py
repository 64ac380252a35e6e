"""Builders for small catalogs and requests used across tests (all values made up for the tests)."""

import json

from custodia.sources.catalog import Catalog
from custodia.sources.tables import SCHEMAS


def rows_for(spark, name, dicts):
    schema = SCHEMAS[name]
    rows = [tuple(d.get(f.name) for f in schema.fields) for d in dicts]
    return spark.createDataFrame(rows, schema)


def tiny_catalog(spark):
    """Two governed tables (T.CUST, T.TICKETS) plus rules for every ladder step."""
    tables = rows_for(spark, "gov_tables", [
        {"full_table_name": "DB.S.CUST", "sensitivity": "confidential", "default_transfer_effect": "conditional",
         "policy_ids": ["p1"], "tags": [], "lineage_sources": [], "lineage_transformations": [], "lineage_dependents": [],
         "definitions": [], "snapshot_id": "snap-1", "retention_period": "1 month", "retention_action": "Delete "},
        {"full_table_name": " db.s.tickets", "sensitivity": "internal", "policy_ids": [], "tags": [], "lineage_sources": [],
         "lineage_transformations": [], "lineage_dependents": [], "definitions": [], "snapshot_id": "snap-1"},
    ])
    mask = json.dumps({"type": "partial_mask", "showFirst": 1, "showLast": 0, "maskChar": "*", "preserveFormat": True, "visibleDomain": True})
    columns = rows_for(spark, "gov_columns", [
        {"column_fqn": "DB.S.CUST.ID", "full_table_name": "DB.S.CUST", "column_name": "ID", "ordinal": 1, "is_pii": True},
        {"column_fqn": "DB.S.CUST.EMAIL", "full_table_name": "DB.S.CUST", "column_name": " email", "ordinal": 2, "is_pii": True,
         "masking_type": None, "masking_config": mask, "exempt_roles": ["DATA_STEWARD"]},
        {"column_fqn": "DB.S.CUST.REGION", "full_table_name": "DB.S.CUST", "column_name": "REGION", "ordinal": 3, "is_pii": False},
        {"column_fqn": "DB.S.TICKETS.TEXT", "full_table_name": "DB.S.TICKETS", "column_name": "TEXT", "ordinal": 1, "is_pii": True,
         "masking_type": "redact", "exempt_roles": None},
    ])

    def rule(rid, table, rtype, effect, data, weight=0.5):
        return {"rule_id": rid, "full_table_name": table, "rule_type": rtype, "effect": effect,
                "rule_data": data if isinstance(data, str) else json.dumps(data), "weight": weight}

    rules = rows_for(spark, "gov_rules", [
        rule("r01", "DB.S.CUST", "permitted_use", "allow", {"uses": ["Analytics ", "reporting"]}, 0.7),
        rule("r02", "DB.S.CUST", "prohibited_use", "deny", {"uses": ["marketing"]}, 0.9),
        rule("r03", "DB.S.CUST", "ai_governance", "deny", {"allowTraining": False}, 0.95),
        rule("r04", "DB.S.CUST", "transfer", "deny", {"operations": ["EXPORT"], "destination_systems": ["ADS"]}, 1.0),
        rule("r05", "DB.S.CUST", "transfer", "conditional",
             {"operations": ["export"], "destination_systems": ["CRM"], "destination_jurisdictions": ["US"],
              "consumer_jurisdictions": ["EU"], "requires_approval": True, "requires_anonymization": True}, 0.6),
        rule("r06", "DB.S.CUST", "transfer", "allow", {"operations": ["export"], "destination_systems": ["CRM"]}, 0.6),
        rule("r07", "DB.S.CUST", "transfer", "deny", '{"operations": ["export"], "destination_sys', 1.0),
        rule("r08", "DB.S.TICKETS", "permitted_use", "allow", {"uses": ["support"]}),
        rule("r09", "DB.S.TICKETS", "ai_governance", "deny", {"allowInference": False}),
        rule("r10", "DB.S.CUST", "row_access", "conditional", {"filter": "REGION"}),
    ])
    return Catalog(spark, tables, columns, rules)


REQUEST_SCHEMA = (
    "request_id string, table_name string, operation string, intended_use string, actor_role string, "
    "columns array<string>, destination_system string, destination_jurisdiction string, consumer_jurisdiction string"
)


def requests(spark, rows):
    return spark.createDataFrame(rows, REQUEST_SCHEMA)

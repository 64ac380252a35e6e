"""custodia: a PySpark data-governance engine.

Policies, column classifications and transfer rules live in catalog tables.
Requests, query logs, change sets and reviews are joined against a broadcast
profile of that catalog to decide, per use of data, whether it is allowed,
conditional or denied, and why. On those decisions the package builds release
gates, review workflows, ingestion and retrieval guards, and applies masking,
row access, export and retention controls to the governed data itself.

Subpackages:
    functions  - Column helpers (normalisation, ranks, labels, masks).
    sources    - Declared-schema readers for catalog, logs and business tables.
    operators  - DataFrame -> DataFrame governance operators.
    plans      - End-to-end batch jobs over a data folder.
    streaming  - Structured Streaming versions of the request jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

"""costsieve: cloud-spend waste analytics as Spark DataFrame jobs.

The package reads landed billing exports, resource inventories, metric points,
price books, CI run logs, findings stores and infrastructure state, and turns
them into cost findings, roll-ups, recommendations and remediation plans.

Layout:
    sources/    scans of landed data with declared schemas
    functions/  column expressions shared by every job (rounding, parsing, keys)
    operators/  reusable DataFrame transforms (ledger, metrics, prices, findings)
    plans/      the check catalogue, job entry points and declarative spec runs
    streaming/  incremental ingestion with Structured Streaming
    sinks/      table writers: overwrite, append by name, merge, JDBC
"""

__version__ = "0.1.0"

"""Declarative runs: named sources, transforms and loads, then every enabled check,
with all findings merged into the findings store in one job.

A spec is a plain dict::

    {
      "sources":    {name: {"format": "parquet"|"csv"|"json", "path": ..., "options": {...}}},
      "transforms": {name: {"type": "normalize", "input": src, "column_map": {...}, "provider": "azure"}
                     | {"type": "join", "inputs": [a, b], "keys": [...], "strategy": "left"}},
      "loads":      {table: {"input": name, "mode": "overwrite"|"append"|"merge", "keys": [...]}},
      "checks":     {"enabled": [check names] | "all", "tables": {role: dataset name},
                     "severity": {check: severity}},
      "findings":   {"store": dataset name},
    }

Transforms may read sources or earlier transforms; an unknown input name raises.
Check roles are the table names the checks read (``resources``, ``metric_points``,
``price_items``, ``vm_sizes``, ``workflow_runs``, ``cost_lines``).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costsieve.operators.findings import merge_findings, to_findings
from costsieve.operators.joins import join_inputs
from costsieve.operators.ledger import normalize_ledger
from costsieve.operators.metrics import window_rollup
from costsieve.operators.prices import vm_hour_price_book
from costsieve.plans.checks import CHECKS, SERVICES
from costsieve.plans.context import RunContext
from costsieve.schemas import FINDING, LANDED_TABLES
from costsieve.sinks import keyed
from costsieve.sinks import tables as sink
from costsieve.sources.tables import Tables


def _read_source(spark: SparkSession, conf: dict) -> DataFrame:
    reader = spark.read.format(conf.get("format", "parquet"))
    if conf.get("schema") is not None:
        reader = reader.schema(conf["schema"])
    for key, value in conf.get("options", {}).items():
        reader = reader.option(key, value)
    return reader.load(conf["path"])


def _transform(name: str, conf: dict, datasets: dict[str, DataFrame], ctx: RunContext) -> DataFrame:
    kind = conf.get("type")
    if kind == "normalize":
        src = _lookup(datasets, conf["input"], name)
        return normalize_ledger(src, conf.get("column_map"), provider=conf.get("provider", "azure"), as_of=ctx.ts)
    if kind == "join":
        inputs = [_lookup(datasets, n, name) for n in conf["inputs"]]
        return join_inputs(inputs, conf.get("keys", "resource_id"), conf.get("strategy", "left"))
    raise ValueError(f"transform {name}: unknown type {kind!r}")


def _lookup(datasets: dict[str, DataFrame], key: str, user: str) -> DataFrame:
    if key not in datasets:
        raise KeyError(f"{user}: unknown input {key!r}")
    return datasets[key]


def _load(spark: SparkSession, warehouse: str, table: str, conf: dict, df: DataFrame) -> None:
    mode, keys = conf.get("mode", "overwrite"), conf.get("keys", [])
    root = f"{warehouse}/{table}"
    if mode not in ("overwrite", "append", "merge"):
        raise ValueError(f"load {table}: unknown mode {mode!r}")
    if mode == "overwrite" or keyed.table_state(spark, root) is None:
        keyed.replace_table(df, root, keys[0] if keys else None)
    elif mode == "append":
        keyed.append_to_table(df, root)
    else:
        keyed.merge_into_table(df, root, keys)


def check_findings(tables: Tables, ctx: RunContext, enabled, severity: dict | None = None) -> DataFrame:
    """Findings of all enabled checks as one DataFrame (one union, one job)."""
    names = _enabled(enabled)
    parts = [_findings_of(tables, ctx, name, severity) for name in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _enabled(enabled) -> list[str]:
    names = list(CHECKS) if enabled == "all" else list(enabled)
    unknown = [n for n in names if n not in CHECKS]
    if unknown:
        raise KeyError(f"unknown checks: {unknown}")
    return names


def _findings_of(tables: Tables, ctx: RunContext, name: str, severity: dict | None) -> DataFrame:
    chk = CHECKS[name]
    rows = chk(tables, ctx)
    given = {"provider": chk.provider, "service_name": SERVICES.get(name), "reason": chk.reason}
    rows = rows.withColumns({c: F.lit(value).cast("string") for c, value in given.items() if c not in rows.columns})
    return to_findings(rows, name, (severity or {}).get(name, chk.severity), ctx.ts, impact=chk.impact)


def write_check_findings(spark: SparkSession, tables: Tables, ctx: RunContext, enabled, staging: str,
                         severity: dict | None = None, parallelism: int = 16) -> DataFrame:
    """Run each enabled check as its own job, writing its findings to ``staging/<check>``.

    Checks are independent, so their jobs are planned and submitted from several
    threads at once and share the cluster; a failed check fails the run. Each
    check's output is one committed folder, so a retried run rewrites it whole.
    """
    names = _enabled(enabled)

    def run_one(name: str) -> str:
        path = f"{staging}/{name}"
        _findings_of(tables, ctx, name, severity).write.mode("overwrite").parquet(path)
        return path

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        paths = list(pool.map(run_one, names))
    return spark.read.schema(FINDING).parquet(*paths)


def shared_metric_window(spark: SparkSession, tables: Tables, ctx: RunContext, path: str) -> DataFrame:
    """Write the window's per-(resource, metric, dimension) rollup once for all checks."""
    window_rollup(tables.metric_points, None, ctx.ts, ctx.lookback_days).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_spec(spark: SparkSession, spec: dict, ctx: RunContext, warehouse: str) -> dict[str, DataFrame]:
    """Run a spec; returns the datasets by name plus ``findings`` (the merged store)."""
    datasets: dict[str, DataFrame] = {}
    for name, conf in spec.get("sources", {}).items():
        datasets[name] = _read_source(spark, conf)
    for name, conf in spec.get("transforms", {}).items():
        datasets[name] = _transform(name, conf, datasets, ctx)
    # A dataset that feeds several loads is computed once, into a folder that no lost executor takes along.
    uses: dict[str, int] = {}
    for conf in spec.get("loads", {}).values():
        uses[conf["input"]] = uses.get(conf["input"], 0) + 1
    for name in [name for name, count in uses.items() if count > 1]:
        df = _lookup(datasets, name, "loads")
        df.write.mode("overwrite").parquet(f"{warehouse}/_datasets/{name}")
        datasets[name] = spark.read.schema(df.schema).parquet(f"{warehouse}/_datasets/{name}")
    for table, conf in spec.get("loads", {}).items():
        _load(spark, warehouse, table, conf, _lookup(datasets, conf["input"], f"load {table}"))
    checks = spec.get("checks")
    if checks:
        roles = {role: _lookup(datasets, name, "checks") for role, name in checks.get("tables", {}).items()}
        tables = Tables(spark, None, roles)
        if "metric_points" in roles:
            roles["metric_window"] = shared_metric_window(spark, tables, ctx, f"{warehouse}/_metric_window")
        if "price_items" in roles:
            vm_hour_price_book(roles["price_items"]).write.mode("overwrite").parquet(f"{warehouse}/_vm_price_book")
            roles["vm_price_book"] = spark.read.parquet(f"{warehouse}/_vm_price_book")
        tables = Tables(spark, None, roles)
        found = write_check_findings(spark, tables, ctx, checks.get("enabled", "all"), f"{warehouse}/_findings",
                                     checks.get("severity"), checks.get("parallelism", 16))
        store_name = spec.get("findings", {}).get("store")
        root = f"{warehouse}/findings_store"
        existing = _lookup(datasets, store_name, "findings") if store_name else found.limit(0)
        sink.write_version(spark, root, merge_findings(existing, found))
        datasets["findings"] = sink.read_version(spark, root)
    return datasets


def default_spec(data_dir: str) -> dict:
    """The shipped run over one data folder: ledger load, inventory join, all checks."""
    def src(name):
        return {"format": "parquet", "path": f"{data_dir.rstrip('/')}/{name}.parquet",
                "schema": LANDED_TABLES.get(name)}
    names = ["cost_lines", "resources", "metric_points", "price_items", "vm_sizes", "workflow_runs",
             "findings_store"]
    return {
        "sources": {n: src(n) for n in names},
        "transforms": {
            "ledger": {"type": "normalize", "input": "cost_lines",
                       "column_map": {"instance_id": "resource_id", "pre_tax_cost": "billed_cost",
                                      "usage_date_time": "usage_date"}, "provider": "azure"},
            "ledger_inventory": {"type": "join", "inputs": ["ledger", "resources"], "keys": ["resource_id"],
                                 "strategy": "left"},
        },
        "loads": {"fact_cost": {"input": "ledger", "mode": "overwrite"},
                  "cost_inventory": {"input": "ledger_inventory", "mode": "overwrite"}},
        "checks": {"enabled": "all", "tables": {n: n for n in names if n != "findings_store"}},
        "findings": {"store": "findings_store"},
    }


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def adhoc_sql(spark: SparkSession, sql: str) -> DataFrame:
    """Run SQL text over the registered tables."""
    return spark.sql(sql)

"""Job entry points: each takes ``(spark, data_dir)`` and returns the job's DataFrame.

``data_dir`` holds the landed tables as ``<name>.parquet``. The run clock comes
from the ``costsieve.asOf`` setting or, when unset, from the inventory snapshot
(see ``costsieve.plans.context``). Jobs that write tables write under the
session's shared folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costsieve.functions import parse_any_usage_date, timestamp_lit
from costsieve.operators import findings as fnd
from costsieve.operators import ledger as led
from costsieve.operators.inventory import of_type, resource_owners
from costsieve.operators.inventory import tagged_inventory as tagged_rows
from costsieve.operators.joins import join_inputs
from costsieve.operators.metrics import hourly_utilisation
from costsieve.operators.metrics import metric_gaps as gaps_of
from costsieve.operators.prices import vm_hour_price_book as price_book
from costsieve.operators.recommend import reservation_plan as plan_reservations
from costsieve.plans import spec
from costsieve.plans.audit import DEFAULT_AUDIT, AuditEntry, audit
from costsieve.plans.checks import CHECKS
from costsieve.plans.context import RunContext, run_context
from costsieve.schemas import FINDING, LANDED_TABLES, LEDGER
from costsieve.session import prepare, run_dir
from costsieve.sinks import keyed
from costsieve.sinks import tables as sink
from costsieve.sources.exports import ProviderExport, scan_exports, scan_provider_export, write_csv_exports
from costsieve.sources.tables import Tables, table_path
from costsieve.streaming.exports_stream import drain, read_export_lines, start_export_ingest
from costsieve.streaming.metrics_stream import read_daily_totals, start_daily_totals


def _open(spark: SparkSession, data_dir: str) -> tuple[Tables, RunContext]:
    prepare(spark)
    tables = Tables(spark, data_dir)
    return tables, run_context(spark, tables.resources)


def run_check(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Rows flagged by one check of the catalogue."""
    tables, ctx = _open(spark, data_dir)
    return CHECKS[name](tables, ctx)


def _check_job(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return run_check(spark, data_dir, name)
    job.__name__ = job.__qualname__ = name
    job.__doc__ = f"Rows flagged by the {name} check. " + (CHECKS[name].build.__doc__ or "")
    return job


unattached_disks = _check_job("unattached_disks")
old_snapshots = _check_job("old_snapshots")
unassociated_public_ips = _check_job("unassociated_public_ips")
orphaned_nsgs = _check_job("orphaned_nsgs")
idle_nat_gateways = _check_job("idle_nat_gateways")
idle_load_balancers = _check_job("idle_load_balancers")
idle_app_gateways = _check_job("idle_app_gateways")
idle_dns_zone = _check_job("idle_dns_zone")
idle_app_service_plans = _check_job("idle_app_service_plans")
idle_premiumv2_disk_overage = _check_job("idle_premiumv2_disk_overage")
empty_storage_accounts = _check_job("empty_storage_accounts")
idle_container_registries = _check_job("idle_container_registries")
idle_acr_geo_replication = _check_job("idle_acr_geo_replication")
idle_public_ip_prefix = _check_job("idle_public_ip_prefix")
idle_container_apps_dedicated = _check_job("idle_container_apps_dedicated")
idle_fleet_manager = _check_job("idle_fleet_manager")
idle_aml_compute_cluster = _check_job("idle_aml_compute_cluster")
idle_aml_compute_instance = _check_job("idle_aml_compute_instance")
idle_batch_pool = _check_job("idle_batch_pool")
stopped_not_deallocated_vms = _check_job("stopped_not_deallocated_vms")
cosmosdb_idle_ru = _check_job("cosmosdb_idle_ru")
cosmosdb_mongo_idle_ru = _check_job("cosmosdb_mongo_idle_ru")
cosmosdb_cassandra_idle_ru = _check_job("cosmosdb_cassandra_idle_ru")
cosmosdb_table_idle_ru = _check_job("cosmosdb_table_idle_ru")
cosmosdb_gremlin_idle_ru = _check_job("cosmosdb_gremlin_idle_ru")
idle_bastion = _check_job("idle_bastion")
idle_firewall = _check_job("idle_firewall")
idle_front_door = _check_job("idle_front_door")
idle_eventhub = _check_job("idle_eventhub")
idle_servicebus_premium = _check_job("idle_servicebus_premium")
idle_signalr = _check_job("idle_signalr")
idle_static_web_app = _check_job("idle_static_web_app")
idle_managed_grafana = _check_job("idle_managed_grafana")
idle_app_configuration = _check_job("idle_app_configuration")
idle_apim = _check_job("idle_apim")
idle_private_endpoints = _check_job("idle_private_endpoints")
idle_managed_hsm = _check_job("idle_managed_hsm")
idle_health_data_fhir = _check_job("idle_health_data_fhir")
idle_traffic_manager = _check_job("idle_traffic_manager")
log_analytics_idle_commitment = _check_job("log_analytics_idle_commitment")
idle_vmss = _check_job("idle_vmss")
aks_idle_nodepool = _check_job("aks_idle_nodepool")
idle_ai_search = _check_job("idle_ai_search")
idle_container_instances = _check_job("idle_container_instances")
idle_vpn_gateway = _check_job("idle_vpn_gateway")
mysql_idle_flexible = _check_job("mysql_idle_flexible")
postgres_idle_flexible = _check_job("postgres_idle_flexible")
idle_openai_ptu = _check_job("idle_openai_ptu")
idle_functions_premium_min_instances = _check_job("idle_functions_premium_min_instances")
idle_logic_apps_standard = _check_job("idle_logic_apps_standard")
vm_sizing_recommendation = _check_job("vm_sizing_recommendation")
premium_disk_downsize = _check_job("premium_disk_downsize")
redis_idle = _check_job("redis_idle")
sql_dtu_underutilized = _check_job("sql_dtu_underutilized")
github_wasted_actions_minutes = _check_job("github_wasted_actions_minutes")
cost_anomaly = _check_job("cost_anomaly")
unallocated_costs = _check_job("unallocated_costs")
zero_utilization = _check_job("zero_utilization")
rightsizing_utilization = _check_job("rightsizing_utilization")
untagged_resources = _check_job("untagged_resources")


# ------------------------------------------------------------------------ ledger jobs

def _ledger(tables: Tables, ctx: RunContext) -> DataFrame:
    return led.ledger_from_exports(tables.cost_lines, ctx.ts)


def cost_export_sync(spark: SparkSession, data_dir: str, prefix: str | None = None,
                     suffix: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Load every billing export line into the cost fact table under ledger names: the
    landed ``cost_lines`` table, or with ``prefix`` all files below it that end in ``suffix``.

    Every delivered line is kept (re-deliveries and re-issues included); the
    table is overwritten, and created with its columns even when empty.
    """
    tables, ctx = _open(spark, data_dir)
    exports = scan_exports(spark, prefix, fmt=fmt, suffix=suffix) if prefix else tables.cost_lines
    ledger = led.ledger_from_exports(exports, ctx.ts)
    path = f"{run_dir(spark, 'cost_fact')}/table"
    sink.overwrite(ledger, path)
    return spark.read.parquet(path)


def provider_cost_sync(spark: SparkSession, exports: list[ProviderExport], root: str | None = None,
                       as_of: dt.datetime | None = None) -> DataFrame:
    """Load the billing exports of several cloud providers into one cost fact table at ``root`` (a new
    one, by default). All lines are stamped with ``as_of``, or with the time of the run."""
    prepare(spark)
    lines = [scan_provider_export(spark, export) for export in exports]
    ledger = reduce(DataFrame.unionByName, lines)
    stamp = timestamp_lit(as_of) if as_of else F.current_timestamp()
    return keyed.replace_table(ledger.withColumn("normalized_at", stamp).select(*LEDGER.names), root or run_dir(spark, "cost_fact"))


def cost_export_append(spark: SparkSession, data_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Append the lines exported at or after ``cutoff`` to a cost fact table holding the
    earlier ones, matching columns by name (a batch with other columns is refused)."""
    tables, ctx = _open(spark, data_dir)
    cutoff_col = timestamp_lit(cutoff) if cutoff else ctx.ts - F.make_interval(days=F.lit(7))
    earlier = tables.cost_lines.filter(F.col("exported_at") < cutoff_col)
    later = tables.cost_lines.filter(F.col("exported_at") >= cutoff_col)
    root = run_dir(spark, "cost_fact")
    keyed.replace_table(led.ledger_from_exports(earlier, ctx.ts), root)
    batch = led.ledger_from_exports(later, ctx.ts)
    return keyed.append_to_table(batch.select(*reversed(batch.columns)), root)


MERGE_COLUMNS = ["line_id", "export_file", "exported_at", "resource_id", "billed_cost", "usage_date"]


def _merge_rows(df: DataFrame) -> DataFrame:
    return df.select("line_id", "export_file", "exported_at", F.col("instance_id").alias("resource_id"),
                     F.col("pre_tax_cost").alias("billed_cost"), F.col("usage_date_time").alias("usage_date"))


def cost_export_merge(spark: SparkSession, data_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Upsert lines exported at or after ``cutoff`` into the table of earlier lines by
    ``line_id``: earlier rows of a re-issued id are replaced. Without a cutoff every
    line is incoming. Only files that hold a re-issued line are written anew."""
    prepare(spark)
    lines = Tables(spark, data_dir).cost_lines
    if cutoff is None:
        target, incoming = lines.limit(0), lines
    else:
        k = timestamp_lit(cutoff)
        target, incoming = lines.filter(F.col("exported_at") < k), lines.filter(F.col("exported_at") >= k)
    root = run_dir(spark, "cost_lines_merged")
    keyed.replace_table(_merge_rows(target), root, "line_id")
    return keyed.merge_into_table(_merge_rows(incoming), root, ["line_id"])


def cost_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed cost per provider, resource, service and usage day."""
    tables, ctx = _open(spark, data_dir)
    return led.daily_cost(_ledger(tables, ctx))


def cost_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed cost per service with its share of total spend."""
    tables, ctx = _open(spark, data_dir)
    return led.cost_by_service(_ledger(tables, ctx))


def cost_by_service_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed cost per service and month, with the change from the month before."""
    tables, ctx = _open(spark, data_dir)
    return led.cost_by_service_month(_ledger(tables, ctx))


def _issues(tables: Tables, *columns: str) -> DataFrame:
    """Every issue of every billing line, with ``columns`` of the ledger."""
    return led.normalize_ledger(tables.cost_lines, columns=["line_id", "export_file", "exported_at", *columns])


def cost_ledger_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bill that counts: every line once, in its latest issue."""
    prepare(spark)
    return led.current_lines(_issues(Tables(spark, data_dir), "provider", "resource_id", "service_name", "resource_group",
                                     "billed_cost", "currency", "usage_date"))


def bill_changes(spark: SparkSession, data_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Past days that lines exported at or after ``cutoff`` (by default 30 days before the latest
    export) changed in the bill, per resource, service and currency, to correct reports already sent."""
    prepare(spark)
    lines = _issues(Tables(spark, data_dir), "resource_id", "service_name", "billed_cost", "currency", "usage_date")
    latest = lines.agg(F.max("exported_at") - F.make_interval(days=F.lit(30)))
    return led.bill_changes(lines, timestamp_lit(cutoff) if cutoff else latest.scalar())


def owner_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole bill per month, currency and owner, with costs that nobody owns spread over the owners."""
    prepare(spark)
    tables = Tables(spark, data_dir)
    bill = led.current_lines(_issues(tables, "resource_id", "billed_cost", "currency", "usage_date"))
    return led.owner_chargeback(bill, resource_owners(tables.resources))


def cost_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed cost per usage day."""
    tables, ctx = _open(spark, data_dir)
    return led.cost_by_day(_ledger(tables, ctx))


def usage_date_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many ledger rows carry a usage date that cannot be read."""
    tables, ctx = _open(spark, data_dir)
    return led.usage_date_rejects(_ledger(tables, ctx))


def csv_export_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the billing lines as CSV export files, then scan them back with the declared
    schema: '' stays '', null stays null, timestamps keep microseconds."""
    prepare(spark)
    lines = Tables(spark, data_dir).cost_lines.drop("tags")
    landing = f"{run_dir(spark, 'csv_exports')}/exports"
    write_csv_exports(lines, landing)
    return scan_exports(spark, landing, fmt="csv")


def inventory_cost_join(spark: SparkSession, data_dir: str, keys: str | list[str] = "resource_id",
                        strategy: str = "left") -> DataFrame:
    """Billing lines joined to the inventory on the resource id (left outer by default).

    Every line is kept, so nothing can be summed before the join. A resource that
    carries a large share of the lines meets a single inventory row: the planner
    broadcasts the inventory when it is small, and otherwise adaptive execution
    splits the oversized partition of the lines across tasks.
    """
    prepare(spark)
    tables = Tables(spark, data_dir)
    left = tables.cost_lines.select("line_id", F.col("instance_id").alias("resource_id"),
                                    F.col("pre_tax_cost").alias("billed_cost"))
    right = tables.resources.select("resource_id", "resource_type", "location",
                                    F.col("resource_group").alias("resource_group_inv"))
    joined = join_inputs([left, right], keys, strategy)
    return joined.select("line_id", "resource_id", "billed_cost", "resource_type", "location", "resource_group_inv")


def tagged_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every resource with owner and environment from its tags ('unknown' when absent)."""
    prepare(spark)
    return tagged_rows(Tables(spark, data_dir).resources)


def cost_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed cost and line count per owner and environment (ids compared ignoring case).

    Lines are summed per resource before the join, so a resource carrying a large
    share of all lines reaches the join as one row.
    """
    prepare(spark)
    tables = Tables(spark, data_dir)
    owners = (tagged_rows(tables.resources)
              .groupBy(F.lower("resource_id").alias("rid"))
              .agg(F.min_by(F.struct("owner", "environment"), "resource_id").alias("o")))
    per_resource = (tables.cost_lines
                    .groupBy(F.lower(F.nullif("instance_id", F.lit(""))).alias("rid"))
                    .agg(F.sum("pre_tax_cost").alias("cost"), F.count(F.lit(1)).alias("n")))
    joined = per_resource.join(owners, "rid", "left")
    return (joined.groupBy(F.coalesce(F.col("o.owner"), F.lit("unknown")).alias("owner"),
                           F.coalesce(F.col("o.environment"), F.lit("unknown")).alias("environment"))
            .agg(F.sum("cost").alias("billed_cost"), F.sum("n").alias("lines")))


def vm_hour_price_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pay-as-you-go Linux hourly price per VM size and region."""
    prepare(spark)
    return price_book(Tables(spark, data_dir).price_items)


# ------------------------------------------------------------------------ metrics jobs

def metric_gaps(spark: SparkSession, data_dir: str, lookback_days: int = 7) -> DataFrame:
    """How completely each resource reported its metrics: idle checks read missing points as no use."""
    tables, ctx = _open(spark, data_dir)
    return gaps_of(tables.resources, tables.metric_points, ctx.ts, lookback_days)


def reservation_plan(spark: SparkSession, data_dir: str, lookback_days: int = 7, term_hours: int = 8760) -> DataFrame:
    """Machines of each size and region worth reserving for a term of ``term_hours``, judged by the
    hours they ran in the lookback window."""
    tables, ctx = _open(spark, data_dir)
    machines = of_type(tables.resources, "Microsoft.Compute/virtualMachines")
    return plan_reservations(machines, tables.metric_points, tables.price_items, ctx.ts, lookback_days, term_hours)


def metrics_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide hourly VM utilisation table of the lookback window, written and returned."""
    tables, ctx = _open(spark, data_dir)
    machines = of_type(tables.resources, "Microsoft.Compute/virtualMachines").select("rid", "resource_name")
    wide = hourly_utilisation(tables.metric_points, machines, ctx.ts, ctx.lookback_days)
    path = f"{run_dir(spark, 'metrics_fact')}/table"
    # Partitioned by day so readers of a window prune whole days.
    wide.withColumn("day", F.to_date("timestamp")).write.mode("overwrite").partitionBy("day").parquet(path)
    return spark.read.parquet(path).select(*wide.columns)


# Grades of the right-sizing check.
# ----------------------------------------------------------------------- findings jobs

def findings_from_rows(spark: SparkSession, data_dir: str, policy_name: str = "zero-utilization",
                       severity: str = "medium") -> DataFrame:
    """The zero-utilization check rows turned into stored findings."""
    tables, ctx = _open(spark, data_dir)
    rows = led.zero_utilization(_ledger(tables, ctx))
    return fnd.to_findings(rows, policy_name, severity, ctx.ts)


def findings_merge(spark: SparkSession, data_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Merge findings detected at or after ``cutoff`` (by default seven days before the latest one)
    into the store of earlier findings, and rewrite the store as a new version."""
    prepare(spark)
    store = Tables(spark, data_dir).findings_store
    if cutoff is None:
        latest = store.agg(F.max("detected_at").alias("latest"))
        k = F.lit(latest.select(F.col("latest") - F.make_interval(days=F.lit(7))).first()[0])
    else:
        k = timestamp_lit(cutoff)
    late = F.coalesce(F.col("detected_at") >= k, F.lit(False))
    root = run_dir(spark, "findings_store")
    sink.write_version(spark, root, store.filter(~late))
    sink.write_version(spark, root, fnd.merge_findings(sink.read_version(spark, root), store.filter(late)))
    return sink.read_version(spark, root)


def findings_summary(spark: SparkSession, data_dir: str, min_findings: int = 1) -> DataFrame:
    """Findings rolled up per resource, largest impact first."""
    prepare(spark)
    return fnd.findings_summary(Tables(spark, data_dir).findings_store, min_findings)


def findings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored findings and their summed impact."""
    prepare(spark)
    return fnd.findings_totals(Tables(spark, data_dir).findings_store)


def findings_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored findings counted and summed per policy."""
    prepare(spark)
    return fnd.findings_by_policy(Tables(spark, data_dir).findings_store)


def findings_by_severity(spark: SparkSession, data_dir: str, severity: str | None = "high") -> DataFrame:
    """Stored findings of one severity, matched ignoring case."""
    prepare(spark)
    return fnd.findings_by_severity(Tables(spark, data_dir).findings_store, severity)


def findings_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row digest: count, total at risk and the first five findings."""
    prepare(spark)
    return fnd.findings_digest(Tables(spark, data_dir).findings_store)


def findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows of all findings, highest impact first, with display defaults."""
    prepare(spark)
    return fnd.findings_report(Tables(spark, data_dir).findings_store)


def remediation_plan(spark: SparkSession, data_dir: str, finding_id: str | None = None,
                     severity: str | None = None) -> DataFrame:
    """Each finding with the allowed remediation action of its policy, or why none applies."""
    prepare(spark)
    return fnd.remediation_plan(Tables(spark, data_dir).findings_store, fnd.remediation_rules(spark),
                                finding_id, severity)


def remediation_plan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supported and unsupported entries of the remediation plan."""
    return fnd.plan_counts(remediation_plan(spark, data_dir))


def iac_address_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings mapped to infrastructure-code addresses through state-file ids."""
    prepare(spark)
    tables = Tables(spark, data_dir)
    return fnd.address_map(tables.findings_store, tables.iac_state)


def waste_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every resource with open findings once, with its owner, its infrastructure-code addresses and
    its bill of the last 30 days in dollars."""
    tables, ctx = _open(spark, data_dir)
    bill = led.current_lines(_issues(tables, "resource_id", "billed_cost", "currency", "usage_date"))
    day = parse_any_usage_date("usage_date").cast("timestamp")
    recent = bill.where((F.col("currency") == "USD") & (day >= ctx.ts - F.make_interval(days=F.lit(30))) & (day < ctx.ts))
    return fnd.waste_worklist(tables.findings_store, resource_owners(tables.resources), tables.iac_state, recent)


def findings_to_database(spark: SparkSession, data_dir: str, url: str, table: str, mode: str = "overwrite",
                         schema: str | None = None, properties: dict | None = None) -> DataFrame:
    """Write the findings store to a relational database over JDBC (overwrite, append, or
    merge, which a plain JDBC table receives as an append) and return what was written.

    The JDBC driver jar for ``url`` must be on the cluster's class path.
    """
    prepare(spark)
    findings = Tables(spark, data_dir).findings_store
    sink.jdbc_writer(findings, url, table, mode, schema=schema, properties=properties).save()
    return findings


def table_preview(spark: SparkSession, data_dir: str, table: str = "findings_store", n: int = 200) -> DataFrame:
    """Up to ``n`` rows of one loaded table, for browsing."""
    prepare(spark)
    return Tables(spark, data_dir)[table].limit(n)


# ---------------------------------------------------------------------- streaming jobs

def _stream_source(data_dir: str, name: str) -> str:
    """The landed table as a pattern that only its own path matches: a stream reads a
    single file, unlike a folder, only through a pattern."""
    folder, _, table = table_path(data_dir, name).rpartition("/")
    return f"{folder}/{{{table}}}"


def cost_export_stream(spark: SparkSession, data_dir: str, landing: str | None = None, table: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Ingest landed billing export files incrementally into the cost fact table and return
    the table once the stream has drained.

    Pass the same ``table`` and ``checkpoint`` on every run to resume where the
    previous run stopped: files already read are skipped and no line is written
    twice. Without them the run starts a fresh table under the shared folder.
    """
    prepare(spark)
    root = run_dir(spark, "cost_stream")
    source = landing or _stream_source(data_dir, "cost_lines")
    table = table or f"{root}/table"
    drain(start_export_ingest(spark, source, table, checkpoint or f"{root}/checkpoint", max_files_per_trigger=1000))
    return read_export_lines(spark, table)


def metric_stream_daily(spark: SparkSession, data_dir: str, landing: str | None = None, table: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Stream metric points into daily per-resource totals, dropping points more than a day
    late; ``table`` and ``checkpoint`` resume an earlier run as for the export stream."""
    prepare(spark)
    root = run_dir(spark, "metric_stream")
    source = landing or _stream_source(data_dir, "metric_points")
    table = table or f"{root}/table"
    drain(start_daily_totals(spark, source, table, checkpoint or f"{root}/checkpoint", max_files_per_trigger=1000))
    return read_daily_totals(spark, table)


# ------------------------------------------------------------------ spec runs and SQL

def spec_run_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the shipped spec over ``data_dir``: load the ledger, run every check and
    merge all findings into the findings store; returns the merged store."""
    tables, ctx = _open(spark, data_dir)
    out = spec.run_spec(spark, spec.default_spec(data_dir), ctx, run_dir(spark, "warehouse"))
    return out["findings"]


def resource_group_audit(spark: SparkSession, data_dir: str, entries: list[AuditEntry] | None = None) -> DataFrame:
    """Resources flagged by several checks, each with its own resource group and lookback, and why."""
    tables, ctx = _open(spark, data_dir)
    return audit(tables, ctx, DEFAULT_AUDIT if entries is None else entries)


# Checks run when none are given: name, severity, SQL text over ``fact_cost`` and the landed tables.
SQL_CHECKS = [
    ("zero-utilization", "medium", """
        SELECT provider, resource_id, service_name, billed_cost FROM fact_cost
        WHERE service_name = 'Virtual Machines' AND billed_cost > 0"""),
    ("no-tags", "low", "SELECT resource_id FROM resources WHERE tags IS NULL OR size(tags) = 0"),
]


def sql_checks_run(spark: SparkSession, data_dir: str, checks: list[tuple[str, str, str]] | None = None,
                   store: str | None = None) -> DataFrame:
    """Run checks written as SQL and merge their findings into the findings store at ``store`` (a new
    one, by default); returns this run's findings. The store changes only after every check succeeded."""
    tables, ctx = _open(spark, data_dir)
    spec.register_views(spark, {"fact_cost": _ledger(tables, ctx), **{name: tables[name] for name in LANDED_TABLES}})
    root = run_dir(spark, "sql_checks")
    spark.createDataFrame([], FINDING).write.parquet(f"{root}/findings")
    for name, severity, text in SQL_CHECKS if checks is None else checks:
        fnd.to_findings(spark.sql(text), name, severity, ctx.ts, missing="unknown") \
            .write.mode("append").parquet(f"{root}/findings")
    found = spark.read.schema(FINDING).parquet(f"{root}/findings")
    store = store or f"{root}/store"
    existing = found.limit(0) if sink.current_version(spark, store) is None else sink.read_version(spark, store)
    sink.write_version(spark, store, fnd.merge_findings(existing, found))
    return found


# Asked when no question is given: the tables there are, and their sizes.
DEFAULT_ADHOC_SQL = """
SELECT 'cost_lines' AS table_name, count(*) AS row_count FROM cost_lines
UNION ALL SELECT 'resources', count(*) FROM resources
UNION ALL SELECT 'metric_points', count(*) FROM metric_points
UNION ALL SELECT 'findings_store', count(*) FROM findings_store
"""


def adhoc_sql(spark: SparkSession, data_dir: str, sql: str = DEFAULT_ADHOC_SQL) -> DataFrame:
    """Register the landed tables as views and run SQL text over them."""
    prepare(spark)
    tables = Tables(spark, data_dir)
    names = ["cost_lines", "resources", "metric_points", "findings_store"]
    spec.register_views(spark, {n: tables[n] for n in names})
    return spec.adhoc_sql(spark, sql)

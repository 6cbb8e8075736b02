"""The check catalogue: waste, right-sizing and idle-resource checks over the
inventory, metric points, price book, ledger and CI run log.

Each check is a function ``(tables, ctx) -> DataFrame`` returning one row per
flagged item with ``billed_cost`` (the monthly cost at risk, or the window's
cost where stated) and the evidence columns of that check. ``CHECKS`` lists
every check with its severity; ``costsieve.operators.findings.to_findings``
turns any of them into stored findings.

Families:
    inventory only     predicates over the resource snapshot and fixed rates
    inventory + price  the same, priced from the price book
    metric rollup      resources left-joined to a per-resource rollup of the
                       lookback window (no points = 0 = idle)
    per-point          checks that aggregate points themselves (no points = no row)
    ledger             checks over billing lines
    recommendation     smaller VM sizes, cheaper disk tiers
    run log            CI minutes wasted by failing workflows
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costsieve.functions import (
    DAYS_PER_MONTH,
    HOURS_PER_MONTH,
    age_days,
    lower_id,
    money_round,
    region_key,
    strip_prefix,
    whole_number,
)
from costsieve.operators import ledger as led
from costsieve.operators.inventory import empty_or_null, of_type, untagged, with_child_count
from costsieve.operators.metrics import hourly_utilisation, rollup
from costsieve.operators.prices import match_first_price, vm_hour_price_book, vm_price_lookup
from costsieve.operators.recommend import disk_downsize, vm_rightsize
from costsieve.plans.context import RunContext
from costsieve.sources.tables import Tables


def prop(name: str) -> Column:
    """A type-specific field of the inventory record."""
    return F.col("props")[name]


@dataclass(frozen=True)
class Check:
    name: str
    severity: str
    family: str
    build: Callable[[Tables, RunContext], DataFrame]
    # Column holding the cost at risk of a flagged row.
    impact: str = "billed_cost"

    def __call__(self, tables: Tables, ctx: RunContext) -> DataFrame:
        return self.build(tables, ctx)

    @property
    def provider(self) -> str:
        return "github" if self.family == "run-log" else "azure"

    @property
    def reason(self) -> str:
        """Why a row is flagged: the first sentence of the check's description."""
        return " ".join((self.build.__doc__ or self.name).split()).split(". ")[0].rstrip(".")


# Service a finding is filed under when the check's rows don't name one, by check.
SERVICES = {
    "unattached_disks": "Disks",
    "premium_disk_downsize": "Disks",
    "idle_premiumv2_disk_overage": "Disks",
    "old_snapshots": "Snapshots",
    "unassociated_public_ips": "Public IP addresses",
    "idle_public_ip_prefix": "Public IP addresses",
    "orphaned_nsgs": "Network security groups",
    "idle_nat_gateways": "NAT gateways",
    "idle_load_balancers": "Load balancers",
    "idle_app_gateways": "Application gateways",
    "idle_dns_zone": "DNS zones",
    "idle_app_service_plans": "App Service",
    "empty_storage_accounts": "Storage accounts",
    "idle_container_registries": "Container registries",
    "idle_acr_geo_replication": "Container registries",
    "idle_container_apps_dedicated": "Container apps",
    "idle_fleet_manager": "Kubernetes fleets",
    "idle_aml_compute_cluster": "Machine learning",
    "idle_aml_compute_instance": "Machine learning",
    "idle_batch_pool": "Batch",
    "stopped_not_deallocated_vms": "Virtual machines",
    "vm_sizing_recommendation": "Virtual machines",
    "cosmosdb_idle_ru": "Cosmos DB",
    "cosmosdb_mongo_idle_ru": "Cosmos DB",
    "cosmosdb_cassandra_idle_ru": "Cosmos DB",
    "cosmosdb_table_idle_ru": "Cosmos DB",
    "cosmosdb_gremlin_idle_ru": "Cosmos DB",
    "idle_bastion": "Bastion",
    "idle_firewall": "Firewall",
    "idle_front_door": "Front Door",
    "idle_eventhub": "Event Hubs",
    "idle_servicebus_premium": "Service Bus",
    "idle_signalr": "SignalR",
    "idle_static_web_app": "Static web apps",
    "idle_managed_grafana": "Managed Grafana",
    "idle_app_configuration": "App Configuration",
    "idle_apim": "API Management",
    "idle_private_endpoints": "Private endpoints",
    "idle_managed_hsm": "Managed HSM",
    "idle_health_data_fhir": "Health data",
    "idle_traffic_manager": "Traffic Manager",
    "log_analytics_idle_commitment": "Log Analytics",
    "idle_vmss": "Scale sets",
    "aks_idle_nodepool": "Kubernetes",
    "idle_ai_search": "AI Search",
    "idle_container_instances": "Container instances",
    "idle_vpn_gateway": "VPN gateways",
    "mysql_idle_flexible": "MySQL",
    "postgres_idle_flexible": "PostgreSQL",
    "idle_openai_ptu": "OpenAI",
    "idle_functions_premium_min_instances": "Functions",
    "idle_logic_apps_standard": "Logic Apps",
    "redis_idle": "Redis",
    "sql_dtu_underutilized": "SQL databases",
    "github_wasted_actions_minutes": "Actions",
    "untagged_resources": "Inventory",
}

CHECKS: dict[str, Check] = {}


def check(name: str, severity: str, family: str, impact: str = "billed_cost"):
    """Add the decorated function to ``CHECKS`` under ``name``."""
    def register(fn):
        CHECKS[name] = Check(name, severity, family, fn, impact)
        return fn
    return register


def _rid_out() -> Column:
    return F.col("rid").alias("resource_id")


def _monthly(rate: float | Column) -> Column:
    """An hourly rate priced for a 730-hour month, rounded to cents."""
    rate = F.lit(rate) if not isinstance(rate, Column) else rate
    return money_round(rate * F.lit(HOURS_PER_MONTH), 2)


def _rollup(t: Tables, ctx: RunContext, metrics, how: str, name: str, keys=("rid",), only: DataFrame | None = None) -> DataFrame:
    """Per-key rollup of the lookback window, from the run's shared window table when present."""
    return rollup(t.metric_points if "metric_window" not in t.frames else None, metrics, ctx.ts,
                  ctx.lookback_days, how=how, name=name, keys=keys, window=t.frames.get("metric_window"), only=only)


def _with_rollup(res: DataFrame, t: Tables, ctx: RunContext, metrics, how: str, name: str) -> DataFrame:
    """Left-join the per-resource rollup of the window; resources without points get 0."""
    r = _rollup(t, ctx, metrics, how, name, only=res)
    return res.join(r, "rid", "left").withColumn(name, F.coalesce(F.col(name), F.lit(0.0)))


def _vm_price(df: DataFrame, t: Tables, size_col: str, out: str, *, fixed_region: str | None = None,
              ignore_case: bool = False) -> DataFrame:
    book = t.frames.get("vm_price_book")
    book = vm_hour_price_book(t.price_items) if book is None else book
    return vm_price_lookup(book, df, region_col="location", size_col=size_col,
                           out=out, fixed_region=fixed_region, ignore_case=ignore_case)


# --------------------------------------------------------------------------- inventory only

@check("unattached_disks", "medium", "inventory")
def unattached_disks(t: Tables, ctx: RunContext) -> DataFrame:
    """Managed disks attached to no machine, priced per GiB-month."""
    d = of_type(t.resources, "Microsoft.Compute/disks").filter(prop("disk_state") == "Unattached")
    return d.select(_rid_out(), "resource_name", "resource_group", prop("size_gb").alias("size_gb"),
                    F.col("sku_name").alias("sku"), "location",
                    money_round(prop("size_gb") * F.lit(0.045), 2).alias("billed_cost"))


@check("old_snapshots", "low", "inventory")
def old_snapshots(t: Tables, ctx: RunContext) -> DataFrame:
    """Disk snapshots older than 30 whole days, priced per GiB-month."""
    s = (of_type(t.resources, "Microsoft.Compute/snapshots")
         .withColumn("age_days", age_days(prop("time_created"), ctx.ts))
         .filter(F.col("age_days") > 30))
    return s.select(_rid_out(), "resource_name", "resource_group", prop("size_gb").alias("size_gb"),
                    F.col("sku_name").alias("sku"), "age_days", "location",
                    money_round(prop("size_gb") * F.lit(0.05), 2).alias("billed_cost"))


@check("unassociated_public_ips", "medium", "inventory")
def unassociated_public_ips(t: Tables, ctx: RunContext) -> DataFrame:
    """Public IP addresses bound to no interface or gateway."""
    ips = of_type(t.resources, "Microsoft.Network/publicIPAddresses").filter(prop("ip_configuration_id").isNull())
    return ips.select(_rid_out(), "resource_name", "resource_group", F.col("sku_name").alias("sku"),
                      prop("allocation_method").alias("allocation_method"), "location",
                      F.lit(3.65).alias("billed_cost"))


@check("orphaned_nsgs", "low", "inventory")
def orphaned_nsgs(t: Tables, ctx: RunContext) -> DataFrame:
    """Network security groups attached to neither subnets nor interfaces (governance, no cost)."""
    n = (of_type(t.resources, "Microsoft.Network/networkSecurityGroups")
         .filter(empty_or_null(prop("subnet_ids")) & empty_or_null(prop("nic_ids"))))
    return n.select(_rid_out(), "resource_name", "resource_group", "location", F.lit(0.0).alias("billed_cost"))


@check("idle_nat_gateways", "medium", "inventory")
def idle_nat_gateways(t: Tables, ctx: RunContext) -> DataFrame:
    """NAT gateways attached to no subnet."""
    n = of_type(t.resources, "Microsoft.Network/natGateways").filter(empty_or_null(prop("subnet_ids")))
    return n.select(_rid_out(), "resource_name", "resource_group", F.col("sku_name").alias("sku"), "location",
                    _monthly(0.045).alias("billed_cost"))


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)) == 0


@check("idle_load_balancers", "medium", "inventory")
def idle_load_balancers(t: Tables, ctx: RunContext) -> DataFrame:
    """Load balancers with backend pools, none of which has an IP configuration."""
    pools = prop("backend_pools")
    lb = (of_type(t.resources, "Microsoft.Network/loadBalancers")
          .filter((F.coalesce(F.size(pools), F.lit(0)) > 0)
                  & F.forall(pools, lambda p: _zero(p["ip_config_count"]))))
    return lb.select(_rid_out(), "resource_name", "resource_group", F.col("sku_name").alias("sku"), "location",
                     _monthly(0.025).alias("billed_cost"))


@check("idle_app_gateways", "medium", "inventory")
def idle_app_gateways(t: Tables, ctx: RunContext) -> DataFrame:
    """Application gateways whose backend pools have neither addresses nor IP configurations."""
    pools = prop("backend_pools")
    gw = (of_type(t.resources, "Microsoft.Network/applicationGateways")
          .filter((F.coalesce(F.size(pools), F.lit(0)) > 0)
                  & F.forall(pools, lambda p: _zero(p["address_count"]) & _zero(p["ip_config_count"]))))
    return gw.select(_rid_out(), "resource_name", "resource_group", F.col("sku_name").alias("sku"), "location",
                     _monthly(0.208).alias("billed_cost"))


@check("idle_dns_zone", "low", "inventory")
def idle_dns_zone(t: Tables, ctx: RunContext) -> DataFrame:
    """DNS zones holding only the default record sets."""
    z = (of_type(t.resources, "Microsoft.Network/dnszones")
         .withColumn("record_set_count", F.coalesce(prop("record_set_count"), F.lit(2)).cast("bigint"))
         .filter(F.col("record_set_count") <= 2))
    return z.select(_rid_out(), "resource_name", "record_set_count", F.lit(0.50).alias("billed_cost"))


@check("idle_app_service_plans", "medium", "inventory")
def idle_app_service_plans(t: Tables, ctx: RunContext) -> DataFrame:
    """App Service plans hosting no sites."""
    p = of_type(t.resources, "Microsoft.Web/serverFarms").filter(_zero(prop("number_of_sites")))
    cost = F.when(F.col("sku_name") == "F1", F.lit(0.0)).otherwise(F.lit(13.14))
    return p.select(_rid_out(), "resource_name", "resource_group", F.col("sku_name").alias("sku"), "location",
                    cost.alias("billed_cost"))


@check("idle_premiumv2_disk_overage", "low", "inventory")
def idle_premiumv2_disk_overage(t: Tables, ctx: RunContext) -> DataFrame:
    """Unattached Premium SSD v2 / Ultra disks paying for IOPS or throughput above the free baseline."""
    d = (of_type(t.resources, "Microsoft.Compute/disks")
         .filter(F.col("sku_name").isin("PremiumV2_LRS", "UltraSSD_LRS") & (prop("disk_state") == "Unattached"))
         .withColumn("overage_iops", F.greatest(F.lit(0), F.coalesce(prop("iops"), F.lit(0)) - 3000).cast("bigint"))
         .withColumn("overage_mbps", F.greatest(F.lit(0), F.coalesce(prop("mbps"), F.lit(0)) - 125).cast("bigint"))
         .filter((F.col("overage_iops") > 0) | (F.col("overage_mbps") > 0)))
    cost = (F.col("overage_iops") * F.lit(0.000007) + F.col("overage_mbps") * F.lit(0.000055)) * HOURS_PER_MONTH
    return d.select(_rid_out(), "resource_name", F.col("sku_name").alias("sku"), "overage_iops", "overage_mbps",
                    money_round(cost, 2).alias("billed_cost"))


def _parents(t: Tables) -> DataFrame:
    """Distinct parent ids (lower case): a parent with millions of children is one row."""
    return (t.resources.filter(F.col("parent_id").isNotNull())
            .select(lower_id("parent_id").alias("rid")).distinct())


def _listing_ok() -> Column:
    return F.coalesce(prop("listing_failed"), F.lit(False)) == F.lit(False)


@check("empty_storage_accounts", "low", "inventory")
def empty_storage_accounts(t: Tables, ctx: RunContext) -> DataFrame:
    """Storage accounts without blob containers (accounts whose listing failed are skipped)."""
    accounts = of_type(t.resources, "Microsoft.Storage/storageAccounts").filter(_listing_ok())
    empty = accounts.join(_parents(t), "rid", "left_anti")
    return empty.select(_rid_out(), "resource_name", "resource_group", F.col("sku_name").alias("sku"), "location",
                        F.lit(0.0).alias("billed_cost"))


@check("idle_container_registries", "medium", "inventory")
def idle_container_registries(t: Tables, ctx: RunContext) -> DataFrame:
    """Standard and Premium registries without repositories."""
    regs = (of_type(t.resources, "Microsoft.ContainerRegistry/registries")
            .filter(F.col("sku_name").isin("Standard", "Premium") & _listing_ok()))
    empty = regs.join(_parents(t), "rid", "left_anti")
    rate = F.when(F.col("sku_name") == "Standard", F.lit(0.6666)).otherwise(F.lit(1.6666))
    return empty.select(_rid_out(), "resource_name", "resource_group", F.col("sku_name").alias("sku"), "location",
                        money_round(rate * DAYS_PER_MONTH, 2).alias("billed_cost"))


@check("idle_acr_geo_replication", "medium", "inventory")
def idle_acr_geo_replication(t: Tables, ctx: RunContext) -> DataFrame:
    """Premium registries paying for replicas outside their home region."""
    home = region_key("location")
    extra = F.size(F.filter(F.coalesce(prop("replica_locations"), F.array().cast("array<string>")),
                            lambda r: F.lower(F.translate(r, " ", "")) != home))
    regs = (of_type(t.resources, "Microsoft.ContainerRegistry/registries")
            .filter(F.col("sku_name") == "Premium")
            .withColumn("extra_replica_count", extra.cast("bigint"))
            .filter(F.col("extra_replica_count") > 0))
    return regs.select(_rid_out(), "resource_name", F.col("location").alias("primary_location"),
                       "extra_replica_count",
                       money_round(F.col("extra_replica_count") * F.lit(1.6666) * DAYS_PER_MONTH, 2)
                       .alias("billed_cost"))


@check("idle_public_ip_prefix", "medium", "inventory")
def idle_public_ip_prefix(t: Tables, ctx: RunContext) -> DataFrame:
    """Public IP prefixes from which no address is allocated."""
    prefixes = of_type(t.resources, "Microsoft.Network/publicIPPrefixes")
    refs = (of_type(t.resources, "Microsoft.Network/publicIPAddresses")
            .filter(prop("public_ip_prefix_id").isNotNull())
            .groupBy(lower_id(prop("public_ip_prefix_id")).alias("rid")).agg(F.count(F.lit(1)).alias("allocated_count")))
    out = (prefixes.join(refs, "rid", "left")
           .withColumn("allocated_count", F.coalesce(F.col("allocated_count"), F.lit(0)).cast("bigint"))
           .withColumn("reserved_addresses", F.expr("shiftleft(1L, 32 - props.prefix_length)"))
           .filter(F.col("allocated_count") == 0))
    return out.select(_rid_out(), "resource_name", "reserved_addresses", "allocated_count",
                      money_round(F.col("reserved_addresses") * F.lit(3.65), 2).alias("billed_cost"))


@check("idle_container_apps_dedicated", "medium", "inventory")
def idle_container_apps_dedicated(t: Tables, ctx: RunContext) -> DataFrame:
    """Dedicated workload profiles of container app environments that host no apps."""
    envs = with_child_count(of_type(t.resources, "Microsoft.App/managedEnvironments"), t.resources, "app_count",
                            child_type="Microsoft.App/containerApps")
    profiles = (envs.filter(F.col("app_count") == 0)
                .select("rid", "resource_name", "app_count", F.explode(prop("workload_profiles")).alias("wp"))
                .filter(~F.coalesce(F.col("wp.profile_type") == "Consumption", F.lit(False)))
                .withColumn("min_nodes", F.coalesce(F.col("wp.min_count"), F.lit(0)).cast("bigint")))
    cost = (F.lit(0.10) + F.col("min_nodes") * 4 * F.lit(0.057077)) * HOURS_PER_MONTH
    return profiles.select(_rid_out(), "resource_name", F.col("wp.name").alias("profile_name"),
                           F.col("wp.profile_type").alias("workload_profile_type"), "min_nodes", "app_count",
                           money_round(cost, 2).alias("billed_cost"))


# ------------------------------------------------------------------- inventory + price book

@check("idle_fleet_manager", "medium", "inventory+price")
def idle_fleet_manager(t: Tables, ctx: RunContext) -> DataFrame:
    """Fleet managers running a hub but managing no member clusters."""
    fleets = (with_child_count(of_type(t.resources, "Microsoft.ContainerService/fleets")
                               .filter(prop("has_hub") == F.lit(True)),
                               t.resources, "member_cluster_count",
                               child_type="Microsoft.ContainerService/fleets/members")
              .withColumn("hub_vm_size", F.lit("Standard_DS3_v2")))
    priced = _vm_price(fleets, t, "hub_vm_size", "hourly_price")
    kept = priced.filter((F.col("member_cluster_count") == 0) & (F.col("hourly_price") > 0))
    return kept.select(_rid_out(), "resource_name", "member_cluster_count", "hub_vm_size", "hourly_price",
                       _monthly(F.col("hourly_price")).alias("billed_cost"))


def _ml_computes(t: Tables, kind: str) -> DataFrame:
    return (of_type(t.resources, "Microsoft.MachineLearningServices/workspaces/computes")
            .filter(F.col("kind") == kind).withColumn("vm_size", prop("vm_size")))


@check("idle_aml_compute_cluster", "high", "inventory+price")
def idle_aml_compute_cluster(t: Tables, ctx: RunContext) -> DataFrame:
    """Machine-learning clusters that keep nodes running at their minimum scale."""
    c = _ml_computes(t, "AmlCompute").withColumn("min_instances", prop("min_instances"))
    priced = _vm_price(c, t, "vm_size", "hourly_price_per_node")
    kept = priced.filter((F.col("min_instances") > 0) & (F.col("hourly_price_per_node") > 0))
    return kept.select("resource_id", "resource_name", "vm_size", "min_instances", "hourly_price_per_node",
                       _monthly(F.col("min_instances") * F.col("hourly_price_per_node")).alias("billed_cost"))


@check("idle_aml_compute_instance", "medium", "inventory+price")
def idle_aml_compute_instance(t: Tables, ctx: RunContext) -> DataFrame:
    """Running machine-learning compute instances without idle shutdown."""
    c = (_ml_computes(t, "ComputeInstance").filter(prop("state") == "Running")
         .filter(_zero(prop("idle_shutdown_minutes"))).withColumn("state", prop("state")))
    priced = _vm_price(c, t, "vm_size", "hourly_price").filter(F.col("hourly_price") > 0)
    return priced.select("resource_id", "resource_name", "vm_size", "state", "hourly_price",
                         _monthly(F.col("hourly_price")).alias("billed_cost"))


@check("idle_batch_pool", "medium", "inventory+price")
def idle_batch_pool(t: Tables, ctx: RunContext) -> DataFrame:
    """Batch pools keeping dedicated nodes while the account runs no jobs."""
    pools = of_type(t.resources, "Microsoft.Batch/batchAccounts/pools")
    # The active job count is account-wide: one scalar over every pool read.
    active = pools.agg(F.coalesce(F.sum(prop("active_job_count")), F.lit(0)).cast("bigint")).scalar()
    p = (pools.withColumn("vm_size", prop("vm_size")).withColumn("dedicated_nodes", prop("dedicated_nodes"))
         .withColumn("active_job_count", active))
    priced = _vm_price(p, t, "vm_size", "hourly_price_per_node", ignore_case=True)
    kept = priced.filter((F.col("dedicated_nodes") > 0) & (F.col("active_job_count") == 0)
                         & (F.col("hourly_price_per_node") > 0))
    return kept.select("resource_id", "resource_name", "vm_size", "dedicated_nodes", "active_job_count",
                       "hourly_price_per_node",
                       _monthly(F.col("dedicated_nodes") * F.col("hourly_price_per_node")).alias("billed_cost"))


@check("stopped_not_deallocated_vms", "high", "inventory+price")
def stopped_not_deallocated_vms(t: Tables, ctx: RunContext) -> DataFrame:
    """Virtual machines stopped from inside the guest, still allocated and billed."""
    vms = (of_type(t.resources, "Microsoft.Compute/virtualMachines").filter(prop("power_state") == "VM stopped")
           .withColumn("vm_size", prop("vm_size")))
    priced = _vm_price(vms, t, "vm_size", "hourly_price").filter(F.col("hourly_price") > 0)
    return priced.select(_rid_out(), "resource_name", "resource_group", "vm_size", "hourly_price",
                         _monthly(F.col("hourly_price")).alias("billed_cost"))


# ------------------------------------------------------------------------ metric rollups

def _cosmos(t: Tables, ctx: RunContext, account_filter: Column, child_kinds: tuple[str, ...]) -> DataFrame:
    caps = F.coalesce(prop("capabilities"), F.array().cast("array<string>"))
    accounts = (of_type(t.resources, "Microsoft.DocumentDB/databaseAccounts")
                .filter(~F.array_contains(caps, "EnableServerless")).filter(account_filter))
    throughput = (t.resources.filter(F.col("kind").isin(*child_kinds) & F.col("parent_id").isNotNull())
                  .groupBy(lower_id("parent_id").alias("rid"))
                  .agg(F.sum(whole_number(prop("throughput"))).alias("provisioned_ru")))
    acc = accounts.join(throughput, "rid", "left")
    acc = _with_rollup(acc, t, ctx, ["TotalRequestUnits"], "total", "total_ru_consumed")
    kept = acc.filter((F.col("provisioned_ru") > 0)
                      & (F.col("total_ru_consumed") < F.col("provisioned_ru") * F.lit(0.01)))
    cost = F.col("provisioned_ru").cast("double") / F.lit(100.0) * F.lit(0.008) * HOURS_PER_MONTH
    return kept.select(_rid_out(), "resource_name", "provisioned_ru", "total_ru_consumed",
                       money_round(cost, 2).alias("billed_cost"), ctx.lookback.alias("lookback_days"))


def _has_cap(name: str) -> Column:
    return F.array_contains(F.coalesce(prop("capabilities"), F.array().cast("array<string>")), name)


@check("cosmosdb_idle_ru", "medium", "metric")
def cosmosdb_idle_ru(t, ctx):
    """Cosmos DB accounts consuming under 1% of their provisioned database throughput."""
    return _cosmos(t, ctx, F.lit(True), ("sqlDatabases",))


@check("cosmosdb_mongo_idle_ru", "medium", "metric")
def cosmosdb_mongo_idle_ru(t, ctx):
    """MongoDB-API Cosmos accounts consuming under 1% of provisioned throughput."""
    return _cosmos(t, ctx, F.col("kind") == "MongoDB", ("mongodbDatabases",))


@check("cosmosdb_cassandra_idle_ru", "medium", "metric")
def cosmosdb_cassandra_idle_ru(t, ctx):
    """Cassandra-API Cosmos accounts consuming under 1% of provisioned keyspace throughput."""
    return _cosmos(t, ctx, _has_cap("EnableCassandra"), ("cassandraKeyspaces",))


@check("cosmosdb_table_idle_ru", "medium", "metric")
def cosmosdb_table_idle_ru(t, ctx):
    """Table-API Cosmos accounts consuming under 1% of provisioned table throughput."""
    return _cosmos(t, ctx, _has_cap("EnableTable"), ("tables",))


@check("cosmosdb_gremlin_idle_ru", "medium", "metric")
def cosmosdb_gremlin_idle_ru(t, ctx):
    """Gremlin-API Cosmos accounts consuming under 1% of database plus graph throughput."""
    return _cosmos(t, ctx, _has_cap("EnableGremlin"), ("gremlinDatabases", "gremlinGraphs"))


def _idle_total(t: Tables, ctx: RunContext, resource_type: str, metrics, total_name: str,
                select: list, cost: Column, where: Column | None = None,
                keep: Column | None = None, prepare=None) -> DataFrame:
    """Resources of a type with a zero (or low) total over the window."""
    res = of_type(t.resources, resource_type)
    if where is not None:
        res = res.filter(where)
    if prepare is not None:
        res = prepare(res)
    res = _with_rollup(res, t, ctx, metrics, "total", total_name)
    res = res.filter(keep if keep is not None else F.col(total_name) == 0)
    return res.select(_rid_out(), *select, cost.alias("billed_cost"), ctx.lookback.alias("lookback_days"))


@check("idle_bastion", "medium", "metric")
def idle_bastion(t, ctx):
    """Bastion hosts with no sessions in the lookback window."""
    sku = F.col("sku")
    cost = (F.when(sku == "Standard", _monthly(0.29)).when(sku == "Premium", _monthly(0.45))
            .otherwise(_monthly(0.19)))
    return _idle_total(t, ctx, "Microsoft.Network/bastionHosts", ["sessions"], "total_sessions",
                       ["resource_name", "sku", "total_sessions"], cost,
                       prepare=lambda r: r.withColumn("sku", F.coalesce(F.col("sku_name"), F.lit("Basic"))))


@check("idle_firewall", "high", "metric")
def idle_firewall(t, ctx):
    """Firewalls that processed no data in the lookback window."""
    tier = F.col("tier")
    cost = (F.when(tier == "Basic", _monthly(0.395)).when(tier == "Premium", _monthly(1.75))
            .otherwise(_monthly(1.25)))
    return _idle_total(t, ctx, "Microsoft.Network/azureFirewalls", ["DataProcessed"], "total_bytes_processed",
                       ["resource_name", "tier", "total_bytes_processed"], cost,
                       prepare=lambda r: r.withColumn("tier", F.coalesce(F.col("sku_tier"), F.lit("Standard"))))


@check("idle_front_door", "medium", "metric")
def idle_front_door(t, ctx):
    """Front Door profiles that served no requests in the lookback window."""
    cost = money_round(F.when(F.col("sku").contains("Premium"), F.lit(412.50)).otherwise(F.lit(35.0)), 2)
    return _idle_total(t, ctx, "Microsoft.Cdn/profiles", ["RequestCount"], "total_requests",
                       ["resource_name", "sku", "total_requests"], cost,
                       prepare=lambda r: r.withColumn("sku", F.col("sku_name")))


@check("idle_eventhub", "medium", "metric")
def idle_eventhub(t, ctx):
    """Standard Event Hubs namespaces that received no messages."""
    return _idle_total(t, ctx, "Microsoft.EventHub/namespaces", ["IncomingMessages"], "total_incoming_messages",
                       ["resource_name", "throughput_units", "total_incoming_messages"],
                       _monthly(F.col("throughput_units") * F.lit(0.03)),
                       where=F.col("sku_name") == "Standard",
                       prepare=lambda r: r.withColumn("throughput_units", F.col("sku_capacity")))


@check("idle_servicebus_premium", "high", "metric")
def idle_servicebus_premium(t, ctx):
    """Premium Service Bus namespaces that received no messages."""
    return _idle_total(t, ctx, "Microsoft.ServiceBus/namespaces", ["IncomingMessages"], "total_incoming_messages",
                       ["resource_name", "messaging_units", "total_incoming_messages"],
                       _monthly(F.col("messaging_units") * F.lit(0.9275)),
                       where=F.col("sku_name") == "Premium",
                       prepare=lambda r: r.withColumn("messaging_units", F.col("sku_capacity")))


@check("idle_signalr", "medium", "metric")
def idle_signalr(t, ctx):
    """Paid SignalR services without connections."""
    rate = F.when(F.col("sku").contains("Premium"), F.lit(2.00)).otherwise(F.lit(1.61))
    return _idle_total(t, ctx, "Microsoft.SignalRService/SignalR", ["ConnectionCount"], "total_connections",
                       ["resource_name", "sku", "unit_count", "total_connections"],
                       money_round(F.col("unit_count") * rate * DAYS_PER_MONTH, 2),
                       where=~F.col("sku_name").startswith("Free"),
                       prepare=lambda r: r.withColumn("sku", F.col("sku_name"))
                       .withColumn("unit_count", F.col("sku_capacity")))


@check("idle_static_web_app", "low", "metric")
def idle_static_web_app(t, ctx):
    """Standard static web apps without site hits."""
    return _idle_total(t, ctx, "Microsoft.Web/staticSites", ["SiteHits"], "total_hits",
                       ["resource_name", "sku", "total_hits"], money_round(F.lit(9.0), 2),
                       where=F.lower(F.col("sku_name")) == "standard",
                       prepare=lambda r: r.withColumn("sku", F.col("sku_name")))


@check("idle_managed_grafana", "low", "metric")
def idle_managed_grafana(t, ctx):
    """Standard managed Grafana workspaces without HTTP requests."""
    return _idle_total(t, ctx, "Microsoft.Dashboard/grafana", ["HttpRequestCount"], "total_requests",
                       ["resource_name", "sku", "total_requests"], _monthly(0.042808),
                       where=F.lower(F.col("sku_name")) == "standard",
                       prepare=lambda r: r.withColumn("sku", F.col("sku_name")))


@check("idle_app_configuration", "low", "metric")
def idle_app_configuration(t, ctx):
    """Paid App Configuration stores without incoming requests."""
    rate = F.when(F.col("sku") == "Premium", F.lit(9.60)).otherwise(F.lit(1.20))
    return _idle_total(t, ctx, "Microsoft.AppConfiguration/configurationStores", ["HttpIncomingRequestCount"],
                       "total_requests", ["resource_name", "sku", "total_requests"],
                       money_round(rate * DAYS_PER_MONTH, 2),
                       where=F.lower(F.col("sku_name")) != "free",
                       prepare=lambda r: r.withColumn("sku", F.col("sku_name")))


@check("idle_apim", "medium", "metric+price")
def idle_apim(t, ctx):
    """Non-Consumption API Management services without requests, priced per unit from the price book."""
    def prepare(r):
        r = (r.withColumn("sku", F.col("sku_name"))
             .withColumn("unit_count", F.coalesce(F.nullif(F.col("sku_capacity"), F.lit(0)), F.lit(1)).cast("bigint")))
        return match_first_price(r, t.price_items, region_col="location",
                                 keys={"meter_name": F.concat(F.col("sku_name"), F.lit(" Unit"))},
                                 out="hourly_price_per_unit")
    return _idle_total(t, ctx, "Microsoft.ApiManagement/service", ["Requests"], "total_requests",
                       ["resource_name", "sku", "unit_count", "hourly_price_per_unit", "total_requests"],
                       _monthly(F.col("unit_count") * F.col("hourly_price_per_unit")),
                       where=F.col("sku_name") != "Consumption",
                       keep=(F.col("total_requests") == 0) & (F.col("hourly_price_per_unit") > 0),
                       prepare=prepare)


@check("idle_private_endpoints", "low", "metric")
def idle_private_endpoints(t, ctx):
    """Private endpoints that moved no bytes in either direction."""
    return _idle_total(t, ctx, "Microsoft.Network/privateEndpoints", ["PEBytesIn", "PEBytesOut"], "total_bytes",
                       ["resource_name", "total_bytes"], _monthly(0.01))


@check("idle_managed_hsm", "high", "metric")
def idle_managed_hsm(t, ctx):
    """Managed HSM pools with a known hourly price and no API hits."""
    return _idle_total(t, ctx, "Microsoft.KeyVault/managedHSMs", ["ServiceApiHit"], "operation_count",
                       ["resource_name", "sku", "hourly_price", "operation_count"],
                       _monthly(F.col("hourly_price")),
                       keep=(F.col("operation_count") == 0) & (F.col("hourly_price") > 0),
                       prepare=lambda r: r.withColumn("sku", F.col("sku_name")).withColumn(
                           "hourly_price", F.when(F.col("sku_name") == "Standard_B1", F.lit(3.20))
                           .otherwise(F.lit(0.0))))


@check("idle_health_data_fhir", "medium", "metric")
def idle_health_data_fhir(t, ctx):
    """FHIR services without requests, priced for the lookback window only."""
    cost = money_round(F.lit(0.40) * 24 * F.lit(ctx.lookback_days), 2)
    return _idle_total(t, ctx, "Microsoft.HealthcareApis/workspaces/fhirservices", ["TotalRequests"],
                       "total_requests", ["resource_name", "workspace_name", "total_requests"], cost,
                       prepare=lambda r: r.withColumn(
                           "workspace_name", F.nullif(F.regexp_extract("resource_id", "(?i)/workspaces/([^/]+)", 1),
                                                      F.lit(""))))


@check("idle_traffic_manager", "low", "metric")
def idle_traffic_manager(t, ctx):
    """Traffic Manager profiles whose endpoints answered no queries."""
    eps = prop("endpoints")

    def prepare(r):
        azure = F.size(F.filter(eps, lambda e: F.coalesce(e["endpoint_type"].endswith("azureEndpoints"),
                                                            F.lit(False))))
        return (r.withColumn("azure_endpoint_count", azure.cast("bigint"))
                .withColumn("non_azure_endpoint_count", (F.size(eps) - azure).cast("bigint")))
    cost = money_round(F.col("azure_endpoint_count") * F.lit(0.36) + F.col("non_azure_endpoint_count") * F.lit(0.54), 2)
    return _idle_total(t, ctx, "Microsoft.Network/trafficManagerProfiles", ["QpsByEndpoint"], "total_queries",
                       ["resource_name", "azure_endpoint_count", "non_azure_endpoint_count", "total_queries"], cost,
                       where=F.coalesce(F.size(eps), F.lit(0)) > 0, prepare=prepare)


@check("log_analytics_idle_commitment", "high", "metric")
def log_analytics_idle_commitment(t, ctx):
    """Log Analytics commitment tiers ingesting under 20% of the reserved daily volume."""
    if ctx.lookback_days <= 0:
        raise ValueError("the ingestion check needs a lookback of at least one day")
    reserved = F.col("reserved_gb_per_day")
    rate = F.when(reserved == 1000, F.lit(1700.0)).when(reserved == 10000, F.lit(15640.0)).otherwise(F.lit(196.0))
    res = (of_type(t.resources, "Microsoft.OperationalInsights/workspaces")
           .filter(F.col("sku_name") == "CapacityReservation")
           .withColumn("reserved_gb_per_day", F.coalesce(prop("reserved_gb_per_day"), F.lit(100)).cast("bigint")))
    res = _with_rollup(res, t, ctx, ["Ingestion Volume"], "total", "total_bytes")
    res = res.withColumn("total_gb_ingested", F.col("total_bytes") / F.lit(float(1024 ** 3)))
    kept = res.filter(F.col("total_gb_ingested") / F.lit(float(ctx.lookback_days)) < reserved * F.lit(0.2))
    return kept.select(_rid_out(), "resource_name", "reserved_gb_per_day", "total_gb_ingested",
                       money_round(rate * DAYS_PER_MONTH, 2).alias("billed_cost"), ctx.lookback.alias("lookback_days"))


def _idle_mean(res: DataFrame, t: Tables, ctx: RunContext, metrics, mean_name: str, keep: Column,
               select: list, cost: Column) -> DataFrame:
    res = _with_rollup(res, t, ctx, metrics, "mean", mean_name).filter(keep)
    return res.select(_rid_out(), *select, cost.alias("billed_cost"), ctx.lookback.alias("lookback_days"))


@check("idle_vmss", "medium", "metric+price")
def idle_vmss(t, ctx):
    """Scale sets averaging under 10% CPU, priced at the pay-as-you-go hourly rate."""
    res = (of_type(t.resources, "Microsoft.Compute/virtualMachineScaleSets")
           .withColumn("vm_size", prop("vm_size"))
           .withColumn("instance_count", F.coalesce(F.col("sku_capacity"), F.lit(1)).cast("bigint")))
    res = _vm_price(res, t, "vm_size", "hourly_price_per_instance", fixed_region="eastus")
    return _idle_mean(res, t, ctx, ["Percentage CPU"], "avg_cpu_percent",
                      (F.col("avg_cpu_percent") < 10.0) & (F.col("hourly_price_per_instance") > 0),
                      ["resource_name", "vm_size", "instance_count", "hourly_price_per_instance", "avg_cpu_percent"],
                      _monthly(F.col("instance_count") * F.col("hourly_price_per_instance")))


@check("aks_idle_nodepool", "medium", "metric+price")
def aks_idle_nodepool(t, ctx):
    """AKS node pools whose scale sets average under 10% CPU, priced per node."""
    clusters = (of_type(t.resources, "Microsoft.ContainerService/managedClusters")
                .select(F.col("rid").alias("cluster_rid"), prop("agent_pools").alias("agent_pools")))
    sets = (t.resources.filter(F.lower(F.col("resource_type")) == "microsoft.compute/virtualmachinescalesets")
            .withColumn("rid", lower_id("resource_id"))
            .withColumn("cluster_rid", lower_id("parent_id")))
    joined = sets.join(clusters, "cluster_rid", "inner")
    # The pool is the first one, in the cluster's list order, whose name occurs in the set's name.
    pool = F.get(F.filter(F.coalesce(F.col("agent_pools"), F.array()),
                          lambda p: F.instr(F.col("resource_name"), p["name"]) > 0), 0)
    res = (joined.withColumn("pool", pool)
           .withColumn("vm_size", F.when(F.col("pool").isNotNull(), F.col("pool.vm_size")).otherwise(prop("vm_size")))
           .withColumn("node_count", F.coalesce(F.col("pool.node_count"), F.lit(1)).cast("bigint")))
    res = _vm_price(res, t, "vm_size", "hourly_price_per_node", fixed_region="eastus")
    return _idle_mean(res, t, ctx, ["Percentage CPU"], "avg_cpu_percent",
                      (F.col("avg_cpu_percent") < 10.0) & (F.col("hourly_price_per_node") > 0),
                      ["resource_name", "vm_size", "node_count", "hourly_price_per_node", "avg_cpu_percent"],
                      _monthly(F.col("node_count") * F.col("hourly_price_per_node")))


# Hourly price per search unit by service tier.
SEARCH_TIER_RATES = {"basic": 0.101, "standard": 0.348, "standard2": 1.344, "standard3": 2.688}


@check("idle_ai_search", "medium", "metric")
def idle_ai_search(t, ctx):
    """Search services answering no queries, priced by tier, replicas and partitions."""
    rates = F.create_map(*[x for k, v in SEARCH_TIER_RATES.items() for x in (F.lit(k), F.lit(v))])
    res = (of_type(t.resources, "Microsoft.Search/searchServices")
           .withColumn("tier", F.col("sku_name"))
           .withColumn("hourly_price_per_unit", F.try_element_at(rates, F.col("sku_name")))
           .filter(F.col("hourly_price_per_unit").isNotNull())
           .withColumn("replicas", F.coalesce(F.nullif(prop("replicas"), F.lit(0)), F.lit(1)).cast("bigint"))
           .withColumn("partitions", F.coalesce(F.nullif(prop("partitions"), F.lit(0)), F.lit(1)).cast("bigint")))
    return _idle_mean(res, t, ctx, ["SearchQueriesPerSecond"], "avg_queries_per_second",
                      F.col("avg_queries_per_second") == 0,
                      ["resource_name", "tier", "replicas", "partitions", "hourly_price_per_unit",
                       "avg_queries_per_second"],
                      _monthly(F.col("replicas") * F.col("partitions") * F.col("hourly_price_per_unit")))


@check("idle_container_instances", "medium", "metric")
def idle_container_instances(t, ctx):
    """Always-restarting container groups using under 5% of the first container's CPU request."""
    first = F.get(prop("containers"), 0)
    res = (of_type(t.resources, "Microsoft.ContainerInstance/containerGroups")
           .filter(prop("restart_policy") == "Always")
           .withColumn("requested_cpu", F.coalesce(first["cpu"], F.lit(1.0)).cast("double"))
           .withColumn("requested_memory_gb", F.coalesce(first["memory_gb"], F.lit(1.5)).cast("double")))
    return _idle_mean(res, t, ctx, ["CpuUsage"], "avg_cpu_millicores",
                      F.col("avg_cpu_millicores") < F.col("requested_cpu") * 1000 * F.lit(0.05),
                      ["resource_name", "requested_cpu", "requested_memory_gb", "avg_cpu_millicores"],
                      money_round((F.col("requested_cpu") * F.lit(0.0405)
                                   + F.col("requested_memory_gb") * F.lit(0.00445)) * HOURS_PER_MONTH, 2))


@check("idle_vpn_gateway", "medium", "metric+price")
def idle_vpn_gateway(t, ctx):
    """VPN gateways with zero mean bandwidth, priced from the price book."""
    res = (of_type(t.resources, "Microsoft.Network/virtualNetworkGateways")
           .filter(prop("gateway_type") == "Vpn").withColumn("sku", F.col("sku_name")))
    res = match_first_price(res, t.price_items, region_col="location",
                            keys={"sku_name": F.col("sku_name"), "meter_name": F.col("sku_name")},
                            out="hourly_price")
    return _idle_mean(res, t, ctx, ["AverageBandwidth"], "avg_bandwidth_bps", F.col("avg_bandwidth_bps") == 0,
                      ["resource_name", "sku", "location", "hourly_price", "avg_bandwidth_bps"],
                      _monthly(F.col("hourly_price")))


def _flexible_server(t: Tables, ctx: RunContext, resource_type: str, engine: str) -> DataFrame:
    res = of_type(t.resources, resource_type)
    res = match_first_price(res, t.price_items, region_col="location", keys={},
                            carry={"bare": strip_prefix("sku_name", "Standard_")},
                            item_filter=F.col("product_name").contains(engine),
                            condition=lambda m: m["meter_name"].endswith(m["t_bare"]), out="hourly_price")
    return _idle_mean(res, t, ctx, ["cpu_percent"], "avg_cpu_percent",
                      (F.col("avg_cpu_percent") < 5.0) & (F.col("hourly_price") > 0),
                      ["resource_name", "sku_name", "hourly_price", "avg_cpu_percent"],
                      _monthly(F.col("hourly_price")))


@check("mysql_idle_flexible", "medium", "metric+price")
def mysql_idle_flexible(t, ctx):
    """MySQL flexible servers averaging under 5% CPU that have a price."""
    return _flexible_server(t, ctx, "Microsoft.DBforMySQL/flexibleServers", "MySQL")


@check("postgres_idle_flexible", "medium", "metric+price")
def postgres_idle_flexible(t, ctx):
    """PostgreSQL flexible servers averaging under 5% CPU that have a price."""
    return _flexible_server(t, ctx, "Microsoft.DBforPostgreSQL/flexibleServers", "PostgreSQL")


# Provisioned-throughput deployment skus and their hourly rate per unit.
PTU_SKUS = ("GlobalProvisionedManaged", "DataZoneProvisionedManaged", "ProvisionedManaged")


@check("idle_openai_ptu", "high", "metric")
def idle_openai_ptu(t, ctx):
    """Provisioned-throughput model deployments that processed no tokens."""
    deployments = (of_type(t.resources, "Microsoft.CognitiveServices/accounts")
                   .filter(F.col("kind") == "OpenAI")
                   .select("rid", F.explode(prop("deployments")).alias("d"))
                   .filter(F.col("d.sku").isin(*PTU_SKUS))
                   .select("rid", F.col("d.name").alias("deployment"), F.col("d.model").alias("model"),
                           F.col("d.sku").alias("sku"),
                           F.coalesce(F.col("d.capacity"), F.lit(0)).cast("bigint").alias("ptu_capacity")))
    tokens = _rollup(t, ctx, ["TotalTokens"], "total", "total_tokens", keys=("rid", "dimension"))
    joined = (deployments.join(tokens.withColumnRenamed("dimension", "deployment"), ["rid", "deployment"], "left")
              .withColumn("total_tokens", F.coalesce(F.col("total_tokens"), F.lit(0.0)))
              .filter(F.col("total_tokens") == 0))
    rate = (F.when(F.col("sku") == "GlobalProvisionedManaged", F.lit(1.00))
            .when(F.col("sku") == "DataZoneProvisionedManaged", F.lit(1.10)).otherwise(F.lit(2.00)))
    return joined.select(_rid_out(), "deployment", "model", "sku", "ptu_capacity", "total_tokens",
                         _monthly(F.col("ptu_capacity") * rate).alias("billed_cost"),
                         ctx.lookback.alias("lookback_days"))


def _plan_site_rollup(t: Tables, ctx: RunContext, plans: DataFrame, metric: str, name: str) -> DataFrame:
    """Sum a metric over the sites of each plan (sites whose parent is the plan)."""
    sites = (t.resources.filter(F.lower(F.col("resource_type")) == "microsoft.web/sites")
             .filter(F.col("parent_id").isNotNull())
             .select(lower_id("resource_id").alias("site_rid"), lower_id("parent_id").alias("rid")))
    per_site = _rollup(t, ctx, [metric], "total", "site_total").withColumnRenamed("rid", "site_rid")
    per_plan = (sites.join(per_site, "site_rid", "left")
                .groupBy("rid").agg(F.count(F.lit(1)).alias("app_count"), F.sum("site_total").alias(name)))
    return (plans.join(per_plan, "rid", "left")
            .withColumn("app_count", F.coalesce(F.col("app_count"), F.lit(0)).cast("bigint"))
            .withColumn(name, F.coalesce(F.col(name), F.lit(0.0))))


# Elastic Premium plan sizes: (vCPUs, memory GiB); unknown sizes are priced as EP1.
ELASTIC_PREMIUM_SPECS = {"EP1": (1, 3.5), "EP2": (2, 7), "EP3": (4, 14)}


@check("idle_functions_premium_min_instances", "medium", "metric")
def idle_functions_premium_min_instances(t, ctx):
    """Elastic Premium plans keeping pre-warmed instances whose apps ran under 10 executions."""
    vcpu = F.lit(ELASTIC_PREMIUM_SPECS["EP1"][0])
    mem = F.lit(ELASTIC_PREMIUM_SPECS["EP1"][1])
    for sku, (c, m) in reversed(list(ELASTIC_PREMIUM_SPECS.items())):
        vcpu = F.when(F.col("sku_name") == sku, F.lit(c)).otherwise(vcpu)
        mem = F.when(F.col("sku_name") == sku, F.lit(m)).otherwise(mem)
    plans = (of_type(t.resources, "Microsoft.Web/serverFarms")
             .filter((F.col("sku_tier") == "ElasticPremium") & (prop("min_instances") > 0))
             .withColumn("sku", F.col("sku_name")).withColumn("min_instances", prop("min_instances"))
             .withColumn("hourly_price_per_instance", vcpu * F.lit(0.173) + mem * F.lit(0.0123)))
    plans = _plan_site_rollup(t, ctx, plans, "FunctionExecutionCount", "total_executions")
    kept = plans.filter(F.col("total_executions") < 10)
    return kept.select(_rid_out(), "resource_name", "sku", "min_instances", "app_count", "hourly_price_per_instance",
                       "total_executions",
                       _monthly(F.col("min_instances") * F.col("hourly_price_per_instance")).alias("billed_cost"),
                       ctx.lookback.alias("lookback_days"))


@check("idle_logic_apps_standard", "medium", "metric")
def idle_logic_apps_standard(t, ctx):
    """Workflow Standard plans whose apps completed under 5 workflow runs."""
    plans = (of_type(t.resources, "Microsoft.Web/serverFarms")
             .filter(F.col("sku_tier") == "WorkflowStandard")
             .withColumn("sku", F.col("sku_name"))
             .withColumn("capacity", F.coalesce(F.col("sku_capacity"), F.lit(1)).cast("bigint"))
             .withColumn("hourly_price", F.col("capacity") * (F.lit(0.1997) + F.lit(3.5) * F.lit(0.0143))))
    plans = _plan_site_rollup(t, ctx, plans, "WorkflowRunsCompleted", "total_runs")
    kept = plans.filter((F.col("app_count") > 0) & (F.col("total_runs") < 5))
    return kept.select(_rid_out(), "resource_name", "sku", "capacity", "app_count", "hourly_price", "total_runs",
                       _monthly(F.col("hourly_price")).alias("billed_cost"), ctx.lookback.alias("lookback_days"))


# --------------------------------------------------------------------- per-point checks

@check("redis_idle", "low", "per-point")
def redis_idle(t, ctx):
    """Redis caches averaging under one connected client, priced from the price book."""
    caches = of_type(t.resources, "Microsoft.Cache/Redis")
    caches = match_first_price(caches, t.price_items, region_col="location",
                               keys={"sku_name": F.concat(F.col("sku_tier"), F.col("sku_capacity").cast("string"))},
                               carry={"tier": F.col("sku_name")},
                               condition=lambda m: F.instr(m["product_name"], m["t_tier"]) > 0,
                               out="hourly_price", default=None)
    caches = caches.filter(F.col("hourly_price") > 0)
    # Caches without points have no row here (inner join below): no points, no finding.
    per_cache = _rollup(t, ctx, ["connectedclients"], "mean", "avg_connected_clients")
    kept = caches.join(per_cache, "rid", "inner").filter(F.col("avg_connected_clients") < 1.0)
    return kept.select(_rid_out(), "resource_name", "avg_connected_clients",
                       _monthly(F.col("hourly_price")).alias("billed_cost"))


@check("sql_dtu_underutilized", "low", "per-point")
def sql_dtu_underutilized(t, ctx):
    """DTU-model SQL databases averaging under 10% DTU use."""
    dbs = (of_type(t.resources, "Microsoft.Sql/servers/databases")
           .filter((F.col("resource_name") != "master") & prop("edition").isin("Basic", "Standard", "Premium")))
    per_db = _rollup(t, ctx, ["dtu_consumption_percent"], "mean", "avg_dtu_percent")
    kept = dbs.join(per_db, "rid", "inner").filter(F.col("avg_dtu_percent") < 10.0)
    return kept.select(_rid_out(), "resource_name", "avg_dtu_percent", F.lit(4.90).alias("billed_cost"))


# ----------------------------------------------------------------------- recommendations

@check("vm_sizing_recommendation", "low", "recommendation", impact="estimated_monthly_savings_usd")
def vm_sizing_recommendation(t, ctx):
    """A smaller VM size per machine and the monthly saving it brings."""
    machines = (of_type(t.resources, "Microsoft.Compute/virtualMachines")
                .withColumn("current_size", prop("vm_size"))
                .select("rid", "resource_id", "resource_name", "location", "current_size"))
    book = t.frames.get("vm_price_book")
    return vm_rightsize(machines, t.vm_sizes, vm_hour_price_book(t.price_items) if book is None else book)


@check("premium_disk_downsize", "low", "recommendation")
def premium_disk_downsize(t, ctx):
    """Small Premium SSD disks priced against the Standard SSD tier of the same size."""
    return disk_downsize(of_type(t.resources, "Microsoft.Compute/disks"), t.price_items)


# ------------------------------------------------------------------------------- run log

# Conclusions that waste CI minutes.
WASTED_CONCLUSIONS = ("failure", "cancelled", "timed_out")


@check("github_wasted_actions_minutes", "low", "run-log")
def github_wasted_actions_minutes(t, ctx, lookback_days: int = 30, min_runs: int = 3):
    """CI minutes spent by workflows that failed, were cancelled or timed out at least three times."""
    start = ctx.ts - F.make_interval(days=F.lit(lookback_days))
    runs = (t.workflow_runs
            .filter(F.col("conclusion").isin(*WASTED_CONCLUSIONS))
            .filter(F.try_to_timestamp("created_at") >= start)
            .dropDuplicates(["run_id"]))
    grouped = (runs.groupBy("repo", "workflow_name", "conclusion")
               .agg(F.count(F.lit(1)).alias("runs"),
                    F.sum(F.coalesce(F.col("run_duration_ms"), F.lit(0))).cast("bigint").alias("total_duration_ms"))
               .filter(F.col("runs") >= min_runs))
    return grouped.select(F.concat_ws("/", "repo", "workflow_name").alias("resource_id"), "repo", "workflow_name",
                          "conclusion", "runs", "total_duration_ms",
                          money_round(F.col("total_duration_ms") / F.lit(60000.0) * F.lit(0.008), 4)
                          .alias("billed_cost"))


# -------------------------------------------------------------------------------- ledger

def _ledger(t: Tables, ctx: RunContext) -> DataFrame:
    return led.ledger_from_exports(t.cost_lines, ctx.ts)


@check("cost_anomaly", "high", "ledger")
def cost_anomaly(t, ctx):
    """Resource-service days spending over three times their trailing seven-row average."""
    return led.cost_anomalies(led.daily_cost(_ledger(t, ctx)))


@check("unallocated_costs", "high", "ledger")
def unallocated_costs(t, ctx):
    """Every ledger line above 10, reported as an unallocated cost (the test is on cost only)."""
    return led.unallocated_costs(_ledger(t, ctx), ctx.ts)


@check("zero_utilization", "medium", "ledger")
def zero_utilization(t, ctx):
    """Positive virtual-machine ledger lines (no metric test is made)."""
    return led.zero_utilization(_ledger(t, ctx))


@check("untagged_resources", "low", "inventory")
def untagged_resources(t, ctx):
    """Resources without any tags (governance, no cost)."""
    return untagged(t.resources)


IDLE_GRADE = "idle (high confidence)"
UNDERUSED_GRADE = "underutilized (medium confidence — verify network/disk before resizing)"


def rightsizing_grades(cost_lines: DataFrame, hourly: DataFrame) -> DataFrame:
    profile = (hourly.groupBy("resource_id")
               .agg(*[F.avg(c).alias(c) for c in ("avg_cpu_percent", "avg_network_in_bytes",
                                                  "avg_network_out_bytes", "avg_disk_read_ops",
                                                  "avg_disk_write_ops")])
               .filter(F.col("avg_cpu_percent") < 20.0))
    # Aggregate the ledger per spelling before the join: one row per id spelling.
    spend = (cost_lines.filter((F.col("service_name") == "Virtual Machines") & (F.col("pre_tax_cost") > 0)
                               & F.col("instance_id").isNotNull())
             .groupBy("instance_id").agg(F.sum("pre_tax_cost").alias("billed_cost"))
             .withColumn("rid", F.lower("instance_id")))
    joined = spend.join(profile.withColumnRenamed("resource_id", "rid"), "rid", "inner")
    idle = ((F.col("avg_cpu_percent") < 5.0) & (F.col("avg_network_in_bytes") < 50000)
            & (F.col("avg_network_out_bytes") < 50000) & (F.col("avg_disk_read_ops") < 5)
            & (F.col("avg_disk_write_ops") < 5))
    return joined.select(F.lit("azure").alias("provider"), F.col("instance_id").alias("resource_id"),
                         F.lit("Virtual Machines").alias("service_name"), "billed_cost",
                         money_round("avg_cpu_percent", 2).alias("avg_cpu_percent"),
                         F.when(F.coalesce(idle, F.lit(False)), F.lit(IDLE_GRADE))
                         .otherwise(F.lit(UNDERUSED_GRADE)).alias("confidence"))


@check("rightsizing_utilization", "medium", "metric")
def rightsizing_utilization(t, ctx):
    """Virtual machines with spend that are idle or underused by their mean CPU, network and disk."""
    machines = of_type(t.resources, "Microsoft.Compute/virtualMachines").select("rid", "resource_name")
    hourly = hourly_utilisation(t.metric_points, machines, ctx.ts, ctx.lookback_days)
    return rightsizing_grades(t.cost_lines, hourly)

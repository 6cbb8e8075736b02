"""One boundary case per check of the catalogue: rows just inside and just outside
each predicate, with the cost of the flagged rows. All resources are made up."""

from __future__ import annotations

import pytest

from builders import point, resource, rid, vm_price
from test_checks import run

NET = "Microsoft.Network"


def names(rows):
    return sorted(r["resource_name"] for r in rows)


def pts(res, metric, *totals, average=False):
    key = res["resource_id"].lower()
    return [point(key, metric, i + 1, **({"average": v} if average else {"total": v}), point_id=i)
            for i, v in enumerate(totals)]


def price_item(region, meter, price, ordinal, **fields):
    row = {"ordinal": ordinal, "region": region, "service_name": "Svc", "product_name": "Product",
           "sku_name": meter, "meter_name": meter, "unit_of_measure": "1 Hour", "price_type": "Consumption",
           "retail_price": price, "arm_sku_name": None, "currency_code": "USD",
           "effective_start": None}
    row.update(fields)
    return row


def test_unassociated_public_ips(spark):
    rows = [resource(f"{NET}/publicIPAddresses", "free", props={"allocation_method": "Static"}),
            resource(f"{NET}/publicIPAddresses", "used", props={"ip_configuration_id": "/nic/1"})]
    out = run(spark, "unassociated_public_ips", rows)
    assert names(out) == ["free"] and out[0]["billed_cost"] == 3.65 and out[0]["allocation_method"] == "Static"


def test_orphaned_nsgs_and_nat_gateways(spark):
    nsgs = [resource(f"{NET}/networkSecurityGroups", "orphan", props={"subnet_ids": [], "nic_ids": None}),
            resource(f"{NET}/networkSecurityGroups", "nic", props={"nic_ids": ["/nic/1"]})]
    assert names(run(spark, "orphaned_nsgs", nsgs)) == ["orphan"]
    nats = [resource(f"{NET}/natGateways", "idle"), resource(f"{NET}/natGateways", "used", props={"subnet_ids": ["s"]})]
    out = run(spark, "idle_nat_gateways", nats)
    assert names(out) == ["idle"] and out[0]["billed_cost"] == 32.85


def test_idle_app_gateways_needs_no_addresses_and_no_configs(spark):
    kind = f"{NET}/applicationGateways"
    rows = [resource(kind, "idle", props={"backend_pools": [{"name": "a", "address_count": 0, "ip_config_count": None}]}),
            resource(kind, "addr", props={"backend_pools": [{"name": "a", "address_count": 1, "ip_config_count": 0}]}),
            resource(kind, "nopools", props={"backend_pools": []})]
    out = run(spark, "idle_app_gateways", rows)
    assert names(out) == ["idle"] and out[0]["billed_cost"] == 151.84


def test_dns_zone_default_record_sets(spark):
    kind = f"{NET}/dnszones"
    rows = [resource(kind, "two", props={"record_set_count": 2}), resource(kind, "three", props={"record_set_count": 3}),
            resource(kind, "unknown")]
    out = {r["resource_name"]: r["record_set_count"] for r in run(spark, "idle_dns_zone", rows)}
    assert out == {"two": 2, "unknown": 2}


def test_app_service_plans_without_sites(spark):
    kind = "Microsoft.Web/serverFarms"
    rows = [resource(kind, "free", sku_name="F1", props={"number_of_sites": 0}),
            resource(kind, "paid", sku_name="S1"), resource(kind, "busy", sku_name="S1", props={"number_of_sites": 2})]
    out = {r["resource_name"]: r["billed_cost"] for r in run(spark, "idle_app_service_plans", rows)}
    assert out == {"free": 0.0, "paid": 13.14}


def test_premiumv2_overage(spark):
    kind = "Microsoft.Compute/disks"
    rows = [resource(kind, "over", sku_name="PremiumV2_LRS", props={"disk_state": "Unattached", "iops": 4000, "mbps": 125}),
            resource(kind, "base", sku_name="UltraSSD_LRS", props={"disk_state": "Unattached", "iops": 3000, "mbps": None}),
            resource(kind, "attached", sku_name="PremiumV2_LRS", props={"disk_state": "Attached", "iops": 9000})]
    out = run(spark, "idle_premiumv2_disk_overage", rows)
    assert names(out) == ["over"] and out[0]["overage_iops"] == 1000 and out[0]["billed_cost"] == 5.11


def test_empty_storage_accounts_and_registries(spark):
    acct = resource("Microsoft.Storage/storageAccounts", "empty")
    full = resource("Microsoft.Storage/storageAccounts", "full")
    failed = resource("Microsoft.Storage/storageAccounts", "failed", props={"listing_failed": True})
    child = resource("Microsoft.Storage/storageAccounts/blobServices/containers", "c",
                     parent_id=full["resource_id"].upper())
    assert names(run(spark, "empty_storage_accounts", [acct, full, failed, child])) == ["empty"]
    regs = [resource("Microsoft.ContainerRegistry/registries", "std", sku_name="Standard"),
            resource("Microsoft.ContainerRegistry/registries", "basic", sku_name="Basic")]
    out = run(spark, "idle_container_registries", regs)
    assert names(out) == ["std"] and out[0]["billed_cost"] == 20.0


def test_geo_replicas_outside_home_region(spark):
    kind = "Microsoft.ContainerRegistry/registries"
    rows = [resource(kind, "geo", sku_name="Premium", location="North Europe",
                     props={"replica_locations": ["northeurope", "West Europe", "eastus"]}),
            resource(kind, "home", sku_name="Premium", location="eastus", props={"replica_locations": ["East US"]})]
    out = run(spark, "idle_acr_geo_replication", rows)
    assert names(out) == ["geo"] and out[0]["extra_replica_count"] == 2 and out[0]["billed_cost"] == 100.0


def test_public_ip_prefix_allocation(spark):
    free = resource(f"{NET}/publicIPPrefixes", "free", props={"prefix_length": 30})
    used = resource(f"{NET}/publicIPPrefixes", "used", props={"prefix_length": 28})
    ip = resource(f"{NET}/publicIPAddresses", "ip", props={"public_ip_prefix_id": used["resource_id"].upper()})
    out = run(spark, "idle_public_ip_prefix", [free, used, ip])
    assert names(out) == ["free"] and out[0]["reserved_addresses"] == 4 and out[0]["billed_cost"] == 14.6


def test_container_apps_dedicated_profiles(spark):
    env = resource("Microsoft.App/managedEnvironments", "env", props={"workload_profiles": [
        {"name": "Consumption", "profile_type": "Consumption", "min_count": None},
        {"name": "d4", "profile_type": "D4", "min_count": None}, {"name": "e8", "profile_type": "E8", "min_count": 2}]})
    busy = resource("Microsoft.App/managedEnvironments", "busy", props={"workload_profiles": [
        {"name": "d4", "profile_type": "D4", "min_count": 1}]})
    app = resource("Microsoft.App/containerApps", "app", parent_id=busy["resource_id"])
    out = {r["profile_name"]: r["billed_cost"] for r in run(spark, "idle_container_apps_dedicated", [env, busy, app])}
    assert out == {"d4": 73.0, "e8": 406.33}


def test_fleet_manager_with_hub_and_no_members(spark):
    kind = "Microsoft.ContainerService/fleets"
    idle = resource(kind, "idle", props={"has_hub": True})
    nohub = resource(kind, "nohub", props={"has_hub": False})
    member = resource(f"{kind}/members", "m", parent_id=resource(kind, "busy")["resource_id"])
    busy = resource(kind, "busy", props={"has_hub": True})
    prices = [vm_price("eastus", "Standard_DS3_v2", 0.2, 1)]
    out = run(spark, "idle_fleet_manager", [idle, nohub, member, busy], prices=prices)
    assert names(out) == ["idle"] and out[0]["billed_cost"] == 146.0


def test_ml_computes(spark):
    kind = "Microsoft.MachineLearningServices/workspaces/computes"
    prices = [vm_price("eastus", "Standard_D2s_v3", 0.1, 1)]
    clusters = [resource(kind, "warm", kind="AmlCompute", props={"vm_size": "Standard_D2s_v3", "min_instances": 2}),
                resource(kind, "cold", kind="AmlCompute", props={"vm_size": "Standard_D2s_v3", "min_instances": 0})]
    out = run(spark, "idle_aml_compute_cluster", clusters, prices=prices)
    assert names(out) == ["warm"] and out[0]["billed_cost"] == 146.0
    assert out[0]["resource_id"] == clusters[0]["resource_id"]  # id kept as given
    inst = [resource(kind, "on", kind="ComputeInstance", props={"vm_size": "Standard_D2s_v3", "state": "Running"}),
            resource(kind, "auto", kind="ComputeInstance",
                     props={"vm_size": "Standard_D2s_v3", "state": "Running", "idle_shutdown_minutes": 30}),
            resource(kind, "off", kind="ComputeInstance", props={"vm_size": "Standard_D2s_v3", "state": "Stopped"})]
    assert names(run(spark, "idle_aml_compute_instance", inst, prices=prices)) == ["on"]


@pytest.mark.parametrize("check,account,kinds", [
    ("cosmosdb_mongo_idle_ru", {"kind": "MongoDB"}, ["mongodbDatabases"]),
    ("cosmosdb_cassandra_idle_ru", {"props": {"capabilities": ["EnableCassandra"]}}, ["cassandraKeyspaces"]),
    ("cosmosdb_table_idle_ru", {"props": {"capabilities": ["EnableTable"]}}, ["tables"]),
    ("cosmosdb_gremlin_idle_ru", {"props": {"capabilities": ["EnableGremlin"]}}, ["gremlinDatabases", "gremlinGraphs"]),
])
def test_cosmos_api_variants(spark, check, account, kinds):
    acct = resource("Microsoft.DocumentDB/databaseAccounts", "acct", **account)
    other = resource("Microsoft.DocumentDB/databaseAccounts", "other")
    kids = [resource("Microsoft.DocumentDB/databaseAccounts/throughputSettings", f"k{i}", kind=k,
                     parent_id=acct["resource_id"], props={"throughput": "500"}) for i, k in enumerate(kinds)]
    out = run(spark, check, [acct, other, *kids])
    assert names(out) == ["acct"] and out[0]["provisioned_ru"] == 500 * len(kinds)


@pytest.mark.parametrize("check,kind,metric,fields,cost", [
    ("idle_firewall", f"{NET}/azureFirewalls", "DataProcessed", {"sku_tier": "Premium"}, 1277.5),
    ("idle_front_door", "Microsoft.Cdn/profiles", "RequestCount", {"sku_name": "Premium_AzureFrontDoor"}, 412.5),
    ("idle_eventhub", "Microsoft.EventHub/namespaces", "IncomingMessages", {"sku_name": "Standard", "sku_capacity": 2},
     43.8),
    ("idle_servicebus_premium", "Microsoft.ServiceBus/namespaces", "IncomingMessages",
     {"sku_name": "Premium", "sku_capacity": 1}, 677.08),
    ("idle_signalr", "Microsoft.SignalRService/SignalR", "ConnectionCount", {"sku_name": "Standard_S1", "sku_capacity": 2},
     96.6),
    ("idle_static_web_app", "Microsoft.Web/staticSites", "SiteHits", {"sku_name": "standard"}, 9.0),
    ("idle_managed_grafana", "Microsoft.Dashboard/grafana", "HttpRequestCount", {"sku_name": "Standard"}, 31.25),
    ("idle_app_configuration", "Microsoft.AppConfiguration/configurationStores", "HttpIncomingRequestCount",
     {"sku_name": "Premium"}, 288.0),
    ("idle_private_endpoints", f"{NET}/privateEndpoints", "PEBytesOut", {}, 7.3),
    ("idle_managed_hsm", "Microsoft.KeyVault/managedHSMs", "ServiceApiHit", {"sku_name": "Standard_B1"}, 2336.0),
    ("idle_health_data_fhir", "Microsoft.HealthcareApis/workspaces/fhirservices", "TotalRequests", {}, 9.6),
])
def test_zero_total_checks(spark, check, kind, metric, fields, cost):
    idle = resource(kind, "idle", **fields)
    busy = resource(kind, "busy", **fields)
    out = run(spark, check, [idle, busy], pts(busy, metric, 0.0, 1.0) + pts(idle, metric, 0.0, None))
    assert names(out) == ["idle"] and out[0]["billed_cost"] == cost and out[0]["lookback_days"] == 1


def test_sku_filters_of_zero_total_checks(spark):
    assert run(spark, "idle_eventhub", [resource("Microsoft.EventHub/namespaces", "basic", sku_name="Basic")]) == []
    assert run(spark, "idle_signalr", [resource("Microsoft.SignalRService/SignalR", "f", sku_name="Free_F1")]) == []
    assert run(spark, "idle_app_configuration",
               [resource("Microsoft.AppConfiguration/configurationStores", "f", sku_name="FREE")]) == []
    assert run(spark, "idle_managed_hsm", [resource("Microsoft.KeyVault/managedHSMs", "c", sku_name="Custom_B32")]) == []


def test_apim_priced_per_unit(spark):
    kind = "Microsoft.ApiManagement/service"
    rows = [resource(kind, "dev", sku_name="Developer", sku_capacity=0),
            resource(kind, "cons", sku_name="Consumption"), resource(kind, "unpriced", sku_name="Premium")]
    prices = [price_item("eastus", "Developer Unit", 0.07, 2), price_item("eastus", "Developer Unit", 9.0, 3)]
    out = run(spark, "idle_apim", rows, prices=prices)
    assert names(out) == ["dev"] and out[0]["unit_count"] == 1 and out[0]["billed_cost"] == 51.1


def test_traffic_manager_endpoint_mix(spark):
    kind = f"{NET}/trafficManagerProfiles"
    eps = [{"name": "a", "endpoint_type": "Microsoft.Network/trafficManagerProfiles/azureEndpoints"},
           {"name": "b", "endpoint_type": "Microsoft.Network/trafficManagerProfiles/externalEndpoints"},
           {"name": "c", "endpoint_type": None}]
    rows = [resource(kind, "tm", props={"endpoints": eps}), resource(kind, "none", props={"endpoints": []})]
    out = run(spark, "idle_traffic_manager", rows)
    assert names(out) == ["tm"] and (out[0]["azure_endpoint_count"], out[0]["non_azure_endpoint_count"]) == (1, 2)
    assert out[0]["billed_cost"] == 1.44


def test_log_analytics_commitment_threshold(spark):
    kind = "Microsoft.OperationalInsights/workspaces"
    gib = float(1024 ** 3)
    low = resource(kind, "low", sku_name="CapacityReservation")
    edge = resource(kind, "edge", sku_name="CapacityReservation", props={"reserved_gb_per_day": 1000})
    out = run(spark, "log_analytics_idle_commitment", [low, edge],
              pts(low, "Ingestion Volume", 19.99 * gib) + pts(edge, "Ingestion Volume", 200 * gib))
    assert names(out) == ["low"] and out[0]["billed_cost"] == 5880.0


def test_ai_search_rate_map(spark):
    kind = "Microsoft.Search/searchServices"
    rows = [resource(kind, "idle", sku_name="standard", props={"replicas": 0, "partitions": 2}),
            resource(kind, "free", sku_name="free"), resource(kind, "busy", sku_name="basic")]
    out = run(spark, "idle_ai_search", rows, pts(rows[2], "SearchQueriesPerSecond", 0.5, average=True))
    assert names(out) == ["idle"] and out[0]["billed_cost"] == 508.08


def test_container_instances_first_container(spark):
    kind = "Microsoft.ContainerInstance/containerGroups"
    idle = resource(kind, "idle", props={"restart_policy": "Always", "containers": [
        {"name": "a", "cpu": 2.0, "memory_gb": None}, {"name": "b", "cpu": 8.0, "memory_gb": 8.0}]})
    busy = resource(kind, "busy", props={"restart_policy": "Always", "containers": []})
    once = resource(kind, "once", props={"restart_policy": "Never"})
    out = run(spark, "idle_container_instances", [idle, busy, once],
              pts(idle, "CpuUsage", 99.9, average=True) + pts(busy, "CpuUsage", 50.0, average=True))
    assert names(out) == ["idle"] and out[0]["requested_memory_gb"] == 1.5 and out[0]["billed_cost"] == 64.0


def test_vpn_gateway_sku_meter_price(spark):
    kind = f"{NET}/virtualNetworkGateways"
    gw = resource(kind, "gw", sku_name="VpnGw1", location="West Europe", props={"gateway_type": "Vpn"})
    er = resource(kind, "er", sku_name="VpnGw1", props={"gateway_type": "ExpressRoute"})
    prices = [price_item("westeurope", "VpnGw1", 0.2, 5), price_item("westeurope", "VpnGw1", 0.1, 7)]
    out = run(spark, "idle_vpn_gateway", [gw, er], prices=prices)
    assert names(out) == ["gw"] and out[0]["hourly_price"] == 0.2 and out[0]["billed_cost"] == 146.0


@pytest.mark.parametrize("check,kind,engine", [
    ("mysql_idle_flexible", "Microsoft.DBforMySQL/flexibleServers", "MySQL"),
    ("postgres_idle_flexible", "Microsoft.DBforPostgreSQL/flexibleServers", "PostgreSQL"),
])
def test_flexible_servers(spark, check, kind, engine):
    rows = [resource(kind, "idle", sku_name="Standard_D2ds_v4"), resource(kind, "busy", sku_name="Standard_D2ds_v4"),
            resource(kind, "nameless", sku_name="Standard_E64ds_v4")]
    prices = [price_item("eastus", "vCore D2ds_v4", 0.15, 3, product_name=f"Azure Database for {engine} Flexible"),
              price_item("eastus", "vCore D2ds_v4", 9.99, 4, product_name="Other engine")]
    out = run(spark, check, rows, pts(rows[1], "cpu_percent", 5.0, average=True)
              + pts(rows[0], "cpu_percent", 4.99, average=True), prices=prices)
    assert names(out) == ["idle"] and out[0]["billed_cost"] == 109.5


def test_openai_ptu_deployments(spark):
    acct = resource("Microsoft.CognitiveServices/accounts", "oai", kind="OpenAI", props={"deployments": [
        {"name": "gpt-a", "model": "m1", "sku": "GlobalProvisionedManaged", "capacity": 10},
        {"name": "gpt-b", "model": "m1", "sku": "ProvisionedManaged", "capacity": None},
        {"name": "gpt-c", "model": "m1", "sku": "Standard", "capacity": 5},
        {"name": "gpt-d", "model": "m2", "sku": "DataZoneProvisionedManaged", "capacity": 1}]})
    key = acct["resource_id"].lower()
    points = [point(key, "TotalTokens", 2, total=5.0, dimension="gpt-d"),
              point(key, "TotalTokens", 2, total=0.0, dimension="gpt-a")]
    out = {r["deployment"]: r["billed_cost"] for r in run(spark, "idle_openai_ptu", [acct], points)}
    assert out == {"gpt-a": 7300.0, "gpt-b": 0.0}


def test_plans_sum_their_sites(spark):
    plan = resource("Microsoft.Web/serverFarms", "ep", sku_name="EP2", sku_tier="ElasticPremium",
                    props={"min_instances": 1})
    sites = [resource("Microsoft.Web/sites", f"s{i}", parent_id=plan["resource_id"]) for i in range(2)]
    points = pts(sites[0], "FunctionExecutionCount", 4.0) + pts(sites[1], "FunctionExecutionCount", 5.0)
    out = run(spark, "idle_functions_premium_min_instances", [plan, *sites], points)
    assert names(out) == ["ep"] and out[0]["app_count"] == 2 and out[0]["total_executions"] == 9.0
    assert out[0]["billed_cost"] == 315.43
    more = points + [point(sites[1]["resource_id"].lower(), "FunctionExecutionCount", 5, total=1.0, point_id=9)]
    assert run(spark, "idle_functions_premium_min_instances", [plan, *sites], more) == []
    wf = resource("Microsoft.Web/serverFarms", "wf", sku_tier="WorkflowStandard", sku_capacity=2)
    lonely = resource("Microsoft.Web/serverFarms", "lonely", sku_tier="WorkflowStandard")
    app = resource("Microsoft.Web/sites", "logic", parent_id=wf["resource_id"])
    out = run(spark, "idle_logic_apps_standard", [wf, lonely, app], pts(app, "WorkflowRunsCompleted", 4.0))
    assert names(out) == ["wf"] and out[0]["billed_cost"] == 364.63


def test_per_point_checks_need_points(spark):
    cache = resource("Microsoft.Cache/Redis", "cache", sku_name="Standard", sku_tier="C", sku_capacity=1)
    silent = resource("Microsoft.Cache/Redis", "silent", sku_name="Standard", sku_tier="C", sku_capacity=1)
    prices = [price_item("eastus", "C1", 0.1, 1, product_name="Azure Redis Cache Basic"),
              price_item("eastus", "C1", 0.2, 2, product_name="Azure Redis Cache Standard")]
    out = run(spark, "redis_idle", [cache, silent], pts(cache, "connectedclients", 0.5, 1.49, average=True),
              prices=prices)
    assert names(out) == ["cache"] and out[0]["billed_cost"] == 146.0
    db = resource("Microsoft.Sql/servers/databases", "db", props={"edition": "Standard"})
    master = resource("Microsoft.Sql/servers/databases", "master", props={"edition": "Standard"})
    vcore = resource("Microsoft.Sql/servers/databases", "vcore", props={"edition": "GeneralPurpose"})
    points = pts(db, "dtu_consumption_percent", 9.0, 10.99, average=True) + \
        pts(master, "dtu_consumption_percent", 1.0, average=True) + pts(vcore, "dtu_consumption_percent", 1.0, average=True)
    out = run(spark, "sql_dtu_underutilized", [db, master, vcore], points)
    assert names(out) == ["db"] and out[0]["billed_cost"] == 4.9


def test_untagged_and_ledger_checks(spark):
    rows = [resource("Microsoft.Compute/disks", "bare", tags=None), resource("Microsoft.Compute/disks", "empty", tags=[]),
            resource("Microsoft.Compute/disks", "tagged", tags=[{"key": "owner", "value": "x"}])]
    assert names(run(spark, "untagged_resources", rows)) == ["bare", "empty"]

    def line(i, service, cost, res="/r/1"):
        return {"line_id": i, "export_file": "f", "exported_at": None, "subscription_id": "s", "resource_group": "g",
                "instance_id": res, "service_name": service, "meter_category": service, "meter_name": "m",
                "pre_tax_cost": cost, "currency": "USD", "usage_date_time": "2026-02-01", "tags": None}
    lines = [line(1, "Virtual Machines", 10.0), line(2, "Virtual Machines", 10.01), line(3, "virtual machines", 5.0),
             line(4, "Virtual Machines", 0.0), line(5, "Storage", None), line(5, "Virtual Machines", 10.01, None)]
    zero = run(spark, "zero_utilization", cost_lines=lines)
    assert sorted(r["billed_cost"] for r in zero) == [10.0, 10.01, 10.01]
    unalloc = run(spark, "unallocated_costs", cost_lines=lines)
    assert len(unalloc) == 2 and len({r["resource_id"] for r in unalloc}) == 2
    assert all(r["resource_id"].startswith("res-") and r["usage_date"].isoformat() == "2026-03-01" for r in unalloc)


def test_prices_of_the_shipped_policy_cases(spark):
    prices = [vm_price("eastus", "Standard_D2s_v3", 0.0777, 1), vm_price("eastus", "Standard_DS3_v2", 0.293, 2),
              price_item("eastus", "Standard Unit", 0.9407, 3)]
    cluster = resource("Microsoft.ContainerService/managedClusters", "aks", props={"agent_pools": [
        {"name": "pool", "vm_size": "Standard_D2s_v3", "node_count": 2}]})
    vmss = resource("Microsoft.Compute/virtualMachineScaleSets", "aks-pool-1", parent_id=cluster["resource_id"])
    assert run(spark, "aks_idle_nodepool", [cluster, vmss], prices=prices)[0]["billed_cost"] == 113.44
    fleet = resource("Microsoft.ContainerService/fleets", "fleet", props={"has_hub": True})
    assert run(spark, "idle_fleet_manager", [fleet], prices=prices)[0]["billed_cost"] == 213.89
    apim = resource("Microsoft.ApiManagement/service", "apim", sku_name="Standard", sku_capacity=2)
    assert run(spark, "idle_apim", [apim], prices=prices)[0]["billed_cost"] == 1373.42
    snap = resource("Microsoft.Compute/snapshots", "snap", props={"time_created": "2025-01-01T00:00:00Z", "size_gb": 33})
    assert run(spark, "old_snapshots", [snap])[0]["billed_cost"] == 1.65
    reg = resource("Microsoft.ContainerRegistry/registries", "reg", sku_name="Premium")
    assert run(spark, "idle_container_registries", [reg])[0]["billed_cost"] == 50.0

"""DuckDB SQL stating what each job returns, written independently of the Spark code.

Tests run these statements over the same parquet tables (registered as views
under their table names) and compare the rows with the Spark jobs. ``{as_of}``
(UTC timestamp text) and ``{lookback}`` (days) are filled in by ``render``.
"""

from __future__ import annotations


def render(sql: str, as_of: str = "2026-03-01 00:00:00", lookback: int = 1) -> str:
    return sql.replace("{as_of}", as_of).replace("{lookback}", str(lookback))


def _of_type(resource_type: str, where: str = "TRUE") -> str:
    return (f"SELECT *, lower(resource_id) AS rid FROM resources "
            f"WHERE lower(resource_type) = lower('{resource_type}') AND ({where})")


def _latest_points(metrics: list[str]) -> str:
    names = ", ".join(f"'{m}'" for m in metrics)
    return f"""SELECT * FROM (
  SELECT lower(resource_id) AS rid, metric, dimension, ts, total, average,
         row_number() OVER (PARTITION BY lower(resource_id), metric, dimension, ts
                            ORDER BY received_at DESC, point_id DESC) AS rn
  FROM metric_points
  WHERE metric IN ({names})
    AND ts >= TIMESTAMPTZ '{{as_of}}+00' - INTERVAL ({{lookback}}) DAY AND ts < TIMESTAMPTZ '{{as_of}}+00'
) WHERE rn = 1"""


def _rollup(metrics: list[str], how: str) -> str:
    agg = "sum(coalesce(total, 0))" if how == "total" else "avg(average)"
    return f"SELECT rid, {agg} AS v FROM ({_latest_points(metrics)}) GROUP BY rid"


PRICE_BOOK = """
SELECT region, vm_size, hourly_price, ordinal FROM (
  SELECT lower(replace(region, ' ', '')) AS region, arm_sku_name AS vm_size, retail_price AS hourly_price, ordinal,
         row_number() OVER (PARTITION BY lower(replace(region, ' ', '')), arm_sku_name ORDER BY ordinal) AS rn
  FROM price_items
  WHERE service_name = 'Virtual Machines' AND price_type = 'Consumption' AND unit_of_measure = '1 Hour'
    AND product_name NOT LIKE '%Windows%' AND lower(sku_name) NOT LIKE '%spot%'
    AND lower(sku_name) NOT LIKE '%low priority%' AND arm_sku_name IS NOT NULL
) WHERE rn = 1
"""


def _rkey(c: str) -> str:
    return f"lower(replace({c}, ' ', ''))"


# ----------------------------------------------------------------------- inventory only

UNATTACHED_DISKS = f"""
SELECT rid AS resource_id, resource_name, resource_group, props.size_gb AS size_gb, sku_name AS sku, location,
       round(props.size_gb * 0.045, 2)::DOUBLE AS billed_cost
FROM ({_of_type('Microsoft.Compute/disks')}) WHERE props.disk_state = 'Unattached'
"""

OLD_SNAPSHOTS = f"""
SELECT * FROM (
  SELECT rid AS resource_id, resource_name, resource_group, props.size_gb AS size_gb, sku_name AS sku,
         (epoch_us(TIMESTAMPTZ '{{as_of}}+00') - epoch_us(CAST(props.time_created AS TIMESTAMPTZ)))
              // 86400000000 AS age_days,
         location, round(props.size_gb * 0.05, 2)::DOUBLE AS billed_cost
  FROM ({_of_type('Microsoft.Compute/snapshots')})
) WHERE age_days > 30
"""

UNASSOCIATED_PUBLIC_IPS = f"""
SELECT rid AS resource_id, resource_name, resource_group, sku_name AS sku, props.allocation_method AS allocation_method,
       location, 3.65::DOUBLE AS billed_cost
FROM ({_of_type('Microsoft.Network/publicIPAddresses')}) WHERE props.ip_configuration_id IS NULL
"""

ORPHANED_NSGS = f"""
SELECT rid AS resource_id, resource_name, resource_group, location, 0.0::DOUBLE AS billed_cost
FROM ({_of_type('Microsoft.Network/networkSecurityGroups')})
WHERE coalesce(len(props.subnet_ids), 0) = 0 AND coalesce(len(props.nic_ids), 0) = 0
"""

IDLE_NAT_GATEWAYS = f"""
SELECT rid AS resource_id, resource_name, resource_group, sku_name AS sku, location, round(0.045 * 730, 2)::DOUBLE AS billed_cost
FROM ({_of_type('Microsoft.Network/natGateways')}) WHERE coalesce(len(props.subnet_ids), 0) = 0
"""

IDLE_LOAD_BALANCERS = f"""
SELECT rid AS resource_id, resource_name, resource_group, sku_name AS sku, location, round(0.025 * 730, 2)::DOUBLE AS billed_cost
FROM ({_of_type('Microsoft.Network/loadBalancers')})
WHERE coalesce(len(props.backend_pools), 0) > 0
  AND len(list_filter(props.backend_pools, lambda p: coalesce(p.ip_config_count, 0) <> 0)) = 0
"""

IDLE_APP_GATEWAYS = f"""
SELECT rid AS resource_id, resource_name, resource_group, sku_name AS sku, location, round(0.208 * 730, 2)::DOUBLE AS billed_cost
FROM ({_of_type('Microsoft.Network/applicationGateways')})
WHERE coalesce(len(props.backend_pools), 0) > 0
  AND len(list_filter(props.backend_pools,
          lambda p: coalesce(p.ip_config_count, 0) <> 0 OR coalesce(p.address_count, 0) <> 0)) = 0
"""

IDLE_DNS_ZONE = f"""
SELECT rid AS resource_id, resource_name, coalesce(props.record_set_count, 2) AS record_set_count, 0.50::DOUBLE AS billed_cost
FROM ({_of_type('Microsoft.Network/dnszones')}) WHERE coalesce(props.record_set_count, 2) <= 2
"""

IDLE_APP_SERVICE_PLANS = f"""
SELECT rid AS resource_id, resource_name, resource_group, sku_name AS sku, location,
       CASE WHEN sku_name = 'F1' THEN 0.0 ELSE 13.14 END::DOUBLE AS billed_cost
FROM ({_of_type('Microsoft.Web/serverFarms')}) WHERE coalesce(props.number_of_sites, 0) = 0
"""

IDLE_PREMIUMV2_DISK_OVERAGE = f"""
SELECT resource_id, resource_name, sku, overage_iops, overage_mbps,
       round((overage_iops * 0.000007 + overage_mbps * 0.000055) * 730, 2)::DOUBLE AS billed_cost
FROM (
  SELECT rid AS resource_id, resource_name, sku_name AS sku,
         greatest(0, coalesce(props.iops, 0) - 3000)::BIGINT AS overage_iops,
         greatest(0, coalesce(props.mbps, 0) - 125)::BIGINT AS overage_mbps
  FROM ({_of_type('Microsoft.Compute/disks')})
  WHERE sku_name IN ('PremiumV2_LRS', 'UltraSSD_LRS') AND props.disk_state = 'Unattached'
) WHERE overage_iops > 0 OR overage_mbps > 0
"""

EMPTY_STORAGE_ACCOUNTS = f"""
SELECT a.rid AS resource_id, a.resource_name, a.resource_group, a.sku_name AS sku, a.location, 0.0::DOUBLE AS billed_cost
FROM ({_of_type('Microsoft.Storage/storageAccounts', "coalesce(props.listing_failed, false) = false")}) a
WHERE NOT EXISTS (SELECT 1 FROM resources c WHERE lower(c.parent_id) = a.rid)
"""

IDLE_CONTAINER_REGISTRIES = f"""
SELECT a.rid AS resource_id, a.resource_name, a.resource_group, a.sku_name AS sku, a.location,
       round(CASE WHEN a.sku_name = 'Standard' THEN 0.6666 ELSE 1.6666 END * 30, 2)::DOUBLE AS billed_cost
FROM ({_of_type('Microsoft.ContainerRegistry/registries',
                "sku_name IN ('Standard', 'Premium') AND coalesce(props.listing_failed, false) = false")}) a
WHERE NOT EXISTS (SELECT 1 FROM resources c WHERE lower(c.parent_id) = a.rid)
"""

IDLE_ACR_GEO_REPLICATION = f"""
SELECT * EXCLUDE (n), round(extra_replica_count * 1.6666 * 30, 2)::DOUBLE AS billed_cost FROM (
  SELECT rid AS resource_id, resource_name, location AS primary_location,
         len(list_filter(coalesce(props.replica_locations, []),
             lambda r: lower(replace(r, ' ', '')) <> lower(replace(location, ' ', ''))))::BIGINT AS extra_replica_count, 0 AS n
  FROM ({_of_type('Microsoft.ContainerRegistry/registries', "sku_name = 'Premium'")})
) WHERE extra_replica_count > 0
"""

IDLE_PUBLIC_IP_PREFIX = f"""
SELECT resource_id, resource_name, reserved_addresses, allocated_count,
       round(reserved_addresses * 3.65, 2)::DOUBLE AS billed_cost FROM (
  SELECT p.rid AS resource_id, p.resource_name, (1::BIGINT << (32 - p.props.prefix_length))::BIGINT AS reserved_addresses,
         (SELECT count(*) FROM resources i WHERE lower(i.resource_type) = lower('Microsoft.Network/publicIPAddresses')
            AND lower(i.props.public_ip_prefix_id) = p.rid)::BIGINT AS allocated_count
  FROM ({_of_type('Microsoft.Network/publicIPPrefixes')}) p
) WHERE allocated_count = 0
"""

IDLE_CONTAINER_APPS_DEDICATED = f"""
WITH envs AS (
  SELECT e.*, (SELECT count(*) FROM resources a WHERE lower(a.resource_type) = lower('Microsoft.App/containerApps')
                 AND lower(a.parent_id) = e.rid)::BIGINT AS app_count
  FROM ({_of_type('Microsoft.App/managedEnvironments')}) e
), prof AS (
  SELECT rid, resource_name, app_count, unnest(props.workload_profiles) AS wp FROM envs WHERE app_count = 0
)
SELECT rid AS resource_id, resource_name, wp.name AS profile_name, wp.profile_type AS workload_profile_type,
       coalesce(wp.min_count, 0)::BIGINT AS min_nodes, app_count,
       round((0.10 + coalesce(wp.min_count, 0) * 4 * 0.057077) * 730, 2)::DOUBLE AS billed_cost
FROM prof WHERE NOT coalesce(wp.profile_type = 'Consumption', false)
"""

# ---------------------------------------------------------------- inventory + price book

IDLE_FLEET_MANAGER = f"""
WITH book AS ({PRICE_BOOK}), f AS (
  SELECT r.*, (SELECT count(*) FROM resources m
               WHERE lower(m.resource_type) = lower('Microsoft.ContainerService/fleets/members')
                 AND lower(m.parent_id) = r.rid)::BIGINT AS member_cluster_count
  FROM ({_of_type('Microsoft.ContainerService/fleets', 'props.has_hub = true')}) r
), priced AS (
  SELECT f.*, 'Standard_DS3_v2' AS hub_vm_size, coalesce(b.hourly_price, 0.0) AS hourly_price
  FROM f LEFT JOIN book b ON b.region = {_rkey('f.location')} AND b.vm_size = 'Standard_DS3_v2'
)
SELECT rid AS resource_id, resource_name, member_cluster_count, hub_vm_size, hourly_price,
       round(hourly_price * 730, 2) AS billed_cost
FROM priced WHERE member_cluster_count = 0 AND hourly_price > 0
"""

IDLE_AML_COMPUTE_CLUSTER = f"""
WITH book AS ({PRICE_BOOK}), c AS (
  SELECT r.resource_id, r.resource_name, r.props.vm_size AS vm_size, r.props.min_instances AS min_instances,
         coalesce(b.hourly_price, 0.0) AS hourly_price_per_node
  FROM ({_of_type('Microsoft.MachineLearningServices/workspaces/computes', "kind = 'AmlCompute'")}) r
  LEFT JOIN book b ON b.region = {_rkey('r.location')} AND b.vm_size = r.props.vm_size
)
SELECT *, round(min_instances * hourly_price_per_node * 730, 2) AS billed_cost
FROM c WHERE min_instances > 0 AND hourly_price_per_node > 0
"""

IDLE_AML_COMPUTE_INSTANCE = f"""
WITH book AS ({PRICE_BOOK}), c AS (
  SELECT r.resource_id, r.resource_name, r.props.vm_size AS vm_size, r.props.state AS state,
         coalesce(b.hourly_price, 0.0) AS hourly_price
  FROM ({_of_type('Microsoft.MachineLearningServices/workspaces/computes',
                  "kind = 'ComputeInstance' AND props.state = 'Running' AND coalesce(props.idle_shutdown_minutes, 0) = 0")}) r
  LEFT JOIN book b ON b.region = {_rkey('r.location')} AND b.vm_size = r.props.vm_size
)
SELECT *, round(hourly_price * 730, 2) AS billed_cost FROM c WHERE hourly_price > 0
"""

IDLE_BATCH_POOL = f"""
WITH book AS (
  SELECT region, lower(vm_size) AS vm_size, arg_min(hourly_price, ordinal) AS hourly_price
  FROM ({PRICE_BOOK}) GROUP BY ALL
), pools AS ({_of_type('Microsoft.Batch/batchAccounts/pools')}),
active AS (SELECT coalesce(sum(props.active_job_count), 0)::BIGINT AS n FROM pools),
c AS (
  SELECT p.resource_id, p.resource_name, p.props.vm_size AS vm_size, p.props.dedicated_nodes AS dedicated_nodes,
         active.n AS active_job_count, coalesce(b.hourly_price, 0.0) AS hourly_price_per_node
  FROM pools p CROSS JOIN active
  LEFT JOIN book b ON b.region = {_rkey('p.location')} AND b.vm_size = lower(p.props.vm_size)
)
SELECT *, round(dedicated_nodes * hourly_price_per_node * 730, 2) AS billed_cost
FROM c WHERE dedicated_nodes > 0 AND active_job_count = 0 AND hourly_price_per_node > 0
"""

STOPPED_NOT_DEALLOCATED_VMS = f"""
WITH book AS ({PRICE_BOOK}), c AS (
  SELECT r.rid AS resource_id, r.resource_name, r.resource_group, r.props.vm_size AS vm_size,
         coalesce(b.hourly_price, 0.0) AS hourly_price
  FROM ({_of_type('Microsoft.Compute/virtualMachines', "props.power_state = 'VM stopped'")}) r
  LEFT JOIN book b ON b.region = {_rkey('r.location')} AND b.vm_size = r.props.vm_size
)
SELECT *, round(hourly_price * 730, 2) AS billed_cost FROM c WHERE hourly_price > 0
"""


# ------------------------------------------------------------------------ metric rollups

def _cosmos(account_where: str, kinds: list[str]) -> str:
    kind_list = ", ".join(f"'{k}'" for k in kinds)
    return f"""
WITH acc AS ({_of_type('Microsoft.DocumentDB/databaseAccounts',
                       "NOT list_contains(coalesce(props.capabilities, []), 'EnableServerless') AND " + account_where)}),
ru AS (
  SELECT lower(parent_id) AS rid,
         sum(CASE WHEN regexp_full_match(trim(props.throughput), '[+-]?[0-9]+')
                  THEN CAST(trim(props.throughput) AS BIGINT) END) AS provisioned_ru
  FROM resources WHERE kind IN ({kind_list}) AND parent_id IS NOT NULL GROUP BY 1
),
used AS ({_rollup(['TotalRequestUnits'], 'total')}),
j AS (
  SELECT acc.rid AS resource_id, acc.resource_name, ru.provisioned_ru, coalesce(used.v, 0.0) AS total_ru_consumed
  FROM acc LEFT JOIN ru ON ru.rid = acc.rid LEFT JOIN used ON used.rid = acc.rid
)
SELECT resource_id, resource_name, provisioned_ru::BIGINT AS provisioned_ru, total_ru_consumed,
       round(provisioned_ru / 100.0 * 0.008 * 730, 2)::DOUBLE AS billed_cost, {{lookback}}::BIGINT AS lookback_days
FROM j WHERE provisioned_ru > 0 AND total_ru_consumed < provisioned_ru * 0.01
"""


COSMOSDB_IDLE_RU = _cosmos("TRUE", ["sqlDatabases"])
COSMOSDB_MONGO_IDLE_RU = _cosmos("kind = 'MongoDB'", ["mongodbDatabases"])
COSMOSDB_CASSANDRA_IDLE_RU = _cosmos("list_contains(coalesce(props.capabilities, []), 'EnableCassandra')",
                                     ["cassandraKeyspaces"])
COSMOSDB_TABLE_IDLE_RU = _cosmos("list_contains(coalesce(props.capabilities, []), 'EnableTable')", ["tables"])
COSMOSDB_GREMLIN_IDLE_RU = _cosmos("list_contains(coalesce(props.capabilities, []), 'EnableGremlin')",
                                   ["gremlinDatabases", "gremlinGraphs"])


def _idle(resource_type: str, where: str, metrics: list[str], how: str, name: str, columns: str,
          cost: str, keep: str | None = None, extra_ctes: str = "", base: str | None = None) -> str:
    base = base or f"SELECT * FROM ({_of_type(resource_type, where)})"
    keep = keep or f"{name} = 0"
    return f"""
WITH {extra_ctes} r AS ({base}),
m AS ({_rollup(metrics, how)}),
j AS (SELECT r.*, coalesce(m.v, 0.0) AS {name} FROM r LEFT JOIN m ON m.rid = r.rid)
SELECT rid AS resource_id, {columns}, ({cost})::DOUBLE AS billed_cost, {{lookback}}::BIGINT AS lookback_days
FROM j WHERE {keep}
"""


IDLE_BASTION = _idle(
    "Microsoft.Network/bastionHosts", "TRUE", ["sessions"], "total", "total_sessions",
    "resource_name, coalesce(sku_name, 'Basic') AS sku, total_sessions",
    "CASE coalesce(sku_name, 'Basic') WHEN 'Standard' THEN round(0.29 * 730, 2) "
    "WHEN 'Premium' THEN round(0.45 * 730, 2) ELSE round(0.19 * 730, 2) END")

IDLE_FIREWALL = _idle(
    "Microsoft.Network/azureFirewalls", "TRUE", ["DataProcessed"], "total", "total_bytes_processed",
    "resource_name, coalesce(sku_tier, 'Standard') AS tier, total_bytes_processed",
    "CASE coalesce(sku_tier, 'Standard') WHEN 'Basic' THEN round(0.395 * 730, 2) "
    "WHEN 'Premium' THEN round(1.75 * 730, 2) ELSE round(1.25 * 730, 2) END")

IDLE_FRONT_DOOR = _idle(
    "Microsoft.Cdn/profiles", "TRUE", ["RequestCount"], "total", "total_requests",
    "resource_name, sku_name AS sku, total_requests",
    "round(CASE WHEN sku_name LIKE '%Premium%' THEN 412.50 ELSE 35.0 END, 2)")

IDLE_EVENTHUB = _idle(
    "Microsoft.EventHub/namespaces", "sku_name = 'Standard'", ["IncomingMessages"], "total",
    "total_incoming_messages", "resource_name, sku_capacity AS throughput_units, total_incoming_messages",
    "round(sku_capacity * 0.03 * 730, 2)")

IDLE_SERVICEBUS_PREMIUM = _idle(
    "Microsoft.ServiceBus/namespaces", "sku_name = 'Premium'", ["IncomingMessages"], "total",
    "total_incoming_messages", "resource_name, sku_capacity AS messaging_units, total_incoming_messages",
    "round(sku_capacity * 0.9275 * 730, 2)")

IDLE_SIGNALR = _idle(
    "Microsoft.SignalRService/SignalR", "NOT starts_with(sku_name, 'Free')", ["ConnectionCount"], "total",
    "total_connections", "resource_name, sku_name AS sku, sku_capacity AS unit_count, total_connections",
    "round(sku_capacity * (CASE WHEN sku_name LIKE '%Premium%' THEN 2.00 ELSE 1.61 END) * 30, 2)")

IDLE_STATIC_WEB_APP = _idle(
    "Microsoft.Web/staticSites", "lower(sku_name) = 'standard'", ["SiteHits"], "total", "total_hits",
    "resource_name, sku_name AS sku, total_hits", "round(9.0, 2)")

IDLE_MANAGED_GRAFANA = _idle(
    "Microsoft.Dashboard/grafana", "lower(sku_name) = 'standard'", ["HttpRequestCount"], "total", "total_requests",
    "resource_name, sku_name AS sku, total_requests", "round(0.042808 * 730, 2)")

IDLE_APP_CONFIGURATION = _idle(
    "Microsoft.AppConfiguration/configurationStores", "lower(sku_name) <> 'free'", ["HttpIncomingRequestCount"],
    "total", "total_requests", "resource_name, sku_name AS sku, total_requests",
    "round(CASE WHEN sku_name = 'Premium' THEN 9.60 ELSE 1.20 END * 30, 2)")

IDLE_APIM = _idle(
    "", "", ["Requests"], "total", "total_requests",
    "resource_name, sku, unit_count, hourly_price_per_unit, total_requests",
    "round(unit_count * hourly_price_per_unit * 730, 2)",
    keep="total_requests = 0 AND hourly_price_per_unit > 0",
    base=f"""
SELECT a.*, a.sku_name AS sku, coalesce(nullif(a.sku_capacity, 0), 1)::BIGINT AS unit_count,
       coalesce((SELECT arg_min(p.retail_price, p.ordinal) FROM price_items p
                 WHERE {_rkey('p.region')} = {_rkey('a.location')} AND p.meter_name = a.sku_name || ' Unit'), 0.0)
         AS hourly_price_per_unit
FROM ({_of_type('Microsoft.ApiManagement/service', "sku_name <> 'Consumption'")}) a""")

IDLE_PRIVATE_ENDPOINTS = _idle(
    "Microsoft.Network/privateEndpoints", "TRUE", ["PEBytesIn", "PEBytesOut"], "total", "total_bytes",
    "resource_name, total_bytes", "round(0.01 * 730, 2)")

IDLE_MANAGED_HSM = _idle(
    "Microsoft.KeyVault/managedHSMs", "TRUE", ["ServiceApiHit"], "total", "operation_count",
    "resource_name, sku_name AS sku, CASE WHEN sku_name = 'Standard_B1' THEN 3.20 ELSE 0.0 END::DOUBLE AS hourly_price,"
    " operation_count",
    "round(CASE WHEN sku_name = 'Standard_B1' THEN 3.20 ELSE 0.0 END * 730, 2)",
    keep="operation_count = 0 AND sku_name = 'Standard_B1'")

IDLE_HEALTH_DATA_FHIR = _idle(
    "Microsoft.HealthcareApis/workspaces/fhirservices", "TRUE", ["TotalRequests"], "total", "total_requests",
    "resource_name, nullif(regexp_extract(resource_id, '(?i)/workspaces/([^/]+)', 1), '') AS workspace_name, "
    "total_requests", "round(0.40 * 24 * {lookback}, 2)")

IDLE_TRAFFIC_MANAGER = _idle(
    "Microsoft.Network/trafficManagerProfiles", "coalesce(len(props.endpoints), 0) > 0", ["QpsByEndpoint"],
    "total", "total_queries",
    "resource_name, len(list_filter(props.endpoints, lambda e: coalesce(ends_with(e.endpoint_type, 'azureEndpoints'), false)))"
    "::BIGINT AS azure_endpoint_count, (len(props.endpoints) - len(list_filter(props.endpoints, "
    "lambda e: coalesce(ends_with(e.endpoint_type, 'azureEndpoints'), false))))::BIGINT AS non_azure_endpoint_count, "
    "total_queries",
    "round(len(list_filter(props.endpoints, lambda e: coalesce(ends_with(e.endpoint_type, 'azureEndpoints'), false))) * 0.36"
    " + (len(props.endpoints) - len(list_filter(props.endpoints, lambda e: coalesce(ends_with(e.endpoint_type, "
    "'azureEndpoints'), false)))) * 0.54, 2)")

LOG_ANALYTICS_IDLE_COMMITMENT = _idle(
    "Microsoft.OperationalInsights/workspaces", "sku_name = 'CapacityReservation'", ["Ingestion Volume"], "total",
    "total_bytes",
    "resource_name, coalesce(props.reserved_gb_per_day, 100)::BIGINT AS reserved_gb_per_day, "
    "total_bytes / (1024.0 * 1024 * 1024) AS total_gb_ingested",
    "round(CASE coalesce(props.reserved_gb_per_day, 100) WHEN 1000 THEN 1700.0 WHEN 10000 THEN 15640.0 "
    "ELSE 196.0 END * 30, 2)",
    keep="total_bytes / (1024.0 * 1024 * 1024) / {lookback} < coalesce(props.reserved_gb_per_day, 100) * 0.2")

IDLE_VMSS = _idle(
    "", "", ["Percentage CPU"], "mean", "avg_cpu_percent",
    "resource_name, vm_size, instance_count, hourly_price_per_instance, avg_cpu_percent",
    "round(instance_count * hourly_price_per_instance * 730, 2)",
    keep="avg_cpu_percent < 10.0 AND hourly_price_per_instance > 0",
    extra_ctes=f"book AS ({PRICE_BOOK}),",
    base=f"""
SELECT s.*, s.props.vm_size AS vm_size, coalesce(s.sku_capacity, 1)::BIGINT AS instance_count,
       coalesce(b.hourly_price, 0.0) AS hourly_price_per_instance
FROM ({_of_type('Microsoft.Compute/virtualMachineScaleSets')}) s
LEFT JOIN book b ON b.region = 'eastus' AND b.vm_size = s.props.vm_size""")

AKS_IDLE_NODEPOOL = _idle(
    "", "", ["Percentage CPU"], "mean", "avg_cpu_percent",
    "resource_name, vm_size, node_count, hourly_price_per_node, avg_cpu_percent",
    "round(node_count * hourly_price_per_node * 730, 2)",
    keep="avg_cpu_percent < 10.0 AND hourly_price_per_node > 0",
    extra_ctes=f"""book AS ({PRICE_BOOK}),
sets AS (
  SELECT s.*, list_filter(coalesce(c.props.agent_pools, []), lambda p: contains(s.resource_name, p.name))[1] AS pool
  FROM resources s JOIN resources c
    ON lower(c.resource_type) = lower('Microsoft.ContainerService/managedClusters') AND lower(s.parent_id) = lower(c.resource_id)
  WHERE lower(s.resource_type) = lower('Microsoft.Compute/virtualMachineScaleSets')
),""",
    base="""
SELECT s.* EXCLUDE (pool), lower(s.resource_id) AS rid,
       CASE WHEN s.pool IS NOT NULL THEN s.pool.vm_size ELSE s.props.vm_size END AS vm_size,
       coalesce(s.pool.node_count, 1)::BIGINT AS node_count, coalesce(b.hourly_price, 0.0) AS hourly_price_per_node
FROM sets s LEFT JOIN book b ON b.region = 'eastus'
  AND b.vm_size = CASE WHEN s.pool IS NOT NULL THEN s.pool.vm_size ELSE s.props.vm_size END""")

IDLE_AI_SEARCH = _idle(
    "", "", ["SearchQueriesPerSecond"], "mean", "avg_queries_per_second",
    "resource_name, sku_name AS tier, replicas, partitions, hourly_price_per_unit, avg_queries_per_second",
    "round(replicas * partitions * hourly_price_per_unit * 730, 2)",
    keep="avg_queries_per_second = 0",
    base=f"""
SELECT s.*, coalesce(nullif(s.props.replicas, 0), 1)::BIGINT AS replicas,
       coalesce(nullif(s.props.partitions, 0), 1)::BIGINT AS partitions,
       CASE s.sku_name WHEN 'basic' THEN 0.101 WHEN 'standard' THEN 0.348 WHEN 'standard2' THEN 1.344
                       WHEN 'standard3' THEN 2.688 END::DOUBLE AS hourly_price_per_unit
FROM ({_of_type('Microsoft.Search/searchServices', "sku_name IN ('basic', 'standard', 'standard2', 'standard3')")}) s""")

IDLE_CONTAINER_INSTANCES = _idle(
    "", "", ["CpuUsage"], "mean", "avg_cpu_millicores",
    "resource_name, requested_cpu, requested_memory_gb, avg_cpu_millicores",
    "round((requested_cpu * 0.0405 + requested_memory_gb * 0.00445) * 730, 2)",
    keep="avg_cpu_millicores < requested_cpu * 1000 * 0.05",
    base=f"""
SELECT g.*, coalesce(g.props.containers[1].cpu, 1.0)::DOUBLE AS requested_cpu,
       coalesce(g.props.containers[1].memory_gb, 1.5)::DOUBLE AS requested_memory_gb
FROM ({_of_type('Microsoft.ContainerInstance/containerGroups', "props.restart_policy = 'Always'")}) g""")

IDLE_VPN_GATEWAY = _idle(
    "", "", ["AverageBandwidth"], "mean", "avg_bandwidth_bps",
    "resource_name, sku_name AS sku, location, hourly_price, avg_bandwidth_bps", "round(hourly_price * 730, 2)",
    keep="avg_bandwidth_bps = 0",
    base=f"""
SELECT g.*, coalesce((SELECT arg_min(p.retail_price, p.ordinal) FROM price_items p
                      WHERE {_rkey('p.region')} = {_rkey('g.location')} AND p.sku_name = g.sku_name
                        AND p.meter_name = g.sku_name), 0.0) AS hourly_price
FROM ({_of_type('Microsoft.Network/virtualNetworkGateways', "props.gateway_type = 'Vpn'")}) g""")


def _flexible(resource_type: str, engine: str) -> str:
    return _idle(
        "", "", ["cpu_percent"], "mean", "avg_cpu_percent",
        "resource_name, sku_name, hourly_price, avg_cpu_percent", "round(hourly_price * 730, 2)",
        keep="avg_cpu_percent < 5.0 AND hourly_price > 0",
        base=f"""
SELECT s.*, coalesce((SELECT arg_min(p.retail_price, p.ordinal) FROM price_items p
                      WHERE {_rkey('p.region')} = {_rkey('s.location')} AND contains(p.product_name, '{engine}')
                        AND ends_with(p.meter_name, regexp_replace(s.sku_name, '^Standard_', ''))), 0.0) AS hourly_price
FROM ({_of_type(resource_type)}) s""")


MYSQL_IDLE_FLEXIBLE = _flexible("Microsoft.DBforMySQL/flexibleServers", "MySQL")
POSTGRES_IDLE_FLEXIBLE = _flexible("Microsoft.DBforPostgreSQL/flexibleServers", "PostgreSQL")

IDLE_OPENAI_PTU = f"""
WITH d AS (
  SELECT rid, unnest(props.deployments) AS d
  FROM ({_of_type('Microsoft.CognitiveServices/accounts', "kind = 'OpenAI'")})
), dep AS (
  SELECT rid, d.name AS deployment, d.model AS model, d.sku AS sku, coalesce(d.capacity, 0)::BIGINT AS ptu_capacity
  FROM d WHERE d.sku IN ('GlobalProvisionedManaged', 'DataZoneProvisionedManaged', 'ProvisionedManaged')
), tok AS (
  SELECT rid, dimension, sum(coalesce(total, 0)) AS v FROM ({_latest_points(['TotalTokens'])}) GROUP BY ALL
), j AS (
  SELECT dep.*, coalesce(tok.v, 0.0) AS total_tokens FROM dep
  LEFT JOIN tok ON tok.rid = dep.rid AND tok.dimension = dep.deployment
)
SELECT rid AS resource_id, deployment, model, sku, ptu_capacity, total_tokens,
       round(ptu_capacity * (CASE sku WHEN 'GlobalProvisionedManaged' THEN 1.00
                                      WHEN 'DataZoneProvisionedManaged' THEN 1.10 ELSE 2.00 END) * 730, 2)::DOUBLE
         AS billed_cost, {{lookback}}::BIGINT AS lookback_days
FROM j WHERE total_tokens = 0
"""


def _plan_sites(tier_where: str, metric: str, name: str) -> str:
    return f"""
WITH plans AS ({_of_type('Microsoft.Web/serverFarms', tier_where)}),
sites AS (
  SELECT lower(resource_id) AS site_rid, lower(parent_id) AS rid FROM resources
  WHERE lower(resource_type) = 'microsoft.web/sites' AND parent_id IS NOT NULL
),
m AS ({_rollup([metric], 'total')}),
per_plan AS (
  SELECT sites.rid, count(*)::BIGINT AS app_count, sum(m.v) AS v
  FROM sites LEFT JOIN m ON m.rid = sites.site_rid GROUP BY 1
),
j AS (
  SELECT plans.*, coalesce(per_plan.app_count, 0)::BIGINT AS app_count, coalesce(per_plan.v, 0.0) AS {name}
  FROM plans LEFT JOIN per_plan ON per_plan.rid = plans.rid
)"""


IDLE_FUNCTIONS_PREMIUM_MIN_INSTANCES = _plan_sites(
    "sku_tier = 'ElasticPremium' AND props.min_instances > 0", "FunctionExecutionCount", "total_executions") + """
, p AS (
  SELECT *, CASE sku_name WHEN 'EP2' THEN 2 * 0.173 + 7 * 0.0123 WHEN 'EP3' THEN 4 * 0.173 + 14 * 0.0123
                          ELSE 1 * 0.173 + 3.5 * 0.0123 END::DOUBLE AS hourly_price_per_instance
  FROM j
)
SELECT rid AS resource_id, resource_name, sku_name AS sku, props.min_instances AS min_instances, app_count,
       hourly_price_per_instance, total_executions,
       round(props.min_instances * hourly_price_per_instance * 730, 2) AS billed_cost, {lookback}::BIGINT AS lookback_days
FROM p WHERE total_executions < 10
"""

IDLE_LOGIC_APPS_STANDARD = _plan_sites("sku_tier = 'WorkflowStandard'", "WorkflowRunsCompleted", "total_runs") + """
SELECT rid AS resource_id, resource_name, sku_name AS sku, coalesce(sku_capacity, 1)::BIGINT AS capacity, app_count,
       coalesce(sku_capacity, 1) * (0.1997 + 3.5 * 0.0143) AS hourly_price, total_runs,
       round(coalesce(sku_capacity, 1) * (0.1997 + 3.5 * 0.0143) * 730, 2) AS billed_cost,
       {lookback}::BIGINT AS lookback_days
FROM j WHERE app_count > 0 AND total_runs < 5
"""

# -------------------------------------------------------------------- per-point checks

REDIS_IDLE = f"""
WITH c AS (
  SELECT r.rid, r.resource_name,
         (SELECT arg_min(p.retail_price, p.ordinal) FROM price_items p
          WHERE {_rkey('p.region')} = {_rkey('r.location')} AND p.sku_name = r.sku_tier || CAST(r.sku_capacity AS VARCHAR)
            AND contains(p.product_name, r.sku_name)) AS hourly_price
  FROM ({_of_type('Microsoft.Cache/Redis')}) r
), pts AS ({_latest_points(['connectedclients'])})
SELECT c.rid AS resource_id, c.resource_name, avg(pts.average) AS avg_connected_clients,
       round(avg(c.hourly_price) * 730, 2) AS billed_cost
FROM c JOIN pts ON pts.rid = c.rid
WHERE c.hourly_price > 0
GROUP BY c.rid, c.resource_name HAVING avg(pts.average) < 1.0
"""

SQL_DTU_UNDERUTILIZED = f"""
WITH d AS ({_of_type('Microsoft.Sql/servers/databases',
                     "resource_name <> 'master' AND props.edition IN ('Basic', 'Standard', 'Premium')")}),
pts AS ({_latest_points(['dtu_consumption_percent'])})
SELECT d.rid AS resource_id, d.resource_name, avg(pts.average) AS avg_dtu_percent, 4.90::DOUBLE AS billed_cost
FROM d JOIN pts ON pts.rid = d.rid
GROUP BY d.rid, d.resource_name HAVING avg(pts.average) < 10.0
"""

# ---------------------------------------------------------------------- recommendations

VM_SIZING_RECOMMENDATION = f"""
WITH book AS ({PRICE_BOOK}),
vms AS ({_of_type('Microsoft.Compute/virtualMachines')}),
pick AS (
  SELECT cur.size_name AS current_size,
         arg_min(cand.size_name, ((cur.vcpus - cand.vcpus) + (cur.memory_gb - cand.memory_gb), cand.ordinal))
           AS recommended_size
  FROM vm_sizes cur JOIN vm_sizes cand
    ON cand.vcpus <= cur.vcpus AND cand.memory_gb <= cur.memory_gb
   AND (cand.vcpus < cur.vcpus OR cand.memory_gb < cur.memory_gb)
  GROUP BY 1
),
priced AS (
  SELECT v.rid AS resource_id, v.resource_name, v.props.vm_size AS current_size, bc.hourly_price AS current_price_per_hour,
         pick.recommended_size, br.hourly_price AS recommended_price_per_hour
  FROM vms v JOIN pick ON pick.current_size = v.props.vm_size
  JOIN book bc ON bc.region = {_rkey('v.location')} AND bc.vm_size = v.props.vm_size
  JOIN book br ON br.region = {_rkey('v.location')} AND br.vm_size = pick.recommended_size
)
SELECT *, round((current_price_per_hour - recommended_price_per_hour) * 730, 2)::DOUBLE AS estimated_monthly_savings_usd
FROM priced WHERE round((current_price_per_hour - recommended_price_per_hour) * 730, 2) > 0
"""

PREMIUM_DISK_DOWNSIZE = f"""
WITH d AS (
  SELECT *, CASE WHEN props.size_gb <= 4 THEN 1 WHEN props.size_gb <= 8 THEN 2 WHEN props.size_gb <= 16 THEN 3
                 WHEN props.size_gb <= 32 THEN 4 WHEN props.size_gb <= 64 THEN 6 WHEN props.size_gb <= 128 THEN 10
                 ELSE 15 END AS tier
  FROM ({_of_type('Microsoft.Compute/disks', "sku_name = 'Premium_LRS' AND props.size_gb IS NOT NULL AND props.size_gb < 256")})
), p AS (
  SELECT d.*,
    (SELECT arg_min(p.retail_price, p.ordinal) FROM price_items p WHERE {_rkey('p.region')} = {_rkey('d.location')}
       AND p.meter_name = 'P' || d.tier || ' LRS Disk' AND contains(p.product_name, 'SSD')) AS premium,
    (SELECT arg_min(p.retail_price, p.ordinal) FROM price_items p WHERE {_rkey('p.region')} = {_rkey('d.location')}
       AND p.meter_name = 'E' || d.tier || ' LRS Disk') AS standard
  FROM d
)
SELECT rid AS resource_id, resource_name, resource_group, props.size_gb AS size_gb,
       round(premium, 2) AS premium_price_per_month, round(standard, 2) AS standard_ssd_price_per_month,
       round(premium - standard, 2) AS estimated_monthly_savings_usd, round(premium - standard, 2) AS billed_cost
FROM p WHERE premium IS NOT NULL AND standard IS NOT NULL AND premium - standard > 5
"""

# ------------------------------------------------------------------------------ run log

GITHUB_WASTED_ACTIONS_MINUTES = """
WITH runs AS (
  SELECT DISTINCT ON (run_id) * FROM workflow_runs
  WHERE conclusion IN ('failure', 'cancelled', 'timed_out')
    AND CAST(created_at AS TIMESTAMPTZ) >= TIMESTAMPTZ '{as_of}+00' - INTERVAL 30 DAY
)
SELECT repo || '/' || workflow_name AS resource_id, repo, workflow_name, conclusion, count(*)::BIGINT AS runs,
       sum(coalesce(run_duration_ms, 0))::BIGINT AS total_duration_ms,
       round(sum(coalesce(run_duration_ms, 0)) / 60000.0 * 0.008, 4) AS billed_cost
FROM runs GROUP BY repo, workflow_name, conclusion HAVING count(*) >= 3
"""

# ------------------------------------------------------------------------------- ledger

_DAY = """CASE WHEN regexp_full_match(usage_date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?')
               THEN TRY_CAST(substr(usage_date_time, 1, 10) AS DATE) END"""

COST_DAILY = f"""
SELECT 'azure' AS provider, coalesce(nullif(instance_id, ''), 'unknown') AS resource_id, service_name,
       {_DAY} AS usage_date, sum(pre_tax_cost) AS daily_cost
FROM cost_lines WHERE {_DAY} IS NOT NULL
GROUP BY ALL
"""

ADHOC_SQL = """
SELECT 'cost_lines' AS table_name, count(*)::BIGINT AS row_count FROM cost_lines
UNION ALL SELECT 'resources', count(*) FROM resources
UNION ALL SELECT 'metric_points', count(*) FROM metric_points
UNION ALL SELECT 'findings_store', count(*) FROM findings_store
"""

COST_BY_SERVICE_MONTH = f"""
WITH months AS (
  SELECT service_name, date_trunc('month', {_DAY})::DATE AS month, sum(pre_tax_cost) AS billed_cost
  FROM cost_lines WHERE {_DAY} IS NOT NULL GROUP BY ALL
)
SELECT m.service_name, m.month, m.billed_cost, p.billed_cost AS previous_cost,
       m.billed_cost - p.billed_cost AS change
FROM months m LEFT JOIN months p
  ON m.service_name IS NOT DISTINCT FROM p.service_name AND p.month = m.month - INTERVAL 1 MONTH
"""

COST_LEDGER_CURRENT = """
SELECT line_id, export_file, exported_at, 'azure' AS provider, instance_id AS resource_id, service_name,
       resource_group, pre_tax_cost AS billed_cost, currency, usage_date_time AS usage_date
FROM cost_lines
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY exported_at DESC, export_file DESC) = 1
"""

COST_BY_SERVICE = """
WITH per AS (
  SELECT 'azure' AS provider, service_name, sum(pre_tax_cost) AS billed_cost, count(*)::BIGINT AS lines
  FROM cost_lines GROUP BY ALL
)
SELECT *, billed_cost / nullif((SELECT sum(billed_cost) FROM per), 0) AS share_of_total FROM per
"""

COST_BY_DAY = f"""
SELECT 'azure' AS provider, {_DAY} AS usage_date, sum(pre_tax_cost) AS billed_cost, count(*)::BIGINT AS lines
FROM cost_lines WHERE {_DAY} IS NOT NULL GROUP BY ALL
"""

USAGE_DATE_REJECTS = f"""
SELECT count(*) FILTER (WHERE ({_DAY}) IS NULL)::BIGINT AS rejected_rows, count(*)::BIGINT AS rows
FROM cost_lines
"""

COST_ANOMALY = f"""
WITH d AS ({COST_DAILY}), w AS (
  SELECT *, avg(daily_cost) OVER s AS a, count(daily_cost) OVER s AS n
  FROM d WINDOW s AS (PARTITION BY provider, resource_id, service_name ORDER BY usage_date
                      ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT provider, resource_id, service_name, usage_date, round(daily_cost, 2) AS billed_cost,
       round(a, 2) AS trailing_avg_7d, round(daily_cost / a, 1) AS spike_multiplier
FROM w WHERE n >= 7 AND a > 0 AND daily_cost > 3.0 * a
"""

ZERO_UTILIZATION = """
SELECT 'azure' AS provider, instance_id AS resource_id, service_name, pre_tax_cost AS billed_cost,
       'zero utilization' AS evidence_reason
FROM cost_lines WHERE service_name = 'Virtual Machines' AND pre_tax_cost > 0
"""

COST_EXPORT_SYNC = """
SELECT 'azure' AS provider, instance_id AS resource_id, service_name, resource_group, pre_tax_cost AS billed_cost,
       usage_date_time AS usage_date, TIMESTAMPTZ '{as_of}+00' AS normalized_at
FROM cost_lines
"""

COST_EXPORT_APPEND = COST_EXPORT_SYNC

COST_EXPORT_MERGE = """
SELECT line_id, export_file, exported_at, instance_id AS resource_id, pre_tax_cost AS billed_cost,
       usage_date_time AS usage_date
FROM cost_lines
"""

CSV_EXPORT_SCAN = "SELECT * EXCLUDE (tags) FROM cost_lines"

TAGGED_INVENTORY = """
SELECT 'azure' AS provider, resource_id, location AS region,
       coalesce(list_filter(tags, lambda t: t.key = 'Owner')[-1].value, 'unknown') AS owner,
       coalesce(list_filter(tags, lambda t: t.key = 'Environment')[-1].value, 'unknown') AS environment
FROM resources
"""

UNTAGGED_RESOURCES = """
SELECT lower(resource_id) AS resource_id, resource_name, resource_type, resource_group, location, 0.0::DOUBLE AS billed_cost
FROM resources WHERE coalesce(len(tags), 0) = 0
"""

VM_HOUR_PRICE_BOOK = PRICE_BOOK

INVENTORY_COST_JOIN = """
SELECT c.line_id, c.instance_id AS resource_id, c.pre_tax_cost AS billed_cost, r.resource_type, r.location,
       r.resource_group AS resource_group_inv
FROM cost_lines c LEFT JOIN resources r ON r.resource_id = c.instance_id
"""

COST_BY_OWNER = f"""
WITH t AS ({TAGGED_INVENTORY}), o AS (
  SELECT lower(resource_id) AS rid, arg_min(owner, resource_id) AS owner, arg_min(environment, resource_id) AS environment
  FROM t GROUP BY 1
)
SELECT coalesce(o.owner, 'unknown') AS owner, coalesce(o.environment, 'unknown') AS environment,
       sum(c.pre_tax_cost) AS billed_cost, count(*)::BIGINT AS lines
FROM cost_lines c LEFT JOIN o ON o.rid = lower(nullif(c.instance_id, ''))
GROUP BY ALL
"""

METRICS_SYNC = """
WITH vms AS (
  SELECT lower(resource_id) AS rid, min(resource_name) AS resource_name FROM resources
  WHERE lower(resource_type) = 'microsoft.compute/virtualmachines' GROUP BY 1
), p AS (
  SELECT lower(resource_id) AS rid, metric, ts, average,
         row_number() OVER (PARTITION BY lower(resource_id), metric, ts ORDER BY received_at DESC, point_id DESC) AS rn
  FROM metric_points
  WHERE metric IN ('Percentage CPU', 'Network In Total', 'Network Out Total', 'Disk Read Operations/Sec',
                   'Disk Write Operations/Sec')
    AND ts >= TIMESTAMPTZ '{as_of}+00' - INTERVAL ({lookback}) DAY AND ts < TIMESTAMPTZ '{as_of}+00'
    AND lower(resource_id) IN (SELECT rid FROM vms)
)
SELECT p.rid AS resource_id, vms.resource_name, p.ts AS timestamp,
       max(average) FILTER (WHERE metric = 'Percentage CPU') AS avg_cpu_percent,
       max(average) FILTER (WHERE metric = 'Network In Total') AS avg_network_in_bytes,
       max(average) FILTER (WHERE metric = 'Network Out Total') AS avg_network_out_bytes,
       max(average) FILTER (WHERE metric = 'Disk Read Operations/Sec') AS avg_disk_read_ops,
       max(average) FILTER (WHERE metric = 'Disk Write Operations/Sec') AS avg_disk_write_ops
FROM p JOIN vms ON vms.rid = p.rid WHERE rn = 1
GROUP BY ALL
"""

RIGHTSIZING_UTILIZATION = f"""
WITH h AS ({METRICS_SYNC}), prof AS (
  SELECT resource_id, avg(avg_cpu_percent) AS cpu, avg(avg_network_in_bytes) AS nin, avg(avg_network_out_bytes) AS nout,
         avg(avg_disk_read_ops) AS dr, avg(avg_disk_write_ops) AS dw
  FROM h GROUP BY 1
)
SELECT 'azure' AS provider, c.instance_id AS resource_id, 'Virtual Machines' AS service_name,
       sum(c.pre_tax_cost) AS billed_cost, round(prof.cpu, 2) AS avg_cpu_percent,
       CASE WHEN prof.cpu < 5.0 AND prof.nin < 50000 AND prof.nout < 50000 AND prof.dr < 5 AND prof.dw < 5
            THEN 'idle (high confidence)'
            ELSE 'underutilized (medium confidence — verify network/disk before resizing)' END AS confidence
FROM cost_lines c JOIN prof ON lower(c.instance_id) = prof.resource_id
WHERE c.service_name = 'Virtual Machines' AND c.pre_tax_cost > 0 AND c.instance_id IS NOT NULL AND prof.cpu < 20.0
GROUP BY c.instance_id, prof.resource_id, prof.cpu, prof.nin, prof.nout, prof.dr, prof.dw
"""

# ------------------------------------------------------------------------------ findings

FINDINGS_TOTALS = """
SELECT count(*)::BIGINT AS findings, coalesce(sum(coalesce(estimated_impact, 0)), 0.0)::DOUBLE AS total_impact
FROM findings_store
"""

FINDINGS_BY_POLICY = """
SELECT policy_name, count(*)::BIGINT AS findings, count(DISTINCT nullif(resource_id, ''))::BIGINT AS resources,
       sum(coalesce(estimated_impact, 0.0)) AS impact, list_sort(list(DISTINCT upper(severity))) AS severities
FROM findings_store GROUP BY 1
"""

FINDINGS_BY_SEVERITY = "SELECT * FROM findings_store WHERE lower(severity) = 'high'"

FINDINGS_SUMMARY = """
WITH per AS (
  SELECT resource_id, count(*)::BIGINT AS findings, list_sort(list(policy_name)) AS policies,
         sum(coalesce(estimated_impact, 0)) AS impact
  FROM findings_store WHERE resource_id IS NOT NULL AND resource_id <> '' GROUP BY 1
)
SELECT *, row_number() OVER (ORDER BY impact DESC, resource_id)::INTEGER AS rank, sum(impact) OVER () AS total_impact
FROM per
"""

FINDINGS_REPORT = """
SELECT finding_id, coalesce(policy_name, 'N/A') AS policy_name, coalesce(provider, 'N/A') AS provider,
       coalesce(service_name, 'N/A') AS service_name, coalesce(upper(severity), 'UNKNOWN') AS severity,
       coalesce(estimated_impact, 0.0) AS impact,
       row_number() OVER (ORDER BY coalesce(estimated_impact, 0.0) DESC, finding_id)::INTEGER AS rank,
       sum(coalesce(estimated_impact, 0.0)) OVER () AS total_impact
FROM findings_store
"""

FINDINGS_DIGEST = """
WITH head AS (
  SELECT '- ' || policy_name || ' (' || coalesce(service_name, 'unknown') || '): ' || upper(severity) || ' - $'
         || format('{:,.2f}', coalesce(estimated_impact, 0.0)) AS line, detected_at, finding_id
  FROM findings_store ORDER BY detected_at, finding_id LIMIT 5
)
SELECT (SELECT count(*) FROM findings_store)::BIGINT AS findings,
       (SELECT coalesce(sum(coalesce(estimated_impact, 0)), 0.0) FROM findings_store)::DOUBLE AS total_impact,
       coalesce((SELECT list(line ORDER BY detected_at, finding_id) FROM head), []) AS lines
"""

FINDINGS_MERGE = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY resource_id, policy_name ORDER BY detected_at DESC, finding_id DESC) AS rn
  FROM findings_store
) WHERE rn = 1
"""

_RULES = """(VALUES
  ('stopped_not_deallocated_vms', 'deallocate', 'low', ['az', 'vm', 'deallocate', '--ids', '{id}']),
  ('unattached_disks', 'delete', 'medium', ['az', 'disk', 'delete', '--ids', '{id}', '--yes']),
  ('unassociated_public_ips', 'delete', 'medium', ['az', 'network', 'public-ip', 'delete', '--ids', '{id}']),
  ('old_snapshots', 'delete', 'medium', ['az', 'snapshot', 'delete', '--ids', '{id}', '--yes'])
) AS rules(policy, action, risk, command)"""

REMEDIATION_PLAN = """
SELECT f.finding_id, f.resource_id, f.policy_name,
       (r.policy IS NOT NULL AND coalesce(f.resource_id, '') <> '') AS supported,
       CASE WHEN r.policy IS NULL THEN 'not on the auto-remediation allow-list'
            WHEN coalesce(f.resource_id, '') = '' THEN 'finding has no resource_id to act on' END AS reason,
       CASE WHEN r.policy IS NOT NULL AND coalesce(f.resource_id, '') <> '' THEN r.action END AS action,
       CASE WHEN r.policy IS NOT NULL AND coalesce(f.resource_id, '') <> '' THEN r.risk END AS risk,
       CASE WHEN r.policy IS NOT NULL AND coalesce(f.resource_id, '') <> '' THEN r.description END AS description,
       CASE WHEN r.policy IS NOT NULL AND coalesce(f.resource_id, '') <> ''
            THEN list_transform(r.command, lambda c: replace(c, '{id}', f.resource_id)) END AS command
FROM findings_store f LEFT JOIN (VALUES
  ('stopped_not_deallocated_vms', 'deallocate', 'low', ['az', 'vm', 'deallocate', '--ids', '{id}'],
   'Deallocate the stopped VM so compute is no longer billed'),
  ('unattached_disks', 'delete', 'medium', ['az', 'disk', 'delete', '--ids', '{id}', '--yes'],
   'Delete the unattached managed disk'),
  ('unassociated_public_ips', 'delete', 'medium', ['az', 'network', 'public-ip', 'delete', '--ids', '{id}'],
   'Delete the unassociated public IP address'),
  ('old_snapshots', 'delete', 'medium', ['az', 'snapshot', 'delete', '--ids', '{id}', '--yes'],
   'Delete the old disk snapshot')
) AS r(policy, action, risk, command, description) ON r.policy = f.policy_name
"""

REMEDIATION_PLAN_COUNTS = f"""
SELECT (r.policy IS NOT NULL AND coalesce(f.resource_id, '') <> '') AS supported, count(*)::BIGINT AS entries
FROM findings_store f LEFT JOIN {_RULES} ON r.policy = f.policy_name
GROUP BY 1
""".replace("AS rules(", "AS r(")

IAC_ADDRESS_MAP = """
WITH inst AS (
  SELECT state_file, address, unnest(instances) AS i FROM iac_state
), ids AS (
  SELECT state_file, address, i.index_key AS index_key,
         coalesce(nullif(i.attributes.arn, ''), nullif(i.attributes.id, '')) AS cloud_id
  FROM inst
), addr AS (
  SELECT cloud_id, arg_max(address, (state_file, address, index_key)) AS terraform_address
  FROM ids WHERE cloud_id IS NOT NULL GROUP BY 1
)
SELECT f.finding_id, f.resource_id, f.policy_name, a.terraform_address, 'exact_state_id' AS mapping_confidence
FROM findings_store f JOIN addr a ON a.cloud_id = f.resource_id
"""

# ----------------------------------------------------------------------------- streams

COST_EXPORT_STREAM = """
SELECT DISTINCT line_id, export_file, instance_id AS resource_id, pre_tax_cost AS billed_cost,
       usage_date_time AS usage_date
FROM cost_lines
"""

METRIC_STREAM_DAILY = """
WITH p AS (
  SELECT DISTINCT point_id, lower(resource_id) AS resource_id, metric, ts, total FROM metric_points
  WHERE received_at <= ts + INTERVAL 24 HOUR
)
SELECT resource_id, metric, CAST(timezone('UTC', ts) AS DATE) AS day, count(DISTINCT point_id)::BIGINT AS points,
       sum(coalesce(total, 0)) AS sum_total
FROM p GROUP BY ALL
"""

# ----------------------------------------------------------------- bills, gaps and work lists

_ANY_DAY = f"""coalesce({_DAY}, CASE WHEN regexp_full_match(usage_date_time, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
  THEN TRY_CAST(substr(usage_date_time, 7, 4) || '-' || substr(usage_date_time, 1, 2) || '-'
                || substr(usage_date_time, 4, 2) AS DATE) END)"""


def _bill(where: str = "TRUE") -> str:
    return f"""SELECT *, {_ANY_DAY} AS day FROM cost_lines WHERE {where}
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY exported_at DESC, export_file DESC) = 1"""


_OWNERS = f"""SELECT lower(resource_id) AS rid, arg_max(owner, resource_id) AS owner FROM ({TAGGED_INVENTORY}) GROUP BY 1"""

BILL_CHANGES = f"""
WITH k AS (SELECT max(exported_at) - INTERVAL 30 DAY AS k FROM cost_lines),
both_bills AS (
  SELECT 'old' AS bill, * FROM ({_bill("exported_at < (SELECT k FROM k)")})
  UNION ALL SELECT 'new', * FROM ({_bill()})
), lines AS (
  SELECT lower(coalesce(nullif(instance_id, ''), 'unknown')) AS resource_id, service_name, currency, day AS usage_date,
         line_id, count(*) AS bills, count(pre_tax_cost) AS costs, count(DISTINCT pre_tax_cost) AS amounts,
         coalesce(sum(pre_tax_cost) FILTER (WHERE bill = 'old'), 0) AS old_cost,
         coalesce(sum(pre_tax_cost) FILTER (WHERE bill = 'new'), 0) AS new_cost
  FROM both_bills WHERE day < (SELECT CAST(timezone('UTC', k) AS DATE) FROM k) GROUP BY ALL
)
SELECT resource_id, service_name, currency, usage_date, sum(old_cost) AS old_cost, sum(new_cost) AS new_cost,
       sum(new_cost) - sum(old_cost) AS change
FROM lines GROUP BY ALL HAVING bool_or(bills = 1 OR costs = 1 OR amounts = 2)
"""

OWNER_CHARGEBACK = f"""
WITH lines AS (
  SELECT date_trunc('month', day)::DATE AS month, currency, coalesce(pre_tax_cost, 0) AS cost,
         CASE WHEN owner NOT IN ('', 'unknown') THEN owner END AS owner
  FROM ({_bill()}) b LEFT JOIN ({_OWNERS}) o ON o.rid = lower(b.instance_id)
), owned AS (
  SELECT month, currency, owner, sum(cost) AS direct FROM lines WHERE owner IS NOT NULL GROUP BY ALL
), common AS (
  SELECT month, currency, sum(cost) AS shared FROM lines WHERE owner IS NULL GROUP BY ALL
), paid AS (
  SELECT month, currency, sum(direct) AS paid FROM owned WHERE direct > 0 GROUP BY ALL
)
SELECT *, direct_cost + shared_cost AS total_cost FROM (
  SELECT o.month, o.currency, o.owner, o.direct AS direct_cost,
         CASE WHEN o.direct > 0 THEN coalesce(c.shared, 0) * o.direct / p.paid ELSE 0 END AS shared_cost
  FROM owned o LEFT JOIN common c ON c.currency = o.currency AND c.month IS NOT DISTINCT FROM o.month
  LEFT JOIN paid p ON p.currency = o.currency AND p.month IS NOT DISTINCT FROM o.month
  UNION ALL
  SELECT c.month, c.currency, 'unknown', 0, c.shared FROM common c
  LEFT JOIN paid p ON p.currency = c.currency AND p.month IS NOT DISTINCT FROM c.month WHERE p.paid IS NULL
)
"""

METRIC_GAPS = """
WITH p AS (
  SELECT lower(resource_id) AS rid, ts, date_diff('hour', TIMESTAMPTZ '{as_of}+00' - INTERVAL 7 DAY, date_trunc('hour', ts)) AS h
  FROM metric_points
  WHERE ts >= TIMESTAMPTZ '{as_of}+00' - INTERVAL 7 DAY AND ts < TIMESTAMPTZ '{as_of}+00'
    AND coalesce(average, total) IS NOT NULL
), marks AS (
  SELECT rid, h FROM p UNION SELECT rid, -1 FROM p UNION SELECT rid, 168 FROM p
), gaps AS (
  SELECT rid, max(gap) AS gap FROM (SELECT rid, h - lag(h) OVER (PARTITION BY rid ORDER BY h) - 1 AS gap FROM marks) GROUP BY rid
), heard AS (
  SELECT rid, count(DISTINCT h) AS hours, max(ts) AS last FROM p GROUP BY rid
)
SELECT r.resource_id, r.resource_type, coalesce(hours, 0)::BIGINT AS hours_reported, coalesce(gap, 168)::BIGINT AS longest_gap_hours,
       last AS last_point_at
FROM resources r LEFT JOIN heard ON heard.rid = lower(r.resource_id) LEFT JOIN gaps ON gaps.rid = lower(r.resource_id)
WHERE lower(r.resource_type) IN (SELECT lower(resource_type) FROM resources WHERE lower(resource_id) IN (SELECT rid FROM p))
"""

RESERVATION_PLAN = f"""
WITH machines AS (
  SELECT DISTINCT rid, {_rkey('location')} AS region, props.vm_size AS vm_size
  FROM ({_of_type('Microsoft.Compute/virtualMachines')})
), running AS (
  SELECT region, vm_size, date_trunc('hour', ts) AS hour, count(DISTINCT rid) AS n
  FROM metric_points JOIN machines ON rid = lower(resource_id)
  WHERE metric = 'Percentage CPU' AND ts >= TIMESTAMPTZ '{{as_of}}+00' - INTERVAL 7 DAY AND ts < TIMESTAMPTZ '{{as_of}}+00'
  GROUP BY ALL
), kth AS (
  SELECT region, vm_size, k, count(*) AS used FROM (SELECT region, vm_size, unnest(range(1, n + 1)) AS k FROM running) GROUP BY ALL
), term AS (
  SELECT {_rkey('region')} AS region, arm_sku_name AS vm_size, arg_min(retail_price, ordinal) AS term_price
  FROM price_items WHERE service_name = 'Virtual Machines' AND price_type = 'Reservation' GROUP BY ALL
), savings AS (
  SELECT *, hourly_price * 8760 * used / 168 - term_price AS saving
  FROM kth JOIN ({PRICE_BOOK}) USING (region, vm_size) JOIN term USING (region, vm_size)
)
SELECT region, vm_size, hourly_price, term_price, count(*)::BIGINT AS reservations, sum(saving) AS savings
FROM savings WHERE saving > 0 GROUP BY ALL
"""

WASTE_WORKLIST = f"""
WITH latest AS (
  SELECT lower(resource_id) AS rid, replace(policy_name, '-', '_') AS policy, status, estimated_impact
  FROM findings_store WHERE resource_id <> ''
  QUALIFY row_number() OVER (PARTITION BY lower(resource_id), policy ORDER BY detected_at DESC, finding_id DESC) = 1
), flagged AS (
  SELECT rid, list(policy ORDER BY policy) AS policies, sum(coalesce(estimated_impact, 0)) AS impact
  FROM latest WHERE status = 'open' GROUP BY rid
), places AS (
  SELECT lower(coalesce(nullif(i.attributes.arn, ''), nullif(i.attributes.id, ''))) AS rid, list(DISTINCT address ORDER BY address) AS addresses
  FROM (SELECT address, unnest(instances) AS i FROM iac_state) GROUP BY 1
), billed AS (
  SELECT lower(instance_id) AS rid, sum(pre_tax_cost) AS cost FROM ({_bill()})
  WHERE currency = 'USD' AND day >= TIMESTAMP '{{as_of}}' - INTERVAL 30 DAY AND day < TIMESTAMP '{{as_of}}' GROUP BY 1
)
SELECT f.rid AS resource_id, policies, impact, o.rid IS NOT NULL AS in_inventory, coalesce(o.owner, 'unknown') AS owner,
       coalesce(addresses, []) AS addresses, coalesce(cost, 0) AS billed_cost
FROM flagged f LEFT JOIN ({_OWNERS}) o ON o.rid = f.rid LEFT JOIN places p ON p.rid = f.rid LEFT JOIN billed b ON b.rid = f.rid
"""

"""Declared schemas of the landed tables and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Billing export line as delivered (one row per resource, meter and usage day).
COST_LINES = _schema(
    ("line_id", LongType()),
    ("export_file", StringType()),
    ("exported_at", TimestampType()),
    ("subscription_id", StringType()),
    ("resource_group", StringType()),
    ("instance_id", StringType()),
    ("service_name", StringType()),
    ("meter_category", StringType()),
    ("meter_name", StringType()),
    ("pre_tax_cost", DoubleType()),
    ("currency", StringType()),
    ("usage_date_time", StringType()),
    ("tags", StringType()),
)

# Export columns as landed in CSV files (the JSON tag text is not part of CSV exports).
COST_LINES_CSV = StructType([f for f in COST_LINES.fields if f.name != "tags"])

# The common ledger (cost fact table).
LEDGER = _schema(
    ("provider", StringType()),
    ("resource_id", StringType()),
    ("service_name", StringType()),
    ("resource_group", StringType()),
    ("billed_cost", DoubleType()),
    ("usage_date", StringType()),
    ("normalized_at", TimestampType()),
)

# Column map from the billing export to the ledger names.
EXPORT_COLUMN_MAP = {
    "instance_id": "resource_id",
    "service_name": "service_name",
    "resource_group": "resource_group",
    "pre_tax_cost": "billed_cost",
    "usage_date_time": "usage_date",
}

METRIC_POINTS = _schema(
    ("point_id", LongType()),
    ("resource_id", StringType()),
    ("metric", StringType()),
    ("dimension", StringType()),
    ("ts", TimestampType()),
    ("grain", StringType()),
    ("average", DoubleType()),
    ("total", DoubleType()),
    ("received_at", TimestampType()),
)

# A stored finding.
FINDING = _schema(
    ("finding_id", StringType()),
    ("policy_name", StringType()),
    ("provider", StringType()),
    ("resource_id", StringType()),
    ("service_name", StringType()),
    ("severity", StringType()),
    ("status", StringType()),
    ("detected_at", TimestampType()),
    ("evidence", StringType()),
    ("estimated_impact", DoubleType()),
    ("recommended_action", StringType()),
)

# One remediation plan entry.
PLAN = _schema(
    ("finding_id", StringType()),
    ("resource_id", StringType()),
    ("policy_name", StringType()),
    ("supported", BooleanType()),
    ("reason", StringType()),
    ("action", StringType()),
    ("risk", StringType()),
    ("description", StringType()),
    ("command", ArrayType(StringType())),
)


# Declared schemas of the landed tables (DDL). Reading with a declared schema
# skips footer-based schema inference on every read.
LANDED_TABLES = {
    "cost_lines": (
        "line_id bigint, export_file string, exported_at timestamp, subscription_id string, "
        "resource_group string, instance_id string, service_name string, meter_category string, "
        "meter_name string, pre_tax_cost double, currency string, usage_date_time string, tags string"
    ),
    "resources": (
        "resource_id string, resource_name string, resource_type string, kind string, "
        "resource_group string, subscription_id string, location string, sku_name string, "
        "sku_tier string, sku_capacity bigint, parent_id string, "
        "tags array<struct<key:string,value:string>>, "
        "props struct<"
        "vm_size:string,power_state:string,disk_state:string,size_gb:bigint,iops:bigint,mbps:bigint,"
        "time_created:string,ip_configuration_id:string,allocation_method:string,"
        "public_ip_prefix_id:string,prefix_length:bigint,subnet_ids:array<string>,nic_ids:array<string>,"
        "backend_pools:array<struct<name:string,ip_config_count:bigint,address_count:bigint>>,"
        "capabilities:array<string>,throughput:string,record_set_count:bigint,number_of_sites:bigint,"
        "min_instances:bigint,state:string,idle_shutdown_minutes:bigint,restart_policy:string,"
        "containers:array<struct<name:string,cpu:double,memory_gb:double>>,"
        "workload_profiles:array<struct<name:string,profile_type:string,min_count:bigint>>,"
        "replica_locations:array<string>,endpoints:array<struct<name:string,endpoint_type:string>>,"
        "gateway_type:string,reserved_gb_per_day:bigint,replicas:bigint,partitions:bigint,edition:string,"
        "dedicated_nodes:bigint,active_job_count:bigint,listing_failed:boolean,has_hub:boolean,"
        "agent_pools:array<struct<name:string,vm_size:string,node_count:bigint>>,"
        "deployments:array<struct<name:string,model:string,sku:string,capacity:bigint>>>, "
        "listed_at timestamp"
    ),
    "metric_points": (
        "point_id bigint, resource_id string, metric string, dimension string, ts timestamp, "
        "grain string, average double, total double, received_at timestamp"
    ),
    "price_items": (
        "ordinal bigint, region string, service_name string, product_name string, sku_name string, "
        "meter_name string, unit_of_measure string, price_type string, retail_price double, "
        "arm_sku_name string, currency_code string, effective_start timestamp"
    ),
    "vm_sizes": (
        "size_name string, vcpus bigint, memory_gb double, family string, ordinal bigint"
    ),
    "workflow_runs": (
        "run_id bigint, repo string, workflow_name string, event string, status string, "
        "conclusion string, created_at string, run_duration_ms bigint, run_attempt bigint, "
        "head_branch string"
    ),
    "findings_store": (
        "finding_id string, policy_name string, provider string, resource_id string, service_name string, "
        "severity string, status string, detected_at timestamp, evidence string, estimated_impact double, "
        "recommended_action string"
    ),
    "iac_state": (
        "state_file string, address string, mode string, resource_type string, provider_name string, "
        "instances array<struct<index_key:string,attributes:struct<id:string,arn:string,name:string>>>"
    ),
}

"""Boundary tests of the check catalogue on hand-built rows: at, below and above each
threshold, missing values, repeated deliveries and empty inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import AS_OF, point, resource, rid, table, vm_price
from costsieve.plans.checks import CHECKS
from costsieve.plans.context import RunContext
from costsieve.sources.tables import Tables

CTX = RunContext(AS_OF, 1)
VMSS = "Microsoft.Compute/virtualMachineScaleSets"


def run(spark, name, resources=(), points=(), prices=(), **more):
    frames = {"resources": table(spark, "resources", list(resources)),
              "metric_points": table(spark, "metric_points", list(points)),
              "price_items": table(spark, "price_items", list(prices))}
    for key, rows in more.items():
        frames[key] = table(spark, key, list(rows))
    return CHECKS[name](Tables(spark, None, frames), CTX).collect()


def test_old_snapshots_threshold_is_strictly_more_than_30_whole_days(spark):
    kind = "Microsoft.Compute/snapshots"
    rows = [resource(kind, "s30", props={"time_created": "2026-01-30T00:00:00Z", "size_gb": 10}),
            resource(kind, "s31", props={"time_created": "2026-01-29T00:00:00+00:00", "size_gb": 10}),
            resource(kind, "s31h", props={"time_created": "2026-01-29T23:00:00.000Z", "size_gb": 10})]
    out = {r["resource_name"]: r for r in run(spark, "old_snapshots", rows)}
    assert set(out) == {"s31"}
    assert out["s31"]["age_days"] == 31 and out["s31"]["billed_cost"] == 0.5
    assert out["s31"]["resource_id"] == rid(kind, "s31").lower()


def test_unattached_disks_exact_state_and_null_size(spark):
    kind = "Microsoft.Compute/disks"
    rows = [resource(kind, "a", sku_name="Premium_LRS", props={"disk_state": "Unattached", "size_gb": 128}),
            resource(kind, "b", props={"disk_state": "unattached", "size_gb": 128}),
            resource(kind, "c", props={"disk_state": "Unattached"}),
            resource("microsoft.compute/DISKS", "d", props={"disk_state": "Attached", "size_gb": 1})]
    out = {r["resource_name"]: r["billed_cost"] for r in run(spark, "unattached_disks", rows)}
    assert out == {"a": 5.76, "c": None}


def test_load_balancer_needs_pools_and_all_empty(spark):
    kind = "Microsoft.Network/loadBalancers"
    rows = [resource(kind, "none"),
            resource(kind, "empty-list", props={"backend_pools": []}),
            resource(kind, "idle", props={"backend_pools": [{"name": "p", "ip_config_count": None},
                                                            {"name": "q", "ip_config_count": 0}]}),
            resource(kind, "busy", props={"backend_pools": [{"name": "p", "ip_config_count": 0},
                                                            {"name": "q", "ip_config_count": 2}]})]
    assert [r["resource_name"] for r in run(spark, "idle_load_balancers", rows)] == ["idle"]


def _vmss_case(spark, cpu_points, priced=True, capacity=None):
    s = resource(VMSS, "vmss-a", sku_capacity=capacity, props={"vm_size": "Standard_D2s_v3"})
    prices = [vm_price("eastus", "Standard_D2s_v3", 0.1, 1)] if priced else []
    pts = [point(s["resource_id"].lower(), "Percentage CPU", h, average=v, point_id=i)
           for i, (h, v) in enumerate(cpu_points)]
    return run(spark, "idle_vmss", [s], pts, prices)


@pytest.mark.parametrize("values,flagged", [([9.99], True), ([10.0], False), ([5.0, 15.0], False),
                                            ([], True), ([None, 2.0], True)])
def test_idle_vmss_mean_cpu_threshold(spark, values, flagged):
    out = _vmss_case(spark, [(i + 1, v) for i, v in enumerate(values)])
    assert bool(out) == flagged
    if flagged:
        assert out[0]["billed_cost"] == 73.0 and out[0]["instance_count"] == 1


def test_idle_vmss_needs_a_price(spark):
    assert _vmss_case(spark, [(1, 1.0)], priced=False) == []


def test_latest_delivery_of_a_point_wins(spark):
    s = resource(VMSS, "vmss-b", props={"vm_size": "Standard_D2s_v3"})
    key = s["resource_id"]  # original case: ids are compared ignoring case
    pts = [point(key, "Percentage CPU", 2, average=50.0, point_id=1, received_delay_h=1),
           point(key, "Percentage CPU", 2, average=50.0, point_id=1, received_delay_h=1),  # re-delivery
           point(key.lower(), "Percentage CPU", 2, average=1.0, point_id=2, received_delay_h=3),  # correction
           point(key, "Percentage CPU", 30, average=99.0, point_id=3)]  # outside the 1-day window
    out = run(spark, "idle_vmss", [s], pts, [vm_price("eastus", "Standard_D2s_v3", 0.1, 1)])
    assert len(out) == 1 and out[0]["avg_cpu_percent"] == 1.0


def test_window_is_half_open(spark):
    kind = "Microsoft.Network/bastionHosts"
    b = resource(kind, "bastion")
    key = b["resource_id"].lower()
    at_start = [point(key, "sessions", 24, total=3.0)]
    at_end = [point(key, "sessions", 0, total=3.0)]
    assert run(spark, "idle_bastion", [b], at_start) == []
    out = run(spark, "idle_bastion", [b], at_end)
    assert len(out) == 1 and out[0]["sku"] == "Basic" and out[0]["billed_cost"] == 138.7


def test_vm_price_book_skips_spot_windows_and_takes_first(spark):
    vm = resource("Microsoft.Compute/virtualMachines", "vm1", location="North Europe",
                  props={"vm_size": "Standard_D4s_v3", "power_state": "VM stopped"})
    prices = [vm_price("northeurope", "Standard_D4s_v3", 0.01, 1, sku="D4s v3 Spot"),
              vm_price("northeurope", "Standard_D4s_v3", 0.02, 2, product_name="Virtual Machines D Series Windows"),
              vm_price("North Europe", "Standard_D4s_v3", 0.20, 4),
              vm_price("northeurope", "Standard_D4s_v3", 0.30, 3, sku="D4s v3 Low Priority"),
              vm_price("northeurope", "Standard_D4s_v3", 0.40, 5)]
    out = run(spark, "stopped_not_deallocated_vms", [vm], prices=prices)
    assert len(out) == 1 and out[0]["hourly_price"] == 0.20 and out[0]["billed_cost"] == 146.0


def test_cosmos_throughput_text_and_threshold(spark):
    acct = resource("Microsoft.DocumentDB/databaseAccounts", "acct", kind="GlobalDocumentDB")
    child = "Microsoft.DocumentDB/databaseAccounts/throughputSettings"
    parent = acct["resource_id"].upper()
    kids = [resource(child, "d1", kind="sqlDatabases", parent_id=parent, props={"throughput": " 400 "}),
            resource(child, "d2", kind="sqlDatabases", parent_id=parent, props={"throughput": "autoscale"}),
            resource(child, "d3", kind="sqlDatabases", parent_id=parent, props={"throughput": ""}),
            resource(child, "g1", kind="gremlinGraphs", parent_id=parent, props={"throughput": "1000"})]
    key = acct["resource_id"].lower()
    out = run(spark, "cosmosdb_idle_ru", [acct, *kids], [point(key, "TotalRequestUnits", 1, total=3.99)])
    assert len(out) == 1 and out[0]["provisioned_ru"] == 400 and out[0]["billed_cost"] == 23.36
    assert run(spark, "cosmosdb_idle_ru", [acct, *kids], [point(key, "TotalRequestUnits", 1, total=4.0)]) == []
    serverless = dict(acct, props={"capabilities": ["EnableServerless"]})
    assert run(spark, "cosmosdb_idle_ru", [serverless, *kids]) == []


def test_aks_pool_is_first_substring_match(spark):
    cluster = resource("Microsoft.ContainerService/managedClusters", "aks1", props={"agent_pools": [
        {"name": "sys", "vm_size": "Standard_D2s_v3", "node_count": 3},
        {"name": "system", "vm_size": "Standard_D4s_v3", "node_count": 5}]})
    sets = [resource(VMSS, "aks-system-123", parent_id=cluster["resource_id"], props={"vm_size": "Standard_B1s"}),
            resource(VMSS, "aks-gpu-1", parent_id=cluster["resource_id"], props={"vm_size": "Standard_D4s_v3"}),
            resource(VMSS, "other", props={"vm_size": "Standard_D2s_v3"})]
    prices = [vm_price("eastus", "Standard_D2s_v3", 0.1, 1), vm_price("eastus", "Standard_D4s_v3", 0.2, 2)]
    out = {r["resource_name"]: r for r in run(spark, "aks_idle_nodepool", [cluster, *sets], prices=prices)}
    assert set(out) == {"aks-system-123", "aks-gpu-1"}
    assert out["aks-system-123"]["vm_size"] == "Standard_D2s_v3" and out["aks-system-123"]["node_count"] == 3
    assert out["aks-gpu-1"]["node_count"] == 1 and out["aks-gpu-1"]["billed_cost"] == 146.0


def test_vm_sizing_picks_before_pricing(spark):
    sizes = [{"size_name": "L", "vcpus": 8, "memory_gb": 32.0, "family": "x", "ordinal": 1},
             {"size_name": "M1", "vcpus": 4, "memory_gb": 16.0, "family": "x", "ordinal": 3},
             {"size_name": "M2", "vcpus": 4, "memory_gb": 16.0, "family": "x", "ordinal": 2},
             {"size_name": "S", "vcpus": 2, "memory_gb": 8.0, "family": "x", "ordinal": 4}]
    vms = [resource("Microsoft.Compute/virtualMachines", "big", props={"vm_size": "L"}),
           resource("Microsoft.Compute/virtualMachines", "mid", props={"vm_size": "M1"}),
           resource("Microsoft.Compute/virtualMachines", "tiny", props={"vm_size": "S"}),
           resource("Microsoft.Compute/virtualMachines", "unknown", props={"vm_size": "Q"})]
    prices = [vm_price("eastus", "L", 1.0, 1), vm_price("eastus", "M2", 0.5, 2), vm_price("eastus", "S", 0.2, 3)]
    out = {r["resource_name"]: r for r in run(spark, "vm_sizing_recommendation", vms, prices=prices, vm_sizes=sizes)}
    # big -> M2 (same distance as M1, smaller ordinal); mid -> S but M1 has no price: dropped.
    assert set(out) == {"big"}
    assert out["big"]["recommended_size"] == "M2" and out["big"]["estimated_monthly_savings_usd"] == 365.0


def test_disk_downsize_ladder_and_min_saving(spark):
    disks = [resource("Microsoft.Compute/disks", f"d{n}", sku_name="Premium_LRS", props={"size_gb": n})
             for n in (4, 5, 200, 256)]
    def item(meter, price, product, ordinal):
        return {"ordinal": ordinal, "region": "eastus", "service_name": "Storage", "product_name": product,
                "sku_name": meter[:-5], "meter_name": meter, "unit_of_measure": "1/Month", "price_type": "Consumption",
                "retail_price": price, "arm_sku_name": None, "currency_code": "USD", "effective_start": AS_OF}
    prices = [item("P1 LRS Disk", 10.0, "Premium SSD Managed Disks", 1), item("E1 LRS Disk", 6.0, "Standard SSD", 2),
              item("P2 LRS Disk", 20.0, "Premium SSD Managed Disks", 3), item("E2 LRS Disk", 10.0, "Standard SSD", 4),
              item("P15 LRS Disk", 30.0, "Premium SSD Managed Disks", 5), item("E15 LRS Disk", 24.999, "x", 6)]
    out = {r["resource_name"]: r for r in run(spark, "premium_disk_downsize", disks, prices=prices)}
    assert set(out) == {"d5", "d200"}
    assert out["d5"]["estimated_monthly_savings_usd"] == 10.0 and out["d200"]["billed_cost"] == 5.0


def test_batch_pool_counts_jobs_account_wide(spark):
    kind = "Microsoft.Batch/batchAccounts/pools"
    pools = [resource(kind, "p1", props={"vm_size": "standard_d2s_v3", "dedicated_nodes": 2, "active_job_count": 0}),
             resource(kind, "p2", props={"vm_size": "standard_d2s_v3", "dedicated_nodes": 0, "active_job_count": None})]
    prices = [vm_price("eastus", "Standard_D2s_v3", 0.1, 1)]
    out = run(spark, "idle_batch_pool", pools, prices=prices)
    assert [r["resource_name"] for r in out] == ["p1"] and out[0]["billed_cost"] == 146.0
    busy = pools + [resource(kind, "p3", props={"active_job_count": 1})]
    assert run(spark, "idle_batch_pool", busy, prices=prices) == []


def test_github_minutes_count_runs_once_and_need_three(spark):
    def run_row(i, conclusion="failure", created="2026-02-20T10:00:00Z", ms=60000, name="ci"):
        return {"run_id": i, "repo": "org/app", "workflow_name": name, "event": "push", "status": "completed",
                "conclusion": conclusion, "created_at": created, "run_duration_ms": ms, "run_attempt": 1,
                "head_branch": "main"}
    runs = [run_row(1), run_row(1), run_row(2, ms=None), run_row(3), run_row(4, created="2026-01-01T00:00:00Z"),
            run_row(5, conclusion="success"), run_row(6, name="ci "), run_row(7, name="ci "), run_row(8, name="ci ")]
    out = {(r["workflow_name"], r["conclusion"]): r for r in run(spark, "github_wasted_actions_minutes",
                                                                 workflow_runs=runs)}
    assert set(out) == {("ci", "failure"), ("ci ", "failure")}
    assert out[("ci", "failure")]["runs"] == 3 and out[("ci", "failure")]["total_duration_ms"] == 120000
    assert out[("ci", "failure")]["billed_cost"] == 0.016


def test_cost_anomaly_rules(spark):
    def line(i, res, day, cost, service="Storage"):
        return {"line_id": i, "export_file": "f.csv", "exported_at": AS_OF, "subscription_id": "s",
                "resource_group": "rg", "instance_id": res, "service_name": service, "meter_category": service,
                "meter_name": "m", "pre_tax_cost": cost, "currency": "USD", "usage_date_time": day, "tags": None}
    days = [f"2026-02-{d:02d}" for d in range(1, 10)]
    rows = []
    i = 0
    for res, costs in {"spike": [1] * 7 + [3.01], "equal": [1] * 7 + [3.0], "short": [1] * 6 + [9.0],
                       "": [1] * 7 + [50.0]}.items():
        for day, cost in zip(days, costs):
            i += 1
            rows.append(line(i, res, day, float(cost)))
    rows.append(line(999, None, "2026-02-08T00:00:00.0000000Z", 100.0))  # shared charge, same day as ''
    rows.append(line(1000, "spike", "02/09/2026", 100.0))  # unreadable date: dropped
    out = {r["resource_id"]: r for r in run(spark, "cost_anomaly", cost_lines=rows)}
    assert set(out) == {"spike", "unknown"}
    assert out["spike"]["spike_multiplier"] == 3.0 and out["spike"]["billed_cost"] == 3.01
    assert out["unknown"]["billed_cost"] == 150.0 and out["unknown"]["trailing_avg_7d"] == 1.0
    assert run(spark, "cost_anomaly", cost_lines=[]) == []


def test_sizing_price_book_variant_takes_spot_items(spark):
    from costsieve.operators.prices import vm_hour_price_book, vm_sizing_price_book
    prices = table(spark, "price_items", [vm_price("eastus", "Standard_D4s_v3", 0.01, 1, sku="D4s v3 Spot"),
                                          vm_price("eastus", "Standard_D4s_v3", 0.20, 2)])
    assert vm_sizing_price_book(prices).first()["hourly_price"] == 0.01
    assert vm_hour_price_book(prices).first()["hourly_price"] == 0.20

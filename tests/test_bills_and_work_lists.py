"""Boundary cases of changed bills, chargeback, reporting gaps, reservations and the work list,
on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import AS_OF, point, resource, rid, table, vm_price
from costsieve.functions import parse_any_usage_date, timestamp_lit
from costsieve.operators import findings, ledger, metrics, recommend

VM = "Microsoft.Compute/virtualMachines"
LEDGER = "line_id bigint, exported_at timestamp, export_file string, resource_id string, service_name string, " \
         "currency string, usage_date string, billed_cost double"
JUNE, JULY = dt.datetime(2025, 6, 20), dt.datetime(2025, 7, 20)


def lines(spark, *rows):
    """Rows of (line, exported at, resource, usage date, cost), of one service in dollars."""
    return spark.createDataFrame([(n, at, f"{at:%m}.csv", r, "Storage", "USD", day, cost) for n, at, r, day, cost in rows], LEDGER)


def test_usage_dates_in_both_orders(spark):
    texts = ["2025-06-01", "2025-06-01T00:00:00Z", "06/01/2025", "13/01/2025", "6/1/2025", "N/A", None]
    days = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_any_usage_date("t")).collect()]
    assert days == [dt.date(2025, 6, 1)] * 3 + [None] * 4


def test_only_days_with_changed_lines_are_reported(spark):
    got = ledger.bill_changes(lines(
        spark,
        (1, JUNE, "/Same", "2025-06-01", 5.0), (1, JULY, "/same", "06/01/2025", 5.0),  # issued again unchanged
        (2, JUNE, "/a", "2025-06-01", 4.0), (2, JULY, "/a", "2025-06-02", 4.0),  # moved to another day
        (3, JUNE, "/a", "2025-06-01", 1.5),  # stays, and counts in both bills of its day
        (4, JUNE, "/null", "2025-06-03", 0.0), (4, JULY, "/null", "2025-06-03", None),
        (5, JULY, "", "2025-06-04", 2.0),  # arrived late
        (6, JULY, "/new", "2025-07-02", 9.0),  # after the cutoff's day
        (7, JULY, "/undated", "N/A", 9.0)), timestamp_lit(dt.datetime(2025, 7, 1)))
    assert sorted((r.resource_id, r.usage_date.day, r.old_cost, r.new_cost, r.change) for r in got.collect()) == [
        ("/a", 1, 5.5, 1.5, -4.0), ("/a", 2, 0.0, 4.0, 4.0), ("/null", 3, 0.0, 0.0, 0.0), ("unknown", 4, 0.0, 2.0, 2.0)]


def test_shared_costs_follow_what_owners_spend(spark):
    owners = spark.createDataFrame([("/a", "ann"), ("/b", "bo"), ("/c", "cy"), ("/nobody", "unknown")], "rid string, owner string")
    bill = lines(spark, (1, JUNE, "/A", "2025-06-01", 30.0), (2, JUNE, "/b", "06/09/2025", 10.0), (3, JUNE, "/c", "2025-06-01", -2.0),
                 (4, JUNE, "/nobody", "2025-06-01", 6.0), (5, JUNE, None, "2025-06-01", 2.0),
                 (6, JUNE, "/c", "2025-07-01", -1.0), (7, JUNE, "/unlisted", "2025-07-01", 3.0),
                 (8, JUNE, "/b", None, 7.0), (9, JUNE, "", "N/A", 1.0))
    got = ledger.owner_chargeback(bill, owners).collect()
    assert {(r.month and r.month.month, r.owner): (r.direct_cost, r.shared_cost, r.total_cost) for r in got} == {
        (6, "ann"): (30.0, 6.0, 36.0), (6, "bo"): (10.0, 2.0, 12.0), (6, "cy"): (-2.0, 0.0, -2.0),
        (7, "cy"): (-1.0, 0.0, -1.0), (7, "unknown"): (0.0, 3.0, 3.0), (None, "bo"): (7.0, 1.0, 8.0)}
    assert sum(r.total_cost for r in got) == pytest.approx(bill.agg(F.sum("billed_cost")).first()[0])


def test_gaps_count_whole_hours_at_both_ends(spark):
    resources = table(spark, "resources", [resource(VM, n) for n in ("busy", "silent", "edges")] + [resource("Other/kind", "never")])
    points = table(spark, "metric_points", [
        *(point(rid(VM, "busy").upper(), "m", h, average=1.0) for h in range(1, 25)),
        point(rid(VM, "edges"), "m", 20, total=0.0), point(rid(VM, "edges"), "other", 19.5, average=1.0),
        point(rid(VM, "edges"), "m", 10), point(rid(VM, "edges"), "m", 0, average=1.0), point(rid(VM, "edges"), "m", 24.5, average=1.0),
        point(rid("Other/kind", "never"), "m", 5)])
    got = {r.resource_id.split("/")[-1]: r for r in metrics.metric_gaps(resources, points, timestamp_lit(AS_OF), 1).collect()}
    assert {n: (r.hours_reported, r.longest_gap_hours) for n, r in got.items()} == {
        "busy": (24, 0), "silent": (0, 24), "edges": (1, 19)}
    assert got["silent"].last_point_at is None


def test_reservations_pay_only_for_steady_use(spark):
    """Of three machines two run all day and one for six hours; a term costs half of running all of it."""
    machines = table(spark, "resources", [resource(VM, n, props={"vm_size": "D2"}) for n in "abc"]).withColumn("rid", F.lower("resource_id"))
    points = table(spark, "metric_points", [point(rid(VM, n), "Percentage CPU", h) for n, hours in (("a", 24), ("b", 24), ("c", 6))
                                            for h in range(1, hours + 1)])
    prices = table(spark, "price_items", [
        vm_price("eastus", "D2", 1.0, 3), vm_price("East US", "D2", 50.0, 1, price_type="Reservation", unit_of_measure="1 Year"),
        vm_price("eastus", "D2", 1.0, 2, price_type="Reservation")])
    plan = recommend.reservation_plan(machines, points, prices, timestamp_lit(AS_OF), 1, 100).collect()
    assert [tuple(r) for r in plan] == [("eastus", "D2", 1.0, 50.0, 2, 100.0)]
    assert recommend.reservation_plan(machines, points, prices, timestamp_lit(AS_OF), 1, 50).count() == 0


def test_latest_finding_decides_what_is_open(spark):
    def finding(name, resource_id, policy, hours, status="open", impact=None):
        return {"finding_id": name, "resource_id": resource_id, "policy_name": policy, "status": status,
                "detected_at": AS_OF - dt.timedelta(hours=hours), "estimated_impact": impact}

    store = table(spark, "findings_store", [
        finding("1", "/VM/a", "idle-disk", 5, impact=3.0), finding("2", "/vm/A", "idle_disk", 1, impact=4.0),
        finding("3", "/vm/a", "b", 2), finding("4", "/vm/a", "closed", 2), finding("5", "/vm/a", "closed", 1, "resolved"),
        finding("6", "/vm/gone", "z", 1, impact=1.0), finding("7", "", "z", 1), finding("8", None, "z", 1)])
    state = table(spark, "iac_state", [
        {"state_file": "s", "address": name, "instances": [{"index_key": None, "attributes": {"id": "/VM/A", "arn": arn, "name": None}}]}
        for name, arn in (("vm.b", ""), ("vm.a", None), ("vm.a", None), ("vm.other", "arn:1"))])
    owners = spark.createDataFrame([("/vm/a", "ann")], "rid string, owner string")
    got = findings.waste_worklist(store, owners, state, lines(spark, (1, JUNE, "/Vm/a", "x", 2.0), (2, JUNE, "/vm/a", "x", 0.5)))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("/vm/a", ["b", "idle_disk"], 4.0, True, "ann", ["vm.a", "vm.b"], 2.5), ("/vm/gone", ["z"], 1.0, False, "unknown", [], 0.0)]

"""Grades of virtual machines with spend.

A machine is idle only when its mean CPU, network and disk measures are all known and all
under their limits. Every case is built from one table of limits, so a changed limit or a
measure left out of the rule shows up here.
"""

from __future__ import annotations

import itertools

import pytest

from costsieve.plans.checks import IDLE_GRADE, UNDERUSED_GRADE, rightsizing_grades

LIMITS = {"avg_cpu_percent": 5.0, "avg_network_in_bytes": 50_000.0, "avg_network_out_bytes": 50_000.0,
          "avg_disk_read_ops": 5.0, "avg_disk_write_ops": 5.0}


@pytest.fixture(scope="module")
def graded(spark):
    """One machine for each set of measures that sit on their limit, one with each measure
    missing, and one for each CPU level around the reporting limit."""
    measures = {}
    for bits in itertools.product((False, True), repeat=len(LIMITS)):
        name = "limit-" + "".join("01"[b] for b in bits)
        measures[name] = [limit if at else limit / 2 for at, limit in zip(bits, LIMITS.values(), strict=True)]
    for k, measure in enumerate(LIMITS):
        if measure != "avg_cpu_percent":
            measures[f"missing-{measure}"] = [None if j == k else 0.0 for j in range(len(LIMITS))]
    for cpu in (19.5, 20.0, 64.0):
        measures[f"cpu-{cpu}"] = [cpu, 0.0, 0.0, 0.0, 0.0]
    hourly = spark.createDataFrame([(rid, *values) for rid, values in measures.items()],
                                   ", ".join(["resource_id string", *(f"{m} double" for m in LIMITS)]))
    bill = spark.createDataFrame([(rid.upper(), "Virtual Machines", 8.5) for rid in measures],
                                 "instance_id string, service_name string, pre_tax_cost double")
    return {r.resource_id.lower(): r for r in rightsizing_grades(bill, hourly).collect()}


def test_only_machines_under_every_limit_are_idle(graded):
    idle = {rid for rid, row in graded.items() if row.confidence == IDLE_GRADE}
    assert idle == {"limit-00000"}
    assert {row.confidence for rid, row in graded.items() if rid not in idle} == {UNDERUSED_GRADE}


def test_busy_processors_are_left_out(graded):
    assert {rid for rid in graded if rid.startswith("cpu")} == {"cpu-19.5"}


def test_hours_are_averaged_and_other_spend_is_ignored(spark):
    columns = ", ".join(["resource_id string", *(f"{m} double" for m in LIMITS)])
    hourly = spark.createDataFrame([("m", 1.0, 90_000.0, 0.0, 0.0, 0.0), ("m", 6.0, 4_000.0, 0.0, 0.0, 9.0),
                                    ("unbilled", 1.0, 0.0, 0.0, 0.0, 0.0)], columns)
    bill = spark.createDataFrame(
        [("M", "Virtual Machines", 2.25), ("M", "Virtual Machines", 0.5), ("m", "Virtual Machines", 4.0),
         ("m", "Bandwidth", 70.0), ("m", "Virtual Machines", -3.0), (None, "Virtual Machines", 6.0),
         ("unmeasured", "Virtual Machines", 6.0)],
        "instance_id string, service_name string, pre_tax_cost double")
    got = sorted((r.resource_id, r.billed_cost, r.avg_cpu_percent, r.confidence, r.provider)
                 for r in rightsizing_grades(bill, hourly).collect())
    assert got == [("M", 2.75, 3.5, IDLE_GRADE, "azure"), ("m", 4.0, 3.5, IDLE_GRADE, "azure")]

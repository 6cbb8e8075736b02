"""Findings algebra: conversion from check rows, merge, roll-ups, digest, report,
remediation plan and state-address mapping."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from costsieve.operators import findings as fnd
from costsieve.schemas import FINDING

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def store(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = {"finding_id": f"f{i:03d}", "policy_name": "unattached_disks", "provider": "azure",
                "resource_id": f"/r/{i}", "service_name": "Storage", "severity": "high", "status": "open",
                "detected_at": T0 + dt.timedelta(hours=i), "evidence": "{}", "estimated_impact": 1.0,
                "recommended_action": "x"}
        base.update(r)
        full.append(tuple(base[c] for c in FINDING.fieldNames()))
    return spark.createDataFrame(full, FINDING)


def test_to_findings_keeps_evidence_with_nulls_and_fails_on_null_provider(spark):
    rows = spark.createDataFrame([("azure", "/r/1", None, 2.5)],
                                 "provider string, resource_id string, service_name string, billed_cost double")
    out = fnd.to_findings(rows, "zero-utilization", "medium", F.lit(T0).cast("timestamp")).first()
    assert out["status"] == "open" and out["estimated_impact"] == 2.5
    assert out["recommended_action"] == "Review findings for zero-utilization"
    assert json.loads(out["evidence"]) == {"provider": "azure", "resource_id": "/r/1", "service_name": None,
                                           "billed_cost": 2.5}
    no_provider = spark.createDataFrame([("/r/2",)], "resource_id string")
    assert fnd.to_findings(no_provider, "p", "low", F.lit(T0)).first()["provider"] == "unknown"
    null_provider = spark.createDataFrame([(None, "/r/3")], "provider string, resource_id string")
    with pytest.raises(Exception):
        fnd.to_findings(null_provider, "p", "low", F.lit(T0)).collect()


def test_merge_replaces_per_key_null_safe_and_is_idempotent(spark):
    existing = store(spark, [{"resource_id": None}, {"resource_id": "/a"}, {"resource_id": "/a"},
                             {"resource_id": ""}, {"resource_id": "/B"}])
    incoming = store(spark, [{"finding_id": "n1", "resource_id": None}, {"finding_id": "n2", "resource_id": "/b"},
                             {"finding_id": "n3", "resource_id": ""},
                             {"finding_id": "n4", "resource_id": "", "detected_at": T0 + dt.timedelta(days=9)}])
    merged = fnd.merge_findings(existing, incoming)
    ids = sorted(r["finding_id"] for r in merged.collect())
    # null replaced null, '' replaced '' (latest wins), '/b' does not replace '/B', and of the two '/a' one stays.
    assert ids == ["f002", "f004", "n1", "n2", "n4"]
    twice = fnd.merge_findings(merged, incoming)
    assert sorted(r["finding_id"] for r in twice.collect()) == ids


def test_summary_rank_and_totals(spark):
    s = store(spark, [{"resource_id": "/x", "policy_name": "b", "estimated_impact": 5.0},
                      {"resource_id": "/x", "policy_name": "a", "estimated_impact": None},
                      {"resource_id": "/y", "policy_name": "c", "estimated_impact": 5.0},
                      {"resource_id": "", "policy_name": "d", "estimated_impact": 9.0},
                      {"resource_id": None, "policy_name": "e", "estimated_impact": 9.0},
                      {"resource_id": "/z", "policy_name": "f", "estimated_impact": 7.0}])
    rows = {r["resource_id"]: r for r in fnd.findings_summary(s).collect()}
    assert rows["/x"]["policies"] == ["a", "b"] and rows["/x"]["findings"] == 2
    assert [rows[k]["rank"] for k in ("/z", "/x", "/y")] == [1, 2, 3]
    assert {r["total_impact"] for r in rows.values()} == {17.0}
    assert set(r["resource_id"] for r in fnd.findings_summary(s, min_findings=2).collect()) == {"/x"}


def test_digest_lines_and_empty_store(spark):
    s = store(spark, [{"policy_name": f"p{i}", "estimated_impact": 1234.5 if i == 0 else None,
                       "service_name": None if i == 1 else "Svc", "severity": "high"} for i in range(7)])
    row = fnd.findings_digest(s).first()
    assert row["findings"] == 7 and row["total_impact"] == 1234.5
    assert row["lines"][0] == "- p0 (Svc): HIGH - $1,234.50"
    assert row["lines"][1] == "- p1 (unknown): HIGH - $0.00" and len(row["lines"]) == 5
    empty = fnd.findings_digest(s.limit(0)).first()
    assert (empty["findings"], empty["total_impact"], empty["lines"]) == (0, 0.0, [])
    text = fnd.digest_text(fnd.findings_digest(s)).first()["text"]
    assert text.splitlines()[0] == "Cost findings: 7 open, $1,234.50 at risk"
    assert text.splitlines()[1:] == row["lines"]


def test_report_defaults(spark):
    s = store(spark, [{"policy_name": None, "severity": None, "estimated_impact": None},
                      {"severity": "Medium", "estimated_impact": 3.0}])
    rows = {r["finding_id"]: r for r in fnd.findings_report(s).collect()}
    assert rows["f000"]["policy_name"] == "N/A" and rows["f000"]["severity"] == "UNKNOWN"
    assert rows["f001"]["severity"] == "MEDIUM" and rows["f001"]["rank"] == 1 and rows["f000"]["rank"] == 2


def test_remediation_plan_reasons_and_commands(spark):
    s = store(spark, [{"policy_name": "unattached_disks", "resource_id": "/d/1"},
                      {"policy_name": "unattached-disks", "resource_id": "/d/2"},
                      {"policy_name": "old_snapshots", "resource_id": ""},
                      {"policy_name": "cost_anomaly", "resource_id": None, "severity": "LOW"}])
    rules = fnd.remediation_rules(spark)
    plan = {r["finding_id"]: r for r in fnd.remediation_plan(s, rules).collect()}
    assert plan["f000"]["supported"] and plan["f000"]["command"] == ["az", "disk", "delete", "--ids", "/d/1", "--yes"]
    assert plan["f001"]["reason"] == fnd.NO_RULE and plan["f001"]["command"] is None
    assert plan["f002"]["reason"] == fnd.NO_ID
    assert plan["f003"]["reason"] == fnd.NO_RULE
    hyphens = {r["finding_id"]: r for r in fnd.remediation_plan(s, rules, match_hyphens=True).collect()}
    assert hyphens["f001"]["supported"]
    assert [r["finding_id"] for r in fnd.remediation_plan(s, rules, severity="low").collect()] == ["f003"]
    counts = {r["supported"]: r["entries"] for r in fnd.plan_counts(fnd.remediation_plan(s, rules)).collect()}
    assert counts == {True: 1, False: 3}


def test_address_map_prefers_arn_and_last_address(spark):
    state = spark.createDataFrame([
        ("b.tfstate", "aws_disk.z", "managed", "t", "p", [("0", ("/r/1", None, "n"))]),
        ("a.tfstate", "aws_disk.a", "managed", "t", "p", [("0", ("/r/1", "", "n"))]),
        ("a.tfstate", "aws_x.arn", "managed", "t", "p", [("0", ("/r/9", "/r/2", "n")), ("1", (None, None, "n"))]),
        ("a.tfstate", "data.x", "data", "t", "p", []),
    ], "state_file string, address string, mode string, resource_type string, provider_name string, "
       "instances array<struct<index_key:string, attributes:struct<id:string, arn:string, name:string>>>")
    s = store(spark, [{"resource_id": "/r/1"}, {"resource_id": "/r/2"}, {"resource_id": "/r/9"},
                      {"resource_id": "/R/1"}, {"resource_id": None}])
    out = {r["resource_id"]: r["terraform_address"] for r in fnd.address_map(s, state).collect()}
    assert out == {"/r/1": "aws_disk.z", "/r/2": "aws_x.arn"}
    loose = {r["resource_id"] for r in fnd.address_map(s, state, ignore_case=True).collect()}
    assert "/R/1" in loose

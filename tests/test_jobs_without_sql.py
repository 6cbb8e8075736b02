"""Jobs whose output has random ids or open wording, checked against brute-force
versions computed in plain Python on the sample tables."""

from __future__ import annotations

import json
import os
from collections import Counter

from pyspark.sql import functions as F

from costsieve.plans import jobs


def test_findings_from_rows_matches_the_check_rows(spark, sf_small):
    found = jobs.findings_from_rows(spark, sf_small).collect()
    rows = jobs.zero_utilization(spark, sf_small).collect()
    assert len(found) == len(rows) and len({f["finding_id"] for f in found}) == len(found)
    evidence = Counter(json.dumps(json.loads(f["evidence"]), sort_keys=True) for f in found)
    expected = Counter(json.dumps(r.asDict(), sort_keys=True) for r in rows)
    assert evidence == expected
    assert {(f["policy_name"], f["severity"], f["status"], f["provider"]) for f in found} == {
        ("zero-utilization", "medium", "open", "azure")}
    assert sorted(f["estimated_impact"] for f in found) == sorted(r["billed_cost"] for r in rows)


def test_unallocated_costs_one_fresh_id_per_line(spark, sf_small):
    out = jobs.unallocated_costs(spark, sf_small).collect()
    lines = spark.read.parquet(os.path.join(sf_small, "cost_lines.parquet"))
    expected = sorted(r[0] for r in lines.filter(F.col("pre_tax_cost") > 10).select("pre_tax_cost").collect())
    assert sorted(r["billed_cost"] for r in out) == expected
    assert len({r["resource_id"] for r in out}) == len(out)
    assert {(r["provider"], r["billing_account_id"], r["usage_date"].isoformat()) for r in out} == {
        ("azure", "unknown_account", "2026-03-01")}


def test_spec_run_all_merges_every_check_into_the_store(spark, sf_small):
    merged = jobs.spec_run_all(spark, sf_small).collect()
    store = spark.read.parquet(os.path.join(sf_small, "findings_store.parquet")).collect()
    new = [r for r in merged if r["finding_id"] not in {s["finding_id"] for s in store}]
    new_keys = {(r["resource_id"], r["policy_name"]) for r in new}
    latest = {(s["resource_id"], s["policy_name"]): s for s in sorted(store, key=lambda s: (s["detected_at"], s["finding_id"]))}
    kept = [s for key, s in latest.items() if key not in new_keys]
    assert sorted(r["finding_id"] for r in merged) == sorted([s["finding_id"] for s in kept] +
                                                             [r["finding_id"] for r in new])
    # One finding per key, and every check that flags rows is present.
    assert len(new_keys) == len(new)
    assert {"cost_anomaly", "zero_utilization", "untagged_resources"} <= {r["policy_name"] for r in new}


def test_cost_by_service_shares_add_up(spark, sf_small):
    rows = jobs.cost_by_service(spark, sf_small).collect()
    assert abs(sum(r["share_of_total"] for r in rows if r["share_of_total"] is not None) - 1.0) < 1e-9
    lines = spark.read.parquet(os.path.join(sf_small, "cost_lines.parquet")).count()
    assert sum(r["lines"] for r in rows) == lines

"""Audits with a group and lookback for each check, bills of several providers, and unreadable documents."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from builders import AS_OF
from costsieve.plans import jobs
from costsieve.plans.audit import DEFAULT_AUDIT, AuditEntry
from costsieve.sources import documents
from costsieve.sources.exports import ProviderExport


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_an_audit_flags_what_its_checks_flag_in_their_own_windows(spark, sf_small):
    audit = jobs.resource_group_audit(spark, sf_small)
    for entry in DEFAULT_AUDIT:
        spark.conf.set("costsieve.lookbackDays", str(entry.lookback_days))
        try:
            alone = rows_of(jobs.run_check(spark, sf_small, entry.check).select("resource_id", "billed_cost"))
        finally:
            spark.conf.unset("costsieve.lookbackDays")
        assert rows_of(audit.where(F.col("check") == entry.check).select("resource_id", "billed_cost")) == alone
    assert audit.where("evidence_reason is null or evidence_reason = ''").count() == 0
    assert {r[0] for r in audit.where("lookback_days is null").select("check").distinct().collect()} <= {
        "untagged_resources", "unattached_disks"}


def test_an_audit_of_one_group_gives_that_groups_rows(spark, sf_small):
    audit = jobs.resource_group_audit(spark, sf_small)
    group = audit.groupBy("resource_group").count().orderBy(F.desc("count"), "resource_group").first()[0]
    one = jobs.resource_group_audit(spark, sf_small, [AuditEntry(e.check, group.upper(), e.lookback_days) for e in DEFAULT_AUDIT])
    assert rows_of(one) == rows_of(audit.where(F.col("resource_group") == group)) != []
    with pytest.raises(ValueError, match="unknown checks"):
        jobs.resource_group_audit(spark, sf_small, [AuditEntry("no_such_check")])


def test_metric_checks_read_only_their_resources_and_aggregate_by_hash(spark, sf_small):
    plan = jobs.idle_vmss(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan and "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


def test_bills_keep_every_value_and_columns_are_found_by_name(spark, tmp_path):
    text = ["", None, " padded ", 'a "quote", and\nbreak', "é 日本"]
    lines = spark.createDataFrame([(0.1 + k, t, f"id{k}") for k, t in enumerate(text)], "Cost double, Service string, Id string")
    names = {"resource_id": "Id", "service_name": "Service", "resource_group": "Service", "billed_cost": "Cost", "usage_date": "Id"}
    from costsieve.sources.exports import write_csv_exports
    write_csv_exports(lines, str(tmp_path / "one"))
    lines.select("Id", "Service", "Cost").write.parquet(str(tmp_path / "two"))
    exports = [ProviderExport("one", str(tmp_path / "one"), names), ProviderExport("two", str(tmp_path / "two"), names, "parquet")]
    ledger = jobs.provider_cost_sync(spark, exports, as_of=AS_OF)
    expected = [(p, f"id{k}", t, t, 0.1 + k, f"id{k}") for p in ("one", "two") for k, t in enumerate(text)]
    assert rows_of(ledger.drop("normalized_at")) == sorted(expected, key=str)


@pytest.mark.parametrize("form", ["csv", "parquet"])
def test_a_provider_without_files_fails_the_load(spark, tmp_path, form):
    os.makedirs(tmp_path / "empty")
    (tmp_path / "empty" / "readme.txt").write_text("no export here")
    for folder in ("empty", "missing"):
        with pytest.raises(FileNotFoundError, match="no .* export of late"):
            jobs.provider_cost_sync(spark, [ProviderExport("late", str(tmp_path / folder), {"resource_id": "a"}, form)])


@pytest.mark.parametrize("scan", [documents.scan_price_pages, documents.scan_state_documents,
                                  lambda s, p: documents.scan_run_pages(s, p, p),
                                  lambda s, p: documents.read_findings_store(s, p, "json")])
def test_a_document_that_cannot_be_parsed_fails_the_run(spark, tmp_path, scan):
    # Corrupted on purpose for this test: the document breaks off in the middle.
    (tmp_path / "page.json").write_text(json.dumps({"Items": [], "resources": [], "workflow_runs": []})[:-9])
    with pytest.raises(Exception, match="(?i)malformed"):
        scan(spark, str(tmp_path)).collect()


def test_a_missing_findings_store_reads_as_an_empty_one(spark, tmp_path):
    for form in ("json", "parquet"):
        store = documents.read_findings_store(spark, str(tmp_path / "none"), form)
        assert store.count() == 0 and "recommended_action" in store.columns


def test_sql_checks_see_all_tables_and_may_be_none(spark, sf_small):
    assert jobs.sql_checks_run(spark, sf_small, []).count() == 0
    found = jobs.sql_checks_run(spark, sf_small, [("runs", "low", "SELECT repo AS resource_id FROM workflow_runs, (SELECT max(line_id) FROM cost_lines)")])
    assert found.count() == spark.read.parquet(f"{sf_small}/workflow_runs.parquet").count()

"""Declarative spec runs, ad-hoc SQL, previews, and the shape of the physical plans."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from builders import AS_OF
from costsieve.plans import jobs
from costsieve.plans.context import RunContext
from costsieve.plans.spec import default_spec, run_spec
from costsieve.sinks import keyed
from costsieve.sinks import tables as sink

CTX = RunContext(AS_OF, 1)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spec_runs_sources_transforms_loads_and_checks(spark, sf_small, scratch):
    spec = default_spec(sf_small)
    spec["checks"]["enabled"] = ["unattached_disks", "idle_vmss", "cost_anomaly"]
    spec["loads"]["fact_cost_copy"] = {"input": "ledger", "mode": "append"}
    warehouse = os.path.join(scratch, f"wh-{uuid.uuid4().hex[:6]}")
    out = run_spec(spark, spec, CTX, warehouse)
    fact = keyed.read_table(spark, os.path.join(warehouse, "fact_cost"))
    assert fact.count() == out["cost_lines"].count()
    assert set(out["ledger"].columns) >= {"provider", "resource_id", "billed_cost", "normalized_at"}
    findings = out["findings"]
    new = findings.filter(F.col("detected_at") == F.lit(AS_OF).cast("timestamp"))
    assert {r["policy_name"] for r in new.select("policy_name").distinct().collect()} <= {
        "unattached_disks", "idle_vmss", "cost_anomaly"}
    store = out["findings_store"]
    assert findings.count() <= store.count() + new.count()


def test_spec_rejects_unknown_names(spark, sf_small, scratch):
    spec = default_spec(sf_small)
    spec["transforms"]["bad"] = {"type": "join", "inputs": ["ledger", "missing"]}
    with pytest.raises(KeyError):
        run_spec(spark, spec, CTX, os.path.join(scratch, "wh-bad"))
    spec = default_spec(sf_small)
    spec["transforms"]["odd"] = {"type": "pivot", "input": "ledger"}
    with pytest.raises(ValueError):
        run_spec(spark, spec, CTX, os.path.join(scratch, "wh-odd"))
    spec = default_spec(sf_small)
    spec["checks"]["enabled"] = ["no_such_check"]
    with pytest.raises(KeyError):
        run_spec(spark, spec, CTX, os.path.join(scratch, f"wh-{uuid.uuid4().hex[:6]}"))


def test_adhoc_sql_and_preview(spark, sf_small):
    got = jobs.adhoc_sql(spark, sf_small, "SELECT count(*) AS n FROM findings_store").first()["n"]
    assert got == spark.read.parquet(os.path.join(sf_small, "findings_store.parquet")).count()
    sizes = {r.table_name: r.row_count for r in jobs.adhoc_sql(spark, sf_small).collect()}
    assert set(sizes) == {"cost_lines", "resources", "metric_points", "findings_store"} and all(sizes.values())
    preview = jobs.table_preview(spark, sf_small, "findings_store", 7)
    assert preview.count() == 7
    assert preview.subtract(spark.read.parquet(os.path.join(sf_small, "findings_store.parquet"))).count() == 0


def test_price_lookups_broadcast_and_filters_reach_the_scan(spark, sf_small):
    plan = plan_text(jobs.idle_vmss(spark, sf_small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PushedFilters: [IsNotNull(metric), IsNotNull(ts), EqualTo(metric,Percentage CPU)" in plan


def test_anomaly_plan_has_one_window_and_prunes_columns(spark, sf_small):
    df = jobs.cost_anomaly(spark, sf_small)
    plan = plan_text(df)
    assert plan.count("Window [") == 1
    assert "ReadSchema: struct<instance_id:string,service_name:string,pre_tax_cost:double,usage_date_time:string>" \
        in plan


def test_usage_date_rejects_are_counted(spark, sf_small):
    row = jobs.usage_date_rejects(spark, sf_small).first()
    lines = spark.read.parquet(os.path.join(sf_small, "cost_lines.parquet"))
    readable = jobs.cost_daily(spark, sf_small).agg(F.sum("daily_cost")).first()[0]
    assert row["rows"] == lines.count() and 0 < row["rejected_rows"] < row["rows"]
    assert readable is not None


def test_spec_load_modes(spark, scratch):
    folder = os.path.join(scratch, f"loads-{uuid.uuid4().hex[:6]}")
    src = os.path.join(folder, "src")
    spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint").write.parquet(src)
    warehouse = os.path.join(folder, "wh")

    def load(mode, keys=None):
        spec = {"sources": {"s": {"format": "parquet", "path": src}},
                "loads": {"t": {"input": "s", "mode": mode, **({"keys": keys} if keys else {})}}}
        run_spec(spark, spec, CTX, warehouse)
        return sorted(map(tuple, keyed.read_table(spark, os.path.join(warehouse, "t")).collect()))

    assert load("overwrite") == [("a", 1), ("b", 2)]
    assert load("append") == [("a", 1), ("a", 1), ("b", 2), ("b", 2)]
    assert load("merge", ["k"]) == [("a", 1), ("b", 2)]
    with pytest.raises(ValueError):
        load("upsert")


def test_points_landed_by_day_prune_whole_days(spark, sf_small, scratch):
    from costsieve.operators.metrics import rollup
    from costsieve.functions import timestamp_lit
    points = spark.read.parquet(os.path.join(sf_small, "metric_points.parquet"))
    path = os.path.join(scratch, f"points-by-day-{uuid.uuid4().hex[:6]}")
    points.withColumn("day", F.to_date("ts")).write.partitionBy("day").parquet(path)
    by_day = spark.read.parquet(path)
    as_of = timestamp_lit("2026-03-01 00:00:00")
    got = rollup(by_day, ["Percentage CPU"], as_of, 1, how="mean", name="cpu")
    want = rollup(points, ["Percentage CPU"], as_of, 1, how="mean", name="cpu")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert "PartitionFilters: [isnotnull(day" in plan_text(got)


def test_running_every_check_again_leaves_the_store_as_it_is(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    stores = []
    for k in range(2):
        spec = default_spec(source)
        if stores:  # the second run starts from the store of the first
            path = os.path.join(scratch, f"store-{uuid.uuid4().hex[:6]}")
            stores[0].write.parquet(path)
            spec["sources"]["findings_store"] = {"format": "parquet", "path": path}
        stores.append(run_spec(spark, spec, CTX, os.path.join(scratch, f"wh-{uuid.uuid4().hex[:6]}"))["findings"])
    columns = ["finding_id", "policy_name", "provider", "resource_id", "service_name", "detected_at"]
    first, second = (sorted(map(repr, s.select(*columns, F.round("estimated_impact", 2)).collect())) for s in stores)
    assert first == second
    new = stores[0].where(F.col("detected_at") == F.lit(AS_OF).cast("timestamp"))
    assert new.where("provider = 'unknown' or service_name is null and policy_name not in "
                     "('cost_anomaly', 'unallocated_costs', 'zero_utilization')").count() == 0
    assert new.where("get_json_object(evidence, '$.reason') is null").count() == 0


def test_checks_written_as_sql(spark, data_root, scratch):
    source, store = os.path.join(data_root, "sf0.001"), os.path.join(scratch, f"store-{uuid.uuid4().hex[:6]}")
    found = jobs.sql_checks_run(spark, source, store=store)
    lines = spark.read.parquet(os.path.join(source, "cost_lines.parquet"))
    machines = lines.where("service_name = 'Virtual Machines' and pre_tax_cost > 0").count()
    assert found.where("policy_name = 'zero-utilization'").count() == machines > 0
    assert found.select("finding_id").distinct().count() == found.count()
    tags = found.where("policy_name = 'no-tags'").first()
    assert (tags.provider, tags.service_name, tags.severity, tags.estimated_impact) == ("unknown", "unknown", "low", 0.0)
    before = sink.current_version(spark, store)
    for text in ("SELECT CAST(NULL AS STRING) AS provider", "SELECT no_such_column FROM fact_cost"):
        with pytest.raises(Exception, match="without provider|no_such_column"):
            jobs.sql_checks_run(spark, source, [("broken", "low", text)], store)
    assert sink.current_version(spark, store) == before is not None

"""Raw provider documents flatten back to exactly the landed tables (round trips),
and the inventory and state readers handle missing pieces."""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import functions as F

from compare import spark_rows
from costsieve.sources import documents as docs
from costsieve.sources.exports import scan_exports, write_csv_exports


def fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def test_metric_documents_round_trip(spark, sf_small, scratch):
    points = spark.read.parquet(os.path.join(sf_small, "metric_points.parquet"))
    series = (points.groupBy("resource_id", "received_at", "grain", "metric", "dimension")
              .agg(F.collect_list(F.struct(F.col("ts").alias("timeStamp"), "average", "total", "point_id")).alias("data"))
              .select("resource_id", "received_at", "grain", "metric",
                      F.struct(F.when(F.col("dimension").isNotNull(), F.array(F.struct(
                          F.struct(F.lit("dimension").alias("value")).alias("name"), F.col("dimension").alias("value"))))
                          .otherwise(F.array()).alias("metadatavalues"), "data").alias("s")))
    documents = (series.groupBy("resource_id", "received_at", "grain", "metric")
                 .agg(F.collect_list("s").alias("timeseries"))
                 .groupBy("resource_id", "received_at", "grain")
                 .agg(F.collect_list(F.struct(F.struct(F.col("metric").alias("value")).alias("name"),
                                              "timeseries")).alias("value")))
    path = fresh(scratch, "metric-docs")
    documents.write.json(path)
    back = docs.scan_metric_documents(spark, path)
    assert spark_rows(back) == spark_rows(points)


def test_price_pages_round_trip(spark, sf_small, scratch):
    prices = spark.read.parquet(os.path.join(sf_small, "price_items.parquet"))
    item = F.struct(F.col("ordinal"), F.col("region").alias("armRegionName"), F.col("service_name").alias("serviceName"),
                    F.col("product_name").alias("productName"), F.col("sku_name").alias("skuName"),
                    F.col("meter_name").alias("meterName"), F.col("unit_of_measure").alias("unitOfMeasure"),
                    F.col("price_type").alias("type"), F.col("retail_price").alias("retailPrice"),
                    F.col("arm_sku_name").alias("armSkuName"), F.col("currency_code").alias("currencyCode"),
                    F.col("effective_start").alias("effectiveStartDate"))
    pages = (prices.groupBy((F.col("ordinal") / 100).cast("bigint").alias("page"))
             .agg(F.collect_list(item).alias("Items")).select(F.lit(None).cast("string").alias("NextPageLink"), "Items"))
    path = fresh(scratch, "price-pages")
    pages.write.json(path)
    assert spark_rows(docs.scan_price_pages(spark, path)) == spark_rows(prices)


def test_inventory_documents_round_trip_and_group_filter(spark, sf_small, scratch):
    resources = spark.read.parquet(os.path.join(sf_small, "resources.parquet"))
    path = fresh(scratch, "inventory")
    resources.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
    back = docs.scan_inventory(spark, path, resources.schema)
    assert spark_rows(back) == spark_rows(resources)
    group = resources.select("resource_group").first()[0]
    picked = docs.scan_inventory(spark, path, resources.schema, resource_group=group.upper(),
                                 columns=["resource_id", "resource_group"])
    expected = resources.filter(F.lower("resource_group") == group.lower()).select("resource_id", "resource_group")
    assert spark_rows(picked) == spark_rows(expected)


def test_state_documents(spark, scratch):
    # Made-up state files for the test.
    folder = fresh(scratch, "state")
    os.makedirs(folder)
    files = {
        "a.tfstate": {"resources": [
            {"mode": "managed", "type": "azurerm_managed_disk", "name": "data", "provider": "azurerm",
             "instances": [{"index_key": None, "attributes": {"id": "/d/1", "arn": None, "name": "d1"}},
                           {"index_key": "1", "attributes": {"id": "/d/2", "arn": "", "name": "d2"}}]},
            {"mode": "data", "type": "azurerm_client_config", "name": "current", "provider": "azurerm"}]},
        "b.tfstate": {"resources": [
            {"module": "module.net", "mode": "managed", "type": "aws_eip", "name": "ip", "provider": "aws",
             "instances": []}]},
    }
    for name, doc in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            json.dump(doc, fh, indent=2)
    rows = {r["address"]: r for r in docs.scan_state_documents(spark, folder).collect()}
    assert set(rows) == {"azurerm_managed_disk.data", "data.azurerm_client_config.current", "module.net.aws_eip.ip"}
    assert len(rows["azurerm_managed_disk.data"]["instances"]) == 2
    assert rows["data.azurerm_client_config.current"]["instances"] == []
    assert rows["module.net.aws_eip.ip"]["state_file"].endswith("b.tfstate")


def test_run_pages_join_timing(spark, scratch):
    # Made-up CI runs for the test.
    folder = fresh(scratch, "runs")
    pages = [{"workflow_runs": [{"id": 1, "repository": {"full_name": "org/app"}, "name": "ci", "event": "push",
                                 "status": "completed", "conclusion": "failure", "created_at": "2026-02-01T00:00:00Z",
                                 "run_attempt": 1, "head_branch": "main"},
                                {"id": 2, "repository": {"full_name": "org/app"}, "name": "ci", "event": "push",
                                 "status": "in_progress", "conclusion": None, "created_at": "2026-02-02T00:00:00Z",
                                 "run_attempt": 1, "head_branch": "main"}]}]
    os.makedirs(os.path.join(folder, "pages"))
    os.makedirs(os.path.join(folder, "timing"))
    with open(os.path.join(folder, "pages", "p1.json"), "w") as fh:
        fh.write("\n".join(json.dumps(p) for p in pages))
    with open(os.path.join(folder, "timing", "t.json"), "w") as fh:
        fh.write(json.dumps({"run_id": 1, "run_duration_ms": 90000}))
    rows = {r["run_id"]: r for r in docs.scan_run_pages(spark, os.path.join(folder, "pages"),
                                                         os.path.join(folder, "timing")).collect()}
    assert rows[1]["run_duration_ms"] == 90000 and rows[2]["run_duration_ms"] is None
    assert rows[1]["repo"] == "org/app" and rows[2]["conclusion"] is None


def test_findings_store_json_round_trip(spark, data_root, scratch):
    store = spark.read.parquet(os.path.join(data_root, "sf0.001", "findings_store.parquet"))
    path = fresh(scratch, "findings-json")
    store.write.json(path)
    assert spark_rows(docs.read_findings_store(spark, path, "json")) == spark_rows(store)
    # The same store as one JSON array document.
    array_path = fresh(scratch, "findings-array")
    os.makedirs(array_path)
    rows = [json.loads(line) for line in store.toJSON().collect()]
    with open(os.path.join(array_path, "findings.json"), "w") as fh:
        json.dump(rows, fh, indent=2)
    assert spark_rows(docs.read_findings_store(spark, array_path, "json-array")) == spark_rows(store)


def test_csv_exports_scan_requires_files(spark, scratch):
    path = fresh(scratch, "csv")
    df = spark.createDataFrame([(1, "", None)], "line_id bigint, export_file string, subscription_id string")
    write_csv_exports(df, path)
    import pytest
    with pytest.raises(Exception):
        scan_exports(spark, path, fmt="csv", suffix=".nomatch")


def test_csv_export_scan_is_an_exact_round_trip(spark, sf_small):
    from costsieve.plans import jobs
    back = jobs.csv_export_scan(spark, sf_small)
    source = spark.read.parquet(os.path.join(sf_small, "cost_lines.parquet")).drop("tags")
    assert back.count() == source.count()
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0
    empties = source.filter(F.col("instance_id") == "").count()
    assert empties > 0 and back.filter(F.col("instance_id") == "").count() == empties

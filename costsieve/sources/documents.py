"""Raw provider documents (nested JSON) flattened into the landed tables.

Schemas are declared as DDL text. Each reader takes a declared schema (JSON schema inference would read every
file twice and guess types per file) and flattens arrays with ``explode`` /
``inline`` inside the scan's stage, so no document is ever gathered in one place.
A document that can't be parsed fails the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costsieve.schemas import FINDING
from costsieve.sinks.tables import hadoop_path

# A landed metric response: one document per resource and request.
METRIC_DOCUMENT = ("resource_id string, received_at timestamp, grain string, "
    "value array<struct<name: struct<value: string>, "
    "timeseries: array<struct<metadatavalues: array<struct<name: struct<value: string>, value: string>>, "
    "data: array<struct<timeStamp: timestamp, average: double, total: double, point_id: bigint>>>>>>")

# A page of the retail price API.
PRICE_PAGE = ("NextPageLink string, Items array<struct<ordinal: bigint, armRegionName: string, serviceName: string, "
    "productName: string, skuName: string, meterName: string, unitOfMeasure: string, type: string, "
    "retailPrice: double, armSkuName: string, currencyCode: string, effectiveStartDate: timestamp>>")

# An infrastructure-code state file. Exports of a state name their file and each resource's full address.
STATE_DOCUMENT = ("state_file string, resources array<struct<address: string, module: string, mode: string, type: string, name: string, provider: string, "
    "instances: array<struct<index_key: string, attributes: struct<id: string, arn: string, name: string>>>>>")

# A page of CI workflow runs and the per-run timing documents.
RUN_PAGE = ("workflow_runs array<struct<id: bigint, repository: struct<full_name: string>, name: string, event: string, "
    "status: string, conclusion: string, created_at: string, run_attempt: bigint, head_branch: string>>")
RUN_TIMING = ("run_id bigint, run_duration_ms bigint")


def _json(spark: SparkSession, path: str, schema: StructType | str, multiline: bool = False) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").option("multiLine", str(multiline).lower()).json(path)


def scan_inventory(spark: SparkSession, path: str, schema: StructType | str, resource_group: str | None = None,
                   columns: list[str] | None = None) -> DataFrame:
    """Inventory documents (one JSON object per line) with the declared schema.

    ``resource_group`` keeps one group (compared ignoring case, as groups vary in
    case); ``columns`` projects the fields a job needs.
    """
    df = _json(spark, path, schema)
    if resource_group is not None:
        df = df.filter(F.lower(F.col("resource_group")) == resource_group.lower())
    return df.select(*columns) if columns else df


def flatten_metric_documents(docs: DataFrame) -> DataFrame:
    """Metric responses -> one row per (resource, metric, dimension value, time slot)."""
    series = (docs.select("resource_id", "received_at", "grain", F.explode("value").alias("v"))
              .select("resource_id", "received_at", "grain", F.col("v.name.value").alias("metric"),
                      F.explode("v.timeseries").alias("s")))
    points = series.select("resource_id", "received_at", "grain", "metric",
                           F.get(F.col("s.metadatavalues"), 0)["value"].alias("dimension"),
                           F.explode("s.data").alias("d"))
    return points.select(F.col("d.point_id").alias("point_id"), "resource_id", "metric", "dimension",
                         F.col("d.timeStamp").alias("ts"), "grain", F.col("d.average").alias("average"),
                         F.col("d.total").alias("total"), "received_at")


def scan_metric_documents(spark: SparkSession, path: str) -> DataFrame:
    return flatten_metric_documents(_json(spark, path, METRIC_DOCUMENT))


def flatten_price_pages(pages: DataFrame) -> DataFrame:
    """Price API pages -> the price book table (every page is read, not only the first)."""
    return (pages.select(F.inline("Items"))
            .select("ordinal", F.col("armRegionName").alias("region"), F.col("serviceName").alias("service_name"),
                    F.col("productName").alias("product_name"), F.col("skuName").alias("sku_name"),
                    F.col("meterName").alias("meter_name"), F.col("unitOfMeasure").alias("unit_of_measure"),
                    F.col("type").alias("price_type"), F.col("retailPrice").alias("retail_price"),
                    F.col("armSkuName").alias("arm_sku_name"), F.col("currencyCode").alias("currency_code"),
                    F.col("effectiveStartDate").alias("effective_start")))


def scan_price_pages(spark: SparkSession, path: str) -> DataFrame:
    return flatten_price_pages(_json(spark, path, PRICE_PAGE))


def flatten_state_documents(states: DataFrame) -> DataFrame:
    """State files -> one row per state resource with its instances.

    Where the document doesn't name them, the address is ``[module.]type.name``, with ``data.`` before
    the type for data sources, and ``state_file`` is the file the document came from.
    """
    res = (states.withColumn("state_file", F.coalesce("state_file", F.input_file_name()))
           .select("state_file", F.explode("resources").alias("r")))
    local = F.concat_ws(".", F.when(F.col("r.mode") == "data", F.lit("data")), F.col("r.type"), F.col("r.name"))
    address = F.when(F.col("r.module").isNotNull(), F.concat_ws(".", F.col("r.module"), local)).otherwise(local)
    address = F.coalesce(F.col("r.address"), address)
    return res.select("state_file", address.alias("address"), F.col("r.mode").alias("mode"),
                      F.col("r.type").alias("resource_type"), F.col("r.provider").alias("provider_name"),
                      F.coalesce(F.col("r.instances"), F.array().cast(
                          "array<struct<index_key:string,attributes:struct<id:string,arn:string,name:string>>>"))
                      .alias("instances"))


def scan_state_documents(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """State files under ``path``: one document to a file or, without ``multiline``, one to a line."""
    return flatten_state_documents(_json(spark, path, STATE_DOCUMENT, multiline))


def flatten_run_pages(pages: DataFrame, timings: DataFrame) -> DataFrame:
    """CI run pages joined with per-run timing (runs without timing keep a null duration).

    Overlapping pages list a run twice; both listings are kept here and collapse
    where runs are counted.
    """
    runs = pages.select(F.inline("workflow_runs")).select(
        F.col("id").alias("run_id"), F.col("repository.full_name").alias("repo"),
        F.col("name").alias("workflow_name"), "event", "status", "conclusion", "created_at", "run_attempt",
        "head_branch")
    timing = timings.groupBy("run_id").agg(F.max("run_duration_ms").alias("run_duration_ms"))
    return runs.join(timing, "run_id", "left").select(
        "run_id", "repo", "workflow_name", "event", "status", "conclusion", "created_at", "run_duration_ms",
        "run_attempt", "head_branch")


def scan_run_pages(spark: SparkSession, pages_path: str, timing_path: str) -> DataFrame:
    return flatten_run_pages(_json(spark, pages_path, RUN_PAGE), _json(spark, timing_path, RUN_TIMING))


def read_findings_store(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A findings store as parquet, JSON lines (``json``) or one JSON array per file
    (``json-array``). A store that doesn't exist yet reads as an empty one."""
    if fmt not in ("parquet", "json", "json-array"):
        raise ValueError(f"unknown findings store format {fmt!r}")
    fs, folder = hadoop_path(spark, path)
    if not fs.exists(folder):
        return spark.createDataFrame([], FINDING)
    if fmt == "parquet":
        return spark.read.schema(FINDING).parquet(path)
    return _json(spark, path, FINDING, multiline=fmt == "json-array")

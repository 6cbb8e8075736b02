"""Named parquet tables under one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from costsieve.schemas import LANDED_TABLES

TABLES = (
    "cost_lines",
    "resources",
    "metric_points",
    "price_items",
    "vm_sizes",
    "workflow_runs",
    "findings_store",
    "iac_state",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema; column pruning and filters
    reach the parquet scan. Tables without a declared schema are read as found."""
    schema = LANDED_TABLES.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Lazily opened tables of one data folder (nothing is read until an action).

    ``frames`` supplies DataFrames by name in place of files, e.g. the outputs
    of a spec's sources and transforms.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.frames = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if self.data_dir is None:
            raise KeyError(f"no table named {name!r}")
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def cost_lines(self) -> DataFrame:
        return self["cost_lines"]

    @cached_property
    def resources(self) -> DataFrame:
        return self["resources"]

    @cached_property
    def metric_points(self) -> DataFrame:
        return self["metric_points"]

    @cached_property
    def price_items(self) -> DataFrame:
        return self["price_items"]

    @cached_property
    def vm_sizes(self) -> DataFrame:
        return self["vm_sizes"]

    @cached_property
    def workflow_runs(self) -> DataFrame:
        return self["workflow_runs"]

    @cached_property
    def findings_store(self) -> DataFrame:
        return self["findings_store"]

    @cached_property
    def iac_state(self) -> DataFrame:
        return self["iac_state"]
